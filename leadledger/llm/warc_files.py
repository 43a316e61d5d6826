"""WARC records as bytes (ISO 28500), and the files that tasks read and write."""

import uuid
import zlib
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from typing import BinaryIO, NamedTuple
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem

LINE_END = b"\r\n"
RECORD_END = 2 * LINE_END

# zlib's window setting for the gzip container.
GZIP_WBITS = 31

_MAX_HEADER_BYTES = 1 << 26
_CHUNK_BYTES = 1 << 20


class DamagedArchiveError(ValueError):
    """The bytes at hand are no complete WARC record."""


class Record(NamedTuple):
    """A record's header as written, its fields by lower-case name, and its block in chunks."""

    header: bytes
    fields: dict[str, str]
    chunks: Iterator[bytes]


def serialize_record(fields: Mapping[str, object], block: bytes) -> bytes:
    """One whole record. Null fields are left out, and line breaks in values are escaped."""
    present = {name: str(value) for name, value in fields.items() if value is not None}
    lines = (f"{name}: {value}" for name, value in present.items())
    escaped = (line.replace("\r", "%0D").replace("\n", "%0A") for line in lines)
    header = "\r\n".join(["WARC/1.1", *escaped, f"Content-Length: {len(block)}"])
    return b"".join([header.encode(), RECORD_END, block, RECORD_END])


def read_records(stream: BinaryIO) -> Iterator[Record]:
    """The records of an uncompressed stream. Read each one's chunks before asking for the next."""
    while first := stream.readline(_MAX_HEADER_BYTES):
        if first.isspace():
            continue
        if not first.startswith(b"WARC/"):
            raise DamagedArchiveError(f"expected a record, found {first[:20]!r}")
        header = bytearray(first)
        while line := stream.readline(max(_MAX_HEADER_BYTES - len(header), 0)):
            header += line
            if line in (LINE_END, b"\n"):
                break
        else:
            raise DamagedArchiveError("a record's header does not end")
        fields = _parse_header_fields(header.decode(errors="replace"))
        if not fields.get("content-length", "").isdecimal():
            raise DamagedArchiveError("a record has no valid Content-Length")
        yield Record(
            bytes(header), fields, _read_chunks(stream, int(fields["content-length"]))
        )


def _parse_header_fields(header: str) -> dict[str, str]:
    unfolded = header.replace("\r\n", "\n").replace("\n ", " ").replace("\n\t", " ")
    pairs = (line.partition(":") for line in unfolded.split("\n")[1:])
    return {name.lower(): value.strip(" \t") for name, colon, value in pairs if colon}


def _read_chunks(stream: BinaryIO, size: int) -> Iterator[bytes]:
    while size:
        if not (chunk := stream.read(min(size, _CHUNK_BYTES))):
            raise DamagedArchiveError("a record is shorter than its Content-Length")
        size -= len(chunk)
        yield chunk


def _resolve_uri(uri: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(quote(uri, safe=":/@"))


def open_file(uri: str) -> pa.NativeFile:
    """A file on any storage that Arrow reaches, for reading at any offset."""
    storage, path = _resolve_uri(uri)
    return storage.open_input_file(path)


@contextmanager
def create_file(uri: str) -> Iterator[pa.NativeFile]:
    """Write under a hidden name and rename at the end, so a lost task leaves no half file."""
    storage, path = _resolve_uri(uri)
    draft = f"{path.rpartition('/')[0]}/.draft-{uuid.uuid4().hex}"
    with storage.open_output_stream(
        draft, compression=None, buffer_size=_CHUNK_BYTES
    ) as stream:
        yield stream
    storage.move(draft, path)


def write_member(stream: pa.NativeFile, chunks: Iterator[bytes], level: int) -> None:
    """Compress the chunks into one gzip member."""
    member = zlib.compressobj(level, wbits=GZIP_WBITS)
    for chunk in chunks:
        stream.write(member.compress(chunk))
    stream.write(member.flush())
