"""Write WARC archives, make them splittable, and read them in parallel.

An archive compressed as a single gzip stream is not splittable: one task must read it sequentially.
``normalise_archives`` does this once, rewriting each record as a separate gzip member and storing
the member offsets in a sidecar index. After that, any task can read any range of records.

Tasks open files through Arrow, so the storage must be Arrow-compatible and visible to all executors.
"""

import gzip
import io
import json
import zlib
from collections.abc import Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import chain, groupby
from operator import itemgetter
from typing import BinaryIO

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    length,
    lit,
    md5,
    regexp_replace,
    sha1,
    when,
)

from leadledger.llm.frames import map_rows, pick, materialize_result, working_space
from leadledger.llm.warc_files import (
    GZIP_WBITS,
    RECORD_END,
    DamagedArchiveError,
    create_file,
    open_file,
    read_records,
    serialize_record,
    write_member,
)
from leadledger.operators.joins import skew_join, union_by_name
from leadledger.operators.ranking import latest_per_key
from leadledger.sources.files import StorageFolder
from leadledger.sources.scratch import materialize

INDEX_SUFFIX = ".index.jsonl"

_INDEX_SCHEMA = (
    "archive string, offset long, length long, record_type string, url string"
)
_RECORD_SCHEMA = (
    "archive string, offset long, record_id string, record_type string, url string, "
    "page_id string, stated_digest string, refers_to_record string, payload binary"
)
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEADER = (
    b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d"
)
_GZIP_MAGIC = b"\x1f\x8b"
_READ_BYTES_PER_TASK = 32 << 20


def write_archives(
    pages: DataFrame,
    folder: str,
    captured_at: datetime,
    min_revisit_bytes: int = 1_000,
    level: int = 1,
) -> DataFrame:
    """Write one WARC record per (``page_id``, ``url``, ``html``) row to a new folder.

    Each task writes one file as a single gzip stream. Payloads of at least ``min_revisit_bytes``
    are deduplicated: the page with the largest id is the response and the others become revisit
    records without a payload. Returns the ``archive`` name and ``n_records`` of each file.

    Null html becomes an empty payload, and pages are never truncated. A null URL or id is omitted
    from the header, and null ids rank lowest. Rows tied for the largest id are all written as
    responses. Other columns are ignored, and empty input produces no files.
    """
    output_uri = _create_output_folder(pages.sparkSession, folder)
    payload = coalesce("html", lit("")).cast("binary")
    hashed_pages = (
        pick(pages, page_id="long", url="string", html="string")
        .select("page_id", "url", payload.alias("payload"))
        .withColumns({"size": length("payload"), "digest": sha1("payload")})
    )
    with working_space(pages.sparkSession):
        digests = materialize(
            hashed_pages.select("digest", "size", "page_id"), "payload-digests"
        )
        duplicates = (
            digests.filter(col("size") >= min_revisit_bytes)
            .groupBy("digest")
            .agg(F.max("page_id").alias("original_id"), count("*").alias("copies"))
            .filter("copies > 1")
        )
        originals = materialize(duplicates.drop("copies"), "repeated-payloads")
        original_id = col("original_id")
        is_revisit = original_id.isNotNull() & ~original_id.eqNullSafe(col("page_id"))
        records = skew_join(
            hashed_pages, originals, ["digest"], ["page_id"], key_source=digests
        ).select(
            "page_id",
            "url",
            "size",
            "digest",
            _record_id(col("page_id")).alias("record_id"),
            when(is_revisit, _record_id(original_id)).alias("refers_to"),
            when(~is_revisit, col("payload")).alias("payload"),
        )
        date = captured_at.astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
        write_partition = partial(_write_stream, output_uri, date, level)
        return materialize_result(
            map_rows(records, write_partition, "archive string, n_records long"),
            "archives",
        )


def _create_output_folder(spark: SparkSession, path: str) -> str:
    folder = StorageFolder(spark, path)
    if folder.names():
        raise FileExistsError(f"{path} is not empty")
    folder.create()
    return folder.uri()


def _record_id(page_id: Column) -> Column:
    """Build a deterministic UUID so that task retries and revisit records derive the same id."""
    md5_hex = md5(concat_ws(":", page_id, "digest"))
    return regexp_replace(
        md5_hex, "(.{8})(.{4}).(.{3}).(.{3})(.+)", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )


def _build_page_record(date: str, page: dict) -> bytes:
    is_revisit = page["refers_to"] is not None
    fields = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": page["record_id"],
        "WARC-Date": date,
        "WARC-Target-URI": page["url"],
        "WARC-Payload-Digest": f"sha1:{page['digest']}",
        "WARC-Profile": _REVISIT_PROFILE if is_revisit else None,
        "WARC-Refers-To": page["refers_to"],
        "Page-ID": page["page_id"],
        "Content-Type": "application/http; msgtype=response",
    }
    return serialize_record(
        fields, _HTTP_HEADER % page["size"] + RECORD_END + (page["payload"] or b"")
    )


def _write_stream(
    folder: str, date: str, level: int, pages: Iterator[dict]
) -> Iterator[dict]:
    if (first_page := next(pages, None)) is None:
        return
    summary = {
        "archive": f"part-{TaskContext.get().partitionId():05d}.warc.gz",
        "n_records": 0,
    }

    def serialize_pages() -> Iterator[bytes]:
        for page in chain([first_page], pages):
            summary["n_records"] += 1
            yield _build_page_record(date, page)

    with create_file(f"{folder}/{summary['archive']}") as stream:
        write_member(stream, serialize_pages(), level)
    yield summary


def normalise_archives(
    spark: SparkSession, source: str, folder: str, level: int = 6
) -> DataFrame:
    """Rewrite the ``.warc`` and ``.warc.gz`` files in ``source`` to a new folder, with indexes.

    Each file is decompressed in one streaming pass, regardless of its gzip member layout, and
    records are preserved byte for byte. Returns ``archive``, ``n_records`` and ``error`` per file.
    A corrupt file does not fail the job: its index lists the complete records before the
    corruption, and ``error`` describes the problem. Zero-byte files are skipped.
    """
    output_uri = _create_output_folder(spark, folder)
    files = spark.read.format("binaryFile").load(
        source, pathGlobFilter="*.{warc,warc.gz}"
    )
    rewrite_partition = partial(_rewrite_files, output_uri, level)
    summaries = map_rows(
        files.select("path"),
        rewrite_partition,
        "archive string, n_records long, error string",
    )
    return materialize(summaries, "normalised-archives")


def _rewrite_files(folder: str, level: int, files: Iterator[dict]) -> Iterator[dict]:
    for path in map(itemgetter("path"), files):
        name = path.rpartition("/")[2]
        name = name if name.endswith(".gz") else f"{name}.warc.gz"
        summary = {"archive": name, "n_records": 0, "error": None}
        with (
            open_file(path) as source_file,
            create_file(f"{folder}/{name}{INDEX_SUFFIX}") as index,
            create_file(f"{folder}/{name}") as archive,
        ):
            is_gzipped = source_file.read_at(2, 0) == _GZIP_MAGIC
            source_file.seek(0)
            stream = (
                gzip.GzipFile(fileobj=source_file)
                if is_gzipped
                else io.BufferedReader(source_file)
            )
            try:
                for entry in _copy_as_members(stream, archive, level):
                    index.write(json.dumps({"archive": name, **entry}).encode() + b"\n")
                    summary["n_records"] += 1
            except (
                DamagedArchiveError,
                EOFError,
                gzip.BadGzipFile,
                zlib.error,
            ) as error:
                summary["error"] = str(error)
        yield summary


def _copy_as_members(
    stream: BinaryIO, archive: pa.NativeFile, level: int
) -> Iterator[dict]:
    for record in read_records(stream):
        offset = archive.tell()
        write_member(
            archive, chain([record.header], record.chunks, [RECORD_END]), level
        )
        yield {
            "offset": offset,
            "length": archive.tell() - offset,
            "record_type": record.fields.get("warc-type"),
            "url": record.fields.get("warc-target-uri"),
        }


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """Read each indexed record's ``archive``, ``offset``, ``length``, ``record_type`` and ``url``."""
    reader = spark.read.schema(_INDEX_SCHEMA).options(
        pathGlobFilter=f"*{INDEX_SUFFIX}", mode="FAILFAST"
    )
    return reader.json(folder)


def read_archives(
    spark: SparkSession, folder: str, index: DataFrame | None = None
) -> DataFrame:
    """Read a normalised folder, optionally limited to ``index``, a subset of ``read_index`` rows.

    Records are range-partitioned by offset, so a large archive is read in parallel. ``payload`` is
    the content block without its HTTP header. Missing header fields are null.
    """
    members = read_index(spark, folder) if index is None else index
    members = members.select("archive", "offset", "length")
    total_bytes = members.agg(F.sum("length")).first()[0] or 0
    num_partitions = max(
        spark.sparkContext.defaultParallelism, total_bytes // _READ_BYTES_PER_TASK
    )
    sort_keys = ["archive", "offset"]
    partitioned = members.repartitionByRange(
        num_partitions, *sort_keys
    ).sortWithinPartitions(*sort_keys)
    records = map_rows(
        partitioned,
        partial(_read_members, StorageFolder(spark, folder).uri()),
        _RECORD_SCHEMA,
    )
    return records.withColumn("page_id", col("page_id").try_cast("long"))


def _read_members(folder: str, members: Iterator[dict]) -> Iterator[dict]:
    for name, archive_members in groupby(members, itemgetter("archive")):
        with open_file(f"{folder}/{name}") as archive:
            for member in archive_members:
                compressed = archive.read_at(member["length"], member["offset"])
                _, fields, chunks = next(
                    read_records(io.BytesIO(zlib.decompress(compressed, GZIP_WBITS)))
                )
                block = b"".join(chunks)
                is_http = fields.get("content-type", "").startswith("application/http")
                yield {
                    "archive": name,
                    "offset": member["offset"],
                    "record_id": fields.get("warc-record-id"),
                    "record_type": fields.get("warc-type"),
                    "url": fields.get("warc-target-uri"),
                    "page_id": fields.get("page-id"),
                    "stated_digest": fields.get("warc-payload-digest"),
                    "refers_to_record": fields.get("warc-refers-to"),
                    "payload": block.partition(RECORD_END)[2] if is_http else block,
                }


def describe_captures(records: DataFrame) -> DataFrame:
    """Return ``page_id``, ``payload_bytes``, ``payload_digest`` (SHA-1, hex), ``record_type`` and
    ``refers_to`` (the original page id) for each response or revisit.

    Size and digest are computed from the payload as read. A revisit inherits them from its
    response, or gets nulls if that response is not in ``records``.
    """
    captures = records.filter(col("record_type").isin("response", "revisit")).select(
        "page_id",
        length("payload").cast("long").alias("payload_bytes"),
        sha1("payload").alias("payload_digest"),
        "record_type",
        "record_id",
        "refers_to_record",
    )
    captures = materialize(captures, "captures")
    responses = captures.filter("record_type = 'response'")
    revisits = captures.filter("record_type = 'revisit'")
    originals = responses.selectExpr(
        "record_id AS refers_to_record",
        "page_id AS refers_to",
        "payload_bytes",
        "payload_digest",
    )
    resolved_revisits = skew_join(
        revisits.select("page_id", "record_type", "refers_to_record"),
        latest_per_key(originals, ["refers_to_record"], ["refers_to"]),
        ["refers_to_record"],
        ["page_id"],
    )
    return union_by_name([responses, resolved_revisits]).drop(
        "record_id", "refers_to_record"
    )
