"""Tests for writing, normalising and reading WARC archives."""

import gzip
import hashlib
import zlib
from datetime import UTC, datetime

import pytest
from pyspark.sql.functions import spark_partition_id

from leadledger.llm.warc import (
    describe_captures,
    normalise_archives,
    read_archives,
    read_index,
    write_archives,
)
from tests.comparing import assert_same_rows
from tests.llm.corpus import generate_prose, table, with_conflicting_columns

NEW_YEAR = datetime(2026, 1, 1, tzinfo=UTC)


def round_trip_archives(spark, base_dir, rows):
    pages_df = with_conflicting_columns(table(spark, rows, "page_id", "url", "html"))
    write_archives(pages_df, f"{base_dir}/whole files", NEW_YEAR)
    normalise_archives(spark, f"{base_dir}/whole files", f"{base_dir}/indexed")
    return read_archives(spark, f"{base_dir}/indexed")


def make_warc_record(record_type: str, block: bytes) -> bytes:
    header = f"WARC/1.0\r\nwarc-type: {record_type}\r\nNote: a\r\n fold\r\nContent-Length: {len(block)}"
    return header.encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


@pytest.mark.usefixtures("without_broadcasts")
def test_edge_case_pages_round_trip_with_revisits_resolved(spark, tmp_path):
    large_html, small_html = "é" * 500, "x" * 999
    embedded_warc_header = "\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n\x00"
    cases = [
        ((1, "http://a.test/", large_html), 3),
        ((1, "http://a.test/", large_html), 3),
        ((None, "http://b.test/", large_html), 3),
        ((3, "http://c.test/", large_html), None),
        ((3, "http://c.test/", large_html), None),
        ((4, None, small_html), None),
        ((5, "", small_html), None),
        ((6, "http://d.test/\r\nContent-Length: 0", embedded_warc_header), None),
        ((7, "http://e.test/ü", None), None),
        ((None, "http://f.test/", ""), None),
        ((8, "http://g.test/", generate_prose(1, 400_000)), None),
    ]
    records_df = round_trip_archives(spark, tmp_path, [row for row, _ in cases])
    expected_captures, expected_records = [], []
    for (id_, url, html), original_id in cases:
        payload = (html or "").encode()
        record_type = "revisit" if original_id else "response"
        expected_captures.append(
            (
                id_,
                len(payload),
                hashlib.sha1(payload).hexdigest(),
                record_type,
                original_id,
            )
        )
        expected_records.append(
            (
                id_,
                url and url.replace("\r\n", "%0D%0A"),
                b"" if original_id else payload,
            )
        )
    assert_same_rows(describe_captures(records_df).collect(), expected_captures)
    assert_same_rows(
        records_df.select("page_id", "url", "payload").collect(), expected_records
    )
    for file in (tmp_path / "whole files").glob("*.gz"):
        decompressor = zlib.decompressobj(31)
        assert (
            decompressor.decompress(file.read_bytes())
            and decompressor.eof
            and not decompressor.unused_data
        )


def test_normalise_writes_each_record_unchanged_as_a_gzip_member(spark, tmp_path):
    pages = (
        make_warc_record("resource", generate_prose(seed).encode())
        for seed in range(300)
    )
    records = [make_warc_record("warcinfo", b""), *pages]
    warc_bytes = b"".join(records)
    source_dir = tmp_path / "source"
    source_dir.mkdir()
    (source_dir / "one.warc.gz").write_bytes(gzip.compress(warc_bytes))
    (source_dir / "two.warc.gz").write_bytes(
        gzip.compress(warc_bytes[:999]) + gzip.compress(warc_bytes[999:])
    )
    (source_dir / "one.warc").write_bytes(warc_bytes)
    target_dir = str(tmp_path / "indexed")
    results = normalise_archives(spark, str(source_dir), target_dir).collect()
    assert [row[1:] for row in results] == [(301, None)] * 3

    index_df = read_index(spark, target_dir)
    entries = index_df.orderBy("offset").collect()
    for name, *_ in results:
        compressed = (tmp_path / "indexed" / name).read_bytes()
        members = [
            compressed[x.offset : x.offset + x.length]
            for x in entries
            if x.archive == name
        ]
        assert (
            list(map(gzip.decompress, members)) == records
            and b"".join(members) == compressed
        )

    subset_df = read_archives(
        spark, target_dir, index_df.filter("archive = 'one.warc.gz' AND offset > 0")
    )
    partition_counts = subset_df.groupBy(spark_partition_id()).count().collect()
    assert (
        len(partition_counts) > 1
        and sum(row["count"] for row in partition_counts) == 300
    )


def test_recovers_complete_records_from_corrupt_archives(spark, tmp_path):
    # Synthetic archives, deliberately corrupted for this test.
    valid_record = make_warc_record("resource", b"fine")
    corrupt_archives = {
        "cut": gzip.compress(
            valid_record
            + make_warc_record("resource", generate_prose(1, 5_000).encode())
        )[:-500],
        "short": gzip.compress(
            valid_record + make_warc_record("resource", b"0123456789")[:-8]
        ),
        "noise": gzip.compress(valid_record + b"no record"),
        "headless": gzip.compress(valid_record + b"WARC/1.0\r\nWARC-Type: resource"),
    }
    (tmp_path / "source").mkdir()
    for name, content in corrupt_archives.items():
        (tmp_path / "source" / f"{name}.warc.gz").write_bytes(content)
    results = normalise_archives(
        spark, f"{tmp_path}/source", f"{tmp_path}/indexed"
    ).collect()
    assert [(row.n_records, bool(row.error)) for row in results] == [(1, True)] * 4
    recovered_df = read_archives(spark, f"{tmp_path}/indexed")
    assert [row.payload for row in recovered_df.collect()] == [b"fine"] * 4


def test_handles_empty_input(spark, tmp_path):
    assert describe_captures(round_trip_archives(spark, tmp_path, [])).collect() == []


def test_write_rejects_non_empty_directory(spark, tmp_path):
    (tmp_path / "precious").touch()
    with pytest.raises(FileExistsError):
        write_archives(
            table(spark, [], "page_id", "url", "html"), str(tmp_path), NEW_YEAR
        )
