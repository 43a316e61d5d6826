"""Reader for a landing folder of TSV report files.

The layout is ``report_kind=<kind>/cabinet_id=<id>/report_date=<yyyy-MM-dd>/<name>.tsv``. Kind and
cabinet are percent-encoded, and the name is the fetch time and the file id joined by '_', as in
``20260714T210000.000000_1234.tsv``.

Spark's file readers skip zero-byte files, but here an empty file is a failed download that must
invalidate its fetch. Tasks therefore list and read the files directly through Arrow's file systems.
"""

import re
from collections.abc import Iterator
from datetime import date
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    lit,
    raise_error,
    regexp_extract,
    substring_index,
    to_timestamp_ntz,
    url_decode,
    when,
)

from leadledger.functions.text import unless_empty
from leadledger.schemas import AD_REPORTS
from leadledger.sources.files import StorageFolder
from leadledger.sources.scratch import materialize

FETCH_TIME_FORMAT = "yyyyMMdd'T'HHmmss.SSSSSS"

_DATE_PARTITION_PATTERN = r"/report_date=([0-9-]{10})\z"
_REPORT_PATH_PATTERN = r"^report_kind=([^/]*)/cabinet_id=([^/]*)/report_date=([^/]+)/([^/_]+)_([^/_]+)\.tsv\z"


def read_landing(
    spark: SparkSession,
    folder: str,
    start_date: date = date.min,
    end_date: date = date.max,
) -> DataFrame:
    """Return one row per file in the inclusive date range, with the ``ad_reports`` schema.

    Other date partitions are pruned before their files are listed. Files are read once into a
    scratch table because a load scans them several times. A TSV file whose path does not match
    the layout fails the job.
    """
    uri = re.sub("^s3a:", "s3:", StorageFolder(spark, folder).uri())
    fs, root = FileSystem.from_uri(quote(uri, safe=":/@"))
    root_df = spark.range(1, numPartitions=1).select(
        lit(root).alias("path"), lit(False)
    )
    date_partitions = _expand_folders(
        fs, _repartition_paths(_expand_folders(fs, root_df, levels=2)), levels=1
    )
    report_date = unless_empty(regexp_extract("path", _DATE_PARTITION_PATTERN, 1))
    selected_partitions = date_partitions.filter(
        coalesce(report_date.between(str(start_date), str(end_date)), lit(True))
    )
    entries = _expand_folders(fs, _repartition_paths(selected_partitions), levels=None)
    files = entries.filter(col("is_file") & col("path").endswith(".tsv"))

    raw_reports = _read_file_contents(fs, _repartition_paths(files)).select(
        substring_index("path", "/", -4).alias("name"), col("body").cast("string")
    )
    return AD_REPORTS.conform(
        materialize(raw_reports, "landed").withColumns(_parse_report_path(col("name")))
    )


def _repartition_paths(entries: DataFrame) -> DataFrame:
    """Repartition by path with an explicit count, since rows are tiny but expensive to process."""
    return entries.repartition(
        entries.sparkSession.sparkContext.defaultParallelism, "path"
    )


def _expand_folders(
    fs: FileSystem, entries: DataFrame, levels: int | None
) -> DataFrame:
    """Expand each folder into its entries at depth ``levels``, or into all its files if None."""

    def walk(path: str, is_file: bool, depth: int = 0) -> Iterator[dict]:
        if is_file or depth == levels:
            yield {"path": path, "is_file": is_file}
            return
        for entry in fs.get_file_info(FileSelector(path)):
            if not entry.base_name.startswith((".", "_")):
                yield from walk(entry.path, entry.is_file, depth + 1)

    def list_folders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for entry in zip(*batch.to_pydict().values()):
                if records := list(walk(*entry)):
                    yield pa.RecordBatch.from_pylist(records)

    return entries.mapInArrow(list_folders, "path string, is_file boolean")


def _read_file_contents(fs: FileSystem, files: DataFrame) -> DataFrame:
    def read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch["path"].to_pylist():
                with fs.open_input_file(path) as file:
                    yield pa.record_batch({"path": [path], "body": [file.read()]})

    return files.mapInArrow(read_files, "path string, body binary")


def _parse_report_path(path: Column) -> dict[str, Column]:
    path_error = raise_error(concat(lit("not a landed report: "), path))
    report_kind, cabinet_id, report_date, fetched_at, file_id = (
        coalesce(
            regexp_extract(
                when(path.rlike(_REPORT_PATH_PATTERN), path),
                _REPORT_PATH_PATTERN,
                group,
            ),
            path_error,
        )
        for group in range(1, 6)
    )
    return {
        "report_kind": url_decode(report_kind),
        "cabinet_id": url_decode(cabinet_id),
        "report_date": report_date,
        "fetched_at": to_timestamp_ntz(fetched_at, lit(FETCH_TIME_FORMAT)),
        "file_id": file_id,
    }
