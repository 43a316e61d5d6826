"""Standalone table maintenance: compact small files and folders, and delete superseded ones."""

from collections.abc import Mapping, Set
from dataclasses import replace
from datetime import timedelta
from functools import partial
from math import ceil
from typing import Any

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    col,
    count,
    count_if,
    isnull,
    lit,
    regexp_extract,
    xxhash64,
)

from leadledger.errors import CompactionError
from leadledger.operators.joins import union_by_name
from leadledger.plans.rebuild import PENDING_CAMPAIGN_MART
from leadledger.schemas import Table
from leadledger.session import run_concurrently
from leadledger.sources.commits import TableFolder
from leadledger.sources.partitions import NULL_PARTITION, UNPARTITIONED
from leadledger.sources.warehouse import Snapshot, Warehouse

MAX_FOLDERS = 16
TARGET_FILE_BYTES = 128 << 20
RETENTION = timedelta(days=7)

# At or above this size, copying a partition in its own job is cheaper than shuffling its rows.
SEPARATE_JOB_BYTES = 1 << 20


def run_maintenance(
    warehouse: Warehouse,
    target_file_bytes: int = TARGET_FILE_BYTES,
    retention: timedelta = RETENTION,
    max_folders: int = MAX_FOLDERS,
) -> dict[str, Any]:
    """Compact all tables, then clean up folders that were unused for the whole retention period.

    Only folders written by this ``warehouse`` instance are deleted and reported as ``freed``.
    Those from other runs are reported as ``expired`` and left for the storage owner to handle.
    """
    folder_counts = compact_tables(warehouse, max_folders, target_file_bytes)
    freed = warehouse.free_own_folders(retention)
    return {
        "merged": folder_counts,
        "freed": freed,
        "expired": warehouse.unused_folders(retention),
    }


def compact_tables(
    warehouse: Warehouse,
    max_folders: int = MAX_FOLDERS,
    target_file_bytes: int = TARGET_FILE_BYTES,
) -> dict[str, int]:
    """Compact fragmented partitions and return the remaining folder count per compacted table.

    A partition is fragmented if it has multiple files under half the target size, or is in one of
    the smaller folders of a table with too many folders (each needs a separate scan). Other
    partitions keep their files. New files are published only if they contain the same rows as the
    old ones. Table versions do not change, so compaction does not trigger job reruns.
    """
    if max_folders < 1 or target_file_bytes < 1:
        raise ValueError(
            "a table needs at least one folder, and a file at least one byte"
        )
    snapshot = warehouse.snapshot()
    # Skip the pending mart, since it is promoted as the single folder it was written to.
    tables = [
        x for x in warehouse.tables().values() if x.name != PENDING_CAMPAIGN_MART.name
    ]
    tasks = (
        partial(_compact, snapshot, x, max_folders, target_file_bytes) for x in tables
    )
    results = zip(tables, run_concurrently(warehouse.spark, *tasks))
    return {
        x.name: warehouse.snapshot().fragments(x)
        for x, was_compacted in results
        if was_compacted
    }


def list_data_files(spark: SparkSession, location: str) -> DataFrame:
    """List the ``path`` and ``length`` of Parquet files under ``location`` without opening them."""
    reader = spark.read.options(pathGlobFilter="*.parquet", recursiveFileLookup=True)
    return reader.load(location, "binaryFile").select("path", "length")


def _compact(tables: Snapshot, table: Table, max_folders: int, target: int) -> bool:
    folders = tables.commit.state_of(table).folders
    if not folders:
        return False
    sizes = _get_partition_sizes(tables, table, target)
    fragmented: set[str] | None = {name for name, size in sizes.items() if size.is_worn}
    if len(folders) + bool(fragmented) > max_folders:
        scattered = _find_scattered_partitions(folders, max_folders // 2)
        fragmented = None if scattered is None else fragmented | scattered
    if fragmented == set():
        return False

    file_counts = {name: ceil(size.bytes / target) for name, size in sizes.items()}
    if not table.partition:
        _rewrite_partitions(tables, table, None, file_counts, target)
    elif fragmented is None or any(
        x.partitions is None and x.may_hold(fragmented) for x in folders
    ):
        # Per-partition sizes are unknown for adopted (externally written) files.
        _rewrite_partitions(tables, table, fragmented, None, target)
    else:
        unshuffled = {
            name
            for name in fragmented
            if SEPARATE_JOB_BYTES <= sizes[name].bytes <= target
        }
        _rewrite_partitions(
            tables,
            table,
            fragmented,
            {name: file_counts[name] for name in fragmented - unshuffled},
            target,
            unshuffled,
        )
    return True


def _get_partition_sizes(tables: Snapshot, table: Table, target: int) -> dict[str, Row]:
    """Return each partition's current size (``bytes``) and small-file flag (``is_worn``)."""
    partition = regexp_extract("path", f"/{table.partition}=([^/]*)/[^/]*$", 1)
    excluded_partitions = [NULL_PARTITION, UNPARTITIONED] if table.partition else []

    def list_active_files(folder: TableFolder) -> DataFrame:
        # Compacted files compress better than estimated; avoid compacting them again.
        is_compacted = lit(folder.compacted_to >= target)
        return (
            list_data_files(
                tables.warehouse.spark, tables.warehouse.location(folder.path)
            )
            .withColumns({"partition": partition, "is_merged": is_compacted})
            .filter(~col("partition").isin([*folder.replaced, *excluded_partitions]))
        )

    is_fragmented = (count_if(col("length") < target / 2) > 1) & ~bool_and("is_merged")
    files_df = union_by_name(
        map(list_active_files, tables.commit.state_of(table).folders)
    )
    sizes_df = files_df.groupBy("partition").agg(
        F.sum("length").alias("bytes"), is_fragmented.alias("is_worn")
    )
    return {size.partition: size for size in sizes_df.collect()}


def _find_scattered_partitions(
    folders: list[TableFolder], num_to_keep: int
) -> set[str] | None:
    """Return partitions outside the top ``num_to_keep`` folders by partition count (None: all)."""
    active_partitions = (
        set(x.partitions).difference(x.replaced) for x in folders if x.partitions
    )
    largest_first = sorted(active_partitions, key=len, reverse=True)
    # An adopted folder's partitions are unknown, so either keep it or rewrite the whole table.
    remaining_slots = num_to_keep - (len(folders) - len(largest_first))
    return (
        set().union(*largest_first[remaining_slots:]) if remaining_slots >= 0 else None
    )


def _rewrite_partitions(
    tables: Snapshot,
    table: Table,
    partitions: set[str] | None,
    file_counts: Mapping[str, int] | None,
    target: int,
    unshuffled: Set[str] = frozenset(),
) -> None:
    """Compact, verify and publish partitions, skipping the shuffle for those in ``unshuffled``."""
    warehouse = tables.warehouse
    original_df = tables.read(table, partitions)
    shuffle_df = (
        tables.read(table, partitions - unshuffled) if unshuffled else original_df
    )
    staged = warehouse.stage(table, shuffle_df, partitions, tables, file_counts)
    compacted = warehouse.carry_over(staged, tables, sorted(unshuffled))
    if _compute_checksum(warehouse.read_staged(compacted)) != _compute_checksum(
        original_df
    ):
        raise CompactionError(f"the merged files of {table.name} do not hold its rows")
    warehouse.publish(replace(compacted, compacted_to=target))


def _compute_checksum(df: DataFrame) -> Row:
    """Return the row count and the sum of row hashes, which account for null positions."""
    row_hash = xxhash64(*df.columns, *map(isnull, df.columns))
    return df.agg(count("*"), F.sum(row_hash.cast("decimal(28,0)"))).first()
