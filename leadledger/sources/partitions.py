"""Table partitioning by date column or by id range."""

from collections.abc import Collection, Mapping
from itertools import accumulate
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, pmod

from leadledger.operators.joins import broadcast_join
from leadledger.operators.sizes import estimate_input_bytes
from leadledger.schemas import ID_RANGE, Table
from leadledger.sources.files import StorageFolder

# A range spans at least 2**20 ids. Above 2**32, ids are grouped by their leading 12 bits, so
# ranges grow with the ids and their number stays bounded even for sparse 64-bit ids.
_MIN_RANGE_BITS, _LEADING_BITS = 20, 12

# The partition name for null values, and the placeholder name used for unpartitioned tables.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
UNPARTITIONED = ""

_BYTES_PER_WRITER = 64 << 20

# Every rebuild leaves another version of its tables in storage, so favor a high compression ratio.
_CODEC = "zstd"


def id_range_start(column: str) -> Column:
    """Return the lower bound of each id's range. Most changes fall in the latest ranges."""
    bits = f"length(bin(if(`{column}` < 0, ~`{column}`, `{column}`)))"
    shift = f"greatest({bits} - {_LEADING_BITS}, {_MIN_RANGE_BITS})"
    return expr(f"shiftleft(shiftright(bigint(`{column}`), {shift}), {shift})")


def with_partition_column(table: Table, df: DataFrame) -> DataFrame:
    """Add the derived id range column if the table is partitioned by it and it is missing."""
    if table.partition != ID_RANGE or ID_RANGE in df.columns:
        return df
    return df.withColumn(ID_RANGE, id_range_start(*table.key))


def collect_partition_values(df: DataFrame, column: Column | str) -> list[Any]:
    """Collect sorted, distinct non-null partition values. Dates and ranges have low cardinality."""
    return sorted(row[0] for row in df.select(column).dropna().distinct().collect())


def in_partitions(table: Table, partitions: Collection[Any]) -> Column:
    """Build a partition filter for the output of ``with_partition_column``."""
    data_type = table.columns.get(table.partition, "bigint")
    values = ", ".join(f"CAST('{value}' AS {data_type})" for value in partitions)
    return expr(f"`{table.partition}` IN ({values})" if values else "false")


def write_partitioned(
    table: Table,
    df: DataFrame,
    path: str,
    file_counts: Mapping[str, int] | None = None,
    is_prepartitioned: bool = False,
) -> list[str] | None:
    """Write ``df`` using the table's partitioning and return the partitions written.

    Returns None if the table is unpartitioned or any row has a null partition value.
    ``file_counts`` optionally sets the number of files per partition. Set ``is_prepartitioned`` to
    skip the shuffle when each partition's rows are already colocated in a few tasks.
    """
    column, spark = table.partition, df.sparkSession
    if not column:
        repartitioned = (
            _repartition_for_write(table, df, file_counts) if file_counts else df
        )
        repartitioned.write.parquet(path, compression=_CODEC)
        return None
    df = with_partition_column(table, df)
    # Rebalancing produces full-sized files and splits large partitions. For a small table it would
    # leave a single task writing every partition directory, so hash-repartition those instead.
    if file_counts:
        output_df = _repartition_for_write(table, df, file_counts)
    elif is_prepartitioned:
        output_df = df
    elif estimate_input_bytes(df) > _BYTES_PER_WRITER:
        output_df = df.hint("rebalance", column)
    else:
        output_df = df.repartition(spark.sparkContext.defaultParallelism, column)
    output_df.write.partitionBy(column).parquet(path, compression=_CODEC)
    partitions = [
        name.partition("=")[2]
        for name in StorageFolder(spark, path).names()
        if "=" in name
    ]
    return None if NULL_PARTITION in partitions else partitions


def write_partition(table: Table, df: DataFrame, path: str, partition: str) -> None:
    """Write one partition as a single file, without a shuffle or sort."""
    directory = f"{path}/{table.partition}={partition}"
    df.drop(table.partition).coalesce(1).write.parquet(directory, compression=_CODEC)


def _repartition_for_write(
    table: Table, df: DataFrame, file_counts: Mapping[str, int]
) -> DataFrame:
    """Repartition to one task per output file, by row hash so that retries are deterministic."""
    task_ranges = zip(
        file_counts, accumulate(file_counts.values(), initial=0), file_counts.values()
    )
    values_sql = ", ".join(
        f"('{name}', {offset}, {count})" for name, offset, count in task_ranges
    )
    tasks = df.sparkSession.sql(
        f"VALUES {values_sql} AS tasks(_partition, _first, _count)"
    )
    partition = (
        col(table.partition).cast("string") if table.partition else lit(UNPARTITIONED)
    )
    keyed_df = df.withColumn("_partition", partition)
    task_id = col("_first") + pmod(F.hash(*df.columns), col("_count"))
    joined_df = broadcast_join(keyed_df, tasks, ["_partition"], df.columns)
    return joined_df.repartitionById(sum(file_counts.values()), task_id).select(
        df.columns
    )
