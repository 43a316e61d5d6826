"""A skew-resistant ``lag`` for window partitions that may be too large for one task."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    lag,
    posexplode,
    spark_partition_id,
    struct,
    when,
)

from leadledger.sources.scratch import materialize


def with_lag(
    df: DataFrame, key: str, order_by: Sequence[str], value_col: str, output_col: str
) -> DataFrame:
    """Add ``output_col`` with the ``value_col`` of the key's previous row, or null if it has none.

    A plain ``lag`` would send each key to a single task. Instead, rows are range-partitioned into
    even chunks, so a key can span several. ``lag`` runs within each chunk, and a chunk's first row
    takes its value from the last row of the previous chunk. ``order_by`` must have no ties.
    """
    ranged = df.repartitionByRange(key, *order_by).withColumn(
        "_chunk", spark_partition_id()
    )
    # Range boundaries are sampled, so materialize the chunks to keep both uses consistent.
    chunked = materialize(ranged, "chunks")

    row = struct(key, *order_by, value_col)
    chunk_bounds = chunked.groupBy("_chunk").agg(
        array(F.min(row), F.max(row)).alias("ends")
    )
    boundary_rows = chunk_bounds.select(
        "_chunk", posexplode("ends").alias("_is_last", "row")
    )
    boundary_lag = lag(value_col).over(
        Window.partitionBy(key).orderBy("_chunk", "_is_last")
    )
    # Safe to broadcast: one row per chunk, so at most one per shuffle partition.
    carryover = (
        boundary_rows.select("_chunk", "_is_last", "row.*")
        .withColumn("_carried", boundary_lag)
        .filter(col("_is_last") == 0)
        .select("_chunk", key, "_carried")
    )

    local_lag = lag(struct(value_col)).over(
        Window.partitionBy(key, "_chunk").orderBy(*order_by)
    )
    previous = when(local_lag.isNull(), col("_carried")).otherwise(local_lag[value_col])
    joined = chunked.join(broadcast(carryover), ["_chunk", key], "left")
    return joined.select(*df.columns, previous.alias(output_col))
