"""Estimate a DataFrame's input size without executing it."""

from pyspark.sql import DataFrame, SparkSession

# Spark's minimum file split size.
_SPLIT_BYTES = 4 << 20


def estimate_input_bytes(df: DataFrame) -> int:
    """Return the total size of all inputs of ``df``. An input of unknown size counts as very large.

    The optimizer's own estimate multiplies the sizes of both sides of every join, which makes it
    unusable for plans that contain lookup joins.
    """
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    return sum(int(leaves.apply(i).stats().sizeInBytes()) for i in range(leaves.size()))


def get_broadcast_threshold(spark: SparkSession) -> int:
    """``spark.sql.autoBroadcastJoinThreshold`` in bytes; negative if broadcasts are off."""
    return spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()


def repartition_small_input(
    df: DataFrame, *keys: str, bytes_per_task: int = 100_000
) -> DataFrame:
    """Repartition ``df``, by ``keys`` if given, when its input is too small to use every core.

    Reports and tags compress tenfold, so a small input can still mean a lot of parsing for the few
    tasks that Spark would start. Large and very small inputs are returned unchanged.
    """
    size = estimate_input_bytes(df)
    num_partitions = min(
        df.sparkSession.sparkContext.defaultParallelism, size // bytes_per_task
    )
    if num_partitions > 2 * (1 + size // _SPLIT_BYTES):
        return df.repartition(num_partitions, *keys)
    return df
