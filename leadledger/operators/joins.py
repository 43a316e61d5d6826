"""Skew-resistant joins and union helpers."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    desc,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    when,
)

from leadledger.functions.aggregates import sums
from leadledger.operators.sizes import get_broadcast_threshold, estimate_input_bytes

# Target sample size for hot key detection, and bounds on the sampling fraction.
_SAMPLE_BYTES = 100 << 20
_MIN_SAMPLE_SHARE, _MAX_SAMPLE_SHARE = 1e-6, 0.01

# A key is salted if it has at least this many rows in the sample.
_HOT_KEY_SAMPLE_ROWS = 20
_MAX_HOT_KEYS = 1_000
_MIN_SALTS = 64

# A table that is expected to be small is broadcast up to this size on disk.
SMALL_TABLE_BYTES = 4 << 20


def skew_join(
    df: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    spread_by: Sequence[str],
    how: str = "left",
    key_source: DataFrame | None = None,
    row_count: str | None = None,
) -> DataFrame:
    """Join a possibly skewed ``df`` to a lookup ``table`` that has few rows per key.

    A table within the session's broadcast threshold uses a plain join. Otherwise hot keys,
    including null, are salted across all partitions with a hash of ``spread_by``, and only the
    lookup rows for those keys are replicated. Adaptive query execution (AQE) is not enough here:
    it does not optimize a skewed join when one side comes directly from an aggregation.

    Hot keys are detected in a sample of ``key_source``, which defaults to ``df``; pass a cheaper
    DataFrame with similar keys if available. The sample only affects performance, and the salt is
    deterministic, so a retried task sends each row to the same partition. Hot keys beyond the first
    thousand are left to AQE, as both sides are now freshly shuffled.

    If ``key_source`` is pre-aggregated, the counts in its ``row_count`` column replace the sample.
    """
    if _fits_broadcast(table):
        return df.join(table, list(keys), how)

    is_hot = _is_hot_key(df if key_source is None else key_source, keys, row_count)
    num_salts = max(
        _MIN_SALTS, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    )
    salts_per_key = when(is_hot, num_salts).otherwise(1)
    salted = df.withColumn("_salt", pmod(F.hash(*spread_by), salts_per_key))
    replicated = table.withColumn("_salt", explode(sequence(lit(0), salts_per_key - 1)))
    return salted.join(replicated, [*keys, "_salt"], how).drop("_salt")


def broadcast_join(
    df: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    spread_by: Sequence[str],
    how: str = "left",
) -> DataFrame:
    """Join to a lookup table that does not grow with the data, such as a manually maintained list.

    The table is broadcast regardless of the session's threshold, unless it exceeds
    ``SMALL_TABLE_BYTES``, in which case this falls back to ``skew_join``.
    """
    if estimate_input_bytes(table) <= SMALL_TABLE_BYTES:
        return df.join(broadcast(table), list(keys), how)
    return skew_join(df, table, keys, spread_by, how)


def two_sided_skew_join(
    df: DataFrame, table: DataFrame, keys: Sequence[str], spread_by: Sequence[str]
) -> DataFrame:
    """Perform a left ``skew_join`` to a table that may have hot keys of its own.

    The join sides are swapped for those keys, so both need the ``spread_by`` columns.
    """
    if _fits_broadcast(table):
        return df.join(table, list(keys), "left")
    is_hot = _is_hot_key(table, keys)
    hot_right = table.filter(is_hot)
    hot_left = df.filter(is_hot)
    return union_by_name(
        [
            skew_join(df.filter(~is_hot), table.filter(~is_hot), keys, spread_by),
            skew_join(hot_right, hot_left, keys, spread_by, "inner"),
            # Keep unmatched left rows: null keys, and keys whose hash collides with a hot key's.
            skew_join(
                hot_left,
                hot_right.select(*keys).distinct(),
                keys,
                spread_by,
                "left_anti",
            ),
        ]
    )


def _fits_broadcast(table: DataFrame) -> bool:
    return estimate_input_bytes(table) <= get_broadcast_threshold(table.sparkSession)


def _is_hot_key(
    df: DataFrame, keys: Sequence[str], row_count: str | None = None
) -> Column:
    """Return a predicate that matches the most frequent keys in ``df``."""
    key_hash = f"xxhash64({', '.join(f'`{key}`' for key in keys)})"
    if row_count:
        scaled_count = F.sum(row_count) * _MAX_SAMPLE_SHARE
        counts = df.groupBy(expr(key_hash)).agg(scaled_count.alias("count"))
    else:
        target_fraction = _SAMPLE_BYTES / max(estimate_input_bytes(df), 1)
        fraction = min(max(target_fraction, _MIN_SAMPLE_SHARE), _MAX_SAMPLE_SHARE)
        counts = df.sample(fraction, seed=0).groupBy(expr(key_hash)).count()
    hot_keys = counts.filter(col("count") >= _HOT_KEY_SAMPLE_ROWS).orderBy(
        desc("count")
    )
    hash_literals = ", ".join(f"{row[0]}L" for row in hot_keys.take(_MAX_HOT_KEYS))
    return expr(f"{key_hash} IN ({hash_literals})" if hash_literals else "false")


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def union_with_table_name(results: Mapping[str, DataFrame]) -> DataFrame:
    """Union per-table results, adding ``table_name`` as the first column."""
    return union_by_name(
        df.select(lit(name).alias("table_name"), "*") for name, df in results.items()
    )


def compare_totals(
    sides: Mapping[str, DataFrame], keys: Sequence[str], measures: Sequence[str]
) -> DataFrame:
    """Sum each side's measures by key, into columns named ``<side>_<measure>``.

    Null measures add 0; a sum is null only where its side has no row. Null keys match each other.
    This does the work of an aggregation per side and a full outer join in one shuffle.
    """
    combined = union_by_name(
        df.selectExpr(
            *keys, *(f"coalesce({name}, 0) AS {side}_{name}" for name in measures)
        )
        for side, df in sides.items()
    )
    columns = [f"{side}_{name}" for side in sides for name in measures]
    return combined.groupBy(*keys).agg(*sums(*columns))
