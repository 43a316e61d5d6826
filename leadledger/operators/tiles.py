"""Co-partition several tables by key in one shuffle, with partitions of bounded size.

A *tile* is one task's partition: a few adjacent days, or part of one large day. The tile count
scales with the row count, so each tile can be sorted in memory. Aggregations and windows whose keys
include ``TILE`` need no further shuffle, and neither does a write partitioned by day.
"""

import json
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import accumulate
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    explode,
    expr,
    from_json,
    get,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from leadledger.operators.joins import union_by_name

TILE = "_tile"
ROWS_PER_TILE = 1_000_000

# A key with about this many rows or more is salted across all tiles of its day.
HOT_KEY_ROWS = 50_000

_SAMPLE_FRACTION = 0.01
_POSITIONS = 1 << 30

# Dates are bucketed modulo this many days, so outlier dates cannot inflate the bounds array.
_CALENDAR_DAYS = 1_024


@dataclass(frozen=True)
class TilePartitioner:
    """Assigns rows to tiles. Day bucket ``n`` spans tiles ``bounds[n]`` to ``bounds[n + 1]``.

    Assignment is deterministic, so a retried task sends each row to the same tile.
    """

    keys: Sequence[str]
    count: int
    bounds: Sequence[float]
    crowded: Sequence[int]

    def is_crowded(self) -> Column:
        """Return a predicate that matches hot keys, which have too many rows for one tile."""
        hashes = ", ".join(f"{key_hash}L" for key_hash in self.crowded)
        return expr(
            f"xxhash64({', '.join(self.keys)}) IN ({hashes})" if hashes else "false"
        )

    def place(self, df: DataFrame, spread_by: Sequence[str]) -> DataFrame:
        """Assign each row a ``TILE`` based on its key, salting hot keys with ``spread_by``."""
        salted_tile = when(self.is_crowded(), self._tile(*spread_by))
        return df.select(salted_tile.otherwise(self._tile()).alias(TILE), "*")

    def repeat(self, df: DataFrame) -> DataFrame:
        """Replicate each row to every ``TILE`` that ``place`` may assign to its key."""
        day_tiles = sequence(*(bound.cast("int") for bound in self._span()))
        tiles = when(self.is_crowded(), day_tiles).otherwise(array(self._tile()))
        return df.withColumn(TILE, explode(tiles))

    def gather(self, *tiled_dfs: DataFrame) -> DataFrame:
        """Union the DataFrames and repartition them into one partition per tile."""
        return union_by_name(tiled_dfs).repartitionById(self.count, TILE)

    def _span(self) -> tuple[Column, Column]:
        bounds = from_json(lit(json.dumps(self.bounds)), "array<double>")
        day = _calendar_day(self.keys[0], len(self.bounds) - 1)
        return get(bounds, day), get(bounds, day + 1)

    def _tile(self, *spread_by: str) -> Column:
        lower, upper = self._span()
        position = pmod(xxhash64(*self.keys, *spread_by), lit(_POSITIONS)) / _POSITIONS
        return (lower + position * (upper - lower)).cast("int")


def plan_tiles(
    df: DataFrame, keys: Sequence[str], by_day: bool = True
) -> TilePartitioner:
    """Build a partitioner with evenly sized tiles for ``df``. The first key is the date column.

    Without ``by_day``, every day is distributed across all tiles. Sizes and hot keys are estimated
    from a sample, which only affects performance.
    """
    days = _CALENDAR_DAYS if by_day else 1
    sample = df.select(*keys).sample(_SAMPLE_FRACTION, seed=0)
    counts = sample.groupBy(_calendar_day(keys[0], days), xxhash64(*keys)).count()
    hot_key = when(col("count") >= HOT_KEY_ROWS * _SAMPLE_FRACTION, col("key"))
    daily = counts.toDF("day", "key", "count").groupBy("day")
    stats = daily.agg(F.sum("count"), collect_list(hot_key)).collect()

    sizes = {day: size for day, size, _ in stats}
    total = max(sum(sizes.values()), 1)
    cores = df.sparkSession.sparkContext.defaultParallelism
    num_tiles = cores * ceil(total / _SAMPLE_FRACTION / ROWS_PER_TILE / cores)
    cumulative_sizes = accumulate((sizes.get(day, 0) for day in range(days)), initial=0)
    bounds = [round(num_tiles * size / total, 3) for size in cumulative_sizes]
    return TilePartitioner(
        keys, num_tiles, bounds, [key for *_, hashes in stats for key in hashes]
    )


def _calendar_day(column: str, days: int) -> Column:
    return expr(f"pmod(coalesce(unix_date(`{column}`), 0), {days})")
