"""Approximate reach, CPC quantiles and frequent placements using mergeable aggregates."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    percentile_approx,
    to_date,
)

from leadledger.functions.numbers import ratio
from leadledger.functions.times import month_start
from leadledger.functions.utm import normalize_tag
from leadledger.schemas import Table

MONTHLY_VISITORS = Table(
    "monthly_visitor_sketches",
    {
        "utm_campaign_norm": "string",
        "month": "date",
        "touches": "bigint",
        "sketch": "binary",
    },
    key=("utm_campaign_norm", "month"),
    partition="month",
)

PRICE_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def build_visitor_sketches(touches: DataFrame, log2_buckets: int = 13) -> DataFrame:
    """Count touches and build a HyperLogLog sketch of visitors per UTM campaign and month.

    Visitors are identified by a numeric browser id. The default sketch takes at most 4 KB and has
    a relative error of about 1%.
    """
    return (
        touches.filter(isnotnull("date_added") & col("yandex_cid").rlike(r"\A[0-9]+\z"))
        .groupBy(
            normalize_tag("utm_campaign").alias("utm_campaign_norm"),
            month_start(to_date("date_added")).alias("month"),
        )
        .agg(
            count("*").alias("touches"),
            hll_sketch_agg("yandex_cid", log2_buckets).alias("sketch"),
        )
    )


def estimate_reach(sketches: DataFrame, *periods: Column) -> DataFrame:
    """Sum touches and estimate distinct visitors per campaign and period.

    Merging the monthly sketches avoids rescanning the touches. Each expression in ``periods`` maps
    ``month`` to a period label, such as its quarter.
    """
    visitors = hll_sketch_estimate(hll_union_agg("sketch"))
    return (
        sketches.withColumn("period", explode(array(*periods)))
        .groupBy("utm_campaign_norm", "period")
        .agg(F.sum("touches").alias("touches"), visitors.alias("visitors"))
    )


def estimate_cpc_quantiles(
    facts: DataFrame,
    quantiles: Mapping[str, float] = PRICE_QUANTILES,
    rank_error: float = 0.0005,
) -> DataFrame:
    """Estimate net CPC quantiles per cabinet and device, weighting all fact rows equally."""
    cpc = ratio("cost", "clicks")
    estimates = percentile_approx(cpc, list(quantiles.values()), round(1 / rank_error))
    return (
        facts.filter((col("clicks") > 0) & isnotnull("cost"))
        .groupBy("cabinet_id", "device")
        .agg(
            count("*").alias("row_count"),
            *(estimates[i].alias(name) for i, name in enumerate(quantiles)),
        )
    )


def find_frequent_placements(
    placements: DataFrame, min_share: float = 0.005
) -> DataFrame:
    """Return placements that account for at least ``min_share`` of all campaign-day rows.

    The counts are exact, because counting one column with partial aggregation is cheaper than
    Spark's approximate frequent-items algorithm.
    """
    counts = placements.groupBy("placement").agg(count("*").alias("estimated_rows"))
    total_rows = placements.agg(count("*")).scalar()
    return counts.filter(col("estimated_rows") / total_rows >= min_share)
