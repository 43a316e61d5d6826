"""Spend response models: lead volume as a function of spend."""

import math
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    regr_intercept,
    regr_r2,
    regr_slope,
    row_number,
    signum,
    when,
)

from leadledger.functions.aggregates import sums_or_zero

# The fallback when data is insufficient, and the plausible range that estimates are clamped to.
DEFAULT_ELASTICITY = 0.6
ELASTICITY_RANGE = (0.2, 0.8)


class Elasticity(NamedTuple):
    """The elasticity ``value`` used for planning, and how it was derived.

    ``basis`` is 'estimated', 'clamped' if the raw ``estimate`` was outside ``ELASTICITY_RANGE``, or
    'assumed' if no estimate was available.
    """

    value: float
    basis: str
    estimate: float | None


def fit_spend_response(campaign_mart: DataFrame) -> DataFrame:
    """Fit a linear regression of daily leads on net spend (in thousands) for each cabinet."""
    daily_totals = (
        campaign_mart.dropna(subset="cabinet_id")
        .groupBy("cabinet_id", "stat_date")
        .agg(*sums_or_zero("cost", "total_leads"))
    )
    x = col("cost").cast("double") / 1000
    y = col("total_leads").cast("double")
    # Detect constant columns with min and max, as floating-point error can make variance nonzero.
    x_varies, y_varies = (F.min(name) < F.max(name) for name in ("cost", "total_leads"))
    return daily_totals.groupBy("cabinet_id").agg(
        count("*").alias("day_count"),
        when(x_varies, regr_slope(y, x)).alias("slope"),
        when(x_varies, regr_intercept(y, x)).alias("intercept"),
        when(x_varies & y_varies, regr_r2(y, x)).alias("r_squared"),
    )


def estimate_spend_elasticity(campaign_mart: DataFrame) -> Elasticity:
    """Estimate the exponent e in leads = k * spend^e, pooled over all campaigns.

    Compares high-spend and low-spend days using a median split of each campaign's paid days, so
    that differences between campaigns do not confound the effect of spend.
    """
    campaign_window = Window.partitionBy("cabinet_id", "campaign_id")
    rank = row_number().over(campaign_window.orderBy("cost", "stat_date"))
    spend_half = signum(2 * rank - 1 - count("*").over(campaign_window))
    paid_days = campaign_mart.filter(col("cost") > 0).withColumn("half", spend_half)
    totals = (
        paid_days.filter("half <> 0")
        .groupBy("half")
        .agg(*sums_or_zero("cost", "total_leads"))
    )
    halves = sorted(totals.filter("total_leads > 0").collect())
    if len(halves) < 2 or halves[0].cost == halves[1].cost:
        return Elasticity(DEFAULT_ELASTICITY, "assumed", None)
    low, high = halves
    estimate = math.log(high.total_leads / low.total_leads) / math.log(
        high.cost / low.cost
    )
    lower_bound, upper_bound = ELASTICITY_RANGE
    value = min(max(estimate, lower_bound), upper_bound)
    return Elasticity(value, "estimated" if value == estimate else "clamped", estimate)
