"""Allocate next month's campaign budgets to maximize target leads within each cabinet's total.

Scaling a campaign's budget by m is expected to scale its target leads by m^e, where the elasticity
e is below 1. The optimal allocation equalizes marginal returns across campaigns, subject to the
bounds on m. This makes m proportional to (target leads per unit of spend)^(1 / (1 - e)), leaving
one normalization factor per cabinet to solve for.
"""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_repeat,
    col,
    collect_list,
    exp,
    floor,
    greatest,
    isnotnull,
    least,
    lit,
    log,
    max_by,
    sort_array,
    struct,
    when,
)

from leadledger.functions.numbers import null_to_zero
from leadledger.operators.joins import skew_join
from leadledger.schemas import MONEY
from leadledger.sources.scratch import materialize

# Pseudo-count of target leads added to each campaign at its cabinet's yield, so that a campaign
# with only one or two leads cannot take most of the budget by chance.
_PRIOR_LEADS = 5.0

# Bucket width for the ideal budget multiplier, on a log scale. Campaigns in a bucket scale equally.
_MERIT_STEP = 0.01
_BISECTIONS = 60


def compute_campaign_yields(
    campaign_mart: DataFrame, as_of: date, budget_days: int = 30
) -> DataFrame:
    """Return each active campaign's ``current_budget`` and smoothed target leads per unit of spend.

    The budget is net spend over the last ``budget_days``; the yield uses the full history.
    """
    stat_date = col("stat_date")
    is_current = stat_date > as_of - timedelta(days=budget_days)
    latest_name = max_by("campaign_name", when(isnotnull("campaign_name"), stat_date))
    campaign_totals = (
        campaign_mart.filter(stat_date <= as_of)
        .groupBy("cabinet_id", "campaign_id")
        .agg(
            latest_name.alias("campaign_name"),
            null_to_zero(F.sum(when(is_current, col("cost"))))
            .cast(MONEY)
            .alias("current_budget"),
            F.sum(greatest("cost", lit(0))).cast("double").alias("spent"),
            F.sum("lead").alias("targets"),
        )
    )
    active = materialize(
        campaign_totals.filter(col("current_budget") > 0), "campaign-records"
    )
    # Add-one smoothing keeps the prior yield positive for cabinets with no target leads.
    cabinet_yields = active.groupBy("cabinet_id").agg(
        ((F.sum("targets") + 1) / F.sum("spent")).alias("cabinet_yield")
    )
    smoothed_yield = (col("targets") + _PRIOR_LEADS) / (
        col("spent") + _PRIOR_LEADS / col("cabinet_yield")
    )
    with_prior = skew_join(
        active, cabinet_yields, ["cabinet_id"], spread_by=["campaign_id"]
    )
    return with_prior.withColumn("campaign_yield", smoothed_yield).drop(
        "spent", "targets"
    )


def reallocate_budgets(
    yields: DataFrame,
    elasticity: float,
    min_change: float = 0.5,
    max_change: float = 2.0,
) -> DataFrame:
    """Compute ``proposed_budget`` and expected target leads from ``compute_campaign_yields`` rows.

    Each budget is clamped between ``min_change`` and ``max_change`` times its current value, since
    the response curve is only known near current spend. Proposed budgets are rounded down so that
    no cabinet exceeds its current total.
    """
    if not (0 < elasticity < 1 and 0 < min_change <= 1 <= max_change):
        raise ValueError(
            "need 0 < elasticity < 1 and 0 < min_change <= 1 <= max_change"
        )

    def compute_multiplier(score: Column, offset: Column) -> Column:
        return least(greatest(exp(score - offset), lit(min_change)), lit(max_change))

    raw_score = log(col("campaign_yield") / col("cabinet_yield")) / (1 - elasticity)
    scored = yields.withColumn("merit", F.round(raw_score / _MERIT_STEP) * _MERIT_STEP)
    budget = col("current_budget").cast("double")

    # Buckets are log-scaled, so a cabinet has at most a few thousand regardless of campaign count.
    buckets = scored.groupBy("cabinet_id", "merit").agg(F.sum(budget).alias("budget"))
    cabinet_buckets = buckets.groupBy("cabinet_id").agg(
        sort_array(collect_list(struct("merit", "budget"))).alias("steps"),
        array(F.min("merit"), F.max("merit")).alias("bounds"),
    )

    def bisect_bounds(bounds: Column, _: Column) -> Column:
        mid = (bounds[0] + bounds[1]) / 2
        overspend = aggregate(
            "steps",
            lit(0.0),
            lambda acc, x: acc
            + x["budget"] * (compute_multiplier(x["merit"], mid) - 1),
        )
        return when(overspend > 0, array(mid, bounds[1])).otherwise(
            array(bounds[0], mid)
        )

    offset = aggregate(array_repeat(lit(0), _BISECTIONS), "bounds", bisect_bounds)[1]
    cabinet_offsets = cabinet_buckets.select("cabinet_id", offset.alias("level"))
    multiplier = compute_multiplier(col("merit"), col("level"))
    proposed_budget = floor(col("current_budget") * floor(multiplier, lit(9)), lit(2))
    baseline_leads = budget * col("campaign_yield")
    return skew_join(
        scored, cabinet_offsets, ["cabinet_id"], spread_by=["campaign_id"]
    ).select(
        "cabinet_id",
        "campaign_id",
        "campaign_name",
        "current_budget",
        proposed_budget.cast(MONEY).alias("proposed_budget"),
        baseline_leads.alias("target_leads_at_current"),
        (baseline_leads * multiplier**elasticity).alias("target_leads_at_proposed"),
        lit(elasticity).alias("elasticity"),
    )
