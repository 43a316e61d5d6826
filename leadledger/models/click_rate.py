"""Predict click-through rate (CTR) per criterion and device to find underperforming keywords.

The base rate is the CTR of the campaign type on that device. It is adjusted by the ratio of
observed to expected clicks at the campaign, ad group and criterion levels. Levels with few clicks
are shrunk towards their parent (empirical Bayes), and unseen entities inherit the parent's
estimate. Training aggregates the fact table once.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from leadledger.functions.aggregates import sums_or_zero
from leadledger.functions.numbers import null_to_zero
from leadledger.models.evaluation import (
    HoldoutResult,
    clip_probability,
    evaluate,
    log_loss,
)
from leadledger.operators.joins import skew_join, broadcast_join
from leadledger.schemas import AD_CRITERION_DAILY
from leadledger.sources.scratch import materialize

_CONTEXT = ("campaign_type", "device")
_HIERARCHY = ("campaign_id", "ad_group_id", "criterion_id")
_SCORED_COLUMNS = (*AD_CRITERION_DAILY.key, "campaign_type", "impressions", "clicks")

# Prior strength of the parent estimate at each hierarchy level, in clicks.
_PRIOR_CLICKS = (2.0, 30.0, 15.0)

# Prior strength of the overall CTR when smoothing a context's CTR, in impressions.
_PRIOR_IMPRESSIONS = 1_000.0

# Impressions within a day are not independent trials, so high-volume rows are downweighted.
# The weight is 0.5 at this multiple of this quantile of the training rows' impressions.
_HALF_WEIGHT_MULTIPLE = 4
_HALF_WEIGHT_QUANTILE = 0.95


def predict_click_rates(
    criterion_daily: DataFrame, first_scored_day: date
) -> HoldoutResult:
    """Train on days before ``first_scored_day``; predict ``expected_ctr`` for valid later rows."""
    clicks = col("clicks")
    impressions = col("impressions")
    valid = criterion_daily.filter(
        (impressions > 0) & clicks.between(0, impressions)
    ).fillna("", _CONTEXT)
    is_training = col("stat_date") < first_scored_day
    counts = materialize(
        _aggregate_training_counts(valid.filter(is_training)), "click-evidence"
    )
    totals = counts.agg(
        *sums_or_zero("clicks", "impressions", "hits", "trials")
    ).first()

    holdout = valid.filter(~is_training).select(*_SCORED_COLUMNS)
    scored = _score(
        materialize(holdout, "scored-rows"),
        counts,
        (totals.hits + 1) / (totals.trials + 2),
    )
    predictions = scored.select(
        *AD_CRITERION_DAILY.key, impressions, clicks, "expected_ctr"
    )
    baseline_ctr = lit(
        totals.clicks / totals.impressions if totals.impressions else 0.5
    )
    losses = (
        log_loss(clicks, impressions, p) for p in (col("expected_ctr"), baseline_ctr)
    )
    return evaluate("click-rate", predictions, "log loss per impression", *losses)


def _aggregate_training_counts(training: DataFrame) -> DataFrame:
    """Sum clicks and impressions per criterion and context, both raw and weighted (hits, trials)."""
    (quantile,) = training.approxQuantile(
        "impressions", [_HALF_WEIGHT_QUANTILE], 1e-4
    ) or [1.0]
    weight = 1 / (1 + col("impressions") / (_HALF_WEIGHT_MULTIPLE * quantile))
    weighted_columns = {
        "hits": col("clicks") * weight,
        "trials": col("impressions") * weight,
    }
    grouped = training.withColumns(weighted_columns).groupBy(*_HIERARCHY, *_CONTEXT)
    return grouped.agg(*sums_or_zero("clicks", "impressions", *weighted_columns))


def _score(df: DataFrame, counts: DataFrame, overall_ctr: float) -> DataFrame:
    """Add ``expected_ctr``: the base rate of the row's context, adjusted at each hierarchy level."""
    hits, trials = F.sum("hits"), F.sum("trials")
    rate = (hits + overall_ctr * _PRIOR_IMPRESSIONS) / (trials + _PRIOR_IMPRESSIONS)
    context_rates = materialize(
        counts.groupBy(*_CONTEXT).agg(rate.alias("rate")), "context-rates"
    )
    counts_with_rates = broadcast_join(
        counts, context_rates, _CONTEXT, spread_by=_HIERARCHY
    )

    scored = broadcast_join(
        df, context_rates, _CONTEXT, spread_by=AD_CRITERION_DAILY.key
    )
    correction = lit(1.0)
    for depth, prior in enumerate(_PRIOR_CLICKS, start=1):
        level_keys = _HIERARCHY[:depth]
        observed_col = f"seen_{depth}"
        expected_col = f"due_{depth}"
        level_totals = counts_with_rates.groupBy(*level_keys).agg(
            hits.alias(observed_col),
            F.sum(col("trials") * col("rate")).alias(expected_col),
        )
        scored = skew_join(
            scored, level_totals, level_keys, AD_CRITERION_DAILY.key, key_source=df
        )
        correction = (null_to_zero(observed_col) + prior) / (
            null_to_zero(expected_col) + prior / correction
        )
    expected_ctr = coalesce("rate", lit(overall_ctr)) * correction
    return scored.withColumn("expected_ctr", clip_probability(expected_ctr))
