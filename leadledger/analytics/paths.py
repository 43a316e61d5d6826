"""Multi-touch attribution over a lead's full UTM history. The marts use only the best touch.

A lead's *path* is its dated touches up to its creation, ordered by time and then id. A catch-all
lead can cause heavy data skew, so a path is never collected into a single partition.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    max_by,
    struct,
    try_divide,
    when,
)

from leadledger.attribution.status import classify_leads, is_reportable
from leadledger.attribution.touches import parse_tags
from leadledger.functions.numbers import null_to_zero
from leadledger.operators.chains import solve_absorbing_chain
from leadledger.operators.joins import skew_join
from leadledger.operators.sequences import with_lag
from leadledger.rules import DEFAULT_RULES, Rules
from leadledger.sources.scratch import materialize

PATH_ORDER = ("date_added", "id")

# Conversion state. Normalised sources are lowercase, so this name cannot collide with one.
_WON = "WON"


def path_touches(
    leads: DataFrame, touches: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return reportable leads' parsed path touches with ``buy_id``, ``is_target`` and ``revenue``."""
    revenue = null_to_zero(when(col("is_closed"), col("deal_sum"))).alias("revenue")
    reportable_leads = classify_leads(leads, rules).filter(is_reportable(rules))
    outcomes = reportable_leads.select(
        "buy_id", "lead_created_at", "is_target", revenue
    )
    parsed_touches = parse_tags(touches, rules).withColumnRenamed(
        "estate_buy_id", "buy_id"
    )
    lead_touches = skew_join(
        parsed_touches, outcomes, ["buy_id"], spread_by=["id"], how="inner"
    )
    return lead_touches.filter(col("date_added") <= col("lead_created_at"))


def compute_positional_attribution(paths: DataFrame) -> DataFrame:
    """Compute first-touch, last-touch and linear attribution per source and campaign."""
    channel_key = ("utm_source_norm", "parsed_campaign_id")
    touches = materialize(
        paths.select("buy_id", *PATH_ORDER, *channel_key, "is_target", "revenue"),
        "paths",
    )
    sort_key = struct(*PATH_ORDER)
    path_stats = touches.groupBy("buy_id").agg(
        (1 / count("*")).alias("weight"),
        F.min(sort_key)["id"].alias("first_id"),
        F.max(sort_key)["id"].alias("last_id"),
    )
    weight = col("weight")
    return (
        skew_join(touches, path_stats, ["buy_id"], spread_by=["id"])
        .groupBy(*channel_key)
        .agg(
            count_if(col("id") == col("first_id")).alias("first_touch_leads"),
            count_if(col("id") == col("last_id")).alias("last_touch_leads"),
            F.sum(weight).alias("linear_leads"),
            F.sum(weight * col("is_target")).alias("linear_target_leads"),
            F.sum(weight * col("revenue")).alias("linear_revenue"),
        )
    )


def compute_markov_attribution(paths: DataFrame) -> DataFrame:
    """Compute each source's removal effect and attribute target leads in proportion to it.

    Paths are modelled as a first-order Markov chain over sources. The removal effect is the share
    of target leads lost without a source: exactly the walks that reach it and then convert. The
    number of walks reaching a source is its observed touch count divided by the expected visits
    once it is reached, so solving the chain once gives the effect of every source.
    """
    source_column = "utm_source_norm"
    touches = paths.select("buy_id", *PATH_ORDER, source_column, "is_target")
    lagged_touches = with_lag(touches, "buy_id", PATH_ORDER, source_column, "origin")
    source_transitions = lagged_touches.dropna(subset="origin").select(
        "origin", col(source_column).alias("target")
    )
    terminal_transitions = lagged_touches.groupBy("buy_id").agg(
        max_by(source_column, struct(*PATH_ORDER)).alias("origin"),
        when(F.max("is_target") == 1, _WON).alias("target"),
    )
    transitions = source_transitions.unionByName(terminal_transitions.drop("buy_id"))
    transition_counts = materialize(
        transitions.groupBy("origin", "target").count(), "steps"
    )

    source_counts = lagged_touches.groupBy(col(source_column).alias("state")).agg(
        count("*").alias("touches"), count_distinct("buy_id").alias("paths")
    )
    state_stats = source_counts.join(
        solve_absorbing_chain(transition_counts, _WON), "state"
    )
    removal_losses = materialize(
        state_stats.selectExpr("*", "touches / visits * success AS lost"), "losses"
    )
    total_conversions = (
        transition_counts.filter(col("target") == _WON).agg(F.sum("count")).scalar()
    )
    total_removal_loss = removal_losses.agg(F.sum("lost")).scalar()
    return removal_losses.select(
        col("state").alias(source_column),
        "paths",
        try_divide("lost", total_conversions).alias("removal_effect"),
        (total_conversions * try_divide("lost", total_removal_loss)).alias(
            "credited_leads"
        ),
    )
