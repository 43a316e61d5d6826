"""Audits of the spend fact tables."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, greatest, isnull, least, lit, when

from leadledger.functions.numbers import normalize_for_comparison, null_to_zero
from leadledger.operators.joins import skew_join, compare_totals
from leadledger.schemas import (
    CABINET_DAY,
    CAMPAIGN_DAY,
    MONEY,
    MONEY_TOTAL,
    SPEND_MEASURES,
)


def find_grain_mismatches(
    campaign: DataFrame, placement: DataFrame, criterion: DataFrame
) -> DataFrame:
    """Return campaign-days that are missing from a fact table or whose totals differ across them.

    The marts still reconcile in these cases, because balancing rows absorb any missing detail.
    """
    facts = {"campaign": campaign, "placement": placement, "criterion": criterion}
    totals = compare_totals(facts, CAMPAIGN_DAY, SPEND_MEASURES)
    is_mismatch = lit(False)
    for measure in SPEND_MEASURES:
        values = [
            normalize_for_comparison(measure, col(f"{fact}_{measure}"))
            for fact in facts
        ]
        is_mismatch |= least(*values) != greatest(*values)
    finding = (
        when(isnull("campaign_cost"), "no_campaign_row")
        .when(isnull("criterion_cost"), "no_criterion_rows")
        .when(isnull("placement_cost"), "no_placement_rows")
        .when(is_mismatch, "totals_differ")
    )
    measure_columns = totals.columns[len(CAMPAIGN_DAY) :]
    return totals.select(
        *CAMPAIGN_DAY, finding.alias("finding"), *measure_columns
    ).dropna(subset="finding")


def find_restatements(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Campaign-days 'added', 'removed' or 'restated' by a reload, in cabinet-days stored before."""
    stored_days = old_df.select(*CABINET_DAY).distinct()
    reloaded_df = skew_join(
        new_df,
        stored_days,
        CABINET_DAY,
        ["campaign_id"],
        "left_semi",
        key_source=old_df,
    )
    totals = compare_totals(
        {"old": old_df, "new": reloaded_df}, CAMPAIGN_DAY, SPEND_MEASURES
    )
    diff_impressions, diff_clicks, diff_cost = (
        null_to_zero(f"new_{x}") - null_to_zero(f"old_{x}") for x in SPEND_MEASURES
    )
    finding = (
        when(isnull("old_cost"), "added")
        .when(isnull("new_cost"), "removed")
        .when(
            (diff_impressions != 0) | (diff_clicks != 0) | (diff_cost != 0), "restated"
        )
    )
    return totals.select(
        *CAMPAIGN_DAY,
        finding.alias("finding"),
        null_to_zero("old_cost").cast(MONEY).alias("old_cost"),
        null_to_zero("new_cost").cast(MONEY).alias("new_cost"),
        diff_impressions.alias("diff_impressions"),
        diff_clicks.alias("diff_clicks"),
        diff_cost.cast(MONEY_TOTAL).alias("diff_cost"),
    ).dropna(subset="finding")
