"""Alerts for spend outages, broken UTM tagging and missing criterion-level cost.

Threshold factors are fractions compared by cross-multiplication, so rounding errors never trigger
an alert for a value exactly at the threshold.
"""

from collections.abc import Sequence
from datetime import date, timedelta
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    date_add,
    date_sub,
    datediff,
    explode,
    lead,
    lit,
    sequence,
    when,
)

from leadledger.attribution.leads import is_matched
from leadledger.functions.numbers import null_to_zero, ratio
from leadledger.functions.times import daily_window
from leadledger.schemas import MONEY_TOTAL


def find_spend_outages(spend: DataFrame, start_date: date, end_date: date) -> DataFrame:
    """Find date ranges with no rows, from each cabinet's first day in the period to its end."""
    spend_days = spend.filter(col("stat_date").between(start_date, end_date)).select(
        "cabinet_id", "stat_date"
    )
    next_date = lead("stat_date").over(daily_window("stat_date", "cabinet_id"))
    resume_date = coalesce(next_date, lit(end_date + timedelta(days=1)))
    gaps = spend_days.distinct().select(
        "cabinet_id",
        date_add("stat_date", 1).alias("first_date"),
        date_sub(resume_date, 1).alias("last_date"),
        (datediff(resume_date, "stat_date") - 1).alias("missing_days"),
        next_date.isNull().alias("is_ongoing"),
    )
    return gaps.filter(col("missing_days") > 0)


def compute_unresolved_share(
    attributed_df: DataFrame, lookback_days: int = 7, factor: Fraction = Fraction(3, 2)
) -> DataFrame:
    """Compare each day's share of leads without a campaign to the pooled trailing share."""
    daily_df = attributed_df.groupBy("lead_date").agg(
        count("*").alias("total_leads"),
        count_if(~is_matched()).alias("unresolved_leads"),
    )
    trailing_df = _with_trailing_sums(
        daily_df, [], "lead_date", ["total_leads", "unresolved_leads"], lookback_days
    )
    scaled_share = (
        _widen_count("unresolved_leads")
        * col("preceding_total_leads")
        * factor.denominator
    )
    scaled_threshold = (
        _widen_count("preceding_unresolved_leads")
        * col("total_leads")
        * factor.numerator
    )
    return trailing_df.select(
        "lead_date",
        "total_leads",
        "unresolved_leads",
        ratio("unresolved_leads", "total_leads").alias("unresolved_share"),
        ratio("preceding_unresolved_leads", "preceding_total_leads").alias(
            "baseline_share"
        ),
        (scaled_share > scaled_threshold).alias("is_alert"),
    )


def detect_cost_gap_spikes(
    gaps: DataFrame, lookback_days: int = 7, factor: Fraction = Fraction(3)
) -> DataFrame:
    """Compare each cabinet-day's unexplained cost to its trailing daily mean.

    ``gaps`` holds the criterion mart's balancing rows. Positive and negative gaps do not cancel.
    """
    daily_df = gaps.groupBy("cabinet_id", "stat_date").agg(
        F.sum(F.abs("cost")).alias("gap_cost")
    )
    trailing_df = _with_trailing_sums(
        daily_df, ["cabinet_id"], "stat_date", ["gap_cost"], lookback_days
    )
    current_cost = col("gap_cost").cast(MONEY_TOTAL)
    trailing_cost = col("preceding_gap_cost")
    return trailing_df.select(
        "cabinet_id",
        "stat_date",
        current_cost.alias("gap_cost"),
        ratio(trailing_cost, lit(lookback_days)).alias("baseline_cost"),
        (
            current_cost * (lookback_days * factor.denominator)
            > trailing_cost * factor.numerator
        ).alias("is_alert"),
    )


def _widen_count(column: str) -> Column:
    """Cast a count to a decimal wide enough that multiplying two counts cannot overflow."""
    return col(column).cast("decimal(19,0)")


def _with_trailing_sums(
    daily_df: DataFrame,
    group_by: Sequence[str],
    date_column: str,
    measures: Sequence[str],
    lookback_days: int,
) -> DataFrame:
    """Add ``preceding_<measure>``, the sum over the previous ``lookback_days`` calendar days.

    Each row is exploded to the dates whose lookback period includes it. Unlike a window function,
    this avoids moving all rows to a single partition when there is only one group.
    """
    day_offset = col("ahead")
    exploded_df = daily_df.withColumn(
        "ahead", explode(sequence(lit(0), lit(lookback_days)))
    )
    current_sums = (
        F.sum(when(day_offset == 0, col(name))).alias(name) for name in measures
    )
    trailing_sums = (
        null_to_zero(F.sum(when(day_offset > 0, col(name)))).alias(f"preceding_{name}")
        for name in measures
    )
    totals_df = exploded_df.groupBy(
        *group_by, date_add(date_column, day_offset).alias(date_column)
    ).agg(*current_sums, *trailing_sums)
    return totals_df.dropna(subset=list(measures))
