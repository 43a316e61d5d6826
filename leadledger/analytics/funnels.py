"""Monthly lead-to-deal funnels, with leads grouped into cohorts by creation month."""

from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, datediff, median, when

from leadledger.attribution.leads import join_best_touch
from leadledger.attribution.status import (
    classify_leads,
    funnel_counts,
    has_deal_id,
    is_closed,
    is_reportable,
)
from leadledger.functions.numbers import null_to_zero, ratio
from leadledger.functions.times import month_start
from leadledger.rules import DEFAULT_RULES, Rules


def build_source_funnel(
    leads: DataFrame, touches: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Count all reportable leads, paid or not, by their best touch's source and medium, if any."""
    leads_with_touch = join_best_touch(
        classify_leads(leads, rules), touches, rules, how="left"
    )
    counts = _group_by_month(
        leads_with_touch, rules, "utm_source_norm", "utm_medium_norm"
    ).agg(*funnel_counts(rules))
    return counts.withColumn("target_share", ratio("target_leads", "total_leads"))


def compute_time_to_close(
    attributed_leads: DataFrame,
    rules: Rules = DEFAULT_RULES,
    horizons: tuple[int, ...] = (14, 30, 60),
) -> DataFrame:
    """Count each month's ad leads closed within each horizon and compute the median days to close.

    A deal with no date, or dated before its lead, counts as undated and has a null lag. The median
    is exact: Spark keeps one counter per distinct lag, so memory is bounded by the days of history.
    """
    days_to_close = datediff("deal_date", "lead_date")
    lag = when(is_closed(rules) & (days_to_close >= 0), days_to_close)
    return _group_by_month(attributed_leads, rules, "cabinet_id").agg(
        count("*").alias("total_leads"),
        count_if(is_closed(rules)).alias("deals"),
        count_if(is_closed(rules) & lag.isNull()).alias("undated_deals"),
        *(count_if(lag <= horizon).alias(f"deals_{horizon}d") for horizon in horizons),
        median(lag).alias("median_lag_days"),
    )


def compare_deal_definitions(
    attributed_leads: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compare deals and revenue counted by deal id (as in the campaign mart) and by status."""
    by_id, by_status = has_deal_id(), is_closed(rules)
    return _group_by_month(attributed_leads, rules, "cabinet_id").agg(
        count_if(by_id).alias("deals_by_id"),
        count_if(by_status).alias("deals_by_status"),
        count_if(by_id & ~by_status).alias("id_only"),
        count_if(by_status & ~by_id).alias("status_only"),
        F.sum("deal_sum").alias("total_deal_sum"),
        null_to_zero(F.sum(when(by_status, col("deal_sum")))).alias("revenue"),
    )


def _group_by_month(leads: DataFrame, rules: Rules, *dimensions: str) -> GroupedData:
    month = month_start("lead_date").alias("month_start")
    return leads.filter(is_reportable(rules)).groupBy(month, *dimensions)
