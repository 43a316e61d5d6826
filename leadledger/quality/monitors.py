"""Daily warehouse monitors for the freshness and recent totals of each layer.

Lookback windows have no upper bound, so future-dated rows remain visible.
"""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, desc, greatest, to_date

from leadledger.attribution.leads import is_matched
from leadledger.functions.aggregates import sums_or_zero

_DIAGNOSIS_COLUMNS = (
    "lead_date",
    "buy_id",
    "campaign_name",
    "cabinet_name",
    "parsed_campaign_id",
    "utm_source",
    "utm_medium",
    "utm_campaign",
    "utm_content",
    "utm_term",
    "match_status",
    "match_method",
)


def _is_recent(date_col: Column, as_of: date, days: int) -> Column:
    return date_col >= as_of - timedelta(days=days)


def summarize_spend_freshness(spend: DataFrame, as_of: date) -> DataFrame:
    """Return one row with the latest spend date and the row count for the last week."""
    return spend.agg(
        F.max("stat_date").alias("max_date"),
        count_if(_is_recent(col("stat_date"), as_of, 7)).alias("rows_last_7_days"),
    )


def summarize_lead_freshness(leads: DataFrame, as_of: date) -> DataFrame:
    """Return one row with the latest created and modified dates and last week's change count."""
    created_date = to_date("created_at")
    modified_date = to_date("date_modified")
    is_changed = _is_recent(greatest(created_date, modified_date), as_of, 7)
    return leads.agg(
        F.max(created_date).alias("max_created_date"),
        F.max(modified_date).alias("max_modified_date"),
        count_if(is_changed).alias("changed_last_7_days"),
    )


def summarize_attribution(attributed_leads: DataFrame, as_of: date) -> DataFrame:
    """Return one row with the date range and the total, recent and unresolved lead counts.

    The 14-day count, which determines whether a rebuild warns, excludes dates after ``as_of``.
    """
    lead_date = col("lead_date")
    in_last_week = _is_recent(lead_date, as_of, 7)
    return attributed_leads.agg(
        F.min(lead_date).alias("min_lead_date"),
        F.max(lead_date).alias("max_lead_date"),
        count("*").alias("row_count"),
        count_if(_is_recent(lead_date, as_of, 14) & (lead_date <= as_of)).alias(
            "leads_last_14_days"
        ),
        count_if(in_last_week).alias("leads_last_7_days"),
        count_if(in_last_week & ~is_matched()).alias("unresolved_last_7_days"),
    )


def summarize_daily_leads(attributed_leads: DataFrame, since: date) -> DataFrame:
    """Count total and target leads per day and cabinet name, including deleted leads."""
    return (
        attributed_leads.filter(col("lead_date") >= since)
        .groupBy("lead_date", "cabinet_name")
        .agg(count("*").alias("total_leads"), F.sum("is_target").alias("target_leads"))
    )


def get_latest_unresolved_leads(
    attributed_leads: DataFrame, limit: int = 200
) -> DataFrame:
    """Return the latest leads with no matched campaign, along with their UTM tags."""
    unresolved = attributed_leads.filter(~is_matched()).select(*_DIAGNOSIS_COLUMNS)
    return unresolved.orderBy(desc("lead_date"), desc("buy_id")).limit(limit)


def summarize_recent_totals(
    campaign_mart: DataFrame, as_of: date, days: int = 7
) -> DataFrame:
    """Aggregate recent campaign mart spend and leads by day and cabinet name."""
    return (
        campaign_mart.filter(_is_recent(col("stat_date"), as_of, days))
        .withColumnsRenamed({"cost": "cost_without_vat", "lead": "target_leads"})
        .groupBy("stat_date", "cabinet_name")
        .agg(
            *sums_or_zero(
                "impressions",
                "clicks",
                "cost_without_vat",
                "total_leads",
                "target_leads",
            )
        )
    )


def summarize_row_types(
    criterion_mart: DataFrame, as_of: date, days: int = 30
) -> DataFrame:
    """Aggregate recent cost and leads by row type, including synthetic rows."""
    return (
        criterion_mart.filter(_is_recent(col("stat_date"), as_of, days))
        .groupBy("row_type")
        .agg(
            count("*").alias("row_count"),
            *sums_or_zero("cost", "total_leads", "target_leads")
        )
    )
