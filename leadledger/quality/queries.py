"""Predefined data quality checks, audits and alerts over a folder of Parquet tables."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from leadledger.attribution.queries import stored_attribution
from leadledger.marts.queries import (
    cost_gap,
    build_campaign_mart_from_stored,
    build_marts_from_stored,
)
from leadledger.quality import alerts, attribution, monitors, reconcile, spend
from leadledger.runs import DEFAULT_AS_OF, HISTORY_START
from leadledger.schemas import (
    AD_CAMPAIGN_DAILY,
    LEAD_TOUCHES,
    LEADS,
    PROJECT_MAP,
    SPEND_FACTS,
)
from leadledger.sources.parquet import read_table, read_tables


def reconcile_by_cabinet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cabinet names whose all-time totals differ between the marts, and log the result."""
    return reconcile.check(
        reconcile.diff_by_cabinet_name(*build_marts_from_stored(spark, data_dir))
    ).mismatches


def reconcile_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dates and cabinet names whose totals differ between the marts."""
    return reconcile.diff_by_day_and_cabinet_name(
        *build_marts_from_stored(spark, data_dir)
    )


def grain_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the campaign-days where campaign, placement and criterion spend differ."""
    return spend.find_grain_mismatches(*read_tables(spark, data_dir, *SPEND_FACTS))


def ad_freshness(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Summarize the freshness of the stored ad spend."""
    return monitors.summarize_spend_freshness(
        read_table(spark, data_dir, AD_CAMPAIGN_DAILY), as_of
    )


def crm_freshness(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Summarize the freshness of the stored leads."""
    return monitors.summarize_lead_freshness(read_table(spark, data_dir, LEADS), as_of)


def attribution_freshness(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Return the attribution date range and the total, recent and unresolved lead counts."""
    return monitors.summarize_attribution(stored_attribution(spark, data_dir), as_of)


def leads_by_day(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Count attributed leads per day and cabinet name since the start of the month."""
    return monitors.summarize_daily_leads(
        stored_attribution(spark, data_dir), as_of.replace(day=1)
    )


def cabinet_recent_totals(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Return campaign mart totals for the last week by day and cabinet name."""
    return monitors.summarize_recent_totals(
        build_campaign_mart_from_stored(spark, data_dir), as_of
    )


def row_type_distribution(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF, days: int = 30
) -> DataFrame:
    """Summarize the criterion mart by row type over the last ``days`` days."""
    _, criterion_mart = build_marts_from_stored(
        spark, data_dir, since=as_of - timedelta(days=days)
    )
    return monitors.summarize_row_types(criterion_mart, as_of, days)


def latest_unresolved(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest ad leads with no matched campaign."""
    return monitors.get_latest_unresolved_leads(stored_attribution(spark, data_dir))


def missing_spend_days(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Return ranges of consecutive days for which a cabinet has no stored spend."""
    return alerts.find_spend_outages(
        read_table(spark, data_dir, AD_CAMPAIGN_DAILY), HISTORY_START, as_of
    )


def unresolved_share_alert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily share of ad leads with no matched campaign and flag spikes."""
    return alerts.compute_unresolved_share(stored_attribution(spark, data_dir))


def cost_gap_alert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute spend without criterion detail per cabinet-day and flag spikes."""
    return alerts.detect_cost_gap_spikes(cost_gap(spark, data_dir))


def missed_ad_leads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return leads that look like ad traffic but are excluded from attribution."""
    return attribution.find_missed_leads(
        *read_tables(spark, data_dir, LEADS, LEAD_TOUCHES)
    )


def unknown_campaign_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return campaign ids from lead tags missing from the dimension, flagging those with spend."""
    campaign_spend = read_table(spark, data_dir, AD_CAMPAIGN_DAILY)
    return attribution.find_unknown_campaigns(
        stored_attribution(spark, data_dir), campaign_spend
    )


def project_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize project key usage to identify unused, malformed and overly broad keys."""
    project_map = read_table(spark, data_dir, PROJECT_MAP)
    return attribution.summarize_project_key_usage(
        stored_attribution(spark, data_dir), project_map
    )


def lead_last_spend_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the last spend date and its cabinet for each matched lead's campaign."""
    campaign_spend = read_table(spark, data_dir, AD_CAMPAIGN_DAILY)
    return attribution.find_last_paid_day(
        stored_attribution(spark, data_dir), campaign_spend
    )
