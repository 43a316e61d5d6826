"""Predefined mart queries, computed from a directory of Parquet tables without publishing."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from leadledger.attribution.queries import stored_attribution
from leadledger.marts import campaign, criterion, dashboard
from leadledger.rules import DEFAULT_RULES, Rules
from leadledger.schemas import AD_CAMPAIGN_DAILY, AD_CRITERION_DAILY, CABINETS
from leadledger.sources.parquet import read_table, read_tables
from leadledger.sources.scratch import materialize

# Attributed lead columns required for the marts' names and measures.
_LEAD_COLUMNS = (
    "lead_date",
    "cabinet_id",
    "cabinet_name",
    "campaign_id",
    "campaign_name",
    "parsed_ad_group_id",
    "all_utm_text",
    "status_human",
    "status_norm",
    "is_target",
    "deal_id",
    "deal_sum",
)


def build_campaign_mart_from_stored(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the campaign mart from the stored tables as a single lazy plan."""
    return _build_campaign_mart(spark, data_dir, stored_attribution(spark, data_dir))


def build_marts_from_stored(
    spark: SparkSession, data_dir: str, since: date | None = None
) -> tuple[DataFrame, DataFrame]:
    """Build both marts from the stored tables, optionally from ``since`` on, running attribution once.

    The campaign mart is only used as the control here, so its ``LEAD_LABELS`` are left null.
    """
    leads = materialize(
        stored_attribution(spark, data_dir).select(*_LEAD_COLUMNS), "attributed"
    )
    unlabelled_leads = leads.withColumns(
        dict.fromkeys(campaign.LEAD_LABELS, lit(None).cast("string"))
    )
    date_filter = col("stat_date") >= since if since else lit(True)
    control = _build_campaign_mart(spark, data_dir, unlabelled_leads).filter(
        date_filter
    )
    detail = _read_criterion_fact(spark, data_dir).filter(date_filter)
    return control, criterion.build_criterion_mart(detail, leads, control).filter(
        date_filter
    )


def campaign_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the campaign mart's spend per campaign-day, with cabinet names."""
    return campaign.enrich_campaign_spend(
        *read_tables(spark, data_dir, AD_CAMPAIGN_DAILY, CABINETS)
    )


def campaign_leads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the campaign mart's leads, target leads and deals per campaign-day."""
    return campaign.aggregate_leads_by_campaign(stored_attribution(spark, data_dir))


def control_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the totals per campaign-day that the criterion mart must reconcile to."""
    return campaign.build_control_totals(
        build_campaign_mart_from_stored(spark, data_dir)
    )


def detail_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return criterion spend aggregated by campaign-day."""
    return criterion.aggregate_detail_by_campaign(_read_criterion_fact(spark, data_dir))


def criterion_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the criterion mart's detail spend, summed across devices."""
    return criterion.aggregate_spend_by_criterion(
        _read_criterion_fact(spark, data_dir), control_totals(spark, data_dir)
    )


def lead_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the criterion mart keys and route for each reportable ad lead."""
    routed = criterion.route_leads(stored_attribution(spark, data_dir))
    return routed.select(
        "buy_id",
        "stat_date",
        "cabinet_id",
        "campaign_id",
        "ad_group_id",
        "criterion_id",
        "route",
    )


def criterion_leads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the criterion mart's leads, closed deals and revenue per criterion-day."""
    return criterion.aggregate_leads_by_criterion(stored_attribution(spark, data_dir))


def criterion_service_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the criterion mart rows for leads without a recognised criterion or ad group."""
    groups = criterion.aggregate_detail_by_group(_read_criterion_fact(spark, data_dir))
    return criterion.build_unmatched_lead_rows(groups, criterion_leads(spark, data_dir))


def cost_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the criterion mart rows that balance detail spend against campaign spend."""
    return criterion.build_gap_rows(
        _read_criterion_fact(spark, data_dir), control_totals(spark, data_dir)
    )


def criterion_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full criterion mart without validating or publishing it."""
    return build_marts_from_stored(spark, data_dir)[1]


def criterion_report(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Register the dashboard report as the temporary view ``criterion_report`` and return it."""
    return dashboard.register_report_view(criterion_rows(spark, data_dir), rules)


def marketing_kpis(
    spark: SparkSession,
    data_dir: str,
    by: tuple[str, ...] = ("year_month", "cabinet_id"),
) -> DataFrame:
    """Return the fourteen dashboard metrics, grouped by month and cabinet by default."""
    return dashboard.compute_kpis(
        dashboard.report_rows(criterion_rows(spark, data_dir)), by
    )


def kpi_drilldown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all-time metrics at every level from the grand total down to the criterion."""
    return dashboard.build_drilldown(
        dashboard.report_rows(criterion_rows(spark, data_dir))
    )


def _read_criterion_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, AD_CRITERION_DAILY)


def _build_campaign_mart(
    spark: SparkSession, data_dir: str, attributed: DataFrame
) -> DataFrame:
    spend, cabinets = read_tables(spark, data_dir, AD_CAMPAIGN_DAILY, CABINETS)
    return campaign.build_campaign_mart(spend, cabinets, attributed)
