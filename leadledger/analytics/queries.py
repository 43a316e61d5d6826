"""Predefined marketing reports over a directory of Parquet tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from leadledger.analytics import buyers, funnels, keywords, paths, sketches, spend
from leadledger.attribution.queries import stored_attribution
from leadledger.functions.times import year_month
from leadledger.marts.queries import criterion_rows, build_campaign_mart_from_stored
from leadledger.schemas import (
    AD_CRITERION_DAILY,
    AD_PLACEMENT_DAILY,
    CRM_CONTACTS,
    LEAD_TOUCHES,
    LEADS,
)
from leadledger.sources.parquet import read_table, read_tables
from leadledger.sources.warehouse import create_scratch_warehouse


def campaign_rolling_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each campaign's rolling seven-day cost per lead and month-to-date spend."""
    return spend.compute_campaign_trends(
        build_campaign_mart_from_stored(spark, data_dir)
    )


def placement_cleanup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate placements per cabinet and flag paid, high-bounce placements for blocking."""
    return spend.evaluate_placements(read_table(spark, data_dir, AD_PLACEMENT_DAILY))


def device_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare device performance within each campaign."""
    return spend.compare_devices(read_table(spark, data_dir, AD_CRITERION_DAILY))


def top_wasted_criteria(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each cabinet's highest-cost criteria with no leads."""
    return spend.find_top_wasted_criteria(criterion_rows(spark, data_dir))


def keyword_word_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate spend and leads by cabinet and keyword token to identify negative keywords."""
    criterion_daily = read_table(spark, data_dir, AD_CRITERION_DAILY)
    return keywords.compute_word_performance(
        criterion_rows(spark, data_dir), criterion_daily
    )


def deal_definition_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down deal and revenue differences between the two marts by month and cabinet."""
    return funnels.compare_deal_definitions(stored_attribution(spark, data_dir))


def deal_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute time to close for each monthly cohort of ad leads."""
    return funnels.compute_time_to_close(stored_attribution(spark, data_dir))


def traffic_sources_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the monthly funnel of all leads by traffic source and medium."""
    return funnels.build_source_funnel(
        *read_tables(spark, data_dir, LEADS, LEAD_TOUCHES)
    )


def multi_touch_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute first-touch, last-touch and linear attribution per source and campaign."""
    return paths.compute_positional_attribution(_read_path_touches(spark, data_dir))


def markov_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute target leads to sources using Markov chain removal effects."""
    return paths.compute_markov_attribution(_read_path_touches(spark, data_dir))


def buyer_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster CRM contacts into buyers by shared phone numbers and email addresses."""
    return buyers.cluster_buyers(*read_tables(spark, data_dir, CRM_CONTACTS, LEADS))


def approx_campaign_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate monthly and overall distinct visitors per UTM campaign from stored sketches."""
    monthly = sketches.build_visitor_sketches(read_table(spark, data_dir, LEAD_TOUCHES))
    stored = create_scratch_warehouse(spark).write(sketches.MONTHLY_VISITORS, monthly)
    return sketches.estimate_reach(stored, year_month("month"), lit("all"))


def approx_cpc_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate cost-per-click quantiles per cabinet and device."""
    return sketches.estimate_cpc_quantiles(
        read_table(spark, data_dir, AD_CRITERION_DAILY)
    )


def approx_frequent_placements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the placements with the most campaign-days, as candidates for a shared blocklist."""
    return sketches.find_frequent_placements(
        read_table(spark, data_dir, AD_PLACEMENT_DAILY)
    )


def _read_path_touches(spark: SparkSession, data_dir: str) -> DataFrame:
    return paths.path_touches(*read_tables(spark, data_dir, LEADS, LEAD_TOUCHES))
