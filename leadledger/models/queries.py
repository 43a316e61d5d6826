"""Entry points that run models on a directory of Parquet tables. Predictive models log metrics."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from leadledger.attribution.queries import stored_attribution
from leadledger.marts.queries import build_campaign_mart_from_stored
from leadledger.models.budget import compute_campaign_yields, reallocate_budgets
from leadledger.models.cabinet_suggestion import suggest_cabinets
from leadledger.models.click_rate import predict_click_rates
from leadledger.models.lead_quality import build_lead_features, score_leads
from leadledger.models.media_mix import compute_daily_demand, fit_media_mix
from leadledger.models.response import fit_spend_response, estimate_spend_elasticity
from leadledger.models.segments import build_placement_features, segment_placements
from leadledger.runs import DEFAULT_AS_OF, HISTORY_START
from leadledger.schemas import (
    AD_CAMPAIGN_DAILY,
    AD_CRITERION_DAILY,
    AD_PLACEMENT_DAILY,
    CAMPAIGN_DAY,
    LEAD_TOUCHES,
    LEADS,
    PROJECT_MAP,
)
from leadledger.sources.parquet import read_table, read_tables
from leadledger.sources.scratch import materialize

# Train/holdout split dates: models train on earlier rows and score the rest.
LEADS_SCORED_FROM = date(2026, 6, 1)
CLICKS_SCORED_FROM = date(2026, 7, 1)


def lead_quality_model(
    spark: SparkSession, data_dir: str, first_scored_day: date = LEADS_SCORED_FROM
) -> DataFrame:
    """Predict each recent lead's probability of becoming a target lead."""
    features = build_lead_features(*read_tables(spark, data_dir, LEADS, LEAD_TOUCHES))
    return score_leads(features, first_scored_day).predictions


def cabinet_suggestion_model(
    spark: SparkSession, data_dir: str, first_scored_day: date = LEADS_SCORED_FROM
) -> DataFrame:
    """Suggest a cabinet for each unresolved or recent ad lead."""
    return suggest_cabinets(
        stored_attribution(spark, data_dir), first_scored_day
    ).predictions


def click_rate_model(
    spark: SparkSession, data_dir: str, first_scored_day: date = CLICKS_SCORED_FROM
) -> DataFrame:
    """Predict CTR per criterion, device and day, starting from ``first_scored_day``."""
    criterion_daily = read_table(spark, data_dir, AD_CRITERION_DAILY)
    return predict_click_rates(criterion_daily, first_scored_day).predictions


def placement_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster sites and apps into four segments by CTR, CPC and bounce rate."""
    return segment_placements(
        build_placement_features(read_table(spark, data_dir, AD_PLACEMENT_DAILY))
    )


def spend_response_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the leads associated with each additional 1,000 of daily spend, per cabinet."""
    return fit_spend_response(build_campaign_mart_from_stored(spark, data_dir))


def media_mix_model(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Estimate incremental leads per campaign type, with adstock, saturation and unpaid demand."""
    crm_tables = read_tables(spark, data_dir, LEADS, LEAD_TOUCHES, PROJECT_MAP)
    demand = compute_daily_demand(stored_attribution(spark, data_dir), *crm_tables)
    spend = read_table(spark, data_dir, AD_CAMPAIGN_DAILY)
    return fit_media_mix(
        spend.filter(col("stat_date").between(HISTORY_START, as_of)), demand
    )


def budget_reallocation(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Propose next month's budget per campaign, within each cabinet's current total."""
    columns = (*CAMPAIGN_DAY, "campaign_name", "cost", "total_leads", "lead")
    mart = materialize(
        build_campaign_mart_from_stored(spark, data_dir).select(*columns),
        "campaign-days",
    )
    elasticity = estimate_spend_elasticity(mart)
    return reallocate_budgets(
        compute_campaign_yields(mart, as_of), elasticity.value
    ).withColumns(
        {
            "elasticity_basis": lit(elasticity.basis),
            "estimated_elasticity": lit(elasticity.estimate).cast("double"),
        }
    )
