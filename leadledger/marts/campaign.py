"""The campaign mart: spend, leads and deals by day, cabinet and campaign.

This is the control mart. Every spend row and every reportable attributed lead is counted exactly
once, and the criterion mart must reconcile to it.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    count,
    count_if,
    expr,
    lit,
    mode,
    struct,
    when,
)

from leadledger.attribution.leads import deduplicate_cabinet_names
from leadledger.attribution.status import has_deal_id, is_reportable
from leadledger.functions.aggregates import maxima, minima, sums_or_zero
from leadledger.functions.numbers import null_to_zero
from leadledger.operators.joins import broadcast_join
from leadledger.rules import (
    BLANK_CRITERION,
    BLANK_GROUP,
    DEFAULT_RULES,
    NO_CAMPAIGN,
    Rules,
)
from leadledger.schemas import CAMPAIGN_DAY, CAMPAIGN_MART, MONEY, SPEND_MEASURES

UNRESOLVED_ROW = "unresolved_yandex"

# The mart's columns, excluding the timestamp added on write.
MART_COLUMNS = tuple(name for name in CAMPAIGN_MART.columns if name != "created_at")

# Measures that must reconcile between the two marts.
CONTROL_MEASURES = (*SPEND_MEASURES, "total_leads", "target_leads")

# Placeholders for columns below the campaign grain.
_PLACEHOLDER_VALUES = {
    "placement": "",
    "device": "",
    "ad_group_id": "0",
    "ad_group_name": BLANK_GROUP,
    "criterion_id": "0",
    "criterion": BLANK_CRITERION,
}
_LEAD_MEASURES = ("total_leads", "lead", "total_deals", "total_deal_sum")

# Descriptive lead attributes reported on each row in addition to the status.
LEAD_LABELS = (
    "utm_source",
    "utm_medium",
    "project_name",
    "match_status",
    "match_method",
)


def aggregate_leads_by_campaign(
    attributed: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Aggregate reportable leads by day, cabinet and campaign, with a representative status.

    ``lead`` counts target leads. Any lead with a deal id counts as a deal, closed or not.
    """
    return (
        attributed.filter(is_reportable(rules))
        .groupBy(col("lead_date").alias("stat_date"), "cabinet_id", "campaign_id")
        .agg(
            *maxima("campaign_name", "cabinet_name"),
            count("*").alias("total_leads"),
            F.sum("is_target").alias("lead"),
            count_if(has_deal_id()).alias("total_deals"),
            F.sum("deal_sum").cast(MONEY).alias("total_deal_sum"),
            _representative_status(rules).alias("status_human"),
            *minima(*LEAD_LABELS),
        )
    )


def _representative_status(rules: Rules) -> Column:
    """Return the group's most advanced target status, falling back to its most frequent status."""
    status_rank = array_position(
        lit(list(reversed(rules.target_statuses))), col("status_norm")
    )
    top_status = F.max(when(status_rank > 0, struct(status_rank, "status_human")))[
        "status_human"
    ]
    return coalesce(top_status, mode("status_human", deterministic=True))


def enrich_campaign_spend(spend: DataFrame, cabinets: DataFrame) -> DataFrame:
    """Add cabinet names to the campaign fact, falling back to the id when the lookup has no name."""
    enriched = broadcast_join(
        spend,
        deduplicate_cabinet_names(cabinets),
        ["cabinet_id"],
        spread_by=CAMPAIGN_DAY,
    )
    return enriched.selectExpr(
        *CAMPAIGN_DAY,
        "campaign_name",
        "coalesce(cabinet_name, cabinet_id) AS cabinet_name",
        *(f"coalesce({name}, 0) AS {name}" for name in SPEND_MEASURES),
    )


def build_campaign_mart(
    spend: DataFrame,
    cabinets: DataFrame,
    attributed: DataFrame,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Build one row per campaign-day with spend or leads, preferring names from the spend side.

    Both sides have one row per join key, so the join has no hot keys. Spend keys are never null,
    so leads without a campaign or a cabinet produce separate rows.
    """
    lead_aliases = {name: f"lead_{name}" for name in ("campaign_name", "cabinet_name")}
    leads = aggregate_leads_by_campaign(attributed, rules).withColumnsRenamed(
        lead_aliases
    )
    joined = enrich_campaign_spend(spend, cabinets).join(
        leads, list(CAMPAIGN_DAY), "full"
    )
    filled = joined.withColumns(
        {
            "campaign_id": col("campaign_id").cast("string"),
            **{
                name: coalesce(name, lead_alias)
                for name, lead_alias in lead_aliases.items()
            },
            **{name: null_to_zero(name) for name in (*SPEND_MEASURES, *_LEAD_MEASURES)},
            **{name: lit(value) for name, value in _PLACEHOLDER_VALUES.items()},
        }
    )
    return filled.withColumn("row_type", _row_type()).selectExpr(*MART_COLUMNS)


def _row_type() -> Column:
    has_no_ad_activity = expr("impressions = 0 AND clicks = 0 AND cost = 0")
    is_paid = col("cost") > 0
    has_leads = col("total_leads") > 0
    return (
        when(col("campaign_name") == NO_CAMPAIGN, UNRESOLVED_ROW)
        .when(has_no_ad_activity & has_leads, "crm_leads_without_spend")
        .when(is_paid & has_leads, "paid_campaign_with_leads")
        .when(is_paid, "paid_campaign_no_leads")
        .otherwise("other")
    )


def align_to_criterion_mart(campaign_mart: DataFrame) -> DataFrame:
    """Match criterion mart conventions: fill null campaign ids with '0' and add ``target_leads``."""
    return campaign_mart.withColumns(
        {"campaign_id": coalesce("campaign_id", lit("0")), "target_leads": col("lead")}
    )


def campaign_name_aggregates() -> list[Column]:
    """Return aggregate expressions for the cabinet and campaign names in the criterion mart."""
    campaign_name = F.max(coalesce("campaign_name", lit(NO_CAMPAIGN)))
    return [*maxima("cabinet_name"), campaign_name.alias("campaign_name")]


def build_control_totals(campaign_mart: DataFrame) -> DataFrame:
    """Aggregate the names and totals per campaign-day that the criterion mart must reconcile to."""
    grouped = align_to_criterion_mart(campaign_mart).groupBy(*reversed(CAMPAIGN_DAY))
    return grouped.agg(
        *campaign_name_aggregates(), *sums_or_zero(*CONTROL_MEASURES)
    ).select(*CAMPAIGN_DAY, "cabinet_name", "campaign_name", *CONTROL_MEASURES)
