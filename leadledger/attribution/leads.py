"""Single-touch attribution: assign each ad lead to one campaign, falling back to a cabinet."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, isnotnull, isnull, lit, when

from leadledger.attribution.projects import match_projects
from leadledger.attribution.status import classify_leads
from leadledger.attribution.touches import (
    select_best_touches,
    parse_tags,
    extract_campaign_ids,
)
from leadledger.functions.aggregates import maxima
from leadledger.functions.times import timestamp_ntz_literal
from leadledger.operators.joins import skew_join, broadcast_join
from leadledger.operators.sizes import repartition_small_input
from leadledger.rules import DEFAULT_RULES, NO_CAMPAIGN, Rules
from leadledger.schemas import ATTRIBUTED_LEADS, LEAD_TOUCHES

MATCHED = "matched_campaign"
CABINET_ONLY = "unresolved_campaign_cabinet_matched"
UNRESOLVED = "unresolved_campaign"

# The match method recorded in the audit table for each match status.
MATCH_METHODS = {
    MATCHED: "campaign_id_from_utm_tokens",
    CABINET_ONLY: "campaign_not_resolved / cabinet_by_project_key",
    UNRESOLVED: "campaign_not_resolved / cabinet_not_resolved",
}


def is_matched() -> Column:
    """Return whether an attributed lead was matched to a known campaign."""
    return col("match_status") == MATCHED


def deduplicate_cabinet_names(cabinets: DataFrame) -> DataFrame:
    """Return one name per cabinet, taking the lexicographic maximum if spellings differ."""
    return cabinets.groupBy("cabinet_id").agg(*maxima("cabinet_name"))


def join_best_touch(
    classified: DataFrame,
    touches: DataFrame,
    rules: Rules = DEFAULT_RULES,
    how: str = "inner",
) -> DataFrame:
    """Join the output of ``classify_leads`` to the parsed tags of each lead's best touch."""
    best_touches = parse_tags(
        repartition_small_input(select_best_touches(touches, rules)), rules
    )
    return classified.join(
        best_touches.withColumnRenamed("estate_buy_id", "buy_id"), "buy_id", how
    )


def resolve_campaigns(
    parsed_touches: DataFrame,
    campaigns: DataFrame,
    project_map: DataFrame,
    key_source: DataFrame | None = None,
) -> DataFrame:
    """Filter parsed touches to ad traffic and add campaign, cabinet, project and match status.

    The parsed campaign id takes precedence if it is in the campaign dictionary. Otherwise the
    cabinet comes from a matching project key, if any. ``key_source`` is passed to ``skew_join``.
    """
    campaign_lookup = campaigns.selectExpr(
        "campaign_id AS parsed_campaign_id",
        "campaign_id",
        "campaign_name",
        "cabinet_id",
    )
    candidates = parsed_touches.filter("is_candidate")
    joined = skew_join(
        candidates,
        campaign_lookup,
        ["parsed_campaign_id"],
        ["touch_id"],
        "left",
        key_source,
    )
    enriched = broadcast_join(
        joined, deduplicate_cabinet_names(project_map), ["cabinet_id"], ["touch_id"]
    )
    # Leads without a cabinet also have a null cabinet name, which triggers the fallback.
    matched = match_projects(
        enriched, project_map, {"fallback": isnull("cabinet_name")}
    )

    has_campaign = isnotnull("campaign_id")
    has_cabinet = isnotnull("fallback.cabinet_id")

    def choose_by_match(campaign: str, cabinet_only: str, unresolved: str) -> Column:
        return (
            when(has_campaign, campaign)
            .when(has_cabinet, cabinet_only)
            .otherwise(unresolved)
        )

    cabinet_name = coalesce("cabinet_name", "fallback.cabinet_name")
    return matched.withColumns(
        {
            "campaign_name": when(has_campaign, col("campaign_name")).otherwise(
                NO_CAMPAIGN
            ),
            "cabinet_id": coalesce("cabinet_id", "fallback.cabinet_id"),
            "cabinet_name": cabinet_name,
            "project_name": coalesce("project.project_name", cabinet_name),
            "match_status": choose_by_match(*MATCH_METHODS),
            "match_method": choose_by_match(*MATCH_METHODS.values()),
        }
    )


def attribute_leads(
    leads: DataFrame,
    touches: DataFrame,
    campaigns: DataFrame,
    project_map: DataFrame,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Return one attributed row per lead whose best touch is ad traffic.

    Deleted leads are included; leads without a creation time are not. The result has the audit
    table columns plus intermediate columns such as ``touch_id`` and ``project``. The tags on the
    lead record itself are never used.
    """
    classified = classify_leads(leads, rules, keep=("deal_date",))
    with_best_touch = join_best_touch(classified, touches, rules)
    return resolve_campaigns(
        with_best_touch, campaigns, project_map, extract_campaign_ids(touches)
    )


def build_audit_rows(attributed: DataFrame, loaded_at: datetime) -> DataFrame:
    """Add lineage columns to attributed leads and conform them to the audit table schema."""
    lineage = {
        "utm_source_table": lit(LEAD_TOUCHES.name),
        "loaded_at": timestamp_ntz_literal(loaded_at),
    }
    return ATTRIBUTED_LEADS.conform(attributed.withColumns(lineage))
