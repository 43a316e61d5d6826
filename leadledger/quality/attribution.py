"""Attribution audits: missed leads, conflicting project keys and changes caused by a load."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    desc,
    isnotnull,
    isnull,
    struct,
    when,
)

from leadledger.attribution.leads import CABINET_ONLY, is_matched
from leadledger.attribution.status import classify_leads, is_reportable
from leadledger.attribution.touches import (
    classify_touches,
    parse_tags,
    touch_ranking_columns,
)
from leadledger.functions.numbers import null_to_zero
from leadledger.functions.text import normalize_yo, lower_trim
from leadledger.functions.times import daily_window
from leadledger.operators.joins import skew_join
from leadledger.operators.ranking import first_per_key
from leadledger.rules import DEFAULT_RULES, Rules
from leadledger.sources.scratch import materialize


def find_missed_leads(
    leads: DataFrame, touches: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return unattributed leads that look like ad traffic, with the reason each was missed."""
    is_ad_source = col("utm_source_norm").isin(*rules.ad_sources).alias("from_platform")
    touch_summary = (
        parse_tags(classify_touches(touches, rules), rules)
        .groupBy(col("estate_buy_id").alias("buy_id"))
        .agg(
            count("*").alias("touches"),
            bool_or("is_candidate").alias("any_candidate"),
            F.max(struct(*touch_ranking_columns(), "is_candidate", is_ad_source)).alias(
                "best"
            ),
        )
    )
    reason = (
        when(col("best.is_candidate"), None)
        .when(col("any_candidate"), "hidden_by_other_touch")
        .when(col("best.from_platform"), "medium_not_listed")
        .when(lower_trim("utm_source").isin(*rules.ad_sources), "own_tags_only")
    )
    return (
        classify_leads(leads, rules, keep=("utm_source",))
        .join(touch_summary, "buy_id", "left")
        .withColumns({"reason": reason, "touches": null_to_zero("touches")})
        .select("buy_id", "lead_date", "is_target", "reason", "touches")
        .dropna(subset="reason")
    )


def summarize_project_key_usage(
    attributed_df: DataFrame, project_map: DataFrame
) -> DataFrame:
    """Report whether each project key is matchable, and count its matched and conflicting leads.

    A conflict is a lead whose matched campaign belongs to a different cabinet than the key.
    ``attributed_df`` must come from ``attribute_leads``, since the audit table omits the key.
    """
    key = col("project_key")
    grouped = project_map.filter(key.isNotNull()).groupBy(key)
    cabinet_counts = grouped.agg(count_distinct("cabinet_id").alias("map_cabinets"))
    count_exprs = {
        "won_leads": count("*"),
        "fallback_leads": count_if(col("match_status") == CABINET_ONLY),
        "conflict_leads": count_if(
            is_matched() & F.expr("cabinet_id <> project.cabinet_id")
        ),
    }
    lead_counts = attributed_df.groupBy(col("project.project_key").alias("winner")).agg(
        *(expr.alias(name) for name, expr in count_exprs.items())
    )
    # Use a null-safe join; otherwise Spark pushes down a null filter and searches all tags twice.
    return cabinet_counts.join(
        lead_counts, key.eqNullSafe(col("winner")), "left"
    ).select(
        key,
        "map_cabinets",
        (normalize_yo(lower_trim(key)) == key).alias("is_normalized"),
        *(null_to_zero(name).alias(name) for name in count_exprs),
    )


def find_unknown_campaigns(
    attributed_df: DataFrame, spend: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Summarize reportable leads for each tagged campaign ID that is missing from the dictionary.

    If ``has_spend`` is true, repairing the dictionary will resolve the leads. Otherwise, the ID is
    mistyped or belongs to an account that is not loaded.
    """
    unresolved_df = attributed_df.filter(
        ~is_matched() & is_reportable(rules) & isnotnull("parsed_campaign_id")
    )
    unknown_campaigns = unresolved_df.groupBy(
        col("parsed_campaign_id").alias("campaign_id")
    ).agg(
        count("*").alias("total_leads"),
        F.sum("is_target").alias("target_leads"),
        F.min("lead_date").alias("first_lead_date"),
        F.max("lead_date").alias("last_lead_date"),
    )
    campaigns_with_spend = spend.selectExpr(
        "campaign_id", "true AS has_spend"
    ).distinct()
    return unknown_campaigns.join(campaigns_with_spend, "campaign_id", "left").fillna(
        False
    )


def diff_attribution(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Return leads that differ, labeled 'added', 'dropped', 'moved' or 'status_changed'."""
    compare_columns = ("campaign_id", "cabinet_id", "status_norm")
    before_df = old_df.select("buy_id", struct(*compare_columns).alias("old"))
    after_df = new_df.select("buy_id", struct(*compare_columns).alias("new"))

    def has_changed(name: str) -> Column:
        return ~col(f"old.{name}").eqNullSafe(col(f"new.{name}"))

    change_type = (
        when(isnull("old"), "added")
        .when(isnull("new"), "dropped")
        .when(has_changed("campaign_id") | has_changed("cabinet_id"), "moved")
        .when(has_changed("status_norm"), "status_changed")
    )
    value_columns = (
        col(f"{side}.{x}").alias(f"{side}_{x}")
        for x in compare_columns
        for side in ("old", "new")
    )
    joined_df = before_df.join(after_df, "buy_id", "full")
    return joined_df.select(
        "buy_id", change_type.alias("finding"), *value_columns
    ).dropna(subset="finding")


def find_last_paid_day(
    attributed_df: DataFrame, spend: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Find the campaign's latest spend date on or before each matched, reportable lead's date.

    The as-of join runs on each campaign's distinct spend and lead dates rather than on individual
    leads, which avoids skew when one campaign has most of the leads.
    """
    matched_df = attributed_df.filter(is_matched() & is_reportable(rules))
    leads = materialize(
        matched_df.select("buy_id", "lead_date", "campaign_id", "cabinet_id"), "leads"
    )
    join_keys = ["campaign_id", "lead_date"]
    positive_spend = spend.filter(col("cost") > 0).withColumn(
        "lead_date", col("stat_date")
    )
    paid_days = first_per_key(
        positive_spend, join_keys, [desc("cost"), "cabinet_id"]
    ).select(*join_keys, struct("stat_date", "cabinet_id").alias("paid"))
    timeline_df = paid_days.unionByName(
        leads.select(join_keys).distinct(), allowMissingColumns=True
    )
    last_paid_df = (
        timeline_df.withColumn(
            "last_paid", F.max("paid").over(daily_window("lead_date", "campaign_id"))
        )
        .filter(isnull("paid"))
        .select(*join_keys, "last_paid")
    )
    return skew_join(leads, last_paid_df, join_keys, spread_by=["buy_id"]).select(
        *leads.columns,
        col("last_paid.stat_date").alias("spend_date"),
        col("last_paid.cabinet_id").alias("spend_cabinet_id"),
        datediff("lead_date", "last_paid.stat_date").alias("lag_days"),
    )
