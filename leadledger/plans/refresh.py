"""Incremental refresh of the days affected by loads, avoiding a full rebuild.

Every derived row belongs to one day and depends only on that day's spend and leads. However, a
load can affect days outside its own window: an old lead may change status, gain a higher-ranked
touch, or reference a campaign that was only just added to the dictionary.

Changes to the manually maintained lookup tables or the rules can affect any day, so they require a
full rebuild.
"""

import logging
from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, lit, struct, to_date, xxhash64

from leadledger.attribution.leads import attribute_leads, build_audit_rows
from leadledger.crm.extract import LEAD_TIMESTAMP_COLUMNS, TOUCH_TIMESTAMP_COLUMNS
from leadledger.errors import ChangedSettingsError
from leadledger.functions.times import timestamp_ntz_literal
from leadledger.functions.utm import TAGS
from leadledger.marts.campaign import build_campaign_mart
from leadledger.marts.dashboard import register_report_view
from leadledger.operators.joins import skew_join, union_by_name
from leadledger.operators.merge import with_audit_timestamps
from leadledger.plans.rebuild import (
    settings_digest,
    stage_criterion_mart,
    upgrade_campaign_mart,
)
from leadledger.rules import DEFAULT_RULES, Rules
from leadledger.runs import LoadRun
from leadledger.schemas import (
    AD_CAMPAIGN_DAILY,
    AD_CRITERION_DAILY,
    ATTRIBUTED_LEADS,
    CAMPAIGN_MART,
    CAMPAIGNS,
    CRITERION_MART,
    LEAD_TOUCHES,
    LEADS,
    Table,
)
from leadledger.sources.partitions import in_partitions, collect_partition_values
from leadledger.sources.scratch import materialize
from leadledger.sources.warehouse import Snapshot, Warehouse

log = logging.getLogger(__name__)

# Lead and touch columns used by attribution.
_LEAD_COLUMNS = (
    *LEAD_TIMESTAMP_COLUMNS,
    "updated_at",
    "status_name",
    "custom_status_name",
    "deal_id",
    "deal_sum",
)
_TOUCH_COLUMNS = ("estate_buy_id", *TOUCH_TIMESTAMP_COLUMNS, *TAGS)


def refresh_marts(
    warehouse: Warehouse,
    cabinets: DataFrame,
    project_map: DataFrame,
    run: LoadRun,
    rules: Rules = DEFAULT_RULES,
) -> list[date]:
    """Apply all loads since the last build to the derived tables and return the refreshed days.

    The audit table, the campaign mart and the criterion mart (if it exists) are rewritten for the
    affected days, including days that are now empty, and published together. Fails without making
    changes if the other days were built with different rules or lookup tables.
    """
    previous = _get_last_build_snapshot(warehouse)
    current = warehouse.snapshot()
    audit_digests = previous.built_with(ATTRIBUTED_LEADS), current.built_with(
        ATTRIBUTED_LEADS
    )
    if current.version(CAMPAIGN_MART) and (
        set(audit_digests) != {settings_digest(rules, project_map)}
        or current.built_with(CAMPAIGN_MART) != settings_digest(rules, cabinets)
    ):
        raise ChangedSettingsError(
            "the marts were built with other rules or lists; rebuild them"
        )
    days = find_affected_days(previous, current, run.run_time)
    log.info("refreshing %d days", len(days))
    if not days:
        return days

    leads, touches = read_leads_for_days(current, days)
    attributed_df = attribute_leads(
        leads, touches, current.read(CAMPAIGNS), project_map, rules
    )
    staged_audit = warehouse.stage(
        ATTRIBUTED_LEADS, build_audit_rows(attributed_df, run.run_time), days, current
    )

    upgrade_campaign_mart(warehouse, run.run_time)
    attributed_df = warehouse.read_staged(staged_audit)
    mart_df = build_campaign_mart(
        warehouse.read(AD_CAMPAIGN_DAILY, days), cabinets, attributed_df, rules
    )
    staged_campaign = warehouse.stage(
        CAMPAIGN_MART, with_audit_timestamps(mart_df, run.run_time, "created_at"), days
    )
    if warehouse.version(CRITERION_MART):
        campaign_mart = warehouse.read_staged(staged_campaign)
        staged_criterion = stage_criterion_mart(
            warehouse, campaign_mart, attributed_df, rules, days
        )
        warehouse.publish(staged_audit, staged_campaign, staged_criterion)
        register_report_view(warehouse.read(CRITERION_MART), rules)
    else:
        warehouse.publish(staged_audit, staged_campaign)
    return days


def read_leads_for_days(
    snapshot: Snapshot, days: list[date]
) -> tuple[DataFrame, DataFrame]:
    """Read leads created on ``days`` and their touches, with only the columns attribution needs."""
    dated_df = snapshot.read(LEADS).withColumn("lead_date", to_date("created_at"))
    affected_df = dated_df.filter(in_partitions(ATTRIBUTED_LEADS, days))
    leads = materialize(
        affected_df.select(*LEADS.key, *_LEAD_COLUMNS, "deal_date"), "affected-leads"
    )
    touches = snapshot.read(LEAD_TOUCHES).select(*LEAD_TOUCHES.key, *_TOUCH_COLUMNS)
    matched_touches = skew_join(
        touches, leads.select(*LEADS.key), LEADS.key, LEAD_TOUCHES.key, "left_semi"
    )
    return leads, materialize(matched_touches, "affected-touches")


def find_affected_days(
    before: Snapshot, after: Snapshot, run_time: datetime
) -> list[date]:
    """Return the days whose derived rows may differ between two snapshots of the loaded tables.

    Avoids full table comparisons: replaced spend partitions come from the commit log, and other
    changes are found among the rows updated since the audit table in ``before`` was built.
    """
    audit_df = before.read(ATTRIBUTED_LEADS)
    built_at = audit_df.agg(F.max("loaded_at")).first()[0]
    is_updated = (
        col("updated_at") >= timestamp_ntz_literal(min(built_at, run_time))
        if built_at
        else lit(True)
    )

    def get_changed_rows(table: Table, *columns: str) -> DataFrame:
        """Return the old and new versions of each updated row that differs in ``columns``."""
        updated_df = after.read(table).filter(is_updated)
        previous_df = before.read(table).join(updated_df, list(table.key), "left_semi")
        versions = (
            union_by_name([updated_df, previous_df])
            .groupBy(*table.key, *columns)
            .count()
        )
        return versions.filter(col("count") == 1)

    lead_ids = (
        get_changed_rows(LEAD_TOUCHES, *_TOUCH_COLUMNS)
        .select("estate_buy_id")
        .distinct()
    )
    leads_with_changed_touches = after.read(LEADS).join(
        lead_ids, "estate_buy_id", "left_semi"
    )
    affected_leads = union_by_name(
        [get_changed_rows(LEADS, *_LEAD_COLUMNS), leads_with_changed_touches]
    )
    lead_dates = affected_leads.selectExpr("to_date(created_at) AS stat_date")

    changed_campaigns = get_changed_rows(CAMPAIGNS, "campaign_name", "cabinet_id")
    campaign_ids = changed_campaigns.selectExpr("campaign_id AS parsed_campaign_id")
    campaign_dates = audit_df.selectExpr(
        "parsed_campaign_id", "lead_date AS stat_date"
    ).distinct()
    affected_dfs = [
        lead_dates,
        campaign_dates.join(campaign_ids, "parsed_campaign_id", "left_semi"),
    ]

    replaced_days: set[date] = set()
    for fact in (AD_CAMPAIGN_DAILY, AD_CRITERION_DAILY):
        partitions = after.replaced_since(before, fact)
        if partitions is None:
            affected_dfs += [before.read(fact), after.read(fact)]
        else:
            replaced_days.update(map(date.fromisoformat, partitions))
    changed_days = collect_partition_values(
        union_by_name(df.select("stat_date") for df in affected_dfs), "stat_date"
    )
    return sorted(replaced_days.union(changed_days))


def mark_changed(new_df: DataFrame, old_df: DataFrame) -> DataFrame:
    """Add ``is_changed``, true for rows with no identical row in ``old_df`` (null-safe).

    The join sorts by row hash, so full rows are compared only when their hashes match.
    """
    join_keys = xxhash64(*new_df.columns).alias("row_hash"), struct(
        *new_df.columns
    ).alias("row")
    old_keyed_df = old_df.select(*join_keys, lit(True).alias("was_there"))
    joined_df = new_df.select(*join_keys).join(
        old_keyed_df, ["row_hash", "row"], "left"
    )
    return joined_df.select("row.*", isnull("was_there").alias("is_changed"))


def _get_last_build_snapshot(warehouse: Warehouse) -> Snapshot:
    """Return the snapshot as of the older mart's attribution build (empty if no marts exist)."""
    versions = filter(None, map(warehouse.version, (CAMPAIGN_MART, CRITERION_MART)))
    older_mart_snapshot = warehouse.snapshot(min(versions, default=0))
    return warehouse.snapshot(older_mart_snapshot.version(ATTRIBUTED_LEADS))
