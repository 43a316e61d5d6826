"""Full rebuild of the audit table and both marts from the loaded tables."""

import hashlib
import logging
from dataclasses import replace
from datetime import date, datetime, timedelta
from functools import partial
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, struct, to_json, xxhash64

from leadledger.attribution.leads import attribute_leads, build_audit_rows
from leadledger.functions.times import timestamp_ntz_literal
from leadledger.marts.campaign import build_campaign_mart
from leadledger.marts.criterion import build_criterion_mart
from leadledger.marts.dashboard import register_report_view
from leadledger.operators.columns import evolve_schema
from leadledger.operators.merge import with_audit_timestamps
from leadledger.quality import reconcile
from leadledger.quality.monitors import summarize_attribution, summarize_daily_leads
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
from leadledger.session import run_concurrently
from leadledger.sources.warehouse import StagedWrite, Warehouse

log = logging.getLogger(__name__)

# A fully built campaign mart, hidden from readers until a criterion mart reconciles with it.
PENDING_CAMPAIGN_MART = replace(CAMPAIGN_MART, name="campaign_mart_pending")

RECENT_LEADS = "recent_attributed_leads"
MISMATCHES = "mart_mismatches"


def settings_digest(rules: Rules, listing: DataFrame) -> str:
    """Hash the rules and a manually maintained lookup table, ignoring row order."""
    row_hash = xxhash64(to_json(struct("*"))).cast("decimal(20,0)")
    (checksum,) = listing.agg(F.sum(row_hash)).first()
    return hashlib.sha256(f"{rules} {checksum}".encode()).hexdigest()


def rebuild_attribution(
    warehouse: Warehouse,
    project_map: DataFrame,
    run: LoadRun,
    rules: Rules = DEFAULT_RULES,
) -> dict[str, Any]:
    """Overwrite the audit table and return its summary, warning if it has no recent leads.

    Also publishes the last two weeks' leads by day and cabinet as ``recent_attributed_leads``.
    """
    leads, touches, campaigns = map(warehouse.read, (LEADS, LEAD_TOUCHES, CAMPAIGNS))
    attributed_df = attribute_leads(leads, touches, campaigns, project_map, rules)
    staged = warehouse.stage(
        ATTRIBUTED_LEADS, build_audit_rows(attributed_df, run.run_time)
    )

    audit_df = warehouse.read_staged(staged)
    recent_df = summarize_daily_leads(
        audit_df, since=run.target_date - timedelta(days=14)
    )
    digest, summary, staged_recent = run_concurrently(
        warehouse.spark,
        partial(settings_digest, rules, project_map),
        summarize_attribution(audit_df, run.target_date).first,
        partial(warehouse.stage, Table.like(RECENT_LEADS, recent_df), recent_df),
    )
    warehouse.publish(replace(staged, built_with=digest), staged_recent)
    log.info("%s: %s", ATTRIBUTED_LEADS.name, summary.asDict())
    if not summary.leads_last_14_days:
        log.warning("no lead was attributed in the 14 days up to %s", run.target_date)
    return summary.asDict()


def rebuild_campaign_mart(
    warehouse: Warehouse,
    cabinets: DataFrame,
    run: LoadRun,
    rules: Rules = DEFAULT_RULES,
    pending: bool = False,
) -> dict[str, Any]:
    """Create or replace the campaign mart, which also upgrades an outdated schema.

    With ``pending``, readers do not see it until ``rebuild_criterion_mart`` publishes both marts.
    """
    outdated_columns = _find_outdated_columns(warehouse)
    spend, attributed_df = map(warehouse.read, (AD_CAMPAIGN_DAILY, ATTRIBUTED_LEADS))
    mart_df = build_campaign_mart(spend, cabinets, attributed_df, rules)
    table = PENDING_CAMPAIGN_MART if pending else CAMPAIGN_MART
    digest, staged = run_concurrently(
        warehouse.spark,
        partial(settings_digest, rules, cabinets),
        partial(
            warehouse.stage,
            table,
            with_audit_timestamps(mart_df, run.run_time, "created_at"),
        ),
    )
    warehouse.publish(replace(staged, built_with=digest))
    return {"published_as": table.name, "upgraded_columns": outdated_columns}


def rebuild_criterion_mart(
    warehouse: Warehouse, rules: Rules = DEFAULT_RULES, pending: bool = False
) -> dict[str, Any]:
    """Overwrite the criterion mart and refresh its view if it reconciles with the campaign mart.

    With ``pending``, build it from the pending campaign mart and publish both together.
    """
    pending_writes = (
        [warehouse.stage_from(PENDING_CAMPAIGN_MART, CAMPAIGN_MART)] if pending else []
    )
    campaign_mart = warehouse.read(PENDING_CAMPAIGN_MART if pending else CAMPAIGN_MART)
    staged = stage_criterion_mart(
        warehouse, campaign_mart, warehouse.read(ATTRIBUTED_LEADS), rules
    )
    warehouse.publish(staged, *pending_writes)
    register_report_view(warehouse.read(CRITERION_MART), rules)
    return {"reconciled": True}


def stage_criterion_mart(
    warehouse: Warehouse,
    campaign_mart: DataFrame,
    attributed_df: DataFrame,
    rules: Rules,
    days: list[date] | None = None,
) -> StagedWrite:
    """Stage the criterion mart, optionally limited to ``days``, and reconcile the staged files.

    On a mismatch, all differences are published as ``mart_mismatches`` and the job fails. The next
    successful run clears that table.
    """
    criterion_spend = warehouse.read(AD_CRITERION_DAILY, days)
    mart_df = build_criterion_mart(criterion_spend, attributed_df, campaign_mart, rules)
    staged = warehouse.stage(CRITERION_MART, mart_df, days, is_gathered=True)
    result = reconcile.check(
        reconcile.diff_by_campaign_day(campaign_mart, warehouse.read_staged(staged))
    )
    mismatch_table = Table.like(MISMATCHES, result.mismatches)
    if not result.passed or warehouse.version(mismatch_table):
        warehouse.write(mismatch_table, result.mismatches)
    result.require_pass()
    return staged


def upgrade_campaign_mart(warehouse: Warehouse, run_time: datetime) -> list[str]:
    """Migrate the campaign mart to the current schema without rebuilding it.

    Returns the columns that were added or cast. Nothing is written if there are none.
    """
    outdated_columns = _find_outdated_columns(warehouse)
    if outdated_columns:
        defaults = {"lead": lit(0), "created_at": timestamp_ntz_literal(run_time)}
        snapshot = warehouse.snapshot()
        upgraded_df = evolve_schema(
            snapshot.read(CAMPAIGN_MART), CAMPAIGN_MART, defaults
        )
        table = replace(CAMPAIGN_MART, columns=dict(upgraded_df.dtypes))
        warehouse.publish(warehouse.stage(table, upgraded_df, read_from=snapshot))
        log.info("%s: upgraded %s", CAMPAIGN_MART.name, ", ".join(outdated_columns))
    return outdated_columns


def _find_outdated_columns(warehouse: Warehouse) -> list[str]:
    """Return campaign mart columns that are missing or have another type in the stored table."""
    stored_types = warehouse.tables().get(CAMPAIGN_MART.name, CAMPAIGN_MART).columns
    return [
        name
        for name, dtype in CAMPAIGN_MART.columns.items()
        if stored_types.get(name) != dtype
    ]
