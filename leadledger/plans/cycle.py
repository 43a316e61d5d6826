"""The nightly cycle: two loads, then attribution, the campaign mart and the criterion mart.

Each job starts only when its inputs are published, and each publishes atomically. To recover an
interrupted cycle, rerun it with the same ``LoadRun``. Scheduling is left to the cluster's
scheduler.
"""

from functools import partial
from typing import Any

from leadledger.plans.ad_load import load_ad_reports
from leadledger.plans.crm_sync import build_crm_feeds, sync_feeds
from leadledger.plans.journal import Journal
from leadledger.plans.rebuild import (
    PENDING_CAMPAIGN_MART,
    rebuild_attribution,
    rebuild_campaign_mart,
    rebuild_criterion_mart,
)
from leadledger.plans.refresh import refresh_marts
from leadledger.rules import DEFAULT_RULES, Rules
from leadledger.runs import LoadRun
from leadledger.schemas import (
    AD_CAMPAIGN_DAILY,
    AD_CRITERION_DAILY,
    ATTRIBUTED_LEADS,
    CAMPAIGNS,
    CRITERION_MART,
    LEAD_TOUCHES,
    LEADS,
    LOADED_TABLES,
)
from leadledger.session import run_concurrently
from leadledger.sources.inputs import Inputs
from leadledger.sources.warehouse import Warehouse


def run_cycle(
    warehouse: Warehouse,
    inputs: Inputs,
    run: LoadRun,
    rules: Rules = DEFAULT_RULES,
    strict: bool = False,
    resume: bool = True,
    incremental: bool = False,
) -> dict[str, str]:
    """Run the five jobs and return the outcome of each.

    With ``resume``, a job that has succeeded for this run is skipped, unless one of its input
    tables has changed since. With ``strict``, missing reports and null keys fail the cycle. With
    ``incremental``, one job refreshes the affected days of existing marts instead of the three
    rebuilds; it fails if the rules or a manually maintained list changed since the last rebuild.
    """
    inputs.check()
    journal = Journal(warehouse, run, resume)

    def load_ads() -> dict[str, Any]:
        sources = inputs.reports(run), inputs.cabinets()
        return load_ad_reports(warehouse, *sources, run, strict, inputs.accounts())

    def sync_crm() -> dict[str, Any]:
        return sync_feeds(
            warehouse, build_crm_feeds(*inputs.crm_rows(run), run, rules), run, strict
        )

    run_concurrently(
        warehouse.spark,
        partial(journal.perform, "load_ads", load_ads),
        partial(journal.perform, "sync_crm", sync_crm),
    )
    cabinets = inputs.cabinets()
    project_map = inputs.project_map()
    if incremental and warehouse.version(CRITERION_MART):
        refresh = partial(refresh_marts, warehouse, cabinets, project_map, run, rules)
        journal.perform("refresh_marts", refresh, reads=LOADED_TABLES)
        return journal.outcomes

    journal.perform(
        "attribute_leads",
        partial(rebuild_attribution, warehouse, project_map, run, rules),
        reads=(LEADS, LEAD_TOUCHES, CAMPAIGNS),
    )
    journal.perform(
        "campaign_mart",
        partial(rebuild_campaign_mart, warehouse, cabinets, run, rules, pending=True),
        reads=(AD_CAMPAIGN_DAILY, ATTRIBUTED_LEADS),
    )
    journal.perform(
        "criterion_mart",
        partial(rebuild_criterion_mart, warehouse, rules, pending=True),
        reads=(AD_CRITERION_DAILY, ATTRIBUTED_LEADS, PENDING_CAMPAIGN_MART),
    )
    return journal.outcomes
