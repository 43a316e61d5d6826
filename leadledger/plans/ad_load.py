"""Load landed ad reports into the three spend fact tables and the campaign dictionary."""

import logging
from collections.abc import Sequence
from datetime import date, datetime
from functools import partial
from typing import Any

from pyspark.sql import DataFrame

from leadledger.ads.dictionary import (
    entries_from_reports,
    entries_from_spend,
    upsert_campaign_dictionary,
)
from leadledger.ads.facts import build_fact_rows
from leadledger.ads.reports import (
    CAMPAIGN_REPORT,
    REPORT_KINDS,
    ReportKind,
    distinct_files,
    get_rejected_records,
)
from leadledger.ads.slices import (
    select_latest_complete_files,
    build_expected_slices,
    filter_to_run_window,
    get_known_cabinets,
    get_slice_status,
    unloaded_slices,
)
from leadledger.errors import IncompleteLoadError
from leadledger.operators.merge import replace_slices
from leadledger.runs import LoadRun
from leadledger.schemas import AD_CAMPAIGN_DAILY, AD_REPORTS, CAMPAIGNS, Table
from leadledger.session import run_concurrently
from leadledger.sources.partitions import collect_partition_values
from leadledger.sources.scratch import materialize
from leadledger.sources.warehouse import StagedWrite, Warehouse

log = logging.getLogger(__name__)

REPORT_REJECTS = Table(
    "report_rejects",
    {
        "file_id": "bigint",
        "line_no": "int",
        **AD_REPORTS.pick("cabinet_id", "report_kind", "report_date"),
        "line": "string",
        "reason": "string",
    },
    key=("file_id", "line_no"),
    partition="report_date",
)
UNLOADED_SLICES = Table(
    "unloaded_slices",
    {
        **AD_REPORTS.pick("cabinet_id", "report_date"),
        "fetches": "bigint",
        "reason": "string",
    },
    key=("cabinet_id", "report_date"),
    partition="report_date",
)


def stage_slices(
    warehouse: Warehouse,
    fact: Table,
    incoming: DataFrame,
    slices: DataFrame,
    days: Sequence[date],
) -> StagedWrite:
    """Stage a rewrite of a fact table's given days, replacing ``slices`` with ``incoming``."""
    slice_keys = slices.selectExpr("report_date AS stat_date", "cabinet_id")
    snapshot = warehouse.snapshot()
    merged = replace_slices(snapshot.read(fact, days), incoming, slice_keys, fact.key)
    return warehouse.stage(fact, merged, days, snapshot)


def _stage_dictionary_entries(
    warehouse: Warehouse, entries: DataFrame, run_time: datetime
) -> StagedWrite:
    snapshot = warehouse.snapshot()
    merged = upsert_campaign_dictionary(snapshot.read(CAMPAIGNS), entries, run_time)
    return warehouse.stage(CAMPAIGNS, merged, read_from=snapshot)


class AdLoad:
    """Stages the writes of one load. Fetches are selected once, so all tables use the same ones."""

    def __init__(self, warehouse: Warehouse, reports: DataFrame, run: LoadRun) -> None:
        self._warehouse, self._run = warehouse, run
        self._reports = filter_to_run_window(reports, run)
        self._files, self._slices = run_concurrently(
            warehouse.spark,
            partial(distinct_files, self._reports),
            partial(materialize, get_slice_status(self._reports), "slices"),
        )
        self._complete = self._slices.filter("is_complete")
        self.days = collect_partition_values(self._complete, "report_date")

    def stage_fact(self, kind: ReportKind) -> StagedWrite:
        """Replace every complete slice in one fact table, rewriting only the affected days."""
        incoming = build_fact_rows(
            select_latest_complete_files(self._files, self._slices, kind),
            kind,
            self._run.run_time,
        )
        return stage_slices(
            self._warehouse, kind.fact, incoming, self._complete, self.days
        )

    def stage_dictionary(self) -> StagedWrite:
        """Upsert the campaigns referenced by the complete slices."""
        entries = entries_from_reports(
            select_latest_complete_files(self._files, self._slices, CAMPAIGN_REPORT)
        )
        return _stage_dictionary_entries(self._warehouse, entries, self._run.run_time)

    def stage_rejects(self) -> StagedWrite:
        """Overwrite the run window's quarantine of unreadable files and lines."""
        return self._warehouse.stage(
            REPORT_REJECTS, get_rejected_records(self._reports), self._run.days
        )

    def stage_unloaded(self, cabinets: DataFrame) -> StagedWrite:
        """Overwrite the run window's list of the cabinets' slices that have no complete fetch."""
        run = self._run
        expected = build_expected_slices(cabinets, run.first_day, run.target_date)
        unloaded = unloaded_slices(expected, self._slices)
        return self._warehouse.stage(UNLOADED_SLICES, unloaded, run.days)


def load_ad_reports(
    warehouse: Warehouse,
    reports: DataFrame,
    cabinets: DataFrame,
    run: LoadRun,
    strict: bool = False,
    accounts: DataFrame | None = None,
) -> dict[str, Any]:
    """Load the reports in the run's window and return a summary.

    All tables are published atomically, so a slice is replaced in all three fact tables or in none,
    and a retry starts from the same state. Slices without a complete fetch keep their existing
    spend and are listed in the ``unloaded_slices`` table. With ``strict`` they fail the job, after
    the complete ones are published. Slices are expected for the cabinets in ``accounts`` or, if it
    is omitted, for every cabinet in ``cabinets`` or ``reports``.
    """
    load = AdLoad(warehouse, reports, run)
    expected_cabinets = (
        get_known_cabinets(cabinets, reports) if accounts is None else accounts
    )
    unloaded_write, *other_writes = run_concurrently(
        warehouse.spark,
        partial(load.stage_unloaded, expected_cabinets),
        *(partial(load.stage_fact, kind) for kind in REPORT_KINDS),
        load.stage_dictionary,
        load.stage_rejects,
    )
    warehouse.publish(unloaded_write, *other_writes)
    num_missing = warehouse.read_staged(unloaded_write).count()
    if num_missing:
        message = f"{num_missing} expected cabinet-days were not loaded; see {UNLOADED_SLICES.name}"
        if strict:
            raise IncompleteLoadError(message)
        log.warning(message)
    return {"days_rewritten": len(load.days), "unloaded_slices": num_missing}


def repair_dictionary(warehouse: Warehouse, run_time: datetime) -> DataFrame:
    """Upsert dictionary entries from stored spend, and return the published dictionary."""
    entries = entries_from_spend(warehouse.read(AD_CAMPAIGN_DAILY))
    warehouse.publish(_stage_dictionary_entries(warehouse, entries, run_time))
    return warehouse.read(CAMPAIGNS)
