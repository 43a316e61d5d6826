"""The CRM sync: validate the extracts, then upsert leads and touches in one commit."""

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import partial
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnull, lit, struct, when

from leadledger.crm.checks import (
    NUMERIC_ID_COLUMNS,
    find_int64_overflows,
    compute_key_stats,
    profile_nulls,
)
from leadledger.crm.extract import (
    ROW_WEIGHT_COLUMN,
    get_referenced_contacts,
    extract_changed_buys,
    extract_changed_touches,
    get_latest_leads,
    get_latest_touches,
    with_contact_counts,
)
from leadledger.errors import NullKeyError
from leadledger.operators.columns import compare_columns, nan_to_null, require_columns
from leadledger.operators.merge import with_audit_timestamps, upsert_rows
from leadledger.rules import DEFAULT_RULES, Rules
from leadledger.runs import LoadRun
from leadledger.schemas import LEAD_TOUCHES, LEADS, Table
from leadledger.session import run_concurrently
from leadledger.sources.partitions import id_range_start, collect_partition_values
from leadledger.sources.scratch import materialize
from leadledger.sources.warehouse import StagedWrite, Warehouse

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Feed:
    """A source extract and its target ``table``.

    ``complete`` turns the extract into two DataFrames: one deduplicated to a full row per non-null
    key, and one with all incoming rows, weighted by ``ROW_WEIGHT_COLUMN``, for the quality checks.
    """

    table: Table
    extract: DataFrame
    complete: Callable[[DataFrame], tuple[DataFrame, DataFrame]]


def build_lead_feed(
    buys: DataFrame, contacts: DataFrame, run: LoadRun, rules: Rules = DEFAULT_RULES
) -> Feed:
    """Build the feed of leads created or changed in the run's window, counted per contact card."""

    def prepare(extract: DataFrame) -> tuple[DataFrame, DataFrame]:
        contact_cards = materialize(
            get_referenced_contacts(extract, contacts), "contact-cards"
        )
        return get_latest_leads(extract, contact_cards), with_contact_counts(
            extract, contact_cards
        )

    return Feed(LEADS, extract_changed_buys(buys, run, rules), prepare)


def build_touch_feed(utm: DataFrame, run: LoadRun) -> Feed:
    """Build the feed of touches created or changed in the run's window."""

    def prepare(extract: DataFrame) -> tuple[DataFrame, DataFrame]:
        return get_latest_touches(extract), extract.withColumn(
            ROW_WEIGHT_COLUMN, lit(1)
        )

    return Feed(LEAD_TOUCHES, extract_changed_touches(utm, run), prepare)


def build_crm_feeds(
    buys: DataFrame,
    contacts: DataFrame,
    utm: DataFrame,
    run: LoadRun,
    rules: Rules = DEFAULT_RULES,
) -> list[Feed]:
    """Build the lead and touch feeds for a run."""
    return [build_lead_feed(buys, contacts, run, rules), build_touch_feed(utm, run)]


def sync_feeds(
    warehouse: Warehouse,
    feeds: Sequence[Feed],
    run: LoadRun,
    strict: bool = False,
    profile: bool = True,
) -> dict[str, Any]:
    """Upsert all feeds in one commit and return a validation report for each table's extract.

    Only the id ranges that have incoming rows are rewritten.

    Rows with a null key go to ``<table>_null_keys``; with ``strict`` they fail the job before the
    warehouse is written to. With ``profile``, null counts and overflowing ids go to
    ``<table>_null_profile`` and ``<table>_overflows``. In these tables a sync overwrites earlier
    results with the same ``window_start``. An empty extract is a no-op, except that it creates the
    target table if it is missing.
    """
    syncs = run_concurrently(
        warehouse.spark, *(partial(_FeedSync, warehouse, feed, run) for feed in feeds)
    )
    for sync in syncs:
        log.info("%s: %s", sync.target.name, sync.report)
        if strict and not sync.report["passed"]:
            raise NullKeyError(
                f"{sync.report['null_keys']} rows for {sync.target.name} have no key"
            )
    pending = [
        x for x in syncs if x.report["row_count"] or not warehouse.version(x.target)
    ]

    def upsert() -> None:
        warehouse.publish(
            *run_concurrently(warehouse.spark, *(sync.stage for sync in pending))
        )

    def publish_findings(name: str, df: DataFrame) -> None:
        dated = df.withColumn("window_start", lit(run.first_day))
        table = Table.like(name, dated, partition="window_start")
        warehouse.publish(warehouse.stage(table, dated, [run.first_day]))

    # Publish findings separately, so they are available to diagnose a failed upsert.
    tasks = (
        partial(publish_findings, *item)
        for sync in pending
        for item in sync.findings(profile).items()
    )
    run_concurrently(warehouse.spark, upsert, *tasks)
    return {sync.target.name: sync.report for sync in syncs}


class _FeedSync:
    """Reads one feed from its source once and conforms it to the target table's actual schema."""

    def __init__(self, warehouse: Warehouse, feed: Feed, run: LoadRun) -> None:
        self._warehouse = warehouse
        self._stored = warehouse.snapshot()
        self.target = replace(
            feed.table, columns=dict(self._stored.read(feed.table, []).dtypes)
        )
        (self._key,) = self.target.key
        require_columns(self.target.name, self.target.columns, [self._key])
        require_columns(
            f"the extract for {self.target.name}", feed.extract.columns, [self._key]
        )

        self._extract = materialize(nan_to_null(feed.extract), "extract")
        latest, self._counted = feed.complete(self._extract)
        incoming = with_audit_timestamps(latest, run.run_time, "updated_at")
        column_diff = compare_columns(incoming.columns, list(self.target.columns))
        shared_schema = replace(
            self.target, columns=self.target.pick(*column_diff.shared)
        )
        self._incoming = shared_schema.conform(incoming)
        self.report = {
            **compute_key_stats(self._counted, self._key, ROW_WEIGHT_COLUMN)
            .first()
            .asDict(),
            "dropped_columns": column_diff.dropped,
            "unsupplied_columns": column_diff.unsupplied,
        }

    def stage(self) -> StagedWrite:
        """Stage the upsert, rewriting only the id ranges that have incoming rows."""
        id_ranges = collect_partition_values(self._extract, id_range_start(self._key))
        existing = self._stored.read(self.target, id_ranges)
        merged = upsert_rows(existing, self._incoming, self.target.key, self._extract)
        return self._warehouse.stage(self.target, merged, id_ranges, self._stored)

    def findings(self, profile: bool) -> dict[str, DataFrame]:
        """Return the extract's null-key rows and, if requested, its profiles, by table name."""
        results = {"null_keys": self._extract.filter(isnull(self._key))}
        if profile:
            results["null_profile"] = profile_nulls(self._counted, ROW_WEIGHT_COLUMN)
            if candidate_cols := self._may_overflow():
                results["overflows"] = find_int64_overflows(
                    self._extract, candidate_cols
                )
        return {f"{self.target.name}_{name}": df for name, df in results.items()}

    def _may_overflow(self) -> list[str]:
        """Return the columns treated as 64-bit ids whose source type could overflow a bigint."""
        return [
            name
            for name, dtype in self._extract.dtypes
            if dtype != "bigint"
            and (
                name in NUMERIC_ID_COLUMNS or self.target.columns.get(name) == "bigint"
            )
        ]


def classify_row_changes(feed: Feed, before: DataFrame, after: DataFrame) -> DataFrame:
    """Label each row after a sync as 'inserted', 'changed', 'refreshed' (same values) or 'kept'.

    Only the rows that were in the feed are compared with their previous state.
    """
    (key,) = feed.table.key
    content = struct(*(name for name in after.columns if name != "updated_at"))
    loaded_keys = feed.extract.select(key).distinct()
    current, previous = (
        df.join(loaded_keys, key, "left_semi").select(key, content.alias(name))
        for df, name in ((after, "now"), (before, "earlier"))
    )
    outcome = (
        when(isnull("earlier"), "inserted")
        .when(col("now") == col("earlier"), "refreshed")
        .otherwise("changed")
    )
    outcomes = current.join(previous, key, "left").select(key, outcome.alias("outcome"))
    return after.join(outcomes, key, "left").selectExpr(
        f"{key} AS row_id", "coalesce(outcome, 'kept') AS outcome", "updated_at"
    )
