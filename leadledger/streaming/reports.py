"""Streaming ingestion of report files."""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, lit
from pyspark.sql.streaming import DataStreamWriter

from leadledger.ads.facts import build_fact_rows
from leadledger.ads.reports import (
    REPORT_KINDS,
    ReportKind,
    distinct_files,
    get_rejected_records,
)
from leadledger.ads.slices import (
    SLICE_KEY,
    select_latest_complete_files,
    get_slice_status,
)
from leadledger.functions.aggregates import sums_or_zero
from leadledger.operators.joins import broadcast_join, union_by_name
from leadledger.operators.merge import upsert_rows
from leadledger.plans.ad_load import REPORT_REJECTS, stage_slices
from leadledger.schemas import (
    AD_REPORTS,
    CABINET_DAY,
    SPEND_MEASURES,
    TIMESTAMP_NTZ,
    Table,
)
from leadledger.session import run_concurrently
from leadledger.sources.partitions import collect_partition_values
from leadledger.sources.scratch import materialize
from leadledger.sources.warehouse import StagedWrite, Warehouse
from leadledger.streaming.batches import create_warehouse_writer

# Retains all files: a late malformed file invalidates its fetch, forcing fallback to an older one.
REPORT_INBOX = Table(
    "report_inbox", AD_REPORTS.columns, AD_REPORTS.key, partition="report_date"
)

STREAMED_SLICES = Table(
    "streamed_slices",
    {
        **AD_REPORTS.pick(*SLICE_KEY),
        "fetches": "bigint",
        "complete_fetches": "bigint",
        "is_complete": "boolean",
        "chosen_fetched_at": TIMESTAMP_NTZ,
    },
    key=SLICE_KEY,
    partition="report_date",
)


def report_ingest(
    warehouse: Warehouse, reports: DataFrame, run_time: datetime
) -> DataStreamWriter:
    """Update the three spend fact tables with the latest complete fetch of each streamed slice.

    New files are appended to the inbox. Only the affected slices are re-evaluated, and only their
    date partitions are rewritten. A slice whose only complete fetch is invalidated has its rows
    deleted; one that never had a complete fetch is left unchanged.
    """

    def stage_batch(batch_df: DataFrame) -> list[StagedWrite]:
        inbox = warehouse.read(
            REPORT_INBOX, collect_partition_values(batch_df, "report_date")
        )
        new_keys = (
            batch_df.select("file_id", *SLICE_KEY)
            .distinct()
            .join(inbox, "file_id", "left_anti")
        )
        new_keys = materialize(new_keys, "new-files")
        new_files = distinct_files(
            broadcast_join(batch_df, new_keys, ["file_id"], SLICE_KEY, "left_semi")
        )
        dates = collect_partition_values(new_keys, "report_date")
        affected_slices = new_keys.select(*SLICE_KEY).distinct()
        files = union_by_name(
            [
                new_files,
                broadcast_join(
                    inbox, affected_slices, SLICE_KEY, ["file_id"], "left_semi"
                ),
            ]
        )
        new_status = materialize(get_slice_status(files), "slices")
        stored_status = warehouse.read(STREAMED_SLICES, dates)
        previous_status = stored_status.join(
            affected_slices, list(SLICE_KEY), "left_semi"
        )
        slices_to_replace = union_by_name([new_status, previous_status]).filter(
            "is_complete"
        )

        def stage_fact(kind: ReportKind) -> StagedWrite:
            fact_rows = build_fact_rows(
                select_latest_complete_files(files, new_status, kind), kind, run_time
            )
            return stage_slices(
                warehouse, kind.fact, fact_rows, slices_to_replace, dates
            )

        # A nightly load into the same warehouse may already have quarantined some of these records.
        existing_rejects = warehouse.read(REPORT_REJECTS, dates)
        new_rejects = get_rejected_records(new_files).join(
            existing_rejects, list(REPORT_REJECTS.key), "left_anti"
        )
        return run_concurrently(
            warehouse.spark,
            *(partial(stage_fact, kind) for kind in REPORT_KINDS),
            partial(warehouse.stage_append, REPORT_INBOX, new_files),
            partial(
                warehouse.stage,
                STREAMED_SLICES,
                upsert_rows(stored_status, new_status, SLICE_KEY),
                dates,
            ),
            partial(warehouse.stage_append, REPORT_REJECTS, new_rejects),
        )

    return create_warehouse_writer(reports, warehouse, "report_ingest", stage_batch)


def summarize_loaded_slices(warehouse: Warehouse) -> DataFrame:
    """Return the fact row count, totals and fetch time per report kind, cabinet and date."""
    totals = union_by_name(
        warehouse.read(kind.fact)
        .groupBy(lit(kind.name).alias("report_kind"), *CABINET_DAY)
        .agg(count("*").alias("row_count"), *sums_or_zero(*SPEND_MEASURES))
        for kind in REPORT_KINDS
    )
    fetches = warehouse.read(STREAMED_SLICES).selectExpr(
        "cabinet_id", "report_date AS stat_date", "chosen_fetched_at AS fetched_at"
    )
    return totals.join(fetches, list(CABINET_DAY), "left").select(
        "report_kind",
        "cabinet_id",
        "stat_date",
        "fetched_at",
        "row_count",
        *SPEND_MEASURES,
    )
