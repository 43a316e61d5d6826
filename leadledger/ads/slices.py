"""Which cabinet-days a load expects, and which of them it may replace.

A *slice* is one cabinet and report date. A *fetch* is the files of a slice that share a
``fetched_at``. The three spend facts must agree with each other, so a slice is only ever replaced
from one fetch in which all three reports arrived intact.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    lit,
    when,
)

from leadledger.ads.reports import REPORT_KINDS, ReportKind, validate_files
from leadledger.functions.numbers import null_to_zero
from leadledger.functions.times import explode_date_range
from leadledger.operators.joins import broadcast_join
from leadledger.operators.sizes import repartition_small_input
from leadledger.runs import LoadRun

SLICE_KEY = ("cabinet_id", "report_date")
FETCH_KEY = (*SLICE_KEY, "fetched_at")


def filter_to_run_window(reports: DataFrame, run: LoadRun) -> DataFrame:
    """Keep rows whose report date is in the run window, regardless of fetch time."""
    return reports.filter(col("report_date").between(run.first_day, run.target_date))


def get_slice_status(reports: DataFrame) -> DataFrame:
    """Return each slice's total and complete fetch counts and its latest complete fetch, if any."""
    is_complete = bool_and(col("status") == "ok")
    for kind in REPORT_KINDS:
        is_complete &= bool_or(col("report_kind") == kind.name)
    fetches = (
        validate_files(reports).groupBy(*FETCH_KEY).agg(is_complete.alias("complete"))
    )
    return fetches.groupBy(*SLICE_KEY).agg(
        count("*").alias("fetches"),
        count_if("complete").alias("complete_fetches"),
        bool_or("complete").alias("is_complete"),
        F.max(when(col("complete"), col("fetched_at"))).alias("chosen_fetched_at"),
    )


def select_latest_complete_files(
    files: DataFrame, slices: DataFrame, kind: ReportKind
) -> DataFrame:
    """Filter deduplicated ``files`` to one kind and the fetches chosen by ``get_slice_status``."""
    latest_fetches = slices.filter("is_complete").selectExpr(
        *SLICE_KEY, "chosen_fetched_at AS fetched_at"
    )
    kind_files = files.filter(col("report_kind") == kind.name)
    return repartition_small_input(
        broadcast_join(kind_files, latest_fetches, FETCH_KEY, ["file_id"], "left_semi")
    )


def get_known_cabinets(cabinets: DataFrame, reports: DataFrame) -> DataFrame:
    """Union the cabinet ids in ``cabinets`` and ``reports`` as a substitute for an account list."""
    return cabinets.select("cabinet_id").union(reports.select("cabinet_id"))


def build_expected_slices(
    cabinets: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Return one row per cabinet and day in the date range."""
    cabinet_ids = cabinets.select("cabinet_id").dropna().distinct()
    return cabinet_ids.withColumn(
        "report_date", explode_date_range(start_date, end_date)
    )


def build_report_calendar(
    cabinets: DataFrame, reports: DataFrame, run: LoadRun
) -> DataFrame:
    """List every report required for a full load, with its landed file count."""
    kinds = explode(lit([kind.name for kind in REPORT_KINDS]))
    expected = build_expected_slices(
        get_known_cabinets(cabinets, reports), run.history_start, run.target_date
    )
    report_key = [*SLICE_KEY, "report_kind"]
    file_counts = reports.groupBy(report_key).agg(
        count_distinct("file_id").alias("files"),
        F.max("fetched_at").alias("last_fetched_at"),
    )
    return (
        expected.withColumn("report_kind", kinds)
        .join(file_counts, report_key, "left")
        .select(
            *report_key,
            (col("report_date") >= run.target_date.replace(day=1)).alias(
                "in_month_load"
            ),
            null_to_zero("files").alias("files"),
            "last_fetched_at",
        )
    )


def unloaded_slices(expected: DataFrame, slices: DataFrame) -> DataFrame:
    """Return the expected slices that cannot be loaded, whose stored spend is left unchanged.

    ``reason`` is 'no_files' or 'no_complete_fetch'.
    """
    reason = when(col("fetches").isNull(), "no_files").otherwise("no_complete_fetch")
    return (
        expected.join(slices, list(SLICE_KEY), "left")
        .filter("is_complete IS NOT TRUE")
        .select(
            *SLICE_KEY, null_to_zero("fetches").alias("fetches"), reason.alias("reason")
        )
    )
