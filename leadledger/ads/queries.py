"""Predefined queries over landed reports and stored spend in a directory of Parquet tables."""

from pyspark.sql import DataFrame, SparkSession

from leadledger.ads.accounts import parse_account_cabinets, audit_accounts
from leadledger.ads.dictionary import build_campaign_history
from leadledger.ads.facts import summarize_key_collisions
from leadledger.ads.reports import (
    REPORT_KINDS,
    distinct_files,
    get_file_status,
    parse_raw_cells,
    filter_valid_files,
    parse_typed_rows,
)
from leadledger.ads.slices import (
    select_latest_complete_files,
    build_expected_slices,
    filter_to_run_window,
    get_known_cabinets,
    build_report_calendar,
    get_slice_status,
    unloaded_slices,
)
from leadledger.operators.joins import union_by_name
from leadledger.operators.sizes import repartition_small_input
from leadledger.runs import DEFAULT_RUN, LoadRun
from leadledger.schemas import AD_CAMPAIGN_DAILY, AD_REPORTS, CABINETS, PROJECT_MAP
from leadledger.sources.parquet import read_table, read_tables
from leadledger.sources.scratch import materialize


def report_file_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each landed file's validation status and its valid and malformed row counts."""
    return get_file_status(read_table(spark, data_dir, AD_REPORTS))


def report_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the well-formed lines of all valid reports, with cells as raw strings."""
    return parse_raw_cells(_read_valid_files(spark, data_dir))


def report_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the well-formed lines of all valid reports as typed rows."""
    return parse_typed_rows(_read_valid_files(spark, data_dir))


def load_calendar(
    spark: SparkSession, data_dir: str, run: LoadRun = DEFAULT_RUN
) -> DataFrame:
    """List every report required for a full load, with its landed file count."""
    return build_report_calendar(
        *read_tables(spark, data_dir, CABINETS, AD_REPORTS), run
    )


def complete_slices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which cabinet-days may be replaced, and from which fetch."""
    return get_slice_status(read_table(spark, data_dir, AD_REPORTS))


def slices_to_refetch(
    spark: SparkSession, data_dir: str, run: LoadRun = DEFAULT_RUN
) -> DataFrame:
    """The cabinet-days of the run's window that cannot be loaded until they are fetched again."""
    cabinets, reports = read_tables(spark, data_dir, CABINETS, AD_REPORTS)
    expected = build_expected_slices(
        get_known_cabinets(cabinets, reports), run.first_day, run.target_date
    )
    return unloaded_slices(
        expected, get_slice_status(filter_to_run_window(reports, run))
    )


def account_audit(
    spark: SparkSession,
    data_dir: str,
    run: LoadRun = DEFAULT_RUN,
    accounts_json: str | None = None,
) -> DataFrame:
    """Flag cabinets that are unlisted, missing reports in the run window, or inconsistently named.

    If ``accounts_json`` is omitted, each id in ``cabinets`` is treated as an account.
    """
    reports, spend, cabinets, project_map = read_tables(
        spark, data_dir, AD_REPORTS, AD_CAMPAIGN_DAILY, CABINETS, PROJECT_MAP
    )
    accounts = (
        cabinets
        if accounts_json is None
        else parse_account_cabinets(spark, accounts_json)
    )
    slices = union_by_name(
        [
            get_slice_status(filter_to_run_window(reports, run)),
            reports.select("cabinet_id"),
        ]
    )
    return audit_accounts(accounts, slices, spend, cabinets, project_map, len(run.days))


def report_key_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the spend that loads drop because lines with different labels share a key."""
    reports = read_table(spark, data_dir, AD_REPORTS)
    files = distinct_files(reports)
    slices = materialize(get_slice_status(reports), "slices")
    return union_by_name(
        summarize_key_collisions(
            select_latest_complete_files(files, slices, kind), kind
        )
        for kind in REPORT_KINDS
    )


def campaign_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild each campaign's name and cabinet history from stored spend."""
    return build_campaign_history(read_table(spark, data_dir, AD_CAMPAIGN_DAILY))


def _read_valid_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_small_input(
        filter_valid_files(distinct_files(read_table(spark, data_dir, AD_REPORTS)))
    )
