"""Predefined queries over the CRM exports in a directory of Parquet tables."""

from pyspark.sql import DataFrame, SparkSession

from leadledger.crm import checks
from leadledger.crm.extract import (
    extract_changed_buys,
    extract_changed_touches,
    with_contacts,
)
from leadledger.operators.joins import union_with_table_name
from leadledger.runs import DEFAULT_RUN, LoadRun
from leadledger.schemas import CRM_BUYS, CRM_CONTACTS, CRM_UTM, LEADS
from leadledger.sources.parquet import read_table, read_tables

_EXPORTS = (CRM_BUYS, CRM_CONTACTS, CRM_UTM)


def crm_leads_extract(
    spark: SparkSession, data_dir: str, run: LoadRun = DEFAULT_RUN
) -> DataFrame:
    """Return leads created or changed in the run's window, with local times and contact details."""
    buys, contacts = read_tables(spark, data_dir, CRM_BUYS, CRM_CONTACTS)
    # Salt by row index, since exact duplicates differ only in their position in the file.
    return with_contacts(
        extract_changed_buys(buys, run), contacts, spread_by=["_metadata.row_index"]
    )


def crm_touches_extract(
    spark: SparkSession, data_dir: str, run: LoadRun = DEFAULT_RUN
) -> DataFrame:
    """Return the UTM history rows added or updated in the run's window."""
    return extract_changed_touches(read_table(spark, data_dir, CRM_UTM), run)


def crm_key_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null and duplicate keys in each export."""
    return union_with_table_name(
        {
            t.name: checks.compute_key_stats(read_table(spark, data_dir, t), *t.key)
            for t in _EXPORTS
        }
    )


def crm_null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the nulls in every column of each export."""
    return union_with_table_name(
        {t.name: checks.profile_nulls(read_table(spark, data_dir, t)) for t in _EXPORTS}
    )


def crm_duplicate_samples(
    spark: SparkSession, data_dir: str, run: LoadRun = DEFAULT_RUN
) -> DataFrame:
    """Return the first extracted lead rows that have a duplicate key."""
    buys, contacts = read_tables(spark, data_dir, CRM_BUYS, CRM_CONTACTS)
    return checks.sample_duplicates(extract_changed_buys(buys, run), contacts)


def bigint_overflow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return examples of ids in the UTM history that would overflow a BIGINT column."""
    return checks.find_int64_overflows(
        read_table(spark, data_dir, CRM_UTM), checks.NUMERIC_ID_COLUMNS
    )


def crm_drift_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find leads that are out of sync between the warehouse and the CRM."""
    return checks.detect_drift(*read_tables(spark, data_dir, CRM_BUYS, LEADS))
