"""Inputs that a pipeline run reads from outside the warehouse."""

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from leadledger.ads.accounts import parse_account_cabinets
from leadledger.runs import LoadRun
from leadledger.schemas import (
    AD_REPORTS,
    CABINETS,
    CRM_BUYS,
    CRM_CONTACTS,
    CRM_UTM,
    PROJECT_MAP,
)
from leadledger.sources import crm_database
from leadledger.sources.database import Database
from leadledger.sources.landing import read_landing
from leadledger.sources.parquet import validate_columns, read_table, read_tables

_CRM_TABLES = (CRM_BUYS, CRM_CONTACTS, CRM_UTM)


@dataclass(frozen=True)
class Inputs:
    """Readers for lookup tables, ad reports and CRM data, by default from a Parquet folder.

    If ``landing`` is set, reports are read from that folder of TSV files. If ``crm`` is set, leads
    are read from that database. ``accounts_json`` lists the ad accounts expected to have reports.
    """

    spark: SparkSession
    folder: str
    landing: str | None = None
    crm: Database | None = None
    accounts_json: str | None = field(default=None, repr=False)

    def check(self) -> None:
        """Fail if any Parquet table in use is missing a required column."""
        report_tables = () if self.landing else (AD_REPORTS,)
        crm_tables = () if self.crm else _CRM_TABLES
        validate_columns(
            self.spark, self.folder, CABINETS, PROJECT_MAP, *report_tables, *crm_tables
        )

    def reports(self, run: LoadRun) -> DataFrame:
        """Read landed report files covering at least the load window."""
        if self.landing:
            return read_landing(
                self.spark, self.landing, run.first_day, run.target_date
            )
        return read_table(self.spark, self.folder, AD_REPORTS)

    def crm_rows(self, run: LoadRun) -> list[DataFrame]:
        """Read leads, contacts and UTM history covering at least the load window."""
        if not self.crm:
            return read_tables(self.spark, self.folder, *_CRM_TABLES)
        readers = (
            crm_database.read_buys,
            crm_database.read_contacts,
            crm_database.read_touches,
        )
        return [read(self.crm, run) for read in readers]

    def accounts(self) -> DataFrame | None:
        """Return the cabinets of the configured accounts, or None if ``accounts_json`` is unset."""
        accounts_json = self.accounts_json
        return (
            None
            if accounts_json is None
            else parse_account_cabinets(self.spark, accounts_json)
        )

    def cabinets(self) -> DataFrame:
        """Read the lookup table of ad account names."""
        return read_table(self.spark, self.folder, CABINETS)

    def project_map(self) -> DataFrame:
        """Read the lookup table that maps keywords to housing developments."""
        return read_table(self.spark, self.folder, PROJECT_MAP)
