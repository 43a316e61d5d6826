"""Wiring of streaming jobs to their inputs.

Streaming inputs are file sources over a folder of Parquet tables. Static inputs come from the
warehouse, except for the manually maintained project map.
"""

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from leadledger.rules import DEFAULT_RULES, Rules
from leadledger.schemas import (
    AD_CAMPAIGN_DAILY,
    AD_REPORTS,
    CAMPAIGNS,
    CRM_BUYS,
    CRM_UTM,
    LEAD_TOUCHES,
    LEADS,
    PROJECT_MAP,
    Table,
)
from leadledger.sources.parquet import read_table, stream_table
from leadledger.sources.warehouse import Warehouse
from leadledger.streaming import leads, monitors, reports

JOB_NAMES = (
    "report_ingest",
    "lead_upsert",
    "lead_attribution",
    "cabinet_totals",
    "tagging_monitor",
)


@dataclass(frozen=True)
class StreamingJobs:
    """Stream writer factory with one method per job in ``JOB_NAMES``. Callers set the trigger."""

    warehouse: Warehouse
    folder: str
    run_time: datetime
    rules: Rules = DEFAULT_RULES

    def report_ingest(self) -> DataStreamWriter:
        """Stream report files into the three spend fact tables."""
        return reports.report_ingest(
            self.warehouse, self._stream(AD_REPORTS), self.run_time
        )

    def lead_upsert(self) -> DataStreamWriter:
        """Stream CRM changes into ``live_leads``."""
        return leads.lead_upsert(self.warehouse, self._stream(CRM_BUYS), self.rules)

    def lead_attribution(self) -> DataStreamWriter:
        """Stream leads and touches into ``live_attribution``."""
        streams = self._stream(LEADS), self._stream(LEAD_TOUCHES)
        return leads.lead_attribution(
            self.warehouse, *streams, *self._lookups(), self.rules
        )

    def cabinet_totals(self) -> DataStreamWriter:
        """Stream spend rows and leads into ``live_cabinet_totals``."""
        streams = self._stream(AD_CAMPAIGN_DAILY), self._stream(LEADS)
        static_inputs = self.warehouse.read(LEAD_TOUCHES), *self._lookups()
        return monitors.cabinet_totals(
            self.warehouse, *streams, *static_inputs, self.rules
        )

    def tagging_monitor(self) -> DataStreamWriter:
        """Stream UTM history into ``hourly_tagging``."""
        return monitors.tagging_monitor(
            self.warehouse, self._stream(CRM_UTM), self.rules
        )

    def _stream(self, table: Table) -> DataFrame:
        return stream_table(self.warehouse.spark, self.folder, table)

    def _lookups(self) -> tuple[DataFrame, DataFrame]:
        project_map = read_table(self.warehouse.spark, self.folder, PROJECT_MAP)
        return self.warehouse.read(CAMPAIGNS), project_map
