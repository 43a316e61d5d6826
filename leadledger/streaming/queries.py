"""Queries that run each streaming job over all available input in a scratch warehouse."""

from pyspark.sql import DataFrame, SparkSession

from leadledger.runs import DEFAULT_RUN
from leadledger.sources.warehouse import create_scratch_warehouse
from leadledger.streaming.batches import run_available_now
from leadledger.streaming.jobs import StreamingJobs
from leadledger.streaming.leads import LIVE_ATTRIBUTION, LIVE_LEADS
from leadledger.streaming.monitors import HOURLY_TAGGING, LIVE_CABINET_TOTALS
from leadledger.streaming.reports import summarize_loaded_slices


def stream_report_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the landed reports into three empty spend fact tables and return their totals."""
    jobs = StreamingJobs(
        create_scratch_warehouse(spark), data_dir, DEFAULT_RUN.run_time
    )
    run_available_now(jobs.report_ingest())
    return summarize_loaded_slices(jobs.warehouse)


def stream_crm_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert all CRM changes into the stored leads and return each lead's status and deal."""
    jobs = _create_scratch_jobs(spark, data_dir)
    run_available_now(jobs.lead_upsert())
    return jobs.warehouse.read(LIVE_LEADS)


def stream_lead_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all leads and touches and return the attribution of each ad lead."""
    jobs = _create_scratch_jobs(spark, data_dir)
    run_available_now(jobs.lead_attribution())
    return jobs.warehouse.read(LIVE_ATTRIBUTION)


def stream_cabinet_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all spend and leads and return daily spend, leads and cost per lead by cabinet."""
    jobs = _create_scratch_jobs(spark, data_dir)
    run_available_now(jobs.cabinet_totals())
    return jobs.warehouse.read(LIVE_CABINET_TOTALS)


def stream_tagging_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the full UTM history and return hourly counts of ad touches without a campaign id."""
    jobs = _create_scratch_jobs(spark, data_dir)
    run_available_now(jobs.tagging_monitor())
    return jobs.warehouse.read(HOURLY_TAGGING).drop("touch_date")


def _create_scratch_jobs(spark: SparkSession, data_dir: str) -> StreamingJobs:
    return StreamingJobs(
        create_scratch_warehouse(spark, data_dir), data_dir, DEFAULT_RUN.run_time
    )
