"""Entry points that run each batch job in a scratch warehouse seeded from a data directory.

Jobs write and publish as they would in production, and the published output is read back.
"""

import uuid
from dataclasses import replace
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from leadledger.ads.reports import (
    CAMPAIGN_REPORT,
    CRITERION_REPORT,
    PLACEMENT_REPORT,
    ReportKind,
    get_rejected_records,
)
from leadledger.attribution.leads import attribute_leads
from leadledger.attribution.queries import stored_attribution
from leadledger.marts.campaign import MART_COLUMNS, build_campaign_mart
from leadledger.marts.dashboard import register_report_view
from leadledger.marts.queries import criterion_rows, build_campaign_mart_from_stored
from leadledger.operators.joins import union_with_table_name
from leadledger.plans import ad_load, crm_sync, rebuild, refresh, summaries
from leadledger.plans.cycle import run_cycle
from leadledger.plans.health import check_health
from leadledger.plans.publishing import publish_to_catalog
from leadledger.quality import reconcile
from leadledger.quality.attribution import diff_attribution
from leadledger.quality.spend import find_restatements
from leadledger.runs import DEFAULT_RUN, LoadRun
from leadledger.schemas import (
    AD_CAMPAIGN_DAILY,
    AD_PLACEMENT_DAILY,
    AD_REPORTS,
    ATTRIBUTED_LEADS,
    CABINETS,
    CAMPAIGN_MART,
    CAMPAIGNS,
    CRITERION_MART,
    CRM_BUYS,
    CRM_CONTACTS,
    CRM_UTM,
    LEAD_TOUCHES,
    LEADS,
    PROJECT_MAP,
)
from leadledger.session import run_concurrently
from leadledger.sources.inputs import Inputs
from leadledger.sources.parquet import read_table, read_tables
from leadledger.sources.scratch import materialize
from leadledger.sources.warehouse import Warehouse, create_scratch_warehouse

BACKFILL_RUN = replace(DEFAULT_RUN, target_date=date(2026, 6, 30))
FULL_RUN = replace(DEFAULT_RUN, full_load=True)


def ingest_ad_reports(
    spark: SparkSession, data_dir: str, run: LoadRun = DEFAULT_RUN
) -> DataFrame:
    """Run the nightly ad load and return totals for its four tables by cabinet and day."""
    warehouse = create_scratch_warehouse(spark, data_dir)
    ad_load.load_ad_reports(
        warehouse, *read_tables(spark, data_dir, AD_REPORTS, CABINETS), run
    )
    return summaries.summarize_ad_load(warehouse, run)


def load_campaign_facts(
    spark: SparkSession, data_dir: str, run: LoadRun = DEFAULT_RUN
) -> DataFrame:
    """The campaign fact after its complete cabinet-days were reloaded."""
    return _reload_fact(spark, data_dir, CAMPAIGN_REPORT, run)


def load_placement_facts(
    spark: SparkSession, data_dir: str, run: LoadRun = DEFAULT_RUN
) -> DataFrame:
    """The placement fact after its complete cabinet-days were reloaded."""
    return _reload_fact(spark, data_dir, PLACEMENT_REPORT, run)


def load_criterion_facts(
    spark: SparkSession, data_dir: str, run: LoadRun = DEFAULT_RUN
) -> DataFrame:
    """The criterion fact after its complete cabinet-days were reloaded."""
    return _reload_fact(spark, data_dir, CRITERION_REPORT, run)


def campaign_dictionary(
    spark: SparkSession, data_dir: str, run: LoadRun = DEFAULT_RUN
) -> DataFrame:
    """Upsert the campaign reports into the campaign dictionary and return it."""
    warehouse = create_scratch_warehouse(spark, data_dir)
    load = ad_load.AdLoad(warehouse, read_table(spark, data_dir, AD_REPORTS), run)
    warehouse.publish(load.stage_dictionary())
    return warehouse.read(CAMPAIGNS)


def repair_campaign_dictionary(
    spark: SparkSession, data_dir: str, run: LoadRun = DEFAULT_RUN
) -> DataFrame:
    """Repair the campaign dictionary from stored spend and return it."""
    return ad_load.repair_dictionary(
        create_scratch_warehouse(spark, data_dir), run.run_time
    )


def report_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine and return the unreadable files and invalid lines from all landed reports."""
    rejected_df = get_rejected_records(read_table(spark, data_dir, AD_REPORTS))
    return create_scratch_warehouse(spark).write(ad_load.REPORT_REJECTS, rejected_df)


def spend_restatements(
    spark: SparkSession, data_dir: str, run: LoadRun = DEFAULT_RUN
) -> DataFrame:
    """Return the restatements that a reload makes to previously stored campaign spend."""
    warehouse = create_scratch_warehouse(spark, data_dir)
    load = ad_load.AdLoad(warehouse, read_table(spark, data_dir, AD_REPORTS), run)
    reloaded_df = warehouse.read_staged(load.stage_fact(CAMPAIGN_REPORT))
    return find_restatements(warehouse.read(AD_CAMPAIGN_DAILY, load.days), reloaded_df)


def sync_crm(
    spark: SparkSession, data_dir: str, run: LoadRun = DEFAULT_RUN
) -> DataFrame:
    """Run the nightly CRM sync and return the change type of each lead and touch."""
    warehouse = create_scratch_warehouse(spark, data_dir)
    feeds = [
        _read_lead_feed(spark, data_dir, run),
        _read_touch_feed(spark, data_dir, run),
    ]
    before_dfs = [warehouse.read(feed.table) for feed in feeds]
    crm_sync.sync_feeds(warehouse, feeds, run)
    return union_with_table_name(
        {
            feed.table.name: crm_sync.classify_row_changes(
                feed, df, warehouse.read(feed.table)
            )
            for feed, df in zip(feeds, before_dfs)
        }
    )


def sync_crm_leads(
    spark: SparkSession, data_dir: str, run: LoadRun = DEFAULT_RUN
) -> DataFrame:
    """Upsert the latest version of each extracted lead and return the leads table."""
    warehouse = create_scratch_warehouse(spark, data_dir)
    crm_sync.sync_feeds(
        warehouse, [_read_lead_feed(spark, data_dir, run)], run, profile=False
    )
    return warehouse.read(LEADS)


def sync_crm_touches(
    spark: SparkSession, data_dir: str, run: LoadRun = DEFAULT_RUN
) -> DataFrame:
    """Upsert the latest version of each extracted touch and return the touches table."""
    warehouse = create_scratch_warehouse(spark, data_dir)
    crm_sync.sync_feeds(
        warehouse, [_read_touch_feed(spark, data_dir, run)], run, profile=False
    )
    return warehouse.read(LEAD_TOUCHES)


def attributed_leads(
    spark: SparkSession, data_dir: str, run: LoadRun = DEFAULT_RUN
) -> DataFrame:
    """Rebuild and return the audit table: each ad lead's campaign, or its cabinet as a fallback."""
    warehouse = create_scratch_warehouse(spark, data_dir)
    rebuild.rebuild_attribution(
        warehouse, read_table(spark, data_dir, PROJECT_MAP), run
    )
    return warehouse.read(ATTRIBUTED_LEADS)


def campaign_mart(
    spark: SparkSession, data_dir: str, run: LoadRun = DEFAULT_RUN
) -> DataFrame:
    """Rebuild and return the campaign mart: daily cost, leads and deals per campaign."""
    return (
        _create_warehouse_with_campaign_mart(spark, data_dir, run)
        .read(CAMPAIGN_MART)
        .select(*MART_COLUMNS)
    )


def criterion_mart(
    spark: SparkSession, data_dir: str, run: LoadRun = DEFAULT_RUN
) -> DataFrame:
    """Rebuild, reconcile and return the criterion mart."""
    return _create_warehouse_with_both_marts(spark, data_dir, run).read(CRITERION_MART)


def nightly_run(
    spark: SparkSession, data_dir: str, run: LoadRun = DEFAULT_RUN
) -> DataFrame:
    """Run one complete load cycle and return the dashboard view."""
    warehouse = create_scratch_warehouse(spark, data_dir)
    run_cycle(warehouse, Inputs(spark, data_dir), run)
    return register_report_view(warehouse.read(CRITERION_MART))


def incremental_nightly_run(
    spark: SparkSession, data_dir: str, run: LoadRun = DEFAULT_RUN
) -> DataFrame:
    """Run a cycle that incrementally refreshes existing marts and return the dashboard view."""
    warehouse = _create_warehouse_with_both_marts(spark, data_dir, run)
    run_cycle(warehouse, Inputs(spark, data_dir), run, incremental=True)
    return register_report_view(warehouse.read(CRITERION_MART))


def warehouse_health(
    spark: SparkSession, data_dir: str, run: LoadRun = DEFAULT_RUN
) -> DataFrame:
    """Run the daily health check on the stored tables and the marts built from them."""
    return check_health(
        _create_warehouse_with_both_marts(spark, data_dir, run).snapshot(),
        run.target_date,
    )


def initial_full_load(
    spark: SparkSession, data_dir: str, run: LoadRun = FULL_RUN
) -> DataFrame:
    """Run a full load into an empty warehouse and return the campaign mart."""
    warehouse = create_scratch_warehouse(spark)
    run_cycle(warehouse, Inputs(spark, data_dir), run)
    return warehouse.read(CAMPAIGN_MART).select(*MART_COLUMNS)


def backfill_run(
    spark: SparkSession, data_dir: str, run: LoadRun = BACKFILL_RUN
) -> DataFrame:
    """Backfill a past target date and return before and after totals by cabinet and day."""
    warehouse = create_scratch_warehouse(spark, data_dir)
    run_cycle(warehouse, Inputs(spark, data_dir), run)
    before_df = build_campaign_mart_from_stored(spark, data_dir)
    return summaries.compare_campaign_marts(before_df, warehouse.read(CAMPAIGN_MART))


def incremental_mart_refresh(
    spark: SparkSession, data_dir: str, run: LoadRun = DEFAULT_RUN
) -> DataFrame:
    """Refresh only the affected days and return the campaign mart with changed rows flagged."""
    warehouse = _create_warehouse_with_campaign_mart(spark, data_dir, run)
    old_mart_df = warehouse.read(CAMPAIGN_MART)
    _load_mart_inputs(warehouse, data_dir, run, CAMPAIGN_REPORT)
    refresh.refresh_marts(
        warehouse, *read_tables(spark, data_dir, CABINETS, PROJECT_MAP), run
    )
    return refresh.mark_changed(
        warehouse.read(CAMPAIGN_MART).select(*MART_COLUMNS), old_mart_df
    )


def attribution_changes(
    spark: SparkSession, data_dir: str, run: LoadRun = DEFAULT_RUN
) -> DataFrame:
    """Return leads whose attribution or status is added, removed or changed by the run's loads."""
    warehouse = create_scratch_warehouse(spark, data_dir)
    _load_mart_inputs(warehouse, data_dir, run)
    return diff_attribution(
        stored_attribution(spark, data_dir), _build_attribution(warehouse, data_dir)
    )


def reconcile_stale_mart(
    spark: SparkSession, data_dir: str, run: LoadRun = DEFAULT_RUN
) -> DataFrame:
    """Return the mismatches between a refreshed campaign mart and a stale criterion mart."""
    warehouse = create_scratch_warehouse(spark, data_dir)
    stale_df, _ = run_concurrently(
        spark,
        partial(criterion_rows, spark, data_dir),
        partial(_load_mart_inputs, warehouse, data_dir, run, CAMPAIGN_REPORT),
    )
    spend = warehouse.read(AD_CAMPAIGN_DAILY)
    cabinets = read_table(spark, data_dir, CABINETS)
    refreshed_df = build_campaign_mart(
        spend, cabinets, _build_attribution(warehouse, data_dir)
    )
    return reconcile.check(
        reconcile.diff_by_campaign_day(refreshed_df, stale_df)
    ).mismatches


def warehouse_catalog(
    spark: SparkSession,
    data_dir: str,
    run: LoadRun = DEFAULT_RUN,
    namespace: str | None = None,
) -> DataFrame:
    """Publish to the catalog and return monthly totals, reading tables by name in a new session.

    A unique namespace is generated if ``namespace`` is omitted.
    """
    warehouse = _create_warehouse_with_both_marts(spark, data_dir, run)
    warehouse.write(AD_PLACEMENT_DAILY, warehouse.read(AD_PLACEMENT_DAILY))
    names = publish_to_catalog(
        warehouse.snapshot(), namespace or f"trial_{uuid.uuid4().hex}"
    )
    new_session = spark.newSession()
    totals_df = summaries.summarize_by_month(
        {x.rpartition(".")[2]: new_session.table(x) for x in names}
    )
    return materialize(totals_df, "catalog-totals", read_with=spark)


def _reload_fact(
    spark: SparkSession, data_dir: str, kind: ReportKind, run: LoadRun
) -> DataFrame:
    warehouse = create_scratch_warehouse(spark, data_dir)
    load = ad_load.AdLoad(warehouse, read_table(spark, data_dir, AD_REPORTS), run)
    warehouse.publish(load.stage_fact(kind))
    return warehouse.read(kind.fact)


def _read_lead_feed(spark: SparkSession, data_dir: str, run: LoadRun) -> crm_sync.Feed:
    return crm_sync.build_lead_feed(
        *read_tables(spark, data_dir, CRM_BUYS, CRM_CONTACTS), run
    )


def _read_touch_feed(spark: SparkSession, data_dir: str, run: LoadRun) -> crm_sync.Feed:
    return crm_sync.build_touch_feed(read_table(spark, data_dir, CRM_UTM), run)


def _load_mart_inputs(
    warehouse: Warehouse, data_dir: str, run: LoadRun, *kinds: ReportKind
) -> None:
    """Load the campaign dictionary, leads, touches and the facts for the given report kinds."""
    spark = warehouse.spark

    def load_ads() -> None:
        load = ad_load.AdLoad(warehouse, read_table(spark, data_dir, AD_REPORTS), run)
        fact_tasks = (partial(load.stage_fact, kind) for kind in kinds)
        warehouse.publish(*run_concurrently(spark, load.stage_dictionary, *fact_tasks))

    feeds = [
        _read_lead_feed(spark, data_dir, run),
        _read_touch_feed(spark, data_dir, run),
    ]
    run_concurrently(
        spark,
        load_ads,
        partial(crm_sync.sync_feeds, warehouse, feeds, run, profile=False),
    )


def _build_attribution(warehouse: Warehouse, data_dir: str) -> DataFrame:
    input_dfs = map(warehouse.read, (LEADS, LEAD_TOUCHES, CAMPAIGNS))
    return attribute_leads(
        *input_dfs, read_table(warehouse.spark, data_dir, PROJECT_MAP)
    )


def _create_warehouse_with_campaign_mart(
    spark: SparkSession, data_dir: str, run: LoadRun
) -> Warehouse:
    """Create a scratch warehouse and build the audit table and campaign mart from stored tables."""
    warehouse = create_scratch_warehouse(spark, data_dir)
    rebuild.rebuild_attribution(
        warehouse, read_table(spark, data_dir, PROJECT_MAP), run
    )
    rebuild.rebuild_campaign_mart(warehouse, read_table(spark, data_dir, CABINETS), run)
    return warehouse


def _create_warehouse_with_both_marts(
    spark: SparkSession, data_dir: str, run: LoadRun
) -> Warehouse:
    warehouse = _create_warehouse_with_campaign_mart(spark, data_dir, run)
    rebuild.rebuild_criterion_mart(warehouse)
    return warehouse
