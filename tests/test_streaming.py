"""Tests for streaming jobs. Each new input is processed by restarting from the checkpoint."""

import shutil
from datetime import timedelta
from decimal import Decimal

import pytest
from pyspark.errors import StreamingQueryException

from leadledger.definitions import SQL_LIBRARY_DIR, SqlDefinitions
from leadledger.plans.ad_load import REPORT_REJECTS
from leadledger.schemas import (
    AD_CAMPAIGN_DAILY,
    AD_REPORTS,
    CAMPAIGNS,
    CRM_BUYS,
    CRM_UTM,
    LEAD_TOUCHES,
    LEADS,
    PROJECT_MAP,
    SPEND_FACTS,
)
from leadledger.sources.parquet import read_table, stream_table, table_path
from leadledger.sources.warehouse import Warehouse
from leadledger.streaming import leads, monitors, reports
from leadledger.streaming.batches import run_available_now
from tests.building import (
    NOON,
    RUN,
    collect_by_key,
    make_campaign_record,
    append_records,
    to_crm_epoch,
    make_fetch_records,
    make_table_df,
    lead,
    report,
    make_spend_record,
    touch,
    values,
)
from tests.comparing import assert_matches_sql

EARLIER = NOON - timedelta(hours=1)
LATER = NOON + timedelta(hours=1)


class CrashAfterPublish(Warehouse):
    """Simulate a crash between the warehouse commit and the stream's checkpoint commit."""

    def publish(self, *changes, progress=None):
        super().publish(*changes, progress=progress)
        if progress:
            raise InterruptedError


def test_ingest_uses_latest_complete_fetch_regardless_of_file_order(
    spark, warehouse, tmp_path
):
    def ingest_and_get_costs(*files):
        append_records(tmp_path, AD_REPORTS, *files)
        stream = stream_table(spark, str(tmp_path), AD_REPORTS)
        run_available_now(reports.report_ingest(warehouse, stream, RUN.run_time))
        costs, *other_costs = (
            collect_by_key(warehouse.read(f), "cabinet_id", "cost") for f in SPEND_FACTS
        )
        assert other_costs == [costs, costs]
        return costs

    newer_fetch = make_fetch_records(10, 7)
    other_cabinet_fetch = make_fetch_records(30, 1, cabinet_id="lone")
    assert ingest_and_get_costs(*newer_fetch[:2], *other_cabinet_fetch) == {"lone": 1}
    assert ingest_and_get_costs(
        *newer_fetch[1:], *make_fetch_records(20, 5, fetched_at=EARLIER)
    ) == {"cab": 7, "lone": 1}
    # Both files simulate failed downloads.
    failed_downloads = [
        report(13, "campaign", body=""),
        report(33, "campaign", body="", cabinet_id="lone"),
    ]
    assert ingest_and_get_costs(*failed_downloads, *failed_downloads) == {"cab": 5}
    assert values(warehouse.read(REPORT_REJECTS), "file_id") == [13, 33]
    inbox_df = warehouse.read(reports.REPORT_INBOX)
    assert values(inbox_df, "file_id") == [10, 11, 12, 13, 20, 21, 22, 30, 31, 32, 33]
    assert warehouse.snapshot().fragments(reports.REPORT_INBOX) == 3


def test_incomplete_fetch_preserves_existing_spend(spark, warehouse, tmp_path):
    warehouse.write(
        AD_CAMPAIGN_DAILY,
        make_table_df(spark, AD_CAMPAIGN_DAILY, make_spend_record(1, 3)),
    )
    append_records(tmp_path, AD_REPORTS, *make_fetch_records(10, 7)[:2])
    stream = stream_table(spark, str(tmp_path), AD_REPORTS)
    run_available_now(reports.report_ingest(warehouse, stream, RUN.run_time))
    assert values(warehouse.read(AD_CAMPAIGN_DAILY), "cost") == [3]


def test_upsert_ignores_stale_and_replayed_changes(spark, warehouse, tmp_path):
    def upsert(target):
        run_available_now(
            leads.lead_upsert(target, stream_table(spark, str(tmp_path), CRM_BUYS))
        )

    large_id = 10**9
    existing_leads = [
        lead(1, "Подбор", date_modified=NOON, deal_id=4),
        lead(large_id, date_modified=NOON),
    ]
    warehouse.write(LEADS, make_table_df(spark, LEADS, *existing_leads))
    append_records(
        tmp_path,
        CRM_BUYS,
        lead(1, "Бронь", date_modified=to_crm_epoch(LATER)),
        lead(None),
    )
    with pytest.raises(StreamingQueryException):
        upsert(CrashAfterPublish(spark, warehouse.root))
    append_records(
        tmp_path,
        CRM_BUYS,
        lead(1, "Отказ", date_modified=to_crm_epoch(NOON)),
        lead(2),
        lead(None),
    )
    upsert(warehouse)
    actual = collect_by_key(
        warehouse.read(leads.LIVE_LEADS), "estate_buy_id", "status_name", "deal_id"
    )
    assert actual == {1: ("Бронь", None), 2: ("Новая", None), large_id: ("Новая", None)}
    assert warehouse.read(leads.NULL_KEY_CHANGES).count() == 2


def test_upsert_rewrites_only_affected_key_ranges_and_rejects_new_checkpoint(
    spark, warehouse, tmp_path
):
    def upsert(target):
        run_available_now(
            leads.lead_upsert(target, stream_table(spark, str(tmp_path), CRM_BUYS))
        )
        return set(target.read(leads.LIVE_LEADS).inputFiles())

    append_records(tmp_path, CRM_BUYS, lead(1), lead(2**24))
    initial_files = upsert(warehouse)
    append_records(tmp_path, CRM_BUYS, lead(2))
    assert values(
        spark.read.parquet(*upsert(warehouse) - initial_files), "estate_buy_id"
    ) == [1, 2]

    ignore_checkpoints = shutil.ignore_patterns("_streams")
    copied_root = shutil.copytree(
        warehouse.root, tmp_path / "copy", ignore=ignore_checkpoints
    )
    append_records(tmp_path, CRM_BUYS, lead(3))
    with pytest.raises(StreamingQueryException, match="under another checkpoint"):
        upsert(Warehouse(spark, str(copied_root)))


def test_higher_ranked_touch_updates_or_removes_attribution(spark, warehouse, tmp_path):
    static_dfs = make_table_df(
        spark, CAMPAIGNS, make_campaign_record(1), make_campaign_record(2)
    ), make_table_df(spark, PROJECT_MAP)

    def run_attribution(new_leads, new_touches):
        append_records(tmp_path, LEADS, *new_leads)
        append_records(tmp_path, LEAD_TOUCHES, *new_touches)
        streams = (
            stream_table(spark, str(tmp_path), table) for table in (LEADS, LEAD_TOUCHES)
        )
        run_available_now(leads.lead_attribution(warehouse, *streams, *static_dfs))
        return collect_by_key(
            warehouse.read(leads.LIVE_ATTRIBUTION), "buy_id", "campaign_id"
        )

    first_touches = [touch(i, i, "cid:1") for i in (1, 2, 3, 4, 404)]
    assert run_attribution(map(lead, (1, 2, 3, 5)), first_touches) == {1: 1, 2: 1, 3: 1}
    second_touches = [
        touch(11, 1, "cid:2", date_added=LATER),
        touch(12, 2, "cid:2", date_added=EARLIER),
        touch(13, 3, utm_medium="organic", date_added=LATER),
        touch(15, 5, "cid:2"),
    ]
    assert run_attribution([lead(4)], second_touches) == {1: 2, 2: 1, 4: 1, 5: 2}
    first_offset_file = tmp_path / "warehouse/_streams/lead_attribution/offsets/0"
    assert "RocksDBStateStoreProvider" in first_offset_file.read_text()


def test_running_totals_are_idempotent_on_batch_replay(spark, warehouse, tmp_path):
    touches = make_table_df(
        spark, LEAD_TOUCHES, touch(1, 1, "cid:1"), touch(2, 2), touch(3, 3), touch(4, 4)
    )
    static_dfs = (
        touches,
        make_table_df(spark, CAMPAIGNS, make_campaign_record(1)),
        make_table_df(spark, PROJECT_MAP),
    )

    def update_totals(target):
        streams = (
            stream_table(spark, str(tmp_path), table)
            for table in (AD_CAMPAIGN_DAILY, LEADS)
        )
        run_available_now(monitors.cabinet_totals(target, *streams, *static_dfs))

    append_records(
        tmp_path,
        AD_CAMPAIGN_DAILY,
        make_spend_record(1, 60),
        make_spend_record(1, 1, cabinet_id="idle", clicks=None),
    )
    append_records(tmp_path, LEADS, lead(2), lead(4, "Удалено"))
    with pytest.raises(StreamingQueryException):
        update_totals(CrashAfterPublish(spark, warehouse.root))
    append_records(tmp_path, AD_CAMPAIGN_DAILY, make_spend_record(2, 40))
    append_records(tmp_path, LEADS, lead(1, "Бронь"), lead(3), lead(5))
    update_totals(warehouse)
    assert values(warehouse.read(monitors.LIVE_CABINET_TOTALS).drop("stat_date")) == [
        (None, 0, 0, 2, 0, 0),
        ("cab", 20, 122, 1, 1, 122),
        ("idle", 0, Decimal("1.22"), 0, 0, None),
    ]


def test_later_touch_version_clears_untagged_status(spark, warehouse, tmp_path):
    def run_tagging_monitor(*rows):
        append_records(tmp_path, CRM_UTM, *rows)
        run_available_now(
            monitors.tagging_monitor(
                warehouse, stream_table(spark, str(tmp_path), CRM_UTM)
            )
        )
        return values(warehouse.read(monitors.HOURLY_TAGGING).drop("touch_date"))

    organic_touch = touch(3, 1, "campaign_id:5", utm_medium="organic")
    assert run_tagging_monitor(
        touch(1, 1), touch(2, 1), organic_touch, touch(None, 1)
    ) == [(NOON, 3, 2, 2)]
    assert run_tagging_monitor(touch(1, 1, "cid:5"), touch(2, 1), touch(3, 1)) == [
        (NOON, 3, 3, 2)
    ]


def test_sample_report_ingest_is_independent_of_batch_boundaries(
    spark, warehouse, sample_dir, tmp_path
):
    repartitioned_df = read_table(spark, sample_dir, AD_REPORTS).repartition(3)
    repartitioned_df.write.parquet(table_path(str(tmp_path), AD_REPORTS))
    stream = stream_table(spark, str(tmp_path), AD_REPORTS, files_per_batch=1)
    run_available_now(reports.report_ingest(warehouse, stream, RUN.run_time))
    assert warehouse.progress("report_ingest") == 2
    reference_sql = SqlDefinitions(SQL_LIBRARY_DIR).sql("stream_report_ingest")
    assert_matches_sql(
        reports.summarize_loaded_slices(warehouse), reference_sql, sample_dir
    )
