"""Integration tests for the ad load and CRM sync against an on-disk warehouse."""

from dataclasses import replace
from datetime import date, datetime, timedelta

import pytest
from pyspark.sql.functions import lit

from leadledger.crm import checks, extract
from leadledger.crm.queries import crm_leads_extract
from leadledger.errors import (
    ConcurrentWriteError,
    IncompleteLoadError,
    MissingColumnsError,
    NullKeyError,
)
from leadledger.plans.ad_load import (
    REPORT_REJECTS,
    UNLOADED_SLICES,
    load_ad_reports,
    repair_dictionary,
)
from leadledger.plans.crm_sync import (
    build_lead_feed,
    classify_row_changes,
    sync_feeds,
    build_touch_feed,
)
from leadledger.schemas import (
    AD_CAMPAIGN_DAILY,
    AD_REPORTS,
    CABINETS,
    CAMPAIGNS,
    CRM_BUYS,
    CRM_CONTACTS,
    CRM_UTM,
    LEAD_TOUCHES,
    LEADS,
    SPEND_FACTS,
)
from leadledger.sources.parquet import read_tables
from leadledger.sources.warehouse import Warehouse
from tests.building import (
    DAY,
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
    make_df,
    values,
)

MAY = datetime(2026, 5, 1)


def test_ad_load_overwrites_only_complete_slices_and_is_idempotent(spark, warehouse):
    june_slice = {"cabinet_id": "june", "stat_date": date(2026, 6, 30)}
    existing_rows = [
        make_spend_record(2, 1, cabinet_id=name)
        for name in ("restated", "emptied", "broken")
    ]
    warehouse.write(
        AD_CAMPAIGN_DAILY,
        make_table_df(
            spark,
            AD_CAMPAIGN_DAILY,
            *existing_rows,
            make_spend_record(2, 1, **june_slice),
        ),
    )
    reports_df = make_table_df(
        spark,
        AD_REPORTS,
        *make_fetch_records(10, 7, cabinet_id="restated") * 2,
        *make_fetch_records(20, None, cabinet_id="emptied"),
        *make_fetch_records(30, 7, cabinet_id="broken")[:2],
        report(32, "criterion", body="", cabinet_id="broken"),
        *make_fetch_records(
            40, 7, cabinet_id="june", report_date=june_slice["stat_date"]
        ),
    )
    for _ in range(2):
        summary = load_ad_reports(
            warehouse, reports_df, make_table_df(spark, CABINETS), RUN
        )
        assert summary == {"days_rewritten": 1, "unloaded_slices": 4 * 14 - 2}
        costs = [
            collect_by_key(warehouse.read(fact), "cabinet_id", "cost")
            for fact in SPEND_FACTS
        ]
        assert costs == [
            {"restated": 7, "broken": 1, "june": 1},
            {"restated": 7},
            {"restated": 7},
        ]
        assert values(warehouse.read(REPORT_REJECTS), "file_id", "reason") == [
            (32, "no_body")
        ]
    attempted_df = warehouse.read(UNLOADED_SLICES).filter("fetches > 0")
    assert values(attempted_df) == [("broken", DAY, 1, "no_complete_fetch")]


def test_strict_ad_load_fails_after_publishing_complete_slices(spark, warehouse):
    reports_df = make_table_df(spark, AD_REPORTS, *make_fetch_records(10, 7))
    with pytest.raises(IncompleteLoadError, match="13 expected"):
        load_ad_reports(
            warehouse, reports_df, make_table_df(spark, CABINETS), RUN, strict=True
        )
    assert values(warehouse.read(AD_CAMPAIGN_DAILY), "cost") == [7]


def test_ad_load_without_reports_creates_empty_tables(spark, warehouse):
    load_ad_reports(
        warehouse, make_table_df(spark, AD_REPORTS), make_table_df(spark, CABINETS), RUN
    )
    for table in (*SPEND_FACTS, CAMPAIGNS):
        assert warehouse.tables()[table.name] == table
        assert warehouse.read(table).isEmpty()


def test_repair_dictionary_does_not_overwrite_name_with_null(spark, warehouse):
    rows = [
        make_spend_record(1, 1, campaign_name=None, cabinet_id="moved"),
        make_spend_record(2, 1),
    ]
    warehouse.write(AD_CAMPAIGN_DAILY, make_table_df(spark, AD_CAMPAIGN_DAILY, *rows))
    warehouse.write(CAMPAIGNS, make_table_df(spark, CAMPAIGNS, make_campaign_record(1)))
    repaired_df = repair_dictionary(warehouse, RUN.run_time)
    expected = {1: ("Campaign 1", "moved"), 2: ("Campaign 2", "cab")}
    assert (
        collect_by_key(repaired_df, "campaign_id", "campaign_name", "cabinet_id")
        == expected
    )


def test_extract_window_is_half_open_in_crm_time_zone(spark):
    one_second = timedelta(seconds=1)
    timestamps = [RUN.start - one_second, RUN.start, RUN.end - one_second, RUN.end]
    modified_leads = [
        lead(i, created_at=MAY, date_modified=to_crm_epoch(ts))
        for i, ts in enumerate(timestamps)
    ]
    created_leads = [
        lead(10 + i, created_at=ts, date_modified=2**62)
        for i, ts in enumerate(timestamps)
    ]
    buys_df = make_table_df(
        spark, CRM_BUYS, *modified_leads, *created_leads, lead(20, created_at=None)
    )
    assert values(extract.extract_changed_buys(buys_df, RUN), "estate_buy_id") == [
        1,
        2,
        11,
        12,
    ]


def test_sync_upserts_latest_versions_and_is_idempotent(spark, warehouse):
    lead_with_run_time = lead(4, updated_at=RUN.run_time)
    existing_df = make_table_df(
        spark, LEADS, lead(1, agent_name="gone"), lead(2), lead_with_run_time
    )
    before_df = warehouse.write(LEADS, existing_df)
    buys_df = make_table_df(
        spark,
        CRM_BUYS,
        lead(1, "Бронь", date_modified=to_crm_epoch(NOON)),
        lead(1, "Я без времени"),
        lead(2),
        *[lead(3, contacts_id=5)] * 2,
        lead(None),
    )
    contacts = (
        {"contacts_id": 5, "contacts_buy_phones": phone} for phone in ("1", None, "2")
    )
    feed = build_lead_feed(buys_df, make_table_df(spark, CRM_CONTACTS, *contacts), RUN)
    for _ in range(2):
        summary = sync_feeds(warehouse, [feed], RUN)["leads"]
        assert (
            summary["null_keys"],
            summary["duplicate_keys"],
            summary["removed_rows"],
        ) == (1, 2, 6)
        columns = ("estate_buy_id", "status_name", "agent_name", "contacts_buy_phones")
        assert values(warehouse.read(LEADS), *columns) == [
            (1, "Бронь", None, None),
            (2, "Новая", None, None),
            (3, "Новая", None, "2"),
            (4, "Новая", None, None),
        ]
        assert warehouse.read(warehouse.tables()["leads_null_keys"]).count() == 1
    outcomes = collect_by_key(
        classify_row_changes(feed, before_df, warehouse.read(LEADS)),
        "row_id",
        "outcome",
    )
    assert outcomes == {1: "changed", 2: "refreshed", 3: "inserted", 4: "kept"}


@pytest.mark.usefixtures("without_broadcasts")
def test_sync_profiles_extract_joined_with_contacts(spark, warehouse, sample_dir):
    feed = build_lead_feed(*read_tables(spark, sample_dir, CRM_BUYS, CRM_CONTACTS), RUN)
    summary = sync_feeds(warehouse, [feed], RUN)["leads"]
    extract_df = crm_leads_extract(spark, sample_dir)
    assert (
        checks.compute_key_stats(extract_df, "estate_buy_id").first().asDict().items()
        <= summary.items()
    )
    profile_df = warehouse.read(warehouse.tables()["leads_null_profile"]).drop(
        "window_start"
    )
    assert values(profile_df) == values(checks.profile_nulls(extract_df))
    assert "contacts_buy_emails" in values(profile_df, "column_name")


@pytest.mark.parametrize("is_adopted", [False, True])
def test_sync_rewrites_only_affected_id_ranges(spark, warehouse, tmp_path, is_adopted):
    existing_rows = [touch(id_, 1, "old") for id_ in (1, 10**7, 10**7 + 1)]
    if is_adopted:
        append_records(tmp_path, LEAD_TOUCHES, *existing_rows)
        warehouse.adopt(str(tmp_path), LEAD_TOUCHES)
    else:
        warehouse.write(
            LEAD_TOUCHES, make_table_df(spark, LEAD_TOUCHES, *existing_rows)
        )
    files_before = set(warehouse.read(LEAD_TOUCHES).inputFiles())
    feed = build_touch_feed(make_table_df(spark, CRM_UTM, touch(10**7, 1, "new")), RUN)
    sync_feeds(warehouse, [feed], RUN, profile=False)
    synced_df = warehouse.read(LEAD_TOUCHES)
    assert collect_by_key(synced_df, "id", "utm_content") == {
        1: "old",
        10**7: "new",
        10**7 + 1: "old",
    }
    assert values(
        spark.read.parquet(*set(synced_df.inputFiles()) - files_before), "id"
    ) == [10**7, 10**7 + 1]


def test_sync_does_not_overwrite_concurrent_write(spark, warehouse):
    warehouse.write(LEAD_TOUCHES, make_table_df(spark, LEAD_TOUCHES, touch(1, 1)))
    feed = build_touch_feed(make_table_df(spark, CRM_UTM, touch(2, 1)), RUN)

    def inject_concurrent_write(extract_df):
        other_writer = Warehouse(spark, warehouse.root)
        other_writer.publish(
            other_writer.stage_append(
                LEAD_TOUCHES, make_table_df(spark, LEAD_TOUCHES, touch(3, 1))
            )
        )
        return feed.complete(extract_df)

    with pytest.raises(ConcurrentWriteError):
        sync_feeds(
            warehouse,
            [replace(feed, complete=inject_concurrent_write)],
            RUN,
            profile=False,
        )
    assert values(warehouse.read(LEAD_TOUCHES), "id") == [1, 3]


def test_strict_sync_fails_on_null_key_before_writing_either_table(spark, warehouse):
    lead_feed = build_lead_feed(
        make_table_df(spark, CRM_BUYS, lead(1)), make_table_df(spark, CRM_CONTACTS), RUN
    )
    touch_feed = build_touch_feed(make_table_df(spark, CRM_UTM, touch(None, 1)), RUN)
    with pytest.raises(NullKeyError, match="lead_touches"):
        sync_feeds(warehouse, [lead_feed, touch_feed], RUN, strict=True)
    assert warehouse.tables() == {} and warehouse.unused_folders() == []


def test_empty_extract_leaves_target_unchanged(spark, warehouse):
    warehouse.write(LEAD_TOUCHES, make_table_df(spark, LEAD_TOUCHES, touch(1, 1)))
    sync_feeds(
        warehouse,
        [
            build_touch_feed(
                make_table_df(spark, CRM_UTM, touch(2, 1, date_added=MAY)), RUN
            )
        ],
        RUN,
    )
    assert warehouse.version(LEAD_TOUCHES) == 1


def test_sync_conforms_to_existing_target_schema(spark, warehouse):
    legacy_df = make_df(
        spark,
        "id bigint, utm_source string, weight double, mine string",
        (1, "a", 1.0, "b"),
    )
    warehouse.write(replace(LEAD_TOUCHES, columns=dict(legacy_df.dtypes)), legacy_df)
    source_df = make_table_df(
        spark, CRM_UTM, touch(1, 1), touch(2, 1, yandex_cid=str(2**63))
    )
    feed = build_touch_feed(source_df.withColumn("weight", lit(float("nan"))), RUN)
    summary = sync_feeds(warehouse, [feed], RUN)["lead_touches"]
    assert "utm_medium" in summary["dropped_columns"] and summary[
        "unsupplied_columns"
    ] == ["mine"]
    assert values(warehouse.read(LEAD_TOUCHES)) == [
        (1, "yandex", None, "b"),
        (2, "yandex", None, None),
    ]
    overflows_df = warehouse.read(warehouse.tables()["lead_touches_overflows"])
    assert values(overflows_df) == [("yandex_cid", str(2**63), 1, 1, RUN.first_day)]


def test_sync_rejects_target_without_key_column(spark, warehouse):
    keyless_df = make_df(spark, "utm_source string", ("a",))
    warehouse.write(
        replace(LEAD_TOUCHES, columns=dict(keyless_df.dtypes), partition=None),
        keyless_df,
    )
    with pytest.raises(MissingColumnsError, match="lead_touches lacks the columns id"):
        sync_feeds(
            warehouse,
            [build_touch_feed(make_table_df(spark, CRM_UTM, touch(1, 1)), RUN)],
            RUN,
        )


def test_key_stats_are_zero_for_empty_input(spark):
    assert values(checks.compute_key_stats(make_table_df(spark, CRM_UTM), "id")) == [
        (0, 0, 0, 0, 0, True)
    ]


def test_overflow_example_limit_does_not_affect_counts(spark):
    overflow_values = [str(2**63 + i) for i in range(3)]
    input_df = make_df(
        spark,
        "a string, b string",
        *((x, "fine") for x in (*overflow_values, f" {overflow_values[0]}", None)),
    )
    overflows_df = checks.find_int64_overflows(input_df, ["a", "b"], examples=2)
    assert values(overflows_df) == [
        ("a", overflow_values[0], 2, 4),
        ("a", overflow_values[1], 1, 4),
    ]


def test_duplicate_sample_includes_contact_fanout_and_limits_by_row(spark):
    rows = [
        lead(None),
        lead(None),
        lead(1),
        lead(2, contacts_id=5),
        *[lead(3)] * 4,
        *[lead(4)] * 2,
    ]
    buys_df = extract.extract_changed_buys(make_table_df(spark, CRM_BUYS, *rows), RUN)
    contacts_df = make_table_df(
        spark, CRM_CONTACTS, {"contacts_id": 5}, {"contacts_id": 5}
    )
    assert values(
        checks.sample_duplicates(buys_df, contacts_df, count=5), "estate_buy_id"
    ) == [
        2,
        2,
        3,
        3,
        3,
    ]


def test_detects_drift_between_crm_and_warehouse(spark):
    modified_fields = {"date_modified": to_crm_epoch(NOON)}
    buys_df = make_table_df(
        spark,
        CRM_BUYS,
        lead(1),
        lead(2, **modified_fields),
        lead(3, **modified_fields),
        lead(3),
        lead(None),
    )
    existing_df = make_table_df(
        spark, LEADS, lead(2), lead(3, date_modified=NOON), lead(4)
    )
    findings = collect_by_key(
        checks.detect_drift(buys_df, existing_df), "estate_buy_id", "finding"
    )
    assert findings == {1: "missing", 2: "stale", 4: "erased"}
