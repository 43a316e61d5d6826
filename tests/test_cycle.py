"""End-to-end tests for the nightly cycle: recovery, reconciliation, refreshes and the CLI."""

import json
import logging
from dataclasses import replace
from datetime import date, datetime, timedelta

import pytest

from leadledger import cli
from leadledger.errors import (
    ChangedSettingsError,
    MissingColumnsError,
    ReconciliationError,
)
from leadledger.plans import rebuild, refresh
from leadledger.plans.ad_load import load_ad_reports
from leadledger.plans.crm_sync import build_crm_feeds, sync_feeds
from leadledger.plans.cycle import run_cycle
from leadledger.plans.health import check_health
from leadledger.plans.journal import FAILED, SKIPPED, SUCCEEDED, Journal, read_journal
from leadledger.rules import Rules
from leadledger.schemas import (
    AD_CAMPAIGN_DAILY,
    AD_CRITERION_DAILY,
    AD_REPORTS,
    CABINETS,
    CAMPAIGN_MART,
    CRITERION_MART,
    CRM_BUYS,
    CRM_CONTACTS,
    CRM_UTM,
    DERIVED_TABLES,
    LEAD_TOUCHES,
    LEADS,
    PROJECT_MAP,
)
from leadledger.sources.inputs import Inputs
from leadledger.sources.warehouse import Warehouse
from tests.building import (
    DAY,
    NOON,
    RUN,
    collect_by_key,
    append_records,
    to_crm_epoch,
    make_fetch_records,
    make_table_df,
    lead,
    make_report_line,
    project,
    report,
    make_spend_record,
    touch,
    make_df,
    values,
)

NEXT_RUN = replace(RUN, run_time=RUN.run_time + timedelta(days=1))
LATER = NOON + timedelta(hours=1)


@pytest.fixture
def folder(tmp_path):
    """Create an input directory with one day of spend and one lead."""
    folder = tmp_path / "inputs"
    append_records(folder, AD_REPORTS, *make_fetch_records(10, 7))
    append_records(folder, CRM_BUYS, lead(1))
    append_records(folder, CRM_UTM, touch(1, 1, "cid:1|gid:10|phid:100"))
    append_records(folder, CRM_CONTACTS)
    append_records(folder, CABINETS, {"cabinet_id": "cab", "cabinet_name": "Cab"})
    append_records(folder, PROJECT_MAP, project("river"))
    return folder


@pytest.fixture
def inputs(spark, folder):
    return Inputs(spark, str(folder))


def crash_before_write(warehouse, table):
    """Return a warehouse with the same root that simulates a crash before staging ``table``."""

    class FailingWarehouse(Warehouse):
        def stage(self, target, rows, *args, **kwargs):
            if target.name == table.name:
                raise InterruptedError(table.name)
            return super().stage(target, rows, *args, **kwargs)

    return FailingWarehouse(warehouse.spark, warehouse.root)


def test_cycle_resumes_correctly_after_two_crashes(warehouse, inputs):
    with pytest.raises(InterruptedError):
        run_cycle(crash_before_write(warehouse, AD_CRITERION_DAILY), inputs, RUN)
    assert warehouse.read(AD_CAMPAIGN_DAILY).isEmpty()
    assert any(AD_CAMPAIGN_DAILY.name in path for path in warehouse.unused_folders())

    with pytest.raises(InterruptedError):
        run_cycle(crash_before_write(warehouse, CRITERION_MART), inputs, RUN)
    assert warehouse.read(CAMPAIGN_MART).isEmpty()

    outcomes = run_cycle(warehouse, inputs, RUN)
    assert [job for job, outcome in outcomes.items() if outcome != SKIPPED] == [
        "criterion_mart"
    ]
    for mart in (CAMPAIGN_MART, CRITERION_MART):
        assert values(warehouse.read(mart), "cost", "total_leads") == [(7, 1)]
    history = values(
        read_journal(warehouse).filter("job = 'load_ads'"), "attempt", "outcome"
    )
    assert history == [(1, FAILED), (2, SUCCEEDED), (3, SKIPPED)]


def test_completed_job_reruns_when_input_changes(spark, warehouse):
    calls = []
    for change_input in (False, False, True):
        if change_input:
            warehouse.write(LEADS, make_table_df(spark, LEADS, lead(1)))
        Journal(warehouse, RUN).perform("count", lambda: calls.append(1), reads=[LEADS])
    Journal(warehouse, RUN, resume=False).perform(
        "count", lambda: calls.append(2), reads=[LEADS]
    )
    Journal(warehouse, NEXT_RUN).perform(
        "count", lambda: calls.append(3), reads=[LEADS]
    )
    assert calls == [1, 1, 2, 3]


def test_mart_mismatches_are_recorded_and_block_publishing(
    warehouse, inputs, folder, monkeypatch
):
    run_cycle(warehouse, inputs, RUN)
    append_records(folder, AD_REPORTS, *make_fetch_records(20, 9, fetched_at=LATER))
    monkeypatch.setattr(
        rebuild, "build_criterion_mart", lambda *_: warehouse.read(CRITERION_MART)
    )
    with pytest.raises(ReconciliationError):
        run_cycle(warehouse, inputs, NEXT_RUN)
    assert values(warehouse.read(AD_CAMPAIGN_DAILY), "cost") == [9]
    for mart in (CAMPAIGN_MART, CRITERION_MART):
        assert values(warehouse.read(mart), "cost") == [7]
    mismatches_df = warehouse.read(warehouse.tables()[rebuild.MISMATCHES])
    assert values(mismatches_df, "stat_date", "campaign_id", "diff_cost") == [
        (DAY, "1", 2)
    ]

    monkeypatch.undo()
    run_cycle(warehouse, inputs, NEXT_RUN)
    assert values(warehouse.read(CAMPAIGN_MART), "cost") == [9]
    assert warehouse.read(warehouse.tables()[rebuild.MISMATCHES]).isEmpty()


def test_cycle_fails_on_missing_required_source_column(spark, warehouse, tmp_path):
    incomplete_table = replace(PROJECT_MAP, columns=PROJECT_MAP.pick("project_key"))
    for table in (
        AD_REPORTS,
        CRM_BUYS,
        CRM_CONTACTS,
        CRM_UTM,
        CABINETS,
        incomplete_table,
    ):
        append_records(tmp_path, table)
    with pytest.raises(
        MissingColumnsError, match="project_map lacks the columns cabinet_id"
    ):
        run_cycle(warehouse, Inputs(spark, str(tmp_path)), RUN)


def test_refresh_rewrites_affected_days_and_matches_full_rebuild(
    warehouse, inputs, folder
):
    timestamps = {month: datetime(2026, month, 5) for month in range(2, 7)}
    tags = {2: "cid:1", 3: "cid:1", 4: "cid:2", 5: "cid:1"}
    append_records(
        folder,
        CRM_BUYS,
        *(lead(month, created_at=ts) for month, ts in timestamps.items()),
    )
    append_records(
        folder,
        CRM_UTM,
        *(touch(m, m, tag, date_added=timestamps[m]) for m, tag in tags.items()),
    )
    append_records(
        folder, AD_REPORTS, *make_fetch_records(20, 3, report_date=date(2026, 7, 3))
    )
    run_cycle(warehouse, inputs, replace(RUN, full_load=True))

    # Delete March's lead, add April's missing campaign, reassign May's touch to June's lead
    # and remove all spend for 3 July. February is unchanged.
    append_records(
        folder,
        CRM_BUYS,
        lead(3, "Удалено", created_at=timestamps[3], date_modified=to_crm_epoch(NOON)),
    )
    append_records(
        folder, AD_REPORTS, report(30, "campaign", make_report_line(2, 10**6))
    )
    append_records(
        folder, CRM_UTM, touch(5, 6, "cid:1", date_added=timestamps[5], updated_at=NOON)
    )
    append_records(
        folder,
        AD_REPORTS,
        *make_fetch_records(40, None, report_date=date(2026, 7, 3), fetched_at=LATER),
    )
    load_ad_reports(warehouse, inputs.reports(NEXT_RUN), inputs.cabinets(), NEXT_RUN)
    sync_feeds(
        warehouse,
        build_crm_feeds(*inputs.crm_rows(NEXT_RUN), NEXT_RUN),
        NEXT_RUN,
        profile=False,
    )

    def collect_derived_tables():
        return [
            values(warehouse.read(t).drop("created_at", "loaded_at"))
            for t in DERIVED_TABLES
        ]

    # Delay the refresh by one run, as if it had failed the previous night.
    delayed_run = replace(RUN, run_time=RUN.run_time + timedelta(days=2))
    refreshed_days = refresh.refresh_marts(
        warehouse, inputs.cabinets(), inputs.project_map(), delayed_run
    )
    assert refreshed_days == [
        *(timestamps[month].date() for month in (3, 4, 5, 6)),
        DAY,
        date(2026, 7, 3),
    ]
    unchanged_df = warehouse.read(CAMPAIGN_MART).filter(
        f"created_at = '{RUN.run_time}'"
    )
    assert values(unchanged_df, "stat_date") == [timestamps[2].date()]
    refreshed_rows = collect_derived_tables()
    rebuild.rebuild_attribution(warehouse, inputs.project_map(), NEXT_RUN)
    rebuild.rebuild_campaign_mart(warehouse, inputs.cabinets(), NEXT_RUN)
    rebuild.rebuild_criterion_mart(warehouse)
    assert refreshed_rows == collect_derived_tables()


def test_incremental_cycle_skips_unaffected_partitions_and_detects_changed_settings(
    warehouse, inputs, folder
):
    may = datetime(2026, 5, 5)
    append_records(folder, CRM_BUYS, lead(5, created_at=may))
    append_records(folder, CRM_UTM, touch(5, 5, "cid:1", date_added=may))
    run_cycle(warehouse, inputs, replace(RUN, full_load=True))

    def get_partition_files(day):
        all_files = (
            path
            for table in DERIVED_TABLES
            for path in warehouse.read(table).inputFiles()
        )
        return {path for path in all_files if f"={day}/" in path}

    # Spread the mart across many directories to simulate months of refreshes.
    filler_df = make_table_df(warehouse.spark, CRITERION_MART, {"stat_date": DAY})
    staged_append = warehouse.stage_append(CRITERION_MART, filler_df)
    for _ in range(70):
        warehouse.publish(
            replace(staged_append, base_version=warehouse.version(CRITERION_MART))
        )
    may_files = get_partition_files(may.date())
    append_records(folder, AD_REPORTS, *make_fetch_records(20, 9, fetched_at=LATER))
    assert "refresh_marts" in run_cycle(warehouse, inputs, NEXT_RUN, incremental=True)
    assert len(may_files) == 3 and get_partition_files(may.date()) == may_files
    assert collect_by_key(warehouse.read(CRITERION_MART), "stat_date", "cost") == {
        may.date(): 0,
        DAY: 9,
    }

    lookups = inputs.cabinets(), inputs.project_map()
    for *case_lookups, rules in (
        (*lookups, Rules(deleted_status="новая")),
        (lookups[0].limit(0), lookups[1], Rules()),
        (lookups[0], lookups[1].replace("river", "lake"), Rules()),
    ):
        with pytest.raises(ChangedSettingsError):
            refresh.refresh_marts(warehouse, *case_lookups, NEXT_RUN, rules)


def test_refresh_reads_only_touches_of_affected_leads(spark, warehouse):
    warehouse.write(
        LEADS,
        make_table_df(spark, LEADS, lead(1), lead(2, created_at=datetime(2026, 5, 5))),
    )
    warehouse.write(
        LEAD_TOUCHES,
        make_table_df(spark, LEAD_TOUCHES, touch(7, 1), touch(8, 2), touch(9, 3)),
    )
    leads_df, touches_df = refresh.read_leads_for_days(warehouse.snapshot(), [DAY])
    assert (values(leads_df, "estate_buy_id"), values(touches_df, "id")) == ([1], [7])


def test_health_check_covers_full_history(spark, warehouse):
    inactive_cabinet_spend = make_spend_record(
        1, 1, cabinet_id="silent", stat_date=DAY - timedelta(days=60)
    )
    warehouse.write(
        AD_CAMPAIGN_DAILY,
        make_table_df(
            spark, AD_CAMPAIGN_DAILY, inactive_cabinet_spend, make_spend_record(1, 1)
        ),
    )
    current_row = {"stat_date": DAY, "campaign_id": "1", "cost": 1}
    january_row = {**current_row, "stat_date": date(2026, 1, 5)}
    warehouse.write(
        CAMPAIGN_MART, make_table_df(spark, CAMPAIGN_MART, january_row, current_row)
    )
    warehouse.write(CRITERION_MART, make_table_df(spark, CRITERION_MART, current_row))
    findings = collect_by_key(
        check_health(warehouse.snapshot(), DAY), "check_name", "findings"
    )
    assert (
        findings["mart_mismatches"],
        findings["silent_cabinets"],
        findings["stale_spend"],
    ) == (1, 1, 0)


def test_mart_schema_upgrade_is_idempotent(spark, warehouse):
    legacy_df = make_df(
        spark, "stat_date date, campaign_id bigint, note string", (DAY, 7, "mine")
    )
    warehouse.write(replace(CAMPAIGN_MART, columns=dict(legacy_df.dtypes)), legacy_df)
    assert "campaign_id" in rebuild.upgrade_campaign_mart(warehouse, RUN.run_time)
    assert rebuild.upgrade_campaign_mart(warehouse, NEXT_RUN.run_time) == []
    columns = ("campaign_id", "lead", "row_type", "created_at", "note")
    assert values(warehouse.read(CAMPAIGN_MART), *columns) == [
        ("7", 0, None, RUN.run_time, "mine")
    ]


def test_rebuild_migrates_legacy_mart_to_current_schema(spark, warehouse, inputs):
    legacy_df = make_df(spark, "stat_date date, campaign_id bigint", (DAY, 7))
    warehouse.write(replace(CAMPAIGN_MART, columns=dict(legacy_df.dtypes)), legacy_df)
    summary = rebuild.rebuild_campaign_mart(warehouse, inputs.cabinets(), RUN)
    assert "campaign_id" in summary["upgraded_columns"]
    assert warehouse.tables()[CAMPAIGN_MART.name] == CAMPAIGN_MART


def test_attribution_warns_without_recent_leads(warehouse, inputs, caplog):
    with caplog.at_level(logging.WARNING):
        assert (
            rebuild.rebuild_attribution(warehouse, inputs.project_map(), RUN)[
                "row_count"
            ]
            == 0
        )
    assert "no lead was attributed" in caplog.text


def test_cli_runs_jobs_individually(warehouse, folder, capsys):
    def run_cli(*args):
        exit_code = cli.main([*args, "--warehouse", warehouse.root])
        captured = capsys.readouterr()
        return exit_code, captured.err if exit_code else captured.out

    time_args = ("--run-time", "2026-07-14T23:00")
    run_args = ("--inputs", str(folder), *time_args)
    exit_code, message = run_cli("load-ads", *run_args, "--strict")
    assert exit_code == 1 and "13 expected cabinet-days" in message
    assert json.loads(run_cli("sync-crm", *run_args)[1])["leads"]["row_count"] == 1
    assert json.loads(run_cli("attribute-leads", *run_args)[1])["max_lead_date"] == str(
        DAY
    )
    assert run_cli("campaign-mart", *run_args)[0] == run_cli("criterion-mart")[0] == 0
    assert (
        "8.54" in run_cli("sql", "SELECT sum(cost_with_vat) FROM criterion_report")[1]
    )

    assert run_cli("check", *time_args, "--target-date", str(DAY))[0] == 0
    exit_code, message = run_cli("check", *time_args)
    assert (
        exit_code == 1
        and "stale_spend: 1" in message
        and "silent_cabinets: 1" in message
    )
    assert run_cli("stream", "tagging_monitor", *run_args)[0] == 0
    assert "hourly_tagging" in warehouse.tables()
    assert (
        "after the run time"
        in run_cli("nightly", *run_args, "--target-date", "2026-08-01")[1]
    )
    assert "bi.url is not set" in run_cli("export")[1]
    assert run_cli("compact")[0] == 0
    assert json.loads(run_cli("compact")[1]) == {
        "merged": {},
        "freed": [],
        "expired": [],
    }
    publish_output = run_cli(
        "publish", "--namespace", "by_command", "--objects", "campaign_mart"
    )[1]
    assert json.loads(publish_output) == ["by_command.campaign_mart"]
    (folder / "accounts.json").write_text('[{"login": "a"}, {"login": "b"}]')
    load_output = run_cli(
        "load-ads", *run_args, "--accounts", f"{folder}/accounts.json"
    )[1]
    assert json.loads(load_output)["unloaded_slices"] == 2 * 14


def test_cli_lists_and_runs_named_queries(spark, folder, tmp_path, capsys):
    assert cli.main(["queries"]) == 0
    assert "cabinet-days" in json.loads(capsys.readouterr().out)["complete_slices"]
    output_path = str(tmp_path / "result")
    assert (
        cli.main(
            [
                "query",
                "complete_slices",
                "--inputs",
                str(folder),
                "--output",
                output_path,
            ]
        )
        == 0
    )
    assert values(spark.read.parquet(output_path), "is_complete") == [True]
