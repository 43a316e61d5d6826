"""Tests for ad report parsing and fetch selection. The malformed files are synthetic."""

from datetime import date, timedelta
from decimal import Decimal

import pytest

from leadledger.ads import dictionary, facts, reports, slices
from leadledger.ads.accounts import parse_account_cabinets
from leadledger.errors import InvalidAccountError
from leadledger.schemas import AD_CAMPAIGN_DAILY, AD_REPORTS, CABINETS, CAMPAIGNS
from tests.building import (
    DAY,
    HEADER,
    NOON,
    RUN,
    collect_by_key,
    make_campaign_record,
    make_fetch_records,
    make_table_df,
    make_report_line,
    report,
    make_spend_record,
    values,
)

LATER = NOON + timedelta(hours=1)


def test_reports_status_and_row_counts_per_file(spark):
    header = HEADER["campaign"]
    valid_line = make_report_line(1, 5)
    cases = {
        None: ("no_body", 0, 0),
        "": ("no_body", 0, 0),
        '{"error": "busy"}': ("no_header", 0, 0),
        " \t \n\u00a0\r\nTotal rows:\t0": ("ok", 0, 0),
        header: ("ok", 0, 0),
        "Date\tCost\nshort": ("ok", 0, 1),
        "Date\tCost\n2026-07-02\t5": ("missing_columns", 1, 0),
        f"{header.lower()}\n{valid_line}": ("missing_columns", 1, 0),
        f"Report name\tx\ntitle\n{header}\r\r\n\n{valid_line}\r\n{valid_line}\tmore\n{header}": (
            "ok",
            2,
            1,
        ),
    }
    files = [report(i, "campaign", body=body) for i, body in enumerate(cases)]
    status_df = reports.get_file_status(
        make_table_df(spark, AD_REPORTS, *files, *files)
    )
    actual = collect_by_key(status_df, "file_id", "status", "good_rows", "bad_rows")
    assert actual == dict(enumerate(cases.values()))


def test_parses_fields_by_header_name_and_treats_quotes_as_literals(spark):
    column_names = "Cost Placement Clicks Cost Impressions CampaignType CampaignName CampaignId Date"
    header = column_names.replace(" ", "\t")
    body = f'{header}\n\n1234567\tsite\t--\t9\t12.7\t T \t"open\rquote\t 8 \t2026-02-30\r\n'
    (row,) = reports.parse_typed_rows(
        make_table_df(spark, AD_REPORTS, report(1, "campaign", body=body))
    ).collect()
    assert (row.line_no, row.cost, row.clicks, row.impressions) == (
        3,
        Decimal("1.234567"),
        0,
        12,
    )
    assert (row.campaign_id, row.campaign_name, row.campaign_type) == (
        8,
        '"open\rquote',
        " T ",
    )
    assert (row.stat_date, row.placement, row.bounces, row.criterion_id) == (None,) * 4


def test_rejected_records_include_line_and_reason(spark):
    wrong_date_line = make_report_line(1, 5, day="2026-07-03")
    files = [
        report(
            1,
            "campaign",
            make_report_line(1, 5),
            "short\r",
            wrong_date_line,
            make_report_line("?", "n/a"),
        ),
        report(2, "campaign", body=None),
        report(
            3,
            "placement",
            body=f"{HEADER['campaign']}\n{make_report_line(1, 5)}\nshort",
        ),
        report(4, "campaign", body="\n"),
    ]
    rejected_df = reports.get_rejected_records(
        make_table_df(spark, AD_REPORTS, *files, *files)
    )
    assert values(rejected_df, "file_id", "line_no", "line", "reason") == [
        (1, 4, "short", "wrong_width"),
        (1, 5, wrong_date_line, "bad_date"),
        (2, 0, None, "no_body"),
        (3, 0, None, "missing_columns"),
    ]


def test_selects_latest_complete_valid_fetch(spark):
    files = [
        *make_fetch_records(10, 1, cabinet_id="newest"),
        *make_fetch_records(20, None, cabinet_id="newest", fetched_at=LATER),
        *make_fetch_records(30, 1, cabinet_id="older"),
        *make_fetch_records(40, 1, cabinet_id="older", fetched_at=LATER),
        report(43, "campaign", body="", cabinet_id="older", fetched_at=LATER),
        *make_fetch_records(50, 1, cabinet_id="split")[:2],
        *make_fetch_records(60, 1, cabinet_id="split", fetched_at=LATER)[2:],
    ]
    status_df = slices.get_slice_status(make_table_df(spark, AD_REPORTS, *files))
    assert collect_by_key(
        status_df, "cabinet_id", "fetches", "complete_fetches", "chosen_fetched_at"
    ) == {
        "newest": (2, 2, LATER),
        "older": (2, 1, NOON),
        "split": (2, 0, None),
    }


def test_sums_rows_with_matching_labels_and_overwrites_on_conflict(spark):
    first_file = report(
        1,
        "campaign",
        make_report_line(1, 1, name="B"),
        make_report_line(1, 1, name="B"),
        make_report_line("x", 16),
    )
    second_file = report(
        2,
        "campaign",
        make_report_line(1, 2, name="B"),
        make_report_line(1, 8, name="A"),
        make_report_line("y", 32),
    )
    files_df = make_table_df(spark, AD_REPORTS, first_file, second_file)
    report_type = reports.CAMPAIGN_REPORT
    facts_df = facts.build_fact_rows(files_df, report_type, RUN.run_time)
    assert collect_by_key(facts_df, "campaign_id", "campaign_name", "cost * 1e6") == {
        1: ("B", 4),
        0: ("Spring", 32),
    }
    collisions_df = facts.summarize_key_collisions(files_df, report_type)
    assert collect_by_key(collisions_df, "campaign_id", "dropped_cost * 1000000") == {
        1: 8,
        0: 16,
    }


def test_placements_are_trimmed_before_aggregation(spark):
    file = report(
        1,
        "placement",
        make_report_line(1, 1, "\u00a0a.example "),
        make_report_line(1, 1, "a.example"),
    )
    facts_df = facts.build_fact_rows(
        make_table_df(spark, AD_REPORTS, file), reports.PLACEMENT_REPORT, RUN.run_time
    )
    assert values(facts_df, "placement", "clicks", "bounces") == [("a.example", 20, 0)]


def test_dictionary_upsert_uses_first_line_of_last_loaded_slice(spark):
    files = [
        report(
            1,
            "campaign",
            make_report_line(1, 1, name="other cabinet"),
            report_date=date(2026, 7, 9),
        ),
        report(
            2,
            "campaign",
            make_report_line(1, 1, name="earlier"),
            cabinet_id="z",
            report_date=date(2026, 7, 1),
        ),
        report(
            3,
            "campaign",
            make_report_line(1, 1, name="wins", day="?"),
            make_report_line(1, 1, name="x"),
            cabinet_id="z",
        ),
    ]
    updates_df = dictionary.entries_from_reports(
        make_table_df(spark, AD_REPORTS, *files)
    )
    existing_df = make_table_df(
        spark, CAMPAIGNS, make_campaign_record(1), make_campaign_record(2)
    )
    merged_df = dictionary.upsert_campaign_dictionary(
        existing_df, updates_df, RUN.run_time
    )
    assert values(merged_df) == [
        (1, "wins", "TEXT", "z", RUN.run_time),
        (2, "Campaign 2", None, "cab", None),
    ]


def test_reverting_campaign_name_creates_new_version(spark):
    names_by_day = {1: "a", 2: None, 5: "a", 6: "b", 9: "a"}
    daily_rows = (
        make_spend_record(1, 1, stat_date=date(2026, 7, day), campaign_name=name)
        for day, name in names_by_day.items()
    )
    history_df = dictionary.build_campaign_history(
        make_table_df(spark, AD_CAMPAIGN_DAILY, *daily_rows)
    )
    actual = values(
        history_df, "version_no", "campaign_name", "day(valid_from)", "day(valid_to)"
    )
    assert actual == [(1, "a", 1, 6), (2, "b", 6, 9), (3, "a", 9, None)]


def test_calendar_covers_listed_and_unlisted_cabinets(spark):
    cabinets_df = make_table_df(
        spark, CABINETS, {"cabinet_id": "quiet"}, {"cabinet_id": "quiet"}, {}
    )
    files_df = make_table_df(
        spark, AD_REPORTS, report(1, "campaign"), report(1, "campaign")
    )
    calendar_df = slices.build_report_calendar(cabinets_df, files_df, RUN)
    assert (calendar_df.count(), calendar_df.filter("in_month_load").count()) == (
        2 * 195 * 3,
        2 * 14 * 3,
    )
    assert values(calendar_df.filter("files > 0")) == [
        ("cab", DAY, "campaign", True, 1, NOON)
    ]


def test_missing_cabinet_id_falls_back_to_login(spark):
    # The token is a dummy value for this test.
    accounts_json = (
        '[{"login": "anna", "token": "plum"}, {"login": "boris", "cabinet_id": "cab"}]'
    )
    assert values(parse_account_cabinets(spark, accounts_json)) == [("anna",), ("cab",)]
    assert parse_account_cabinets(spark, "[]").isEmpty()
    for malformed_json in ('[{"token": "plum"}]', '{"token": "plum"', '["plum"]'):
        with pytest.raises(InvalidAccountError) as exc_info:
            parse_account_cabinets(spark, malformed_json)
        assert "plum" not in str(exc_info.value) and exc_info.value.__context__ is None
