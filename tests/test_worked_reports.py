"""Test monitors, reports and job summaries on small datasets against hand-calculated results."""

from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest

from leadledger.ads.queries import account_audit
from leadledger.analytics import funnels, keywords, sketches
from leadledger.analytics.spend import compare_devices
from leadledger.crm.checks import profile_nulls
from leadledger.marts import dashboard
from leadledger.plans import queries as jobs
from leadledger.quality import monitors
from leadledger.quality.attribution import find_unknown_campaigns
from leadledger.runs import LoadRun
from leadledger.schemas import (
    AD_CAMPAIGN_DAILY,
    AD_CRITERION_DAILY,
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
from tests.building import (
    DAY,
    NOON,
    RUN,
    attributed,
    collect_by_key,
    make_campaign_record,
    append_records,
    make_criterion_record,
    to_crm_epoch,
    make_fetch_records,
    make_table_df,
    lead,
    project,
    make_spend_record,
    touch,
    make_df,
    values,
)

AS_OF = date(2026, 7, 14)
MAY_31, JUNE_1, JUNE_30, JULY_1 = (
    date(2026, *day) for day in ((5, 31), (6, 1), (6, 30), (7, 1))
)
CLOSED_DEAL_STATUS = "Сделка проведена"


def test_latest_unresolved_leads_break_ties_by_highest_id(spark):
    latest_leads = [attributed(None, "Удалено", buy_id=id_) for id_ in range(199)]
    tied_leads = [
        attributed(None, buy_id=id_, lead_date=JULY_1) for id_ in (501, 502, 500)
    ]
    excluded_leads = [
        attributed(None, buy_id=900, lead_date=JUNE_30),
        attributed(1, buy_id=901),
    ]
    result_df = monitors.get_latest_unresolved_leads(
        make_table_df(
            spark, ATTRIBUTED_LEADS, *latest_leads, *tied_leads, *excluded_leads
        )
    )
    assert values(result_df, "buy_id") == [*range(199), 502]


def test_daily_leads_include_start_date_deleted_leads_and_null_cabinet_names(spark):
    rows = [
        attributed(1, lead_date=JUNE_30),
        attributed(1, "Бронь", lead_date=JULY_1),
        attributed(1, "Удалено", lead_date=JULY_1),
        attributed(1, lead_date=JULY_1, cabinet_name="cab"),
        attributed(1, cabinet_name=None),
    ]
    result_df = monitors.summarize_daily_leads(
        make_table_df(spark, ATTRIBUTED_LEADS, *rows), JULY_1
    )
    assert values(result_df) == [
        (JULY_1, "Cab", 2, 1),
        (JULY_1, "cab", 1, 0),
        (DAY, None, 1, 0),
    ]


def test_recent_totals_use_seven_day_lookback_and_include_future_dates(spark):
    measures = {"impressions": 9, "clicks": 5, "cost": 3, "total_leads": 2, "lead": 1}
    before_cutoff, cutoff, future_date = (
        AS_OF + timedelta(days=n) for n in (-8, -7, 30)
    )
    group_keys = [
        (before_cutoff, "A"),
        (cutoff, "A"),
        (cutoff, "A"),
        (cutoff, None),
        (future_date, "A"),
    ]
    rows = (
        {"stat_date": day, "cabinet_name": name, **measures} for day, name in group_keys
    )
    assert values(
        monitors.summarize_recent_totals(
            make_table_df(spark, CAMPAIGN_MART, *rows), AS_OF
        )
    ) == [
        (cutoff, None, 9, 5, 3, 2, 1),
        (cutoff, "A", 18, 10, 6, 4, 2),
        (future_date, "A", 9, 5, 3, 2, 1),
    ]


def test_row_type_summary_uses_thirty_day_lookback_and_keeps_negative_costs(spark):
    mart_df = make_df(
        spark,
        "stat_date date, row_type string, cost bigint, total_leads bigint, target_leads bigint",
        (date(2026, 6, 13), "other", 100, 1, 1),
        (date(2026, 6, 14), "cost_gap", -7, 0, 0),
        (date(2027, 1, 1), "cost_gap", 2, 0, 0),
        (AS_OF, "unresolved_yandex", 0, 3, 1),
    )
    result_df = monitors.summarize_row_types(mart_df, AS_OF)
    assert values(result_df) == [
        ("cost_gap", 2, -5, 0, 0),
        ("unresolved_yandex", 1, 0, 3, 1),
    ]


def test_null_profile_counts_only_nulls_and_includes_duplicate_rows(spark):
    rows = [(None, 0, ""), (None, 0, ""), ("", None, " "), ("undefined", 0, "x")]
    result_df = profile_nulls(
        make_df(spark, "name string, amount bigint, note string", *rows)
    )
    assert values(result_df) == [("amount", 1, 0.25), ("name", 2, 0.5)]


def test_device_cost_share_is_computed_per_campaign(spark):
    rows = [
        make_criterion_record(1, 10, 100, 100),
        make_criterion_record(1, 10, 100, 50, stat_date=JUNE_1, clicks=None),
        make_criterion_record(1, 10, 100, 50, device="", impressions=None, clicks=0),
        make_criterion_record(2, 10, 100, None),
    ]
    assert values(compare_devices(make_table_df(spark, AD_CRITERION_DAILY, *rows))) == [
        ("cab", 1, "", 0, 0, 61, None, None, 0.25),
        ("cab", 1, "MOBILE", 200, 10, 183, 0.05, 18.3, 0.75),
        ("cab", 2, "MOBILE", 100, 10, 0, 0.1, 0, None),
    ]


def test_source_funnel_distinguishes_missing_from_untagged_touches(spark):
    leads = [
        lead(1, CLOSED_DEAL_STATUS, deal_sum=70),
        lead(2, deal_sum=5),
        lead(3, "Удалено"),
        lead(4, "Бронь"),
        lead(5, created_at=datetime(2026, 6, 30, 23, 59)),
        lead(6, created_at=None),
    ]
    touches = [touch(1, 1, utm_source=" Yandex"), touch(2, 2), touch(3, 3), touch(6, 6)]
    touches += [
        touch(4, 4, utm_source=None, utm_medium=None),
        touch(7, 1, utm_source="mail"),
    ]
    result_df = funnels.build_source_funnel(
        make_table_df(spark, LEADS, *leads),
        make_table_df(spark, LEAD_TOUCHES, *touches),
    )
    assert values(result_df) == [
        (JUNE_1, None, None, 1, 0, 0, 0, 0),
        (JULY_1, "", "", 1, 1, 0, 0, 1),
        (JULY_1, "yandex", "cpc", 2, 1, 1, 70, 0.5),
    ]


def test_compares_id_based_and_status_based_deal_definitions(spark):
    rows = [
        attributed(1, CLOSED_DEAL_STATUS, deal_id=1, deal_sum=1),
        attributed(1, "Сделка совершена", deal_id=0, deal_sum=10),
        attributed(1, CLOSED_DEAL_STATUS, deal_sum=100),
        attributed(1, "Бронь", deal_id=2, deal_sum=1_000),
        attributed(1, "Удалено", deal_id=3, deal_sum=10_000),
        attributed(None, cabinet_id=None, deal_id=-1, lead_date=JUNE_30),
    ]
    assert values(
        funnels.compare_deal_definitions(make_table_df(spark, ATTRIBUTED_LEADS, *rows))
    ) == [
        (JUNE_1, None, 0, 0, 0, 0, 0, 0),
        (JULY_1, "cab", 2, 3, 1, 2, 1_111, 111),
    ]


def test_frequent_placement_threshold_is_half_a_percent_of_rows(spark):
    placements = (
        [""] * 5 + ["site"] * 3 + ["SITE"] * 3 + [f"rare {n}" for n in range(989)]
    )
    placements_df = make_table_df(
        spark, AD_PLACEMENT_DAILY, *({"placement": name} for name in placements)
    )
    assert values(sketches.find_frequent_placements(placements_df)) == [("", 5)]


def test_unknown_campaigns_are_unmatched_ids_from_non_deleted_leads(spark):
    rows = [
        attributed(None, "Бронь", parsed_campaign_id=7, lead_date=JUNE_1),
        attributed(None, parsed_campaign_id=7),
        attributed(None, "Удалено", parsed_campaign_id=7, lead_date=AS_OF),
        attributed(None, parsed_campaign_id=8),
        attributed(None),
        attributed(1, parsed_campaign_id=1),
    ]
    spend_df = make_table_df(
        spark,
        AD_CAMPAIGN_DAILY,
        make_spend_record(7, 1),
        make_spend_record(7, 1, stat_date=JUNE_1),
    )
    result_df = find_unknown_campaigns(
        make_table_df(spark, ATTRIBUTED_LEADS, *rows), spend_df
    )
    assert values(result_df) == [
        (7, 2, 1, JUNE_1, DAY, True),
        (8, 1, 0, DAY, DAY, False),
    ]


def test_keyword_is_counted_once_per_distinct_word(spark):
    keywords_by_id = {
        1: "Жильё ЖИЛЬЕ 2-к -даром",
        2: "+жилье",
        3: "---autotargeting",
        4: None,
        0: "zero",
    }
    fact_rows = [
        make_criterion_record(1, 10, id_, 50, criterion=text)
        for id_, text in keywords_by_id.items()
    ]
    common_fields = {
        "cabinet_id": "cab",
        "campaign_id": "1",
        "ad_group_id": 10,
        "criterion": "label",
    }
    mart_rows = (
        {**common_fields, "criterion_id": id_, "cost": 50, "total_leads": 2}
        for id_ in keywords_by_id
    )
    result_df = keywords.compute_word_performance(
        make_table_df(spark, CRITERION_MART, *mart_rows),
        make_table_df(spark, AD_CRITERION_DAILY, *fact_rows),
    )
    assert collect_by_key(
        result_df, "word", "criteria", "cost_with_vat", "cpl", "target_cpl"
    ) == {
        "жилье": (2, 122, 30.5, None),
        "2": (1, 61, 30.5, None),
        "к": (1, 61, 30.5, None),
    }


def test_empty_report_has_zero_grand_total(spark):
    result_df = dashboard.build_drilldown(
        dashboard.report_rows(make_table_df(spark, CRITERION_MART))
    )
    assert values(result_df, "depth", "clicks", "cost_with_vat", "cpc") == [
        (0, 0, 0, None)
    ]


@pytest.fixture
def stored(tmp_path) -> str:
    """Write input tables with a spend of 1 on four days, restated as 7 by reports for all but June 1.

    The May lead has since been deleted in the CRM, and the June lead was never loaded.
    """
    may_timestamp = datetime(2026, 5, 20)
    june_timestamp = datetime(2026, 6, 30, 23)
    days = (MAY_31, JUNE_1, JUNE_30, JULY_1)
    append_records(
        tmp_path,
        AD_CAMPAIGN_DAILY,
        *(make_spend_record(1, 1, stat_date=day) for day in days),
    )
    for index, day in enumerate((MAY_31, JUNE_30, JULY_1)):
        append_records(
            tmp_path,
            AD_REPORTS,
            *make_fetch_records(10 * index, 7, report_date=day) * 2,
        )
    append_records(
        tmp_path,
        CAMPAIGNS,
        {**make_campaign_record(1), "campaign_name": "Spring"},
        make_campaign_record(2, None),
    )
    append_records(tmp_path, LEADS, lead(1, created_at=may_timestamp))
    append_records(
        tmp_path, LEAD_TOUCHES, touch(1, 1, "cid:1", date_added=may_timestamp)
    )
    deleted_lead = lead(
        1, "Удалено", created_at=may_timestamp, date_modified=to_crm_epoch(NOON)
    )
    append_records(
        tmp_path, CRM_BUYS, deleted_lead, lead(2, "Бронь", created_at=june_timestamp)
    )
    append_records(tmp_path, CRM_UTM, touch(2, 2, "cid:1", date_added=june_timestamp))
    append_records(tmp_path, CABINETS, {"cabinet_id": "cab", "cabinet_name": "Cab"})
    append_records(
        tmp_path, PROJECT_MAP, project("a", cabinet_name="Cab"), project("b", "stray")
    )
    for table in (AD_PLACEMENT_DAILY, AD_CRITERION_DAILY, CRM_CONTACTS):
        append_records(tmp_path, table)
    return str(tmp_path)


def test_ad_report_ingestion_returns_expected_totals(spark, stored):
    assert values(jobs.ingest_ad_reports(spark, stored)) == [
        *(
            ("ad_campaign_daily", "cab", day, 1, 0, 100, 10, 1)
            for day in (MAY_31, JUNE_1, JUNE_30)
        ),
        ("ad_campaign_daily", "cab", JULY_1, 1, 1, 100, 10, 7),
        ("ad_criterion_daily", "cab", JULY_1, 1, 1, 100, 10, 7),
        ("ad_placement_daily", "cab", JULY_1, 1, 1, 100, 10, 7),
        ("campaigns", None, None, 1, 0, None, None, None),
        ("campaigns", "cab", None, 1, 1, None, None, None),
    ]


def test_backfill_updates_only_target_month(spark, stored):
    assert values(jobs.backfill_run(spark, stored).drop("cabinet_id")) == [
        (date(2026, 5, 20), 0, 0, 1, 1, 0, 0),
        (MAY_31, 1, 1, 0, 0, 0, 0),
        (JUNE_1, 1, 1, 0, 0, 0, 0),
        (JUNE_30, 1, 7, 0, 1, 0, 1),
        (JULY_1, 1, 1, 0, 0, 0, 0),
    ]


def test_incremental_refresh_marks_changed_rows_and_drops_emptied_days(spark, stored):
    is_changed_by_date = collect_by_key(
        jobs.incremental_mart_refresh(spark, stored), "stat_date", "is_changed"
    )
    assert is_changed_by_date == {
        MAY_31: False,
        JUNE_1: False,
        JUNE_30: False,
        JULY_1: True,
    }


def test_incremental_nightly_run_updates_report_costs(spark, stored):
    cost_by_date = collect_by_key(
        jobs.incremental_nightly_run(spark, stored), "stat_date", "cost_with_vat"
    )
    unchanged_costs = dict.fromkeys((MAY_31, JUNE_1, JUNE_30), Decimal("1.22"))
    assert cost_by_date == {**unchanged_costs, JULY_1: Decimal("8.54")}


@pytest.mark.parametrize(
    ("target_date", "finding"), [(JULY_1, "ok"), (DAY, "incomplete")]
)
def test_account_audit_expects_reports_only_from_configured_accounts(
    spark, stored, target_date, finding
):
    accounts_json = '[{"login": "quiet"}, {"login": "anna", "cabinet_id": "cab"}]'
    result_df = account_audit(
        spark, stored, LoadRun(target_date, RUN.run_time), accounts_json
    )
    assert values(result_df) == [
        ("cab", finding, 1, 4, JULY_1, "Cab", "Cab", True),
        ("quiet", "silent", 0, 0, None, None, None, False),
        ("stray", "unlisted", 0, 0, None, None, None, False),
    ]
