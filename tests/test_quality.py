"""Tests for data quality monitors, alerts and audits."""

from datetime import date, timedelta

from leadledger.attribution.leads import attribute_leads
from leadledger.quality import alerts, attribution, monitors
from leadledger.quality.spend import find_grain_mismatches, find_restatements
from leadledger.schemas import (
    AD_CAMPAIGN_DAILY,
    ATTRIBUTED_LEADS,
    CAMPAIGNS,
    LEAD_TOUCHES,
    LEADS,
    PROJECT_MAP,
)
from tests.building import (
    NOON,
    attributed,
    collect_by_key,
    make_campaign_record,
    make_table_df,
    lead,
    project,
    make_spend_record,
    touch,
    values,
)


def july_date(day):
    return date(2026, 7, day)


def make_spend_df(spark, *rows):
    return make_table_df(spark, AD_CAMPAIGN_DAILY, *rows)


def test_freshness_summaries_return_one_row_for_empty_tables(spark):
    assert values(
        monitors.summarize_spend_freshness(make_spend_df(spark), july_date(14))
    ) == [(None, 0)]
    assert values(
        monitors.summarize_lead_freshness(make_table_df(spark, LEADS), july_date(14))
    ) == [(None, None, 0)]
    summary_df = monitors.summarize_attribution(
        make_table_df(spark, ATTRIBUTED_LEADS), july_date(14)
    )
    assert values(summary_df) == [(None, None, 0, 0, 0, 0)]


def test_only_two_week_count_excludes_leads_after_as_of_date(spark):
    leads = (
        attributed(None, lead_date=july_date(day)) for day in (5, 6, 12, 13, 20, 21)
    )
    summary_df = monitors.summarize_attribution(
        make_table_df(spark, ATTRIBUTED_LEADS, *leads), july_date(20)
    )
    assert values(summary_df) == [(july_date(5), july_date(21), 6, 4, 3, 3)]


def test_outages_group_consecutive_missing_days(spark):
    rows = [
        make_spend_record(1, None, stat_date=july_date(day))
        for day in (3, 4, 8, 12, 20)
    ]
    rows += [
        make_spend_record(2, 1, stat_date=july_date(8)),
        make_spend_record(1, 1, cabinet_id="late", stat_date=july_date(14)),
    ]
    outages_df = alerts.find_spend_outages(
        make_spend_df(spark, *rows), july_date(1), july_date(14)
    )
    actual = values(
        outages_df, "day(first_date)", "day(last_date)", "missing_days", "is_ongoing"
    )
    assert actual == [(5, 7, 3, False), (9, 11, 3, False), (13, 14, 2, True)]


def test_unresolved_share_at_threshold_does_not_alert(spark):
    counts_by_day = {1: (1, 5), 2: (3, 10), 9: (1, 2), 17: (1, 1)}
    leads = [
        attributed(None if i < unresolved else 1, lead_date=july_date(day))
        for day, (unresolved, total) in counts_by_day.items()
        for i in range(total)
    ]
    shares_df = alerts.compute_unresolved_share(
        make_table_df(spark, ATTRIBUTED_LEADS, *leads)
    )
    actual = collect_by_key(shares_df, "day(lead_date)", "baseline_share", "is_alert")
    assert actual == {
        1: (None, False),
        2: (0.2, False),
        9: (0.3, True),
        17: (None, False),
    }


def test_cost_gaps_are_summed_by_absolute_value(spark):
    gaps = [
        make_spend_record(1, 35, stat_date=july_date(1)),
        make_spend_record(2, -35, stat_date=july_date(1)),
    ]
    gaps += [
        make_spend_record(1, 30, stat_date=july_date(8)),
        make_spend_record(1, 13, stat_date=july_date(9)),
    ]
    actual = collect_by_key(
        alerts.detect_cost_gap_spikes(make_spend_df(spark, *gaps)),
        "day(stat_date)",
        "gap_cost",
        "is_alert",
    )
    assert actual == {1: (70, True), 8: (30, False), 9: (13, True)}


def test_grain_mismatch_reports_first_missing_grain(spark):
    campaign_df = make_spend_df(spark, *(make_spend_record(i, 1) for i in (2, 3, 4, 5)))
    placement_df = make_spend_df(
        spark,
        make_spend_record(1, 1),
        make_spend_record(4, 2),
        make_spend_record(5, "1.00004"),
    )
    criterion_df = make_spend_df(spark, *(make_spend_record(i, 1) for i in (3, 4, 5)))
    assert collect_by_key(
        find_grain_mismatches(campaign_df, placement_df, criterion_df),
        "campaign_id",
        "finding",
    ) == {
        1: "no_campaign_row",
        2: "no_criterion_rows",
        3: "no_placement_rows",
        4: "totals_differ",
    }


def test_initial_load_of_a_day_is_not_a_restatement(spark):
    old_df = make_spend_df(
        spark,
        make_spend_record(1, 5),
        make_spend_record(2, 5),
        make_spend_record(3, None),
    )
    new_df = make_spend_df(
        spark,
        make_spend_record(1, 7),
        make_spend_record(3, 0),
        make_spend_record(4, 1),
        make_spend_record(5, 1, cabinet_id="new"),
    )
    actual = collect_by_key(
        find_restatements(old_df, new_df), "campaign_id", "finding", "diff_cost"
    )
    assert actual == {1: ("restated", 2), 2: ("removed", -5), 4: ("added", 1)}


def test_missed_ad_leads_are_classified_by_reason(spark):
    organic_fields = {"utm_medium": "organic", "date_added": NOON + timedelta(hours=1)}
    touches = [
        touch(1, 1),
        touch(2, 1, **organic_fields),
        touch(3, 2, **organic_fields),
        touch(4, 4),
    ]
    leads = [
        lead(1),
        lead(2),
        lead(3, utm_source=" Yandex"),
        lead(4, utm_source="yandex"),
        lead(5),
    ]
    missed_df = attribution.find_missed_leads(
        make_table_df(spark, LEADS, *leads),
        make_table_df(spark, LEAD_TOUCHES, *touches),
    )
    assert collect_by_key(missed_df, "buy_id", "reason", "touches") == {
        1: ("hidden_by_other_touch", 2),
        2: ("medium_not_listed", 1),
        3: ("own_tags_only", 0),
    }


def test_project_key_mapped_to_another_cabinet_is_a_conflict(spark):
    project_map = make_table_df(
        spark, PROJECT_MAP, project("river", "other"), project("Dead "), project(None)
    )
    touches = make_table_df(
        spark,
        LEAD_TOUCHES,
        touch(1, 1, "cid:1 river"),
        touch(2, 2, "river"),
        touch(3, 3),
    )
    leads = make_table_df(spark, LEADS, *map(lead, (1, 2, 3)))
    campaigns = make_table_df(spark, CAMPAIGNS, make_campaign_record(1))
    usage_df = attribution.summarize_project_key_usage(
        attribute_leads(leads, touches, campaigns, project_map), project_map
    )
    assert values(usage_df) == [
        ("Dead ", 1, False, 0, 0, 0),
        ("river", 1, True, 2, 1, 1),
    ]


def test_reattribution_takes_precedence_over_status_change(spark):
    old_rows = [attributed(None, buy_id=i) for i in (1, 2, 3, 4)]
    new_rows = [attributed(1, "Бронь", buy_id=2), attributed(None, "Бронь", buy_id=3)]
    new_rows += [attributed(None, buy_id=i) for i in (4, 5)]
    changes_df = attribution.diff_attribution(
        *(
            make_table_df(spark, ATTRIBUTED_LEADS, *rows)
            for rows in (old_rows, new_rows)
        )
    )
    expected = {1: "dropped", 2: "moved", 3: "status_changed", 5: "added"}
    assert collect_by_key(changes_df, "buy_id", "finding") == expected


def test_last_paid_day_is_on_or_before_lead_date_or_null(spark):
    spend_rows = [
        make_spend_record(1, cost, stat_date=july_date(3), cabinet_id=x)
        for x, cost in zip("abc", (1, 2, 2))
    ]
    spend_rows += [
        make_spend_record(1, 0, stat_date=july_date(5)),
        make_spend_record(2, 1, stat_date=july_date(6)),
    ]
    leads = (attributed(1, buy_id=day, lead_date=july_date(day)) for day in (2, 3, 9))
    last_paid_df = attribution.find_last_paid_day(
        make_table_df(spark, ATTRIBUTED_LEADS, *leads),
        make_spend_df(spark, *spend_rows),
    )
    expected = {2: (None, None), 3: ("b", 0), 9: ("b", 6)}
    assert (
        collect_by_key(last_paid_df, "buy_id", "spend_cabinet_id", "lag_days")
        == expected
    )
