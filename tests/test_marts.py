"""Tests for both marts, reconciliation and dashboard metrics against hand-computed results."""

from datetime import timedelta
from decimal import Decimal

import pytest
from pyspark.sql.functions import isnotnull

from leadledger.errors import ReconciliationError
from leadledger.marts import dashboard
from leadledger.marts.campaign import build_campaign_mart, aggregate_leads_by_campaign
from leadledger.marts.criterion import build_criterion_mart
from leadledger.quality import reconcile
from leadledger.rules import (
    GROUP_WITHOUT_SPEND,
    NO_CABINET,
    NO_CAMPAIGN,
    NO_GROUP,
    Rules,
)
from leadledger.schemas import (
    AD_CAMPAIGN_DAILY,
    AD_CRITERION_DAILY,
    ATTRIBUTED_LEADS,
    CABINETS,
    CAMPAIGN_MART,
    CRITERION_MART,
)
from leadledger.sources.scratch import materialize
from tests.building import (
    DAY,
    attributed,
    collect_by_key,
    make_criterion_record,
    make_table_df,
    make_spend_record,
    values,
)


def build_reconciled_marts(spark, campaign_spend=(), criterion_spend=(), leads=()):
    """Build and return the campaign and criterion marts, asserting that they reconcile."""
    attributed_df = make_table_df(spark, ATTRIBUTED_LEADS, *leads)
    cabinets_df = make_table_df(
        spark, CABINETS, *({"cabinet_id": "cab", "cabinet_name": x} for x in "AB")
    )
    campaign_df = build_campaign_mart(
        make_table_df(spark, AD_CAMPAIGN_DAILY, *campaign_spend),
        cabinets_df,
        attributed_df,
    )
    campaign_df = materialize(campaign_df, "control")
    criterion_df = build_criterion_mart(
        make_table_df(spark, AD_CRITERION_DAILY, *criterion_spend),
        attributed_df,
        campaign_df,
    )
    criterion_df = materialize(criterion_df, "detail")
    assert reconcile.diff_by_campaign_day(campaign_df, criterion_df).isEmpty()
    return campaign_df, criterion_df


def test_group_uses_highest_priority_status_or_falls_back_to_most_frequent(spark):
    statuses_by_campaign = {
        1: ["Отказ", "Отказ", "Подбор"],
        2: ["Отказ", "Новая"],
        3: ["Отказ", "Отказ", "Новая", "Удалено", "Удалено", "Удалено"],
        4: ["Сделка в работе", "БРОНЬ", "Бронь"],
    }
    leads = [
        attributed(campaign_id, status)
        for campaign_id, statuses in statuses_by_campaign.items()
        for status in statuses
    ]
    aggregated_df = aggregate_leads_by_campaign(
        make_table_df(spark, ATTRIBUTED_LEADS, *leads)
    )
    assert collect_by_key(
        aggregated_df, "campaign_id", "status_human", "total_leads", "lead"
    ) == {
        1: ("Подбор", 3, 1),
        2: ("Новая", 2, 0),
        3: ("Отказ", 3, 0),
        4: ("Бронь", 3, 3),
    }


def test_campaign_row_types_and_names(spark):
    null_metrics = {"impressions": None, "clicks": None}
    campaign_spend = [
        make_spend_record(1, 5),
        make_spend_record(2, 5, cabinet_id="new"),
        make_spend_record(3, 0),
        make_spend_record(4, None, **null_metrics),
    ]
    campaign_df, _ = build_reconciled_marts(
        spark, campaign_spend, leads=map(attributed, (1, 3, 4, 5, None))
    )
    assert collect_by_key(campaign_df, "campaign_id", "row_type", "cabinet_name") == {
        "1": ("paid_campaign_with_leads", "B"),
        "2": ("paid_campaign_no_leads", "new"),
        "3": ("other", "B"),
        "4": ("crm_leads_without_spend", "B"),
        "5": ("crm_leads_without_spend", "Cab"),
        None: ("unresolved_yandex", "Cab"),
    }


def test_each_lead_maps_to_exactly_one_row_type(spark):
    leads = [
        attributed(1, all_utm_text="gid:10|ret:100"),
        attributed(1, all_utm_text="gid:11|dsa:110"),
        attributed(1, all_utm_text="gid:10"),
        attributed(1, all_utm_text="gid:12"),
        attributed(1, all_utm_text="phid:100"),
        attributed(None, cabinet_id=None),
    ]
    _, criterion_df = build_reconciled_marts(
        spark,
        [make_spend_record(1, 5)],
        [make_criterion_record(1, 10, 100, 5), make_criterion_record(2, 20, 200, 9)],
        leads,
    )
    assert values(
        criterion_df,
        "row_type",
        "ad_group_id",
        "ad_group_name",
        "criterion_id",
        "total_leads",
    ) == [
        ("crm_leads_without_criterion", 10, "Group 10", 0, 1),
        ("crm_leads_without_criterion", 12, NO_GROUP, 0, 1),
        ("crm_leads_without_criterion_spend", 11, GROUP_WITHOUT_SPEND, 110, 1),
        ("crm_leads_without_group", 0, NO_GROUP, 0, 1),
        ("paid_criterion_with_leads", 10, "Group 10", 100, 1),
        ("unresolved_yandex", 0, NO_CAMPAIGN, 0, 1),
    ]


def test_multiple_criteria_in_ad_group_do_not_duplicate_leads(spark):
    won_lead = attributed(1, "Сделка проведена", all_utm_text="gid:10", deal_sum=100)
    _, criterion_df = build_reconciled_marts(
        spark,
        [make_spend_record(1, 3)],
        [make_criterion_record(1, 10, 100 + i, 1) for i in range(3)],
        [won_lead],
    )
    assert values(
        criterion_df.filter("total_leads > 0"), "total_leads", "deals", "revenue"
    ) == [(1, 1, 100)]


def test_zero_and_null_campaign_ids_share_control_totals(spark):
    leads = [attributed(None, all_utm_text="gid:10|phid:100")]
    campaign_df, criterion_df = build_reconciled_marts(
        spark, [make_spend_record(0, 5)], [make_criterion_record(0, 10, 100, 5)], leads
    )
    assert values(campaign_df, "campaign_id") == [None, "0"]
    assert values(criterion_df, "campaign_id", "cost", "total_leads") == [("0", 5, 1)]


def test_marts_define_deals_differently(spark):
    campaign_df, criterion_df = build_reconciled_marts(
        spark, leads=[attributed(1, "Бронь", deal_id=9, deal_sum=500)]
    )
    assert values(campaign_df, "total_deals", "total_deal_sum") == [(1, 500)]
    assert values(criterion_df, "deals", "revenue") == [(0, 0)]


def test_cost_gaps_can_be_negative_and_ignore_rounding_error(spark):
    device_rows = [
        make_criterion_record(1, 10, 100, 45, impressions=50, clicks=5, device=x)
        for x in ("TV", "")
    ]
    criterion_spend = [
        *device_rows,
        make_criterion_record(2, 20, 200, 110),
        make_criterion_record(3, 30, 300, "99.99995"),
    ]
    _, criterion_df = build_reconciled_marts(
        spark,
        [make_spend_record(campaign_id, 100) for campaign_id in (1, 2, 3, 4)],
        criterion_spend,
    )
    gaps = collect_by_key(
        criterion_df.filter("row_type = 'cost_gap'"), "campaign_id", "cost", "clicks"
    )
    assert gaps == {"1": (10, 0), "2": (-10, 0), "4": (100, 10)}


def test_only_daily_reconciliation_detects_offsetting_errors(spark):
    next_day = DAY + timedelta(days=1)
    campaign_df = make_table_df(
        spark, CAMPAIGN_MART, {"stat_date": DAY, "total_leads": 1}
    )
    criterion_df = make_table_df(
        spark, CRITERION_MART, {"stat_date": next_day, "total_leads": 1}
    )
    assert reconcile.check(
        reconcile.diff_by_cabinet_name(campaign_df, criterion_df)
    ).passed
    daily_diff_df = reconcile.diff_by_day_and_cabinet_name(campaign_df, criterion_df)
    mismatches = values(daily_diff_df, "stat_date", "cabinet_key", "diff_total_leads")
    assert mismatches == [(DAY, "__NULL__", 1), (next_day, "__NULL__", -1)]
    with pytest.raises(ReconciliationError, match="diff_total_leads"):
        reconcile.check(daily_diff_df).require_pass()


def test_costs_are_rounded_before_comparison(spark):
    campaign_df = make_table_df(spark, CAMPAIGN_MART, {"cost": "1.00005"})
    diff_df = reconcile.diff_by_cabinet_name(
        campaign_df, make_table_df(spark, CRITERION_MART, {"cost": "1.00004"})
    )
    assert values(diff_df, "cabinet_name", "daily_cost", "diff_cost") == [
        (NO_CABINET, Decimal("1.0001"), 0)
    ]


@pytest.fixture
def mart(spark):
    measures = {
        "impressions": 500,
        "clicks": 25,
        "cost": 50,
        "total_leads": 2,
        "target_leads": 1,
    }
    base_row = {
        "stat_date": DAY,
        "campaign_id": "1",
        "ad_group_id": 10,
        "deals": 0,
        "revenue": 0,
    }
    return make_table_df(
        spark,
        CRITERION_MART,
        *({**base_row, **measures, "criterion_id": i} for i in (1, 2))
    )


def test_ratios_are_computed_after_aggregation(mart):
    kpis_df = dashboard.compute_kpis(dashboard.report_rows(mart), ["quarter"])
    assert values(kpis_df, "quarter", *dashboard.RATIOS) == [
        (3, 0.05, 2.44, 0.5, 30.5, 61, None, 0)
    ]


def test_depth_distinguishes_null_cabinet_from_grand_total(mart):
    drilldown_df = dashboard.build_drilldown(dashboard.report_rows(mart))
    assert values(drilldown_df, "depth", "clicks") == [
        (0, 50),
        (1, 50),
        (2, 50),
        (3, 50),
        (4, 25),
        (4, 25),
    ]
    assert drilldown_df.filter(isnotnull("cabinet_id")).isEmpty()


def test_report_view_applies_custom_vat_rate(spark, mart):
    dashboard.register_report_view(mart, Rules(vat_factor=Decimal("1.2")))
    totals_df = spark.sql(
        "SELECT year_month, sum(cost_with_vat) FROM criterion_report GROUP BY 1"
    )
    assert values(totals_df) == [("2026-07", 120)]
