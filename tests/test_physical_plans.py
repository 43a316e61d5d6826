"""Tests for the physical plan properties that the jobs rely on to scale."""

import re

import pytest

from leadledger.ads import queries as ads
from leadledger.analytics import queries as analytics
from leadledger.attribution import queries as attribution
from leadledger.crm import queries as crm
from leadledger.marts import queries as marts
from leadledger.models import queries as models
from leadledger.plans import queries as jobs
from leadledger.quality import queries as quality


@pytest.fixture
def plan_of(spark, sample_dir, capsys):
    def explain(query):
        query(spark, sample_dir).explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    "query",
    [
        ads.report_rows,
        ads.load_calendar,
        attribution.stored_attribution,
        marts.kpi_drilldown,
        quality.unresolved_share_alert,
        quality.lead_last_spend_day,
        analytics.campaign_rolling_kpis,
    ],
)
def test_plan_has_no_python_udf_cross_join_or_single_partition(plan_of, query):
    assert not re.findall(
        "Python|InArrow|Cartesian|NestedLoop|SinglePartition", plan_of(query)
    )


def test_best_touch_applies_window_group_limit_before_shuffle(plan_of):
    plan = plan_of(attribution.best_touch)
    assert plan.index("row_number(), 1, Partial") < plan.index("hashpartitioning")


def test_load_window_filter_on_epoch_seconds_is_pushed_down(plan_of):
    assert re.search(
        r"PushedFilters.*GreaterThanOrEqual\(date_modified",
        plan_of(crm.crm_leads_extract),
    )


def test_date_filter_is_pushed_down_to_every_criterion_fact_scan(plan_of):
    scans = re.findall(
        r"ad_criterion_daily.*\n(.*)", plan_of(quality.row_type_distribution)
    )
    assert scans and all(
        "GreaterThanOrEqual(stat_date,2026-06-14)" in scan for scan in scans
    )


@pytest.mark.usefixtures("without_broadcasts")
@pytest.mark.parametrize(
    ("query", "passes"), [(marts.criterion_rows, 2), (models.click_rate_model, 3)]
)
def test_criterion_fact_scan_count(spark, sample_dir, plans_run, query, passes):
    query(spark, sample_dir).collect()
    assert (
        len(re.findall("Location:.*ad_criterion_daily", "".join(plans_run()))) == passes
    )


@pytest.mark.usefixtures("without_broadcasts")
@pytest.mark.parametrize("query", [ads.report_rows, jobs.ingest_ad_reports])
def test_report_body_is_never_a_shuffle_key(spark, sample_dir, plans_run, query):
    query(spark, sample_dir).collect()
    shuffle_keys = re.findall(r"hashpartitioning\(.*", "".join(plans_run()))
    assert shuffle_keys and not any("body" in key for key in shuffle_keys)


def test_marketing_kpis_prune_criterion_text_column(plan_of):
    assert not re.search("ReadSchema.*criterion:string", plan_of(marts.marketing_kpis))


@pytest.mark.usefixtures("without_broadcasts")
def test_only_manually_maintained_lookups_have_broadcast_hints(plan_of):
    def get_broadcast_columns(query):
        matches = re.findall(
            r"\) BroadcastExchange\nInput \[\d+\]: (.*)", plan_of(query)
        )
        return {re.sub(r"#\d+", "", columns) for columns in matches}

    assert get_broadcast_columns(marts.criterion_spend) == {
        "[cabinet_id, cabinet_name]"
    }
    assert not get_broadcast_columns(marts.criterion_rows)
