"""Tests for marketing analytics against hand-computed cases and brute-force references."""

import math
import random
import re
from collections import Counter, defaultdict
from datetime import date, timedelta
from itertools import pairwise

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from leadledger.analytics import funnels, paths, queries, sketches
from leadledger.analytics.buyers import cluster_buyers
from leadledger.analytics.spend import (
    compute_campaign_trends,
    evaluate_placements,
    find_top_wasted_criteria,
)
from leadledger.definitions import SQL_LIBRARY_DIR, SqlDefinitions
from leadledger.schemas import (
    AD_CRITERION_DAILY,
    AD_PLACEMENT_DAILY,
    ATTRIBUTED_LEADS,
    CAMPAIGN_MART,
    CRITERION_MART,
    CRM_CONTACTS,
    LEAD_TOUCHES,
    LEADS,
)
from tests.building import (
    NOON,
    attributed,
    collect_by_key,
    make_criterion_record,
    make_table_df,
    lead,
    make_spend_record,
    touch,
    values,
)
from tests.comparing import assert_same_rows, connect_duckdb


def test_rolling_window_uses_calendar_days_and_mtd_resets_monthly(spark):
    days = [date(2026, 6, 30), date(2026, 7, 6), date(2026, 7, 7)]
    rows = (
        {"stat_date": day, "cost": 100, "total_leads": int(day.day == 30)}
        for day in days
    )
    trends_df = compute_campaign_trends(make_table_df(spark, CAMPAIGN_MART, *rows))
    actual = collect_by_key(
        trends_df, "day(stat_date)", "cost_with_vat_7d", "cpl_7d", "cost_with_vat_mtd"
    )
    assert actual == {30: (122, 122, 122), 6: (244, 244, 122), 7: (244, None, 244)}


def test_blocks_only_paid_placements_meeting_click_and_bounce_thresholds(spark):
    cases = {
        "junk": (1, 20, 11),
        "half": (1, 20, 10),
        "rare": (1, 19, 19),
        "": (0, 99, 99),
    }
    rows = (
        make_spend_record(1, x[0], placement=name, clicks=x[1], bounces=x[2])
        for name, x in cases.items()
    )
    placements_df = evaluate_placements(make_table_df(spark, AD_PLACEMENT_DAILY, *rows))
    assert values(placements_df.filter("should_block"), "placement") == ["junk"]


def test_wasted_spend_excludes_criteria_with_any_lead(spark):
    daily_stats = [
        (1, 9, 0),
        (1, 0, 1),
        (2, 3, 0),
        (2, 0, 0),
        (3, 3, 0),
        (4, 2, 0),
        (0, 99, 0),
    ]
    rows = (
        {"criterion_id": i, "cost": cost, "total_leads": n}
        for i, cost, n in daily_stats
    )
    wasted_df = find_top_wasted_criteria(
        make_table_df(spark, CRITERION_MART, *rows), count=2
    )
    assert values(wasted_df, "cost_rank", "criterion_id", "paid_days") == [
        (1, 2, 1),
        (2, 3, 1),
    ]


def test_time_to_close_excludes_negative_lags(spark):
    closed_leads = (
        attributed(1, "Сделка проведена", deal_id=lag) for lag in (None, -1, 14, 15)
    )
    leads_df = make_table_df(
        spark, ATTRIBUTED_LEADS, *closed_leads, attributed(1, "Бронь", deal_id=1)
    )
    dated_leads_df = leads_df.withColumn(
        "deal_date", expr("date_add(lead_date, int(deal_id))")
    )
    time_to_close_df = funnels.compute_time_to_close(dated_leads_df).drop(
        "month_start", "cabinet_id"
    )
    assert values(time_to_close_df) == [(5, 4, 2, 1, 2, 2, 14.5)]


def make_paths_df(spark, journeys):
    """Build touch paths from (sources, is_target) pairs. All path touches share a timestamp."""
    leads = [
        lead(i, "Бронь" if is_target else "Отказ")
        for i, (_, is_target) in enumerate(journeys)
    ]
    lead_sources = [
        (i, source) for i, (sources, _) in enumerate(journeys) for source in sources
    ]
    touches = [
        touch(n, i, utm_source=source) for n, (i, source) in enumerate(lead_sources)
    ]
    touches += [
        touch(-1, 0, date_added=None),
        touch(-2, 0, date_added=NOON + timedelta(seconds=1)),
    ]
    return paths.path_touches(
        make_table_df(spark, LEADS, *leads),
        make_table_df(spark, LEAD_TOUCHES, *touches),
    )


def test_positional_attribution(spark):
    attribution_df = paths.compute_positional_attribution(
        make_paths_df(spark, [("abab", True), ("b", False), ("", True)])
    )
    columns = (
        "first_touch_leads",
        "last_touch_leads",
        "linear_leads",
        "linear_target_leads",
    )
    assert collect_by_key(attribution_df, "utm_source_norm", *columns) == {
        "a": (1, 0, 0.5, 0.5),
        "b": (1, 2, 1.5, 0.5),
    }


def brute_force_removal_effects(journeys):
    """Compute removal effects by solving the full Markov chain, then again without each source."""
    sources = sorted({source for path, _ in journeys for source in path})
    start_state, won_state, lost_state = range(len(sources), len(sources) + 3)
    transition_counts = np.zeros((won_state, lost_state + 1))
    for path, is_target in journeys:
        for transition in pairwise(
            [
                start_state,
                *map(sources.index, path),
                won_state if is_target else lost_state,
            ]
        ):
            transition_counts[transition] += 1
    transition_probs = transition_counts / transition_counts.sum(axis=1, keepdims=True)

    def compute_conversion_prob(*removed_states):
        transient_probs = transition_probs[:, :won_state].copy()
        transient_probs[:, removed_states] = 0
        return np.linalg.solve(
            np.eye(won_state) - transient_probs, transition_probs[:, won_state]
        )[start_state]

    effects = [
        float(1 - compute_conversion_prob(i) / compute_conversion_prob())
        for i in range(len(sources))
    ]
    n_conversions = sum(is_target for _, is_target in journeys)
    return [
        (
            source,
            sum(source in path for path, _ in journeys),
            effect,
            n_conversions * effect / sum(effects),
        )
        for source, effect in zip(sources, effects)
    ]


def test_removal_effects_with_cycles_and_edge_case_source_names(spark):
    rng = random.Random(5)
    sources = ["", "won", "lost", "start", "a"]
    journeys = [
        (rng.choices(sources, k=rng.randint(1, 5)), i % 3 == 0) for i in range(40)
    ]
    journeys += [(rng.choices(sources, k=150), True), (["dead end"], False)]
    attribution_df = paths.compute_markov_attribution(make_paths_df(spark, journeys))
    assert_same_rows(attribution_df.collect(), brute_force_removal_effects(journeys))


def test_removal_effects_match_brute_force_on_sample_data(spark, sample_dir):
    touches_sql = SqlDefinitions(SQL_LIBRARY_DIR).sql("path_touches")
    journeys_sql = f"SELECT list(utm_source_norm ORDER BY place), max(is_target) FROM ({touches_sql})"
    journeys = (
        connect_duckdb(sample_dir).sql(f"{journeys_sql} GROUP BY buy_id").fetchall()
    )
    attribution_df = queries.markov_attribution(spark, sample_dir)
    assert_same_rows(attribution_df.collect(), brute_force_removal_effects(journeys))


@pytest.mark.parametrize("journeys", [[("aa", False)], []])
def test_markov_attribution_assigns_no_credit_without_conversions(spark, journeys):
    attribution_df = paths.compute_markov_attribution(make_paths_df(spark, journeys))
    assert values(attribution_df) == [("a", 1, None, None)] * len(journeys)


def test_clusters_contacts_transitively_by_phone_and_email(spark):
    # All phone numbers and email addresses are synthetic.
    contact_rows = [
        (5, "+7 (900) 000-00-01", None),
        (4, "нет; 89000000001", " Ann@Mail.example "),
        (3, None, "x@mail.example,ann@mail.example"),
        (3, "9000000002", None),
        (9, "7 900 000 00 02", None),
        *((i, "+7 000 000 00 00, 900000001", "нет") for i in (6, 7)),
    ]
    contacts_df = make_table_df(
        spark,
        CRM_CONTACTS,
        *(dict(zip(CRM_CONTACTS.columns, row)) for row in contact_rows),
    )
    leads_df = make_table_df(
        spark, LEADS, *({"contacts_id": i} for i in (5, 5, 9, 6, 404, None))
    )
    expected = [(i, 3, 4, 3) for i in (3, 4, 5, 9)] + [(6, 6, 1, 1), (7, 7, 1, 0)]
    assert_same_rows(cluster_buyers(contacts_df, leads_df).collect(), expected)


def test_buyer_clusters_match_brute_force_on_sample_data(spark, sample_dir):
    conn = connect_duckdb(sample_dir)
    identifiers_by_contact = defaultdict(set)
    for contact_id, phones, emails in conn.sql("FROM crm_contacts").fetchall():
        normalised_phones = (
            re.sub("[^0-9]", "", x)[-10:] for x in re.split("[,;]", phones or "")
        )
        identifiers_by_contact[contact_id] |= {
            x for x in normalised_phones if len(x) == 10 and int(x)
        }
        identifiers_by_contact[contact_id] |= {
            x.strip(" ").lower() for x in re.split("[,;]", emails or "") if "@" in x
        }
    clusters = []
    for contact_id, identifiers in identifiers_by_contact.items():
        merged = {contact_id, *identifiers}.union(
            *(cluster for cluster in clusters if cluster & identifiers)
        )
        clusters = [
            *(cluster for cluster in clusters if not cluster & identifiers),
            merged,
        ]
    lead_counts = Counter(
        row[0] for row in conn.sql("SELECT contacts_id FROM leads").fetchall()
    )
    expected = [
        (
            contact_id,
            min(member_ids),
            len(member_ids),
            sum(lead_counts[member_id] for member_id in member_ids),
        )
        for member_ids in (
            cluster & identifiers_by_contact.keys() for cluster in clusters
        )
        for contact_id in member_ids
    ]
    assert_same_rows(
        queries.buyer_identity_clusters(spark, sample_dir).collect(), expected
    )


def test_reach_deduplicates_visitors_across_months(spark, warehouse):
    touches_df = spark.range(90_000).selectExpr(
        "if(id % 2 = 0, ' Лёто', 'лето') AS utm_campaign",
        "make_timestamp_ntz(2026, 1 + id % 3, 1, 0, 0, 0) AS date_added",
        "if(id < 80000, string(id % 20000), 'undefined') AS yandex_cid",
    )
    sketches_df = warehouse.write(
        sketches.MONTHLY_VISITORS, sketches.build_visitor_sketches(touches_df)
    )
    ((campaign, quarter, n_touches, n_visitors),) = values(
        sketches.estimate_reach(sketches_df, F.quarter("month"))
    )
    assert (campaign, quarter, n_touches) == ("лето", 1, 80_000)
    assert n_visitors == pytest.approx(20_000, rel=0.05)


def test_reach_estimates_are_within_tolerance_on_sample_data(spark, sample_dir):
    exact = connect_duckdb(sample_dir).sql(
        f"""SELECT utm_campaign_norm, period, count(*), count(DISTINCT yandex_cid)
        FROM (SELECT *, unnest([strftime(date_added, '%Y-%m'), 'all']) AS period FROM lead_touches)
        JOIN ({SqlDefinitions(SQL_LIBRARY_DIR).sql("utm_parse")}) ON touch_id = id
        WHERE date_added IS NOT NULL AND regexp_full_match(yandex_cid, '[0-9]+') GROUP BY ALL"""
    )
    estimates = values(queries.approx_campaign_reach(spark, sample_dir))
    for actual, expected in zip(estimates, sorted(exact.fetchall()), strict=True):
        assert actual[:3] == expected[:3] and actual[3] == pytest.approx(
            expected[3], rel=0.05, abs=1
        )


def test_cpc_includes_refunds_and_excludes_rows_with_no_clicks_or_null_cost(spark):
    rows = [
        make_criterion_record(1, 1, i, cost, clicks=2, device="")
        for i, cost in enumerate([-4, 0, 2, 6, 200])
    ]
    rows += [
        make_criterion_record(1, 1, 9, None),
        make_criterion_record(1, 1, 9, 5, clicks=0),
        make_criterion_record(1, 1, 9, 5, clicks=None),
    ]
    quantiles_df = sketches.estimate_cpc_quantiles(
        make_table_df(spark, AD_CRITERION_DAILY, *rows)
    )
    assert values(quantiles_df) == [("cab", "", 5, 1, 100, 100)]


def test_cpc_quantiles_are_within_tolerance_on_sample_data(spark, sample_dir):
    exact = connect_duckdb(sample_dir).sql(
        """SELECT cabinet_id, device, list_sort(list(cost / clicks)) FROM ad_criterion_daily
        WHERE clicks > 0 AND cost IS NOT NULL GROUP BY ALL"""
    )
    estimates = values(queries.approx_cpc_quantiles(spark, sample_dir))
    for actual, (*group_key, cpc_values) in zip(
        estimates, sorted(exact.fetchall()), strict=True
    ):
        n = len(cpc_values)
        assert actual[:3] == (*group_key, n)
        for estimate, q in zip(actual[3:], (0.5, 0.9, 0.99)):
            min_rank = max(math.floor((q - 0.005) * n), 1)
            max_rank = min(math.ceil((q + 0.005) * n), n)
            assert (
                cpc_values[min_rank - 1] - 1e-6
                <= estimate
                <= cpc_values[max_rank - 1] + 1e-6
            )
