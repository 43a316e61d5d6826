"""Model tests: holdout performance, data leakage, known results, and degenerate input."""

from collections import defaultdict
from datetime import date, datetime, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, to_date, when

from leadledger.attribution.queries import stored_attribution
from leadledger.attribution.status import classify_leads, is_reportable
from leadledger.models import queries
from leadledger.models.budget import compute_campaign_yields, reallocate_budgets
from leadledger.models.cabinet_suggestion import suggest_cabinets
from leadledger.models.click_rate import predict_click_rates
from leadledger.models.lead_quality import build_lead_features, score_leads
from leadledger.models.media_mix import UNPAID, fit_media_mix
from leadledger.models.response import (
    DEFAULT_ELASTICITY,
    fit_spend_response,
    estimate_spend_elasticity,
)
from leadledger.models.segments import (
    FEATURE_COLUMNS,
    build_placement_features,
    segment_placements,
)
from leadledger.rules import DEFAULT_RULES
from leadledger.schemas import (
    AD_CAMPAIGN_DAILY,
    AD_CRITERION_DAILY,
    AD_PLACEMENT_DAILY,
    ATTRIBUTED_LEADS,
    CAMPAIGN_MART,
    LEAD_TOUCHES,
    LEADS,
)
from leadledger.sources.parquet import read_table, read_tables
from tests.building import (
    DAY,
    NOON,
    attributed,
    collect_by_key,
    make_criterion_record,
    make_table_df,
    lead,
    make_spend_record,
    touch,
    make_df,
    values,
)

JUNE = date(2026, 6, 1)
JULY = date(2026, 7, 1)
MAY_DAY = date(2026, 5, 1)
DEMAND_SCHEMA = "stat_date date, cabinet_id string, leads bigint"


def test_lead_scores_beat_baseline_without_label_leakage(spark, sample_dir):
    leads, touches = read_tables(spark, sample_dir, LEADS, LEAD_TOUCHES)
    result = score_leads(build_lead_features(leads, touches), JUNE)
    mean_scores = dict(result.predictions.groupBy("is_target").avg("score").collect())
    assert result.model < result.baseline and mean_scores[1] > mean_scores[0]

    new_status = when(to_date("created_at") >= JUNE, "Бронь").otherwise(
        col("custom_status_name")
    )
    relabeled_result = score_leads(
        build_lead_features(
            leads.withColumn("custom_status_name", new_status), touches
        ),
        JUNE,
    )
    before, after = (
        collect_by_key(x.predictions, "buy_id", "score")
        for x in (result, relabeled_result)
    )
    assert {key: after[key] for key in before} == pytest.approx(before)


def test_lead_score_uses_source_and_ignores_later_touches(spark):
    train_time = datetime(2026, 5, 1)
    leads = [
        lead(i, "Бронь" if i % 2 else "Отказ", created_at=train_time)
        for i in range(200)
    ]
    touches = [
        touch(i, i, utm_source=["bad", "good"][i % 2], date_added=train_time)
        for i in range(200)
    ]
    leads += [
        *map(lead, (200, 201, 202, 203)),
        lead(204, "Удалено"),
        lead(205, created_at=None),
    ]
    touches += [
        touch(200, 200, utm_source="bad"),
        touch(201, 201, utm_source=" GOOD"),
        touch(202, 202, utm_source="good", date_added=NOON + timedelta(seconds=1)),
    ]
    features = build_lead_features(
        make_table_df(spark, LEADS, *leads),
        make_table_df(spark, LEAD_TOUCHES, *touches),
    )
    scores = collect_by_key(score_leads(features, JUNE).predictions, "buy_id", "score")
    assert len(scores) == 4 and scores[200] < scores[202] == scores[203] < scores[201]


@pytest.mark.parametrize("history", [[], [lead(1, created_at=datetime(2026, 5, 1))]])
def test_scores_leads_with_insufficient_training_data(spark, history):
    features = build_lead_features(
        make_table_df(spark, LEADS, *history, lead(2)),
        make_table_df(spark, LEAD_TOUCHES),
    )
    (score,) = values(score_leads(features, JUNE).predictions, "score")
    assert 0 < score < 1


def test_cabinet_suggestions_beat_majority_class_baseline(spark, sample_dir):
    result = suggest_cabinets(stored_attribution(spark, sample_dir), JUNE)
    assert result.model > 2 * result.baseline


def test_distinctive_token_outweighs_common_token_case_insensitively(spark):
    labeled_tags = [("big", "flat_park")] * 5 + [("small", "flat_берёзка")] * 3
    history = [
        attributed(1, lead_date=MAY_DAY, cabinet_id=x, utm_campaign=tag)
        for x, tag in labeled_tags
    ]
    tags = ["FLAT БЕРЁЗКА", "flat-березка", "unheard of", None]
    unresolved = [
        attributed(None, buy_id=i, utm_campaign=tag) for i, tag in enumerate(tags)
    ]
    result = suggest_cabinets(
        make_table_df(spark, ATTRIBUTED_LEADS, *history, *unresolved), JUNE
    )
    actual = collect_by_key(result.predictions, "buy_id", "suggested_cabinet_id")
    assert actual == {0: "small", 1: "small", 2: "big", 3: "big"}
    untrained = suggest_cabinets(
        make_table_df(spark, ATTRIBUTED_LEADS, unresolved[0]), JUNE
    )
    assert values(untrained.predictions) == [(0, None, None, None)]


def test_click_rates_beat_baseline_without_label_leakage(spark, sample_dir):
    fact_df = read_table(spark, sample_dir, AD_CRITERION_DAILY)
    result = predict_click_rates(fact_df, JULY)
    assert result.model < 0.95 * result.baseline
    is_scored = (col("stat_date") >= JULY) & expr("clicks BETWEEN 0 AND impressions")
    zeroed_df = fact_df.withColumn(
        "clicks", when(is_scored, 0).otherwise(col("clicks"))
    )
    zeroed_predictions = predict_click_rates(zeroed_df, JULY).predictions
    assert values(zeroed_predictions, "expected_ctr") == pytest.approx(
        values(result.predictions, "expected_ctr")
    )


def test_unseen_keys_inherit_parent_click_rate(spark):
    train_fields = {"stat_date": MAY_DAY, "impressions": 10_000}
    history = [
        make_criterion_record(1, 10, 100, 1, clicks=2_000, **train_fields),
        make_criterion_record(2, 20, 200, 1, clicks=0, **train_fields),
    ]
    unseen_rows = [
        make_criterion_record(1, 11, 1, 1),
        make_criterion_record(2, 20, 2, 1),
        make_criterion_record(3, 30, 3, 1, device="WATCH"),
    ]
    invalid_rows = [
        make_criterion_record(1, 10, 4, 1, clicks=None),
        make_criterion_record(1, 10, 5, 1, clicks=101),
    ]
    result = predict_click_rates(
        make_table_df(spark, AD_CRITERION_DAILY, *history, *unseen_rows, *invalid_rows),
        JULY,
    )
    rates = collect_by_key(result.predictions, "criterion_id", "expected_ctr")
    assert rates == pytest.approx({1: 0.2, 2: 0, 3: 0.1}, abs=0.005) and rates[2] > 0


def test_click_rate_is_robust_to_single_outlier(spark):
    days = [MAY_DAY + timedelta(days=n) for n in range(60)]
    history = [
        make_criterion_record(
            1, 10, 100, 1, stat_date=day, impressions=20_000, clicks=2_000
        )
        for day in days
    ]
    outlier = make_criterion_record(
        1, 10, 100, 1, stat_date=date(2026, 4, 1), impressions=10**12
    )
    fact_df = make_table_df(
        spark,
        AD_CRITERION_DAILY,
        *history,
        outlier,
        make_criterion_record(1, 10, 100, 1),
    )
    (rate,) = values(predict_click_rates(fact_df, JULY).predictions, "expected_ctr")
    assert rate == pytest.approx(0.1, rel=0.1)


def test_placement_features_require_clicks_and_impressions(spark):
    rows = [
        make_spend_record(1, 30, placement="", bounces=5),
        make_spend_record(2, None, placement=""),
    ]
    rows += [
        make_spend_record(1, 1, placement="rare"),
        make_spend_record(1, 1, placement="x", clicks=99, impressions=None),
    ]
    assert values(
        build_placement_features(make_table_df(spark, AD_PLACEMENT_DAILY, *rows))
    ) == [("", 0.1, 1.5, 0.25)]


def test_placements_are_assigned_to_nearest_centroid(spark, sample_dir):
    rows = np.array(
        values(
            queries.placement_segments(spark, sample_dir), "segment", *FEATURE_COLUMNS
        )
    )
    segments, points = rows[:, 0], rows[:, 1:]
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    centroids = np.array(
        [points[segments == segment].mean(axis=0) for segment in range(4)]
    )
    nearest = np.linalg.norm(points[:, None] - centroids, axis=2).argmin(axis=1)
    assert set(segments) == {0, 1, 2, 3} and np.mean(nearest == segments) >= 0.95


@pytest.mark.parametrize(
    "prices", [[], [0.1] * 3, [0.1, 0.1, 7.0], [0.0] * 2_000 + [1.0, 2.0, 3.0]]
)
def test_identical_placements_share_a_segment(spark, prices):
    rows = ((0.3, price, 0.0) for price in prices)
    segments_df = segment_placements(
        make_df(spark, "ctr double, cpc double, bounce_rate double", *rows)
    )
    pairs = set(values(segments_df, "cpc", "segment"))
    assert len(pairs) == len({segment for _, segment in pairs}) == len(set(prices))


def make_campaign_mart_df(spark, series):
    """Build a campaign mart from daily (cost, leads) per (cabinet, campaign), going back from DAY."""
    rows = (
        {
            "cabinet_id": cabinet,
            "campaign_id": campaign,
            "stat_date": DAY - timedelta(days=days_ago),
        }
        | {"cost": cost, "total_leads": leads, "lead": leads}
        for (cabinet, campaign), daily_metrics in series.items()
        for days_ago, (cost, leads) in enumerate(daily_metrics)
    )
    return make_table_df(spark, CAMPAIGN_MART, *rows)


def test_spend_response_statistics_are_null_when_undefined(spark):
    series = {
        ("line", "1"): [(1_000, 3), (2_000, 5), (4_000, 9)],
        ("same spend", "1"): [("0.1", 1), ("0.1", 2), ("0.1", 4)],
        ("same leads", "1"): [(1_000, 2), (3_000, 2)],
        (None, "1"): [(1, 1)],
    }
    regressions = collect_by_key(
        fit_spend_response(make_campaign_mart_df(spark, series)),
        "cabinet_id",
        "slope",
        "intercept",
        "r_squared",
    )
    assert regressions.pop("line") == pytest.approx((2, 1, 1))
    assert regressions == {"same spend": (None, None, None), "same leads": (0, 2, None)}


def test_elasticity_uses_within_campaign_variation(spark):
    sqrt_series = {
        ("a", "1"): [(100, 10), (400, 20)],
        ("a", "2"): [(10_000, 3), (40_000, 6)],
    }
    assert estimate_spend_elasticity(make_campaign_mart_df(spark, sqrt_series)) == (
        0.5,
        "estimated",
        0.5,
    )
    assert estimate_spend_elasticity(make_campaign_mart_df(spark, {})) == (
        DEFAULT_ELASTICITY,
        "assumed",
        None,
    )
    linear_series = {("a", "1"): [(100, 10), (400, 40)]}
    assert estimate_spend_elasticity(make_campaign_mart_df(spark, linear_series)) == (
        0.8,
        "clamped",
        1,
    )


def test_campaign_yield_uses_full_history(spark):
    idle_days = [(0, 0)] * 150
    series = {
        ("cab", "proven"): [(100, 0), *idle_days, (100, 50)],
        ("cab", "new"): [(100, 0)],
    }
    yields = collect_by_key(
        compute_campaign_yields(make_campaign_mart_df(spark, series), DAY),
        "campaign_id",
        "campaign_yield",
    )
    assert yields["proven"] > 5 * yields["new"]


def test_budget_allocation_matches_grid_search_optimum(spark):
    records = {"1": (1_000, 40), "2": (2_000, 60), "3": (1_500, 2), "stopped": (0, 5)}
    mart_df = make_campaign_mart_df(
        spark, {("cab", name): [metrics] for name, metrics in records.items()}
    )
    plan = (
        reallocate_budgets(compute_campaign_yields(mart_df, DAY), elasticity=0.6)
        .orderBy("campaign_id")
        .collect()
    )
    current = np.array([float(row.current_budget) for row in plan])
    leads = np.array([row.target_leads_at_current for row in plan])

    first_grid, second_grid = np.meshgrid(
        *(np.linspace(x / 2, 2 * x, 601) for x in current[:2])
    )
    ratios = (
        np.stack(
            [first_grid, second_grid, current.sum() - first_grid - second_grid], axis=-1
        )
        / current
    )
    feasible_ratios = ratios[(ratios[..., 2] >= 0.5) & (ratios[..., 2] <= 2)]
    proposed_ratios = np.array([float(row.proposed_budget) for row in plan]) / current
    assert proposed_ratios**0.6 @ leads == pytest.approx(
        (feasible_ratios**0.6 @ leads).max(), rel=1e-4
    )


def test_proposed_budgets_preserve_cabinet_totals(spark, sample_dir):
    rows_by_cabinet = defaultdict(list)
    for row in queries.budget_reallocation(spark, sample_dir).collect():
        assert (
            row.current_budget / 2 - 1 < row.proposed_budget <= 2 * row.current_budget
        )
        rows_by_cabinet[row.cabinet_id].append(row)
    assert rows_by_cabinet
    for rows in rows_by_cabinet.values():
        assert 0 <= sum(row.current_budget - row.proposed_budget for row in rows) < 1
        assert (
            sum(
                row.target_leads_at_proposed - row.target_leads_at_current
                for row in rows
            )
            > -1e-6
        )


def test_media_mix_separates_simulated_effects_from_unpaid_demand(spark):
    rng = np.random.default_rng(6)
    days = [date(2026, 1, 1) + timedelta(n) for n in range(120)]
    market_index = 1 + 0.4 * np.sin(np.arange(len(days)) / 9)
    true_effects = dict.fromkeys(("search", "banner", "useless", UNPAID), 0.0)
    costs, demand = [], []
    for size in range(1, 9):
        expected_leads = 20 * size * market_index
        true_effects[UNPAID] += expected_leads.sum()
        for campaign_type, slope in (
            ("search", 0.04),
            ("banner", 0.015),
            ("useless", 0),
        ):
            # Spend correlates with unpaid demand, so ignoring that demand would overestimate lift.
            cost = (1_000 * size * market_index * rng.gamma(2, 0.5, len(days))).round()
            adstock = np.convolve(cost, 0.5 ** np.arange(1, 22))[: len(days)]
            lift = slope * 2 * cost.mean() * adstock / (adstock + cost.mean())
            true_effects[campaign_type] += lift.sum()
            expected_leads = expected_leads + lift
            dimensions = {"cabinet_id": str(size), "campaign_type": campaign_type}
            costs += [
                make_spend_record(1, x, stat_date=day, **dimensions)
                for day, x in zip(days, cost.tolist())
            ]
        demand += [
            (day, str(size), n)
            for day, n in zip(days, rng.poisson(expected_leads).tolist())
        ]

    effects_df = fit_media_mix(
        make_table_df(spark, AD_CAMPAIGN_DAILY, *costs),
        make_df(spark, DEMAND_SCHEMA, *demand),
    )
    actual = collect_by_key(effects_df, "campaign_type", "incremental_leads")
    assert actual == pytest.approx(true_effects, abs=0.04 * sum(true_effects.values()))
    assert sum(actual.values()) == pytest.approx(sum(n for *_, n in demand))
    assert set(values(effects_df, "decay", "half_saturation")) == {(0.5, 1.0)}


def test_media_mix_estimates_separate_effects_for_twelve_campaign_types(spark):
    rng = np.random.default_rng(7)
    days = [date(2026, 1, 1) + timedelta(n) for n in range(60)]
    slopes = {f"type {n:02d}": {0: 0.01, 11: 0.3}.get(n, 0) for n in range(12)}
    true_effects = dict.fromkeys(slopes, 0.0)
    costs = []
    demand = []
    for cabinet in "abcdef":
        expected_leads = np.full(len(days), 20.0)
        for rank, (campaign_type, slope) in enumerate(slopes.items()):
            cost = ((1_300 - 100 * rank) * rng.gamma(2, 0.5, len(days))).round()
            lift = slope * 2 * cost.mean() * cost / (cost + cost.mean())
            true_effects[campaign_type] += lift.sum()
            expected_leads += lift
            dimensions = {"cabinet_id": cabinet, "campaign_type": campaign_type}
            costs += [
                make_spend_record(1, x, stat_date=day, **dimensions)
                for day, x in zip(days, cost.tolist())
            ]
        demand += [
            (day, cabinet, round(n)) for day, n in zip(days, expected_leads.tolist())
        ]

    effects_df = fit_media_mix(
        make_table_df(spark, AD_CAMPAIGN_DAILY, *costs),
        make_df(spark, DEMAND_SCHEMA, *demand),
    )
    actual = collect_by_key(effects_df, "campaign_type", "incremental_leads")
    assert actual == pytest.approx(
        {**true_effects, UNPAID: 20 * 6 * 60}, abs=0.01 * true_effects["type 11"]
    )


@pytest.mark.parametrize(
    "costs", [[], [make_spend_record(1, None), make_spend_record(2, 5)]]
)
def test_all_demand_is_unpaid_without_spend_variation(spark, costs):
    effects_df = fit_media_mix(
        make_table_df(spark, AD_CAMPAIGN_DAILY, *costs),
        make_df(spark, DEMAND_SCHEMA, (DAY, "cab", 3)),
    )
    actual = collect_by_key(effects_df, "campaign_type", "incremental_leads")
    assert actual.pop(UNPAID) == (3 if costs else 0) and not any(actual.values())


def test_media_mix_is_plausible_on_sample_data(spark, sample_dir):
    actual = collect_by_key(
        queries.media_mix_model(spark, sample_dir), "campaign_type", "incremental_leads"
    )
    assert (
        min(actual.values()) >= 0 and actual["TEXT_CAMPAIGN"] > 0 and actual[UNPAID] > 0
    )
    spend_df = read_table(spark, sample_dir, AD_CAMPAIGN_DAILY)
    period = spend_df.agg(F.min("stat_date"), F.max("stat_date")).first()
    reportable_df = classify_leads(read_table(spark, sample_dir, LEADS)).filter(
        is_reportable(DEFAULT_RULES)
    )
    in_period_df = reportable_df.filter(col("lead_date").between(*period))
    assert sum(actual.values()) == pytest.approx(in_period_df.count())
