"""Media mix model: incremental leads per campaign type, as opposed to tag-attributed leads.

Each cabinet's daily leads, paid and unpaid, are modeled as the sum of:

* *unpaid demand*: a per-cabinet baseline plus a daily effect shared by all cabinets in proportion
  to their size, which absorbs weekdays, holidays and market trends;
* the effect of each campaign type's media *pressure*: its spend after geometric adstock
  (carry-over) and a saturation curve scaled to the cabinet's typical spend on that type.

For a given decay and saturation the model is linear. Spark computes the cross products of its
terms for every hyperparameter pair and fold of weeks. Only these small matrices are collected to
the driver, which selects the pair by cross-validation and fits non-negative coefficients.
"""

import logging
from dataclasses import dataclass
from itertools import combinations_with_replacement, product

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    avg,
    col,
    collect_list,
    count,
    explode,
    expr,
    floor,
    greatest,
    lit,
    nullifzero,
    pmod,
    posexplode,
    unix_date,
)

from leadledger.attribution.projects import match_projects
from leadledger.attribution.status import classify_leads, is_reportable
from leadledger.attribution.touches import select_best_touches, parse_tags
from leadledger.functions.aggregates import sums, sums_or_zero
from leadledger.functions.numbers import null_to_zero, ratio
from leadledger.functions.times import daily_window, explode_date_range
from leadledger.operators.joins import union_by_name
from leadledger.operators.sizes import repartition_small_input
from leadledger.rules import DEFAULT_RULES, Rules
from leadledger.schemas import CABINET_DAY
from leadledger.sources.scratch import materialize

log = logging.getLogger(__name__)

UNPAID = "(unpaid demand)"
UNKNOWN_TYPE = "(unknown type)"

# Hyperparameter grid. Decay is the share of an effect carried over to the next day. Half saturation
# is the multiple of typical spend at which the effect reaches half of its maximum.
DECAYS = (0.0, 0.15, 0.3, 0.5, 0.75)
HALF_SATURATIONS = (1.0, 3.0, 10.0)

_FOLDS = 4
_HYPERPARAMETER_COLUMNS = ("decay", "half_saturation")


def compute_daily_demand(
    attributed: DataFrame,
    leads: DataFrame,
    touches: DataFrame,
    project_map: DataFrame,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Count reportable leads per cabinet and day: ad leads by attribution, others by project key.

    Leads with no touch or no matching cabinet are counted under a null ``cabinet_id``.
    """
    best_touches = parse_tags(
        repartition_small_input(select_best_touches(touches, rules)), rules
    )
    is_unpaid = expr("is_candidate IS NOT TRUE")
    lead_cabinets = match_projects(
        best_touches, project_map, {"unpaid_project": is_unpaid}
    ).selectExpr("estate_buy_id AS buy_id", "is_candidate", "unpaid_project.cabinet_id")
    unpaid = (
        classify_leads(leads, rules)
        .join(lead_cabinets, "buy_id", "left")
        .filter(is_unpaid)
    )
    reportable = union_by_name(
        df.filter(is_reportable(rules)).selectExpr(
            "lead_date AS stat_date", "cabinet_id"
        )
        for df in (attributed, unpaid)
    )
    return reportable.groupBy(*CABINET_DAY).agg(count("*").alias("leads"))


def fit_media_mix(spend: DataFrame, demand: DataFrame) -> DataFrame:
    """Decompose total leads into one row per campaign type and one for unpaid demand.

    Only days between the first and last spend dates are used. ``leads_per_extra_1000`` is the
    marginal number of leads per additional 1,000 of spend, at the typical spend level.
    """
    cabinet_days = _build_cabinet_days(spend, demand)
    paid = cabinet_days.dropna(subset="campaign_type")
    cost_by_type = paid.groupBy("campaign_type").agg(*sums("cost"))
    # Safe to collect: campaign types are defined by the ad platform and do not grow with the data.
    campaign_types = sorted(
        row[0] for row in cost_by_type.select("campaign_type").collect()
    )
    num_effects = max(len(campaign_types), 1)
    type_array = lit(campaign_types).cast("array<string>")
    effect_index = (array_position(type_array, col("campaign_type")) - 1).cast("int")

    period = [lit(day).cast("date") for day in paid.agg(*_min_max("stat_date")).first()]
    observed = cabinet_days.filter(col("stat_date").between(*period)).withColumn(
        "effect", effect_index
    )
    date_spine = (
        observed.select("cabinet_id")
        .distinct()
        .withColumn("stat_date", explode_date_range(*period))
    )
    terms = _build_regression_terms(union_by_name([observed, date_spine]), num_effects)
    fit = min(
        _collect_candidates(_compute_cross_products(terms, num_effects), num_effects),
        key=_CandidateFit.held_out_error,
    )
    log.info(
        "media mix: spend explains %.3f of the held-out daily variation",
        fit.held_out_r2(),
    )

    def lookup_by_type(values: np.ndarray) -> Column:
        return lit(values.tolist())[effect_index]

    slopes = fit.slopes()
    pressure = col("cost") * lookup_by_type(fit.pressure_per_cost())
    media = cost_by_type.withColumns(
        {
            "incremental_leads": pressure * lookup_by_type(slopes),
            "standard_error": pressure * lookup_by_type(fit.slope_errors()),
            "leads_per_extra_1000": lookup_by_type(
                1000 * slopes * fit.half / (1 + fit.half)
            ),
            "cost_per_incremental_lead": ratio(
                "cost", pressure * lookup_by_type(slopes)
            ),
        }
    )
    unpaid = spend.sparkSession.range(1).select(
        lit(UNPAID).alias("campaign_type"),
        lit(0.0).alias("cost"),
        lit(max(float(fit.leads - slopes @ fit.pressure), 0.0)).alias(
            "incremental_leads"
        ),
    )
    fit_summary = {
        "decay": fit.decay,
        "half_saturation": fit.half,
        "held_out_r2": fit.held_out_r2(),
    }
    return union_by_name([media, unpaid]).withColumns(
        {name: lit(x) for name, x in fit_summary.items()}
    )


def _min_max(column: str) -> tuple[Column, Column]:
    return F.min(column), F.max(column)


def _build_cabinet_days(spend: DataFrame, demand: DataFrame) -> DataFrame:
    """Build a cost row per campaign type and a leads row with a null type for each cabinet-day."""
    costs = spend.select(*CABINET_DAY, "campaign_type", "cost").fillna(UNKNOWN_TYPE)
    total_cost = greatest(F.sum("cost"), lit(0)).cast("double").alias("cost")
    cabinet_days = (
        union_by_name([costs, demand])
        .groupBy(*CABINET_DAY, "campaign_type")
        .agg(total_cost, *sums_or_zero("leads"))
    )
    return materialize(cabinet_days, "media-days")


def _build_regression_terms(cabinet_days: DataFrame, num_effects: int) -> DataFrame:
    """Build each effect's ``spend_<i>`` and ``term_<i>`` (pressure) per cabinet-day and candidate.

    An extra final term holds the response variable, leads, and ``level`` is its mean per cabinet.
    All windows are partitioned by cabinet.
    """
    spend_aggs = (
        expr(f"sum(if(effect = {i}, cost, 0)) AS spend_{i}") for i in range(num_effects)
    )
    panel = cabinet_days.groupBy(*CABINET_DAY).agg(
        null_to_zero(F.sum("leads")).alias("leads"), *spend_aggs
    )
    cabinet_window = Window.partitionBy("cabinet_id")
    cumulative_window = daily_window("stat_date", "cabinet_id").rowsBetween(
        Window.unboundedPreceding, 0
    )
    window_columns = {"level": avg("leads").over(cabinet_window)}
    adstock_columns = {}
    term_columns = {f"term_{num_effects}": col("leads")}
    for i in range(num_effects):
        window_columns[f"usual_{i}"] = avg(nullifzero(f"spend_{i}")).over(
            cabinet_window
        )
        window_columns[f"so_far_{i}"] = collect_list(f"spend_{i}").over(
            cumulative_window
        )
        # Adstock and saturation are normalized to leave constant, typical spend unchanged.
        adstock_columns[f"carried_{i}"] = expr(
            f"aggregate(so_far_{i}, 0D, (older, cost) -> older * decay + cost)"
            f" * (1 - decay) / (1 - pow(decay, size(so_far_{i})))"
        )
        term_columns[f"term_{i}"] = expr(
            f"coalesce(usual_{i} * carried_{i} * (1 + half_saturation)"
            f" / (carried_{i} + half_saturation * usual_{i}), 0)"
        )
    return (
        repartition_small_input(panel, "cabinet_id", bytes_per_task=5_000)
        .withColumns(window_columns)
        .withColumn("decay", explode(lit(list(DECAYS))))
        .withColumns(adstock_columns)
        .withColumn("half_saturation", explode(lit(list(HALF_SATURATIONS))))
        .withColumns(term_columns)
    )


def _compute_cross_products(terms: DataFrame, num_effects: int) -> DataFrame:
    """Compute spend totals, term totals and term cross products per candidate and fold.

    ``figure`` indexes the statistics in that order. Cross products are taken after removing cabinet
    means and shared daily effects. They are weighted by the inverse of the cabinet's mean leads, as
    appropriate for count data.
    """
    indices = range(num_effects + 1)
    over_clause = "OVER (PARTITION BY cabinet_id, decay, half_saturation)"
    # Cabinets with no leads carry no signal, so their centered terms are set to zero.
    centered_terms = (
        f"if(level > 0, term_{i} - avg(term_{i}) {over_clause}, 0) AS off_{i}"
        for i in indices
    )
    stat_exprs = [
        *(f"sum(spend_{i})" for i in range(num_effects)),
        *(f"sum(term_{i})" for i in indices),
        *(
            f"sum(off_{i} * off_{j} * weight) - sum(off_{i}) * sum(off_{j}) / nullif(sum(level), 0)"
            for i, j in combinations_with_replacement(indices, 2)
        ),
    ]
    fold = pmod(floor(unix_date("stat_date") / 7), _FOLDS).alias("fold")
    return (
        terms.selectExpr("*", "try_divide(1, level) AS weight", *centered_terms)
        .groupBy(*_HYPERPARAMETER_COLUMNS, "stat_date")
        .agg(expr(f"array({', '.join(stat_exprs)}) AS figures"))
        .select(
            *_HYPERPARAMETER_COLUMNS,
            fold,
            posexplode("figures").alias("figure", "value"),
        )
        .groupBy(*_HYPERPARAMETER_COLUMNS, "fold", "figure")
        .agg(*sums_or_zero("value"))
    )


@dataclass(frozen=True)
class _CandidateFit:
    """Per-effect totals and per-fold cross-product matrices for one hyperparameter pair."""

    decay: float
    half: float
    cost: np.ndarray
    pressure: np.ndarray
    leads: float
    folds: np.ndarray

    def slopes(self) -> np.ndarray:
        """Fit leads per unit of pressure on all folds, capping explained leads at total leads."""
        slopes = _fit_nnls(self.folds.sum(axis=0))
        explained = slopes @ self.pressure
        return slopes * self.leads / explained if explained > self.leads else slopes

    def slope_errors(self) -> np.ndarray:
        """Estimate the slopes' standard errors with a jackknife over the folds."""
        return self._without_each_fold().std(axis=0) * np.sqrt(_FOLDS - 1)

    def pressure_per_cost(self) -> np.ndarray:
        """Return the ratio of pressure (spend after adstock and saturation) to raw spend."""
        return self.pressure / np.where(self.cost > 0, self.cost, np.inf)

    def held_out_error(self) -> float:
        """Sum the weighted squared error of each fold, using slopes fitted on the other folds."""
        residual_coefs = np.column_stack([-self._without_each_fold(), np.ones(_FOLDS)])
        return float(
            np.einsum("fi,fij,fj->", residual_coefs, self.folds, residual_coefs)
        )

    def held_out_r2(self) -> float:
        """Return the cross-validated R-squared of spend, after controlling for unpaid demand."""
        total_sum_squares = float(self.folds[:, -1, -1].sum())
        return (
            1 - self.held_out_error() / total_sum_squares
            if total_sum_squares > 1e-9
            else 0.0
        )

    def _without_each_fold(self) -> np.ndarray:
        return np.array(
            [_fit_nnls(self.folds.sum(axis=0) - fold) for fold in self.folds]
        )


def _collect_candidates(
    cross_products: DataFrame, num_effects: int
) -> list[_CandidateFit]:
    """Collect the output of ``_compute_cross_products`` into one fit per hyperparameter pair.

    The collected size depends only on the hyperparameter grid and the number of folds and effects.
    """
    num_terms = num_effects + 1
    rows, columns = np.triu_indices(num_terms)
    shape = (_FOLDS, num_effects + num_terms + len(rows))
    candidate_stats = {
        candidate: np.zeros(shape) for candidate in product(DECAYS, HALF_SATURATIONS)
    }
    for decay, half_saturation, fold, stat_index, value in cross_products.collect():
        candidate_stats[decay, half_saturation][fold, stat_index] = value

    fits = []
    for candidate, stats in candidate_stats.items():
        cost, pressure, leads, upper_triangle = np.split(
            stats, [num_effects, 2 * num_effects, num_effects + num_terms], 1
        )
        folds = np.zeros((_FOLDS, num_terms, num_terms))
        folds[:, rows, columns] = folds[:, columns, rows] = upper_triangle
        fits.append(
            _CandidateFit(
                *candidate, cost.sum(axis=0), pressure.sum(axis=0), leads.sum(), folds
            )
        )
    return fits


def _fit_nnls(cross_products: np.ndarray, num_iterations: int = 100) -> np.ndarray:
    """Regress the last term on the others by non-negative least squares (coordinate descent)."""
    gram = cross_products[:-1, :-1]
    target = cross_products[:-1, -1]
    slopes = np.zeros(len(target))
    for _, i in product(range(num_iterations), np.flatnonzero(gram.diagonal() > 1e-9)):
        slopes[i] = max(0.0, slopes[i] + (target[i] - gram[i] @ slopes) / gram[i, i])
    return slopes
