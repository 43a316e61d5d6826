"""Holdout evaluation of models against a naive baseline."""

import logging
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import greatest, least, lit, log1p, try_divide

from leadledger.sources.scratch import materialize

log = logging.getLogger(__name__)

# Probabilities are clipped this far from 0 and 1 to keep log loss finite.
_PROBABILITY_EPSILON = 1e-6


@dataclass(frozen=True)
class HoldoutResult:
    """Holdout predictions with model and baseline metrics, which are None without labels."""

    predictions: DataFrame
    metric: str
    model: float | None
    baseline: float | None


def evaluate(
    name: str,
    predictions: DataFrame,
    metric: str,
    model_agg: Column,
    baseline_agg: Column,
) -> HoldoutResult:
    """Materialize the predictions, then compute and log the model and baseline metrics."""
    materialized = materialize(predictions, name)
    result = HoldoutResult(
        materialized, metric, *materialized.agg(model_agg, baseline_agg).first()
    )
    log.info(
        "%s: held-out %s %s, baseline %s", name, metric, result.model, result.baseline
    )
    return result


def clip_probability(value: Column) -> Column:
    """Clip the value to lie strictly between 0 and 1."""
    return least(
        greatest(value, lit(_PROBABILITY_EPSILON)), lit(1 - _PROBABILITY_EPSILON)
    )


def log_loss(successes: Column, trials: Column, probability: Column) -> Column:
    """Return an aggregate expression for the mean log loss per trial."""
    p = clip_probability(probability)
    loss = -successes * F.log(p) - (trials - successes) * log1p(-p)
    return try_divide(F.sum(loss), F.sum(trials))
