"""Estimate the accuracy of several noisy labellers without ground truth labels.

Labellers vote 1 (good), -1 (bad) or 0 (abstain), independently given the true class. Each has one
accuracy on good rows and one on bad rows, as in Dawid and Skene, "Maximum Likelihood Estimation of
Observer Error-Rates Using the EM Algorithm" (1979). Abstentions are treated as uninformative.
"""

import math
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import exp, lit, when

GOOD, ABSTAIN, BAD = 1, 0, -1

# Caps the vote pattern histogram, the only data collected to the driver, at 3 ** 11 rows.
MAX_LABELLERS = 11

# The prior for each accuracy, and its weight as a pseudo-count of rows.
_PRIOR_ACCURACY, _PRIOR_ROWS = 0.8, 4.0

# Assume no vote is certain and bad rows are flagged by multiple labellers. Without these bounds, a
# corpus with no bad rows would be split on any harmless feature that one labeller happens to flag.
_LIMITS_ON_GOOD = (0.7, 0.99)
_LIMITS_ON_BAD = (0.3, 0.99)


@dataclass(frozen=True)
class LabelModel:
    """The estimated fraction of good rows, and each labeller's accuracy on good and bad rows."""

    good_share: float
    accuracies: dict[str, tuple[float, float]]

    def probability(self, votes: Column) -> Column:
        """Return the posterior probability that a row is good, given a struct of labeller votes."""
        log_odds = lit(math.log(self.good_share / (1 - self.good_share)))
        for name, (sensitivity, specificity) in self.accuracies.items():
            log_odds += (
                when(votes[name] == GOOD, math.log(sensitivity / (1 - specificity)))
                .when(votes[name] == BAD, math.log((1 - sensitivity) / specificity))
                .otherwise(0.0)
            )
        return 1 / (1 + exp(-log_odds))


def fit_label_model(
    votes: DataFrame, max_steps: int = 500, tolerance: float = 1e-9
) -> LabelModel:
    """Fit a label model by expectation-maximisation. ``votes`` has one column per labeller.

    Vote pattern counts are sufficient statistics, so a single aggregation over all rows serves
    every iteration. Empty input returns the prior.
    """
    names = votes.columns
    if len(names) > MAX_LABELLERS:
        raise ValueError(
            f"at most {MAX_LABELLERS} labellers are supported, not {len(names)}"
        )
    histogram = sorted(votes.fillna(ABSTAIN).groupBy(*names).count().collect())
    matrix = np.array(histogram, float).reshape(-1, len(names) + 1)
    good_votes = matrix[:, :-1] == GOOD
    bad_votes = matrix[:, :-1] == BAD
    counts = matrix[:, -1]

    def estimate_accuracy(
        weights: np.ndarray, is_correct: np.ndarray, bounds: tuple[float, float]
    ) -> np.ndarray:
        n_correct = weights @ is_correct + _PRIOR_ACCURACY * _PRIOR_ROWS
        return np.clip(
            n_correct / (weights @ (good_votes | bad_votes) + _PRIOR_ROWS), *bounds
        )

    # Each kind of bad row is flagged by only some labellers, so a threshold of two BAD votes is a
    # better initialisation than a majority vote.
    p_good = np.where(bad_votes.sum(axis=1) >= 2, 0.1, 0.9)
    for _ in range(max_steps):
        good_share = (counts @ p_good + _PRIOR_ACCURACY * _PRIOR_ROWS) / (
            counts.sum() + _PRIOR_ROWS
        )
        sensitivity = estimate_accuracy(counts * p_good, good_votes, _LIMITS_ON_GOOD)
        specificity = estimate_accuracy(
            counts * (1 - p_good), bad_votes, _LIMITS_ON_BAD
        )
        log_odds = (
            math.log(good_share / (1 - good_share))
            + good_votes @ np.log(sensitivity / (1 - specificity))
            + bad_votes @ np.log((1 - sensitivity) / specificity)
        )
        previous_p_good = p_good
        p_good = 1 / (1 + np.exp(-log_odds))
        if np.allclose(previous_p_good, p_good, rtol=0, atol=tolerance):
            break
    return LabelModel(
        float(good_share),
        dict(zip(names, zip(sensitivity.tolist(), specificity.tolist()))),
    )
