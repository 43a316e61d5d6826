"""A semi-Markov conditional random field (Sarawagi and Cohen, 2004) over hashed features.

A token sequence is split into labelled segments. Label 0 is the outside label and covers one token
with a score of zero; any other label covers a candidate segment and is scored on segment-level
features. A transition matrix scores each pair of adjacent labels.
"""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

OUTSIDE_LABEL = 0


class CandidateSegments(NamedTuple):
    """Candidate token spans (end exclusive), each with one row of feature hashes."""

    starts: np.ndarray
    ends: np.ndarray
    features: np.ndarray


class TrainingExample(NamedTuple):
    """A sequence's length, candidates and ground truth as ordered (candidate index, label) pairs."""

    size: int
    candidates: CandidateSegments
    truth: list[tuple[int, int]]


@dataclass(frozen=True)
class SegmentCrf:
    """A CRF with parameters ``weights[feature, label - 1]`` and ``transitions[from_label, to_label]``."""

    weights: np.ndarray
    transitions: np.ndarray

    def slots(self, features: np.ndarray) -> np.ndarray:
        return (features % np.uint64(len(self.weights))).view(np.int64)

    def scores(self, features: np.ndarray) -> np.ndarray:
        """Return each segment's score for every label except the outside label."""
        return self.weights[self.slots(features).T].sum(axis=0)

    def decode(
        self, n_tokens: int, batches: Iterable[CandidateSegments]
    ) -> list[tuple[int, int, int]]:
        """Return (start, end, label) for each non-outside segment on the Viterbi path.

        Candidates are processed in batches. Those that cannot outscore outside tokens for any
        adjacent labels are pruned immediately, which saves memory without changing the best path.
        """
        transitions = self.transitions
        max_gain = (transitions[:, 1:] - transitions[:, :1]).max(0) + (
            transitions[1:] - transitions[:1]
        ).max(1)
        viable_candidates = []
        for batch in batches:
            scores = self.scores(batch.features)
            is_viable = (scores + max_gain > 0).any(axis=1)
            if is_viable.any():
                viable_candidates.append(
                    (batch.starts[is_viable], batch.ends[is_viable], scores[is_viable])
                )
        if not viable_candidates:
            return []
        starts, ends, scores = map(np.concatenate, zip(*viable_candidates))
        alpha_end, alpha_start, rows_by_end = _forward_pass(
            np.maximum, n_tokens, starts, ends, scores, transitions
        )

        path = []
        position = n_tokens
        label = OUTSIDE_LABEL
        while position > 0:
            label = int(np.argmax(alpha_end[position] + transitions[:, label]))
            start = position - 1
            if label != OUTSIDE_LABEL:
                rows = rows_by_end[position]
                path_scores = alpha_start[starts[rows], label] + scores[rows, label - 1]
                start = starts[rows[np.argmax(path_scores)]]
                path.append((int(start), int(position), label))
            position = start
        return path[::-1]

    def gradient(self, example: TrainingExample) -> tuple[np.ndarray, np.ndarray]:
        """Return the log-likelihood gradients with respect to candidate scores and transitions."""
        n_tokens, (starts, ends, features), true_segments = example
        scores = self.scores(features)
        transitions = self.transitions
        alpha_end, alpha_start, _ = _forward_pass(
            np.logaddexp, n_tokens, starts, ends, scores, transitions
        )
        backward = _forward_pass(
            np.logaddexp,
            n_tokens,
            n_tokens - ends,
            n_tokens - starts,
            scores,
            transitions.T,
        )
        beta_start = backward[0][::-1]
        beta_end = backward[1][::-1]
        log_z = alpha_start[n_tokens, OUTSIDE_LABEL]
        score_grad = -np.exp(
            alpha_start[starts, 1:] + scores + beta_end[ends, 1:] - log_z
        )
        transition_grad = -np.exp(
            alpha_end[:, :, None] + transitions + beta_start[:, None, :] - log_z
        ).sum(axis=0)

        prev_labels, next_labels = np.zeros((2, n_tokens + 1), int)
        for row, label in true_segments:
            score_grad[row, label - 1] += 1
            next_labels[starts[row]] = prev_labels[ends[row]] = label
        np.add.at(transition_grad, (prev_labels, next_labels), 1)
        # Freeze the outside-to-outside transition: it is the baseline for all other scores.
        transition_grad[OUTSIDE_LABEL, OUTSIDE_LABEL] = 0
        return score_grad, transition_grad


def _forward_pass(
    reduce_op: np.ufunc,
    n_tokens: int,
    starts: np.ndarray,
    ends: np.ndarray,
    scores: np.ndarray,
    transitions: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, dict[int, list[int]]]:
    """Aggregate the scores of all paths to each position, using max (Viterbi) or log-sum-exp.

    ``alpha_end[i, label]`` scores paths whose last segment has that label and ends at ``i``;
    ``alpha_start[i, label]`` scores paths about to start such a segment at ``i``. The sequence is
    treated as padded with outside tokens at both ends.
    """
    rows_by_end: dict[int, list[int]] = {}
    for row, end in enumerate(ends.tolist()):
        rows_by_end.setdefault(end, []).append(row)
    alpha_end, alpha_start = np.full((2, n_tokens + 1, len(transitions)), -np.inf)
    alpha_end[0, OUTSIDE_LABEL], alpha_start[0] = 0, transitions[OUTSIDE_LABEL]
    for end in range(1, n_tokens + 1):
        alpha_end[end, OUTSIDE_LABEL] = alpha_start[end - 1, OUTSIDE_LABEL]
        if rows := rows_by_end.get(end):
            alpha_end[end, 1:] = reduce_op.reduce(
                alpha_start[starts[rows], 1:] + scores[rows]
            )
            alpha_start[end] = reduce_op.reduce(alpha_end[end, :, None] + transitions)
        else:
            alpha_start[end] = (
                alpha_end[end, OUTSIDE_LABEL] + transitions[OUTSIDE_LABEL]
            )
    return alpha_end, alpha_start, rows_by_end


def train_segment_crf(
    examples: Sequence[TrainingExample],
    n_labels: int,
    n_features: int = 1 << 17,
    epochs: int = 2,
    learning_rate: float = 0.3,
) -> SegmentCrf:
    """Maximise the conditional likelihood with AdaGrad, processing examples in the given order.

    ``n_labels`` excludes the outside label.
    """
    model = SegmentCrf(
        np.zeros((n_features, n_labels), np.float32), np.zeros((n_labels + 1,) * 2)
    )
    weight_grad_sq_sum = np.full_like(model.weights, 0.1)
    transition_grad_sq_sum = np.full_like(model.transitions, 100.0)
    for example in [*examples] * epochs:
        score_grad, transition_grad = model.gradient(example)
        features = example.candidates.features
        buckets, inverse = np.unique(model.slots(features).ravel(), return_inverse=True)
        feature_grads = np.repeat(score_grad, features.shape[1], axis=0)
        weight_grad = np.column_stack(
            [np.bincount(inverse, grad, len(buckets)) for grad in feature_grads.T]
        )
        weight_grad_sq_sum[buckets] += weight_grad**2
        model.weights[buckets] += (
            learning_rate * weight_grad / np.sqrt(weight_grad_sq_sum[buckets])
        )
        transition_grad_sq_sum += transition_grad**2
        model.transitions[:] += (
            learning_rate * transition_grad / np.sqrt(transition_grad_sq_sum)
        )
    return model
