"""Shingling, MinHash signatures and sequential Bayesian pruning of candidate pairs.

Pruning follows Satuluri and Parthasarathy, "Bayesian Locality Sensitive Hashing for Fast
Similarity Search" (2012): signatures are compared a batch at a time, and a pair is pruned as soon
as the posterior probability that it meets the threshold is negligible.
"""

import math
from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from leadledger.llm.arrays import (
    RollingHasher,
    sizes_to_offsets,
    strings_to_bytes,
    segmented_unique,
    mix64,
    concat_ranges,
)
from leadledger.llm.words import TokenizedText

# Each minimum is stored as a 16-bit hash. Collisions can add candidate pairs but never drop them.
SIGNATURE_DTYPE = np.dtype("<u2")


@dataclass(frozen=True)
class MinHash:
    """MinHash LSH settings that control the similarity threshold and recall.

    A pair exactly at the ``threshold`` shares no band with probability
    ``(1 - threshold ** band_size) ** bands``, which is 2 in a million by default. After every
    ``batch_size`` values, a pair is pruned if the posterior probability that it is similar is
    below ``miss_probability``.
    """

    threshold: float = 0.75
    shingle_words: int = 5
    bands: int = 48
    band_size: int = 5
    batch_size: int = 48
    miss_probability: float = 1e-7

    def __post_init__(self) -> None:
        if not (0 < self.threshold < 1 and 0 < self.miss_probability < 1):
            raise ValueError("threshold and miss_probability must lie between 0 and 1")
        if min(self.shingle_words, self.bands, self.band_size, self.batch_size) < 1:
            raise ValueError("shingles, bands and batches must not be empty")

    @property
    def length(self) -> int:
        """The number of values in a signature."""
        return self.bands * self.band_size

    def shingle_sets(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's sorted, distinct shingle hashes and their offsets.

        A text with at least one word but fewer than ``shingle_words`` produces a single shingle.
        """
        words = TokenizedText(pc.ascii_lower(texts))
        widths = np.minimum(words.counts, self.shingle_words)
        counts = np.where(widths > 0, words.counts - widths + 1, 0)
        starts = concat_ranges(words.bounds[:-1], counts)
        hashes = RollingHasher(words.hashes)(starts, starts + np.repeat(widths, counts))
        return segmented_unique(hashes, sizes_to_offsets(counts))[:2]

    def signatures(self, shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Compute one signature row of ``length`` values per set. Empty sets get a placeholder."""
        is_non_empty = np.diff(offsets) > 0
        starts = offsets[:-1][is_non_empty]
        values = shingles.astype(np.uint32) | 1
        min_hashes = np.empty((self.length, len(starts)), np.uint32)
        permuted = np.empty_like(values)
        for row, multiplier in zip(
            min_hashes, mix64(np.arange(self.length)).astype(np.uint32) | 1
        ):
            np.minimum.reduceat(
                np.multiply(values, multiplier, out=permuted), starts, out=row
            )
        signatures = np.zeros((len(is_non_empty), self.length), SIGNATURE_DTYPE)
        signatures[is_non_empty] = mix64(min_hashes.T)
        return signatures

    def posteriors(self, n_compared: int) -> list[float]:
        """Return P(similarity >= threshold) for 0 to ``n_compared`` matches, under a uniform prior.

        The tail of Beta(m + 1, n - m + 1) is the probability of at most m successes in n + 1 trials.
        """
        trials = n_compared + 1
        log_p = math.log(self.threshold)
        log_q = math.log1p(-self.threshold)
        return list(
            accumulate(
                math.exp(
                    math.log(math.comb(trials, m)) + m * log_p + (trials - m) * log_q
                )
                for m in range(trials)
            )
        )

    @cached_property
    def _least_matches(self) -> list[int]:
        """The minimum cumulative match count a pair needs after each batch to avoid pruning."""
        batch_starts = range(0, self.length, self.batch_size)
        batch_ends = (
            min(start + self.batch_size, self.length) for start in batch_starts
        )
        return [
            sum(p < self.miss_probability for p in self.posteriors(n))
            for n in batch_ends
        ]

    def survivors(
        self, signatures: np.ndarray, left: np.ndarray, right: np.ndarray
    ) -> np.ndarray:
        """Return indices of unpruned pairs. ``left`` and ``right`` index rows of ``signatures``."""
        candidates = np.arange(len(left))
        matches = np.zeros(len(left), np.int64)
        for step, min_matches in enumerate(self._least_matches):
            batch = signatures[:, step * self.batch_size : (step + 1) * self.batch_size]
            matches += np.count_nonzero(
                batch[left[candidates]] == batch[right[candidates]], axis=1
            )
            candidates = candidates[matches >= min_matches]
            matches = matches[matches >= min_matches]
        return candidates

    def first_shared_band(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the index of each signature pair's first matching band, assuming one exists."""
        return (
            (left == right)
            .reshape(-1, self.bands, self.band_size)
            .all(axis=2)
            .argmax(axis=1)
        )

    def are_similar(
        self, n_shared: np.ndarray, n_left: np.ndarray, n_right: np.ndarray
    ) -> np.ndarray:
        """Check whether Jaccard similarity meets the threshold, given intersection and set sizes."""
        threshold = Fraction(self.threshold).limit_denominator()
        return n_shared * threshold.denominator >= threshold.numerator * (
            n_left + n_right - n_shared
        )


def signatures_to_matrix(signatures: pa.Array) -> np.ndarray:
    """Decode binary signatures into a matrix with one row per signature."""
    return (
        strings_to_bytes(signatures)[0]
        .view(SIGNATURE_DTYPE)
        .reshape(len(signatures), -1)
    )
