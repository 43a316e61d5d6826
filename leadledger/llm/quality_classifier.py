"""A weakly supervised quality classifier that needs no manual labels.

Overlapping labelling functions vote on the corpus, expectation-maximisation estimates their
accuracies, and a logistic regression on hashed features is trained on the resulting probabilistic
labels (Ratner et al., "Data Programming", 2016). The regression also scores texts on which the
labelling functions abstain or disagree.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, lit, pmod, posexplode, xxhash64
from pyspark.sql.types import StructType

from leadledger.llm.arrays import (
    sizes_to_offsets,
    combine_hashes,
    segmented_unique,
    to_list_array,
    mix64,
    parent_indices,
    segmented_sum,
)
from leadledger.llm.frames import map_slices, pick, working_space
from leadledger.llm.label_model import ABSTAIN, BAD, GOOD, LabelModel, fit_label_model
from leadledger.llm.words import FUNCTION_WORDS, TokenizedText
from leadledger.sources.scratch import materialize

LABELLERS = (
    "bare_words",
    "word_starts",
    "trailing_marks",
    "shouting",
    "function_words",
    "sentences",
    "stutter",
    "fresh_pairs",
    "vocabulary",
)
_VOTES_SCHEMA = f"votes struct<{', '.join(f'{name}: long' for name in LABELLERS)}>"

# Byte classes. All non-ASCII bytes are treated as lowercase letters.
_SMALL, _CAPITAL, _DIGIT, _STOP, _MARK = range(5)
_BYTE_CLASSES = np.full(256, _MARK)
_BYTE_CLASSES[ord("a") : ord("z") + 1] = _BYTE_CLASSES[128:] = _SMALL
_BYTE_CLASSES[ord("A") : ord("Z") + 1] = _CAPITAL
_BYTE_CLASSES[ord("0") : ord("9") + 1] = _DIGIT
_BYTE_CLASSES[list(b".!?")] = _STOP

_TRAINING_ROWS_PER_TASK = 2_500


@dataclass(frozen=True)
class QualityClassifier:
    """A linear classifier over hashed features, and the label model used to train it."""

    weights: np.ndarray
    intercept: float
    label_model: LabelModel

    def score(self, documents: DataFrame, min_score: float = 0.5) -> DataFrame:
        """Return ``doc_id``, a ``quality_score`` between 0 and 1, and a ``kept`` flag for each row.

        Texts are never truncated, and no shuffle is needed. A text that is null or has no words
        scores 0. Null ids and duplicate rows are scored like any other row, and the ``min_score``
        threshold is inclusive. Other columns are ignored, and empty input produces empty output.
        """
        texts = pick(documents, doc_id="long", text="string")
        scorer = partial(_score_texts, self.weights, self.intercept)
        scored = map_slices(texts, scorer, "doc_id long, quality_score double")
        return scored.withColumn("kept", col("quality_score") >= min_score)


def train_quality_classifier(
    documents: DataFrame,
    max_training_rows: int = 20_000,
    n_features: int = 1 << 16,
    reg_param: float = 1e-4,
) -> QualityClassifier:
    """Fit the label model on all documents, then train the classifier on a sample.

    At most ``max_training_rows`` documents are sampled by row hash. Each is used as both a positive
    and a negative example, weighted by its posterior. If the sample contains no words, the
    classifier predicts the prior probability of a good document.
    """
    texts = pick(documents, doc_id="long", text="string")
    with working_space(texts.sparkSession):
        votes = map_slices(texts.select("text"), _label_texts, _VOTES_SCHEMA)
        votes = materialize(votes.select("votes.*"), "weak-labels")
        label_model = fit_label_model(votes)

        sample_key = pmod(xxhash64("doc_id", "text"), lit(max(votes.count(), 1)))
        schema = StructType.fromDDL(f"draw long, {_VOTES_SCHEMA}").add(
            "features", VectorUDT()
        )
        sample = texts.select("text", sample_key.alias("draw")).filter(
            col("draw") < max_training_rows
        )
        examples = map_slices(
            sample, partial(_build_training_examples, n_features), schema
        )
        examples = _limit_examples(materialize(examples, "examples"), max_training_rows)
        if examples.isEmpty():
            prior = label_model.good_share
            return QualityClassifier(
                np.zeros(n_features), np.log(prior / (1 - prior)), label_model
            )

        posterior = label_model.probability(col("votes"))
        weighted_examples = examples.select(
            "features",
            posexplode(array(1 - posterior, posterior)).alias("label", "weight"),
        ).coalesce(-(-max_training_rows // _TRAINING_ROWS_PER_TASK))
        lr_model = LogisticRegression(
            weightCol="weight", regParam=reg_param, standardization=False, maxIter=40
        ).fit(weighted_examples)
    return QualityClassifier(
        lr_model.coefficients.toArray(), lr_model.intercept, label_model
    )


def _limit_examples(examples: DataFrame, max_rows: int) -> DataFrame:
    """Return at most ``max_rows`` examples, keeping those with the lowest ``draw`` values.

    Hash sampling can exceed the limit by chance or because of duplicate rows.
    """
    lowest_keys = examples.select("draw").orderBy("draw").limit(max_rows + 1)
    n_rows, cutoff = lowest_keys.agg(count("*"), F.max("draw")).first()
    return examples.filter(col("draw") < cutoff) if n_rows > max_rows else examples


def _label_texts(batch: pa.RecordBatch) -> dict:
    words = TokenizedText(batch["text"])
    return {"votes": _compute_votes(words).filter(words.counts > 0)}


def _score_texts(weights: np.ndarray, intercept: float, batch: pa.RecordBatch) -> dict:
    words = TokenizedText(batch["text"])
    indices, values, offsets = _features(words, len(weights))
    margins = np.bincount(
        parent_indices(offsets), weights[indices] * values, len(batch)
    )
    scores = (1 + np.tanh((margins + intercept) / 2)) / 2
    return {
        "doc_id": batch["doc_id"],
        "quality_score": np.where(words.counts, scores, 0.0),
    }


def _build_training_examples(n_features: int, batch: pa.RecordBatch) -> dict:
    batch = batch.filter(TokenizedText(batch["text"]).counts > 0)
    words = TokenizedText(batch["text"])
    indices, values, offsets = _features(words, n_features)
    # The struct fields of an MLlib sparse vector.
    fields = {
        "type": np.zeros(len(batch), np.int8),
        "size": np.full(len(batch), n_features, np.int32),
        "indices": to_list_array(indices, offsets),
        "values": to_list_array(values, offsets),
    }
    vectors = pa.StructArray.from_arrays(fields.values(), list(fields))
    return {"draw": batch["draw"], "votes": _compute_votes(words), "features": vectors}


def _edge_bytes(words: TokenizedText) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the first, second-to-last and last byte of each word."""
    second_last = np.maximum(words.ends - 2, words.starts)
    return words.data[words.starts], words.data[second_last], words.data[words.ends - 1]


def _count_bigrams(words: TokenizedText) -> tuple[np.ndarray, np.ndarray]:
    """Count each distinct bigram within its text, returning the counts and per-text offsets."""
    starts, offsets = words.windows(2)
    bigram_hashes = combine_hashes(words.hashes[starts], words.hashes[starts + 1])
    _, offsets, counts = segmented_unique(bigram_hashes, offsets)
    return counts, offsets


def _compute_votes(words: TokenizedText) -> pa.Array:
    """Apply each labelling function to each text. Rules that need long text abstain otherwise."""
    n_words = np.maximum(words.counts, 1)
    is_long = words.counts >= 50

    def word_ratio(mask: np.ndarray) -> np.ndarray:
        return segmented_sum(mask, words.bounds) / n_words

    first, second_last, last = (_BYTE_CLASSES[values] for values in _edge_bytes(words))
    alpha_end_ratio = word_ratio(last <= _CAPITAL)
    punct_start_ratio = word_ratio(first >= _STOP)
    double_punct_ratio = word_ratio((second_last >= _STOP) & (last >= _STOP))
    capitalised_ratio = word_ratio(first == _CAPITAL)
    function_word_ratio = word_ratio(_is_function_word(words))
    eos_ratio = word_ratio((second_last <= _DIGIT) & (last == _STOP))
    starts, offsets = words.windows(2)
    repeat_ratio = (
        segmented_sum(words.hashes[starts] == words.hashes[starts + 1], offsets)
        / n_words
    )
    unique_bigram_ratio = (np.diff(_count_bigrams(words)[1]) + 1) / n_words
    n_unique_words = np.diff(segmented_unique(words.hashes, words.bounds)[1])
    vote_conditions = {
        "bare_words": (is_long & (alpha_end_ratio < 0.6), alpha_end_ratio > 0.75),
        "word_starts": (punct_start_ratio > 0.2, punct_start_ratio < 0.05),
        "trailing_marks": (double_punct_ratio > 0.2, double_punct_ratio < 0.05),
        "shouting": (is_long & (capitalised_ratio > 0.6), capitalised_ratio < 0.3),
        "function_words": (
            is_long & (function_word_ratio < 0.03),
            function_word_ratio > 0.1,
        ),
        "sentences": (
            is_long & (eos_ratio < 0.01),
            (eos_ratio > 0.025) & (eos_ratio < 0.25),
        ),
        "stutter": (repeat_ratio > 0.25, repeat_ratio < 0.05),
        "fresh_pairs": (unique_bigram_ratio < 0.4, unique_bigram_ratio > 0.7),
        "vocabulary": (
            is_long & (n_unique_words < n_words**0.7),
            n_unique_words > n_words**0.8,
        ),
    }
    votes = (
        np.select(vote_conditions[name], (BAD, GOOD), ABSTAIN) for name in LABELLERS
    )
    return pa.StructArray.from_arrays(list(votes), LABELLERS)


def _is_function_word(words: TokenizedText) -> np.ndarray:
    function_word_hashes = pa.array(TokenizedText(pa.array(FUNCTION_WORDS)).hashes)
    return pc.is_in(words.hashes, function_word_hashes).to_numpy(zero_copy_only=False)


def _features(
    words: TokenizedText, n_features: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return hashed feature vectors in CSR form, as (indices, values, offsets).

    The features are words, word shapes and log2-bucketed bigram counts. Each value is
    sqrt(feature count / word count).
    """
    first, second_last, last = _edge_bytes(words)
    suffix = np.where(_BYTE_CLASSES[last] >= _STOP, last, _BYTE_CLASSES[last])
    counts, bigram_offsets = _count_bigrams(words)
    rows = parent_indices(words.bounds)
    feature_groups = (
        (rows, words.hashes),
        (
            rows,
            mix64(
                1 << 24
                | _BYTE_CLASSES[first] << 16
                | _BYTE_CLASSES[second_last] << 8
                | suffix
            ),
        ),
        (
            np.repeat(parent_indices(bigram_offsets), counts),
            np.repeat(mix64(np.frexp(counts)[1]), counts),
        ),
    )
    keys = [
        row * n_features + (hashes % n_features).view(np.int64)
        for row, hashes in feature_groups
    ]
    keys, feature_counts = np.unique(np.concatenate(keys), return_counts=True)
    rows, indices = np.divmod(keys, n_features)
    offsets = sizes_to_offsets(np.bincount(rows, minlength=len(words.counts)))
    return (
        indices.astype(np.int32),
        np.sqrt(feature_counts / words.counts[rows]),
        offsets,
    )
