"""Tests for the label model, the voting rules and the weakly supervised classifier."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import avg, col

from leadledger.llm.label_model import fit_label_model
from leadledger.llm.quality_classifier import train_quality_classifier
from leadledger.llm.quality_rules import drop_low_quality, evaluate_quality
from leadledger.llm.queries import quality_scores, quality_verdicts, read_corpus_table
from tests.comparing import assert_same_rows
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    make_documents_df,
    generate_mixed_corpus,
    generate_prose,
    with_conflicting_columns,
)

EDGE_CASE_ROWS = [
    (1001, None),
    (1002, ""),
    (1003, " \n"),
    (None, generate_prose(1)),
    (1004, generate_prose(2)),
    (1004, generate_prose(2)),
    (1006, generate_prose(3, 120_000)),
]
EDGE_CASE_LABELS = [(id_, bool((text or "").strip())) for id_, text in EDGE_CASE_ROWS]


def test_em_recovers_true_accuracies(spark):
    rng = np.random.default_rng(0)
    true_accuracies = dict(
        zip("abcde", [(0.95, 0.9), (0.9, 0.6), (0.75, 0.85), (0.85, 0.5), (0.9, 0.8)])
    )
    labels = np.where(rng.random(40_000) < 0.7, 1, -1)
    votes = {}
    for name, (sensitivity, specificity) in true_accuracies.items():
        is_correct = rng.random(len(labels)) < np.where(
            labels > 0, sensitivity, specificity
        )
        votes[name] = np.where(is_correct, labels, -labels) * (
            rng.random(len(labels)) < 0.8
        )
    model = fit_label_model(spark.createDataFrame(pa.table(votes)))
    assert model.good_share == pytest.approx(0.7, abs=0.02)
    for name, accuracies in true_accuracies.items():
        assert model.accuracies[name] == pytest.approx(accuracies, abs=0.03)


def test_text_counts_match_hand_computed_values(spark):
    rows_and_counts = [
        ((1, "a b c x a b c"), (7, 7, 0, 0, 6)),
        ((2, "a a a a"), (4, 4, 0, 0, 4)),
        ((3, "a a a"), (3, 3, 0, 0, 0)),
        ((4, "é😀 <b>\n\n \n \né😀 <b>\né😀 <b> "), (6, 15, 6, 1, 6)),
        ((5, "a b c a b cc a b c1 a\xa0b"), (10, 14, 0, 0, 0)),
        ((6, None), (0, 0, 0, 0, 0)),
    ]
    quality_df = evaluate_quality(
        make_documents_df(spark, [row for row, _ in rows_and_counts])
    )
    count_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    expected = [(row[0], *values) for row, values in rows_and_counts]
    assert_same_rows(quality_df.select("doc_id", *count_columns).collect(), expected)


def test_rules_drop_junk_but_tolerate_one_negative_vote(spark):
    symbol_heavy_row = (
        1000,
        generate_prose(5) + " " + " ".join(f"cost${i}" for i in range(20)),
    )
    rows = generate_mixed_corpus(200)
    results = evaluate_quality(
        with_conflicting_columns(
            make_documents_df(spark, [*rows, symbol_heavy_row, *EDGE_CASE_ROWS])
        )
    ).collect()
    expected = [
        *((id_, id_ % 5 > 0) for id_, _ in rows),
        (1000, True),
        *EDGE_CASE_LABELS,
    ]
    assert_same_rows([(row.doc_id, row.kept) for row in results], expected)
    assert next(row for row in results if row.doc_id == 1000).votes.symbols == -1


def test_clean_corpus_is_not_filtered_on_benign_feature(spark):
    rows = [
        (id_, generate_prose(id_) + "\nMore." * (12 if id_ % 3 == 0 else 0))
        for id_ in range(300)
    ]
    docs_df = with_conflicting_columns(
        make_documents_df(spark, [*rows, (300, generate_prose(0, 49))])
    )
    filtered_df = drop_low_quality(docs_df)
    assert filtered_df.columns == docs_df.columns
    assert_same_rows(
        filtered_df.collect(), [(*row, *CONFLICTING_COLUMNS) for row in rows]
    )


def test_classifier_scores_held_out_and_edge_case_rows(spark):
    train_df = with_conflicting_columns(
        make_documents_df(spark, [*generate_mixed_corpus(600, 2_000), *EDGE_CASE_ROWS])
    )
    classifier = train_quality_classifier(train_df, max_training_rows=300)
    held_out_rows = generate_mixed_corpus(200)
    scored_df = classifier.score(
        with_conflicting_columns(
            make_documents_df(spark, [*held_out_rows, *EDGE_CASE_ROWS])
        )
    )
    expected = [*((id_, id_ % 5 > 0) for id_, _ in held_out_rows), *EDGE_CASE_LABELS]
    assert_same_rows(scored_df.select("doc_id", "kept").collect(), expected)


def test_empty_input(spark):
    empty_df = make_documents_df(spark, [])
    assert evaluate_quality(empty_df).collect() == []
    classifier = train_quality_classifier(empty_df)
    assert classifier.score(empty_df).collect() == []
    assert classifier.score(make_documents_df(spark, [(1, "anything")])).first().kept


@pytest.mark.parametrize("query", [quality_scores, quality_verdicts])
def test_predictions_agree_with_held_out_labels(spark, sample_dir, query):
    labeled_df = query(spark, sample_dir).join(
        read_corpus_table(spark, sample_dir, "labels"), "doc_id"
    )
    if "base_failed" in labeled_df.columns:
        labeled_df = labeled_df.filter("n_words >= 50")
    keep_rate_by_label = dict(
        labeled_df.groupBy("quality").agg(avg(col("kept").cast("int"))).collect()
    )
    assert keep_rate_by_label[1] > 0.98 and keep_rate_by_label[0] < 0.1
