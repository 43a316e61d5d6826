"""Tests for substring deduplication against a brute-force index of all word windows."""

import random

import pytest

from leadledger.llm.substring_dedup import dedup_substrings
from tests.comparing import assert_same_rows
from tests.llm.corpus import (
    make_documents_df,
    split_words,
    with_conflicting_columns,
    words,
)


def brute_force_substring_dedup(rows: list[tuple], window: int) -> list[tuple]:
    def hash_windows(text: str | None) -> list[int]:
        tokens = split_words(text)
        return [
            hash(tuple(tokens[i : i + window])) for i in range(len(tokens) - window + 1)
        ]

    min_id_by_hash, results = {}, []
    for id_, text in sorted(
        (row for row in rows if row[0] is not None), key=lambda row: -row[0]
    ):
        min_id_by_hash.update(dict.fromkeys(hash_windows(text), id_))
    for id_, text in rows:
        hashes = enumerate(hash_windows(text) if id_ is not None else [])
        removed_positions = {
            i + offset
            for i, key in hashes
            if min_id_by_hash[key] < id_
            for offset in range(window)
        }
        remaining_words = [
            word
            for i, word in enumerate(split_words(text))
            if i not in removed_positions
        ]
        results.append(
            (
                id_,
                len(remaining_words) + len(removed_positions),
                len(removed_positions),
                " ".join(remaining_words),
            )
        )
    return results


@pytest.mark.parametrize(
    ("letters", "window", "anchor"), [("ab", 12, 3), ("abc", 7, 7), ("aab", 9, 1)]
)
def test_small_vocabulary_texts_match_brute_force(spark, letters, window, anchor):
    rng = random.Random(window)
    rows = [
        (id_, " ".join(rng.choices(letters, k=rng.randint(0, 60)))) for id_ in range(80)
    ]
    result_df = dedup_substrings(make_documents_df(spark, rows), window, anchor).drop(
        "repeats"
    )
    assert_same_rows(result_df.collect(), brute_force_substring_dedup(rows, window))


def test_duplicate_spans_are_maximal_and_at_least_window_length(spark):
    passage = words(0, 130)
    rows = [
        (1, passage),
        (2, words(2, 10) + passage[20:] + words(3, 5) + passage[:50]),
        (3, passage[:49] + words(4, 60)),
        (4, passage[30:49] + words(4, 31)),
    ]
    result_df = dedup_substrings(
        make_documents_df(spark, [(id_, "\n".join(tokens)) for id_, tokens in rows])
    )
    repeats = {row.doc_id: list(map(tuple, row.repeats)) for row in result_df.collect()}
    assert repeats == {1: [], 2: [(10, 120), (125, 175)], 3: [], 4: [(0, 50)]}


def test_edge_case_rows_match_brute_force(spark):
    text = " ".join(words(1, 80))
    long_doc_words = words(2, 200_000)
    rows = [
        (None, text),
        (1, None),
        (2, ""),
        (3, text),
        (3, text),
        (3, f"{text} with one id"),
        (4, f"{text} {text}"),
        (4, f"{text} {text}"),
        (5, " ".join(long_doc_words)),
        (6, "\t".join(long_doc_words[150_000:])),
        (7, "la " * 50),
        (8, "la " * 30_000),
        (9, "li " * 500),
        (10, text.upper()),
    ]
    result_df = dedup_substrings(
        with_conflicting_columns(make_documents_df(spark, rows))
    ).drop("repeats")
    assert_same_rows(result_df.collect(), brute_force_substring_dedup(rows, 50))


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_handles_empty_input_and_null_text(spark, rows):
    result_df = dedup_substrings(make_documents_df(spark, rows)).drop("repeats")
    assert_same_rows(result_df.collect(), brute_force_substring_dedup(rows, 50))
