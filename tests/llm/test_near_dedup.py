"""Tests for near-duplicate grouping, checked against a brute-force pairwise comparison."""

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from leadledger.llm.minhash import MinHash
from leadledger.llm.near_dedup import drop_near_duplicates, find_near_duplicate_groups
from tests.comparing import assert_same_rows
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    make_documents_df,
    generate_prose,
    split_words,
    with_conflicting_columns,
    words,
)


def brute_force_near_dedup(rows: list[tuple[int, str]]) -> list[tuple]:
    shingles = {}
    for id_, text in rows:
        tokens = split_words(text.encode().lower().decode())
        shingles[id_] = {
            tuple(tokens[i : i + 5]) for i in range(max(len(tokens) - 4, 1))
        }
    groups = {id_: {id_} for id_ in shingles}
    for left, right in combinations(shingles, 2):
        if 100 * len(shingles[left] & shingles[right]) >= 75 * len(
            shingles[left] | shingles[right]
        ):
            merged = groups[left] | groups[right]
            groups.update(dict.fromkeys(merged, merged))
    return [
        (id_, len(shingles[id_]), min(groups[id_]), id_ == min(groups[id_]))
        for id_ in shingles
    ]


def apply_random_edits(tokens: list[str], edit_count: int, rng: random.Random) -> str:
    edited = list(tokens)
    for i in rng.sample(range(len(edited)), edit_count):
        edited[i] = f"edit{rng.random()}"
    return " ".join(edited)


@pytest.mark.usefixtures("without_broadcasts")
def test_large_buckets_near_similarity_threshold_match_brute_force(spark):
    rng, template = random.Random(1), words(0, 150)
    texts = [apply_random_edits(template, rng.randint(1, 7), rng) for _ in range(150)]
    for seed in range(1, 40):
        variant = words(0, 70) + words(seed, 60)
        texts += [apply_random_edits(variant, rng.randint(0, 3), rng) for _ in range(3)]
    rng.shuffle(texts)
    rows = list(enumerate(texts))
    expected = brute_force_near_dedup(rows)
    assert 40 < sum(is_kept for *_, is_kept in expected) < 200
    groups_df = find_near_duplicate_groups(make_documents_df(spark, rows), block_size=8)
    assert_same_rows(groups_df.collect(), expected)


def test_finds_duplicates_when_first_document_in_each_bucket_is_dissimilar(spark):
    minhash = MinHash(bands=1, band_size=1, shingle_words=1)
    shared_words = words(3, 400)

    def compute_signature(tokens: list[str]) -> int:
        return minhash.signatures(*minhash.shingle_sets(pa.array([" ".join(tokens)])))[
            0, 0
        ]

    min_hash_word = next(
        word
        for word in shared_words
        if compute_signature([word]) == compute_signature(shared_words)
    )
    rows = [
        (1, min_hash_word),
        (2, " ".join(shared_words)),
        (3, " ".join([*shared_words[9:], min_hash_word])),
    ]
    groups_df = find_near_duplicate_groups(
        make_documents_df(spark, rows), minhash
    ).select("doc_id", "component_id")
    assert_same_rows(groups_df.collect(), [(1, 1), (2, 2), (3, 2)])


def test_edge_case_rows(spark):
    text = generate_prose(1)
    long_doc = words(2, 300_000)
    boundary_doc = words(3, 104)
    rows_and_results = [
        ((1, None), (0, 1, True)),
        ((2, ""), (0, 2, True)),
        ((3, " \n\t"), (0, 3, True)),
        ((4, "Two  Words"), (1, 4, True)),
        ((5, "two\nwords"), (1, 4, False)),
        ((6, "Ärger"), (1, 6, True)),
        ((7, "ärger"), (1, 7, True)),
        ((None, text), (116, None, True)),
        ((8, text), (116, 8, True)),
        ((8, text), (116, 8, True)),
        ((9, text), (116, 8, False)),
        ((9, "another text"), (1, 8, False)),
        ((10, " ".join(long_doc)), (299_996, 10, True)),
        ((11, " ".join(long_doc[50_000:])), (249_996, 10, False)),
        ((12, " ".join(long_doc[:200_000])), (199_996, 12, True)),
        ((13, " ".join(boundary_doc)), (100, 13, True)),
        ((14, " ".join(boundary_doc[:79])), (75, 13, False)),
        ((15, " ".join(boundary_doc[26:])), (74, 15, True)),
    ]
    docs_df = with_conflicting_columns(
        make_documents_df(spark, [row for row, _ in rows_and_results])
    )
    expected = [(row[0], *result) for row, result in rows_and_results]
    assert_same_rows(find_near_duplicate_groups(docs_df).collect(), expected)


def test_keeps_one_row_per_group_and_preserves_columns(spark):
    expected = [
        (1, generate_prose(1)),
        (3, generate_prose(3)),
        (4, None),
        (5, None),
        (None, generate_prose(1)),
    ]
    docs_df = with_conflicting_columns(
        make_documents_df(
            spark, [*expected, (1, generate_prose(1)), (2, generate_prose(1) + " more")]
        )
    )
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert_same_rows(
        deduped_df.collect(), [(*row, *CONFLICTING_COLUMNS) for row in expected]
    )


def test_empty_input(spark):
    assert find_near_duplicate_groups(make_documents_df(spark, [])).collect() == []


def test_posterior_matches_beta_distribution_tail():
    grid = (np.arange(200_000) + 0.5) / 200_000
    for matches in (20, 36, 44):
        density = grid**matches * (1 - grid) ** (48 - matches)
        tail = density[grid >= 0.75].sum() / density.sum()
        assert MinHash().posteriors(48)[matches] == pytest.approx(tail, rel=1e-4)


@pytest.mark.parametrize(("shared", "survivors"), [(75, 300), (40, 0)])
def test_sequential_test_keeps_similar_pairs_and_prunes_dissimilar_pairs(
    shared, survivors
):
    minhash, pair_indices = MinHash(), np.arange(300)
    texts = [
        " ".join(words(seed, 104)[:size])
        for size in (104, shared + 4)
        for seed in range(300)
    ]
    signatures = minhash.signatures(*minhash.shingle_sets(pa.array(texts)))
    agreement = (signatures[:300] == signatures[300:]).mean(axis=1)
    assert agreement.mean() == pytest.approx(shared / 100, abs=0.01)
    # The variance matches that of independent trials, which the posterior assumes.
    assert agreement.var() == pytest.approx(
        shared * (100 - shared) / 1e4 / minhash.length, rel=0.25
    )
    assert (
        len(minhash.survivors(signatures, pair_indices, pair_indices + 300))
        == survivors
    )
