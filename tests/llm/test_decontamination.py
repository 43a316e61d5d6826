"""Tests for benchmark overlap detection, checked against brute force over all alignments."""

import random
import re
from itertools import combinations

import numpy as np
import pytest

from leadledger.llm.decontamination import (
    SpacedSeeds,
    drop_contaminated,
    find_contamination,
)
from tests.comparing import assert_same_rows
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    make_documents_df,
    generate_prose,
    table,
    with_conflicting_columns,
    words,
)


def make_benchmark_df(spark, rows):
    return table(spark, rows, "item_id", "text")


def overlaps(doc_words: list[str], item_words: list[str]) -> bool:
    matches = np.array(doc_words)[:, None] == np.array(item_words)
    diagonals = (
        matches.diagonal(offset)
        for offset in range(1 - len(doc_words), len(item_words))
    )
    return any(np.convolve(diagonal, np.ones(17)).max() >= 13 for diagonal in diagonals)


def test_default_masks_cover_all_substitution_positions():
    seeds = SpacedSeeds()
    mask_regex = re.compile("|".join(mask.replace("0", ".") for mask in seeds.masks))
    for mismatches in combinations(range(seeds.span), seeds.span - seeds.min_matches):
        assert mask_regex.search(
            "".join("0" if i in mismatches else "1" for i in range(seeds.span))
        )


@pytest.mark.usefixtures("without_broadcasts")
def test_partial_overlaps_with_substitutions_match_brute_force(spark):
    rng = random.Random(0)
    items = [words(seed, 40) for seed in range(5)]
    texts = []
    for seed in range(100, 400):
        start = rng.randrange(25)
        excerpt = rng.choice(items)[start : start + rng.randint(10, 24)]
        excerpt = ["other" if rng.random() < 0.22 else word for word in excerpt]
        texts.append(
            words(seed, rng.choice((0, 9))) + excerpt + words(-seed, rng.choice((0, 9)))
        )
    expected = [
        (
            doc_id,
            [item_id for item_id, item in enumerate(items) if overlaps(text, item)],
        )
        for doc_id, text in enumerate(texts)
    ]
    assert 80 < sum(bool(item_ids) for _, item_ids in expected) < 220
    result_df = find_contamination(
        make_documents_df(spark, enumerate(map(" ".join, texts))),
        make_benchmark_df(spark, enumerate(map(" ".join, items))),
    )
    assert_same_rows(result_df.select("doc_id", "overlaps.item_id").collect(), expected)


def test_edge_case_rows(spark):
    item, min_length_item, too_short_item = (
        [*words(size, size - 1), "été"] for size in (20, 8, 7)
    )
    text = " ".join(item)
    items = [
        (1, text),
        (1, text),
        (None, text),
        (2, " ".join(min_length_item)),
        (3, " ".join(too_short_item)),
    ]
    full_overlaps = [(None, 0, 20), (1, 0, 20)]
    rows_and_overlaps = [
        ((1, None), []),
        ((2, ""), []),
        ((None, text), full_overlaps),
        ((None, generate_prose(9)), []),
        ((3, "“" + "”,\xa0".join(item).upper()), full_overlaps),
        ((4, text), full_overlaps),
        ((4, text), full_overlaps),
        ((4, generate_prose(9)), []),
        ((5, " ".join(["so", *min_length_item])), [(2, 1, 9)]),
        ((6, " ".join(min_length_item[1:] + too_short_item)), []),
        ((7, " ".join(item[:10])), []),
        ((8, " ".join(item[10:])), []),
        (
            (9, "far " * 400_000 + text),
            [(None, 400_000, 400_020), (1, 400_000, 400_020)],
        ),
    ]
    result_df = find_contamination(
        with_conflicting_columns(
            make_documents_df(spark, [row for row, _ in rows_and_overlaps])
        ),
        with_conflicting_columns(
            make_benchmark_df(spark, [*items, (4, None), (5, "")])
        ),
    )
    expected = [
        (row[0], bool(spans), len(spans), spans) for row, spans in rows_and_overlaps
    ]
    assert_same_rows(
        [(*row[:3], list(map(tuple, row[3]))) for row in result_df.collect()], expected
    )


def test_keeps_clean_documents_and_preserves_columns(spark):
    clean_rows = [(1, generate_prose(1)), (2, None), (None, generate_prose(3))]
    docs_df = with_conflicting_columns(
        make_documents_df(
            spark, [*clean_rows, (4, generate_prose(4)), (None, generate_prose(4))]
        )
    )
    clean_df = drop_contaminated(
        docs_df, make_benchmark_df(spark, [(1, generate_prose(4, 30))])
    )
    assert clean_df.columns == docs_df.columns
    assert_same_rows(
        clean_df.collect(), [(*row, *CONFLICTING_COLUMNS) for row in clean_rows]
    )


def test_empty_tables(spark):
    rows = [(1, generate_prose(1))]
    assert (
        find_contamination(
            make_documents_df(spark, []), make_benchmark_df(spark, rows)
        ).collect()
        == []
    )
    result_df = find_contamination(
        make_documents_df(spark, rows), make_benchmark_df(spark, [])
    )
    assert_same_rows(result_df.collect(), [(1, False, 0, [])])
