"""Tests for subword sampling: distribution, reproducibility and round-trip decoding."""

import math
import os
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from leadledger.llm.tokenization import DEFAULT_MODEL, decode, encode, load_vocabulary
from tests.comparing import assert_same_rows
from tests.llm.corpus import make_documents_df, generate_prose, with_conflicting_columns


@pytest.fixture(scope="module")
def vocabulary():
    return load_vocabulary()


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(
        os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
    )


def enumerate_segmentations(processor, text: str) -> list[tuple[int, ...]]:
    if not text:
        return [()]
    prefixes = (
        (processor.piece_to_id(text[:size]), size) for size in range(1, len(text) + 1)
    )
    known_prefixes = [
        (id_, size) for id_, size in prefixes if id_ != processor.unk_id()
    ]
    return [
        (id_, *rest)
        for id_, size in known_prefixes
        for rest in enumerate_segmentations(processor, text[size:])
    ]


@pytest.mark.parametrize(
    ("text", "alpha"), [("nation", 0.1), ("to  thé", 0.3), ("there", 0.0)]
)
def test_samples_follow_exact_distribution(vocabulary, library, text, alpha):
    segmentations = enumerate_segmentations(library, f" {text}".replace(" ", "▁"))
    weights = {
        ids: math.exp(alpha * vocabulary.log_probabilities[[*ids]].sum())
        for ids in segmentations
    }
    n_samples = 40_000
    sampled = vocabulary.sample(
        pa.array([text] * n_samples), np.arange(n_samples), alpha
    )
    counts = Counter(map(tuple, sampled.to_pylist()))
    assert counts.keys() <= weights.keys()
    for ids, weight in weights.items():
        expected = n_samples * weight / sum(weights.values())
        assert abs(counts[ids] - expected) < 5 * math.sqrt(expected) + 2


def test_large_alpha_returns_most_probable_segmentation(vocabulary, library):
    segmentations = enumerate_segmentations(library, "▁unthinkably")
    best = max(
        segmentations, key=lambda ids: vocabulary.log_probabilities[list(ids)].sum()
    )
    assert vocabulary.sample(
        pa.array(["unthinkably"]), np.arange(1), 1e4
    ).to_pylist() == [[*best]]


@given(st.lists(st.text() | st.text(" ▁\n\r\tab<s>0x41"), min_size=1, max_size=5))
@settings(deadline=None)
def test_encoding_is_lossless_and_batch_independent(vocabulary, library, texts):
    ids = vocabulary.sample(pa.array(texts), np.arange(len(texts)), 0.2)
    assert [raw.decode() for raw in vocabulary.decode(ids).to_pylist()] == texts
    assert [library.decode(row) for row in ids.to_pylist()] == texts
    single_row_ids = vocabulary.sample(
        pa.array(texts[-1:]), np.array([len(texts) - 1]), 0.2
    )
    assert single_row_ids[0] == ids[-1]


def test_sampling_is_determined_by_row_key_and_seed(spark, vocabulary):
    docs_df = make_documents_df(spark, [(id_, generate_prose(0)) for id_ in range(20)])

    def sample_token_ids(df, seed):
        return {
            row.doc_id: tuple(row.ids)
            for row in encode(df, vocabulary, seed=seed).collect()
        }

    baseline = sample_token_ids(docs_df, 0)
    assert sample_token_ids(docs_df.repartition(5), 0) == baseline
    assert len({*baseline.values(), *sample_token_ids(docs_df, 1).values()}) == 40


def test_edge_case_rows_round_trip(spark, vocabulary):
    rows = [
        (1, None),
        (2, ""),
        (None, " ▁ 😀\x00"),
        (3, generate_prose(1)),
        (3, generate_prose(1)),
        (4, generate_prose(2, 300_000)),
        (5, "ab" * 5_000),
    ]
    encoded_df = encode(
        with_conflicting_columns(make_documents_df(spark, rows)), vocabulary
    )
    assert_same_rows(decode(encoded_df, vocabulary).collect(), rows)
    encoded_rows = encoded_df.collect()
    assert all(
        row.lossless and row.n_pieces == len(row.ids or []) for row in encoded_rows
    )
    assert {row.doc_id: row.ids for row in encoded_rows if row.doc_id in (1, 2)} == {
        1: None,
        2: [],
    }
    assert len({tuple(row.ids) for row in encoded_rows if row.doc_id == 3}) == 1


def test_decode_handles_sentencepiece_output_and_invalid_ids(
    spark, vocabulary, library
):
    word_id = library.piece_to_id("▁word")
    invalid_byte_id = library.piece_to_id("<0xFF>")
    rows = [
        (1, library.encode("Plain  tëxt\n")),
        (2, [1, word_id, None, -5, 10**6, invalid_byte_id, 2]),
    ]
    decoded_df = decode(
        spark.createDataFrame(rows, "doc_id long, ids array<int>"), vocabulary
    )
    assert_same_rows(decoded_df.collect(), [(1, "Plain  tëxt\n"), (2, "word\ufffd")])


def test_handles_empty_input(spark, vocabulary):
    assert (
        decode(encode(make_documents_df(spark, []), vocabulary), vocabulary).collect()
        == []
    )
