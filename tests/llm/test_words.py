"""Tests for the vectorised word tokenizer against a regex reference implementation."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from leadledger.llm.arrays import RollingHasher, segmented_unique
from leadledger.llm.words import TokenizedText
from tests.llm.corpus import split_words

TEXTS = st.lists(
    st.none() | st.text("ab\x00é😀 \t\n\r\x1c\xa0", max_size=40), max_size=6
)


@given(TEXTS)
@settings(deadline=None)
def test_words_are_split_and_hashed_by_byte_content(texts):
    tokenized = TokenizedText(pa.array(["cut off", *texts], pa.string()).slice(1))
    expected = [split_words(text) for text in texts]
    all_words = [word for tokens in expected for word in tokens]
    joined = tokenized.joined(np.arange(len(all_words)), tokenized.bounds)
    assert joined.to_pylist() == [" ".join(tokens) for tokens in expected]
    assert (
        len(set(zip(all_words, tokenized.hashes)))
        == len(set(all_words))
        == len(set(tokenized.hashes))
    )
    distinct_counts = np.diff(segmented_unique(tokenized.hashes, tokenized.bounds)[1])
    assert distinct_counts.tolist() == [len(set(tokens)) for tokens in expected]


@given(st.lists(st.sampled_from("abc"), min_size=3, max_size=40))
@settings(deadline=None)
def test_rolling_hashes_match_iff_ngrams_are_equal(letters):
    tokenized = TokenizedText(pa.array([" ".join(letters)]))
    starts, _ = tokenized.windows(3)
    hashes = RollingHasher(tokenized.hashes)(starts, starts + 3)
    ngrams = [tuple(letters[start : start + 3]) for start in starts]
    assert len(set(zip(ngrams, hashes))) == len(set(ngrams)) == len(set(hashes))
