"""Tests for PII detection with regexes, the conditional random field (CRF), and both combined.

All names, addresses, numbers and keys in this file are synthetic.
"""

import hashlib
import re
from collections.abc import Iterator
from itertools import combinations, pairwise

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from leadledger.llm.pii import built_in_model, find_personal_data, mask_personal_data
from leadledger.llm.pii_examples import generate_synthetic_examples
from leadledger.llm.pii_patterns import find_pattern_spans
from leadledger.llm.pii_segments import Passage
from leadledger.llm.queries import personal_data, read_corpus_table
from leadledger.llm.segment_crf import CandidateSegments, TrainingExample, SegmentCrf
from tests.comparing import assert_same_rows
from tests.llm.corpus import make_documents_df, generate_prose, with_conflicting_columns


def find_reference_regex_spans(text: str) -> list[tuple[str, int, int]]:
    def is_valid_card(digits: list[int]) -> bool:
        luhn_terms = (
            x if i % 2 == 0 else 2 * x - 9 * (x > 4) for i, x in enumerate(digits[::-1])
        )
        return 14 <= len(digits) <= 19 and sum(luhn_terms) % 10 == 0

    detectors = {
        "email": (
            r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
            lambda value: True,
        ),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda value: max(map(int, value.split("."))) <= 255,
        ),
        "card": (
            r"[0-9]([ -]?[0-9])+",
            lambda value: is_valid_card([int(x) for x in value if x.isdigit()]),
        ),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda value: 10 <= sum(map(str.isdigit, value)) <= 15,
        ),
    }
    spans = [
        (pii_type, *match.span())
        for pii_type, (pattern, is_valid) in detectors.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


TEXT_FRAGMENTS = [*"@.a_- (😀", "b.c", "+1", "7.", "256", "0.0.1", "4111111111111111"]


@given(st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=25).map("".join))
@settings(max_examples=2_000, deadline=None)
def test_linear_time_search_matches_reference_regexes(text):
    assert find_pattern_spans(text) == find_reference_regex_spans(text)


def enumerate_label_paths(
    candidates: CandidateSegments, start: int, n_tokens: int
) -> Iterator[list[tuple]]:
    """Yield every labeled segmentation of the tokens as (candidate index or None, label) pairs."""
    if start == n_tokens:
        yield []
        return
    yield from (
        [(None, 0), *rest]
        for rest in enumerate_label_paths(candidates, start + 1, n_tokens)
    )
    for row in np.flatnonzero(candidates.starts == start):
        for rest in enumerate_label_paths(candidates, candidates.ends[row], n_tokens):
            yield from ([(row, label), *rest] for label in (1, 2))


@pytest.mark.parametrize("seed", range(8))
def test_dynamic_programming_matches_enumeration(seed):
    rng, n_tokens = np.random.default_rng(seed), 6
    starts, ends = np.transpose(
        [(a, b) for a, b in combinations(range(n_tokens + 1), 2) if b - a <= 3]
    )
    candidates = CandidateSegments(
        starts, ends, rng.integers(0, 50, (len(starts), 3), np.uint64)
    )
    crf = SegmentCrf(rng.normal(-0.4, 1, (50, 2)), rng.normal(0, 1, (3, 3)))
    crf.transitions[0, 0] = 0
    scores = crf.scores(candidates.features)
    paths = list(enumerate_label_paths(candidates, 0, n_tokens))

    def count_path_features(path: list[tuple]) -> tuple[np.ndarray, np.ndarray]:
        segment_counts = np.zeros_like(scores)
        transition_counts = np.zeros((3, 3))
        for row, label in path:
            if label:
                segment_counts[row, label - 1] += 1
        for transition in pairwise([0, *(label for _, label in path), 0]):
            transition_counts[transition] += 1
        return segment_counts, transition_counts

    segment_counts, transition_counts = map(
        np.array, zip(*map(count_path_features, paths))
    )
    path_scores = (segment_counts * scores).sum(axis=(1, 2)) + (
        transition_counts * crf.transitions
    ).sum(axis=(1, 2))
    best = path_scores.argmax()
    best_segments = [(row, label) for row, label in paths[best] if label]
    assert crf.decode(n_tokens, [candidates]) == [
        (starts[row], ends[row], x) for row, x in best_segments
    ]

    path_probs = np.exp(path_scores) / np.exp(path_scores).sum()
    score_grad, transition_grad = crf.gradient(
        TrainingExample(n_tokens, candidates, best_segments)
    )
    assert score_grad == pytest.approx(
        segment_counts[best] - np.tensordot(path_probs, segment_counts, 1)
    )
    expected = transition_counts[best] - np.tensordot(path_probs, transition_counts, 1)
    assert transition_grad.ravel()[1:] == pytest.approx(expected.ravel()[1:])


def test_span_precision_and_recall_on_held_out_sentences():
    expected, predicted = set(), set()
    for i, (text, spans) in enumerate(generate_synthetic_examples(600, seed=1)):
        expected.update((i, span) for span in spans)
        predicted.update((i, span) for span in built_in_model().predict(text))
    assert len(expected & predicted) > 0.95 * len(predicted) and len(
        expected & predicted
    ) > 0.93 * len(expected)


def test_cue_window_decoding_matches_full_text_decoding():
    model = built_in_model()
    examples = enumerate(generate_synthetic_examples(150, seed=2))
    text = " ".join(f"{text} {generate_prose(i, i % 70)}" for i, (text, _) in examples)
    passage = Passage(text)
    path = model.field.decode(passage.size, passage.candidates(block_tokens=100))
    expected = [
        (model.kinds[x - 1], passage.starts[a], passage.ends[b - 1]) for a, b, x in path
    ]
    assert model.predict(text) == expected


def test_crf_detects_pii_missed_by_regexes(spark):
    cases = [
        ("😀 write to kim@mail.example.com, or", "😀 write to <EMAIL>, or"),
        ("write to kim.lo [at] example [dot] com today", "write to <EMAIL> today"),
        (
            "met Dr. Vilo Tamber at 12 Kolo Street in May",
            "met Dr. <NAME> at <ADDRESS> in May",
        ),
        ("ring (555) 010-4477 or 10.0.0.1", "ring <PHONE> or <IP>"),
        ("pay 4111111111111111 5500005555555559 now", "pay <CARD> <CARD> now"),
        (
            'a token = "0a1b2c3d4e5f60718293a4b5c6d7e8f901234567" and',
            'a token = "<SECRET>" and',
        ),
    ]
    non_pii_text = (
        "Version 2.0 came out on 2021-03-04, and order 4111111111111112 cost 1,250.40."
    )
    texts, expected = zip(
        *cases, (non_pii_text, non_pii_text), (generate_prose(1), generate_prose(1))
    )
    masked_df = mask_personal_data(make_documents_df(spark, enumerate(texts))).select(
        "doc_id", "text"
    )
    assert_same_rows(masked_df.collect(), enumerate(expected))


def test_edge_case_rows(spark):
    rows_and_spans = [
        ((1, None), []),
        ((2, ""), []),
        ((None, "a@b.c"), [("email", 0, 5)]),
        ((3, "1.2.3.4@b.c"), [("email", 0, 11), ("ip", 0, 7)]),
        ((3, "1.2.3.4@b.c"), [("email", 0, 11), ("ip", 0, 7)]),
        (
            (4, "x" * 1_000_000 + " " + "1" * 200_000 + " a@b.c"),
            [("email", 1_200_002, 1_200_007)],
        ),
        ((5, "7, " * 10_000 + "a@b.c"), [("email", 30_000, 30_005)]),
    ]
    result_df = find_personal_data(
        with_conflicting_columns(
            make_documents_df(spark, [row for row, _ in rows_and_spans])
        )
    )
    spans = [
        (row.doc_id, [span[:3] for span in row.spans]) for row in result_df.collect()
    ]
    assert_same_rows(spans, [(row[0], spans) for row, spans in rows_and_spans])
    assert (
        mask_personal_data(make_documents_df(spark, [(1, None)])).first().text is None
    )
    assert find_personal_data(make_documents_df(spark, [])).collect() == []


def test_preserves_regex_spans_and_does_not_flag_clean_sample_documents(
    spark, sample_dir
):
    docs_df = read_corpus_table(spark, sample_dir, "documents").select("doc_id", "text")
    for row in personal_data(spark, sample_dir).join(docs_df, "doc_id").collect():
        regex_spans = find_reference_regex_spans(row.text)
        serialized_spans = [":".join(map(str, span)) for span in regex_spans]
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(serialized_spans).encode()).hexdigest()
        )
        assert set(serialized_spans) <= set(row.spans.split(","))
        for pii_type in ("email", "ip", "card", "phone"):
            assert row[f"n_{pii_type}"] == sum(
                span[0] == pii_type for span in regex_spans
            )
        assert re.search("[0-9@]", row.text) or not row.spans
