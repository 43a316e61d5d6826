"""Detection and masking of personally identifiable information (PII).

Regex patterns detect well-formed values. A semi-Markov conditional random field (CRF) handles what
they cannot express: obfuscated email addresses, local phone formats, adjacent numbers, and entities
that can only be identified from context, such as names, street addresses and secret keys.
"""

from collections.abc import Iterable
from dataclasses import dataclass
from functools import cache
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import make_valid_utf8

from leadledger.llm.arrays import interval_mask
from leadledger.llm.frames import map_slices, pick
from leadledger.llm.pii_examples import generate_synthetic_examples
from leadledger.llm.pii_patterns import PATTERN_KINDS, Span, find_pattern_spans
from leadledger.llm.pii_segments import CUE_PATTERN, Passage, find_candidate_passages
from leadledger.llm.segment_crf import TrainingExample, SegmentCrf, train_segment_crf

_SPANS_TYPE = "array<struct<kind: string, start: long, end: long, by_pattern: boolean>>"


@dataclass(frozen=True)
class PiiModel:
    """A CRF-based PII detector. Labels starting at 1 map to the entries of ``kinds``."""

    kinds: tuple[str, ...]
    field: SegmentCrf

    def predict(self, text: str) -> list[Span]:
        """Return the spans on the CRF's highest-scoring path through the whole text."""
        spans = []
        for offset, passage_end in find_candidate_passages(text):
            passage = Passage(text[offset:passage_end])
            for start_token, end_token, label in self.field.decode(
                passage.size, passage.candidates()
            ):
                start = int(passage.starts[start_token])
                end = int(passage.ends[end_token - 1])
                spans.append(Span(self.kinds[label - 1], offset + start, offset + end))
        return spans

    def find(self, text: str) -> list[tuple[str, int, int, bool]]:
        """Return all pattern matches plus any CRF spans they do not fully cover.

        Each span is a (kind, start, end, by_pattern) tuple.
        """
        pattern_spans = find_pattern_spans(text)
        intervals = np.array([span[1:] for span in pattern_spans], np.int64).reshape(
            -1, 2
        )
        is_covered = interval_mask(len(text), *intervals.T)
        crf_spans = (
            span
            for span in self.predict(text)
            if not is_covered[span.start : span.end].all()
        )
        spans = [(*span, True) for span in pattern_spans] + [
            (*span, False) for span in crf_spans
        ]
        return sorted(spans, key=lambda span: (span[1], self.kinds.index(span[0])))


def train_pii_model(
    annotated: Iterable[tuple[str, list[Span]]], max_examples: int = 20_000
) -> PiiModel:
    """Train the CRF on at most ``max_examples`` fully annotated sentences.

    Span kinds are arbitrary. Spans that are not candidate segments cannot be learnt and are
    skipped.
    """
    sentences = list(islice(annotated, max_examples))
    kinds = tuple(
        dict.fromkeys(
            [*PATTERN_KINDS, *sorted(s.kind for _, x in sentences for s in x)]
        )
    )
    examples = []
    for text, spans in sentences:
        passage = Passage(text)
        for candidates in passage.candidates(block_tokens=passage.size + 1):
            intervals = zip(
                passage.starts[candidates.starts], passage.ends[candidates.ends - 1]
            )
            rows = {interval: row for row, interval in enumerate(intervals)}
            labels = [
                (rows[s[1:]], kinds.index(s.kind) + 1) for s in spans if s[1:] in rows
            ]
            examples.append(TrainingExample(passage.size, candidates, labels))
    return PiiModel(kinds, train_segment_crf(examples, len(kinds)))


@cache
def built_in_model() -> PiiModel:
    """Train the default model on synthetic examples. Takes a few seconds, once per process."""
    return train_pii_model(generate_synthetic_examples(2_500))


def find_personal_data(
    documents: DataFrame, model: PiiModel | None = None
) -> DataFrame:
    """Return ``doc_id`` and the PII ``spans`` (kind, start, end, by_pattern) for each row.

    Spans are sorted by start and kind. Offsets are in code points, end exclusive. All pattern
    matches are kept, even where two kinds overlap; model spans are added if they cover additional
    text. Texts are never truncated, and no shuffle is needed.

    A null or empty text has no spans. Null ids and duplicate rows are processed like any other row.
    Other columns are ignored, and empty input produces empty output.
    """
    pii_model = model or built_in_model()

    def detect_batch(batch: pa.RecordBatch) -> dict:
        return {
            "doc_id": batch["doc_id"],
            "spans": _detect_spans(pii_model, batch["text"]),
        }

    return map_slices(
        _sanitize_texts(documents), detect_batch, f"doc_id long, spans {_SPANS_TYPE}"
    )


def mask_personal_data(
    documents: DataFrame, model: PiiModel | None = None
) -> DataFrame:
    """Return the output of ``find_personal_data`` plus the masked ``text``.

    Each span is replaced with a tag such as ``<EMAIL>``. Overlapping spans are merged and use the
    first span's tag. A null text stays null.
    """
    pii_model = model or built_in_model()

    def mask_batch(batch: pa.RecordBatch) -> dict:
        spans = _detect_spans(pii_model, batch["text"])
        masked_texts = list(map(_mask_spans, batch["text"].to_pylist(), spans))
        return {"doc_id": batch["doc_id"], "spans": spans, "text": masked_texts}

    schema = f"doc_id long, spans {_SPANS_TYPE}, text string"
    return map_slices(_sanitize_texts(documents), mask_batch, schema)


def _sanitize_texts(documents: DataFrame) -> DataFrame:
    texts = pick(documents, doc_id="long", text="string")
    return texts.withColumn("text", make_valid_utf8("text"))


def _detect_spans(model: PiiModel, texts: pa.Array) -> list[list[tuple]]:
    cue_mask = pc.match_substring_regex(texts, CUE_PATTERN).to_pylist()
    return [
        model.find(texts[row].as_py()) if has_cue else []
        for row, has_cue in enumerate(cue_mask)
    ]


def _mask_spans(text: str | None, spans: list[tuple]) -> str | None:
    if not spans:
        return text
    parts, cursor = [], 0
    for kind, start, end, _ in spans:
        if start >= cursor:
            parts += [text[cursor:start], f"<{kind.upper()}>"]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])
