"""Candidate segment generation and span-level feature extraction for PII detection.

A candidate has at most ``MAX_TOKENS`` tokens, lies within one line, and contains or closely follows
a cue: a digit, an at sign or one of a few keywords. Text far from any cue has no candidates, so it
is labelled non-PII on every CRF path and can be skipped.
"""

import re
import zlib
from collections.abc import Iterator

import numpy as np

from leadledger.llm.arrays import RollingHasher, sizes_to_offsets, mix64
from leadledger.llm.pii_patterns import (
    PATTERN_KINDS,
    extract_digits,
    passes_luhn,
    find_pattern_spans,
)
from leadledger.llm.segment_crf import CandidateSegments

MAX_TOKENS = 16

# Honorifics in English, German, French and Spanish.
TITLES = ("Mr", "Mrs", "Ms", "Dr", "Prof", "Herr", "Frau", "Mme", "Mlle", "Sr", "Sra")

# Uses only regex syntax supported by both Python and Arrow.
CUE_PATTERN = rf"[0-9@]|[\[(]at[\])]|\b(?:{'|'.join(TITLES)}|[Nn]ame)\b"

_COMPILED_CUE_PATTERN = re.compile(CUE_PATTERN, re.ASCII)
_TOKEN_PATTERN = re.compile(r"[\[(](?:at|dot)[\])]|[^\W_]+|\S")
_MAX_CUE_DISTANCE = 2

# Matches enough tokens for the longest candidate and its context. On reversed text, the repeated
# group matches at least as many times as the text has tokens.
_CONTEXT_PATTERN = re.compile(
    rf"(?:\s*+[\[\]()]?+(?:[^\W_]++[\[\]()]?+|\S)){{0,{MAX_TOKENS + 6}}}\S*+"
)

_SMALL, _CAPITALISED, _CAPITALS, _NUMBER, _MIXED, _EDGE = range(6)


def find_candidate_passages(text: str) -> Iterator[tuple[int, int]]:
    """Yield disjoint (start, end) windows around the cues in ``text``, split at whitespace."""
    reversed_text = text[::-1]
    start = 0
    end = 0
    last_cue_end = None
    for cue in _COMPILED_CUE_PATTERN.finditer(text):
        # Cues a few characters apart always belong to the same passage.
        if last_cue_end is None or cue.start() - last_cue_end > 2 * MAX_TOKENS:
            next_start = (
                len(text)
                - _CONTEXT_PATTERN.match(reversed_text, len(text) - cue.start()).end()
            )
            if last_cue_end is None:
                start = next_start
            elif next_start > (end := _CONTEXT_PATTERN.match(text, last_cue_end).end()):
                yield start, end
                start = next_start
        last_cue_end = cue.end()
    if last_cue_end is not None:
        yield start, _CONTEXT_PATTERN.match(text, last_cue_end).end()


def _token_shape(token: str) -> int:
    if token.isalpha():
        return (
            _SMALL
            if token.islower()
            else _CAPITALISED if token.istitle() else _CAPITALS
        )
    if token.isalnum():
        return _NUMBER if token.isdigit() else _MIXED
    return _EDGE + 1 + zlib.crc32(token.encode()) % 0xFF00


def _token_features(match: re.Match) -> tuple[int, ...]:
    token = match[0]
    shape = _token_shape(token)
    word_hash = zlib.crc32(token.lower().encode())
    n_digits = len(extract_digits(token)) if shape in (_NUMBER, _MIXED) else 0
    return (
        *match.span(),
        shape,
        shape if n_digits else word_hash,
        n_digits,
        bool(_COMPILED_CUE_PATTERN.search(token)),
    )


class Passage:
    """A text tokenised into alphanumeric runs and individual symbols."""

    def __init__(self, text: str) -> None:
        self.text = text
        features = np.fromiter(
            map(_token_features, _TOKEN_PATTERN.finditer(text)), (np.int64, 6)
        )
        self.starts, self.ends, self.shapes, self.words, n_digits, is_cue = (
            features.reshape(-1, 6).T
        )
        self.size = len(self.starts)

        line_breaks = [match.start() for match in re.finditer("\n", text)]
        self._lines = np.searchsorted(line_breaks, self.starts)
        self._cues = sizes_to_offsets(is_cue)
        self._digits = sizes_to_offsets(n_digits)
        self._small_words = sizes_to_offsets(self.shapes == _SMALL)
        self._is_spaced = np.ones(self.size + 1, bool)
        self._is_spaced[1:-1] = self.starts[1:] > self.ends[:-1]
        self._spaces = sizes_to_offsets(self._is_spaced)

        # Hash the token shapes interleaved with whitespace flags, without and with digit counts.
        shape_sequence = np.zeros(2 * self.size, np.int64)
        shape_sequence[0::2], shape_sequence[1::2] = (
            self.shapes + 2,
            self._is_spaced[1:],
        )
        self._outline = RollingHasher(mix64(shape_sequence))
        shape_sequence[0::2] += np.where(self.shapes == _NUMBER, n_digits << 16, 0)
        self._fine_outline = RollingHasher(mix64(shape_sequence))

        self._is_word = self.shapes < _EDGE
        self._words_before = sizes_to_offsets(self._is_word)
        self._only_words = np.concatenate([[0, 0], self.words[self._is_word]])
        self._padded_shapes = np.concatenate([[_EDGE], self.shapes, [_EDGE, _EDGE]])
        self._pattern_kinds = {
            (start, end): 1 + PATTERN_KINDS.index(kind)
            for kind, start, end in find_pattern_spans(text)
        }

    def candidates(self, block_tokens: int = 2_000) -> Iterator[CandidateSegments]:
        """Yield all candidate segments, grouped into blocks by start token."""
        can_start = self._is_word | np.isin(
            self.shapes, (_token_shape("+"), _token_shape("("))
        )
        for offset in range(0, self.size, block_tokens):
            start_tokens = offset + np.flatnonzero(
                can_start[offset : offset + block_tokens]
            )
            starts = np.repeat(start_tokens, MAX_TOKENS)
            ends = starts + np.tile(np.arange(1, MAX_TOKENS + 1), len(start_tokens))
            starts = starts[ends <= self.size]
            ends = ends[ends <= self.size]
            is_candidate = (
                self._is_word[ends - 1]
                & (self._lines[starts] == self._lines[ends - 1])
                & (
                    self._cues[ends]
                    > self._cues[np.maximum(starts - _MAX_CUE_DISTANCE, 0)]
                )
            )
            starts = starts[is_candidate]
            ends = ends[is_candidate]
            yield CandidateSegments(starts, ends, self._features(starts, ends))

    def _features(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Return hashed pairwise feature crosses describing each segment and its context."""
        char_starts = self.starts[starts]
        char_ends = self.ends[ends - 1]
        n_digits = np.minimum(self._digits[ends] - self._digits[starts], 24)
        n_lowercase = self._small_words[ends] - self._small_words[starts]
        n_spaces = self._spaces[ends] - self._spaces[starts + 1]
        coarse_shape, fine_shape = (
            hasher(2 * starts, 2 * ends - 1).view(np.int64)
            for hasher in (self._outline, self._fine_outline)
        )
        spans = list(zip(char_starts.tolist(), char_ends.tolist()))
        pattern_kind = np.array(
            [self._pattern_kinds.get(span, 0) for span in spans], np.int64
        )
        luhn = np.zeros(len(starts), np.int64)
        for row in np.flatnonzero(
            (n_digits >= 13) & (n_digits <= 19) & (n_lowercase == 0)
        ):
            luhn[row] = 1 + passes_luhn(extract_digits(self.text[slice(*spans[row])]))

        first_shape = self.shapes[starts]
        last_shape = self.shapes[ends - 1]
        left_context = 2 * self._padded_shapes[starts] + self._is_spaced[starts]
        right_context = 2 * self._padded_shapes[ends + 1] + self._is_spaced[ends]
        left_context = 2 * left_context + self._is_spaced.take(starts - 1, mode="clip")
        right_context = 2 * right_context + self._is_spaced.take(ends + 1, mode="clip")
        word_index = self._words_before[starts]
        prev_word = self._only_words[word_index + 1]
        prev_prev_word = self._only_words[word_index]
        length_bucket = np.frexp(char_ends - char_starts)[1]
        zeros = np.zeros_like(starts)
        pairs = np.array(
            [
                (zeros, zeros),
                (coarse_shape, zeros),
                (coarse_shape, length_bucket),
                (fine_shape, zeros),
                (fine_shape, luhn),
                (pattern_kind, luhn),
                (n_digits, np.minimum(n_lowercase, 2)),
                (n_lowercase, n_spaces),
                (ends - starts, n_spaces),
                (first_shape, last_shape),
                (self.words[starts], n_digits > 0),
                (self.words[ends - 1], n_digits > 0),
                (left_context, first_shape),
                (right_context, last_shape),
                (prev_word, first_shape),
                (prev_word, coarse_shape),
                (prev_prev_word, prev_word),
            ]
        ).view(np.uint64)
        template_ids = np.arange(len(pairs), dtype=np.uint64)[:, None]
        return mix64(mix64(mix64(template_ids) + pairs[:, 0]) + pairs[:, 1]).T
