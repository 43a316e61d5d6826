"""Detect benchmark contamination in training documents, including passages with word substitutions.

A spaced seed (Ma, Tromp and Li, "PatternHunter", 2002) hashes the tokens at a mask's 1 positions
and ignores those at its 0 positions. Document seeds are joined to benchmark seeds, and each hit is
then verified by comparing the surrounding tokens.

Nearly all corpus seeds have no match. A size-bounded Bloom filter of the benchmark seeds discards
them before the shuffle; it never changes the result.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    coalesce,
    collect_list,
    expr,
    shiftrightunsigned,
    size,
    sort_array,
    struct,
)

from leadledger.llm.arrays import (
    GOLDEN_RATIO_64,
    strings_to_bytes,
    mix64,
    parent_indices,
)
from leadledger.llm.frames import (
    TEXT_KEY,
    unpack_documents,
    hint_shuffle_join,
    map_slices,
    pick,
    materialize_result,
    pack_documents,
    working_space,
)
from leadledger.llm.words import TokenizedText
from leadledger.operators.joins import skew_join
from leadledger.sources.scratch import materialize

_ASCII_SEPARATORS = bytes(value for value in range(128) if not chr(value).isalnum())
_OTHER_SEPARATORS = r"[^\x00-\x7F\pL\pM\pN]"
_TOKEN_TYPE = np.dtype("<u4")

# The Bloom filter uses about one 64-bit block per benchmark seed, capped at 32 MiB.
_MAX_FILTER_BITS = 22
_SEED_SCHEMA = "seed long, position long, context binary"


@dataclass(frozen=True)
class SpacedSeeds:
    """Spaced seed settings. An overlap requires ``min_matches`` of ``span`` aligned tokens to match.

    Items shorter than ``min_matches`` must match in full. Items shorter than ``min_item_tokens``
    are skipped because they could match by chance. The default masks cover every arrangement of
    13 matches in 17 tokens, so they produce no false negatives.
    """

    masks: tuple[str, ...] = (
        "111111",
        "11010111",
        "1100011011",
        "10100001111",
        "101100000111",
    )
    min_matches: int = 13
    span: int = 17
    min_item_tokens: int = 8

    def __post_init__(self) -> None:
        if not 0 < self.min_item_tokens <= self.min_matches <= self.span:
            raise ValueError("expected 0 < min_item_tokens <= min_matches <= span")
        if not all(
            mask.startswith("1") and len(mask) <= self.span for mask in self.masks
        ):
            raise ValueError("a mask begins with 1 and fits into the span")

    @property
    def lead(self) -> int:
        """The maximum number of tokens that can precede a seed in a span containing it."""
        return self.span - min(map(len, self.masks))

    def hashes(self, tokens: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each mask's length and its seed hash at every start position."""
        for mask_index, mask in enumerate(self.masks):
            seeds = np.full(max(len(tokens) - len(mask) + 1, 0), mask_index, np.uint64)
            for offset in (offset for offset, bit in enumerate(mask) if bit == "1"):
                seeds ^= tokens[offset : offset + len(seeds)]
                seeds *= GOLDEN_RATIO_64
            yield len(mask), seeds


@dataclass(frozen=True)
class _SeedFilter:
    """A blocked Bloom filter. A seed's high bits select a block; its low bits select three flags."""

    cells: np.ndarray
    shift: int

    FLAG_OFFSETS = (12, 18, 24)

    @classmethod
    def of(cls, seeds: DataFrame) -> "_SeedFilter":
        index_bits = min(max(seeds.count().bit_length(), 1), _MAX_FILTER_BITS)
        flags_sql = " | ".join(
            f"shiftleft(1L, int(seed >> {offset} & 63))" for offset in cls.FLAG_OFFSETS
        )
        nonzero_blocks = (
            seeds.groupBy(shiftrightunsigned("seed", 64 - index_bits).alias("cell"))
            .agg(bit_or(expr(flags_sql)).alias("flags"))
            .toArrow()
        )
        blocks = np.zeros(1 << index_bits, np.int64)
        blocks[nonzero_blocks["cell"].to_numpy()] = nonzero_blocks["flags"].to_numpy()
        return cls(blocks.view(np.uint64), 64 - index_bits)

    def passing(self, seeds: np.ndarray) -> np.ndarray:
        """Return the indices of seeds that may be present in the benchmark."""
        blocks = self.cells[(seeds >> self.shift).view(np.int64)]
        first_offset, *other_offsets = self.FLAG_OFFSETS
        indices = np.flatnonzero(blocks >> (seeds >> first_offset & 63) & 1 != 0)
        for offset in other_offsets:
            indices = indices[
                blocks[indices] >> (seeds[indices] >> offset & 63) & 1 != 0
            ]
        return indices


def find_contamination(
    documents: DataFrame, benchmark: DataFrame, method: SpacedSeeds = SpacedSeeds()
) -> DataFrame:
    """Return ``doc_id``, ``contaminated``, ``n_items`` and ``overlaps`` (sorted by item) per row.

    ``benchmark`` must have ``item_id`` and ``text``. Tokens are lowercased runs of letters and
    digits. Each overlap holds an item id and the document's token range from the first match to the
    last (zero-based, end exclusive). Texts are never truncated.

    Null or empty texts in either table have no overlaps. Null ids are reported as null, and
    duplicate rows get the same result. Items with identical texts are all listed. Other columns are
    ignored. An empty benchmark flags no documents, and empty ``documents`` gives an empty result.
    """
    texts = pack_documents(documents)
    overlap = struct("item_id", "start", "end")
    overlaps_by_text = (
        _find_overlaps(texts, benchmark, method)
        .groupBy("text_key")
        .agg(sort_array(collect_list(overlap)).alias("overlaps"))
    )
    overlaps = coalesce("overlaps", array())
    return (
        _with_text_key(texts)
        .join(overlaps_by_text, "text_key", "left")
        .select(
            "doc_id",
            (size(overlaps) > 0).alias("contaminated"),
            size(overlaps).cast("long").alias("n_items"),
            overlaps.alias("overlaps"),
        )
    )


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, method: SpacedSeeds = SpacedSeeds()
) -> DataFrame:
    """Drop the documents flagged by ``find_contamination``, leaving all columns unchanged."""
    texts = pack_documents(documents)
    contaminated_keys = hint_shuffle_join(
        _find_overlaps(texts, benchmark, method).select("text_key")
    )
    return unpack_documents(
        _with_text_key(texts).join(contaminated_keys, "text_key", "left_anti"),
        documents,
    )


def _with_text_key(texts: DataFrame) -> DataFrame:
    """Add ``text_key``, a struct join key that matches even when the id is null."""
    return texts.withColumn("text_key", struct(*TEXT_KEY))


def _find_overlaps(
    texts: DataFrame, benchmark: DataFrame, method: SpacedSeeds
) -> DataFrame:
    with working_space(texts.sparkSession):
        item_seeds = map_slices(
            pick(benchmark, item_id="long", text="string").distinct(),
            partial(_extract_item_seeds, method),
            f"item_id long, needed long, {_SEED_SCHEMA}",
            slice_bytes=1 << 16,
        )
        item_seeds = materialize(item_seeds, "benchmark-seeds")
        doc_seeds = map_slices(
            texts.select(*TEXT_KEY, "text"),
            partial(_extract_document_seeds, method, _SeedFilter.of(item_seeds)),
            f"doc_id long, version long, {_SEED_SCHEMA}",
            slice_bytes=1 << 18,
        )
        items = item_seeds.selectExpr(
            "seed", "item_id", "needed", "context AS item_context"
        )
        hits = skew_join(
            materialize(doc_seeds, "document-seeds"), items, ["seed"], TEXT_KEY, "inner"
        )
        verified_hits = map_slices(
            hits,
            partial(_verify_hits, method),
            "doc_id long, version long, item_id long, start long, end long",
        )
        overlaps = (
            _with_text_key(verified_hits)
            .groupBy("text_key", "item_id")
            .agg(F.min("start").alias("start"), F.max("end").alias("end"))
        )
        return materialize_result(overlaps, "benchmark-overlaps")


def _tokenize(texts: pa.Array) -> TokenizedText:
    normalized = pc.replace_substring_regex(
        pc.utf8_lower(texts), _OTHER_SEPARATORS, " "
    )
    return TokenizedText(normalized, _ASCII_SEPARATORS)


def _build_seed_rows(
    method: SpacedSeeds, tokens: TokenizedText, wanted: _SeedFilter | None
) -> tuple[np.ndarray, dict]:
    """Return each seed's source text index and the seed columns. Contexts are zero-padded."""
    token_to_text = parent_indices(tokens.bounds)
    seeds_by_mask = []
    for mask_length, seeds in method.hashes(tokens.hashes):
        positions = wanted.passing(seeds) if wanted else np.arange(len(seeds))
        positions = positions[
            token_to_text[positions] == token_to_text[positions + mask_length - 1]
        ]
        seeds_by_mask.append((positions, seeds[positions]))
    positions, seeds = map(np.concatenate, zip(*seeds_by_mask))
    # Sort by position so that adjacent contexts overlap and compress well.
    order = np.argsort(positions, kind="stable")
    positions, seeds = positions[order], seeds[order]

    width = method.lead + method.span
    padded_tokens = np.zeros(
        len(token_to_text) + width * len(tokens.bounds), _TOKEN_TYPE
    )
    padded_tokens[np.arange(len(token_to_text)) + width * (token_to_text + 1)] = (
        mix64(tokens.hashes) | 1
    )
    text_indices = token_to_text[positions]
    windows = np.lib.stride_tricks.sliding_window_view(padded_tokens, width)
    contexts = windows[positions + width * (text_indices + 1) - method.lead]
    context_type = pa.binary(width * _TOKEN_TYPE.itemsize)
    return text_indices, {
        "seed": seeds.view(np.int64),
        "position": positions - tokens.bounds[text_indices],
        "context": pa.Array.from_buffers(
            context_type, len(positions), [None, pa.py_buffer(contexts)]
        ),
    }


def _extract_item_seeds(method: SpacedSeeds, batch: pa.RecordBatch) -> dict:
    items = batch.filter(_tokenize(batch["text"]).counts >= method.min_item_tokens)
    tokens = _tokenize(items["text"])
    text_indices, columns = _build_seed_rows(method, tokens, None)
    min_matches = np.minimum(tokens.counts, method.min_matches)
    return {
        "item_id": items["item_id"].take(text_indices),
        "needed": min_matches[text_indices],
        **columns,
    }


def _extract_document_seeds(
    method: SpacedSeeds, wanted: _SeedFilter, batch: pa.RecordBatch
) -> dict:
    text_indices, columns = _build_seed_rows(method, _tokenize(batch["text"]), wanted)
    return {**{name: batch[name].take(text_indices) for name in TEXT_KEY}, **columns}


def _verify_hits(method: SpacedSeeds, batch: pa.RecordBatch) -> dict:
    """Keep hits in a span with enough matches and return the matched range of each best span."""
    doc_tokens, item_tokens = (
        strings_to_bytes(batch[name])[0].view(_TOKEN_TYPE).reshape(len(batch), -1)
        for name in ("context", "item_context")
    )
    spans = np.lib.stride_tricks.sliding_window_view(
        (doc_tokens == item_tokens) & (doc_tokens != 0), method.span, 1
    )
    match_counts = spans.sum(axis=2)
    hit_indices = np.flatnonzero(match_counts.max(axis=1) >= batch["needed"].to_numpy())
    best_span = match_counts[hit_indices].argmax(axis=1)
    span_start = batch["position"].to_numpy()[hit_indices] - method.lead + best_span
    is_match = spans[hit_indices, best_span]
    return {
        **{name: batch[name].take(hit_indices) for name in (*TEXT_KEY, "item_id")},
        "start": span_start + is_match.argmax(axis=1),
        "end": span_start + method.span - is_match[:, ::-1].argmax(axis=1),
    }
