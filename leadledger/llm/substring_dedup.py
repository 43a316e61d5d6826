"""Seed-and-extend substring deduplication: remove long passages found in an earlier document.

Winnowing (Schleimer, Wilkerson and Aiken, 2003) selects the word n-gram with the minimum hash in
each window as its anchor. Identical windows select the same anchor and adjacent windows usually do
too, so a small set of anchors covers all windows.

1. Seed: find the anchors that occur in multiple documents.
2. Extend: align each occurrence with the first document containing the anchor, and extend the match
   in both directions. The number of alignments is linear in the copies of a passage, not quadratic.
3. Windows not covered by the match may still be duplicated among later documents. Compare these few
   by hash, which makes the result exact.
4. Merge each document's matches into maximal repeated spans.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, explode, expr, inline, struct

from leadledger.llm.arrays import (
    RollingHasher,
    sizes_to_offsets,
    combine_hashes,
    interval_mask,
    segmented_unique,
    list_offsets,
    to_list_array,
    parent_indices,
    concat_ranges,
    segmented_sum,
)
from leadledger.llm.frames import (
    TEXT_KEY,
    map_slices,
    materialize_result,
    pack_documents,
    working_space,
)
from leadledger.llm.words import TokenizedText
from leadledger.operators.joins import skew_join
from leadledger.sources.scratch import materialize


@dataclass(frozen=True)
class Winnowing:
    """Selects an anchor n-gram of ``anchor_words`` words from every window of ``window`` words."""

    window: int
    anchor_words: int

    def anchors(self, words: TokenizedText) -> "Anchors":
        """Return the selected anchors in text order, breaking hash ties by leftmost position."""
        hasher, (window_starts, bounds) = RollingHasher(words.hashes), words.windows(
            self.window
        )
        positions = np.arange(max(len(words.hashes) - self.anchor_words + 1, 0))
        hashes = hasher(positions, positions + self.anchor_words)
        min_keys = hashes >> 32 << 32 | positions.astype(np.uint64)
        width = 1
        ngrams_per_window = self.window - self.anchor_words + 1
        while width < ngrams_per_window:
            step = min(width, ngrams_per_window - width)
            min_keys = np.minimum(min_keys[:-step], min_keys[step:])
            width = width + step
        min_positions = (min_keys[window_starts] & 0xFFFFFFFF).astype(np.int64)
        run_bounds = np.flatnonzero(np.diff(min_positions, prepend=-1, append=-2))
        anchor_pos = min_positions[run_bounds[:-1]]
        starts = window_starts[run_bounds[:-1]]
        ends = starts + np.diff(run_bounds) - 1 + self.window
        text_bounds = np.searchsorted(run_bounds, bounds)
        return Anchors(
            hashes[anchor_pos].view(np.int64),
            anchor_pos,
            starts,
            ends,
            hasher(starts, ends),
            text_bounds,
        )


@dataclass(frozen=True)
class Anchors:
    """Anchors and their excerpts, with per-text offsets in ``bounds``.

    An excerpt spans the words of all windows that selected the anchor.
    """

    hashes: np.ndarray
    places: np.ndarray
    excerpt_starts: np.ndarray
    excerpt_ends: np.ndarray
    excerpt_hashes: np.ndarray
    bounds: np.ndarray


def dedup_substrings(
    documents: DataFrame, window: int = 50, anchor_words: int = 16
) -> DataFrame:
    """Remove passages that already appear in an earlier document.

    Returns ``doc_id``, ``n_words``, ``n_removed``, ``repeats`` and the remaining ``text`` for each
    input row.

    A word is removed if it is part of ``window`` consecutive words that also occur in a document
    with a smaller id. ``repeats`` lists the maximal removed spans as zero-based word positions, end
    exclusive. The remaining words are joined with single spaces. ``anchor_words`` affects only
    performance. Texts are never truncated.

    A null or empty text has no words and produces an empty string. Rows with a null id are excluded
    from matching and keep all their words. Rows that share an id are not deduplicated against each
    other, and each produces an output row. Other columns are ignored, and empty input returns an
    empty DataFrame.
    """
    if not 1 <= anchor_words <= window:
        raise ValueError("an anchor must have at least one word and fit into a window")
    texts_df = pack_documents(documents).select(*TEXT_KEY, "text")
    with working_space(texts_df.sparkSession):
        excerpts_df = materialize(
            _find_seed_excerpts(texts_df, Winnowing(window, anchor_words)),
            "seed-excerpts",
        )
        matches_df = materialize(_extend_matches(excerpts_df, window), "seed-matches")
        spans_df = materialize_result(
            _find_repeated_spans(matches_df, window), "repeated-spans"
        )
    return map_slices(
        texts_df.join(spans_df, TEXT_KEY, "left"),
        _remove_spans,
        "doc_id long, n_words long, n_removed long, "
        "repeats array<struct<start: long, end: long>>, text string",
    )


def _find_seed_excerpts(texts_df: DataFrame, winnowing: Winnowing) -> DataFrame:
    """Return the excerpts around anchors that occur in multiple documents."""
    anchors_df = map_slices(
        texts_df.filter(col("doc_id").isNotNull()),
        partial(_extract_anchors, winnowing),
        "doc_id long, version long, anchor long",
    )
    anchors_df = materialize(anchors_df, "anchors")
    shared_anchors_df = (
        anchors_df.groupBy("anchor")
        .agg(F.min("doc_id").alias("first_id"), F.max("doc_id").alias("last_id"))
        .filter("first_id < last_id")
    )
    seeds_df = (
        skew_join(anchors_df, shared_anchors_df, ["anchor"], ["doc_id"], "inner")
        .groupBy(*TEXT_KEY)
        .agg(collect_set(struct("anchor", "first_id")).alias("seeds"))
    )
    return map_slices(
        texts_df.join(materialize(seeds_df, "seeds"), TEXT_KEY),
        partial(_extract_excerpts, winnowing),
        "doc_id long, version long, anchor long, first_id long, "
        "starts array<long>, lead long, excerpt string",
    )


def _extract_anchors(winnowing: Winnowing, batch: pa.RecordBatch) -> dict:
    anchors = winnowing.anchors(TokenizedText(batch["text"]))
    hashes, bounds, _ = segmented_unique(anchors.hashes, anchors.bounds)
    return {
        **{name: batch[name].take(parent_indices(bounds)) for name in TEXT_KEY},
        "anchor": hashes,
    }


def _extract_excerpts(winnowing: Winnowing, batch: pa.RecordBatch) -> dict:
    """Return one row per distinct excerpt in each text, with its ``starts`` and anchor offset."""
    words = TokenizedText(batch["text"])
    anchors = winnowing.anchors(words)
    text_idx = parent_indices(anchors.bounds)
    seeds = batch["seeds"].flatten()
    seed_keys = combine_hashes(
        parent_indices(list_offsets(batch["seeds"])), seeds.field("anchor").to_numpy()
    )
    order = np.argsort(seed_keys)
    anchor_keys = combine_hashes(text_idx, anchors.hashes)
    seed_idx = order[
        np.minimum(
            np.searchsorted(seed_keys, anchor_keys, sorter=order), len(order) - 1
        )
    ]
    shared_idx = np.flatnonzero(seed_keys[seed_idx] == anchor_keys)

    excerpt_keys = combine_hashes(text_idx, anchors.excerpt_hashes)
    shared_idx = shared_idx[np.argsort(excerpt_keys[shared_idx], kind="stable")]
    _, group_starts, counts = np.unique(
        excerpt_keys[shared_idx], return_index=True, return_counts=True
    )
    # Restore text order so that overlapping excerpts are adjacent and compress well.
    text_order = np.argsort(shared_idx[group_starts])
    group_starts = group_starts[text_order]
    counts = counts[text_order]
    unique_idx = shared_idx[group_starts]
    all_idx = shared_idx[concat_ranges(group_starts, counts)]
    starts = anchors.excerpt_starts
    sizes = anchors.excerpt_ends - anchors.excerpt_starts
    return {
        **{name: batch[name].take(text_idx[unique_idx]) for name in TEXT_KEY},
        "anchor": anchors.hashes[unique_idx],
        "first_id": seeds.field("first_id").take(seed_idx[unique_idx]),
        "starts": to_list_array(
            starts[all_idx] - words.bounds[text_idx[all_idx]], sizes_to_offsets(counts)
        ),
        "lead": anchors.places[unique_idx] - starts[unique_idx],
        "excerpt": words.joined(
            concat_ranges(starts[unique_idx], sizes[unique_idx]),
            sizes_to_offsets(sizes[unique_idx]),
        ),
    }


def _extend_matches(excerpts_df: DataFrame, window: int) -> DataFrame:
    """Align each excerpt with its anchor's first document; return the match and unmatched windows."""
    sources_df = (
        excerpts_df.filter("doc_id = first_id")
        .groupBy("anchor")
        .agg(F.min(struct("lead", "excerpt")).alias("source"))
        .selectExpr(
            "anchor", "source.lead AS source_lead", "source.excerpt AS source_excerpt"
        )
    )
    return map_slices(
        skew_join(excerpts_df, sources_df, ["anchor"], ["doc_id"], "inner"),
        partial(_extend_match_batch, window),
        "doc_id long, version long, anchor long, first_id long, starts array<long>, "
        "match_start long, match_end long, unmatched array<struct<offset: long, wording: long>>",
    )


def _extend_match_batch(window: int, batch: pa.RecordBatch) -> dict:
    excerpt = TokenizedText(batch["excerpt"])
    source = TokenizedText(batch["source_excerpt"])
    row_idx = parent_indices(excerpt.bounds)
    row_starts = excerpt.bounds[:-1]
    anchor_offsets = batch["lead"].to_numpy()
    offsets = np.arange(len(row_idx)) - row_starts[row_idx]
    source_offsets = (
        offsets + (batch["source_lead"].to_numpy() - anchor_offsets)[row_idx]
    )
    is_mismatch = (source_offsets < 0) | (source_offsets >= source.counts[row_idx])
    is_mismatch |= excerpt.hashes != source.hashes.take(
        source.bounds[row_idx] + source_offsets, mode="clip"
    )
    is_before_anchor = offsets < anchor_offsets[row_idx]
    match_start = np.maximum.reduceat(
        np.where(is_mismatch & is_before_anchor, offsets + 1, 0), row_starts
    )
    match_end = np.minimum.reduceat(
        np.where(is_mismatch & ~is_before_anchor, offsets, excerpt.counts[row_idx]),
        row_starts,
    )

    window_starts, bounds = excerpt.windows(window)
    window_offsets = offsets[window_starts]
    window_rows = row_idx[window_starts]
    is_unmatched = (window_offsets < match_start[window_rows]) | (
        window_offsets + window > match_end[window_rows]
    )
    unmatched_starts = window_starts[is_unmatched]
    window_hashes = RollingHasher(excerpt.hashes)(
        unmatched_starts, unmatched_starts + window
    ).view(np.int64)
    unmatched = pa.StructArray.from_arrays(
        [offsets[unmatched_starts], window_hashes], ["offset", "wording"]
    )
    return {
        **{name: batch[name] for name in (*TEXT_KEY, "anchor", "first_id", "starts")},
        "match_start": match_start,
        "match_end": match_end,
        "unmatched": to_list_array(
            unmatched, sizes_to_offsets(segmented_sum(is_unmatched, bounds))
        ),
    }


def _find_repeated_spans(matches_df: DataFrame, window: int) -> DataFrame:
    """Collect each text's ``spans`` of at least ``window`` words found in a document with a smaller id."""
    columns = [*TEXT_KEY, "starts", "match_start", "match_end"]
    is_long_match = col("match_end") - col("match_start") >= window
    first_doc_matches_df = matches_df.filter(
        is_long_match & (col("doc_id") > col("first_id"))
    )

    join_keys = ["anchor", "wording"]
    unmatched_df = matches_df.select(*TEXT_KEY, "anchor", "starts", inline("unmatched"))
    shared_windows_df = (
        unmatched_df.groupBy(*join_keys)
        .agg(F.min("doc_id").alias("first_id"), F.max("doc_id").alias("last_id"))
        .filter("first_id < last_id")
    )
    later_doc_matches_df = (
        skew_join(unmatched_df, shared_windows_df, join_keys, ["doc_id"], "inner")
        .filter("doc_id > first_id")
        .withColumns(
            {"match_start": col("offset"), "match_end": col("offset") + window}
        )
    )
    span = expr("struct(at + match_start AS start, at + match_end AS end)")
    return (
        first_doc_matches_df.select(*columns)
        .union(later_doc_matches_df.select(*columns))
        .withColumn("at", explode("starts"))
        .groupBy(*TEXT_KEY)
        .agg(collect_set(span).alias("spans"))
    )


def _remove_spans(batch: pa.RecordBatch) -> dict:
    words = TokenizedText(batch["text"])
    spans = batch["spans"].flatten()
    text_starts = words.bounds[parent_indices(list_offsets(batch["spans"]))]
    starts, ends = (
        text_starts + spans.field(name).to_numpy() for name in ("start", "end")
    )
    is_removed = interval_mask(len(words.hashes), starts, ends)
    n_removed = segmented_sum(is_removed, words.bounds)
    text_idx = parent_indices(words.bounds)

    run_labels = np.where(is_removed, text_idx, -1)
    first_idx = np.flatnonzero(is_removed & (np.diff(run_labels, prepend=-1) != 0))
    last_idx = np.flatnonzero(is_removed & (np.diff(run_labels, append=-1) != 0))
    text_starts = words.bounds[text_idx[first_idx]]
    repeats = pa.StructArray.from_arrays(
        [first_idx - text_starts, last_idx + 1 - text_starts], ["start", "end"]
    )
    return {
        "doc_id": batch["doc_id"],
        "n_words": words.counts,
        "n_removed": n_removed,
        "repeats": to_list_array(repeats, np.searchsorted(first_idx, words.bounds)),
        "text": words.joined(
            np.flatnonzero(~is_removed), sizes_to_offsets(words.counts - n_removed)
        ),
    }
