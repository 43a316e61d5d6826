"""Find the remaining edges in MinHash buckets that span multiple connected components.

Boilerplate can fill a bucket with otherwise unrelated documents. Nearly all of them are pruned in
linear time with no false negatives, because too few of their shingles occur in any other component.
The rest of each bucket is split into tiles of bounded size. Candidate pairs are generated only
within a tile's task, which emits just the edges needed to merge the tile's matching components.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    count,
    explode,
    floor,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from leadledger.llm.arrays import sizes_to_offsets, concat_ranges, segmented_sum
from leadledger.llm.frames import map_slices
from leadledger.llm.minhash import MinHash, signatures_to_matrix
from leadledger.operators.joins import skew_join
from leadledger.sources.scratch import materialize

BUCKET_KEY = ["bucket", "band"]

_TILE_KEY = [*BUCKET_KEY, "low_block", "high_block"]
_MEMBER_COLUMNS = [
    "doc_id",
    "component_id",
    "block",
    "n_shingles",
    "exposed",
    "signature",
]

# A document with more shingles than this occupies multiple slots in a block.
_SHINGLES_PER_SLOT = 4_000


def may_meet_threshold(
    method: MinHash, overlap: Column, size_a: Column, size_b: Column
) -> Column:
    """Check whether the set sizes and overlap may meet the Jaccard threshold, rounding down."""
    return overlap >= floor(method.threshold * (size_a + size_b - overlap))


def find_cross_component_edges(
    members: DataFrame,
    signatures: DataFrame,
    texts: DataFrame,
    method: MinHash,
    block_size: int,
) -> DataFrame:
    """Return edges (``one``, ``other``) linking components with similar documents in one bucket.

    ``members`` holds the ``doc_id``, ``component_id`` and ``n_shingles`` of each bucket member.
    """
    is_mixed = F.min("component_id") < F.max("component_id")
    agg_exprs = is_mixed.alias("is_mixed"), F.min("n_shingles").alias("smallest")
    mixed_buckets = members.groupBy(*BUCKET_KEY).agg(*agg_exprs).filter("is_mixed")
    mixed_members = skew_join(members, mixed_buckets, BUCKET_KEY, ["doc_id"], "inner")
    mixed_members = mixed_members.select(
        *BUCKET_KEY, "doc_id", "component_id", "n_shingles", "smallest"
    )
    mixed_members = materialize(mixed_members, "mixed-buckets")
    shared_counts = materialize(
        _count_shared_shingles(mixed_members, texts, method), "exposure"
    )

    # Upper bound: assume all of a member's shared shingles occur in its bucket's smallest set.
    max_overlap = least("exposed", "n_shingles")
    may_match = may_meet_threshold(
        method, max_overlap, col("n_shingles"), greatest("smallest", max_overlap)
    )
    eligible = skew_join(
        mixed_members, shared_counts, ["component_id"], ["doc_id"], "inner"
    ).filter(may_match)
    tile_members = _assign_members_to_tiles(
        eligible, signatures, block_size, mixed_members
    ).select(*_TILE_KEY, *_MEMBER_COLUMNS)
    candidates = map_slices(
        _collect_tiles(tile_members),
        partial(_find_candidate_members, method),
        tile_members.schema,
    )
    tiles_with_text = _collect_tiles(candidates.join(texts, "doc_id"))
    return map_slices(
        tiles_with_text, partial(_link_components, method), "one long, other long"
    )


def _count_shared_shingles(
    members: DataFrame, texts: DataFrame, method: MinHash
) -> DataFrame:
    """Count each component's shingles that also occur in another component, as ``exposed``."""

    def explode_shingles(batch: pa.RecordBatch) -> dict:
        shingles, offsets = method.shingle_sets(batch["text"])
        components = np.repeat(batch["component_id"].to_numpy(), np.diff(offsets))
        return {"component_id": components, "shingle": shingles.view(np.int64)}

    documents = (
        members.select("doc_id", "component_id").distinct().join(texts, "doc_id")
    )
    shingles_df = map_slices(
        documents, explode_shingles, "component_id long, shingle long"
    ).distinct()
    owner = F.min("component_id").alias("holder")
    component_count = count("*").alias("groups")
    exclusive_df = (
        shingles_df.groupBy("shingle").agg(owner, component_count).filter("groups = 1")
    )
    deltas = shingles_df.selectExpr("component_id", "1 AS term").union(
        exclusive_df.selectExpr("holder", "-1")
    )
    return deltas.groupBy("component_id").agg(F.sum("term").alias("exposed"))


def _assign_members_to_tiles(
    members: DataFrame, signatures: DataFrame, block_size: int, key_source: DataFrame
) -> DataFrame:
    """Replicate each member to every tile of its block. A tile is a pair of blocks in one bucket.

    The bucket's largest component fills the last blocks, which are never paired with each other.
    """
    main_slots = F.max("places")
    rest_slots = F.sum("places") - F.max("places")
    layouts = (
        members.groupBy(*BUCKET_KEY, "component_id")
        .agg(F.sum(ceil(col("n_shingles") / _SHINGLES_PER_SLOT)).alias("places"))
        .groupBy(*BUCKET_KEY)
        .agg(
            F.max(struct("places", "component_id"))["component_id"].alias("main_group"),
            ceil(main_slots / block_size).alias("main_blocks"),
            ceil(rest_slots / block_size).alias("rest_blocks"),
        )
        .filter("rest_blocks > 0")
    )
    is_main = col("component_id") == col("main_group")
    doc_hash = xxhash64("doc_id")
    main_blocks = col("main_blocks")
    rest_blocks = col("rest_blocks")
    block = when(is_main, rest_blocks + pmod(doc_hash, main_blocks))
    tile_count = when(is_main, rest_blocks).otherwise(rest_blocks + main_blocks)
    return (
        skew_join(members, layouts, BUCKET_KEY, ["doc_id"], "inner", key_source)
        .join(signatures, "doc_id")
        .withColumn("block", block.otherwise(pmod(doc_hash, rest_blocks)))
        .withColumn("partner", explode(sequence(lit(0), tile_count - 1)))
        .withColumn("low_block", least("block", "partner"))
        .withColumn("high_block", greatest("block", "partner"))
    )


def _collect_tiles(tile_members: DataFrame) -> DataFrame:
    """Aggregate to one row per tile, with its ``members`` collected into a list."""
    member = struct(*tile_members.drop(*_TILE_KEY).columns)
    return tile_members.groupBy(*_TILE_KEY).agg(collect_list(member).alias("members"))


def _iter_candidate_pairs(
    method: MinHash, tiles: pa.RecordBatch
) -> Iterator[tuple[pa.StructArray, np.ndarray, np.ndarray]]:
    """Yield each tile's members and the cross-component pairs that pass the sequential test.

    A pair can collide in several bands, so it is emitted only for the first one.
    """
    for tile, member_list in zip(tiles.select(_TILE_KEY).to_pylist(), tiles["members"]):
        members = member_list.values
        components, blocks, sizes, shared_counts = (
            members.field(c).to_numpy() for c in _MEMBER_COLUMNS[1:-1]
        )
        pair_in_tile = (tile["low_block"] == tile["high_block"]) | (
            blocks[:, None] != blocks
        )
        max_overlap = np.minimum.outer(*[np.minimum(shared_counts, sizes)] * 2)
        may_match = method.are_similar(max_overlap, sizes[:, None], sizes)
        left, right = np.nonzero(
            pair_in_tile & may_match & (components[:, None] < components)
        )

        signatures = signatures_to_matrix(members.field("signature"))
        passed = method.survivors(signatures, left, right)
        left, right = left[passed], right[passed]
        is_first_band = (
            method.first_shared_band(signatures[left], signatures[right])
            == tile["band"]
        )
        yield members, left[is_first_band], right[is_first_band]


def _find_candidate_members(method: MinHash, tiles: pa.RecordBatch) -> dict:
    """Return the tile members in any candidate pair, so that only their texts are fetched."""
    pairs = _iter_candidate_pairs(method, tiles)
    candidates = [
        members.take(np.union1d(left, right)) for members, left, right in pairs
    ]
    tile_indices = np.repeat(np.arange(len(tiles)), list(map(len, candidates)))
    members = pa.concat_arrays(candidates)
    return {c: tiles[c].take(tile_indices) for c in _TILE_KEY} | {
        c: members.field(c) for c in _MEMBER_COLUMNS
    }


def _link_components(method: MinHash, tiles: pa.RecordBatch) -> dict:
    """Verify candidate pairs on their full shingle sets and return edges between components.

    Pairs whose components have already been merged within the tile are skipped.
    """
    edges = set()
    for members, left, right in _iter_candidate_pairs(method, tiles):
        shingles, offsets = method.shingle_sets(members.field("text"))
        vocabulary, shingle_ids = np.unique(shingles, return_inverse=True)
        sizes = np.diff(offsets)
        shingle_mask = np.zeros(len(vocabulary), bool)
        components = members.field("component_id").to_numpy()
        labels = components.copy()
        rows, row_starts = np.unique(left, return_index=True)
        for row, candidates in zip(rows, np.split(right, row_starts[1:])):
            row_shingles = shingle_ids[offsets[row] : offsets[row + 1]]
            unmerged = candidates[labels[candidates] != labels[row]]
            shingle_mask[row_shingles] = True
            hits = shingle_mask[
                shingle_ids[concat_ranges(offsets[unmerged], sizes[unmerged])]
            ]
            shingle_mask[row_shingles] = False
            overlap = segmented_sum(hits, sizes_to_offsets(sizes[unmerged]))
            matches = unmerged[method.are_similar(overlap, sizes[row], sizes[unmerged])]
            labels[np.isin(labels, labels[matches])] = labels[row]
        edges.update(
            zip(
                components[labels != components].tolist(),
                labels[labels != components].tolist(),
            )
        )
    return {"one": [src for src, _ in edges], "other": [dst for _, dst in edges]}
