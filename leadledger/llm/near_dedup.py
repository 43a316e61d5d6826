"""Cluster near-duplicate documents using MinHash LSH, Bayesian pruning and exact verification.

A bucket may hold a third of the corpus, so no step enumerates all of its pairs:

1. Documents with identical shingle sets are linked directly and reduced to one representative.
2. Each bucket member is compared with two representatives ("heads"): the documents with the
   smallest id and the smallest shingle set. This connects groups of near duplicates, or of texts
   that mostly share a template, in linear time.
3. ``bucket_tiles`` finds any remaining edges among the bucket's other members.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    expr,
    inline,
    least,
    lit,
    substring,
    to_json,
    when,
    xxhash64,
)

from leadledger.llm.arrays import mix64, segmented_sum
from leadledger.llm.bucket_tiles import (
    BUCKET_KEY,
    find_cross_component_edges,
    may_meet_threshold,
)
from leadledger.llm.frames import (
    TEXT_KEY,
    unpack_documents,
    hint_shuffle_join,
    map_slices,
    materialize_result,
    pack_documents,
    working_space,
)
from leadledger.llm.minhash import SIGNATURE_DTYPE, MinHash, signatures_to_matrix
from leadledger.operators.components import find_connected_components
from leadledger.operators.joins import skew_join
from leadledger.operators.ranking import first_per_key
from leadledger.session import run_concurrently
from leadledger.sources.scratch import materialize

_SET_KEY = ["set_high", "set_low"]
_PAIR_SCHEMA = "head long, doc_id long"


def find_near_duplicate_groups(
    documents: DataFrame, method: MinHash = MinHash(), block_size: int = 256
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` per row.

    Two documents share an edge if the Jaccard similarity of their shingle sets, after ASCII
    lowercasing, is at least the threshold. ``component_id`` is the smallest id in the connected
    component, and that document is marked ``kept``. A tile holds two blocks of about ``block_size``
    documents; the block size does not affect the result. Texts are never truncated.

    Texts that are null or contain no words have no shingles or edges. Rows with a null id have no
    edges or component, and are kept. Rows that share an id count as one document with the edges of
    all its texts, and each gets an output row. Other columns are ignored, and empty input gives an
    empty result.
    """
    return _cluster_texts(pack_documents(documents), method, block_size).drop("version")


def drop_near_duplicates(
    documents: DataFrame, method: MinHash = MinHash(), block_size: int = 256
) -> DataFrame:
    """Return the documents kept by ``find_near_duplicate_groups``, leaving all columns unchanged.

    Rows with the same id and text are deduplicated, keeping the row whose other columns sort first
    as JSON.
    """
    texts = pack_documents(documents)
    duplicate_keys = (
        _cluster_texts(texts, method, block_size)
        .filter("NOT kept")
        .select(*TEXT_KEY)
        .distinct()
    )
    unique_texts = first_per_key(texts, TEXT_KEY, [to_json("others")])
    return unpack_documents(
        unique_texts.join(hint_shuffle_join(duplicate_keys), TEXT_KEY, "left_anti"),
        documents,
    )


def _cluster_texts(texts: DataFrame, method: MinHash, block_size: int) -> DataFrame:
    with working_space(texts.sparkSession):
        sketches = materialize(_compute_sketches(texts, method), "minhash-sketches")
        valid_sketches = sketches.filter("doc_id IS NOT NULL AND n_shingles > 0")
        roots = _find_component_roots(valid_sketches, texts, method, block_size)
        labelled = _with_component(sketches.select(*TEXT_KEY, "n_shingles"), roots)
        is_canonical = col("doc_id").eqNullSafe(col("component_id"))
        return materialize_result(
            labelled.withColumn("kept", is_canonical), "near-duplicates"
        )


def _find_component_roots(
    sketches: DataFrame, texts: DataFrame, method: MinHash, block_size: int
) -> DataFrame:
    """Return ``node`` and ``root`` for each document whose id is not its component's smallest."""
    unique_sketches = materialize(
        first_per_key(sketches, _SET_KEY, ["doc_id"]), "distinct-sets"
    )
    representatives = unique_sketches.select(*_SET_KEY, col("doc_id").alias("head"))
    exact_pairs = skew_join(
        sketches, representatives, _SET_KEY, ["doc_id"], "inner"
    ).select("head", "doc_id")

    members = materialize(
        _get_bucket_members(unique_sketches, method), "bucket-members"
    )
    candidate_texts = texts.join(
        hint_shuffle_join(members.select("doc_id").distinct()), "doc_id", "left_semi"
    )
    signatures = unique_sketches.select("doc_id", "signature")
    candidate_texts, candidate_pairs = run_concurrently(
        texts.sparkSession,
        partial(
            materialize,
            candidate_texts.select("doc_id", "text").distinct(),
            "candidate-texts",
        ),
        partial(_find_head_candidate_pairs, members, signatures, method),
    )
    roots = find_connected_components(
        _verify_pairs(candidate_pairs, candidate_texts, method).union(exact_pairs),
        "head",
        "doc_id",
    )

    is_head = expr(
        "array_contains(heads, struct(doc_id AS head, n_shingles AS head_size))"
    )
    non_head_members = _with_component(
        members.filter((col("size") > 2) & ~is_head), roots
    )
    edges = find_cross_component_edges(
        non_head_members, signatures, candidate_texts, method, block_size
    )
    merged_roots = find_connected_components(edges, "one", "other")
    root_mapping = merged_roots.selectExpr("node AS root", "root AS new_root")
    updated_roots = skew_join(roots, root_mapping, ["root"], ["node"]).selectExpr(
        "node", "nvl(new_root, root)"
    )
    return merged_roots.union(updated_roots)


def _with_component(df: DataFrame, roots: DataFrame) -> DataFrame:
    labelled = df.join(roots.withColumnRenamed("node", "doc_id"), "doc_id", "left")
    return labelled.withColumn("component_id", coalesce("root", "doc_id")).drop("root")


def _compute_sketches(texts: DataFrame, method: MinHash) -> DataFrame:
    def sketch(batch: pa.RecordBatch) -> dict:
        shingles, offsets = method.shingle_sets(batch["text"])
        return {
            **{name: batch[name] for name in TEXT_KEY},
            "n_shingles": np.diff(offsets),
            "set_high": segmented_sum(shingles, offsets).view(np.int64),
            "set_low": segmented_sum(mix64(shingles), offsets).view(np.int64),
            "signature": [
                row.tobytes() for row in method.signatures(shingles, offsets)
            ],
        }

    return map_slices(
        texts.select(*TEXT_KEY, "text"),
        sketch,
        "doc_id long, version long, n_shingles long, set_high long, set_low long, signature binary",
    )


def _get_bucket_members(sketches: DataFrame, method: MinHash) -> DataFrame:
    """Return the members of non-singleton LSH buckets, with each bucket's ``size`` and ``heads``."""
    band_bytes = method.band_size * SIGNATURE_DTYPE.itemsize
    band_values = substring("signature", col("band") * band_bytes + 1, band_bytes)
    entries = sketches.withColumn(
        "band", explode(lit(list(range(method.bands))))
    ).select(
        xxhash64("band", band_values).alias("bucket"), "band", "doc_id", "n_shingles"
    )
    min_id_head = expr(
        "struct(min(doc_id) AS head, min_by(n_shingles, doc_id) AS head_size)"
    )
    min_size_head = expr(
        "struct(min_by(doc_id, n_shingles) AS head, min(n_shingles) AS head_size)"
    )
    has_smaller_set = min_size_head["head_size"] < min_id_head["head_size"]
    heads = when(has_smaller_set, array(min_id_head, min_size_head)).otherwise(
        array(min_id_head)
    )
    buckets = entries.groupBy(*BUCKET_KEY).agg(
        heads.alias("heads"), count("*").alias("size")
    )
    return skew_join(
        entries, buckets.filter("size > 1"), BUCKET_KEY, ["doc_id"], "inner"
    )


def _join_pair_values(pairs: DataFrame, lookup_df: DataFrame, column: str) -> DataFrame:
    """Look up ``column`` for each pair's document and head. The ``head`` key can be very skewed."""
    head_values = lookup_df.selectExpr("doc_id AS head", f"{column} AS head_{column}")
    return skew_join(
        pairs.join(lookup_df, "doc_id"),
        head_values,
        ["head"],
        ["doc_id"],
        "inner",
        pairs,
    )


def _find_head_candidate_pairs(
    members: DataFrame, signatures: DataFrame, method: MinHash
) -> DataFrame:
    """Return the (head, bucket member) pairs that pass the sequential Bayesian test."""

    def prune_pairs(batch: pa.RecordBatch) -> dict:
        signature_matrix = signatures_to_matrix(
            pa.concat_arrays([batch["head_signature"], batch["signature"]])
        )
        row_indices = np.arange(len(batch))
        candidate_indices = method.survivors(
            signature_matrix, row_indices, row_indices + len(batch)
        )
        return {
            name: batch[name].take(candidate_indices) for name in ("head", "doc_id")
        }

    sizes = col("n_shingles"), col("head_size")
    pairs = (
        members.select(inline("heads"), "doc_id", "n_shingles")
        .filter(
            (col("head") != col("doc_id"))
            & may_meet_threshold(method, least(*sizes), *sizes)
        )
        .select("head", "doc_id")
    )
    pairs_with_signatures = _join_pair_values(
        materialize(pairs.distinct(), "pairs"), signatures, "signature"
    )
    return materialize(
        map_slices(pairs_with_signatures, prune_pairs, _PAIR_SCHEMA), "survivors"
    )


def _verify_pairs(pairs: DataFrame, texts: DataFrame, method: MinHash) -> DataFrame:
    """Return the pairs whose full shingle sets meet the Jaccard similarity threshold."""

    def verify(batch: pa.RecordBatch) -> dict:
        shingle_sets = (
            method.shingle_sets(batch[name]) for name in ("head_text", "text")
        )
        head_sets, doc_sets = (
            np.split(shingles, offsets[1:-1]) for shingles, offsets in shingle_sets
        )
        sizes = [
            (
                len(np.intersect1d(head_set, doc_set, assume_unique=True)),
                len(head_set),
                len(doc_set),
            )
            for head_set, doc_set in zip(head_sets, doc_sets)
        ]
        is_similar = method.are_similar(*np.transpose(sizes))
        return {name: batch[name].filter(is_similar) for name in ("head", "doc_id")}

    return map_slices(_join_pair_values(pairs, texts, "text"), verify, _PAIR_SCHEMA)
