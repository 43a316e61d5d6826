"""Deduplicate sequences of lines across a corpus using only built-in Spark functions.

Single lines can repeat by chance, but three in a row indicate boilerplate or copied text. Every
sliding window of lines is hashed, one aggregation finds each window's first occurrence, and the
lines covered by later occurrences are removed.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    array_except,
    array_join,
    array_size,
    btrim,
    coalesce,
    col,
    collect_set,
    count,
    flatten,
    lit,
    posexplode,
    sequence,
    size,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from leadledger.llm.frames import (
    TEXT_KEY,
    unpack_documents,
    hint_shuffle_join,
    materialize_result,
    pack_documents,
    working_space,
)
from leadledger.llm.words import SPACE_CLASS, WHITESPACE
from leadledger.operators.joins import skew_join
from leadledger.sources.scratch import materialize

# Use a 128-bit key: 64-bit hashes would collide among the billions of windows in a large corpus.
_WINDOW_KEY = ["high_hash", "low_hash"]


def dedup_lines(documents: DataFrame, window: int = 3) -> DataFrame:
    """Return ``doc_id``, ``n_lines``, ``n_removed`` and the deduplicated ``text`` per row.

    Lines are split on line feeds and trimmed for comparison. Blank lines are skipped when building
    windows, and are removed if they fall inside a removed window. The first occurrence is chosen by
    smallest id, then earliest position, always based on the original input. Texts are never
    truncated.

    A null text stays null and has no lines; an empty text has one. Rows with a null id are excluded
    from deduplication and pass through unchanged. Duplicate rows each get the result a single copy
    would. Different texts with the same id are ordered by hash. Other columns are ignored, and
    empty input gives an empty result.
    """
    return _rewrite_texts(pack_documents(documents), window).select(
        "doc_id", "n_lines", "n_removed", "text"
    )


def drop_repeated_lines(documents: DataFrame, window: int = 3) -> DataFrame:
    """Rewrite texts as in ``dedup_lines`` and drop documents that lose all their non-blank lines.

    All other columns pass through unchanged.
    """
    deduplicated = _rewrite_texts(pack_documents(documents), window)
    return unpack_documents(deduplicated.filter(~col("is_emptied")), documents)


def _rewrite_texts(texts: DataFrame, window: int) -> DataFrame:
    if window < 1:
        raise ValueError("a window has at least one line")
    with working_space(texts.sparkSession):
        windows = materialize(_hash_line_windows(texts, window), "line-windows")
        duplicate_lines = materialize_result(
            _find_duplicate_lines(windows), "repeated-lines"
        )

    lines = col("lines")
    removed_indices = col("removed")
    retained_indices = array_except(sequence(lit(0), size(lines) - 1), removed_indices)
    deduplicated_text = array_join(
        transform(retained_indices, lambda i: lines[i]), "\n"
    )
    return (
        texts.join(hint_shuffle_join(duplicate_lines), TEXT_KEY, "left")
        .withColumn("lines", split("text", "\n"))
        .select(
            "doc_id",
            "others",
            _array_size_or_zero(lines).alias("n_lines"),
            _array_size_or_zero(removed_indices).alias("n_removed"),
            when(removed_indices.isNull(), col("text"))
            .otherwise(deduplicated_text)
            .alias("text"),
            coalesce("is_emptied", lit(False)).alias("is_emptied"),
        )
    )


def _array_size_or_zero(values: Column) -> Column:
    return coalesce(array_size(values), lit(0)).cast("long")


def _hash_line_windows(texts: DataFrame, window: int) -> DataFrame:
    """Return each window's hashes and bounds, as line numbers and ranks among non-blank lines."""

    def hash_line(line: Column, line_number: Column) -> Column:
        trimmed = btrim(line, lit(WHITESPACE.decode()))
        hashes = (xxhash64(lit(name), trimmed).alias(name) for name in _WINDOW_KEY)
        return when(
            line.rlike(f"[^{SPACE_CLASS}]"),
            struct(line_number.alias("number"), *hashes),
        )

    lines, window_lines = col("lines"), col("run")
    windows = transform(lines, lambda _, rank: F.slice(lines, rank + 1, window))
    non_blank_lines = array_compact(transform(split("text", "\n"), hash_line))
    return (
        texts.filter(col("doc_id").isNotNull())
        .select(*TEXT_KEY, non_blank_lines.alias("lines"))
        # Count before exploding, or every window row would carry a copy of the full lines array.
        .withColumn("n_filled", size(lines))
        .select(*TEXT_KEY, "n_filled", posexplode(windows).alias("rank", "run"))
        .filter(size(window_lines) == window)
        .select(
            *TEXT_KEY,
            *(xxhash64(window_lines[name]).alias(name) for name in _WINDOW_KEY),
            "n_filled",
            col("rank").alias("first_rank"),
            (col("rank") + window - 1).alias("last_rank"),
            window_lines[0]["number"].alias("first_line"),
            window_lines[window - 1]["number"].alias("last_line"),
        )
    )


def _find_duplicate_lines(windows: DataFrame) -> DataFrame:
    """Return each text's line numbers in duplicate windows (``removed``) and ``is_emptied`` flag."""
    location = struct(*TEXT_KEY, "first_line")
    repeated_hashes = (
        windows.groupBy(*_WINDOW_KEY)
        .agg(F.min(location).alias("original"), count("*").alias("occurrences"))
        .filter("occurrences > 1")
    )
    duplicates = skew_join(
        windows, repeated_hashes, _WINDOW_KEY, ["doc_id", "first_line"], "inner"
    ).filter(location != col("original"))

    def union_ranges(start_col: str, end_col: str) -> Column:
        return array_distinct(flatten(collect_set(sequence(start_col, end_col))))

    return duplicates.groupBy(*TEXT_KEY).agg(
        union_ranges("first_line", "last_line").alias("removed"),
        (size(union_ranges("first_rank", "last_rank")) == F.max("n_filled")).alias(
            "is_emptied"
        ),
    )
