"""Generators for synthetic prose and junk text, and builders for small corpus DataFrames."""

import random
import re
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

_STOP_WORDS = ("the", "of", "and", "to", "in", "that", "with")

# Names that the operators use for their own intermediate and output columns.
CONFLICTING_COLUMNS = (
    "version others kept words lines votes features anchor seed signature component_id n_words "
    "c0 c1 _rank _salt spans ids host path rule payload digest size label probability a.b"
).split()

# Generators of synthetic, deliberately corrupted text.
JUNK_GENERATORS = {
    "symbols": lambda words: " ".join(
        word + "#$%&*"[len(word) % 5] * 3 for word in words
    ),
    "menu": lambda words: " | ".join(word for word in words if len(word) > 4),
    "shouting": lambda words: " ".join(f"{word.upper()}!!" for word in words),
    "stutter": lambda words: " ".join(word for word in words[:3] for _ in range(40)),
}


def words(seed: int, word_count: int) -> list[str]:
    """Generate pseudowords mixed with stop words. Different seeds share no long n-grams."""
    rng = random.Random(seed)

    def generate_word() -> str:
        syllables = range(rng.randint(2, 4))
        return "".join(
            rng.choice("bdfgklmnprstvz") + rng.choice("aeiou") for _ in syllables
        )

    return [
        rng.choice(_STOP_WORDS) if i % 4 == 1 else generate_word()
        for i in range(word_count)
    ]


def generate_prose(seed: int, word_count: int = 120) -> str:
    """Generate text with twelve words per sentence and two sentences per line."""
    tokens = words(seed, word_count)
    sentences = [
        " ".join(tokens[i : i + 12]).capitalize() + "."
        for i in range(0, word_count, 12)
    ]
    return "\n".join(
        " ".join(sentences[i : i + 2]) for i in range(0, len(sentences), 2)
    )


def generate_mixed_corpus(size: int, first_seed: int = 0) -> list[tuple[int, str]]:
    """Generate (id, text) rows where every fifth text comes from one of the junk generators."""
    generators = list(JUNK_GENERATORS.values())
    return [
        (
            id_,
            (
                generate_prose(id_)
                if id_ % 5
                else generators[id_ // 5 % len(generators)](words(id_, 120))
            ),
        )
        for id_ in range(first_seed, first_seed + size)
    ]


def split_words(text: str | None) -> list[str]:
    """Split text on ASCII whitespace, as an unoptimized reference implementation."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def table(
    spark: SparkSession, rows: Iterable[tuple], id_col: str, *text_cols: str
) -> DataFrame:
    """Build a DataFrame with a bigint ID column and the given string columns."""
    schema = pa.schema(
        [(id_col, pa.int64()), *((name, pa.string()) for name in text_cols)]
    )
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, schema)).coalesce(3)


def make_documents_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a DataFrame from (doc_id, text) rows."""
    return table(spark, rows, "doc_id", "text")


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add each of the ``CONFLICTING_COLUMNS`` as a literal column containing its own name."""
    return df.select("*", *(lit(name).alias(name) for name in CONFLICTING_COLUMNS))
