"""Predefined queries that run the corpus operators on a directory of Parquet tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, col, concat_ws, sha2, size, transform

from leadledger.llm.decontamination import find_contamination
from leadledger.llm.line_dedup import dedup_lines
from leadledger.llm.near_dedup import find_near_duplicate_groups
from leadledger.llm.pii import find_personal_data
from leadledger.llm.pii_patterns import PATTERN_KINDS
from leadledger.llm.quality_classifier import train_quality_classifier
from leadledger.llm.quality_rules import evaluate_quality
from leadledger.llm.substring_dedup import dedup_substrings
from leadledger.llm.tokenization import encode, load_vocabulary


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<name>.parquet`` from ``data_dir`` without enforcing a schema."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "documents")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group and whether it is the copy to keep."""
    return find_near_duplicate_groups(_read_documents(spark, data_dir))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a classifier trained on heuristic labels from this corpus."""
    documents = _read_documents(spark, data_dir)
    return train_quality_classifier(documents).score(documents)


def sampled_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample a reproducible SentencePiece segmentation per document, with a round-trip check."""
    return encode(_read_documents(spark, data_dir), load_vocabulary())


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove blocks of three or more lines that already appear earlier in the corpus."""
    return dedup_lines(_read_documents(spark, data_dir))


def benchmark_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the benchmark items that share a passage with each document."""
    benchmark = read_corpus_table(spark, data_dir, "benchmark")
    return find_contamination(_read_documents(spark, data_dir), benchmark)


def deduplicated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's total and removed word counts and a hash of its deduplicated text."""
    return dedup_substrings(_read_documents(spark, data_dir)).select(
        "doc_id", "n_words", "n_removed", sha2("text", 256).alias("kept_sha256")
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise PII per document: pattern match counts and hash, and all spans as kind:start:end."""
    pattern_spans = F.filter("spans", lambda span: span["by_pattern"])

    def count_matches(kind: str) -> Column:
        return size(F.filter(pattern_spans, lambda span: span["kind"] == kind)).cast(
            "long"
        )

    def format_spans(spans: Column) -> Column:
        fields = ("kind", "start", "end")
        formatted = transform(
            spans, lambda span: concat_ws(":", *(span[name] for name in fields))
        )
        return array_join(formatted, ",")

    return find_personal_data(_read_documents(spark, data_dir)).select(
        "doc_id",
        *(count_matches(kind).alias(f"n_{kind}") for kind in PATTERN_KINDS),
        sha2(format_spans(pattern_spans), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's basic text metrics and the result of the weighted quality rule vote."""
    metric_cols = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    scored_df = evaluate_quality(_read_documents(spark, data_dir))
    return scored_df.select(
        "doc_id", *metric_cols, "base_failed", "kept", "quality_probability"
    )
