"""Preprocess raw documents into token ids: filter, deduplicate, decontaminate and encode.

Each stage takes (spark, docs, sf_dir) and returns a DataFrame. All but the last preserve their
input columns. Each result is materialized as Parquet in the cluster's shared directory to avoid
recomputing the stage.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from leadledger.llm.decontamination import drop_contaminated
from leadledger.llm.frames import materialize_result, working_space
from leadledger.llm.line_dedup import drop_repeated_lines
from leadledger.llm.near_dedup import drop_near_duplicates
from leadledger.llm.quality_rules import drop_low_quality
from leadledger.llm.queries import read_corpus_table
from leadledger.llm.tokenization import encode, load_vocabulary
from leadledger.session import build_session


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, including those with null or empty text."""
    return drop_low_quality(docs)


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate three-line spans, keeping the first, and recompute ``n_chars`` if present.

    Documents that lose all their words are dropped. Null and empty texts pass through unchanged.
    """
    deduplicated = drop_repeated_lines(docs)
    if "n_chars" not in deduplicated.columns:
        return deduplicated
    return deduplicated.withColumn(
        "n_chars", length("text").cast(deduplicated.schema["n_chars"].dataType)
    )


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id in each near-duplicate cluster and drop duplicate rows.

    Rows without words or without an id are not clustered and are kept.
    """
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents containing a ``benchmark`` table passage. Null and empty texts are kept."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each row as sampled token ids. Null text yields null; empty text yields no ids."""
    return encode(docs, load_vocabulary())


STAGES = [
    ("quality_rules", keep_good_documents),
    ("line_dedup", remove_repeated_lines),
    ("minhash_near_dedup", keep_one_per_group),
    ("benchmark_decontamination", remove_benchmark_leaks),
    ("sentencepiece_encoding", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``. Empty input yields an empty result.

    Intermediate tables are deleted; only the final stage's output is kept.
    """
    docs = read_corpus_table(spark, sf_dir, "documents")
    *filters, (last_name, last_stage) = STAGES
    with working_space(spark):
        for name, stage in filters:
            with working_space(spark):
                docs = materialize_result(stage(spark, docs, sf_dir), name)
        return materialize_result(last_stage(spark, docs, sf_dir), last_name)


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(description="Turn raw documents into token ids.")
    parser.add_argument(
        "inputs", help="folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="new folder for the result")
    args = parser.parse_args()
    run(build_session(), args.inputs).write.parquet(args.output)


if __name__ == "__main__":
    main()
