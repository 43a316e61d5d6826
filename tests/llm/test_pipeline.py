"""Integration tests for the corpus pipeline."""

import corpus_pipeline
from pyspark.sql.functions import length, lit

from leadledger.llm.tokenization import decode, load_vocabulary
from leadledger.sources.files import StorageFolder
from leadledger.sources.scratch import new_scratch_path
from tests.comparing import assert_same_rows
from tests.llm.corpus import (
    make_documents_df,
    generate_mixed_corpus,
    generate_prose,
    table,
    with_conflicting_columns,
)


def write_tables(spark, data_dir, doc_rows, benchmark_rows) -> str:
    docs_df = with_conflicting_columns(make_documents_df(spark, doc_rows)).withColumn(
        "n_chars", length("text").cast("long")
    )
    docs_df.write.parquet(f"{data_dir}/documents.parquet")
    table(spark, benchmark_rows, "item_id", "text").write.parquet(
        f"{data_dir}/benchmark.parquet"
    )
    return str(data_dir)


def test_pipeline_applies_every_cleaning_stage(spark, tmp_path):
    corpus = generate_mixed_corpus(60)
    benchmark_text = generate_prose(900, 24)
    passthrough_rows = [(None, generate_prose(803)), (107, generate_prose(804, 60_000))]
    dirty_rows = [
        (100, generate_prose(1)),
        (101, generate_prose(2).replace("\n", " ")),
        (102, f"{generate_prose(801)}\n{generate_prose(3, 72)}"),
        (103, f"{generate_prose(802)} {benchmark_text}"),
        (104, None),
        (105, ""),
        (4, generate_prose(4)),
    ]
    data_dir = write_tables(
        spark, tmp_path, corpus + dirty_rows + passthrough_rows, [(1, benchmark_text)]
    )
    decoded_df = decode(corpus_pipeline.run(spark, data_dir), load_vocabulary())
    clean_rows = [row for row in corpus if row[0] % 5]
    assert_same_rows(
        decoded_df.collect(),
        [*clean_rows, (102, generate_prose(801)), *passthrough_rows],
    )


def test_line_deduplication_recomputes_n_chars(spark):
    docs_df = make_documents_df(spark, [(1, "a\nb\nc"), (2, "a\nb\nc\né")]).withColumn(
        "n_chars", lit(9)
    )
    deduped_df = corpus_pipeline.remove_repeated_lines(spark, docs_df, "unused")
    assert deduped_df.dtypes == docs_df.dtypes
    assert_same_rows(deduped_df.collect(), [(1, "a\nb\nc", 5), (2, "é", 1)])


def test_empty_input_returns_no_rows_and_cleans_up_intermediate_data(spark, tmp_path):
    scratch_dir = StorageFolder(
        spark, new_scratch_path(spark, "unused").rpartition("/")[0]
    )
    existing_entries = set(scratch_dir.names())
    assert (
        corpus_pipeline.run(spark, write_tables(spark, tmp_path, [], [])).collect()
        == []
    )
    (new_entry,) = set(scratch_dir.names()) - existing_entries
    assert new_entry.startswith("sentencepiece_encoding")
