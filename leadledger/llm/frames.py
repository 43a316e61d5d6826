"""Shared helpers for corpus operators: column selection, Arrow tasks and intermediate tables."""

import sys
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from itertools import pairwise
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, struct, xxhash64
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from leadledger.operators.columns import require_columns
from leadledger.sources.scratch import materialize, short_lived_scratch

# Composite key that identifies a text even with duplicate ids; the version is a hash of the text.
TEXT_KEY = ["doc_id", "version"]

_SLICE_BYTES = 1 << 20
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Pickle this package by value so that executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__package__])


def _with_positional_names(df: DataFrame) -> DataFrame:
    return df.toDF(*(f"c{index}" for index in range(len(df.columns))))


def _cast_columns(df: DataFrame, **types: str) -> list[Column]:
    require_columns("the input", df.columns, list(types))
    index_of = df.columns.index
    return [
        col(f"c{index_of(name)}").cast(dtype).alias(name)
        for name, dtype in types.items()
    ]


def pick(df: DataFrame, **types: str) -> DataFrame:
    """Select and cast the named columns, avoiding name conflicts with any other columns."""
    return _with_positional_names(df).select(*_cast_columns(df, **types))


def pack_documents(documents: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``version``, ``text`` and an ``others`` struct of all columns but ``text``."""
    required_columns = _cast_columns(documents, doc_id="long", text="string")
    positional_df = _with_positional_names(documents)
    other_columns = positional_df.drop(f"c{documents.columns.index('text')}").columns
    packed_df = positional_df.select(
        *required_columns, struct(*other_columns).alias("others")
    )
    return packed_df.withColumn("version", xxhash64("text"))


def unpack_documents(texts: DataFrame, documents: DataFrame) -> DataFrame:
    """Reverse ``pack_documents``, restoring the original columns from ``text`` and ``others``."""
    text_index = documents.columns.index("text")
    indices = range(len(documents.columns))
    source_columns = (
        "text" if index == text_index else f"others.c{index}" for index in indices
    )
    return texts.select(*source_columns).toDF(*documents.columns)


def hint_shuffle_join(df: DataFrame) -> DataFrame:
    """Hint a sort-merge join: per-document results grow with the corpus, so must not be broadcast."""
    return df.hint("merge")


def map_slices(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Mapping[str, Any]],
    schema: str | StructType,
    slice_bytes: int = _SLICE_BYTES,
) -> DataFrame:
    """Apply ``func``, which returns arrays by column name, to slices of about ``slice_bytes``.

    Arrow batches are limited by row count. Slicing them by size bounds a task's memory by its
    largest row, and keeps NumPy's temporary arrays in the CPU cache.
    """
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    arrow_schema = to_arrow_schema(schema)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            for chunk in _slices(batch, slice_bytes):
                yield pa.RecordBatch.from_pydict(dict(func(chunk)), arrow_schema)

    return df.mapInArrow(_copy_function_name(func, process_batches), schema)


def map_rows(
    df: DataFrame, func: Callable[[Iterator[dict]], Iterator[dict]], schema: str
) -> DataFrame:
    """Apply ``func`` to each partition's row iterator. Intended for reading and writing files.

    Only about 1 MiB each of input and output is buffered as Python objects at a time.
    """
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = (
            chunk
            for batch in filter(len, batches)
            for chunk in _slices(batch, _SLICE_BYTES)
        )
        buffer, buffer_bytes = [], 0
        for row in func(row for chunk in chunks for row in chunk.to_pylist()):
            buffer.append(row)
            buffer_bytes += sum(map(sys.getsizeof, row.values()))
            if buffer_bytes >= _SLICE_BYTES:
                yield pa.RecordBatch.from_pylist(buffer, arrow_schema)
                buffer, buffer_bytes = [], 0
        yield pa.RecordBatch.from_pylist(buffer, arrow_schema)

    return df.mapInArrow(_copy_function_name(func, process_batches), schema)


def _copy_function_name(func: Callable, wrapper: Callable) -> Callable:
    """Copy the name of ``func`` to ``wrapper`` so that it appears in query plans."""
    wrapper.__name__ = getattr(func, "func", func).__name__
    return wrapper


def _slices(batch: pa.RecordBatch, slice_bytes: int) -> Iterator[pa.RecordBatch]:
    row_bytes = np.zeros(len(batch), np.int64)
    for column in batch.columns:
        if pa.types.is_string(column.type):
            row_bytes += pc.binary_length(column).fill_null(0).to_numpy()
        else:
            row_bytes += column.nbytes // len(batch)
    offsets = np.flatnonzero(np.diff(np.cumsum(row_bytes) // slice_bytes)) + 1
    return (
        batch.slice(start, end - start)
        for start, end in pairwise([0, *offsets, len(batch)])
    )


@contextmanager
def working_space(spark: SparkSession) -> Iterator[None]:
    """Clean up intermediate data written in this context, except ``materialize_result`` tables.

    Shuffle files are deleted as soon as each step finishes, and scratch tables on context exit.
    """
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        with short_lived_scratch():
            yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def materialize_result(df: DataFrame, label: str) -> DataFrame:
    """Materialize a result that remains available after the enclosing ``working_space`` exits."""
    return materialize(df, label, blocks_outlasted=1)
