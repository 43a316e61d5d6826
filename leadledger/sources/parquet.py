"""Readers for a folder of Parquet tables, each a file or a directory named ``<table>.parquet``.

Tables are read with their declared schemas, without schema inference.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from leadledger.operators.columns import require_columns
from leadledger.schemas import Table
from leadledger.session import run_concurrently


def table_path(folder: str, table: Table) -> str:
    """Return the path of a table's Parquet file or directory."""
    return f"{folder}/{table.name}.parquet"


def read_table(spark: SparkSession, folder: str, table: Table) -> DataFrame:
    """Read a table with its declared schema."""
    return spark.read.schema(table.ddl).parquet(table_path(folder, table))


def read_tables(spark: SparkSession, folder: str, *tables: Table) -> list[DataFrame]:
    """Read several tables and return them in the order given."""
    return [read_table(spark, folder, table) for table in tables]


def stream_table(
    spark: SparkSession, folder: str, table: Table, files_per_batch: int = 10_000
) -> DataFrame:
    """Read a table as a stream, with at most ``files_per_batch`` files per micro-batch."""
    # Use a glob so the path can be a single file, which the file source otherwise rejects.
    glob = f"{folder}/{{{table.name}.parquet}}"
    reader = spark.readStream.schema(table.ddl).option(
        "maxFilesPerTrigger", files_per_batch
    )
    return reader.parquet(glob)


def validate_columns(spark: SparkSession, folder: str, *tables: Table) -> None:
    """Fail if a table's files lack a declared column, which would otherwise be read as nulls."""

    def validate_table(table: Table) -> None:
        actual_columns = spark.read.parquet(table_path(folder, table)).columns
        require_columns(table.name, actual_columns, table.columns)

    run_concurrently(spark, *(partial(validate_table, table) for table in tables))
