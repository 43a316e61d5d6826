"""Intermediate tables in the cluster's shared checkpoint directory."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"

# The tables registered with each active ``short_lived_scratch`` scope, innermost first.
_scratch_scopes: ContextVar[tuple[list[tuple[SparkSession, str]], ...]] = ContextVar(
    "scratch", default=()
)


def is_single_process(spark: SparkSession) -> bool:
    """Return whether Spark is in local mode, with all tasks running in the driver JVM."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory, falling back to a temp directory only in local mode."""
    context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_SETTING, None) or context.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not is_single_process(spark):
        raise ValueError(
            f"set {CHECKPOINT_SETTING} to a folder that every executor can reach"
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="leadledger-"))
    return context.getCheckpointDir()


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/leadledger/{purpose}-{uuid.uuid4().hex}"


def materialize(
    rows: DataFrame,
    purpose: str,
    read_with: SparkSession | None = None,
    blocks_outlasted: int = 0,
) -> DataFrame:
    """Write ``rows`` to a scratch table and read them back, by default in the same session.

    Use this for results that are reused. Unlike a cache, the table survives executor loss,
    truncates the lineage and gives the optimizer accurate size statistics. It is cleaned up by the
    nearest ``short_lived_scratch`` scope, if any, after skipping ``blocks_outlasted`` inner scopes.
    """
    path = new_scratch_path(rows.sparkSession, purpose)
    if scopes := _scratch_scopes.get()[blocks_outlasted:]:
        scopes[0].append((rows.sparkSession, path))
    rows.write.parquet(path)
    return (read_with or rows.sparkSession).read.schema(rows.schema).parquet(path)


@contextmanager
def short_lived_scratch() -> Iterator[None]:
    """On exit, delete the tables that ``materialize`` wrote within this scope.

    Tables written outside any scope are kept, since a returned DataFrame may still depend on them.
    """
    scratch_tables: list[tuple[SparkSession, str]] = []
    token = _scratch_scopes.set((scratch_tables, *_scratch_scopes.get()))
    try:
        yield
    finally:
        _scratch_scopes.reset(token)
        for spark, path in scratch_tables:
            hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
            hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(
                hadoop_path, True
            )
