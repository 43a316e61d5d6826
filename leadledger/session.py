"""Spark session setup and concurrent execution of independent actions."""

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

# Performance tuning only; these settings do not affect results.
_SETTINGS = {
    # The tables are highly compressed, so even a small split justifies its own task.
    "spark.sql.files.openCostInBytes": "256k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Tables are partitioned by day; avoid launching one listing task per directory.
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": "32",
    # Streaming state retains one row per lead indefinitely, which is too large for the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}

# In local mode, listing is faster on the driver than in a job, and checksum files double writes.
_LOCAL_SETTINGS = {
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "1000",
    "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session tuned for these jobs. Omit ``master`` under ``spark-submit``."""
    builder = SparkSession.builder.appName("leadledger")
    local_settings = (
        _LOCAL_SETTINGS if (master or "").partition("[")[0] == "local" else {}
    )
    builder = builder.config(map={**_SETTINGS, **local_settings, **(settings or {})})
    return (builder.master(master) if master else builder).getOrCreate()


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently so straggler tasks do not leave the cluster idle.

    Returns their results in order. If an action fails, its error is raised after all have finished.
    """
    with_job_settings = inheritable_thread_target(spark)
    with ThreadPoolExecutor(max_workers=max(len(actions), 1)) as pool:
        futures = [
            pool.submit(copy_context().run, with_job_settings(action))
            for action in actions
        ]
        return [future.result() for future in futures]
