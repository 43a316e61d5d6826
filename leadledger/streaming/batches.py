"""Exactly-once micro-batch writes to warehouse tables."""

from collections.abc import Callable, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from leadledger.errors import ForeignCheckpointError
from leadledger.sources.files import StorageFolder
from leadledger.sources.scratch import materialize, short_lived_scratch
from leadledger.sources.warehouse import StagedWrite, Warehouse


def create_warehouse_writer(
    stream: DataFrame,
    warehouse: Warehouse,
    name: str,
    stage_batch: Callable[[DataFrame], Sequence[StagedWrite]],
) -> DataStreamWriter:
    """Create a writer that runs ``stage_batch`` on new or updated rows and publishes the result.

    The batch id is stored in the same commit. If the stream stops after committing but before
    checkpointing, the replayed batch is detected and not published again. Batch ids restart with a
    new checkpoint, so in that case the stream fails instead of skipping or duplicating rows. The
    caller sets the trigger.
    """
    checkpoint = f"{warehouse.root}/_streams/{name}"
    query_id_key = f"{name}.query_id"

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        snapshot = warehouse.snapshot()
        query_id = StorageFolder(warehouse.spark, checkpoint).read_json("metadata")[
            "id"
        ]
        if warehouse.progress(query_id_key) not in (None, query_id):
            raise ForeignCheckpointError(
                f"{name} has written to {warehouse.root} under another checkpoint; "
                f"restore {checkpoint}, or stream into a new warehouse"
            )
        with short_lived_scratch():
            # Even a replayed batch must be evaluated, or the state store would miss its updates.
            df = materialize(batch_df, "batch", read_with=warehouse.spark)
            last_batch_id = warehouse.progress(name)
            if last_batch_id is None or batch_id > last_batch_id:
                staged = stage_batch(df)
                changes = (
                    replace(x, base_version=snapshot.version(x.table)) for x in staged
                )
                warehouse.publish(
                    *changes, progress={name: batch_id, query_id_key: query_id}
                )

    writer = stream.writeStream.outputMode("update").option(
        "checkpointLocation", checkpoint
    )
    return writer.foreachBatch(process_batch)


def run_available_now(writer: DataStreamWriter) -> None:
    """Process everything that has arrived since the last run, then stop."""
    writer.trigger(availableNow=True).start().awaitTermination()
