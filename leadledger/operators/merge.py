"""Merge loaded rows into a table by upserting them or replacing whole slices."""

from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, when

from leadledger.functions.times import timestamp_ntz_literal
from leadledger.operators.joins import broadcast_join


def with_audit_timestamps(
    df: DataFrame, run_time: datetime, *columns: str
) -> DataFrame:
    """Set audit columns such as ``updated_at`` to the time of the run."""
    return df.withColumns(dict.fromkeys(columns, timestamp_ntz_literal(run_time)))


def upsert_rows(
    target: DataFrame,
    incoming: DataFrame,
    keys: Sequence[str],
    key_source: DataFrame | None = None,
) -> DataFrame:
    """Insert or replace rows. Incoming nulls overwrite; columns not supplied keep their values.

    Both sides must have one row per key. ``key_source`` may be a cheaper DataFrame with the same
    keys as ``incoming``. If the key set is small enough to broadcast, target rows are not shuffled.
    """
    keys = list(keys)
    incoming_cols = set(incoming.columns)
    missing_cols = [name for name in target.columns if name not in incoming_cols]
    incoming_keys = (
        (incoming if key_source is None else key_source).select(keys).distinct()
    )
    unchanged = target.join(incoming_keys, keys, "left_anti")
    if missing_cols:
        incoming = incoming.join(target.select(*keys, *missing_cols), keys, "left")
    return unchanged.unionByName(incoming).select(target.columns)


def patch_rows(
    target: DataFrame,
    patches: DataFrame,
    keys: Sequence[str],
    defaults: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Insert or patch rows. Incoming nulls keep the existing value, or use the default on new rows.

    Both sides must have one row per key.
    """
    renames = {name: f"_new_{name}" for name in patches.columns if name not in keys}
    joined = target.withColumn("_stored", lit(True)).join(
        patches.withColumnsRenamed(renames), list(keys), "full"
    )
    merged = joined.withColumns(
        {name: coalesce(new, name) for name, new in renames.items()}
    )
    is_new = col("_stored").isNull()
    filled = {
        name: coalesce(name, when(is_new, x)) for name, x in (defaults or {}).items()
    }
    return merged.withColumns(filled).select(target.columns)


def replace_slices(
    target: DataFrame, incoming: DataFrame, slices: DataFrame, row_key: Sequence[str]
) -> DataFrame:
    """Drop target rows that match a row of ``slices`` on all its columns, and append ``incoming``.

    The slices are passed separately because a replaced slice may have no incoming rows.
    """
    unchanged = broadcast_join(
        target, slices, slices.columns, spread_by=row_key, how="left_anti"
    )
    return unchanged.unionByName(incoming).select(target.columns)
