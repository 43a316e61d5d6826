"""Maintenance compacts fragmented partitions, preserves rows, and deletes only its own run's unused folders."""

import os
import time
from dataclasses import replace
from datetime import timedelta
from pathlib import Path

import pytest

from leadledger.errors import CompactionError
from leadledger.plans.upkeep import compact_tables, list_data_files, run_maintenance
from leadledger.sources.warehouse import Warehouse
from tests.building import append_records, values
from tests.test_warehouse import EVENTS, MON, TUE, make_events_df

ZERO_RETENTION = timedelta(0)


@pytest.fixture
def worn(spark, warehouse) -> Warehouse:
    """Return a warehouse with one Monday file, two Tuesday files, a superseded version and an unpublished write."""
    warehouse.write(EVENTS, make_events_df(spark, (MON, 0)))
    warehouse.write(EVENTS, make_events_df(spark, (MON, 1), (TUE, 2)))
    warehouse.publish(
        warehouse.stage_append(EVENTS, make_events_df(spark, (TUE, 2), (TUE, None)))
    )
    warehouse.stage(EVENTS, make_events_df(spark, (MON, 9)))
    return warehouse


def list_parquet_files(warehouse: Warehouse) -> set[Path]:
    return set(Path(warehouse.root).rglob("*.parquet"))


def test_compaction_rewrites_only_fragmented_partitions_and_is_idempotent(spark, worn):
    rows_before = values(worn.read(EVENTS))
    files_before = list_parquet_files(worn)
    assert compact_tables(worn) == {"events": 2}
    assert [path.parent.name for path in list_parquet_files(worn) - files_before] == [
        f"day={TUE}"
    ]
    assert values(worn.read(EVENTS)) == rows_before
    assert compact_tables(worn) == {}

    worn.publish(worn.stage(EVENTS, make_events_df(spark, (TUE, 3)), [TUE]))
    assert values(worn.read(EVENTS)) == [(MON, 1), (TUE, 3)]


@pytest.mark.parametrize("partition", ["day", None])
def test_compaction_splits_large_partition_by_target_file_size(
    spark, warehouse, partition
):
    table = replace(EVENTS, partition=partition)
    events_df = spark.range(40_000).selectExpr(
        f"DATE '{MON}' AS day", "xxhash64(id) AS n"
    )
    fragmented_write = warehouse.stage(
        table, events_df, files={str(MON) if partition else "": 20}
    )
    warehouse.publish(fragmented_write)
    assert len(warehouse.read(table).inputFiles()) == 20

    assert run_maintenance(warehouse, 100_000, ZERO_RETENTION)["merged"] == {
        "events": 1
    }
    file_sizes = values(
        list_data_files(spark, warehouse.location(table.name)), "length"
    )
    assert len(file_sizes) == 4 and all(50_000 < size <= 100_000 for size in file_sizes)
    assert values(warehouse.read(table)) == values(events_df)
    assert compact_tables(warehouse, target_file_bytes=100_000) == {}


def test_large_partition_is_compacted_without_shuffle(spark, worn, plans_run):
    large_df = spark.range(200_000).selectExpr(
        f"DATE '{MON}' AS day", "xxhash64(id) AS n"
    )
    worn.publish(worn.stage_append(EVENTS, large_df))
    original_df = worn.read(EVENTS)
    assert compact_tables(worn) == {"events": 1}
    (plan,) = (x for x in plans_run() if f"day={MON}, false, Parquet" in x)
    assert "Exchange" not in plan and "Sort" not in plan

    compacted_df = worn.read(EVENTS, [MON, TUE])
    assert len(compacted_df.inputFiles()) == 2
    assert (
        compacted_df.count() == 200_004
        and original_df.exceptAll(compacted_df).isEmpty()
    )
    assert compact_tables(worn) == {}


def test_compaction_preserves_rows_in_external_files_and_null_partition(
    spark, warehouse, tmp_path
):
    append_records(tmp_path, EVENTS, {"day": MON, "n": 1}, {"day": TUE, "n": 2})
    warehouse.adopt(str(tmp_path), EVENTS)
    for n in (3, 5):
        warehouse.publish(
            warehouse.stage_append(
                EVENTS, make_events_df(spark, (TUE, n), (None, n + 1))
            )
        )
    assert run_maintenance(warehouse, retention=ZERO_RETENTION)["merged"]
    assert values(warehouse.read(EVENTS), "n") == [1, 2, 3, 4, 5, 6]
    assert compact_tables(warehouse) == {}


def test_compaction_is_not_published_when_rows_differ(worn, monkeypatch):
    rows_before = values(worn.read(EVENTS))
    original_stage = worn.stage
    monkeypatch.setattr(
        worn,
        "stage",
        lambda table, df, *args: original_stage(table, df.fillna(0), *args),
    )
    with pytest.raises(CompactionError):
        run_maintenance(worn, retention=ZERO_RETENTION)
    assert values(Warehouse(worn.spark, worn.root).read(EVENTS)) == rows_before


def test_maintenance_deletes_own_superseded_and_unpublished_folders(worn):
    rows_before = values(worn.read(EVENTS))
    report = run_maintenance(worn, retention=ZERO_RETENTION)
    assert len(report["freed"]) == 4 and report["expired"] == []
    assert len(list_parquet_files(worn)) == 2
    assert not any(map(os.path.exists, report["freed"]))
    assert values(Warehouse(worn.spark, worn.root).read(EVENTS)) == rows_before


def test_folders_from_another_run_are_reported_but_not_deleted(spark, worn):
    files_before = list_parquet_files(worn)
    report = run_maintenance(Warehouse(spark, worn.root), retention=ZERO_RETENTION)
    assert report["freed"] == [] and len(report["expired"]) == 4
    assert files_before < list_parquet_files(worn)


def test_retention_period_starts_when_folder_is_superseded(worn):
    backdated_timestamp = time.time() - timedelta(days=30).total_seconds()
    for path in Path(worn.root).rglob("*"):
        os.utime(path, (backdated_timestamp, backdated_timestamp))
    original_df = worn.read(EVENTS)
    assert len(run_maintenance(worn, retention=timedelta(days=7))["freed"]) == 2
    assert values(original_df) == values(worn.read(EVENTS))
