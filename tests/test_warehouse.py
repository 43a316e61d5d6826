"""Publishing is atomic and does not modify files in other partitions."""

import shutil
from dataclasses import replace
from datetime import date
from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.errors import SparkRuntimeException

from leadledger.errors import ConcurrentWriteError
from leadledger.plans.upkeep import compact_tables
from leadledger.schemas import ID_RANGE, Table
from leadledger.session import run_concurrently
from leadledger.sources.partitions import id_range_start, collect_partition_values
from leadledger.sources.scratch import materialize, short_lived_scratch
from leadledger.sources.warehouse import Warehouse
from tests.building import append_records, make_df, values

EVENTS = Table("events", {"day": "date", "n": "bigint"}, partition="day")
OTHERS = replace(EVENTS, name="others")
MON, TUE, WED = (date(2026, 7, day) for day in (6, 7, 8))


def make_events_df(spark, *rows):
    return make_df(spark, "day date, n bigint", *rows)


def test_unwritten_table_reads_as_empty(warehouse):
    assert dict(warehouse.read(EVENTS).dtypes) == EVENTS.columns
    assert warehouse.read(EVENTS, [MON]).isEmpty()


def test_staged_tables_become_visible_atomically_on_publish(spark, warehouse):
    reader = Warehouse(spark, warehouse.root)
    staged_writes = [
        warehouse.stage(table, make_events_df(spark, (MON, 1)))
        for table in (EVENTS, OTHERS)
    ]
    assert reader.tables() == {}
    warehouse.publish(*staged_writes)
    assert reader.tables() == {"events": EVENTS, "others": OTHERS}
    assert reader.version(EVENTS) == reader.version(OTHERS) == 1


def test_failed_write_leaves_table_unchanged(spark, warehouse):
    warehouse.write(EVENTS, make_events_df(spark, (MON, 1)))
    failing_df = spark.range(0, 8, 1, 4).selectExpr(
        "NULL AS day", "if(id = 7, raise_error('x'), id) n"
    )
    with pytest.raises(SparkRuntimeException):
        warehouse.write(EVENTS, failing_df)
    assert values(warehouse.read(EVENTS)) == [(MON, 1)]


def test_partition_overwrite_replaces_or_empties_target_partitions(spark, warehouse):
    original_df = warehouse.write(
        EVENTS, make_events_df(spark, (MON, 1), (TUE, 2), (WED, 3))
    )
    warehouse.publish(
        warehouse.stage(EVENTS, make_events_df(spark, (TUE, 20)), [TUE, WED])
    )
    updated_df = warehouse.read(EVENTS)
    assert values(updated_df) == [(MON, 1), (TUE, 20)]
    assert values(warehouse.read(EVENTS, [TUE])) == [(TUE, 20)]
    assert values(original_df, "n") == [1, 2, 3]
    assert set(original_df.inputFiles()) < set(updated_df.inputFiles())
    assert all("day=" in path for path in updated_df.inputFiles())

    warehouse.publish(warehouse.stage(EVENTS, make_events_df(spark), [MON]))
    assert values(warehouse.read(EVENTS)) == [(TUE, 20)]


def test_superseded_and_unpublished_folders_are_reported_as_unused(spark, warehouse):
    superseded_write = warehouse.stage(EVENTS, make_events_df(spark, (MON, 1)), [MON])
    warehouse.publish(superseded_write)
    warehouse.publish(
        warehouse.stage(EVENTS, make_events_df(spark, (MON, 2)), [MON, TUE])
    )
    unpublished_write = warehouse.stage(OTHERS, make_events_df(spark, (MON, 3)))
    append_records(Path(warehouse.root), OTHERS)
    uri_warehouse = Warehouse(spark, f"file:{warehouse.root}")
    assert uri_warehouse.unused_folders() == [
        f"{uri_warehouse.root}/{x.path}" for x in (superseded_write, unpublished_write)
    ]


def test_copied_warehouse_reads_from_new_location(spark, warehouse, tmp_path):
    warehouse.write(EVENTS, make_events_df(spark, (MON, 1)))
    copied_df = Warehouse(
        spark, str(shutil.copytree(warehouse.root, tmp_path / "copy"))
    ).read(EVENTS)
    assert values(copied_df) == [(MON, 1)] and all(
        "/copy/" in path for path in copied_df.inputFiles()
    )


def test_append_preserves_existing_rows_and_columns(spark, warehouse):
    extended_table = replace(EVENTS, columns={**EVENTS.columns, "note": "string"})
    warehouse.write(
        extended_table,
        make_events_df(spark, (MON, 1)).selectExpr("*", "'mine' AS note"),
    )
    warehouse.publish(warehouse.stage_append(EVENTS, make_events_df(spark, (MON, 2))))
    assert values(warehouse.read(EVENTS)) == [(MON, 1, "mine"), (MON, 2, None)]


def test_compaction_merges_small_folders_and_preserves_data_and_version(
    spark, warehouse
):
    original_files = warehouse.write(
        EVENTS, make_events_df(spark, (MON, -1), (TUE, -2))
    ).inputFiles()
    for n in range(3):
        warehouse.publish(
            warehouse.stage_append(EVENTS, make_events_df(spark, (WED, n)))
        )
    before = warehouse.snapshot()
    assert before.fragments(EVENTS) == 4
    assert compact_tables(warehouse, max_folders=3) == {"events": 2}
    assert compact_tables(warehouse, max_folders=3) == {}
    after = warehouse.snapshot()
    assert values(after.read(EVENTS)) == values(before.read(EVENTS))
    assert set(original_files) < set(after.read(EVENTS).inputFiles())
    assert after.version(EVENTS) == before.version(EVENTS)
    assert after.replaced_since(before, EVENTS) == set()


def test_emptied_partition_is_reported_as_replaced_after_folder_is_superseded(
    spark, warehouse
):
    warehouse.write(EVENTS, make_events_df(spark, (MON, 1), (TUE, 2), (WED, 3)))
    before = warehouse.snapshot()
    warehouse.publish(
        warehouse.stage(EVENTS, make_events_df(spark, (MON, 4)), [MON, TUE])
    )
    warehouse.publish(warehouse.stage(EVENTS, make_events_df(spark, (MON, 5)), [MON]))
    assert warehouse.snapshot().replaced_since(before, EVENTS) == {str(MON), str(TUE)}


def test_partition_overwrite_rejects_column_type_change(spark, warehouse):
    warehouse.write(EVENTS, make_events_df(spark, (MON, 1)))
    incompatible_table = replace(EVENTS, columns={"day": "date", "n": "string"})
    with pytest.raises(ValueError, match="replaced whole"):
        warehouse.publish(
            warehouse.stage(incompatible_table, make_events_df(spark, (TUE, 2)), [TUE])
        )


def test_external_table_is_read_in_place(spark, warehouse, tmp_path):
    append_records(tmp_path, EVENTS, {"day": MON, "n": 1}, {"day": TUE, "n": 2})
    warehouse.adopt(str(tmp_path), EVENTS)
    warehouse.publish(warehouse.stage(EVENTS, make_events_df(spark, (TUE, 20)), [TUE]))
    assert values(warehouse.read(EVENTS), "n") == [1, 20]
    assert values(spark.read.parquet(f"{tmp_path}/events.parquet"), "n") == [1, 2]


def test_publish_rejects_write_based_on_outdated_version(spark, warehouse):
    stale_write = warehouse.stage(EVENTS, make_events_df(spark, (MON, 1)))
    Warehouse(spark, warehouse.root).write(EVENTS, make_events_df(spark, (MON, 2)))
    with pytest.raises(ConcurrentWriteError):
        warehouse.publish(stale_write)
    assert values(warehouse.read(EVENTS), "n") == [2]


def test_publish_rejects_write_based_on_stale_snapshot(spark, warehouse):
    warehouse.write(EVENTS, make_events_df(spark, (MON, 1)))
    stale_snapshot = warehouse.snapshot()
    other_writer = Warehouse(spark, warehouse.root)
    other_writer.publish(
        other_writer.stage_append(EVENTS, make_events_df(spark, (MON, 2)))
    )
    with pytest.raises(ConcurrentWriteError):
        warehouse.publish(
            warehouse.stage(
                EVENTS, stale_snapshot.read(EVENTS), read_from=stale_snapshot
            )
        )
    assert values(warehouse.read(EVENTS), "n") == [1, 2]


def test_id_ranges_limit_partition_count_for_sparse_ids(spark, warehouse):
    table = Table("numbered", {"id": "bigint"}, ("id",), ID_RANGE)
    ids = [-(2**63), -1, 0, 2**20 - 1, 2**20, 2**62, 2**62 + 2**50, 2**63 - 1]
    ids_df = warehouse.write(
        table, make_df(spark, "id bigint", *((id_,) for id_ in ids))
    )
    assert values(ids_df) == [(id_,) for id_ in ids]
    range_starts = [-(2**63), -(2**20), 0, 2**20, 2**62, 2**63 - 2**51]
    assert collect_partition_values(ids_df, id_range_start("id")) == range_starts
    assert values(warehouse.read(table, [0, 2**62]), "id") == [0, 2**20 - 1, *ids[5:7]]


def test_new_warehouse_instance_reads_latest_commit(spark, warehouse):
    for offset in range(11):
        warehouse.publish(progress={"stream": offset})
        assert Warehouse(spark, warehouse.root).progress("stream") == offset


def test_scratch_cleanup_removes_only_tables_created_in_context(spark):
    def get_data_dir(df):
        return Path(urlparse(df.inputFiles()[0]).path).parent

    outer_dir = get_data_dir(materialize(spark.range(3), "outer"))
    with short_lived_scratch():
        (inner_dir,) = run_concurrently(
            spark, lambda: get_data_dir(materialize(spark.range(3), "inner"))
        )
        assert inner_dir.exists()
    assert outer_dir.exists() and not inner_dir.exists()
