"""Jobs minimize shuffles and storage size for large tables."""

import re
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from leadledger.ads.facts import build_fact_rows
from leadledger.ads.reports import CRITERION_REPORT
from leadledger.plans.refresh import mark_changed
from leadledger.schemas import AD_REPORTS
from tests.building import (
    NOON,
    make_table_df,
    make_report_line,
    report,
    make_df,
    values,
)
from tests.test_warehouse import EVENTS, MON, make_events_df


def test_report_lines_are_aggregated_and_ranked_in_one_shuffle(spark, capsys):
    dimensions = (10, "Group", 100, "flat", "MOBILE")
    lines = [
        make_report_line(7, 10**6, *dimensions),
        make_report_line(7, 2 * 10**6, *dimensions),
        make_report_line("07", 9, *dimensions),
    ]
    reports_df = make_table_df(spark, AD_REPORTS, report(1, "criterion", *lines))
    fact_df = build_fact_rows(reports_df, CRITERION_REPORT, NOON)
    fact_df.explain()
    assert capsys.readouterr().out.count("Exchange ") == 1
    assert values(fact_df, "campaign_id", "cost") == [(7, 3)]


def test_tables_are_written_with_zstd_compression(spark, warehouse):
    warehouse.write(EVENTS, make_events_df(spark, (MON, 1)))
    (parquet_path,) = Path(warehouse.root).rglob("*.parquet")
    assert pq.read_metadata(parquet_path).row_group(0).column(0).compression == "ZSTD"


def test_prepartitioned_rows_are_written_without_shuffle(spark, warehouse, plans_run):
    warehouse.publish(
        warehouse.stage(EVENTS, make_events_df(spark, (MON, 1)), is_gathered=True)
    )
    assert "Exchange" not in "".join(plans_run())
    assert values(warehouse.read(EVENTS, [MON])) == [(MON, 1)]


@pytest.mark.usefixtures("without_broadcasts")
def test_change_detection_sorts_by_hash_and_compares_all_columns(spark, capsys):
    # Hashing skips nulls, so (1, None) and (None, 1) collide.
    previous_df = make_df(spark, "a bigint, b bigint", (1, None), (2, 2))
    marked_df = mark_changed(
        make_df(spark, "a bigint, b bigint", (1, None), (None, 1), (2, 3)), previous_df
    )
    marked_df.explain()
    assert re.findall(r"Sort \[(\w+)", capsys.readouterr().out) == ["row_hash"] * 2
    assert values(marked_df) == [(None, 1, True), (1, None, False), (2, 3, True)]
