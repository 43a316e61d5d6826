"""Tests for landing zone and relational sources. The database is embedded in the test JVM."""

import os
from dataclasses import replace
from datetime import date

import pytest
from pyspark.errors import PythonException, SparkRuntimeException

from leadledger.ads.inventory import summarize_landed_files
from leadledger.crm.extract import extract_changed_buys
from leadledger.schemas import (
    AD_REPORTS,
    Table,
)
from leadledger.sources.inputs import Inputs
from leadledger.sources.landing import read_landing
from tests.building import (
    DAY,
    NOON,
    RUN,
    make_table_df,
    lead,
    make_report_line,
    report,
    touch,
    values,
)

NUMBERS = Table("numbers", {"id": "bigint"})


def write_landing_file(landing_dir, filename, body):
    partition_dir = (
        landing_dir
        / f"report_kind=campaign/cabinet_id=a%2Fb%25%20%D1%8F/report_date={DAY}"
    )
    partition_dir.mkdir(parents=True, exist_ok=True)
    (partition_dir / filename).write_bytes(body.encode())


def test_landed_files_round_trip_and_empty_files_are_detected(spark, tmp_path):
    valid_report = report(
        1,
        "campaign",
        make_report_line(1, 10**6, name="Лето 🏠") + "\r",
        cabinet_id="a/b% я",
    )
    empty_report = {**valid_report, "file_id": 2, "body": ""}
    for file in (valid_report, empty_report):
        write_landing_file(
            tmp_path, f"{NOON:%Y%m%dT%H%M%S.%f}_{file['file_id']}.tsv", file["body"]
        )
    write_landing_file(tmp_path, "download.part", "unfinished")
    landed_df = read_landing(spark, str(tmp_path))
    assert values(landed_df) == values(
        make_table_df(spark, AD_REPORTS, valid_report, empty_report)
    )
    assert values(
        summarize_landed_files(landed_df), "files", "ok_files", "row_count", "cost"
    ) == [(2, 1, 1, 1)]


def test_partitions_outside_load_window_are_not_listed(spark, tmp_path):
    write_landing_file(tmp_path, f"{NOON:%Y%m%dT%H%M%S.%f}_1.tsv", "")
    # A synthetic filename with invalid UTF-8 makes any listing of this date partition fail.
    (partition_dir,) = tmp_path.glob("*/*/*")
    (partition_dir / os.fsdecode(b"\xff")).touch()
    inputs = Inputs(spark, "unused", landing=str(tmp_path))
    assert inputs.reports(replace(RUN, target_date=date(2026, 6, 30))).isEmpty()
    with pytest.raises(PythonException, match="UnicodeDecodeError"):
        inputs.reports(RUN)


def test_read_landing_raises_on_invalid_report_path(spark, tmp_path):
    write_landing_file(tmp_path, "report.tsv", "anything")
    with pytest.raises(SparkRuntimeException, match="not a landed report"):
        read_landing(spark, str(tmp_path)).collect()
