"""Summarize all landed report files, whether or not a load selects them."""

from pyspark.sql import DataFrame

from leadledger.ads.reports import filter_valid_files, parse_typed_rows, validate_files
from leadledger.functions.aggregates import sums_or_zero
from leadledger.operators.joins import union_by_name
from leadledger.schemas import SPEND_MEASURES


def summarize_landed_files(files: DataFrame) -> DataFrame:
    """Total the files, valid files, rows and measures per kind, cabinet and date across fetches.

    ``files`` must be deduplicated and is scanned twice.
    """
    report_key = ("report_kind", "cabinet_id", "report_date")
    file_counts = validate_files(files).selectExpr(
        *report_key, "1 AS files", "int(status = 'ok') AS ok_files"
    )
    lines = parse_typed_rows(filter_valid_files(files)).selectExpr(
        *report_key, "1 AS row_count", *SPEND_MEASURES
    )
    measures = ("files", "ok_files", "row_count", *SPEND_MEASURES)
    return (
        union_by_name([file_counts, lines])
        .groupBy(*report_key)
        .agg(*sums_or_zero(*measures))
    )
