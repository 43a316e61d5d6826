"""Parse the ad platform's TSV reports.

The input has one row per delivered file with the full text in ``body``. A CSV reader is unsuitable:
title lines precede the header, columns vary between files, quotes are literal characters, and
empty reports must be distinguished from malformed ones. Each file is therefore validated within
its own row, without a shuffle, before being exploded into lines.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_position,
    array_remove,
    call_function,
    coalesce,
    col,
    exists,
    lit,
    octet_length,
    posexplode_outer,
    regexp_extract,
    replace,
    rtrim,
    size,
    split,
    substring_index,
    transform,
    when,
)

from leadledger.functions.numbers import from_millionths, report_number
from leadledger.functions.text import null_to_empty, strip_white_space
from leadledger.operators.joins import broadcast_join
from leadledger.operators.sizes import repartition_small_input
from leadledger.schemas import (
    AD_CAMPAIGN_DAILY,
    AD_CRITERION_DAILY,
    AD_PLACEMENT_DAILY,
    SPEND_MEASURES,
    Table,
)
from leadledger.sources.scratch import materialize

# Maps each column name to its header in the platform's reports.
HEADERS = {
    "stat_date": "Date",
    "campaign_id": "CampaignId",
    "campaign_name": "CampaignName",
    "campaign_type": "CampaignType",
    "placement": "Placement",
    "ad_group_id": "AdGroupId",
    "ad_group_name": "AdGroupName",
    "criterion_id": "CriterionId",
    "criterion": "Criterion",
    "device": "Device",
    "impressions": "Impressions",
    "clicks": "Clicks",
    "cost": "Cost",
    "bounces": "Bounces",
}

# Prefixes of a report's title and footer lines.
METADATA_LINE_PREFIXES = ("Total rows", "Report name", "Report type", "Date range")

FILE_COLUMNS = ("file_id", "cabinet_id", "report_kind", "report_date", "fetched_at")


@dataclass(frozen=True)
class ReportKind:
    """A report grain, defined by its target fact table, label (dimension) columns and measures."""

    name: str
    fact: Table
    labels: tuple[str, ...]
    measures: tuple[str, ...] = SPEND_MEASURES

    @property
    def columns(self) -> tuple[str, ...]:
        """All columns parsed from a data line."""
        return ("stat_date", *self.labels, *self.measures)

    @property
    def required_headers(self) -> list[str]:
        """Header names required for a file to pass validation. Bounces are optional."""
        return [HEADERS[name] for name in ("stat_date", *self.labels, *SPEND_MEASURES)]


CAMPAIGN_REPORT = ReportKind(
    "campaign", AD_CAMPAIGN_DAILY, ("campaign_id", "campaign_name", "campaign_type")
)
PLACEMENT_REPORT = ReportKind(
    "placement",
    AD_PLACEMENT_DAILY,
    (*CAMPAIGN_REPORT.labels, "placement"),
    (*SPEND_MEASURES, "bounces"),
)
CRITERION_REPORT = ReportKind(
    "criterion",
    AD_CRITERION_DAILY,
    (
        *CAMPAIGN_REPORT.labels,
        "ad_group_id",
        "ad_group_name",
        "criterion_id",
        "criterion",
        "device",
    ),
)
REPORT_KINDS = (CAMPAIGN_REPORT, PLACEMENT_REPORT, CRITERION_REPORT)

# A content line is neither blank nor metadata. LF is the only line terminator.
_CONTENT_LOOKAHEAD = (
    rf"(?!{'|'.join(METADATA_LINE_PREFIXES)})(?=.*?\P{{IsWhite_Space}})"
)
_CONTENT_LINE_PATTERN = rf"\A(?s){_CONTENT_LOOKAHEAD}"
_HAS_CONTENT_PATTERN = rf"(?md)^{_CONTENT_LOOKAHEAD}"
_HEADER_LINE_PATTERN = rf"{_HAS_CONTENT_PATTERN}[^\t\n]*+\t.*"
_ISO_DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def distinct_files(reports: DataFrame) -> DataFrame:
    """Deduplicate report files by ``file_id``.

    Deliveries with the same id are identical, so duplicates are detected by id alone and only the
    bodies of duplicated files are shuffled.
    """
    key = ["file_id"]
    duplicate_ids = materialize(
        reports.groupBy(key).count().filter("count > 1").select(key), "repeats"
    )
    unique_files, duplicate_files = (
        broadcast_join(reports, duplicate_ids, key, key, how)
        for how in ("left_anti", "left_semi")
    )
    deduplicated = materialize(duplicate_files.dropDuplicates(key), "repeated-files")
    return unique_files.unionByName(deduplicated).select(reports.columns)


def validate_files(files: DataFrame) -> DataFrame:
    """Add each file's ``header`` line ('' if missing) and validation ``status``.

    The status is 'no_body', 'no_header', 'missing_columns' or 'ok'. A report with no well-formed
    data lines is a valid zero-spend day, regardless of the columns in its header.
    """
    return _with_header(files).withColumn("status", _file_status_expr())


def filter_valid_files(files: DataFrame) -> DataFrame:
    """Return the files whose status is 'ok'."""
    return validate_files(files).filter("status = 'ok'").drop("header", "status")


def get_file_status(reports: DataFrame) -> DataFrame:
    """Return each file's status and counts of data lines with correct and wrong field counts."""
    width_matches = transform(_data_lines(), _matches_header_width)
    validated = validate_files(repartition_small_input(reports)).withColumn(
        "fits", width_matches
    )
    good_rows = size(array_remove("fits", False)).cast("bigint")
    bad_rows = size(array_remove("fits", True)).cast("bigint")
    with_counts = validated.withColumns({"good_rows": good_rows, "bad_rows": bad_rows})
    return with_counts.select(
        *FILE_COLUMNS, "status", "good_rows", "bad_rows"
    ).distinct()


def parse_raw_cells(
    files: DataFrame, columns: Sequence[str] = tuple(HEADERS)
) -> DataFrame:
    """Parse each data line whose field count matches the header into a row of strings.

    Cells are resolved by header name. Duplicate headers use the first match, and missing headers
    yield null. ``files`` must be valid and should be deduplicated.
    """
    index_exprs = (
        f"int(array_position(names, '{HEADERS[name]}')) - 1 AS {name}"
        for name in columns
    )
    with_metadata = _with_header(files).withColumns(_header_metadata_columns())
    lines = _explode_lines(with_metadata.selectExpr("*", *index_exprs), _lines())
    valid_lines = lines.filter(_is_data_line() & _has_expected_width())
    cell_exprs = (f"get(cells, {name}) AS {name}" for name in columns)
    cells = valid_lines.withColumn("cells", _split_cells(col("line")))
    return cells.selectExpr(FILE_COLUMNS[0], "line_no", *FILE_COLUMNS[1:], *cell_exprs)


@cache
def typed_cell(name: str) -> Column:
    """Return an expression that converts the raw column ``name`` to its stored value."""
    cell = col(name)
    if name == "stat_date":
        return when(cell.rlike(_ISO_DATE_PATTERN), cell.try_cast("date"))
    if name == "placement":
        return strip_white_space(cell)
    if name == "cost":
        return from_millionths(report_number(cell))
    if name.endswith("_id") or name in PLACEMENT_REPORT.measures:
        return report_number(cell)
    return cell


def parse_typed_rows(files: DataFrame) -> DataFrame:
    """Convert ``parse_raw_cells`` rows to typed values. Columns of other report kinds are null."""
    typed_columns = {name: typed_cell(name) for name in HEADERS}
    for kind in (PLACEMENT_REPORT, CRITERION_REPORT):
        for name in set(kind.columns) - set(CAMPAIGN_REPORT.columns):
            typed_columns[name] = when(_is_kind(kind), typed_columns[name])
    return parse_raw_cells(files).withColumns(typed_columns)


def is_report_day(date_cell: Column) -> Column:
    """Check whether a raw Date cell matches the file's ``report_date``."""
    return date_cell == col("report_date").cast("string")


def get_rejected_records(reports: DataFrame) -> DataFrame:
    """Return invalid files (as line 0) and lines with the wrong field count or date."""
    is_ok = col("status") == "ok"
    date_position = array_position("names", HEADERS["stat_date"]).cast("int")
    validated = validate_files(repartition_small_input(reports))
    with_metadata = validated.withColumns(_header_metadata_columns()).withColumn(
        "date_at", date_position
    )
    # Extracting a single cell is much cheaper than splitting every line.
    text = _strip_trailing_cr(col("line"))
    tab = lit("\t")
    prefix_through_date = call_function("substring_index", text, tab, "date_at")
    date_cell = substring_index(prefix_through_date, "\t", -1)
    reason = (
        when(~is_ok, col("status"))
        .when(~_is_data_line(), None)
        .when(~_has_expected_width(), "wrong_width")
        .when(~is_report_day(date_cell), "bad_date")
    )
    records = _explode_lines(with_metadata, when(is_ok, _lines())).select(
        "file_id",
        coalesce("line_no", lit(0)).alias("line_no"),
        "cabinet_id",
        "report_kind",
        "report_date",
        text.alias("line"),
        reason.alias("reason"),
    )
    return records.filter(col("reason").isNotNull()).distinct()


def _with_header(files: DataFrame) -> DataFrame:
    return files.withColumn(
        "header", regexp_extract(null_to_empty("body"), _HEADER_LINE_PATTERN, 0)
    )


@cache
def _file_status_expr() -> Column:
    required = lit(CAMPAIGN_REPORT.required_headers)
    for kind in (PLACEMENT_REPORT, CRITERION_REPORT):
        required = when(_is_kind(kind), lit(kind.required_headers)).otherwise(required)
    has_missing_columns = size(array_except(required, _split_cells(col("header")))) > 0
    headerless_status = when(
        col("body").rlike(_HAS_CONTENT_PATTERN), "no_header"
    ).otherwise("ok")
    return (
        when(null_to_empty("body") == "", "no_body")
        .when(col("header") == "", headerless_status)
        .when(
            has_missing_columns & exists(_data_lines(), _matches_header_width),
            "missing_columns",
        )
        .otherwise("ok")
    )


def _is_kind(kind: ReportKind) -> Column:
    return col("report_kind") == kind.name


def _lines() -> Column:
    return split("body", "\n")


def _strip_trailing_cr(line: Column) -> Column:
    # Trim conditionally: rtrim decodes the whole line, and few lines end in CR.
    return when(line.endswith("\r"), rtrim(line, lit("\r"))).otherwise(line)


def _split_cells(line: Column) -> Column:
    return split(_strip_trailing_cr(line), "\t")


def _count_tabs(line: Column) -> Column:
    return octet_length(line) - octet_length(replace(line, lit("\t")))


def _matches_header_width(line: Column) -> Column:
    return _count_tabs(line) == _count_tabs(col("header"))


def _header_line_number() -> Column:
    return array_position(_lines(), col("header")).cast("int")


def _data_lines() -> Column:
    """Return a file's data lines as an array, which is empty if there is no header."""
    lines_after_header = F.slice(_lines(), _header_line_number() + 1, size(_lines()))
    content_lines = F.filter(
        lines_after_header, lambda line: line.rlike(_CONTENT_LINE_PATTERN)
    )
    return when(col("header") != "", content_lines).otherwise(array())


@cache
def _header_metadata_columns() -> dict[str, Column]:
    """Return header metadata expressions for line parsing, to be evaluated once per file."""
    header = col("header")
    return {
        "names": _split_cells(header),
        "header_no": _header_line_number(),
        "header_tabs": _count_tabs(header),
    }


def _explode_lines(files: DataFrame, lines: Column) -> DataFrame:
    """Explode files into lines numbered from 1. A file with no lines yields one null line."""
    exploded = files.select("*", posexplode_outer(lines).alias("line_no", "line"))
    return exploded.withColumn("line_no", col("line_no") + 1)


def _is_data_line() -> Column:
    return (col("line_no") > col("header_no")) & col("line").rlike(
        _CONTENT_LINE_PATTERN
    )


def _has_expected_width() -> Column:
    return _count_tabs(col("line")) == col("header_tabs")
