"""The dashboard reporting view and the metrics computed from it."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_count, col, grouping_id, lit

from leadledger.functions.aggregates import sums_or_zero
from leadledger.functions.numbers import ratio
from leadledger.functions.times import calendar_columns
from leadledger.operators.joins import union_by_name
from leadledger.rules import DEFAULT_RULES, Rules
from leadledger.schemas import (
    GROSS_MONEY,
    GROSS_MONEY_TOTAL,
    LEAD_MEASURES,
    MONEY_TOTAL,
)

VIEW_NAME = "criterion_report"

SUM_MEASURES = ("impressions", "clicks", "cost_with_vat", *LEAD_MEASURES)

# Numerator and denominator of each ratio. Ratios are computed from sums, never averaged.
RATIOS = {
    "ctr": ("clicks", "impressions"),
    "cpc": ("cost_with_vat", "clicks"),
    "target_share": ("target_leads", "total_leads"),
    "cpl": ("cost_with_vat", "total_leads"),
    "target_cpl": ("cost_with_vat", "target_leads"),
    "cpo": ("cost_with_vat", "deals"),
    "roas": ("revenue", "cost_with_vat"),
}

DRILL_PATH = ("cabinet_id", "campaign_id", "ad_group_id", "criterion_id")


def report_columns(rules: Rules = DEFAULT_RULES) -> list[str]:
    """Return SQL expressions for the report's derived columns. Cost with VAT is not rounded."""
    gross_cost_sql = (
        f"CAST(cost * {rules.vat_factor}BD AS {GROSS_MONEY}) AS cost_with_vat"
    )
    return [*calendar_columns("stat_date"), gross_cost_sql]


def report_rows(criterion_mart: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Add calendar columns and cost including VAT to the criterion mart."""
    return criterion_mart.selectExpr("*", *report_columns(rules))


def register_report_view(
    criterion_mart: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Register the report as the session-scoped temporary view ``criterion_report``."""
    report_rows(criterion_mart, rules).createOrReplaceTempView(VIEW_NAME)
    return criterion_mart.sparkSession.table(VIEW_NAME)


def compute_kpis(report: DataFrame, dimensions: Sequence[str]) -> DataFrame:
    """Compute the seven additive measures and seven ratios, grouped by ``dimensions``."""
    return _with_ratios(report.groupBy(*dimensions).agg(*sums_or_zero(*SUM_MEASURES)))


def build_drilldown(report: DataFrame, path: Sequence[str] = DRILL_PATH) -> DataFrame:
    """Compute the metrics at each ``depth`` of ``path``, where depth 0 is the grand total.

    A rollup duplicates each input row per level, so rows are pre-aggregated across days. It also
    returns no rows for empty input, so a dummy row is added to produce a grand total of 0.
    """
    leaf_totals = report.groupBy(*path).agg(
        *sums_or_zero(*SUM_MEASURES), lit(1).alias("leaves")
    )
    dummy_row = report.sparkSession.range(1).select()
    depth = len(path) - bit_count(grouping_id())
    grouped = union_by_name([leaf_totals, dummy_row]).rollup(*path)
    level_totals = grouped.agg(
        depth.alias("depth"), *sums_or_zero(*SUM_MEASURES, "leaves")
    )
    return _with_ratios(
        level_totals.filter("depth = 0 OR leaves > 0").select(
            "depth", *path, *SUM_MEASURES
        )
    )


def _with_ratios(totals: DataFrame) -> DataFrame:
    return totals.withColumns(
        {
            "cost_with_vat": col("cost_with_vat").cast(GROSS_MONEY_TOTAL),
            "revenue": col("revenue").cast(MONEY_TOTAL),
            **{name: ratio(*operands) for name, operands in RATIOS.items()},
        }
    )
