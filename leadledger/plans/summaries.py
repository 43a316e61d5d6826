"""Control totals that summarize warehouse tables after a job runs."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit

from leadledger.functions.aggregates import sums_or_zero
from leadledger.functions.numbers import null_to_zero
from leadledger.functions.times import month_start, timestamp_ntz_literal
from leadledger.operators.joins import union_with_table_name, compare_totals
from leadledger.runs import LoadRun
from leadledger.schemas import (
    CABINET_DAY,
    CAMPAIGNS,
    GROSS_MONEY_TOTAL,
    MONEY_TOTAL,
    SPEND_FACTS,
    SPEND_MEASURES,
    Table,
)
from leadledger.sources.warehouse import Warehouse


def summarize_tables(
    warehouse: Warehouse,
    tables: Sequence[Table],
    measures: Sequence[str],
    group_by: Sequence[str] = (),
    extra_counts: Sequence[Column] = (),
) -> DataFrame:
    """Return row counts, ``extra_counts`` and sums by table and group. Missing columns are null."""

    def summarize(table: Table) -> DataFrame:
        grouped = warehouse.read(table).groupBy(
            [name for name in group_by if name in table.columns]
        )
        sums = sums_or_zero(*(name for name in measures if name in table.columns))
        return grouped.agg(count("*").alias("row_count"), *extra_counts, *sums)

    return union_with_table_name({table.name: summarize(table) for table in tables})


def summarize_ad_load(warehouse: Warehouse, run: LoadRun) -> DataFrame:
    """Summarize the ad tables by cabinet and day, including the number of rows the run wrote."""
    loaded_count = count_if(
        col("updated_at") == timestamp_ntz_literal(run.run_time)
    ).alias("loaded_rows")
    tables = (*SPEND_FACTS, CAMPAIGNS)
    return summarize_tables(
        warehouse, tables, SPEND_MEASURES, ("cabinet_id", "stat_date"), [loaded_count]
    )


def summarize_by_month(dfs_by_name: Mapping[str, DataFrame]) -> DataFrame:
    """Return monthly row, click, cost and lead totals per table. Missing measures are null."""
    measure_types = {
        "clicks": "bigint",
        "cost": MONEY_TOTAL,
        "cost_with_vat": GROSS_MONEY_TOTAL,
        "total_leads": "bigint",
    }

    def summarize(df: DataFrame) -> DataFrame:
        month = month_start("stat_date" if "stat_date" in df.columns else "lead_date")
        sums = (
            (null_to_zero(F.sum(name)) if name in df.columns else lit(None))
            .cast(dtype)
            .alias(name)
            for name, dtype in measure_types.items()
        )
        return df.groupBy(month.alias("month_start")).agg(
            count("*").alias("row_count"), *sums
        )

    totals_df = union_with_table_name(
        {name: summarize(df) for name, df in dfs_by_name.items()}
    )
    return totals_df.withColumnRenamed("table_name", "object_name")


def compare_campaign_marts(before_df: DataFrame, after_df: DataFrame) -> DataFrame:
    """Compare cost, leads and target leads per cabinet-day between two campaign mart versions."""
    measure_aliases = {"cost": "cost", "total_leads": "leads", "lead": "target_leads"}
    sides = {"before": before_df, "after": after_df}
    totals_df = compare_totals(sides, CABINET_DAY, list(measure_aliases))
    output_columns = (
        null_to_zero(f"{side}_{measure}").alias(f"{alias}_{side}")
        for measure, alias in measure_aliases.items()
        for side in sides
    )
    return totals_df.select(*CABINET_DAY, *output_columns)
