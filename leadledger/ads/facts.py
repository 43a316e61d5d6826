"""Transform report files into rows for the three spend fact tables."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, lit, max_by, struct

from leadledger.ads.reports import (
    ReportKind,
    is_report_day,
    parse_raw_cells,
    typed_cell,
)
from leadledger.functions.aggregates import sums_or_zero
from leadledger.operators.merge import with_audit_timestamps
from leadledger.operators.ranking import first_per_key
from leadledger.schemas import CABINET_DAY, CAMPAIGN_DAY, MONEY_TOTAL


def build_fact_rows(
    files: DataFrame, kind: ReportKind, run_time: datetime
) -> DataFrame:
    """Build one fact row per key from report files of the given kind.

    Lines with identical labels are summed. When lines with different labels share a key, such as
    two names for one id, the version whose labels sort highest is kept.
    """
    versions = _aggregate_by_labels(files, kind)
    deduplicated = first_per_key(versions, kind.fact.key, [desc("raw_labels")])
    return kind.fact.conform(
        with_audit_timestamps(deduplicated, run_time, "created_at", "updated_at")
    )


def summarize_key_collisions(files: DataFrame, kind: ReportKind) -> DataFrame:
    """Summarize key collisions and the cost dropped by ``build_fact_rows`` per campaign-day."""
    key_stats = (
        _aggregate_by_labels(files, kind)
        .groupBy(*kind.fact.key)
        .agg(
            (count("*") - 1).alias("losers"),
            (F.sum("cost") - max_by("cost", "raw_labels")).alias("lost_cost"),
        )
    )
    return (
        key_stats.filter(col("losers") > 0)
        .groupBy(lit(kind.name).alias("report_kind"), *CAMPAIGN_DAY)
        .agg(
            count("*").alias("contested_keys"),
            F.sum("losers").alias("dropped_versions"),
            F.sum("lost_cost").cast(MONEY_TOTAL).alias("dropped_cost"),
        )
    )


def _aggregate_by_labels(files: DataFrame, kind: ReportKind) -> DataFrame:
    """Sum typed measures by labels, keeping the original label values in ``raw_labels``.

    Lines whose date differs from the file's are dropped: they belong to a slice that this fetch
    does not replace. Labels are nearly unique, so map-side aggregation would not help. Lines are
    shuffled once, by the fact key, which also colocates conflicting versions.
    """
    lines = parse_raw_cells(files, kind.columns).filter(is_report_day(col("stat_date")))
    columns_to_parse = [
        name for name in kind.columns if name in kind.measures or name == "placement"
    ]
    raw_ids = {name: f"raw_{name}" for name in kind.labels if name.endswith("_id")}
    typed = lines.withColumns(
        {
            "stat_date": col("report_date"),
            **{name: typed_cell(name) for name in (*columns_to_parse, *raw_ids)},
            **{raw_name: col(name) for name, raw_name in raw_ids.items()},
        }
    )
    totals = (
        typed.repartition(*kind.fact.key)
        .groupBy(*CABINET_DAY, *kind.labels, *raw_ids.values())
        .agg(*sums_or_zero(*kind.measures))
    )
    labels = (col(raw_ids.get(name, name)).alias(name) for name in kind.labels)
    return totals.withColumn("raw_labels", struct(*labels)).drop(*raw_ids.values())
