"""Daily freshness, anomaly and reconciliation checks on the tables behind the dashboards."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, lit

from leadledger.marts.criterion import GAP_ROW
from leadledger.operators.joins import union_by_name
from leadledger.quality import alerts, monitors, reconcile
from leadledger.schemas import (
    AD_CAMPAIGN_DAILY,
    ATTRIBUTED_LEADS,
    CAMPAIGN_MART,
    CRITERION_MART,
    LEADS,
)
from leadledger.sources.warehouse import Snapshot


def check_health(
    snapshot: Snapshot, as_of: date, lookback_days: int = 31, max_lag_days: int = 1
) -> DataFrame:
    """Return one row per check of the published tables, with its ``findings`` count and ``passed``.

    A layer is stale, and a cabinet with past spend is silent, if it has no data within
    ``max_lag_days`` before ``as_of``. The marts are reconciled over all history. Spikes are
    reported within the same lag, and are measured against the last ``lookback_days``.
    """
    start = as_of - timedelta(days=lookback_days)
    cutoff = as_of - timedelta(days=max_lag_days)
    spend, attributed = (
        snapshot.read(table).filter(col(table.partition) <= as_of)
        for table in (AD_CAMPAIGN_DAILY, ATTRIBUTED_LEADS)
    )
    leads, campaign_mart, criterion_mart = map(
        snapshot.read, (LEADS, CAMPAIGN_MART, CRITERION_MART)
    )

    def is_stale(max_date_col: str) -> Column:
        return coalesce(col(max_date_col) < cutoff, lit(True))

    def is_new_alert(date_col: str) -> Column:
        return col("is_alert") & (col(date_col) >= cutoff)

    last_spend = spend.groupBy("cabinet_id").agg(F.max("stat_date").alias("max_date"))
    recent = attributed.filter(col("lead_date") >= start)
    is_recent_gap = (col("row_type") == GAP_ROW) & col("stat_date").between(
        start, as_of
    )
    gaps = criterion_mart.filter(is_recent_gap)
    checks = {
        "stale_spend": (
            monitors.summarize_spend_freshness(spend, as_of),
            is_stale("max_date"),
        ),
        "stale_leads": (
            monitors.summarize_lead_freshness(leads, as_of),
            is_stale("max_created_date"),
        ),
        "stale_audit": (
            monitors.summarize_attribution(attributed, as_of),
            is_stale("max_lead_date"),
        ),
        "silent_cabinets": (last_spend, is_stale("max_date")),
        "unresolved_share_jumps": (
            alerts.compute_unresolved_share(recent),
            is_new_alert("lead_date"),
        ),
        "cost_gap_jumps": (
            alerts.detect_cost_gap_spikes(gaps),
            is_new_alert("stat_date"),
        ),
        "mart_mismatches": (
            reconcile.diff_by_campaign_day(campaign_mart, criterion_mart),
            lit(True),
        ),
    }
    counts = union_by_name(
        df.agg(lit(name).alias("check_name"), count_if(is_finding).alias("findings"))
        for name, (df, is_finding) in checks.items()
    )
    return counts.withColumn("passed", col("findings") == 0)
