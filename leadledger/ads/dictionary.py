"""Maintain the campaign dictionary, attribution's lookup table of campaign names and cabinets."""

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, desc, lag, lead, row_number, struct

from leadledger.ads.reports import CAMPAIGN_REPORT, parse_raw_cells, typed_cell
from leadledger.operators.merge import patch_rows, with_audit_timestamps
from leadledger.operators.ranking import first_per_key
from leadledger.schemas import CAMPAIGNS

_ENTRY_COLUMNS = (
    "campaign_id",
    "campaign_name",
    "campaign_type AS ad_network_type",
    "cabinet_id",
)


def entries_from_reports(files: DataFrame) -> DataFrame:
    """Return one entry per campaign, taken from its first report line in the last loaded slice.

    Load order is defined as cabinet, then date.
    """
    lines = parse_raw_cells(files, CAMPAIGN_REPORT.labels)
    typed = lines.withColumn("campaign_id", typed_cell("campaign_id"))
    order = [desc("cabinet_id"), desc("report_date"), "file_id", "line_no"]
    return first_per_key(typed, CAMPAIGNS.key, order).selectExpr(*_ENTRY_COLUMNS)


def entries_from_spend(spend: DataFrame) -> DataFrame:
    """Return one entry per campaign, taken from its latest stored day of spend."""
    order = [desc("stat_date"), desc("cabinet_id")]
    return first_per_key(spend, CAMPAIGNS.key, order).selectExpr(*_ENTRY_COLUMNS)


def upsert_campaign_dictionary(
    campaigns: DataFrame, entries: DataFrame, run_time: datetime
) -> DataFrame:
    """Upsert entries into the campaign dictionary. Nulls never overwrite stored values."""
    return patch_rows(
        campaigns, with_audit_timestamps(entries, run_time, "updated_at"), CAMPAIGNS.key
    )


def build_campaign_history(spend: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each campaign's name and cabinet.

    The dictionary keeps only the latest version. ``valid_to`` is exclusive, and null for the
    current version. Window partitions are bounded at one row per day for each campaign.
    """
    named_spend = spend.filter(col("campaign_name").isNotNull())
    daily = first_per_key(
        named_spend, ["campaign_id", "stat_date"], [desc("cabinet_id")]
    )
    campaign_window = Window.partitionBy("campaign_id").orderBy("stat_date")
    tracked_attributes = struct("campaign_name", "cabinet_id")
    is_change = ~tracked_attributes.eqNullSafe(
        lag(tracked_attributes).over(campaign_window)
    )
    return (
        daily.withColumn("is_change", is_change)
        .filter("is_change")
        .select(
            "campaign_id",
            row_number().over(campaign_window).alias("version_no"),
            "campaign_name",
            "cabinet_id",
            col("stat_date").alias("valid_from"),
            lead("stat_date").over(campaign_window).alias("valid_to"),
        )
    )
