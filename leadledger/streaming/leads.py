"""Streaming updates to lead status and attribution from CRM changes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, struct
from pyspark.sql.streaming import DataStreamWriter

from leadledger.attribution.leads import resolve_campaigns
from leadledger.attribution.status import classify_leads
from leadledger.attribution.touches import (
    classify_touches,
    parse_tags,
    touch_ranking_columns,
)
from leadledger.crm.extract import LEAD_TIMESTAMP_COLUMNS, with_local_times
from leadledger.functions.utm import TAGS
from leadledger.operators.joins import union_by_name
from leadledger.operators.ranking import latest_per_key
from leadledger.rules import DEFAULT_RULES, Rules
from leadledger.schemas import ATTRIBUTED_LEADS, CRM_BUYS, ID_RANGE, LEADS, Table
from leadledger.sources.partitions import id_range_start, collect_partition_values
from leadledger.sources.warehouse import StagedWrite, Warehouse
from leadledger.streaming.batches import create_warehouse_writer

LIVE_LEADS = Table(
    "live_leads",
    {
        **LEADS.pick(
            "estate_buy_id",
            *LEAD_TIMESTAMP_COLUMNS,
            "status_name",
            "custom_status_name"
        ),
        **LEADS.pick("deal_id", "deal_sum"),
    },
    key=LEADS.key,
    partition=ID_RANGE,
)
NULL_KEY_CHANGES = Table("live_leads_null_keys", CRM_BUYS.columns)

LIVE_ATTRIBUTION = Table(
    "live_attribution",
    {
        "buy_id": "bigint",
        "touch_id": "bigint",
        **ATTRIBUTED_LEADS.pick(
            "lead_date", "campaign_id", "cabinet_id", "project_name"
        ),
        **ATTRIBUTED_LEADS.pick("status_norm", "is_target", "match_status"),
    },
    key=ATTRIBUTED_LEADS.key,
    partition=ID_RANGE,
)


def lead_upsert(
    warehouse: Warehouse, changes: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataStreamWriter:
    """Upsert the latest version of each lead into ``live_leads``, seeded from the stored leads.

    Stored and incoming rows are ranked together, so late and duplicate changes are safe. Changes
    with a null key are quarantined in ``live_leads_null_keys``.
    """
    if not warehouse.version(LIVE_LEADS):
        warehouse.publish(warehouse.stage(LIVE_LEADS, warehouse.read(LEADS)))

    def stage_batch(batch_df: DataFrame) -> list[StagedWrite]:
        incoming = LIVE_LEADS.conform(
            with_local_times(batch_df.dropna(subset=LEADS.key), rules)
        )
        id_ranges = collect_partition_values(incoming, id_range_start("estate_buy_id"))
        versions = union_by_name([warehouse.read(LIVE_LEADS, id_ranges), incoming])
        latest = latest_per_key(versions, LEADS.key, LEAD_TIMESTAMP_COLUMNS)
        staged = [warehouse.stage(LIVE_LEADS, latest, id_ranges)]
        null_key_changes = batch_df.filter(isnull("estate_buy_id"))
        if not null_key_changes.isEmpty():
            staged.append(warehouse.stage_append(NULL_KEY_CHANGES, null_key_changes))
        return staged

    return create_warehouse_writer(changes, warehouse, "lead_upsert", stage_batch)


def lead_attribution(
    warehouse: Warehouse,
    leads: DataFrame,
    touches: DataFrame,
    campaigns: DataFrame,
    project_map: DataFrame,
    rules: Rules = DEFAULT_RULES,
) -> DataStreamWriter:
    """Update ``live_attribution`` from the lead and touch streams.

    A stream-stream join would retain every touch indefinitely. Instead, the state holds two values
    per lead, its latest version and its best touch so far, which may arrive in either order. When
    either changes, the lead is re-attributed, or deleted if its best touch is no longer an ad.
    """
    version = struct(
        "date_modified", "buy_updated_at", "lead_date", "status_norm", "is_target"
    )
    touch = struct(*touch_ranking_columns(), *TAGS)
    events = [
        classify_leads(leads, rules).select("buy_id", version.alias("lead")),
        classify_touches(touches, rules).select(
            col("estate_buy_id").alias("buy_id"), touch.alias("touch")
        ),
    ]
    state = (
        union_by_name(events)
        .groupBy("buy_id")
        .agg(*(F.max(x).alias(x) for x in ("lead", "touch")))
    )

    def stage_batch(batch_df: DataFrame) -> list[StagedWrite]:
        updates = batch_df.dropna().select("buy_id", "lead.*", "touch.*")
        id_ranges = collect_partition_values(updates, id_range_start("buy_id"))
        unchanged = warehouse.read(LIVE_ATTRIBUTION, id_ranges).join(
            updates, "buy_id", "left_anti"
        )
        attributed = resolve_campaigns(
            parse_tags(updates, rules), campaigns, project_map
        )
        merged = union_by_name([unchanged, LIVE_ATTRIBUTION.conform(attributed)])
        return [warehouse.stage(LIVE_ATTRIBUTION, merged, id_ranges)]

    return create_warehouse_writer(state, warehouse, "lead_attribution", stage_batch)
