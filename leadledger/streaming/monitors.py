"""Running totals for intraday monitoring.

Neither job sets a watermark: CRM rows can arrive days late and must not be dropped.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, isnotnull, to_date
from pyspark.sql.streaming import DataStreamWriter

from leadledger.attribution.leads import resolve_campaigns
from leadledger.attribution.status import classify_leads, is_reportable
from leadledger.attribution.touches import (
    select_best_touches,
    parse_tags,
    extract_campaign_ids,
)
from leadledger.functions.aggregates import maxima, sums_or_zero
from leadledger.functions.numbers import ratio, total_with_vat
from leadledger.functions.times import hour_start
from leadledger.operators.joins import union_by_name
from leadledger.rules import DEFAULT_RULES, Rules
from leadledger.schemas import (
    CABINET_DAY,
    GROSS_MONEY_TOTAL,
    ID_RANGE,
    TIMESTAMP_NTZ,
    Table,
)
from leadledger.sources.partitions import id_range_start, collect_partition_values
from leadledger.sources.warehouse import StagedWrite, Warehouse
from leadledger.streaming.batches import create_warehouse_writer

LIVE_CABINET_TOTALS = Table(
    "live_cabinet_totals",
    {
        "stat_date": "date",
        "cabinet_id": "string",
        "clicks": "bigint",
        "cost_with_vat": GROSS_MONEY_TOTAL,
        "total_leads": "bigint",
        "target_leads": "bigint",
        "cpl": "double",
    },
    key=CABINET_DAY,
    partition="stat_date",
)
LEAD_CABINETS = Table(
    "live_lead_cabinets",
    {"buy_id": "bigint", "cabinet_id": "string"},
    key=("buy_id",),
    partition=ID_RANGE,
)
HOURLY_TAGGING = Table(
    "hourly_tagging",
    {
        "hour_start": TIMESTAMP_NTZ,
        "touches": "bigint",
        "ad_touches": "bigint",
        "untagged_touches": "bigint",
        "touch_date": "date",
    },
    key=("hour_start",),
    partition="touch_date",
)
TAGGING_BY_TOUCH = Table(
    "tagging_by_touch",
    {
        **HOURLY_TAGGING.pick("touch_date", "hour_start"),
        "id": "bigint",
        "is_ad": "boolean",
        "is_tagged": "boolean",
    },
    key=("hour_start", "id"),
    partition="touch_date",
)


def cabinet_totals(
    warehouse: Warehouse,
    spend: DataFrame,
    leads: DataFrame,
    touches: DataFrame,
    campaigns: DataFrame,
    project_map: DataFrame,
    rules: Rules = DEFAULT_RULES,
) -> DataStreamWriter:
    """Update ``live_cabinet_totals`` from streams of new spend rows and new leads.

    The other inputs are static, so the lead-to-cabinet lookup is built once at startup. Each batch
    reads only the id ranges it needs from the lookup and increments the totals for its dates.
    """
    best_touches = parse_tags(select_best_touches(touches, rules), rules)
    resolved = resolve_campaigns(
        best_touches, campaigns, project_map, extract_campaign_ids(touches)
    )
    warehouse.publish(
        warehouse.stage(
            LEAD_CABINETS, resolved.withColumnRenamed("estate_buy_id", "buy_id")
        )
    )
    reportable_leads = classify_leads(leads, rules).filter(is_reportable(rules))
    events = [
        spend.select(*CABINET_DAY, "clicks", "cost"),
        reportable_leads.selectExpr(
            "buy_id",
            "lead_date AS stat_date",
            "1 AS total_leads",
            "is_target AS target_leads",
        ),
    ]

    def stage_batch(batch_df: DataFrame) -> list[StagedWrite]:
        is_lead = isnotnull("total_leads")
        cabinets = warehouse.read(
            LEAD_CABINETS, collect_partition_values(batch_df, id_range_start("buy_id"))
        )
        ad_leads = batch_df.filter(is_lead).drop("cabinet_id").join(cabinets, "buy_id")
        gross_cost = total_with_vat(col("cost"), rules.vat_factor)
        ad_spend = batch_df.filter(~is_lead).withColumn("cost_with_vat", gross_cost)
        dates = collect_partition_values(batch_df, "stat_date")
        totals = (
            union_by_name(
                [warehouse.read(LIVE_CABINET_TOTALS, dates), ad_spend, ad_leads]
            )
            .groupBy(*CABINET_DAY)
            .agg(
                *sums_or_zero("clicks", "cost_with_vat", "total_leads", "target_leads")
            )
            .withColumn("cpl", ratio("cost_with_vat", "total_leads"))
        )
        return [warehouse.stage(LIVE_CABINET_TOTALS, totals, dates)]

    return create_warehouse_writer(
        union_by_name(events), warehouse, "cabinet_totals", stage_batch
    )


def tagging_monitor(
    warehouse: Warehouse, touches: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataStreamWriter:
    """Update ``hourly_tagging`` with hourly counts of ad touches that lack a campaign id.

    A touch can have many duplicates and versions, and a later version may supply the id. Per-touch
    state is stored in ``tagging_by_touch`` and re-aggregated for the dates in each batch.
    Streaming deduplication would shuffle all copies of a touch to one task; this pre-aggregates.
    """
    is_ad = col("is_candidate")
    flagged_touches = parse_tags(
        touches.dropna(subset=["id", "date_added"]), rules
    ).withColumns(
        {
            "touch_date": to_date("date_added"),
            "hour_start": hour_start("date_added"),
            "is_ad": is_ad,
            "is_tagged": is_ad & isnotnull("parsed_campaign_id"),
        }
    )

    def stage_batch(batch_df: DataFrame) -> list[StagedWrite]:
        dates = collect_partition_values(batch_df, "touch_date")
        hour_key = ("touch_date", "hour_start")
        versions = union_by_name([warehouse.read(TAGGING_BY_TOUCH, dates), batch_df])
        merged = versions.groupBy(*hour_key, "id").agg(*maxima("is_ad", "is_tagged"))
        staged_touches = warehouse.stage(TAGGING_BY_TOUCH, merged, dates)
        hourly_counts = (
            warehouse.read_staged(staged_touches)
            .groupBy(*hour_key)
            .agg(
                count("*").alias("touches"),
                count_if("is_ad").alias("ad_touches"),
                count_if(col("is_ad") & ~col("is_tagged")).alias("untagged_touches"),
            )
        )
        return [staged_touches, warehouse.stage(HOURLY_TAGGING, hourly_counts, dates)]

    stream = TAGGING_BY_TOUCH.conform(flagged_touches)
    return create_warehouse_writer(stream, warehouse, "tagging_monitor", stage_batch)
