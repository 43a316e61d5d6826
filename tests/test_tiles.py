"""Tiling co-locates rows by date, bounds task size, and is used to build the criterion mart."""

from collections import Counter

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, spark_partition_id

from leadledger.marts import criterion
from leadledger.marts.campaign import build_control_totals
from leadledger.operators import tiles
from leadledger.schemas import AD_CRITERION_DAILY, ATTRIBUTED_LEADS, CAMPAIGN_MART
from tests.building import DAY, attributed, make_table_df, values


def make_criterion_fact_df(
    spark, num_rows: int, campaign_id_expr: str = "id % 1000", days: int = 1
) -> DataFrame:
    """Generate criterion fact rows, each with a unique criterion ID and one click."""
    column_exprs = {
        "stat_date": f"date_add(DATE '{DAY}', int(id % {days}))",
        "cabinet_id": "'cab'",
        "campaign_id": campaign_id_expr,
        "ad_group_id": "10",
        "ad_group_name": "concat('Group ', id)",
        "criterion_id": "id",
        "clicks": "1",
    }
    select_exprs = (
        f"{column_exprs.get(name, 'NULL')} AS {name}"
        for name in AD_CRITERION_DAILY.columns
    )
    return AD_CRITERION_DAILY.conform(spark.range(num_rows).selectExpr(*select_exprs))


@pytest.fixture
def campaign_mart(spark) -> DataFrame:
    common_fields = {
        "stat_date": DAY,
        "cabinet_id": "cab",
        "campaign_name": "Spring",
        "clicks": 5,
    }
    return make_table_df(
        spark, CAMPAIGN_MART, *({**common_fields, "campaign_id": x} for x in "12")
    )


def test_tiling_bounds_partition_size_and_colocates_dates(spark, monkeypatch):
    monkeypatch.setattr(tiles, "ROWS_PER_TILE", 20_000)
    fact_df = make_criterion_fact_df(spark, 400_000, "id % 9973", days=5)
    tile_plan = tiles.plan_tiles(fact_df, ["stat_date", "campaign_id"])
    tiled_df = tile_plan.gather(tile_plan.place(fact_df, ["criterion_id"]))
    partition_date_counts = (
        tiled_df.groupBy(spark_partition_id(), "stat_date").count().collect()
    )
    partition_sizes = Counter()
    for partition_id, _, row_count in partition_date_counts:
        partition_sizes[partition_id] += row_count
    assert partition_sizes.total() == 400_000 and max(partition_sizes.values()) < 25_000
    assert len(partition_date_counts) < tile_plan.count + 5


@pytest.mark.usefixtures("without_broadcasts")
def test_criterion_mart_uses_one_shuffle_and_one_sort(spark, campaign_mart, capsys):
    leads_df = make_table_df(spark, ATTRIBUTED_LEADS, attributed(1))
    criterion.build_criterion_mart(
        make_criterion_fact_df(spark, 1_000), leads_df, campaign_mart
    ).explain()
    plan = capsys.readouterr().out
    assert (plan.count("Exchange "), plan.count("Sort [")) == (1, 1)


def test_skewed_campaign_day_is_evenly_partitioned_with_correct_totals(
    spark, campaign_mart
):
    utm_tags = ("gid:10|phid:7", "gid:10", "")
    leads_df = make_table_df(
        spark, ATTRIBUTED_LEADS, *(attributed(1, all_utm_text=x) for x in utm_tags)
    )
    mart_df = criterion.build_criterion_mart(
        make_criterion_fact_df(spark, 80_000, "1"), leads_df, campaign_mart
    )
    result_df = mart_df.withColumn("task", spark_partition_id()).localCheckpoint()
    by_row_type = result_df.groupBy("campaign_id", "campaign_name", "row_type")
    assert values(
        by_row_type.agg(count("*"), F.sum("clicks"), F.max("ad_group_name"))
    ) == [
        ("1", "Campaign 1", "crm_leads_without_criterion", 1, 0, "Group 9999"),
        ("1", "Campaign 1", "crm_leads_without_group", 1, 0, criterion.NO_GROUP),
        ("1", "Spring", "cost_gap", 1, 5 - 80_000, criterion.SPEND_WITHOUT_DETAIL),
        ("1", "Spring", "crm_leads_without_criterion_spend", 1, 1, "Group 7"),
        ("1", "Spring", "other", 79_999, 79_999, "Group 9999"),
        ("2", "Spring", "cost_gap", 1, 5, criterion.SPEND_WITHOUT_DETAIL),
    ]
    balanced_partition_size = 80_000 / spark.sparkContext.defaultParallelism
    assert (
        max(values(result_df.groupBy("task").count(), "count"))
        < 1.2 * balanced_partition_size
    )


@pytest.mark.usefixtures("without_broadcasts")
def test_spend_aggregation_bounds_partition_size(
    spark, campaign_mart, configure, monkeypatch
):
    configure("spark.sql.shuffle.partitions", "2")
    monkeypatch.setattr(tiles, "ROWS_PER_TILE", 5_000)
    spend_df = criterion.aggregate_spend_by_criterion(
        make_criterion_fact_df(spark, 100_000, "1"), build_control_totals(campaign_mart)
    )
    partition_counts = (
        spend_df.groupBy(spark_partition_id(), "campaign_name").count().collect()
    )
    assert {row.campaign_name for row in partition_counts} == {"Spring"}
    partition_sizes = [row["count"] for row in partition_counts]
    assert sum(partition_sizes) == 100_000 and max(partition_sizes) < 6_000
