"""Tests for Spark catalog publishing, queried from a session without this library's views."""

from datetime import timedelta
from decimal import Decimal

import pytest

from leadledger.errors import ReconciliationError, UnknownTableError
from leadledger.plans.publishing import publish_to_catalog
from leadledger.schemas import CAMPAIGN_MART, CRITERION_MART
from tests.building import DAY, make_table_df, values

EARLIER = DAY - timedelta(days=40)
OBJECTS = ["campaign_mart", "criterion_report"]


def test_catalog_is_updated_only_when_marts_reconcile(spark, warehouse):
    def publish_costs(marts, costs):
        rows = [
            {"stat_date": day, "campaign_id": "1", "cost": cost}
            for day, cost in costs.items()
        ]
        warehouse.publish(
            *(
                warehouse.stage(mart, make_table_df(spark, mart, *rows), costs)
                for mart in marts
            )
        )
        publish_to_catalog(warehouse.snapshot(), "marketing", OBJECTS)

    publish_costs([CAMPAIGN_MART, CRITERION_MART], {EARLIER: 100, DAY: 1})
    reader_session = spark.newSession()
    view_sql = "SELECT year_month, cost_with_vat FROM marketing.criterion_report"
    reader_session.sql(f"CREATE VIEW marketing.mine AS {view_sql}")
    assert values(reader_session.table("marketing.mine"), "cost_with_vat") == [
        Decimal("1.22"),
        122,
    ]

    publish_costs([CAMPAIGN_MART, CRITERION_MART], {DAY: 50})
    publish_to_catalog(warehouse.snapshot(), "marketing", OBJECTS)
    with pytest.raises(ReconciliationError):
        publish_costs([CAMPAIGN_MART], {DAY: 7})
    assert values(reader_session.table("marketing.mine")) == [
        ("2026-05", 122),
        ("2026-07", 61),
    ]
    assert values(reader_session.table("marketing.campaign_mart"), "cost") == [50, 100]
    assert (
        dict(reader_session.table("marketing.campaign_mart").dtypes)
        == CAMPAIGN_MART.columns
    )


def test_publishing_unwritten_table_raises(warehouse):
    with pytest.raises(UnknownTableError, match="campaign_mart, criterion_mart"):
        publish_to_catalog(warehouse.snapshot(), "nothing", OBJECTS)
