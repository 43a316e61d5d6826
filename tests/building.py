"""Test data builders. All names, phone numbers, tags and reports in the tests are synthetic."""

import re
from collections.abc import Iterable, Mapping
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path
from typing import Any
from zoneinfo import ZoneInfo

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from leadledger.attribution.leads import CABINET_ONLY, MATCHED
from leadledger.rules import DEFAULT_RULES, NO_CAMPAIGN
from leadledger.runs import DEFAULT_RUN
from leadledger.schemas import MONEY, TIMESTAMP_NTZ, Table

RUN = DEFAULT_RUN
DAY = date(2026, 7, 2)
NOON = datetime(2026, 7, 2, 12)

Record = dict[str, Any]

_ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    TIMESTAMP_NTZ: pa.timestamp("us"),
    MONEY: pa.decimal128(20, 6),
}

_CAMPAIGN_HEADER = (
    "Date\tCampaignId\tCampaignName\tCampaignType\tImpressions\tClicks\tCost"
)
HEADER = {
    "campaign": _CAMPAIGN_HEADER,
    "placement": f"{_CAMPAIGN_HEADER}\tPlacement",
    "criterion": f"{_CAMPAIGN_HEADER}\tAdGroupId\tAdGroupName\tCriterionId\tCriterion\tDevice",
}
_DETAIL_CELLS = {
    "campaign": (),
    "placement": ("site.example",),
    "criterion": (10, "Group", 100, "flat", "MOBILE"),
}


def _to_arrow_table(table: Table, records: Iterable[Record]) -> pa.Table:
    schema = pa.schema(
        {name: _ARROW_TYPES[dtype] for name, dtype in table.columns.items()}
    )

    def coerce_value(name: str, value: Any) -> Any:
        is_money = table.columns[name] == MONEY and value is not None
        return Decimal(str(value)) if is_money else value

    return pa.Table.from_pylist(
        [{k: coerce_value(k, v) for k, v in r.items()} for r in records], schema
    )


def make_table_df(spark: SparkSession, table: Table, *records: Record) -> DataFrame:
    """Build a DataFrame with the table's schema. Columns missing from a record are null."""
    if not records:
        return spark.createDataFrame(_to_arrow_table(table, [{}]), table.ddl).limit(0)
    return spark.createDataFrame(_to_arrow_table(table, records), table.ddl)


def make_df(spark: SparkSession, schema_ddl: str, *rows: tuple) -> DataFrame:
    """Rows with columns given like "id bigint, name string"."""
    table = Table("tuples", dict(column.split() for column in schema_ddl.split(", ")))
    return make_table_df(spark, table, *(dict(zip(table.columns, row)) for row in rows))


def append_records(data_dir: Path, table: Table, *records: Record) -> None:
    """Append the records to a Parquet table under ``data_dir`` as one new part file."""
    table_dir = data_dir / f"{table.name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    part_number = len(list(table_dir.iterdir()))
    pq.write_table(
        _to_arrow_table(table, records), table_dir / f"part-{part_number}.parquet"
    )


def values(df: DataFrame, *columns: str) -> list:
    """Collect rows sorted nulls first, as tuples or as scalars if one column is given."""
    rows = df.selectExpr(*columns).collect() if columns else df.collect()
    sorted_rows = sorted(
        map(tuple, rows), key=lambda row: [(x is not None, x) for x in row]
    )
    return [row[0] for row in sorted_rows] if len(columns) == 1 else sorted_rows


def collect_by_key(df: DataFrame, key: str, *columns: str) -> Mapping:
    """Collect rows into a mapping from a unique key to one column's value or a tuple of several."""
    rows = df.selectExpr(key, *columns).collect()
    mapping = {row[0]: row[1] if len(columns) == 1 else tuple(row[1:]) for row in rows}
    assert len(mapping) == len(rows), f"{key} is not unique"
    return mapping


def to_crm_epoch(local_time: datetime) -> int:
    """Convert a wall-clock time in the CRM's time zone to the epoch seconds it exports."""
    return int(
        local_time.replace(tzinfo=ZoneInfo(DEFAULT_RULES.crm_time_zone)).timestamp()
    )


def lead(buy_id: int | None, status: str | None = "Новая", **more: Any) -> Record:
    return {"estate_buy_id": buy_id, "created_at": NOON, "status_name": status, **more}


def touch(
    touch_id: int | None, buy_id: int | None, content: str | None = None, **more
) -> Record:
    """Build a touch record with paid-traffic UTM tags, which ``more`` can override."""
    utm_tags = {"utm_source": "yandex", "utm_medium": "cpc", "utm_content": content}
    return {
        "id": touch_id,
        "estate_buy_id": buy_id,
        "date_added": NOON,
        **utm_tags,
        **more,
    }


def attributed(campaign_id: int | None, status: str = "Новая", **more: Any) -> Record:
    """Build an audit table record, parsing the ad group ID from ``all_utm_text``."""
    group_match = re.search(r"gid:(\d+)", more.get("all_utm_text", ""))
    return {
        "lead_date": DAY,
        "campaign_id": campaign_id,
        "campaign_name": (
            NO_CAMPAIGN if campaign_id is None else f"Campaign {campaign_id}"
        ),
        "match_status": CABINET_ONLY if campaign_id is None else MATCHED,
        "cabinet_id": "cab",
        "cabinet_name": "Cab",
        "status_human": status,
        "status_norm": status.lower(),
        "is_target": int(status.lower() in DEFAULT_RULES.target_statuses),
        "deal_sum": 0,
        "all_utm_text": "",
        "parsed_ad_group_id": group_match and int(group_match[1]),
        **more,
    }


def make_spend_record(campaign_id: int, cost: Any, **more: Any) -> Record:
    key = {"stat_date": DAY, "cabinet_id": "cab", "campaign_id": campaign_id}
    name = f"Campaign {campaign_id}"
    return {
        **key,
        "campaign_name": name,
        "impressions": 100,
        "clicks": 10,
        "cost": cost,
        **more,
    }


def make_criterion_record(
    campaign_id: int, group_id: int, criterion_id: int, cost: Any, **more: Any
) -> Record:
    ids = {"ad_group_id": group_id, "criterion_id": criterion_id, "device": "MOBILE"}
    names = {
        "ad_group_name": f"Group {group_id}",
        "criterion": f"Keyword {criterion_id}",
    }
    return make_spend_record(campaign_id, cost, **{**ids, **names, **more})


def make_campaign_record(campaign_id: int, cabinet_id: str | None = "cab") -> Record:
    name = f"Campaign {campaign_id}"
    return {"campaign_id": campaign_id, "campaign_name": name, "cabinet_id": cabinet_id}


def project(key: str | None, cabinet_id: str | None = "cab", **more: Any) -> Record:
    return {
        "project_key": key,
        "project_name": f"Project {key}",
        "cabinet_id": cabinet_id,
        **more,
    }


def make_report_line(
    campaign_id: Any, cost: Any, *cells: Any, day: Any = DAY, name: str = "Spring"
) -> str:
    """Build a TSV report line with 100 impressions and 10 clicks. The cost is in micros."""
    return "\t".join(map(str, (day, campaign_id, name, "TEXT", 100, 10, cost, *cells)))


def report(file_id: int, kind: str, *lines: str, **more: Any) -> Record:
    """Build a report file record with a well-formed body, which ``more`` can override."""
    body = "\n".join(
        ['"A title"', HEADER[kind], *lines, f"Total rows: {len(lines)}", ""]
    )
    metadata = {"cabinet_id": "cab", "report_date": DAY, "fetched_at": NOON}
    return {"file_id": file_id, "report_kind": kind, **metadata, "body": body, **more}


def make_fetch_records(
    first_file_id: int, cost: int | None, **more: Any
) -> list[Record]:
    """Build a fetch's three reports for campaign 1. Cost is in whole units; None gives no rows."""
    day = more.get("report_date", DAY)
    return [
        report(
            first_file_id + i,
            kind,
            *([make_report_line(1, cost * 10**6, *cells, day=day)] if cost else []),
            **more,
        )
        for i, (kind, cells) in enumerate(_DETAIL_CELLS.items())
    ]
