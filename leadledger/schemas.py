"""Schemas, keys and partitioning of the source and warehouse tables."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame

MONEY = "decimal(20,6)"
MONEY_TOTAL = "decimal(30,6)"
GROSS_MONEY = "decimal(24,8)"
GROSS_MONEY_TOTAL = "decimal(34,8)"
TIMESTAMP_NTZ = "timestamp_ntz"

# Partition column for tables range-partitioned by key. It exists only in directory names.
ID_RANGE = "id_range"


@dataclass(frozen=True)
class Table:
    """A table definition: name, ordered column types, key and partition column."""

    name: str
    columns: Mapping[str, str]
    key: tuple[str, ...] = ()
    partition: str | None = None

    @classmethod
    def like(cls, name: str, df: DataFrame, partition: str | None = None) -> "Table":
        """Define a table with the schema of ``df``, for audit findings and other side outputs."""
        return cls(name, dict(df.dtypes), partition=partition)

    @property
    def ddl(self) -> str:
        """The schema as a DDL string for Spark readers."""
        return ", ".join(f"`{name}` {dtype}" for name, dtype in self.columns.items())

    def pick(self, *names: str) -> dict[str, str]:
        """Return a name-to-type mapping for the requested columns, in the order given."""
        return {name: self.columns[name] for name in names}

    def conform(self, df: DataFrame) -> DataFrame:
        """Select the declared columns from ``df`` in order, cast to their declared types."""
        return df.selectExpr(
            *(
                f"CAST(`{name}` AS {dtype}) AS `{name}`"
                for name, dtype in self.columns.items()
            )
        )


def _text(*names: str) -> dict[str, str]:
    return dict.fromkeys(names, "string")


CABINET_DAY = ("stat_date", "cabinet_id")
CAMPAIGN_DAY = (*CABINET_DAY, "campaign_id")
GROUP_DAY = (*CAMPAIGN_DAY, "ad_group_id")
CRITERION_DAY = (*GROUP_DAY, "criterion_id")
SPEND_MEASURES = ("impressions", "clicks", "cost")
LEAD_MEASURES = ("total_leads", "target_leads", "deals", "revenue")

# Source tables and manually maintained lookup tables.

AD_REPORTS = Table(
    "ad_reports",
    {
        "file_id": "bigint",
        **_text("cabinet_id", "report_kind"),
        "report_date": "date",
        "fetched_at": TIMESTAMP_NTZ,
        "body": "string",
    },
    key=("file_id",),
)

_LEAD_TAGS = _text(
    "channel_type",
    "channel_name",
    "channel_medium",
    "utm_source",
    "utm_medium",
    "utm_campaign",
    "utm_content",
)
_LEAD_BASE_COLUMNS = {
    "estate_buy_id": "bigint",
    "created_at": TIMESTAMP_NTZ,
    "date_modified": TIMESTAMP_NTZ,
    **_text("status_name", "custom_status_name"),
    "contacts_id": "bigint",
}
_CONTACT_DETAILS = _text("contacts_buy_phones", "contacts_buy_emails")
_LEAD_DETAILS = {
    "contacts_buy_dob": "date",
    "contacts_buy_marital_status": "string",
    "contacts_buy_geo_country_name": "string",
    "contacts_buy_geo_city_name": "string",
    "contacts_buy_geo_region_name": "string",
    "manager_id": "bigint",
    "call_center_manager_id": "bigint",
    **_text("agent_name", "agency_name", "category"),
    "deal_id": "bigint",
    "deal_price": MONEY,
    "deal_sum": MONEY,
    "deal_date": "date",
    "deal_program_name": "string",
    "estate_sell_id": "bigint",
    **_LEAD_TAGS,
}

# The CRM exports date_modified in epoch seconds.
CRM_BUYS = Table(
    "crm_buys",
    {**_LEAD_BASE_COLUMNS, "date_modified": "bigint", **_LEAD_DETAILS},
    key=("estate_buy_id",),
)
CRM_CONTACTS = Table(
    "crm_contacts", {"contacts_id": "bigint", **_CONTACT_DETAILS}, key=("contacts_id",)
)
CRM_UTM = Table(
    "crm_utm",
    {
        "id": "bigint",
        "estate_buy_id": "bigint",
        "date_added": TIMESTAMP_NTZ,
        "updated_at": TIMESTAMP_NTZ,
        **_LEAD_TAGS,
        **_text(
            "utm_term", "utm_keyword", "utm_block", "utm_position_type", "utm_position"
        ),
        **_text("utm_campaign_id", "utm_ad_id", "utm_phrase_id"),
        **_text("yandex_cid", "google_cid", "roistat_cid"),
        **_text("calltracking_vendor_name", "calltracking_vendor_id"),
        **_text("jivosite_cid", "carrotquest_cid", "facebook_id"),
    },
    key=("id",),
)
CABINETS = Table("cabinets", _text("cabinet_id", "cabinet_name"))
PROJECT_MAP = Table(
    "project_map", _text("project_key", "project_name", "cabinet_id", "cabinet_name")
)

# Tables maintained by the load jobs.

_CAMPAIGN_COLUMNS = {
    "stat_date": "date",
    "cabinet_id": "string",
    "campaign_id": "bigint",
    **_text("campaign_name", "campaign_type"),
}
_CRITERION_COLUMNS = {
    "ad_group_id": "bigint",
    "ad_group_name": "string",
    "criterion_id": "bigint",
    "criterion": "string",
}
_SPEND_COLUMNS = {"impressions": "bigint", "clicks": "bigint", "cost": MONEY}
_AUDIT_COLUMNS = {"created_at": TIMESTAMP_NTZ, "updated_at": TIMESTAMP_NTZ}

AD_CAMPAIGN_DAILY = Table(
    "ad_campaign_daily",
    {**_CAMPAIGN_COLUMNS, **_SPEND_COLUMNS, **_AUDIT_COLUMNS},
    key=CAMPAIGN_DAY,
    partition="stat_date",
)
AD_PLACEMENT_DAILY = Table(
    "ad_placement_daily",
    {
        **_CAMPAIGN_COLUMNS,
        "placement": "string",
        **_SPEND_COLUMNS,
        "bounces": "bigint",
        **_AUDIT_COLUMNS,
    },
    key=(*CAMPAIGN_DAY, "placement"),
    partition="stat_date",
)
AD_CRITERION_DAILY = Table(
    "ad_criterion_daily",
    {
        **_CAMPAIGN_COLUMNS,
        **_CRITERION_COLUMNS,
        "device": "string",
        **_SPEND_COLUMNS,
        **_AUDIT_COLUMNS,
    },
    key=(*CRITERION_DAY, "device"),
    partition="stat_date",
)
CAMPAIGNS = Table(
    "campaigns",
    {
        "campaign_id": "bigint",
        **_text("campaign_name", "ad_network_type", "cabinet_id"),
        "updated_at": TIMESTAMP_NTZ,
    },
    key=("campaign_id",),
)
LEADS = Table(
    "leads",
    {
        **_LEAD_BASE_COLUMNS,
        **_CONTACT_DETAILS,
        **_LEAD_DETAILS,
        "updated_at": TIMESTAMP_NTZ,
    },
    key=("estate_buy_id",),
    partition=ID_RANGE,
)
LEAD_TOUCHES = Table("lead_touches", CRM_UTM.columns, key=("id",), partition=ID_RANGE)

# Derived tables, rebuilt from the loaded tables.

ATTRIBUTED_LEADS = Table(
    "attributed_leads",
    {
        "buy_id": "bigint",
        "lead_date": "date",
        "lead_created_at": TIMESTAMP_NTZ,
        "date_modified": TIMESTAMP_NTZ,
        "buy_updated_at": TIMESTAMP_NTZ,
        "campaign_id": "bigint",
        **_text("campaign_name", "cabinet_id", "cabinet_name", "project_name"),
        **_text("status_human", "status_norm"),
        "is_target": "int",
        "deal_id": "bigint",
        "deal_sum": MONEY,
        **_LEAD_TAGS,
        **_text(
            "utm_term", "utm_keyword", "utm_campaign_id", "utm_ad_id", "utm_phrase_id"
        ),
        "parsed_campaign_id": "bigint",
        "parsed_ad_group_id": "bigint",
        "parsed_phrase_id": "bigint",
        **_text("all_utm_text", "match_status", "match_method", "utm_source_table"),
        "loaded_at": TIMESTAMP_NTZ,
    },
    key=("buy_id",),
    partition="lead_date",
)
CAMPAIGN_MART = Table(
    "campaign_mart",
    {
        "stat_date": "date",
        **_text("campaign_id", "campaign_name", "cabinet_id", "cabinet_name"),
        **_text(
            "placement",
            "device",
            "ad_group_id",
            "ad_group_name",
            "criterion_id",
            "criterion",
        ),
        **_SPEND_COLUMNS,
        "total_leads": "bigint",
        "lead": "bigint",
        "total_deals": "bigint",
        "total_deal_sum": MONEY,
        **_text("status_human", "utm_source", "utm_medium", "project_name"),
        **_text("match_status", "match_method", "row_type"),
        "created_at": TIMESTAMP_NTZ,
    },
    key=CAMPAIGN_DAY,
    partition="stat_date",
)
CRITERION_MART = Table(
    "criterion_mart",
    {
        "stat_date": "date",
        **_text(
            "cabinet_id",
            "cabinet_name",
            "campaign_id",
            "campaign_name",
            "campaign_type",
        ),
        **_CRITERION_COLUMNS,
        **_SPEND_COLUMNS,
        "total_leads": "bigint",
        "target_leads": "bigint",
        "deals": "bigint",
        "revenue": MONEY,
        "row_type": "string",
    },
    key=(*CRITERION_DAY, "row_type"),
    partition="stat_date",
)

SPEND_FACTS = (AD_CAMPAIGN_DAILY, AD_PLACEMENT_DAILY, AD_CRITERION_DAILY)
LOADED_TABLES = (*SPEND_FACTS, CAMPAIGNS, LEADS, LEAD_TOUCHES)
DERIVED_TABLES = (ATTRIBUTED_LEADS, CAMPAIGN_MART, CRITERION_MART)
