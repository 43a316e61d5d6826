"""Parse and audit the list of ad accounts for which reports are fetched."""

import json

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, isnull, when

from leadledger.errors import InvalidAccountError
from leadledger.functions.aggregates import maxima, sums_or_zero
from leadledger.operators.joins import union_by_name
from leadledger.schemas import MONEY_TOTAL


def parse_account_cabinets(spark: SparkSession, accounts_json: str) -> DataFrame:
    """Extract each account's ``cabinet_id`` from a JSON array, falling back to its ``login``.

    The JSON may contain access tokens, so only ids are returned and errors never expose the input.
    """
    try:
        accounts = json.loads(accounts_json)
    except json.JSONDecodeError:
        accounts = None
    if not isinstance(accounts, list):
        raise InvalidAccountError("the accounts list is no JSON array")
    cabinet_ids = set()
    for position, account in enumerate(accounts, start=1):
        if not isinstance(account, dict) or account.get("login") is None:
            raise InvalidAccountError(f"account {position} has no login")
        cabinet_ids.add(str(account.get("cabinet_id") or account["login"]))
    return spark.createDataFrame(
        pa.table({"cabinet_id": pa.array(sorted(cabinet_ids), pa.string())})
    )


def audit_accounts(
    accounts: DataFrame,
    slices: DataFrame,
    spend: DataFrame,
    cabinets: DataFrame,
    project_map: DataFrame,
    expected_days: int,
) -> DataFrame:
    """Check account listing, report completeness and name consistency for each cabinet.

    Returns one row per cabinet found in any input. ``slices`` holds the report days of the audit
    period with ``is_complete``, and may include extra rows where that flag is null. ``finding`` is
    'unlisted', 'silent', 'incomplete' or 'ok'.
    """
    cabinet_records = union_by_name(
        [
            accounts.selectExpr("cabinet_id", "true AS is_listed"),
            slices.selectExpr("cabinet_id", "bigint(is_complete) AS complete_days"),
            spend.selectExpr(
                "cabinet_id", "cost AS stored_cost", "stat_date AS last_stat_date"
            ),
            cabinets.selectExpr("cabinet_id", "cabinet_name AS spend_name"),
            project_map.selectExpr("cabinet_id", "cabinet_name AS lead_name"),
        ]
    )
    max_columns = ("last_stat_date", "spend_name", "lead_name")
    finding = (
        when(isnull("is_listed"), "unlisted")
        .when(col("complete_days") == 0, "silent")
        .when(col("complete_days") < expected_days, "incomplete")
        .otherwise("ok")
    )
    return (
        cabinet_records.dropna(subset="cabinet_id")
        .groupBy("cabinet_id")
        .agg(
            *sums_or_zero("complete_days", "stored_cost"),
            *maxima("is_listed", *max_columns),
        )
        .select(
            "cabinet_id",
            finding.alias("finding"),
            "complete_days",
            col("stored_cost").cast(MONEY_TOTAL),
            *max_columns,
            expr("(spend_name = lead_name) IS TRUE AS names_agree"),
        )
    )
