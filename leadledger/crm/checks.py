"""Data quality checks for CRM exports: invalid keys, nulls, id overflows and warehouse drift."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count_if,
    explode,
    least,
    lit,
    octet_length,
    sequence,
    trim,
    when,
)

from leadledger.crm.extract import with_local_times
from leadledger.functions.numbers import null_to_zero, overflows_int64, ratio
from leadledger.operators.joins import skew_join
from leadledger.operators.ranking import top_per_key
from leadledger.rules import DEFAULT_RULES, Rules
from leadledger.schemas import CRM_BUYS, CRM_CONTACTS

# String columns of the UTM history that hold numeric ids, which downstream consumers often cast.
NUMERIC_ID_COLUMNS = (
    "utm_campaign_id",
    "utm_ad_id",
    "utm_phrase_id",
    "yandex_cid",
    "roistat_cid",
    "facebook_id",
)

_SAMPLE_COLUMNS = (
    "estate_buy_id",
    "created_at",
    "date_modified",
    "status_name",
    "custom_status_name",
)


def compute_key_stats(
    df: DataFrame, key: str, weight_col: str | None = None
) -> DataFrame:
    """Return a one-row summary of null and duplicate keys.

    Only null keys fail the check, since an upsert resolves duplicates. If ``weight_col`` is given,
    each row is weighted by that column.
    """
    key_count = col("count")
    has_key = col(key).isNotNull()
    is_duplicate = has_key & (key_count > 1)
    stats = (
        df.groupBy(key)
        .agg(F.sum(weight_col or lit(1)).alias("count"))
        .agg(
            null_to_zero(F.sum(key_count)).alias("row_count"),
            null_to_zero(F.sum(when(~has_key, key_count))).alias("null_keys"),
            count_if(is_duplicate).alias("duplicate_keys"),
            null_to_zero(F.sum(when(is_duplicate, key_count))).alias("duplicate_rows"),
        )
    )
    return stats.selectExpr(
        "*",
        "duplicate_rows - duplicate_keys AS removed_rows",
        "null_keys = 0 AS passed",
    )


def profile_nulls(df: DataFrame, weight_col: str | None = None) -> DataFrame:
    """Compute the null count and null rate of each column that has nulls, in a single pass.

    If ``weight_col`` is given, each row is weighted by that column.
    """
    weight = f"`{weight_col}`" if weight_col else "1"
    null_counts = (
        f"sum(if(`{name}` IS NULL, {weight}, 0)) AS `{name}`" for name in df.columns
    )
    return (
        df.selectExpr(f"sum({weight}) AS _rows", *null_counts)
        .unpivot("_rows", None, "column_name", "null_count")
        .filter(col("null_count") > 0)
        .select(
            "column_name",
            "null_count",
            ratio("null_count", "_rows").alias("null_share"),
        )
    )


def find_int64_overflows(
    df: DataFrame, columns: Sequence[str], examples: int = 20
) -> DataFrame:
    """Return the first ``examples`` integers per column that overflow int64, in string order.

    ``value_rows`` counts the rows with that value; ``column_rows`` counts all overflowing rows in
    the column.
    """
    trimmed = df.select(
        *(trim(col(name).cast("string")).alias(name) for name in columns)
    )
    value = col("bad_value")
    value_counts = (
        trimmed.unpivot([], None, "column_name", "bad_value")
        .filter((octet_length(value) >= len(str(2**63))) & overflows_int64(value))
        .groupBy("column_name", "bad_value")
        .agg(F.count("*").alias("value_rows"))
    )
    # Safe to broadcast: at most one row for each of ``columns``.
    totals = value_counts.groupBy("column_name").agg(
        F.sum("value_rows").alias("column_rows")
    )
    samples = top_per_key(
        value_counts, ["column_name"], [value], examples, "_rank"
    ).drop("_rank")
    return samples.join(broadcast(totals), "column_name")


def sample_duplicates(
    buys: DataFrame, contacts: DataFrame, count: int = 50
) -> DataFrame:
    """Return the first ``count`` rows of the lead extract that have a duplicate key.

    Duplicate contact records fan out their leads in the extract. The fan-out is tracked as a row
    count, and only the rows within the limit are exploded.
    """
    contact_counts = contacts.groupBy(*CRM_CONTACTS.key).agg(
        F.count("*").alias("cards")
    )
    valid_buys = buys.dropna(subset=CRM_BUYS.key)
    buy_counts = valid_buys.groupBy(*_SAMPLE_COLUMNS, *CRM_CONTACTS.key).count()
    versions = (
        skew_join(
            buy_counts,
            contact_counts,
            CRM_CONTACTS.key,
            spread_by=_SAMPLE_COLUMNS,
            key_source=valid_buys,
        )
        .groupBy(*_SAMPLE_COLUMNS)
        .agg(F.sum(col("count") * coalesce("cards", lit(1))).alias("copies"))
    )
    key_counts = versions.groupBy(*CRM_BUYS.key).agg(F.sum("copies").alias("rows"))
    duplicate_keys = (
        key_counts.filter(col("rows") > 1).orderBy(*CRM_BUYS.key).limit(count)
    )
    duplicates = versions.join(
        broadcast(duplicate_keys), list(CRM_BUYS.key), "left_semi"
    )
    copy_index = explode(sequence(lit(1), least("copies", lit(count))))
    exploded = (
        duplicates.orderBy(*_SAMPLE_COLUMNS).limit(count).withColumn("copy", copy_index)
    )
    return exploded.select(*_SAMPLE_COLUMNS).orderBy(*_SAMPLE_COLUMNS).limit(count)


def detect_drift(
    buys: DataFrame, leads: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Find leads that are 'missing' or 'stale' in the warehouse, or 'erased' from the CRM.

    A month-to-date sync does not pick these up, so they accumulate until the next full load.
    """
    source = (
        with_local_times(buys.dropna(subset=CRM_BUYS.key), rules)
        .groupBy(*CRM_BUYS.key)
        .agg(
            F.max("date_modified").alias("source_modified"),
            lit(True).alias("in_source"),
        )
    )
    stored = leads.selectExpr(
        *CRM_BUYS.key, "date_modified AS stored_modified", "true AS stored"
    )
    source_ts = col("source_modified")
    stored_ts = col("stored_modified")
    finding = (
        when(col("stored").isNull(), "missing")
        .when(col("in_source").isNull(), "erased")
        .when(coalesce(source_ts > stored_ts, source_ts.isNotNull()), "stale")
    )
    return (
        source.join(stored, list(CRM_BUYS.key), "full")
        .select(*CRM_BUYS.key, finding.alias("finding"), source_ts, stored_ts)
        .dropna(subset="finding")
    )
