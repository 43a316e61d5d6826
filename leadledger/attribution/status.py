"""Lead classification by CRM status for marketing reports."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit, when

from leadledger.functions.numbers import null_to_zero
from leadledger.functions.text import lower_trim, unless_empty
from leadledger.rules import DEFAULT_RULES, Rules


def classify_leads(
    leads: DataFrame, rules: Rules = DEFAULT_RULES, keep: tuple[str, ...] = ()
) -> DataFrame:
    """Return leads with their effective status and flags, plus the columns in ``keep``.

    A non-empty custom status overrides the standard one. Leads without a creation time are dropped
    because they cannot be joined to daily spend.
    """
    status = coalesce(
        unless_empty("custom_status_name"), unless_empty("status_name"), lit("")
    )
    flags = {
        "is_target": col("status_norm").isin(*rules.target_statuses).cast("int"),
        "is_closed": is_closed(rules),
        "is_deleted": ~is_reportable(rules),
    }
    return (
        leads.filter("created_at IS NOT NULL")
        .withColumns({"status_human": status, "status_norm": lower_trim(status)})
        .withColumns(flags)
        .selectExpr(
            "estate_buy_id AS buy_id",
            "to_date(created_at) AS lead_date",
            "created_at AS lead_created_at",
            "date_modified",
            "updated_at AS buy_updated_at",
            "status_human",
            "status_norm",
            *flags,
            "deal_id",
            "coalesce(deal_sum, 0) AS deal_sum",
            *keep,
        )
    )


def is_closed(rules: Rules) -> Column:
    """Return whether ``status_norm`` indicates a closed deal."""
    return col("status_norm").isin(*rules.closed_statuses)


def is_reportable(rules: Rules) -> Column:
    """Return whether reports include the lead. Deleted leads appear only in the audit table."""
    return ~col("status_norm").eqNullSafe(rules.deleted_status)


def has_deal_id() -> Column:
    """Return whether the lead has a deal, open or closed."""
    return null_to_zero("deal_id") > 0


def funnel_counts(rules: Rules) -> list[Column]:
    """Return aggregate expressions for leads, target leads, closed deals and their revenue."""
    closed = is_closed(rules)
    return [
        count("*").alias("total_leads"),
        F.sum("is_target").alias("target_leads"),
        count_if(closed).alias("deals"),
        null_to_zero(F.sum(when(closed, col("deal_sum")))).alias("revenue"),
    ]
