"""Incremental extraction from the CRM: new and changed rows, and their latest versions."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, count, greatest, isnull

from leadledger.functions.aggregates import maxima
from leadledger.functions.times import epoch_bounds, epoch_to_local, in_time_range
from leadledger.operators.joins import skew_join, two_sided_skew_join
from leadledger.operators.ranking import latest_per_key
from leadledger.rules import DEFAULT_RULES, Rules
from leadledger.runs import LoadRun
from leadledger.schemas import CRM_BUYS, CRM_CONTACTS, CRM_UTM

# A row is extracted if any of these timestamps is in the load window. They also order its versions.
LEAD_TIMESTAMP_COLUMNS = ("date_modified", "created_at")
TOUCH_TIMESTAMP_COLUMNS = ("date_added", "updated_at")

# The number of extracted rows that a pre-aggregated row represents.
ROW_WEIGHT_COLUMN = "_copies"


def with_local_times(buys: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Convert ``date_modified`` from epoch seconds to the CRM's local time."""
    local_ts = epoch_to_local(col("date_modified").cast("bigint"), rules.crm_time_zone)
    return buys.withColumn("date_modified", local_ts)


def extract_changed_buys(
    buys: DataFrame, run: LoadRun, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the lead rows in the run's window, with local times and without deduplication."""
    is_new = in_time_range(col("created_at"), run.start, run.end)
    # A coarse filter on the raw epoch seconds enables file skipping. The exact filter uses
    # ``greatest`` as OR; otherwise Spark would merge both into a predicate it cannot push down.
    coarse_filter = col("date_modified").between(*epoch_bounds(run.start, run.end))
    local_df = with_local_times(buys.filter(is_new | coarse_filter), rules)
    return local_df.filter(
        greatest(is_new, in_time_range(col("date_modified"), run.start, run.end))
    )


def extract_changed_touches(utm: DataFrame, run: LoadRun) -> DataFrame:
    """Return the UTM history rows added or updated in the run's window, without deduplication."""
    is_new, is_updated = (
        in_time_range(col(name), run.start, run.end) for name in TOUCH_TIMESTAMP_COLUMNS
    )
    return utm.filter(is_new | is_updated)


def with_contacts(
    buys: DataFrame, contacts: DataFrame, spread_by: Sequence[str]
) -> DataFrame:
    """Add the buyer's phones and emails, producing one row per lead and matching contact record.

    All unknown callers share one placeholder contact, so the join key can be skewed on both sides.
    The join is salted by the ``spread_by`` columns, which must distinguish rows in both tables.
    """
    return _reorder_lead_columns(
        two_sided_skew_join(buys, contacts, CRM_CONTACTS.key, spread_by), buys
    )


def get_referenced_contacts(buys: DataFrame, contacts: DataFrame) -> DataFrame:
    """Return the contact records referenced by any of the given leads."""
    key = list(CRM_CONTACTS.key)
    return skew_join(
        contacts, buys.select(key).distinct(), key, contacts.columns, "left_semi"
    )


def with_contact_counts(buys: DataFrame, contacts: DataFrame) -> DataFrame:
    """Join pre-aggregated contacts, preserving the keys and null patterns of ``with_contacts``.

    A contact's records with the same null pattern are collapsed into one, with their count in
    ``ROW_WEIGHT_COLUMN``. This yields at most four rows per row of ``buys``.
    """
    detail_cols = [name for name in contacts.columns if name not in CRM_CONTACTS.key]
    null_mask = array(*map(isnull, detail_cols)).alias("gaps")
    contact_counts = contacts.groupBy(*CRM_CONTACTS.key, null_mask).agg(
        *maxima(*detail_cols), count("*").alias(ROW_WEIGHT_COLUMN)
    )
    return skew_join(
        buys, contact_counts.drop("gaps"), CRM_CONTACTS.key, CRM_BUYS.key
    ).fillna({ROW_WEIGHT_COLUMN: 1})


def get_latest_leads(buys: DataFrame, contacts: DataFrame) -> DataFrame:
    """Return the latest version of each lead, joined to its highest-sorting contact record.

    ``buys`` is the output of ``extract_changed_buys``; rows with a null key are dropped.
    Deduplicating both sides before the join gives the same result as deduplicating after it, but
    avoids the fan-out of lead versions by contact records.
    """
    latest_buys = latest_per_key(
        buys.dropna(subset=CRM_BUYS.key), CRM_BUYS.key, LEAD_TIMESTAMP_COLUMNS
    )
    unique_contacts = latest_per_key(contacts, CRM_CONTACTS.key, recency=())
    joined = skew_join(
        latest_buys,
        unique_contacts,
        CRM_CONTACTS.key,
        spread_by=CRM_BUYS.key,
        key_source=buys,
    )
    return _reorder_lead_columns(joined, buys)


def get_latest_touches(touches: DataFrame) -> DataFrame:
    """Return the latest row per non-null key in the output of ``extract_changed_touches``."""
    return latest_per_key(
        touches.dropna(subset=CRM_UTM.key), CRM_UTM.key, TOUCH_TIMESTAMP_COLUMNS
    )


def _reorder_lead_columns(joined: DataFrame, buys: DataFrame) -> DataFrame:
    """Restore the column order of ``buys``, placing the contact columns after ``contacts_id``."""
    buy_cols = buys.columns
    insert_at = buy_cols.index("contacts_id") + 1
    return joined.select(
        *buy_cols[:insert_at],
        *(c for c in joined.columns if c not in buy_cols),
        *buy_cols[insert_at:]
    )
