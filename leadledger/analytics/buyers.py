"""Identity resolution: link contact records that belong to the same buyer."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat,
    count,
    explode,
    length,
    lit,
    regexp_replace,
    right,
    split,
    transform,
)

from leadledger.functions.numbers import null_to_zero
from leadledger.functions.text import lower_trim, null_to_empty
from leadledger.operators.components import find_connected_components
from leadledger.operators.joins import skew_join
from leadledger.sources.scratch import materialize

# Number of trailing digits used to match phone numbers, which excludes the country code.
PHONE_DIGITS = 10


def extract_contact_identifiers(contacts: DataFrame) -> DataFrame:
    """Return one row per contact and valid, normalised phone number or email address."""

    def split_entries(column: str) -> Column:
        return split(null_to_empty(column), "[,;]")

    def normalize_phone(entry: Column) -> Column:
        return right(regexp_replace(entry, "[^0-9]+", ""), lit(PHONE_DIGITS))

    def is_valid_phone(digits: Column) -> Column:
        return (length(digits) == PHONE_DIGITS) & (digits != "0" * PHONE_DIGITS)

    phones = F.filter(
        transform(split_entries("contacts_buy_phones"), normalize_phone), is_valid_phone
    )
    emails = F.filter(
        split_entries("contacts_buy_emails"), lambda entry: entry.contains("@")
    )
    identifiers = concat(phones, transform(emails, lower_trim))
    return contacts.select(
        "contacts_id", explode(identifiers).alias("identifier")
    ).distinct()


def cluster_buyers(contacts: DataFrame, leads: DataFrame) -> DataFrame:
    """Assign each contact to a buyer and add that buyer's contact and lead counts.

    A buyer is a connected component of contacts sharing phone numbers or emails, identified by its
    smallest contact id. Each contact is linked only to the smallest id sharing an identifier, so
    the edge count stays linear rather than quadratic for common values like a switchboard number.
    """
    identifiers = materialize(extract_contact_identifiers(contacts), "identifiers")
    contact_id_ranges = identifiers.groupBy("identifier").agg(
        F.min("contacts_id").alias("first_holder"),
        F.max("contacts_id").alias("last_holder"),
    )
    shared_identifiers = contact_id_ranges.filter("first_holder < last_holder")
    edges = skew_join(
        identifiers,
        shared_identifiers,
        ["identifier"],
        spread_by=["contacts_id"],
        how="inner",
    )
    components = find_connected_components(edges, "contacts_id", "first_holder")
    contact_roots = components.withColumnRenamed("node", "contacts_id")

    lead_counts = leads.groupBy("contacts_id").agg(count("*").alias("leads"))
    resolved_contacts = (
        contacts.select("contacts_id")
        .distinct()
        .join(contact_roots, "contacts_id", "left")
        .join(lead_counts, "contacts_id", "left")
        .select(
            "contacts_id", coalesce("root", "contacts_id").alias("buyer_id"), "leads"
        )
    )
    buyers = resolved_contacts.groupBy("buyer_id").agg(
        count("*").alias("buyer_contacts"),
        null_to_zero(F.sum("leads")).alias("buyer_leads"),
    )
    multi_contact_buyers = components.selectExpr("root AS buyer_id")
    with_counts = skew_join(
        resolved_contacts,
        buyers,
        ["buyer_id"],
        ["contacts_id"],
        key_source=multi_contact_buyers,
    )
    return with_counts.select("contacts_id", *buyers.columns)
