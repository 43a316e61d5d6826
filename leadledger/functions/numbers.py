"""Lenient number parsing, money and ratio helpers. None of them raise on malformed strings."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, substring_index, try_divide, when

from leadledger.schemas import GROSS_MONEY_TOTAL, MONEY, MONEY_TOTAL

# Costs are rounded to this many decimal places before comparison.
COST_PLACES = 4

_INTEGER_PATTERN = r"\A *[+-]?[0-9]+ *\z"
_INTEGER_WITH_FRACTION_PATTERN = r"\A *[+-]?[0-9]+(?:\.[0-9]*)? *\z"


def parse_int64(text: Column) -> Column:
    """Parse a signed 64-bit integer, optionally padded with spaces; return null if invalid."""
    return when(text.rlike(_INTEGER_PATTERN), text.try_cast("bigint"))


def overflows_int64(text: Column) -> Column:
    """Check whether the text is an integer, of any length, outside the int64 range."""
    return text.rlike(_INTEGER_PATTERN) & text.try_cast("bigint").isNull()


def report_number(cell: Column) -> Column:
    """Parse the integer part of a report cell; return 0 for '--', 'n/a', overflow and the like."""
    integer_part = substring_index(cell, ".", 1).try_cast("bigint")
    return null_to_zero(when(cell.rlike(_INTEGER_WITH_FRACTION_PATTERN), integer_part))


def from_millionths(amount: Column) -> Column:
    """Convert the ad platform's integer micros to a monetary amount without losing precision."""
    return (amount.cast("decimal(19,0)") * lit(Decimal("0.000001"))).cast(MONEY)


def total_with_vat(cost_total: Column, vat_factor: Decimal) -> Column:
    """Add VAT to a cost total. Its precision is narrowed first, or Spark would reduce the scale."""
    return (cost_total.cast(MONEY_TOTAL) * lit(vat_factor)).cast(GROSS_MONEY_TOTAL)


def normalize_for_comparison(measure: str, value: Column) -> Column:
    """Round cost to ``COST_PLACES`` for comparison, leaving other measures unchanged."""
    return F.round(value, COST_PLACES) if measure == "cost" else value


def null_to_zero(number: Column | str) -> Column:
    """Replace null with 0."""
    return coalesce(number, lit(0))


def ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """Divide as doubles, returning null if the denominator is zero."""
    dividend, divisor = (
        col(x) if isinstance(x, str) else x for x in (numerator, denominator)
    )
    return try_divide(dividend.cast("double"), divisor.cast("double"))
