"""Helpers that apply one aggregate function to several columns, preserving the column names."""

from pyspark.sql import Column
from pyspark.sql.functions import expr


def sums_or_zero(*columns: str) -> list[Column]:
    """Sum each column, returning 0 if it has no non-null values."""
    return _aggregate_columns("coalesce(sum({}), 0)", columns)


def sums(*columns: str) -> list[Column]:
    """Sum each column, returning null if it has no non-null values."""
    return _aggregate_columns("sum({})", columns)


def maxima(*columns: str) -> list[Column]:
    """Return the maximum non-null value of each column. Strings compare by code point."""
    return _aggregate_columns("max({})", columns)


def minima(*columns: str) -> list[Column]:
    """Return the minimum non-null value of each column. Strings compare by code point."""
    return _aggregate_columns("min({})", columns)


def _aggregate_columns(agg_template: str, columns: tuple[str, ...]) -> list[Column]:
    return [expr(f"{agg_template.format(f'`{name}`')} AS `{name}`") for name in columns]
