"""Cleaning and normalization of free text."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    lit,
    lower,
    nullif,
    regexp_replace,
    replace,
    trim,
)

WHITE_SPACE = r"\p{IsWhite_Space}"


def null_to_empty(text: Column | str) -> Column:
    """Replace null with an empty string."""
    return coalesce(text, lit(""))


def unless_empty(text: Column | str) -> Column:
    """Replace an empty string with null."""
    return nullif(text, lit(""))


def lower_trim(text: Column | str) -> Column:
    """Lowercase and trim spaces. Other whitespace, such as non-breaking spaces, is preserved."""
    return lower(trim(text))


def normalize_yo(text: Column | str) -> Column:
    """Replace 'ё' with 'е', as Russian uses them interchangeably. Uppercase 'Ё' is unchanged."""
    return replace(text, lit("ё"), lit("е"))


def strip_white_space(text: Column | str) -> Column:
    """Strip leading and trailing Unicode whitespace, including non-breaking spaces."""
    return regexp_replace(
        text, rf"\A{WHITE_SPACE}+|(?<!{WHITE_SPACE}){WHITE_SPACE}++\z", ""
    )
