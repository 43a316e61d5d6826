"""Schema validation, comparison and evolution for aligning a DataFrame with a target table."""

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnan, lit, when

from leadledger.errors import MissingColumnsError
from leadledger.schemas import Table


def require_columns(
    dataset_name: str, available: Iterable[str], required: Iterable[str]
) -> None:
    """Raise ``MissingColumnsError``, naming the dataset, if any required column is missing."""
    missing = sorted(set(required) - set(available))
    if missing:
        raise MissingColumnsError(
            f"{dataset_name} lacks the columns {', '.join(missing)}"
        )


@dataclass(frozen=True)
class SchemaDiff:
    """Columns that are ``shared``, source-only (``dropped``) or target-only (``unsupplied``)."""

    shared: list[str]
    dropped: list[str]
    unsupplied: list[str]


def compare_columns(source: Sequence[str], target: Sequence[str]) -> SchemaDiff:
    """Compare the columns of a source extract with those of its target."""
    return SchemaDiff(
        shared=[name for name in source if name in target],
        dropped=[name for name in source if name not in target],
        unsupplied=[name for name in target if name not in source],
    )


def evolve_schema(
    df: DataFrame, table: Table, defaults: Mapping[str, Column]
) -> DataFrame:
    """Migrate ``df`` to the schema of ``table``, casting existing columns and adding missing ones.

    Added columns take their default, or null if there is none. Columns that ``table`` does not
    declare are kept at the end to avoid data loss.
    """
    existing_columns = df.columns
    exprs = {**defaults, **{name: col(name) for name in existing_columns}}
    declared_columns = [
        exprs.get(name, lit(None)).cast(dtype).alias(name)
        for name, dtype in table.columns.items()
    ]
    return df.select(
        *declared_columns,
        *(name for name in existing_columns if name not in table.columns),
    )


def nan_to_null(df: DataFrame) -> DataFrame:
    """Replace NaN with null in all floating-point columns, since pandas exports nulls as NaN."""
    float_columns = [name for name, dtype in df.dtypes if dtype in ("float", "double")]
    if not float_columns:
        return df
    return df.withColumns(
        {name: when(~isnan(name), col(name)) for name in float_columns}
    )
