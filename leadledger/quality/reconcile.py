"""Reconciliation of criterion mart totals against the campaign mart."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import coalesce, lit

from leadledger.errors import ReconciliationError
from leadledger.functions.numbers import (
    COST_PLACES,
    normalize_for_comparison,
    null_to_zero,
)
from leadledger.marts.campaign import CONTROL_MEASURES, align_to_criterion_mart
from leadledger.operators.joins import compare_totals
from leadledger.rules import NO_CABINET
from leadledger.schemas import CAMPAIGN_DAY
from leadledger.sources.scratch import materialize

log = logging.getLogger(__name__)

_DIFF_COLUMNS = tuple(f"diff_{name}" for name in CONTROL_MEASURES)
_MAX_EXAMPLES = 10


def mismatches(
    campaign_mart: DataFrame, criterion_mart: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return groups where the marts differ, with ``daily_``, ``criterion_`` and ``diff_`` totals.

    A group missing from one mart counts as 0 there. Costs are rounded for comparison and output.
    """
    marts = {
        "daily": align_to_criterion_mart(campaign_mart),
        "criterion": criterion_mart,
    }
    is_mismatch, output_columns = lit(False), []
    for measure in CONTROL_MEASURES:
        daily = null_to_zero(f"daily_{measure}")
        criterion = null_to_zero(f"criterion_{measure}")
        is_mismatch |= normalize_for_comparison(
            measure, daily
        ) != normalize_for_comparison(measure, criterion)
        dtype = f"decimal(28,{COST_PLACES})" if measure == "cost" else "bigint"
        for prefix, value in (
            ("daily", daily),
            ("criterion", criterion),
            ("diff", daily - criterion),
        ):
            output_columns.append(
                normalize_for_comparison(measure, value)
                .cast(dtype)
                .alias(f"{prefix}_{measure}")
            )
    return (
        compare_totals(marts, keys, CONTROL_MEASURES)
        .filter(is_mismatch)
        .select(*keys, *output_columns)
    )


def diff_by_campaign_day(
    campaign_mart: DataFrame, criterion_mart: DataFrame
) -> DataFrame:
    """Return differences per campaign-day.

    This is the quality gate: at this grain, errors cannot cancel out and names are ignored.
    """
    mismatches_df = mismatches(campaign_mart, criterion_mart, CAMPAIGN_DAY)
    return mismatches_df.select(*CAMPAIGN_DAY, *_DIFF_COLUMNS)


def diff_by_cabinet_name(
    campaign_mart: DataFrame, criterion_mart: DataFrame
) -> DataFrame:
    """Return mismatched all-time totals grouped by cabinet name, as a dashboard would show them.

    A cabinet spelled differently in the two manually maintained lookup tables can appear under
    both names.
    """
    return mismatches(campaign_mart, criterion_mart, ["cabinet_name"]).fillna(
        NO_CABINET
    )


def diff_by_day_and_cabinet_name(
    campaign_mart: DataFrame, criterion_mart: DataFrame
) -> DataFrame:
    """Return differences per date and ``cabinet_key`` (the cabinet name, or '__NULL__' if null)."""
    keys = ("stat_date", "cabinet_key")
    cabinet_key = coalesce("cabinet_name", lit("__NULL__"))
    keyed_marts = (
        mart.withColumn("cabinet_key", cabinet_key)
        for mart in (campaign_mart, criterion_mart)
    )
    return mismatches(*keyed_marts, keys).select(*keys, *_DIFF_COLUMNS)


@dataclass(frozen=True)
class ReconciliationResult:
    """All mismatches from a reconciliation, plus a few examples for log and error messages."""

    mismatches: DataFrame
    examples: list[Row]

    @property
    def passed(self) -> bool:
        """Whether the reconciliation found no mismatches."""
        return not self.examples

    def require_pass(self) -> None:
        """Raise ``ReconciliationError`` if there are any mismatches."""
        if not self.passed:
            lines = "\n".join(str(row.asDict()) for row in self.examples)
            raise ReconciliationError(f"the marts disagree, for example in:\n{lines}")


def check(mismatches_df: DataFrame) -> ReconciliationResult:
    """Materialize the mismatches, then log and return the reconciliation result."""
    materialized_df = materialize(mismatches_df, "mismatches")
    result = ReconciliationResult(materialized_df, materialized_df.take(_MAX_EXAMPLES))
    if result.passed:
        log.info("reconciliation passed")
    else:
        log.warning("reconciliation failed, first in %s", result.examples[0].asDict())
    return result
