"""Tests that the built-in queries return the same results as their SQL definitions."""

import pytest

from leadledger.definitions import SQL_LIBRARY_DIR, SqlDefinitions
from leadledger.llm import queries
from tests.comparing import assert_matches_sql

DEFINITIONS = SqlDefinitions(SQL_LIBRARY_DIR)


@pytest.mark.usefixtures("without_broadcasts")
@pytest.mark.parametrize(
    "name", ["near_duplicates", "deduplicated_lines", "deduplicated_passages"]
)
def test_query_matches_sql_definition(spark, sample_dir, name):
    assert_matches_sql(
        getattr(queries, name)(spark, sample_dir), DEFINITIONS.sql(name), sample_dir
    )


def test_quality_verdicts_report_basic_text_counts(spark, sample_dir):
    counts_df = queries.quality_verdicts(spark, sample_dir).drop(
        "kept", "quality_probability"
    )
    assert_matches_sql(counts_df, DEFINITIONS.sql("basic_text_counts"), sample_dir)
