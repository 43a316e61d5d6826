"""Parity tests between queries and their SQL definitions."""

import pytest

from leadledger.catalog import discover_queries
from leadledger.definitions import SQL_LIBRARY_DIR, SqlDefinitions
from tests.comparing import assert_matches_sql
from tests.damaging import write_corrupted_copy

DEFINITIONS = SqlDefinitions(SQL_LIBRARY_DIR)
QUERIES = {
    name: query for name, query in discover_queries().items() if name in DEFINITIONS
}


@pytest.mark.parametrize("name", ["report_rows", "report_file_status", "utm_parse"])
def test_parsing_matches_sql_with_ansi_mode_disabled(
    spark, sample_dir, configure, name
):
    configure("spark.sql.ansi.enabled", "false")
    assert_matches_sql(
        QUERIES[name](spark, sample_dir), DEFINITIONS.sql(name), sample_dir
    )


@pytest.fixture(scope="module")
def damaged_dir(sample_dir, tmp_path_factory) -> str:
    output_dir = tmp_path_factory.mktemp("damaged")
    write_corrupted_copy(sample_dir, output_dir)
    return str(output_dir)
