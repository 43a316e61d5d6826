"""Tests for deduplication of repeated line sequences, with hand-computed expected results."""

from leadledger.llm.line_dedup import dedup_lines, drop_repeated_lines
from tests.comparing import assert_same_rows
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    make_documents_df,
    with_conflicting_columns,
)


def test_removes_later_duplicates_and_merges_overlapping_windows(spark):
    rows_and_results = [
        ((1, "a\nb\nc\nd"), (4, 0, "a\nb\nc\nd")),
        ((2, "x\na\nb\nc\nd\ny"), (6, 4, "x\ny")),
        ((3, "a\nb\nz\nc\nd"), (5, 0, "a\nb\nz\nc\nd")),
        ((4, "\n  b \r\n\nc\r\nd\n"), (6, 4, "\n")),
        ((5, "p\nq\nr\ns\np\nq\nr"), (7, 3, "p\nq\nr\ns")),
        # This window first occurs in document 2, even though two of its lines are removed there.
        ((6, "c\nd\ny"), (3, 3, "")),
        ((7, "A\nb\nc"), (3, 0, "A\nb\nc")),
        ((8, "ab\nc\nd"), (3, 0, "ab\nc\nd")),
    ]
    result_df = dedup_lines(
        make_documents_df(spark, [row for row, _ in rows_and_results])
    )
    assert_same_rows(
        result_df.collect(), [(row[0], *result) for row, result in rows_and_results]
    )


def test_edge_case_rows(spark):
    lines = [f"line {i}" for i in range(100_000)]
    rows_and_results = [
        ((1, None), (0, 0, None)),
        ((2, ""), (1, 0, "")),
        ((None, "a\nb\nc"), (3, 0, "a\nb\nc")),
        ((3, "a\nb\nc"), (3, 0, "a\nb\nc")),
        ((3, "a\nb\nc"), (3, 0, "a\nb\nc")),
        ((4, "a\nb\nc\nd"), (4, 3, "d")),
        ((4, "a\nb\nc\nd"), (4, 3, "d")),
        ((4, "e\nf\ng\nh"), (4, 0, "e\nf\ng\nh")),
        ((5, "\n".join(lines[50_000:])), (50_000, 0, "\n".join(lines[50_000:]))),
        ((6, "\n".join(lines)), (100_000, 50_000, "\n".join(lines[:50_000]))),
    ]
    result_df = dedup_lines(
        with_conflicting_columns(
            make_documents_df(spark, [row for row, _ in rows_and_results])
        )
    )
    assert_same_rows(
        result_df.collect(), [(row[0], *result) for row, result in rows_and_results]
    )


def test_drops_only_documents_emptied_by_deduplication(spark):
    rows = [
        (1, "a\nb\nc"),
        (2, "\na\n\nb\nc\n"),
        (3, "a\nb\nc\nd"),
        (4, None),
        (5, " "),
    ]
    docs_df = with_conflicting_columns(make_documents_df(spark, rows))
    deduped_df = drop_repeated_lines(docs_df)
    assert deduped_df.columns == docs_df.columns
    expected = [(1, "a\nb\nc"), (3, "d"), (4, None), (5, " ")]
    assert_same_rows(
        deduped_df.collect(), [(*row, *CONFLICTING_COLUMNS) for row in expected]
    )


def test_empty_input(spark):
    assert dedup_lines(make_documents_df(spark, [])).collect() == []
