"""Edge-case tests for column expressions."""

import re
from datetime import date, datetime
from decimal import Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import col, lit

from leadledger.functions import numbers, text, times, utm
from leadledger.functions.patterns import build_word_pattern
from leadledger.marts.dashboard import report_rows
from leadledger.rules import Rules
from leadledger.runs import LoadRun
from leadledger.schemas import CRITERION_MART
from tests.building import RUN, make_table_df, make_df, values


def check(spark, data_type, column_fn, expected):
    input_df = make_df(spark, f"x {data_type}", *((x,) for x in expected))
    assert dict(input_df.select("x", column_fn(col("x"))).collect()) == expected


def test_report_number_truncates_decimals_and_defaults_to_zero(spark):
    valid_cases = {
        "12": 12,
        " +7 ": 7,
        "-3.9": -3,
        "12.0": 12,
        "007": 7,
        str(2**63 - 1): 2**63 - 1,
    }
    invalid_inputs = [
        "--",
        "n/a",
        "1 250,40",
        "",
        None,
        "1e3",
        "1.2.3",
        "7\t",
        "7\x85",
        "٣",
        str(2**63),
    ]
    check(
        spark,
        "string",
        numbers.report_number,
        valid_cases | dict.fromkeys(invalid_inputs, 0),
    )


def test_int64_bounds_are_exact(spark):
    non_overflow_cases = {
        str(-(2**63)): False,
        "0" * 40 + "1": False,
        "9" * 19 + "x": False,
    }
    overflow_cases = {str(-(2**63) - 1): True, f" +{2**63} ": True, "9" * 60: True}
    check(spark, "string", numbers.overflows_int64, non_overflow_cases | overflow_cases)
    check(
        spark,
        "string",
        numbers.parse_int64,
        {" -5 ": -5, "5.0": None, "5\n": None, "": None},
    )


def test_monetary_calculations_preserve_precision(spark):
    micros_cases = {
        2**63 - 1: Decimal("9223372036854.775807"),
        -1: Decimal("-0.000001"),
    }
    check(spark, "bigint", numbers.from_millionths, micros_cases)
    vat_cases = {Decimal("99999999999999.999999"): Decimal("121999999999999.99999878")}
    check(
        spark,
        "decimal(20,6)",
        lambda x: numbers.total_with_vat(x, Decimal("1.22")),
        vat_cases,
    )
    report_df = report_rows(
        make_table_df(spark, CRITERION_MART, *({"cost": cost} for cost in vat_cases))
    )
    assert dict(report_df.select("cost", "cost_with_vat").collect()) == vat_cases


def test_ratio_is_null_for_zero_denominator(spark):
    check(
        spark,
        "bigint",
        lambda x: numbers.ratio(lit(1), x),
        {4: 0.25, 0: None, None: None},
    )


def test_strips_only_leading_and_trailing_whitespace(spark):
    expected = {"\u00a0 a  b\u2003\t": "a  b", " ": "", "a\u200b": "a\u200b"}
    check(spark, "string", text.strip_white_space, expected)


def test_normalize_tag_replaces_lowercase_yo_before_lowercasing(spark):
    expected = {" Ёлки ёлки ": "ёлки елки", None: "", "\u00a0CPC": "\u00a0cpc"}
    check(spark, "string", utm.normalize_tag, expected)


def test_extract_ad_id_uses_first_numeric_token(spark):
    expected = {
        "campaign_id:5|cid:7": 7,
        "gcid:9": 9,
        "cid:|cid:4|cid:6": 4,
        "cid:{x}|campaign_id:5": 5,
        f"cid:{2**63}|campaign_id:5": None,
        "": None,
    }
    check(
        spark,
        "string",
        lambda x: utm.extract_ad_id(x, ("cid", "campaign_id"), None),
        expected,
    )


def test_strict_parsing_fails_on_unexpanded_placeholder(spark):
    tags_df = make_df(
        spark, "text string, tag string", ("", "{campaign_id}"), ("", None)
    )
    strict_id = utm.extract_ad_id(col("text"), ("cid",), "tag", strict=True)
    assert values(tags_df.filter("tag IS NULL").select(strict_id)) == [(None,)]
    with pytest.raises(SparkRuntimeException, match="campaign_id"):
        tags_df.select(strict_id).collect()


@pytest.mark.parametrize("session_zone", ["UTC", "Pacific/Kiritimati"])
def test_converts_epoch_seconds_to_local_time(spark, configure, session_zone):
    configure("spark.sql.session.timeZone", session_zone)
    expected = {
        1_782_846_000: datetime(2026, 7, 1),
        1_341_079_200: datetime(2012, 7, 1),
        253_402_282_799: datetime(9999, 12, 31, 23, 59, 59),
        253_402_282_800: None,
        -62_135_700_000: None,
        2**63 - 1: None,
        None: None,
    }
    check(
        spark,
        "bigint",
        lambda x: times.epoch_to_local(x, "Asia/Yekaterinburg"),
        expected,
    )


def test_hour_start_ignores_dst_gap_in_session_time_zone(spark):
    expected = {datetime(2026, 3, 8, 2, 59, 59, 999_999): datetime(2026, 3, 8, 2)}
    check(spark, "timestamp_ntz", times.hour_start, expected)


def test_reversed_date_range_is_empty(spark):
    assert (
        spark.range(1)
        .select(times.explode_date_range(date(2026, 7, 2), date(2026, 7, 1)))
        .isEmpty()
    )


@settings(database=None, deadline=None)
@given(
    st.sets(st.text("ab-]^\\яё🏠", min_size=1, max_size=5)),
    st.text("ab-]^\\яё🏠", max_size=20),
)
def test_word_pattern_finds_longest_match_at_each_position(words, haystack):
    matches_by_position = (
        [w for w in words if haystack.startswith(w, i)] for i in range(len(haystack))
    )
    expected = [max(matches, key=len) for matches in matches_by_position if matches]
    assert re.findall(build_word_pattern(words), haystack) == expected


def test_load_window_covers_month_to_date_or_full_history():
    assert (RUN.start, RUN.end, len(RUN.days)) == (
        datetime(2026, 7, 1),
        datetime(2026, 7, 15),
        14,
    )
    assert LoadRun(RUN.target_date, RUN.run_time, full_load=True).first_day == date(
        2026, 1, 1
    )


@pytest.mark.parametrize("target", [date(2026, 7, 16), date(2025, 12, 31)])
def test_rejects_out_of_range_target_date(target):
    with pytest.raises(ValueError, match="target date"):
        LoadRun(target, RUN.run_time)


def test_rules_can_be_overridden_from_json():
    rules = Rules.from_json('{"vat_factor": 1.2, "ad_mediums": ["cpm"]}')
    assert rules == Rules(vat_factor=Decimal("1.2"), ad_mediums=("cpm",))
