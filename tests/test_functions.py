from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from martflow.functions import json, money, text, times
from martflow.session import session_options
from martflow.sources.tables import create_single_row_df


def evaluate(spark, column_fn, cases):
    """Apply a column function to the keys of ``cases`` and return an input-to-output dict."""
    input_df = create_single_row_df(spark).select(
        F.explode(F.lit(list(cases))).alias("value")
    )
    return dict(input_df.select("value", column_fn(F.col("value"))).collect())


def test_clean_code_trims_only_spaces(spark):
    cases = {" café ": "CAFÉ", "\ta ": "\tA", "\xa0": "\xa0", "a  b": "A  B"}
    cases |= {"  ": None, None: None}
    assert evaluate(spark, text.clean_code, cases) == cases


def test_url_host_handles_edge_cases(spark):
    cases = {
        "https://User:p@ss@Host.Example:8443/a b": "host.example",
        "https://host?via=a@b": "host",
        "https:///path": None,
        "host/path": None,
        None: None,
    }
    assert evaluate(spark, text.url_host, cases) == cases


def test_parse_price_rounds_half_away_from_zero_without_overflow(spark):
    cases = {
        "1,005": Decimal("1.01"),
        "-1.005": Decimal("-1.01"),
        "0.00" + "4" + "9" * 60: Decimal("0.00"),
        "0" * 60 + "7": Decimal("7.00"),
        "9999999999.994": Decimal("9999999999.99"),
        "9999999999.995": None,
        "9" * 60: None,
        **dict.fromkeys(["1e3", "+1", "1.", ".5", "1\n", "٣", "1,000.5"]),
    }
    assert evaluate(spark, money.parse_price, cases) == cases


BAD_LAUNCH_DATES = ["29-02-2026", "01-01-0000"]
BAD_LAUNCH_DATES += ["4-3-2026", "04-03-26", "2026-03-04", "04-03-2026\n"]


def test_parse_launch_date_requires_strict_day_first_format(spark):
    cases = {"04-03-2026": date(2026, 3, 4), "29-02-2024": date(2024, 2, 29)}
    cases |= dict.fromkeys(BAD_LAUNCH_DATES)
    assert evaluate(spark, times.parse_launch_date, cases) == cases


@pytest.mark.parametrize("launch_date", [None, "", *BAD_LAUNCH_DATES])
def test_invalid_launch_date_arguments_raise(launch_date):
    with pytest.raises(ValueError, match="launch date"):
        times.parse_launch_date_arg(launch_date)


def test_launch_date_format_matches_in_python_and_spark(spark):
    days = times.inclusive_date_range(date(2023, 12, 25), date(2025, 1, 5))
    cases = {day: times.launch_date_text(day) for day in days}
    assert evaluate(spark, times.format_launch_date, cases) == cases
    assert [
        times.parse_launch_date_arg(formatted) for formatted in cases.values()
    ] == days


@pytest.mark.parametrize("zone", ["UTC", "America/New_York", "Asia/Kathmandu"])
def test_timestamp_functions_ignore_session_timezone(spark, zone):
    new_york_dst_gap = datetime(2026, 3, 8, 2, 30, 5, 999_999)
    timestamp = times.timestamp(new_york_dst_gap)
    micros = times.epoch_micros(timestamp)
    with session_options(spark, {"spark.sql.session.timeZone": zone}):
        columns = (
            times.format_compact_timestamp(timestamp),
            micros,
            times.from_epoch_micros(micros),
        )
        row = create_single_row_df(spark).select(*columns).first()
    assert tuple(row) == ("20260308t023005", 1_772_937_005_999_999, new_york_dst_gap)


def test_floor_div_is_exact_for_large_and_negative_numbers(spark):
    cases = {number: number // 10 for number in (-11, -10, -1, 0, 9, 2**62 + 7)}
    assert evaluate(spark, lambda number: times.floor_div(number, 10), cases) == cases


def test_json_parser_accepts_only_a_single_complete_object(spark):
    # Synthetic, deliberately malformed JSON.
    malformed = [
        '{"a":1} x',
        '{"a":1}}',
        '{"a":1}]',
        '{"a":1},2',
        '{"a":1,}',
        "{'a':1}",
        '{"a":NaN}',
    ]
    cases = {' \r\n{"a":1}\t': '{"a":1}', '{"A":1}': "{}"}
    cases['{"a":1,"a":{"b":1,"b":2}}'] = '{"a":{"b":2}}'
    cases[r'{"a":"\\ud800 \ud83d\ude00 \uDE00\ud83d"}'] = r'{"a":"\\ud800 😀 ??"}'
    cases |= dict.fromkeys(
        [*malformed, '{"a":01}', '{"a":"\n"}', '[{"a":1}]', "null", "", None]
    )
    input_df = create_single_row_df(spark).select(
        F.explode(F.lit(list(cases))).alias("text")
    )
    parsed_df = json.with_json_object(input_df, "doc", "text", "a variant")
    assert dict(parsed_df.select("text", F.to_json("doc")).collect()) == cases


def test_json_truthiness_matches_python(spark):
    falsy_values = [
        "null",
        "false",
        "0",
        "-0",
        "0.00",
        "0e5",
        "-0e0",
        '""',
        "[ ]",
        "{ }",
    ]
    cases = dict.fromkeys(falsy_values, False)
    cases |= dict.fromkeys(
        ['"0"', '"false"', '" "', "[null]", '{"a":0}', "1e-300", "true"], True
    )
    assert (
        evaluate(spark, lambda value: json.is_truthy(F.parse_json(value)), cases)
        == cases
    )


def test_as_integer_accepts_only_64_bit_integer_literals(spark):
    cases = {str(2**63 - 1): 2**63 - 1, str(-(2**63)): -(2**63), "-0": 0}
    cases |= dict.fromkeys([str(2**63), "1.0", "1e2", '"1"', "true", "null"])
    assert (
        evaluate(spark, lambda value: json.as_integer(F.parse_json(value)), cases)
        == cases
    )
