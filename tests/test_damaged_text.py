"""Fuzz the strict JSON and CSV parsers against Python's standard library parsers.

All input lines are synthetic and deliberately corrupted.
"""

import csv
import json
import random
from collections import Counter
from itertools import product

from martflow.calls.responses import error_json, explode_errors, outcomes, row_events
from martflow.ingest.feeds import (
    profile_order_feed_schema,
    parse_order_lines,
    parse_payment_lines,
)
from tests.support import make_call, frame, landed_lines, collect_sorted_rows

JSON_TYPES = {
    type(None): "null",
    bool: "boolean",
    int: "number",
    float: "number",
    str: "string",
    list: "array",
    dict: "object",
}


def generate_corrupted_texts(text, alphabet, count):
    rng = random.Random(8)
    for _ in range(count):
        line = text
        for _ in range(rng.randint(0, 3)):
            pos = rng.randint(0, len(line))
            line = (
                line[:pos]
                + rng.choice(["", *alphabet])
                + line[pos + rng.randint(0, 1) :]
            )
        yield line


def test_json_schema_profile_matches_python_parser(spark):
    valid_json = (
        '{"a":-1.5e3,"b":"x\\u00e9\\n","c":[0,{"d":null}],"e":true,"f":{},"":10} '
    )
    texts = list(
        generate_corrupted_texts(
            valid_json, "{}[]\",:\\ \t\n\x0c\x00\ufeff/*'+-.0eEa", 20_000
        )
    )
    expected = Counter()
    for text in texts:
        try:
            parsed = json.loads(text)
        except ValueError:
            continue
        if isinstance(parsed, dict):
            expected.update(
                (name, JSON_TYPES[type(value)]) for name, value in parsed.items()
            )
    profile_df = profile_order_feed_schema(landed_lines(spark, "orders", *texts))
    assert {row[:2]: row[2] for row in collect_sorted_rows(profile_df)} == expected


def test_invalid_unicode_and_deep_nesting_do_not_fail_jobs(spark):
    values = [
        '{"\\ud800":1,"\\ud801":2,"a":3}',
        "[" * 900 + "]" * 900,
        "1e999",
        "9" * 500,
    ]
    bodies = ['{"executed_query":{"status":%s}}' % value for value in values]
    calls_df = frame(
        spark,
        "query_calls",
        *(make_call(*call_args) for call_args in enumerate(bodies)),
    )
    assert collect_sorted_rows(outcomes(calls_df), "outcome", "status") == [
        ("ok", None)
    ] * len(values)
    lines_df = landed_lines(
        spark, "orders", *('{"order_id":%s}' % value for value in values)
    )
    assert collect_sorted_rows(parse_order_lines(lines_df), "verdict") == [
        ("bad_id",)
    ] * len(values)
    assert collect_sorted_rows(profile_order_feed_schema(lines_df), "json_type") == [
        ("array",),
        ("number",),
        ("object",),
    ]


def test_parses_objects_exceeding_spark_parser_limits(spark):
    values = ['"%s"' % ("x" * 21_000_000), '{"%s":1}' % ("n" * 60_000), "7" * 1100]
    values += ["[" * 1100 + "]" * 1100]
    bodies = [
        '{"results":[{"error":%s},{"error":0.%s}]}' % (v, "0" * 1100) for v in values
    ]
    bodies += [
        '{"results":[{"events":[{"event":"row","data":%s}]}]}' % v for v in values[1:]
    ]
    calls_df = frame(
        spark,
        "query_calls",
        *(make_call(*call_args) for call_args in enumerate(bodies)),
    )
    outcome_rows = collect_sorted_rows(outcomes(calls_df), "outcome", "n_rows")
    assert outcome_rows == [("ok", 1)] * 3 + [("query_error", None)] * 4
    assert collect_sorted_rows(explode_errors(calls_df, text=error_json)) == [
        (n, 0, v) for n, v in enumerate(values)
    ]
    assert spark.conf.get("spark.sql.variant.allowDuplicateKeys") == "false"


def test_events_and_errors_preserve_values_that_spark_would_alter(spark):
    values = [
        "1e400",
        "1234567890" * 4 + "12",
        '"\\ud800"',
        '[-1.5E-3,{"a":null},true]',
        "7",
    ]
    events = ['{"data":%s,"event":"row"}' % value for value in values]
    bodies = (
        '{"results":[3,{"error":%s,"events":[0,%s]}]}' % pair
        for pair in zip(values, events)
    )
    calls_df = frame(
        spark,
        "query_calls",
        *(make_call(*call_args) for call_args in enumerate(bodies)),
    )
    assert collect_sorted_rows(row_events(calls_df)) == [
        (n, 1, 1, 1, event) for n, event in enumerate(events)
    ]
    assert collect_sorted_rows(explode_errors(calls_df, text=error_json)) == [
        (n, 1, v) for n, v in enumerate(values)
    ]


def test_csv_line_is_malformed_unless_it_round_trips(spark):
    def parse_fields(text):
        fields = next(csv.reader([text]), [])
        quoting_variants = [
            [
                '"' + field.replace('"', '""') + '"',
                *([] if set(field) & set('",') else [field]),
            ]
            for field in fields
        ]
        return (
            fields
            if len(fields) == 5 and text in map(",".join, product(*quoting_variants))
            else None
        )

    texts = list(
        generate_corrupted_texts('1,"2",3.5,04-03-2026,"a,""b"" c"', '"", \\x😀', 5000)
    )
    parsed_df = parse_payment_lines(landed_lines(spark, "payments", *texts))
    for line_id, status, memo in collect_sorted_rows(
        parsed_df, "line_id", "verdict", "memo"
    ):
        fields = parse_fields(texts[line_id])
        assert (status == "malformed") == (fields is None)
        assert memo == (fields and fields[4] or None)
