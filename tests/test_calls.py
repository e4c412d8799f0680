"""Check queries that return JSON or mined error templates against plain Python results."""

import json

import pytest

from martflow.calls import queries, responses, spec_sql
from martflow.calls.templates import summarize_error_templates
from tests.support import (
    assert_same_table,
    parse_test_time,
    make_call,
    query_duckdb,
    frame,
    collect_sorted_rows,
)

JSON_TYPES = {
    bool: "boolean",
    int: "number",
    float: "number",
    str: "string",
    list: "array",
}


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def read_logged_calls(data_dir):
    return query_duckdb(
        data_dir, "SELECT DISTINCT * FROM query_calls ORDER BY call_id"
    ).to_pylist()


def extract_array_objects(value, field_name):
    """Return (position, element) pairs for the objects in a JSON array field."""
    elements = value.get(field_name) if isinstance(value, dict) else None
    indexed = enumerate(elements if isinstance(elements, list) else [])
    return [
        (position, element)
        for position, element in indexed
        if isinstance(element, dict)
    ]


def parse_call_results(call):
    try:
        return extract_array_objects(json.loads(call["body"] or ""), "results")
    except ValueError:
        return []


def collect_with_parsed_json(df):
    return [(*row[:-1], json.loads(row[-1])) for row in collect_sorted_rows(df)]


def test_request_bodies_round_trip_parameters(spark, data_dir):
    expected = []
    for call in read_logged_calls(data_dir):
        body, params = {"sqlQueryId": call["sql_query_id"]}, call["params"]
        if params is not None:
            body["params"] = {p["param_name"]: p["param_value"] for p in params if p}
            body["params"].pop(None, None)
        if call["environment"] in ("prod", "preprod"):
            n_params = None if params is None else len(body["params"])
            expected.append((call["call_id"], params is not None, n_params, body))
    requests_df = queries.request_to_json(spark, data_dir)
    actual_df = requests_df.select("call_id", "has_params", "n_params", "request_json")
    assert collect_with_parsed_json(actual_df) == expected


def test_row_events_preserve_positions_and_content(spark, data_dir):
    expected = []
    for call in read_logged_calls(data_dir):
        rows = [
            (result_pos, event_pos, event)
            for result_pos, result in parse_call_results(call)
            for event_pos, event in extract_array_objects(result, "events")
            if event.get("event") == "row"
        ]
        expected += [
            (call["call_id"], *row[:2], n, row[2]) for n, row in enumerate(rows, 1)
        ]
    assert collect_with_parsed_json(queries.response_rows(spark, data_dir)) == expected


def test_response_errors_returns_truthy_error_fields(spark, data_dir):
    def describe_error(error):
        code = error.get("code") if isinstance(error, dict) else None
        return (
            JSON_TYPES.get(type(error), "object"),
            code if isinstance(code, str) else None,
            error,
        )

    assert collect_with_parsed_json(queries.response_errors(spark, data_dir)) == [
        (call["call_id"], position, *describe_error(result["error"]))
        for call in read_logged_calls(data_dir)
        for position, result in parse_call_results(call)
        if result.get("error")
    ]


def test_detects_error_with_unicode_escaped_key(spark):
    calls_df = frame(
        spark, "query_calls", make_call(1, '{"results":[{"\\u0065rror":1}]}')
    )
    assert collect_sorted_rows(responses.explode_errors(calls_df)) == [(1, 0)]


def test_templates_group_errors_by_pattern_and_mask_variables(spark):
    # Synthetic error messages.
    names = ["ann", "bo", "cyrille", "dörte", "eli"]
    errors = [
        {"code": "A", "message": f"user {n} may not join team {n}s today"}
        for n in names
    ]
    errors += [f"no table raw.{n} in snapshot {i}f{i}" for i, n in enumerate(names)]
    errors += [
        {"message": f"cannot read '{n} x' at line {i}."} for i, n in enumerate(names)
    ]
    errors += ["no table a.b.c in snapshot 7e" + "\n  in some.frame:12" * 500]
    errors += ["disk is full", "disk is gone", {"code": "B"}, [None], " "]
    errors += ["word " * 3000 + suffix for suffix in ("first", "second")]
    calls = [
        make_call(i, json.dumps({"results": [{"error": error}]}))
        for i, error in enumerate(errors)
    ]
    recent_call = make_call(
        99,
        '{"results":[{"error":"quota 1.5 spent"}]}',
        started_at=parse_test_time("01-31"),
    )
    templates_df = summarize_error_templates(
        frame(spark, "query_calls", *calls, *calls, recent_call)
    )
    assert collect_sorted_rows(
        templates_df, "template", "n_errors", "n_uncoded", "is_new"
    ) == [
        ("cannot read <text> at line <number>.", 5, 5, False),
        ("disk is full", 1, 1, False),
        ("disk is gone", 1, 1, False),
        ("no table <name> in snapshot <id>", 6, 6, False),
        ("quota <number> spent", 1, 1, True),
        ("user <*> may not join team <*> today", 5, 0, False),
        ("word " * 3000 + "first", 1, 1, False),
        ("word " * 3000 + "second", 1, 1, False),
    ]


def test_new_short_error_is_not_merged_into_existing_templates(spark):
    # Synthetic error messages.
    day_by_word = {
        "refused": "01-01",
        "reset": "01-02",
        "closed": "01-03",
        "hijacked": "01-31",
    }
    calls = (
        make_call(
            n,
            '{"results":[{"error":"connection %s"}]}' % word,
            started_at=parse_test_time(day),
        )
        for n, (word, day) in enumerate(day_by_word.items())
    )
    templates_df = summarize_error_templates(frame(spark, "query_calls", *calls))
    assert collect_sorted_rows(templates_df.filter("is_new"), "template") == [
        ("connection hijacked",)
    ]


def test_stale_partitions_omits_broadcast_hint_above_row_limit(
    spark, awkward_dir, monkeypatch
):
    monkeypatch.setattr("martflow.operators.skew.MAX_BROADCAST_ROWS", 0)
    stale_df = queries.stale_partitions(spark, awkward_dir)
    assert (
        "Hint"
        not in spark.sql("EXPLAIN EXTENDED TABLE {rows}", rows=stale_df).first().plan
    )
    assert_same_table(
        stale_df.toArrow(), query_duckdb(awkward_dir, spec_sql.STALE_PARTITIONS)
    )
