import json
import re
from concurrent.futures import ThreadPoolExecutor

import duckdb
import pytest
from pyspark.errors import AnalysisException, ParseException

from martflow.catalog.live import LiveCatalog
from martflow.catalog.lookup import find_table
from martflow.plans.queries import saved_query_replay
from martflow.plans.replay import Replay, _StatementReplay
from martflow.plans.saved_queries import SavedQueries, UnknownQueryError
from martflow.plans.statement import (
    QuotedPlaceholderError,
    Statement,
    UnboundParameterError,
)
from martflow.plans.time_limit import QueryTimeoutError
from martflow.sources.tables import create_single_row_df, read_table, table_path
from tests.support import make_call, query_duckdb, frame, params, collect_sorted_rows

# Synthetic SQL injection payloads and escaping edge cases.
SQL_INJECTION_VALUES = [
    "x' OR 'a'='a",
    "\\",
    "\\' OR true --",
    "a\\nb",
    "${spark.master}",
    "{{other}} {numbers} :p0 ?",
    "two\nlines 😀",
    "''",
    "",
]


def test_statements_are_resolved_by_id_at_run_time(spark, warehouse, sample_dir):
    reader = SavedQueries(warehouse)
    SavedQueries(warehouse).save_all(read_table(spark, sample_dir, "saved_queries"))
    for number in (1, 2):
        SavedQueries(warehouse).save("mine", f"SELECT {number};")
        assert collect_sorted_rows(reader.run("mine")) == [(number,)]
    assert (
        reader.table.read().count()
        == read_table(spark, sample_dir, "saved_queries").count() + 1
    )


def test_unknown_ids_and_unbound_parameters_are_rejected_before_running(warehouse):
    saved_queries = SavedQueries(warehouse)
    table = warehouse.table("notes", "text string")
    saved_queries.save(
        "write", f"INSERT INTO {table.name} SELECT {{{{a}}}} || {{{{b}}}}"
    )
    with pytest.raises(UnknownQueryError):
        saved_queries.run("Write")
    with pytest.raises(UnboundParameterError, match="a, b"):
        saved_queries.run("write", {"A": "x", "b": None})
    assert table.read().isEmpty()
    assert (
        saved_queries.fetch("write", {"a": "x", "b": "y", "extra": "z"})[1].status
        == "finished"
    )
    assert collect_sorted_rows(table.read()) == [("xy",)]


@pytest.mark.parametrize("value", SQL_INJECTION_VALUES)
@pytest.mark.parametrize("table", ["range(1)", "numbers"])
def test_parameter_binding_prevents_sql_injection(spark, value, table):
    statement = Statement(
        "SELECT {{value}}, {{ value }}, {{other}}, '{a}' FROM " + table
    )
    inputs = {"numbers": spark.range(1)} if table == "numbers" else None
    result = statement.bind(spark, {"value": value, "other": "o"}, inputs)
    assert collect_sorted_rows(result) == [(value, value, "o", "{a}")]


def test_placeholders_can_follow_keywords_and_are_case_sensitive(spark):
    sql_text = """WITH n AS (TABLE numbers)
        SELECT CASE WHEN id BETWEEN {{1st}} AND {{x}} THEN {{X}} ELSE {{x}} END FROM n -- the end"""
    param_values = {"1st": "1", "x": "2", "X": "in"}
    result = Statement(sql_text).bind(spark, param_values, {"numbers": spark.range(4)})
    assert collect_sorted_rows(result) == [("2",), ("2",), ("in",), ("in",)]


def test_double_quoted_identifiers_are_supported(spark, warehouse):
    warehouse.table("tables", "table_name string").append(
        create_single_row_df(spark, table_name="shops")
    )
    sql_text = f'SELECT * FROM "{warehouse.database}".tables WHERE table_name = {{{{name}}}} LIMIT 100'
    assert collect_sorted_rows(Statement(sql_text).bind(spark, {"name": "shops"})) == [
        ("shops",)
    ]


def test_inputs_preserve_session_views_and_reject_write_statements(spark, warehouse):
    spark.range(5).createOrReplaceTempView("shadowed")
    views = spark.catalog.listTables()
    inputs = {"shadowed": spark.range(2)}
    assert Statement("TABLE shadowed").bind(spark, None, inputs).count() == 2
    table = warehouse.table("ids", "id bigint")
    with pytest.raises(ParseException):
        Statement(f"INSERT INTO {table.name} TABLE shadowed").bind(spark, None, inputs)
    assert spark.table("shadowed").count() == 5
    assert spark.catalog.listTables() == views


def test_lookup_distinguishes_no_match_from_error(warehouse, awkward_dir):
    catalog_table = warehouse.attach(
        "entries", table_path(awkward_dir, "catalog_entries")
    )
    for name in ("sh%", "it's"):
        lookup = find_table(warehouse, catalog_table, name, "prod")
        assert set(collect_sorted_rows(lookup.entries, "table_name")) == {(name,)}
        assert lookup.report.n_rows == lookup.entries.count()
    no_match_report = find_table(warehouse, catalog_table, "nothing", "prod").report
    assert (no_match_report.status, no_match_report.n_rows) == ("finished", 0)
    with pytest.raises(AnalysisException):
        find_table(warehouse, "no.such_table", "shops", "prod")
    with pytest.raises(ValueError, match="environment"):
        find_table(warehouse, catalog_table, "shops", "Prod")


def test_replay_isolates_errors_and_never_writes(spark, warehouse):
    target = warehouse.table("target", "id bigint")
    sql_by_id = {
        "equal": "SELECT count(*) AS n FROM numbers WHERE id = CAST({{n}} AS INT)",
        "above": "/* note */ SELECT id FROM numbers WHERE id > {{n}} ORDER BY id DESC LIMIT 2",
        "write": f"INSERT INTO {target.name} VALUES (1)",
        "hidden": f"WITH a AS (SELECT 1) INSERT INTO {target.name} TABLE a",
    }
    requests = [
        ("equal", "1"),
        ("equal", "1"),
        ("equal", "9"),
        ("equal", "x"),
        ("equal", None),
    ]
    requests += [
        ("above", "0"),
        ("above", "4"),
        ("write", None),
        ("hidden", None),
        (None, None),
    ]
    calls = [
        make_call(i, sql_query_id=q, params=params(("n", n)))
        for i, (q, n) in enumerate(requests)
    ]
    saved_queries = (
        {"sql_query_id": query_id, "sql_text": sql}
        for query_id, sql in sql_by_id.items()
    )
    replay = Replay(warehouse, {"numbers": spark.range(5)})
    calls_df = frame(spark, "query_calls", *calls * 2)
    outcomes = replay.run(calls_df, frame(spark, "saved_queries", *saved_queries))
    assert collect_sorted_rows(
        outcomes, "sql_query_id", "params_json", "n_calls", "status", "n_rows"
    ) == [
        ("above", '{"n":"0"}', 1, "ok", 2),
        ("above", '{"n":"4"}', 1, "ok", 0),
        ("equal", '{"n":"1"}', 2, "ok", 1),
        ("equal", '{"n":"9"}', 1, "ok", 1),
        ("equal", '{"n":"x"}', 1, "failed", None),
        ("equal", "{}", 1, "unbound", None),
        ("hidden", "{}", 1, "failed", None),
        ("write", "{}", 1, "not_read_only", None),
        (None, "{}", 1, "unknown_query", None),
    ]
    stored_df = outcomes.join(replay.results().dropna(subset="row_json"), "result_id")
    assert collect_sorted_rows(stored_df, "params_json", "row_json") == [
        ('{"n":"0"}', '{"id":3}'),
        ('{"n":"0"}', '{"id":4}'),
        ('{"n":"1"}', '{"n":1}'),
        ('{"n":"9"}', '{"n":0}'),
    ]
    assert (
        "CAST_INVALID_INPUT" in outcomes.filter("params_json LIKE '%x%'").first().error
    )
    assert target.read().isEmpty()


def test_replay_row_counts_match_duckdb(spark, sample_dir):
    sql_by_id = dict(
        collect_sorted_rows(
            read_table(spark, sample_dir, "saved_queries").drop("title")
        )
    )
    outcomes = (
        saved_query_replay(spark, sample_dir)
        .filter("status IN ('ok', 'failed')")
        .collect()
    )
    assert len(outcomes) > 50
    for outcome in outcomes:
        param_values = json.loads(outcome.params_json)
        sql_literals = {
            name: "'" + value.replace("'", "''") + "'"
            for name, value in param_values.items()
        }
        template = sql_by_id[outcome.sql_query_id]
        sql = re.sub(r"\{\{ *(\w+) *\}\}", r"{\1}", template).format_map(sql_literals)
        try:
            assert outcome.n_rows == query_duckdb(sample_dir, sql).num_rows
        except duckdb.Error:
            assert outcome.status == "failed"


def test_replay_stores_and_checksums_results_with_any_schema(spark, warehouse):
    sql_by_id = {
        "left": "SELECT id AS a, CAST(NULL AS BIGINT) AS b FROM numbers",
        "right": "SELECT CAST(NULL AS BIGINT) AS a, id AS b FROM numbers",
        "same": "SELECT id AS a, nullif(id, id) AS b FROM numbers ORDER BY id DESC",
        "odd": "SELECT 1 AS result_id, 2 AS RESULT_ID, NULL AS `a.b`, map(1, 2) AS error",
    }
    calls = (
        make_call(call_id, sql_query_id=query_id)
        for call_id, query_id in enumerate(sql_by_id)
    )
    saved_queries = (
        {"sql_query_id": query_id, "sql_text": sql}
        for query_id, sql in sql_by_id.items()
    )
    replay = Replay(warehouse, {"numbers": spark.range(3)})
    calls_df = frame(spark, "query_calls", *calls)
    outcomes = replay.run(calls_df, frame(spark, "saved_queries", *saved_queries))
    checksums = dict(
        collect_sorted_rows(
            outcomes.filter("status = 'ok'"), "sql_query_id", "checksum"
        )
    )
    assert checksums["same"] == checksums["left"] != checksums["right"]
    [(row_json,)] = collect_sorted_rows(replay.results("odd"), "row_json")
    assert list(json.loads(row_json).values()) == [1, 2, None, "{1 -> 2}"]


@pytest.mark.parametrize(
    "text", ["SELECT '{{x}}'", "SELECT 'it''s %{{ x }}'", "SELECT `{{x}}`"]
)
def test_quoted_placeholder_is_rejected(spark, text):
    with pytest.raises(QuotedPlaceholderError):
        Statement(text).bind(spark, {"x": "1"})


def test_placeholders_and_quotes_in_comments_are_ignored(spark):
    statement = Statement(
        "-- don't pass {{old}}\nSELECT 'a', {{x}} /* {{y}}'s gone */, '--'"
    )
    assert collect_sorted_rows(statement.bind(spark, {"x": "1"})) == [("a", "1", "--")]


def test_timed_out_query_is_cancelled_and_logged_without_affecting_others(
    spark, warehouse
):
    def build_sleep_query(seconds):
        return f"SELECT reflect('java.lang.Thread', 'sleep', {seconds}000L) AS slept FROM range(1)"

    saved_queries = SavedQueries(warehouse)
    saved_queries.save("slow", build_sleep_query(120))
    with ThreadPoolExecutor(1) as pool:
        concurrent_query = pool.submit(spark.sql(build_sleep_query(4)).collect)
        with pytest.raises(QueryTimeoutError):
            saved_queries.fetch("slow", limit_seconds=2)
        assert len(concurrent_query.result()) == 1
    [run] = saved_queries.run_log().collect()
    assert (run.query_id, run.status, run.n_rows) == ("slow", "timed_out", None)
    assert 2 <= run.elapsed_seconds < 60


def test_live_catalog_includes_externally_created_tables(spark, warehouse):
    qualified_name = f"{warehouse.schema('sales').database}.shops"
    spark.sql(
        f"CREATE TABLE {qualified_name} (id int, land string) USING parquet PARTITIONED BY (land)"
    )
    catalog = LiveCatalog(warehouse)
    catalog.refresh()
    assert collect_sorted_rows(catalog.find("shops").entries) == [
        ("sales", "shops", qualified_name, "id,land", "land")
    ]


def replay_saved_query(warehouse, numbers_df, sql_text, param_values):
    calls = (
        make_call(i, sql_query_id="q", params=params(("n", value)))
        for i, value in enumerate(param_values)
    )
    saved_queries = frame(
        warehouse.spark, "saved_queries", {"sql_query_id": "q", "sql_text": sql_text}
    )
    calls_df = frame(warehouse.spark, "query_calls", *calls)
    return Replay(warehouse, {"numbers": numbers_df}).run(calls_df, saved_queries)


@pytest.mark.parametrize("condition", ["id % 3 = {{n}}", "id > {{n}}"])
def test_requests_share_one_scan_and_apply_limit_before_shuffle(
    spark, warehouse, monkeypatch, condition
):
    plans = []
    original_store = _StatementReplay._store

    def explain_and_store(replay, rows):
        original_store(replay, rows)
        plans.append(spark.sql("EXPLAIN TABLE {rows}", rows=rows).first().plan)

    monkeypatch.setattr(_StatementReplay, "_store", explain_and_store)
    sql_text = f"SELECT * FROM numbers WHERE {condition} LIMIT 20"
    outcomes = replay_saved_query(warehouse, spark.range(777), sql_text, "012x")
    assert collect_sorted_rows(outcomes, "status", "n_rows") == [
        ("failed", None),
        *[("ok", 20)] * 3,
    ]
    assert outcomes.dropna(subset="checksum").count() == 3
    [plan] = (plan for plan in plans if "Range (0, 777" in plan)
    assert plan.count("Range (0, 777") == 1
    assert "Exchange hashpartitioning" not in plan.split("Partial")[1]


def test_replay_processes_all_requests_across_broadcast_batches(
    spark, warehouse, monkeypatch
):
    monkeypatch.setattr("martflow.plans.replay.REQUESTS_PER_SCAN", 2)
    sql_text = "SELECT * FROM numbers WHERE id < {{n}}"
    outcomes = replay_saved_query(warehouse, spark.range(9), sql_text, "01234")
    assert collect_sorted_rows(outcomes, "n_rows") == [(n,) for n in range(5)]


def test_replay_propagates_file_read_errors(spark, warehouse, tmp_path):
    # Write an intentionally corrupt Parquet file.
    (tmp_path / "broken.parquet").write_bytes(b"no Parquet file at all")
    numbers_df = spark.read.schema("id bigint").parquet(
        str(tmp_path / "broken.parquet")
    )
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        replay_saved_query(
            warehouse, numbers_df, "SELECT * FROM numbers WHERE id = {{n}}", "1"
        )
