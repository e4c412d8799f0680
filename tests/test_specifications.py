"""Check query results against their DuckDB SQL specifications."""

from concurrent.futures import ThreadPoolExecutor
from importlib import import_module
from importlib.util import find_spec
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from martflow.registry import PACKAGES, all_queries, get_package_queries
from martflow.session import GRAPH_MAX_TASK_LINKS, HOT_KEY_MIN_ROWS, session_options
from martflow.sources.tables import SOURCES, table_path
from tests.support import assert_same_table, query_duckdb

QUERIES = all_queries()
SPECIFICATIONS = {
    name: sql
    for package in PACKAGES
    if find_spec(f"martflow.{package}.spec_sql")
    for name in get_package_queries(package)
    if (
        sql := getattr(
            import_module(f"martflow.{package}.spec_sql"), name.upper(), None
        )
    )
}

# These queries return estimates, JSON text, file counts or model output and are tested separately.
QUERIES_WITHOUT_SQL_SPEC = (
    "approx_call_latency",
    "approx_customer_rollup",
    "approx_hot_keys",
    "call_duration_model",
    "error_message_templates",
    "landing_compaction",
    "order_cancel_risk",
    "order_volume_forecast",
    "request_to_json",
    "response_errors",
    "response_rows",
    "saved_query_replay",
)

# These queries prune files or stream them in place when a source has multiple files.
FILE_BASED_QUERIES = (
    "incremental_mart_refresh",
    "mart_late_data_refresh",
    "stream_payment_totals",
    "orders_upsert",
    "extract_sources",
    "category_day_reload",
)

# Force the large-table code paths on small inputs, in a time zone with daylight saving time.
LARGE_SCALE_OPTIONS = {
    HOT_KEY_MIN_ROWS.key: "5",
    GRAPH_MAX_TASK_LINKS.key: "16",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.session.timeZone": "America/New_York",
}


@pytest.fixture(scope="module", params=["sample_dir", "awkward_dir", "empty_dir"])
def outcome(request, spark):
    """Run queries with a SQL spec concurrently; return the data directory and futures by name."""
    data_dir = request.getfixturevalue(request.param)

    def run_query(name):
        return QUERIES[name](spark, data_dir).toArrow()

    options = LARGE_SCALE_OPTIONS if request.param == "awkward_dir" else {}
    with session_options(spark, options), ThreadPoolExecutor(6) as pool:
        return data_dir, {
            name: pool.submit(run_query, name) for name in reversed(SPECIFICATIONS)
        }


@pytest.mark.parametrize("name", SPECIFICATIONS)
def test_query_matches_sql_spec(outcome, name):
    data_dir, futures = outcome
    assert_same_table(
        futures[name].result(), query_duckdb(data_dir, SPECIFICATIONS[name])
    )


@pytest.fixture(scope="module")
def from_many_files(spark, awkward_dir, tmp_path_factory):
    """Run file-based queries on edge-case sources, each split into three files by ingestion time."""
    data_dir = str(tmp_path_factory.mktemp("many_files"))
    for source in SOURCES:
        rows = pq.read_table(table_path(awkward_dir, source.table)).sort_by(
            "ingested_at"
        )
        table_dir = Path(table_path(data_dir, source.table))
        rows_per_file = rows.num_rows // 3 + 1
        table_dir.mkdir()
        for part in range(3):
            pq.write_table(
                rows.slice(part * rows_per_file, rows_per_file),
                table_dir / f"{part}.parquet",
            )

    def run_query(name):
        return QUERIES[name](spark, data_dir).toArrow()

    with ThreadPoolExecutor(6) as pool:
        return {name: pool.submit(run_query, name) for name in FILE_BASED_QUERIES}


@pytest.mark.parametrize("name", FILE_BASED_QUERIES)
def test_query_matches_sql_spec_with_multi_file_sources(
    from_many_files, awkward_dir, name
):
    assert_same_table(
        from_many_files[name].result(), query_duckdb(awkward_dir, SPECIFICATIONS[name])
    )


def test_all_non_exempt_queries_have_sql_spec():
    assert QUERIES.keys() - SPECIFICATIONS.keys() == set(QUERIES_WITHOUT_SQL_SPEC)


@pytest.mark.parametrize("name", QUERIES_WITHOUT_SQL_SPEC)
def test_query_without_sql_spec_returns_no_rows_for_empty_tables(
    spark, empty_dir, name
):
    assert QUERIES[name](spark, empty_dir).collect() == []
