"""Tests for physical plan properties that results on small datasets cannot reveal."""

import re
from datetime import date

import pytest

from martflow.registry import all_queries
from martflow.session import session_options
from martflow.sources.tables import ORDERS, Sources

QUERIES = all_queries()

# Maximum number of shuffles per query when neither side of a join is small enough to broadcast.
SHUFFLE_BUDGETS = {
    "transform_orders": 1,
    "aggregate_metrics": 7,
    "mart_rollup": 5,
    "mart_trailing_week": 6,
    "order_payment_reconciliation": 3,
    "duplicate_charges": 1,
    "revision_gaps": 1,
    "orders_segment_as_of": 2,
    "customer_summary": 8,
    "check_freshness": 2,
    "catalog_drift": 1,
    "overlapping_reloads": 4,
    "missed_ticks": 1,
    "launch_date_format": 0,
}


def get_physical_plan(df):
    spark = df.sparkSession
    options = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.maxMetadataStringLength": "2000",
    }
    with session_options(spark, options):
        return spark.sql("EXPLAIN TABLE {rows}", rows=df).first().plan


@pytest.fixture
def plan(spark, sample_dir):
    return lambda name: get_physical_plan(QUERIES[name](spark, sample_dir))


@pytest.mark.parametrize("name", SHUFFLE_BUDGETS)
def test_plan_is_jvm_only_and_within_shuffle_budget(plan, name):
    plan_text = plan(name)
    assert plan_text.count("Exchange hashpartitioning") <= SHUFFLE_BUDGETS[name]
    assert "FileScan" in plan_text
    assert not re.search(
        "EvalPython|InArrow|NestedLoop|Cartesian|SinglePartition|Broadcast", plan_text
    )


def test_mart_prunes_all_string_columns_except_segment(plan):
    assert set(re.findall(r"(\w+):string", plan("aggregate_metrics"))) == {"segment"}


@pytest.mark.parametrize(
    "name",
    ["call_outcomes", "response_errors", "silent_lookup_failures", "job_readiness"],
)
def test_json_is_parsed_once_with_python_udf_only_as_fallback(plan, name):
    lines = plan(name).splitlines()
    assert (
        sum(line.count("parseJson") for line in lines if "pythonUDF" not in line) == 1
    )
    assert all("exact_json(CASE WHEN" in line for line in lines if "EvalPython" in line)


@pytest.mark.parametrize("name", ["call_outcomes", "job_readiness"])
def test_json_reports_shuffle_once(plan, name):
    assert plan(name).count("Exchange") == 1


def test_response_bodies_are_shuffled_only_for_duplicate_calls(plan):
    [_, shuffle_input_plan] = plan("response_rows").split(
        "Exchange hashpartitioning(call_id"
    )
    assert "LeftSemi" in shuffle_input_plan.split("FileScan")[0]


@pytest.mark.parametrize(
    "name, column", [("aggregate_metrics", "order_id"), ("top_products", "paid_at")]
)
def test_not_null_filter_is_pushed_down_to_payments_scan(plan, name, column):
    [scan] = (line for line in plan(name).splitlines() if "raw_payments" in line)
    assert f"IsNotNull({column})" in scan


@pytest.mark.parametrize("name", ["top_products", "error_code_ranking"])
def test_rank_limit_is_applied_before_shuffle(plan, name):
    assert re.search("WindowGroupLimit .* Partial", plan(name))


def test_bound_parameters_are_pushed_down_to_scan(plan):
    assert "EqualTo(table_name,shops)" in plan("watched_table_entries")


def test_saved_queries_reuse_materialized_inputs(plan):
    assert "raw_orders.parquet" not in plan("saved_query")


def test_reload_date_range_is_pushed_down_to_scan(spark, sample_dir):
    days = [date(2026, 3, 4), date(2026, 3, 6)]
    plan_text = get_physical_plan(Sources.read(spark, sample_dir).on_days(ORDERS, days))
    assert "GreaterThanOrEqual(ordered_at,2026-03-04T00:00)" in plan_text
    assert "LessThan(ordered_at,2026-03-07T00:00)" in plan_text
