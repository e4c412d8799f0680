"""Reload audits for incorrect launch dates, concurrent writes and stale partitions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martflow.calls.requests import param_value
from martflow.calls.responses import is_http_success, with_failure_flag
from martflow.functions.times import (
    MICROS_PER_SECOND,
    day_of,
    epoch_micros,
    format_launch_date,
    parse_launch_date,
)
from martflow.operators.intervals import overlapping_pairs
from martflow.operators.pruning import prune_by_ids
from martflow.operators.skew import find_hot_keys, broadcast_or_salted_join, lookup_join
from martflow.runs.schedule import nominal_time, filter_runs_by_kind
from martflow.sources.scratch import ScratchSpace
from martflow.sources.tables import ORDERS

# Calls with the same values in these columns write to the same partition.
PARTITION_KEY = ["org_id", "environment", "sql_query_id", "launch_date"]


def filter_partition_calls(calls: DataFrame) -> DataFrame:
    """Add the raw ``launch_date`` parameter and keep calls with a complete partition key."""
    return calls.withColumn("launch_date", param_value("launch_date")).dropna(
        subset=PARTITION_KEY
    )


def audit_launch_dates(calls: DataFrame, runs: DataFrame) -> DataFrame:
    """Compare the launch date sent by each reload call with its run's nominal date."""
    expected_dates = filter_runs_by_kind(runs, "reload").select(
        "run_id", format_launch_date(nominal_time()).alias("expected_text")
    )
    calls = calls.filter(F.col("run_id").isNotNull())
    sent_dates = calls.select(
        "call_id", "run_id", param_value("launch_date").alias("sent_text")
    )
    sent = F.col("sent_text")
    expected = F.col("expected_text")
    verdict = (
        F.when(expected.isNull(), "no_run_date")
        .when(sent.isNull(), "missing")
        .when(sent == expected, "correct")
        .when(sent == F.regexp_replace(expected, "^(..)-(..)", "$2-$1"), "swapped")
        .when(parse_launch_date(sent).isNull(), "invalid")
        .otherwise("other_day")
    )
    hot_run_keys = find_hot_keys(calls, "run_id")
    joined = lookup_join(
        sent_dates.distinct(), expected_dates, hot_run_keys, ["call_id"], "inner"
    )
    return joined.select("call_id", sent, expected, verdict.alias("verdict"))


def find_concurrent_reloads(calls: DataFrame) -> DataFrame:
    """Find pairs of concurrent calls on the same partition, with their overlap in seconds."""
    intervals = (
        filter_partition_calls(calls.filter(F.col("elapsed_ms") > 0))
        .select(
            *PARTITION_KEY, F.col("call_id").alias("id"), "started_at", "elapsed_ms"
        )
        .distinct()
        .withColumn("start", epoch_micros(F.col("started_at")))
        .withColumn("end", F.col("start") + F.col("elapsed_ms").cast("bigint") * 1000)
    )
    return overlapping_pairs(intervals, PARTITION_KEY).select(
        F.col("first_id").alias("first_call_id"),
        F.col("second_id").alias("second_call_id"),
        "launch_date",
        (F.col("shared") / MICROS_PER_SECOND).alias("overlap_seconds"),
    )


def find_unloaded_changes(
    raw_orders: DataFrame, calls: DataFrame, saved_queries: DataFrame, mart_name: str
) -> DataFrame:
    """Find each order date's last successful reload and count the changes ingested after it."""
    reload_queries = saved_queries.filter(F.col("sql_text").contains(mart_name))
    query_key = F.xxhash64("sql_query_id").alias("query_key")
    candidate_calls = prune_by_ids(
        calls.select("*", query_key), reload_queries.select(query_key), "query_key"
    )
    dated_calls = candidate_calls.withColumn("launch_date", param_value("launch_date"))
    last_reloads, n_days = ScratchSpace(calls.sparkSession).keep_counted(
        with_failure_flag(
            dated_calls.filter(is_http_success() & F.col("launch_date").isNotNull())
        )
        .filter(~F.col("failed"))
        .groupBy(
            "sql_query_id", parse_launch_date(F.col("launch_date")).alias("order_date")
        )
        .agg(F.max("started_at").alias("started_at"))
        .join(reload_queries, "sql_query_id", "left_semi")
        .groupBy("order_date")
        .agg(F.max("started_at").alias("last_reload_at"))
    )
    is_loaded = (F.col("ingested_at") <= F.col("last_reload_at")).eqNullSafe(True)
    changes = (
        raw_orders.filter(F.col("ordered_at").isNotNull())
        .dropDuplicates(ORDERS.key)
        .withColumn("order_date", day_of("ordered_at"))
    )
    return (
        broadcast_or_salted_join(
            changes, last_reloads, n_days, ["order_date"], ["order_id"]
        )
        .groupBy("order_date", "last_reload_at")
        .agg(
            F.count("*").alias("n_changes"), F.count_if(~is_loaded).alias("n_unloaded")
        )
    )
