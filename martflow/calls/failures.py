"""Failure classification, error code ranking and retry outcomes for logged calls."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martflow.calls.requests import has_known_environment, deduplicate_calls
from martflow.calls.responses import (
    error_code,
    explode_errors,
    is_http_success,
    with_failure_flag,
)
from martflow.functions.text import clean_code, null_if_empty, url_host
from martflow.functions.times import day_of, start_of_week

# Header that identifies a response as coming from the query service.
REQUEST_ID_HEADER = "x-request-id"
UNCODED = "UNCODED"


def failed_requests(calls: DataFrame) -> DataFrame:
    """Return calls that were sent but got no response or a non-2xx status code."""
    return calls.filter(has_known_environment() & ~is_http_success())


def classify_failures(calls: DataFrame) -> DataFrame:
    """Classify each failed request by origin: network, service or intermediary.

    A response with neither a body nor a request id probably came from a proxy or load balancer.
    """
    id_headers = F.filter(
        "headers", lambda header: F.lower(header["header_name"]) == REQUEST_ID_HEADER
    )
    request_id = null_if_empty(F.get(id_headers, 0)["header_value"])
    origin = (
        F.when(F.col("http_code").isNull(), "network")
        .when(
            null_if_empty(F.col("body")).isNull() & F.col("request_id").isNull(),
            "intermediary",
        )
        .otherwise("service")
    )
    return (
        failed_requests(calls)
        .withColumns({"host": url_host("url"), "request_id": request_id})
        .select("call_id", "http_code", "host", "request_id", origin.alias("origin"))
        .distinct()
    )


def canonical_error_code(error: Column) -> Column:
    return F.coalesce(clean_code(error_code(error)), F.lit(UNCODED))


def rank_error_codes(calls: DataFrame, top_n: int = 5) -> DataFrame:
    """Return the top error codes per week, with counts of affected calls and organisations."""
    rank_window = Window.partitionBy("week_start").orderBy(
        F.desc("n_errors"), "error_code"
    )
    return (
        explode_errors(calls, "org_id", "started_at", error_code=canonical_error_code)
        .groupBy(start_of_week(day_of("started_at")).alias("week_start"), "error_code")
        .agg(
            F.count("*").alias("n_errors"),
            F.count_distinct("call_id").alias("n_calls"),
            F.count_distinct("org_id").alias("n_orgs"),
        )
        .withColumn("place", F.row_number().over(rank_window))
        .filter(F.col("place") <= top_n)
        .select("week_start", "place", "error_code", "n_errors", "n_calls", "n_orgs")
    )


def summarize_run_retries(runs: DataFrame, calls: DataFrame) -> DataFrame:
    """Classify each reload or lookup run as first-try success, recovered, failed or no call."""
    attempt = F.struct("try_number", "started_at", "call_id")
    run_stats = (
        deduplicate_calls(with_failure_flag(calls.filter(F.col("run_id").isNotNull())))
        .groupBy("run_id")
        .agg(
            F.count("*").alias("n_calls"),
            F.min(attempt)["call_id"].alias("first_call_id"),
            F.min(F.when(~F.col("failed"), attempt))["call_id"].alias("good_call_id"),
            F.sum("elapsed_ms").alias("spent_ms"),
        )
    )
    outcome = (
        F.when(F.col("n_calls").isNull(), "no_call")
        .when(F.col("good_call_id").isNull(), "failed")
        .when(F.col("good_call_id") == F.col("first_call_id"), "first_try")
        .otherwise("recovered")
    )
    return (
        runs.filter(F.col("workflow_kind").isin("reload", "lookup"))
        .join(run_stats, "run_id", "left")
        .select(
            "run_id",
            F.zeroifnull("n_calls").alias("n_calls"),
            outcome.alias("outcome"),
            "good_call_id",
            F.zeroifnull("spent_ms").alias("spent_ms"),
        )
    )
