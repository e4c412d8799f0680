"""Call log reports that run against a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martflow.calls import (
    failures,
    health,
    lookups,
    reloads,
    requests,
    responses,
    templates,
)
from martflow.functions.json import json_type
from martflow.sources.tables import read_table, read_tables
from martflow.sources.warehouse import Warehouse


def request_to_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialize each call's query id and parameters to the JSON body the query service expects."""
    return requests.build_request_bodies(read_table(spark, data_dir, "query_calls"))


def parameter_binding_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find calls with an unknown query or parameters that don't match the query's placeholders."""
    return requests.find_binding_errors(
        *read_tables(spark, data_dir, "query_calls", "saved_queries")
    )


def call_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each call's outcome, status and row count as interpreted by a reload job."""
    return responses.outcomes(read_table(spark, data_dir, "query_calls"))


def response_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse bodies into a typed table, quarantine malformed ones and return per-call counts."""
    archive = responses.ResponseArchive(Warehouse.fresh(spark))
    archive.rebuild(read_table(spark, data_dir, "query_calls"))
    return archive.counts()


def response_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each valid response's status from ``executed_query`` or ``executedQuery``."""
    calls = read_table(spark, data_dir, "query_calls")
    return responses.select_from_valid_responses(calls, F.col("status"))


def response_row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in each valid response, across all of its results."""
    calls = read_table(spark, data_dir, "query_calls")
    return responses.select_from_valid_responses(
        calls, responses.row_count().alias("n_rows")
    )


def response_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per row event, numbered in response order."""
    return responses.row_events(read_table(spark, data_dir, "query_calls"))


def response_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract every truthy error value from the responses, regardless of its JSON type."""
    return responses.explode_errors(
        read_table(spark, data_dir, "query_calls"),
        error_type=json_type,
        error_code=responses.error_code,
        error_json=responses.error_json,
    )


def http_failure_triage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each failed request by origin: network, intermediary or service."""
    return failures.classify_failures(read_table(spark, data_dir, "query_calls"))


def error_code_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five error codes per week, with counts of affected calls and organisations."""
    return failures.rank_error_codes(read_table(spark, data_dir, "query_calls"))


def error_message_templates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group free-text errors into templates to detect new error types even without a code."""
    return templates.summarize_error_templates(
        read_table(spark, data_dir, "query_calls")
    )


def retry_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each reload or lookup run as first-try success, recovered, failed or no call."""
    return failures.summarize_run_retries(
        *read_tables(spark, data_dir, "workflow_runs", "query_calls")
    )


def saved_query_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily call and failure counts and exact latency percentiles per saved query."""
    return health.compute_daily_health(
        *read_tables(spark, data_dir, "query_calls", "saved_queries")
    )


def approx_call_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate latency percentiles and count five-minute timeouts per query and environment."""
    return health.estimate_latency(read_table(spark, data_dir, "query_calls"))


def launch_date_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each reload call's launch date against its run date, e.g. for swapped day and month."""
    return reloads.audit_launch_dates(
        *read_tables(spark, data_dir, "query_calls", "workflow_runs")
    )


def overlapping_reloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find concurrent reloads of the same partition that may have overwritten each other."""
    return reloads.find_concurrent_reloads(read_table(spark, data_dir, "query_calls"))


def stale_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the order changes not yet loaded into each daily partition of the orders mart."""
    tables = read_tables(spark, data_dir, "raw_orders", "query_calls", "saved_queries")
    return reloads.find_unloaded_changes(*tables, mart_name="marts.mart_orders")


def silent_lookup_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count lookup outcomes, separating truly empty results from errors that returned no rows."""
    return lookups.count_lookup_outcomes(
        *read_tables(spark, data_dir, "query_calls", "workflow_runs")
    )


def lookup_result_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a change feed of the schemas that a looked-up table was added to or removed from."""
    return lookups.detect_lookup_changes(
        *read_tables(spark, data_dir, "query_calls", "workflow_runs")
    )
