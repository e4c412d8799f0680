"""Outcome counts and change detection for scheduled catalog lookups."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martflow.calls.requests import deduplicate_calls
from martflow.calls.responses import (
    all_events,
    has_errors,
    has_failed,
    is_http_success,
    is_row_event,
    row_count,
    with_response,
)
from martflow.functions.json import as_string
from martflow.operators.ordered import max_before, with_running_aggregates
from martflow.operators.pruning import prune_by_ids
from martflow.operators.skew import find_hot_keys, lookup_join
from martflow.runs.schedule import filter_runs_by_kind
from martflow.sources.scratch import materialize


def count_lookup_outcomes(calls: DataFrame, runs: DataFrame) -> DataFrame:
    """Count valid 2xx lookup responses per workflow, by whether they contain rows and errors.

    A caller that only checks the row count mistakes ``n_false_empty`` cases for "no such table".
    """
    rows_flag = F.col("has_rows")
    errors_flag = F.col("has_errors")
    conditions = {
        "n_calls": F.lit(True),
        "n_found": rows_flag & ~errors_flag,
        "n_empty": ~rows_flag & ~errors_flag,
        "n_partial": rows_flag & errors_flag,
        "n_false_empty": ~rows_flag & errors_flag,
    }
    responses = (
        with_response(_prefilter_lookup_responses(calls, runs))
        .filter(~F.col("is_malformed"))
        .withColumns({"has_rows": row_count() > 0, "has_errors": has_errors()})
        .select("call_id", "run_id", rows_flag, errors_flag)
    )
    return (
        deduplicate_calls(responses)
        .groupBy("run_id")
        .agg(
            *(
                F.count_if(condition).alias(name)
                for name, condition in conditions.items()
            )
        )
        .join(filter_runs_by_kind(runs, "lookup"), "run_id")
        .groupBy("workflow_id")
        .agg(*(F.sum(name).alias(name) for name in conditions))
    )


def detect_lookup_changes(calls: DataFrame, runs: DataFrame) -> DataFrame:
    """Find schemas added or removed between a workflow's consecutive successful lookups."""
    schemas = F.transform(
        F.filter(all_events(), is_row_event),
        lambda event: as_string(event["data"]["schema_name"]),
    )
    calls = _prefilter_lookup_responses(calls, runs)
    responses = (
        with_response(
            calls, "struct<event: string, data: struct<schema_name: variant>>"
        )
        .filter(~has_failed())
        .withColumn("answer", F.array_distinct(F.array_compact(schemas)))
        .select("call_id", "run_id", "started_at", "answer")
        .distinct()
    )
    lookup_runs = filter_runs_by_kind(runs, "lookup").select("run_id", "workflow_id")
    responses = materialize(
        lookup_join(
            responses, lookup_runs, find_hot_keys(calls, "run_id"), ["call_id"], "inner"
        )
    )
    with_previous = with_running_aggregates(
        responses,
        find_hot_keys(responses, "workflow_id"),
        ["started_at", "call_id"],
        previous=max_before(F.struct("started_at", "call_id", "answer")),
    )

    def diff_schemas(kind: str, left_col: str, right_col: str) -> Column:
        return F.transform(
            F.array_except(left_col, right_col),
            lambda name: F.struct(
                name.alias("schema_name"), F.lit(kind).alias("change_kind")
            ),
        )

    added = diff_schemas("appeared", "answer", "previous.answer")
    removed = diff_schemas("vanished", "previous.answer", "answer")
    return with_previous.select("*", F.inline(F.concat(added, removed))).select(
        "call_id",
        "schema_name",
        "workflow_id",
        F.col("previous.call_id").alias("previous_call_id"),
        "change_kind",
    )


def _prefilter_lookup_responses(calls: DataFrame, runs: DataFrame) -> DataFrame:
    """Filter to 2xx calls from lookup runs before parsing bodies. May include false positives."""
    return prune_by_ids(
        calls.filter(is_http_success()), filter_runs_by_kind(runs, "lookup"), "run_id"
    )
