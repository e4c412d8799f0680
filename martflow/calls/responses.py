"""Parse the status, errors and row events from response bodies.

A body is ``{"executed_query": {"status": ...}, "results": [{"error": ..., "events": [...]}]}``.
Every field is optional, and a field of the wrong type is treated as missing.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martflow.calls.requests import has_known_environment, deduplicate_calls_with_bodies
from martflow.functions.exact_json import from_exact_json, result_texts
from martflow.functions.json import as_string, is_truthy, member, with_json_object
from martflow.sources.catalog_table import WholeTable
from martflow.sources.scratch import ScratchSpace
from martflow.sources.warehouse import Warehouse

# Accepted keys for the status object, in order of precedence, and the event type for data rows.
STATUS_MEMBERS = ("executed_query", "executedQuery")
ROW_EVENT = "row"

RAW_RESULTS_SCHEMA = (
    "array<struct<error: string, events: array<string>, data: array<string>>>"
)


def with_response(
    calls: DataFrame,
    event_type: str | None = "struct<event: string>",
    exact: bool = False,
) -> DataFrame:
    """Parse the body and add ``is_malformed``, ``status`` and a non-null ``results`` array.

    Events make up most of a body, so only the fields in ``event_type`` are parsed; ``None`` skips
    events entirely. Set ``exact`` to add an ``exact`` column with lossless JSON for results whose
    values Spark may alter.
    """
    result_fields = "error: variant" + (
        f", events: array<{event_type}>" if event_type else ""
    )
    status_fields = ", ".join(f"{name} map<string, variant>" for name in STATUS_MEMBERS)
    response = F.col("response")
    # The first non-empty object takes precedence, even if only the other one has a status.
    executed_query = F.coalesce(
        *(F.when(F.size(response[key]) > 0, response[key]) for key in STATUS_MEMBERS)
    )
    response_cols = {
        "is_malformed": response.isNull(),
        "status": as_string(executed_query["status"]),
        "results": F.coalesce(response["results"], F.array()),
    }
    schema = f"{status_fields}, results array<struct<{result_fields}>>"
    exact_parser = partial(
        from_exact_json, result_type=RAW_RESULTS_SCHEMA, convert=result_texts
    )
    extra_parsers = {"exact": exact_parser} if exact else {}
    parsed = with_json_object(calls, "response", "body", schema, **extra_parsers)
    return parsed.withColumns(response_cols).drop("response")


def is_http_success() -> Column:
    return F.col("http_code").isNotNull() & F.col("http_code").between(200, 299)


def has_errors() -> Column:
    return F.exists("results", lambda result: is_truthy(result["error"]))


def has_failed() -> Column:
    """Check for a missing or non-2xx response, a malformed body, or an error in any result."""
    return ~is_http_success() | F.col("is_malformed") | has_errors()


def with_failure_flag(calls: DataFrame) -> DataFrame:
    """Replace the ``body`` column with a boolean ``failed`` column."""
    flagged = with_response(calls, event_type=None).withColumn("failed", has_failed())
    return flagged.select(*calls.drop("body").columns, "failed")


def is_row_event(event: Column) -> Column:
    return event["event"] == ROW_EVENT


def all_events() -> Column:
    """Flatten the events of all results into one array, preserving order."""
    return F.flatten(F.array_compact(F.col("results")["events"]))


def row_count() -> Column:
    return F.size(F.filter(all_events(), is_row_event)).cast("bigint")


def outcomes(calls: DataFrame) -> DataFrame:
    """Classify each call's outcome as a job would, with the status and row count on success."""
    outcome = (
        F.when(~has_known_environment(), "bad_environment")
        .when(F.col("http_code").isNull(), "network_error")
        .when(~is_http_success(), "http_error")
        .when(F.col("is_malformed"), "malformed")
        .when(has_errors(), "query_error")
        .otherwise("ok")
    )
    is_ok = F.col("outcome") == "ok"
    return (
        with_response(calls)
        .withColumn("outcome", outcome)
        .select(
            "call_id",
            "outcome",
            F.when(is_ok, F.col("status")).alias("status"),
            F.when(is_ok, row_count()).alias("n_rows"),
        )
        .distinct()
    )


def select_from_valid_responses(calls: DataFrame, value: Column) -> DataFrame:
    """Select ``value`` for each call with a JSON object body, regardless of HTTP code or errors."""
    return (
        with_response(calls)
        .filter(~F.col("is_malformed"))
        .select("call_id", value)
        .distinct()
    )


def row_events(calls: DataFrame) -> DataFrame:
    """Explode row events, numbering them by position within each response to avoid a window."""

    def index_events(result: Column, result_pos: Column) -> Column:
        raw_events = F.get("exact", result_pos)["events"]
        return F.transform(
            result["events"],
            lambda event, event_pos: F.struct(
                result_pos.alias("result_pos"),
                event_pos.alias("event_pos"),
                event.alias("event"),
                F.get(raw_events, event_pos).alias("exact"),
            ),
        )

    rows = F.filter(
        F.flatten(F.array_compact(F.transform("results", index_events))),
        lambda item: F.try_variant_get(item["event"], "$.event", "string") == ROW_EVENT,
    )
    return (
        with_response(
            deduplicate_calls_with_bodies(calls), event_type="variant", exact=True
        )
        .select("call_id", F.posexplode(rows).alias("position", "row"))
        .select(
            "call_id",
            "row.result_pos",
            "row.event_pos",
            (F.col("position") + 1).alias("row_no"),
            F.coalesce("row.exact", F.to_json("row.event")).alias("event_json"),
        )
    )


def explode_errors(
    calls: DataFrame, *extra_cols: str, **extractors: Callable[[Column], Column]
) -> DataFrame:
    """Return ``call_id``, ``extra_cols``, ``result_pos`` and extracted columns per truthy error."""
    error, body = F.col("result.error"), F.col("body")
    # Prefilter to skip parsing most bodies: an error key is either literal or Unicode-escaped.
    candidate_calls = calls.filter(body.contains('"error"') | body.contains("\\u00"))
    results = F.transform(
        "results", lambda result, i: result.withField("text", F.get("exact", i).error)
    )
    return (
        with_response(candidate_calls, event_type=None, exact=True)
        .select(
            "call_id", *extra_cols, F.posexplode(results).alias("result_pos", "result")
        )
        .filter(is_truthy(error))
        .withColumns({name: extract(error) for name, extract in extractors.items()})
        .drop("result")
        .distinct()
    )


def error_json(error: Column) -> Column:
    """Return the error as lossless JSON. For use as an extractor in ``explode_errors``."""
    return F.coalesce("result.text", F.to_json(error))


def error_code(error: Column) -> Column:
    return as_string(member(error, "code"))


class ResponseArchive:
    """Stores parsed responses in a typed, nested table and quarantines malformed bodies."""

    def __init__(self, warehouse: Warehouse):
        self.decoded = warehouse.table(
            "responses",
            """call_id bigint, status string, results array<struct<
                error_json: string, events: array<struct<event: string, data_json: string>>>>""",
        )
        self.quarantine = warehouse.table(
            "responses_quarantine", "call_id bigint, body string", group="responses"
        )

    def rebuild(self, calls: DataFrame) -> None:
        def to_lossless_json(value: Column, raw_json: Column) -> Column:
            return F.when(value.isNotNull(), F.coalesce(raw_json, F.to_json(value)))

        def to_result_struct(result: Column, result_pos: Column) -> Column:
            raw_result = F.get("exact", result_pos)

            def to_event_struct(event: Column, event_pos: Column) -> Column:
                data = to_lossless_json(
                    event["data"], F.get(raw_result["data"], event_pos)
                )
                return F.struct(
                    as_string(event["event"]).alias("event"), data.alias("data_json")
                )

            error = to_lossless_json(result["error"], raw_result["error"]).alias(
                "error_json"
            )
            return F.struct(
                error, F.transform(result["events"], to_event_struct).alias("events")
            )

        is_malformed = F.col("is_malformed")
        event_type = "struct<event: variant, data: variant>"
        parsed = with_response(
            deduplicate_calls_with_bodies(calls), event_type, exact=True
        ).select(
            "call_id",
            is_malformed,
            "status",
            F.transform("results", to_result_struct).alias("results"),
            F.when(is_malformed, F.col("body")).alias("body"),
        )
        with ScratchSpace(calls.sparkSession) as scratch:
            parsed = scratch.keep(parsed)
            valid = parsed.filter(~is_malformed)
            malformed = parsed.filter(is_malformed)
            WholeTable.overwrite_together(
                {self.decoded: valid, self.quarantine: malformed}
            )

    def counts(self) -> DataFrame:
        """Return the status and the result, event and row counts for each stored call."""
        valid = self.decoded.read().select(
            "call_id",
            F.lit(False).alias("is_malformed"),
            "status",
            F.size("results").cast("bigint").alias("n_results"),
            F.size(all_events()).cast("bigint").alias("n_events"),
            row_count().alias("n_rows"),
        )
        malformed = self.quarantine.read().select(
            "call_id", F.lit(True).alias("is_malformed")
        )
        return valid.unionByName(malformed, allowMissingColumns=True)
