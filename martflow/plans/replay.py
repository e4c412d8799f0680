"""Replay logged read-only requests against the current tables as a pre-migration test."""

import re
from dataclasses import dataclass, field
from uuid import uuid4

from pyspark.sql import DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from martflow.calls.requests import placeholders, supplied_params
from martflow.functions.text import comma_list
from martflow.operators.skew import find_hot_keys, lookup_join
from martflow.plans.errors import on_statement_error
from martflow.plans.statement import (
    COMMENT_PATTERN,
    QUERY_START_PATTERN,
    QUOTED_PATTERN,
    Inputs,
    Statement,
    query_dataframes,
)
from martflow.session import run_in_parallel
from martflow.sources.files import Folder
from martflow.sources.scratch import ScratchSpace
from martflow.sources.tables import create_empty_df, create_single_row_df, union_all
from martflow.sources.warehouse import Warehouse

OUTCOME_SCHEMA = """
    sql_query_id string, params_json string, n_calls bigint, status string, n_rows bigint,
    checksum decimal(38,0), error string, result_id string"""
# One row per result row, or a single error row for a failed request. Result files also store the
# row data in the ``answer`` struct, whose schema varies by statement.
RESULT_SCHEMA = "result_id string, row_hash bigint, error string"
# Types that Parquet cannot store or Spark cannot hash. These columns are cast to string.
TEXT_ONLY_TYPES = re.compile(r"\b(?:void|interval|map|variant)\b")

RUNNABLE = "runnable"
# Target broadcast size per scan, in requests and in bytes of parameter values.
REQUESTS_PER_SCAN, BYTES_PER_SCAN = 1000, 4 << 20
REQUESTS_PER_JOB = 32
# Matches a trailing LIMIT in a statement with no ORDER BY. Behaves the same in Python and Spark.
UNORDERED_LIMIT_PATTERN = (
    r"(?is)\A(?!.*\bORDER\s+BY\b)(?!.*--[^\n]*LIMIT)(.*)\bLIMIT\s+(\d{1,9})[\s;]*\Z"
)
# Physical join operators that would compare every request with every row.
PAIRWISE_JOINS = ("NestedLoopJoin", "CartesianProduct")
# Errors that are independent of parameter values.
STATEMENT_ERRORS = ("[TABLE_OR_VIEW_NOT_FOUND]", "[UNRESOLVED_ROUTINE]")


class Replay:
    """Runs requests against ``inputs`` and stores all result rows, errors and a summary.

    Statements are wrapped in subqueries, which guarantees that they are read-only.
    """

    def __init__(self, warehouse: Warehouse, inputs: Inputs):
        self._warehouse = warehouse
        self._inputs = inputs
        self._runs = warehouse.journal("replays")
        self.outcomes = warehouse.table("replay_outcomes", OUTCOME_SCHEMA)

    def run(self, calls: DataFrame, saved_queries: DataFrame) -> DataFrame:
        """Replay the calls and return one outcome row per distinct request.

        ``status`` is ok, failed, unbound, not_read_only or unknown_query. ``checksum`` ignores row
        order, so it is comparable across runs. A trailing LIMIT without ORDER BY is made
        deterministic by taking the rows with the lowest hashes. For successful requests, the
        checksum is null only when such a LIMIT is inside a subquery. A cluster failure aborts the
        run and leaves the stored outcomes unchanged.
        """
        spark = self._warehouse.spark
        folder = self._warehouse.path("replay_results", uuid4().hex)
        Folder(spark, folder).create()
        with ScratchSpace(spark) as scratch:
            requests = scratch.keep(distinct_requests(calls, saved_queries))
            runnable = requests.filter(F.col("status") == RUNNABLE).dropDuplicates(
                ["result_id"]
            )
            runnable = scratch.keep(
                runnable.select("sql_query_id", "result_id", "bindings")
            )

            def replay_query(query: Row) -> tuple[str, list[str]]:
                replay = _StatementReplay(
                    spark, Statement(query.sql_text), self._inputs, folder
                )
                query_requests = runnable.filter(
                    F.col("sql_query_id") == query.sql_query_id
                )
                replay.answer(query_requests, query.n_scans)
                return query.sql_query_id, replay.written

            n_bytes = F.sum(F.octet_length(F.array_join("bindings", "")))
            n_scans = F.ceil(
                F.greatest(F.count("*") / REQUESTS_PER_SCAN, n_bytes / BYTES_PER_SCAN)
            )
            scan_counts = runnable.groupBy("sql_query_id").agg(n_scans.alias("n_scans"))
            # Safe to collect: at most one row per saved query, regardless of log size.
            queries = saved_queries.join(scan_counts, "sql_query_id").collect()
            result_paths = dict(run_in_parallel(spark, replay_query, queries))
            results = spark.read.schema(RESULT_SCHEMA).parquet(
                folder, recursiveFileLookup=True
            )
            self.outcomes.overwrite(_summarize_results(requests, results))
        self._runs.append({"results": result_paths})
        return self.outcomes.read()

    def results(self, *query_ids: str) -> DataFrame:
        """Return the last run's JSON result rows and errors for ``query_ids`` (default: all)."""
        spark = self._warehouse.spark
        result_paths = self._runs.last()["results"]
        paths = (
            path
            for query_id in query_ids or result_paths
            for path in result_paths.get(query_id, [])
        )
        empty_df = create_empty_df(
            spark, "result_id string, row_json string, error string"
        )
        return union_all(
            [empty_df, *(_results_to_json(spark.read.parquet(path)) for path in paths)]
        )


def distinct_requests(calls: DataFrame, saved_queries: DataFrame) -> DataFrame:
    """Deduplicate calls by query id and supplied parameters, and mark which are runnable.

    Requests that differ only in parameters unused by the statement share a ``result_id``.
    """
    requests = (
        calls.select(
            "call_id", "sql_query_id", F.sort_array(supplied_params()).alias("params")
        )
        .groupBy("sql_query_id", "params")
        .agg(F.count_distinct("call_id").alias("n_calls"))
        .withColumn("params", F.map_from_entries("params"))
        .withColumn("params_json", F.to_json("params"))
    )
    text = F.col("sql_text")
    has_unordered_limit = text.rlike(r"(?i)\bLIMIT\b") & ~text.rlike(
        r"(?i)\bORDER\s+BY\b"
    )
    only_final_limit = text.rlike(UNORDERED_LIMIT_PATTERN) & ~text.rlike(
        r"(?is)\bLIMIT\b.*\bLIMIT\b"
    )
    statements = saved_queries.filter(text.isNotNull()).select(
        "sql_query_id",
        placeholders(
            F.regexp_replace(text, f"{COMMENT_PATTERN}|({QUOTED_PATTERN})", "$1")
        ).alias("names"),
        text.rlike(QUERY_START_PATTERN).alias("is_query"),
        (~has_unordered_limit | only_final_limit).alias("has_fixed_rows"),
    )
    unbound = comma_list(F.array_except("names", F.map_keys("params")))
    status = (
        F.when(F.col("names").isNull(), "unknown_query")
        .when(~F.col("is_query"), "not_read_only")
        .when(unbound.isNotNull(), "unbound")
        .otherwise(RUNNABLE)
    )
    result_id = F.sha2(F.to_json(F.struct("sql_query_id", "bindings")), 224)
    return (
        lookup_join(
            requests, statements, find_hot_keys(calls, "sql_query_id"), ["params_json"]
        )
        .withColumn(
            "bindings", F.transform("names", lambda name: F.col("params")[name])
        )
        .withColumn("status", status)
        .withColumn("result_id", F.when(F.col("status") == RUNNABLE, result_id))
        .withColumn("refusal", F.concat(F.lit("no value for "), unbound))
        .drop("params", "names", "is_query")
    )


@dataclass(frozen=True)
class _StatementReplay:
    """Runs all requests for one statement and writes the results under ``folder``."""

    spark: SparkSession
    statement: Statement
    inputs: Inputs
    folder: str
    written: list[str] = field(default_factory=list)

    def answer(self, requests: DataFrame, n_scans: int) -> None:
        """Run the requests. If they exceed one broadcast, try a shuffle join, then batching."""
        with on_statement_error() as errors:
            param_names = self.statement.placeholders
        if errors:
            return self._refuse(requests, errors[0])
        if n_scans == 1 or not self._answer_together(
            requests, param_names, broadcast=False
        ):
            for batch_id in range(n_scans):
                batch = requests.filter(
                    F.pmod(F.xxhash64("result_id"), F.lit(n_scans)) == batch_id
                )
                if not self._answer_together(batch, param_names):
                    self._answer_around_failures(batch, param_names)

    def _answer_together(
        self, requests: DataFrame, param_names: list[str], broadcast: bool = True
    ) -> bool:
        """Try to run all requests in one scan of the statement's tables, using a lateral join."""
        statement, limit = self._without_limit()
        body = statement.rendered(
            lambda name: f"request.bound_{param_names.index(name)}"
        )
        param_cols = (
            F.col("bindings")[i].alias(f"bound_{i}") for i in range(len(param_names))
        )
        params_df = requests.select("result_id", *param_cols)
        inputs = {
            **self.inputs,
            "replayed_requests": F.broadcast(params_df) if broadcast else params_df,
        }
        query = f"""
            SELECT request.result_id, answer.*
            FROM replayed_requests AS request JOIN LATERAL (\n{body}\n) AS answer"""
        with on_statement_error() as errors:
            results = query_dataframes(self.spark, query, inputs)
            if not broadcast:
                plan = self.spark.sql("EXPLAIN TABLE {rows}", rows=results).first().plan
                if any(join in plan for join in PAIRWISE_JOINS):
                    return False
            self._store(_limit_per_result(_pack_results(results), limit))
        if errors and errors[0].startswith(STATEMENT_ERRORS):
            self._refuse(requests, errors.pop())
        return not errors

    def _answer_around_failures(
        self, requests: DataFrame, param_names: list[str]
    ) -> None:
        """Record the requests that fail query planning and retry the rest.

        Most invalid values fail at planning time, so the remaining requests can still share a scan.
        """
        valid_requests, error_dfs = [], []
        for request in requests.collect():
            with on_statement_error() as errors:
                self._result_of(request).inputFiles()
                valid_requests.append(request)
            error_dfs += (
                create_single_row_df(self.spark, result_id=request.result_id, error=e)
                for e in errors
            )
        for start in range(0, len(error_dfs), REQUESTS_PER_JOB):
            self._store(union_all(error_dfs[start : start + REQUESTS_PER_JOB]))
        valid_df = requests.filter(
            F.col("result_id").isin([request.result_id for request in valid_requests])
        )
        if not (
            error_dfs
            and valid_requests
            and self._answer_together(valid_df, param_names)
        ):
            for start in range(0, len(valid_requests), REQUESTS_PER_JOB):
                self._answer_bound(valid_requests[start : start + REQUESTS_PER_JOB])

    def _answer_bound(self, requests: list[Row]) -> None:
        """Bind each request separately as a last resort, bisecting the batch on failure."""
        with on_statement_error() as errors:
            results = union_all(map(self._result_of, requests))
            self._store(_limit_per_result(results, self._without_limit()[1]))
        if errors and (mid := len(requests) // 2):
            self._answer_bound(requests[:mid])
            self._answer_bound(requests[mid:])
        elif errors:
            self._store(
                create_single_row_df(
                    self.spark, result_id=requests[0].result_id, error=errors[0]
                )
            )

    def _without_limit(self) -> tuple[Statement, int | None]:
        match = re.match(UNORDERED_LIMIT_PATTERN, self.statement.text)
        return (Statement(match[1]), int(match[2])) if match else (self.statement, None)

    def _result_of(self, request: Row) -> DataFrame:
        params = dict(zip(self.statement.placeholders, request.bindings))
        df = self._without_limit()[0].bind(self.spark, params, self.inputs)
        return _pack_results(df.select(F.lit(request.result_id), "*"))

    def _refuse(self, requests: DataFrame, error: str) -> None:
        self._store(requests.select("result_id", F.lit(error).alias("error")))

    def _store(self, df: DataFrame) -> None:
        path = f"{self.folder}/{uuid4().hex}"
        df.write.parquet(path)
        self.written.append(path)


def _pack_results(df: DataFrame) -> DataFrame:
    """Pack the columns after the result id into a typed ``answer`` struct and add a row hash."""
    names, dtypes = zip(*df.dtypes[1:])
    aliases = [f"_{position}" for position in range(len(names))]
    values = [
        F.col(alias).cast("string") if TEXT_ONLY_TYPES.search(dtype) else F.col(alias)
        for alias, dtype in zip(aliases, dtypes)
    ]
    if len({name.lower() for name in names}) < len(names):
        names = [name + alias for name, alias in zip(names, aliases)]
    return df.toDF("result_id", *aliases).select(
        "result_id",
        # xxhash64 skips nulls, so include null flags to distinguish (1, NULL) from (NULL, 1).
        F.xxhash64(*values, *map(F.isnull, values)).alias("row_hash"),
        F.struct(*(value.alias(name) for value, name in zip(values, names))).alias(
            "answer"
        ),
    )


def _limit_per_result(results: DataFrame, limit: int | None) -> DataFrame:
    """Keep the ``limit`` lowest-hash rows per result. Tasks apply the limit before the shuffle."""
    if limit is None:
        return results
    row_number = F.row_number().over(
        Window.partitionBy("result_id").orderBy("row_hash")
    )
    return (
        results.withColumn("place", row_number)
        .filter(F.col("place") <= limit)
        .drop("place")
    )


def _results_to_json(results: DataFrame) -> DataFrame:
    if "error" in results.columns:
        return results.withColumn("row_json", F.lit(None))
    json_options = {
        "ignoreNullFields": "false",
        "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    }
    row_json = F.to_json("answer", json_options).alias("row_json")
    return results.select("result_id", row_json, F.lit(None).alias("error"))


def _summarize_results(requests: DataFrame, results: DataFrame) -> DataFrame:
    totals = results.groupBy("result_id").agg(
        F.count("row_hash").alias("n_rows"),
        F.sum(F.col("row_hash").cast("decimal(28,0)")).alias("checksum"),
        F.max("error").alias("error"),
    )
    is_ok = F.col("error").isNull()
    outcome_cols = {
        "status": F.when(is_ok, "ok").otherwise("failed"),
        "n_rows": F.when(is_ok, F.zeroifnull("n_rows")),
        "checksum": F.when(is_ok & F.col("has_fixed_rows"), F.zeroifnull("checksum")),
    }
    replayed = requests.filter(F.col("status") == RUNNABLE).join(
        totals, "result_id", "left"
    )
    rejected = requests.filter(F.col("status") != RUNNABLE).withColumnRenamed(
        "refusal", "error"
    )
    return replayed.withColumns(outcome_cols).unionByName(
        rejected, allowMissingColumns=True
    )
