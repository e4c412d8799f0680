"""Request helpers for logged calls: environments, parameters and request bodies."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martflow.functions.text import comma_list
from martflow.operators.pruning import IdFilter
from martflow.operators.skew import find_hot_keys, lookup_join
from martflow.plans.statement import PLACEHOLDER_PATTERN
from martflow.sources.scratch import materialize

# Environments supported by the query service. Calls to any other environment are never sent.
ENVIRONMENTS = ("prod", "preprod")


def has_known_environment() -> Column:
    return F.col("environment").isNotNull() & F.col("environment").isin(*ENVIRONMENTS)


def deduplicate_calls(calls: DataFrame) -> DataFrame:
    """Deduplicate by ``call_id``. Apply after parsing bodies to shuffle only the needed fields."""
    return calls.dropDuplicates(["call_id"])


def deduplicate_calls_with_bodies(calls: DataFrame) -> DataFrame:
    """Like ``deduplicate_calls``, for jobs that need full bodies. Only duplicates are shuffled."""
    counts = calls.groupBy("call_id").count()
    duplicate_filter = IdFilter(
        materialize(counts.filter(F.col("count") > 1)), "call_id"
    )
    return duplicate_filter.others(calls).unionByName(
        deduplicate_calls(duplicate_filter.matching(calls))
    )


def param_value(name: str) -> Column:
    """Return the value of the last parameter with exactly this name."""
    reversed_params = F.reverse("params")
    position = F.array_position(reversed_params["param_name"], name).cast("int")
    return F.get(reversed_params, position - 1)["param_value"]


def effective_params() -> Column:
    """Return the last entry for each parameter name, or null if ``params`` is null."""
    reversed_params = F.reverse("params")
    names = reversed_params["param_name"]
    return F.filter(
        reversed_params,
        lambda entry, i: F.array_position(names, entry["param_name"]) == i + 1,
    )


def supplied_params() -> Column:
    """Return the effective parameters with non-null values. The array itself is never null."""
    non_null_params = F.filter(
        effective_params(), lambda entry: entry["param_value"].isNotNull()
    )
    return F.coalesce(non_null_params, F.array())


def placeholders(sql_text: Column) -> Column:
    """Return a statement's sorted, distinct placeholder names, or an empty array for null SQL."""
    names = F.regexp_extract_all(
        F.coalesce(sql_text, F.lit("")), F.lit(PLACEHOLDER_PATTERN), 1
    )
    return F.sort_array(F.array_distinct(names))


def request_json(query_id: Column, params: Column) -> Column:
    """Build a JSON request body. A null ``params`` map is omitted; an empty one is included."""
    json_options = {"ignoreNullFields": "false"}
    base_payload = F.struct(query_id.alias("sqlQueryId"))
    json_with_params = F.to_json(base_payload.withField("params", params), json_options)
    return F.when(params.isNull(), F.to_json(base_payload, json_options)).otherwise(
        json_with_params
    )


def build_request_bodies(calls: DataFrame) -> DataFrame:
    """Build the JSON request body for every call that was sent."""
    params = F.col("params")
    return (
        deduplicate_calls(calls.filter(has_known_environment()))
        .withColumn("params", F.map_from_entries(effective_params()))
        .select(
            "call_id",
            request_json(F.col("sql_query_id"), params).alias("request_json"),
            params.isNotNull().alias("has_params"),
            F.array_size(F.map_keys(params)).alias("n_params"),
        )
    )


def find_binding_errors(calls: DataFrame, saved_queries: DataFrame) -> DataFrame:
    """Find calls with an unknown query or parameters that don't match the query's placeholders."""
    supplied = calls.select(
        "call_id", "sql_query_id", supplied_params()["param_name"].alias("given")
    )
    required = saved_queries.select(
        "sql_query_id", placeholders(F.col("sql_text")).alias("needed")
    )
    binding_error = (
        F.when(F.col("needed").isNull(), "unknown_query")
        .when(F.col("unbound_names").isNotNull(), "unbound")
        .when(F.col("unused_names").isNotNull(), "unused")
    )
    return (
        lookup_join(
            supplied.distinct(),
            required,
            find_hot_keys(calls, "sql_query_id"),
            ["call_id"],
        )
        .withColumn(
            "unbound_names", comma_list(F.sort_array(F.array_except("needed", "given")))
        )
        .withColumn(
            "unused_names", comma_list(F.sort_array(F.array_except("given", "needed")))
        )
        .select(
            "call_id", binding_error.alias("problem"), "unbound_names", "unused_names"
        )
        .filter(F.col("problem").isNotNull())
    )
