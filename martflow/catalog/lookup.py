"""Table lookups by name, for a single request or for all logged requests in batch."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martflow.calls.requests import ENVIRONMENTS, has_known_environment, param_value
from martflow.plans.saved_queries import RunReport, SavedQueries
from martflow.sources.warehouse import Warehouse

# Maximum number of entries per lookup. Matches the limit in the saved query.
LOOKUP_LIMIT = 100


@dataclass(frozen=True)
class Lookup:
    entries: DataFrame
    report: RunReport


def find_table(
    warehouse: Warehouse, catalog_table: str, table_name: str, environment: str
) -> Lookup:
    """Run the saved lookup query against ``catalog_table``.

    The result is materialized before it is returned, so query errors are raised here.
    """
    if environment not in ENVIRONMENTS:
        raise ValueError(
            f"environment {environment!r} is none of {', '.join(ENVIRONMENTS)}"
        )
    saved_queries = SavedQueries(warehouse)
    params = {
        "listing": catalog_table,
        "environment": environment,
        "tableName": table_name,
    }
    return Lookup(*saved_queries.fetch(saved_queries.install("find_table"), params))


def replay_logged_lookups(calls: DataFrame, entries: DataFrame) -> DataFrame:
    """Count current matches for each logged lookup and flag those truncated by the row limit.

    Both sides are pre-aggregated by the join keys, so the join is one-to-one even for hot keys.
    """
    join_keys = ["environment", "table_name"]
    call_counts = (
        calls.withColumn("table_name", param_value("tableName"))
        .filter(has_known_environment() & F.col("table_name").isNotNull())
        .groupBy(*join_keys)
        .agg(F.count_distinct("call_id").alias("n_calls"))
    )
    match_counts = entries.groupBy(*join_keys).agg(
        F.count("*").alias("n_matches"),
        F.count_distinct("catalog_name").alias("n_catalogs"),
    )
    return (
        call_counts.join(match_counts, join_keys, "left")
        .fillna(0, ["n_matches", "n_catalogs"])
        .withColumn("n_returned", F.least("n_matches", F.lit(LOOKUP_LIMIT)))
        .withColumn("is_truncated", F.col("n_matches") > LOOKUP_LIMIT)
    )
