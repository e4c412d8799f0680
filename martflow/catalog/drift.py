"""Schema drift detection between the prod and preprod catalogs."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martflow.calls.requests import ENVIRONMENTS, has_known_environment

QUALIFIED_NAME = ["catalog_name", "schema_name", "table_name"]


def detect_environment_drift(entries: DataFrame) -> DataFrame:
    """Return tables that exist in only one environment or whose latest entries differ in columns.

    A single aggregation pivots both environments into columns, which avoids a join.
    """

    def latest_column_defs(environment: str) -> Column:
        entry_id = F.when(F.col("environment") == environment, F.col("entry_id"))
        return F.max_by(F.coalesce("column_defs", F.array()), entry_id).alias(
            environment
        )

    def to_json_strings(column_defs: Column) -> Column:
        # array_except uses a hash set for strings, but compares structs pairwise.
        return F.coalesce(
            F.transform(F.array_compact(column_defs), lambda c: F.to_json(c)), F.array()
        )

    prod, preprod = F.col("prod"), F.col("preprod")
    drift_type = (
        F.when(preprod.isNull(), "prod_only")
        .when(prod.isNull(), "preprod_only")
        .when(F.col("n_only_prod") + F.col("n_only_preprod") > 0, "columns_differ")
    )
    return (
        entries.filter(has_known_environment())
        .groupBy(*QUALIFIED_NAME)
        .agg(*map(latest_column_defs, ENVIRONMENTS))
        .filter(~prod.eqNullSafe(preprod))
        .withColumn(
            "n_only_prod",
            F.size(F.array_except(to_json_strings(prod), to_json_strings(preprod))),
        )
        .withColumn(
            "n_only_preprod",
            F.size(F.array_except(to_json_strings(preprod), to_json_strings(prod))),
        )
        .select(
            *QUALIFIED_NAME, drift_type.alias("drift"), "n_only_prod", "n_only_preprod"
        )
        .filter(F.col("drift").isNotNull())
    )
