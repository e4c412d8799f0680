"""Validate input tables against their expected schemas before processing."""

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from martflow.sources.tables import SourceSpec, Sources

RULES = ("missing_columns", "wrong_types", "empty", "null_values")


def validate(
    raw: Sources, schemas: Mapping[str, str], rules: Sequence[str] = RULES
) -> DataFrame:
    """Return one validation result per source and rule, so every failure is reported.

    ``schemas`` maps each source to the DDL of its required columns; extra columns are allowed.
    Only the ``null_values`` rule scans data. The other rules need only file footer metadata.
    """

    def validate_source(source: SourceSpec, df: DataFrame) -> DataFrame:
        expected = StructType.fromDDL(schemas[source.name])
        actual = dict(df.dtypes)
        present = [field for field in expected if field.name in actual]
        type_mismatches = [
            f for f in present if f.dataType.simpleString() != actual[f.name]
        ]
        has_null = reduce(
            or_, (df[field.name].isNull() for field in present), F.lit(False)
        )
        metrics = {
            "missing_columns": F.lit(len(expected) - len(present)),
            "wrong_types": F.lit(len(type_mismatches)),
            "empty": F.col("n_rows") == 0,
            "null_values": F.col("n_incomplete"),
        }
        metrics_by_rule = F.map_from_arrays(
            F.lit(list(rules)),
            F.array(*(metrics[rule].cast("bigint") for rule in rules)),
        )
        counts = df.agg(
            F.count("*").alias("n_rows"), F.count_if(has_null).alias("n_incomplete")
        )
        return counts.select(F.explode(metrics_by_rule).alias("rule_name", "observed"))

    return raw.stack(validate_source).withColumn("passed", F.col("observed") == 0)
