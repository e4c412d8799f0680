"""Source column profiling, for setting thresholds and detecting skew."""

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martflow.sources.tables import create_single_row_df

# The sketch tracks TRACKED_PER_SHARE / min_share items, keeping its error well below min_share.
TRACKED_PER_SHARE = 30
MERGE_GROUPS = 256


def profile_columns(df: DataFrame) -> DataFrame:
    """Compute exact null and distinct counts, top frequency and max string length per column.

    Uses a single scan. Values are counted first with map-side aggregation, so skew adds no cost.
    """
    columns = df.columns
    string_columns = [name for name, dtype in df.dtypes if dtype == "string"]
    # Each grouping set counts one column's values in their native type; other columns are null.
    counts = df.groupingSets([[name] for name in columns], *columns).agg(
        F.coalesce(*(F.when(F.grouping(name) == 0, name) for name in columns)).alias(
            "_column"
        ),
        F.count("*").alias("_n"),
    )
    # Zero-count rows ensure that every column is reported even when the table is empty.
    zero_counts = create_single_row_df(df.sparkSession, _n=0).withColumn(
        "_column", F.explode(F.lit(columns))
    )
    n = F.col("_n")
    has_value = reduce(or_, map(F.isnotnull, columns))
    return (
        counts.unionByName(zero_counts, allowMissingColumns=True)
        .groupBy(F.col("_column").alias("column_name"))
        .agg(
            F.sum(n).alias("n_rows"),
            F.sum(F.when(has_value, 0).otherwise(n)).alias("n_null"),
            F.count_if(has_value).alias("n_distinct"),
            F.max(F.when(has_value, n).otherwise(0)).alias("top_count"),
            F.max(F.length(F.coalesce(*string_columns, F.lit(None)))).alias(
                "max_length"
            ),
        )
    )


def dominant_values(df: DataFrame, column: str, min_share: float = 0.01) -> DataFrame:
    """Find heavy hitters: all values that account for at least ``min_share`` of non-null rows.

    Less frequent values may be included, but none below half that threshold. Uses frequent-item
    sketches in a single pass, merged in two stages so that no task receives a sketch from every
    input file.
    """
    max_tracked = int(TRACKED_PER_SHARE / min_share)
    top_k = int(2 / min_share)
    merged = (
        df.select(F.col(column).alias("value"))
        .dropna()
        .withColumn("merge_group", F.pmod(F.spark_partition_id(), F.lit(MERGE_GROUPS)))
        .groupBy("merge_group")
        .agg(
            F.count("*").alias("n_rows"),
            F.expr(f"approx_top_k_accumulate(value, {max_tracked})").alias("sketch"),
        )
        .groupBy(F.lit(column).alias("key_name"))
        .agg(
            F.sum("n_rows").alias("n_rows"),
            F.expr(f"approx_top_k_combine(sketch, {max_tracked})").alias("sketch"),
        )
    )
    estimates = F.inline(F.expr(f"approx_top_k_estimate(sketch, {top_k})"))
    return (
        merged.select("key_name", "n_rows", estimates.alias("key_value", "approx_rows"))
        .filter(F.col("approx_rows") >= F.col("n_rows") * min_share * 0.75)
        .select("key_name", "key_value", "n_rows", "approx_rows")
    )
