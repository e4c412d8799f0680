"""Compute exact percentiles without collecting a group's values in one task."""

from collections.abc import Mapping
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martflow.functions.times import MICROS_PER_SECOND
from martflow.sources.scratch import materialize


def distribution(
    df: DataFrame,
    group_cols: list[str],
    value: Column,
    counts: Mapping[str, Column],
    percents: Mapping[str, int],
) -> DataFrame:
    """Compute conditional row counts and percentiles of an integer value for each non-null group.

    Percentiles use the nearest-rank method over non-null values and are null if there are none.
    The input is scanned once to build a materialized histogram.
    """
    histogram = materialize(
        df.groupBy(*group_cols, value.alias("_value")).agg(
            F.count("*").alias("_weight"),
            *(F.count_if(condition).alias(name) for name, condition in counts.items()),
        )
    )
    totals = histogram.groupBy(*group_cols).agg(
        *(F.sum(name).alias(name) for name in counts)
    )
    return totals.join(
        _percentiles(histogram, group_cols, percents), group_cols, "left"
    )


def duration_distribution(
    df: DataFrame,
    group_cols: list[str],
    duration_micros: Column,
    counts: Mapping[str, Column],
    percents: Mapping[str, int],
) -> DataFrame:
    """Compute the ``distribution`` of a duration in microseconds, with percentiles in seconds."""
    in_seconds = {name: F.col(name) / MICROS_PER_SECOND for name in percents}
    return distribution(df, group_cols, duration_micros, counts, percents).withColumns(
        in_seconds
    )


def _percentiles(
    histogram: DataFrame, group_cols: list[str], percents: Mapping[str, int]
) -> DataFrame:
    """Compute percentiles from a histogram, sorting only the buckets that contain a target rank.

    Values are bucketed by their square root. For values up to R, a group has about sqrt(R) buckets
    of at most 2 sqrt(R) values each, regardless of its row count.
    """
    value = F.col("_value")
    rank_offset = F.col("_below")
    bucket_size = F.col("_size")
    bucket = F.floor(F.signum(value) * F.sqrt(F.abs(value.cast("double"))))
    bucketed = histogram.filter(value.isNotNull()).withColumn("_band", bucket)

    def reaches_percentile(n_rows: Column, percent: int) -> Column:
        return n_rows * 100 >= F.col("_total") * percent

    group_window = Window.partitionBy(*group_cols)
    contains_rank = [
        reaches_percentile(rank_offset + bucket_size, p)
        & ~reaches_percentile(rank_offset, p)
        for p in percents.values()
    ]
    target_buckets = (
        bucketed.groupBy(*group_cols, "_band")
        .agg(F.sum("_weight").alias("_size"))
        .withColumn(
            "_below",
            F.sum(bucket_size).over(group_window.orderBy("_band")) - bucket_size,
        )
        .withColumn("_total", F.sum(bucket_size).over(group_window))
        .filter(reduce(or_, contains_rank))
    )
    bucket_window = Window.partitionBy(*group_cols, "_band").orderBy(value)
    percentile_aggs = (
        F.min(F.when(reaches_percentile(F.col("_rank"), percent), value)).alias(name)
        for name, percent in percents.items()
    )
    return (
        bucketed.join(target_buckets, [*group_cols, "_band"])
        .withColumn("_rank", rank_offset + F.sum("_weight").over(bucket_window))
        .groupBy(*group_cols)
        .agg(*percentile_aggs)
    )
