"""Running window aggregates over groups that may be too large for one task."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martflow.operators.skew import HotKeys
from martflow.session import SHUFFLE_PARTITIONS
from martflow.sources.scratch import materialize


@dataclass(frozen=True)
class RunningAggregate:
    """A running maximum or minimum over preceding or following rows, excluding the current row."""

    value: Column | str
    aggregate: Callable[[Column | str], Column]
    combine: Callable[..., Column]
    looks_ahead: bool

    def over(
        self, value: Column | str, group_cols: list[str], order_cols: list[str]
    ) -> Column:
        # Reverse the sort to look ahead: Spark evaluates unbounded-preceding frames in linear time.
        direction = F.desc if self.looks_ahead else F.asc
        window = Window.partitionBy(*group_cols).orderBy(*map(direction, order_cols))
        return self.aggregate(value).over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )


def max_before(value: Column | str) -> RunningAggregate:
    """Define a max over preceding rows; acts as ``lag`` for a struct led by the sort columns."""
    return RunningAggregate(value, F.max, F.greatest, looks_ahead=False)


def max_after(value: Column | str) -> RunningAggregate:
    return RunningAggregate(value, F.max, F.greatest, looks_ahead=True)


def min_after(value: Column | str) -> RunningAggregate:
    return RunningAggregate(value, F.min, F.least, looks_ahead=True)


def with_running_aggregates(
    df: DataFrame, hot_keys: HotKeys, order_cols: list[str], **aggs: RunningAggregate
) -> DataFrame:
    """Add running aggregates per ``hot_keys.columns`` group, sorted ascending with nulls first.

    Non-skewed groups use a regular window. Hot groups are range-partitioned and processed in
    parallel. Exact duplicate rows are dropped from hot groups only.
    """
    group_cols = list(hot_keys.columns)
    window_exprs = {
        name: agg.over(agg.value, group_cols, order_cols) for name, agg in aggs.items()
    }
    if not hot_keys:
        return df.withColumns(window_exprs)
    non_skewed = df.filter(~hot_keys.holds_row()).withColumns(window_exprs)
    return non_skewed.unionByName(
        _with_running_by_range(
            df.filter(hot_keys.holds_row()), group_cols, order_cols, aggs
        )
    )


def _with_running_by_range(
    df: DataFrame,
    group_cols: list[str],
    order_cols: list[str],
    aggs: dict[str, RunningAggregate],
) -> DataFrame:
    """Apply a window per range partition, then merge carry-over from the group's other ranges."""
    n_ranges = SHUFFLE_PARTITIONS.of(df.sparkSession)
    # Materialize the partition assignment because Spark resamples range bounds on each evaluation.
    partitioned = materialize(
        df.distinct()
        .repartitionByRange(n_ranges, *group_cols, *order_cols)
        .withColumns(
            {"_group": F.struct(*group_cols), "_range": F.spark_partition_id()}
        )
    )
    range_key = ["_group", "_range"]
    range_summaries = partitioned.groupBy(*range_key).agg(
        *(agg.aggregate(agg.value).alias(name) for name, agg in aggs.items())
    )
    carry_over = range_summaries.select(
        *range_key,
        F.struct(
            *(
                agg.over(name, ["_group"], ["_range"]).alias(name)
                for name, agg in aggs.items()
            )
        ).alias("_carried"),
    )
    combined_exprs = {
        name: agg.combine(
            agg.over(agg.value, range_key, order_cols), F.col("_carried")[name]
        )
        for name, agg in aggs.items()
    }
    # Ranges are contiguous, so the broadcast has at most one row per range plus one per hot key.
    return (
        partitioned.repartitionById(n_ranges, "_range")
        .join(F.broadcast(carry_over), range_key)
        .withColumns(combined_exprs)
        .drop(*range_key, "_carried")
    )
