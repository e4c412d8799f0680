"""Find overlapping time intervals with a binned range join instead of comparing all pairs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martflow.functions.times import floor_div
from martflow.operators.skew import find_hot_keys, lookup_join

# Cell width of each time grid in microseconds: 0.1 s, 3 s, 90 s, 45 min and 1 day.
CELL_WIDTHS = (100_000, 3_000_000, 90_000_000, 2_700_000_000, 86_400_000_000)
# An interval uses the finest grid on which it is at most this many cells long.
CELLS_PER_INTERVAL = 6


def overlapping_pairs(intervals: DataFrame, group_cols: list[str]) -> DataFrame:
    """Return each pair of overlapping intervals within a group exactly once.

    The input has a unique ``id``, plus ``start`` and exclusive ``end`` in microseconds. The result
    has the group columns, ``first_id`` (earlier start, ties broken by id), ``second_id`` and
    ``shared`` (overlap duration).

    Two intervals overlap if the second starts inside the first, so each interval is exploded into
    the grid cells it covers and joined only to intervals starting in those cells. Cell width scales
    with interval length, which keeps the comparison count close to the number of actual overlaps
    and partitions large groups by time. Hot cells are salted by interval.
    """
    start = F.col("start")
    end = F.col("end")
    width = F.col("width")
    valid_widths = (
        F.when(end - start <= w * CELLS_PER_INTERVAL, w) for w in CELL_WIDTHS[:-1]
    )
    interval = F.struct("start", "id", "end")
    covered_cells = intervals.withColumn(
        "width", F.coalesce(*valid_widths, F.lit(CELL_WIDTHS[-1]))
    ).select(
        *group_cols,
        "width",
        F.explode(F.sequence(floor_div(start, width), floor_div(end - 1, width))).alias(
            "cell"
        ),
        interval.alias("first"),
    )
    start_cells = intervals.withColumn(
        "width", F.explode(F.lit(list(CELL_WIDTHS)))
    ).select(
        *group_cols,
        "width",
        floor_div(start, width).alias("cell"),
        interval.alias("second"),
    )
    first, second = F.col("first"), F.col("second")
    hot_cells = find_hot_keys(covered_cells, *group_cols, "width", "cell")
    return (
        lookup_join(covered_cells, start_cells, hot_cells, ["first"], "inner")
        .filter((first < second) & (second["start"] < first["end"]))
        .select(
            *group_cols,
            first["id"].alias("first_id"),
            second["id"].alias("second_id"),
            (F.least(first["end"], second["end"]) - second["start"]).alias("shared"),
        )
    )
