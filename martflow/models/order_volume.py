"""Forecast daily order volume per channel as weekly seasonality times a linear trend."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from martflow.functions.text import or_unknown
from martflow.functions.times import calendar

# Days whose ratio to the weekday median is outside this range are outliers (demand spikes or
# missing loads) and are excluded from the trend fit.
NORMAL_RATIOS = (0.5, 1.5)


def forecast_volume(
    orders: DataFrame, train_start: date, train_end: date, horizon_days: int
) -> DataFrame:
    """Fit on conformed orders in the training period and forecast the next ``horizon_days`` days.

    Orders are counted per channel and day first. Every later step works on one short series per
    channel, and all channels are fitted in parallel.
    """
    forecast_end = train_end + timedelta(days=horizon_days)
    day, n_orders = F.col("day"), F.col("n_orders")
    series = (
        orders.filter(F.col("order_date").between(train_start, forecast_end))
        .groupBy(or_unknown("sales_channel").alias("sales_channel"), "order_date")
        .count()
        .groupBy("sales_channel")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("order_date", "count"))).alias(
                "counts"
            ),
            F.min("order_date").alias("first_order_date"),
        )
        .filter(F.col("first_order_date") <= train_end)
        .withColumn("day", calendar(train_start, forecast_end))
        .select(
            "sales_channel", day, F.zeroifnull(F.col("counts")[day]).alias("n_orders")
        )
    )

    observed = F.when(day <= train_end, n_orders)
    day_index = F.datediff(day, F.lit(train_start))
    weekday_median = F.median(observed).over(
        Window.partitionBy("sales_channel", F.weekday(day))
    )
    ratio = F.try_divide(observed, "usual")
    inlier_ratio = F.when(ratio.between(*NORMAL_RATIOS), ratio)
    # Order the window so that the floating-point sums are deterministic.
    channel_window = (
        Window.partitionBy("sales_channel")
        .orderBy(day)
        .rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    intercept = F.regr_intercept(inlier_ratio, day_index).over(channel_window)
    trend = (
        intercept
        + F.regr_slope(inlier_ratio, day_index).over(channel_window) * day_index
    )
    forecast = F.greatest(F.col("usual") * F.coalesce(trend, F.lit(1.0)), F.lit(0.0))
    return (
        series.withColumn("usual", weekday_median)
        .withColumn("forecast_orders", forecast)
        .filter(day > train_end)
        .select(
            "sales_channel",
            day.alias("forecast_date"),
            n_orders.alias("actual_orders"),
            "forecast_orders",
        )
    )
