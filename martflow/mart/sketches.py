"""Approximate distinct customer counts for any period, from daily HyperLogLog sketches."""

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martflow.functions.times import start_of_week
from martflow.sources.catalog_table import repartition_for_write
from martflow.sources.warehouse import Warehouse

# 2 ** 14 HyperLogLog registers: at most 16 KB a day, with a standard error of 0.8%.
SKETCH_BITS = 14
SKETCH_SCHEMA = "order_date date, n_orders bigint, sketch binary"


class CustomerSketches:
    """Stores one mergeable customer sketch per day, since distinct counts are not additive."""

    def __init__(self, warehouse: Warehouse):
        self.table = warehouse.partitioned_table(
            "customer_sketches", SKETCH_SCHEMA, "order_date"
        )

    def build(self, orders: DataFrame) -> int:
        """Overwrite the table with a sketch for each day in the conformed orders."""
        return self.table.overwrite(_daily_sketches(orders))

    def reload(self, orders: DataFrame, days: Collection[date]) -> int:
        return self.table.replace_partitions(_daily_sketches(orders), days)

    def rollup(self) -> DataFrame:
        """Return orders and estimated distinct customers per day, week, month and overall.

        Only the sketch table is read.
        """
        day = F.col("order_date")
        month = F.trunc("order_date", "month")
        period_starts = {
            "day": day,
            "week": start_of_week(day),
            "month": month,
            "all": F.lit(None),
        }
        periods = F.map_from_arrays(
            F.lit(list(period_starts)), F.array(*period_starts.values())
        )
        return (
            self.table.read()
            .select("*", F.explode(periods).alias("grain", "start"))
            .groupBy("grain", "start")
            .agg(
                F.coalesce("start", F.min(day)).alias("period_start"),
                F.sum("n_orders").alias("n_orders"),
                F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias(
                    "approx_customers"
                ),
            )
            .drop("start")
        )


def _daily_sketches(orders: DataFrame) -> DataFrame:
    sketches = (
        orders.dropna(subset=["order_date", "customer_id"])
        .groupBy("order_date")
        .agg(
            F.count("*").alias("n_orders"),
            F.hll_sketch_agg("customer_id", SKETCH_BITS).alias("sketch"),
        )
    )
    return repartition_for_write(sketches, "order_date")
