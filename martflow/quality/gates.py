"""Quality gates that a version must pass before it is published. Each returns one row."""

from datetime import date, timedelta
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martflow.operators.skew import find_hot_keys, lookup_join
from martflow.sources.tables import Sources

GATE_SCHEMA = "check_name string, n_checked bigint, observed bigint, passed boolean"


def completeness_gate(
    df: DataFrame, required_columns: list[str], max_percent: int = 5
) -> DataFrame:
    """Check that at most ``max_percent`` of rows have a null in any required column."""
    is_incomplete = reduce(or_, (F.col(name).isNull() for name in required_columns))
    return _percentage_gate(
        "completeness", df.withColumn("n", F.lit(1)), is_incomplete, max_percent
    )


def freshness_gate(mart: DataFrame, as_of: date, max_lag_days: int = 2) -> DataFrame:
    """Check that the latest ``order_date`` up to ``as_of`` is at most ``max_lag_days`` old."""
    latest_date = F.max(F.when(F.col("order_date") <= as_of, F.col("order_date")))
    return mart.agg(
        F.lit("freshness").alias("check_name"),
        F.count("*").alias("n_checked"),
        F.datediff(F.lit(as_of), latest_date).cast("bigint").alias("observed"),
        (latest_date >= as_of - timedelta(days=max_lag_days))
        .eqNullSafe(True)
        .alias("passed"),
    )


def consistency_gate(conformed: Sources, max_percent: int = 5) -> DataFrame:
    """Check that at most ``max_percent`` of payments reference an unknown order or product."""
    orders = conformed.orders.select("order_id", F.lit(True).alias("has_order"))
    products = conformed.products.select("product_id", F.lit(True).alias("has_product"))
    is_unknown_order = F.col("order_id").isNotNull() & F.col("has_order").isNull()
    is_unknown_product = F.col("product_id").isNotNull() & F.col("has_product").isNull()
    hot_keys = find_hot_keys(conformed.payments, "order_id")
    counts = (
        lookup_join(conformed.payments, orders, hot_keys, ["payment_id"])
        .groupBy("product_id", is_unknown_order.alias("lacks_order"))
        .agg(F.count("*").alias("n"))
        .join(products, "product_id", "left")
    )
    return _percentage_gate(
        "consistency", counts, F.col("lacks_order") | is_unknown_product, max_percent
    )


def _percentage_gate(
    name: str, counts: DataFrame, is_violation: Column, max_percent: int
) -> DataFrame:
    return counts.agg(
        F.lit(name).alias("check_name"),
        F.zeroifnull(F.sum("n")).alias("n_checked"),
        F.zeroifnull(F.sum(F.when(is_violation, F.col("n")))).alias("observed"),
    ).withColumn("passed", F.col("observed") * 100 <= F.col("n_checked") * max_percent)
