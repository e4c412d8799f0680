"""Customer queries that run on a directory of input tables for Q1 2026."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martflow.customers.activity import summarize_customers, weekly_retention
from martflow.customers.history import CustomerHistory, segments_as_of_order
from martflow.customers.identity import build_identity_clusters
from martflow.customers.messages import (
    DEFAULT_MESSAGE_BUILDER,
    MessageBuilder,
    build_messages,
    apply_message_udf,
    run_smoke_check,
)
from martflow.functions.text import join_with_space
from martflow.functions.times import timestamp
from martflow.ingest.conform import conform_orders
from martflow.operators.revisions import latest_revision
from martflow.session import run_jobs_in_parallel
from martflow.sources.tables import Sources, read_table
from martflow.sources.warehouse import Warehouse

MESSAGE_PARTS = ("customer_name", "segment")


def customer_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the segment history from rows ingested before March, then merge in later rows."""
    history = CustomerHistory(Warehouse.fresh(spark))
    raw_customers = read_table(spark, data_dir, "raw_customers")
    is_initial_load = F.col("ingested_at") < timestamp(datetime(2026, 3, 1))
    history.apply(raw_customers.filter(is_initial_load))
    history.apply(raw_customers.filter(~is_initial_load))
    return history.read()


def orders_segment_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order with its customer's segment at order time and current segment."""
    return segments_as_of_order(Sources.read(spark, data_dir))


def customer_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster accounts by shared contact details so that each person is counted once."""
    return build_identity_clusters(read_table(spark, data_dir, "raw_customers"))


def customer_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each customer's orders, payments and top category from all four sources."""
    return summarize_customers(Sources.read(spark, data_dir))


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly cohort retention from each customer's first order of the quarter."""
    orders = conform_orders(read_table(spark, data_dir, "raw_orders"))
    return weekly_retention(orders, date(2026, 1, 1), date(2026, 3, 31))


def concat_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Concatenate each customer's name and segment using built-in Spark functions."""
    message = join_with_space(*MESSAGE_PARTS)
    return _read_message_parts(spark, data_dir).select(
        "customer_id", message.alias("message")
    )


def python_udf_concat(spark: SparkSession, data_dir: str) -> DataFrame:
    """Concatenate each customer's name and segment using a Python UDF."""
    message = apply_message_udf(*MESSAGE_PARTS, DEFAULT_MESSAGE_BUILDER)
    return _read_message_parts(spark, data_dir).select(
        "customer_id", message.alias("message")
    )


def udf_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exercise the fallback by building messages with a working UDF and one that always fails."""
    customers = _read_message_parts(spark, data_dir)

    def failing_builder(name: str, segment: str) -> str:
        raise RuntimeError("the message code fails on purpose in this drill")

    def run_scenario(scenario: str, builder: MessageBuilder) -> DataFrame:
        result = build_messages(
            customers, *MESSAGE_PARTS, builder, pass_nulls=builder is failing_builder
        )
        return result.rows.select(
            F.lit(scenario).alias("scenario"),
            "customer_id",
            "message",
            F.lit(result.path_used).alias("path_used"),
        )

    _, healthy_df, broken_df = run_jobs_in_parallel(
        spark,
        lambda: run_smoke_check(spark),
        lambda: run_scenario("healthy", DEFAULT_MESSAGE_BUILDER),
        lambda: run_scenario("broken", failing_builder),
    )
    return healthy_df.unionByName(broken_df)


def _read_message_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    customers = latest_revision(
        read_table(spark, data_dir, "raw_customers"), "customer_id"
    )
    return customers.select("customer_id", *MESSAGE_PARTS)
