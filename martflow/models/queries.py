"""Models trained on the early part of Q1 2026 and applied to the rest of the quarter."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martflow.functions.times import timestamp
from martflow.ingest.conform import conform_orders
from martflow.models import call_duration, cancel_risk
from martflow.models.order_volume import forecast_volume
from martflow.sources.scratch import create_scratch_dir
from martflow.sources.tables import read_table

TRAINING_END = datetime(2026, 3, 1)


def order_volume_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return forecast and actual order volume per channel for the last two weeks of March."""
    orders = conform_orders(read_table(spark, data_dir, "raw_orders"))
    return forecast_volume(orders, date(2026, 1, 1), date(2026, 3, 17), horizon_days=14)


def order_cancel_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cancellation probability and actual outcome of each order from March onward."""
    orders = cancel_risk.orders_as_placed(read_table(spark, data_dir, "raw_orders"))
    is_training = F.col("ordered_at") < timestamp(TRAINING_END)
    model_path = f"{create_scratch_dir(spark, 'models')}/cancel_risk"
    cancel_risk.train(orders.filter(is_training), model_path)
    scored = cancel_risk.predict(orders.filter(~is_training), model_path)
    return scored.select("order_id", "was_cancelled", "cancel_risk")


def call_duration_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the duration of each answered call from March onward and flag slow outliers."""
    calls = call_duration.timed_calls(read_table(spark, data_dir, "query_calls"))
    is_training = F.col("started_at") < timestamp(TRAINING_END)
    model_path = f"{create_scratch_dir(spark, 'models')}/call_duration"
    call_duration.train(calls.filter(is_training), model_path)
    scored = call_duration.predict(calls.filter(~is_training), model_path)
    return scored.select("call_id", "elapsed_ms", "expected_ms", "is_slow")
