"""Incremental refresh of the mart days affected by late-arriving data."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martflow.functions.text import clean_code, or_unknown
from martflow.functions.times import day_of, is_in_days
from martflow.mart.metrics import MART_SOURCES, diff_versions, orders_mart_for_days
from martflow.mart.stored import StoredMart
from martflow.operators.pruning import prune_by_ids
from martflow.sources.progress import SourceChanges
from martflow.sources.scratch import ScratchSpace
from martflow.sources.tables import CUSTOMERS, ORDERS, PAYMENTS, Sources, union_all


@dataclass(frozen=True)
class RefreshReport:
    touched: list[date]
    rewritten: list[date]


def refresh_late_data(mart: StoredMart, sources: Sources) -> RefreshReport:
    """Apply the source rows that arrived since the mart was last built or refreshed.

    All affected days are recomputed, but only those that differ from the stored data are rewritten.
    """
    changes = mart.progress.compare(sources, MART_SOURCES)
    if not changes.files_with_news:
        return RefreshReport([], [])
    affected_days = find_affected_days(changes)
    changed_days = []
    if affected_days:
        with ScratchSpace(mart.warehouse.spark) as scratch:
            recomputed = scratch.keep(orders_mart_for_days(sources, affected_days))
            stored = mart.read().filter(is_in_days(F.col("order_date"), affected_days))
            changed_days = distinct_days(
                diff_versions(stored, recomputed), "order_date"
            )
            mart.replace_days(recomputed, changed_days)
    mart.progress.record(changes)
    return RefreshReport(affected_days, changed_days)


def find_affected_days(changes: SourceChanges) -> list[date]:
    """Return the order dates affected by new order revisions, payments or customer segment changes.

    Superseded intermediate states are included, because a reload may have persisted them.
    """
    orders = changes.raw.orders
    with ScratchSpace(orders.sparkSession) as scratch:
        resegmented = scratch.keep(_resegmented_customers(changes))
        new_rows = [changes.new_rows(source) for source in (ORDERS, PAYMENTS)]
        affected_dfs = *new_rows, prune_by_ids(orders, resegmented, "customer_id")
        order_ids = scratch.keep(
            union_all(df.select("order_id") for df in affected_dfs)
        )
        affected_customer_days = (
            _order_days(
                prune_by_ids(changes.flagged(ORDERS), order_ids, "order_id"), *new_rows
            )
            .groupBy("customer_id", "day")
            .agg(F.bool_or("has_news").alias("has_news"))
            .join(resegmented, "customer_id", "left")
            .filter(F.col("has_news") | F.col("has_moved"))
        )
        return distinct_days(affected_customer_days, "day")


def _last_seen_value(value: Column) -> Column:
    return F.max_by(value, F.when(~F.col("is_new"), F.col("revision")))


def _resegmented_customers(changes: SourceChanges) -> DataFrame:
    """Return customers with a new revision whose segment differs from the last processed one."""
    segment = or_unknown(clean_code("segment"))
    new_segment = F.when(F.col("is_new"), segment)
    prev_segment = or_unknown(_last_seen_value(segment))
    segment_changed = (F.min(new_segment) != prev_segment) | (
        F.max(new_segment) != prev_segment
    )
    return (
        prune_by_ids(
            changes.flagged(CUSTOMERS), changes.new_rows(CUSTOMERS), "customer_id"
        )
        .groupBy("customer_id")
        .agg(segment_changed.alias("has_moved"))
        .filter("has_moved")
    )


def _order_days(
    revisions: DataFrame, new_orders: DataFrame, new_payments: DataFrame
) -> DataFrame:
    """Return each order's current date, plus possible previous dates if updated (``has_news``)."""
    day = day_of("ordered_at")
    orders = revisions.groupBy("order_id").agg(
        F.max_by("customer_id", "revision").alias("customer_id"),
        F.max_by(day, "revision").alias("current_day"),
        _last_seen_value(day).alias("seen_day"),
        _last_seen_value(F.col("revision")).alias("seen_revision"),
    )
    updates = (
        new_orders.unionByName(new_payments, allowMissingColumns=True)
        .groupBy(
            "order_id",
            day.alias("new_day"),
            F.isnotnull("payment_id").alias("is_payment"),
        )
        .agg(F.max("revision").alias("new_revision"))
    )
    is_stale = (F.col("new_revision") <= F.col("seen_revision")).eqNullSafe(True)
    has_updates = F.col("is_payment").isNotNull() & ~is_stale
    days = F.when(has_updates, F.array("current_day", "seen_day", "new_day"))
    return orders.join(updates, "order_id", "left").select(
        "customer_id",
        F.explode(days.otherwise(F.array("current_day"))).alias("day"),
        has_updates.alias("has_news"),
    )


def distinct_days(df: DataFrame, *columns: str) -> list[date]:
    """Collect the distinct dates in ``columns``. Size is bounded by date range, not data volume."""
    days = df.select(F.explode(F.array(*columns)).alias("day")).dropna().distinct()
    return sorted(row.day for row in days.collect())
