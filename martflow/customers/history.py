"""Customer segment history (SCD Type 2), used to explain historical mart partitions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martflow.functions.text import clean_code, or_unknown
from martflow.operators.ordered import (
    max_after,
    max_before,
    min_after,
    with_running_aggregates,
)
from martflow.operators.pruning import prune_by_ids
from martflow.operators.revisions import is_live, latest_revision
from martflow.operators.skew import HotKeys, find_hot_keys, lookup_join
from martflow.sources.snapshot_table import shard_by_id_range
from martflow.sources.tables import Sources
from martflow.sources.warehouse import Warehouse

STATE_SCHEMA = """
    customer_id bigint, revision int, segment string, is_deleted boolean,
    updated_at timestamp_ntz"""
HISTORY_SCHEMA = """
    customer_id bigint, first_revision int, segment string, is_deleted boolean,
    valid_from timestamp_ntz, valid_to timestamp_ntz"""


def select_revision_states(raw_customers: DataFrame) -> DataFrame:
    """Select the tracked attributes of each customer revision."""
    return raw_customers.select(
        "customer_id",
        "revision",
        clean_code("segment").alias("segment"),
        (~is_live()).alias("is_deleted"),
        "updated_at",
    )


def build_validity_periods(states: DataFrame, hot_keys: HotKeys) -> DataFrame:
    """Collapse consecutive revisions with the same state into one validity period.

    ``valid_from`` is the running maximum of ``updated_at``, so out-of-order timestamps cannot
    invert a period. Duplicate revisions always match their predecessor and are dropped.
    """
    state = F.struct("segment", "is_deleted")
    states_with_previous = with_running_aggregates(
        states,
        hot_keys,
        ["revision"],
        previous=max_before(F.struct("revision", state.alias("state"))),
        clock=max_before("updated_at"),
    )
    period_starts = states_with_previous.filter(
        ~state.eqNullSafe(F.col("previous.state"))
    ).select(
        "customer_id",
        F.col("revision").alias("first_revision"),
        "segment",
        "is_deleted",
        F.greatest("updated_at", "clock").alias("valid_from"),
    )
    return with_running_aggregates(
        period_starts, hot_keys, ["first_revision"], valid_to=min_after("valid_from")
    )


class CustomerHistory:
    """Stores validity periods and the revision states they are derived from.

    A late-arriving revision can split a period, which cannot be resolved from the periods alone.
    The states are therefore stored too, and each batch rebuilds the periods of its customers.
    """

    def __init__(self, warehouse: Warehouse):
        shard_by = shard_by_id_range(warehouse.spark, "customer_id")
        self._states = warehouse.snapshot_table(
            "customer_states", STATE_SCHEMA, shard_by
        )
        self.table = warehouse.snapshot_table(
            "customer_history", HISTORY_SCHEMA, shard_by
        )

    def read(self) -> DataFrame:
        return self.table.read()

    def apply(self, batch_df: DataFrame) -> None:
        """Merge raw customer rows. Both merges are idempotent, so interrupted runs can be retried."""
        changes = select_revision_states(batch_df)
        self._states.merge(
            changes,
            lambda old, new: old.unionByName(new).distinct(),
            id_column="customer_id",
        )

        def rebuild_periods(periods: DataFrame, changed_ids: DataFrame) -> DataFrame:
            shard_states = self._states.read(self._states.shards_of(changed_ids))
            states = prune_by_ids(shard_states, changed_ids, "customer_id")
            customer_ids = changed_ids.distinct()
            hot_keys = find_hot_keys(states, "customer_id")
            affected_states = lookup_join(
                states, customer_ids, hot_keys, ["revision"], "left_semi"
            )
            unaffected_periods = lookup_join(
                periods, customer_ids, hot_keys, ["first_revision"], "left_anti"
            )
            return unaffected_periods.unionByName(
                build_validity_periods(affected_states, hot_keys)
            )

        self.table.merge(
            changes.select("customer_id"), rebuild_periods, id_column="customer_id"
        )


def segments_as_of_order(raw: Sources) -> DataFrame:
    """Return each current order with its customer's segment at order time and current segment.

    This as-of join unions orders and revisions into one timeline per customer and takes the highest
    revision preceding each order. That avoids joining an order to every revision of its customer.
    """
    revisions = raw.customers.select(
        "customer_id",
        F.col("updated_at").alias("moment"),
        F.struct("revision", clean_code("segment").alias("segment")).alias("state"),
    )
    orders = latest_revision(raw.orders, "order_id").select(
        "customer_id", F.col("ordered_at").alias("moment"), "order_id"
    )
    customer_ids = raw.orders.select("customer_id").unionByName(
        raw.customers.select("customer_id")
    )
    # Revisions have a null order_id, so they sort before orders with the same timestamp.
    timeline = with_running_aggregates(
        revisions.unionByName(orders, allowMissingColumns=True),
        find_hot_keys(customer_ids, "customer_id"),
        ["moment", "order_id"],
        earlier=max_before("state"),
        later=max_after("state"),
    )
    return timeline.filter(F.col("order_id").isNotNull()).select(
        "order_id",
        F.col("earlier.revision").alias("customer_revision"),
        or_unknown("earlier.segment").alias("segment_then"),
        or_unknown(F.greatest("earlier", "later")["segment"]).alias("segment_now"),
    )
