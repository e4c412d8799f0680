"""Current-state tables with idempotent upserts that accept change batches in any order."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martflow.operators.revisions import is_live, top_ranked_rows
from martflow.sources.schemas import SCHEMAS
from martflow.sources.snapshot_table import shard_by_id_range
from martflow.sources.warehouse import Warehouse


def merge_revisions(
    target_df: DataFrame, changes_df: DataFrame, id_column: str, *tracked_columns: str
) -> DataFrame:
    """Return the highest revision for each id, preferring the target row on ties.

    Adds ``is_new``, which is true if the row came from ``changes_df``, and a ``stored_<column>``
    holding the previous target value for each of ``tracked_columns``.
    """
    combined_df = target_df.withColumn("is_new", F.lit(False)).unionByName(
        changes_df.withColumn("is_new", F.lit(True)), allowMissingColumns=True
    )
    combined_df = combined_df.drop(*(f"stored_{name}" for name in tracked_columns))
    is_stored = ~F.col("is_new")
    rank = F.col("revision").cast("bigint") * 2 + is_stored.cast("int")
    previous_values = (
        F.max(F.when(is_stored, F.col(name))).alias(f"stored_{name}")
        for name in tracked_columns
    )
    return top_ranked_rows(combined_df, id_column, rank, *previous_values)


class CurrentOrders:
    """Each order's highest revision, with the batches that inserted and last updated it."""

    def __init__(self, warehouse: Warehouse):
        schema = f"{SCHEMAS['raw_orders']}, first_batch int, last_batch int"
        shard_by = shard_by_id_range(warehouse.spark, "order_id")
        self.table = warehouse.snapshot_table("current_orders", schema, shard_by)

    def merge(self, changes_df: DataFrame, batch_id: int) -> None:
        """Upsert orders. A higher revision overwrites the stored values, even with nulls."""

        def upsert(target_df: DataFrame, source_df: DataFrame) -> DataFrame:
            source_df = source_df.withColumn("last_batch", F.lit(batch_id))
            merged_df = merge_revisions(target_df, source_df, "order_id", "first_batch")
            return merged_df.withColumn(
                "first_batch", F.coalesce("stored_first_batch", "last_batch")
            )

        self.table.merge(changes_df, upsert, id_column="order_id")

    def read(self) -> DataFrame:
        return self.table.read()


class CurrentCustomers:
    """Each customer's highest revision.

    Deletes are kept as tombstones and filtered out on read. Without them, a late or replayed
    lower revision would look like a new account.
    """

    def __init__(self, warehouse: Warehouse):
        schema = SCHEMAS["raw_customers"]
        shard_by = shard_by_id_range(warehouse.spark, "customer_id")
        self.table = warehouse.snapshot_table("current_customers", schema, shard_by)

    def merge(self, changes_df: DataFrame) -> None:
        """Upsert customers, keeping the highest revision even if it is a tombstone."""

        def upsert(target_df: DataFrame, source_df: DataFrame) -> DataFrame:
            return top_ranked_rows(
                target_df.unionByName(source_df), "customer_id", "revision"
            )

        self.table.merge(changes_df, upsert, id_column="customer_id")

    def read(self) -> DataFrame:
        return self.table.read().filter(is_live()).drop("is_deleted")
