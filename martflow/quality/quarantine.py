"""Split orders into valid records and quarantined records that need manual review."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martflow.functions.text import comma_list
from martflow.functions.times import day_of
from martflow.operators.revisions import top_ranked_rows
from martflow.operators.skew import find_hot_keys, lookup_join
from martflow.sources.catalog_table import WholeTable
from martflow.sources.schemas import SCHEMAS
from martflow.sources.scratch import ScratchSpace
from martflow.sources.tables import Sources
from martflow.sources.warehouse import Warehouse


def with_rule_violations(raw: Sources, as_of: date) -> DataFrame:
    """Return each order's latest revision with its violated rules in ``reasons`` (null if none)."""
    known_customers = (
        raw.customers.select("customer_id")
        .distinct()
        .withColumn("is_known", F.lit(True))
    )
    rules = {
        "missing_customer": F.col("customer_id").isNull(),
        "unknown_customer": F.col("customer_id").isNotNull()
        & F.col("is_known").isNull(),
        "missing_total": F.col("total").isNull(),
        "negative_total": F.col("total") < 0,
        "missing_date": F.col("ordered_at").isNull(),
        "future_date": day_of("ordered_at") > as_of,
    }
    reasons = comma_list(
        F.array(*(F.when(violated, name) for name, violated in rules.items()))
    )
    orders = top_ranked_rows(raw.orders, "order_id", "revision")
    joined = lookup_join(
        orders, known_customers, find_hot_keys(raw.orders, "customer_id"), ["order_id"]
    )
    return joined.select(*orders.columns, reasons.alias("reasons"))


class OrderQuarantine:
    """Clean and quarantine tables that together contain each current order exactly once."""

    def __init__(self, warehouse: Warehouse):
        schema = SCHEMAS["raw_orders"]
        group = "judged_orders"
        self.clean = warehouse.table("orders_clean", schema, group)
        self.quarantined = warehouse.table(
            "orders_quarantine", f"{schema}, reasons string", group
        )

    def rebuild(self, raw: Sources, as_of: date) -> None:
        """Validate all orders, then overwrite both tables in a single operation."""
        with ScratchSpace(self.clean.spark) as scratch:
            checked = scratch.keep(with_rule_violations(raw, as_of))
            valid = checked.filter(F.isnull("reasons"))
            invalid = checked.filter(F.isnotnull("reasons"))
            WholeTable.overwrite_together(
                {self.clean: valid, self.quarantined: invalid}
            )

    def placement(self) -> DataFrame:
        """Return each order's quarantine status and rule violations."""
        clean = self.clean.read().withColumn("is_quarantined", F.lit(False))
        quarantined = self.quarantined.read().withColumn("is_quarantined", F.lit(True))
        all_orders = clean.unionByName(quarantined, allowMissingColumns=True)
        return all_orders.select("order_id", "revision", "is_quarantined", "reasons")
