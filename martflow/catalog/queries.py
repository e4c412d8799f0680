"""Catalog queries that run on a directory of input tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martflow.catalog.drift import QUALIFIED_NAME, detect_environment_drift
from martflow.catalog.live import LiveCatalog, with_row_counts
from martflow.catalog.lookup import LOOKUP_LIMIT, replay_logged_lookups, find_table
from martflow.functions.text import null_if_empty
from martflow.ingest.conform import conform_orders
from martflow.plans.statement import Statement
from martflow.session import run_in_parallel
from martflow.sources.schemas import SCHEMAS
from martflow.sources.tables import (
    SOURCES,
    SourceSpec,
    read_table,
    read_tables,
    table_path,
    union_all,
)
from martflow.sources.warehouse import Warehouse

CATALOG_TABLE = "catalog_entries"
WATCHED_TABLE = "shops"


def catalog_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return up to 100 preprod entries for the watched table using the saved lookup query."""
    warehouse = Warehouse.fresh(spark)
    catalog_table = warehouse.attach(CATALOG_TABLE, table_path(data_dir, CATALOG_TABLE))
    return find_table(warehouse, catalog_table, WATCHED_TABLE, "preprod").entries


def live_catalog_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up table names in a warehouse's live catalog after creating and dropping tables."""
    warehouse = Warehouse.fresh(spark)
    landing = warehouse.schema("landing")
    catalog = LiveCatalog(warehouse)

    def load_source(source: SourceSpec) -> None:
        table = landing.table(source.name, SCHEMAS[source.table])
        table.append(read_table(spark, data_dir, source.table))

    run_in_parallel(spark, load_source, SOURCES)
    catalog.refresh()

    spark.sql(f"DROP TABLE {landing.qualified('products')}")
    orders = conform_orders(spark.table(landing.qualified("orders"))).dropna(
        subset="order_date"
    )
    schema = "order_id bigint, total decimal(12,2), order_date date"
    mart = warehouse.schema("marts").partitioned_table("orders", schema, "order_date")
    mart.append(orders.hint("rebalance", "order_date"))

    # Show that temp views are not listed. If the caller already has one with this name, reuse it.
    needs_temp_view = not spark.catalog.tableExists("orders")
    try:
        if needs_temp_view:
            orders.createTempView("orders")
        catalog.refresh()
    finally:
        if needs_temp_view:
            spark.catalog.dropTempView("orders")
    table_names = "orders", "payments", "products", "Orders", "order%"
    matches = union_all(catalog.find(name).entries for name in table_names)
    return with_row_counts(matches).drop("qualified_name")


def catalog_batch_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all logged lookups in one batch and flag those truncated by the row limit."""
    return replay_logged_lookups(
        *read_tables(spark, data_dir, "query_calls", CATALOG_TABLE)
    )


def catalog_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return tables that exist in only one environment or whose columns differ between the two."""
    return detect_environment_drift(read_table(spark, data_dir, CATALOG_TABLE))


def whole_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the full catalog table by its qualified name, with column definitions as JSON."""
    catalog_table = Warehouse.fresh(spark).attach(
        CATALOG_TABLE, table_path(data_dir, CATALOG_TABLE)
    )
    column_defs = F.to_json("column_defs", {"ignoreNullFields": "false"})
    return spark.table(catalog_table).withColumn("column_defs", column_defs)


def qualified_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fully qualified name (catalog.schema.table) of every entry."""
    return read_table(spark, data_dir, CATALOG_TABLE).select(
        "entry_id", "environment", _qualified_name()
    )


def watched_table_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all entries for the watched table in any environment, with no row limit."""
    statement = Statement(
        "SELECT * EXCEPT (column_defs) FROM entries WHERE table_name = {{name}}"
    )
    entries = read_table(spark, data_dir, CATALOG_TABLE)
    return statement.bind(spark, {"name": WATCHED_TABLE}, {"entries": entries})


def recently_refreshed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 most recently refreshed entries."""
    return (
        read_table(spark, data_dir, CATALOG_TABLE)
        .select("entry_id", "environment", _qualified_name(), "refreshed_at")
        .orderBy(F.desc_nulls_last("refreshed_at"), "entry_id")
        .limit(LOOKUP_LIMIT)
    )


def widest_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the entry with the most columns, with its column names as one untruncated string."""
    column_names = null_if_empty(F.array_join("column_defs.column_name", ", "))
    return (
        read_table(spark, data_dir, CATALOG_TABLE)
        .orderBy(F.array_size("column_defs").desc_nulls_last(), "entry_id")
        .limit(1)
        .select("entry_id", _qualified_name(), column_names.alias("column_names"))
    )


def _qualified_name() -> Column:
    return F.concat_ws(".", *QUALIFIED_NAME).alias("qualified_name")
