"""A listing of the tables that currently exist in a warehouse, so users can find their marts."""

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martflow.catalog.lookup import Lookup
from martflow.plans.saved_queries import SavedQueries
from martflow.session import run_in_parallel
from martflow.sources.tables import create_empty_df, union_all
from martflow.sources.warehouse import Warehouse

COLUMNS = (
    "schema_name",
    "table_name",
    "qualified_name",
    "column_names",
    "partition_column",
)


class LiveCatalog:
    """Stores one row per table or view in the warehouse and its schemas, regardless of creator."""

    def __init__(self, warehouse: Warehouse):
        self._warehouse = warehouse
        self.listing = warehouse.table(
            "table_listing", ", ".join(f"{c} string" for c in COLUMNS)
        )

    def refresh(self) -> int:
        """Overwrite the listing with the current catalog contents and return the entry count."""
        warehouse = self._warehouse
        spark = self._warehouse.spark
        schemas = {warehouse.database: warehouse, **warehouse.schemas()}
        tables = [
            (name, table) for name, db in schemas.items() for table in db.table_names()
        ]

        def describe_table(table: tuple[str, str]) -> dict[str, str | None]:
            qualified_name = schemas[table[0]].qualified(table[1])
            columns = spark.catalog.listColumns(qualified_name)
            column_names = ",".join(column.name for column in columns)
            partition_columns = ",".join(
                column.name for column in columns if column.isPartition
            )
            return dict(
                zip(
                    COLUMNS,
                    (*table, qualified_name, column_names, partition_columns or None),
                )
            )

        arrow_schema = pa.schema(dict.fromkeys(COLUMNS, pa.string()))
        entries = pa.Table.from_pylist(
            run_in_parallel(spark, describe_table, tables), arrow_schema
        )
        return self.listing.overwrite(spark.createDataFrame(entries))

    def find(self, table_name: str) -> Lookup:
        """Return up to 100 entries with this exact table name. Query errors are raised eagerly."""
        saved_queries = SavedQueries(self._warehouse)
        params = {"listing": self.listing.name, "tableName": table_name}
        return Lookup(
            *saved_queries.fetch(saved_queries.install("find_live_table"), params)
        )


def with_row_counts(entries: DataFrame) -> DataFrame:
    """Add ``n_rows`` to a small set of lookup results, reading each table by its qualified name."""
    spark = entries.sparkSession
    row_counts = (
        spark.table(name).agg(
            F.lit(name).alias("qualified_name"), F.count("*").alias("n_rows")
        )
        for (name,) in entries.select("qualified_name").distinct().collect()
    )
    empty_df = create_empty_df(spark, "qualified_name string, n_rows bigint")
    return entries.join(union_all([empty_df, *row_counts]), "qualified_name")
