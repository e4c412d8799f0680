"""Storage and catalog management for tables, journals and streaming checkpoints."""

from __future__ import annotations

import atexit
import hashlib
import re
from contextlib import suppress

from pyspark.sql import SparkSession

from martflow.sources.catalog_table import PartitionedTable, WholeTable
from martflow.sources.files import Folder
from martflow.sources.journal import Journal
from martflow.sources.scratch import create_scratch_dir
from martflow.sources.snapshot_table import SnapshotTable

IDENTIFIER_PATTERN = re.compile(r"\w+", re.ASCII)
# Separator between a warehouse's database name and a schema name.
SCHEMA_SEPARATOR = "__"


class Warehouse:
    """A directory on shared storage and the catalog database where its tables are registered.

    All state is persisted in the directory. A new session that opens the same directory resumes
    where the previous one stopped, even if its catalog is initially empty.
    """

    def __init__(self, spark: SparkSession, root: str, database: str | None = None):
        self.spark = spark
        self.root = Folder(spark, str(root)).absolute_path()
        self.database = (
            database or f"marts_{hashlib.sha256(self.root.encode()).hexdigest()[:12]}"
        )
        spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {_validate_identifier(self.database)} LOCATION :root",
            args={"root": self.root},
        )

    @classmethod
    def fresh(cls, spark: SparkSession) -> Warehouse:
        """Create an empty warehouse in the checkpoint directory, deleted on application exit."""
        warehouse = cls(spark, create_scratch_dir(spark, "warehouse"))
        atexit.register(warehouse._unregister)
        return warehouse

    def _unregister(self) -> None:
        # The catalog is unreachable if the session has already been stopped.
        with suppress(Exception):
            for warehouse in (*self.schemas().values(), self):
                self.spark.sql(f"DROP DATABASE IF EXISTS {warehouse.database} CASCADE")

    def schema(self, name: str) -> Warehouse:
        """Get or create a schema whose tables saved SQL statements reference as ``name.table``."""
        self._remember(SCHEMA_SEPARATOR + name, "schema")
        database = f"{self.database}{SCHEMA_SEPARATOR}{name}"
        return Warehouse(
            self.spark, self.path("schemas", _validate_identifier(name)), database
        )

    def schemas(self) -> dict[str, Warehouse]:
        """Return this warehouse's schemas registered in the catalog, keyed by name."""
        prefix = self.database + SCHEMA_SEPARATOR
        databases = self.spark.sql(f"SHOW DATABASES LIKE '{prefix}*'").collect()
        return {
            name: self.schema(name)
            for name in (row[0][len(prefix) :] for row in databases)
        }

    def path(self, *parts: str) -> str:
        return "/".join((self.root, *parts))

    def qualified(self, name: str) -> str:
        return f"{self.database}.{_validate_identifier(name)}"

    def table(self, name: str, schema: str, group: str | None = None) -> WholeTable:
        """Get or create an unpartitioned table.

        Tables in the same ``group`` can be overwritten in a single atomic commit.
        """
        self._remember(name, "table", schema=schema, group=group)
        journal = self.journal(f"{group or name}_contents")
        return WholeTable(
            self.spark, self.qualified(name), self.path(name), schema, journal
        )

    def partitioned_table(
        self, name: str, schema: str, column: str
    ) -> PartitionedTable:
        self._remember(name, "partitioned_table", schema=schema, column=column)
        return PartitionedTable(
            self.spark, self.qualified(name), self.path(name), schema, column
        )

    def open_partitioned(self, name: str) -> PartitionedTable:
        """Open an existing partitioned table, referenced as ``table`` or ``schema.table``."""
        schema, _, table = name.lower().rpartition(".")
        warehouse = {**self.schemas(), "": self, self.database.lower(): self}.get(
            schema
        )
        record = warehouse and warehouse._definitions(table).last()
        if not record or record["kind"] != "partitioned_table":
            raise LookupError(f"the warehouse has no partitioned table {name}")
        return warehouse.partitioned_table(table, **record["arguments"])

    def view(self, name: str, table: str, columns: str = "*") -> str:
        """Create or update a view over a warehouse table and return its qualified name."""
        view = self.qualified(name)
        # Replacing a view drops it first. ALTER keeps it available to concurrent readers.
        command = "ALTER" if self.spark.catalog.tableExists(view) else "CREATE"
        self.spark.sql(
            f"{command} VIEW {view} AS SELECT {columns} FROM {self.qualified(table)}"
        )
        self._remember(name, "view", table=table, columns=columns)
        return view

    def snapshot_table(self, name: str, schema: str, shard_by: str) -> SnapshotTable:
        return SnapshotTable(
            self.spark, self.path(_validate_identifier(name)), schema, shard_by
        )

    def journal(self, name: str) -> Journal:
        return Journal(self.spark, self.path("journals", _validate_identifier(name)))

    def attach(self, name: str, path: str) -> str:
        """Register external Parquet files as a read-only view and return its three-part name."""
        view = self.qualified(name)
        escaped_path = Folder(self.spark, path).absolute_path().replace("`", "``")
        self.spark.sql(
            f"CREATE OR REPLACE VIEW {view} AS SELECT * FROM parquet.`{escaped_path}`"
        )
        return f"{self.spark.catalog.currentCatalog()}.{view}"

    def table_names(self) -> list[str]:
        """List this warehouse's tables and views registered in the catalog."""
        tables_df = self.spark.sql(f"SHOW TABLES IN {self.database}").filter(
            "NOT isTemporary"
        )
        return sorted(row.tableName for row in tables_df.collect())

    def restore_catalog(self) -> None:
        """Re-register all tables and views in a session without a persistent metastore."""
        folder = Folder(self.spark, self.path("_definitions"))
        names = [name for name in folder.names() if IDENTIFIER_PATTERN.fullmatch(name)]
        records = {
            name: record for name in names if (record := self._definitions(name).last())
        }
        for name, record in records.items():
            if record["kind"] == "schema":
                self.schema(name.removeprefix(SCHEMA_SEPARATOR)).restore_catalog()
        for register in (self.table, self.partitioned_table, self.view):
            for name, record in records.items():
                if record["kind"] == register.__name__:
                    register(name, **record["arguments"])

    def _definitions(self, name: str) -> Journal:
        return Journal(
            self.spark, self.path("_definitions", _validate_identifier(name))
        )

    def _remember(self, name: str, kind: str, **arguments: str | None) -> None:
        journal = self._definitions(name)
        record = {"kind": kind, "arguments": arguments}
        if journal.last() != record:
            journal.append(record)


def _validate_identifier(name: str) -> str:
    if not IDENTIFIER_PATTERN.fullmatch(name):
        raise ValueError(f"name {name!r} may hold only letters, digits and underscores")
    return name
