"""Parquet tables in the session catalog that support full or partition-level overwrites."""

from collections.abc import Collection, Mapping
from datetime import date
from typing import Any
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from martflow.session import SHUFFLE_PARTITIONS
from martflow.sources.files import Folder
from martflow.sources.journal import Journal
from martflow.sources.tables import create_empty_df

# Parquet skips pages using min/max statistics, which is effective when rows are sorted.
PAGE_ROWS = 2000


def repartition_for_write(df: DataFrame, column: str) -> DataFrame:
    """Repartition aggregates so that table partitions are written in parallel, one file each."""
    return df.repartition(SHUFFLE_PARTITIONS.of(df.sparkSession), column)


class CatalogTable:
    """A table with a qualified name. Opening it registers any existing files at its location.

    Plain Parquet does not isolate concurrent writers: run only one writing job per table.
    """

    def __init__(self, spark: SparkSession, name: str, location: str, schema: str):
        self.spark = spark
        self.name = name
        self.location = location
        self.schema = schema
        if spark.catalog.tableExists(name):
            self._reopen()
        else:
            self._register(Folder(spark, location))

    def _reopen(self) -> None:
        self.spark.catalog.refreshTable(self.name)

    def _register(self, folder: Folder, clauses: str = "") -> None:
        folder.create()
        self.spark.sql(
            f"CREATE TABLE {self.name} ({self.schema}) USING parquet {clauses} LOCATION :location",
            args={"location": self.location},
        )

    def read(self) -> DataFrame:
        """Read the table in declared column order, rather than with the partition column last."""
        return self.spark.table(self.name).select(
            *StructType.fromDDL(self.schema).names
        )

    def append(self, df: DataFrame) -> int:
        """Append rows and return the number of rows written."""
        return self._insert(df, overwrite=False)["n_rows"]

    def _insert(
        self, df: DataFrame, overwrite: bool, *metrics: Column
    ) -> dict[str, Any]:
        observation = Observation()
        aligned_df = df.select(*self.spark.table(self.name).columns)
        observed_df = aligned_df.observe(
            observation, F.count("*").alias("n_rows"), *metrics
        )
        observed_df.write.insertInto(self.name, overwrite=overwrite)
        # Streaming micro-batches run in a cloned session, which has its own file listing cache.
        self.spark.catalog.refreshTable(self.name)
        return observation.get


class WholeTable(CatalogTable):
    """An unpartitioned table. Each overwrite writes a new directory and commits it to a journal.

    The catalog is synced with the journal whenever the table is opened, so a job can safely fail
    at any point.
    """

    def __init__(
        self, spark: SparkSession, name: str, path: str, schema: str, journal: Journal
    ):
        self._home = path
        self._versions = journal
        self._key = name.rpartition(".")[2]
        super().__init__(spark, name, self._live_folder(), schema)

    def read(self) -> DataFrame:
        if self.location != self._live_folder():
            self._reopen()
        return super().read()

    def overwrite(self, df: DataFrame) -> int:
        """Overwrite the entire table and return the number of rows written."""
        return self.overwrite_together({self: df})

    @staticmethod
    def overwrite_together(dfs_by_table: Mapping["WholeTable", DataFrame]) -> int:
        """Atomically overwrite tables in the same group and return the total rows written."""
        journal = next(iter(dfs_by_table))._versions
        if any(table._versions.path != journal.path for table in dfs_by_table):
            raise ValueError("only tables of one group can be replaced together")
        position = len(journal)
        current_versions = journal.last() or {}
        version = uuid4().hex
        row_count = sum(table._write(df, version) for table, df in dfs_by_table.items())
        journal.append(
            current_versions | {table._key: version for table in dfs_by_table}, position
        )
        for table in dfs_by_table:
            table._reopen()
        return row_count

    def _write(self, df: DataFrame, version: str) -> int:
        metrics = Observation()
        schema = StructType.fromDDL(self.schema)
        observed_df = (
            df.select(schema.names).to(schema).observe(metrics, F.count("*").alias("n"))
        )
        observed_df.write.parquet(self._folder_of(version))
        return metrics.get["n"]

    def _folder_of(self, version: str | None) -> str:
        return f"{self._home}.versions/{version}" if version else self._home

    def _live_folder(self) -> str:
        return self._folder_of((self._versions.last() or {}).get(self._key))

    def _reopen(self) -> None:
        self.location = self._live_folder()
        self.spark.sql(
            f"ALTER TABLE {self.name} SET LOCATION :live", {"live": self.location}
        )


class PartitionedTable(CatalogTable):
    """A table partitioned by a single non-null date or integer column.

    Dynamic partition overwrite is set on the table, not on the session or the writer, so even a
    manual ``INSERT OVERWRITE`` replaces only the partitions it writes to. Spark commits them
    after the query succeeds, so a failed query leaves the existing partitions intact.
    """

    def __init__(
        self, spark: SparkSession, name: str, location: str, schema: str, column: str
    ):
        self.column = column
        self._as_text = F.col(column).cast("string")
        super().__init__(spark, name, location, schema)

    def _register(self, folder: Folder, clauses: str = "") -> None:
        options = f"partitionOverwriteMode 'dynamic', 'parquet.page.row.count.limit' '{PAGE_ROWS}'"
        super()._register(folder, f"OPTIONS ({options}) PARTITIONED BY ({self.column})")
        if folder.size():
            self.spark.catalog.recoverPartitions(self.name)

    def partitions(self) -> set[str]:
        """Return the partition values registered in the catalog, as strings."""
        partition_rows = self.spark.sql(f"SHOW PARTITIONS {self.name}").collect()
        return {row.partition.removeprefix(f"{self.column}=") for row in partition_rows}

    def overwrite(self, df: DataFrame) -> int:
        """Overwrite the entire table and return the number of rows written."""
        return self._replace(df, self.partitions())

    def replace_partitions(
        self, df: DataFrame, values: Collection[date | int | str]
    ) -> int:
        """Overwrite the given partitions from ``df``, clearing those with no matching rows.

        Rows in other partitions are ignored. Returns the number of rows written.
        """
        targets = set(map(str, values))
        return (
            self._replace(df.filter(self._as_text.isin(*targets)), targets)
            if targets
            else 0
        )

    def _replace(self, df: DataFrame, target_partitions: set[str]) -> int:
        metrics = self._insert(df, True, F.collect_set(self._as_text).alias("filled"))
        # Dynamic overwrite skips partitions that receive no rows, so clear them explicitly.
        for value in target_partitions.difference(metrics["filled"]):
            if Folder(self.spark, self.location).has(f"{self.column}={value}"):
                self._empty(value)
        return metrics["n_rows"]

    def _empty(self, value: str) -> None:
        spec = f"PARTITION ({self.column} = :value)"
        args = {"value": value}
        empty_df = create_empty_df(self.spark, self.schema).drop(self.column)
        self.spark.sql(
            f"INSERT OVERWRITE {self.name} {spec} TABLE {{none}}", args, none=empty_df
        )
        self.spark.sql(f"ALTER TABLE {self.name} DROP IF EXISTS {spec}", args)
