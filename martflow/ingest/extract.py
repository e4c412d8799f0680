"""Incremental extraction of raw source data into landing tables."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martflow.functions.times import day_of
from martflow.session import run_in_parallel
from martflow.sources.catalog_table import PartitionedTable
from martflow.sources.progress import WatermarkStore
from martflow.sources.schemas import SCHEMAS
from martflow.sources.tables import (
    BUSINESS_DATE,
    PAYMENTS,
    SOURCES,
    SourceSpec,
    Sources,
)
from martflow.sources.warehouse import Warehouse

LANDING_COLUMNS = f"source_file string, {BUSINESS_DATE} date, increment int"


class LandingZone:
    """One landing table per source, with a watermark for each source file.

    Each increment is written to its own partition. If a run fails before writing its journal
    record, the next run overwrites that partition, so no row is landed twice.

    Spark cannot use ``timestamp_ntz`` predicates for Parquet data skipping. Landed rows therefore
    get a date column and are sorted, so that a reload scans little more than the requested date.
    """

    def __init__(self, warehouse: Warehouse):
        self._warehouse = warehouse
        self._tables: dict[SourceSpec, PartitionedTable] = {
            source: warehouse.partitioned_table(
                _table_name(source),
                f"{SCHEMAS[source.table]}, {LANDING_COLUMNS}",
                "increment",
            )
            for source in SOURCES
        }

    def extract(self, raw: Sources, before: datetime | None = None) -> dict[str, int]:
        """Land the rows added since the last increment and return the row count per source.

        Rows ingested at or after ``before`` are left for a later run. The cutoff never moves
        backward: once later rows have been extracted, a run with an earlier cutoff is a no-op.
        """
        counts = run_in_parallel(
            self._warehouse.spark,
            lambda source: self.extract_one(source, raw, before),
            SOURCES,
        )
        return {source.name: count for source, count in zip(SOURCES, counts)}

    def extract_one(
        self, source: SourceSpec, raw: Sources, before: datetime | None = None
    ) -> int:
        watermarks = WatermarkStore(self._warehouse, _table_name(source))
        table = self._tables[source]
        if before and watermarks.has_taken_from(before):
            return 0
        increment = len(watermarks.journal)
        changes = watermarks.compare(
            raw.ingested_before(before) if before else raw, [source]
        )
        if not changes.files_with_news:
            return 0
        df = changes.new_rows(source)
        if changes.rewritten_files:
            previous_df = table.read().filter(F.col("increment") < increment)
            landed_df = previous_df.filter(
                F.col("source_file").isin(changes.rewritten_files)
            )
            df = df.exceptAll(landed_df.select(df.columns))
        extra_columns = {
            BUSINESS_DATE: day_of(source.business_time),
            "increment": F.lit(increment),
        }
        # Payments are mostly looked up by order_id.
        sort_keys = (
            ["order_id"] if source == PAYMENTS else [BUSINESS_DATE, source.id_column]
        )
        df = df.withColumns(extra_columns).sortWithinPartitions("increment", *sort_keys)
        n_rows = table.replace_partitions(df, [increment])
        watermarks.record(changes, increment, n_rows=n_rows)
        return n_rows

    def read(self, dated: bool = False) -> Sources:
        """Read the landing tables from the catalog. ``dated`` adds a date column for pruning."""
        catalog_tables = self._warehouse.table_names()
        missing = [
            name for name in map(_table_name, SOURCES) if name not in catalog_tables
        ]
        if missing:
            raise LookupError(f"the catalog has lost the landing tables {missing}")
        drop_columns = "source_file", "increment", *([] if dated else [BUSINESS_DATE])
        return Sources(lambda source: self._tables[source].read().drop(*drop_columns))


def summarize_ingestion(landing_tables: Sources) -> DataFrame:
    """Return row and distinct id counts and the latest ingestion time per source and ingest date."""
    return landing_tables.stack(
        lambda source, df: df.groupBy(day_of("ingested_at").alias("ingest_date")).agg(
            F.count("*").alias("n_rows"),
            F.count_distinct(source.id_column).alias("n_ids"),
            F.max("ingested_at").alias("last_ingested_at"),
        )
    )


def _table_name(source: SourceSpec) -> str:
    return f"landed_{source.name}"
