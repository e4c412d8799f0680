"""Streaming ingestion of partner order files."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martflow.functions.json import with_json_object
from martflow.ingest.feeds import ORDER_FEED
from martflow.session import run_jobs_in_parallel
from martflow.sources.scratch import ScratchSpace
from martflow.sources.warehouse import Warehouse
from martflow.streaming.job import StreamJob

LINES_SCHEMA = """
    line_id bigint, file_name string, line_text string, ingested_at timestamp_ntz,
    batch_id bigint"""
MANIFEST_SCHEMA = """
    file_name string, n_lines bigint, n_loaded bigint, n_quarantined bigint,
    first_bad_line_id bigint, landed_at timestamp_ntz, batch_id bigint"""


class FeedIngest(StreamJob):
    """Loads or quarantines each order line exactly once and maintains a per-file manifest.

    Each batch writes its own partition in all three tables, and a retry overwrites it. A file
    that spans batches has one manifest entry per batch, which ``result`` aggregates.
    """

    name = "feed_ingest"
    inputs = ("landed_lines",)

    def __init__(self, warehouse: Warehouse):
        super().__init__(warehouse)
        self.landing = warehouse.partitioned_table(
            "order_lines", LINES_SCHEMA, "batch_id"
        )
        self.quarantine = warehouse.partitioned_table(
            "order_lines_quarantine", LINES_SCHEMA, "batch_id"
        )
        self.manifest = warehouse.partitioned_table(
            "order_files", MANIFEST_SCHEMA, "batch_id"
        )

    def transform(self, raw_df: DataFrame) -> DataFrame:
        lines = with_json_object(
            ORDER_FEED.lines(raw_df), "line", "line_text", "order_id variant"
        )
        return lines.withColumn("is_readable", F.col("line").isNotNull()).drop("line")

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        spark = self.warehouse.spark
        with ScratchSpace(spark) as scratch:
            lines = scratch.keep(batch_df).withColumn("batch_id", F.lit(batch_id))
            valid_lines = lines.filter("is_readable")
            invalid_lines = lines.filter("NOT is_readable")
            run_jobs_in_parallel(
                spark,
                lambda: self.landing.replace_partitions(valid_lines, [batch_id]),
                lambda: self.quarantine.replace_partitions(invalid_lines, [batch_id]),
                lambda: self.manifest.replace_partitions(
                    _build_manifest_entries(lines), [batch_id]
                ),
            )

    def result(self) -> DataFrame:
        counts = (
            F.sum(name).alias(name) for name in ("n_lines", "n_loaded", "n_quarantined")
        )
        first_bad_line_id = F.min("first_bad_line_id").alias("first_bad_line_id")
        per_file = self.manifest.read().groupBy("file_name")
        return per_file.agg(
            *counts, first_bad_line_id, F.max("landed_at").alias("landed_at")
        )


def _build_manifest_entries(lines: DataFrame) -> DataFrame:
    is_readable = F.col("is_readable")
    return lines.groupBy("file_name", "batch_id").agg(
        F.count("*").alias("n_lines"),
        F.count_if(is_readable).alias("n_loaded"),
        F.count_if(~is_readable).alias("n_quarantined"),
        F.min(F.when(~is_readable, F.col("line_id"))).alias("first_bad_line_id"),
        F.max("ingested_at").alias("landed_at"),
    )
