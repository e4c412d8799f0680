"""Per-file watermarks that track which source rows an incremental job has processed.

A single timestamp is not enough: a later file may have the same ``ingested_at`` as an earlier file,
or an older one. Each file therefore has its own watermark, holding the processed row count and the
maximum ``ingested_at``. A source that is not file-based is treated as a single file.
"""

from collections.abc import Iterable
from dataclasses import dataclass
from datetime import datetime
from uuid import uuid4

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from martflow.functions.times import timestamp
from martflow.sources.tables import SourceSpec, Sources, create_empty_df
from martflow.sources.warehouse import Warehouse

# Rows ingested after ``taken_until`` are new. It is null for unseen files and for files flagged
# ``is_rewritten``: overwritten in place, with a different row count up to the previous watermark.
WATERMARKS_SCHEMA = """
    source_name string, source_file string, newest timestamp_ntz, n_rows bigint,
    taken_until timestamp_ntz, has_news boolean, is_rewritten boolean"""
FILE_KEY_COLUMNS = ["source_name", "source_file"]


def with_source_file(df: DataFrame) -> DataFrame:
    try:
        return df.withColumn("source_file", df.metadataColumn("_metadata")["file_path"])
    except AnalysisException:
        return df.withColumn("source_file", F.lit(""))


@dataclass(frozen=True)
class SourceChanges:
    """Changes in the sources since the last committed watermarks.

    Watermarks are broadcast: like the sources' file listings, they have one small row per file.
    """

    raw: Sources
    folder: str
    marks: DataFrame
    files_with_news: list[str]
    rewritten_files: list[str]

    def flagged(self, source: SourceSpec) -> DataFrame:
        """Return all source rows with ``source_file`` and ``is_new`` columns added."""
        watermarks_df = self.marks.filter(F.col("source_name") == source.name)
        return (
            with_source_file(self.raw[source])
            .join(
                F.broadcast(watermarks_df.select("source_file", "taken_until")),
                "source_file",
                "left",
            )
            .withColumn(
                "is_new",
                ~(F.col("ingested_at") <= F.col("taken_until")).eqNullSafe(True),
            )
            .drop("taken_until")
        )

    def new_rows(self, source: SourceSpec) -> DataFrame:
        """Return the unprocessed rows, without scanning files that contain none."""
        in_changed_file = F.col("source_file").isin(self.files_with_news)
        return (
            self.flagged(source)
            .filter(in_changed_file & F.col("is_new"))
            .drop("is_new")
        )


class WatermarkStore:
    """A job's watermarks. The journal points to the directory holding the committed version."""

    def __init__(self, warehouse: Warehouse, name: str):
        self._warehouse, self._name = warehouse, name
        self.journal = warehouse.journal(name)

    def compare(self, raw: Sources, sources: Iterable[SourceSpec]) -> SourceChanges:
        """Detect source changes in a single scan of the ``ingested_at`` column."""
        previous_df = self._recorded().selectExpr(
            *FILE_KEY_COLUMNS, "newest AS until", "n_rows AS n_seen"
        )
        ingested_at = F.col("ingested_at")
        processed_count = F.zeroifnull("n_seen")
        is_rewritten = F.count_if(ingested_at <= F.col("until")) != processed_count
        watermarks_df = (
            raw.stack(
                lambda _, df: with_source_file(df).select("source_file", ingested_at),
                sources,
            )
            .join(F.broadcast(previous_df), FILE_KEY_COLUMNS, "left")
            .groupBy(*FILE_KEY_COLUMNS, "until", "n_seen")
            .agg(
                F.max(ingested_at).alias("newest"),
                F.count("*").alias("n_rows"),
                F.when(~is_rewritten, F.col("until")).alias("taken_until"),
                (is_rewritten | (F.count("*") != processed_count)).alias("has_news"),
                is_rewritten.alias("is_rewritten"),
            )
            .drop("until", "n_seen")
        )
        metrics = Observation()
        path = f"progress/{self._name}/{uuid4().hex}"
        flags = "has_news", "is_rewritten"
        file_aggs = (
            F.collect_set(F.when(F.col(f), F.col("source_file"))).alias(f)
            for f in flags
        )
        watermarks_df.observe(metrics, *file_aggs).write.parquet(
            self._warehouse.path(path)
        )
        return SourceChanges(
            raw, path, self._marks(path), *(metrics.get[flag] for flag in flags)
        )

    def record(
        self, changes: SourceChanges, position: int | None = None, **metadata: object
    ) -> None:
        """Commit the watermarks, marking the new rows as processed."""
        self.journal.append({"marks": changes.folder, **metadata}, position)

    def has_taken_from(self, cutoff: datetime) -> bool:
        """Return whether any row ingested at or after ``cutoff`` has been processed."""
        return (
            not self._recorded().filter(F.col("newest") >= timestamp(cutoff)).isEmpty()
        )

    def _recorded(self) -> DataFrame:
        return self._marks((self.journal.last() or {}).get("marks"))

    def _marks(self, path: str | None) -> DataFrame:
        spark = self._warehouse.spark
        if path is None:
            return create_empty_df(spark, WATERMARKS_SCHEMA)
        return spark.read.schema(WATERMARKS_SCHEMA).parquet(self._warehouse.path(path))
