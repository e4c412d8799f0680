"""A landing table partitioned by ingestion date, with small-file compaction for frequent loads."""

from datetime import date
from uuid import uuid4

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martflow.functions.times import day_of, is_in_days
from martflow.session import SHUFFLE_PARTITIONS
from martflow.sources.schemas import SCHEMAS
from martflow.sources.tables import SourceSpec
from martflow.sources.warehouse import Warehouse

TARGET_FILE_BYTES = 128 << 20


class DailyLanding:
    """A source's raw rows, partitioned by ``ingest_date``.

    Compaction stages a full copy of the affected partitions and records it in a journal before
    overwriting them. If it is interrupted, the next append or compaction completes it from the
    staged copy, so no rows are lost or duplicated.
    """

    def __init__(self, warehouse: Warehouse, source: SourceSpec):
        self._warehouse = warehouse
        self._name = f"daily_{source.name}"
        schema = f"{SCHEMAS[source.table]}, ingest_date date"
        self.table = warehouse.partitioned_table(self._name, schema, "ingest_date")
        self._journal = warehouse.journal(f"{self._name}_compactions")

    def append(self, df: DataFrame) -> int:
        self._finish_compaction()
        dated_df = df.withColumn("ingest_date", day_of("ingested_at"))
        return self.table.append(dated_df.hint("rebalance", "ingest_date"))

    def files(self) -> DataFrame:
        """Return ``(ingest_date, n_files, n_bytes)`` per partition, reading only file footers."""
        df = self.table.read()
        files_df = df.select(
            "ingest_date", "_metadata.file_path", "_metadata.file_size"
        )
        aggs = F.count("*").cast("int").alias("n_files"), F.sum("file_size").alias(
            "n_bytes"
        )
        return files_df.distinct().groupBy("ingest_date").agg(*aggs)

    def compact(
        self, before: date, target_bytes: int = TARGET_FILE_BYTES
    ) -> list[date]:
        """Compact partitions older than ``before`` and return the dates that were rewritten.

        The target file count is the partition size divided by ``target_bytes``, rounded up.
        """
        self._finish_compaction()
        # Compaction shrinks a partition. Reuse earlier targets so that this doesn't retrigger it.
        file_limits = (self._journal.last() or {}).get("n_files", {})
        target_counts = {}
        for day, n_files, n_bytes in (
            self.files().filter(F.col("ingest_date") < before).collect()
        ):
            if n_files > max(
                target_count := -(-n_bytes // target_bytes),
                file_limits.get(str(day), 1),
            ):
                target_counts[day] = target_count
        if target_counts:
            staging_dir = f"compactions/{self._name}/{uuid4().hex}"
            df = self.table.read().filter(
                is_in_days(F.col("ingest_date"), target_counts)
            )
            df.write.parquet(self._warehouse.path(staging_dir))
            file_limits |= {str(day): n_files for day, n_files in target_counts.items()}
            multi_file_limits = {
                day: n_files for day, n_files in file_limits.items() if n_files > 1
            }
            self._journal.append(
                {
                    "staged": staging_dir,
                    "days": sorted(target_counts),
                    "n_files": multi_file_limits,
                }
            )
            self._finish_compaction()
        return sorted(target_counts)

    def _finish_compaction(self) -> None:
        record = self._journal.last()
        if record and record["staged"]:
            target_counts = {
                date.fromisoformat(day): record["n_files"].get(day, 1)
                for day in record["days"]
            }
            reader = self._warehouse.spark.read.schema(self.table.schema)
            staged_df = reader.parquet(self._warehouse.path(record["staged"]))
            self.table.replace_partitions(
                self._arranged(staged_df, target_counts), target_counts
            )
            self._journal.append({**record, "staged": None})

    def _arranged(self, df: DataFrame, target_counts: dict[date, int]) -> DataFrame:
        """Repartition each date into at most its target count of tasks, spreading duplicates too."""
        count_by_date = F.map_from_arrays(
            F.lit(list(target_counts)), F.lit(list(target_counts.values()))
        )
        position_hash = F.xxhash64("_metadata.file_path", "_metadata.row_index")
        n_tasks = max(SHUFFLE_PARTITIONS.of(df.sparkSession), *target_counts.values())
        return (
            df.withColumn(
                "part", F.pmod(position_hash, count_by_date[F.col("ingest_date")])
            )
            .repartition(n_tasks, "ingest_date", "part")
            .drop("part")
        )
