"""Shared streaming infrastructure: file sources, triggers, checkpoints and state."""

from abc import ABC, abstractmethod
from typing import ClassVar

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from martflow.session import session_options
from martflow.sources.schemas import SCHEMAS
from martflow.sources.warehouse import Warehouse

DEFAULT_TRIGGER_INTERVAL = "5 minutes"
DAYS_PER_CENTURY = 36_500

# Deduplication state grows without bound, so keep it on executor disks with RocksDB and checkpoint
# only each batch's changes. Values already set on the session take precedence.
STATE_STORE_OPTIONS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def read_file_stream(
    spark: SparkSession, path: str, table: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read the Parquet files in ``path`` as a stream, using the table's declared schema."""
    # By default Spark skips files last modified more than a week before the newest file.
    options = {"maxFileAge": f"{DAYS_PER_CENTURY}d"}
    if files_per_batch is not None:
        options["maxFilesPerTrigger"] = str(files_per_batch)
    return spark.readStream.schema(SCHEMAS[table]).options(**options).parquet(path)


def deduplicate_stream(stream: DataFrame, *columns: Column | str) -> DataFrame:
    """Select ``columns``, which must include an id, and deduplicate within and across batches.

    ``dropDuplicates`` would shuffle all duplicates of a row to one task. An aggregation combines
    them before the shuffle, and a row is emitted only in the first batch that contains it.

    There is no watermark and state never expires, so duplicates are detected however far apart
    they arrive and late rows are never dropped.
    """
    df = stream.select(*columns)
    # In a stream, current_timestamp() is the batch time, restored from the checkpoint on retry.
    return (
        df.withColumn("_batch_time", F.current_timestamp())
        .groupBy(*df.columns)
        .agg((F.min("_batch_time") == F.max("_batch_time")).alias("_is_new"))
        .filter("_is_new")
        .drop("_is_new")
    )


class StreamJob(ABC):
    """Base class for jobs that stream input tables into a stored result.

    The checkpoint is stored in the warehouse alongside the result, and the two must stay in sync.
    On restart Spark retries the unfinished batch, so ``store`` must be idempotent.
    """

    name: ClassVar[str]
    inputs: ClassVar[tuple[str, ...]]

    def __init__(self, warehouse: Warehouse):
        self.warehouse = warehouse

    @abstractmethod
    def transform(self, *streams: DataFrame) -> DataFrame:
        """Build the streaming plan from one stream per input table."""

    @abstractmethod
    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        """Apply a micro-batch's new or changed rows to the stored result.

        For a stateful plan, evaluate ``batch_df`` exactly once: every evaluation commits its state.
        """

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the stored result as of the last completed batch."""

    def start(
        self, *streams: DataFrame, every: str | None = DEFAULT_TRIGGER_INTERVAL
    ) -> StreamingQuery:
        """Start the streaming query with ``every`` as its trigger interval.

        With ``every=None``, process all available data and stop. Triggers missed while a batch is
        running or the job is down are skipped.
        """
        spark = self.warehouse.spark
        trigger = {"availableNow": True} if every is None else {"processingTime": every}
        writer = (
            self.transform(*streams)
            .writeStream.queryName(f"{self.warehouse.database}_{self.name}")
            .option("checkpointLocation", self.warehouse.path("checkpoints", self.name))
            .outputMode("update")
            .trigger(**trigger)
            .foreachBatch(self.store)
        )
        options = {
            k: v for k, v in STATE_STORE_OPTIONS.items() if not spark.conf.get(k, None)
        }
        with session_options(spark, options):
            return writer.start()

    def run_one_batch(self, *streams: DataFrame) -> None:
        """Process the next micro-batch and stop, even if more data is available."""
        query = self.start(*streams, every=f"{DAYS_PER_CENTURY} days")
        try:
            while query.lastProgress is None and not query.awaitTermination(0.1):
                continue
        finally:
            query.stop()

    def watch(
        self,
        input_dir: str,
        every: str | None = DEFAULT_TRIGGER_INTERVAL,
        files_per_batch: int | None = None,
    ) -> StreamingQuery:
        """Start the query, reading each input table from its subdirectory of ``input_dir``.

        ``files_per_batch`` splits a backlog into several batches that are committed separately.
        """
        streams = (
            read_file_stream(
                self.warehouse.spark, f"{input_dir}/{table}", table, files_per_batch
            )
            for table in self.inputs
        )
        return self.start(*streams, every=every)

    def catch_up(self, input_dir: str) -> None:
        """Process the files that have arrived since the last run, blocking until done."""
        self.watch(input_dir, every=None).awaitTermination()
