"""Replay historical data from stored tables through a streaming job."""

from math import ceil

from pyspark.sql import DataFrame

from martflow.sources.tables import read_table, table_path
from martflow.streaming.job import StreamJob, read_file_stream

ARRIVAL_COLUMNS = {"query_calls": "started_at", "job_polls": "polled_at"}


def replay_history(job: StreamJob, data_dir: str, n_batches: int = 3) -> DataFrame:
    """Replay the job's input tables unchanged in at least ``n_batches`` and return its result.

    The job stops after the first batch and resumes from its checkpoint, as in scheduled runs.
    The file source reads whole files, so a table with too few files is first repartitioned by
    arrival time.
    """
    if n_batches < 2:
        raise ValueError("a history is played in at least two batches")
    spark = job.warehouse.spark

    def build_input_stream(table: str) -> DataFrame:
        df = read_table(spark, data_dir, table)
        path = table_path(data_dir, table)
        if (n_files := len(df.inputFiles())) < n_batches:
            path = job.warehouse.path("inbox", table)
            n_files = n_batches
            arrival_column = ARRIVAL_COLUMNS.get(table, "ingested_at")
            df.repartitionByRange(n_files, arrival_column).write.parquet(path)
        files_per_batch = min(
            ceil(n_files / n_batches), (n_files - 1) // (n_batches - 1)
        )
        return read_file_stream(spark, path, table, files_per_batch)

    streams = list(map(build_input_stream, job.inputs))
    job.run_one_batch(*streams)
    job.start(*streams, every=None).awaitTermination()
    return job.result()
