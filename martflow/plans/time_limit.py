"""Cancel the Spark jobs started by a block of code when it times out."""

from collections.abc import Iterator
from contextlib import contextmanager
from threading import Event, Thread
from uuid import uuid4

from pyspark.sql import SparkSession

# Cancellation is retried at this interval, since the timeout may fire between two jobs.
RETRY_SECONDS = 0.05


class QueryTimeoutError(TimeoutError):
    """Raised when a query is cancelled for exceeding its timeout."""


@contextmanager
def time_limit(spark: SparkSession, seconds: float) -> Iterator[None]:
    """On timeout, cancel the jobs this thread starts in the block. Other jobs are unaffected."""
    sc = spark.sparkContext
    tag = f"time-limit-{uuid4().hex}"
    finished, timed_out = Event(), Event()

    def cancel_on_timeout() -> None:
        while not finished.wait(RETRY_SECONDS if timed_out.is_set() else seconds):
            timed_out.set()
            sc.cancelJobsWithTag(tag)

    sc.addJobTag(tag)
    Thread(target=cancel_on_timeout, daemon=True).start()
    try:
        yield
    except Exception as error:
        if timed_out.is_set():
            raise QueryTimeoutError(f"cancelled after {seconds} seconds") from error
        raise
    finally:
        finished.set()
        sc.removeJobTag(tag)
