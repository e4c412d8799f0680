"""An append-only journal that persists job state between runs."""

import json
from bisect import bisect_left
from collections.abc import Iterator
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martflow.sources.files import Folder

Record = dict[str, Any]


class Journal:
    """A commit log stored as sequentially numbered JSON files in a directory.

    A job appends a record only after its output is persisted. If the job fails before then, no
    record is written and the next run repeats the work.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._spark, self.path = spark, path
        self._folder = Folder(spark, path)
        self._known = 0

    def __len__(self) -> int:
        """Count the records using exponential search.

        A job scheduled every five minutes creates too many files to list on each run.
        """

        def is_missing(position: int) -> bool:
            return not self._folder.has(_record_file_name(position))

        low, step = self._known, 1
        while not is_missing(low + step - 1):
            low, step = low + step, 2 * step
        self._known = low + bisect_left(
            range(low, low + step - 1), True, key=is_missing
        )
        return self._known

    def __getitem__(self, position: int) -> Record:
        return json.loads(self._folder.read_text(_record_file_name(position)))

    def __iter__(self) -> Iterator[Record]:
        return (self[position] for position in range(len(self)))

    def last(self, **filters: Any) -> Record | None:
        """Return the latest record that matches all filters, or ``None`` if there is no match."""
        return next(
            (entry for entry in reversed(self) if filters.items() <= entry.items()),
            None,
        )

    def as_table(self, schema: str) -> DataFrame:
        """Return all records as a DataFrame with a 1-based ``record_no`` column."""
        self._folder.create()
        position = F.substring_index("_metadata.file_name", ".", 1).cast("int")
        return (
            self._spark.read.schema(schema)
            .json(self.path)
            .withColumn("record_no", position + 1)
        )

    def append(self, record: Record, position: int | None = None) -> None:
        """Append a record. If ``position`` is given, fail when another writer has used it."""
        payload = json.dumps(record, default=str) + "\n"
        while True:
            target_position = len(self) if position is None else position
            try:
                return self._folder.add_text(
                    _record_file_name(target_position), payload
                )
            except FileExistsError:
                if position is not None or len(self) == target_position:
                    raise


def _record_file_name(position: int) -> str:
    return f"{position:010d}.json"
