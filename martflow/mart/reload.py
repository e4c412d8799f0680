"""Scheduled single-partition reloads and date range backfills for marts."""

import logging
from collections.abc import Callable
from dataclasses import dataclass
from datetime import date, datetime

from pyspark.sql import DataFrame

from martflow.functions.times import (
    as_utc,
    inclusive_date_range,
    launch_date_text,
    parse_launch_date_arg,
)
from martflow.mart.metrics import (
    MART_SOURCES,
    orders_mart_for_days,
    filter_sources_for_days,
)
from martflow.mart.stored import StoredMart
from martflow.plans.saved_queries import LIMIT_SECONDS, RunReport, SavedQueries
from martflow.plans.statement import Inputs
from martflow.sources.catalog_table import PartitionedTable
from martflow.sources.tables import Sources
from martflow.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class PartitionReload:
    """Rebuilds one daily partition from a saved query that takes ``launch_date``.

    ``inputs_of`` returns the query's input tables for a day; otherwise they are resolved from the
    catalog. Reloads are idempotent, and a failing query leaves the existing partition intact.
    """

    table: PartitionedTable
    saved: SavedQueries
    query_id: str
    inputs_of: Callable[[date], Inputs] | None = None
    limit_seconds: int = LIMIT_SECONDS

    def run(
        self,
        logical_date: datetime | None = None,
        execution_date: datetime | None = None,
    ) -> RunReport:
        """Reload the UTC day of ``logical_date``, falling back to ``execution_date``."""
        return self.run_for(resolve_launch_date(logical_date, execution_date))

    def run_for(self, launch_date: str) -> RunReport:
        day = parse_launch_date_arg(launch_date)
        params = {"launch_date": launch_date}

        def reload_partition() -> int:
            inputs = self.inputs_of(day) if self.inputs_of else None
            return _overwrite_day_partition(
                self.table, self.saved.run(self.query_id, params, inputs), day
            )

        return self.saved.supervise(
            reload_partition, self.query_id, params, self.limit_seconds
        )


def resolve_launch_date(
    logical_date: datetime | None, execution_date: datetime | None
) -> str:
    nominal_time = logical_date or execution_date
    if nominal_time is None:
        raise ValueError("a reload needs a logical date or an execution date")
    return launch_date_text(as_utc(nominal_time))


def reload_by_id(
    warehouse: Warehouse,
    query_id: str,
    launch_date: str,
    timeout_seconds: int = LIMIT_SECONDS,
) -> RunReport:
    """Reload one day of whichever mart a saved ``INSERT OVERWRITE mart SELECT ...`` names.

    Only that day is replaced, whatever the query returns, and no rows leave it empty. An unknown id
    or an impossible date is rejected before the run starts.
    """
    day = parse_launch_date_arg(launch_date)
    params = {"launch_date": launch_date}
    saved_queries = SavedQueries(warehouse)
    mart_name, query = saved_queries.statement(query_id).as_overwrite()

    def reload_partition() -> int:
        if mart_name is None:
            raise LookupError(
                f"{query_id!r} does not start with INSERT OVERWRITE and a table"
            )
        table = warehouse.open_partitioned(mart_name)
        # As in any INSERT, columns are matched by position.
        df = saved_queries.bind(query, params).toDF(
            *warehouse.spark.table(table.name).columns
        )
        return _overwrite_day_partition(table, df, day)

    return saved_queries.supervise(reload_partition, query_id, params, timeout_seconds)


def _overwrite_day_partition(table: PartitionedTable, df: DataFrame, day: date) -> int:
    """Overwrite one day. The partition column may be a date or a string in launch date format."""
    is_string_partition = dict(table.read().dtypes)[table.column] == "string"
    return table.replace_partitions(
        df, [launch_date_text(day) if is_string_partition else day]
    )


def orders_mart_reload(mart: StoredMart, raw: Sources) -> PartitionReload:
    """Create a partition reload for the orders mart using the bundled SQL statement."""

    def get_inputs(day: date) -> Inputs:
        return filter_sources_for_days(raw, [day]).by_table_name(*MART_SOURCES)

    saved_queries = SavedQueries(mart.warehouse)
    return PartitionReload(
        mart.table, saved_queries, saved_queries.install("orders_mart_day"), get_inputs
    )


@dataclass(frozen=True)
class BackfillReport:
    rebuilt: list[date]
    skipped: list[date]
    remaining: list[date]


def backfill(
    mart: StoredMart,
    raw: Sources,
    first_launch_date: str,
    last_launch_date: str,
    backfill_id: str,
    days_per_step: int = 14,
    max_days: int | None = None,
) -> BackfillReport:
    """Rebuild an inclusive date range, processing one batch of days per pass over the sources.

    Completed days are checkpointed under ``backfill_id`` and skipped when that id runs again, so
    a backfill can resume after a failure or after reaching ``max_days``.
    """
    start_date = parse_launch_date_arg(first_launch_date)
    end_date = parse_launch_date_arg(last_launch_date)
    if start_date > end_date:
        raise ValueError(
            f"the range {first_launch_date} to {last_launch_date} is reversed"
        )
    journal = mart.warehouse.journal(f"{mart.name}_backfill_{backfill_id}")
    completed = {
        date.fromisoformat(day) for record in journal for day in record["days"]
    }
    requested = inclusive_date_range(start_date, end_date)
    pending = [day for day in requested if day not in completed]
    to_rebuild = pending[:max_days]
    for offset in range(0, len(to_rebuild), days_per_step):
        batch = to_rebuild[offset : offset + days_per_step]
        n_rows = mart.replace_days(orders_mart_for_days(raw, batch), batch)
        journal.append({"days": batch, "n_rows": n_rows})
        log.info(
            "backfill %s rebuilt %s to %s: %d rows",
            backfill_id,
            batch[0],
            batch[-1],
            n_rows,
        )
    return BackfillReport(
        to_rebuild,
        sorted(completed.intersection(requested)),
        pending[len(to_rebuild) :],
    )
