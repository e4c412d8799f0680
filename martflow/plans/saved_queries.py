"""Saved SQL statements, looked up by id and run with named string parameters."""

import logging
import time
from collections.abc import Callable
from dataclasses import asdict, dataclass
from importlib.resources import files

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martflow.plans.statement import Inputs, Params, Statement
from martflow.plans.time_limit import QueryTimeoutError, time_limit
from martflow.sources.schemas import SCHEMAS
from martflow.sources.scratch import ScratchSpace
from martflow.sources.tables import create_single_row_df
from martflow.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

LIMIT_SECONDS = 300
FINISHED = "finished"
FAILED = "failed"
TIMED_OUT = "timed_out"
RUN_SCHEMA = """
    query_id string, params map<string, string>, status string, n_rows bigint, limit_seconds int,
    elapsed_seconds double, error string"""


class UnknownQueryError(LookupError):
    """Raised when no saved query has the given id."""


@dataclass(frozen=True)
class RunReport:
    query_id: str
    params: dict[str, str | None]
    status: str
    n_rows: int | None
    limit_seconds: int
    elapsed_seconds: float
    error: str | None


class SavedQueries:
    """Manages a warehouse's saved queries table and its run journal."""

    def __init__(self, warehouse: Warehouse):
        self._warehouse = warehouse
        self._spark = warehouse.spark
        self.table = warehouse.snapshot_table(
            "saved_queries", SCHEMAS["saved_queries"], "0"
        )
        self.runs = warehouse.journal("saved_query_runs")

    def save(self, query_id: str, sql_text: str, title: str | None = None) -> None:
        self.save_all(
            create_single_row_df(
                self._spark, sql_query_id=query_id, title=title, sql_text=sql_text
            )
        )

    def save_all(self, statements: DataFrame) -> None:
        """Upsert statements from rows of ``(sql_query_id, title, sql_text)``."""
        self.table.upsert(statements, ["sql_query_id"])

    def install(self, name: str) -> str:
        """Save a bundled statement, unless it is already up to date, and return its id."""
        text = (
            files(__package__)
            .joinpath("statements", f"{name}.sql")
            .read_text(encoding="utf-8")
        )
        if self._text(name) != text:
            self.save(name, text, title=name.replace("_", " "))
        return name

    def statement(self, query_id: str) -> Statement:
        text = self._text(query_id)
        if text is None:
            raise UnknownQueryError(f"no SQL is saved under {query_id!r}")
        return Statement(text)

    def run(
        self, query_id: str, params: Params | None = None, inputs: Inputs | None = None
    ) -> DataFrame:
        """Return a saved query's result, failing fast on an unknown id or a missing parameter."""
        return self.bind(self.statement(query_id), params, inputs)

    def bind(
        self, statement: Statement, params: Params | None, inputs: Inputs | None = None
    ) -> DataFrame:
        """Bind a statement, resolving unprefixed schema names to the warehouse's databases."""
        databases = {
            name: schema.database for name, schema in self._warehouse.schemas().items()
        }
        return statement.in_schemas(databases).bind(self._spark, params, inputs)

    def supervise(
        self,
        action: Callable[[], int],
        query_id: str,
        params: Params | None = None,
        limit_seconds: int = LIMIT_SECONDS,
    ) -> RunReport:
        """Run ``action`` with a timeout and record the outcome.

        ``action`` materializes the query result and returns its row count. It is cancelled on
        timeout. Timeouts and errors are recorded and re-raised, so neither can be mistaken for an
        empty result.
        """
        start_time = time.monotonic()

        def record_run(status: str, n_rows: int | None, error: str | None) -> RunReport:
            elapsed = round(time.monotonic() - start_time, 3)
            values = dict(params or {})
            report = RunReport(
                query_id, values, status, n_rows, limit_seconds, elapsed, error
            )
            self.runs.append(asdict(report))
            log.info("query %s %s, rows: %s", query_id, status, n_rows)
            return report

        try:
            with time_limit(self._spark, limit_seconds):
                n_rows = action()
        except Exception as error:
            status = TIMED_OUT if isinstance(error, QueryTimeoutError) else FAILED
            record_run(status, None, str(error).strip().partition("\n")[0])
            raise
        return record_run(FINISHED, n_rows, None)

    def fetch(
        self,
        query_id: str,
        params: Params | None = None,
        inputs: Inputs | None = None,
        limit_seconds: int = LIMIT_SECONDS,
    ) -> tuple[DataFrame, RunReport]:
        """Run a saved query eagerly and return the materialized result and its run report."""
        results = []

        def materialize() -> int:
            df = self.run(query_id, params, inputs)
            # Write statements have already executed and return no columns to materialize.
            result_df, n_rows = (
                ScratchSpace(self._spark).keep_counted(df) if df.columns else (df, 0)
            )
            results.append(result_df)
            return n_rows

        report = self.supervise(materialize, query_id, params, limit_seconds)
        return results[0], report

    def run_log(self) -> DataFrame:
        """Return all recorded runs, numbered from 1 in ``run_no``."""
        return self.runs.as_table(RUN_SCHEMA).withColumnRenamed("record_no", "run_no")

    def _text(self, query_id: str) -> str | None:
        row = self.table.read().filter(F.col("sql_query_id") == query_id).first()
        return None if row is None else row.sql_text
