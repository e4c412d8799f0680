"""Write-audit-publish for versioned datasets exposed through a single view."""

from collections.abc import Callable
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martflow.quality.gates import GATE_SCHEMA
from martflow.sources.warehouse import Warehouse

# Version number of the empty table that readers see until a version is accepted.
UNPUBLISHED = 0


@dataclass(frozen=True)
class PublishResult:
    version_no: int
    accepted: bool
    n_rows: int
    failed_checks: list[str]


class Publication:
    """A view over the latest accepted version of a dataset, empty until one is accepted.

    Each version is stored in its own table. The journal is the source of truth for the live
    version and the view is synced to it on initialization, so a job can safely stop at any point.
    """

    def __init__(self, warehouse: Warehouse, name: str, schema: str):
        self._warehouse = warehouse
        self._name = name
        self._schema = schema
        self._journal = warehouse.journal(f"{name}_versions")
        self.view = warehouse.qualified(name)
        self.checks = warehouse.partitioned_table(
            f"{name}_checks", f"version_no int, {GATE_SCHEMA}", "version_no"
        )
        self._show_live_version()

    def read(self) -> DataFrame:
        """Read the published view, including its ``version_no`` column."""
        return self._warehouse.spark.table(self.view)

    def live_version(self) -> int:
        record = self._journal.last(accepted=True)
        return UNPUBLISHED if record is None else record["version_no"]

    def verdicts(self) -> list[PublishResult]:
        return [PublishResult(**record) for record in self._journal]

    def offer(
        self,
        version_no: int,
        df: DataFrame,
        quality_gates: Callable[[DataFrame], DataFrame],
    ) -> PublishResult:
        """Write a version, run the quality gates on the written data, and publish it if all pass.

        Resubmitting the live version is a no-op. A rejected version number can be retried.
        """
        live = self.live_version()
        if version_no == live != UNPUBLISHED:
            return PublishResult(**self._journal.last(accepted=True))
        if version_no <= live:
            raise ValueError(
                f"version {version_no} of {self.view} is not newer than {live}"
            )
        version_table = self._warehouse.table(
            self._version_name(version_no), self._schema
        )
        n_rows = version_table.overwrite(df)
        check_results = quality_gates(version_table.read()).withColumn(
            "version_no", F.lit(version_no)
        )
        self.checks.replace_partitions(check_results, [version_no])
        stored_checks = self.checks.read().filter(F.col("version_no") == version_no)
        failed_checks = sorted(
            check.check_name for check in stored_checks.collect() if not check.passed
        )
        result = PublishResult(version_no, not failed_checks, n_rows, failed_checks)
        self._journal.append(asdict(result))
        self._show_live_version()
        return result

    def _version_name(self, version_no: int) -> str:
        return f"{self._name}_v{version_no:d}"

    def _show_live_version(self) -> None:
        live = self.live_version()
        self._warehouse.table(self._version_name(live), self._schema)
        self._warehouse.view(
            self._name, self._version_name(live), f"*, {live:d} AS version_no"
        )
