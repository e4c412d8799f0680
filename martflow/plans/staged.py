"""The staged job: validate, extract, conform, aggregate, check and publish the orders mart."""

import logging
from dataclasses import asdict, dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martflow.ingest.conform import conform
from martflow.mart.metrics import MART_SCHEMA, orders_mart
from martflow.mart.publish import Publication, PublishResult
from martflow.quality.gates import completeness_gate, consistency_gate, freshness_gate
from martflow.quality.validation import validate
from martflow.session import run_in_parallel
from martflow.sources.schemas import SCHEMAS
from martflow.sources.scratch import ScratchSpace
from martflow.sources.tables import SOURCES, Sources, union_all
from martflow.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

BLOCKING_RULES = ("missing_columns", "wrong_types", "empty")
# Stage only the conformed columns used by the mart or the quality gates.
STAGED_COLUMNS = {
    "customers": ("customer_id", "segment"),
    "orders": ("order_id", "customer_id", "total", "order_date"),
    "payments": ("payment_id", "order_id", "product_id", "amount"),
    "products": ("product_id",),
}


@dataclass(frozen=True)
class StagedJobResult:
    """``status`` is published, refused (failed a quality gate) or invalid (failed validation)."""

    version_no: int
    status: str
    problems: list[str]


class StagedJob:
    def __init__(self, warehouse: Warehouse, name: str = "published_orders"):
        self._spark = warehouse.spark
        self.publication = Publication(warehouse, name, MART_SCHEMA)
        self.outcomes = warehouse.journal(f"{name}_outcomes")

    def run(self, raw: Sources, version_no: int, as_of: date) -> StagedJobResult:
        """Run all stages. Readers still see the previous version unless this one is published.

        Idempotent: rerunning a ``version_no`` after an interruption publishes it exactly once.
        """
        published_outcome = self.outcomes.last(
            version_no=version_no, status="published"
        )
        if published_outcome is not None:
            return StagedJobResult(**published_outcome)
        violations = _find_input_violations(raw)
        if violations:
            outcome = StagedJobResult(version_no, "invalid", violations)
        else:
            publish_result = self._build_and_offer(raw, version_no, as_of)
            status = "published" if publish_result.accepted else "refused"
            outcome = StagedJobResult(version_no, status, publish_result.failed_checks)
        self.outcomes.append(asdict(outcome))
        log.info(
            "version %d is %s %s", version_no, outcome.status, outcome.problems or ""
        )
        return outcome

    def _build_and_offer(
        self, raw: Sources, version_no: int, as_of: date
    ) -> PublishResult:
        conformed = conform(raw)
        projected = [
            conformed[source].select(*STAGED_COLUMNS[source.name]) for source in SOURCES
        ]
        with ScratchSpace(self._spark) as scratch:
            staged = Sources.of(*run_in_parallel(self._spark, scratch.keep, projected))

            def evaluate_gates(mart: DataFrame) -> DataFrame:
                return union_all(
                    [
                        completeness_gate(
                            staged.orders, ["customer_id", "total", "order_date"]
                        ),
                        freshness_gate(mart, as_of),
                        consistency_gate(staged),
                    ]
                )

            return self.publication.offer(
                version_no, orders_mart(staged), evaluate_gates
            )


def _find_input_violations(raw: Sources) -> list[str]:
    expected_schemas = {source.name: SCHEMAS[source.table] for source in SOURCES}
    failed = validate(raw, expected_schemas, BLOCKING_RULES).filter(~F.col("passed"))
    return sorted(f"{row.source_name}: {row.rule_name}" for row in failed.collect())
