from datetime import date
from functools import partial

import pytest
from pyspark.sql import functions as F

from martflow.mart.publish import Publication
from martflow.plans.staged import StagedJob
from martflow.quality.gates import freshness_gate
from martflow.sources.journal import Journal
from martflow.sources.tables import create_single_row_df
from tests.support import (
    customer,
    with_failing_column,
    interrupted,
    order,
    payment,
    product,
    collect_sorted_rows,
    create_sources,
)

AS_OF = date(2026, 3, 31)
FRESHNESS_CHECK = partial(freshness_gate, as_of=AS_OF)


def open_publication(warehouse):
    return Publication(warehouse, "days", "order_date date")


def version(spark, month, day):
    return create_single_row_df(spark, order_date=date(2026, month, day))


def test_readers_see_last_accepted_version(spark, warehouse):
    publication = open_publication(warehouse)
    assert publication.read().isEmpty()
    for version_no, month_day in enumerate([(3, 29), (3, 28), (4, 1)], start=1):
        publication.offer(version_no, version(spark, *month_day), FRESHNESS_CHECK)
    with pytest.raises(Exception, match="made to fail"):
        publication.offer(
            4, with_failing_column(version(spark, 3, 31), "order_date"), FRESHNESS_CHECK
        )
    with interrupted(Journal, "append"):
        publication.offer(4, version(spark, 3, 31), FRESHNESS_CHECK)
    assert collect_sorted_rows(open_publication(warehouse).read()) == [
        (date(2026, 3, 29), 1)
    ]
    assert [(v.version_no, v.accepted, v.n_rows) for v in publication.verdicts()] == [
        (1, True, 1),
        (2, False, 1),
        (3, False, 1),
    ]
    assert publication.offer(4, version(spark, 3, 30), FRESHNESS_CHECK).accepted
    assert collect_sorted_rows(spark.table(publication.view)) == [
        (date(2026, 3, 30), 4)
    ]


def test_current_or_older_version_is_never_overwritten(spark, warehouse):
    publication = open_publication(warehouse)
    publication.offer(2, version(spark, 3, 30), FRESHNESS_CHECK)
    assert publication.offer(2, version(spark, 3, 31), FRESHNESS_CHECK).accepted
    with pytest.raises(ValueError, match="not newer"):
        publication.offer(1, version(spark, 3, 31), FRESHNESS_CHECK)
    assert collect_sorted_rows(publication.read()) == [(date(2026, 3, 30), 2)]


def create_sources_at_thresholds(spark, n_incomplete=1, n_orphans=1, day="03-29"):
    """Create sources that, by default, are exactly at all three quality gate thresholds."""
    return create_sources(
        spark,
        customers=[customer(1, "retail")],
        products=[product(1)],
        orders=[order(n, None if n < n_incomplete else day) for n in range(20)],
        payments=[payment(n, 99, product_id=99) for n in range(n_orphans)]
        + [payment(n, n) for n in range(n_orphans, 20)],
    )


def test_staged_job_publishes_only_when_all_quality_gates_pass(spark, warehouse):
    job = StagedJob(warehouse)
    assert job.run(create_sources_at_thresholds(spark), 1, AS_OF).status == "published"
    rejected_outcome = job.run(
        create_sources_at_thresholds(spark, n_incomplete=2, n_orphans=2, day="03-28"),
        2,
        AS_OF,
    )
    assert rejected_outcome.status == "refused"
    assert rejected_outcome.problems == ["completeness", "consistency", "freshness"]
    assert job.run(
        create_sources_at_thresholds(spark, n_orphans=2), 3, AS_OF
    ).problems == ["consistency"]
    assert collect_sorted_rows(job.publication.read(), "n_orders", "version_no") == [
        (19, 1)
    ]
    first_checks_df = job.publication.checks.read().filter("version_no = 1")
    assert collect_sorted_rows(first_checks_df, "check_name", "observed", "passed") == [
        ("completeness", 1, True),
        ("consistency", 1, True),
        ("freshness", 2, True),
    ]


def test_staged_job_reports_all_input_errors_before_processing(spark, warehouse):
    raw = create_sources_at_thresholds(spark)
    invalid_sources = raw.replace(
        orders=raw.orders.drop("total"),
        payments=raw.payments.withColumn("amount", F.lit("text")),
        products=raw.products.limit(0),
    )
    job = StagedJob(warehouse)
    outcome = job.run(invalid_sources, 1, AS_OF)
    assert outcome.status == "invalid"
    assert outcome.problems == [
        "orders: missing_columns",
        "payments: wrong_types",
        "products: empty",
    ]
    assert job.publication.verdicts() == []


@pytest.mark.parametrize("step", ["_show_live_version", "append"])
def test_staged_job_publishes_once_after_interruption_in_final_steps(
    spark, warehouse, step
):
    interrupted_job = StagedJob(warehouse)
    with interrupted(
        interrupted_job.outcomes if step == "append" else interrupted_job.publication,
        step,
    ):
        interrupted_job.run(create_sources_at_thresholds(spark), 1, AS_OF)
    assert list(interrupted_job.outcomes) == []
    for _ in range(2):
        job = StagedJob(warehouse)
        assert (
            job.run(create_sources_at_thresholds(spark), 1, AS_OF).status == "published"
        )
    assert (len(job.outcomes), len(job.publication.verdicts())) == (1, 1)
    assert collect_sorted_rows(job.publication.read(), "n_orders") == [(19,)]
