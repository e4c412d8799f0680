"""Validate sketches against exact results and evaluate models on held-out data."""

import math
from datetime import date, timedelta
from statistics import mean

import pytest
from pyspark.sql import functions as F

from martflow.calls.queries import approx_call_latency
from martflow.functions.spec_sql import code_or_unknown
from martflow.mart.queries import approx_customer_rollup
from martflow.mart.sketches import CustomerSketches
from martflow.models import queries as models
from martflow.models.order_volume import forecast_volume
from martflow.quality.profile import dominant_values
from martflow.quality.queries import approx_hot_keys
from martflow.session import session_options
from martflow.sources.spec_sql import CURRENT_ORDERS, DISTINCT_CALLS
from tests.support import (
    parse_test_time,
    make_call,
    query_duckdb,
    order,
    collect_sorted_rows,
    write_tables,
)


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def large_dir(data_root):
    return str(data_root / "sf0.1")


def exact(data_dir, sql):
    return list(zip(*query_duckdb(data_dir, sql).to_pydict().values()))


def test_customer_estimates_are_within_five_percent(spark, data_dir):
    period_starts = {
        grain: f"date_trunc('{grain}', ordered_at)"
        for grain in ("day", "week", "month")
    }
    period_starts["all"] = "min(ordered_at) OVER ()"
    expected = sorted(
        row
        for grain, start_expr in period_starts.items()
        for row in exact(
            data_dir,
            f"""SELECT '{grain}', start::DATE, count(*), count(DISTINCT customer_id) FROM (
                SELECT *, {start_expr} AS start FROM {CURRENT_ORDERS}
                WHERE ordered_at IS NOT NULL AND customer_id IS NOT NULL) GROUP BY start""",
        )
    )
    assert collect_sorted_rows(approx_customer_rollup(spark, data_dir)) == [
        (*row[:3], pytest.approx(row[3], rel=0.05, abs=2)) for row in expected
    ]


def test_daily_sketch_stays_small_for_millions_of_customers(spark, warehouse):
    orders_df = spark.range(3_000_000).toDF("customer_id")
    sketches = CustomerSketches(warehouse)
    sketches.build(orders_df.withColumn("order_date", F.lit(date(2026, 1, 1))))
    assert len(sketches.table.read().first().sketch) < 17_000
    assert sketches.rollup().first().approx_customers == pytest.approx(
        3_000_000, rel=0.05
    )


def test_latency_quantile_rank_error_is_within_half_a_percent(spark, data_dir):
    groups = exact(
        data_dir,
        f"""SELECT environment, sql_query_id, list(elapsed_ms) FROM {DISTINCT_CALLS}
        WHERE environment IN ('prod', 'preprod') AND sql_query_id NOTNULL AND elapsed_ms NOTNULL
        GROUP BY 1, 2 ORDER BY 1, 2""",
    )
    estimates = collect_sorted_rows(approx_call_latency(spark, data_dir))
    for row, (*key, values) in zip(estimates, groups, strict=True):
        assert row[:4] == (*key, len(values), sum(value >= 300_000 for value in values))
        for quantile, estimate in zip((0.5, 0.95, 0.99), row[4:], strict=True):
            assert estimate in values
            assert mean(value < estimate for value in values) <= quantile + 0.005
            assert mean(value <= estimate for value in values) >= quantile - 0.005


def test_detects_hot_keys_in_source_tables(spark, data_dir):
    rows = collect_sorted_rows(approx_hot_keys(spark, data_dir))
    for table, column in (
        ("raw_orders", "customer_id"),
        ("raw_payments", "product_id"),
    ):
        counts = dict(
            exact(data_dir, f"SELECT {column}, count({column}) FROM {table} GROUP BY 1")
        )
        total = sum(counts.values())
        hot_keys = {
            value: (n_rows, n) for name, value, n_rows, n in rows if name == column
        }
        assert (
            hot_keys.keys()
            >= {value for value, n in counts.items() if n >= total / 100}
            != set()
        )
        for value, stats in hot_keys.items():
            assert counts[value] >= total / 200
            assert stats == (total, pytest.approx(counts[value], abs=total / 200))


def test_detects_hot_keys_in_high_cardinality_column(spark):
    bucket = F.col("id") % 1000
    hot_key = (
        F.when(bucket < 10, -1).when(bucket < 14, -2).when(F.col("id") >= 989_000, -3)
    )
    df = spark.range(1_000_000, numPartitions=300).withColumn(
        "v", hot_key.otherwise(F.col("id"))
    )
    assert collect_sorted_rows(
        dominant_values(df, "v"), "key_value", "approx_rows"
    ) == [
        (-3, pytest.approx(10_846, abs=5000)),
        (-1, pytest.approx(10_000, abs=5000)),
    ]


def test_forecast_beats_channel_mean_baseline(spark, large_dir):
    channel_means = dict(
        exact(
            large_dir,
            f"""SELECT {code_or_unknown("sales_channel")}, count(*) / 76
            FROM {CURRENT_ORDERS} WHERE ordered_at::DATE BETWEEN '2026-01-01' AND '2026-03-17'
            GROUP BY 1""",
        )
    )
    rows = collect_sorted_rows(models.order_volume_forecast(spark, large_dir))
    assert len(rows) == 14 * len(channel_means)
    error = sum(abs(actual - forecast) for _, _, actual, forecast in rows)
    assert error < 0.4 * sum(
        abs(actual - channel_means[channel]) for channel, _, actual, _ in rows
    )


def test_forecast_ignores_outliers_and_held_out_days(spark):
    monday = date(2026, 1, 5)
    counts = [10, 10, 10, 10, 20, 30, 0] * 5 + [500] * 7
    counts[8] = 300
    rows = [
        ("WEB", monday + timedelta(n))
        for n, count in enumerate(counts)
        for _ in range(count)
    ]
    rows += [(None, monday), ("NEW", monday + timedelta(36))]
    orders_df = spark.createDataFrame(rows, "sales_channel string, order_date date")
    result = collect_sorted_rows(
        forecast_volume(orders_df, monday, monday + timedelta(34), horizon_days=7)
    )
    assert [(row[0], row[2]) for row in result] == [("UNKNOWN", 0)] * 7 + [
        ("WEB", 500)
    ] * 7
    assert [row[3] for row in result] == pytest.approx([0] * 7 + counts[:7])


def test_cancel_risk_exceeds_auc_threshold_on_held_out_orders(spark, large_dir):
    scores_pdf = models.order_cancel_risk(spark, large_dir).toPandas()
    positive_ranks = scores_pdf.cancel_risk.rank()[scores_pdf.was_cancelled]
    u_statistic = (
        positive_ranks.sum() - len(positive_ranks) * (len(positive_ranks) + 1) / 2
    )
    assert (
        u_statistic / len(positive_ranks) / (len(scores_pdf) - len(positive_ranks))
        > 0.72
    )
    holdout_sql = """SELECT DISTINCT order_id FROM raw_orders
        WHERE revision = 1 AND ordered_at >= '2026-03-01' ORDER BY 1"""
    assert [(order_id,) for order_id in sorted(scores_pdf.order_id)] == exact(
        large_dir, holdout_sql
    )


def test_duration_model_beats_median_baseline_on_held_out_calls(spark, large_dir):
    [(median, n_holdout)] = exact(
        large_dir,
        f"""SELECT median(elapsed_ms) FILTER (started_at < '2026-03-01'),
            count(*) FILTER (started_at >= '2026-03-01')
        FROM {DISTINCT_CALLS} WHERE http_code BETWEEN 200 AND 299 AND elapsed_ms > 0""",
    )
    rows = models.call_duration_model(spark, large_dir).collect()
    assert len(rows) == n_holdout
    error = mean(abs(math.log(row.elapsed_ms / row.expected_ms)) for row in rows)
    assert error < 0.25 * mean(abs(math.log(row.elapsed_ms / median)) for row in rows)
    assert all(row.is_slow == (row.elapsed_ms > 3 * row.expected_ms) for row in rows)


@pytest.mark.parametrize(
    "query", [models.order_cancel_risk, models.call_duration_model]
)
def test_scores_are_independent_of_partitioning(spark, awkward_dir, query):
    baseline = collect_sorted_rows(query(spark, awkward_dir))
    shuffle_options = {
        "spark.sql.shuffle.partitions": "3",
        "spark.sql.adaptive.enabled": "false",
    }
    with session_options(spark, shuffle_options):
        assert collect_sorted_rows(query(spark, awkward_dir)) == baseline
    assert baseline and all(0 < row[2] < math.inf for row in baseline)


def test_models_without_training_rows_fall_back_to_their_prior(spark, tmp_path):
    calls = [make_call(1, started_at=parse_test_time("03-01"), elapsed_ms=3001)]
    data_dir = write_tables(tmp_path, raw_orders=[order(1, "03-01")], query_calls=calls)
    assert collect_sorted_rows(models.order_cancel_risk(spark, data_dir)) == [
        (1, False, pytest.approx(0.5))
    ]
    durations_df = models.call_duration_model(spark, data_dir)
    assert collect_sorted_rows(durations_df) == [(1, 3001, pytest.approx(1000), True)]
