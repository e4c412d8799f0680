"""Entry points that run saved SQL queries and the staged job on a directory of input tables."""

from contextlib import suppress
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martflow.functions.money import money_sum
from martflow.functions.times import format_launch_date, parse_launch_date_arg
from martflow.ingest.conform import conform_orders, conform_payments
from martflow.mart.metrics import filter_sources_for_days
from martflow.mart.reload import reload_by_id
from martflow.plans.errors import on_statement_error
from martflow.plans.replay import Replay
from martflow.plans.saved_queries import FINISHED, LIMIT_SECONDS, SavedQueries
from martflow.plans.staged import StagedJob
from martflow.plans.time_limit import QueryTimeoutError
from martflow.session import run_in_parallel
from martflow.sources.scratch import materialize
from martflow.sources.tables import (
    CUSTOMERS,
    ORDERS,
    SOURCES,
    Sources,
    create_empty_df,
    read_table,
    read_tables,
    union_all,
)
from martflow.sources.warehouse import Warehouse

# Blocks one task for two minutes without adding rows, to trigger the query timeout.
STALL_SQL = """
UNION ALL SELECT id, NULL FROM range(1) WHERE reflect('java.lang.Thread', 'sleep', 120000L) = ''"""


def saved_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the saved daily orders query by id for two segments and a SQL injection attempt."""
    saved_queries = SavedQueries(Warehouse.fresh(spark))
    query_id = saved_queries.install("segment_orders_of_day")
    param_sets = (
        {"launch_date": "04-03-2026", "segment": "RETAIL"},
        {"launch_date": "03-02-2026", "segment": "CAFÉ"},
        {"launch_date": "04-03-2026", "segment": "x' OR 'a'='a"},
    )
    days = {parse_launch_date_arg(params["launch_date"]) for params in param_sets}
    filtered = filter_sources_for_days(Sources.read(spark, data_dir), days)
    materialized = run_in_parallel(
        spark, lambda source: materialize(filtered[source]), (ORDERS, CUSTOMERS)
    )
    inputs = dict(zip((ORDERS.table, CUSTOMERS.table), materialized))
    return union_all(
        run_in_parallel(
            spark,
            lambda params: saved_queries.run(query_id, params, inputs),
            param_sets,
        )
    )


def saved_query_timeout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exercise the timeout and return the log of four runs: valid, stalled, invalid and valid."""
    saved_queries = SavedQueries(Warehouse.fresh(spark))
    valid_query_id = saved_queries.install("orders_of_day")
    saved_queries.save(
        "stalled", saved_queries.statement(valid_query_id).text + STALL_SQL
    )
    saved_queries.save(
        "broken", "SELECT * FROM no_such_table WHERE day_text = {{launch_date}}"
    )
    runs = (
        (valid_query_id, "04-03-2026", LIMIT_SECONDS),
        ("stalled", "04-03-2026", 2),
        ("broken", "04-03-2026", LIMIT_SECONDS),
        (valid_query_id, "03-02-2026", LIMIT_SECONDS),
    )
    days = {parse_launch_date_arg(launch_date) for _, launch_date, _ in runs}
    inputs = filter_sources_for_days(Sources.read(spark, data_dir), days).by_table_name(
        ORDERS
    )
    totals = [create_empty_df(spark, "run_no int, order_total decimal(22,2)")]
    for run_no, (query_id, launch_date, timeout) in enumerate(runs, 1):
        with on_statement_error(), suppress(QueryTimeoutError):
            result, _ = saved_queries.fetch(
                query_id, {"launch_date": launch_date}, inputs, timeout
            )
            total = money_sum("total").alias("order_total")
            totals.append(result.agg(F.lit(run_no).alias("run_no"), total))
    run_log = saved_queries.run_log().join(union_all(totals), "run_no", "left")
    return run_log.select(
        "run_no", "limit_seconds", _short_status(), "n_rows", "order_total"
    )


def mart_reload_by_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run each saved reload by id for two days, repeating one, and summarize each mart partition."""
    warehouse = Warehouse.fresh(spark)
    raw = Sources.read(spark, data_dir)
    orders = conform_orders(raw.orders)
    refunds = conform_payments(raw.payments.filter(F.col("amount") < 0))
    _create_staging_tables(
        warehouse, "orders", orders, ["order_id", "total"], "order_date"
    )
    _create_staging_tables(
        warehouse, "refunds", refunds, ["payment_id", "order_id", "amount"], "paid_date"
    )

    saved_queries = SavedQueries(warehouse)
    saved_queries.save_all(read_table(spark, data_dir, "saved_queries"))
    reloads = saved_queries.table.read().filter(
        F.col("sql_text").startswith("INSERT OVERWRITE")
    )
    marts = {}
    for (query_id,) in sorted(reloads.select("sql_query_id").collect()):
        for launch_date in ("03-03-2026", "04-03-2026", "03-03-2026"):
            with on_statement_error(), suppress(LookupError):
                reload_by_id(warehouse, query_id, launch_date)
                marts[query_id] = saved_queries.statement(query_id).as_overwrite()[0]

    schema = "query_id string, launch_date string, n_stored bigint, total decimal(22,2)"
    daily_totals = (
        _day_totals(warehouse.open_partitioned(m).read(), q) for q, m in marts.items()
    )
    is_ok = F.col("status") == FINISHED
    return (
        saved_queries.run_log()
        .groupBy("query_id", F.col("params")["launch_date"].alias("launch_date"))
        .agg(F.max_by("status", "run_no").alias("status"))
        .join(
            union_all([create_empty_df(spark, schema), *daily_totals]),
            ["query_id", "launch_date"],
            "left",
        )
        .select(
            F.col("query_id").alias("sql_query_id"),
            "launch_date",
            _short_status(),
            F.when(is_ok, F.zeroifnull("n_stored")).alias("n_rows"),
            F.when(is_ok, F.zeroifnull("total")).alias("day_total"),
        )
    )


def saved_query_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay each distinct logged read-only request and return one outcome row per request."""
    table_names = [
        *(source.table for source in SOURCES),
        "catalog_entries",
        "workflow_runs",
    ]
    inputs = dict(zip(table_names, read_tables(spark, data_dir, *table_names)))
    calls, saved_queries = read_tables(spark, data_dir, "query_calls", "saved_queries")
    return Replay(Warehouse.fresh(spark), inputs).run(calls, saved_queries)


def staged_mart_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the staged job as of quarter end and return the published rows, if any."""
    job = StagedJob(Warehouse.fresh(spark))
    job.run(Sources.as_stored(spark, data_dir), version_no=1, as_of=date(2026, 3, 31))
    return job.publication.read().drop("version_no")


def _create_staging_tables(
    warehouse: Warehouse, name: str, df: DataFrame, columns: list[str], date_col: str
) -> None:
    """Write rows with a date to ``staging.daily_<name>`` and create an empty ``marts.mart_<name>``."""
    day_text = format_launch_date(F.col(date_col)).alias("day_text")
    staged = df.filter(F.isnotnull(date_col)).select(*columns, day_text)
    schema = ", ".join(map(" ".join, staged.dtypes))
    table = warehouse.schema("staging").table(f"daily_{name}", schema)
    table.overwrite(staged.sortWithinPartitions("day_text"))
    warehouse.schema("marts").partitioned_table(f"mart_{name}", schema, "day_text")


def _day_totals(mart: DataFrame, query_id: str) -> DataFrame:
    amount_col = "total" if "total" in mart.columns else "amount"
    group_cols = F.lit(query_id).alias("query_id"), F.col("day_text").alias(
        "launch_date"
    )
    return mart.groupBy(*group_cols).agg(
        F.count("*").alias("n_stored"), money_sum(amount_col).alias("total")
    )


def _short_status() -> Column:
    return (
        F.when(F.col("status") == FINISHED, "ok")
        .otherwise(F.col("status"))
        .alias("status")
    )
