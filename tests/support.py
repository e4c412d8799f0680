"""Test helpers for building small input tables and comparing results."""

import json
from collections import Counter
from contextlib import contextmanager
from datetime import datetime
from decimal import Decimal
from pathlib import Path
from tempfile import TemporaryDirectory
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from martflow.sources.schemas import SCHEMAS
from martflow.sources.tables import SOURCES, Sources, table_path

NEW_YEAR = datetime(2026, 1, 1)


def arrow_schema(table):
    """Convert the table's declared schema to Arrow, using DuckDB to avoid a Spark session."""
    ddl = (
        SCHEMAS[table]
        .replace("timestamp_ntz", "timestamp")
        .replace("array<string>", "string[]")
    )
    ddl = ddl.replace("array<struct<", "struct(").replace(">>", ")[]").replace(":", "")
    with duckdb.connect() as connection:
        connection.execute(f"CREATE TABLE t ({ddl})")
        return connection.sql("FROM t").to_arrow_table().schema


def arrow_table(table, rows):
    return pa.Table.from_pylist(list(rows), schema=arrow_schema(table))


def write_tables(data_dir, **rows):
    """Write all input tables, empty unless rows are given, and return the directory path."""
    Path(data_dir).mkdir(parents=True, exist_ok=True)
    for table in SCHEMAS:
        pq.write_table(
            arrow_table(table, rows.get(table, [])), table_path(data_dir, table)
        )
    return str(data_dir)


def write_input_batch(input_dir, table, rows):
    table_dir = input_dir / table
    table_dir.mkdir(parents=True, exist_ok=True)
    staging_path = input_dir / "draft"
    pq.write_table(rows, staging_path)
    staging_path.rename(table_dir / f"{len(list(table_dir.iterdir()))}.parquet")


def frame(spark, table, *rows):
    return spark.createDataFrame(arrow_table(table, rows), SCHEMAS[table])


def create_sources(spark, **rows):
    """Create raw source tables from lists of rows keyed by source name."""
    return Sources.of(*(frame(spark, s.table, *rows.get(s.name, [])) for s in SOURCES))


def landed_lines(spark, feed_name, *texts):
    metadata = {
        "feed_name": feed_name,
        "file_name": "partner.txt",
        "ingested_at": NEW_YEAR,
    }
    rows = (
        {"line_id": line_id, "line_text": text, **metadata}
        for line_id, text in enumerate(texts)
    )
    return frame(spark, "landed_lines", *rows)


def parse_test_time(text):
    """Parse text such as ``03-04`` or ``03-04 23:55`` as a datetime in 2026."""
    return None if text is None else datetime.fromisoformat(f"2026-{text}")


def order(
    order_id, day, revision=1, total="10", customer_id=1, ingested="01-01", **overrides
):
    return {
        "order_id": order_id,
        "revision": revision,
        "customer_id": customer_id,
        "total": None if total is None else Decimal(total),
        "ordered_at": parse_test_time(day),
        "updated_at": NEW_YEAR,
        "ingested_at": parse_test_time(ingested),
        **overrides,
    }


def customer(customer_id, segment, revision=1, ingested="01-01", **overrides):
    timestamps = {"updated_at": NEW_YEAR, "ingested_at": parse_test_time(ingested)}
    return {
        "customer_id": customer_id,
        "revision": revision,
        "segment": segment,
        **timestamps,
        **overrides,
    }


def payment(payment_id, order_id, amount="10", ingested="01-01", **overrides):
    ids = {"payment_id": payment_id, "order_id": order_id}
    return {
        **ids,
        "amount": Decimal(amount),
        "ingested_at": parse_test_time(ingested),
        **overrides,
    }


def product(product_id, **overrides):
    timestamps = {"updated_at": NEW_YEAR, "ingested_at": NEW_YEAR}
    return {"product_id": product_id, "revision": 1, **timestamps, **overrides}


def make_call(call_id, body="{}", **overrides):
    defaults = {
        "try_number": 1,
        "org_id": 1,
        "environment": "prod",
        "started_at": NEW_YEAR,
    }
    return {"call_id": call_id, "http_code": 200, "body": body, **defaults, **overrides}


def params(*pairs):
    return [pair and {"param_name": pair[0], "param_value": pair[1]} for pair in pairs]


def collect_sorted_rows(df, *columns):
    """Collect a DataFrame as sorted tuples, with nulls last."""
    selected_df = df.select(*columns) if columns else df
    return sorted(
        map(tuple, selected_df.collect()), key=lambda row: [(v is None, v) for v in row]
    )


def with_failing_column(rows, column):
    """Replace a column with an expression that raises when evaluated on the executors."""
    error = F.raise_error(F.lit("made to fail")).cast(rows.schema[column].dataType)
    return rows.repartition(2).withColumn(column, error)


@contextmanager
def interrupted(owner, method):
    """Simulate a job failure when the ``with`` block calls the given method."""
    with patch.object(owner, method, side_effect=InterruptedError), pytest.raises(
        InterruptedError
    ):
        yield


def list_data_files(directory):
    """Map Parquet file paths to modification times, to detect which files a job rewrote."""
    return {
        str(path): path.stat().st_mtime_ns
        for path in Path(directory).rglob("*.parquet")
    }


def query_duckdb(data_dir, sql):
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            if path.stem in sql:
                connection.read_parquet(str(path)).create_view(path.stem)
        return connection.sql(sql).to_arrow_table()


def assert_same_table(actual, expected):
    """Assert that column names, types and rows match, ignoring row order."""
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    actual_rows, expected_rows = (
        Counter(zip(*table.to_pydict().values())) for table in (actual, expected)
    )
    extra = list(actual_rows - expected_rows)
    missing = list(expected_rows - actual_rows)
    assert not extra and not missing, f"surplus: {extra[:3]}, missing: {missing[:3]}"


@contextmanager
def rows_read_and_written(spark):
    """Count rows read and written by tasks in the ``with`` block, using a dedicated event log."""
    context = spark._jsc.sc()
    jvm = spark._jvm
    row_counts = Counter()
    conf = context.getConf().set("spark.eventLog.compress", "false")
    with TemporaryDirectory() as log_dir:
        listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
            "counted",
            jvm.scala.Option.empty(),
            jvm.java.net.URI(Path(log_dir).as_uri()),
            conf.set("spark.eventLog.rolling.enabled", "false"),
            context.hadoopConfiguration(),
        )
        listener.start()
        context.listenerBus().waitUntilEmpty()
        context.addSparkListener(listener)
        try:
            yield row_counts
            context.listenerBus().waitUntilEmpty()
        finally:
            context.removeSparkListener(listener)
            listener.stop()
        for event in map(
            json.loads, Path(log_dir, "counted").read_bytes().splitlines()
        ):
            if metrics := event.get("Task Metrics"):
                row_counts["read"] += metrics["Input Metrics"]["Records Read"]
                row_counts["written"] += metrics["Output Metrics"]["Records Written"]
