"""Source delivery checks: ingestion lag, missing revisions and volume anomalies."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from martflow.functions.times import calendar, day_of, micros_between
from martflow.operators.ordered import max_before, min_after, with_running_aggregates
from martflow.operators.quantiles import duration_distribution
from martflow.operators.skew import find_hot_keys
from martflow.sources.tables import SOURCES, SourceSpec, Sources, create_single_row_df

# Sources are extracted every five minutes. A row with a longer lag has missed an extract.
EXTRACT_INTERVAL = timedelta(minutes=5)
BASELINE_WEEKS = 4


def arrival_lags(raw: Sources) -> DataFrame:
    """Summarize the lag from source change to ingestion, per source and ingestion date."""

    def select_timestamps(source: SourceSpec, df: DataFrame) -> DataFrame:
        deduplicated = df.dropna(subset=source.changed_at).dropDuplicates(source.key)
        return deduplicated.select(
            F.col(source.changed_at).alias("changed_at"), "ingested_at"
        )

    changed_at = F.col("changed_at")
    ingested_at = F.col("ingested_at")
    return duration_distribution(
        raw.stack(select_timestamps).withColumn("ingest_date", day_of("ingested_at")),
        ["source_name", "ingest_date"],
        micros_between(changed_at, ingested_at),
        counts={
            "n_rows": F.lit(True),
            "n_late": ingested_at - changed_at > EXTRACT_INTERVAL,
            "n_after_day": F.col("ingest_date") > day_of("changed_at"),
        },
        percents={"p95_lag_seconds": 95, "max_lag_seconds": 100},
    )


def missing_revisions(raw: Sources) -> DataFrame:
    """Find gaps in each record's revision sequence and when a higher revision first arrived."""
    revisions = raw.stack(
        lambda source, df: df.filter(F.col("revision") >= 1).select(
            F.col(source.id_column).alias("record_id"), "revision", "ingested_at"
        ),
        [source for source in SOURCES if source.has_revisions],
    )
    ordered = with_running_aggregates(
        revisions,
        find_hot_keys(revisions, "source_name", "record_id"),
        ["revision"],
        previous=max_before("revision"),
        later_arrival=min_after("ingested_at"),
    )
    previous = F.zeroifnull("previous")
    return ordered.filter(F.col("revision") - previous > 1).select(
        "source_name",
        "record_id",
        (previous + 1).alias("first_missing"),
        (F.col("revision") - 1).alias("last_missing"),
        F.least("ingested_at", "later_arrival").alias("noticed_at"),
    )


def volume_anomalies(orders: DataFrame, start_date: date, end_date: date) -> DataFrame:
    """Compare daily conformed order counts with the same-weekday median of the prior four weeks."""
    baseline_start = start_date - timedelta(weeks=BASELINE_WEEKS)
    date_spine = create_single_row_df(orders.sparkSession).select(
        calendar(baseline_start, end_date).alias("order_date")
    )
    counts = (
        orders.filter(F.col("order_date").between(baseline_start, end_date))
        .unionByName(date_spine, allowMissingColumns=True)
        .groupBy("order_date")
        .agg(F.count("order_id").alias("n_orders"))
    )
    weekday_window = Window.partitionBy(F.weekday("order_date")).orderBy("order_date")
    n_orders = F.col("n_orders")
    baseline = F.col("baseline")
    median = F.percentile(n_orders, 0.5).over(
        weekday_window.rowsBetween(-BASELINE_WEEKS, -1)
    )
    status = F.when(n_orders < baseline / 2, "low").when(
        n_orders > baseline * 2, "high"
    )
    return (
        counts.withColumn("baseline", median)
        .filter(F.col("order_date") >= start_date)
        .withColumn("verdict", status.otherwise("normal"))
    )
