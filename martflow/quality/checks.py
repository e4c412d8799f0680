"""Completeness, freshness and consistency reports on the raw sources."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martflow.functions.text import clean_text
from martflow.functions.times import calendar, day_of
from martflow.operators.revisions import current_rows, is_live
from martflow.sources.tables import (
    CUSTOMERS,
    ORDERS,
    PAYMENTS,
    PRODUCTS,
    SOURCES,
    SourceSpec,
    Sources,
    create_single_row_df,
    union_all,
)

REQUIRED_COLUMNS = {
    "customers": ("customer_name", "segment"),
    "orders": ("customer_id", "order_status", "total", "ordered_at"),
    "payments": ("order_id", "product_id", "amount", "paid_at"),
    "products": ("product_name", "category", "price_text"),
}


@dataclass(frozen=True)
class ForeignKey:
    """A reference from current ``child`` rows to ``parent``, joined on the parent's id column."""

    rule_name: str
    child: SourceSpec
    parent: SourceSpec


FOREIGN_KEYS = (
    ForeignKey("unknown_customer", ORDERS, CUSTOMERS),
    ForeignKey("unknown_order", PAYMENTS, ORDERS),
    ForeignKey("unknown_product", PAYMENTS, PRODUCTS),
)


def completeness(
    raw: Sources, required_columns: Mapping[str, Sequence[str]] = REQUIRED_COLUMNS
) -> DataFrame:
    """Count null or blank values per required column in current, non-deleted records."""

    def count_missing(source: SourceSpec, df: DataFrame) -> DataFrame:
        columns = required_columns[source.name]
        dtypes = dict(df.dtypes)

        def is_missing(name: str) -> Column:
            return (
                clean_text(name) if dtypes[name] == "string" else F.col(name)
            ).isNull()

        # Convert values to boolean flags first to avoid shuffling strings.
        flags = df.select(
            *source.key,
            (is_live() if "is_deleted" in dtypes else F.lit(True)).alias("is_checked"),
            *(is_missing(name).alias(f"lacks_{name}") for name in columns),
        )
        missing_counts = (F.count_if(f"lacks_{name}").alias(name) for name in columns)
        return (
            current_rows(source, flags)
            .filter("is_checked")
            .agg(F.count("*").alias("n_rows"), *missing_counts)
            .unpivot("n_rows", list(columns), "column_name", "observed")
            .select("column_name", "n_rows", "observed")
        )

    return raw.stack(count_missing).withColumn("passed", F.col("observed") == 0)


def freshness(
    raw: Sources, start_date: date, end_date: date, max_lag_days: int = 2
) -> DataFrame:
    """Return the age of the latest known business date per source, as of each day.

    A row takes effect on the later of its business date and ingestion date, so future-dated rows
    cannot mask staleness. Sources are aggregated to one row per day before the running maximum.
    """

    def select_dates(source: SourceSpec, df: DataFrame) -> DataFrame:
        business_date = day_of(source.business_time)
        effective_date = F.greatest(
            business_date, day_of("ingested_at"), F.lit(start_date)
        )
        return df.select(
            effective_date.alias("as_of"), business_date.alias("latest_date")
        )

    date_spine = (
        create_single_row_df(raw.orders.sparkSession)
        .select(
            F.explode(F.lit([source.name for source in SOURCES])).alias("source_name")
        )
        .withColumn("as_of", calendar(start_date, end_date))
    )
    running_window = Window.partitionBy("source_name").orderBy("as_of")
    return (
        raw.stack(select_dates)
        .filter(F.col("as_of") <= end_date)
        .unionByName(date_spine, allowMissingColumns=True)
        .groupBy("source_name", "as_of")
        .agg(F.max("latest_date").alias("latest_date"))
        .withColumn("latest_date", F.max("latest_date").over(running_window))
        .withColumn("lag_days", F.datediff("as_of", "latest_date"))
        .withColumn("passed", (F.col("lag_days") <= max_lag_days).eqNullSafe(True))
    )


def consistency(
    raw: Sources, foreign_keys: Sequence[ForeignKey] = FOREIGN_KEYS
) -> DataFrame:
    """Count duplicate keys per source and orphaned rows per foreign key."""
    n = F.col("n")

    def build_report(
        counts: DataFrame, source: SourceSpec, rule_name: str, n_violations: Column
    ) -> DataFrame:
        return counts.agg(
            F.lit(source.name).alias("source_name"),
            F.lit(rule_name).alias("rule_name"),
            F.zeroifnull(F.sum(n)).alias("n_checked"),
            F.zeroifnull(F.sum(n_violations)).alias("observed"),
        )

    def count_duplicates(source: SourceSpec) -> DataFrame:
        key_counts = raw[source].groupBy(*source.key).agg(F.count("*").alias("n"))
        return build_report(key_counts, source, "duplicate_key", n - 1)

    def count_orphans(fk: ForeignKey) -> DataFrame:
        join_key = fk.parent.id_column
        child_df = current_rows(fk.child, raw[fk.child])
        key_counts = child_df.groupBy(join_key).agg(F.count(join_key).alias("n"))
        parent_keys = (
            raw[fk.parent]
            .select(join_key)
            .distinct()
            .withColumn("is_known", F.lit(True))
        )
        n_orphans = F.when(F.col("is_known").isNull(), n)
        return build_report(
            key_counts.join(parent_keys, join_key, "left"),
            fk.child,
            fk.rule_name,
            n_orphans,
        )

    reports = [*map(count_duplicates, SOURCES), *map(count_orphans, foreign_keys)]
    return union_all(reports).withColumn("passed", F.col("observed") == 0)
