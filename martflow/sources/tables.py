"""Read input tables from a directory containing one ``<name>.parquet`` per table."""

from __future__ import annotations

from collections.abc import Callable, Collection, Iterable
from dataclasses import dataclass
from datetime import date, datetime
from functools import cache, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martflow.functions.times import day_of, is_in_days, timestamp
from martflow.sources.schemas import SCHEMAS

# The date of a row's business timestamp. Some tables store it to enable Parquet pruning.
BUSINESS_DATE = "business_date"


def table_path(data_dir: str, name: str) -> str:
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table using its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, data_dir, name) for name in names]


def create_single_row_df(spark: SparkSession, **values: object) -> DataFrame:
    """Create a single-row DataFrame in the JVM to avoid starting a Python worker."""
    columns = [F.lit(value).alias(name) for name, value in values.items()]
    return spark.range(1, numPartitions=1).select(columns)


def create_empty_df(spark: SparkSession, schema: str) -> DataFrame:
    """Create an empty DataFrame that the optimizer can eliminate from joins and unions."""
    return (
        create_single_row_df(spark)
        .select(F.inline(F.array(F.from_json(F.lit("{}"), schema))))
        .limit(0)
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(lambda left, right: left.unionByName(right), dfs)


@dataclass(frozen=True)
class SourceSpec:
    """The key and timestamp columns of one of the mart's source tables."""

    name: str
    id_column: str
    has_revisions: bool
    changed_at: str
    business_time: str

    @property
    def table(self) -> str:
        return f"raw_{self.name}"

    @property
    def key(self) -> list[str]:
        """The deduplication key: rows that match on these columns are duplicates."""
        return [self.id_column, "revision"] if self.has_revisions else [self.id_column]


CUSTOMERS = SourceSpec("customers", "customer_id", True, "updated_at", "updated_at")
ORDERS = SourceSpec("orders", "order_id", True, "updated_at", "ordered_at")
PAYMENTS = SourceSpec("payments", "payment_id", False, "paid_at", "paid_at")
PRODUCTS = SourceSpec("products", "product_id", True, "updated_at", "updated_at")
SOURCES = (CUSTOMERS, ORDERS, PAYMENTS, PRODUCTS)


class Sources:
    """The four source tables of the orders mart, at any stage from raw to conformed.

    Tables are loaded lazily, so a job lists files only for the sources it reads.
    """

    def __init__(self, load_source: Callable[[SourceSpec], DataFrame]):
        self._open = cache(load_source)

    @classmethod
    def of(
        cls,
        customers: DataFrame,
        orders: DataFrame,
        payments: DataFrame,
        products: DataFrame,
    ) -> Sources:
        return cls(
            dict(zip(SOURCES, (customers, orders, payments, products))).__getitem__
        )

    @classmethod
    def read(cls, spark: SparkSession, data_dir: str) -> Sources:
        return cls(lambda source: read_table(spark, data_dir, source.table))

    @classmethod
    def as_stored(cls, spark: SparkSession, data_dir: str) -> Sources:
        """Read the sources using the schemas stored in their files, for validation."""
        return cls(
            lambda source: spark.read.parquet(table_path(data_dir, source.table))
        )

    def __getitem__(self, source: SourceSpec) -> DataFrame:
        return self._open(source)

    @property
    def customers(self) -> DataFrame:
        return self[CUSTOMERS]

    @property
    def orders(self) -> DataFrame:
        return self[ORDERS]

    @property
    def payments(self) -> DataFrame:
        return self[PAYMENTS]

    @property
    def products(self) -> DataFrame:
        return self[PRODUCTS]

    def reopened(self) -> Sources:
        """Return the sources with refreshed file listings, for long-running jobs."""
        return Sources(self._open.__wrapped__)

    def on_days(self, source: SourceSpec, dates: Collection[date]) -> DataFrame:
        """Return the source rows whose business date is in ``dates``."""
        df = self[source]
        has_business_date = BUSINESS_DATE in df.columns
        business_date = (
            F.col(BUSINESS_DATE) if has_business_date else day_of(source.business_time)
        )
        return df.filter(is_in_days(business_date, dates))

    def by_table_name(self, *sources: SourceSpec) -> dict[str, DataFrame]:
        return {source.table: self[source] for source in sources}

    def map(self, transform: Callable[[SourceSpec, DataFrame], DataFrame]) -> Sources:
        return Sources(lambda source: transform(source, self[source]))

    def replace(self, **dfs: DataFrame) -> Sources:
        """Return a copy with the named sources replaced by the given DataFrames."""
        return Sources(
            lambda source: dfs[source.name] if source.name in dfs else self[source]
        )

    def stack(
        self,
        transform: Callable[[SourceSpec, DataFrame], DataFrame],
        sources: Iterable[SourceSpec] = SOURCES,
    ) -> DataFrame:
        """Transform each source and union the results, with ``source_name`` as the first column."""
        return union_all(
            transform(source, self[source]).select(
                F.lit(source.name).alias("source_name"), "*"
            )
            for source in sources
        )

    def ingested_before(self, cutoff: datetime) -> Sources:
        """Return a point-in-time view containing only rows ingested before ``cutoff``."""
        return self.map(
            lambda _, df: df.filter(F.col("ingested_at") < timestamp(cutoff))
        )
