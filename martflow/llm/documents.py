"""Shared helpers for word extraction, deduplication by id, partitioning and column pass-through."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martflow.session import session_options
from martflow.sources.scratch import ScratchSpace

WORD = r"[^\x20\x09-\x0D]+"
# Maximum number of shuffle partitions an operator requests, regardless of corpus size.
MAX_TASKS = 1 << 16


def text_or_empty() -> Column:
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def extract_words(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit(WORD), 0)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once for ``body``. Inlined in a lambda, it would run for every element."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def deduplicate_by_id(
    rows: DataFrame, key: str = "doc_id", content_col: str = "text"
) -> DataFrame:
    """Return one row per id, for operators whose output is keyed by id.

    Rows with a null id are dropped. Rows that share an id are duplicates of one record: the one
    with the greatest ``content_col`` is kept, and the other columns break ties. A uniqueness check
    on the id column alone avoids shuffling full rows when there are no duplicates.
    """
    with_id = rows.filter(F.col(key).isNotNull())
    if with_id.agg(F.count(key) == F.count_distinct(key)).first()[0]:
        return with_id
    precedence = F.struct(content_col, F.md5(F.to_json(F.struct("*"))))
    return (
        with_id.groupBy(key)
        .agg(F.max_by(F.struct("*"), precedence).alias("row"))
        .select("row.*")
    )


def select_texts(docs: DataFrame) -> DataFrame:
    """Select ``(doc_id, text)``, replacing null texts with empty strings."""
    return docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), text_or_empty().alias("text")
    )


def select_texts_by_id(docs: DataFrame) -> DataFrame:
    return deduplicate_by_id(select_texts(docs))


def total_text_bytes(docs: DataFrame, per_row: int = 16) -> int:
    """Sum the text sizes in bytes, adding ``per_row`` overhead so that empty texts also count."""
    return (
        docs.agg(F.sum(F.octet_length("text").cast("long") + per_row)).first()[0] or 0
    )


def partition_count(total_size: int, partition_size: int) -> int:
    return max(1, -(-total_size // partition_size))


def task_count(n_partitions: int) -> int:
    return min(n_partitions, MAX_TASKS)


def distribute_partitions(
    rows: DataFrame, n_partitions: int, partition_col: str, *sort_cols: str
) -> DataFrame:
    """Assign each logical partition a task. Above ``MAX_TASKS``, tasks get several in sequence."""
    return rows.repartitionById(
        task_count(n_partitions), partition_col
    ).sortWithinPartitions(partition_col, *sort_cols)


def wrap_rows(docs: DataFrame, **columns: Column) -> DataFrame:
    """Nest each row in a ``row`` struct to avoid name collisions with intermediate columns."""
    return docs.select(
        F.struct("*").alias("row"), *(c.alias(name) for name, c in columns.items())
    )


def unwrap_rows(
    rows: DataFrame, text: Column | None = None, **extra_columns: Column
) -> DataFrame:
    """Flatten the ``row`` struct and add ``extra_columns``, replacing any of the same name.

    If ``text`` is given, its non-null values replace the original text, and ``n_chars`` is updated
    if present.
    """
    schema = rows.schema["row"].dataType
    row = F.col("row")
    if text is not None:
        rows = rows.withColumn("text", text)
        row = row.withField("text", F.coalesce("text", "row.text"))
        if "n_chars" in schema.names:
            n_chars = F.length("text").try_cast(schema["n_chars"].dataType)
            row = row.withField("n_chars", F.coalesce(n_chars, "row.n_chars"))
    for name, value in extra_columns.items():
        row = row.withField(name, value)
    return rows.select(row.alias("row")).select("row.*")


@contextmanager
def stepwise(spark: SparkSession) -> Iterator[ScratchSpace]:
    """Yield a scratch space for one operator's steps, with shuffle file cleanup enabled.

    Each step is materialized, so its shuffle files are no longer needed and are deleted
    immediately. Peak disk usage is then that of the largest step instead of the sum of all steps.
    """
    cleanup_conf = {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
    with session_options(spark, cleanup_conf), ScratchSpace(spark) as scratch:
        yield scratch
