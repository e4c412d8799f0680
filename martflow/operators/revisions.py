"""Deduplicate a change log to one current row per record."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martflow.sources.tables import SourceSpec


def latest_revision(df: DataFrame, id_column: str) -> DataFrame:
    """Return the highest revision per id. Rows with the same id and revision must be identical.

    Using one ``max_by`` per column instead of a window collapses revisions and duplicates before
    the shuffle and lets Spark prune unused columns from the scan.
    """
    return df.groupBy(id_column).agg(
        *_max_by_columns(df.drop(id_column).columns, "revision")
    )


def top_ranked_rows(
    df: DataFrame, id_column: str, rank: Column | str, *aggregates: Column
) -> DataFrame:
    """Return the highest-ranked row per id plus ``aggregates``, for jobs that keep every column.

    String columns force a sort-based aggregation, which is faster on one struct than on its fields.
    """
    values_df = df.drop(id_column)
    grouped = df.groupBy(id_column)
    if all(dtype != "string" for _, dtype in values_df.dtypes):
        return grouped.agg(*_max_by_columns(values_df.columns, rank), *aggregates)
    packed = grouped.agg(
        F.max_by(F.struct(*values_df.columns), rank).alias("_row"), *aggregates
    )
    return packed.select(id_column, "_row.*", *packed.columns[2:])


def _max_by_columns(columns: list[str], rank: Column | str) -> list[Column]:
    return [F.max_by(name, rank).alias(name) for name in columns]


def current_rows(source: SourceSpec, df: DataFrame) -> DataFrame:
    """Deduplicate by id, keeping the highest revision if the source has revisions."""
    if source.has_revisions:
        return latest_revision(df, source.id_column)
    return df.dropDuplicates([source.id_column])


def is_live() -> Column:
    """Return whether a customer revision is not deleted, treating a null flag as not deleted."""
    return ~F.col("is_deleted").eqNullSafe(True)
