"""Per-row messages built with a Python UDF, which also verifies that workers can run Python."""

import logging
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martflow.functions.text import join_with_space
from martflow.operators.fallback import FallbackResult, with_fallback
from martflow.sources.tables import create_single_row_df

log = logging.getLogger(__name__)

MessageBuilder = Callable[[str, str], str]

DEFAULT_MESSAGE_BUILDER: MessageBuilder = "{} {}".format
# Input columns and values for the smoke check message.
SMOKE_PARTS = {"greeting": "Hello world", "origin": "from Spark worker"}


def apply_message_udf(
    left_col: Column | str,
    right_col: Column | str,
    builder: MessageBuilder,
    pass_nulls: bool = False,
) -> Column:
    """Apply ``builder`` to two columns as an Arrow-optimized Python UDF.

    Like built-in concatenation, this returns null if either input is null. Set ``pass_nulls`` to
    call ``builder`` for those rows too.
    """

    @F.udf(returnType="string", useArrow=True)
    def message(left, right):
        return builder(left, right) if pass_nulls or None not in (left, right) else None

    return message(left_col, right_col)


def build_messages(
    df: DataFrame,
    left_col: str,
    right_col: str,
    builder: MessageBuilder = DEFAULT_MESSAGE_BUILDER,
    pass_nulls: bool = False,
) -> FallbackResult:
    """Add ``message`` using ``builder``, falling back to built-in concatenation on failure."""
    udf_expr = apply_message_udf(left_col, right_col, builder, pass_nulls)
    result = with_fallback(
        df, "message", udf_expr, join_with_space(left_col, right_col)
    )
    log.info(
        "messages were built by %s, such as %r", result.path_used, first_message(result)
    )
    return result


def first_message(result: FallbackResult) -> str | None:
    """Return the first non-null message, untruncated, or None if there is none."""
    row = result.rows.select("message").dropna().first()
    return None if row is None else row.message


def run_smoke_check(
    spark: SparkSession, builder: MessageBuilder = DEFAULT_MESSAGE_BUILDER
) -> FallbackResult:
    """Build one message to verify that the cluster works before running real jobs.

    The row is generated in the JVM, so the fallback succeeds even if no Python worker can start.
    """
    return build_messages(
        create_single_row_df(spark, **SMOKE_PARTS), *SMOKE_PARTS, builder
    )
