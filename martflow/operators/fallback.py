"""Run a Python UDF on the executors, falling back to a built-in expression on failure."""

import logging
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame

from martflow.sources.scratch import materialize

log = logging.getLogger(__name__)

# Labels that report which execution path computed the column.
PYTHON_PATH = "python-udf-on-executor"
JVM_PATH = "jvm-concat-on-executor"


@dataclass(frozen=True)
class FallbackResult:
    rows: DataFrame
    path_used: str


def with_fallback(
    df: DataFrame, name: str, udf_expr: Column, fallback_expr: Column
) -> FallbackResult:
    """Add column ``name`` from ``udf_expr``; if any row fails, use ``fallback_expr`` for all rows.

    The result is materialized, so failures surface here rather than in a later action and the UDF
    is not re-evaluated. Errors from ``fallback_expr`` propagate.
    """
    try:
        return FallbackResult(materialize(df.withColumn(name, udf_expr)), PYTHON_PATH)
    except Exception as error:
        log.warning(
            "column %s falls back to %s after %s", name, JVM_PATH, type(error).__name__
        )
        log.debug("the Python path failed", exc_info=error)
    return FallbackResult(materialize(df.withColumn(name, fallback_expr)), JVM_PATH)
