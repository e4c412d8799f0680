"""Materialize intermediate results on shared storage so that they survive executor loss."""

from __future__ import annotations

from functools import cache
from tempfile import TemporaryDirectory
from typing import Any
from uuid import uuid4

from py4j.java_gateway import JavaObject
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from martflow.session import is_local_mode


def create_scratch_dir(spark: SparkSession, prefix: str) -> str:
    """A new folder in the shared one that ``spark.checkpoint.dir`` names.

    It lasts as long as the application, which removes it on exit.
    """
    root = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not root:
        if not is_local_mode(spark):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        root = _get_local_temp_dir().name
    path = f"{root.rstrip('/')}/martflow/{prefix}-{uuid4().hex}"
    hadoop_path, file_system = _resolve_hadoop_path(spark, path)
    file_system.mkdirs(hadoop_path)
    file_system.deleteOnExit(hadoop_path)
    return path


@cache
def _get_local_temp_dir() -> TemporaryDirectory:
    return TemporaryDirectory(prefix="martflow-", ignore_cleanup_errors=True)


def _resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path, hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())


class ScratchSpace:
    """A temporary directory for a single run's intermediate tables.

    As a context manager, it deletes the directory on exit. Otherwise the tables remain until the
    application ends, so lazily evaluated DataFrames can still read them.
    """

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._path = create_scratch_dir(spark, "scratch")

    def keep(self, df: DataFrame) -> DataFrame:
        """Materialize ``df`` to Parquet and read it back, truncating its lineage."""
        path = f"{self._path}/{uuid4().hex}"
        df.write.parquet(path)
        return self._spark.read.schema(df.schema).parquet(path)

    def keep_observed(self, df: DataFrame, metric: Column) -> tuple[DataFrame, Any]:
        """Materialize ``df`` like ``keep``, and collect a small aggregate during the write."""
        observation = Observation()
        materialized_df = self.keep(df.observe(observation, metric.alias("value")))
        return materialized_df, observation.get["value"]

    def keep_counted(self, df: DataFrame) -> tuple[DataFrame, int]:
        return self.keep_observed(df, F.count("*"))

    def __enter__(self) -> ScratchSpace:
        return self

    def __exit__(self, *_: object) -> None:
        hadoop_path, file_system = _resolve_hadoop_path(self._spark, self._path)
        file_system.cancelDeleteOnExit(hadoop_path)
        file_system.delete(hadoop_path, True)


def materialize(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame shared by several branches of a query to avoid recomputing it."""
    return ScratchSpace(df.sparkSession).keep(df)
