"""Linear models on categorical features, fitted on pre-aggregated counts instead of raw rows."""

from pyspark.ml import Estimator, Pipeline, PipelineModel
from pyspark.ml.feature import FeatureHasher
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martflow.sources.scratch import ScratchSpace

N_FEATURES = 1 << 15
MISSING = "missing"


def category(value: Column) -> Column:
    """Convert a low-cardinality column to a categorical feature, with null as its own category."""
    return F.coalesce(value.cast("string"), F.lit(MISSING))


def hash_category(value: Column, n_buckets: int) -> Column:
    """Hash free text into a categorical feature with at most ``n_buckets`` values."""
    return category(F.pmod(F.xxhash64(value), F.lit(n_buckets)))


def fit_and_save(
    weighted_samples: DataFrame, features: list[str], estimator: Estimator, path: str
) -> None:
    """Fit on samples with ``label`` and ``weight`` columns and save the pipeline to a new ``path``.

    Each sample aggregates the training rows with the same feature values. That aggregation is the
    only pass over the data, and the feature cardinalities bound the number of samples. Samples are
    sorted in a single partition to make the floating-point sums, and so the model, deterministic.
    """
    hasher = FeatureHasher(
        inputCols=features, outputCol="features", numFeatures=N_FEATURES
    )
    with ScratchSpace(weighted_samples.sparkSession) as scratch:
        sorted_samples = (
            scratch.keep(weighted_samples)
            .coalesce(1)
            .sortWithinPartitions(*features, "label", "weight")
        )
        Pipeline(stages=[hasher, estimator]).fit(sorted_samples).save(path)


def score(df: DataFrame, path: str) -> DataFrame:
    """Apply the saved pipeline. It is serialized with the tasks, so scoring needs no join."""
    return PipelineModel.load(path).transform(df)
