"""Predict an order's cancellation probability from features available when it is placed."""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martflow.functions.text import clean_code
from martflow.models.linear import MISSING, category, fit_and_save, hash_category, score
from martflow.sources.tables import create_single_row_df


def orders_as_placed(raw_orders: DataFrame) -> DataFrame:
    """Return each order's first revision, labelled by whether its latest revision is cancelled.

    Orders without a first revision that has an ``ordered_at`` are dropped.
    """
    is_first_revision = F.col("revision") == 1
    is_cancelled = clean_code("order_status").eqNullSafe("CANCELLED")
    input_columns = ("sales_channel", "total", "ordered_at")
    return (
        raw_orders.groupBy("order_id")
        .agg(
            F.max_by(is_cancelled, "revision").alias("was_cancelled"),
            *(
                F.max(F.when(is_first_revision, F.col(name))).alias(name)
                for name in input_columns
            ),
        )
        .filter(F.col("ordered_at").isNotNull())
    )


def _features() -> dict[str, Column]:
    """Return the features: at most 251 channel x 42 log2(total) x 8 time-of-day buckets."""
    return {
        "channel": hash_category(clean_code("sales_channel"), 251),
        "size": category(F.floor(F.log2("total"))),
        "part_of_day": category(F.floor(F.hour("ordered_at") / 3)),
    }


def train(orders: DataFrame, model_path: str) -> None:
    """Fit a logistic regression on ``orders_as_placed`` output and save it."""
    features = _features()
    weighted_samples = (
        orders.withColumns(features)
        .groupBy(*features, F.col("was_cancelled").cast("int").alias("label"))
        .agg(F.count("*").alias("weight"))
    )
    # Add-one smoothing lets the model fit even if one or both classes are absent from the data.
    prior = create_single_row_df(
        orders.sparkSession, **dict.fromkeys(features, MISSING), weight=1
    )
    prior = prior.withColumn("label", F.explode(F.lit([0, 1])))
    regression = LogisticRegression(weightCol="weight", regParam=0.001, tol=1e-4)
    fit_and_save(
        weighted_samples.unionByName(prior), list(features), regression, model_path
    )


def predict(orders: DataFrame, model_path: str) -> DataFrame:
    """Score orders with the saved model, adding ``cancel_risk``."""
    risk = vector_to_array(F.col("probability"))[1].alias("cancel_risk")
    return score(orders.withColumns(_features()), model_path).select(
        *orders.columns, risk
    )
