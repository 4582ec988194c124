"""Classify bad uploads from their quality metrics, using reviewer verdicts as labels."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, lit, struct

from tallyport.models.upload_features import FEATURES
from tallyport.session import checkpoint
from tallyport.sinks.tables import reserve_output

_MODEL_NAME = "upload_classifier"

# Further digits are nondeterministic: they depend on the order in which task gradients are summed.
_SCORE_DECIMALS = 6


def get_latest_verdicts(reviews: DataFrame) -> DataFrame:
    """Return the latest non-null ``rejected`` verdict for each file."""
    latest = F.max(struct("reviewed_at", "review_id", "rejected"))
    return (
        reviews.filter("rejected is not null")
        .groupBy("file_id")
        .agg(latest["rejected"].alias("rejected"))
    )


def train_classifier(features: DataFrame, verdicts: DataFrame, folder: str) -> None:
    """Fit a logistic regression that predicts the verdicts from ``upload_features`` and save it in ``folder``.

    If the training data does not contain both classes, the saved model scores every upload 0.5.
    """
    reserve_output(features.sparkSession, folder, _MODEL_NAME)
    labelled = features.join(verdicts, "file_id")
    train_df = checkpoint(
        labelled.select(
            _feature_vector(), col("rejected").cast("double").alias("label")
        )
    )
    if train_df.select("label").distinct().count() < 2:
        placeholder_df = features.sparkSession.range(2).withColumns(
            dict.fromkeys(FEATURES, lit(0.0))
        )
        train_df = placeholder_df.select(
            _feature_vector(), col("id").cast("double").alias("label")
        )
    LogisticRegression(regParam=0.02, tol=1e-4).fit(train_df).write().overwrite().save(
        f"{folder}/{_MODEL_NAME}"
    )


def score_uploads(features: DataFrame, folder: str) -> DataFrame:
    """Return each file's ``score``: its rejection probability according to the saved model."""
    model = LogisticRegressionModel.load(f"{folder}/{_MODEL_NAME}")
    scored = model.transform(features.select("file_id", _feature_vector()))
    return scored.select(
        "file_id",
        F.round(vector_to_array(col("probability"))[1], _SCORE_DECIMALS).alias("score"),
    )


def _feature_vector() -> Column:
    return array_to_vector(array(*FEATURES)).alias("features")
