"""Model training, persistence and scoring on the warehouse tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallyport.models.bad_uploads import (
    get_latest_verdicts,
    score_uploads,
    train_classifier,
)
from tallyport.models.row_anomalies import CovarianceModel
from tallyport.models.upload_features import upload_features
from tallyport.plans.warehouse import MEASURES, read_uploads
from tallyport.session import checkpoint, new_work_folder
from tallyport.sources.tables import read_table


def bad_upload_classifier(
    spark: SparkSession, warehouse: str, output: str | None = None
) -> DataFrame:
    """Train a classifier on manual review verdicts and score each upload's likelihood of rejection.

    Files whose ID is divisible by five are marked ``held_out`` and excluded from training for use in evaluation.
    """
    output = output or new_work_folder(spark, "upload-classifier")
    is_held_out = col("file_id") % 5 == 0
    listing_df = read_table(spark, warehouse, "landed_files")
    features_df = checkpoint(
        upload_features(listing_df, read_uploads(spark, warehouse))
    )
    labels_df = get_latest_verdicts(read_table(spark, warehouse, "file_reviews"))
    train_classifier(features_df, labels_df.filter(~is_held_out), output)
    return score_uploads(features_df, output).select(
        "file_id", is_held_out.alias("held_out"), "score"
    )


def row_anomaly_scores(
    spark: SparkSession, warehouse: str, output: str | None = None
) -> DataFrame:
    """Compute a multivariate anomaly score for each reading with no missing measures."""
    output = output or new_work_folder(spark, "reading-covariance")
    readings_df = read_table(spark, warehouse, "meter_export")
    CovarianceModel.fit(readings_df, MEASURES).save(spark, output)
    return (
        CovarianceModel.load(spark, output)
        .score(readings_df)
        .select("reading_id", "load_date", "score")
    )
