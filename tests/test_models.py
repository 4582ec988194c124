"""Tests for the row anomaly model (exact scores) and the bad upload classifier (held-out performance)."""

import math

import numpy as np
import pytest
from pyspark.sql.functions import expr, lit

from tallyport.models.bad_uploads import (
    get_latest_verdicts,
    score_uploads,
    train_classifier,
)
from tallyport.models.row_anomalies import CovarianceModel
from tallyport.models.upload_features import FEATURES
from tallyport.plans.models import bad_upload_classifier, row_anomaly_scores
from tallyport.sources.tables import read_table
from tests.awkward import START
from tests.support import assert_rows_equal, create_df, collect_tuples

MEASURES = ["a", "b", "c"]


def create_points_df(spark, points):
    return create_df(
        spark,
        [(i, *row) for i, row in enumerate(points)],
        "id int, a double, b double, c double",
    )


def fit_and_score(df):
    return [
        row.score
        for row in sorted(CovarianceModel.fit(df, MEASURES).score(df).collect())
    ]


@pytest.fixture
def cloud():
    return np.random.default_rng(12).normal(size=(200, 3)) @ [
        [1, 0.9, 0],
        [0, 0.3, 0],
        [0, 0.2, 1],
    ] + [0, 5, 50]


@pytest.mark.parametrize("units", [[1, 1, 1], [1e-9, 1, 1e9]])
def test_scores_match_squared_mahalanobis_distance_at_any_scale(spark, cloud, units):
    centered = cloud - cloud.mean(axis=0)
    expected = np.einsum(
        "ij,jk,ik->i", centered, np.linalg.inv(np.cov(cloud.T)), centered
    )
    invalid_rows = [(None, 1.0, 1.0), (math.nan, 1.0, 1.0), (1.0, 1.0, math.inf)]
    assert fit_and_score(
        create_points_df(spark, [*(cloud * units).tolist(), *invalid_rows])
    ) == pytest.approx(expected, rel=1e-9)


def test_scores_are_null_when_covariance_is_singular(spark, cloud):
    df = create_points_df(spark, cloud.tolist()).repartition(7)
    assert set(fit_and_score(df.withColumn("c", expr("0.1 * a - 3 * b")))) == {None}
    assert set(fit_and_score(df.withColumn("c", lit(0.1)))) == {None}
    assert fit_and_score(df.filter("id < 3")) == [None] * 3


def test_saved_model_detects_multivariate_outlier_in_new_data(spark, cloud, tmp_path):
    CovarianceModel.fit(create_points_df(spark, cloud.tolist()), MEASURES).save(
        spark, str(tmp_path)
    )
    scored_df = CovarianceModel.load(spark, str(tmp_path)).score(
        create_points_df(spark, [(1.5, 6.3, 50.0), (1.5, 3.7, 50.0)])
    )
    inlier_score, outlier_score = (row.score for row in sorted(scored_df.collect()))
    assert inlier_score < 4 and outlier_score > 40


def test_anomaly_scores_sum_to_feature_count_times_degrees_of_freedom(
    spark, awkward_warehouse
):
    scores = [
        row.score for row in row_anomaly_scores(spark, str(awkward_warehouse)).collect()
    ]
    assert sum(scores) == pytest.approx(5 * (len(scores) - 1))


def test_keeps_latest_non_null_verdict(spark):
    later = START.replace(year=2026)
    reviews = [(9, 1, START, True), (2, 1, later, True), (3, 1, later, False)]
    reviews += [(4, 1, later, None), (5, 2, later, None)]
    reviews_df = create_df(
        spark,
        reviews,
        "review_id long, file_id long, reviewed_at timestamp_ntz, rejected boolean",
    )
    assert_rows_equal(get_latest_verdicts(reviews_df), [(1, False)])


def test_held_out_auc_exceeds_threshold(spark, data_dir):
    warehouse = str(data_dir / "sf0.1")
    scored_df = bad_upload_classifier(spark, warehouse).filter("held_out")
    labeled_rows = scored_df.join(
        get_latest_verdicts(read_table(spark, warehouse, "file_reviews")), "file_id"
    ).collect()
    rejected_scores, accepted_scores = (
        np.array([row.score for row in labeled_rows if row.rejected is label])
        for label in (True, False)
    )
    assert min(len(rejected_scores), len(accepted_scores)) >= 25
    assert (np.sign(rejected_scores[:, None] - accepted_scores).mean() + 1) / 2 > 0.8


def test_held_out_labels_do_not_leak_into_scores(spark, awkward_warehouse, tmp_path):
    for table in ("landed_files.parquet", "file_lines.parquet"):
        (tmp_path / table).write_bytes((awkward_warehouse / table).read_bytes())
    reviews_df = read_table(spark, str(awkward_warehouse), "file_reviews")
    flipped_df = reviews_df.withColumn(
        "rejected", expr("rejected != (file_id % 5 = 0)")
    )
    flipped_df.write.parquet(str(tmp_path / "file_reviews.parquet"))

    baseline = sorted(
        collect_tuples(bad_upload_classifier(spark, str(awkward_warehouse)))
    )
    assert (
        len(baseline) == 51
        and all(0 <= score <= 1 for _, _, score in baseline)
        and len({row[2] for row in baseline}) > 9
    )
    assert (
        sorted(collect_tuples(bad_upload_classifier(spark, str(tmp_path)))) == baseline
    )


@pytest.mark.parametrize("verdicts", [[], [(1, True), (2, True)]])
def test_scores_are_constant_with_fewer_than_two_classes(spark, tmp_path, verdicts):
    features_df = spark.range(4).selectExpr(
        "id as file_id", *(f"double(id) as {name}" for name in FEATURES)
    )
    train_classifier(
        features_df,
        create_df(spark, verdicts, "file_id long, rejected boolean"),
        str(tmp_path),
    )
    assert_rows_equal(
        score_uploads(features_df, str(tmp_path)),
        [(file_id, 0.5) for file_id in range(4)],
    )
