"""File-level outlier detection within each feed, using the interquartile range (IQR) rule.

A single-file report cannot detect that a file is unusually small, late or entirely in the wrong unit.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, expr, log10, struct

from tallyport.functions.numbers import fences, finite_or_null, is_outlier
from tallyport.operators.cells import with_summary
from tallyport.operators.feeds import (
    UPLOAD_ORDER,
    get_feed_deliveries,
    with_feed_metadata,
)
from tallyport.operators.files import file_schemas, file_summaries
from tallyport.operators.quartiles import compute_five_number_summary
from tallyport.scaling.ordered import with_previous
from tallyport.session import checkpoint
from tallyport.sources.uploads import COLUMN_KEY, Uploads

MONITORED_METRICS = ("row_count", "duplicate_percentage", "missing_percentage")


def find_metric_outliers(listing: DataFrame, uploads: Uploads) -> DataFrame:
    """Find uploads whose row count, duplicate percentage or missing percentage is an outlier within their feed."""
    files = with_feed_metadata(listing, file_summaries(uploads))
    metrics = files.unpivot(
        ["file_id", "feed"], list(MONITORED_METRICS), "metric", "value"
    )
    return _find_series_outliers(metrics, ["feed", "metric"]).selectExpr(
        "file_id",
        "metric",
        "feed",
        "value as metric_value",
        "lower_fence",
        "upper_fence",
    )


def find_unit_shifts(
    listing: DataFrame, uploads: Uploads, min_factor: float = 8.0, min_values: int = 5
) -> DataFrame:
    """Find numeric columns whose scale is unusual for their feed, such as cents instead of euros.

    ``typical_size`` is the geometric mean of a column's finite, non-zero absolute values. It scales with a
    unit change but is robust to a single extreme value. ``usual_size`` is its median across the feed's files.
    A column is reported if its size is an outlier and differs from the median by at least ``min_factor`` times.
    """
    magnitude = log10(F.abs(finite_or_null(col("value"))))
    mean_magnitudes = (
        uploads.numbers()
        .withColumn("magnitude", magnitude)
        .groupBy(*COLUMN_KEY)
        .agg(count("magnitude").alias("sized_values"), avg("magnitude").alias("value"))
        .filter(col("sized_values") >= min_values)
    )
    columns = with_feed_metadata(
        listing, mean_magnitudes.join(file_schemas(uploads), list(COLUMN_KEY))
    )
    return (
        _find_series_outliers(columns, ["feed", "column_name"])
        .filter(expr("abs(value - median)") >= math.log10(min_factor))
        .selectExpr(
            *COLUMN_KEY,
            "column_name",
            "feed",
            "pow(10, value) as typical_size",
            "pow(10, median) as usual_size",
            "pow(10, value - median) as factor",
        )
    )


def find_delivery_gaps(listing: DataFrame, min_factor: float = 1.5) -> DataFrame:
    """Find gaps where a feed probably missed a delivery. Only the listing is read.

    The interval between consecutive uploads is reported if it is an outlier for its feed and exceeds
    ``min_factor`` times the median. The threshold avoids flagging minor delays in very regular feeds.
    """
    deliveries = get_feed_deliveries(listing).withColumn(
        "current", struct(*UPLOAD_ORDER)
    )
    intervals = (
        with_previous(deliveries, ["feed"], UPLOAD_ORDER, "current")
        .filter("previous is not null")
        .selectExpr(
            "file_id",
            "feed",
            "previous",
            "double(bigint(modified_at - previous.modified_at)) as value",
        )
    )
    return (
        _find_series_outliers(intervals, ["feed"])
        .filter(col("value") > min_factor * col("median"))
        .selectExpr(
            "file_id",
            "feed",
            "previous.file_id as previous_file_id",
            "previous.modified_at as quiet_since",
            "bigint(value) as gap_seconds",
            "bigint(median) as usual_gap_seconds",
        )
    )


def _find_series_outliers(df: DataFrame, series_keys: Sequence[str]) -> DataFrame:
    """Return rows whose ``value`` is outside the exact IQR fences of their series, with its quartiles and fences."""
    df = checkpoint(df)
    q1, q3 = col("q1"), col("q3")
    with_quartiles = with_summary(
        df, compute_five_number_summary(df, series_keys, None), series_keys
    )
    return with_quartiles.filter(is_outlier(col("value"), q1, q3)).withColumns(
        fences(q1, q3)
    )
