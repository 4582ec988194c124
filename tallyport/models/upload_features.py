"""Features for classifying uploads: per-file quality metrics and their deviation from the folder's baseline."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    expr,
    log10,
    posexplode,
    size,
    when,
    xxhash64,
)

from tallyport.functions.csv_text import lenient_split
from tallyport.functions.inference import matches_type_pattern
from tallyport.functions.numbers import finite_or_null
from tallyport.functions.objects import feed_name
from tallyport.scaling.joins import Lookup
from tallyport.session import checkpoint
from tallyport.sources.uploads import COLUMN_KEY, Uploads

# Each feature is 0 for a clean upload that is typical of its folder, and increases with one type of defect.
FEATURES = {
    "no_records": "int(record_count = 0)",
    "one_column": "int(width = 1)",
    "repeated_records": "sqrt(duplicate_share)",
    "ragged_records": "sqrt(ragged_share)",
    "missing_cells": "missing_share",
    "cut_short": "greatest(usual_log_size - log1p(record_count), 0)",
    "oversized": "greatest(log1p(record_count) - usual_log_size, 0)",
    "numbers_as_names": "numeric_name_share",
    "unusual_names": "1 - name_frequency / feed_files",
    "stray_words": "sqrt(stray_share)",
    "emptier_column": "null_excess",
    "wrong_unit": "least(magnitude_shift, 3)",
}


def upload_features(listing: DataFrame, uploads: Uploads) -> DataFrame:
    """Return one row of non-null ``FEATURES`` per file. Files missing from the listing are treated as one folder."""
    feeds = listing.select(
        "file_id", feed_name(col("bucket_name"), col("object_key")).alias("feed")
    )
    files = checkpoint(uploads.headers.facts.join(feeds, "file_id", "left"))
    feed_baselines = files.groupBy("feed").agg(
        count("*").alias("feed_files"),
        _stable_mean("log1p(record_count)").alias("usual_log_size"),
    )
    metrics = (
        Lookup(feed_baselines, ["feed"])
        .attach(files)
        .join(_record_features(uploads), "file_id", "left")
        .join(_column_features(uploads, files), "file_id", "left")
    )
    return metrics.selectExpr(
        "file_id",
        *(f"coalesce(double({sql}), 0) as {name}" for name, sql in FEATURES.items()),
    )


def _record_features(uploads: Uploads) -> DataFrame:
    is_ragged = size(lenient_split(col("line_text"))) != col("width")
    record_counts = (
        uploads.record_lines("width")
        .groupBy("file_id", xxhash64("line_text"))
        .agg(count("*").alias("copies"), count_if(is_ragged).alias("ragged"))
    )
    return record_counts.groupBy("file_id").agg(
        expr("1 - count(*) / sum(copies) as duplicate_share"),
        expr("sum(ragged) / sum(copies) as ragged_share"),
    )


def _column_features(uploads: Uploads, files: DataFrame) -> DataFrame:
    value = col("value")
    numeric_value = when(
        matches_type_pattern(value, "double"), value.try_cast("double")
    )
    column_stats = (
        uploads.cells()
        .withColumn("number", numeric_value)
        .withColumn("log_size", log10(F.abs(finite_or_null(col("number")))))
        .groupBy(*COLUMN_KEY)
        .agg(
            expr("1 - count(value) / count(*) as null_share"),
            expr("try_divide(count(number), count(value)) as number_share"),
            _stable_mean("log_size").alias("magnitude"),
        )
    )
    column_names = files.select(
        "file_id", "feed", posexplode("column_names").alias("ordinal", "column_name")
    )
    named_stats = checkpoint(column_stats.join(column_names, list(COLUMN_KEY)))
    column_baselines = named_stats.groupBy("feed", "column_name").agg(
        count("*").alias("holders"),
        _stable_mean("null_share").alias("usual_null_share"),
        _stable_mean("magnitude").alias("usual_magnitude"),
    )
    return (
        Lookup(column_baselines, ["feed", "column_name"])
        .attach(named_stats)
        .groupBy("file_id")
        .agg(
            _stable_mean("null_share").alias("missing_share"),
            avg(matches_type_pattern(col("column_name"), "double").cast("int")).alias(
                "numeric_name_share"
            ),
            avg("holders").alias("name_frequency"),
            expr("max(if(number_share > 0.5, 1 - number_share, 0)) as stray_share"),
            expr("greatest(max(null_share - usual_null_share), 0) as null_excess"),
            expr("max(abs(magnitude - usual_magnitude)) as magnitude_shift"),
        )
    )


def _stable_mean(sql: str) -> Column:
    """Compute the mean in fixed point (four decimal places), so that the result does not depend on row order."""
    return expr(f"avg(rint(({sql}) * 1e4)) / 1e4")
