"""Read saved JSON reports into a DataFrame."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    col,
    concat,
    from_json,
    length,
    lit,
    lpad,
    regexp_extract_all,
    size,
    split,
    transform,
    transform_keys,
    transform_values,
    when,
)

from tallyport.sources.folders import NO_CHECKSUM_OPTIONS, exists, no_glob_options

SUMMARY_TYPE = """struct<
    rows: bigint, columns: bigint,
    duplicates: struct<total_duplicates: bigint, duplicate_percentage: double>,
    missing: struct<total_missing_cells: bigint, missing_percentage: double>>"""

# Samples and value counts are maps because their keys are column names, which vary between reports.
_REPORT_SCHEMA = """
    numeric_stats array<struct<
        column: string, null_count: bigint, mean: double, stddev: double, min: {value}, max: {value},
        median: {value}, skew: double, kurtosis: double>>,
    text_stats array<struct<
        column: string, null_count: bigint, distinct_count: bigint, min_length: int, max_length: int,
        most_occurred: string>>,
    summary {summary},
    sample array<map<string, string>>,
    outliers array<struct<column: string, num_outliers: bigint, min_outlier: {value}, max_outlier: {value}>>,
    value_counts map<string, array<map<string, string>>>,
    job_info struct<run_id: string, file_name: string, s3_path: string, processed_at: timestamp_ntz>
"""

# Spark's JSON parser rejects very long keys. A key of at least this length is replaced by its index among such
# keys, zero-padded to this length to avoid collisions with other keys, and is restored after parsing.
_LONG_KEY_LENGTH = 4000
_LONG_KEY = rf'(?<=[{{,]")(?:[^"\\]|\\.){{{_LONG_KEY_LENGTH},}}+(?=":)'

# Spark estimates the cost of opening a file in megabytes, so it would otherwise launch a task for every few reports.
_TASKS_PER_CORE = 8


def read_reports(
    spark: SparkSession, path: str, value_type: str = "double"
) -> DataFrame:
    """Read one row per report from a file or recursively from a folder. The result is empty if none exist yet.

    The min, max, median and outlier range are read as ``value_type``. Use ``string`` to preserve full precision.
    """
    reader = spark.read.options(**{**no_glob_options(path), **NO_CHECKSUM_OPTIONS})
    raw_df = reader.text(
        [path] if exists(spark, path) else [],
        recursiveFileLookup=True,
        pathGlobFilter="*.json",
    )
    raw_df = raw_df.coalesce(_TASKS_PER_CORE * spark.sparkContext.defaultParallelism)
    long_keys = col("long_keys")

    def append_placeholder(part: Column, index: Column) -> Column:
        return when(
            index < size(long_keys), concat(part, lpad(index, _LONG_KEY_LENGTH, "0"))
        ).otherwise(part)

    def restore_keys(map_column: Column) -> Column:
        def resolve_key(key: Column, _: Column) -> Column:
            literal = concat(lit('["'), long_keys[key.cast("int")], lit('"]'))
            return when(
                length(key) == _LONG_KEY_LENGTH, from_json(literal, "array<string>")[0]
            ).otherwise(key)

        return transform_keys(map_column, resolve_key)

    shortened_json = array_join(
        transform(split("value", _LONG_KEY), append_placeholder), ""
    )
    json_text = when(size(long_keys) > 0, shortened_json).otherwise(col("value"))
    parsed_df = raw_df.withColumn(
        "long_keys", regexp_extract_all("value", lit(_LONG_KEY), 0)
    ).withColumn(
        "report",
        from_json(
            json_text, _REPORT_SCHEMA.format(summary=SUMMARY_TYPE, value=value_type)
        ),
    )
    restored_columns = {
        "sample": transform("sample", restore_keys),
        "value_counts": restore_keys(
            transform_values(
                "value_counts", lambda _, pairs: transform(pairs, restore_keys)
            )
        ),
    }
    return (
        parsed_df.select("report.*", long_keys)
        .withColumns(restored_columns)
        .drop("long_keys")
    )
