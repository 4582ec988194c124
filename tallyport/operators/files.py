"""Batch profiling of uploaded files. Statistics are computed independently for each file."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    count_distinct,
    lit,
    sort_array,
    struct,
    xxhash64,
)

from tallyport.functions.fingerprints import FINGERPRINT, fingerprint
from tallyport.functions.numbers import round_columns
from tallyport.operators.frequencies import (
    TEXT_STAT_NAMES,
    count_values,
    describe_texts,
    format_top_values,
    top_values,
)
from tallyport.operators.numeric import (
    NUMERIC_STAT_NAMES,
    OUTLIER_RANGE,
    describe_numbers,
)
from tallyport.operators.profile import (
    finalize_profile,
    compute_numeric_stats,
    compute_text_stats,
)
from tallyport.operators.quartiles import DEFAULT_ACCURACY
from tallyport.operators.report import SAMPLE_SIZE, assemble_reports
from tallyport.operators.summary import SUMMARY_STATS, with_percentages
from tallyport.operators.whole_numbers import (
    INTEGER_DECIMAL_TYPE,
    with_exact_integer_stats,
)
from tallyport.scaling.joins import merge_by_key
from tallyport.scaling.ordered import top_n_per_group
from tallyport.session import checkpoint, run_concurrently, staged
from tallyport.sources.uploads import COLUMN_KEY, Uploads

_NAMED_COLUMN_KEY = (*COLUMN_KEY, "column_name")


def file_schemas(uploads: Uploads) -> DataFrame:
    """Return the name, inferred type and class of each file's columns."""
    return uploads.columns().select(*_NAMED_COLUMN_KEY, "data_type", "column_class")


def file_summaries(uploads: Uploads) -> DataFrame:
    """Compute the six summary statistics for each file. Records are compared as typed values, so 007 equals 7."""
    # Fields are never empty strings and never contain a newline, so the concatenation is lossless.
    distinct_counts = (
        uploads.comparable_records()
        .select("file_id", array_join("fields", "\n", "").alias("record"))
        .select("file_id", fingerprint("record"))
        .groupBy("file_id")
        .agg(count_distinct(FINGERPRINT).alias("distinct_records"))
    )
    totals = uploads.schemas.facts.join(distinct_counts, "file_id", "left").selectExpr(
        "file_id",
        "record_count as row_count",
        "bigint(width) as column_count",
        "record_count - coalesce(distinct_records, 0) as total_duplicates",
        "aggregate(value_counts, 0L, (missing, n) -> missing + record_count - n) as total_missing_cells",
    )
    return with_percentages(totals).select("file_id", *SUMMARY_STATS)


def file_numeric_stats(uploads: Uploads, accuracy: int | None = None) -> DataFrame:
    """Compute statistics for each file's numeric columns, rounded to one decimal place. The median is exact."""
    stats = _describe_numbers(uploads, accuracy).withColumns(
        round_columns(*NUMERIC_STAT_NAMES)
    )
    return _join_file_schemas(uploads, stats).select(
        *_NAMED_COLUMN_KEY, "null_count", *NUMERIC_STAT_NAMES
    )


def file_outlier_summary(uploads: Uploads, accuracy: int | None = None) -> DataFrame:
    """Return outlier statistics for each numeric column that has outliers, using exact per-file quartiles."""
    stats = _describe_numbers(uploads, accuracy).filter("num_outliers > 0")
    return _join_file_schemas(
        uploads, stats.withColumns(round_columns(*OUTLIER_RANGE))
    ).select(*_NAMED_COLUMN_KEY, "q1", "q3", "num_outliers", *OUTLIER_RANGE)


def file_text_stats(uploads: Uploads) -> DataFrame:
    """Compute statistics for each file's text columns, including those with no records."""
    stats = describe_texts(count_values(uploads.texts("text"), COLUMN_KEY), COLUMN_KEY)
    return (
        file_schemas(uploads)
        .filter("column_class = 'text'")
        .join(stats, list(COLUMN_KEY), "left")
        .fillna(0, ["null_count", "distinct_count"])
        .select(*_NAMED_COLUMN_KEY, "null_count", *TEXT_STAT_NAMES)
    )


def file_value_counts(uploads: Uploads) -> DataFrame:
    """Return the most frequent typed values in each file's non-numeric columns."""
    top_counts = top_values(
        count_values(uploads.texts("text", "other"), COLUMN_KEY), COLUMN_KEY
    )
    return format_top_values(
        _join_file_schemas(uploads, top_counts), *_NAMED_COLUMN_KEY
    )


def file_reports(
    uploads: Uploads, accuracy: int | None = DEFAULT_ACCURACY
) -> DataFrame:
    """Build one row per file with all report sections, using the file's first records as the sample."""
    columns = file_schemas(uploads)
    is_numeric = col("column_class") == "numeric"
    numbers = uploads.numbers()
    texts = uploads.texts("text", "other")
    ordered_records = sort_array(collect_list(struct("line_no", "fields")))["fields"]

    def describe_numeric_columns() -> DataFrame:
        stats = compute_numeric_stats(numbers, COLUMN_KEY, accuracy, uploads.schemas)
        merged = merge_by_key(COLUMN_KEY, stats, columns.filter(is_numeric))
        return with_exact_integer_stats(
            merged,
            uploads.numbers(INTEGER_DECIMAL_TYPE, of_types=["bigint", "decimal"]),
            COLUMN_KEY,
        )

    numeric_stats, text_stats, summaries, samples = run_concurrently(
        columns.sparkSession,
        describe_numeric_columns,
        lambda: checkpoint(
            compute_text_stats(texts, COLUMN_KEY, columns.filter(~is_numeric))
        ),
        lambda: checkpoint(file_summaries(uploads)),
        lambda: checkpoint(
            uploads.opening_records()
            .groupBy("file_id")
            .agg(ordered_records.alias("sample"))
        ),
    )
    profile = finalize_profile(
        numeric_stats.unionByName(text_stats, allowMissingColumns=True), ["file_id"]
    )
    return assemble_reports(profile, summaries, samples, ["file_id"])


def sample_file_records(
    uploads: Uploads, size: int = SAMPLE_SIZE, seed: int = 0
) -> DataFrame:
    """Sample each file's records uniformly, independent of input order.

    One extra line is sampled in case the header is selected, so only the sampled lines need to be joined.
    """
    lines = uploads.content_lines()
    sort_keys = [xxhash64(lit(seed), "file_id", "line_no"), "line_no"]
    headers = lines.groupBy("file_id").agg(F.min("line_no").alias("header_no"))
    sampled = (
        top_n_per_group(lines, ["file_id"], sort_keys, size + 1)
        .join(headers, "file_id")
        .filter("line_no > header_no")
    )
    return top_n_per_group(sampled, ["file_id"], sort_keys, size).select(lines.columns)


def _describe_numbers(uploads: Uploads, accuracy: int | None) -> DataFrame:
    # Exact statistics take up to three passes, so stage the numeric values to parse the text only once.
    with staged(uploads.numbers()) as numbers:
        return checkpoint(describe_numbers(numbers, COLUMN_KEY, accuracy))


def _join_file_schemas(uploads: Uploads, stats: DataFrame) -> DataFrame:
    return stats.join(file_schemas(uploads), list(COLUMN_KEY))
