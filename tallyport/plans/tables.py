"""Standard profiling queries for typed tables: summaries, missing values, text statistics and full reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyport.operators import (
    frequencies,
    missing,
    report,
    sketches,
    spelling,
    summary,
)
from tallyport.operators.long_text import long_text_stats
from tallyport.operators.profile import PROFILE_COLUMNS, column_profile
from tallyport.operators.table import for_each_table
from tallyport.plans import sql
from tallyport.plans.warehouse import (
    CATALOG_TABLES,
    EXPORTS,
    LONG_TEXT_TABLES,
    NARROW_EXPORTS,
)
from tallyport.sources.tables import read_table, read_tables


def _summary_sql(table: str) -> str:
    return f"""
    SELECT row_count, column_count, total_duplicates,
           {sql.percentage("total_duplicates", "row_count")} AS duplicate_percentage, total_missing_cells,
           {sql.percentage("total_missing_cells", "row_count * column_count")} AS missing_percentage
    FROM (SELECT count(*) AS row_count, (SELECT count(*) FROM (DESCRIBE {table})) AS column_count,
                 count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {table})) AS total_duplicates,
                 (SELECT count(*) - count(value) FROM {sql.select_cells(table)}) AS total_missing_cells
          FROM {table})"""


def _text_stats_sql(table: str) -> str:
    return f"""
    SELECT column_name, {sql.TEXT_AGGREGATES}, coalesce(max(value_count), 0) AS most_occurred_count
    FROM {sql.select_column_metadata(table)} LEFT JOIN {sql.select_value_counts(table)} USING (column_name)
    WHERE column_class = 'text' GROUP BY column_name"""


def table_summary(spark: SparkSession, warehouse: str) -> DataFrame:
    """Summarise the shape, duplicate rows and missing cells of each export."""
    return summary.catalog_summary(read_tables(spark, warehouse, *EXPORTS))


TABLE_SUMMARY_SQL = sql.for_each_table(EXPORTS, _summary_sql)


def catalog_summary(spark: SparkSession, warehouse: str) -> DataFrame:
    """Compute the table summary for all catalog tables in one run, including nested columns."""
    return summary.catalog_summary(read_tables(spark, warehouse, *CATALOG_TABLES))


CATALOG_SUMMARY_SQL = sql.for_each_table(CATALOG_TABLES, _summary_sql)


def table_shape(spark: SparkSession, warehouse: str) -> DataFrame:
    """Count the rows and columns of each export, as a quick check that reads no column values."""
    return for_each_table(read_tables(spark, warehouse, *EXPORTS), summary.table_shape)


TABLE_SHAPE_SQL = (
    f"SELECT table_name, row_count, column_count FROM ({TABLE_SUMMARY_SQL})"
)


def missing_summary(spark: SparkSession, warehouse: str) -> DataFrame:
    """Return the count and percentage of missing cells per export, without the cost of duplicate detection."""
    return for_each_table(
        read_tables(spark, warehouse, *EXPORTS), summary.missing_summary
    )


MISSING_SUMMARY_SQL = f"SELECT table_name, total_missing_cells, missing_percentage FROM ({TABLE_SUMMARY_SQL})"


def duplicate_summary(spark: SparkSession, warehouse: str) -> DataFrame:
    """Return the count and percentage of duplicate rows per export."""
    return table_summary(spark, warehouse).select(
        "table_name", "total_duplicates", "duplicate_percentage"
    )


DUPLICATE_SUMMARY_SQL = f"SELECT table_name, total_duplicates, duplicate_percentage FROM ({TABLE_SUMMARY_SQL})"


def null_counts(spark: SparkSession, warehouse: str) -> DataFrame:
    """Count the nulls in every column of each export."""
    return for_each_table(read_tables(spark, warehouse, *EXPORTS), missing.null_counts)


NULL_COUNTS_SQL = sql.for_each_table(
    EXPORTS,
    lambda table: f"""
    SELECT column_name, ordinal, column_class, coalesce(value_count, 0) AS null_count
    FROM {sql.select_column_metadata(table)}
    LEFT JOIN (FROM {sql.select_value_counts(table)} WHERE value IS NULL) USING (column_name)""",
)


def missing_patterns(spark: SparkSession, warehouse: str) -> DataFrame:
    """Count the rows for each combination of null columns in the account and meter exports."""
    return for_each_table(
        read_tables(spark, warehouse, *NARROW_EXPORTS), missing.missing_patterns
    )


MISSING_PATTERNS_SQL = sql.for_each_table(
    NARROW_EXPORTS,
    lambda table: f"""
    SELECT coalesce(array_to_string(absent, ','), '') AS missing_columns, len(absent)::INT AS missing_count,
           count(*) AS row_count
    FROM (SELECT list_where((SELECT list(column_name ORDER BY ordinal) FROM {sql.select_column_metadata(table)}),
                            list_value(*COLUMNS(*))) AS absent
          FROM (SELECT COLUMNS(*) IS NULL FROM {table}))
    GROUP BY absent""",
)


def hidden_missing_values(spark: SparkSession, warehouse: str) -> DataFrame:
    """Count blanks, placeholders, NaNs and infinities in the account and meter exports."""
    return for_each_table(
        read_tables(spark, warehouse, *NARROW_EXPORTS), missing.hidden_missing_values
    )


HIDDEN_MISSING_VALUES_SQL = sql.for_each_table(
    NARROW_EXPORTS,
    lambda table: rf"""
    SELECT column_name, count(*) FILTER (WHERE is_cell AND value IS NULL) AS null_count,
           count(*) FILTER (WHERE trim(value, E' \t\r\n') = '') AS blank_count,
           count(*) FILTER (WHERE strlen(value) = length(value) AND lower(trim(value, E' \t\r\n'))
                            IN ('na', 'n/a', 'null', 'none', 'unknown', '-')) AS placeholder_count,
           count(*) FILTER (WHERE column_type = 'DOUBLE' AND NOT isfinite(TRY_CAST(value AS DOUBLE)))
               AS non_finite_count
    FROM {sql.select_columns_with_cells(table)} WHERE column_type IN ('VARCHAR', 'DOUBLE') GROUP BY column_name""",
)


def text_stats(spark: SparkSession, warehouse: str) -> DataFrame:
    """Return the null count, distinct count, lengths and mode of each text column in the account export."""
    return frequencies.text_stats(read_table(spark, warehouse, "account_export"))


TEXT_STATS_SQL = (
    f"SELECT * EXCLUDE (most_occurred_count) FROM ({_text_stats_sql('account_export')})"
)


def text_distinct_count(spark: SparkSession, warehouse: str) -> DataFrame:
    """Return the exact distinct count of each text column in the account export."""
    return text_stats(spark, warehouse).select("column_name", "distinct_count")


TEXT_DISTINCT_COUNT_SQL = f"SELECT column_name, distinct_count FROM ({TEXT_STATS_SQL})"


def text_length_range(spark: SparkSession, warehouse: str) -> DataFrame:
    """Return the min and max length of each text column in the account export, without shuffling its values."""
    return frequencies.text_lengths(read_table(spark, warehouse, "account_export"))


TEXT_LENGTH_RANGE_SQL = (
    f"SELECT column_name, min_length, max_length FROM ({TEXT_STATS_SQL})"
)


def text_mode(spark: SparkSession, warehouse: str) -> DataFrame:
    """Return the mode of each text column in the account export. The mode can be null."""
    return text_stats(spark, warehouse).select("column_name", "most_occurred")


TEXT_MODE_SQL = f"SELECT column_name, most_occurred FROM ({TEXT_STATS_SQL})"


def long_text_profile(spark: SparkSession, warehouse: str) -> DataFrame:
    """Compute exact text statistics for the tables that store entire documents, pages or messages."""
    return long_text_stats(read_tables(spark, warehouse, *LONG_TEXT_TABLES))


LONG_TEXT_PROFILE_SQL = sql.for_each_table(LONG_TEXT_TABLES, _text_stats_sql)


def value_counts(spark: SparkSession, warehouse: str) -> DataFrame:
    """Return the five most frequent values of each non-numeric column in the account export."""
    return frequencies.value_counts(read_table(spark, warehouse, "account_export"))


VALUE_COUNTS_SQL = f"""
SELECT column_name, (row_number() OVER (PARTITION BY column_name ORDER BY {sql.FREQUENCY_ORDER}))::INT AS value_rank,
       value AS value_text, value_count
FROM {sql.select_value_counts("account_export")} JOIN {sql.select_column_metadata("account_export")} USING (column_name)
WHERE column_class != 'numeric' QUALIFY value_rank <= 5"""


def spelling_variants(spark: SparkSession, warehouse: str) -> DataFrame:
    """Find account values that differ only in case or spacing and therefore inflate distinct counts."""
    return spelling.spelling_variants(read_table(spark, warehouse, "account_export"))


SPELLING_VARIANTS_SQL = f"""
SELECT column_name, lower(regexp_replace(trim(value, ' '), ' +', ' ', 'g')) AS normal_form,
       count(*) AS spellings, sum(value_count)::BIGINT AS row_count,
       first(value ORDER BY {sql.FREQUENCY_ORDER}) AS usual_spelling
FROM {sql.select_value_counts("account_export")} JOIN {sql.select_column_metadata("account_export")} USING (column_name)
WHERE column_class = 'text' AND value IS NOT NULL GROUP BY column_name, normal_form HAVING count(*) > 1"""


def value_formats(spark: SparkSession, warehouse: str) -> DataFrame:
    """Return the five most common formats of each text column in the account export."""
    return spelling.value_formats(read_table(spark, warehouse, "account_export"))


VALUE_FORMATS_SQL = rf"""
SELECT column_name,
       (row_number() OVER (PARTITION BY column_name ORDER BY value_count DESC, value_format))::INT AS format_rank,
       value_format, value_count
FROM (SELECT column_name, count(*) AS value_count,
             regexp_replace(regexp_replace(value, '[0-9]', '9', 'g'), '[\pL\pM]+', 'a', 'g') AS value_format
      FROM {sql.select_cells("account_export")} JOIN {sql.select_column_metadata("account_export")} USING (column_name)
      WHERE column_class = 'text' AND value IS NOT NULL GROUP BY ALL)
QUALIFY format_rank <= 5"""


def sample_rows(spark: SparkSession, warehouse: str) -> DataFrame:
    """Return ten full rows of the account export as a preview."""
    return report.sample_rows(read_table(spark, warehouse, "account_export"))


def wide_table_profile(spark: SparkSession, warehouse: str) -> DataFrame:
    """Compute all column metrics for the survey export, which has hundreds of columns."""
    return column_profile(read_table(spark, warehouse, "survey_export")).select(
        *PROFILE_COLUMNS
    )


def approx_distinct_counts(spark: SparkSession, warehouse: str) -> DataFrame:
    """Estimate the distinct count of every column in each export."""
    return for_each_table(
        read_tables(spark, warehouse, *EXPORTS), sketches.approx_distinct_counts
    )


def approx_frequent_values(spark: SparkSession, warehouse: str) -> DataFrame:
    """Find text values that occur in at least 1% of accounts, without counting every distinct value."""
    return sketches.approx_frequent_values(
        read_table(spark, warehouse, "account_export")
    )
