"""Missing value analysis: null counts, null co-occurrence patterns and non-null placeholders."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat_ws, count, count_if, when
from pyspark.sql.types import StringType

from tallyport.functions.numbers import is_finite
from tallyport.functions.text import is_blank, is_placeholder
from tallyport.operators.table import FLOAT_TYPES, Table, TableColumn


def null_counts(rows: DataFrame) -> DataFrame:
    """Return one row per column with its ``ordinal``, ``column_class`` and ``null_count``.

    Uses plain counts so that sources with aggregate pushdown can answer from metadata alone.
    """
    table = Table(rows)
    null_counts_sql = ", ".join(
        f"count(*) - count({column.sql})" for column in table.columns
    )
    counts_df = table.rows.selectExpr(
        f"cast(array({null_counts_sql}) as array<bigint>) as nulls"
    )
    return table.named(
        counts_df.selectExpr("posexplode_outer(nulls) as (ordinal, null_count)")
    ).select("column_name", "ordinal", "column_class", "null_count")


def missing_patterns(rows: DataFrame) -> DataFrame:
    """Count rows for each combination of null columns, reported as a comma-separated list of names.

    Rows are grouped by null bitmasks, so column names are resolved only once per pattern.
    """
    table = Table(rows)
    name_exprs = [
        when(table.null_flag(str(column.ordinal)) == 1, column.name)
        for column in table.columns
    ]
    patterns_df = (
        table.rows.withColumns(table.null_masks)
        .groupBy(*table.null_masks)
        .agg(count("*").alias("row_count"))
    )
    return patterns_df.select(
        concat_ws(",", *name_exprs).alias("missing_columns"),
        table.null_total().alias("missing_count"),
        "row_count",
    )


def hidden_missing_values(rows: DataFrame) -> DataFrame:
    """Count nulls and non-null missing values: blank strings, placeholders such as N/A, NaN and infinities."""
    table = Table(rows)
    value = col("value")
    null_count = count_if(value.isNull()).alias("null_count")
    text_counts_df = (
        table.texts("text")
        .groupBy("ordinal")
        .agg(
            null_count,
            count_if(is_blank(value)).alias("blank_count"),
            count_if(is_placeholder(value)).alias("placeholder_count"),
        )
    )
    float_counts_df = (
        table.cells(table.of_type(*FLOAT_TYPES), TableColumn.as_number, "double")
        .groupBy("ordinal")
        .agg(null_count, count_if(~is_finite(value)).alias("non_finite_count"))
    )
    count_cols = ("null_count", "blank_count", "placeholder_count", "non_finite_count")
    stats_df = text_counts_df.unionByName(float_counts_df, allowMissingColumns=True)
    return table.per_column(
        table.of_type(StringType, *FLOAT_TYPES), stats_df, *count_cols
    ).select("column_name", *count_cols)
