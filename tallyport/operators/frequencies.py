"""Exact statistics for non-numeric columns, derived from a single frequency table.

Counts are partially aggregated before the shuffle and partitioned by value, so neither skewed nor
high-cardinality columns overload a task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, expr, length, struct

from tallyport.operators.table import Table
from tallyport.scaling.ordered import top_n_per_group

TOP_VALUES = 5
TEXT_STAT_NAMES = ("distinct_count", "min_length", "max_length", "most_occurred")


def count_values(cells_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Build a frequency table with the ``value_count`` of each ``value`` per group, including null."""
    return cells_df.groupBy(*by, "value").agg(count("*").alias("value_count"))


def top_values(
    counts_df: DataFrame, by: Sequence[str], limit: int = TOP_VALUES
) -> DataFrame:
    """Return each group's most frequent values and their ``rank``. Ties sort by ascending value, nulls first."""
    return top_n_per_group(counts_df, by, [desc("value_count"), "value"], limit)


def most_frequent() -> Column:
    """Return an aggregate expression for the mode of a frequency table, breaking ties like ``top_values``."""
    return F.min(struct(-col("value_count"), "value"))["value"]


def describe_texts(counts_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute ``null_count`` and the ``TEXT_STAT_NAMES`` statistics for each group of a frequency table."""
    return counts_df.groupBy(*by).agg(
        F.sum(expr("if(value is null, value_count, 0)")).alias("null_count"),
        count("value").alias("distinct_count"),
        F.min(length("value")).alias("min_length"),
        F.max(length("value")).alias("max_length"),
        most_frequent().alias("most_occurred"),
    )


def text_stats(rows: DataFrame) -> DataFrame:
    """Return one row per text column with its null count, exact distinct count, length range and mode.

    Strings are compared exactly and without truncation. Lengths are in code points, and the mode can be null.
    """
    table = Table(rows)
    stats_df = describe_texts(
        count_values(table.texts("text"), ["ordinal"]), ["ordinal"]
    )
    return table.per_column(
        table.of_class("text"), stats_df, "null_count", "distinct_count"
    ).select("column_name", "null_count", *TEXT_STAT_NAMES)


def text_lengths(rows: DataFrame) -> DataFrame:
    """Compute only ``min_length`` and ``max_length`` from ``text_stats``, without building a frequency table."""
    table = Table(rows)
    lengths_df = table.cells(
        table.of_class("text"), lambda column: f"length({column.sql})", "int"
    )
    stats_df = lengths_df.groupBy("ordinal").agg(
        F.min("value").alias("min_length"), F.max("value").alias("max_length")
    )
    return table.per_column(table.of_class("text"), stats_df).select(
        "column_name", "min_length", "max_length"
    )


def value_counts(rows: DataFrame, limit: int = TOP_VALUES) -> DataFrame:
    """Return the most frequent values of each non-numeric column as strings. Null counts as a value."""
    table = Table(rows)
    top_df = top_values(
        count_values(table.texts("text", "other"), ["ordinal"]), ["ordinal"], limit
    )
    return format_top_values(table.named(top_df), "column_name")


def format_top_values(top_df: DataFrame, *keys: str) -> DataFrame:
    """Project the result of ``top_values`` to the public output schema."""
    return top_df.selectExpr(
        *keys, "rank as value_rank", "value as value_text", "value_count"
    )
