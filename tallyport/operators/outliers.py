"""Interquartile range (IQR) outlier detection: per column, per group and iterated until convergence."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from tallyport.functions.names import quoted_col
from tallyport.functions.numbers import fences, is_finite, is_outlier, round_columns
from tallyport.operators.numeric import OUTLIER_RANGE, describe_numbers
from tallyport.operators.quartiles import DEFAULT_ACCURACY, compute_five_number_summary
from tallyport.operators.table import GroupedTable, Table


def iqr_fences(rows: DataFrame, accuracy: int | None = DEFAULT_ACCURACY) -> DataFrame:
    """Return the quartiles and unrounded IQR fences of each numeric column with a non-null, non-NaN value."""
    table = Table(rows)
    summary_df = compute_five_number_summary(
        table.numbers(), ["ordinal"], accuracy
    ).filter("value_count > 0")
    return (
        table.named(summary_df)
        .select("column_name", "q1", "q3")
        .withColumns(fences(col("q1"), col("q3")))
    )


def outlier_summary(
    rows: DataFrame, accuracy: int | None = DEFAULT_ACCURACY
) -> DataFrame:
    """Return the outlier count and range, rounded to one decimal, for each numeric column with outliers."""
    table = Table(rows)
    stats_df = describe_numbers(table.numbers(), ["ordinal"], accuracy).filter(
        "num_outliers > 0"
    )
    return table.named(stats_df.withColumns(round_columns(*OUTLIER_RANGE))).select(
        "column_name", "q1", "q3", "num_outliers", *OUTLIER_RANGE
    )


def build_outlier_condition(rows: DataFrame, column_name: str) -> Column:
    """Build a predicate that matches outliers in one column of ``rows``, using its exact quartiles."""
    value = quoted_col(column_name).cast("double")
    summary_df = compute_five_number_summary(
        Table(rows.select(value)).numbers(), ["ordinal"], None
    )
    q1, q3 = next(iter(summary_df.select("q1", "q3").collect()), (None, None))
    return is_outlier(value, lit(q1).cast("double"), lit(q3).cast("double"))


def outlier_rows(rows: DataFrame, column_name: str) -> DataFrame:
    """Return the rows with an outlier in the given column, without shuffling the input rows."""
    return rows.filter(build_outlier_condition(rows, column_name))


def select_finite_values(
    rows: DataFrame, by: Sequence[str], column_name: str
) -> DataFrame:
    """Select the grouping keys and a column's finite values as ``value``, dropping rows with a missing key."""
    return (
        rows.dropna(subset=list(by))
        .select(*by, quoted_col(column_name).cast("double").alias("value"))
        .filter(is_finite(col("value")))
    )


def flag_outliers_by_group(
    rows: DataFrame, by: Sequence[str], column_name: str
) -> DataFrame:
    """Summarise the outliers among a column's finite values, using each group's exact IQR fences."""
    table = GroupedTable(rows, by)
    stats_df = describe_numbers(
        select_finite_values(table.rows, table.by, table.column(column_name).sql),
        table.by,
        None,
    )
    fences_df = stats_df.withColumns(fences(col("q1"), col("q3")))
    return table.with_group_names(
        fences_df.select(
            *table.by,
            "value_count",
            "lower_fence",
            "upper_fence",
            "num_outliers",
            *OUTLIER_RANGE,
        )
    )
