"""Full table profiling, with one row of statistics per column."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_list, expr, sort_array, struct

from tallyport.functions.numbers import round_columns
from tallyport.operators.frequencies import (
    TEXT_STAT_NAMES,
    count_values,
    describe_texts,
    top_values,
)
from tallyport.operators.numeric import (
    NUMERIC_STAT_NAMES,
    OUTLIER_RANGE,
    describe_numbers,
)
from tallyport.operators.quartiles import DEFAULT_ACCURACY
from tallyport.operators.table import GroupedTable, Table
from tallyport.scaling.joins import Lookup, merge_by_key

PROFILE_COLUMNS = (
    "column_name",
    "column_class",
    "null_count",
    *NUMERIC_STAT_NAMES,
    *TEXT_STAT_NAMES,
    "num_outliers",
    *OUTLIER_RANGE,
    "top_values",
    "top_counts",
)


def column_profile(
    rows: DataFrame, by: Sequence[str] = (), accuracy: int | None = DEFAULT_ACCURACY
) -> DataFrame:
    """Return ``ordinal``, ``data_type`` and ``PROFILE_COLUMNS`` for each column, optionally per group.

    Numeric columns are scanned twice and all others once, regardless of the number of columns.
    """
    table = GroupedTable(rows, by)
    return table.with_group_names(profile_columns(table, accuracy))


def profile_columns(table: Table, accuracy: int | None) -> DataFrame:
    """Compute the ``column_profile`` result, keyed by the table's internal grouping columns."""
    keys = [*table.by, "ordinal"]
    numeric_stats_df = compute_numeric_stats(table.numbers(), keys, accuracy)
    stats_df = compute_text_stats(table.texts("text", "other"), keys, numeric_stats_df)
    return finalize_profile(
        (
            table.named(stats_df)
            if table.by
            else table.per_column(table.columns, stats_df)
        ),
        table.by,
    )


def compute_numeric_stats(
    cells_df: DataFrame,
    keys: Sequence[str],
    accuracy: int | None,
    sizes: Lookup | None = None,
) -> DataFrame:
    """Return one row per numeric column with the rounded ``describe_numbers`` statistics used in a profile."""
    stats_df = describe_numbers(cells_df, keys, accuracy, sizes)
    return stats_df.withColumns(
        round_columns(*NUMERIC_STAT_NAMES, *OUTLIER_RANGE)
    ).select(*keys, "null_count", *NUMERIC_STAT_NAMES, "num_outliers", *OUTLIER_RANGE)


def compute_text_stats(
    cells_df: DataFrame, keys: Sequence[str], *extra_dfs: DataFrame
) -> DataFrame:
    """Return one row of text statistics per column, merged with any ``extra_dfs`` on ``keys``."""
    counts_df = count_values(cells_df, keys)
    ranked_values = sort_array(collect_list(struct("rank", "value", "value_count")))
    top_df = top_values(counts_df, keys).groupBy(*keys).agg(ranked_values.alias("top"))
    return merge_by_key(
        keys,
        describe_texts(counts_df, keys).drop("most_occurred"),
        top_df.withColumn("most_occurred", expr("top[0].value")),
        *extra_dfs,
    )


def finalize_profile(stats_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Keep only the statistics that apply to each column's class, with defaults for columns that have no rows.

    The ``digits`` column is preserved if present.
    """
    overrides = {
        "null_count": "coalesce(null_count, 0)",
        **{
            name: f"if(column_class = 'text', {name}, null)" for name in TEXT_STAT_NAMES
        },
        "distinct_count": "if(column_class = 'text', coalesce(distinct_count, 0), null)",
        "num_outliers": "if(column_class = 'numeric', coalesce(num_outliers, 0), null)",
        "top_values": "if(column_class = 'numeric', null, coalesce(top.value, array()))",
        "top_counts": "if(column_class = 'numeric', null, coalesce(top.value_count, array()))",
    }
    profile_exprs = (
        f"{overrides.get(name, name)} as {name}" for name in PROFILE_COLUMNS
    )
    optional_cols = ["digits"] if "digits" in stats_df.columns else []
    return stats_df.selectExpr(
        *by, "ordinal", "data_type", *profile_exprs, *optional_cols
    )
