"""Value distributions: histograms, date coverage and week-over-week drift."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    datediff,
    expr,
    first,
    floor,
    lag,
    least,
    lit,
    posexplode,
    try_divide,
)

from tallyport.functions.dates import next_week, week_start
from tallyport.functions.names import quoted_col
from tallyport.functions.numbers import is_finite
from tallyport.operators.cells import passthrough_aggregates, with_summary
from tallyport.operators.numeric import column_ranges
from tallyport.operators.table import TIME_TYPES, Table
from tallyport.scaling.ordered import with_running_sums


def numeric_histograms(rows: DataFrame, bins: int = 20) -> DataFrame:
    """Count each numeric column's finite values in equal-width bins. Empty bins are omitted."""
    table = Table(rows)
    cells = table.numbers().filter(is_finite(col("value")))
    ranges = column_ranges(cells)

    min_value = col("min")
    span = expr("max - min")
    bin_no = col("bin_no")
    normalized = coalesce(try_divide(col("value") - min_value, span), lit(0.0))
    bin_counts = (
        with_summary(cells, ranges, ["ordinal"])
        .groupBy(
            "ordinal",
            least(floor(normalized * bins), lit(bins - 1)).cast("int").alias("bin_no"),
        )
        .agg(
            count("*").alias("value_count"),
            *passthrough_aggregates(ranges, ["ordinal"]),
        )
    )
    return table.named(bin_counts).select(
        "column_name",
        "bin_no",
        (min_value + span * bin_no / bins).alias("bin_start"),
        (min_value + span * (bin_no + 1) / bins).alias("bin_end"),
        "value_count",
    )


def time_column_stats(rows: DataFrame) -> DataFrame:
    """Compute the range, distinct day count and longest gap in days for each date and timestamp column."""
    table = Table(rows)
    columns = table.of_type(*TIME_TYPES)
    cells = table.cells(
        columns, lambda column: f"cast({column.sql} as timestamp_ntz)", "timestamp_ntz"
    )
    daily_stats = cells.groupBy("ordinal", col("value").cast("date").alias("day")).agg(
        (count("*") - count("value")).alias("null_count"),
        F.min("value").alias("earliest"),
        F.max("value").alias("latest"),
    )
    # Each window partition has one row per calendar day, regardless of table size.
    gap = (
        datediff("day", lag("day").over(Window.partitionBy("ordinal").orderBy("day")))
        - 1
    )
    stats = (
        daily_stats.withColumn("gap", gap)
        .groupBy("ordinal")
        .agg(
            F.sum("null_count").alias("null_count"),
            F.min("earliest").alias("earliest"),
            F.max("latest").alias("latest"),
            count("day").alias("distinct_days"),
            F.max("gap").cast("long").alias("longest_gap_days"),
        )
    )
    return table.per_column(
        columns, stats, "null_count", "distinct_days", "longest_gap_days"
    ).select(
        "column_name",
        "null_count",
        "earliest",
        "latest",
        "distinct_days",
        "longest_gap_days",
    )


def weekly_drift(
    rows: DataFrame, date_column: str, measures: Sequence[str]
) -> DataFrame:
    """Compute the exact Kolmogorov-Smirnov ``distance`` between each measure's finite values in consecutive weeks."""
    table = Table(
        rows.withColumn("week_start", week_start(quoted_col(date_column))),
        measures,
        ["week_start"],
    )
    week = col("week_start")
    cells = table.numbers().filter(is_finite(col("value")) & week.isNotNull())

    # Emit each value twice: once for its own week, and once as the baseline for the following week.
    comparison_weeks = posexplode(array(week, next_week(week))).alias(
        "weeks_back", "week_start"
    )
    counts = (
        cells.select("ordinal", "value", comparison_weeks)
        .groupBy("ordinal", "week_start", "value")
        .agg(
            F.sum(1 - col("weeks_back")).alias("own"),
            F.sum("weeks_back").alias("previous"),
        )
    )
    cumulative_counts = with_running_sums(
        counts, ["ordinal", "week_start"], ["value"], ["own", "previous"]
    )
    stats = (
        cumulative_counts.filter("own_total > 0 and previous_total > 0")
        .groupBy("ordinal", "week_start")
        .agg(
            first("own_total").alias("value_count"),
            first("previous_total").alias("previous_count"),
            expr(
                "max(abs(own_so_far / own_total - previous_so_far / previous_total)) as distance"
            ),
        )
    )
    return table.named(stats).select(
        "column_name", "week_start", "value_count", "previous_count", "distance"
    )
