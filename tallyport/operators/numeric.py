"""Statistics for numeric columns: range, quartiles, moments and outliers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    expr,
    floor,
    lit,
    log2,
    stddev_samp,
    when,
)

from tallyport.functions.numbers import finite_or_null, is_outlier, round_columns
from tallyport.operators.cells import passthrough_aggregates, with_summary
from tallyport.operators.quartiles import (
    DEFAULT_ACCURACY,
    QUARTILES,
    compute_five_number_summary,
)
from tallyport.operators.table import GroupedTable, Table
from tallyport.scaling.joins import Lookup, merge_by_key

NUMERIC_STAT_NAMES = ("mean", "stddev", "min", "max", "median", "skew", "kurtosis")
OUTLIER_RANGE = ("min_outlier", "max_outlier")

# _p1 to _p4 are the first four raw moments of a group's scaled offsets from its origin.
_VARIANCE = "(_p2 - _p1 * _p1)"
_MOMENTS_SQL = {
    # A plain average loses precision when the values' magnitude exceeds about a million times their spread.
    "mean": "if(abs(_origin) * _scale > 1e6 or min = max, _origin + _p1 / _scale, _plain_mean)",
    "stddev": f"sqrt({_VARIANCE} * try_divide(_n, _n - 1)) / _scale",
    "skew": f"try_divide(_p3 - 3 * _p1 * _p2 + 2 * pow(_p1, 3), pow({_VARIANCE}, 1.5))",
    "kurtosis": f"try_divide(_p4 - 4 * _p1 * _p3 + 6 * _p1 * _p1 * _p2 - 3 * pow(_p1, 4), pow({_VARIANCE}, 2)) - 3",
}


def describe_numbers(
    cells_df: DataFrame,
    by: Sequence[str],
    accuracy: int | None = DEFAULT_ACCURACY,
    sizes: Lookup | None = None,
) -> DataFrame:
    """Compute each group's five-number summary, then its moments and outliers in one additional scan.

    Results are unrounded. ``stddev`` is a sample statistic; ``skew`` and (excess) ``kurtosis`` are
    population statistics.
    """
    summary_df = compute_five_number_summary(cells_df, by, accuracy, sizes)
    scaling_df = _with_origin_and_scale(summary_df)
    value = col("value")
    derived_cols = {
        "_offset": expr("value * _scale - _origin * _scale"),
        "_outlier": when(is_outlier(value, col("q1"), col("q3")), value),
    }
    agg_exprs = [
        *(
            f"sum({' * '.join(['_offset'] * power)}) / nullif(count(value), 0) as _p{power}"
            for power in (1, 2, 3, 4)
        ),
        "avg(value) as _plain_mean",
        "count(value) as _n",
        "count(_outlier) as num_outliers",
        "min(_outlier) as min_outlier",
        "max(_outlier) as max_outlier",
    ]
    moment_exprs = [f"{sql} as {name}" for name, sql in _MOMENTS_SQL.items()]
    return (
        with_summary(cells_df.select(*by, "value"), scaling_df, by)
        .withColumns(derived_cols)
        .groupBy(*by)
        .agg(*passthrough_aggregates(scaling_df, by), *map(expr, agg_exprs))
        .selectExpr(*summary_df.columns, *moment_exprs, "num_outliers", *OUTLIER_RANGE)
    )


def numeric_stats(
    rows: DataFrame, accuracy: int | None = DEFAULT_ACCURACY
) -> DataFrame:
    """Return one row per numeric column with ``null_count`` and ``NUMERIC_STAT_NAMES``, rounded to one decimal.

    Nulls are ignored. NaN sorts above all other values and propagates to every statistic except the median.
    """
    table = Table(rows)
    stats_df = describe_numbers(table.numbers(), ["ordinal"], accuracy).withColumns(
        round_columns(*NUMERIC_STAT_NAMES)
    )
    return table.per_column(table.of_class("numeric"), stats_df, "null_count").select(
        "column_name", "null_count", *NUMERIC_STAT_NAMES
    )


def mean_and_stddev(rows: DataFrame) -> DataFrame:
    """Compute only ``mean`` and ``stddev`` from ``numeric_stats``, in a single scan without a sketch.

    If all values round to the same single-precision float, they are centered on it. This preserves
    precision for large values with a small spread.
    """
    table = Table(rows)
    cells_df = table.numbers().withColumn("coarse", expr("double(float(value))"))
    has_narrow_range = "max(coarse) - min(coarse) = 0"
    stats_df = cells_df.groupBy("ordinal").agg(
        expr(
            f"if({has_narrow_range}, min(coarse) + avg(value - coarse), avg(value)) as mean"
        ),
        expr(
            f"if({has_narrow_range}, stddev_samp(value - coarse), stddev_samp(value)) as stddev"
        ),
    )
    return table.per_column(
        table.of_class("numeric"), stats_df.withColumns(round_columns("mean", "stddev"))
    ).select("column_name", "mean", "stddev")


def numeric_ranges(rows: DataFrame) -> DataFrame:
    """Compute only ``min`` and ``max`` from ``numeric_stats``, in a single scan without a sketch."""
    table = Table(rows)
    ranges_df = column_ranges(table.numbers()).withColumns(round_columns("min", "max"))
    return table.per_column(table.of_class("numeric"), ranges_df).select(
        "column_name", "min", "max"
    )


def quartiles(
    rows: DataFrame, names: Sequence[str] | None = None, accuracy: int | None = None
) -> DataFrame:
    """Return ``value_count``, ``q1``, ``median`` and ``q3`` per numeric column; exact unless ``accuracy`` is set."""
    table = Table(rows, names)
    summary_df = compute_five_number_summary(table.numbers(), ["ordinal"], accuracy)
    return table.per_column(
        table.of_class("numeric"), summary_df, "value_count"
    ).select("column_name", "value_count", *QUARTILES)


def profile_by_group(
    rows: DataFrame, by: Sequence[str], measures: Sequence[str]
) -> DataFrame:
    """Profile the ``measures`` columns per group to help locate anomalous values.

    Nulls and non-finite values are counted. All other statistics use only finite values and are unrounded.
    The median is exact.
    """
    table = GroupedTable(rows, by, measures)
    cells_df = table.numbers()
    keys = [*table.by, "ordinal"]
    medians_df = compute_five_number_summary(
        cells_df.withColumn("value", finite_or_null(col("value"))), keys, None
    )
    stats_df = merge_by_key(
        keys,
        cells_df.groupBy(*keys).agg(*finite_value_aggregates()),
        medians_df.select(*keys, "median"),
    )
    count_exprs = (
        "row_count",
        "null_count",
        "row_count - null_count - value_count as non_finite_count",
    )
    return table.with_group_names(
        table.named(stats_df).selectExpr(
            *table.by,
            "column_name",
            *count_exprs,
            "mean",
            "stddev",
            "min",
            "max",
            "median",
        )
    )


def finite_value_aggregates() -> list[Column]:
    """Return aggregates that support incremental updates: counts, plus the moments and range of finite values."""
    finite_value = finite_or_null(col("value"))
    return [
        count("*").alias("row_count"),
        (count("*") - count("value")).alias("null_count"),
        count(finite_value).alias("value_count"),
        avg(finite_value).alias("mean"),
        stddev_samp(finite_value).alias("stddev"),
        F.min(finite_value).alias("min"),
        F.max(finite_value).alias("max"),
    ]


def column_ranges(cells_df: DataFrame) -> DataFrame:
    """Compute ``row_count``, ``min`` and ``max`` for each column ordinal."""
    return cells_df.groupBy("ordinal").agg(
        count("*").alias("row_count"),
        F.min("value").alias("min"),
        F.max("value").alias("max"),
    )


def _with_origin_and_scale(summary_df: DataFrame) -> DataFrame:
    """Add the ``_origin`` and ``_scale`` columns used to center and scale each group's values.

    The median is within one standard deviation of the mean, so centering on it avoids catastrophic
    cancellation at any magnitude. Scaling by the range keeps powers of the offsets from underflowing
    or overflowing. The scale is a power of two so that the multiplication is exact.
    """
    half_range = finite_or_null(expr("max / 2 - min / 2"))
    scale = finite_or_null(F.pow(0.5, floor(log2(half_range))))
    origin = when(half_range.isNotNull(), col("median")).otherwise(0.0)
    return summary_df.withColumns(
        {"_origin": origin, "_scale": coalesce(scale, lit(1.0))}
    )
