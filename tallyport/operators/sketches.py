"""Approximate statistics from fixed-size sketches, for tables with too many distinct values to shuffle."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    kll_merge_agg_double,
    kll_sketch_get_quantile_double,
    lit,
    stack,
)

from tallyport.functions.dates import week_start
from tallyport.functions.names import quoted_col
from tallyport.functions.numbers import finite_or_null
from tallyport.operators.cells import merge_sketches
from tallyport.operators.quartiles import QUARTILES
from tallyport.operators.table import Table, TableColumn

# HyperLogLog with 2**14 registers has a standard error of 0.8%.
_DISTINCT_SKETCH_BITS = 14
# A KLL sketch of this size takes about 10 kB and has a rank error below 1%.
_QUANTILE_SKETCH_SIZE = 400

_COUNT_AGGREGATE = ("count(*)", "sum({})")


def approx_distinct_counts(rows: DataFrame) -> DataFrame:
    """Return the exact non-null count and approximate distinct count of each column."""
    table = Table(rows)

    def to_hash_sql(column: TableColumn) -> str:
        value_sql = column.as_text() if column.is_nested else column.as_comparable()
        return f"if({column.sql} is null, null, xxhash64({value_sql}))"

    sketch_agg = (
        f"hll_sketch_agg(value, {_DISTINCT_SKETCH_BITS})",
        "hll_sketch_estimate(hll_union_agg({}))",
    )
    hashes = table.cells(table.columns, to_hash_sql, "bigint").filter(
        "value is not null"
    )
    stats = merge_sketches(
        hashes,
        ["ordinal"],
        {"value_count": _COUNT_AGGREGATE, "distinct_estimate": sketch_agg},
    )
    return table.per_column(
        table.columns, stats, "value_count", "distinct_estimate"
    ).selectExpr(
        "column_name",
        "value_count",
        "least(distinct_estimate, value_count) as distinct_estimate",
    )


def approx_frequent_values(rows: DataFrame, share: float = 0.01) -> DataFrame:
    """Return each text column's values with a relative frequency of at least ``share``, with estimated counts.

    The sketch overestimates frequencies by less than ``share / 5``, so a threshold of ``0.75 * share``
    includes every value at or above ``share`` and excludes every value below ``share / 2``.
    """
    table = Table(rows)
    top_k = math.ceil(2 / share)
    max_items_tracked = math.ceil(20 / share)
    sketch_agg = (
        f"approx_top_k_accumulate(value, {max_items_tracked})",
        f"approx_top_k_combine({{}}, {max_items_tracked})",
    )
    sketches = merge_sketches(
        table.texts("text"),
        ["ordinal"],
        {"row_count": _COUNT_AGGREGATE, "sketch": sketch_agg},
    )
    top_items = expr(f"inline(approx_top_k_estimate(sketch, {top_k}))").alias(
        "value_text", "count_estimate"
    )
    candidates = sketches.select("ordinal", "row_count", top_items).filter(
        "value_text is not null"
    )
    return table.named(
        candidates.filter(col("count_estimate") >= col("row_count") * (0.75 * share))
    ).select("column_name", "value_text", "count_estimate")


def build_daily_quantile_sketches(
    rows: DataFrame, date_column: str, measures: Sequence[str]
) -> DataFrame:
    """Build one mergeable KLL ``sketch`` of the finite values per ``day`` and measure."""
    table = Table(
        rows.withColumn("_day", quoted_col(date_column).cast("date")),
        measures,
        ["_day"],
    )
    finite_cells = table.numbers().withColumn("value", finite_or_null(col("value")))
    sketch_size = _QUANTILE_SKETCH_SIZE
    aggregates = {
        "value_count": ("count(value)", "sum({})"),
        "sketch": (
            f"kll_sketch_agg_double(value, {sketch_size})",
            f"kll_merge_agg_double({{}}, {sketch_size})",
        ),
    }
    sketches = merge_sketches(finite_cells, ["_day", "ordinal"], aggregates)
    return table.named(sketches).selectExpr(
        "_day as day", "column_name", "value_count", "sketch"
    )


def roll_up_quartiles(sketches: DataFrame) -> DataFrame:
    """Estimate daily, weekly and all-time quartiles from the output of ``build_daily_quantile_sketches``."""
    day = col("day")
    periods = stack(
        lit(3), lit("day"), day, lit("week"), week_start(day), lit("all"), lit(None)
    )
    merged_df = (
        sketches.select("*", periods.alias("period_kind", "period_start"))
        .groupBy("column_name", "period_kind", "period_start")
        .agg(
            F.min(day).alias("first_day"),
            F.sum("value_count").alias("value_count"),
            kll_merge_agg_double("sketch", _QUANTILE_SKETCH_SIZE).alias("sketch"),
        )
    )
    return merged_df.filter("value_count > 0").select(
        "column_name",
        "period_kind",
        coalesce("period_start", "first_day").alias("period_start"),
        "value_count",
        *(
            kll_sketch_get_quantile_double("sketch", lit(p)).alias(name)
            for name, p in QUARTILES.items()
        ),
    )
