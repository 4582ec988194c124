"""Exact and approximate (sketch-based) five-number summaries of grouped values."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, when

from tallyport.functions.numbers import nan_to_null
from tallyport.operators.cells import (
    passthrough_aggregates,
    merge_sketches,
    aggregate_with_sketches,
    with_summary,
)
from tallyport.scaling.joins import Lookup
from tallyport.scaling.ordered import with_running_sums
from tallyport.session import checkpoint_with_metrics

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}

# Gives a relative rank error of about 1 in 20,000.
DEFAULT_ACCURACY = 20_000

# Exact quartiles need only a coarse sketch, which is lossless for groups of up to BRACKET_SKETCH_SIZE values.
BRACKET_SKETCH_SIZE = 8_191
_BRACKET_ACCURACY = 2_500
# Half-width of the bracket (search interval) around each quartile: four times the sketch's rank error.
_BRACKET_MARGIN = 4 / _BRACKET_ACCURACY

# KLL sketch size needed for each accuracy at 99% confidence. The last is the maximum Spark supports.
_KLL_SIZES = {_BRACKET_ACCURACY: BRACKET_SKETCH_SIZE, DEFAULT_ACCURACY: 65_535}

_NAN_AS_NULL_SQL = "nanvl(value, null)"
_BASE_AGGREGATES = {
    "row_count": ("count(*)", "sum({})"),
    "null_count": ("count_if(value is null)", "sum({})"),
    "value_count": (f"count({_NAN_AS_NULL_SQL})", "sum({})"),
    "min": ("min(value)", "min({})"),
    "max": ("max(value)", "max({})"),
}


def compute_five_number_summary(
    cells_df: DataFrame,
    by: Sequence[str],
    accuracy: int | None = DEFAULT_ACCURACY,
    sizes: Lookup | None = None,
) -> DataFrame:
    """Compute the five-number summary of the double column ``value`` for each group.

    Returns ``row_count``, ``null_count``, ``value_count``, ``min``, ``max``, ``q1``, ``median`` and ``q3``.
    ``value_count`` and the quartiles exclude NaN. Quartiles are never interpolated: each is the value at
    rank ceil(p * n), within a rank error of ``n / accuracy``, or exact if ``accuracy`` is None.
    If ``sizes``, a lookup weighted by group size, is provided, only large groups use a large sketch.
    """
    if accuracy is None:
        return _compute_exact_quartiles(cells_df, by, _BRACKET_MARGIN)
    if sizes is None:
        return _compute_approx_quantiles(cells_df, by, QUARTILES, accuracy)
    small_df, large_df = sizes.split_heavy(cells_df)
    small_stats_df = _compute_approx_quantiles(
        small_df, by, QUARTILES, accuracy, are_small=True
    )
    return (
        small_stats_df
        if large_df is None
        else small_stats_df.union(
            _compute_approx_quantiles(large_df, by, QUARTILES, accuracy)
        )
    )


def _compute_approx_quantiles(
    cells_df: DataFrame,
    by: Sequence[str],
    probabilities: Mapping[str, float],
    accuracy: int,
    are_small: bool = False,
) -> DataFrame:
    """Compute ``_BASE_AGGREGATES`` and an approximate quantile for each of the named ``probabilities``.

    KLL sketches support tree aggregation but allocate their full size even for tiny groups. ``percentile_approx``
    is therefore used when each group fits in one task, or when no KLL sketch meets the requested accuracy.
    """
    probabilities_sql = f"array({', '.join(f'{p}D' for p in probabilities.values())})"
    if are_small or accuracy > max(_KLL_SIZES):
        agg_exprs = (
            expr(f"{sql} as {name}") for name, (sql, _) in _BASE_AGGREGATES.items()
        )
        quantiles_df = aggregate_with_sketches(
            cells_df,
            by,
            *agg_exprs,
            expr(
                f"percentile_approx({_NAN_AS_NULL_SQL}, {probabilities_sql}, {accuracy}) as _at"
            ),
        )
    else:
        sketch_size = min(
            size
            for max_accuracy, size in _KLL_SIZES.items()
            if max_accuracy >= accuracy
        )
        sketch_sql = (
            f"kll_sketch_agg_double({_NAN_AS_NULL_SQL}, {sketch_size})",
            f"kll_merge_agg_double({{}}, {sketch_size})",
        )
        quantiles_df = merge_sketches(
            cells_df, by, {**_BASE_AGGREGATES, "_sketch": sketch_sql}
        ).withColumn(
            "_at",
            expr(
                f"if(value_count > 0, kll_sketch_get_quantile_double(_sketch, {probabilities_sql}), null)"
            ),
        )
    return quantiles_df.selectExpr(
        *by,
        *_BASE_AGGREGATES,
        *(f"_at[{i}] as {name}" for i, name in enumerate(probabilities)),
    )


def _compute_exact_quartiles(
    cells_df: DataFrame, by: Sequence[str], margin: float
) -> DataFrame:
    offsets = {"_from": -margin, "": 0, "_to": margin}
    probabilities = {
        name + suffix: min(max(p + offset, 0), 1)
        for name, p in QUARTILES.items()
        for suffix, offset in offsets.items()
    }

    # The sketch is lossless for small groups. Estimates for larger groups are refined against the input values.
    is_approximate = col("value_count") > BRACKET_SKETCH_SIZE
    estimates_df, (max_approx_group_size,) = checkpoint_with_metrics(
        _compute_approx_quantiles(cells_df, by, probabilities, _BRACKET_ACCURACY),
        F.max(when(is_approximate, col("value_count"))),
    )
    exact_df = estimates_df.filter(~is_approximate).select(
        *by, *_BASE_AGGREGATES, *QUARTILES
    )
    if max_approx_group_size is None:
        return exact_df

    max_bracket_rows = (
        math.ceil(max_approx_group_size * 2 * (margin + 1 / _BRACKET_ACCURACY)) + 5
    )
    resolved_df, (unresolved_count,) = checkpoint_with_metrics(
        _resolve_brackets(
            cells_df,
            by,
            estimates_df.filter(is_approximate).drop(*QUARTILES),
            max_bracket_rows,
        ),
        count_if(expr(" or ".join(f"{name} is null" for name in QUARTILES))),
    )
    if unresolved_count:
        # The sketch is randomised, so in rare cases a quartile falls outside its bracket. Retry with a wider margin.
        return _compute_exact_quartiles(cells_df, by, 4 * margin)
    return exact_df.union(resolved_df.select(exact_df.columns))


def _resolve_brackets(
    cells_df: DataFrame,
    by: Sequence[str],
    brackets_df: DataFrame,
    max_bracket_rows: int,
) -> DataFrame:
    """Find each exact quartile within its sketch-estimated bracket, returning null if the bracket missed it.

    Values outside the brackets are aggregated into one count per gap, so this second scan shuffles and
    ranks only about 1% of each group. A full sort would shuffle all of it.
    """
    passthrough_exprs = passthrough_aggregates(brackets_df, by)
    in_bracket = " or ".join(
        f"value between {name}_from and {name}_to" for name in QUARTILES
    )
    gap_index = " + ".join(f"int(value > {name}_to)" for name in QUARTILES)
    values_df = cells_df.select(*by, nan_to_null(col("value")).alias("value"))
    buckets_df = (
        with_summary(values_df, brackets_df, by, is_complete=False)
        .groupBy(*by, expr(gap_index), expr(f"if({in_bracket}, value, null)"))
        .agg(
            count("value").alias("_n"),
            F.min("value").alias("_low"),
            F.max("value").alias("_high"),
            *passthrough_exprs,
        )
    )
    ranked_df = with_running_sums(
        buckets_df,
        by,
        ["_low"],
        ["_n"],
        max_group_rows=len(QUARTILES) * max_bracket_rows,
    )

    def build_quartile_expr(name: str) -> Column:
        contains_rank = f"ceil(value_count * {QUARTILES[name]}) between _n_so_far - _n + 1 and _n_so_far"
        return expr(f"max(if({contains_rank} and _low = _high, _low, null)) as {name}")

    return ranked_df.groupBy(*by).agg(
        *passthrough_exprs, *map(build_quartile_expr, QUARTILES)
    )
