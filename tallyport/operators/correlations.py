"""Pairwise Pearson correlations of numeric columns, each computed over the rows where both values are finite.

Two hundred columns give twenty thousand pairs: too many for one aggregate per pair, or to explode rows into pairs.
Instead, each task summarises its partition with a few matrix products, and only the summaries are shuffled and merged.

A summary has one column per pair and eight rows: the count, the correlation and, for each side of the pair, an
*origin* taken from its values, its mean relative to that origin, and its standard deviation. It stores no squares
or unshifted means, so it stays numerically stable regardless of the data's scale and offset.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tallyport.operators.table import Table

# Summaries are shuffled in chunks of _PAIRS_PER_PART pairs, then merged in blocks of _MERGE_FAN_IN partitions
# and finally across blocks.
_PAIRS_PER_PART = 1024
_MERGE_FAN_IN = 1024

_ROWS = 8


def column_correlations(rows: DataFrame) -> DataFrame:
    """Return one row per pair of numeric columns: ``column_a``, ``column_b``, ``pair_count`` and ``correlation``.

    The correlation is null if the pair has fewer than two rows, or if either column is constant over those rows.
    """
    table = Table(rows)
    columns = table.of_class("numeric")

    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        matrices = (
            np.column_stack([values.to_numpy(zero_copy_only=False) for values in batch])
            for batch in batches
        )
        summary = reduce(
            _merge_summaries,
            map(_summarise, matrices),
            np.zeros((_ROWS, len(columns) * (len(columns) - 1) // 2)),
        )
        for start in range(0, summary.shape[1], _PAIRS_PER_PART):
            yield pa.record_batch(
                {
                    "first": [start],
                    "part": [summary[:, start : start + _PAIRS_PER_PART].ravel()],
                }
            )

    def merge(parts: pa.Table) -> pa.Table:
        merged = reduce(
            _merge_summaries,
            (part.values.to_numpy().reshape(_ROWS, -1) for part in parts["part"]),
        )
        return pa.table({"first": parts["first"][:1], "part": [merged.ravel()]})

    schema = "first long, part array<double>"
    numeric = table.rows.selectExpr(
        [f"{column.as_number()} as {column.sql}" for column in columns] or "0D as none"
    )
    parts = numeric.mapInArrow(summarise, schema).selectExpr(
        "*", f"spark_partition_id() div {_MERGE_FAN_IN} as block"
    )
    merged = (
        parts.groupBy("first", "block")
        .applyInArrow(merge, schema)
        .groupBy("first")
        .applyInArrow(merge, schema)
    )

    size = f"int(size(part) / {_ROWS})"
    pair_stats = merged.selectExpr(
        "*", f"posexplode(slice(part, 1, {size})) as (place, n)"
    ).selectExpr(
        "first + place as pair",
        "bigint(n) as pair_count",
        f"if(least(part[6 * {size} + place], part[7 * {size} + place]) > 0, part[{size} + place], null) as correlation",
    )
    named_pairs = (
        table.pairs(columns).join(pair_stats, "pair", "left").fillna(0, ["pair_count"])
    )
    return named_pairs.select("column_a", "column_b", "pair_count", "correlation")


def _summarise(values: np.ndarray) -> np.ndarray:
    """Compute the pairwise summary of a matrix in which nulls are encoded as NaN."""
    is_finite = np.isfinite(values)
    # Dividing by 4 leaves correlations unchanged and prevents differences from overflowing.
    values = np.where(is_finite, values / 4, np.nan)
    origins = np.nan_to_num(
        np.sort(values, axis=0)[is_finite.sum(axis=0) // 2, np.arange(values.shape[1])]
    )
    centered = np.nan_to_num(values - origins)
    scales = np.abs(centered).max(axis=0)
    scaled = _safe_divide(centered, scales)
    mask = is_finite.astype(float)

    pairs = np.array(np.triu_indices(values.shape[1], 1))
    counts = (mask.T @ mask)[tuple(pairs)]
    means, mean_squares, nonzero_ratios = (
        _safe_divide((x.T @ mask)[pairs, pairs[::-1]], counts)
        for x in (scaled, scaled**2, centered != 0)
    )
    stddevs = np.sqrt(np.maximum(mean_squares - means**2, 0))
    covariances = _safe_divide((scaled.T @ scaled)[tuple(pairs)], counts) - means.prod(
        axis=0
    )
    correlations = _safe_divide(covariances, stddevs.prod(axis=0))
    summary = np.vstack(
        [
            counts,
            correlations,
            origins[pairs],
            means * scales[pairs],
            stddevs * scales[pairs],
        ]
    )

    # A pair's values may be far from a column's median, or tiny relative to its range. The products then lose
    # precision to cancellation or underflow, so recompute that pair using only its own rows.
    is_unstable = (
        (nonzero_ratios > 0)
        & ((stddevs**2 < 1e-4 * mean_squares) | (mean_squares < 1e-200))
    ).any(axis=0)
    for pair_idx in np.flatnonzero(is_unstable & (counts < len(values))):
        col_indices = pairs[:, pair_idx]
        summary[:, [pair_idx]] = _summarise(
            4 * values[:, col_indices][is_finite[:, col_indices].all(axis=1)]
        )
    return summary


def _merge_summaries(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Merge the summaries of two sets of rows (Chan, Golub and LeVeque, 1979)."""
    left, right = np.where(left[0] >= right[0], [left, right], [right, left])
    count = left[0] + right[0]
    left_weight = _safe_divide(left[0], count)
    right_weight = _safe_divide(right[0], count)
    delta = (right[2:4] - left[2:4]) + (right[4:6] - left[4:6])

    # The variance has three components: one within each input, and one from the difference between their means.
    components = np.sqrt([left_weight, right_weight, left_weight * right_weight])[
        :, None
    ] * [left[6:], right[6:], delta]
    stddevs = np.hypot.reduce(components)
    within_left, within_right, between = _safe_divide(components, stddevs).prod(axis=1)
    correlation = np.clip(
        left[1] * within_left + right[1] * within_right + between, -1, 1
    )
    return np.vstack(
        [count, correlation, left[2:4], left[4:6] + right_weight * delta, stddevs]
    )


def _safe_divide(dividend: np.ndarray, divisor: np.ndarray) -> np.ndarray:
    """Divide element-wise, returning 0 where the divisor is 0."""
    return dividend / np.where(divisor == 0, np.inf, divisor)
