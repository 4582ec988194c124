"""Iteratively remove outliers until each column's range converges."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import asdict, dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, expr

from tallyport.functions.numbers import fences, is_finite
from tallyport.operators.table import Table
from tallyport.scaling.ordered import with_running_sums
from tallyport.session import staged

_TRIM_STAT_TYPES = {
    "rounds": pa.int32(),
    "kept_count": pa.int64(),
    "removed_count": pa.int64(),
    "lower_fence": pa.float64(),
    "upper_fence": pa.float64(),
}


@dataclass
class _TrimState:
    """Per-column state: values from ``low`` to ``high`` remain, and ``below`` counts the low outliers removed."""

    ordinal: int
    kept_count: int
    removed_count: int = 0
    below: int = 0
    low: float = -math.inf
    high: float = math.inf
    lower_fence: float = -math.inf
    upper_fence: float = math.inf
    rounds: int = 0

    def holds_a_quartile(self) -> str:
        ranks = [
            self.below + math.ceil(quantile * self.kept_count)
            for quantile in (0.25, 0.75)
        ]
        return self._either(
            *(f"before < {rank} and through >= {rank}" for rank in ranks)
        )

    def is_newly_outside(self) -> str:
        return self._either(
            f"value >= double('{self.low}') and value < double('{self.lower_fence}')",
            f"value <= double('{self.high}') and value > double('{self.upper_fence}')",
        )

    def remove(self, low_count: int, high_count: int) -> None:
        self.rounds += 1
        self.below += low_count
        self.kept_count -= low_count + high_count
        self.removed_count += low_count + high_count
        # Fences can widen between iterations, but previously removed values must stay excluded.
        self.low, self.high = max(self.low, self.lower_fence), min(
            self.high, self.upper_fence
        )

    def _either(self, left_sql: str, right_sql: str) -> str:
        return f"ordinal = {self.ordinal} and ({left_sql} or {right_sql})"


def trim_outliers(df: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Trim each measure's finite values using exact IQR fences until no outliers remain.

    Trimming only removes the tails of a sorted column, so distinct values are ranked once and staged as
    sorted Parquet files. Parquet statistics let each iteration read only the pages containing the quartiles
    and the trimmed tails. Each iteration collects four rows per measure.
    """
    table = Table(df, measures)
    with staged(_rank_distinct_values(table)) as ranked_df:
        states = [
            _TrimState(row.ordinal, row.through)
            for row in ranked_df.filter("is_last").collect()
        ]
        active_states = states
        while active_states:
            _update_fences(ranked_df, active_states)
            active_states = _trim_tails(ranked_df, active_states)

    trim_stats = pa.Table.from_pylist(
        [*map(asdict, states)], pa.schema({"ordinal": pa.int32(), **_TRIM_STAT_TYPES})
    )
    return table.named(df.sparkSession.createDataFrame(trim_stats)).select(
        "column_name", *_TRIM_STAT_TYPES
    )


def _rank_distinct_values(table: Table) -> DataFrame:
    """Rank distinct finite values per column, with running counts ``before`` (exclusive) and ``through`` (inclusive)."""
    counts = (
        table.numbers()
        .filter(is_finite(col("value")))
        .groupBy("ordinal", "value")
        .agg(count("*").alias("n"))
    )
    return with_running_sums(counts, ["ordinal"], ["value"], ["n"]).selectExpr(
        "ordinal",
        "value",
        "n_so_far - n as before",
        "n_so_far as through",
        "n_so_far = n_total as is_last",
    )


def _update_fences(ranked_df: DataFrame, states: Sequence[_TrimState]) -> None:
    quartile_rows = ranked_df.filter(
        " or ".join(state.holds_a_quartile() for state in states)
    ).collect()
    for state in states:
        quartiles = [row.value for row in quartile_rows if row.ordinal == state.ordinal]
        state.lower_fence, state.upper_fence = fences(
            min(quartiles), max(quartiles)
        ).values()


def _trim_tails(ranked_df: DataFrame, states: Sequence[_TrimState]) -> list[_TrimState]:
    """Remove values outside each column's updated fences and return the states that changed."""
    states_by_ordinal = {state.ordinal: state for state in states}
    is_low = " or ".join(
        f"ordinal = {state.ordinal} and value < double('{state.lower_fence}')"
        for state in states
    )
    outlier_counts = (
        ranked_df.filter(" or ".join(state.is_newly_outside() for state in states))
        .selectExpr("ordinal", "through - before as n", f"{is_low} as is_low")
        .groupBy("ordinal")
        .agg(expr("sum(if(is_low, n, 0))"), expr("sum(if(is_low, 0, n))"))
        .collect()
    )
    for ordinal, low_count, high_count in outlier_counts:
        states_by_ordinal[ordinal].remove(low_count, high_count)
    return [states_by_ordinal[row.ordinal] for row in outlier_counts]
