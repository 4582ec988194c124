"""Incrementally maintain a table's numeric profile without rereading earlier loads."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    first,
    lag,
    lit,
    sqrt,
    try_divide,
    when,
)

from tallyport.operators.numeric import finite_value_aggregates
from tallyport.operators.table import Table
from tallyport.session import checkpoint
from tallyport.sinks.tables import BatchLog

_SCHEMA = """
    load_date date, column_name string, row_count bigint, null_count bigint, value_count bigint,
    mean double, stddev double, min double, max double
"""


class RunningProfile:
    """A persisted table of cumulative statistics for each ``load_date`` and measure.

    Each increment is keyed by its latest load date, which also serves as the high-water mark. Data and
    progress are therefore committed together, and retrying an interrupted increment never double-counts.
    """

    def __init__(self, spark: SparkSession, path: str, measures: Sequence[str]) -> None:
        self.log = BatchLog(spark, path, _SCHEMA)
        self.measures = measures

    def merged_through(self) -> dt.date | None:
        batch_ids = self.log.batch_ids()
        return dt.date.fromordinal(batch_ids[-1]) if batch_ids else None

    def merge(self, df: DataFrame, end_date: dt.date | None = None) -> None:
        """Merge loads newer than the high-water mark, up to and including ``end_date`` if given.

        The date filters are pushed down to the scan. A load must be complete before it is merged.
        """
        load_date = col("load_date")
        high_water_mark = self.merged_through()
        if high_water_mark:
            df = df.filter(load_date > high_water_mark)
        if end_date:
            df = df.filter(load_date <= end_date)

        table = Table(df.filter(load_date.isNotNull()), self.measures, ["load_date"])
        daily_df = checkpoint(
            table.named(
                table.numbers()
                .groupBy("load_date", "ordinal")
                .agg(*finite_value_aggregates())
            )
        )
        max_load_date = daily_df.agg(F.max(load_date)).first()[0]
        if max_load_date is None:
            return
        previous_df = self.log.read_last().filter(load_date == lit(high_water_mark))
        merged_df = _accumulate_stats(
            previous_df.union(daily_df.select(previous_df.columns))
        )
        self.log.write(
            merged_df.filter(~load_date.eqNullSafe(lit(high_water_mark))),
            max_load_date.toordinal(),
        )

    def read(self) -> DataFrame:
        return self.log.read()


def _accumulate_stats(stats_df: DataFrame) -> DataFrame:
    """Combine partial statistics into cumulative statistics, ordered by load date.

    Variances are merged using Chan, Golub and LeVeque (1979), which adds only non-negative terms
    and so stays numerically stable for values far from zero. Each window partition has one row per day.
    """
    window = Window.partitionBy("column_name").orderBy("load_date")
    n, total = col("value_count"), col("total")
    pooled_df = stats_df.withColumn(
        "origin", first("mean", ignorenulls=True).over(window)
    ).withColumns(
        {
            "total": F.sum(n).over(window),
            "shift": try_divide(
                F.sum(n * expr("mean - origin")).over(window), F.sum(n).over(window)
            ),
        }
    )
    delta = expr("mean - origin") - lag("shift").over(window)
    ss_within = F.pow("stddev", 2) * (n - 1)
    ss_between = try_divide(F.pow(delta, 2) * n * (total - n), total)
    return pooled_df.withColumn(
        "squares", coalesce(ss_within, lit(0.0)) + coalesce(ss_between, lit(0.0))
    ).select(
        "load_date",
        "column_name",
        F.sum("row_count").over(window).alias("row_count"),
        F.sum("null_count").over(window).alias("null_count"),
        total.alias("value_count"),
        expr("origin + shift as mean"),
        when(total > 1, sqrt(F.sum("squares").over(window) / (total - 1))).alias(
            "stddev"
        ),
        F.min("min").over(window).alias("min"),
        F.max("max").over(window).alias("max"),
    )
