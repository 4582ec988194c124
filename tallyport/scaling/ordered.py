"""Window calculations over groups that may be far too large for one task.

A standard window sends an entire group to one task. Here the rows are range-partitioned by group and sort
keys into similarly sized partitions (identified by ``_slice``). The window runs within each partition, and
a small carryover table supplies the contributions of the others. Only a partition's first and last groups
can span partitions, so that table has at most two rows per shuffle partition and is safe to broadcast.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    isnotnull,
    last,
    lit,
    max_by,
    row_number,
    spark_partition_id,
    struct,
    when,
)

from tallyport.session import checkpoint, get_max_rows_per_task


def top_n_per_group(
    df: DataFrame, group_by: Sequence[str], order_by: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the first ``n`` rows of each group, with a 1-based ``rank`` column.

    Spark also applies the limit before the shuffle, so a group's task receives at most ``n`` rows
    from each input partition.
    """
    rank = row_number().over(Window.partitionBy(*group_by).orderBy(*order_by))
    return df.withColumn("rank", rank).filter(col("rank") <= n)


def with_running_sums(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[str],
    sum_cols: Sequence[str],
    max_group_rows: int | None = None,
) -> DataFrame:
    """Add an inclusive running sum, ``<name>_so_far``, and group total, ``<name>_total``, for each of ``sum_cols``.

    ``order_by`` must be unique within a group. Pass ``max_group_rows`` if group size has a guaranteed
    upper bound; range partitioning is skipped when that many rows fit in one task.
    """

    def add_sums(input_df: DataFrame, keys: Sequence[str]) -> DataFrame:
        window = Window.partitionBy(*keys).orderBy(*order_by)
        running_window = window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        return input_df.select(
            "*",
            *(
                F.sum(name).over(running_window).alias(f"{name}_so_far")
                for name in sum_cols
            ),
            *(
                F.sum(name).over(_unbounded_frame(window)).alias(f"{name}_total")
                for name in sum_cols
            ),
        )

    if max_group_rows is not None and max_group_rows <= get_max_rows_per_task(
        df.sparkSession
    ):
        return add_sums(df, group_by)

    partitioned_df = _partition_by_range(df, group_by, order_by)
    if _is_single_partition(partitioned_df):
        return add_sums(partitioned_df.drop("_slice"), group_by)

    carryover_window = Window.partitionBy(*group_by).orderBy("_slice")
    carryover_cols, adjusted_cols = {}, {}
    for name in sum_cols:
        carryover_cols[f"_{name}_before"] = F.sum(name).over(
            _preceding_frame(carryover_window)
        )
        carryover_cols[f"_{name}_overall"] = F.sum(name).over(
            _unbounded_frame(carryover_window)
        )
        adjusted_cols[f"{name}_so_far"] = col(f"{name}_so_far") + coalesce(
            f"_{name}_before", lit(0)
        )
        adjusted_cols[f"{name}_total"] = coalesce(f"_{name}_overall", f"{name}_total")
    subtotals = partitioned_df.groupBy(*group_by, "_slice").agg(
        *(F.sum(name).alias(name) for name in sum_cols)
    )
    sums_df = _with_partition_carryover(
        add_sums(partitioned_df, [*group_by, "_slice"]),
        subtotals,
        group_by,
        carryover_cols,
    )
    return sums_df.withColumns(adjusted_cols).drop(*carryover_cols)


def with_previous(
    df: DataFrame, group_by: Sequence[str], order_by: Sequence[str], column: str
) -> DataFrame:
    """Add ``previous``: the last non-null value of ``column`` among the group's preceding rows."""
    partitioned_df = _partition_by_range(df, group_by, order_by)
    last_non_null = last(column, ignorenulls=True)
    local_previous = last_non_null.over(
        _preceding_frame(Window.partitionBy(*group_by, "_slice").orderBy(*order_by))
    )
    if _is_single_partition(partitioned_df):
        return partitioned_df.withColumn("previous", local_previous).drop("_slice")

    sort_key = when(isnotnull(column), struct(*order_by))
    last_values = partitioned_df.groupBy(*group_by, "_slice").agg(
        max_by(column, sort_key).alias(column)
    )
    carryover = last_non_null.over(
        _preceding_frame(Window.partitionBy(*group_by).orderBy("_slice"))
    )
    joined_df = _with_partition_carryover(
        partitioned_df.withColumn("previous", local_previous),
        last_values,
        group_by,
        {"_inherited": carryover},
    )
    return joined_df.withColumn("previous", coalesce("previous", "_inherited")).drop(
        "_inherited"
    )


def _partition_by_range(
    df: DataFrame, group_by: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    # Range boundaries are sampled, so checkpoint to give every downstream consumer the same partitions.
    return checkpoint(
        df.repartitionByRange(*group_by, *order_by).withColumn(
            "_slice", spark_partition_id()
        )
    )


def _is_single_partition(df: DataFrame) -> bool:
    """Return whether ``df`` has at most one partition, in which case no carryover is needed."""
    return df.rdd.getNumPartitions() <= 1


def _with_partition_carryover(
    df: DataFrame,
    partition_aggs: DataFrame,
    group_by: Sequence[str],
    carryover_cols: dict[str, Column],
) -> DataFrame:
    """Evaluate ``carryover_cols`` over ``partition_aggs`` and join them to groups that span partitions."""
    join_key = struct(*group_by, "_slice")
    partition_count = count("*").over(
        _unbounded_frame(Window.partitionBy(*group_by).orderBy("_slice"))
    )
    carryover_df = (
        partition_aggs.withColumns({**carryover_cols, "_slice_count": partition_count})
        .filter("_slice_count > 1")
        .select(join_key.alias("_place"), *carryover_cols)
    )
    return df.join(broadcast(carryover_df), join_key == col("_place"), "left").drop(
        "_place", "_slice"
    )


def _preceding_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _unbounded_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
