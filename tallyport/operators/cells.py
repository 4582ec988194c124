"""Shared helpers for metrics that aggregate groups of cells and then join the results back to the cells."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, broadcast, expr, inline_outer, xxhash64

from tallyport.operators.table import WIDTH
from tallyport.scaling.joins import Lookup

# Sketches are merged in blocks of this many input partitions, then across blocks.
_MERGE_FAN_IN = 1024

# Spark falls back to sort-based aggregation once a task holds sketches for 128 keys, so several columns share a key.
# With more than a few columns per key, the sketches would use more memory than the sort.
_KEYS_WITHOUT_SORT = 120
_MAX_COLUMNS_PER_KEY = 4


def is_per_column(by: Sequence[str]) -> bool:
    """Return whether the groups are the columns of a single table, so that its schema bounds the group count."""
    return list(by) == ["ordinal"]


def aggregate_with_sketches(
    cells: DataFrame, by: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Aggregate groups of cells where one of the aggregates is a sketch."""
    if len(by) == 1:
        return cells.groupBy(*by).agg(*aggregates)
    # Spark falls back to sort-based aggregation once a task has many sketches. That is slow on a composite key,
    # unless the key starts with a hash on which the rows have already been radix-sorted.
    presorted = cells.withColumn("_group", xxhash64(*by)).sortWithinPartitions("_group")
    return presorted.groupBy("_group", *by).agg(*aggregates).drop("_group")


def merge_sketches(
    cells: DataFrame, by: Sequence[str], metrics: Mapping[str, tuple[str, str]]
) -> DataFrame:
    """Like ``aggregate_with_sketches``, but in two stages so that no task merges a sketch from every input partition.

    ``metrics`` maps each name to ``(aggregate SQL, merge SQL)``. In the merge SQL, ``{}`` is the partial result.
    """
    blocks = cells.withColumn(
        "_block", expr(f"spark_partition_id() div {_MERGE_FAN_IN}")
    )
    if not is_per_column(by):
        partial_aggs = (expr(f"{sql} as {name}") for name, (sql, _) in metrics.items())
        final_aggs = (
            expr(f"{merge.format(name)} as {name}")
            for name, (_, merge) in metrics.items()
        )
        return (
            aggregate_with_sketches(blocks, [*by, "_block"], *partial_aggs)
            .groupBy(*by)
            .agg(*final_aggs)
        )

    num_columns = cells.schema["ordinal"].metadata.get(WIDTH) or 1
    cols_per_key = min(
        math.ceil(num_columns / _KEYS_WITHOUT_SORT), _MAX_COLUMNS_PER_KEY
    )
    partial_aggs, structs = [], []
    for slot in range(cols_per_key):
        filter_clause = (
            f" filter (where ordinal % {cols_per_key} = {slot})"
            if cols_per_key > 1
            else ""
        )
        partial_aggs += [
            expr(f"{sql}{filter_clause} as {name}{slot}")
            for name, (sql, _) in metrics.items()
        ]
        merged = ", ".join(
            f"{merge.format(name + str(slot))} as {name}"
            for name, (_, merge) in metrics.items()
        )
        structs.append(
            expr(
                f"struct(int(_key * {cols_per_key} + {slot}) as ordinal, sum(_n{slot}) as _n, {merged})"
            )
        )
        partial_aggs.append(expr(f"count(*){filter_clause} as _n{slot}"))
    partials = blocks.groupBy(
        expr(f"ordinal div {cols_per_key} as _key"), "_block"
    ).agg(*partial_aggs)
    packed = partials.groupBy("_key").agg(array(*structs).alias("_columns"))
    return packed.select(inline_outer("_columns")).filter("_n > 0").drop("_n")


def with_summary(
    cells: DataFrame, summary: DataFrame, by: Sequence[str], is_complete: bool = True
) -> DataFrame:
    """Join each cell to its group's row in ``summary``, which includes the group's ``row_count``.

    Pass ``is_complete=False`` if the summary omits any groups. Cells in those groups are dropped.
    """
    if is_per_column(by):
        return cells.join(broadcast(summary), "ordinal")
    return Lookup(summary, by, weight="row_count" if is_complete else None).attach(
        cells
    )


def passthrough_aggregates(summary: DataFrame, by: Sequence[str]) -> list[Column]:
    """Return aggregates that pass through the joined summary columns, which are constant within each group."""
    return [
        expr(f"first({name}) as {name}") for name in summary.columns if name not in by
    ]
