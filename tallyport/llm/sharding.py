"""Balanced sharding using consistent hashing with bounded loads (Mirrokni, Thorup and Zadimoghaddam, SODA 2018).

Each shard owns many virtual nodes on a 64-bit hash ring. Rows are assigned in key hash order, each to the first
node clockwise whose shard has spare capacity. All rows on the arc before a node probe the same sequence of nodes,
so assignments are planned from per-arc counts and the rows are processed using only built-in Spark functions.
"""

from __future__ import annotations

import json
import math
from collections.abc import Iterator, Sequence

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    explode,
    from_json,
    lit,
    monotonically_increasing_id,
    sequence,
    shiftright,
    xxhash64,
)

from tallyport.functions.names import quoted_col
from tallyport.llm.frames import pack_row, unpack_row
from tallyport.session import checkpoint

# Limit the ring size because it is collected to the driver and broadcast.
MAX_RING_NODES = 1_000_000

# monotonically_increasing_id() stores the per-partition row number in this many low bits, below the partition id.
_PARTITION_SHIFT = 33


def assign_shards(
    df: DataFrame,
    shards: int,
    key_col: str = "doc_id",
    virtual_nodes: int = 256,
    slack: float = 0.0,
) -> DataFrame:
    """Add a zero-based ``shard`` column and a ``slot`` column that numbers each shard's rows consecutively from 0.

    No shard gets more than ``1 + slack`` times the mean row count, rounded up. With zero slack, shard sizes differ
    by at most one. More slack means fewer rows overflow, so fewer are reassigned when shards or rows are added.

    Null is treated as a regular key. Rows with equal keys, including duplicate rows, each get their own slot and
    overflow as usual; they are distributed across tasks and their relative order is unspecified. With unique keys,
    the result depends only on the keys. All other columns, including text, are passed through unchanged. Empty
    input produces empty output.
    """
    if (
        shards < 1
        or virtual_nodes < 1
        or shards * virtual_nodes > MAX_RING_NODES
        or slack < 0
    ):
        raise ValueError(
            f"A ring needs 1 to {MAX_RING_NODES} nodes and a slack of 0 or more."
        )
    spark = df.sparkSession
    ring = build_hash_ring(spark, shards, virtual_nodes)

    hashed_df = pack_row(
        df, point=xxhash64(quoted_col(key_col)), arrival=monotonically_increasing_id()
    )
    sorted_df = hashed_df.repartitionByRange("point", "arrival").sortWithinPartitions(
        "point", "arrival"
    )
    # Checkpoint the generated row ids ("turn") so counting and assignment agree even after an executor failure.
    indexed_df = _with_arcs(
        checkpoint(
            sorted_df.select(
                "row", "point", monotonically_increasing_id().alias("turn")
            )
        ),
        ring,
    )

    # There is one run of consecutive row ids per arc, plus one for each partition boundary.
    runs_df = indexed_df.groupBy("arc", shiftright("turn", _PARTITION_SHIFT)).agg(
        F.min("turn").alias("first_turn"), count("*").alias("size")
    )
    runs = sorted(runs_df.select("first_turn", "size", "arc").collect())
    allocations = _allocate_slots_clockwise(
        runs, ring, _shard_capacities(sum(run.size for run in runs), shards, slack)
    )
    plan_df = _create_literal_table(
        spark,
        list(allocations),
        ["from_arc", "first_turn", "last_turn", "shard", "first_slot"],
    )

    join_cond = (col("arc") == col("from_arc")) & col("turn").between(
        col("first_turn"), col("last_turn")
    )
    slot = col("first_slot") + col("turn") - col("first_turn")
    return unpack_row(
        indexed_df.join(broadcast(plan_df), join_cond),
        col("shard").cast("int"),
        slot.alias("slot"),
    )


def write_shards(sharded_df: DataFrame, output_dir: str) -> None:
    """Write the result of ``assign_shards`` to a new Parquet table partitioned by shard.

    Large shards are written by multiple tasks. Each file holds a sorted range of slots.
    """
    sorted_df = sharded_df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(output_dir)


def build_hash_ring(spark: SparkSession, shards: int, virtual_nodes: int) -> list[Row]:
    """Return each virtual node's ``(point, shard)`` in ring order. A shard's points do not depend on other shards."""
    nodes_df = spark.range(shards).select(
        "id", explode(sequence(lit(1), lit(virtual_nodes))).alias("replica")
    )
    return sorted(
        nodes_df.select(
            xxhash64("id", "replica").alias("point"), col("id").alias("shard")
        ).collect()
    )


def _with_arcs(df: DataFrame, ring: Sequence[Row]) -> DataFrame:
    """Add ``arc``, the index of the first node at or after ``point``, or ``len(ring)`` if there is none."""
    ends = [*(node.point for node in ring), 2**63 - 1]
    starts = [-(2**63), *(node.point + 1 for node in ring)]
    arcs_df = _create_literal_table(
        df.sparkSession,
        list(zip(range(len(ends)), starts, ends)),
        ["arc", "start", "end"],
    )

    # Bin the ring into equal-width sectors, about one per node, to turn the range join into a hash join.
    shift = 64 - len(ring).bit_length()
    sectors_df = arcs_df.withColumn(
        "sector",
        explode(sequence(shiftright("start", shift), shiftright("end", shift))),
    )
    join_cond = (shiftright("point", shift) == col("sector")) & col("point").between(
        col("start"), col("end")
    )
    return df.join(broadcast(sectors_df), join_cond).drop("sector", "start", "end")


def _shard_capacities(num_rows: int, shards: int, slack: float) -> list[int]:
    if slack:
        return [math.ceil((1 + slack) * num_rows / shards)] * shards
    return [num_rows // shards + (shard < num_rows % shards) for shard in range(shards)]


def _allocate_slots_clockwise(
    runs: Sequence[Row], ring: Sequence[Row], capacities: Sequence[int]
) -> Iterator[tuple]:
    """Assign each run to shards clockwise, yielding ``(arc, first row id, last row id, shard, first slot)``."""
    loads = [0] * len(capacities)
    for row_id, remaining, arc in runs:
        node_index = arc
        while remaining:
            shard = ring[node_index % len(ring)].shard
            if allocated := min(remaining, capacities[shard] - loads[shard]):
                yield arc, row_id, row_id + allocated - 1, shard, loads[shard]
                loads[shard] += allocated
                row_id = row_id + allocated
                remaining = remaining - allocated
            node_index += 1


def _create_literal_table(
    spark: SparkSession, rows: Sequence[Sequence[int]], columns: Sequence[str]
) -> DataFrame:
    """Create a DataFrame of integers from a single JSON literal, so no Python worker is needed to deserialise it."""
    values = explode(from_json(lit(json.dumps(rows)), "array<array<long>>")).alias(
        "values"
    )
    df = spark.range(1, numPartitions=1).select(values)
    return checkpoint(
        df.select(*(col("values")[i].alias(name) for i, name in enumerate(columns)))
    )
