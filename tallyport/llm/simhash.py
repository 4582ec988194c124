"""Near-duplicate detection using SimHash fingerprints (Charikar, STOC 2002) and vantage-point trees.

Fingerprints are deduplicated, then partitioned into shards by a top-level tree fitted on a small sample. Each one
is also replicated to the other shards that its search radius overlaps. Every shard indexes its resident fingerprints
in a local tree and queries it with both residents and replicas. The sample affects only load balancing: every pair
within the distance threshold is found.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import repeat
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, expr, to_json, xxhash64
from xxhash import xxh64_intdigest

from tallyport.functions.names import quoted_col
from tallyport.llm.batches import (
    HASH_MULTIPLIER,
    sizes_to_offsets,
    apply_text_udf,
    expand_ranges,
)
from tallyport.llm.frames import pack_row, unpack_row
from tallyport.llm.groups import union_edges, with_component_ids
from tallyport.llm.words import WHITE_SPACE, split_words
from tallyport.scaling.joins import Lookup
from tallyport.scaling.ordered import top_n_per_group
from tallyport.session import checkpoint, checkpoint_with_metrics, get_max_rows_per_task

# Sample size per shard and maximum depth of the top-level tree. Together they cap the sample at 32 MB.
_SAMPLE_PER_SHARD = 16
_MAX_TOP_DEPTH = 18

_LEAF_SIZE = 16
_QUERY_BATCH_SIZE = 512


def fingerprint(text: Column, shingle_words: int = 3) -> Column:
    """Compute the 64-bit SimHash of a text as a signed integer.

    Words are split on whitespace and ASCII letters are lowercased. A bit is set if it is set in the XXH64 (seed 42)
    of more than half the shingles, counting duplicates. A text with fewer than ``shingle_words`` words is a single
    shingle, and a text with no words hashes to 0.
    """

    def compute_simhash(texts: pa.Array) -> pa.Array:
        words = split_words(texts, WHITE_SPACE)
        text_indices, starts, ends = words.windows(shingle_words)
        hashes = np.fromiter(
            map(xxh64_intdigest, words.phrases(starts, ends), repeat(42)), "<u8"
        )
        return pa.array(
            _majority_bits(hashes, np.bincount(text_indices, minlength=len(texts)))
        )

    return apply_text_udf(compute_simhash, "long", text)


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return each document's ``doc_id``, ``fingerprint`` and ``component_id`` (its connected component's minimum id).

    Documents are linked if their fingerprints differ in at most ``max_distance`` bits. Null and empty texts have
    fingerprint 0 and are linked like any other; long texts are not truncated. Duplicate rows are preserved. Rows
    with a null id still link other rows, and ``component_id`` is null if every id in the group is null.
    Other columns are ignored, and empty input returns no rows.
    """
    groups = _assign_groups(docs, shingle_words, max_distance, doc_id, text)
    return groups.selectExpr("doc_id", "node as fingerprint", "component_id")


def drop_near_duplicates(
    docs: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    shingle_words: int = 3,
    max_distance: int = 2,
) -> DataFrame:
    """Keep exactly one row, the one with the minimum id, per group from ``find_near_duplicate_groups``.

    Rows that share an id are each grouped by their own text. Ties on the minimum id are broken by row values, and
    a row with a null id is kept only if every id in its group is null. Null and empty texts form one group.
    """
    groups = _assign_groups(docs, shingle_words, max_distance, doc_id, text)
    is_min_id = col("doc_id").eqNullSafe(col("component_id"))
    id_stats = groups.groupBy("doc_id").agg(
        bool_or(is_min_id).alias("stays"), count("*").alias("copies")
    )
    flagged_ids = Lookup(
        id_stats.filter("not stays or copies > 1").drop("copies"), ["doc_id"]
    )
    annotated = flagged_ids.attach(
        pack_row(docs, doc_id=quoted_col(doc_id)), how="left"
    )
    deduplicated = annotated.filter("stays is null").select("row")
    if flagged_ids.facts.filter("stays").count():
        # A duplicate id does not identify a single row, so recompute the fingerprints of those few rows.
        join_keys = ["doc_id", "node"]
        representatives = Lookup(
            flagged_ids.matching(groups.filter(is_min_id))
            .select(*join_keys, "component")
            .distinct(),
            join_keys,
        )
        candidates = representatives.attach(
            annotated.filter("stays").withColumn(
                "node", fingerprint(col("row")[text], shingle_words)
            )
        )
        deduplicated = deduplicated.union(
            top_n_per_group(candidates, ["component"], [to_json("row")], 1).select(
                "row"
            )
        )
    return unpack_row(deduplicated)


class VantageTree(NamedTuple):
    """A vantage-point tree over fingerprints (Yianilos, SODA 1993): a complete binary tree in 1-based heap order.

    A node's left subtree holds the points within ``radius`` of its ``vantage`` point; the right holds the rest.
    """

    vantage: np.ndarray
    radius: np.ndarray

    @classmethod
    def fit(cls, points: np.ndarray, depth: int) -> VantageTree:
        """Build the tree level by level, splitting each node at the median distance from a pseudo-random member."""
        tree = cls(np.zeros(2**depth, np.uint64), np.zeros(2**depth, np.int64))
        points, nodes = points[np.argsort(points * HASH_MULTIPLIER)], np.ones(
            len(points), np.int64
        )
        for _ in range(depth):
            active_nodes, first_indices, sizes = np.unique(
                nodes, return_index=True, return_counts=True
            )
            tree.vantage[active_nodes] = points[first_indices]
            distances = np.bitwise_count(points ^ tree.vantage[nodes])
            tree.radius[active_nodes] = distances[np.lexsort((distances, nodes))][
                sizes_to_offsets(sizes)[:-1] + (sizes - 1) // 2
            ]
            # Many points tie at the median. Assign them to whichever side gives the more balanced split.
            imbalance = np.bincount(
                nodes, np.sign(tree.radius[nodes] - distances), len(tree.radius)
            )
            tree.radius[imbalance > 0] -= 1
            # Drop used vantage points, since reusing them at deeper levels adds no information.
            points = np.delete(points, first_indices)
            nodes = np.delete(
                2 * nodes + (distances > tree.radius[nodes]), first_indices
            )
        return tree

    def leaves(self, queries: np.ndarray, reach: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the ``(query index, leaf)`` pairs where the leaf may contain a point within ``reach`` of the query.

        By the triangle inequality, such a point's distance to a vantage point is within ``reach`` of the query's.
        """
        query_indices = np.arange(len(queries))
        nodes = np.ones(len(queries), np.int64)
        for _ in range(len(self.vantage).bit_length() - 1):
            margins = (
                np.bitwise_count(queries[query_indices] ^ self.vantage[nodes])
                - self.radius[nodes]
            )
            search_left = margins <= reach
            search_right = margins > -reach
            query_indices = np.concatenate(
                [query_indices[search_left], query_indices[search_right]]
            )
            nodes = np.concatenate(
                [2 * nodes[search_left], 2 * nodes[search_right] + 1]
            )
        return query_indices, nodes - len(self.vantage)

    def home(self, points: np.ndarray) -> np.ndarray:
        """Return the leaf that each point belongs to."""
        query_indices, leaves = self.leaves(points, 0)
        return leaves[np.argsort(query_indices)]


def _assign_groups(
    docs: DataFrame, shingle_words: int, max_distance: int, doc_id: str, text: str
) -> DataFrame:
    """Return each row's ``doc_id``, fingerprint (``node``), and its group's unique ``component`` key and minimum id."""
    fingerprint_col = fingerprint(quoted_col(text), shingle_words)
    fingerprints = checkpoint(
        docs.select(quoted_col(doc_id).alias("doc_id"), fingerprint_col.alias("node"))
    )
    distinct = fingerprints.groupBy("node").agg(
        F.min("doc_id").alias("least_id"), count("*").alias("copies")
    )
    nodes, (num_nodes,) = checkpoint_with_metrics(distinct, count("*"))
    components = with_component_ids(
        nodes, _spanning_edges(nodes.select("node"), num_nodes, max_distance)
    )
    labelled = Lookup(
        components.select("node", "component", "component_id"), ["node"]
    ).attach(fingerprints, how="left")
    return labelled.selectExpr(
        "doc_id",
        "node",
        "coalesce(component, node) as component",
        "coalesce(component_id, doc_id) as component_id",
    )


def _majority_bits(hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Return the bits set in more than half of each consecutive group of hashes, with group sizes in ``counts``."""
    # Count eight bits at a time, one per byte lane. Blocks hold at most 255 hashes so that no lane overflows.
    group_indices, block_indices = expand_ranges(
        np.zeros_like(counts), -(-counts // 255)
    )
    starts = sizes_to_offsets(counts)[group_indices] + 255 * block_indices
    block_bit_counts = np.zeros((len(starts) + 1, 64), np.int64)
    for bit in range(8):
        lanes = hashes >> np.uint64(bit) & np.uint64(0x0101010101010101)
        block_bit_counts[1:, bit::8] = (
            np.add.reduceat(lanes, starts).view(np.uint8).reshape(-1, 8)
        )
    bit_counts = np.diff(
        block_bit_counts.cumsum(axis=0)[
            np.searchsorted(group_indices, np.arange(len(counts) + 1))
        ],
        axis=0,
    )
    return (
        np.packbits(2 * bit_counts > counts[:, None], axis=1, bitorder="little")
        .view("<i8")
        .ravel()
    )


def _spanning_edges(nodes: DataFrame, num_nodes: int, max_distance: int) -> DataFrame:
    """Return edges that yield the same connected components as all pairs within ``max_distance``."""
    # Each level of the top-level tree adds replication, so shard size grows along with shard count.
    max_rows_per_task = get_max_rows_per_task(nodes.sparkSession)
    depth = min(
        _tree_depth(num_nodes, min(8 * math.isqrt(num_nodes) + 1, max_rows_per_task)),
        _MAX_TOP_DEPTH,
    )
    sample = (
        nodes.orderBy(xxhash64("node")).limit(_SAMPLE_PER_SHARD * 2**depth).toArrow()
    )
    sample_points = sample["node"].to_numpy().view(np.uint64)
    top_tree = VantageTree.fit(sample_points, depth)

    def route_to_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for offset in range(0, len(batch), _QUERY_BATCH_SIZE):
                points = batch["node"][offset : offset + _QUERY_BATCH_SIZE].to_numpy()
                query_indices, shards = top_tree.leaves(
                    points.view(np.uint64), max_distance
                )
                home_shards = top_tree.home(points.view(np.uint64))[query_indices]
                # Each point of a matching pair overlaps the other's shard, so replicating in one direction is enough.
                assignments = pa.record_batch(
                    {
                        "shard": shards,
                        "node": points[query_indices],
                        "resident": shards == home_shards,
                    }
                )
                yield assignments.filter(pa.array(shards >= home_shards))

    def search_shard(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by("node")
        points = shard["node"].to_numpy()
        resident_indices = np.flatnonzero(shard["resident"].to_numpy())
        roots = _link_to_indexed_points(
            points.view(np.uint64), resident_indices, max_distance
        )
        has_parent = roots != np.arange(len(points))
        return pa.table(
            {"source": points[has_parent], "target": points[roots[has_parent]]}
        )

    # Salt shards that have too many replicas for one task. Every sub-partition gets all of the shard's residents.
    probe_points = sample_points[:_QUERY_BATCH_SIZE]
    avg_fanout = len(top_tree.leaves(probe_points, max_distance)[1]) / max(
        len(probe_points), 1
    )
    num_salts = max(
        1, math.ceil(num_nodes * (avg_fanout - 1) / 2**depth / max_rows_per_task)
    )
    salt = expr(
        f"explode(if(resident, sequence(0L, {num_salts - 1}), array(pmod(xxhash64(node), {num_salts}))))"
    )
    routed = nodes.mapInArrow(
        route_to_shards, "shard long, node long, resident boolean"
    ).withColumn("part", salt)
    return routed.groupBy("shard", "part").applyInArrow(
        search_shard, "source long, target long"
    )


def _link_to_indexed_points(
    points: np.ndarray, resident_indices: np.ndarray, max_distance: int
) -> np.ndarray:
    tree = VantageTree.fit(
        points[resident_indices], _tree_depth(len(resident_indices), _LEAF_SIZE)
    )
    home_leaves = tree.home(points[resident_indices])
    indices_by_leaf = resident_indices[np.argsort(home_leaves)]
    leaf_sizes = np.bincount(home_leaves, minlength=len(tree.vantage))
    leaf_offsets = sizes_to_offsets(leaf_sizes)
    roots = np.arange(len(points))
    for offset in range(0, len(points), _QUERY_BATCH_SIZE):
        query_indices, leaves = tree.leaves(
            points[offset : offset + _QUERY_BATCH_SIZE], max_distance
        )
        pair_indices, positions = expand_ranges(
            leaf_offsets[leaves], leaf_sizes[leaves]
        )
        left = offset + query_indices[pair_indices]
        right = indices_by_leaf[positions]
        is_match = np.bitwise_count(points[left] ^ points[right]) <= max_distance
        union_edges(roots, left[is_match], right[is_match])
    return roots


def _tree_depth(num_points: int, leaf_size: int) -> int:
    return (max(num_points - 1, 0) // leaf_size).bit_length()
