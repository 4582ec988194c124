"""Find near-duplicate vectors with an exact range join in a metric space.

A cosine similarity threshold is equivalent to a Euclidean distance between unit vectors. Pivots partition the
space into Voronoi cells. Each vector is assigned to the cell of its nearest pivot (its home cell) and probes
every other cell that the triangle inequality cannot rule out. Each cell independently joins its members with
each other and with the vectors that probe it.

Identical vectors are deduplicated first, and skewed cells are split across tasks as tiles of bounded size.
Each tile emits link counts and a spanning forest instead of the matching pairs.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    col,
    count,
    exists,
    expr,
    forall,
    isnotnull,
    least,
    lit,
    monotonically_increasing_id,
    posexplode,
    sha2,
    size,
    struct,
    to_json,
    unhex,
    when,
)

from tallyport.functions.names import quoted_col
from tallyport.llm.groups import union_edges, with_component_ids
from tallyport.scaling.joins import Lookup
from tallyport.session import checkpoint

# Well above the floating-point error of any distance, so rounding never excludes a candidate cell.
_TOLERANCE = 1e-6

# Approximate limits on the vector components per side of a tile and the cosine similarities computed per batch.
_BLOCK_COMPONENTS = 2**21
_COSINE_BATCH_SIZE = 2**20

_VECTOR_SPACE_KEY = ["label", "dimensions"]
_CELL_KEY = [*_VECTOR_SPACE_KEY, "cell"]


def find_near_duplicate_vectors(
    vectors: DataFrame,
    min_cosine: float = 0.98,
    vec_id: str = "vec_id",
    embedding: str = "embedding",
    label: str | None = "label",
    cell_size: int = 512,
    max_pivots: int = 4096,
) -> DataFrame:
    """Link vectors with the same label whose double-precision cosine similarity is at least ``min_cosine``.

    Returns one row per vector: ``vec_id``, ``n_links`` (the number of other rows linked directly),
    ``component_id`` (the minimum id in its connected component) and ``kept`` (whether that id is its own).
    If ``label`` is None, all vectors are compared.

    Each label gets one pivot per ``cell_size`` vectors, drawn from a shared sample of at most ``max_pivots``.
    The sample affects performance only, not the result.

    A row is kept with no links if its id or label is null, or its vector is null, empty, zero or contains a null
    or non-finite component. Vectors of different dimensions are never linked. Duplicate rows are linked to each
    other and get identical results. Other columns are ignored, and empty input returns no rows.
    """
    if not -1 <= min_cosine <= 1:
        raise ValueError("min_cosine must lie between -1 and 1.")
    input_df = vectors.select(
        quoted_col(vec_id).alias("vec_id"),
        (quoted_col(label) if label else lit(0)).alias("label"),
        quoted_col(embedding).alias("vector"),
    )
    content_hash = unhex(sha2(to_json(struct("label", "vector")), 256))
    is_valid = (
        isnotnull("vec_id") & isnotnull("label") & _is_finite_nonzero(col("vector"))
    )

    by_content = input_df.filter(is_valid).groupBy(
        content_hash.alias("content"), "label", "vector"
    )
    points = by_content.agg(
        F.min("vec_id").alias("least_id"), count("*").alias("copies")
    )
    points = checkpoint(
        points.withColumns(
            {"node": monotonically_increasing_id(), "dimensions": size("vector")}
        )
    )

    def join_tile(tile: pa.Table) -> pa.Table:
        return _join_tile(tile, min_cosine)

    tiles = _assign_tiles(
        _with_cells(points, math.sqrt(2 - 2 * min_cosine), cell_size, max_pivots),
        cell_size,
    )
    edges = checkpoint(
        tiles.groupBy(*_CELL_KEY, "low", "high").applyInArrow(
            join_tile, "node long, root long, links long"
        )
    )

    components = with_component_ids(
        points.select("node", "content", "least_id", "copies"),
        edges.selectExpr("node as source", "root as target"),
    )
    link_stats = components.join(
        edges.groupBy("node").agg(F.sum("links").alias("links")), "node", "left"
    ).selectExpr(
        "content", "component_id", "coalesce(links, 0) + copies - 1 as n_links"
    )
    vector_hashes = input_df.select(
        "vec_id", when(is_valid, content_hash).alias("content")
    )
    return (
        Lookup(link_stats, ["content"])
        .attach(vector_hashes, how="left")
        .selectExpr(
            "vec_id",
            "coalesce(n_links, 0) as n_links",
            "coalesce(component_id, vec_id) as component_id",
            "coalesce(component_id = vec_id, true) as kept",
        )
    )


def _is_finite_nonzero(vector: Column) -> Column:
    is_finite = forall(
        vector, lambda value: value.isNotNull() & (F.abs(value) < math.inf)
    )
    return is_finite & exists(vector, lambda value: value != 0)


def _with_cells(
    points: DataFrame, radius: float, cell_size: int, max_pivots: int
) -> DataFrame:
    """Add ``cells``: each vector's home cell followed by the cells it probes."""
    space_sizes = Lookup(
        points.groupBy(*_VECTOR_SPACE_KEY).agg(count("*").alias("population")),
        _VECTOR_SPACE_KEY,
        weight="population",
    )
    target_pivots = (
        space_sizes.facts.agg(F.sum(ceil(col("population") / cell_size))).first()[0]
        or 0
    )
    sample = (
        points.orderBy("content")
        .limit(min(target_pivots, max_pivots))
        .select("vector")
        .toArrow()["vector"]
    )
    pivots_by_dim = {
        unit_vectors.shape[1]: _prune_close_pivots(unit_vectors, radius)
        for _, unit_vectors in _unit_vectors_by_dimension(sample.combine_chunks())
    }

    def assign_cells(vectors: pa.Array, pivot_counts: pa.Array) -> pa.Array:
        cells = [[0]] * len(vectors)
        counts = pivot_counts.to_numpy()
        for rows, unit_vectors in _unit_vectors_by_dimension(vectors):
            if (pivots := pivots_by_dim.get(unit_vectors.shape[1])) is not None:
                for batch in np.array_split(
                    np.arange(len(rows)),
                    -(-len(rows) * len(pivots) // _COSINE_BATCH_SIZE),
                ):
                    for row, candidates in zip(
                        rows[batch],
                        _find_candidate_cells(
                            unit_vectors[batch], pivots, counts[rows[batch]], radius
                        ),
                    ):
                        cells[row] = candidates
        return pa.array(cells, pa.list_(pa.int32()))

    pivot_count = least(ceil(col("population") / cell_size), lit(max_pivots))
    cells = arrow_udf(assign_cells, "array<int>")("vector", pivot_count).alias("cells")
    return checkpoint(
        space_sizes.attach(points).select(
            *_VECTOR_SPACE_KEY, "node", "vector", "copies", cells
        )
    )


def _prune_close_pivots(candidates: np.ndarray, radius: float) -> np.ndarray:
    """Drop pivots close to an earlier one, since they would split a cluster of near-duplicates."""
    keep_mask = np.ones(len(candidates), bool)
    for i, candidate in enumerate(candidates):
        if keep_mask[i]:
            keep_mask[i + 1 :] &= (
                _cosine_to_euclidean(candidates[i + 1 :] @ candidate)
                > 2 * radius + 1e3 * _TOLERANCE
            )
    return candidates[keep_mask]


def _find_candidate_cells(
    unit_vectors: np.ndarray,
    pivots: np.ndarray,
    pivot_counts: np.ndarray,
    radius: float,
) -> list[list[int]]:
    """Return each vector's home cell among the first ``pivot_counts`` pivots, followed by the cells to probe.

    Let x and y be within ``radius`` of each other, with nearest pivots p and q. By the triangle inequality, the
    margins d(x, q) - d(x, p) and d(y, p) - d(y, q) sum to at most twice the radius, so one is at most the radius,
    and that vector probes the other's cell. Likewise, one of the two is within half the radius of the hyperplane
    bisecting p and q, and its margin then meets the first bound too. In high dimensions this prunes far more cells.
    """
    cosines = unit_vectors @ pivots.T
    distances = np.where(
        np.arange(len(pivots)) < pivot_counts[:, None],
        _cosine_to_euclidean(cosines),
        np.inf,
    )
    home_cells = distances.argmin(axis=1)
    rows, cells = np.nonzero(
        distances - distances.min(axis=1, keepdims=True) <= radius + _TOLERANCE
    )

    pivot_distances = _cosine_to_euclidean(pivots[home_cells] @ pivots.T)[rows, cells]
    near_plane = (
        cosines[rows, home_cells[rows]] - cosines[rows, cells]
        <= pivot_distances * radius / 2 + _TOLERANCE
    )
    probe_mask = near_plane & (cells != home_cells[rows])
    probe_cells = np.split(
        cells[probe_mask],
        np.searchsorted(rows[probe_mask], np.arange(1, len(unit_vectors))),
    )
    return [
        [home_cell, *probes.tolist()]
        for home_cell, probes in zip(home_cells.tolist(), probe_cells)
    ]


def _assign_tiles(points: DataFrame, cell_size: int) -> DataFrame:
    """Hash each cell's members, then its probes, into blocks and replicate each block to its ``(low, high)`` tiles.

    A tile pairs a member block with itself or a later block. More blocks mean more replication, so a typical cell
    has one member block, and a skewed cell gets more than eight only if they would be too large for a task.
    """
    assignments = points.select(
        "*", posexplode("cells").alias("stop", "cell")
    ).withColumn("resident", col("stop") == 0)
    block_size = f"least(greatest(count(*) / 8, {3 * cell_size}), {_BLOCK_COMPONENTS} / dimensions)"
    block_counts = assignments.groupBy(*_CELL_KEY).agg(
        expr(f"ceil(count_if(resident) / {block_size}) as own_blocks"),
        expr(f"ceil(count_if(not resident) / {block_size}) as guest_blocks"),
    )
    with_block_counts = Lookup(block_counts.filter("own_blocks > 0"), _CELL_KEY).attach(
        assignments
    )
    block_expr = "if(resident, pmod(xxhash64(node), own_blocks), own_blocks + pmod(xxhash64(node), guest_blocks))"
    partner_expr = (
        "explode(sequence(0, own_blocks - 1 + if(resident, guest_blocks, 0)))"
    )
    columns = [*_CELL_KEY, "node", "vector", "copies", "cells"]
    paired = with_block_counts.selectExpr(
        *columns, f"{block_expr} as block", f"{partner_expr} as partner"
    )
    return paired.selectExpr(
        *columns,
        "block",
        "least(block, partner) as low",
        "greatest(block, partner) as high",
    )


def _join_tile(tile: pa.Table, min_cosine: float) -> pa.Table:
    tile = tile.sort_by("node")
    cell, low, high = (tile[name][0].as_py() for name in ("cell", "low", "high"))
    nodes, copies, blocks = (
        tile[name].to_numpy() for name in ("node", "copies", "block")
    )
    matrix = _scaled_matrix(tile["vector"].combine_chunks())
    norms = np.linalg.norm(matrix, axis=1)
    left_rows = np.flatnonzero(blocks == low)
    right_rows = np.flatnonzero(blocks == high)
    right_matrix = matrix[right_rows].T
    right_home_cells = pc.list_element(tile["cells"], 0).to_numpy()[right_rows]

    link_counts = np.zeros(len(nodes), np.int64)
    roots = np.arange(len(nodes))
    batch_size = max(1, _COSINE_BATCH_SIZE // max(len(right_rows), cell + 1))
    for start in range(0, len(left_rows), batch_size):
        rows = left_rows[start : start + batch_size]
        linked = (
            matrix[rows] @ right_matrix / np.outer(norms[rows], norms[right_rows])
            >= min_cosine
        )
        if low == high:
            linked &= rows[:, None] < right_rows
        else:
            # Vectors that probe each other's cells are compared twice. Count the link in the lower-numbered cell only.
            linked &= ~_earlier_probe_mask(tile["cells"].take(rows), cell)[
                :, np.minimum(right_home_cells, cell)
            ]
        rows = rows[linked.any(axis=1)]
        linked = linked[linked.any(axis=1)]
        link_counts[rows] += linked @ copies[right_rows]
        link_counts[right_rows] += np.einsum("i,ij->j", copies[rows], linked)
        # Skip pairs that are already connected: near-duplicates are densely linked, but few links merge components.
        left, right = np.nonzero(linked & (roots[rows, None] != roots[right_rows]))
        union_edges(roots, rows[left], right_rows[right])
    return pa.table({"node": nodes, "root": nodes[roots], "links": link_counts}).filter(
        link_counts > 0
    )


def _earlier_probe_mask(cells: pa.ChunkedArray, cell: int) -> np.ndarray:
    """Return a mask of the cells before ``cell`` that each vector probes, plus a trailing all-false column."""
    rows = pc.list_parent_indices(cells).to_numpy()
    cell_ids = pc.list_flatten(cells).to_numpy()
    mask = np.zeros((len(cells), cell + 1), bool)
    mask[rows[cell_ids < cell], cell_ids[cell_ids < cell]] = True
    return mask


def _unit_vectors_by_dimension(
    vectors: pa.Array,
) -> list[tuple[np.ndarray, np.ndarray]]:
    """Group vectors by dimension and return each group's row indices and L2-normalised matrix."""
    dimensions = pc.list_value_length(vectors).to_numpy()
    groups = []
    for dimension in np.unique(dimensions):
        rows = np.flatnonzero(dimensions == dimension)
        matrix = _scaled_matrix(vectors.take(rows))
        groups.append((rows, matrix / np.linalg.norm(matrix, axis=1, keepdims=True)))
    return groups


def _scaled_matrix(vectors: pa.Array) -> np.ndarray:
    """Return vectors as float64 rows, each scaled losslessly by a power of two so that squares cannot overflow."""
    matrix = vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def _cosine_to_euclidean(cosines: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(2 - 2 * cosines, 0))
