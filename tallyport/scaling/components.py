"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    min_by,
    when,
    xxhash64,
)

from tallyport.scaling.joins import Lookup
from tallyport.session import checkpoint_with_metrics


def connected_components(edges: DataFrame) -> DataFrame:
    """Find the connected components of an undirected graph, given as ``source`` and ``target`` columns.

    Returns ``node`` and ``component``, which is an arbitrary node of the same component. Nodes with
    only self-loops are omitted.

    Each iteration maps every node to the minimum of itself and its neighbours, until no edges remain. The first
    iteration orders nodes by value, which immediately contracts cliques and stars centred on their minimum node.
    Later iterations order them by a reseeded hash. This shrinks any graph by a constant factor, so even a long
    chain takes a logarithmic number of iterations, and adjacency lists are never materialised.
    """
    edges, edge_count = _deduplicate_edges(edges)
    contractions: list[Lookup] = []
    while edge_count:
        leader_lookup = Lookup(_choose_leaders(edges, step=len(contractions)), ["node"])
        for endpoint in ("source", "target"):
            edges = leader_lookup.attach(edges.withColumnRenamed(endpoint, "node"))
            edges = edges.drop("node").withColumnRenamed("leader", endpoint)
        edges, edge_count = _deduplicate_edges(edges)
        contractions.append(leader_lookup)

    labels = (contractions.pop().facts if contractions else edges).toDF(
        "node", "component"
    )
    for leader_lookup in reversed(contractions):
        component_lookup = Lookup(
            labels.withColumnRenamed("node", "leader"), ["leader"]
        )
        labels = component_lookup.attach(leader_lookup.facts, how="left").select(
            "node", coalesce("component", "leader").alias("component")
        )
    return labels


def _deduplicate_edges(edges: DataFrame) -> tuple[DataFrame, int]:
    canonical_edges = edges.filter("source != target").select(
        least("source", "target").alias("source"),
        greatest("source", "target").alias("target"),
    )
    distinct_edges, (edge_count,) = checkpoint_with_metrics(
        canonical_edges.distinct(), count("*")
    )
    return distinct_edges, edge_count


def _choose_leaders(edges: DataFrame, step: int) -> DataFrame:
    sort_keys = {
        name: xxhash64(lit(step), name) if step else col(name)
        for name in ("source", "target", "leader")
    }
    min_node = when(
        sort_keys["source"] <= sort_keys["target"], col("source")
    ).otherwise(col("target"))
    candidates = edges.select(
        explode(array("source", "target")).alias("node"), min_node.alias("leader")
    )
    return candidates.groupBy("node").agg(
        min_by("leader", sort_keys["leader"]).alias("leader")
    )
