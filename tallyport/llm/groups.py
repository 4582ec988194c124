"""Group near-duplicates into connected components without materialising every matching pair."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count

from tallyport.scaling.components import connected_components
from tallyport.scaling.joins import Lookup
from tallyport.session import checkpoint


def union_edges(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Merge edges into a union-find forest in place, where ``roots[i]`` is the minimum index connected to ``i``.

    A task emits only this forest: one edge per node, regardless of how many pairs it found.
    """
    while (disjoint := roots[left] != roots[right]).any():
        left = roots[left[disjoint]]
        right = roots[right[disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while ((grandparents := roots[roots]) != roots).any():
            roots[:] = grandparents


def with_component_ids(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Keep nodes that have an edge or duplicates, and add ``component_id``, the minimum id in their component.

    Each row of ``nodes`` represents ``copies`` identical inputs, with a unique ``node`` and their ``least_id``.
    Ids may not be unique, so ``component`` is also added: a representative node that uniquely identifies the group.
    """
    labelled = nodes.join(connected_components(edges), "node", "left").filter(
        "component is not null or copies > 1"
    )
    labelled = checkpoint(
        labelled.withColumn("component", coalesce("component", "node"))
    )
    component_stats = labelled.groupBy("component").agg(
        F.min("least_id").alias("component_id"), count("*").alias("nodes")
    )
    return Lookup(component_stats, ["component"], weight="nodes").attach(
        labelled, ["component_id"]
    )
