"""Helpers for building small test corpora. All text is synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession

from tests.support import create_df

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n\x0b\x0c",
    "x",
    "Two words",
    "a\x00b \x00",
    "ÀÉ İß Σς",
    "日本語 😀   ﻿!",
]


def generate_text(seed: int, num_words: int) -> str:
    rng = random.Random(seed)
    syllables = [
        "ka",
        "to",
        "mi",
        "re",
        "su",
        "na",
        "lo",
        "pé",
        "di",
        "gu",
        "the",
        "an",
        "or",
        "vi",
        "ß",
        "el",
    ]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def create_documents_df(
    spark: SparkSession, rows: Iterable[Sequence], partitions: int = 3
) -> DataFrame:
    return create_df(spark, rows, "doc_id bigint, text string").repartition(partitions)


def with_extra_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add a literal column for each name, using the name as its value."""
    return df.selectExpr("*", *(f"'{name}' as `{name}`" for name in names))


def min_reachable_nodes(adjacency: Sequence[Sequence[bool]]) -> list[int]:
    """Return the smallest reachable node index for each node in an adjacency matrix."""
    component_ids: dict[int, int] = {}
    for start in range(len(adjacency)):
        stack = [start]
        while stack:
            if (node := stack.pop()) not in component_ids:
                component_ids[node] = start
                stack += [
                    neighbor
                    for neighbor, has_edge in enumerate(adjacency[node])
                    if has_edge
                ]
    return [component_ids[node] for node in range(len(adjacency))]
