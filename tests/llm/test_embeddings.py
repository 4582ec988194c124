import math

import numpy as np
import pytest

from tallyport.llm.embeddings import find_near_duplicate_vectors
from tests.llm.support import min_reachable_nodes, with_extra_columns
from tests.support import assert_rows_equal, create_df

SCHEMA = "vec_id bigint, embedding array<double>, label int"


@pytest.mark.parametrize(
    "dimensions, min_cosine, cell_size", [(4, 0.98, 8), (6, 0.9, 16), (32, 0.98, 512)]
)
def test_neighbor_counts_and_groups_match_brute_force(
    spark, dimensions, min_cosine, cell_size
):
    rng = np.random.default_rng(dimensions)
    base_vectors = rng.normal(size=(400, dimensions))
    dense_cluster = base_vectors[0] + 0.12 * rng.normal(size=(150, dimensions))
    vectors = rng.permutation(
        np.concatenate(
            [base_vectors, dense_cluster, base_vectors[:30], 3 * base_vectors[20:40]]
        )
    )
    labels = rng.integers(0, 2, len(vectors))

    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = (unit_vectors @ unit_vectors.T >= min_cosine) & (
        labels[:, None] == labels
    )
    component_ids = min_reachable_nodes(adjacency.tolist())
    expected = [
        (key, int(adjacency[key].sum()) - 1, group, key == group)
        for key, group in enumerate(component_ids)
    ]

    df = create_df(
        spark, zip(range(len(vectors)), vectors.tolist(), labels.tolist()), SCHEMA
    ).repartition(3)
    assert_rows_equal(
        find_near_duplicate_vectors(df, min_cosine, cell_size=cell_size), expected
    )


def test_invalid_vectors_have_no_matches(any_spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, -math.inf],
    ] * 2
    unmatched = [(key, vector, 1) for key, vector in enumerate(invalid_vectors, 10)]
    unmatched += [
        (30, [1.0, 0.0], None),
        (31, [1.0, 0.0], None),
        (32, [1.0, 0.0, 0.0], 1),
        (None, [1.0, 0.0], 1),
    ]
    matched = [(1, [1e300, 0.0], 1), (2, [1e-300, -0.0], 1), (2, [1e-300, -0.0], 1)]
    at_threshold = [(3, [1.0, 0.0, 0.0, 0.0], 1), (4, [49.0, 9.0, 3.0, 3.0], 1)]
    df = with_extra_columns(
        create_df(any_spark, unmatched + matched + at_threshold, SCHEMA),
        "vector",
        "content",
        "kept",
    )
    expected = [
        (1, 2, 1, True),
        (2, 2, 1, False),
        (2, 2, 1, False),
        (3, 1, 3, True),
        (4, 1, 3, False),
    ]
    assert_rows_equal(
        find_near_duplicate_vectors(df),
        expected + [(key, 0, key, True) for key, _, _ in unmatched],
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        find_near_duplicate_vectors(create_df(spark, [], SCHEMA), label=None).collect()
        == []
    )
