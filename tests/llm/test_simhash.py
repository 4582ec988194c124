import random

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from tallyport.llm.simhash import (
    VantageTree,
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from tallyport.session import ROWS_PER_TASK, clone_session
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    min_reachable_nodes,
    generate_text,
    with_extra_columns,
)
from tests.support import assert_rows_equal


def plain_fingerprint(text):
    words = (text or "").encode().lower().split()
    hashes = [
        xxh64_intdigest(b" ".join(words[i : i + 3]), 42)
        for i in range(max(len(words) - 2, bool(words)))
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


@pytest.mark.parametrize("max_distance, task_rows", [(2, 250_000), (5, 16)])
def test_groups_match_brute_force(spark, max_distance, task_rows):
    rng = random.Random(5)
    texts = [*EDGE_CASE_TEXTS, "two WORDS", "a b c d", "a " * 1000]
    for seed in range(12):
        words = generate_text(seed, 300).split()
        for _ in range(15):
            words[rng.randrange(300)] = generate_text(rng.random(), 1)
            texts.append(" ".join(words))
    rng.shuffle(texts)
    fingerprints = [plain_fingerprint(text) for text in texts]
    component_ids = min_reachable_nodes(
        [
            [(a ^ b).bit_count() <= max_distance for a in fingerprints]
            for b in fingerprints
        ]
    )
    assert 12 < len(set(component_ids)) < len(set(fingerprints))

    docs_df = create_documents_df(
        clone_session(spark, {ROWS_PER_TASK: str(task_rows)}), enumerate(texts)
    )
    actual = find_near_duplicate_groups(docs_df, max_distance=max_distance).collect()
    assert_rows_equal(
        [(key, fingerprint % 2**64, group) for key, fingerprint, group in actual],
        zip(range(len(texts)), fingerprints, component_ids),
    )


def test_vantage_tree_finds_all_neighbors_and_prunes_most_leaves():
    rng = np.random.default_rng(1)
    points = rng.integers(0, 2**64, 20_000, np.uint64)
    bit_flips = np.uint64(1) << rng.integers(0, 64, (2, 2000), np.uint64)
    tree = VantageTree.fit(points, depth=10)
    query_indices, leaves = tree.leaves(
        points[:2000] ^ bit_flips[0] ^ bit_flips[1], reach=2
    )
    assert (leaves == tree.home(points)[query_indices]).sum() == 2000
    assert len(leaves) < 2000 * 1024 / 25


def test_keeps_one_document_per_group(any_spark):
    long_text = generate_text(1, 400_000)
    expected = [
        (1, long_text),
        (3, "hot copy"),
        (3, "same id, other text"),
        (4, None),
        (None, "no id"),
        (None, "none either"),
    ]
    duplicates = [(2, f"{long_text} more"), (3, "hot copy"), (5, ""), (None, "no id")]
    duplicates += [(key, "Hot  copy") for key in range(6, 60)]
    extra_columns = ("stays", "row", "node", "_salt")
    result_df = drop_near_duplicates(
        with_extra_columns(
            create_documents_df(any_spark, expected + duplicates), *extra_columns
        )
    )
    assert result_df.columns == ["doc_id", "text", *extra_columns]
    assert_rows_equal(result_df, [row + extra_columns for row in expected])


def test_deduplicates_by_text_when_ids_are_duplicated_or_null(any_spark):
    expected = [
        (1, "first text"),
        (2, "SECOND text"),
        (2, "third text"),
        (None, "FOURTH text"),
    ]
    duplicates = [
        (2, "First text"),
        (2, "second text"),
        (None, "third  text"),
        (None, "fourth text"),
        (3, "third text"),
    ]
    assert_rows_equal(
        drop_near_duplicates(create_documents_df(any_spark, expected + duplicates)),
        expected,
    )


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(create_documents_df(spark, [])).collect() == []
