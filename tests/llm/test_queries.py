"""Compare corpus queries on a sample warehouse against brute-force reference implementations."""

import hashlib

import numpy as np
import pyarrow.parquet as pq
import pytest

from tallyport.llm import queries
from tests.llm.support import min_reachable_nodes
from tests.llm.test_decontamination import brute_force_contamination
from tests.llm.test_repeats import find_repeated_bytes
from tests.llm.test_simhash import plain_fingerprint
from tests.support import assert_rows_equal


@pytest.fixture(scope="module")
def warehouse(data_dir):
    return str(data_dir / "sf0.001")


def table(warehouse, name, *columns):
    return list(
        zip(
            *pq.read_table(f"{warehouse}/{name}.parquet", columns=list(columns))
            .to_pydict()
            .values()
        )
    )


def sha256(data):
    return hashlib.sha256(data).hexdigest()


def test_archived_pages(spark, warehouse):
    pages = [
        (key, html.encode())
        for key, html in table(warehouse, "pages", "page_id", "html")
    ]
    result_df = queries.archived_pages(spark, warehouse).drop(
        "record_type", "refers_to"
    )
    assert_rows_equal(
        result_df,
        [
            (key, len(payload), hashlib.sha1(payload).hexdigest())
            for key, payload in pages
        ],
    )


def test_embedding_duplicates(spark, warehouse):
    keys, vectors, labels = map(
        np.array,
        zip(*sorted(table(warehouse, "embeddings", "vec_id", "embedding", "label"))),
    )
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = (unit_vectors @ unit_vectors.T >= 0.98) & (labels[:, None] == labels)
    component_ids = keys[min_reachable_nodes(adjacency.tolist())]
    expected = zip(
        *(
            column.tolist()
            for column in (
                keys,
                adjacency.sum(axis=1) - 1,
                component_ids,
                keys == component_ids,
            )
        )
    )
    assert_rows_equal(queries.embedding_duplicates(spark, warehouse), expected)


def test_packed_sequences_splits_only_oversized_documents(spark, warehouse):
    segments_df = queries.packed_sequences(spark, warehouse)
    doc_stats = (
        segments_df.groupBy("doc_id").agg({"length": "sum", "*": "count"}).collect()
    )
    assert len(doc_stats) == len(table(warehouse, "documents", "doc_id"))
    assert all(row["count(1)"] == -(-row["sum(length)"] // 2048) for row in doc_stats)


def test_simhash_groups(spark, warehouse):
    keys, texts = zip(*sorted(table(warehouse, "documents", "doc_id", "text")))
    fingerprints = list(map(plain_fingerprint, texts))
    component_ids = min_reachable_nodes(
        [[(a ^ b).bit_count() <= 2 for a in fingerprints] for b in fingerprints]
    )
    expected = [
        (key, f"{fingerprint:016x}", keys[i])
        for key, fingerprint, i in zip(keys, fingerprints, component_ids)
    ]
    assert_rows_equal(queries.simhash_groups(spark, warehouse), expected)


def test_repeated_passages(spark, warehouse):
    docs = table(warehouse, "documents", "doc_id", "text")
    expected = []
    for (key, text), removed_offsets in zip(
        sorted(docs), find_repeated_bytes(docs, 100).values()
    ):
        retained_bytes = bytes(
            byte
            for offset, byte in enumerate(text.encode())
            if offset not in removed_offsets
        )
        num_spans = sum(offset - 1 not in removed_offsets for offset in removed_offsets)
        expected.append(
            (
                key,
                len(text.encode()),
                len(removed_offsets),
                num_spans,
                sha256(retained_bytes),
            )
        )
    assert_rows_equal(queries.repeated_passages(spark, warehouse), expected)


def test_benchmark_contamination(spark, warehouse):
    items = table(warehouse, "benchmark", "item_id", "text")
    expected = []
    for key, text in table(warehouse, "documents", "doc_id", "text"):
        n_words, n_hit, ids, is_contaminated = brute_force_contamination(
            text, items, 13
        )
        expected.append(
            (
                key,
                n_words,
                n_hit,
                len(ids),
                sha256(",".join(ids).encode()),
                is_contaminated,
            )
        )
    assert any(row[-1] for row in expected)
    assert_rows_equal(queries.benchmark_contamination(spark, warehouse), expected)
