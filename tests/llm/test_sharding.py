from bisect import bisect_left
from collections import Counter
from zlib import crc32

import pytest
from pyspark.sql.functions import xxhash64

from tallyport.llm.queries import document_shards
from tallyport.llm.sharding import assign_shards, build_hash_ring, write_shards
from tests.llm.support import create_documents_df, with_extra_columns
from tests.support import collect_by_key, get_physical_plan, write_parquet


def collect_shard_assignments(assigned_df):
    return {row.doc_id: (row.shard, row.slot) for row in assigned_df.collect()}


@pytest.mark.parametrize(
    "slack, capacities", [(0.0, [72] * 3 + [71] * 4), (0.1, [79] * 7)]
)
def test_assignments_match_sequential_insertion(cramped, slack, capacities):
    keys_df = cramped.range(500).toDF("doc_id")
    ring = build_hash_ring(cramped, 7, 4)
    loads = Counter()
    expected = {}
    for key_hash, key in sorted(keys_df.select(xxhash64("doc_id"), "doc_id").collect()):
        start = bisect_left([node.point for node in ring], key_hash)
        shard = next(
            node.shard
            for node in ring[start:] + ring[:start]
            if loads[node.shard] < capacities[node.shard]
        )
        expected[key] = (shard, loads[shard])
        loads[shard] += 1
    assert (
        collect_shard_assignments(
            assign_shards(keys_df, 7, virtual_nodes=4, slack=slack)
        )
        == expected
    )


def test_adding_a_shard_reassigns_few_rows(spark):
    keys_df = spark.range(40_000).toDF("doc_id")
    before, after = (
        collect_shard_assignments(assign_shards(keys_df, num_shards))
        for num_shards in (40, 41)
    )
    assert sum(before[key][0] != after[key][0] for key in before) < 0.08 * len(before)


def test_balances_null_and_duplicate_keys(cramped):
    rows = (
        [(None, None)] * 50
        + [(7, "same")] * 100
        + [(key, "x" * key) for key in range(53)]
    )
    assigned_rows = assign_shards(create_documents_df(cramped, rows), 5).collect()
    assert Counter((row.doc_id, row.text) for row in assigned_rows) == Counter(rows)
    slots = sorted((row.shard, row.slot) for row in assigned_rows)
    assert slots == [
        (shard, slot)
        for shard, size in enumerate([41, 41, 41, 40, 40])
        for slot in range(size)
    ]


def test_handles_empty_input_and_column_collisions(spark):
    assert assign_shards(create_documents_df(spark, []), 3).collect() == []
    row = assign_shards(
        with_extra_columns(
            create_documents_df(spark, [(1, "")]), "Shard", "slot", "arc", "row", "a.b"
        ),
        1,
    ).first()
    assert row.asDict() == {
        **{
            "doc_id": 1,
            "text": "",
            "Shard_": "Shard",
            "slot_": "slot",
            "arc": "arc",
            "row": "row",
            "a.b": "a.b",
        },
        **{"shard": 0, "slot": 0},
    }


def test_output_is_partitioned_by_shard(spark, tmp_path):
    assigned_df = assign_shards(spark.range(30).toDF("doc_id"), 3)
    write_shards(assigned_df, str(tmp_path / "shards"))
    assert len(list(tmp_path.glob("shards/shard=*"))) == 3
    assert collect_shard_assignments(
        spark.read.parquet(str(tmp_path / "shards"))
    ) == collect_shard_assignments(assigned_df)


def test_query_computes_full_text_size_and_checksum_without_python_udfs(
    spark, tmp_path
):
    long_text = "é" * 1_000_000
    write_parquet(
        tmp_path / "documents.parquet",
        [(1, None), (2, long_text)],
        "doc_id bigint, text string",
    )
    result_df = document_shards(spark, str(tmp_path))
    actual = {
        key: (row.size, row.text_crc32, row.law)
        for key, row in collect_by_key(result_df, "doc_id").items()
    }
    assert actual == {
        1: (16, 0, "rows"),
        2: (2_000_016, crc32(long_text.encode()), "rows"),
    }
    assert "Python" not in get_physical_plan(
        result_df
    ) and "Arrow" not in get_physical_plan(result_df)
