import random
from collections import Counter

import pytest
import tiktoken

from tallyport.llm.packing import SPLIT_PATTERN, PackedCorpus, pack_best_fit, read_ranks
from tallyport.llm.queries import BYTE_PAIR_RANKS
from tallyport.llm.segments import get_vocabulary_path
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_text,
    with_extra_columns,
)

END, LENGTH = 50256, 60


@pytest.fixture(scope="module")
def ranks_path():
    return get_vocabulary_path(BYTE_PAIR_RANKS)


@pytest.mark.parametrize("capacity", [1, 7, 64, 100])
def test_best_fit_selects_fullest_bin_with_enough_capacity(capacity):
    rng = random.Random(capacity)
    lengths = sorted((rng.randint(1, capacity) for _ in range(400)), reverse=True)
    loads = Counter()
    for length, (bin_id, start) in zip(
        lengths, pack_best_fit(lengths, capacity), strict=True
    ):
        assert (
            start
            == loads[bin_id]
            == max(
                (load for load in loads.values() if load + length <= capacity),
                default=0,
            )
        )
        loads[bin_id] += length


def test_shards_contain_all_tokens(spark, tmp_path, ranks_path):
    rng = random.Random(2)
    fragments = [*"  \n\t\r'.,!a7é\xa0　", "'s", "'ll", "word", "<|endoftext|>"]
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(1, 20_000),
        *("".join(rng.choices(fragments, k=rng.randint(1, 90))) for _ in range(600)),
    ]
    rows = [*enumerate(texts), (None, "no id"), *[(-1, "the same row")] * 900]
    corpus = PackedCorpus(spark, str(tmp_path))
    corpus.write(
        with_extra_columns(create_documents_df(spark, rows), "shard", "ids"),
        ranks_path,
        LENGTH,
        shard_text_bytes=50_000,
    )

    ranks = read_ranks(ranks_path)
    reference_tokenizer = tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    encoded = [
        (doc_id, (*reference_tokenizer.encode_ordinary(text or ""), END))
        for doc_id, text in rows
    ]
    expected = Counter(
        (key, i, ids[i : i + LENGTH])
        for key, ids in encoded
        for i in range(0, len(ids), LENGTH)
    )
    segments = corpus.read_segments().collect()
    assert (
        Counter(
            (segment.doc_id, segment.doc_offset, tuple(segment.ids))
            for segment in segments
        )
        == expected
    )

    shards = {
        shard_id: corpus.load_shard(shard_id)
        for shard_id in {segment.shard for segment in segments}
    }
    assert (
        max(
            Counter(
                segment.shard for segment in segments if segment.doc_id == -1
            ).values()
        )
        < 1.5 * 900 / len(shards)
        < 500
    )
    assert sum(segment.length for segment in segments) > 0.98 * sum(
        shard.ids.size for shard in shards.values()
    )
    for segment in segments:
        shard, offset = shards[segment.shard], segment.sequence * LENGTH + segment.start
        assert shard.position_ids.ravel()[
            offset : offset + segment.length
        ].tolist() == list(range(segment.length))
        assert shard.cu_seqlens[shard.cu_seqlens >= offset][:2].tolist() == [
            offset,
            offset + segment.length,
        ]
        assert (shard.cu_seqlens[0], shard.cu_seqlens[-1]) == (0, shard.ids.size)


def test_output_is_independent_of_partitioning(spark, tmp_path, ranks_path):
    rows = [(key, generate_text(key, key % 30)) for key in range(200)]
    outputs = []
    for partitions in (1, 5):
        PackedCorpus(spark, f"{tmp_path}/{partitions}").write(
            create_documents_df(spark, rows, partitions), ranks_path, LENGTH
        )
        outputs.append(
            {
                file.name: file.read_bytes()
                for file in tmp_path.glob(f"{partitions}/*.npy")
            }
        )
    assert outputs[0] == outputs[1] and len(outputs[0]) == 3


def test_empty_input_writes_no_shards(spark, tmp_path, ranks_path):
    corpus = PackedCorpus(spark, str(tmp_path))
    corpus.write(create_documents_df(spark, []), ranks_path)
    assert corpus.read_segments().collect() == list(tmp_path.glob("*.npy")) == []
