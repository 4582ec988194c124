import hashlib
import random

import pytest

from tallyport.llm.repeats import RepeatIndex, remove_repeats
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_text,
    with_extra_columns,
)
from tests.support import assert_rows_equal, collect_by_key


def find_repeated_bytes(rows, window):
    seen, offsets_by_doc = set(), {}
    for doc_id, text in sorted(rows):
        data, offsets_by_doc[doc_id] = (text or "").encode(), set()
        for offset in range(len(data) - window + 1):
            if data[offset : offset + window] in seen:
                offsets_by_doc[doc_id].update(range(offset, offset + window))
            seen.add(data[offset : offset + window])
    return offsets_by_doc


def generate_overlapping_texts(seed, count, window):
    """Generate texts from shared source fragments, with matches slightly shorter or longer than the window."""
    rng = random.Random(seed)
    sources = [
        generate_text(0, 400),
        "ab" * 300,
        "\x00" * 300,
        "".join(rng.choices("\x00é", k=600)),
    ]

    def sample_fragment():
        source = rng.choice(sources)
        return source[rng.randrange(len(source)) :][
            : rng.randint(window // 2, 2 * window)
        ]

    return [
        "".join(
            sample_fragment() + generate_text(rng.random(), rng.randint(0, 9))
            for _ in range(4)
        )
        for _ in range(count)
    ]


@pytest.mark.parametrize("window, batches", [(100, 4), (9, 1), (64, 2)])
def test_removed_bytes_match_brute_force(spark, window, batches):
    long_text = generate_text(7, 25_000)
    texts = [
        *EDGE_CASE_TEXTS,
        *generate_overlapping_texts(window, 150, window),
        long_text + long_text[60_000:70_000],
        *["q" * (window - 1)] * 2,
    ]
    texts += ["z" * window, "z" * window, "y" * (window + 1)]
    rows = list(zip(random.Random(1).sample(range(-500, 500), len(texts)), texts))
    actual = collect_by_key(
        remove_repeats(
            create_documents_df(spark, rows),
            window,
            batches=batches,
            bucket_bytes=50_000,
        ),
        "doc_id",
    )
    for (doc_id, text), removed_offsets in zip(
        sorted(rows), find_repeated_bytes(rows, window).values()
    ):
        boundaries = sorted(
            removed_offsets ^ {offset + 1 for offset in removed_offsets}
        )
        assert [
            boundary for span in actual[doc_id].spans for boundary in span
        ] == boundaries
        assert actual[doc_id].kept == bytes(
            byte
            for offset, byte in enumerate((text or "").encode())
            if offset not in removed_offsets
        )


def test_index_merges_equal_sized_levels_and_can_be_reopened(spark, tmp_path):
    rows = list(enumerate(generate_overlapping_texts(3, 100, 100)))
    index = RepeatIndex.create(
        str(tmp_path), create_documents_df(spark, rows[:20]), bucket_bytes=5000
    )
    offsets_by_doc = {doc_id: set() for doc_id, _ in rows}
    level_sizes = []
    for batch_start in range(0, 100, 20):
        index = RepeatIndex(spark, str(tmp_path)) if batch_start == 80 else index
        for doc_id, start, end in index.add(
            create_documents_df(spark, rows[batch_start : batch_start + 20])
        ).collect():
            offsets_by_doc[doc_id].update(range(start, end))
        level_sizes.append([level.batches for level in index.levels])
    assert offsets_by_doc == find_repeated_bytes(rows, 100)
    assert level_sizes == [[1], [2], [2, 1], [4], [4, 1]]
    assert {level_dir.name for level_dir in tmp_path.glob("level-*")} == {
        level.name for level in index.levels
    }
    with pytest.raises(ValueError, match="holds ids up to 99"):
        index.add(create_documents_df(spark, rows[-1:]))


def test_shared_boilerplate_does_not_skew_buckets(spark, tmp_path):
    boilerplate = generate_text(9000, 40)
    docs_df = create_documents_df(
        spark,
        [
            (
                key,
                f"{generate_text(key, 9)} {boilerplate} {generate_text(key + 3000, 9)}",
            )
            for key in range(3000)
        ],
    )
    RepeatIndex.create(str(tmp_path), docs_df, bucket_bytes=50_000).add(docs_df)
    bucket_sizes = [file.stat().st_size for file in tmp_path.glob("level-*/*.zst")]
    assert len(bucket_sizes) == 32 and max(bucket_sizes) < 1.5 * sum(
        bucket_sizes
    ) / len(bucket_sizes)


def test_handles_null_ids_duplicate_rows_column_collisions_and_empty_input(spark):
    text = generate_text(1, 40)
    docs_df = with_extra_columns(
        create_documents_df(
            spark, [(None, text), (1, text), (1, text), (2, text), (2, text)]
        ),
        "kept",
        "runs",
    )
    result_df = remove_repeats(docs_df, batches=1).select(
        "doc_id", "kept", "kept_", "runs"
    )
    expected = [(None, text.encode()), *[(1, text.encode()), (2, b"")] * 2]
    assert_rows_equal(result_df, [(*row, "kept", "runs") for row in expected])
    assert remove_repeats(create_documents_df(spark, [])).collect() == []


def test_removes_repeats_per_text_when_ids_are_duplicated(any_spark):
    repeated_text = generate_text(1, 40)
    clean_text = generate_text(2, 40)
    shared_prefix = generate_text(3, 40)
    first, second = sorted(
        [f"{shared_prefix}1", f"{shared_prefix}2"],
        key=lambda text: hashlib.sha256(text.encode()).digest(),
    )
    max_id = 2**63 - 1
    unchanged_rows = [
        (-(2**63), repeated_text),
        (5, clean_text),
        (5, clean_text),
        (5, None),
        (None, repeated_text),
        (max_id, first),
    ]
    expected = [(*row, (row[1] or "").encode()) for row in unchanged_rows]
    expected += [(5, repeated_text, b""), (max_id, second, second[-1].encode())]
    result_df = remove_repeats(
        create_documents_df(any_spark, [row[:2] for row in expected]), batches=2
    )
    assert_rows_equal(result_df.select("doc_id", "text", "kept"), expected)
