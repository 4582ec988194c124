"""Detect benchmark passages in training documents to prevent test set leakage.

Texts are split into words (runs of letters, digits and non-ASCII characters) and ASCII letters are lowercased.
The hashes of all benchmark word windows (n-grams) are broadcast. Each document's windows are looked up in that
set, and every hit is verified word for word, so the result is exact. Documents are not shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    concat,
    lit,
    octet_length,
    regexp_count,
    sort_array,
    struct,
)
from pyspark.sql.pandas.types import from_arrow_type

from tallyport.functions.names import quoted_col
from tallyport.llm.batches import (
    HASH_MULTIPLIER,
    HashSet,
    sliding_uint64,
    apply_text_udf,
)
from tallyport.llm.frames import pack_row, unpack_row, utf8_bytes
from tallyport.llm.spans import total_span_length, merge_spans, replace_spans
from tallyport.llm.words import ASCII_NON_ALPHANUMERIC, Words, split_words
from tallyport.scaling.ordered import with_running_sums
from tallyport.session import get_broadcast_threshold, checkpoint

_SPANS = pa.list_(pa.struct({"start": pa.int32(), "end": pa.int32()}))
_HITS = pa.struct(
    {
        "n_words": pa.int64(),
        "words": _SPANS,
        "bytes": _SPANS,
        "items": pa.list_(pa.string()),
    }
)

# Maximum broadcast size of one window: its hash, offsets, item index and share of the prefilter table.
_BYTES_PER_WINDOW = 36


class _WindowIndex(NamedTuple):
    """Benchmark windows sorted by hash, each with its offsets in ``joined`` and its source item."""

    hashes: np.ndarray
    occupied: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    owners: np.ndarray
    joined: bytes
    item_ids: list[str | None]
    lengths: set[int]


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 13,
    min_percent: float = 5,
    text: str = "text",
    item_id: str = "item_id",
    item_text: str = "text",
) -> DataFrame:
    """Add columns describing each document's overlap with the benchmark.

    A window is ``window`` consecutive words of an item, or the whole item if it is shorter. The added columns are
    ``n_words``; ``n_hit``, the number of words covered by a matching window; ``spans``, the byte ranges of the
    matches; ``item_ids``, as sorted strings; and ``contaminated``, true if there is a match and at least
    ``min_percent`` percent of the words are covered.

    Null and empty texts in either input have no words, and long texts are never truncated. Duplicate documents
    get identical results. Item ids are deduplicated, and an item with a null id can match but is not listed.
    An empty benchmark matches nothing, and empty ``docs`` returns no rows.

    A benchmark larger than ``spark.tallyport.broadcastBytes`` is broadcast in chunks that exceed that limit by
    at most one item. Each chunk costs one pass over the documents.
    """
    items = benchmark.select(
        quoted_col(item_id).cast("string").alias("item"),
        utf8_bytes(quoted_col(item_text)).alias("text"),
    )
    first_chunk, *remaining_chunks = _partition_benchmark(items.distinct())
    doc_text = col("row")[text]

    hits_df = pack_row(docs).withColumn(
        "hits", _find_hits(doc_text, first_chunk, window)
    )
    for chunk in remaining_chunks:
        hits_df = checkpoint(hits_df).withColumn(
            "more", _find_hits(doc_text, chunk, window)
        )
        merged_fields = [
            concat(f"hits.{name}", f"more.{name}").alias(name)
            for name in ("words", "bytes", "items")
        ]
        hits_df = hits_df.select(
            "row", struct("hits.n_words", *merged_fields).alias("hits")
        )

    n_hit = col("n_hit")
    return unpack_row(
        hits_df.withColumn("n_hit", total_span_length(merge_spans(col("hits.words")))),
        "hits.n_words",
        n_hit,
        merge_spans(col("hits.bytes")).alias("spans"),
        sort_array(array_distinct("hits.items")).alias("item_ids"),
        ((n_hit > 0) & (100 * n_hit >= min_percent * col("hits.n_words"))).alias(
            "contaminated"
        ),
    )


def decontaminate(
    docs: DataFrame,
    benchmark: DataFrame,
    remove: str = "documents",
    text: str = "text",
    **options,
) -> DataFrame:
    """Drop contaminated ``documents`` or strip all matching ``spans`` from every text, depending on ``remove``.

    All other data is unchanged, including null texts. See ``find_contamination`` for ``options`` and edge case
    handling.
    """
    if remove not in ("documents", "spans"):
        raise ValueError("remove must be 'documents' or 'spans'.")
    annotated = find_contamination(
        pack_row(docs, text=quoted_col(text)), benchmark, **options
    )
    if remove == "documents":
        return unpack_row(annotated.where("not contaminated"))
    cleaned_text = replace_spans(col("text"), col("spans"))
    return annotated.select(
        *(
            (cleaned_text if name == text else col("row")[name]).alias(name)
            for name in docs.columns
        )
    )


def _partition_benchmark(items: DataFrame) -> list[DataFrame]:
    word_count = regexp_count(
        col("text").cast("string"), lit(r"[0-9A-Za-z\x{80}-\x{10FFFF}]+")
    ).cast("long")
    size = (
        F.length("text")
        + coalesce(octet_length("item"), lit(0))
        + _BYTES_PER_WINDOW * (word_count + 1)
    )
    item_sizes = items.select("item", "text", size.alias("size"), lit(0).alias("all"))
    total_bytes = item_sizes.agg(F.sum("size")).first()[0] or 0
    max_bytes = max(1, get_broadcast_threshold(items.sparkSession))
    if total_bytes <= max_bytes:
        return [items]
    cumulative_sizes = with_running_sums(
        item_sizes, ["all"], ["item", "text"], ["size"]
    )
    chunked = checkpoint(
        cumulative_sizes.selectExpr(
            "item", "text", f"(size_so_far - size) div {max_bytes} as part"
        )
    )
    return [
        chunked.where(col("part") == chunk_id)
        for (chunk_id,) in chunked.select("part").distinct().collect()
    ]


def _find_hits(text: Column, items: DataFrame, window: int) -> Column:
    broadcast_index = items.sparkSession.sparkContext.broadcast(
        tuple(_index_windows(items.toArrow(), window))
    )
    result_type = from_arrow_type(_HITS).simpleString()
    return apply_text_udf(
        lambda texts: _scan_texts(texts, _WindowIndex(*broadcast_index.value)),
        result_type,
        text,
    )


def _window_hashes(words: Words, lengths: set[int]) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each window length with the hashes starting at every word. Hits are verified, so collisions are safe."""
    sizes = np.diff(words.offsets).astype(np.uint64)
    prefixes = sliding_uint64(words.joined)[words.offsets[:-1]] << 8 * (
        8 - np.minimum(sizes, 8)
    )
    hashes = word_hashes = (
        prefixes ^ prefixes >> np.uint64(29) ^ sizes
    ) * HASH_MULTIPLIER
    for length in range(1, max(lengths, default=0) + 1):
        if length in lengths:
            yield length, hashes
        hashes = hashes[:-1] * HASH_MULTIPLIER + word_hashes[length:]


def _index_windows(items: pa.Table, window: int) -> _WindowIndex:
    words = split_words(items["text"].combine_chunks(), ASCII_NON_ALPHANUMERIC)
    item_indices, starts, ends = words.windows(window)
    widths = ends - starts
    lengths = set(np.unique(widths).tolist())

    hashes = np.zeros(len(starts), np.uint64)
    for length, window_hashes in _window_hashes(words, lengths):
        hashes[widths == length] = window_hashes[starts[widths == length]]
    order = np.argsort(hashes)
    columns = (words.offsets[starts], words.offsets[ends] - 1, item_indices)
    sorted_columns = (column[order].astype(np.int32) for column in columns)
    return _WindowIndex(
        *HashSet.of(hashes[order]),
        *sorted_columns,
        words.joined,
        items["item"].to_pylist(),
        lengths,
    )


def _scan_texts(texts: pa.Array, index: _WindowIndex) -> pa.Array:
    words = split_words(texts, ASCII_NON_ALPHANUMERIC)
    results = [
        {"n_words": count, "words": [], "bytes": [], "items": set()}
        for count in words.counts.tolist()
    ]
    for start, end, doc_index, item_ids in sorted(
        _verified_hits(words, index), key=lambda hit: hit[:2]
    ):
        result, first_word = results[doc_index], words.first[doc_index]
        end_byte = (
            words.origins[end - 1] + words.offsets[end] - words.offsets[end - 1] - 1
        )
        _append_or_merge_span(result["words"], start - first_word, end - first_word)
        _append_or_merge_span(result["bytes"], words.origins[start], end_byte)
        result["items"] |= item_ids
    return pa.array(
        [{**result, "items": list(result["items"] - {None})} for result in results],
        _HITS,
    )


def _verified_hits(
    words: Words, index: _WindowIndex
) -> Iterator[tuple[int, int, int, set]]:
    """Yield ``(start word, end word, document index, item ids)`` for each exact match of a benchmark window."""
    hash_set = HashSet(index.hashes, index.occupied)
    ids_by_phrase = {}
    for length, hashes in _window_hashes(words, index.lengths):
        starts, positions = hash_set.find(hashes)
        doc_indices = np.searchsorted(words.first, starts, "right") - 1
        within_doc = starts + length <= words.first[doc_indices + 1]
        starts = starts[within_doc]
        positions = positions[within_doc]
        doc_indices = doc_indices[within_doc]
        for start, position, doc_index, phrase in zip(
            starts.tolist(),
            positions,
            doc_indices,
            words.phrases(starts, starts + length),
        ):
            if phrase not in ids_by_phrase:
                candidates = range(
                    position,
                    np.searchsorted(index.hashes, index.hashes[position], "right"),
                )
                matches = (
                    i
                    for i in candidates
                    if index.joined[index.starts[i] : index.ends[i]] == phrase
                )
                ids_by_phrase[phrase] = {
                    index.item_ids[index.owners[i]] for i in matches
                }
            if ids_by_phrase[phrase]:
                yield start, start + length, doc_index, ids_by_phrase[phrase]


def _append_or_merge_span(spans: list[dict], start: int, end: int) -> None:
    if spans and start <= spans[-1]["end"]:
        spans[-1]["end"] = max(spans[-1]["end"], end)
    else:
        spans.append({"start": start, "end": end})
