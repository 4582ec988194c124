"""Pack token ids into training sequences using best-fit decreasing (Ding et al., ICML 2024).

A document is split only if it exceeds the sequence length. The resulting segments are hash-partitioned into shards
of bounded size, which also shuffles the corpus. Each shard is packed by one task and written as NumPy files:

- ``shard-N.ids.npy``: the token id matrix, one row per sequence, padded with the end-of-text id;
- ``shard-N.cu_seqlens.npy``: cumulative segment lengths in row-major order, as expected by variable-length
  attention kernels. A row's padding counts as a segment;
- ``shard-N.resets.npy``: one bit per token, set where the position id resets to 0.

The Parquet table ``segments`` maps each document segment to its location in the shards.
"""

from __future__ import annotations

import base64
import io
import string
import zlib
from collections import Counter
from collections.abc import Iterator, Sequence
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    lit,
    make_valid_utf8,
    pmod,
    spark_partition_id,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from tallyport.functions.names import quoted_col
from tallyport.llm.batches import iter_batch_slices
from tallyport.llm.frames import utf8_bytes
from tallyport.llm.segments import encode_by_segments
from tallyport.sources.store import Store
from tallyport.sources.tables import read_parquet

# Pre-tokenisation pattern used by the public byte-level BPE vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# A shard's last sequence is mostly padding. This minimum amortises that over about a hundred sequences.
_MIN_SHARD_BYTES_PER_POSITION = 400

_SEGMENT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "doc_offset": pa.int64(),
        "repeat": pa.int32(),
        "ids": pa.binary(),
    }
)
_PLACEMENT_SCHEMA = pa.schema(
    {
        **{"doc_id": pa.int64(), "doc_offset": pa.int64()},
        **{name: pa.int32() for name in ("shard", "sequence", "start", "length")},
        "ids_crc32": pa.int64(),
    }
)


class Shard(NamedTuple):
    """Model inputs loaded from one shard."""

    ids: np.ndarray
    cu_seqlens: np.ndarray
    position_ids: np.ndarray


class PackedCorpus:
    """Packed training sequences stored in ``folder``, which must be accessible from every executor."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._spark = spark
        self._store = Store(spark, folder)

    def write(
        self,
        docs: DataFrame,
        ranks_path: str,
        sequence_length: int = 2048,
        doc_id: str = "doc_id",
        text: str = "text",
        shard_text_bytes: int = 16 * 2**20,
        min_shards: int = 64,
    ) -> None:
        """Tokenise documents with the tiktoken ranks at ``ranks_path``, then pack and write them.

        The folder must not already contain a corpus. Writes one shard per ``shard_text_bytes`` of text, and at
        least ``min_shards`` if there is enough text to fill them.

        Each document ends with the end-of-text id (the first id after the ranks), so a null or empty text encodes
        to that id alone. Long documents are split into full sequences and a remainder, without truncation.
        Duplicate rows and rows with a null id are all packed. Length ties are broken by id and offset, so for
        distinct rows the output is independent of partitioning, and a retried task writes the same bytes. Invalid
        UTF-8 is replaced with U+FFFD. Other columns are ignored, and empty input produces no shards.
        """
        store = Store.writable(self._spark, self._store.folder)
        ranks = read_ranks(ranks_path)
        eot_id = len(ranks)
        id_dtype = "<u2" if len(ranks) < 2**16 else "<u4"
        # Workers reuse broadcast values across tasks, so the encoder and its word cache are stored here too.
        broadcast_state = self._spark.sparkContext.broadcast({"ranks": ranks})

        def encode_and_segment(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            if "encoder" not in broadcast_state.value:
                broadcast_state.value["encoder"] = _Encoder(
                    broadcast_state.value["ranks"]
                )
            for chunk in (
                batch[rows]
                for batch in batches
                for rows in iter_batch_slices(batch["text"])
            ):
                encoded = broadcast_state.value["encoder"].encode(chunk["text"])
                ids_with_eot = (
                    np.append(ids.values, eot_id).astype(id_dtype) for ids in encoded
                )
                yield _segment_documents(
                    chunk["doc_id"].to_pylist(), ids_with_eot, sequence_length
                )

        def pack_shard(segments: pa.Table) -> pa.Table:
            return _write_shard(
                store, segments, np.full(sequence_length, eot_id, id_dtype)
            )

        texts = docs.select(
            quoted_col(doc_id).cast("long").alias("doc_id"),
            utf8_bytes(make_valid_utf8(quoted_col(text))).alias("text"),
        )
        text_bytes = texts.agg(F.sum(F.length("text") + 1)).first()[0] or 1
        max_full_shards = text_bytes // (
            _MIN_SHARD_BYTES_PER_POSITION * sequence_length
        )
        num_shards = max(
            -(-text_bytes // shard_text_bytes), min(min_shards, max_full_shards)
        )
        # Salt duplicates with the partition id to avoid skew. Other rows stay independent of the partitioning.
        salt = when(col("repeat") > 0, spark_partition_id())
        shard = pmod(xxhash64(*_SEGMENT_SCHEMA.names, salt), lit(num_shards)).cast(
            "int"
        )
        sharded = texts.mapInArrow(
            encode_and_segment, from_arrow_schema(_SEGMENT_SCHEMA)
        ).withColumn("shard", shard)
        sharded.groupBy("shard").applyInArrow(
            pack_shard, from_arrow_schema(_PLACEMENT_SCHEMA)
        ).write.parquet(f"{store.folder}/segments")

    def segments(self) -> DataFrame:
        """Read the segment metadata table.

        Columns: ``doc_id``, ``doc_offset``, ``shard``, ``sequence``, ``start``, ``length``, ``ids_crc32``.
        """
        return read_parquet(self._spark, f"{self._store.folder}/segments")

    def read_segments(self) -> DataFrame:
        """Return ``segments`` with their stored token ``ids``. Concatenate in offset order to rebuild a document."""
        store = self._store

        def load_token_ids(segments: pa.Table) -> pa.Table:
            matrix = _load_shard_array(store, segments["shard"][0].as_py(), "ids")
            placements = zip(
                *(
                    segments[name].to_pylist()
                    for name in ("sequence", "start", "length")
                )
            )
            ids = [
                matrix[sequence, start : start + length]
                for sequence, start, length in placements
            ]
            if list(map(zlib.crc32, ids)) != segments["ids_crc32"].to_pylist():
                raise ValueError(
                    f"Shard {segments['shard'][0]} does not match its checksums."
                )
            return segments.append_column(
                "ids", pa.array([token_ids.astype(np.int32) for token_ids in ids])
            )

        schema = from_arrow_schema(
            _PLACEMENT_SCHEMA.append(pa.field("ids", pa.list_(pa.int32())))
        )
        return self.segments().groupBy("shard").applyInArrow(load_token_ids, schema)

    def load_shard(self, shard: int) -> Shard:
        """Read one shard in the calling process, as a trainer's data loader would."""
        ids, cu_seqlens, resets = (
            _load_shard_array(self._store, shard, name)
            for name in ("ids", "cu_seqlens", "resets")
        )
        columns = np.arange(ids.shape[1], dtype=np.int32)
        last_reset = np.maximum.accumulate(
            columns * np.unpackbits(resets, axis=1, count=len(columns)), axis=1
        )
        return Shard(ids, cu_seqlens, columns - last_reset)


def read_ranks(path: str) -> dict[bytes, int]:
    """Read a tiktoken vocabulary file, which has one Base64-encoded token and its rank per line."""
    lines = map(bytes.split, Path(path).read_bytes().splitlines())
    return {base64.b64decode(token): int(rank) for token, rank in lines}


def pack_best_fit(lengths: Sequence[int], capacity: int) -> Iterator[tuple[int, int]]:
    """Yield ``(bin, start)`` for each length, using the fullest bin that fits it or opening a new one.

    Bins are indexed by remaining capacity. Each node of a segment tree stores the largest remaining capacity
    available in its subtree, so a search takes O(log capacity) regardless of the number of bins.
    """
    num_leaves = 1 << capacity.bit_length()
    tree = [0] * (2 * num_leaves)
    bins_by_remaining: list[list[int]] = [[] for _ in range(capacity + 1)]

    def update_tree(remaining: int) -> None:
        node = num_leaves + remaining
        tree[node] = remaining if bins_by_remaining[remaining] else 0
        while node := node // 2:
            tree[node] = max(tree[2 * node], tree[2 * node + 1])

    num_bins = 0
    for length in lengths:
        if tree[1] < length:
            bin_id, remaining, num_bins = num_bins, capacity, num_bins + 1
        else:
            node = 1
            while node < num_leaves:
                node = 2 * node + (tree[2 * node] < length)
            bin_id = bins_by_remaining[remaining := node - num_leaves].pop()
            update_tree(remaining)
        bins_by_remaining[remaining - length].append(bin_id)
        update_tree(remaining - length)
        yield bin_id, capacity - remaining


class _Encoder:
    """Per-worker BPE tokeniser with a cache of encoded segments."""

    def __init__(self, ranks: dict[bytes, int]) -> None:
        self._library = tiktoken.Encoding(
            "corpus", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
        )
        self._memo: dict[bytes, bytes] = {}
        # The pattern always splits between a visible character and whitespace, and between a word and punctuation.
        alnum = list((string.ascii_letters + string.digits).encode())
        punctuation = list(string.punctuation.encode())
        self._may_cut = np.zeros((256, 256), bool)
        self._may_cut[np.ix_(alnum + punctuation, list(b" \t\r\n"))] = self._may_cut[
            np.ix_(alnum, punctuation)
        ] = True

    def encode(self, texts: pa.Array) -> pa.ListArray:
        encode = self._library.encode_ordinary
        return encode_by_segments(
            texts,
            self._may_cut,
            lambda segments: list(map(encode, segments)),
            self._memo,
        )


def _segment_documents(
    doc_ids: list[int | None], documents: Iterator[np.ndarray], sequence_length: int
) -> pa.RecordBatch:
    segments, seen = [], Counter()
    for doc_id, ids in zip(doc_ids, documents):
        for offset in range(0, len(ids), sequence_length):
            content = ids[offset : offset + sequence_length].tobytes()
            segments.append(
                dict(
                    doc_id=doc_id,
                    doc_offset=offset,
                    repeat=seen[doc_id, offset, content],
                    ids=content,
                )
            )
            seen[doc_id, offset, content] += 1
    return pa.RecordBatch.from_pylist(segments, _SEGMENT_SCHEMA)


def _write_shard(store: Store, segments: pa.Table, padding_row: np.ndarray) -> pa.Table:
    token_counts = pc.divide(pc.binary_length(segments["ids"]), padding_row.itemsize)
    tiebreakers = [(name, "ascending") for name in ("doc_id", "doc_offset", "ids")]
    segments = segments.append_column("length", token_counts).sort_by(
        [("length", "descending"), *tiebreakers]
    )
    lengths = segments["length"].to_numpy()
    contents = segments["ids"].to_pylist()
    rows, starts = np.array(list(pack_best_fit(lengths.tolist(), len(padding_row)))).T

    matrix = np.tile(padding_row, (rows.max() + 1, 1))
    for row, start, length, content in zip(rows, starts, lengths, contents):
        matrix[row, start : start + length] = np.frombuffer(content, matrix.dtype)
    flat_starts = rows * len(padding_row) + starts
    cu_seqlens = np.unique(
        np.concatenate([flat_starts, flat_starts + lengths, [matrix.size]])
    )
    resets = np.zeros(matrix.shape, bool)
    resets.flat[cu_seqlens[:-1]] = True

    for array_name, array in {
        "ids": matrix,
        "cu_seqlens": cu_seqlens,
        "resets": np.packbits(resets, axis=1),
    }.items():
        with store.create(
            _shard_file_name(segments["shard"][0].as_py(), array_name)
        ) as stream:
            np.save(stream, array)
    placements = {
        "sequence": rows,
        "start": starts,
        "ids_crc32": list(map(zlib.crc32, contents)),
    }
    return pa.table(
        {
            name: placements[name] if name in placements else segments[name]
            for name in _PLACEMENT_SCHEMA.names
        }
    ).cast(_PLACEMENT_SCHEMA)


def _load_shard_array(store: Store, shard: int, array_name: str) -> np.ndarray:
    return np.load(io.BytesIO(store.read(_shard_file_name(shard, array_name))))


def _shard_file_name(shard: int, array_name: str) -> str:
    return f"shard-{shard:07}.{array_name}.npy"
