"""SentencePiece encoding and decoding for BPE vocabularies.

Encoding starts from single characters and maintains a priority queue of adjacent pairs that form a piece,
ordered by piece score. Each Arrow batch is validated against the sentencepiece library: every newly encoded
segment is checked, along with one full text to verify the segmentation.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from heapq import heapify, heappop, heappush
from itertools import count
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_compact,
    arrow_udf,
    coalesce,
    make_valid_utf8,
)
from sentencepiece import SentencePieceProcessor

from tallyport.functions.names import quoted_col
from tallyport.llm.batches import apply_text_udf
from tallyport.llm.frames import pack_row, unpack_row
from tallyport.llm.segments import encode_by_segments

# The character SentencePiece uses to represent a space.
_SPACE_MARK = "▁"


class PieceTokenizer:
    """SentencePiece tokenizer that reads ``model_path`` on the driver and broadcasts the model to the executors.

    The model must use byte fallback, add a leading space and apply no other normalisation; other models are
    rejected. Texts are encoded without truncation or BOS/EOS ids. Null is treated as an empty string, which has
    no tokens, and invalid UTF-8 as U+FFFD. Rows are encoded independently, so duplicate rows produce duplicate
    results and empty input produces empty output.
    """

    def __init__(self, spark: SparkSession, model_path: str) -> None:
        model = Path(model_path).read_bytes()
        _Codec(model)
        # Workers retain broadcast values between tasks, so the codec and its segment cache are reused.
        broadcast = spark.sparkContext.broadcast({"model": model})

        def get_codec() -> _Codec:
            if "codec" not in broadcast.value:
                broadcast.value["codec"] = _Codec(broadcast.value["model"])
            return broadcast.value["codec"]

        self._codec: Callable[[], _Codec] = get_codec

    def encode(self, text: Column) -> Column:
        """Encode ``text`` as an array of token ids."""
        get_codec = self._codec
        return apply_text_udf(
            lambda texts: get_codec().encode(texts), "array<int>", make_valid_utf8(text)
        )

    def decode(self, ids: Column) -> Column:
        """Decode an array of token ids with the sentencepiece library. Null arrays and null ids decode as empty."""
        get_codec = self._codec

        def decode(sequences: pa.Array) -> pa.Array:
            return get_codec().decode(sequences)

        return arrow_udf(decode, "string")(
            coalesce(array_compact(ids), array()).cast("array<int>")
        )

    def round_trip(self, df: DataFrame, text_col: str = "text") -> DataFrame:
        """Add a ``token_ids`` column and a ``decoded`` column with the text decoded from those ids."""
        get_codec = self._codec

        def encode_and_decode(texts: pa.Array) -> pa.Array:
            ids = get_codec().encode(texts)
            return pa.StructArray.from_arrays(
                [ids, get_codec().decode(ids)], ["token_ids", "decoded"]
            )

        result_type = "struct<token_ids: array<int>, decoded: string>"
        result = apply_text_udf(
            encode_and_decode, result_type, make_valid_utf8(quoted_col(text_col))
        )
        return unpack_row(pack_row(df, tokens=result), "tokens.*")


def merge_by_score(segment: str, costs: Mapping[str, float]) -> list[str]:
    """Split ``segment`` into pieces by repeatedly merging the lowest-cost adjacent pair, leftmost on ties.

    A piece's cost is its negated score. Each symbol is stored at the index of its first character, so adding its
    length gives the index of the next symbol. Runs in O(n log n) time in the segment length.
    """
    size, get_cost = len(segment), costs.get
    symbols: list[str | None] = list(segment)
    prev_start = list(range(-1, size))
    heap = [
        (cost, i, i + 2)
        for i in range(size - 1)
        if (cost := get_cost(segment[i : i + 2])) is not None
    ]
    heapify(heap)
    while heap:
        _, start, end = heappop(heap)
        left = symbols[start]
        # Skip stale entries, where either symbol was merged after the pair was queued.
        if (
            left is None
            or (middle := start + len(left)) >= end
            or middle + len(symbols[middle]) != end
        ):
            continue
        symbols[start], symbols[middle], prev_start[end] = (
            segment[start:end],
            None,
            start,
        )
        if start and (cost := get_cost(segment[prev_start[start] : end])) is not None:
            heappush(heap, (cost, prev_start[start], end))
        if (
            end < size
            and (
                cost := get_cost(segment[start : (next_end := end + len(symbols[end]))])
            )
            is not None
        ):
            heappush(heap, (cost, start, next_end))
    return [symbol for symbol in symbols if symbol]


class _Codec:
    """Per-worker encoder and decoder that holds the vocabulary and a segment cache."""

    def __init__(self, model: bytes) -> None:
        self._library = processor = SentencePieceProcessor(model_proto=model)
        self._byte_ids = [
            processor.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)
        ]
        # Any normalisation rule, or removal of extra whitespace, would change this string.
        probe = "  A\tfull-width Ａ "
        if not all(map(processor.is_byte, self._byte_ids)) or processor.normalize(
            probe
        ) != _escape_spaces(f" {probe}"):
            raise ValueError(
                "The model needs byte fallback, a leading space and no other normalisation."
            )

        reserved_checks = (
            processor.is_byte,
            processor.is_control,
            processor.is_unknown,
        )
        regular_ids = [
            i
            for i in range(len(processor))
            if not any(check(i) for check in reserved_checks)
        ]
        self._ids = {
            processor.id_to_piece(piece_id): piece_id for piece_id in regular_ids
        }
        self._costs = {
            piece: -processor.get_score(piece_id)
            for piece, piece_id in self._ids.items()
        }
        self._memo: dict[bytes, bytes] = {}
        alphabet = set(" ".join(self._ids))
        self._foreign = next(
            character for character in map(chr, count(1)) if character not in alphabet
        )

        utf8_pieces = [piece.replace(_SPACE_MARK, " ").encode() for piece in self._ids]
        self._may_cut = np.ones((256, 256), bool)
        self._may_cut[:, 0x80:0xC0] = False
        for pair in {
            pair
            for piece_bytes in utf8_pieces
            for pair in zip(piece_bytes, piece_bytes[1:])
        }:
            self._may_cut[pair] = False

    def encode(self, texts: pa.Array) -> pa.ListArray:
        texts = texts.cast(pa.string())
        sizes = pc.binary_length(texts).to_numpy()
        prefixed = pc.binary_join_element_wise(
            pc.if_else(sizes > 0, " ", ""), texts, ""
        )
        unescaped = pc.replace_substring(prefixed, _SPACE_MARK, " ")
        ids = encode_by_segments(
            unescaped, self._may_cut, self._encode_segments, self._memo
        )
        if len(texts):
            median_index = int(np.argsort(sizes)[len(sizes) // 2])
            _require_matching_ids(
                ids[median_index].as_py(),
                self._library.encode(texts[median_index].as_py()),
            )
        return ids

    def decode(self, sequences: pa.ListArray) -> pa.Array:
        ids = sequences.values.to_numpy()
        offsets = sequences.offsets.to_pylist()
        return pa.array(
            (
                self._library.decode(ids[a:b].tolist())
                for a, b in zip(offsets, offsets[1:])
            ),
            pa.string(),
        )

    def _encode_segments(self, segments: list[str]) -> list[list[int]]:
        encoded = [
            self._piece_ids(merge_by_score(_escape_spaces(segment), self._costs))
            for segment in segments
        ]
        # Prepend an out-of-vocabulary character so the library's leading space cannot merge into the segment.
        prefix, *expected = self._library.encode(
            [self._foreign + text for text in ("", *segments)], num_threads=1
        )
        _require_matching_ids(encoded, [ids[len(prefix) :] for ids in expected])
        return encoded

    def _piece_ids(self, pieces: list[str]) -> list[int]:
        ids = []
        for piece in pieces:
            if (piece_id := self._ids.get(piece)) is not None:
                ids.append(piece_id)
            else:
                ids.extend(self._byte_ids[byte] for byte in piece.encode())
        return ids


def _escape_spaces(text: str) -> str:
    return text.replace(" ", _SPACE_MARK)


def _require_matching_ids(actual: list, expected: list) -> None:
    if actual != expected:
        raise ValueError(
            "The ids differ from the sentencepiece library's: this is not a plain merge-type model."
        )
