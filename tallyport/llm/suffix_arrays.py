"""A single task's partition of a sparse suffix array, used to find duplicate fixed-length byte windows.

Each window selects a short substring, its *anchor*, based only on its content (a minimiser; Roberts et al.,
Bioinformatics 2004). Identical windows select the same anchor, so only suffixes that start at anchors need sorting,
about one in forty. Each entry stores its *passage*: the text covered by the windows that selected it. Any partition
can therefore be sorted, merged and compared byte by byte without access to the documents.

An array is stored as a byte matrix. Each row holds the suffix, the reversed preceding text (both truncated to the
passage and zero-padded), their two lengths, the document id and the offset. Sorting rows bytewise therefore gives
suffix order, with identical passages adjacent and the earliest occurrence first.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import zstandard
from numpy.lib.stride_tricks import sliding_window_view

from tallyport.llm.batches import (
    HASH_MULTIPLIER,
    sliding_uint64,
    flatten_bytes,
    expand_ranges,
)

# Number of leading hash bits used to bucket strings for frequency counting.
FREQUENCY_BITS = 20

# Windows are processed in chunks that fit in the CPU cache. A position within a chunk fits in the low bits of a rank.
_CHUNK_WINDOWS = 2**16
_POSITION_BITS = 18

_SIGN = np.int64(-(2**63))
_AHEAD = slice(-16, -14)
_BEHIND = slice(-14, -12)
_DOC = slice(-12, -4)
_OFFSET = slice(-4, None)
_PASSAGE = slice(None, -12)
_ORIGIN = slice(-12, None)


class SuffixArrays:
    """Builds, merges and scans suffix arrays for one window length. Spans are rows of ``(doc id, start, end)``."""

    def __init__(self, window: int) -> None:
        if not 8 <= window <= 4096:
            raise ValueError("The window must be 8 to 4096 bytes long.")
        self.window = window
        self.anchor = 8 * min(max(window // 32, 1), 4)
        self.lead = window - self.anchor
        self.empty = np.zeros((0, window + self.lead + 16), np.uint8)

    def anchor_hashes(self, data: np.ndarray) -> np.ndarray:
        """Hash the candidate anchor at each position of ``data``."""
        words = sliding_uint64(data).copy()
        count = max(len(data) - self.anchor + 1, 0)
        return _hash_words(
            [words[offset : offset + count] for offset in range(0, self.anchor, 8)]
        )

    def entries(
        self, doc_ids: np.ndarray, texts: pa.Array, penalties: np.ndarray
    ) -> Iterator[np.ndarray]:
        """Yield unsorted entries for complete texts in chunks. Anchors are selected by lowest penalty, then by hash."""
        data, doc_offsets = flatten_bytes(texts)
        prefix_masks = np.tri(self.window + 1, self.window, -1, np.uint8) * np.uint8(
            255
        )
        for chunk_start in range(0, len(data) - self.window + 1, _CHUNK_WINDOWS):
            chunk = data[chunk_start : chunk_start + _CHUNK_WINDOWS + self.window - 1]
            window_anchors = self._elect(chunk, penalties)
            run_bounds = np.flatnonzero(np.diff(window_anchors, prepend=-1, append=-1))
            anchors = chunk_start + window_anchors[run_bounds[:-1]]

            # Keep only the windows that lie entirely within their anchor's document.
            doc_indices = np.searchsorted(doc_offsets, anchors, "right") - 1
            starts = np.maximum(chunk_start + run_bounds[:-1], doc_offsets[doc_indices])
            ends = np.minimum(
                chunk_start + run_bounds[1:] - 1 + self.window,
                doc_offsets[doc_indices + 1],
            )
            anchors, doc_indices, starts, ends = np.stack(
                [anchors, doc_indices, starts, ends]
            )[:, ends - starts >= self.window]

            padded = np.pad(chunk, self.window)
            suffix_lengths = ends - anchors
            lead_lengths = anchors - starts
            positions = anchors - chunk_start + self.window
            fields = [
                sliding_window_view(padded, self.window)[positions]
                & prefix_masks[suffix_lengths],
                sliding_window_view(padded[::-1].copy(), self.lead)[
                    len(padded) - positions
                ]
                & prefix_masks[lead_lengths, : self.lead],
                _as_bytes(suffix_lengths, 2),
                _as_bytes(lead_lengths, 2),
                _as_bytes(doc_ids[doc_indices] ^ _SIGN, 8),
                _as_bytes(anchors - doc_offsets[doc_indices], 4),
            ]
            yield np.hstack(fields)

    def merge(self, arrays: Sequence[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """Return one sorted array with the earliest entry for each passage, and the spans of later duplicates."""
        rows = np.concatenate([self.empty, *arrays])
        # The stable sort detects presorted runs and merges them in linear time.
        rows = rows[np.argsort(_as_byte_strings(rows), kind="stable")]
        candidates = np.flatnonzero(_equals_previous(rows[:, : self.anchor]))
        duplicates = candidates[
            (rows[candidates, _PASSAGE] == rows[candidates - 1, _PASSAGE]).all(axis=1)
        ]
        later_rows = rows[
            duplicates[
                (rows[duplicates, _ORIGIN] != rows[duplicates - 1, _ORIGIN]).any(axis=1)
            ]
        ]
        spans = _to_absolute_spans(
            later_rows,
            -_decode_int_field(later_rows, _BEHIND),
            _decode_int_field(later_rows, _AHEAD),
        )
        return np.delete(rows, duplicates, axis=0) if len(duplicates) else rows, spans

    def sharing_anchors(self, level: np.ndarray, new_rows: np.ndarray) -> np.ndarray:
        """Return the entries of ``level`` whose anchor also appears in ``new_rows``. Both arrays must be sorted."""
        level_anchors = _as_byte_strings(level[:, : self.anchor])
        new_anchors = new_rows[:, : self.anchor]
        search_keys = _as_byte_strings(new_anchors[~_equals_previous(new_anchors)])
        starts = np.searchsorted(level_anchors, search_keys)
        return level[
            expand_ranges(
                starts, np.searchsorted(level_anchors, search_keys, "right") - starts
            )[1]
        ]

    def repeated_windows(self, rows: np.ndarray) -> np.ndarray:
        """Return the span of each entry's windows that also occur in an earlier entry of the same merged array.

        Two windows with the same lead (number of bytes before the anchor) are equal if their entries match for that
        many bytes backwards and for the remainder forwards. Entries that share a prefix form a contiguous run in the
        longest common prefix (LCP) array.
        """
        same_anchor = _equals_previous(rows[:, : self.anchor])
        rows = rows[same_anchor | np.roll(same_anchor, -1)]
        lead_bytes = rows[:, self.window : self.window + self.lead]
        lead_order = np.argsort(_as_byte_strings(rows[:, self.window :]))
        lead_ranks = np.argsort(lead_order)
        forward_lcp = _common_prefix_lengths(rows[:, : self.window])
        backward_lcp = _common_prefix_lengths(lead_bytes[lead_order])

        origin_order = np.argsort(_as_byte_strings(rows[:, _ORIGIN]))
        origin_ranks = np.cumsum(~_equals_previous(rows[origin_order, _ORIGIN]))
        min_lead = self.window - _decode_int_field(rows, _AHEAD)[origin_order]
        max_lead = _decode_int_field(rows, _BEHIND)[origin_order]
        starts, ends = np.zeros((2, len(rows)), np.int64)
        for lead in range(self.lead + 1):
            has_window = (min_lead <= lead) & (lead <= max_lead)
            candidates = origin_order[has_window]
            candidate_ranks = origin_ranks[has_window]
            forward_groups = np.cumsum(forward_lcp < self.window - lead)[candidates]
            backward_groups = np.cumsum(backward_lcp < lead)[lead_ranks[candidates]]
            _, first_indices, group_ids = np.unique(
                forward_groups << 32 | backward_groups,
                return_index=True,
                return_inverse=True,
            )
            duplicates = candidates[
                candidate_ranks > candidate_ranks[first_indices][group_ids]
            ]
            starts[duplicates], ends[duplicates] = -lead, np.maximum(
                ends[duplicates], self.window - lead
            )
        return _to_absolute_spans(rows, starts, ends)[ends > 0]

    def buckets(self, rows: np.ndarray, num_buckets: int) -> np.ndarray:
        """Assign each entry to one of ``num_buckets`` partitions by hashing only its anchor."""
        words = np.ascontiguousarray(rows[:, : self.anchor]).view("<u8")
        hashes = _hash_words(words.T)
        return (
            (hashes ^ hashes >> np.uint64(32)) * HASH_MULTIPLIER >> np.uint64(33)
        ).astype(np.int64) % num_buckets

    def compress(self, rows: np.ndarray) -> bytes:
        return zstandard.compress(rows.tobytes(), level=1)

    def decompress(self, data: bytes) -> np.ndarray:
        return np.frombuffer(zstandard.decompress(data), np.uint8).reshape(
            -1, self.empty.shape[1]
        )

    def _elect(self, chunk: np.ndarray, penalties: np.ndarray) -> np.ndarray:
        """Return each window's anchor position, using a sliding minimum computed over doubling widths."""
        hashes = self.anchor_hashes(chunk)
        ranks = (hashes >> np.uint64(32)).view(np.int64) | penalties[
            frequency_cells(hashes)
        ].astype(np.int64) << 32
        ranks = ranks << _POSITION_BITS | np.arange(len(ranks))
        width = 1
        while (step := min(width, self.lead + 1 - width)) > 0:
            ranks = np.minimum(ranks[:-step], ranks[step:])
            width = width + step
        return ranks & (2**_POSITION_BITS - 1)


def frequency_cells(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - FREQUENCY_BITS)).view(np.int64)


def _hash_words(words: Sequence[np.ndarray]) -> np.ndarray:
    hashes = HASH_MULTIPLIER
    for word in words:
        hashes = (hashes + word) * HASH_MULTIPLIER
    return hashes


def _as_byte_strings(matrix: np.ndarray) -> np.ndarray:
    return np.ascontiguousarray(matrix).view(f"S{matrix.shape[1]}")[:, 0]


def _equals_previous(matrix: np.ndarray) -> np.ndarray:
    strings = _as_byte_strings(matrix)
    is_equal = np.zeros(len(matrix), bool)
    is_equal[1:] = strings[1:] == strings[:-1]
    return is_equal


def _common_prefix_lengths(matrix: np.ndarray) -> np.ndarray:
    """Return the number of leading bytes that each row shares with the previous row."""
    mismatches = np.ones((len(matrix), matrix.shape[1] + 1), bool)
    mismatches[1:, :-1] = matrix[1:] != matrix[:-1]
    return mismatches.argmax(axis=1)


def _as_bytes(numbers: np.ndarray, width: int) -> np.ndarray:
    return numbers.astype(f">i{width}").view(np.uint8).reshape(-1, width)


def _decode_int_field(rows: np.ndarray, field: slice) -> np.ndarray:
    field_bytes = np.ascontiguousarray(rows[:, field])
    return field_bytes.view(f">i{field_bytes.shape[1]}")[:, 0].astype(np.int64)


def _to_absolute_spans(
    rows: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Convert ``starts`` and ``ends``, relative to the anchors of ``rows``, to spans with document offsets."""
    offsets = _decode_int_field(rows, _OFFSET)
    return np.column_stack(
        [_decode_int_field(rows, _DOC) ^ _SIGN, offsets + starts, offsets + ends]
    )
