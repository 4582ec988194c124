"""Helpers for vectorised processing of Arrow text batches as flat NumPy arrays."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from tallyport.llm.frames import utf8_bytes

# Fibonacci hashing multiplier (2**64 / golden ratio). It is odd and mixes any change into the hash's high bits.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

SPACE = ord(" ")

_SLICE_BYTES = 2 * 2**20


def apply_text_udf(
    func: Callable[[pa.Array], pa.Array], result_type: str, text: Column
) -> Column:
    """Apply ``func`` as an Arrow UDF that returns one result per UTF-8 text. Nulls are passed as empty texts."""

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            # Yield each slice's results immediately, since they can be larger than the input.
            yield from (
                func(texts[batch_slice]) for batch_slice in iter_batch_slices(texts)
            )
        # Workers are reused across tasks, and their allocators would otherwise retain every operator's peak memory.
        pa.default_memory_pool().release_unused()
        pa.system_memory_pool().release_unused()

    # Mark the UDF nondeterministic so Spark does not inline it into every filter and projection that uses its result.
    return arrow_udf(process_batches, result_type).asNondeterministic()(
        utf8_bytes(text)
    )


def iter_batch_slices(texts: pa.Array) -> Iterator[slice]:
    """Split a batch into slices of about 2 MiB of whole texts, so task memory is bounded by the longest text."""
    offsets = flatten_bytes(texts)[1]
    boundaries = [
        0,
        *(np.flatnonzero(np.diff(offsets[:-1] // _SLICE_BYTES)) + 1).tolist(),
        len(texts),
    ]
    return map(slice, boundaries, boundaries[1:])


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of a null-free array's bytes and its ``len(values) + 1`` value offsets."""
    values = values.cast(pa.large_binary())
    _, offset_buffer, data = values.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def unflatten_bytes(data: np.ndarray | bytes, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from bytes and offsets. The inverse of ``flatten_bytes``."""
    return pa.Array.from_buffers(
        pa.large_binary(),
        len(offsets) - 1,
        [None, pa.py_buffer(offsets), pa.py_buffer(data)],
    )


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offsets of consecutive ranges, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def expand_ranges(
    starts: np.ndarray, sizes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Expand integer ranges into parallel arrays of range indices and values."""
    range_indices = np.repeat(np.arange(len(sizes)), sizes)
    return (
        range_indices,
        np.arange(len(range_indices))
        + (starts - sizes_to_offsets(sizes)[:-1])[range_indices],
    )


def sliding_uint64(data: np.ndarray | bytes) -> np.ndarray:
    """Return the little-endian uint64 starting at each byte offset, zero-padding past the end of the data."""
    return np.ndarray(len(data), "<u8", bytes(data) + bytes(8), strides=(1,))


class HashSet(NamedTuple):
    """Sorted 64-bit hashes with a prefilter on their leading bits that rejects most misses in one lookup."""

    hashes: np.ndarray
    occupied: np.ndarray

    @classmethod
    def of(cls, sorted_hashes: np.ndarray) -> HashSet:
        prefix_bits = max(18, len(sorted_hashes).bit_length() + 3)
        occupied = np.zeros(2**prefix_bits, bool)
        occupied[sorted_hashes >> np.uint64(64 - prefix_bits)] = True
        return cls(sorted_hashes, occupied)

    def find(self, probes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of the matching probes and the first position of each in ``hashes``."""
        prefixes = probes >> np.uint64(65 - len(self.occupied).bit_length())
        candidates = np.flatnonzero(self.occupied[prefixes.view(np.int64)])
        positions = np.searchsorted(self.hashes, probes[candidates]).clip(
            max=len(self.hashes) - 1
        )
        is_match = self.hashes[positions] == probes[candidates]
        return candidates[is_match], positions[is_match]
