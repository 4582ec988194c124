"""Cached tokenisation that encodes each distinct text segment once.

In a BPE vocabulary, some byte pairs never occur within a token, such as a letter followed by a space.
Splitting between them yields roughly word-sized segments, most of which are already in the worker's cache.
"""

from __future__ import annotations

import os
from array import array
from collections.abc import Callable

import numpy as np
import pyarrow as pa

from tallyport.llm.batches import unflatten_bytes, flatten_bytes

# Per-worker cache limits: entry count and bytes per segment. Frequent segments appear early, so there is no eviction.
_MEMO_SEGMENTS = 600_000
_MEMO_SEGMENT_BYTES = 32


def get_vocabulary_path(filename: str) -> str:
    """Return the path of a vocabulary file in the directory set by the ``TOKENIZER_DIR`` environment variable."""
    return os.path.join(os.environ["TOKENIZER_DIR"], filename)


def encode_by_segments(
    texts: pa.Array,
    can_split: np.ndarray,
    encode: Callable[[list[str]], list[list[int]]],
    cache: dict[bytes, bytes],
) -> pa.ListArray:
    """Split each text into segments and return its token ids.

    ``can_split[a, b]`` is true if no token spans the byte pair ``a, b``. Only segments missing from ``cache``
    are passed to ``encode``.
    """
    data, text_offsets = flatten_bytes(texts)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = can_split.take(data[:-1].astype(np.uint16) << 8 | data[1:])
    is_boundary[text_offsets] = True
    boundaries = np.flatnonzero(is_boundary)

    segments = unflatten_bytes(data, boundaries).dictionary_encode()
    unique_segments = segments.dictionary.to_numpy(zero_copy_only=False).tolist()
    encoded = list(map(cache.get, unique_segments))
    cache_misses = [i for i, ids in enumerate(encoded) if ids is None]
    for i, ids in zip(
        cache_misses, encode([unique_segments[i].decode() for i in cache_misses])
    ):
        encoded[i] = array("i", ids).tobytes()
        if (
            len(cache) < _MEMO_SEGMENTS
            and len(unique_segments[i]) <= _MEMO_SEGMENT_BYTES
        ):
            cache[unique_segments[i]] = encoded[i]

    id_bytes, id_offsets = flatten_bytes(
        pa.array(encoded, pa.large_binary()).take(segments.indices)
    )
    return pa.ListArray.from_arrays(
        id_offsets[np.searchsorted(boundaries, text_offsets)] // 4,
        id_bytes.view(np.int32),
    )
