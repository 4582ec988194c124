"""Tokenize a batch of texts into lowercase words."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallyport.llm.batches import SPACE, sizes_to_offsets, flatten_bytes, expand_ranges

WHITE_SPACE = b" \t\n\v\f\r"
ASCII_NON_ALPHANUMERIC = bytes(code for code in range(128) if not chr(code).isalnum())


class Words(NamedTuple):
    """The words of a batch of texts, indexed consecutively across the batch.

    ``joined`` holds each word followed by one space, with word ``i`` starting at ``offsets[i]``. Text ``t`` spans
    words ``first[t]`` to ``first[t + 1]`` (exclusive). ``origins[i]`` is the word's byte offset in its source text.
    """

    joined: bytes
    offsets: np.ndarray
    first: np.ndarray
    origins: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def windows(self, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return ``(text index, start word, end word)`` arrays for all sliding windows of ``length`` words.

        A text with fewer words gets a single window covering all of them, or no window if it has none.
        """
        widths = np.minimum(self.counts, length)
        text_indices, starts = expand_ranges(
            self.first[:-1], np.where(widths > 0, self.counts - widths + 1, 0)
        )
        return text_indices, starts, starts + widths[text_indices]

    def phrases(self, starts: np.ndarray, ends: np.ndarray) -> list[bytes]:
        """Return the words in each range, joined by single spaces."""
        joined = self.joined
        return [
            joined[lo:hi]
            for lo, hi in zip(
                self.offsets[starts].tolist(), (self.offsets[ends] - 1).tolist()
            )
        ]


def split_words(texts: pa.Array, separators: bytes) -> Words:
    """Lowercase ASCII letters and split on runs of ``separators``, which must be ASCII and include the space."""
    empty, space = (pa.scalar(value, texts.type) for value in (b"", b" "))
    data, text_offsets = flatten_bytes(pc.binary_join_element_wise(texts, empty, space))
    translation_table = bytes(
        SPACE if code in separators else code for code in range(256)
    ).lower()
    normalized = np.frombuffer(data.tobytes().translate(translation_table), np.uint8)

    keep_mask = normalized != SPACE
    word_boundaries = np.flatnonzero(np.diff(keep_mask, prepend=False))
    starts = word_boundaries[0::2]
    ends = word_boundaries[1::2]
    keep_mask[ends] = True
    first_word_idx = np.searchsorted(starts, text_offsets)
    source_offsets = starts - np.repeat(text_offsets[:-1], np.diff(first_word_idx))
    return Words(
        normalized[keep_mask].tobytes(),
        sizes_to_offsets(ends - starts + 1),
        first_word_idx,
        source_offsets,
    )
