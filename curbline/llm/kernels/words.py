"""Vectorized word splitting, dictionary encoding and hashing for batches of texts.

A word is a run of any characters except ASCII whitespace (space, and tab through carriage return).
"""

from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from curbline.llm.kernels.arrays import (
    lengths_to_offsets,
    reduce_rows,
    concat_ranges,
    offsets_to_row_indices,
    find_run_offsets,
)

SLICE_BYTES = 2 << 20
ROLLING_HASH_BASE = np.uint64(0x9E3779B97F4A7C15)

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def iter_text_slices(
    texts: pa.Array, target_bytes: int = SLICE_BYTES
) -> Iterator[slice]:
    """Batch whole texts into slices of about ``target_bytes`` bytes to keep intermediate arrays small."""
    starts = lengths_to_offsets(pc.binary_length(texts).fill_null(0).to_numpy())[:-1]
    offsets = find_run_offsets(starts // target_bytes).tolist()
    return map(slice, offsets, offsets[1:])


def to_utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes and per-text offsets. Nulls are treated as empty strings."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_string_array(data: np.ndarray, offsets: np.ndarray) -> pa.LargeStringArray:
    """Wrap a byte buffer and its offsets in an Arrow string array without copying."""
    return pa.LargeStringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(data)
    )


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Hash each string to a uint64 by summing its 8-byte blocks, each mixed with its offset and length."""
    data, offsets = to_utf8_bytes(strings)
    block_counts = np.diff(offsets) // 8 + 1
    block_offsets = 8 * concat_ranges(np.zeros_like(block_counts), block_counts)
    positions = np.repeat(offsets[:-1], block_counts) + block_offsets
    lengths = np.minimum(np.repeat(offsets[1:], block_counts) - positions, 8)
    uint64_windows = np.ndarray(
        len(data) + 1, "<u8", np.append(data, np.zeros(8, np.uint8)), strides=1
    )
    mixed = mix64(
        mix64(uint64_windows[positions] & _LOW_BYTE_MASKS[lengths])
        ^ (2 * block_offsets + lengths).view(np.uint64)
    )
    return reduce_rows(mixed.view(np.int64), lengths_to_offsets(block_counts)).view(
        np.uint64
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective mix to 64-bit integers, using the SplitMix64 finalizer constants."""
    mixed = values.astype(np.uint64) + ROLLING_HASH_BASE
    mixed = (mixed ^ (mixed >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    mixed = (mixed ^ (mixed >> 27)) * np.uint64(0x94D049BB133111EB)
    return mixed ^ (mixed >> 31)


class WordSpans:
    """Byte spans of the words in a batch of texts, in reading order: word ``i`` is ``data[start[i]:end[i]]``.

    ``bounds`` holds the per-text word offsets, and ``byte_bounds`` the per-text byte offsets.
    """

    def __init__(self, texts: pa.Array):
        self.data, self.byte_bounds = to_utf8_bytes(texts)
        self._in_word = (self.data != ord(" ")) & (
            (self.data < ord("\t")) | (self.data > ord("\r"))
        )
        continues_word = np.zeros(len(self.data) + 1, bool)
        continues_word[1:-1] = self._in_word[1:] & self._in_word[:-1]
        continues_word[self.byte_bounds] = False
        self.start = np.flatnonzero(self._in_word & ~continues_word[:-1])
        self.end = np.flatnonzero(self._in_word & ~continues_word[1:]) + 1
        self.bounds = np.searchsorted(self.start, self.byte_bounds)

    def __len__(self) -> int:
        return len(self.start)

    @cached_property
    def text(self) -> np.ndarray:
        """The index of the text that each word belongs to."""
        return offsets_to_row_indices(self.bounds)

    @property
    def vocabulary(self) -> pa.Array:
        """The distinct words."""
        return self._encoded.dictionary

    @property
    def ids(self) -> np.ndarray:
        """The vocabulary index of each word."""
        return self._encoded.indices.to_numpy()

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word. Unlike ids, hashes are stable across batches."""
        return hash_strings(self.vocabulary)[self.ids]

    def characters_before(
        self, positions: np.ndarray, text_indices: np.ndarray
    ) -> np.ndarray:
        """Convert byte positions in ``data`` to code point offsets from the start of the given texts."""
        continuation_bytes = np.flatnonzero((self.data & 0xC0) == 0x80)
        starts = self.byte_bounds[text_indices]
        return (
            positions
            - starts
            - (
                np.searchsorted(continuation_bytes, positions)
                - np.searchsorted(continuation_bytes, starts)
            )
        )

    @cached_property
    def _encoded(self) -> pa.DictionaryArray:
        return to_string_array(
            self.data[self._in_word], lengths_to_offsets(self.end - self.start)
        ).dictionary_encode()
