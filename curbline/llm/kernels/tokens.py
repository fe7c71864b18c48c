"""Encode texts with a ``tokenizers`` tokenizer, caching results so each distinct word is tokenized only once."""

import itertools
import zlib
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from curbline.llm.kernels.arrays import lengths_to_offsets, lookup_sorted, concat_ranges
from curbline.llm.kernels.words import to_string_array, hash_strings, to_utf8_bytes

_REMEMBERED_IDS = 10_000_000
_CHUNK_BATCH_SIZE = 128

_BYTE_VALUES = np.arange(256)
_IS_ASCII_LETTER = ((_BYTE_VALUES | 0x20) >= ord("a")) & (
    (_BYTE_VALUES | 0x20) <= ord("z")
)
_IS_VISIBLE_ASCII = (_BYTE_VALUES > 0x20) & (_BYTE_VALUES < 0x7F)
# In UTF-8, all non-ASCII whitespace starts with byte C2, E1, E2 or E3.
_IS_NON_SPACE_LEAD_BYTE = _IS_VISIBLE_ASCII | (
    (_BYTE_VALUES > 0xC2) & ((_BYTE_VALUES < 0xE1) | (_BYTE_VALUES > 0xE3))
)
# The character that represents a space in a byte-level vocabulary.
_SPACE_MARKER = "Ġ"

# Covers every kind of split point, plus some positions that must not be split.
_PROBE_TEXTS = [
    "It's a  test,\tof 12 345 cuts.\nÉlan 'twas\n\n да нет \u00a0x \u2003 y\r\n z \n",
    " e.g.,a",
    "one\ntwo...",
]


class ChunkedEncoder:
    """Produces exactly the ids of ``Tokenizer.encode(text, add_special_tokens=False)``, many times faster.

    Texts are split into roughly word-sized chunks at boundaries that no token crosses. Each chunk's ids are stored in
    a bounded cache keyed by its 64-bit hash. If splitting changes how the tokenizer encodes the probe texts, the
    encoder falls back to encoding whole texts.
    """

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        self._begins_word = _IS_NON_SPACE_LEAD_BYTE & ~np.isin(
            _BYTE_VALUES, [token.content.encode()[0] for token in added_tokens]
        )

        # A vocabulary marks word boundaries on either the last or the first token of a word.
        self._suffix = getattr(self._tokenizer.model, "end_of_word_suffix", None)
        vocabulary = self._tokenizer.get_vocab()
        self._marked = np.zeros(max(vocabulary.values()) + 1, bool)
        for token, token_id in vocabulary.items():
            self._marked[token_id] = (
                token.endswith(self._suffix)
                if self._suffix
                else token.startswith(_SPACE_MARKER)
            )

        self._cuts_words = not any(
            token.lstrip or token.rstrip or set(token.content) & set(" \n.,")
            for token in added_tokens
        )
        self._forget()
        expected_ids, _ = self._encode_each([probe.encode() for probe in _PROBE_TEXTS])
        self._cuts_words &= np.array_equal(
            self.encode(pa.array(_PROBE_TEXTS))[0], expected_ids
        )
        self._forget()

    def encode(
        self, texts: pa.Array, eos_id: int | None = None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return token ids and per-text offsets, appending ``eos_id`` to each text if given. Nulls count as empty."""
        data, text_offsets = to_utf8_bytes(texts)
        chunk_offsets = self._cut(data, text_offsets)
        chunks = to_string_array(data, chunk_offsets).dictionary_encode()
        cache_indices = self._entries(chunks.dictionary)
        starts = self._bounds[cache_indices]
        chunk_indices = chunks.indices.to_numpy()
        lengths = (self._bounds[cache_indices + 1] - starts)[chunk_indices]
        ids = self._ids[concat_ranges(starts[chunk_indices], lengths)]
        offsets = lengths_to_offsets(lengths)[
            np.searchsorted(chunk_offsets, text_offsets)
        ]
        if eos_id is None:
            return ids, offsets
        return np.insert(ids, offsets[1:], eos_id), offsets + np.arange(len(offsets))

    def _cut(self, data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
        """Split before a word's leading space, before its trailing period or comma, and around a single newline."""
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[text_offsets] = True
        if self._cuts_words:
            spaces = np.flatnonzero((data == ord(" ")) & ~is_boundary[1:])
            punctuation = np.flatnonzero((data == ord(".")) | (data == ord(",")))
            newlines = np.flatnonzero(
                (data == ord("\n")) & ~is_boundary[1:] & ~is_boundary[:-1]
            )
            newlines = newlines[
                _IS_VISIBLE_ASCII[data[newlines - 1]]
                & self._begins_word[data[newlines + 1]]
            ]
            is_boundary[spaces[self._begins_word[data[spaces + 1]]]] = is_boundary[
                punctuation[_IS_ASCII_LETTER[data[punctuation - 1]]]
            ] = True
            is_boundary[newlines] = is_boundary[newlines + 1] = True
        return np.flatnonzero(is_boundary)

    def _entries(self, chunks: pa.Array) -> np.ndarray:
        """Return the cache index of each distinct chunk, encoding and caching any misses."""
        if len(self._ids) > _REMEMBERED_IDS:
            self._forget()
        hashes = hash_strings(chunks)
        order = np.argsort(hashes)
        cache_indices = np.empty(len(chunks), np.int64)
        cache_indices[order] = lookup_sorted(
            self._hashes, self._entry, hashes[order], default=-1
        )
        misses = order[cache_indices[order] < 0]

        is_word = pc.match_substring_regex(chunks.take(misses), r"^ \pL+$").to_numpy(
            zero_copy_only=False
        )
        word_indices = misses[is_word & self._cuts_words]
        other_indices = misses[~(is_word & self._cuts_words)]
        chunk_bytes = chunks.cast(pa.large_binary())
        encoded = [
            encode(batch)
            for encode, indices in (
                (self._encode_words, word_indices),
                (self._encode_each, other_indices),
            )
            for batch in itertools.batched(
                chunk_bytes.take(indices).to_numpy(zero_copy_only=False),
                _CHUNK_BATCH_SIZE,
            )
        ]
        if encoded:
            ids, lengths = map(np.concatenate, zip(*encoded))
            self._bounds = np.concatenate(
                [self._bounds, len(self._ids) + np.cumsum(lengths)]
            )
            self._ids = np.concatenate([self._ids, ids])
            cache_indices[np.concatenate([word_indices, other_indices])] = len(
                self._hashes
            ) + np.arange(len(misses))
            insert_at = np.searchsorted(self._hashes, hashes[misses])
            self._hashes, self._entry = np.insert(
                self._hashes, insert_at, hashes[misses]
            ), np.insert(self._entry, insert_at, cache_indices[misses])
        return cache_indices

    def _encode_each(self, texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Encode each text separately and return the concatenated ids and per-text token counts."""
        decoded = [text.decode(errors="replace") for text in texts]
        ids = [
            encoding.ids
            for encoding in self._tokenizer.encode_batch_fast(
                decoded, add_special_tokens=False
            )
        ]
        return np.fromiter(itertools.chain(*ids), np.int32), np.fromiter(
            map(len, ids), np.int64
        )

    def _encode_words(self, words: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Encode plain words as one text and split at the word boundary markers. Twice as fast as ``_encode_each``."""
        ids, _ = self._encode_each([b"".join(words)])
        boundaries = np.flatnonzero(self._marked[ids])
        if len(boundaries) != len(words):
            return self._encode_each(words)
        return ids, (
            np.diff(boundaries, prepend=-1)
            if self._suffix
            else np.diff(boundaries, append=len(ids))
        )

    def _forget(self) -> None:
        self._hashes, self._entry = np.empty(0, np.uint64), np.empty(0, np.int32)
        self._ids, self._bounds = np.empty(0, np.int32), np.zeros(1, np.int64)


def compute_checksums(ids: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Compute the unsigned CRC-32 of each row's ids, serialized as little-endian 32-bit integers."""
    ids, row_offsets = np.ascontiguousarray(ids, "<i4"), offsets.tolist()
    return np.array(
        [
            zlib.crc32(ids[start:end])
            for start, end in zip(row_offsets, row_offsets[1:])
        ],
        np.int64,
    )
