"""Per-text repetition metrics."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from curbline.llm.kernels.arrays import (
    lengths_to_offsets,
    count_occurrences,
    reduce_rows,
    offsets_to_row_indices,
)
from curbline.llm.kernels.words import (
    ROLLING_HASH_BASE,
    WordSpans,
    to_string_array,
    mix64,
)

SYMBOLS = b"#*$%&|<>"
WINDOW_WORDS = 5


def compute_repetition_counts(
    texts: pa.Array, top_sizes: list[int], duplicate_sizes: list[int]
) -> dict[str, np.ndarray]:
    """Compute the per-text counts described in :func:`curbline.llm.quality.repetition_report`."""
    words = WordSpans(texts)
    word_lengths = pc.utf8_length(words.vocabulary).to_numpy()[words.ids]
    char_offsets = lengths_to_offsets(word_lengths)
    is_symbol = np.isin(np.arange(256), list(SYMBOLS))
    counts = {
        "n_words": np.diff(words.bounds),
        "word_chars": np.diff(char_offsets[words.bounds]),
        "n_symbols": np.diff(
            np.searchsorted(np.flatnonzero(is_symbol[words.data]), words.byte_bounds)
        ),
    }
    counts["n_dup_lines"], counts["dup_line_chars"] = _count_duplicate_lines(
        words, char_offsets
    )
    for n, starts, occurrences in _find_repeated_ngrams(
        words, max(WINDOW_WORDS, *top_sizes, *duplicate_sizes, 1)
    ):
        if n in top_sizes:
            covered_chars = occurrences * (
                char_offsets[starts + n] - char_offsets[starts]
            )
            counts[f"top_{n}gram_chars"] = reduce_rows(
                covered_chars, np.searchsorted(starts, words.bounds), np.maximum
            )
        if n in duplicate_sizes or n == WINDOW_WORDS:
            in_repeated_ngram = np.zeros(len(words), bool)
            for shift in range(n):
                in_repeated_ngram[starts + shift] = True
            positions = np.flatnonzero(in_repeated_ngram)
            offsets = np.searchsorted(positions, words.bounds)
            counts[f"dup_{n}gram_chars"] = reduce_rows(word_lengths[positions], offsets)
            if n == WINDOW_WORDS:
                counts["n_repeat_words"] = np.diff(offsets)
    return counts


def _find_repeated_ngrams(
    words: WordSpans, max_n: int
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield n, start positions and occurrence counts of n-grams repeated within a text, for n from 2 to ``max_n``.

    A rolling hash is extended by one word for each n. Only a repeated n-gram can extend to a longer repeated one, so
    in ordinary prose almost all positions are pruned in the first few iterations.
    """
    word_hashes = mix64((words.text << 32) | words.ids)
    text_end = words.bounds[1:][words.text]
    starts = np.arange(len(words))
    hashes = word_hashes
    for n in range(2, max_n + 1):
        in_bounds = starts + n <= text_end[starts]
        starts = starts[in_bounds]
        hashes = hashes[in_bounds] * ROLLING_HASH_BASE + word_hashes[starts + n - 1]
        occurrences = count_occurrences(hashes)
        is_repeated = occurrences > 1
        starts = starts[is_repeated]
        hashes = hashes[is_repeated]
        yield n, starts, occurrences[is_repeated]


def _count_duplicate_lines(
    words: WordSpans, char_offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Count each text's non-blank lines that duplicate an earlier line, and the characters in their words."""
    lines = pc.split_pattern(to_string_array(words.data, words.byte_bounds), "\n")
    offsets = lines.offsets.to_numpy()
    flat_lines = lines.flatten()
    text_indices = offsets_to_row_indices(offsets)
    line_starts = (
        lengths_to_offsets(pc.binary_length(flat_lines).to_numpy() + 1)[:-1]
        - text_indices
    )
    line_chars = np.diff(
        char_offsets[np.append(np.searchsorted(words.start, line_starts), len(words))]
    )
    is_duplicate = line_chars > 0
    is_duplicate[
        np.unique(
            (text_indices << 32) | flat_lines.dictionary_encode().indices.to_numpy(),
            return_index=True,
        )[1]
    ] = False
    return reduce_rows(is_duplicate, offsets), reduce_rows(
        line_chars * is_duplicate, offsets
    )
