import itertools

import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from curbline.llm.kernels.words import WordSpans, hash_strings
from tests.llm.corpus import split_words


@given(st.lists(st.none() | st.text("aé \t\n\x0b\x1f\x00")))
def test_words_and_offsets_match_reference(texts):
    words = WordSpans(pa.array(texts, pa.string()))
    starts, ends = (
        words.characters_before(positions, words.text)
        for positions in (words.start, words.end)
    )
    expected = [word for text in texts for word in split_words(text)]
    assert [
        texts[text_index][start:end]
        for text_index, start, end in zip(words.text, starts, ends)
    ] == expected
    assert words.vocabulary.take(words.ids).to_pylist() == expected


def test_hashes_of_similar_strings_are_unique_unbiased_and_batch_independent():
    strings = [
        "".join(letters)
        for length in range(18)
        for letters in itertools.product("\x00a", repeat=length)
    ]
    hashes = hash_strings(pa.array(strings))
    assert len(np.unique(hashes)) == len(strings)
    assert (
        np.abs(
            np.unpackbits(hashes.view(np.uint8)).reshape(-1, 64).mean(axis=0) - 0.5
        ).max()
        < 0.02
    )
    assert np.array_equal(hash_strings(pa.array(strings[::-7])), hashes[::-7])
