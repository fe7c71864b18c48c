from collections import Counter, defaultdict

import numpy as np
import pytest

from curbline.llm.kernels.bins import pack_bins
from curbline.llm.packing import SequenceLimits, pack_examples
from curbline.llm.queries import (
    PACKING_TOKENIZER,
    packed_pieces,
    resolve_tokenizer_path,
)
from tests.llm.corpus import (
    checksum,
    documents,
    make_edge_case_rows,
    prose,
    with_clashing_columns,
)
from tests.llm.test_tokens import encode_with_reference_tokenizer
from tests.support import create_df, read_table_rows


def unpack_sequences(sequences, limits):
    """Yield each segment and its token ids, asserting that every sequence is contiguous and within the limits."""
    assert len({sequence.sequence_id for sequence in sequences}) == len(sequences)
    for _, ids, segments in sequences:
        assert [segment.offset for segment in segments] + [len(ids)] == [
            0,
            *np.cumsum([s.length for s in segments]),
        ]
        assert len(ids) <= limits.tokens and len(segments) <= limits.segments
        assert sum(segment.loss_tokens for segment in segments) <= limits.loss_tokens
        for segment in segments:
            segment_tokens = ids[segment.offset : segment.offset + segment.length]
            assert checksum(segment_tokens) == segment.ids_crc32
            yield segment, segment_tokens


def test_bin_packing_pairs_complementary_items():
    long_prompts = [[40, 1, 2]] * 50
    long_answers = [[10, 1, 10]] * 50
    bins = pack_bins(np.array(long_prompts + long_answers).T, np.array([100, 8, 24]))
    assert len(bins) == 25 and sorted(item for items in bins for item in items) == list(
        range(100)
    )


def test_instruction_packing_respects_token_segment_and_loss_limits(spark):
    # Synthetic prompts and answers.
    sizes = np.random.default_rng(0).integers(0, 14, (600, 2)).tolist() + [
        [150, 3],
        [3, 150],
    ]
    rows = [
        (i, prose(i, prompt_words), prose(-i, answer_words))
        for i, (prompt_words, answer_words) in enumerate(sizes)
    ]
    limits = SequenceLimits(tokens=256, segments=5, loss_tokens=128)
    examples = create_df(
        spark, "doc_id long, question string, text string", rows
    ).coalesce(1)
    sequences = pack_examples(
        examples, resolve_tokenizer_path(PACKING_TOKENIZER), 1, limits, "question", 200
    ).collect()

    ids = defaultdict(list)
    masks = defaultdict(list)
    piece_counts = Counter()
    for segment, segment_tokens in sorted(unpack_sequences(sequences, limits)):
        assert segment.start == len(ids[segment.doc_id])
        ids[segment.doc_id] += segment_tokens
        masks[segment.doc_id] += [False] * (segment.length - segment.loss_tokens) + [
            True
        ] * segment.loss_tokens
        piece_counts[segment.doc_id] += 1
    for i, question, text in rows:
        prompt = encode_with_reference_tokenizer(PACKING_TOKENIZER, question)
        answer = [*encode_with_reference_tokenizer(PACKING_TOKENIZER, text), 1]
        assert ids[i] == prompt + answer and masks[i] == [False] * len(prompt) + [
            True
        ] * len(answer)
        assert (piece_counts[i] == 1) == (len(ids[i]) <= 256 and len(answer) <= 128)
    lower_bound = max(
        sum(map(len, ids.values())) / 256,
        piece_counts.total() / 5,
        sum(map(sum, masks.values())) / 128,
    )
    assert len(sequences) < 1.2 * lower_bound


def test_each_token_of_edge_case_rows_is_packed_exactly_once(spark):
    expected = Counter()
    for i, text, _ in make_edge_case_rows():
        ids = [*encode_with_reference_tokenizer(PACKING_TOKENIZER, text), 1]
        expected.update(
            (i, start, len(ids), *ids[start : start + 2048])
            for start in range(0, len(ids), 2048)
        )
    docs = with_clashing_columns(documents(spark, make_edge_case_rows()))
    pieces = unpack_sequences(
        pack_examples(docs, resolve_tokenizer_path(PACKING_TOKENIZER), 1).collect(),
        SequenceLimits(),
    )
    assert (
        Counter(
            (segment.doc_id, segment.start, segment.doc_tokens, *tokens)
            for segment, tokens in pieces
        )
        == expected
    )


def test_handles_empty_input_and_rejects_invalid_limits(spark):
    assert (
        pack_examples(
            documents(spark, []), resolve_tokenizer_path(PACKING_TOKENIZER), 1
        ).collect()
        == []
    )
    with pytest.raises(ValueError):
        SequenceLimits(segments=0)


def test_packed_pieces_covers_all_tokens_with_little_padding(spark, supplied):
    pieces = sorted(packed_pieces(spark, supplied).collect())
    docs = read_table_rows(supplied, "documents")
    ids = {
        doc["doc_id"]: [
            *encode_with_reference_tokenizer(PACKING_TOKENIZER, doc["text"]),
            1,
        ]
        for doc in docs
    }
    covered = Counter()
    for doc_id, start, length, crc, doc_tokens, _, _ in pieces:
        assert (start, crc, doc_tokens) == (
            covered[doc_id],
            checksum(ids[doc_id][start:][:length]),
            len(ids[doc_id]),
        )
        covered[doc_id] += length
    assert covered == {doc_id: len(tokens) for doc_id, tokens in ids.items()}
    assert covered.total() > 0.985 * 2048 * len({piece.sequence_id for piece in pieces})
