"""Pack examples into training sequences, subject to limits on tokens, segments and loss tokens."""

from collections.abc import Iterator
from dataclasses import astuple, dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from curbline.llm.kernels.arrays import (
    to_list_array,
    to_struct_array,
    lengths_to_offsets,
    offsets_to_row_indices,
)
from curbline.llm.kernels.bins import pack_bins
from curbline.llm.kernels.tokens import ChunkedEncoder, compute_checksums
from curbline.llm.kernels.words import iter_text_slices
from curbline.llm.tokenizing import BroadcastTokenizer

_SEQUENCE_SCHEMA = """
    sequence_id long, input_ids array<int>,
    segments array<struct<
        doc_id long, start long, length long, ids_crc32 long, doc_tokens long, offset long, loss_tokens long>>"""


@dataclass(frozen=True)
class SequenceLimits:
    """Maximum number of tokens, segments and loss tokens per sequence."""

    tokens: int = 2048
    segments: int = 128
    loss_tokens: int = 2048

    def __post_init__(self):
        if min(astuple(self)) < 1:
            raise ValueError("Every limit must be at least 1.")


class _Piece(NamedTuple):
    doc_id: int | None
    doc_tokens: int
    start: int
    loss_tokens: int
    ids: np.ndarray


def pack_examples(
    examples: DataFrame,
    tokenizer_path: str,
    eos_id: int,
    limits: SequenceLimits = SequenceLimits(),
    prompt_col: str | None = None,
    buffer_size: int = 4096,
) -> DataFrame:
    """Return one row per packed sequence, with a unique ``sequence_id``, unpadded ``input_ids`` and ``segments``.

    Each example is encoded as ``prompt_col`` (if given), then ``text``, then ``eos_id``. Only prompt tokens are masked
    from the loss. An example is split only if it exceeds a limit on its own, into the longest pieces the limits allow.
    Each segment describes one piece: its ``doc_id``, its ``start`` within the example's ``doc_tokens``, its ``length``,
    ``ids_crc32`` and ``offset`` in the sequence, and ``loss_tokens``, the number of trailing tokens in the loss.

    Each task packs its own partition, buffering ``buffer_size`` pieces at a time, so there is no shuffle. Every row is
    a separate example, even with a null or duplicate ID. Null texts and prompts are treated as empty. Ties are broken
    by the smaller ID.
    """
    tokenizer = BroadcastTokenizer(examples.sparkSession, tokenizer_path)

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        next_id = TaskContext.get().partitionId() << 32
        for sequences in _pack_pieces(
            _split_into_pieces(batches, tokenizer.encoder(), eos_id, limits),
            limits,
            buffer_size,
        ):
            yield _to_record_batch(sequences, next_id)
            next_id += len(sequences)

    return (
        examples.select(
            "doc_id",
            (examples[prompt_col] if prompt_col else lit("")).alias("prompt"),
            "text",
        )
        # Row order must be deterministic so that a retried task produces the same sequences.
        .sortWithinPartitions("doc_id", "prompt", "text").mapInArrow(
            pack_partition, _SEQUENCE_SCHEMA
        )
    )


def _split_into_pieces(
    batches: Iterator[pa.RecordBatch],
    encoder: ChunkedEncoder,
    eos_id: int,
    limits: SequenceLimits,
) -> Iterator[_Piece]:
    for batch in (
        full_batch[text_slice]
        for full_batch in batches
        for text_slice in iter_text_slices(full_batch["text"])
    ):
        prompt_ids, prompt_offsets = encoder.encode(batch["prompt"])
        text_ids, text_offsets = encoder.encode(batch["text"], eos_id)
        prompts = np.split(prompt_ids, prompt_offsets[1:-1])
        texts = np.split(text_ids, text_offsets[1:-1])
        for doc_id, prompt, text in zip(batch["doc_id"].to_pylist(), prompts, texts):
            token_ids = np.concatenate([prompt, text])
            start = 0
            while start < len(token_ids):
                loss_start = max(start, len(prompt))
                end = min(
                    len(token_ids),
                    start + limits.tokens,
                    loss_start + limits.loss_tokens,
                )
                yield _Piece(
                    doc_id,
                    len(token_ids),
                    start,
                    max(0, end - loss_start),
                    token_ids[start:end],
                )
                start = end


def _pack_pieces(
    pieces: Iterator[_Piece], limits: SequenceLimits, buffer_size: int
) -> Iterator[list[list[_Piece]]]:
    """Yield the packed sequences for each buffer. The last one is rarely full, so it carries over to the next buffer."""

    def pack_buffer(buffer: list[_Piece]) -> list[list[_Piece]]:
        demands = np.array(
            [
                [len(piece.ids) for piece in buffer],
                [1] * len(buffer),
                [piece.loss_tokens for piece in buffer],
            ]
        )
        return [
            [buffer[index] for index in indices]
            for indices in pack_bins(demands, np.array(astuple(limits)))
        ]

    buffer, carryover_count = [], 0
    for piece in pieces:
        buffer.append(piece)
        if len(buffer) >= carryover_count + buffer_size:
            *sequences, buffer = pack_buffer(buffer)
            carryover_count = len(buffer)
            if sequences:
                yield sequences
    if buffer:
        yield pack_buffer(buffer)


def _to_record_batch(sequences: list[list[_Piece]], first_id: int) -> pa.RecordBatch:
    doc_ids, doc_tokens, starts, loss_tokens, token_ids = zip(
        *(piece for sequence in sequences for piece in sequence)
    )
    piece_offsets = lengths_to_offsets(
        np.array([len(sequence) for sequence in sequences])
    )
    token_offsets = lengths_to_offsets(np.array([len(piece) for piece in token_ids]))
    token_ids, sequence_offsets = (
        np.concatenate(token_ids),
        token_offsets[piece_offsets],
    )
    segments = to_struct_array(
        doc_id=pa.array(doc_ids, pa.int64()),
        start=np.array(starts),
        length=np.diff(token_offsets),
        ids_crc32=compute_checksums(token_ids, token_offsets),
        doc_tokens=np.array(doc_tokens),
        offset=token_offsets[:-1]
        - sequence_offsets[offsets_to_row_indices(piece_offsets)],
        loss_tokens=np.array(loss_tokens),
    )
    return pa.record_batch(
        {
            "sequence_id": first_id + np.arange(len(sequences)),
            "input_ids": to_list_array(token_ids, sequence_offsets),
            "segments": to_list_array(segments, piece_offsets),
        }
    )
