"""Count keys across a corpus and join a value for each key back to the texts.

The value table grows with the corpus and cannot be broadcast, and a regular join would need one row per byte. Instead,
texts are stored in blocks and each block requests each of its distinct keys once. Even the most frequent key costs
only one request per block.
"""

import itertools
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, pmod

from curbline.llm.kernels.arrays import (
    lengths_to_offsets,
    lookup_sorted,
    find_run_offsets,
)
from curbline.llm.kernels.words import iter_text_slices
from curbline.llm.ordering import group_by_partition_id, add_row_number
from curbline.llm.parcels import PackedShuffle
from curbline.workspace import prepare_lookup_table, store

#: One pair per key type: the flattened keys or values of a batch of texts, and the offsets of each text.
RaggedArrays = list[tuple[np.ndarray, np.ndarray]]


class KeyCounter:
    """Count the 64-bit keys extracted from ``text``. Only rows where ``counted`` is true contribute to the totals."""

    def __init__(
        self,
        df: DataFrame,
        extract_keys: Callable[[pa.Array], RaggedArrays],
        block_bytes: int,
    ):
        self._rows, self._blocks = _assign_blocks(df, block_bytes)
        # Use an odd number of groups so that keys built from bytes are distributed evenly.
        request_shuffle = PackedShuffle(
            self._blocks | 1, {"key": "<i8", "block": "<u4", "count": "<u4"}
        )

        def build_requests(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for block, block_batches in itertools.groupby(
                _split_batches_by_block(batches),
                lambda batch: batch["block"][0].as_py(),
            ):
                partial_counts = [
                    _sum_weights_by_key(
                        keys,
                        np.repeat(
                            batch["counted"].to_numpy(zero_copy_only=False),
                            np.diff(offsets),
                        ),
                    )
                    for batch in block_batches
                    for keys, offsets in extract_keys(batch["text"])
                ]
                key, count = _sum_weights_by_key(
                    *map(np.concatenate, zip(*partial_counts)), sort=True
                )
                yield request_shuffle.pack(
                    group=key % request_shuffle.groups,
                    key=key,
                    block=np.full(len(key), block),
                    count=count,
                )

        self._keys_of = extract_keys
        self._requests = request_shuffle
        self._asked = store(
            self._rows.select("block", "counted", "text").mapInArrow(
                build_requests, PackedShuffle.SCHEMA
            )
        )

    def totals(self) -> DataFrame:
        """Return every distinct ``key`` in the corpus with its ``count`` over the ``counted`` rows."""
        request_shuffle = self._requests

        def sum_counts(packed_requests: pa.Table) -> pa.Table:
            requests = request_shuffle.unpack(packed_requests)
            return pa.table(
                list(
                    _sum_weights_by_key(requests["key"], requests["count"], sort=True)
                ),
                names=["key", "count"],
            )

        return request_shuffle.grouped(self._asked).applyInArrow(
            sum_counts, "key long, count long"
        )

    def summarize(
        self,
        values_df: DataFrame,
        summarize_batch: Callable[[pa.RecordBatch, RaggedArrays], pa.RecordBatch],
        schema: str,
    ) -> DataFrame:
        """Apply ``summarize_batch`` to all rows, with each ``key``'s integer ``value`` looked up in ``values_df``.

        Missing keys default to 0.
        """
        request_shuffle = self._requests
        extract_keys = self._keys_of
        response_shuffle = PackedShuffle(self._blocks, {"key": "<i8", "value": "<i8"})

        def lookup_values(packed_requests: pa.Table, lookup: pa.Table) -> pa.Table:
            requests = request_shuffle.unpack(packed_requests)
            lookup = lookup.sort_by("key")
            values = lookup_sorted(
                lookup["key"].to_numpy(), lookup["value"].to_numpy(), requests["key"]
            )
            return pa.table(
                response_shuffle.pack(
                    group=requests["block"], key=requests["key"], value=values
                )
            )

        def summarize_block(rows: pa.Table, packed_responses: pa.Table) -> pa.Table:
            responses = response_shuffle.unpack(packed_responses)
            unique_keys, first_idx = np.unique(responses["key"], return_index=True)
            index = pd.Index(unique_keys)
            values = responses["value"][first_idx]
            return pa.Table.from_batches(
                summarize_batch(
                    batch,
                    [
                        (values[index.get_indexer(keys)], offsets)
                        for keys, offsets in extract_keys(batch["text"])
                    ],
                )
                for batch in _split_batches_by_block(rows.to_batches())
            )

        lookup_df = values_df.select(
            pmod("key", lit(request_shuffle.groups)).alias("group"), "key", "value"
        )
        cogrouped = request_shuffle.grouped(self._asked).cogroup(
            group_by_partition_id(lookup_df, "group", request_shuffle.groups)
        )
        grouped_responses = response_shuffle.grouped(
            cogrouped.applyInArrow(lookup_values, PackedShuffle.SCHEMA)
        )
        return (
            group_by_partition_id(self._rows, "block", self._blocks)
            .cogroup(grouped_responses)
            .applyInArrow(summarize_block, schema)
        )


def _assign_blocks(df: DataFrame, block_bytes: int) -> tuple[DataFrame, int]:
    """Group consecutive rows into blocks; return the materialized rows with their ``block`` id, and the block count."""

    def add_block_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        base_key = TaskContext.get().partitionId() << 32
        offset = 0
        for batch in batches:
            starts = offset + lengths_to_offsets(batch["bytes"].to_numpy())
            offset = starts[-1]
            yield batch.drop_columns("bytes").append_column(
                "stretch", pa.array(base_key + starts[:-1] // block_bytes)
            )

    sized_df = df.selectExpr("*", "coalesce(octet_length(text), 0) + 16L AS bytes")
    stored_df = store(
        sized_df.mapInArrow(
            add_block_keys, sized_df.withColumnRenamed("bytes", "stretch").schema
        )
    )
    blocks_df = prepare_lookup_table(
        add_row_number(stored_df.select("stretch").distinct(), ["stretch"]).toDF(
            "stretch", "block"
        )
    )
    return stored_df.join(blocks_df, "stretch").drop("stretch"), blocks_df.count()


def _split_batches_by_block(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield the rows in small batches that never cross a block boundary."""
    for batch in batches:
        offsets = find_run_offsets(batch["block"].to_numpy()).tolist()
        for block_rows in (
            batch[start:end] for start, end in zip(offsets, offsets[1:])
        ):
            yield from (
                block_rows[row_slice]
                for row_slice in iter_text_slices(block_rows["text"])
            )


def _sum_weights_by_key(
    keys: np.ndarray, weights: np.ndarray, sort: bool = False
) -> tuple[np.ndarray, np.ndarray]:
    codes, unique_keys = pd.factorize(keys, sort=sort, size_hint=len(keys) // 16)
    return unique_keys, np.bincount(codes, weights, len(unique_keys)).astype(np.int64)
