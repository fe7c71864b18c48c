"""Pack many small records into a single shuffle row.

One row per shingle or byte context would take several times the space of the corpus, so records with the same
destination group are shuffled together as a compressed block.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from curbline.llm.kernels.arrays import lengths_to_offsets, find_run_offsets

_REPACK_BATCH_SIZE = 1 << 20


def pack(layout: np.dtype, columns: dict[str, np.ndarray], span: int) -> pa.RecordBatch:
    """Pack records into one compressed block per ``span`` consecutive values of the ``group`` column."""
    bucket_ids = columns["group"] // span
    order = np.argsort(
        bucket_ids.astype(np.min_scalar_type(bucket_ids.max(initial=0))), kind="stable"
    )
    records = np.empty(len(order), layout)
    for name in layout.names:
        records[name] = columns[name][order]
    # Store bytes of equal significance contiguously, so the many constant bytes compress to almost nothing.
    byte_planes = np.ascontiguousarray(
        records.view(np.uint8).reshape(-1, layout.itemsize).T
    )
    offsets = find_run_offsets(bucket_ids[order])
    codec = pa.Codec("zstd")
    payloads = [
        codec.compress(byte_planes[:, start:end].tobytes(), asbytes=True)
        for start, end in zip(offsets, offsets[1:])
    ]
    return pa.record_batch(
        {
            "group": bucket_ids[order[offsets[:-1]]].astype(np.int32),
            "records": np.diff(offsets),
            "payload": pa.array(payloads, pa.binary()),
        }
    )


def unpack(
    layout: np.dtype, blocks: pa.Table | pa.RecordBatch
) -> dict[str, np.ndarray]:
    """Decompress the blocks and return their records as columns."""
    offsets = lengths_to_offsets(blocks["records"].to_numpy())
    codec = pa.Codec("zstd")
    records = np.empty((offsets[-1], layout.itemsize), np.uint8)
    for payload, start, end in zip(blocks["payload"], offsets, offsets[1:]):
        byte_planes = codec.decompress(
            payload.as_buffer(), layout.itemsize * (end - start)
        )
        records[start:end] = (
            np.frombuffer(byte_planes, np.uint8).reshape(layout.itemsize, -1).T
        )
    return {
        name: records.reshape(-1).view(layout)[name].astype(np.int64)
        for name in layout.names
    }


def repack(
    layout: np.dtype, span: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Regroup records from blocks with a wider span into blocks with the given ``span``."""
    for batch in batches:
        offsets = find_run_offsets(
            lengths_to_offsets(batch["records"].to_numpy())[:-1] // _REPACK_BATCH_SIZE
        ).tolist()
        for start, end in zip(offsets, offsets[1:]):
            yield pack(layout, unpack(layout, batch[start:end]), span)
