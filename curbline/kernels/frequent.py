"""Per-partition Misra-Gries summary for finding frequent items."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def summarize_values(
    batches: Iterator[pa.RecordBatch], counters: int
) -> Iterator[pa.RecordBatch]:
    """Summarize a list column as at most ``counters`` rows of ``value, n``, plus a null-value row with the total.

    Whenever the counter limit is exceeded, all counters are decremented by the largest count that does not fit. Each
    value is undercounted by at most ``total / (counters + 1)``.
    """
    values, counts, total = None, None, 0
    for batch in batches:
        value_counts = pc.value_counts(batch.column(0).flatten().drop_null())
        new_values = value_counts.field("values")
        new_counts = value_counts.field("counts").to_numpy()
        total += new_counts.sum()
        if values is not None:
            merged = pa.concat_arrays([values, new_values]).dictionary_encode()
            new_values = merged.dictionary
            new_counts = np.bincount(
                merged.indices, np.append(counts, new_counts)
            ).astype(np.int64)
        if len(new_counts) > counters:
            new_counts = (
                new_counts - np.partition(new_counts, -counters - 1)[-counters - 1]
            )
        values = new_values.filter(new_counts > 0)
        counts = new_counts[new_counts > 0]
    if total:
        output_values = pa.concat_arrays([values, pa.nulls(1, values.type)])
        yield pa.record_batch({"value": output_values, "n": np.append(counts, total)})
