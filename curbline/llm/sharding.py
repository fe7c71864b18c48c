"""Sharding by weighted rendezvous hashing (Schindelhauer and Schomaker, 2005), in built-in functions only."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    col,
    lit,
    log,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from curbline.llm.ordering import add_row_number


def rendezvous_shard(key: Column, weights: Sequence[float]) -> Column:
    """The shard of a key, where shard ``i`` has ``weights[i]`` and gets that share of the keys.

    Key and shard number fix an exponentially distributed waiting time, and the shard that waits least wins. A new
    shard therefore takes keys only into itself, and setting a weight to 0 moves only that shard's keys. The key is
    hashed as text, so its integer type does not matter. Null is a key like any other.
    """
    if not all(0 <= weight < math.inf for weight in weights) or not any(weights):
        raise ValueError("Weights must be finite, not negative and not all zero.")
    digest = xxhash64(key.cast("string"))

    def wait(shard: int, weight: float) -> Column:
        uniform = (shiftrightunsigned(xxhash64(digest, lit(shard)), 12) + 0.5) / 2.0**52
        return -log(uniform) / float(weight) if weight else lit(math.inf)

    waits = array(*(wait(shard, weight) for shard, weight in enumerate(weights)))
    return (array_position(waits, array_min(waits)) - 1).cast("int")


def assign_shards(
    records: DataFrame,
    weights: Sequence[float],
    key: str = "doc_id",
    tie_break: Sequence[str] = (),
) -> DataFrame:
    """Add each record's ``shard`` and its ``slot`` there, which counts from 0 without gaps.

    Slots follow a hash of the key, so a shard is read in a shuffled but repeatable order. Records with the same key,
    null included, share a shard and get neighboring slots, ordered by the columns ``tie_break``. Every row and column
    is kept, except that columns named ``shard`` or ``slot`` are replaced.
    """
    keyed = records.select(
        struct("*").alias("record"),
        rendezvous_shard(records[key], weights).alias("shard"),
    )
    record = col("record")
    order = [
        xxhash64(record[key].cast("string")),
        *(record[name] for name in (key, *tie_break)),
    ]
    kept = [
        record[name].alias(name)
        for name in records.columns
        if name.lower() not in ("shard", "slot")
    ]
    return add_row_number(keyed, order, within=["shard"]).select(
        *kept, "shard", col("number").alias("slot")
    )


def write_shards(
    records: DataFrame, path: str, weights: Sequence[float], key: str = "doc_id"
) -> None:
    """Write a Parquet folder ``shard=N`` for each shard. Many tasks write a large shard. Fails if ``path`` exists."""
    assign_shards(records, weights, key).sortWithinPartitions(
        "shard", "slot"
    ).write.parquet(path, partitionBy="shard")
