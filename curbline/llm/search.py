"""Exact top-k search by inner product."""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    floor,
    forall,
    lit,
    row_number,
    transform,
    when,
)

from curbline.llm.kernels.arrays import from_list_array
from curbline.llm.kernels.block_max import NO_MATCH, BlockMaxIndex, select_exact_dtype
from curbline.llm.ordering import group_by_partition_id
from curbline.workspace import store_with_total

_QUERY_BATCH_SIZE = 512
_MATCH_COLUMNS = ("query_id", "vec_id", "score")


def quantize(vector: Column | str, scale: int = 256) -> Column:
    """Quantize components to ``floor(scale * x)``. Return null for a null vector or any null or non-finite component."""
    all_finite = forall(vector, lambda x: coalesce(F.abs(x) < math.inf, lit(False)))
    return when(
        all_finite, transform(vector, lambda x: floor(x.cast("double") * scale))
    )


def top_k_search(
    queries: DataFrame,
    items: DataFrame,
    k: int = 5,
    block_size: int = 32,
    shard_items: int = 65_536,
    group_queries: int = 32_768,
) -> DataFrame:
    """Return each query's top ``k`` items by inner product, as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Both inputs have ``vec_id`` and an integer ``vector``. Ranges of ``block_size`` ids are hash-partitioned into shards
    of about ``shard_items``, and queries into groups of about ``group_queries``. Each task searches one shard for one
    group with :class:`BlockMaxIndex`, so nothing is broadcast and only ``k`` matches per query and shard are merged.

    A query never matches the item with its own id, and gets fewer rows if there are too few items. Ties go to the
    smaller id. Rows with a null id or vector are dropped, and rows are deduplicated by id, keeping the greatest vector.
    Shorter vectors are zero-padded. Scores that overflow are clamped to the 64-bit range.
    """
    if k < 1:
        raise ValueError("k must be at least 1.")
    queries, n_queries = store_with_total(_deduplicate_vectors(queries))
    items, n_items = store_with_total(_deduplicate_vectors(items))
    num_groups = max(1, math.ceil(n_queries / group_queries))
    parallelism = items.sparkSession.sparkContext.defaultParallelism
    num_shards = math.ceil(max(n_items / shard_items, parallelism / num_groups))

    num_cells = num_groups * num_shards
    group_offset = f"pmod(xxhash64(vec_id), {num_groups}) * {num_shards}"
    shard_id = f"pmod(xxhash64(vec_id DIV {block_size}), {num_shards})"
    replicated_queries = queries.selectExpr(
        f"explode(sequence({group_offset}, {group_offset} + {num_shards - 1})) AS cell",
        "*",
    )
    replicated_items = items.selectExpr(
        f"explode(sequence({shard_id}, {num_cells - 1}, {num_shards})) AS cell", "*"
    )

    def search_cell(group: pa.Table, shard: pa.Table) -> pa.Table:
        matches = (
            _search_shard(group, shard.sort_by("vec_id"), k, block_size)
            if len(group) and len(shard)
            else []
        )
        return pa.table(
            list(np.hstack([np.empty((3, 0), np.int64), *matches])),
            names=_MATCH_COLUMNS,
        )

    rank_window = Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    return (
        group_by_partition_id(replicated_queries, "cell", num_cells)
        .cogroup(group_by_partition_id(replicated_items, "cell", num_cells))
        .applyInArrow(search_cell, ", ".join(f"{name} long" for name in _MATCH_COLUMNS))
        .select(
            "query_id", row_number().over(rank_window).alias("rank"), "vec_id", "score"
        )
        .filter(col("rank") <= k)
    )


def _deduplicate_vectors(vectors: DataFrame) -> DataFrame:
    return (
        vectors.select("vec_id", "vector")
        .dropna()
        .groupBy("vec_id")
        .agg(F.max("vector").alias("vector"))
    )


def _search_shard(
    group: pa.Table, shard: pa.Table, k: int, block_size: int
) -> list[np.ndarray]:
    """Search one shard for a query group. Return arrays whose three rows are query ids, item ids and scores."""
    ragged_arrays = [from_list_array(table["vector"]) for table in (group, shard)]
    width = max(np.diff(offsets).max() for _, offsets in ragged_arrays)
    queries, vectors = (
        _to_padded_matrix(values, offsets, width) for values, offsets in ragged_arrays
    )
    dtype = select_exact_dtype(queries, vectors)
    index = BlockMaxIndex(shard["vec_id"].to_numpy(), vectors.astype(dtype), block_size)
    query_ids = group["vec_id"].to_numpy()
    matches = []
    for start in range(0, len(queries), _QUERY_BATCH_SIZE):
        batch_slice = slice(start, start + _QUERY_BATCH_SIZE)
        top_indices, scores, _ = index.search(
            query_ids[batch_slice], queries[batch_slice].astype(dtype), k
        )
        rows, ranks = np.nonzero(top_indices != NO_MATCH)
        matches.append(
            np.stack(
                [
                    query_ids[batch_slice][rows],
                    index.ids[top_indices[rows, ranks]],
                    scores[rows, ranks],
                ]
            )
        )
    return matches


def _to_padded_matrix(
    values: np.ndarray, offsets: np.ndarray, width: int
) -> np.ndarray:
    matrix = np.zeros((len(offsets) - 1, width), np.int64)
    matrix[np.arange(width) < np.diff(offsets)[:, None]] = values
    return matrix
