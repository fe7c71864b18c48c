"""Exact top-k inner product search within one shard, using block-max pruning (Mallia, Suel and Tonellotto, 2024)."""

import numpy as np

from curbline.llm.kernels.arrays import find_run_offsets

_INT64_INFO = np.iinfo(np.int64)
NO_MATCH = _INT64_INFO.max


class BlockMaxIndex:
    """Block-max index over integer vectors sorted by id. Each dimension is treated as a term.

    Each block stores the maximum and minimum weight of every term, and its vectors serve as the forward index.
    """

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, block_size: int):
        self.ids = ids
        self.block_size = block_size
        self.forward = vectors
        starts = np.arange(0, len(ids), block_size)
        self.largest = np.maximum.reduceat(vectors, starts)
        self.smallest = np.minimum.reduceat(vectors, starts)

    def search(
        self, query_ids: np.ndarray, queries: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each query's top-k positions (padded with ``NO_MATCH``), their scores, and its scored block count.

        A query visits blocks by descending upper bound and stops at the first bound below its k-th score. All queries
        advance together in rounds that double in size, so one matrix product scores a block for many queries.
        """
        # For a negative query weight, the upper bound comes from the term's minimum value.
        upper_bounds = _clip_to_int64(
            np.maximum(queries, 0) @ self.largest.T
            + np.minimum(queries, 0) @ self.smallest.T
        )
        block_order = np.argsort(~upper_bounds, axis=1)
        upper_bounds = np.take_along_axis(upper_bounds, block_order, axis=1)
        top_positions = np.full((len(queries), k), NO_MATCH)
        top_scores = np.full((len(queries), k), _INT64_INFO.min)
        blocks_scored = np.zeros(len(queries), np.int64)
        start = 0
        while (
            is_candidate := upper_bounds[:, start : 2 * start + 1] >= top_scores[:, -1:]
        ).any():
            query_idx, offset = np.nonzero(is_candidate)
            hits = self._score(
                query_ids,
                queries,
                query_idx,
                block_order[query_idx, start + offset],
                top_positions[:, -1],
                top_scores[:, -1],
            )
            top_positions, top_scores = _merge(top_positions, top_scores, *hits)
            blocks_scored += is_candidate.sum(axis=1)
            start = 2 * start + 1
        return top_positions, top_scores, blocks_scored

    def _score(
        self,
        query_ids: np.ndarray,
        queries: np.ndarray,
        query_idx: np.ndarray,
        block_idx: np.ndarray,
        kth_position: np.ndarray,
        kth_score: np.ndarray,
    ) -> list[np.ndarray]:
        """Score (query, block) pairs; return the query index, position and score of hits outranking the k-th match."""
        order = np.argsort(block_idx)
        offsets = find_run_offsets(block_idx[order])
        hits = []
        for lo, hi in zip(offsets, offsets[1:]):
            active_queries = query_idx[order[lo:hi]]
            start = block_idx[order[lo]] * self.block_size
            products = _clip_to_int64(
                queries[active_queries]
                @ self.forward[start : start + self.block_size].T
            )
            row, column = np.nonzero(products >= kth_score[active_queries, None])
            hit_query = active_queries[row]
            position = start + column
            score = products[row, column]
            is_better = (
                (score > kth_score[hit_query]) | (position < kth_position[hit_query])
            ) & (self.ids[position] != query_ids[hit_query])
            hits.append((hit_query[is_better], position[is_better], score[is_better]))
        return [np.concatenate(parts) for parts in zip(*hits)]


def select_exact_dtype(queries: np.ndarray, vectors: np.ndarray) -> type:
    """Return the fastest dtype that represents all inner products of these integer vectors exactly."""
    max_abs_query, max_abs_vector = (
        max(int(x.max(initial=0)), -int(x.min(initial=0))) for x in (queries, vectors)
    )
    max_abs_score = max_abs_query * max_abs_vector * vectors.shape[1]
    return (
        np.float64
        if max_abs_score < 2**53
        else np.int64 if max_abs_score <= _INT64_INFO.max else object
    )


def _clip_to_int64(values: np.ndarray) -> np.ndarray:
    return (
        np.clip(values, _INT64_INFO.min, _INT64_INFO.max)
        if values.dtype == object
        else values
    ).astype(np.int64)


def _merge(
    top_positions: np.ndarray,
    top_scores: np.ndarray,
    query_idx: np.ndarray,
    position: np.ndarray,
    score: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    num_queries, k = top_positions.shape
    query_idx = np.concatenate([np.repeat(np.arange(num_queries), k), query_idx])
    position = np.concatenate([top_positions.ravel(), position])
    score = np.concatenate([top_scores.ravel(), score])
    order = np.lexsort((position, ~score, query_idx))
    top_idx = order[
        np.searchsorted(query_idx[order], np.arange(num_queries))[:, None]
        + np.arange(k)
    ]
    return position[top_idx], score[top_idx]
