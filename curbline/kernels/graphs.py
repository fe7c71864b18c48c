"""Local connected components over the edges of one partition."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

LINKS_PER_CHUNK = 1 << 20


def find_component_min_nodes(
    num_nodes: int, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Return the minimum node id in the connected component of each node from 0 to ``num_nodes - 1``."""
    root = np.arange(num_nodes)
    while len(src):
        np.minimum.at(root, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(root, root[root]):
            root = root[root]
        unmerged = root[src] != root[dst]
        src = root[src[unmerged]]
        dst = root[dst[unmerged]]
    return root


def merge_linked(links: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Convert ``a, b, rank_a, rank_b`` edges into one ``node, root, away`` row per node and chunk it occurs in.

    ``root`` is the lowest-ranked node of the component within the chunk. ``away`` is true if the node never appears
    in the chunk's ``a`` column.
    """
    for chunk in _iter_link_chunks(links):
        nodes, src, dst = _index_nodes(chunk)
        rank = np.empty(len(nodes), np.int64)
        rank[src], rank[dst] = chunk["rank_a"].to_numpy(), chunk["rank_b"].to_numpy()
        order = np.argsort(rank)
        nodes = nodes[order]
        sorted_pos = np.argsort(order)
        is_dst_only = np.bincount(sorted_pos[src], minlength=len(nodes)) == 0
        root = find_component_min_nodes(len(nodes), sorted_pos[src], sorted_pos[dst])
        yield pa.record_batch({"node": nodes, "root": nodes[root], "away": is_dst_only})


def _iter_link_chunks(links: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Yield a partition's edges as tables of bounded size."""
    buffer, num_rows = [], 0
    for batch in links:
        buffer.append(batch)
        num_rows += batch.num_rows
        if num_rows >= LINKS_PER_CHUNK:
            yield pa.Table.from_batches(buffer)
            buffer, num_rows = [], 0
    if num_rows:
        yield pa.Table.from_batches(buffer)


def _index_nodes(links: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sorted distinct node ids, and both endpoints of each edge as indices into them."""
    nodes, endpoints = np.unique(
        np.concatenate([links["a"].to_numpy(), links["b"].to_numpy()]),
        return_inverse=True,
    )
    return nodes, *endpoints.reshape(2, -1)
