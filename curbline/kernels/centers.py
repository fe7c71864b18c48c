"""Initial k-means centers, fitted to points aggregated by grid cell."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

_NUM_RESTARTS = 4
_MAX_ITERATIONS = 50


def fit_centers(cells: Iterator[pa.RecordBatch], k: int) -> Iterator[pa.RecordBatch]:
    """Fit up to ``k`` centers to ``x, y`` weighted by ``points``, yielding the best of several k-means++ runs."""
    batches = [batch for batch in cells if batch.num_rows]
    if not batches:
        return
    table = pa.Table.from_batches(batches).sort_by([("cell", "ascending")])
    x, y, weights = (
        table[name].to_numpy().astype(float) for name in ("x", "y", "points")
    )
    rng = np.random.default_rng(0)
    runs = [
        _run_lloyd(x, y, weights, _init_kmeans_plus_plus(x, y, weights, k, rng))
        for _ in range(_NUM_RESTARTS)
    ]
    _, center_x, center_y = min(runs, key=lambda run: run[0])
    yield pa.record_batch({"x": center_x, "y": center_y})


def _init_kmeans_plus_plus(
    x: np.ndarray, y: np.ndarray, weights: np.ndarray, k: int, rng: np.random.Generator
) -> list[int]:
    """Sample center indices with probability proportional to weighted squared distance to the nearest chosen center."""
    indices = []
    scores = weights
    min_sq_dist = np.full(len(x), np.inf)
    while len(indices) < k and scores.sum() > 0:
        indices.append(rng.choice(len(x), p=scores / scores.sum()))
        min_sq_dist = np.minimum(
            min_sq_dist, (x - x[indices[-1]]) ** 2 + (y - y[indices[-1]]) ** 2
        )
        scores = weights * min_sq_dist
    return indices


def _run_lloyd(
    x: np.ndarray, y: np.ndarray, weights: np.ndarray, init_indices: list[int]
) -> tuple[float, np.ndarray, np.ndarray]:
    """Run Lloyd's algorithm, dropping empty clusters. Return the weighted sum of squared distances and the centers."""
    center_x = x[init_indices]
    center_y = y[init_indices]
    cost = np.inf
    for _ in range(_MAX_ITERATIONS):
        sq_dist = (x[:, None] - center_x) ** 2 + (y[:, None] - center_y) ** 2
        labels = sq_dist.argmin(axis=1)
        prev_cost = cost
        cost = (weights * sq_dist[np.arange(len(x)), labels]).sum()
        if cost >= prev_cost * (1 - 1e-4):
            break
        weight_sums = np.bincount(labels, weights)
        center_x, center_y = (
            np.bincount(labels, weights * coords)[weight_sums > 0]
            / weight_sums[weight_sums > 0]
            for coords in (x, y)
        )
    return cost, center_x, center_y
