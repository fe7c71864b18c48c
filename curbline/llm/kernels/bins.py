"""Vector bin packing by the dot-product heuristic (Panigrahy, Talwar, Uyeda and Wieder, 2011)."""

import numpy as np


def pack_bins(demands: np.ndarray, capacity: np.ndarray) -> list[list[int]]:
    """Return the item indices of each bin. ``demands`` has one column per item, and every item must fit an empty bin.

    Bins are filled one at a time. Among the items that fit, pick the one whose demands have the largest dot product
    with the remaining capacity. Both are normalized by the bin capacity, and dimensions are weighted by scarcity.
    """
    normalized_demands = demands / capacity[:, None]
    weighted_demands = (
        normalized_demands * (normalized_demands.sum(axis=1) / capacity)[:, None]
    )
    unassigned = np.ones(demands.shape[1], bool)
    bins = []
    for first_item in np.argsort(
        -(capacity @ weighted_demands), kind="stable"
    ).tolist():
        if not unassigned[first_item]:
            continue
        items = []
        remaining_capacity = capacity
        item = first_item
        while item is not None:
            items.append(item)
            unassigned[item], remaining_capacity = (
                False,
                remaining_capacity - demands[:, item],
            )
            fits = unassigned & (demands <= remaining_capacity[:, None]).all(axis=0)
            item = (
                int(np.where(fits, remaining_capacity @ weighted_demands, -1).argmax())
                if fits.any()
                else None
            )
        bins.append(items)
    return bins
