"""Shingling, prefix filtering and overlap computation for Jaccard similarity joins."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from curbline.llm.kernels.arrays import (
    to_list_array,
    to_struct_array,
    lengths_to_offsets,
    from_list_array,
    reduce_rows,
    concat_ranges,
    offsets_to_row_indices,
    find_run_offsets,
)
from curbline.llm.kernels.words import ROLLING_HASH_BASE, WordSpans, mix64

_SHINGLE_SAMPLE_INTERVAL = 4
_COLUMN_BATCH_SIZE = 4096


def build_shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct 64-bit hashes of each text's ``width``-word shingles, and the per-text offsets.

    ASCII letters are lowercased. A text with fewer than ``width`` words has one shingle containing all of them, and a
    text with no words has none.
    """
    words = WordSpans(pc.ascii_lower(texts))
    padding = width - 1
    lengths = np.diff(words.bounds)
    padded_hashes = np.zeros(len(words) + padding * (len(texts) + 1), np.uint64)
    padded_hashes[np.arange(len(words)) + padding * words.text] = words.hashes()
    rolling_hashes = np.zeros(len(padded_hashes) - padding, np.uint64)
    for shift in range(width):
        rolling_hashes *= ROLLING_HASH_BASE
        rolling_hashes += padded_hashes[shift : shift + len(rolling_hashes)]

    shingle_counts = np.maximum(lengths - padding, lengths > 0)
    hashes = mix64(
        rolling_hashes[
            concat_ranges(
                words.bounds[:-1] + padding * np.arange(len(texts)), shingle_counts
            )
        ]
    )
    offsets = lengths_to_offsets(shingle_counts)
    for start, end in zip(offsets.tolist(), offsets[1:].tolist()):
        hashes[start:end].sort()
    is_first = np.ones(len(hashes) + 1, bool)
    is_first[1:-1] = hashes[1:] != hashes[:-1]
    is_first[offsets] = True
    return hashes[is_first[:-1]], lengths_to_offsets(
        reduce_rows(is_first[:-1], offsets)
    )


def profile_shingle_sets(texts: pa.Array, width: int) -> pa.StructArray:
    """Return each set's ``size``, two digests that together identify it, and sampled frequent shingles (``sightings``).

    A shingle is emitted once for every four sets in the batch that contain it, so its total sample count is a measure
    of its document frequency.
    """
    hashes, offsets = build_shingle_sets(texts, width)
    order = np.argsort(hashes)
    run_offsets = find_run_offsets(hashes[order])
    sample_counts = np.diff(run_offsets) // _SHINGLE_SAMPLE_INTERVAL
    sample_indices = np.sort(
        order[
            concat_ranges(
                run_offsets[:-1][sample_counts > 0], sample_counts[sample_counts > 0]
            )
        ]
    )
    return to_struct_array(
        size=np.diff(offsets),
        digest=reduce_rows(hashes.view(np.int64), offsets),
        check=reduce_rows(mix64(hashes).view(np.int64), offsets),
        sightings=to_list_array(
            hashes[sample_indices].view(np.int64),
            np.searchsorted(sample_indices, offsets),
        ),
    )


def hashes_to_tokens(hashes: np.ndarray, num_groups: int) -> np.ndarray:
    """Reduce each shingle hash to a group id and its low 32 bits. Collisions only add candidates."""
    hashes = hashes.view(np.uint64)
    return (
        ((hashes >> 32) % np.uint64(num_groups) << 32) | (hashes & 0xFFFFFFFF)
    ).view(np.int64)


def compute_prefixes(
    sets: pa.Table,
    node: np.ndarray,
    token: np.ndarray,
    frequency: np.ndarray,
    threshold_pct: int,
) -> pa.Table:
    """Compute the prefix of each of ``sets`` (``node``, ``size``), given one record per token shared with another set.

    With tokens sorted by ascending frequency, two similar sets share one of their first ``size - min_overlap + 1``.
    Tokens unique to a set sort first and cannot match, so they are omitted. This leaves most sets without a prefix.
    ``reach`` is the number of tokens from the start of the prefix to the end of the set. ``commonness`` is the mean
    log2 frequency over the full prefix. Among near-duplicates, it is highest for the text the others are variants of.
    """
    sets = sets.sort_by("node")
    nodes, size = sets["node"].to_numpy(), sets["size"].to_numpy()
    set_indices = np.searchsorted(nodes, node)
    is_matched = np.append(nodes, -1)[set_indices] == node
    num_shared = np.bincount(set_indices[is_matched], minlength=len(nodes))
    prefix_length = num_shared - (size * threshold_pct + 99) // 100 + 1
    has_prefix = prefix_length > 0
    selected = np.flatnonzero(is_matched & np.append(has_prefix, False)[set_indices])
    order = selected[
        np.lexsort((token[selected], frequency[selected], set_indices[selected]))
    ]
    nodes, size, num_shared, prefix_length = (
        column[has_prefix] for column in (nodes, size, num_shared, prefix_length)
    )
    prefix_indices = order[
        concat_ranges(lengths_to_offsets(num_shared)[:-1], prefix_length)
    ]
    offsets = lengths_to_offsets(prefix_length)
    mean_log_freq = reduce_rows(np.log2(frequency[prefix_indices]), offsets) / (
        prefix_length + size - num_shared
    )
    prefix = to_list_array(token[prefix_indices], offsets)
    return pa.table(
        {
            "node": nodes,
            "size": size,
            "reach": num_shared,
            "prefix": prefix,
            "commonness": mean_log_freq,
        }
    )


def find_similar_pairs(
    block: pa.Table, width: int, threshold_pct: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return both row indices and the overlap of each similar ``left``/``right`` pair with different labels.

    Group pairs are pruned with length and positional filters. The rest are expanded to row pairs and verified.
    """
    size, num_shared, label = (
        block[name].to_numpy() for name in ("size", "reach", "label")
    )
    left, right = (np.flatnonzero(block[side].to_numpy()) for side in ("left", "right"))
    groups, group_indices = np.unique(
        np.stack([block["group"].to_numpy(), size, num_shared]),
        axis=1,
        return_inverse=True,
    )
    can_match = _meets_jaccard_threshold(
        np.minimum.outer(groups[2], groups[2]), groups[1], groups[1], threshold_pct
    )

    is_candidate = can_match[group_indices[left]][:, group_indices[right]] & (
        label[left, None] != label[right]
    )
    left_mask = is_candidate.any(axis=1)
    right_mask = is_candidate.any(axis=0)
    left = left[left_mask]
    right = right[right_mask]
    is_candidate = is_candidate[left_mask][:, right_mask]
    overlap = _overlaps(
        *build_shingle_sets(block["text"].combine_chunks(), width), left, right
    )
    i, j = np.nonzero(
        is_candidate
        & _meets_jaccard_threshold(overlap, size[left], size[right], threshold_pct)
    )
    return left[i], right[j], overlap[i, j]


def find_unique_similar_pairs(
    block: pa.Table, width: int, threshold_pct: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Deduplicate :func:`find_similar_pairs`, dropping mirrored pairs and those sharing an ``earlier`` neighborhood."""
    i, j, overlap = find_similar_pairs(block, width, threshold_pct)
    (left, row), (right, column) = (
        np.unique(side, return_inverse=True) for side in (i, j)
    )
    already_compared = (
        _overlaps(*from_list_array(block["earlier"]), left, right)[row, column] > 0
    )
    is_mirrored = block["right"].to_numpy()[i] & block["left"].to_numpy()[j] & (i > j)
    is_new = ~already_compared & ~is_mirrored
    return i[is_new], j[is_new], overlap[is_new]


def _meets_jaccard_threshold(
    overlap: np.ndarray,
    left_size: np.ndarray,
    right_size: np.ndarray,
    threshold_pct: int,
) -> np.ndarray:
    return (100 + threshold_pct) * overlap >= threshold_pct * np.add.outer(
        left_size, right_size
    )


def _overlaps(
    hashes: np.ndarray, offsets: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Compute the intersection size of every left set with every right set, as a product of incidence matrices."""
    order = np.argsort(hashes)
    run_offsets = find_run_offsets(hashes[order])
    is_shared = np.diff(run_offsets) > 1
    starts = run_offsets[:-1][is_shared]
    set_counts = np.diff(run_offsets)[is_shared]
    set_indices = offsets_to_row_indices(offsets)[order]
    overlap = np.zeros((len(left), len(right)), np.int64)
    for batch_start in range(0, len(starts), _COLUMN_BATCH_SIZE):
        batch = slice(batch_start, batch_start + _COLUMN_BATCH_SIZE)
        incidence = np.zeros((len(offsets) - 1, len(starts[batch])), np.float32)
        incidence[
            set_indices[concat_ranges(starts[batch], set_counts[batch])],
            offsets_to_row_indices(lengths_to_offsets(set_counts[batch])),
        ] = 1
        overlap += (incidence[left] @ incidence[right].T).astype(np.int64)
    return overlap
