"""Context-tree weighting (Willems, Shtarkov and Tjalkens, 1995) over bytes, each predicted one bit at a time.

An *n-gram* is a byte and its preceding context, packed into one integer with the oldest byte most significant. A *node*
is a context plus the leading bits of the next byte: the same integer, with the last byte replaced by a 1 followed by
those bits. Dropping a node's most significant byte gives its parent.
"""

import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from curbline.llm.kernels.arrays import lengths_to_offsets
from curbline.llm.kernels.words import to_utf8_bytes

#: Terminates every text and pads the context before its start. This byte never occurs in UTF-8.
BOUNDARY_BYTE = 0xFF
#: Nodes up to this depth (at most 257 * 255) are shared. Deeper nodes are partitioned by their last two bytes.
SHARED_DEPTH = 1


def extract_ngrams(texts: pa.Array, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the n-gram for every byte of each text, including its terminator, and the offsets of each text."""
    data, offsets = to_utf8_bytes(texts)
    padded = np.concatenate(
        [
            np.full(depth, BOUNDARY_BYTE, np.uint8),
            np.insert(data, offsets[1:], BOUNDARY_BYTE),
        ]
    )
    offsets = lengths_to_offsets(np.diff(offsets) + 1)
    ngrams = np.zeros((offsets[-1], 8), np.uint8)
    for lag in range(depth + 1):
        ngrams[:, lag] = padded[depth - lag : len(padded) - lag]
    for position in range(depth):
        ngram_idx = offsets[:-1] + position
        ngrams[ngram_idx[ngram_idx < offsets[1:]], position + 1 : depth + 1] = (
            BOUNDARY_BYTE
        )
    return ngrams.view("<i8")[:, 0], offsets


class Level(NamedTuple):
    """The nodes at one tree depth in ascending order, with their counts of zero and one bits.

    ``deeper`` is the sum of the children's log weighted probabilities, or a leaf's own log estimate.
    """

    node: np.ndarray
    zeros: np.ndarray
    ones: np.ndarray
    deeper: np.ndarray

    def parents(self, depth: int) -> tuple["Level", np.ndarray]:
        """Return the parent level, which is at ``depth``, and the index of each node's parent in it."""
        log_weighted = np.logaddexp(
            _log_kt_estimate(self.zeros, self.ones), self.deeper
        ) - math.log(2)
        nodes, parent_idx = np.unique(
            self.node & ((1 << 8 * (depth + 1)) - 1), return_inverse=True
        )
        return (
            Level(
                nodes,
                *(
                    np.bincount(parent_idx, values)
                    for values in (self.zeros, self.ones, log_weighted)
                )
            ),
            parent_idx,
        )

    def estimate(self, node_idx: np.ndarray, bit: np.ndarray) -> np.ndarray:
        """Return the Krichevsky-Trofimov probability of each bit at the given node index."""
        return (np.where(bit, self.ones[node_idx], self.zeros[node_idx]) + 0.5) / (
            self.zeros + self.ones + 1
        )[node_idx]

    def mix(
        self, node_idx: np.ndarray, bit: np.ndarray, child_probability: np.ndarray
    ) -> np.ndarray:
        """Average the node's estimate and the child's prediction, weighted by their likelihood on the training bits."""
        log_estimate = _log_kt_estimate(self.zeros, self.ones)
        weight = np.exp(-np.logaddexp(0, self.deeper - log_estimate))[node_idx]
        return weight * self.estimate(node_idx, bit) + (1 - weight) * child_probability


def compute_shared_level_partials(
    ngrams: np.ndarray, counts: np.ndarray, depth: int
) -> Level:
    """Compute partial aggregates for the nodes at ``SHARED_DEPTH``. The n-grams must cover complete subtrees."""
    levels = [
        _weight_subtrees(ngrams, counts, depth, bit_pos)[0].parents(SHARED_DEPTH)[0]
        for bit_pos in range(8)
    ]
    return Level(*map(np.concatenate, zip(*levels)))


def compute_code_lengths(
    ngrams: np.ndarray, counts: np.ndarray, depth: int, shared_level: Level
) -> np.ndarray:
    """Return the code length, in bits, of each n-gram's last byte.

    The n-grams must cover complete subtrees, and ``shared_level`` is the sum of all partial aggregates.
    """
    root, root_idx = shared_level.parents(0)
    code_lengths = np.zeros(len(ngrams))
    for bit_pos in range(8):
        level, node_idx, bit, probability = _weight_subtrees(
            ngrams, counts, depth, bit_pos
        )
        node_idx = np.searchsorted(shared_level.node, level.node & 0xFFFF)[node_idx]
        code_lengths -= np.log2(
            root.mix(
                root_idx[node_idx], bit, shared_level.mix(node_idx, bit, probability)
            )
        )
    return code_lengths


def _weight_subtrees(
    ngrams: np.ndarray, counts: np.ndarray, depth: int, bit_pos: int
) -> tuple[Level, np.ndarray, np.ndarray, np.ndarray]:
    """Return the level at ``SHARED_DEPTH + 1`` and each n-gram's node index, bit and probability for ``bit_pos``."""
    bit = (ngrams >> (7 - bit_pos)) & 1
    nodes, node_idx = np.unique(
        (ngrams & ~0xFF) | ((ngrams & 0xFF | 0x100) >> (8 - bit_pos)),
        return_inverse=True,
    )
    zeros = np.bincount(node_idx, counts * (1 - bit))
    ones = np.bincount(node_idx, counts * bit)
    level = Level(nodes, zeros, ones, _log_kt_estimate(zeros, ones))
    probability = level.estimate(node_idx, bit)
    for parent_depth in range(depth - 1, SHARED_DEPTH, -1):
        level, parent_idx = level.parents(parent_depth)
        node_idx = parent_idx[node_idx]
        probability = level.mix(node_idx, bit, probability)
    return level, node_idx, bit, probability


def _log_kt_estimate(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """Return the log Krichevsky-Trofimov probability of a sequence with these bit counts."""
    values, inverse = np.unique(
        np.stack([zeros + 0.5, ones + 0.5, zeros + ones + 1]), return_inverse=True
    )
    lgamma_zeros, lgamma_ones, lgamma_total = np.fromiter(
        map(math.lgamma, values), float
    )[inverse.reshape(3, -1)]
    return lgamma_zeros + lgamma_ones - lgamma_total - math.log(math.pi)
