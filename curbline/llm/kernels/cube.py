"""The cube method of balanced sampling (Deville and Tillé, 2004), balancing on document and word totals.

A sampling unit is a group of identical documents of a given ``size``. Its inclusion probability follows a random walk
until it reaches 0 or 1. Every step has zero mean, which preserves the inclusion probability, and lies in the null space
of the two constraints, which preserves both expected totals.
"""

import itertools

import numpy as np

_ROUNDING_TOLERANCE = 1e-9
_NUM_CONSTRAINTS = 2


class CubeSampler:
    """Balanced sampler for the units of one source, which must be sorted by descending size."""

    def __init__(
        self,
        inclusion_probs: np.ndarray,
        size: np.ndarray,
        row_counts: np.ndarray,
        rng: np.random.Generator,
    ):
        self.chance = _round_near_integers(inclusion_probs)
        self._size = size.astype(float)
        self._rows = row_counts
        self._random = rng

    def thin(self, max_undecided: int) -> None:
        """Decide units until at most ``max_undecided`` remain, updating many triples of similar size at once."""
        while len(units := self._open()) > max(max_undecided, _NUM_CONSTRAINTS):
            num_triples = min(len(units) // 3, len(units) - max_undecided)
            self._step(units[: 3 * num_triples].reshape(-1, 3))

    def land(self) -> None:
        """Decide all remaining units by finishing the flight phase and running the landing phase.

        Each step balances the largest undecided unit against all the others, so the units left when the null space is
        exhausted tend to be small. These (at most two) are rounded to minimize the error in the word total, with ties
        broken by the error in the document total.
        """
        while len(units := self._open()) > _NUM_CONSTRAINTS:
            self._step(units[None, :])
        candidates = np.array(list(itertools.product((0.0, 1.0), repeat=len(units))))
        doc_deltas = (candidates - self.chance[units]) * self._rows[units]
        errors = np.abs([doc_deltas.sum(axis=1), doc_deltas @ self._size[units]]).round(
            6
        )
        self.chance[units] = candidates[np.lexsort(errors)[0]]

    def _open(self) -> np.ndarray:
        return np.flatnonzero((self.chance > 0) & (self.chance < 1))

    def _step(self, units: np.ndarray) -> None:
        """Move each row of units forward or backward along a null-space direction until a probability hits 0 or 1."""
        probs = self.chance[units]
        direction = self._direction(units)
        with np.errstate(divide="ignore"):
            forward = (
                np.where(direction > 0, 1 - probs, probs) / np.abs(direction)
            ).min(axis=1)
            backward = (
                np.where(direction > 0, probs, 1 - probs) / np.abs(direction)
            ).min(axis=1)
        step_size = np.where(
            self._random.random(len(units)) * (forward + backward) < backward,
            forward,
            -backward,
        )
        self.chance[units] = _round_near_integers(
            probs + step_size[:, None] * direction
        )

    def _direction(self, units: np.ndarray) -> np.ndarray:
        """Project a perturbation of each row's first unit onto the null space. Nearly decided units move least."""
        weights = self.chance[units] * (1 - self.chance[units]) + 1e-3

        def center(values: np.ndarray) -> np.ndarray:
            return values - np.average(values, axis=1, weights=weights, keepdims=True)

        # Noise keeps the direction nonzero even when the other units cannot compensate for the first.
        perturbation = 1e-3 * self._random.standard_normal(units.shape)
        perturbation[:, 0] = 1
        perturbation = center(perturbation)
        size = center(self._size[units] - self._size[units[:, :1]])
        sum_squares = np.maximum(
            (weights * size * size).sum(axis=1, keepdims=True), _ROUNDING_TOLERANCE
        )
        slope = (weights * size * perturbation).sum(axis=1, keepdims=True) / sum_squares
        return weights * (perturbation - slope * size) / self._rows[units]


def _round_near_integers(probs: np.ndarray) -> np.ndarray:
    return np.where(
        np.abs(probs - probs.round()) < _ROUNDING_TOLERANCE, probs.round(), probs
    )
