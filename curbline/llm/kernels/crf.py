"""A linear-chain conditional random field (Lafferty, McCallum and Pereira, 2001) that tags words as toxic or not.

With binary tags, a tag sequence's score is the sum of the emission scores of its toxic words, plus a transition score
(``cohesion``) for each pair of adjacent toxic words.
"""

import string
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from curbline.llm.kernels.arrays import lookup_sorted
from curbline.llm.kernels.words import WordSpans, hash_strings

# Slices of a word used as features: the whole word, its prefixes and its suffix.
_FEATURE_SLICES = [(0, None), (0, 3), (0, 4), (0, 5), (0, 7), (-3, None)]
_MAX_EMISSION = 30.0


def extract_word_features(vocabulary: pa.Array) -> list[tuple[np.ndarray, np.ndarray]]:
    """Return the distinct hashes and each word's index into them, for each feature type.

    Words are lowercased and stripped of leading and trailing punctuation.
    """
    normalized = pc.utf8_trim(pc.utf8_lower(vocabulary), string.punctuation)
    parts = [
        pc.utf8_slice_codeunits(normalized, start, stop).dictionary_encode()
        for start, stop in _FEATURE_SLICES
    ]
    return [
        (hash_strings(part.dictionary) + feature_type, part.indices.to_numpy())
        for feature_type, part in enumerate(parts)
    ]


def lookup_feature_values(
    vocabulary: pa.Array, features: np.ndarray, values: np.ndarray
) -> np.ndarray:
    """Look up each word's values in the sorted ``features``, one row per feature type. Unknown features get 0."""
    return np.array(
        [
            lookup_sorted(features, values, hashes)[indices]
            for hashes, indices in extract_word_features(vocabulary)
        ]
    )


def forward_backward(
    emission: np.ndarray, transition_score: float, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return P(word is toxic) and P(word and its predecessor are toxic) for each word in a batch of sequences."""
    odds = np.exp(np.clip(emission, -_MAX_EMISSION, _MAX_EMISSION))
    transition_factor = np.exp(transition_score)
    transition_mask = np.ones(len(odds) + 1)
    transition_mask[offsets] = 0
    # Odds that a word is toxic given the words up to it (forward) and the words from it onward (backward).
    forward = _forward_filter(odds, transition_factor, transition_mask[:-1])
    backward = _forward_filter(odds[::-1], transition_factor, transition_mask[:0:-1])[
        ::-1
    ]
    prev_odds = np.roll(forward, 1) * transition_mask[:-1]
    pair_odds = prev_odds * transition_factor * backward
    normalizer = 1 + prev_odds + backward + pair_odds
    return (backward + pair_odds) / normalizer, pair_odds / normalizer


def _forward_filter(
    odds: np.ndarray, transition_factor: float, transition_mask: np.ndarray
) -> np.ndarray:
    return _solve_recurrence(
        odds * transition_factor * transition_mask, odds, transition_mask
    )


def _solve_recurrence(a: np.ndarray, b: np.ndarray, c: np.ndarray) -> np.ndarray:
    """Solve ``x[t] = (a[t] * x[t - 1] + b[t]) / (c[t] * x[t - 1] + 1)``, starting from 0.

    Two steps compose into one of the same form, so recursively halving the sequence avoids a per-word loop.
    """
    x = b.copy()
    if len(x) > 1:
        (a0, b0, c0), (a1, b1, c1) = (v[:-1:2] for v in (a, b, c)), (
            v[1::2] for v in (a, b, c)
        )
        scale = 1 / (c1 * b0 + 1)
        x[1::2] = _solve_recurrence(
            (a1 * a0 + b1 * c0) * scale, (a1 * b0 + b1) * scale, (c1 * a0 + c0) * scale
        )
        x[2::2] = (a[2::2] * x[1:-1:2] + b[2::2]) / (c[2::2] * x[1:-1:2] + 1)
    return x


class CrfTagger(NamedTuple):
    """A fitted CRF: sorted ``features``, their ``weights``, the emission ``bias`` and transition score ``cohesion``."""

    features: np.ndarray
    weights: np.ndarray
    bias: float
    cohesion: float

    def marginals(self, words: WordSpans) -> np.ndarray:
        """Return the probability that each word is toxic, given its whole text."""
        emission = self.bias + lookup_feature_values(
            words.vocabulary, self.features, self.weights
        ).sum(axis=0)
        return forward_backward(emission[words.ids], self.cohesion, words.bounds)[0]


def fit_tagger(
    words: WordSpans,
    tags: np.ndarray,
    text_weights: np.ndarray,
    ridge: float = 1.0,
    num_steps: int = 60,
) -> CrfTagger:
    """Maximize the L2-penalized likelihood of ``tags`` with Rprop (Igel and Hüsken, 2000)."""
    hashes = np.array(
        [hashes[indices] for hashes, indices in extract_word_features(words.vocabulary)]
    )
    features, feature_indices = np.unique(hashes, return_inverse=True)
    word_ids = words.ids
    sample_weights = text_weights[words.text]
    tagged_pairs = (
        tags & np.roll(tags, 1) & (np.arange(len(tags)) > words.bounds[words.text])
    )

    def compute_gradient(theta: np.ndarray) -> np.ndarray:
        word_probs, pair_probs = forward_backward(
            theta[-2] + theta[feature_indices].sum(axis=0)[word_ids],
            theta[-1],
            words.bounds,
        )
        word_grad = np.bincount(
            word_ids, sample_weights * (tags - word_probs), feature_indices.shape[1]
        )
        feature_grad = np.bincount(
            feature_indices.ravel(),
            np.tile(word_grad, len(feature_indices)),
            len(features),
        )
        return (
            np.append(
                feature_grad,
                [word_grad.sum(), sample_weights @ (tagged_pairs - pair_probs)],
            )
            - ridge * theta
        )

    theta, step_size, direction = (
        np.full(len(features) + 2, initial) for initial in (0.0, 0.1, 0.0)
    )
    for _ in range(num_steps):
        grad_sign = np.sign(compute_gradient(theta).round(9))
        agreement = grad_sign * direction
        step_size = np.minimum(
            step_size * np.select([agreement > 0, agreement < 0], [1.2, 0.5], 1.0), 1.0
        )
        direction = np.where(agreement < 0, 0, grad_sign)
        theta += step_size * direction
    return CrfTagger(
        features, theta[:-2].astype(np.float32), float(theta[-2]), float(theta[-1])
    )
