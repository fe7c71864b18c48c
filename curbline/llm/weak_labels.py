"""Weak supervision: derive word tags from document labels to train a span tagger without span annotations."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc

from curbline.llm.kernels.arrays import to_list_array, reduce_rows
from curbline.llm.kernels.crf import lookup_feature_values, extract_word_features
from curbline.llm.kernels.words import WordSpans, iter_text_slices
from curbline.workspace import store

_MAX_CUES = 100_000
_MAX_MENTIONS_PER_DOC = 4
_MIN_RELATIVE_STRENGTH = 0.2
_MIN_TAG_LIMIT = 3


def tag_words(
    labeled_docs: DataFrame,
    min_lift: float = 12.0,
    min_llr: float = 24.0,
    max_fraction: float = 0.03,
) -> DataFrame:
    """Convert ``text`` and its boolean ``toxic`` label into ``text`` and ``tags`` (one boolean per word).

    A *cue* is a word, prefix or suffix that is at least ``min_lift`` times as frequent in toxic documents as in clean
    ones, with a log-likelihood ratio (Dunning, 1993) of at least ``min_llr``. In a toxic document, the words with the
    strongest cues are tagged, up to three plus ``max_fraction`` of its words. Words in clean documents are never tagged.
    """
    cues = _select_cues(labeled_docs, min_lift, min_llr).toArrow()
    features = cues["feature"].to_numpy().view(np.uint64)
    order = np.argsort(features)
    broadcast_cues = labeled_docs.sparkSession.sparkContext.broadcast(
        (features[order], cues["evidence"].to_numpy()[order])
    )

    def tag_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (
            full_batch[text_slice]
            for full_batch in batches
            for text_slice in iter_text_slices(full_batch["text"])
        ):
            words = WordSpans(batch["text"])
            strength = lookup_feature_values(
                words.vocabulary, *broadcast_cues.value
            ).max(axis=0)[words.ids]
            strength *= batch["toxic"].to_numpy(zero_copy_only=False)[words.text]
            tags = _tag_strongest_words(words, strength, max_fraction)
            yield pa.record_batch(
                {"text": batch["text"], "tags": to_list_array(tags, words.bounds)}
            )

    return labeled_docs.select("text", "toxic").mapInArrow(
        tag_batches, "text string, tags array<boolean>"
    )


def _tag_strongest_words(
    words: WordSpans, strength: np.ndarray, max_fraction: float
) -> np.ndarray:
    thresholds = _MIN_RELATIVE_STRENGTH * reduce_rows(
        strength, words.bounds, np.maximum
    )
    candidates = np.flatnonzero(strength > thresholds[words.text])
    candidates = candidates[np.lexsort((-strength[candidates], words.text[candidates]))]
    text_indices = words.text[candidates]
    rank = np.arange(len(candidates)) - np.searchsorted(text_indices, text_indices)
    tags = np.zeros(len(words), bool)
    tags[
        candidates[
            rank < _MIN_TAG_LIMIT + max_fraction * np.diff(words.bounds)[text_indices]
        ]
    ] = True
    return tags


def _select_cues(labeled_docs: DataFrame, min_lift: float, min_llr: float) -> DataFrame:
    partial_counts = labeled_docs.select("text", "toxic").mapInArrow(
        _count_feature_mentions, "feature long, toxic double, clean double"
    )
    feature_counts = store(
        partial_counts.groupBy("feature").agg(
            F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")
        )
    )
    toxic_prior = feature_counts.selectExpr(
        "(coalesce(sum(toxic), 0) + 1) / (coalesce(sum(toxic + clean), 0) + 2)"
    ).first()[0]
    toxic_term = f"toxic * ln(toxic / (toxic + clean) / {toxic_prior!r}D)"
    clean_term = (
        f"coalesce(clean * ln(clean / (toxic + clean) / {1 - toxic_prior!r}D), 0)"
    )
    return (
        feature_counts.filter(
            f"toxic / {toxic_prior!r}D >= {min_lift} * clean / {1 - toxic_prior!r}D"
        )
        .selectExpr("feature", f"2 * ({toxic_term} + {clean_term}) AS evidence")
        .filter(col("evidence") >= min_llr)
        .orderBy(desc("evidence"), "feature")
        .limit(_MAX_CUES)
    )


def _count_feature_mentions(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Count each feature's occurrences in toxic and clean documents, capping the contribution of any one document."""
    for batch in (
        full_batch[text_slice]
        for full_batch in batches
        for text_slice in iter_text_slices(full_batch["text"])
    ):
        words = WordSpans(batch["text"])
        is_toxic = batch["toxic"].to_numpy(zero_copy_only=False)
        for hashes, feature_indices in extract_word_features(words.vocabulary):
            pairs, pair_counts = np.unique(
                (words.text << 32) | feature_indices[words.ids], return_counts=True
            )
            pair_counts, toxic_mask = (
                np.minimum(pair_counts, _MAX_MENTIONS_PER_DOC),
                is_toxic[pairs >> 32],
            )
            counts = [
                np.bincount(pairs & 0xFFFFFFFF, pair_counts * mask).astype(float)
                for mask in (toxic_mask, ~toxic_mask)
            ]
            yield pa.record_batch(
                [hashes.view(np.int64), *counts], names=["feature", "toxic", "clean"]
            )
