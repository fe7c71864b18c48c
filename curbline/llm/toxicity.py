"""Toxicity detection: a conditional random field (CRF) tags words, and its marginals give document scores and spans."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_join,
    arrow_udf,
    col,
    exp,
    explode,
    expr,
    inline,
    lit,
    make_valid_utf8,
    regexp_extract_all,
    sequence,
    size,
    sqrt,
    struct,
    transform,
    when,
)

from curbline.llm.kernels.arrays import (
    to_list_array,
    to_struct_array,
    lengths_to_offsets,
    from_list_array,
    reduce_rows,
)
from curbline.llm.kernels.crf import CrfTagger, fit_tagger
from curbline.llm.kernels.logistic import fit_logistic
from curbline.llm.kernels.shingles import build_shingle_sets
from curbline.llm.kernels.words import WordSpans, iter_text_slices
from curbline.llm.sampling import bounded_sample, uniform
from curbline.llm.weak_labels import tag_words
from curbline.operators.aggregates import add_group_aggregate
from curbline.workspace import prepare_lookup_table, store

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_PASSAGE_WORDS = 12
_NUM_MINHASHES = 12
_WINDOW_WORDS = 200
# Sum marginals as fixed-point integers so a text's totals do not depend on the other texts in its batch.
_FIXED_POINT_SCALE = 1 << 24
_TAGGER_OUTPUT_SCHEMA = "n_words long, toxic_words double, worst double, spans array<struct<start long, end long>>"


@dataclass(frozen=True)
class ToxicityModel:
    """A word tagger and the logistic regression weights that calibrate its output into a document-level probability."""

    tagger: CrfTagger
    calibration: tuple[float, ...]

    def score(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, a ``score`` from 0 to 1, the expected number of ``toxic_words`` and ``spans`` per row.

        Scoring uses only ``text``, without truncation. A span is a run of words each with a toxic probability above
        0.5, given as ``start`` and exclusive ``end`` in code points. Null or blank text has no spans and gets the
        intercept-only score.
        """
        intercept, *weights = self.calibration
        log_odds = sum(
            (
                weight * feature
                for weight, feature in zip(weights, _document_features())
            ),
            lit(intercept),
        )
        score = 1 / (1 + exp(-log_odds))
        return _apply_tagger(docs, "doc_id", self.tagger).select(
            "doc_id", score.alias("score"), "toxic_words", "spans"
        )


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_documents: int = 20_000,
    max_words: int = 600_000,
) -> ToxicityModel:
    """Train a model on a hash-based sample of at most ``max_documents`` from ``labels`` (``doc_id``, ``toxic`` 0 or 1).

    :func:`tag_words` weakly labels the words, a tagger is fitted to at most ``max_words`` of them, and its output is
    calibrated against the labels. Near-duplicate documents count once. Null ids and labels are ignored. An id with
    several labels is toxic if any label is, and one with several texts uses the greatest. With no labels, every score
    is 0.5.
    """
    doc_labels = (
        labels.select("doc_id", "toxic")
        .dropna()
        .groupBy("doc_id")
        .agg(F.max(col("toxic") > 0).alias("toxic"))
    )
    labeled_docs = store(
        docs.select("doc_id", "text")
        .join(
            prepare_lookup_table(bounded_sample(doc_labels, max_documents, "doc_id")),
            "doc_id",
        )
        .groupBy("doc_id", "toxic")
        .agg(make_valid_utf8(F.max("text")).alias("text"))
    )
    labeled_docs = _drop_near_duplicates(labeled_docs)
    tagger = train_tagger(tag_words(labeled_docs), max_words)
    calibration_data = (
        _apply_tagger(labeled_docs, "toxic", tagger)
        .select(col("toxic").cast("double"), *_document_features())
        .toArrow()
    )
    targets, *features = (column.to_numpy() for column in calibration_data.columns)
    return ToxicityModel(
        tagger,
        tuple(
            fit_logistic(np.column_stack(features), targets, ridge=0.1)
            .round(6)
            .tolist()
        ),
    )


def train_tagger(tagged_docs: DataFrame, max_words: int = 600_000) -> CrfTagger:
    """Fit the CRF on the driver from ``text`` and ``tags`` (one boolean per word).

    Training uses at most ``max_words`` words, in short passages sampled by hash. Up to a third of the passages contain
    a toxic word. Clean passages are reweighted to correct for their sampling rate, so the marginals stay calibrated.
    """
    tagged_docs = store(tagged_docs.select("text", "tags").filter("size(tags) > 0"))
    n_words, n_toxic = tagged_docs.selectExpr(
        "sum(size(tags))", "sum(size(array_remove(tags, false)))"
    ).first()
    max_passages = max_words // _PASSAGE_WORDS
    toxic_rate = min(1.0, max_passages / 3 / (n_toxic or 1))
    clean_rate = min(1.0, 2 * max_words / 3 / (n_words or 1))

    def split_into_passages(words: Column) -> Column:
        return transform(
            sequence(lit(1), size("tags"), lit(_PASSAGE_WORDS)),
            lambda start: struct(
                array_join(F.slice(words, start, _PASSAGE_WORDS), " ").alias("text"),
                F.slice("tags", start, _PASSAGE_WORDS).alias("tags"),
            ),
        )

    sample_rate = when(array_contains("tags", True), toxic_rate).otherwise(clean_rate)
    sample = (
        tagged_docs.select(
            regexp_extract_all("text", lit(_WORD_PATTERN), 0).alias("words"), "tags"
        )
        .select(
            explode(transform(array("words"), split_into_passages)).alias("passages")
        )
        .select(inline("passages"))
        .select(
            "text",
            "tags",
            (uniform("text") / sample_rate).alias("draw"),
            (toxic_rate / sample_rate).alias("weight"),
        )
        .filter("draw < 1")
        .orderBy("draw", "text", "tags")
        .limit(max_passages)
        .toArrow()
    )
    tags, _ = from_list_array(sample["tags"])
    return fit_tagger(
        WordSpans(sample["text"].combine_chunks()), tags, sample["weight"].to_numpy()
    )


def _drop_near_duplicates(labeled_docs: DataFrame) -> DataFrame:
    """Drop near duplicates of earlier documents with the same label, using bottom-k MinHash sketches.

    Otherwise every word of a heavily duplicated toxic document would look toxic.
    """

    def compute_minhashes(texts: pa.Array) -> pa.Array:
        shingle_batches = (
            to_list_array(*build_shingle_sets(texts[text_slice], width=5))
            for text_slice in iter_text_slices(texts)
        )
        return pa.concat_arrays(
            [
                pc.list_slice(batch, 0, _NUM_MINHASHES).view(pa.list_(pa.int64()))
                for batch in shingle_batches
            ]
        )

    hashes = labeled_docs.select(
        "doc_id",
        "toxic",
        explode(arrow_udf(compute_minhashes, "array<long>")("text")).alias("hash"),
    )
    duplicates = (
        add_group_aggregate(store(hashes), ["toxic", "hash"], "min(doc_id)", "first")
        .groupBy("doc_id")
        .agg(expr("avg(int(first < doc_id)) AS seen"))
        .filter("seen >= 0.75")
    )
    return labeled_docs.join(
        prepare_lookup_table(duplicates.select("doc_id")), "doc_id", "left_anti"
    )


def _document_features() -> list[Column]:
    """Return the calibration features: overall toxic word density and the peak toxic word count in a sliding window."""
    return [sqrt(100 * col("toxic_words") / (col("n_words") + 30)), col("worst")]


def _apply_tagger(
    docs: DataFrame, passthrough_col: str, tagger: CrfTagger
) -> DataFrame:
    broadcast_tagger = docs.sparkSession.sparkContext.broadcast(tuple(tagger))

    def tag_texts(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                _find_toxic_spans(texts[text_slice], CrfTagger(*broadcast_tagger.value))
                for text_slice in iter_text_slices(texts)
            ]
        )

    predictions = arrow_udf(tag_texts, _TAGGER_OUTPUT_SCHEMA)(make_valid_utf8("text"))
    return docs.select(passthrough_col, predictions.alias("found")).select(
        passthrough_col, "found.*"
    )


def _find_toxic_spans(texts: pa.Array, tagger: CrfTagger) -> pa.StructArray:
    words = WordSpans(texts)
    marginals = tagger.marginals(words)
    prefix_sums = lengths_to_offsets(
        np.rint(marginals * _FIXED_POINT_SCALE).astype(np.int64)
    )
    window_ends = np.minimum(
        np.arange(len(words)) + _WINDOW_WORDS, words.bounds[1:][words.text]
    )
    toxic_indices = np.flatnonzero(marginals > 0.5)
    text_indices = words.text[toxic_indices]
    # Adding the text index prevents a span from crossing a text boundary.
    is_start = np.diff(toxic_indices + text_indices, prepend=-2) > 1
    is_end = np.diff(toxic_indices + text_indices, append=np.inf) > 1
    spans = to_struct_array(
        start=words.characters_before(
            words.start[toxic_indices[is_start]], text_indices[is_start]
        ),
        end=words.characters_before(
            words.end[toxic_indices[is_end]], text_indices[is_end]
        ),
    )
    return to_struct_array(
        n_words=np.diff(words.bounds),
        toxic_words=np.diff(prefix_sums[words.bounds]) / _FIXED_POINT_SCALE,
        worst=reduce_rows(
            prefix_sums[window_ends] - prefix_sums[:-1], words.bounds, np.maximum
        )
        / _FIXED_POINT_SCALE,
        spans=to_list_array(
            spans, np.searchsorted(toxic_indices[is_start], words.bounds)
        ),
    )
