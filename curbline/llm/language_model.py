"""Score texts by their code length under context-tree weighting, with a word unigram model as a baseline."""

import math
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, expr, lit

from curbline.llm.census import KeyCounter, RaggedArrays
from curbline.llm.kernels.arrays import reduce_rows
from curbline.llm.kernels.context_tree import (
    Level,
    compute_code_lengths,
    compute_shared_level_partials,
    extract_ngrams,
)
from curbline.llm.kernels.words import WordSpans
from curbline.llm.ordering import group_by_partition_id
from curbline.workspace import store

# N-gram keys are non-negative. Word keys are negative: the hash with the sign bit set, or -1 for the end marker.
_WORD_KEY_FLAG = np.int64(-(2**63))
_END_KEY = -1
# Code lengths are stored as fixed-point integers so that a text's total does not depend on summation order.
_FIXED_POINT_SCALE = 1 << 20
_GRAMS_PER_TASK = 150_000


def score_documents(
    docs_df: DataFrame, training: Column, depth: int = 4, block_bytes: int = 24 << 20
) -> DataFrame:
    """Train on the rows where ``training`` is true and score every row's full ``text``, with ASCII letters lowercased.

    Each bit of a text and its end marker is predicted from the earlier bits of its byte and the preceding 0 to
    ``depth`` bytes. The Krichevsky-Trofimov estimates of these contexts are mixed over all prunings of the context
    tree, each weighted by its likelihood on the training texts. Neither model is pruned or broadcast; see
    :class:`KeyCounter`.

    Output columns:

    - ``doc_id``: the document id.
    - ``held_out``: true unless ``training`` is true.
    - ``n_tokens``: the number of words, plus one for the end marker.
    - ``n_known``: the number of those tokens seen in training.
    - ``train_tokens``: the total number of training tokens.
    - ``base_score``: the log10 probability of the tokens under add-one smoothed unigram counts.
    - ``score``: the log10 probability of the bytes under the context tree.
    - ``bits_per_byte``: the mean code length, counting the end marker as one byte.

    Null texts are treated as empty. Duplicate rows and rows with a null id each count in training and each produce an
    output row. With no training rows, every byte costs 8 bits.
    """
    if not 2 <= depth <= 6:
        raise ValueError("depth must be from 2 to 6 bytes.")
    input_df = docs_df.select(
        "doc_id", "text", coalesce(training, lit(False)).alias("counted")
    )
    key_counter = KeyCounter(
        input_df.withColumn("doc_id", col("doc_id").cast("long")),
        partial(_keys, depth=depth),
        block_bytes,
    )
    totals_df = store(key_counter.totals())
    num_ngrams, num_train_tokens, vocab_size = totals_df.selectExpr(
        "count_if(key >= 0)",
        "coalesce(sum(if(key < 0, count, 0)), 0)",
        "count_if(key < 0 AND count > 0)",
    ).first()
    values_df = _compute_ngram_code_lengths(
        totals_df.filter("key >= 0"), num_ngrams, depth
    ).union(totals_df.filter("key < 0"))
    schema = "doc_id long, counted boolean, n_tokens long, n_known long, log_counts double, n_bytes long, bits double"
    return key_counter.summarize(values_df, _summarize_scores, schema).selectExpr(
        "doc_id",
        "NOT counted AS held_out",
        "n_tokens",
        "n_known",
        f"{num_train_tokens}L AS train_tokens",
        f"log_counts - n_tokens * log10({num_train_tokens + vocab_size + 1}L) AS base_score",
        "-bits * log10(2) AS score",
        "bits / n_bytes AS bits_per_byte",
    )


def _keys(texts: pa.Array, depth: int) -> RaggedArrays:
    texts = pc.ascii_lower(texts)
    words = WordSpans(texts)
    word_keys = np.insert(
        words.hashes().view(np.int64) | _WORD_KEY_FLAG, words.bounds[1:], _END_KEY
    )
    return [
        extract_ngrams(texts, depth),
        (word_keys, words.bounds + np.arange(len(words.bounds))),
    ]


def _summarize_scores(rows: pa.RecordBatch, values: RaggedArrays) -> pa.RecordBatch:
    (code_lengths, byte_offsets), (counts, token_offsets) = values
    return pa.record_batch(
        {
            "doc_id": rows["doc_id"],
            "counted": rows["counted"],
            "n_tokens": np.diff(token_offsets),
            "n_known": reduce_rows(counts > 0, token_offsets),
            "log_counts": reduce_rows(np.log10(counts + 1), token_offsets),
            "n_bytes": np.diff(byte_offsets),
            "bits": reduce_rows(code_lengths, byte_offsets) / _FIXED_POINT_SCALE,
        }
    )


def _compute_ngram_code_lengths(
    ngrams_df: DataFrame, num_ngrams: int, depth: int
) -> DataFrame:
    """Compute each n-gram's code length (``value``) from its ``key`` and training ``count``.

    Subtrees are partitioned by the last two context bytes and weighted in separate tasks. The shared levels above them
    have at most 65,535 nodes regardless of corpus size, so they are aggregated once and broadcast.
    """

    def compute_partials(subtrees: pa.Table) -> pa.Table:
        return pa.table(
            compute_shared_level_partials(
                subtrees["key"].to_numpy(), subtrees["count"].to_numpy(), depth
            )._asdict()
        )

    num_partitions = max(1, math.ceil(num_ngrams / _GRAMS_PER_TASK))
    partitioned_df = ngrams_df.withColumn(
        "part", expr(f"pmod(xxhash64(shiftright(key, 8) & 65535), {num_partitions})")
    )
    subtrees = group_by_partition_id(partitioned_df, "part", num_partitions)
    partials_df = subtrees.applyInArrow(
        compute_partials, "node long, zeros double, ones double, deeper double"
    )
    node_totals = (
        partials_df.groupBy("node")
        .sum("zeros", "ones", "deeper")
        .toArrow()
        .sort_by("node")
    )
    shared_level = ngrams_df.sparkSession.sparkContext.broadcast(
        [column.to_numpy() for column in node_totals.columns]
    )

    def score_ngrams(subtrees: pa.Table) -> pa.Table:
        bits = compute_code_lengths(
            subtrees["key"].to_numpy(),
            subtrees["count"].to_numpy(),
            depth,
            Level(*shared_level.value),
        )
        return pa.table(
            {
                "key": subtrees["key"],
                "value": np.rint(bits * _FIXED_POINT_SCALE).astype(np.int64),
            }
        )

    return subtrees.applyInArrow(score_ngrams, "key long, value long")
