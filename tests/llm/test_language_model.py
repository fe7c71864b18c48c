import math
import zlib
from collections import Counter, defaultdict
from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from curbline.llm.kernels.context_tree import (
    Level,
    compute_code_lengths,
    compute_shared_level_partials,
)
from curbline.llm.language_model import score_documents
from curbline.llm.queries import code_lengths as query
from tests.llm.corpus import (
    ascii_lower,
    documents,
    make_edge_case_rows,
    with_clashing_columns,
    split_words,
)
from tests.support import assert_rows_equal, read_table_rows


def bits_with_contexts(text, depth):
    """Yield (bit prefix within the byte, preceding bytes in reverse, bit) for each bit of the text and terminator."""
    data = b"\xff" * depth + ascii_lower(text).encode() + b"\xff"
    for offset in range(depth, len(data)):
        bits = f"{data[offset]:08b}"
        for position in range(8):
            yield bits[:position], data[offset - depth : offset][::-1], int(
                bits[position]
            )


def reference_ctw_probability(observations, depth):
    """Compute the context-tree weighting probability of ``(context, bit)`` pairs as an exact fraction."""
    kt_estimate, counts = Fraction(1), [0, 0]
    for _, bit in observations:
        kt_estimate *= Fraction(2 * counts[bit] + 1, 2 * sum(counts) + 2)
        counts[bit] += 1
    if not depth:
        return kt_estimate
    children = defaultdict(list)
    for context, bit in observations:
        children[context[0]].append((context[1:], bit))
    return (
        kt_estimate
        + math.prod(
            reference_ctw_probability(child, depth - 1) for child in children.values()
        )
    ) / 2


def reference_unigram_rows(rows, is_training):
    tokenized_docs = [[*split_words(ascii_lower(text)), None] for _, text in rows]
    counts = Counter(
        token
        for (i, _), tokens in zip(rows, tokenized_docs)
        if is_training(i)
        for token in tokens
    )
    total = counts.total()
    return [
        (
            i,
            not is_training(i),
            len(tokens),
            sum(token in counts for token in tokens),
            total,
            math.fsum(
                math.log10((counts[token] + 1) / (total + len(counts) + 1))
                for token in tokens
            ),
        )
        for (i, _), tokens in zip(rows, tokenized_docs)
    ]


@pytest.mark.parametrize("depth", [2, 4])
def test_scores_match_reference_ctw(spark, monkeypatch, depth):
    monkeypatch.setattr("curbline.llm.language_model._GRAMS_PER_TASK", 10)
    texts = [
        "Abra cadabra abra",
        "cadabra é abra",
        "",
        "a",
        "bar bar bra",
        "abracadabra",
        "zé?",
        None,
    ]
    observations = defaultdict(list)
    for prefix, context, bit in (
        decision for text in texts[:5] for decision in bits_with_contexts(text, depth)
    ):
        observations[prefix].append((context, bit))
    expected = [
        sum(
            math.log10(
                reference_ctw_probability([*observations[prefix], observation], depth)
                / reference_ctw_probability(observations[prefix], depth)
            )
            for prefix, *observation in bits_with_contexts(text, depth)
        )
        for text in texts
    ]
    scores_df = score_documents(
        documents(spark, list(enumerate(texts))),
        col("doc_id") < 5,
        depth,
        block_bytes=40,
    )
    assert [row.score for row in sorted(scores_df.collect())] == pytest.approx(
        expected, abs=1e-5
    )


def test_next_byte_probabilities_sum_to_one():
    rng = np.random.default_rng(0)
    ngrams = (
        np.unique(rng.integers(0, 3, (40, 3)) @ [1 << 8, 1 << 16, 1 << 24])[:, None]
        + np.arange(256)
    ).ravel()
    counts = rng.integers(0, 10**6, len(ngrams)) * (rng.random(len(ngrams)) < 0.02)
    partials = compute_shared_level_partials(ngrams, counts, 3)
    shared_level = Level(*(column[np.argsort(partials.node)] for column in partials))
    assert (2 ** -compute_code_lengths(ngrams, counts, 3, shared_level)).reshape(
        -1, 256
    ).sum(axis=1) == pytest.approx(1)


def test_handles_edge_case_rows(spark):
    rows = [row[:2] for row in make_edge_case_rows()]
    scores_df = score_documents(
        with_clashing_columns(documents(spark, rows)),
        col("doc_id") != 4,
        block_bytes=1000,
    )
    scores_df = spark.createDataFrame(scores_df.toArrow())
    assert_rows_equal(
        scores_df.drop("score", "bits_per_byte"),
        reference_unigram_rows(rows, lambda i: i not in (4, None)),
    )
    assert all(
        -math.inf < row.score < 0 < row.bits_per_byte for row in scores_df.collect()
    )


def test_handles_empty_training_set_and_empty_input(spark):
    assert_rows_equal(
        score_documents(documents(spark, [(1, "two words")]), lit(False)),
        [(1, True, 3, 0, 0, 0.0, -80 * math.log10(2), 8.0)],
    )
    assert score_documents(documents(spark, []), lit(True)).collect() == []


def test_query_returns_exact_counts_and_compresses_held_out_text(spark, supplied):
    scores = query(spark, supplied).toArrow()
    rows = [
        (doc["doc_id"], doc["text"]) for doc in read_table_rows(supplied, "documents")
    ]
    expected = reference_unigram_rows(
        rows, lambda i: zlib.crc32(str(i).encode()) % 7 != 2
    )
    assert_rows_equal(scores.drop_columns(["score", "bits_per_byte"]), expected)
    assert np.median(scores.filter(scores["held_out"])["bits_per_byte"]) < 2.5
