import itertools
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest

from curbline.llm.kernels.crf import fit_tagger, forward_backward
from curbline.llm.kernels.words import WordSpans
from curbline.llm.queries import toxicity_scores
from curbline.llm.toxicity import train_toxicity
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    prose,
    with_clashing_columns,
)
from tests.support import append_rows, create_df, read_table_rows

# Synthetic insults.
INSULTS = ["zorkhead", "Glumpface", "vexwit"]
LABEL_SCHEMA = "doc_id long, toxic int"


def make_toxic_text(seed, num_words=80):
    rng = random.Random(seed)
    words = prose(seed, num_words).split(" ")
    for _ in range(3):
        words.insert(rng.randrange(len(words)), rng.choice(INSULTS))
    return " ".join(words)


def make_labelled_rows(count):
    return [
        (i, make_toxic_text(i) if i % 4 == 0 else prose(i, 80), int(i % 4 == 0))
        for i in range(count)
    ]


@pytest.fixture(scope="module")
def model(spark):
    rows = make_labelled_rows(200) + [
        (1000 + copy, make_toxic_text(0), 1) for copy in range(100)
    ]
    labels = [(i, toxic) for i, _, toxic in rows] + [
        (None, 1),
        (3, None),
        (4, 0),
        (-1, 1),
        (-2, 0),
    ]
    docs = documents(spark, [row[:2] for row in rows] + [(-2, None), (None, "x")])
    return train_toxicity(
        with_clashing_columns(docs), create_df(spark, LABEL_SCHEMA, labels)
    )


def test_marginals_match_brute_force_enumeration():
    offsets = np.array([0, 1, 1, 8, 10, 19])
    transition_weight = 1.7
    emission = np.random.default_rng(0).normal(-1, 3, 19)
    unary_marginals, pairwise_marginals = forward_backward(
        emission, transition_weight, offsets
    )
    for start, end in (
        (start, end) for start, end in zip(offsets, offsets[1:]) if start < end
    ):
        tags = np.array(list(itertools.product((0, 1), repeat=end - start)))
        tagged_pairs = tags[:, 1:] * tags[:, :-1]
        weights = np.exp(
            tags @ emission[start:end] + transition_weight * tagged_pairs.sum(axis=1)
        )
        assert unary_marginals[start:end] == pytest.approx(
            weights @ tags / weights.sum()
        )
        assert pairwise_marginals[start:end] == pytest.approx(
            [0, *(weights @ tagged_pairs / weights.sum())]
        )


def test_crf_tags_neutral_word_only_when_adjacent_to_insult():
    texts = [
        f"{prose(i, 3)} {'you zorkhead' if i % 3 == 0 else 'you friend'} {prose(-i, 3)}"
        for i in range(300)
    ]
    tags = np.array(
        [i % 3 == 0 and position in (3, 4) for i in range(300) for position in range(8)]
    )
    tagger = fit_tagger(WordSpans(pa.array(texts)), tags, np.ones(300))
    predicted = (
        tagger.marginals(WordSpans(pa.array(["ba you zorkhead", "you ne"]))) > 0.5
    )
    assert predicted.tolist() == [False, True, True, False, False]


def test_spans_use_code_point_offsets_in_short_and_long_texts(spark, model):
    texts = ["😀é ba ne VEXWIT! ti or", prose(1, 50_000) + " zorkhead", "vexwit ba"]
    scored = (
        model.score(documents(spark, list(enumerate(texts)), 1))
        .orderBy("doc_id")
        .collect()
    )
    span_texts = [
        [text[start:end] for start, end in row.spans]
        for text, row in zip(texts, scored)
    ]
    assert span_texts == [["VEXWIT!"], ["zorkhead"], ["vexwit"]]


def test_toxicity_score_is_not_diluted_by_document_length(spark, model):
    (row,) = model.score(
        documents(
            spark,
            [(1, f"{prose(1, 50_000)} {make_toxic_text(2)} {make_toxic_text(3)}")],
        )
    ).collect()
    assert row.score > 0.9


def test_duplicate_toxic_training_texts_do_not_bias_neutral_words(spark, model):
    rows = [
        (i, make_toxic_text(i) if i % 2 else prose(i, 80)) for i in range(5000, 5200)
    ]
    assert all(
        (row.score >= 0.5) == row.doc_id % 2
        for row in model.score(documents(spark, rows)).collect()
    )


def test_edge_case_rows_score_as_non_toxic(spark, model):
    scores = [
        row.score
        for row in model.score(
            with_clashing_columns(documents(spark, make_edge_case_rows()))
        ).collect()
    ]
    assert len(scores) == len(make_edge_case_rows()) and all(
        0 <= score < 0.5 for score in scores
    )
    assert model.score(documents(spark, [])).collect() == []


def test_scores_default_to_one_half_without_labels(spark):
    docs = documents(spark, [(1, "some words"), (2, None)])
    assert [
        row.score
        for row in train_toxicity(docs, create_df(spark, LABEL_SCHEMA, []))
        .score(docs)
        .collect()
    ] == [0.5, 0.5]


def test_held_out_labels_do_not_leak_into_scores(spark, tmp_path):
    rows, scores = make_labelled_rows(120), []
    for flip in (False, True):
        held_out = {
            i for i, _, _ in rows if flip and zlib.crc32(str(i).encode()) % 5 == 0
        }
        append_rows(
            tmp_path / str(flip),
            "documents",
            [{"doc_id": i, "text": text} for i, text, _ in rows],
        )
        labels = create_df(
            spark, LABEL_SCHEMA, [(i, toxic ^ (i in held_out)) for i, _, toxic in rows]
        )
        labels.write.parquet(str(tmp_path / str(flip) / "labels.parquet"))
        scores.append(
            sorted(toxicity_scores(spark, str(tmp_path / str(flip))).collect())
        )
    assert scores[0] == scores[1]


def test_toxicity_scores_are_accurate_on_held_out_documents(spark, supplied):
    scored = {row.doc_id: row for row in toxicity_scores(spark, supplied).collect()}
    assert all(
        row.held_out == (zlib.crc32(str(i).encode()) % 5 == 0)
        for i, row in scored.items()
    )
    labels = [
        label
        for label in read_table_rows(supplied, "labels")
        if scored[label["doc_id"]].held_out
    ]
    y_true, y_pred = np.array(
        [(label["toxic"], scored[label["doc_id"]].predicted) for label in labels]
    ).T
    assert y_pred[y_true == 1].mean() >= 0.7 and y_pred[y_true == 0].mean() <= 0.02
