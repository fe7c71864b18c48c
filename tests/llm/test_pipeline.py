from collections import Counter

import corpus_pipeline
from curbline.llm.queries import PACKING_TOKENIZER
from curbline.workspace import store
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    prose,
    with_clashing_columns,
    split_words,
)
from tests.llm.test_tokens import encode_with_reference_tokenizer
from tests.support import append_rows


def test_each_stage_applies_its_transformation(spark):
    rows = [row for row in make_edge_case_rows() if row[0] != 2**62]
    rows += [(i, prose(i, 100), "abc"[i % 3]) for i in range(100, 220)]
    rows += [
        (300, " ".join([prose(300, 20)] * 4), "a"),
        (301, prose(100, 100), "a"),
        (302, prose(101, 100) + " and more", "a"),
        # Synthetic email address.
        (303, prose(303, 100) + " kim@example.org", "a"),
    ]
    docs = with_clashing_columns(documents(spark, rows))
    results = {}
    columns = docs.columns
    for name, stage in corpus_pipeline.STAGES:
        assert docs.columns == columns
        docs = store(stage(spark, docs, "unused"))
        results[name] = docs.collect()

    deduplicated_ids = Counter([6, 6, None, *range(100, 220), 303])
    assert Counter(
        row.doc_id for row in results["quality"]
    ) == deduplicated_ids + Counter([6, 301, 302])
    assert Counter(row.doc_id for row in results["near_duplicates"]) == deduplicated_ids
    (redacted,) = set(results["personal_data"]) - set(results["near_duplicates"])
    assert (redacted.text, redacted.n_chars) == (
        prose(303, 100) + " [EMAIL]",
        len(redacted.text),
    )

    word_counts = Counter()
    for row in results["mixing"]:
        word_counts[row.source] += len(split_words(row.text))
    assert set(results["mixing"]) <= set(results["personal_data"])
    assert [
        round(8 * word_counts[source] / word_counts.total()) for source in "abc"
    ] == [5, 2, 1]
    token_count = sum(
        len(encode_with_reference_tokenizer(PACKING_TOKENIZER, row.text)) + 1
        for row in results["mixing"]
    )
    assert (
        sum(len(sequence.input_ids) for sequence in results["packing"]) == token_count
    )


def test_fully_filtered_corpus_returns_no_sequences(spark, tmp_path):
    append_rows(tmp_path, "documents", [{"doc_id": 1, "text": "too short"}])
    sequences = corpus_pipeline.run(spark, str(tmp_path))
    assert (sequences.columns, sequences.count()) == (
        ["sequence_id", "input_ids", "segments"],
        0,
    )
