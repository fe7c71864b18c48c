from collections import Counter

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from curbline.llm.kernels.repetition import compute_repetition_counts
from curbline.llm.quality import RepetitionLimits, drop_repetitive, measure_repetition
from curbline.llm.queries import repetition_coverage
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    prose,
    with_clashing_columns,
    split_words,
)
from tests.support import read_table_rows


def reference_quality_counts(
    text, top_sizes=(2, 3, 4), duplicate_sizes=(5, 6, 7, 8, 9, 10)
):
    words = split_words(text)
    seen_lines = set()
    duplicate_lines = []
    for line in (text or "").split("\n"):
        if line in seen_lines and split_words(line):
            duplicate_lines.append(line)
        seen_lines.add(line)
    counts = {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": sum(character in "#*$%&|<>" for character in text or ""),
        "n_dup_lines": len(duplicate_lines),
        "dup_line_chars": sum(
            len(word) for line in duplicate_lines for word in split_words(line)
        ),
    }
    for n in (*top_sizes, *duplicate_sizes):
        ngrams = list(zip(*(words[offset:] for offset in range(n))))
        freqs = Counter(ngrams)
        if n in top_sizes:
            counts[f"top_{n}gram_chars"] = max(
                (k * len("".join(g)) for g, k in freqs.items() if k > 1), default=0
            )
        else:
            covered = {
                start + offset
                for start, ngram in enumerate(ngrams)
                if freqs[ngram] > 1
                for offset in range(n)
            }
            counts[f"dup_{n}gram_chars"] = sum(len(words[index]) for index in covered)
            if n == 5:
                counts["n_repeat_words"] = len(covered)
    return counts


TEXT_STRATEGY = st.none() | st.lists(
    st.sampled_from(["a ", "b ", "é# ", "a", "\n", "\r\n", "a b a b ", "\u00a0"])
).map("".join)


@settings(deadline=None, max_examples=300)
@given(st.lists(TEXT_STRATEGY, min_size=1, max_size=6))
def test_repetition_counts_match_reference(texts):
    actual = compute_repetition_counts(
        pa.array(["left out", *texts], pa.string())[1:], [2, 3, 4], [5, 6, 7, 8, 9, 10]
    )
    assert [
        {name: values[row] for name, values in actual.items()}
        for row in range(len(texts))
    ] == [reference_quality_counts(text) for text in texts]


def test_counts_match_reference_for_edge_case_rows(spark):
    rows = make_edge_case_rows()
    expected = [
        {"doc_id": doc_id, **reference_quality_counts(text, [2], [5])}
        for doc_id, text, _ in rows
    ]
    actual = measure_repetition(with_clashing_columns(documents(spark, rows))).select(
        *expected[0]
    )
    assert Counter(map(tuple, actual.collect())) == Counter(
        tuple(row.values()) for row in expected
    )


def test_each_rule_rejects_documents_that_pass_other_rules(spark):
    long_line = "Subscribe-to-our-newsletter-for-more today-and-tomorrow"
    texts = {
        "clean": prose(1, 300),
        "short": prose(2, 9),
        "looping": " ".join([prose(3, 30)] * 3),
        "passage": " ".join([prose(4, 20), prose(5, 200), prose(4, 20)]),
        "slogan": " ".join(
            f"{prose(seed, 6)} unbelievable discounts" for seed in range(20)
        ),
        "lines": "\n".join(
            f"{prose(seed, 12)}\n{long_line}{seed % 4}" for seed in range(24)
        ),
    }
    actual = (
        measure_repetition(documents(spark, list(enumerate(texts.values()))))
        .orderBy("doc_id")
        .collect()
    )
    assert dict(zip(texts, ((row.base_failed, row.kept) for row in actual))) == {
        "clean": (False, True),
        "short": (True, False),
        "looping": (True, False),
        "passage": (False, False),
        "slogan": (False, False),
        "lines": (False, False),
    }


def test_filtering_preserves_columns_and_duplicate_rows(spark):
    docs = with_clashing_columns(documents(spark, make_edge_case_rows()))
    filtered = drop_repetitive(docs)
    assert filtered.columns == docs.columns
    assert Counter(
        (row.doc_id, row.report)
        for row in filtered.select("doc_id", "report").collect()
    ) == {
        (6, "own report"): 3,
        (None, "own report"): 1,
        (2**62, "own report"): 1,
    }


def test_handles_empty_input_and_rejects_invalid_limits(spark):
    assert measure_repetition(documents(spark, [])).collect() == []
    with pytest.raises(ValueError):
        RepetitionLimits(top_ngrams={1: 0.5})


def test_repetition_coverage_matches_reference_and_retains_high_quality_documents(
    spark, supplied
):
    actual = {
        row.doc_id: row.asDict()
        for row in repetition_coverage(spark, supplied).collect()
    }
    for doc in read_table_rows(supplied, "documents"):
        assert (
            reference_quality_counts(doc["text"]).items()
            <= actual[doc["doc_id"]].items()
        )
    high_quality = [
        actual[label["doc_id"]]
        for label in read_table_rows(supplied, "labels")
        if label["quality"] == 1
    ]
    assert sum(row["kept"] for row in high_quality) >= 0.98 * sum(
        not row["base_failed"] for row in high_quality
    )
