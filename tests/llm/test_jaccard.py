import itertools
import random
from collections import Counter

import pytest

from curbline.llm.jaccard import JaccardJoin
from curbline.llm.queries import near_duplicate_components
from curbline.llm.sql import NEAR_DUPLICATE_COMPONENTS_SQL
from tests.llm.corpus import (
    ascii_lower,
    documents,
    make_edge_case_rows,
    prose,
    with_clashing_columns,
    split_words,
)
from tests.support import assert_matches_sql, assert_rows_equal


def make_shingles(text, width=5):
    words = split_words(ascii_lower(text))
    return frozenset(
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, bool(words)))
    )


def reference_jaccard_join(rows, width, percent):
    """Compute the expected ``components`` and ``pairs`` rows by brute force. ``rows`` must be sorted by id."""
    shingle_sets = {i: make_shingles(text, width) for i, text in rows}
    first_id_by_set = {}
    copy_of = {
        i: first_id_by_set.setdefault(shingles, i) if shingles else i
        for i, shingles in shingle_sets.items()
    }
    pairs = [
        (a, b, len(x & y) / len(x | y))
        for (x, a), (y, b) in itertools.combinations(first_id_by_set.items(), 2)
        if 100 * len(x & y) >= percent * len(x | y)
    ]
    component_ids = dict(copy_of)
    for a, b, _ in pairs:
        low, high = sorted((component_ids[a], component_ids[b]))
        component_ids = (
            {i: low if label == high else label for i, label in component_ids.items()}
            if low != high
            else component_ids
        )
    return [
        (i, len(shingles), component_ids[i], copy_of[i])
        for i, shingles in shingle_sets.items()
    ], pairs


def reference_link_counts(rows, width=5, percent=80):
    shingle_sets = [(row[0], make_shingles(row[1], width)) for row in rows]
    link_counts = Counter()
    for (a, (_, x)), (b, (_, y)) in itertools.combinations(enumerate(shingle_sets), 2):
        if x and 100 * len(x & y) >= percent * len(x | y):
            link_counts.update((a, b))
    return [
        (doc_id, link_counts[index]) for index, (doc_id, _) in enumerate(shingle_sets)
    ]


def apply_random_edits(rng, words, num_edits):
    words = list(words)
    for _ in range(num_edits):
        start = rng.randrange(len(words))
        words[start : start + rng.randint(0, 2)] = [
            f"new{rng.randrange(5)}"
        ] * rng.randint(0, 1)
    return words


def make_near_duplicate_corpus(seed):
    """Build near-threshold clusters, a chain, a large near-duplicate cluster, exact duplicates and a shared passage."""
    rng, texts = random.Random(seed), []
    for cluster in range(12):
        base = split_words(prose(cluster, rng.randint(8, 150)))
        texts += [apply_random_edits(rng, base, rng.randint(0, 3)) for _ in range(10)]
    chain_base, large_cluster_base, shared_passage = (
        split_words(prose(seed, num_words))
        for seed, num_words in ((20, 400), (21, 120), (22, 70))
    )
    texts += [chain_base[start : start + 60] for start in range(0, 300, 5)]
    texts += [
        apply_random_edits(rng, large_cluster_base, rng.randint(0, 4))
        for _ in range(150)
    ]
    texts += [
        shared_passage + split_words(prose(100 + i, rng.randint(0, 25)))
        for i in range(60)
    ]
    texts += [
        [word.upper() for word in words[:12] if word.isascii()] for words in texts[:40]
    ]
    rng.shuffle(texts)
    return [(i, " ".join(words)) for i, words in enumerate(texts)]


@pytest.mark.parametrize(
    ("width", "percent", "tile_shingles"), [(5, 80, 2500), (2, 55, 400_000)]
)
def test_links_and_components_match_brute_force(spark, width, percent, tile_shingles):
    rows = make_near_duplicate_corpus(percent)
    expected_components, expected_pairs = reference_jaccard_join(rows, width, percent)
    join = JaccardJoin(
        documents(spark, rows),
        width,
        percent,
        count_shingles=5000,
        tile_shingles=tile_shingles,
    )
    assert_rows_equal(join.components(), expected_components)
    assert_rows_equal(join.pairs(), expected_pairs)
    link_counts_df = join.components(count_links=True).select("doc_id", "n_links")
    assert_rows_equal(link_counts_df, reference_link_counts(rows, width, percent))


def test_connects_star_shaped_cluster_with_linear_work(spark, monkeypatch):
    rng = random.Random(0)
    original = split_words(prose(40, 204))
    cell_row_counts = []
    rows = [(5000, " ".join(original))]
    for i in range(1500):
        typo_positions = rng.sample(range(204), 4)
        rows.append(
            (
                i,
                " ".join(
                    f"typo{i}" if pos in typo_positions else word
                    for pos, word in enumerate(original)
                ),
            )
        )
    original_in_cells = JaccardJoin._in_cells

    def spy_in_cells(join, cells_df, *args):
        cell_row_counts.append(cells_df.count())
        return original_in_cells(join, cells_df, *args)

    monkeypatch.setattr(JaccardJoin, "_in_cells", spy_in_cells)
    components_df = JaccardJoin(
        documents(spark, rows), tile_shingles=20_000
    ).components()
    assert_rows_equal(components_df.groupBy("component_id").count(), [(0, len(rows))])
    assert sum(cell_row_counts) < 1.1 * len(rows)


def test_handles_edge_case_rows_and_threshold_boundary(spark):
    words = split_words(prose(30, 104))
    rows = make_edge_case_rows() + [
        (30, " ".join(words), "a"),
        (31, " ".join(words[:84]), "a"),
        (32, " ".join(words[21:]), "a"),
        (33, "\tONE\n", "a"),
        (34, "one one", "a"),
        (35, prose(8, 50), "a"),
        (36, prose(9, 350_000) + " more", "a"),
    ]
    duplicate_of = {31: 30, 33: 4, 2**62: 36}
    docs_df = with_clashing_columns(documents(spark, rows))
    join = JaccardJoin(docs_df)
    expected = [
        (
            i,
            len(make_shingles(text)),
            35 if i is None and text else duplicate_of.get(i, i),
        )
        for i, text, _ in rows
    ]
    assert_rows_equal(join.components().drop("copy_of"), expected)
    assert_rows_equal(
        join.components(count_links=True).select("doc_id", "n_links"),
        reference_link_counts(rows),
    )
    assert join.survivors().columns == docs_df.columns
    deduplicated_rows = Counter(
        tuple(row) for row in join.survivors().select("doc_id", "node").collect()
    )
    assert deduplicated_rows == Counter(
        (i, "own node") for i in (1, 2, 3, 4, 5, 6, 6, None, -7, 30, 32, 34, 35, 36)
    )


def test_empty_input_returns_no_rows(spark):
    join = JaccardJoin(documents(spark, []))
    assert (
        join.components().collect()
        == join.components(count_links=True).collect()
        == join.pairs().collect()
        == []
    )


def test_query_matches_reference_sql(spark, supplied):
    assert (
        assert_matches_sql(
            near_duplicate_components(spark, supplied),
            NEAR_DUPLICATE_COMPONENTS_SQL,
            supplied,
        )
        > 0
    )
