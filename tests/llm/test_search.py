import math

import numpy as np
import pytest
from pyspark.sql.functions import lit

from curbline.llm.kernels.block_max import BlockMaxIndex
from curbline.llm.queries import nearest_embeddings
from curbline.llm.search import quantize, top_k_search
from curbline.llm.sql import NEAREST_EMBEDDINGS_SQL
from tests.support import assert_matches_sql, assert_rows_equal, create_df

VECTORS_SCHEMA = "vec_id long, vector array<long>"


def brute_force_search(queries, items, k):
    rows = []
    for query_id, query in queries:
        scored = sorted(
            (-sum(x * y for x, y in zip(query, vector)), i)
            for i, vector in items
            if i != query_id
        )
        rows += [
            (query_id, rank, i, -score) for rank, (score, i) in enumerate(scored[:k], 1)
        ]
    return rows


@pytest.mark.parametrize("spread", [1, 100, 2**29])
def test_sharded_search_matches_brute_force_with_ties_and_skew(spark, spread):
    vectors = np.random.default_rng(spread).integers(-spread, spread + 1, (400, 6))
    vectors[::3] = vectors[0]
    items = list(zip(range(-100, 1100, 3), vectors.tolist()))
    queries = items[::7]
    actual = top_k_search(
        create_df(spark, VECTORS_SCHEMA, queries),
        create_df(spark, VECTORS_SCHEMA, items),
        5,
        block_size=4,
        shard_items=60,
        group_queries=20,
    )
    assert_rows_equal(actual, brute_force_search(queries, items, 5))


def test_prunes_blocks_by_score_upper_bound():
    rng = np.random.default_rng(1)
    vectors = np.repeat(100 * np.eye(50), 64, axis=0) + rng.integers(-3, 4, (3200, 50))
    ids = np.arange(3200)
    top_ids, scores, blocks_scored = BlockMaxIndex(ids, vectors, 16).search(
        ids[::100], vectors[::100], 5
    )
    expected = brute_force_search(
        list(zip(ids, vectors.tolist()))[::100], list(zip(ids, vectors.tolist())), 5
    )
    assert list(zip(top_ids.ravel(), scores.ravel())) == [row[2:] for row in expected]
    assert blocks_scored.max() <= 8


def test_handles_edge_case_vectors(spark):
    rows = [
        (0, [1.0, -0.001]),
        (1, None),
        (2, [None, 1.0]),
        (3, [math.nan, 1.0]),
        (4, [-math.inf, 1.0]),
        (None, [9.0, 9.0]),
        (5, [0.5]),
        (5, [0.5]),
        (5, [0.25, 3.0]),
        (6, []),
        (7, [1e30, 0.0, 1.0]),
    ]
    embeddings = create_df(spark, "vec_id long, embedding array<float>", rows)
    vectors = embeddings.withColumns(
        {"vector": quantize("embedding"), "shard": lit("own"), "score": lit("own")}
    )
    actual = top_k_search(vectors.filter("vec_id < 5"), vectors)
    assert_rows_equal(
        actual, [(0, 1, 7, 2**63 - 1), (0, 2, 5, 256 * 128), (0, 3, 6, 0)]
    )


def test_returns_no_rows_without_queries_or_candidates(spark):
    single_row = create_df(spark, VECTORS_SCHEMA, [(1, [2])])
    empty = create_df(spark, VECTORS_SCHEMA, [])
    assert [
        top_k_search(*tables).count()
        for tables in (
            (single_row, single_row),
            (single_row, empty),
            (empty, single_row),
        )
    ] == [0, 0, 0]


def test_nearest_embeddings_matches_sql(spark, supplied):
    assert (
        assert_matches_sql(
            nearest_embeddings(spark, supplied), NEAREST_EMBEDDINGS_SQL, supplied
        )
        > 0
    )
