"""Test connected components, PageRank and community detection against directly computed results."""

import random
import time

import numpy as np
import pytest

from curbline.operators.communities import detect_modularity_communities
from curbline.operators.components import connected_components
from curbline.operators.pagerank import pagerank
from curbline.plans.taxi.network import zone_flow_rank, zone_travel_communities
from curbline.plans.taxi.sql import TRIPS_CTES
from curbline.workspace import store_with_total
from tests.support import (
    assert_rows_equal,
    create_df,
    to_sorted_rows,
    run_sql,
    read_table_rows,
)

LINK_SCHEMA = "a long, b long, weight long"


def build_adjacency_matrix(edges, num_nodes: int) -> np.ndarray:
    weights = np.zeros((num_nodes, num_nodes))
    for src, dst, weight in edges:
        weights[src, dst] += weight
    return weights


def compute_exact_pagerank(weights: np.ndarray, damping: float) -> np.ndarray:
    num_nodes = len(weights)
    out_degrees = weights.sum(axis=1, keepdims=True)
    transition_matrix = np.where(
        out_degrees > 0, weights / np.maximum(out_degrees, 1), 1 / num_nodes
    )
    return np.linalg.solve(
        np.eye(num_nodes) - damping * transition_matrix.T,
        np.full(num_nodes, (1 - damping) / num_nodes),
    )


def assert_good_communities(communities_df, edges, seeds: dict) -> None:
    weights = build_adjacency_matrix(edges, len(seeds))
    weights = weights + weights.T - 2 * np.diag(weights.diagonal())
    nodes, degrees, labels = map(np.array, zip(*to_sorted_rows(communities_df)))
    assert list(nodes) == list(np.flatnonzero(weights.sum(axis=1)))
    assert list(degrees) == list(weights.sum(axis=1)[nodes])
    assert all(nodes[labels == label].min() == label for label in labels)

    modularity_matrix = (
        weights[np.ix_(nodes, nodes)] - np.outer(degrees, degrees) / degrees.sum()
    ) / degrees.sum()
    seed_labels = np.array([seeds[node] for node in nodes])
    assert (
        modularity_matrix[labels[:, None] == labels].sum()
        >= modularity_matrix[seed_labels[:, None] == seed_labels].sum()
    )
    np.fill_diagonal(modularity_matrix, 0)
    current_scores = (modularity_matrix * (labels[:, None] == labels)).sum(axis=1)
    candidate_scores = modularity_matrix @ (
        labels[:, None] == np.append(np.unique(labels), -1)
    )
    assert 2 * (candidate_scores.max(axis=1) - current_scores).max() <= 1e-6


def get_zone_links(data_dir: str) -> list[tuple]:
    return to_sorted_rows(
        run_sql(
            f"WITH {TRIPS_CTES} SELECT pickup_zone, dropoff_zone, 1 FROM zoned_trips",
            data_dir,
        )
    )


def test_connected_components_of_chain_star_and_pair(either_spark):
    chain_nodes = random.Random(1).sample(range(-20, 40), 60)
    star_edges = [(leaf, 150) for leaf in range(100, 140)]
    edges = [
        *zip(chain_nodes, chain_nodes[1:]),
        *star_edges,
        *star_edges,
        (300, 200),
        (7, 7),
        (999, 999),
        (None, 5),
    ]
    components = (chain_nodes, [*range(100, 140), 150], [200, 300])
    expected = [
        (node, min(component), len(component))
        for component in components
        for node in component
    ]
    assert_rows_equal(
        connected_components(create_df(either_spark, "a long, b long", edges)), expected
    )


def test_long_chain_with_hashed_ids_is_single_component(spark):
    chain_df = spark.range(200_000).selectExpr(
        "xxhash64(id) AS a", "xxhash64(id + 1) AS b"
    )
    sizes_df = connected_components(chain_df).groupBy("component").count()
    assert [row["count"] for row in sizes_df.collect()] == [200_001]


def test_component_iterations_do_not_slow_down_with_many_partitions(spark, monkeypatch):
    session, timestamps = spark.newSession(), []
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")

    def timed_store_with_total(*args):
        timestamps.append(time.monotonic())
        return store_with_total(*args)

    monkeypatch.setattr(
        "curbline.operators.components.store_with_total", timed_store_with_total
    )
    chain_df = session.range(100_000).selectExpr("id AS a", "id + 1 AS b")
    assert_rows_equal(
        connected_components(chain_df).groupBy("component", "size").count(),
        [(0, 100_001, 100_001)],
    )
    durations = np.diff(timestamps)
    assert 5 <= len(durations) <= 25 and np.median(durations[-3:]) < 3 * np.median(
        durations[:3]
    )


def test_pagerank_matches_exact_solution(either_spark):
    edges = [(0, 1, 3), (0, 0, 1), (1, 2, 2), (1, 0, 5), (1, 0, 1), (3, 2, 1)]
    nodes_df = either_spark.range(5).toDF("node")
    scores_df = pagerank(nodes_df, create_df(either_spark, LINK_SCHEMA, edges))
    assert_rows_equal(
        scores_df,
        list(enumerate(compute_exact_pagerank(build_adjacency_matrix(edges, 5), 0.85))),
    )


def test_zone_flow_rank_matches_exact_pagerank(spark, either_folder):
    weights = build_adjacency_matrix(
        get_zone_links(either_folder), len(read_table_rows(either_folder, "zones"))
    )
    zones, trips_out, scores = zip(
        *to_sorted_rows(zone_flow_rank(spark, either_folder))
    )
    assert list(zip(zones, trips_out)) == list(enumerate(weights.sum(axis=1)))
    assert scores == pytest.approx(compute_exact_pagerank(weights, 0.85), rel=1e-11)


def test_community_detection_recovers_from_incorrect_seeds(either_spark):
    clique_edges = [
        (a, b, 5)
        for start in (0, 4, 8)
        for a in range(start, start + 4)
        for b in range(start, a)
    ]
    edges = [*clique_edges, (0, 4, 1), (4, 0, 1), (5, 8, 1), (3, 3, 99), (12, 12, 1)]
    seeds = {node: str(node // 4) for node in range(13)} | {1: "2", 6: "0", 9: "own"}
    communities_df = detect_modularity_communities(
        create_df(either_spark, LINK_SCHEMA, edges),
        create_df(either_spark, "node long, seed string", list(seeds.items())),
    )
    assert_good_communities(communities_df, edges, seeds)
    assert_rows_equal(
        communities_df.drop("weight"), [(node, node // 4 * 4) for node in range(12)]
    )


def test_community_detection_merges_singletons_and_half_cliques(spark):
    clique_edges = [
        (a, b, 2 if a // 4 == b // 4 else 1)
        for a in range(40)
        for b in range(a // 8 * 8, a)
    ]
    edges_df = create_df(
        spark,
        LINK_SCHEMA,
        [*clique_edges, *((start, (start + 9) % 40, 1) for start in range(0, 40, 8))],
    )
    # Moving a single node out of its half-clique cannot improve modularity, so whole communities must merge.
    for seeds in ([], [(node, str(node // 4)) for node in range(40)]):
        communities_df = detect_modularity_communities(
            edges_df, create_df(spark, "node long, seed string", seeds)
        )
        assert_rows_equal(
            communities_df.drop("weight"), [(node, node // 8 * 8) for node in range(40)]
        )


def test_graph_operators_handle_empty_edge_list(spark):
    edges_df = create_df(spark, LINK_SCHEMA, [])
    assert_rows_equal(connected_components(edges_df), [])
    assert_rows_equal(
        detect_modularity_communities(
            edges_df, create_df(spark, "node long, seed string", [])
        ),
        [],
    )
    assert_rows_equal(
        pagerank(spark.range(2).toDF("node"), edges_df), [(0, 0.5), (1, 0.5)]
    )
    assert_rows_equal(pagerank(spark.range(0).toDF("node"), edges_df), [])


def test_zone_communities_are_locally_optimal_and_no_worse_than_boroughs(
    spark, either_folder
):
    boroughs = {
        zone["zone_id"]: zone["borough"]
        for zone in read_table_rows(either_folder, "zones")
    }
    communities_df = zone_travel_communities(spark, either_folder)
    assert_good_communities(communities_df, get_zone_links(either_folder), boroughs)
    assert to_sorted_rows(communities_df) == to_sorted_rows(
        zone_travel_communities(spark, either_folder)
    )
