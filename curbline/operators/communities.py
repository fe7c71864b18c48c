"""Modularity-based community detection on weighted graphs."""

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import expr

from curbline.operators.aggregates import sum_by, add_group_aggregate
from curbline.workspace import store, store_with_total

_RANDOM_DRAW_RANGE = 1 << 20


def detect_modularity_communities(
    links: DataFrame, seeds: DataFrame, tolerance: float = 1e-7
) -> DataFrame:
    """Detect communities by maximizing modularity over the undirected links ``a``, ``b``, ``weight``.

    ``seeds`` maps each ``node`` to an initial community, ``seed``; unlisted nodes start as singletons. The result has
    at least the initial modularity, and no single node move or merge of two communities improves it by more than
    ``tolerance``. Returns ``node``, its weighted degree as ``weight``, and the lowest node id in its community as
    ``community``.

    Implements the Louvain method (Blondel et al., 2008) with joins, alternating node moves and community merges.
    """
    symmetric_links = links.filter("a != b AND weight > 0").selectExpr(
        "stack(2, a, b, b, a) AS (a, b)", "weight"
    )
    adjacency = sum_by(symmetric_links, ["a", "b"], ["weight"]).selectExpr(
        "bigint(a) AS a", "bigint(b) AS b", "weight"
    )
    adjacency, total_weight = store_with_total(adjacency, "weight")
    nodes = (
        sum_by(adjacency, ["a"], ["weight"])
        .join(seeds.selectExpr("node AS a", "xxhash64(seed) AS seed"), "a", "left")
        .selectExpr("a AS node", "weight AS degree", "coalesce(seed, a) AS label")
    )
    any_merged = True
    while any_merged:
        nodes, _ = _move_nodes(adjacency, store(nodes), total_weight, tolerance)
        communities = sum_by(nodes, ["label"], ["degree"]).selectExpr(
            "label AS node", "degree", "label"
        )
        communities, any_merged = _move_nodes(
            store(_aggregate_inter_community_links(adjacency, nodes)),
            store(communities),
            total_weight,
            tolerance,
        )
        nodes = nodes.join(
            communities.selectExpr("node AS label", "label AS merger"), "label"
        )
        nodes = nodes.selectExpr("node", "degree", "merger AS label")
    assignments = add_group_aggregate(nodes, ["label"], "min(node)", "community")
    return assignments.selectExpr("node", "degree AS weight", "community")


def _aggregate_inter_community_links(
    adjacency: DataFrame, nodes: DataFrame
) -> DataFrame:
    labels = nodes.select("node", "label")
    external_links = (
        adjacency.join(labels.toDF("a", "from"), "a")
        .join(labels.toDF("b", "to"), "b")
        .filter("`from` != `to`")
    )
    return sum_by(external_links, ["from", "to"], ["weight"]).toDF("a", "b", "weight")


def _move_nodes(
    adjacency: DataFrame, nodes: DataFrame, total_weight: float, tolerance: float
) -> tuple[DataFrame, bool]:
    """Move batches of nodes to their best community until convergence. Return the nodes and whether any moved.

    Concurrent moves can conflict, so a step that does not improve modularity is retried with half the sampling
    fraction, down to the single best move, which always improves it.
    """
    moves, stats = _evaluate_moves(adjacency, nodes, total_weight)
    step, sample_fraction = 0, 0.5
    while (stats.gain or 0) > tolerance:
        is_sampled = f"node = {stats.best}L OR pmod(xxhash64({step}, node), {_RANDOM_DRAW_RANGE}) < {int(sample_fraction * _RANDOM_DRAW_RANGE)}"
        # A node whose best move is to become a singleton gets a new, unused label.
        label_sql = f"if(gain > {tolerance}D AND ({is_sampled}), coalesce(target, xxhash64({step}, node, label)), label)"
        new_moves, new_stats = _evaluate_moves(
            adjacency,
            moves.selectExpr("node", "degree", f"{label_sql} AS label"),
            total_weight,
        )
        if new_stats.modularity > stats.modularity + tolerance / 2:
            moves = new_moves
            stats = new_stats
            sample_fraction = min(2 * sample_fraction, 0.8)
        else:
            sample_fraction /= 2
        step += 1
    return moves.select("node", "degree", "label"), step > 0


def _evaluate_moves(
    adjacency: DataFrame, nodes: DataFrame, total_weight: float
) -> tuple[DataFrame, Row]:
    """Compute and materialize each node's best ``target`` community and the modularity ``gain`` of moving there.

    Also returns a summary row: ``modularity`` up to a constant, the maximum ``gain``, and its node as ``best``.
    """
    community_links = adjacency.join(
        nodes.selectExpr("node AS b", "label"), "b"
    ).selectExpr("a AS node", "label", "weight")
    community_weights = sum_by(
        community_links.union(nodes.selectExpr("node", "label", "0")),
        ["node", "label"],
        ["weight"],
    )
    volume_without_node = "volume - if(target = label, degree, 0)"
    moves = store(
        community_weights.withColumnRenamed("label", "target")
        .join(sum_by(nodes, ["label"], ["degree"]).toDF("target", "volume"), "target")
        .join(nodes, "node")
        .withColumn(
            "pull",
            expr(
                f"(weight - degree / {total_weight}D * ({volume_without_node})) / {total_weight}D"
            ),
        )
        .groupBy("node", "degree", "label")
        .agg(
            expr("max(if(target = label, pull, NULL)) AS stay"),
            expr(
                "max(if(target = label OR pull <= 0, NULL, struct(pull, target))) AS best"
            ),
        )
        .selectExpr(
            "node",
            "degree",
            "label",
            "stay",
            "best.target",
            "2 * (coalesce(best.pull, 0) - stay) AS gain",
        )
    )
    stats = moves.selectExpr(
        "sum(stay) AS modularity",
        "max(gain) AS gain",
        "max(struct(gain, node)).node AS best",
    )
    return moves, stats.first()
