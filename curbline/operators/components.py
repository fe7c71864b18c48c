"""Connected components."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from curbline.functions.names import quoted
from curbline.kernels.graphs import merge_linked
from curbline.operators.aggregates import add_group_aggregate
from curbline.workspace import store, store_with_total


def label_components(links: DataFrame) -> DataFrame:
    """Return each ``node`` and its component ``label``, given links ``a``, ``b`` between distinct integer ids.

    The graph is contracted iteratively until no links remain. In each iteration, every task merges the nodes connected
    within its partition, and conflicting merges between tasks become the next iteration's links. Merged nodes take the
    id with the lowest hash, as in randomised contraction (Bögeholz, Brand and Todor, 2020), so each iteration removes
    a constant fraction of the nodes, even for a long chain spread across any number of partitions.
    """
    links = links.selectExpr("bigint(a) AS a", "bigint(b) AS b").filter("a != b")
    parent_mappings, num_conflicts = [], True
    while num_conflicts:
        contracted, num_conflicts = store_with_total(
            _contract_within_partitions(links, seed=len(parent_mappings)),
            "size(rivals)",
        )
        parent_mappings.append(contracted.select("node", "leader"))
        links = contracted.selectExpr("leader AS a", "explode(rivals) AS b")

    labels = parent_mappings.pop().toDF("node", "label")
    for parents in reversed(parent_mappings):
        joined = parents.join(labels.toDF("leader", "label"), "leader", "left")
        labels = store(joined.selectExpr("node", "coalesce(label, leader) AS label"))
    return labels


def connected_components(links: DataFrame) -> DataFrame:
    """Return each ``node`` in links ``a``, ``b`` with its ``component`` (lowest node id) and component ``size``."""
    summary_sql = "struct(min(node) AS component, count(*) AS size)"
    return add_group_aggregate(
        label_components(links), ["label"], summary_sql, "whole"
    ).select("node", "whole.*")


def with_components(df: DataFrame, node_col: str, links: DataFrame) -> DataFrame:
    """Add ``component`` and ``component_size`` for the id in ``node_col``. Unlinked ids are singleton components."""
    components = connected_components(links).toDF("_node", "_component", "_size")
    return df.join(components, expr(f"_node = {quoted(node_col)}"), "left").selectExpr(
        "* EXCEPT (_node, _component, _size)",
        f"coalesce(_component, {quoted(node_col)}) AS component",
        "coalesce(_size, 1) AS component_size",
    )


def _contract_within_partitions(links: DataFrame, seed: int) -> DataFrame:
    """Return each ``node`` with its chosen root (``leader``) and conflicting roots from other tasks (``rivals``)."""
    rank_a = f"xxhash64({seed}, a)"
    rank_b = f"xxhash64({seed}, b)"
    return (
        links.selectExpr(
            f"if({rank_a} > {rank_b}, a, b) AS a", f"if({rank_a} > {rank_b}, b, a) AS b"
        )
        # Rebalance to split high-degree nodes across tasks. Sort so that a retried task gets the same batches.
        .hint("rebalance", "a")
        .sortWithinPartitions("a", "b")
        .selectExpr("a", "b", f"{rank_a} AS rank_a", f"{rank_b} AS rank_b")
        .mapInArrow(merge_linked, "node long, root long, away boolean")
        .groupBy("node")
        .agg(
            expr("coalesce(min(if(away, NULL, root)), min(root)) AS leader"),
            expr("collect_set(root) AS roots"),
        )
        .selectExpr("node", "leader", "array_remove(roots, leader) AS rivals")
    )
