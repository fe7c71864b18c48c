"""Weighted PageRank."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit

from curbline.operators.aggregates import add_group_aggregate
from curbline.workspace import store, store_with_total

_STEPS_PER_CYCLE = 8


def pagerank(
    nodes: DataFrame, links: DataFrame, damping: float = 0.85, tolerance: float = 1e-13
) -> DataFrame:
    """Compute the PageRank of each ``node`` from links ``a`` to ``b``, weighted by ``weight``. Scores sum to 1.

    Dangling nodes (no outgoing weight) distribute their score across all nodes. This only scales the solution, so the
    iteration omits it, accumulates visits, and normalizes once at the end. Total error is at most about ``tolerance``.

    Each cycle propagates the residuals along the links for several steps using joins, then materializes the result.
    The steps are linearly combined to minimize the residual (restarted GMRES; Saad and Schultz, 1986).
    """
    # Zero-weight self-loops keep isolated nodes in the result and carry each node's state through the joins.
    self_loops = nodes.selectExpr(
        "bigint(node) AS a", "bigint(node) AS b", "0 AS weight"
    )
    links_with_totals = add_group_aggregate(
        self_loops.union(links.select("a", "b", "weight")),
        ["a"],
        "sum(weight)",
        "total",
    )
    transitions = store(
        links_with_totals.selectExpr(
            "a", "b", f"if(total > 0, {damping}D * weight / total, 0D) AS share"
        )
    )
    state, num_nodes = store_with_total(
        nodes.selectExpr("bigint(node) AS a", "0D AS visits", "1D AS missing_0")
    )
    residual_norm = num_nodes
    while residual_norm > tolerance * (1 - damping) * num_nodes:
        state, residual_norm = _extrapolate_scores(
            store(_propagate_residuals(state, transitions))
        )
    total_visits = state.selectExpr("sum(visits)").first()[0]
    return state.select(
        col("a").alias("node"), (col("visits") / lit(total_visits)).alias("score")
    )


def _propagate_residuals(state: DataFrame, transitions: DataFrame) -> DataFrame:
    """Add ``missing_1``, ``missing_2`` and so on: the residual ``missing_0`` after that many propagation steps."""
    for step in range(_STEPS_PER_CYCLE):
        passthrough_exprs = (
            expr(f"max(if(a = b, {name}, NULL)) AS {name}")
            for name in state.columns[1:]
        )
        next_residual = expr(f"sum(missing_{step} * share) AS missing_{step + 1}")
        state = (
            transitions.join(state, "a")
            .groupBy("b")
            .agg(*passthrough_exprs, next_residual)
            .withColumnRenamed("b", "a")
        )
    return state


def _extrapolate_scores(state: DataFrame) -> tuple[DataFrame, float]:
    """Return the state after a cycle and the L1 norm of its residual.

    Falls back to plain iteration if that leaves a smaller residual than the least-squares combination of steps.
    """
    steps = range(_STEPS_PER_CYCLE)
    residual_deltas = [f"(missing_{step} - missing_{step + 1})" for step in steps]
    dot_products = state.selectExpr(
        *(
            f"sum({x} * {y})"
            for x in residual_deltas
            for y in [*residual_deltas, "missing_0"]
        )
    ).first()
    normal_equations = np.reshape(dot_products, (len(steps), -1))
    candidate_coeffs = [
        np.linalg.lstsq(normal_equations[:, :-1], normal_equations[:, -1])[0].tolist(),
        [1.0] * len(steps),
    ]

    def weighted_sum_sql(weights: list[float], columns: list[str]) -> str:
        return " + ".join(
            f"{weight}D * {column}" for weight, column in zip(weights, columns)
        )

    residuals = [
        f"missing_0 - ({weighted_sum_sql(coeffs, residual_deltas)})"
        for coeffs in candidate_coeffs
    ]
    residual_norm, coeffs, residual = min(
        zip(
            state.selectExpr(
                *(f"sum(abs({residual}))" for residual in residuals)
            ).first(),
            candidate_coeffs,
            residuals,
        )
    )
    visits = (
        f"visits + {weighted_sum_sql(coeffs, [f'missing_{step}' for step in steps])}"
    )
    return (
        state.selectExpr("a", f"{visits} AS visits", f"{residual} AS missing_0"),
        residual_norm,
    )
