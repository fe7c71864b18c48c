"""k-means clustering of 2D points."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, expr

from curbline.kernels.centers import fit_centers
from curbline.operators.spatial import point_cell_key_sql
from curbline.sources.sinks import write_table
from curbline.workspace import checkpoint, new_scratch_path

_SUMMARY_CELLS_PER_SIDE = 128
_CLUSTER_AGGREGATES = (
    "count(*) AS points",
    "sum(distance) AS cost",
    "avg(x - center_x) AS shift_x",
    "avg(y - center_y) AS shift_y",
)


def k_means(points: DataFrame, k: int, tolerance: float = 0.002) -> DataFrame:
    """Fit ``k`` cluster centers to the points ``x``, ``y``, or fewer if there are fewer than ``k`` distinct points.

    Returns ``center_no`` (ordered by coordinates), ``x``, ``y`` and the cluster size ``points``, which is never 0.
    At convergence, moving every center to its cluster mean would reduce the total squared distance by a fraction of
    at most ``tolerance``.

    Most of the optimization runs on a fixed-size grid summary. Exact passes over all points then refine the centers;
    one pass is usually enough.
    """
    finite_points = points.select("x", "y").filter("abs(x) + abs(y) < double('inf')")
    points = write_table(
        finite_points, new_scratch_path(points.sparkSession, "cluster-points")
    )
    centers = _initialize_centers(points, k)
    while True:
        assignments = _assign_to_nearest_center(points, centers)
        summary = checkpoint(
            assignments.groupBy("center_no", "center_x", "center_y").agg(
                *map(expr, _CLUSTER_AGGREGATES)
            )
        )
        clusters = summary.collect()
        cost = sum(cluster.cost for cluster in clusters)
        cost_reduction = sum(
            cluster.points * (cluster.shift_x**2 + cluster.shift_y**2)
            for cluster in clusters
        )
        num_missing = k - len(clusters) if cost else 0
        if not clusters or (
            len(clusters) == len(centers)
            and not num_missing
            and cost_reduction <= tolerance * cost
        ):
            return summary.selectExpr(
                "center_no", "center_x AS x", "center_y AS y", "points"
            )
        new_centers = {
            (cluster.center_x + cluster.shift_x, cluster.center_y + cluster.shift_y)
            for cluster in clusters
        }
        centers = sorted(
            new_centers.union(
                _find_farthest_points(assignments, num_missing) if num_missing else ()
            )
        )


def _initialize_centers(points: DataFrame, k: int) -> list[tuple[float, float]]:
    min_x, min_y, extent = points.selectExpr(
        "min(x)", "min(y)", "greatest(max(x) - min(x), max(y) - min(y))"
    ).first()
    if not extent:
        return [(min_x or 0.0, min_y or 0.0)]
    cell_key = point_cell_key_sql(
        f"(x - {min_x}D)", f"(y - {min_y}D)", extent / _SUMMARY_CELLS_PER_SIDE
    )
    cells = points.groupBy(expr(f"{cell_key} AS cell")).agg(
        expr("avg(x) AS x"), expr("avg(y) AS y"), expr("count(*) AS points")
    )
    centers = cells.coalesce(1).mapInArrow(
        partial(fit_centers, k=k), "x double, y double"
    )
    return sorted({tuple(center) for center in centers.collect()})


def _assign_to_nearest_center(
    points: DataFrame, centers: list[tuple[float, float]]
) -> DataFrame:
    """Add each point's nearest center and the squared ``distance`` to it. Ties go to the lowest center index."""
    distances = ", ".join(
        f"(x - {x}D) * (x - {x}D) + (y - {y}D) * (y - {y}D)" for x, y in centers
    )
    center_x, center_y = (
        f"array({', '.join(f'{value}D' for value in coords)})[center_no]"
        for coords in zip(*centers)
    )
    return (
        points.selectExpr("x", "y", f"array({distances}) AS distances")
        .selectExpr("*", "array_min(distances) AS distance")
        .selectExpr(
            "x",
            "y",
            "distance",
            "int(array_position(distances, distance) - 1) AS center_no",
        )
        .selectExpr("*", f"{center_x} AS center_x", f"{center_y} AS center_y")
    )


def _find_farthest_points(
    assignments: DataFrame, count: int
) -> list[tuple[float, float]]:
    distinct_points = assignments.select("x", "y", "distance").distinct()
    return [
        (point.x, point.y)
        for point in distinct_points.orderBy(desc("distance"), "x", "y").take(count)
    ]
