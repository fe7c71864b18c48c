"""Splitting lines into straight edges and overlaying them with zones."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from curbline.functions.geometry import parse_linestring_vertices
from curbline.functions.names import quoted
from curbline.functions.projection import EPSG_2263, LambertConic
from curbline.operators.aggregates import count_by, sum_by
from curbline.operators.cleaning import with_computed
from curbline.operators.containment import ZoneIndex
from curbline.operators.spatial import point_cell_key_sql, project_points
from curbline.workspace import prepare_lookup_table

EDGE_COLUMNS = ["x0", "y0", "x1", "y1"]

# Maximum rounding error of a computed coordinate, as a fraction of the cell size.
_ROUNDING_TOLERANCE = 1e-10


def explode_line_edges(
    df: DataFrame, wkt_col: str, crs: LambertConic = EPSG_2263
) -> DataFrame:
    """Explode a ``LINESTRING`` column in degrees into one row per edge, from ``x0, y0`` to ``x1, y1`` in ``crs``.

    Rows with null, empty or malformed geometry are dropped.
    """
    edges = _edges(
        with_computed(df, {wkt_col: parse_linestring_vertices(wkt_col)}), wkt_col
    )
    return project_points(project_points(edges, "x0", "y0", crs), "x1", "y1", crs)


def sum_lengths_by_zone(
    edges: DataFrame, zones: DataFrame, keys: Sequence[str], cell_size: float
) -> DataFrame:
    """Sum the ``length`` of ``edges`` by ``keys`` and ``zone_id``. Length outside all zones has a null ``zone_id``.

    Each edge is joined to the zone boundaries in the grid cells it passes through and split at every intersection.
    Each resulting segment is assigned to the zone containing its midpoint. A segment that runs along a zone's boundary
    counts as outside that zone.
    """
    rings = zones.selectExpr("explode(flatten(geometry)) AS ring").selectExpr(
        "ring || slice(ring, 1, 1) AS ring"
    )
    boundaries = _in_cells(_edges(rings, "ring"), cell_size).toDF(
        "u0", "v0", "u1", "v1", "_cell"
    )

    cross_product = "((x1 - x0) * (v1 - v0) - (y1 - y0) * (u1 - u0))"
    edge_fraction = (
        f"try_divide((u0 - x0) * (v1 - v0) - (v0 - y0) * (u1 - u0), {cross_product})"
    )
    boundary_fraction = (
        f"try_divide((u0 - x0) * (y1 - y0) - (v0 - y0) * (x1 - x0), {cross_product})"
    )
    # Extra splits are harmless, so extend boundary edges slightly to avoid missing an intersection.
    intersection = f"if(abs({edge_fraction} - 0.5) < 0.5 AND abs({boundary_fraction} - 0.5) < 0.501, {edge_fraction}, NULL)"
    segments_sql = "transform(slice(_cuts, 2, size(_cuts)), (cut, nth) -> struct(_cuts[nth] AS _from, cut AS _to))"
    midpoints = (
        _in_cells(count_by(edges, [*keys, *EDGE_COLUMNS], "_times"), cell_size)
        .join(prepare_lookup_table(boundaries), "_cell", "left")
        .groupBy(*map(quoted, keys), *EDGE_COLUMNS, "_times")
        .agg(
            expr(
                f"array(0D) || sort_array(collect_set({intersection})) || array(1D) AS _cuts"
            )
        )
        .selectExpr("* EXCEPT (_cuts)", f"inline({segments_sql})")
        .selectExpr(
            *map(quoted, keys),
            *(
                f"{axis}0 + (_from + _to) / 2 * ({axis}1 - {axis}0) AS _{axis}"
                for axis in "xy"
            ),
            "_times * (_to - _from) * hypot(x1 - x0, y1 - y0) AS length",
        )
    )
    located = ZoneIndex(zones, cell_size).locate(
        midpoints, {"zone_id": ("_x", "_y")}, "left", _ROUNDING_TOLERANCE * cell_size
    )
    return sum_by(located, [*keys, "zone_id"], ["length"])


def _edges(df: DataFrame, vertices_col: str) -> DataFrame:
    """Explode a vertex array column into one row per pair of consecutive vertices."""
    vertices = quoted(vertices_col)
    endpoints = f"get({vertices}[nth], 0) AS x0, get({vertices}[nth], 1) AS y0, get(next, 0) AS x1, get(next, 1) AS y1"
    edges_sql = f"transform(slice({vertices}, 2, size({vertices})), (next, nth) -> struct({endpoints}))"
    return df.selectExpr("*", f"inline({edges_sql})").drop(vertices_col)


def _in_cells(edges: DataFrame, cell_size: float) -> DataFrame:
    """Explode each finite edge into one row per ``_cell`` it may intersect.

    Edges are split into segments that span less than a cell, whose bounding box corners determine the cells.
    """
    num_segments = (
        f"(floor(greatest(abs(x1 - x0), abs(y1 - y0)) / {0.99 * cell_size}D) + 1)"
    )

    def segment_bounds_sql(axis: str) -> list[str]:
        endpoints = ", ".join(
            f"{axis}0 + {step} / _pieces * ({axis}1 - {axis}0)"
            for step in ("(piece - 1)", "piece")
        )
        return [
            f"least({endpoints}) - {_ROUNDING_TOLERANCE * cell_size}D",
            f"greatest({endpoints}) + {_ROUNDING_TOLERANCE * cell_size}D",
        ]

    corner_keys = ", ".join(
        point_cell_key_sql(f"({x})", f"({y})", cell_size)
        for x in segment_bounds_sql("x")
        for y in segment_bounds_sql("y")
    )
    cell_keys = f"array_distinct(flatten(transform(sequence(1L, _pieces), piece -> array({corner_keys}))))"
    return (
        edges.filter("hypot(x1 - x0, y1 - y0) < double('inf')")
        .selectExpr("*", f"{num_segments} AS _pieces")
        .selectExpr("* EXCEPT (_pieces)", f"explode({cell_keys}) AS _cell")
    )
