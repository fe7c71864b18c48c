"""Points, projection and bounding boxes."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from curbline.functions.geometry import (
    MAX_LATITUDE,
    MAX_LONGITUDE,
    extract_linestring_endpoints,
    map_vertices,
)
from curbline.functions.names import quoted
from curbline.functions.projection import EPSG_2263, LambertConic
from curbline.operators.cleaning import drop_incomplete, with_computed
from curbline.workspace import prepare_lookup_table

_CELLS_ACROSS_TYPICAL_ZONE = 8
_CELLS_ACROSS_LARGEST_ZONE = 512


def make_points(df: DataFrame, lon: str, lat: str, prefix: str = "") -> DataFrame:
    """Add point coordinates ``{prefix}x`` and ``{prefix}y``, in degrees, from two numeric or string columns.

    Both are null unless the inputs are a valid longitude and latitude.
    """
    x, y = (f"try_cast({quoted(name)} AS double)" for name in (lon, lat))
    is_valid = f"abs({x}) <= {MAX_LONGITUDE} AND abs({y}) <= {MAX_LATITUDE}"
    return df.withColumns(
        {
            prefix + axis: expr(f"if({is_valid}, {value}, NULL)")
            for axis, value in zip("xy", (x, y))
        }
    )


def project_points(
    df: DataFrame, x: str = "x", y: str = "y", crs: LambertConic = EPSG_2263
) -> DataFrame:
    """Replace longitude ``x`` and latitude ``y`` with the easting and northing in ``crs``."""
    radius, angle = crs.polar_sql(quoted(x), quoted(y))
    easting, northing = crs.plane_sql("_radius", "_angle")
    return (
        df.selectExpr("*", f"{radius} AS _radius", f"{angle} AS _angle")
        .withColumns({x: expr(easting), y: expr(northing)})
        .drop("_radius", "_angle")
    )


def project_zones(zones: DataFrame, crs: LambertConic = EPSG_2263) -> DataFrame:
    """Project every vertex of ``geometry``. Results exactly match :func:`project_points` for the same coordinates."""
    vertex = ("get(vertex, 0)", "get(vertex, 1)")
    return zones.withColumn(
        "geometry",
        map_vertices("geometry", crs.polar_sql(*vertex), crs.plane_sql(*vertex)),
    )


def extract_line_endpoints(df: DataFrame, wkt: str) -> DataFrame:
    """Replace a ``LINESTRING`` column with ``start_lon``, ``start_lat``, ``end_lon`` and ``end_lat``.

    Rows whose geometry is null, empty or malformed are dropped.
    """
    coordinates = {
        f"{endpoint}_{axis}": expr(
            f"try_cast(get(_ends.{vertex}, {position}) AS double)"
        )
        for endpoint, vertex in (("start", "first"), ("end", "last"))
        for position, axis in enumerate(("lon", "lat"))
    }
    endpoints = with_computed(
        with_computed(df, {"_ends": extract_linestring_endpoints(wkt)}), coordinates
    )
    return drop_incomplete(endpoints.drop(wkt, "_ends"), list(coordinates))


def zone_vertices(zones: DataFrame, keys: Sequence[str] = ("zone_id",)) -> DataFrame:
    """Return one row per vertex: zone ``keys``, 0-based ``polygon_no``, ``ring_no``, ``vertex_no``, and ``x, y``."""
    keys = [quoted(key) for key in keys]
    return (
        zones.selectExpr(*keys, "posexplode_outer(geometry) AS (polygon_no, polygon)")
        .selectExpr(*keys, "polygon_no", "posexplode(polygon) AS (ring_no, ring)")
        .selectExpr(
            *keys, "polygon_no", "ring_no", "posexplode(ring) AS (vertex_no, vertex)"
        )
        .selectExpr(
            *keys,
            "polygon_no",
            "ring_no",
            "vertex_no",
            "get(vertex, 0) AS x",
            "get(vertex, 1) AS y",
        )
    )


def zone_boxes(zones: DataFrame, keys: Sequence[str] = ("zone_id",)) -> DataFrame:
    """Return the bounding box of each non-empty zone: its ``keys``, ``min_x``, ``min_y``, ``max_x`` and ``max_y``."""
    bounds = (
        expr(f"{agg_func}({axis}) AS {agg_func}_{axis}")
        for agg_func in ("min", "max")
        for axis in "xy"
    )
    finite_vertices = zone_vertices(zones, keys).filter(
        "abs(x) + abs(y) < double('inf')"
    )
    return finite_vertices.groupBy(*map(quoted, keys)).agg(*bounds)


def estimate_cell_size(zones: DataFrame, keys: Sequence[str] = ("zone_id",)) -> float:
    """Estimate a grid cell size that is small relative to the median zone but caps the largest zone's cell count."""
    extents = (
        zone_boxes(zones, keys)
        .selectExpr("greatest(max_x - min_x, max_y - min_y) AS side")
        .filter("side > 0")
    )
    median_extent, max_extent = extents.selectExpr(
        "percentile_approx(side, 0.5)", "max(side)"
    ).first()
    return (
        max(
            median_extent / _CELLS_ACROSS_TYPICAL_ZONE,
            max_extent / _CELLS_ACROSS_LARGEST_ZONE,
        )
        if median_extent
        else 1.0
    )


def index_zones(
    zones: DataFrame, cell_size: float | None = None, keys: Sequence[str] = ("zone_id",)
) -> DataFrame:
    """Return each zone's bounding box once for every grid cell (``cell_x``, ``cell_y``) that it overlaps."""
    cell_size = cell_size or estimate_cell_size(zones, keys)
    cells = zone_boxes(zones, keys)
    for axis in "xy":
        cell_range = f"sequence(int(floor(min_{axis} / {cell_size}D)), int(floor(max_{axis} / {cell_size}D)))"
        cells = cells.selectExpr("*", f"explode({cell_range}) AS cell_{axis}")
    return cells.select(
        *map(quoted, keys), "cell_x", "cell_y", "min_x", "min_y", "max_x", "max_y"
    )


def bbox_join(
    points: DataFrame,
    zones: DataFrame,
    x: str = "x",
    y: str = "y",
    cell_size: float | None = None,
) -> DataFrame:
    """Join each point to the ``zone_id`` of every zone whose bounding box covers it, including the boundary.

    Each point lies in exactly one grid cell, so this is an equi-join on the cell and produces no duplicate pairs.
    """
    cell_size = cell_size or estimate_cell_size(zones)
    temp_cols = ["_cell", "_west", "_south", "_east", "_north"]
    boxes = (
        index_zones(zones, cell_size)
        .selectExpr(
            "zone_id",
            cell_key_sql("cell_x", "cell_y"),
            "min_x",
            "min_y",
            "max_x",
            "max_y",
        )
        .toDF("zone_id", *temp_cols)
    )
    in_bbox = "_x >= _west AND _x <= _east AND _y >= _south AND _y <= _north"
    return (
        with_computed(points, {"_x": col(quoted(x)), "_y": col(quoted(y))})
        .join(
            prepare_lookup_table(boxes),
            expr(f"_cell = {point_cell_key_sql('_x', '_y', cell_size)} AND {in_bbox}"),
        )
        .drop("_x", "_y", *temp_cols)
    )


def cell_key_sql(cell_x: str, cell_y: str) -> str:
    """Return SQL that packs a cell's two indices into one join key, or null if either overflows a 32-bit integer."""
    return f"(shiftleft(bigint(try_cast({cell_x} AS int)), 32) | (try_cast({cell_y} AS int) & 4294967295))"


def point_cell_key_sql(x: str, y: str, cell_size: float) -> str:
    """Return SQL for the join key of the grid cell containing a point."""
    return cell_key_sql(f"floor({x} / {cell_size}D)", f"floor({y} / {cell_size}D)")
