"""Point-in-polygon join using a grid index.

Zones are split along a square grid into a table with one row per cell, and points are equi-joined to their cell. Most
cells are fully inside a zone or outside all zones, and need no geometry test. For boundary cells, an Arrow UDF tests
the point against only the edges in that cell, so the cost per point does not grow with zone size.
Points are never exploded or aggregated: they need no id, duplicates are preserved, and dense areas are not hot keys.
"""

from collections.abc import Mapping
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, expr, least

from curbline.functions.names import quoted
from curbline.kernels.edges import cut_into_cells, find_min_containing_zone
from curbline.operators.cleaning import drop_incomplete, with_computed
from curbline.operators.spatial import (
    cell_key_sql,
    point_cell_key_sql,
    estimate_cell_size,
)
from curbline.workspace import prepare_lookup_table

Point = tuple[str, str]


class ZoneIndex:
    """A grid index of zones, built once and reused across joins.

    ``zones`` must have a unique ``zone_id`` and a ``geometry`` in the same coordinate system as the query points.
    ``cell_size`` only affects performance and is estimated from the zones if omitted. To share an index between
    layers, set ``layer`` to the column that identifies the layer in both the zones and the points.

    The cell table is materialized on construction. It is broadcast if its measured size allows, and shuffled otherwise.
    """

    def __init__(
        self, zones: DataFrame, cell_size: float | None = None, layer: str | None = None
    ):
        self._cell_size = float(
            cell_size
            or estimate_cell_size(zones, ["zone_id", layer] if layer else ["zone_id"])
        )
        self._layer = f"string({quoted(layer)})" if layer else None
        split_zones = partial(cut_into_cells, cell_size=self._cell_size)
        cells = (
            zones.selectExpr(
                "bigint(zone_id) AS zone_id",
                "geometry",
                f"{self._layer or repr('')} AS layer",
            )
            .filter("zone_id IS NOT NULL")
            .mapInArrow(
                split_zones,
                "cell_x long, cell_y long, edges binary, zone long, layer string",
            )
            .groupBy(expr(cell_key_sql("cell_x", "cell_y")), "layer")
            .agg(expr("listagg(edges)"), F.min("zone"))
        )
        self._cells = prepare_lookup_table(cells.toDF("cell", "layer", "edges", "zone"))

    def locate(
        self,
        df: DataFrame,
        point_cols: Mapping[str, Point],
        how: str = "inner",
        boundary_tolerance: float = 0.0,
    ) -> DataFrame:
        """Add one zone id column for each ``name: (x, y)`` entry in ``point_cols``.

        Each point gets the lowest id among the zones that strictly contain it; boundaries and holes are excluded. An
        ``inner`` join keeps rows whose points all match a zone, and a ``left`` join keeps every row. For computed
        coordinates, ``boundary_tolerance`` is the distance within which a point counts as being on a boundary.
        """
        if how not in ("inner", "left"):
            raise ValueError(f"how must be 'inner' or 'left', not {how!r}")

        @arrow_udf("long")
        def find_zone(x: pa.Array, y: pa.Array, edges: pa.Array) -> pa.Array:
            return find_min_containing_zone(x, y, edges, boundary_tolerance)

        zone_exprs, temp_cols = {}, []
        for i, (name, coord_cols) in enumerate(point_cols.items()):
            x, y = (f"double({quoted(coord_col)})" for coord_col in coord_cols)
            cell_col, layer_col, edges_col, covering_zone_col = (
                f"_{column}_{i}" for column in self._cells.columns
            )
            join_condition = f"{cell_col} = {point_cell_key_sql(x, y, self._cell_size)}"
            if self._layer:
                join_condition += f" AND {layer_col} = {self._layer}"
            df = df.join(
                self._cells.toDF(cell_col, layer_col, edges_col, covering_zone_col),
                expr(join_condition),
                "left",
            )
            zone_exprs[name] = least(
                covering_zone_col, find_zone(expr(x), expr(y), edges_col)
            )
            temp_cols += [cell_col, layer_col, edges_col, covering_zone_col]
        located = with_computed(df, zone_exprs).drop(*temp_cols)
        return drop_incomplete(located, list(point_cols)) if how == "inner" else located


def point_in_polygon_join(
    points: DataFrame,
    zones: DataFrame,
    x: str = "x",
    y: str = "y",
    how: str = "inner",
    cell_size: float | None = None,
) -> DataFrame:
    """Add the ``zone_id`` of the zone containing each point. See :meth:`ZoneIndex.locate` for the matching rules."""
    return ZoneIndex(zones, cell_size).locate(points, {"zone_id": (x, y)}, how)


def origin_destination_join(
    trips: DataFrame,
    zones: DataFrame,
    origin: Point,
    destination: Point,
    cell_size: float | None = None,
) -> DataFrame:
    """Add ``origin_zone`` and ``destination_zone``, keeping only trips where both endpoints match a zone."""
    return ZoneIndex(zones, cell_size).locate(
        trips, {"origin_zone": origin, "destination_zone": destination}
    )


def attach_zone_attributes(
    df: DataFrame, zones: DataFrame, zone_col: str, attrs: list[str]
) -> DataFrame:
    """Left-join the zone attributes ``attrs`` on ``zone_col``. They are null for unmatched rows."""
    attributes = zones.selectExpr("zone_id AS _zone", *map(quoted, attrs))
    return df.join(attributes, expr(f"_zone = {quoted(zone_col)}"), "left").drop(
        "_zone"
    )
