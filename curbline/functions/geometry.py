"""Geometry functions on native Spark types.

A multipolygon is an ``array<array<array<array<double>>>>``, nested as polygons, rings, vertices and ``[x, y]``.
"""

from pyspark.sql import Column
from pyspark.sql.functions import expr

from curbline.functions.names import quoted

MULTIPOLYGON_TYPE = "array<array<array<array<double>>>>"
# Polygons and multipolygons nest to different depths, so coordinates stay a JSON string until the type is known.
GEOJSON_GEOMETRY_TYPE = "struct<type: string, coordinates: string>"
MAX_LONGITUDE = 180
MAX_LATITUDE = 90

_IN_LON_LAT_RANGE_SQL = (
    f"abs(get(vertex, 0)) <= {MAX_LONGITUDE} AND abs(get(vertex, 1)) <= {MAX_LATITUDE}"
)
_LINESTRING_PATTERN = r"^\s*(?i:LINESTRING\s*(?:ZM|Z|M)?)\s*\([-+.,eE\d\s]++\)\s*\z"


def parse_geojson_multipolygon(geometry_col: str) -> Column:
    """Parse a ``GEOJSON_GEOMETRY_TYPE`` column into a multipolygon.

    A ``Polygon`` becomes a single-element array. Types other than ``Polygon`` and ``MultiPolygon`` return null.
    """
    geometry_col = quoted(geometry_col)
    return expr(f"""from_json(CASE {geometry_col}.type
            WHEN 'MultiPolygon' THEN {geometry_col}.coordinates
            WHEN 'Polygon' THEN '[' || {geometry_col}.coordinates || ']'
        END, '{MULTIPOLYGON_TYPE}')""")


def map_vertices(multipolygon_col: str, *transforms: tuple[str, str]) -> Column:
    """Apply each ``(x, y)`` pair of SQL expressions in ``transforms``, in order, to every vertex of a multipolygon.

    The expressions reference the current vertex as ``vertex``.
    """
    ring_sql = "ring"
    for x, y in transforms:
        ring_sql = f"transform({ring_sql}, vertex -> array({x}, {y}))"
    return expr(
        f"transform({quoted(multipolygon_col)}, polygon -> transform(polygon, ring -> {ring_sql}))"
    )


def extract_linestring_endpoints(wkt_col: str) -> Column:
    """Extract the ``first`` and ``last`` vertices of a WKT ``LINESTRING`` as string arrays; null for other input."""
    wkt_col = quoted(wkt_col)
    vertices = f"substring_index(substring_index({wkt_col}, '(', -1), ')', 1)"
    first, last = (
        f"array_remove(split(substring_index({vertices}, ',', {end}), ' '), '')"
        for end in (1, -1)
    )
    return expr(
        f"if({wkt_col} RLIKE r'{_LINESTRING_PATTERN}', named_struct('first', {first}, 'last', {last}), NULL)"
    )


def parse_linestring_vertices(wkt_col: str) -> Column:
    """Parse a WKT ``LINESTRING`` into ``[longitude, latitude]`` vertices. Returns null if any vertex is invalid."""
    wkt_col = quoted(wkt_col)
    raw_vertices = (
        f"split(substring_index(substring_index({wkt_col}, '(', -1), ')', 1), ',')"
    )
    coords = r"transform(regexp_extract_all(text, r'\S+', 0), number -> try_cast(number AS double))"
    lines = f"array(if({wkt_col} RLIKE r'{_LINESTRING_PATTERN}', transform({raw_vertices}, text -> {coords}), NULL))"
    return expr(
        f"get(filter({lines}, line -> forall(line, vertex -> {_IN_LON_LAT_RANGE_SQL})), 0)"
    )


def is_in_lon_lat_range(multipolygon_col: str) -> Column:
    """Return whether every vertex of a multipolygon is within the valid longitude and latitude range."""
    return expr(
        f"coalesce(forall(flatten(flatten({quoted(multipolygon_col)})), vertex -> {_IN_LON_LAT_RANGE_SQL}), false)"
    )


def planar_area(multipolygon_col: str) -> Column:
    """Compute a multipolygon's area in squared coordinate units, excluding holes, regardless of winding order."""
    (x0, y0), (x1, y1) = (
        [f"({end}[{axis}] - ring[0][{axis}])" for axis in (0, 1)]
        for end in ("ring[nth]", "next")
    )

    def sum_sql(values: str) -> str:
        return f"aggregate({values}, 0D, (so_far, value) -> so_far + value)"

    shoelace_sum = sum_sql(
        f"transform(slice(ring, 2, size(ring)), (next, nth) -> {x0} * {y1} - {x1} * {y0})"
    )
    polygon_area = sum_sql(
        f"transform(polygon, (ring, ring_no) -> if(ring_no = 0, 0.5D, -0.5D) * abs({shoelace_sum}))"
    )
    return expr(
        sum_sql(f"transform({quoted(multipolygon_col)}, polygon -> {polygon_area})")
    )
