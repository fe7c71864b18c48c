"""DuckDB SQL queries for the zone reports, and geometry helpers shared with other reports."""

_ECCENTRICITY = "sqrt(2 / 298.257222101e0 - 1 / 298.257222101e0 ^ 2)"
_PARALLEL_1 = "(41 + 2 / 60)"
_PARALLEL_2 = "(40 + 40 / 60)"
_ORIGIN = "(40 + 10 / 60)"


def _m(lat: str) -> str:
    return (
        f"(cos(radians({lat})) / sqrt(1 - ({_ECCENTRICITY} * sin(radians({lat}))) ^ 2))"
    )


def _t(lat: str) -> str:
    e_sin = f"{_ECCENTRICITY} * sin(radians({lat}))"
    return f"(tan(pi() / 4 - radians({lat}) / 2) / ((1 - {e_sin}) / (1 + {e_sin})) ^ ({_ECCENTRICITY} / 2))"


_CONE_CONSTANT = f"(ln({_m(_PARALLEL_1)} / {_m(_PARALLEL_2)}) / ln({_t(_PARALLEL_1)} / {_t(_PARALLEL_2)}))"
PROJECTION_CTE = f"""cone AS (
    SELECT {_CONE_CONSTANT} AS n, 6378137 * {_m(_PARALLEL_1)} / (n * {_t(_PARALLEL_1)} ^ n) AS af, af * {_t(_ORIGIN)} ^ n AS rho0
)"""


def project_points_sql(source: str, lon: str = "lon", lat: str = "lat") -> str:
    """Build a query that adds ``x`` and ``y`` in state plane feet to ``source``. Requires ``PROJECTION_CTE``."""
    return f"""
    SELECT * EXCLUDE (phi, lambda_, rho, theta),
           (300000 + rho * sin(theta)) * 3937 / 1200 AS x,
           ((SELECT rho0 FROM cone) - rho * cos(theta)) * 3937 / 1200 AS y
    FROM (SELECT *, (SELECT af FROM cone) * {_t("phi")} ^ (SELECT n FROM cone) AS rho,
                 (SELECT n FROM cone) * radians(lambda_ + 74 - if(lambda_ > 106, 360, 0)) AS theta
          FROM (SELECT *, if(abs({lon}) <= 180 AND abs({lat}) <= 90, {lat}, NULL) AS phi,
                       if(phi IS NULL, NULL, {lon}) AS lambda_
                FROM {source}))"""


def _multipolygon_sql(geometry: str) -> str:
    coordinates = f"({geometry} -> 'coordinates')"
    return f"""CASE {geometry} ->> 'type'
        WHEN 'Polygon' THEN [{coordinates}::DOUBLE[][][]]
        WHEN 'MultiPolygon' THEN {coordinates}::DOUBLE[][][][]
    END"""


_ZONE_AREAS = f"SELECT '' AS layer, zone_id, {_multipolygon_sql('try_cast(geojson AS JSON)')} AS geometry FROM zones"

ZONE_LAYERS_LOAD = f"""
SELECT layer, zone_id,
       feature ->> '$.properties.borough' AS borough,
       feature ->> '$.properties.neighborhood' AS neighborhood,
       [[[vertex[1:2] FOR vertex IN ring] FOR ring IN polygon] FOR polygon IN {_multipolygon_sql("(feature -> 'geometry')")}]
           AS geometry
FROM (SELECT layer, generate_subscripts(features, 1) - 1 AS zone_id, unnest(features) AS feature
      FROM (SELECT layer, json_extract(file, '$.features[*]') AS features
            FROM (SELECT layer, try_cast(file_text AS JSON) AS file FROM zone_files)
            WHERE (file ->> 'type') = 'FeatureCollection'))"""


def _geometry_ctes(prefix: str, geometry_query: str) -> str:
    """Build the ``{prefix}_vertices``, ``{prefix}_edges`` and ``{prefix}_boxes`` CTEs from ``geometry_query``."""
    vertices = f"""(
        SELECT * EXCLUDE (ring), (generate_subscripts(ring, 1) - 1)::INT AS vertex_no, unnest(ring) AS vertex
        FROM (SELECT * EXCLUDE (rings), (generate_subscripts(rings, 1) - 1)::INT AS ring_no, unnest(rings) AS ring
              FROM (SELECT layer, zone_id, (generate_subscripts(geometry, 1) - 1)::INT AS polygon_no,
                           unnest(geometry) AS rings
                    FROM ({geometry_query}))))"""
    return f"""{prefix}_vertices AS ({project_points_sql(vertices, "vertex[1]", "vertex[2]")}),
{prefix}_edges AS (
    SELECT *, unnest(generate_series(floor(least(y0, y1) / 200)::INT, floor(greatest(y0, y1) / 200)::INT)) AS band
    FROM (SELECT layer, zone_id, polygon_no, x AS x0, y AS y0, lead(x) OVER ring AS x1, lead(y) OVER ring AS y1
          FROM {prefix}_vertices
          WINDOW ring AS (PARTITION BY layer, zone_id, polygon_no, ring_no ORDER BY vertex_no))
),
{prefix}_boxes AS (
    SELECT layer, zone_id, min(x) AS min_x, min(y) AS min_y, max(x) AS max_x, max(y) AS max_y
    FROM {prefix}_vertices GROUP BY ALL
)"""


ZONES_CTES = f"{PROJECTION_CTE}, {_geometry_ctes('zone', _ZONE_AREAS)}"
FEATURES_CTES = _geometry_ctes("feature", ZONE_LAYERS_LOAD)


def point_in_polygon_sql(points: str, edges: str = "zone_edges") -> str:
    """Build a query for the lowest ``zone_id`` per ``layer`` containing each distinct ``x``, ``y`` in ``points``."""
    return f"""
    SELECT layer, x, y, min(zone_id) AS zone_id
    FROM (SELECT layer, x, y, zone_id
          FROM (SELECT *, (x1 - x0) * (y - y0) - (y1 - y0) * (x - x0) AS side
                FROM (SELECT DISTINCT x, y FROM {points}) JOIN {edges} ON band = floor(y / 200)
                WHERE y BETWEEN least(y0, y1) AND greatest(y0, y1))
          GROUP BY layer, x, y, zone_id, polygon_no
          HAVING count(*) FILTER ((y0 > y) != (y1 > y) AND (side > 0) = (y1 > y0)) % 2 = 1
             AND NOT bool_or(side = 0 AND x BETWEEN least(x0, x1) AND greatest(x0, x1)))
    GROUP BY ALL"""


def locate_points_ctes(
    name: str, source: str, lon: str = "lon", lat: str = "lat"
) -> str:
    """Build CTE ``name``, adding ``x``, ``y`` and a nullable ``zone_id`` to ``source``. Requires ``ZONES_CTES``."""
    return f"""{name}_points AS MATERIALIZED ({project_points_sql(source, lon, lat)}),
{name} AS (SELECT * EXCLUDE (layer) FROM {name}_points LEFT JOIN ({point_in_polygon_sql(f"{name}_points")}) USING (x, y))"""


def _box_cells_sql(boxes: str) -> str:
    return f"""
    SELECT layer, zone_id, cell_x::INT AS cell_x,
           unnest(generate_series(floor(min_y / 5000)::INT, floor(max_y / 5000)::INT))::INT AS cell_y,
           min_x, min_y, max_x, max_y
    FROM (SELECT *, unnest(generate_series(floor(min_x / 5000)::INT, floor(max_x / 5000)::INT)) AS cell_x
          FROM {boxes})"""


ZONE_VERTICES_PROJECTED = f"WITH {ZONES_CTES} SELECT zone_id, polygon_no, ring_no, vertex_no, x, y FROM zone_vertices"

ZONE_BOX_CELLS = (
    f"WITH {ZONES_CTES} SELECT * EXCLUDE (layer) FROM ({_box_cells_sql('zone_boxes')})"
)

LAYER_EXTENTS = f"""
WITH {PROJECTION_CTE}, {FEATURES_CTES}
SELECT layer, zone_id, round(max_x - min_x, 1) AS width_feet, round(max_y - min_y, 1) AS height_feet
FROM feature_boxes"""

LAYER_CELL_LOAD = f"""
WITH {PROJECTION_CTE}, {FEATURES_CTES}
SELECT layer, cell_x, cell_y, count(*) AS features FROM ({_box_cells_sql("feature_boxes")}) GROUP BY ALL"""

ZONE_LAYERS_CHECKED = f"""
WITH {PROJECTION_CTE}, {FEATURES_CTES}, systems AS (
    SELECT layer, try_cast(file_text AS JSON) AS file, lower(file ->> '$.crs.properties.name') AS name,
           if((file ->> 'crs') IS NULL OR name LIKE '%crs84', 4326,
              try_cast(regexp_extract(name, '^(epsg:|urn:ogc:def:crs:epsg::)([0-9]+)$', 2) AS INT)) AS epsg
    FROM zone_files
), rings AS (
    SELECT layer, zone_id, polygon_no, ring_no, bool_or(x IS NULL) AS astray,
           list(if(epsg = 4326, [x - 1e6, y - 2e5], [vertex[1] - 1e6, vertex[2] - 2e5]) ORDER BY vertex_no) AS ring
    FROM feature_vertices JOIN systems USING (layer) GROUP BY ALL
), sizes AS (
    SELECT layer, zone_id, bool_or(astray) AS astray,
           sum(if(ring_no = 0, 0.5, -0.5) * abs(list_sum(
               [v[1] * ring[i % len(ring) + 1][2] - v[2] * ring[i % len(ring) + 1][1] FOR v, i IN ring]))) AS size
    FROM rings GROUP BY ALL
)
SELECT layer, zone_id, epsg, CASE
    WHEN coalesce(epsg, 0) NOT IN (4326, 2263) THEN 'foreign_crs'
    WHEN astray IS NULL THEN 'no_polygon'
    WHEN astray AND epsg = 4326 THEN 'out_of_range'
    ELSE 'ok'
END AS status, if(status = 'ok', size, NULL) AS square_feet
FROM ({ZONE_LAYERS_LOAD}) JOIN systems USING (layer) LEFT JOIN sizes USING (layer, zone_id)"""
