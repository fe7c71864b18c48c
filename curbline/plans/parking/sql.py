"""DuckDB SQL equivalents of the parking reports."""

from curbline.plans.sql import (
    YEAR_COUNTS,
    YEAR_SLOPE,
    YEAR_SUMS,
    YEAR_TOTAL,
    parse_digits_sql,
)
from curbline.plans.taxi.sql import TRIPS_CTES
from curbline.plans.zones.sql import (
    ZONES_CTES,
    point_in_polygon_sql,
    locate_points_ctes,
    project_points_sql,
)


def _number(text: str, chars_to_remove: str = "-") -> str:
    return parse_digits_sql(
        f"trim(regexp_replace({text}, '[{chars_to_remove}]', '', 'g'), ' ')", "INT"
    )


def _vertex_sql(pattern: str) -> str:
    lon, lat = (
        f"try_cast(regexp_extract(the_geom, '{pattern}', {group}) AS DOUBLE)"
        for group in (1, 2)
    )
    return f"{{'lon': {lon}, 'lat': {lat}}}"


_BOUNDS = ", ".join(
    f"{_number(f'{bound}_hn')} AS {bound}"
    for bound in ("l_low", "l_high", "r_low", "r_high")
)
_IN_RANGE = "if(number % 2 = 1, number BETWEEN l_low AND l_high, number BETWEEN r_low AND r_high)"

PARKING_CTES = rf"""tickets AS MATERIALIZED (
    SELECT row_number() OVER () AS ticket, summons_number, plate_id, violation_code, loaded_at, borocode,
           lower(street_name) AS street,
           {_number("house_number", "-A-Za-z")} AS number,
           {_number("house_number")} AS plain_number,
           if(length(issue_date) >= 4, {parse_digits_sql("right(issue_date, 4)", "INT")}, NULL) AS year,
           coalesce(issue_date != '' AND county != '' AND house_number != '' AND street_name != '', false) AS complete
    FROM violations LEFT JOIN county_aliases ON spelling = lower(county)
),
segments AS (
    SELECT physicalid, borocode, st_label, full_stree, {_BOUNDS},
           {_vertex_sql(r"^LINESTRING \(([^ ,]+) ([^ ,)]+).*\)$")} AS first_vertex,
           {_vertex_sql(r"^LINESTRING .*[(,] ?([^ ,]+) ([^ ,]+)\)$")} AS last_vertex
    FROM centerlines
),
ranges AS (
    SELECT * FROM (SELECT *, unnest([lower(st_label), lower(full_stree)]) AS street FROM segments) WHERE street != ''
),
pairs AS (SELECT * FROM tickets JOIN ranges USING (borocode, street) WHERE {_IN_RANGE}),
matches AS (SELECT * FROM tickets JOIN (SELECT DISTINCT ticket, physicalid FROM pairs) USING (ticket))"""


def _components_cte(segment_table: str) -> str:
    """Build the ``components`` CTE, the connected components of the segments in ``segment_table``.

    Each segment is labeled with the lowest physicalid in its component.
    """
    return f"""ends AS (
    SELECT physicalid, unnest([first_vertex, last_vertex], recursive := true)
    FROM segments WHERE physicalid IN (SELECT physicalid FROM {segment_table})
),
touching AS MATERIALIZED (
    SELECT DISTINCT a.physicalid AS a, b.physicalid AS b FROM ends a JOIN ends b USING (lon, lat)
),
reached AS (
    SELECT physicalid, physicalid AS origin FROM {segment_table}
    UNION
    SELECT b, origin FROM reached JOIN touching ON a = physicalid WHERE origin < b
),
components AS (SELECT physicalid, min(origin) AS component FROM reached GROUP BY ALL)"""


_SEGMENT_STARTS_CTES = locate_points_ctes(
    "starts",
    "(SELECT DISTINCT first_vertex FROM segments)",
    "first_vertex.lon",
    "first_vertex.lat",
)

VIOLATIONS_CLEANED = f"""
WITH {PARKING_CTES}
SELECT summons_number, year, coalesce(borocode, 0) AS borocode, street, number AS house_number,
       coalesce(number % 2, 1) AS odd
FROM tickets WHERE complete"""

VIOLATIONS_DEDUPLICATED = """
SELECT *, count(*) OVER (PARTITION BY summons_number) AS copies
FROM violations
QUALIFY 1 = row_number() OVER (
    PARTITION BY summons_number
    ORDER BY loaded_at DESC, plate_id DESC, issue_date DESC, violation_code DESC, county DESC, house_number DESC,
             street_name DESC)"""

DISTINCT_VIOLATIONS = "SELECT DISTINCT * EXCLUDE (loaded_at) FROM violations"

ADDRESS_YEAR_COUNTS = f"""
WITH {PARKING_CTES}
SELECT coalesce(borocode, 0) AS borocode, street, number AS house_number, {YEAR_COUNTS}
FROM tickets WHERE complete GROUP BY ALL"""

SEGMENT_NAME_RANGES = f"""
WITH {PARKING_CTES} SELECT DISTINCT physicalid, borocode, street, l_low, l_high, r_low, r_high FROM ranges"""

SEGMENT_RANGE_OVERLAPS = f"""
WITH {PARKING_CTES},
sides AS (
    SELECT physicalid, borocode, street, 'L' AS side, 1 AS odd, l_low::BIGINT AS low, l_high AS high FROM ranges
    UNION
    SELECT physicalid, borocode, street, 'R', 0, r_low, r_high FROM ranges
),
shared AS (
    SELECT a.physicalid AS physicalid_a, b.physicalid AS physicalid_b, side,
           greatest(a.low, b.low) AS shared_low, shared_low + (shared_low % 2 != odd)::INT AS first_claimed,
           least(a.high, b.high) AS shared_high, shared_high - (shared_high % 2 != odd)::INT AS last_claimed
    FROM sides a JOIN sides b USING (borocode, street, side, odd)
    WHERE a.physicalid < b.physicalid AND a.low <= a.high AND b.low <= b.high
)
SELECT physicalid_a, physicalid_b, side, min(first_claimed)::INT AS first_number, max(last_claimed) AS last_number
FROM shared WHERE first_claimed <= last_claimed GROUP BY ALL"""

STREET_NETWORK_COMPONENTS = f"""
WITH RECURSIVE {PARKING_CTES}, {_components_cte("segments")}
SELECT *, count(*) OVER (PARTITION BY component) AS segments FROM components"""

SEGMENT_VIOLATION_TRENDS = f"""
WITH {PARKING_CTES}
SELECT *, {YEAR_SLOPE} AS ols_coef FROM (SELECT physicalid, {YEAR_COUNTS} FROM matches WHERE complete GROUP BY ALL)"""

SEGMENT_VIOLATION_TRENDS_LITERAL = f"""
WITH {PARKING_CTES},
addresses AS (SELECT borocode, street, plain_number, {YEAR_COUNTS} FROM tickets WHERE complete GROUP BY ALL),
series AS (
    SELECT DISTINCT physicalid, COLUMNS('count_.*')
    FROM (SELECT *, plain_number AS number FROM addresses) JOIN ranges USING (borocode, street) WHERE {_IN_RANGE}
)
SELECT *, {YEAR_SLOPE} AS ols_coef FROM (SELECT physicalid, {YEAR_SUMS} FROM series GROUP BY ALL)"""

SEGMENT_TRENDS_INCREMENTAL = f"""
WITH {PARKING_CTES},
counted AS (SELECT physicalid, year, year(loaded_at)::INT AS loaded_in FROM matches WHERE complete)
SELECT *, {YEAR_SLOPE} AS ols_coef
FROM (SELECT batch_year, physicalid, {YEAR_COUNTS}
      FROM (SELECT DISTINCT loaded_in AS batch_year, physicalid FROM counted) JOIN counted USING (physicalid)
      WHERE loaded_in <= batch_year GROUP BY ALL)"""

SEGMENT_TREND_FIT = f"""
WITH {PARKING_CTES},
series AS (
    SELECT physicalid, year - 2017 AS x, count(ticket) AS y
    FROM (SELECT physicalid, unnest(range(2015, 2020)) AS year FROM (SELECT DISTINCT physicalid FROM segments))
    LEFT JOIN matches USING (physicalid, year) GROUP BY ALL
)
SELECT physicalid, sum(y)::BIGINT AS violations, sum(x * y) / sum(x * x) AS slope,
       5 * sum(x * y) ^ 2 / nullif(sum(x * x) * (5 * sum(y * y) - sum(y) * sum(y)), 0) AS r_squared,
       round(avg(y) + 3 * sum(x * y) / sum(x * x), 1) + 0 AS forecast_2020
FROM series GROUP BY ALL"""

TOP_RISING_SEGMENTS = f"""
WITH {PARKING_CTES}
SELECT borocode, row_number() OVER (PARTITION BY borocode ORDER BY {YEAR_SLOPE} DESC, physicalid)::INT AS place,
       physicalid, {YEAR_TOTAL} AS violations, {YEAR_SLOPE} AS ols_coef
FROM (SELECT borocode, physicalid, {YEAR_COUNTS} FROM matches GROUP BY ALL)
WHERE ols_coef > 0 QUALIFY place <= 10"""

RISING_VIOLATION_CORRIDORS = f"""
WITH RECURSIVE {PARKING_CTES},
rising AS (SELECT * FROM (SELECT physicalid, {YEAR_COUNTS} FROM matches GROUP BY ALL) WHERE {YEAR_SLOPE} > 0),
{_components_cte("rising")}
SELECT corridor, segments, {YEAR_SLOPE} AS ols_coef
FROM (SELECT component AS corridor, count(*) AS segments, {YEAR_SUMS}
      FROM rising JOIN components USING (physicalid) GROUP BY ALL)"""

VIOLATION_SEGMENT_MATCHES = f"""
WITH {PARKING_CTES}
SELECT summons_number, physicalid, number AS house_number, if(number % 2 = 1, 'L', 'R') AS side FROM matches"""

ADDRESS_GEOCODES = f"""
WITH {PARKING_CTES}
SELECT borocode, street, number AS house_number, physicalid,
       first_vertex.lon + along * (last_vertex.lon - first_vertex.lon) AS lon,
       first_vertex.lat + along * (last_vertex.lat - first_vertex.lat) AS lat
FROM (SELECT *, if(number % 2 = 1, l_low, r_low) AS low, if(number % 2 = 1, l_high, r_high) AS high,
             if(low = high, 0.5e0, (number - low) / (high - low)) AS along
      FROM pairs WHERE first_vertex.lon IS NOT NULL)
QUALIFY 1 = row_number() OVER (PARTITION BY borocode, street, number ORDER BY physicalid, lon, lat)"""

_RANK_PIVOT_COLUMNS = ", ".join(
    f"any_value({name}) FILTER (place = {rank}) AS {name}_{rank}"
    for rank in (1, 2, 3)
    for name in ("code", "n")
)
SEGMENT_TOP_VIOLATION_CODES = f"""
WITH {PARKING_CTES}
SELECT physicalid, {_RANK_PIVOT_COLUMNS}
FROM (SELECT *, row_number() OVER (PARTITION BY physicalid ORDER BY n DESC, code) AS place
      FROM (SELECT physicalid, violation_code AS code, count(*) AS n FROM matches WHERE code IS NOT NULL GROUP BY ALL))
GROUP BY physicalid"""

EXACT_PLATES_PER_SEGMENT = f"""
WITH {PARKING_CTES}
SELECT physicalid, count(*) AS violations, count(DISTINCT lower(plate_id)) AS plates FROM matches GROUP BY ALL"""

VIOLATION_MATCH_OUTCOMES = f"""
WITH {PARKING_CTES}
SELECT coalesce(borocode, 0) AS borocode, CASE
    WHEN NOT complete THEN 'incomplete'
    WHEN borocode IS NULL THEN 'unknown_county'
    WHEN number IS NULL THEN 'bad_number'
    WHEN known IS NULL THEN 'unknown_street'
    WHEN found IS NULL THEN 'out_of_range'
    WHEN found > 1 THEN 'ambiguous'
    ELSE 'matched'
END AS outcome, count(*) AS violations
FROM tickets
LEFT JOIN (SELECT DISTINCT borocode, street, true AS known FROM ranges) USING (borocode, street)
LEFT JOIN (SELECT ticket, count(*) AS found FROM matches GROUP BY ALL) USING (ticket)
GROUP BY ALL"""

AMBIGUOUS_ADDRESSES = f"""
WITH {PARKING_CTES}
SELECT borocode, street, number AS house_number, list_sort(list(DISTINCT physicalid)) AS physicalids,
       count(DISTINCT ticket) AS violations
FROM matches WHERE complete GROUP BY ALL HAVING count(DISTINCT physicalid) > 1"""

# DuckDB's levenshtein() counts bytes, so insertions, deletions and substitutions are checked explicitly by code point.
STREET_NAME_SUGGESTIONS = f"""
WITH {PARKING_CTES},
known AS (SELECT DISTINCT borocode, street FROM ranges),
unknown AS (
    SELECT borocode, street, count(*) AS violations
    FROM tickets ANTI JOIN known USING (borocode, street) WHERE borocode IS NOT NULL AND street != '' GROUP BY ALL
),
near AS (
    SELECT DISTINCT borocode, street, name
    FROM (SELECT borocode, u.street, k.street AS name, unnest(range(length(u.street) + 1)) AS i
          FROM unknown u JOIN known k USING (borocode)
          WHERE abs(length(u.street) - length(k.street)) <= 1 AND levenshtein(u.street, k.street) <= 4)
    WHERE left(street, i) = left(name, i)
      AND (substr(street, i + 2) IN (substr(name, i + 1), substr(name, i + 2))
           OR substr(street, i + 1) = substr(name, i + 2))
)
SELECT borocode, street, violations, count(name) AS candidates, min(name) AS suggestion
FROM unknown LEFT JOIN near USING (borocode, street) GROUP BY ALL"""

NEIGHBORHOOD_VIOLATION_TRENDS = f"""
WITH {PARKING_CTES}, {ZONES_CTES}, {_SEGMENT_STARTS_CTES},
placed AS (
    SELECT DISTINCT ticket, year, neighborhood
    FROM pairs JOIN starts USING (first_vertex) JOIN zones USING (zone_id) WHERE year BETWEEN 2015 AND 2019
)
SELECT *, {YEAR_SLOPE} AS ols_coef FROM (SELECT neighborhood, {YEAR_COUNTS} FROM placed GROUP BY ALL)"""

ZONE_VIOLATIONS_PER_DROPOFF = f"""
WITH {PARKING_CTES}, {TRIPS_CTES}, {_SEGMENT_STARTS_CTES}
SELECT zone_id, coalesce(v.n, 0) AS violations, coalesce(d.n, 0) AS dropoffs, coalesce(v.n, 0) / d.n AS ratio
FROM zones
LEFT JOIN (SELECT zone_id, count(DISTINCT ticket) AS n FROM pairs JOIN starts USING (first_vertex) GROUP BY ALL) v
    USING (zone_id)
LEFT JOIN (SELECT zone_id, count(*) AS n FROM dropoffs GROUP BY ALL) d USING (zone_id)"""

TICKET_ADDRESSES = """
SELECT summons_number AS ticket, county, street_name AS street, house_number AS house FROM violations"""

COMPLETE_TICKETS = """
SELECT summons_number, issue_date, county, house_number, street_name
FROM violations WHERE issue_date != '' AND county != '' AND house_number != '' AND street_name != ''"""

SEGMENT_TICKET_TOTALS = f"""
WITH {PARKING_CTES}
SELECT physicalid, count(ticket) AS violations
FROM (SELECT DISTINCT physicalid FROM segments) LEFT JOIN matches USING (physicalid) GROUP BY ALL"""

TICKETS_PER_YEAR = (
    f"WITH {PARKING_CTES} SELECT year, count(*) AS violations FROM tickets GROUP BY ALL"
)

HOUSE_NUMBER_READINGS = f"""
SELECT house_number AS written, count(*) AS violations, {_number("house_number", "-A-Za-z")} AS number
FROM violations GROUP BY house_number"""

COUNTY_READINGS = """
SELECT county, count(*) AS violations, coalesce(any_value(borocode), 0) AS borocode
FROM (SELECT lower(county) AS county FROM violations) LEFT JOIN county_aliases ON spelling = county GROUP BY county"""

TICKETS_PER_STREET_SIDE = f"""
WITH {PARKING_CTES}
SELECT borocode, street, coalesce(number % 2, 1) AS odd, count(*) AS violations
FROM tickets WHERE complete GROUP BY ALL"""

SEGMENT_NAMES = """
SELECT physicalid, st_label AS name FROM centerlines
UNION ALL
SELECT physicalid, full_stree FROM centerlines WHERE full_stree IS DISTINCT FROM st_label"""

ADDRESS_CLAIMS = f"""
WITH {PARKING_CTES}
SELECT DISTINCT borocode, street, number AS house_number, physicalid, l_low, l_high, r_low, r_high FROM pairs"""

OFFENCE_YEAR_COUNTS = f"WITH {PARKING_CTES} SELECT borocode, violation_code, {YEAR_COUNTS} FROM tickets GROUP BY ALL"

BOROUGH_YEAR_COUNTS = (
    f"WITH {PARKING_CTES} SELECT borocode, {YEAR_COUNTS} FROM tickets GROUP BY ALL"
)

OFFENCE_TRENDS = f"SELECT borocode, violation_code, {YEAR_SLOPE} AS ols_coef FROM ({OFFENCE_YEAR_COUNTS})"

OFFENCE_PLATE_CONCENTRATION = """
SELECT violation_code, sum(n)::BIGINT AS violations, count(*) AS plates,
       round_even(100 * max(n) / sum(n), 0)::INT AS top_share_pct
FROM (SELECT violation_code, plate_id, count(*) AS n FROM violations GROUP BY ALL) GROUP BY ALL"""

TOP_BOROUGH_OFFENCES = f"""
WITH {PARKING_CTES}
SELECT *, row_number() OVER (PARTITION BY borocode ORDER BY n DESC, code)::INT AS rank
FROM (SELECT borocode, violation_code AS code, count(*) AS n FROM tickets WHERE code IS NOT NULL GROUP BY ALL)
QUALIFY rank <= 3"""

TOP_BOROUGH_OFFENCES_WIDE = f"""
SELECT borocode, {_RANK_PIVOT_COLUMNS} FROM (SELECT *, rank AS place FROM ({TOP_BOROUGH_OFFENCES})) GROUP BY borocode"""

SEGMENT_RANGE_GAPS = f"""
WITH {PARKING_CTES}, sides AS (
    SELECT borocode, street, odd, if(odd = 1, l_low, r_low)::BIGINT AS low, if(odd = 1, l_high, r_high)::BIGINT AS high
    FROM ranges, (VALUES (0), (1)) parities(odd) WHERE borocode IS NOT NULL
), landmarks AS (
    SELECT borocode, street, odd, n, coalesce(bool_or(n BETWEEN low AND high), false) AS claimed
    FROM (SELECT DISTINCT borocode, street, odd, unnest([1, 2, low, low + 1, high + 1, high + 2]) AS n FROM sides)
    JOIN sides USING (borocode, street, odd)
    WHERE n % 2 = odd AND n BETWEEN 1 AND 2147483647 GROUP BY ALL
), runs AS (
    SELECT *, lead(n) OVER (PARTITION BY borocode, street, odd ORDER BY n) - 2 AS last
    FROM (FROM landmarks
          QUALIFY claimed IS DISTINCT FROM lag(claimed) OVER (PARTITION BY borocode, street, odd ORDER BY n))
)
SELECT borocode, street, if(odd = 1, 'L', 'R') AS side, n::INT AS first_number, last::INT AS last_number,
       count(*) FILTER (number % 2 = odd AND number BETWEEN n AND coalesce(last, number)) AS violations
FROM runs LEFT JOIN tickets USING (borocode, street) WHERE NOT claimed GROUP BY ALL"""

_LINE_VERTICES = r"""(
    SELECT *, split_part(vertex, ' ', 1)::DOUBLE AS lon, split_part(vertex, ' ', 2)::DOUBLE AS lat
    FROM (SELECT physicalid, the_geom, generate_subscripts(vertices, 1) AS nth, unnest(vertices) AS vertex
          FROM (SELECT DISTINCT physicalid, the_geom, regexp_extract_all(the_geom, '[-.\d]+ [-.\d]+') AS vertices
                FROM centerlines)))"""

_STREET_EDGES_CTE = f"""street_edges AS MATERIALIZED (
    SELECT row_number() OVER () AS edge, physicalid, x AS ax, y AS ay,
           lead(x) OVER line - x AS dx, lead(y) OVER line - y AS dy
    FROM ({project_points_sql(_LINE_VERTICES)}) WINDOW line AS (PARTITION BY physicalid, the_geom ORDER BY nth)
    QUALIFY dx IS NOT NULL
)"""

SEGMENT_TAXI_STOPS = f"""
WITH {TRIPS_CTES}, {_STREET_EDGES_CTE}, distances AS NOT MATERIALIZED (
    SELECT x, y, physicalid,
           least(greatest(((x - ax) * dx + (y - ay) * dy) / nullif(dx * dx + dy * dy, 0), 0), 1) AS along,
           x - ax - along * dx AS across_x, y - ay - along * dy AS across_y,
           sqrt(across_x * across_x + across_y * across_y) AS feet
    FROM (SELECT DISTINCT x, y FROM trip_ends WHERE zone_id IS NOT NULL), street_edges
), nearest AS (
    SELECT x, y, least_feet, min(physicalid) AS physicalid
    FROM distances JOIN (SELECT x, y, min(feet) AS least_feet FROM distances GROUP BY ALL) USING (x, y)
    WHERE feet <= least_feet + 0.001 GROUP BY ALL
)
SELECT physicalid, count(*) FILTER (kind = 'pickup') AS pickups, count(*) FILTER (kind = 'dropoff') AS dropoffs,
       avg(least_feet) AS mean_feet
FROM trip_ends JOIN nearest USING (x, y) RIGHT JOIN (SELECT DISTINCT physicalid FROM centerlines) USING (physicalid)
GROUP BY ALL"""

SEGMENT_ZONE_LENGTHS = f"""
WITH {ZONES_CTES}, {_STREET_EDGES_CTE}, cuts AS (
    SELECT edge, unnest([0e0, 1e0]) AS cut FROM street_edges
    UNION
    SELECT edge, ((x0 - ax) * (y1 - y0) - (y0 - ay) * (x1 - x0)) / (dx * (y1 - y0) - dy * (x1 - x0)) AS cut
    FROM (SELECT *, unnest(generate_series(floor(least(ay, ay + dy) / 200)::INT,
                                           floor(greatest(ay, ay + dy) / 200)::INT)) AS band
          FROM street_edges) JOIN zone_edges USING (band)
    WHERE ((x0 - ax) * dy - (y0 - ay) * dx) * ((x1 - ax) * dy - (y1 - ay) * dx) <= 0 AND cut > 0 AND cut < 1
), stretches AS MATERIALIZED (
    SELECT physicalid, ax + (cut + next) / 2 * dx AS x, ay + (cut + next) / 2 * dy AS y,
           (next - cut) * sqrt(dx * dx + dy * dy) AS length
    FROM (SELECT *, lead(cut) OVER (PARTITION BY edge ORDER BY cut) AS next FROM cuts) JOIN street_edges USING (edge)
)
SELECT *, feet / sum(feet) OVER (PARTITION BY physicalid) AS share
FROM (SELECT physicalid, zone_id, sum(length) AS feet
      FROM stretches LEFT JOIN ({point_in_polygon_sql("stretches")}) USING (x, y) GROUP BY ALL)
QUALIFY feet >= 0.01"""
