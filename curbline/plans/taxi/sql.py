"""DuckDB SQL queries for the taxi reports."""

from curbline.plans.sql import parse_timestamp_sql
from curbline.plans.zones.sql import (
    FEATURES_CTES,
    ZONES_CTES,
    point_in_polygon_sql,
    locate_points_ctes,
)

_TRIP_ENDS_SQL = " UNION ALL ".join(
    f"""SELECT '{fleet}' AS fleet, trip_id, '{end}' AS kind, {parse_timestamp_sql(f"{end}_datetime")} AS time,
               {end}_lon AS lon, {end}_lat AS lat
        FROM {fleet}_trips"""
    for fleet in ("yellow", "green")
    for end in ("pickup", "dropoff")
)

TRIPS_CTES = f"""{ZONES_CTES}, {locate_points_ctes("trip_ends", f"({_TRIP_ENDS_SQL})")},
pickups AS (SELECT * FROM trip_ends WHERE kind = 'pickup'),
dropoffs AS (SELECT * FROM trip_ends WHERE kind = 'dropoff'),
zoned_trips AS (
    SELECT fleet, trip_id, p.zone_id AS pickup_zone, d.zone_id AS dropoff_zone, origin.borough, target.neighborhood,
           p.time AS pickup_time, date_diff('second', p.time, d.time) AS seconds,
           sqrt((d.x - p.x) ^ 2 + (d.y - p.y) ^ 2) AS feet
    FROM pickups p JOIN dropoffs d USING (fleet, trip_id)
    JOIN zones origin ON origin.zone_id = p.zone_id JOIN zones target ON target.zone_id = d.zone_id
),
ranked_flows AS (
    SELECT *, row_number() OVER (PARTITION BY fleet, borough ORDER BY trips DESC, neighborhood)::INT AS place
    FROM (SELECT fleet, borough, neighborhood, count(*) AS trips FROM zoned_trips GROUP BY ALL)
),
yellow_flows AS (SELECT * FROM ranked_flows WHERE fleet = 'yellow')"""

PICKUP_POINTS_PROJECTED = f"WITH {TRIPS_CTES} SELECT fleet, trip_id, x, y FROM trip_ends_points WHERE kind = 'pickup'"

PICKUP_BOX_CANDIDATES = f"""
WITH {TRIPS_CTES}
SELECT trip_id, zone_id
FROM trip_ends_points JOIN zone_boxes ON x BETWEEN min_x AND max_x AND y BETWEEN min_y AND max_y
WHERE fleet = 'green' AND kind = 'pickup'"""

PICKUPS_WITH_ZONE = f"""
WITH {TRIPS_CTES} SELECT fleet, trip_id, zone_id, borough, neighborhood FROM pickups LEFT JOIN zones USING (zone_id)"""

TRIPS_WITH_BOTH_ZONES = f"""
WITH {TRIPS_CTES}
SELECT trip_id, pickup_zone, dropoff_zone, borough, neighborhood, feet FROM zoned_trips WHERE fleet = 'yellow'"""

TRIP_QUARANTINE = f"""
WITH {TRIPS_CTES}
SELECT fleet, trip_id, CASE
    WHEN p.time IS NULL THEN 'bad_time'
    WHEN p.x IS NULL THEN 'bad_pickup'
    WHEN d.x IS NULL THEN 'bad_dropoff'
    WHEN p.zone_id IS NULL THEN 'pickup_outside'
    WHEN d.zone_id IS NULL THEN 'dropoff_outside'
END AS reason
FROM pickups p JOIN dropoffs d USING (fleet, trip_id)
WHERE reason IS NOT NULL"""

_RANK_PIVOT_COLUMNS = ", ".join(
    f"any_value({name}) FILTER (place = {rank}) AS {name}_{rank}"
    for rank in (1, 2, 3)
    for name in ("neighborhood", "trips")
)
TOP_DESTINATIONS_BY_BOROUGH = f"WITH {TRIPS_CTES} SELECT borough, {_RANK_PIVOT_COLUMNS} FROM yellow_flows GROUP BY borough"

TOP_DESTINATIONS_LITERAL = f"""
WITH {TRIPS_CTES}
SELECT borough, {_RANK_PIVOT_COLUMNS}
FROM (SELECT *, row_number() OVER (PARTITION BY borough ORDER BY trips DESC, neighborhood) AS place
      FROM (SELECT borough, neighborhood, count(*) AS trips FROM zoned_trips
            WHERE fleet = 'yellow' AND 0 NOT IN (pickup_zone, dropoff_zone) GROUP BY ALL))
GROUP BY borough"""

RANKED_DESTINATIONS = f"WITH {TRIPS_CTES} SELECT borough, place, neighborhood, trips FROM yellow_flows WHERE place <= 3"

BOROUGH_NEIGHBORHOOD_FLOWS = f"""
WITH {TRIPS_CTES}
SELECT borough, neighborhood, trips, trips / sum(trips) OVER (PARTITION BY borough) AS share FROM yellow_flows"""

TOP_DESTINATIONS_BY_HOUR = f"""
WITH {TRIPS_CTES}
SELECT borough, pickup_hour,
       row_number() OVER (PARTITION BY borough, pickup_hour ORDER BY trips DESC, neighborhood)::INT AS place,
       neighborhood, trips
FROM (SELECT borough, hour(pickup_time)::INT AS pickup_hour, neighborhood, count(*) AS trips
      FROM zoned_trips WHERE pickup_time IS NOT NULL GROUP BY ALL)
QUALIFY place <= 3"""

ZONE_PAIR_TRAVEL_TIMES = f"""
WITH {TRIPS_CTES}
SELECT pickup_zone, dropoff_zone, count(*) AS trips, median(seconds) AS median_seconds, avg(feet) AS mean_feet
FROM zoned_trips WHERE seconds BETWEEN 1 AND 10800 GROUP BY ALL"""

ZONE_PICKUPS_IN_HOUR = f"""
WITH {TRIPS_CTES}
SELECT zone_id, count(*) AS pickups
FROM pickups WHERE fleet = 'green' AND hour(time) = 10 AND zone_id IS NOT NULL GROUP BY ALL"""

ZONE_HOURLY_PICKUPS = f"""
WITH {TRIPS_CTES}
SELECT zone_id, time::DATE AS pickup_date, hour(time)::INT AS pickup_hour, count(*) AS pickups
FROM pickups WHERE fleet = 'green' AND time IS NOT NULL AND zone_id IS NOT NULL GROUP BY ALL"""

ZONE_HOUR_PROFILE = f"""
WITH {TRIPS_CTES}
SELECT *, green / nullif(yellow + green, 0) AS green_share
FROM (SELECT z.zone_id, pickup_hour::INT AS pickup_hour,
             count(*) FILTER (fleet = 'yellow') AS yellow, count(*) FILTER (fleet = 'green') AS green
      FROM (SELECT zone_id, unnest(range(24)) AS pickup_hour FROM zones) z
      LEFT JOIN pickups p ON p.zone_id = z.zone_id AND hour(time) = pickup_hour
      GROUP BY ALL)"""

ZONE_DAILY_NET_FLOW = f"""
WITH {TRIPS_CTES}
SELECT *, dropoffs - pickups AS net_inflow
FROM (SELECT zone_id, time::DATE AS trip_date,
             count(*) FILTER (kind = 'pickup') AS pickups, count(*) FILTER (kind = 'dropoff') AS dropoffs
      FROM trip_ends WHERE zone_id IS NOT NULL AND time IS NOT NULL GROUP BY ALL)"""

_WEEKLY_COUNTS = ", ".join(f"count(*) FILTER (week = {week})" for week in range(8))
ZONE_WEEKLY_PICKUP_TRENDS = f"""
WITH {TRIPS_CTES}
SELECT zone_id, [{_WEEKLY_COUNTS}] AS weekly, sum(week - 3.5e0) / 42 AS slope
FROM (SELECT zone_id, floor((time::DATE - DATE '2015-03-02') / 7) AS week FROM pickups)
WHERE zone_id IS NOT NULL AND week BETWEEN 0 AND 7 GROUP BY zone_id"""

ZONE_LAYER_CROSSWALK = f"""
WITH {TRIPS_CTES}, {FEATURES_CTES}
SELECT *, pickups / sum(pickups) OVER (PARTITION BY layer, zone_id) AS share
FROM (SELECT layer, p.zone_id, feature.zone_id AS feature_no, count(*) AS pickups
      FROM (SELECT *, unnest((SELECT list(layer) FROM zone_files)) AS layer FROM pickups WHERE zone_id IS NOT NULL) p
      LEFT JOIN ({point_in_polygon_sql("pickups", "feature_edges")}) feature USING (layer, x, y)
      GROUP BY ALL)"""

PICKUP_HOTSPOTS = f"""
WITH RECURSIVE {TRIPS_CTES},
dense AS MATERIALIZED (
    SELECT floor(x / 500)::INT AS cell_x, floor(y / 500)::INT AS cell_y, count(*) AS n
    FROM pickups WHERE zone_id IS NOT NULL GROUP BY ALL
    HAVING n >= 2 AND n >= (SELECT count(zone_id) FROM pickups) / 5000
),
reached AS (
    SELECT cell_x, cell_y, [cell_x, cell_y] AS origin FROM dense
    UNION
    SELECT d.cell_x, d.cell_y, origin
    FROM reached r JOIN dense d ON abs(d.cell_x - r.cell_x) <= 1 AND abs(d.cell_y - r.cell_y) <= 1
    WHERE origin < [d.cell_x, d.cell_y]
)
SELECT cell_x, cell_y, n AS pickups, lowest[1] AS hotspot_x, lowest[2] AS hotspot_y,
       sum(n) OVER (PARTITION BY lowest)::BIGINT AS hotspot_pickups
FROM dense JOIN (SELECT cell_x, cell_y, min(origin) AS lowest FROM reached GROUP BY ALL) USING (cell_x, cell_y)"""

GREEN_TRIPS_IN_HOUR = f"""
SELECT trip_id, pickup_datetime FROM green_trips WHERE hour({parse_timestamp_sql("pickup_datetime")}) = 10"""

DROPOFF_POINTS = f"""
SELECT fleet, trip_id, if(abs(lon) <= 180 AND abs(lat) <= 90, lon, NULL) AS x, if(x IS NULL, NULL, lat) AS y
FROM ({_TRIP_ENDS_SQL}) WHERE kind = 'dropoff'"""

DROPOFFS_PER_SQUARE_MILE = f"""
WITH {TRIPS_CTES}
SELECT floor(x / 5280)::BIGINT AS mile_x, floor(y / 5280)::BIGINT AS mile_y, count(*) AS dropoffs
FROM trip_ends_points WHERE kind = 'dropoff' AND x IS NOT NULL GROUP BY ALL"""

DROPOFFS_PER_ZONE_BOX = f"""
WITH {TRIPS_CTES}
SELECT zone_id, count(*) AS dropoffs
FROM trip_ends_points JOIN zone_boxes ON x BETWEEN min_x AND max_x AND y BETWEEN min_y AND max_y
WHERE kind = 'dropoff' GROUP BY ALL"""

DROPOFF_ZONES = f"WITH {TRIPS_CTES} SELECT fleet, trip_id, zone_id FROM dropoffs WHERE zone_id IS NOT NULL"

NAMED_ZONE_PICKUPS = f"""
WITH {TRIPS_CTES}
SELECT zone_id, count(*) AS pickups, borough, neighborhood FROM pickups JOIN zones USING (zone_id) GROUP BY ALL"""

GREEN_TRIP_ZONES = f"""
WITH {TRIPS_CTES}
SELECT trip_id, pickup_zone AS origin_zone, dropoff_zone AS destination_zone FROM zoned_trips WHERE fleet = 'green'"""

GREEN_TOP_DESTINATIONS = f"""
WITH {TRIPS_CTES} SELECT borough, {_RANK_PIVOT_COLUMNS} FROM ranked_flows WHERE fleet = 'green' GROUP BY borough"""

YELLOW_PICKUPS_IN_HOUR = f"""
WITH {TRIPS_CTES}
SELECT zone_id, count(*) AS pickups
FROM pickups WHERE fleet = 'yellow' AND hour(time) = 10 AND zone_id IS NOT NULL GROUP BY ALL"""
