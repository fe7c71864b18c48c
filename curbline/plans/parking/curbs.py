"""Spatial joins of street segments to taxi stops and zones."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from curbline.operators.aggregates import sum_by
from curbline.operators.cleaning import fill_missing
from curbline.operators.lines import sum_lengths_by_zone, explode_line_edges
from curbline.operators.nearest import find_nearest_line
from curbline.operators.spatial import project_zones
from curbline.plans.parking.streets import read_centerlines, read_segment_ids
from curbline.plans.taxi.trips import read_trips
from curbline.plans.zones.layers import (
    EDGE_CELL_FEET,
    locate,
    read_zone_index,
    read_zone_layer,
)

_TIE_TOLERANCE_FEET = 0.001
_SLIVER_TOLERANCE_FEET = 0.01
_STOP_COLUMNS = ["pickups", "dropoffs"]


def segment_taxi_stops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count pickups and drop-offs within the city by nearest segment, and compute their mean distance to it.

    Stops are pre-aggregated by coordinates, so a repeated location such as a depot is looked up only once.
    """
    unpivot_sql = (
        "stack(2, pickup_lon, pickup_lat, 1, 0, dropoff_lon, dropoff_lat, 0, 1)"
    )
    trip_endpoints = (
        read_trips(spark, data_dir)
        .selectExpr(unpivot_sql)
        .toDF("end_lon", "end_lat", *_STOP_COLUMNS)
    )
    stops = locate(
        trip_endpoints, read_zone_index(spark, data_dir), ["end"]
    ).selectExpr("end_x AS x", "end_y AS y", *_STOP_COLUMNS)
    matched_stops = find_nearest_line(
        sum_by(stops, ["x", "y"], _STOP_COLUMNS),
        _edges(spark, data_dir),
        "physicalid",
        _TIE_TOLERANCE_FEET,
    )
    matched_stops = matched_stops.selectExpr(
        "*", "distance * (pickups + dropoffs) AS feet"
    )
    totals = sum_by(matched_stops, ["physicalid"], [*_STOP_COLUMNS, "feet"])
    return fill_missing(
        read_segment_ids(spark, data_dir).join(totals, "physicalid", "left"),
        _STOP_COLUMNS,
    ).selectExpr(
        "physicalid",
        *_STOP_COLUMNS,
        "try_divide(feet, pickups + dropoffs) AS mean_feet"
    )


def segment_zone_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each segment's length in feet and share of its total length per zone, including any part outside all zones.

    The shares can be used as weights to allocate segment metrics to zones.
    """
    zones = project_zones(read_zone_layer(spark, data_dir))
    return (
        sum_lengths_by_zone(
            _edges(spark, data_dir), zones, ["physicalid"], EDGE_CELL_FEET
        )
        .withColumnRenamed("length", "feet")
        .selectExpr(
            "*", "try_divide(feet, sum(feet) OVER (PARTITION BY physicalid)) AS share"
        )
        .filter(col("feet") >= _SLIVER_TOLERANCE_FEET)
    )


def _edges(spark: SparkSession, data_dir: str) -> DataFrame:
    return explode_line_edges(
        read_centerlines(spark, data_dir).select("physicalid", "the_geom").distinct(),
        "the_geom",
    )
