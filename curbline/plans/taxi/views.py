"""Trip views for inspecting individual steps of the zone reports."""

from pyspark.sql import DataFrame, SparkSession

from curbline.operators.aggregates import count_by
from curbline.operators.cleaning import filter_hour
from curbline.operators.containment import (
    attach_zone_attributes,
    origin_destination_join,
    point_in_polygon_join,
)
from curbline.operators.spatial import (
    bbox_join,
    make_points,
    project_points,
    project_zones,
)
from curbline.plans.taxi.demand import locate_pickups, count_zone_pickups
from curbline.plans.taxi.flows import get_top_destinations
from curbline.plans.taxi.trips import BOTH_ENDS, read_trips
from curbline.plans.zones.layers import (
    BOX_CELL_FEET,
    EDGE_CELL_FEET,
    project_to_feet,
    read_zone_layer,
)
from curbline.sources.tables import read_table

_FEET_PER_MILE = 5280


def green_trips_in_hour(
    spark: SparkSession, data_dir: str, hour: int = 10
) -> DataFrame:
    """Return green trips that start in the given hour of the day."""
    trips = read_table(spark, data_dir, "green_trips").select(
        "trip_id", "pickup_datetime"
    )
    return filter_hour(trips, "pickup_datetime", hour)


def dropoff_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return drop-off points in degrees. Missing or out-of-range coordinates become null."""
    return make_points(
        read_trips(spark, data_dir), "dropoff_lon", "dropoff_lat"
    ).select("fleet", "trip_id", "x", "y")


def dropoffs_per_square_mile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count drop-offs per one-mile state plane grid cell, regardless of zone."""
    points = project_points(dropoff_points(spark, data_dir).filter("x IS NOT NULL"))
    cells = points.selectExpr(
        *(f"floor({axis} / {_FEET_PER_MILE}) AS mile_{axis}" for axis in "xy")
    )
    return count_by(cells, cells.columns, "dropoffs")


def dropoffs_per_zone_box(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count drop-offs in each zone's bounding box, a cheap upper bound on the zone's exact count."""
    points = project_points(dropoff_points(spark, data_dir))
    candidates = bbox_join(
        points, _read_projected_zones(spark, data_dir), cell_size=BOX_CELL_FEET
    )
    return count_by(candidates, ["zone_id"], "dropoffs")


def dropoff_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each trip's drop-off zone, excluding unmatched trips."""
    points = project_points(dropoff_points(spark, data_dir))
    return point_in_polygon_join(
        points, _read_projected_zones(spark, data_dir), cell_size=EDGE_CELL_FEET
    ).drop("x", "y")


def named_zone_pickups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count pickups per zone and add the zone's borough and neighborhood."""
    counts = count_by(
        locate_pickups(spark, data_dir, read_trips(spark, data_dir)),
        ["zone_id"],
        "pickups",
    )
    return attach_zone_attributes(
        counts,
        read_table(spark, data_dir, "zones"),
        "zone_id",
        ["borough", "neighborhood"],
    )


def green_trip_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the origin and destination zones of green trips that have both."""
    trips = project_to_feet(read_table(spark, data_dir, "green_trips"), BOTH_ENDS)
    origin_cols, destination_cols = ((f"{end}_x", f"{end}_y") for end in BOTH_ENDS)
    matched = origin_destination_join(
        trips,
        _read_projected_zones(spark, data_dir),
        origin_cols,
        destination_cols,
        EDGE_CELL_FEET,
    )
    return matched.select("trip_id", "origin_zone", "destination_zone")


def green_top_destinations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the green fleet's top destinations, for comparison with the yellow fleet report."""
    return get_top_destinations(
        read_table(spark, data_dir, "green_trips"), read_zone_layer(spark, data_dir)
    )


def yellow_pickups_in_hour(
    spark: SparkSession, data_dir: str, hour: int = 10
) -> DataFrame:
    """Count yellow pickups per zone in the given hour, for comparison with the green fleet report."""
    return count_zone_pickups(
        read_table(spark, data_dir, "yellow_trips"),
        read_zone_layer(spark, data_dir),
        hour,
    )


def _read_projected_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    return project_zones(read_zone_layer(spark, data_dir))
