"""Trip-level transformations: timestamp parsing, coordinate projection and zone lookup."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from curbline.functions.dates import parse_timestamp_ntz
from curbline.operators.cleaning import with_computed
from curbline.operators.containment import attach_zone_attributes
from curbline.operators.spatial import bbox_join, project_zones
from curbline.plans.zones.layers import (
    BOX_CELL_FEET,
    project_to_feet,
    locate,
    read_zone_index,
    read_zone_layer,
)
from curbline.sources.sinks import write_table
from curbline.sources.tables import read_dimension, read_table
from curbline.workspace import new_scratch_path

FLEETS = ("yellow", "green")
PICKUP_END = ["pickup"]
BOTH_ENDS = ["pickup", "dropoff"]
COORDINATE_COLUMNS = ["pickup_lon", "pickup_lat", "dropoff_lon", "dropoff_lat"]
TRIP_COLUMNS = ["trip_id", "pickup_datetime", "dropoff_datetime", *COORDINATE_COLUMNS]

DISTANCE_FEET_SQL = "hypot(dropoff_x - pickup_x, dropoff_y - pickup_y)"
DURATION_SECONDS_SQL = "bigint(cast(dropoff_time - pickup_time AS INTERVAL SECOND))"


def read_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the yellow and green trips on their shared columns, adding a ``fleet`` column."""
    yellow, green = (
        read_table(spark, data_dir, f"{fleet}_trips").selectExpr(
            f"'{fleet}' AS fleet", *TRIP_COLUMNS
        )
        for fleet in FLEETS
    )
    return yellow.union(green)


def parse_trip_times(trips: DataFrame, ends: Sequence[str]) -> DataFrame:
    """Add a timestamp without time zone for each trip end, e.g. ``pickup_time``. Unparseable values become null."""
    return with_computed(
        trips, {f"{end}_time": parse_timestamp_ntz(f"{end}_datetime") for end in ends}
    )


def filter_valid_pickup_times(trips: DataFrame) -> DataFrame:
    """Add ``pickup_time`` and drop trips where it cannot be parsed."""
    return parse_trip_times(trips, PICKUP_END).filter("pickup_time IS NOT NULL")


def read_trips_with_metrics(
    spark: SparkSession, data_dir: str, min_seconds: int, max_seconds: int
) -> DataFrame:
    """Read trips that start and end in a zone, adding duration (``seconds``) and straight-line distance (``feet``).

    Only trips lasting from ``min_seconds`` to ``max_seconds``, inclusive, are returned.
    """
    trips = parse_trip_times(read_trips(spark, data_dir), BOTH_ENDS).selectExpr(
        "*", f"{DURATION_SECONDS_SQL} AS seconds"
    )
    valid_trips = trips.filter(f"seconds >= {min_seconds} AND seconds <= {max_seconds}")
    return locate(valid_trips, read_zone_index(spark, data_dir), BOTH_ENDS).selectExpr(
        "*", f"{DISTANCE_FEET_SQL} AS feet"
    )


def with_zone_names(df: DataFrame, zones: DataFrame) -> DataFrame:
    """Add the ``borough`` of ``pickup_zone`` and the ``neighborhood`` of ``dropoff_zone``."""
    with_borough = attach_zone_attributes(df, zones, "pickup_zone", ["borough"])
    return attach_zone_attributes(with_borough, zones, "dropoff_zone", ["neighborhood"])


def pickup_points_projected(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project pickups to state plane feet. Missing or out-of-range coordinates become null."""
    return project_to_feet(read_trips(spark, data_dir), PICKUP_END).selectExpr(
        "fleet", "trip_id", "pickup_x AS x", "pickup_y AS y"
    )


def pickup_box_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each green trip to every zone whose bounding box contains its pickup."""
    pickups = project_to_feet(read_table(spark, data_dir, "green_trips"), PICKUP_END)
    zones = project_zones(read_zone_layer(spark, data_dir))
    return bbox_join(pickups, zones, "pickup_x", "pickup_y", BOX_CELL_FEET).select(
        "trip_id", "zone_id"
    )


def pickups_with_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every trip with its pickup zone, borough and neighborhood, or nulls if no zone matches."""
    trips = locate(
        read_trips(spark, data_dir),
        read_zone_index(spark, data_dir),
        PICKUP_END,
        how="left",
    )
    pickups = trips.selectExpr("fleet", "trip_id", "pickup_zone AS zone_id")
    zones = read_dimension(spark, data_dir, "zones")
    return attach_zone_attributes(
        pickups, zones, "zone_id", ["borough", "neighborhood"]
    )


def trips_with_both_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return yellow trips that start and end in a zone, with both zones and the straight-line trip distance."""
    trips = locate(
        read_table(spark, data_dir, "yellow_trips"),
        read_zone_index(spark, data_dir),
        BOTH_ENDS,
    )
    return with_zone_names(trips, read_dimension(spark, data_dir, "zones")).selectExpr(
        "trip_id",
        "pickup_zone",
        "dropoff_zone",
        "borough",
        "neighborhood",
        f"{DISTANCE_FEET_SQL} AS feet",
    )


def trip_quarantine(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write invalid or unmatched trips to ``output`` with their raw values; return their keys and rejection reasons."""
    reason_sql = """CASE
        WHEN pickup_time IS NULL THEN 'bad_time'
        WHEN pickup_x IS NULL THEN 'bad_pickup'
        WHEN dropoff_x IS NULL THEN 'bad_dropoff'
        WHEN pickup_zone IS NULL THEN 'pickup_outside'
        WHEN dropoff_zone IS NULL THEN 'dropoff_outside'
    END"""
    trips = locate(
        parse_trip_times(read_trips(spark, data_dir), PICKUP_END),
        read_zone_index(spark, data_dir),
        BOTH_ENDS,
        "left",
    )
    rejected = trips.selectExpr(
        "fleet", *TRIP_COLUMNS, f"{reason_sql} AS reason"
    ).filter("reason IS NOT NULL")
    return write_table(
        rejected, output or new_scratch_path(spark, "trip-quarantine")
    ).select("fleet", "trip_id", "reason")
