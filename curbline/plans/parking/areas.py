"""Aggregate tickets by zone and neighborhood, combining the address join with a point-in-polygon join.

Zones are assigned to street segments rather than tickets, using each segment's first vertex.
"""

from pyspark.sql import DataFrame, SparkSession

from curbline.operators.aggregates import count_by, sum_by, add_trend_slope
from curbline.operators.cleaning import fill_missing
from curbline.operators.containment import ZoneIndex, attach_zone_attributes
from curbline.operators.spatial import extract_line_endpoints
from curbline.plans.parking.streets import read_centerlines, build_street_index
from curbline.plans.parking.tickets import ADDRESS_KEYS, read_tickets
from curbline.plans.parking.trends import count_matches_by_year
from curbline.plans.taxi.trips import read_trips
from curbline.plans.years import IN_REPORT_YEARS, COUNT_COLUMN_BY_YEAR
from curbline.plans.zones.layers import locate, read_zone_index
from curbline.sources.tables import read_dimension, read_table


def neighborhood_violation_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return yearly ticket counts and their trend slope per neighborhood name.

    A ticket counts once in each neighborhood it matches.
    """
    segments = _locate_segments(spark, data_dir, read_zone_index(spark, data_dir))
    neighborhood_segments = attach_zone_attributes(
        segments, read_dimension(spark, data_dir, "zones"), "zone_id", ["neighborhood"]
    )
    tickets = read_tickets(spark, data_dir).filter(IN_REPORT_YEARS)
    return add_trend_slope(
        count_matches_by_year(
            tickets,
            build_street_index(neighborhood_segments, "neighborhood"),
            ["neighborhood"],
        ),
        COUNT_COLUMN_BY_YEAR,
    )


def zone_violations_per_dropoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the parking ticket count, taxi drop-off count and tickets per drop-off for every zone."""
    zone_index = read_zone_index(spark, data_dir)
    street_index = build_street_index(
        _locate_segments(spark, data_dir, zone_index), "zone_id"
    )
    address_counts = count_by(read_tickets(spark, data_dir), ADDRESS_KEYS, "violations")
    violations = sum_by(
        street_index.match(address_counts, "house_number"), ["zone_id"], ["violations"]
    )
    dropoffs = count_by(
        locate(read_trips(spark, data_dir), zone_index, ["dropoff"]), ["dropoff_zone"]
    )
    return (
        read_table(spark, data_dir, "zones")
        .select("zone_id")
        .join(violations, "zone_id", "left")
        .join(dropoffs.toDF("zone_id", "dropoffs"), "zone_id", "left")
        .transform(fill_missing, ["violations", "dropoffs"])
        .selectExpr("*", "try_divide(violations, dropoffs) AS ratio")
    )


def _locate_segments(
    spark: SparkSession, data_dir: str, zone_index: ZoneIndex
) -> DataFrame:
    segments = extract_line_endpoints(read_centerlines(spark, data_dir), "the_geom")
    return locate(segments, zone_index, ["start"]).withColumnRenamed(
        "start_zone", "zone_id"
    )
