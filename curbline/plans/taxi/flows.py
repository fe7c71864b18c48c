"""Taxi trip flows: origin-destination counts, rankings and travel times."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from curbline.operators.aggregates import count_by, sum_by
from curbline.operators.containment import ZoneIndex, attach_zone_attributes
from curbline.operators.ranking import top_k_per_group, pivot_ranked
from curbline.plans.taxi.trips import (
    BOTH_ENDS,
    DISTANCE_FEET_SQL,
    read_trips_with_metrics,
    read_trips,
    filter_valid_pickup_times,
    with_zone_names,
)
from curbline.plans.zones.layers import (
    EDGE_CELL_FEET,
    locate,
    read_zone_index,
    read_zone_layer,
    build_zone_index,
)
from curbline.sources.tables import read_dimension, read_table

MAX_TRIP_SECONDS = 3 * 3600


def count_flows(
    trips: DataFrame,
    zones: DataFrame,
    by: Sequence[str] = (),
    index: ZoneIndex | None = None,
    skip_zones: Sequence[int] = (),
) -> DataFrame:
    """Count the ``trips`` between zones by pickup ``borough``, ``by`` and drop-off ``neighborhood``.

    Trips are counted by zone ID and then rolled up by name, so zones that share a name are merged. Pass ``index`` to
    reuse an existing zone index. Trips that start or end in ``skip_zones`` are excluded.
    """
    trips_with_zones = locate(trips, index or build_zone_index(zones), BOTH_ENDS)
    pair_counts = count_by(
        trips_with_zones, [*by, "pickup_zone", "dropoff_zone"], "trips"
    )
    pair_counts = pair_counts.filter(
        ~col("pickup_zone").isin(*skip_zones) & ~col("dropoff_zone").isin(*skip_zones)
    )
    return sum_by(
        with_zone_names(pair_counts, zones), ["borough", *by, "neighborhood"], ["trips"]
    )


def rank_destinations(
    counts: DataFrame, k: int = 3, by: Sequence[str] = ()
) -> DataFrame:
    """Return the top ``k`` destinations per borough from :func:`count_flows`, breaking ties by ascending name."""
    ranked = top_k_per_group(
        counts, ["borough", *by], "trips", "neighborhood", k, rank="place"
    )
    return ranked.select("borough", *by, "place", "neighborhood", "trips")


def get_top_destinations(
    trips: DataFrame,
    zones: DataFrame,
    k: int = 3,
    cell_feet: float | None = EDGE_CELL_FEET,
    skip_zones: Sequence[int] = (),
) -> DataFrame:
    """Return one row per pickup borough with its top ``k`` drop-off neighborhoods and their trip counts."""
    ranked = rank_destinations(
        count_flows(
            trips,
            zones,
            index=build_zone_index(zones, cell_feet),
            skip_zones=skip_zones,
        ),
        k,
    )
    return pivot_ranked(ranked, ["borough"], ["neighborhood", "trips"], "place", k)


def borough_neighborhood_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count all yellow taxi trips by pickup borough and drop-off neighborhood, with shares of the borough total."""
    counts = count_flows(
        read_table(spark, data_dir, "yellow_trips"), read_zone_layer(spark, data_dir)
    )
    return counts.selectExpr(
        "*", "trips / sum(trips) OVER (PARTITION BY borough) AS share"
    )


def top_destinations_by_hour(
    spark: SparkSession, data_dir: str, k: int = 3
) -> DataFrame:
    """Return the top ``k`` drop-off neighborhoods per pickup borough and hour of day, across both fleets."""
    trips = filter_valid_pickup_times(read_trips(spark, data_dir)).selectExpr(
        "*", "hour(pickup_time) AS pickup_hour"
    )
    return rank_destinations(
        count_flows(trips, read_zone_layer(spark, data_dir), ["pickup_hour"]),
        k,
        ["pickup_hour"],
    )


def sampled_flow_counts(
    spark: SparkSession, data_dir: str, downsample_factor: int = 10
) -> DataFrame:
    """Estimate the yellow taxi flow matrix from a sample taken before any spatial processing.

    Sampling uses a hash of the trip ID, so it is deterministic across runs, task retries and row orderings.
    """
    sample = read_table(spark, data_dir, "yellow_trips").filter(
        f"pmod(xxhash64(trip_id), {downsample_factor}) = 0"
    )
    counts = count_flows(sample, read_zone_layer(spark, data_dir))
    return counts.selectExpr(
        "borough",
        "neighborhood",
        "trips AS sampled",
        f"trips * {downsample_factor} AS estimate",
    )


def zone_pair_travel_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the trip count, exact median duration and mean straight-line distance per origin-destination zone pair.

    Spark's median keeps and merges a count per distinct value, so the aggregation state of even the busiest pair is
    bounded by one entry per second up to ``MAX_TRIP_SECONDS``.
    """
    return (
        read_trips_with_metrics(spark, data_dir, 1, MAX_TRIP_SECONDS)
        .groupBy("pickup_zone", "dropoff_zone")
        .agg(
            expr("count(*) AS trips"),
            expr("median(seconds) AS median_seconds"),
            expr("avg(feet) AS mean_feet"),
        )
    )


def approx_trip_distance_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate p50, p90 and p99 straight-line trip distance per fleet and pickup borough, within 0.1% rank error."""
    trips = locate(
        read_trips(spark, data_dir), read_zone_index(spark, data_dir), BOTH_ENDS
    )
    quantiles_expr = f"percentile_approx({DISTANCE_FEET_SQL}, array(0.5D, 0.9D, 0.99D), 1000) AS feet"
    return (
        attach_zone_attributes(
            trips, read_dimension(spark, data_dir, "zones"), "pickup_zone", ["borough"]
        )
        .groupBy("fleet", "borough")
        .agg(expr("count(*) AS trips"), expr(quantiles_expr))
        .selectExpr(
            "fleet",
            "borough",
            "trips",
            "feet[0] AS p50_feet",
            "feet[1] AS p90_feet",
            "feet[2] AS p99_feet",
        )
    )
