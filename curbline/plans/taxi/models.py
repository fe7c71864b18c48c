"""Models trained on trip data: taxi stand clustering, trip duration regression and weekly demand forecasting."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from curbline.operators.aggregates import count_by
from curbline.operators.clustering import k_means
from curbline.operators.forecast import forecast_week
from curbline.operators.regression import fit_predict_with_effects
from curbline.plans.taxi.demand import locate_pickups
from curbline.plans.taxi.flows import MAX_TRIP_SECONDS
from curbline.plans.taxi.trips import (
    read_trips_with_metrics,
    read_trips,
    filter_valid_pickup_times,
)
from curbline.sources.sinks import write_table
from curbline.sources.tables import read_table
from curbline.workspace import checkpoint, new_scratch_path

_MIN_TRIP_SECONDS = 60
# Approximate time overhead of starting and stopping, expressed as an equivalent driving distance.
_TRIP_OVERHEAD_FEET = 1200


def pickup_cluster_centers(
    spark: SparkSession, data_dir: str, k: int = 20
) -> DataFrame:
    """Cluster pickups with k-means to site ``k`` taxi stands, returning each centroid in feet and its pickup count."""
    pickups = locate_pickups(spark, data_dir, read_trips(spark, data_dir))
    return k_means(
        pickups.selectExpr("pickup_x AS x", "pickup_y AS y"), k
    ).withColumnRenamed("points", "pickups")


def trip_duration_model(
    spark: SparkSession, data_dir: str, train_before: date = date(2015, 4, 13)
) -> DataFrame:
    """Train on trips before ``train_before`` and return predicted and actual durations for the remaining trips.

    Log duration is modeled as linear in log distance, with additive effects for hour of day, pickup zone and
    drop-off zone.
    """
    trips = read_trips_with_metrics(
        spark, data_dir, _MIN_TRIP_SECONDS, MAX_TRIP_SECONDS
    ).selectExpr(
        "fleet",
        "trip_id",
        "seconds",
        "pickup_zone",
        "dropoff_zone",
        "hour(pickup_time) AS pickup_hour",
        f"ln(feet + {_TRIP_OVERHEAD_FEET}) AS log_feet",
        f"date(pickup_time) < DATE '{train_before}' AS training",
    )
    trips = write_table(trips, new_scratch_path(spark, "trip-features"))
    predictions = fit_predict_with_effects(
        trips.filter("training").selectExpr("*", "ln(seconds) AS log_seconds"),
        trips.filter("NOT training"),
        x="log_feet",
        y="log_seconds",
        factors=["pickup_hour", "pickup_zone", "dropoff_zone"],
    )
    clipped_seconds_expr = f"nvl2(predicted, greatest({_MIN_TRIP_SECONDS}, least(exp(predicted), {MAX_TRIP_SECONDS})), NULL)"
    return predictions.selectExpr(
        "fleet", "trip_id", "seconds", f"{clipped_seconds_expr} AS predicted_seconds"
    )


def zone_demand_forecast(
    spark: SparkSession,
    data_dir: str,
    first_day: date = date(2015, 4, 20),
    half_life_weeks: float = 13.0,
) -> DataFrame:
    """Forecast daily pickups per zone for the week starting ``first_day`` from all prior data, and include actuals."""
    trips = filter_valid_pickup_times(read_trips(spark, data_dir)).selectExpr(
        "*", f"datediff(pickup_time, '{first_day}') AS day"
    )
    pickups = locate_pickups(spark, data_dir, trips.filter("day < 7"))
    daily_counts = checkpoint(count_by(pickups, ["zone_id", "day"]))
    return (
        read_table(spark, data_dir, "zones")
        .selectExpr("zone_id", "explode(sequence(0, 6)) AS day")
        .join(
            forecast_week(daily_counts, "zone_id", half_life_weeks),
            ["zone_id", "day"],
            "left",
        )
        .join(daily_counts, ["zone_id", "day"], "left")
        .selectExpr(
            "zone_id",
            f"date_add(DATE '{first_day}', day) AS pickup_date",
            "coalesce(n, 0) AS actual",
            "coalesce(forecast, 0) AS forecast",
        )
    )
