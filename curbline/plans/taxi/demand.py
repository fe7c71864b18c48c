"""Taxi pickup demand by location and time."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, collect_list

from curbline.functions import trend
from curbline.operators.aggregates import count_by, get_count_column_names, pivot_counts
from curbline.operators.cleaning import fill_missing, filter_hour
from curbline.operators.components import with_components
from curbline.operators.spatial import cell_key_sql
from curbline.plans.taxi.trips import (
    BOTH_ENDS,
    FLEETS,
    PICKUP_END,
    read_trips,
    filter_valid_pickup_times,
    parse_trip_times,
)
from curbline.plans.zones.layers import (
    EDGE_CELL_FEET,
    locate,
    read_other_layers,
    read_zone_index,
    build_zone_index,
)
from curbline.sources.tables import read_table
from curbline.workspace import checkpoint_with_total


def count_zone_pickups(
    trips: DataFrame,
    zones: DataFrame,
    hour: int = 10,
    cell_feet: float | None = EDGE_CELL_FEET,
) -> DataFrame:
    """Count pickups per zone for the given hour of day. Zones with no pickups are omitted."""
    pickups = locate(
        filter_hour(trips, "pickup_datetime", hour),
        build_zone_index(zones, cell_feet),
        PICKUP_END,
    )
    return count_by(pickups, ["pickup_zone"]).toDF("zone_id", "pickups")


def locate_pickups(spark: SparkSession, data_dir: str, trips: DataFrame) -> DataFrame:
    """Spatially join pickups to neighborhood zones, adding ``zone_id`` and dropping unmatched trips."""
    return locate(
        trips, read_zone_index(spark, data_dir), PICKUP_END
    ).withColumnRenamed("pickup_zone", "zone_id")


def zone_hour_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each fleet's pickups per zone and hour of day, including zero counts, and add the green fleet's share."""
    pickups = locate_pickups(
        spark, data_dir, filter_valid_pickup_times(read_trips(spark, data_dir))
    )
    keys = ["zone_id", "pickup_hour"]
    counts = pivot_counts(
        pickups.selectExpr("*", "hour(pickup_time) AS pickup_hour"),
        keys,
        "fleet",
        FLEETS,
    )
    return (
        read_table(spark, data_dir, "zones")
        .selectExpr("zone_id", "explode(sequence(0, 23)) AS pickup_hour")
        .join(counts.toDF(*keys, *FLEETS), keys, "left")
        .transform(fill_missing, FLEETS)
        .selectExpr("*", "try_divide(green, yellow + green) AS green_share")
    )


def zone_daily_net_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute drop-offs minus pickups per zone and day. Each event is counted independently in its own zone and day."""
    stack_args = ", ".join(
        f"'{endpoint}', {endpoint}_datetime, {endpoint}_lon, {endpoint}_lat"
        for endpoint in BOTH_ENDS
    )
    events = read_trips(spark, data_dir).selectExpr(
        f"stack(2, {stack_args}) AS (kind, end_datetime, end_lon, end_lat)"
    )
    events_with_date = (
        parse_trip_times(events, ["end"])
        .filter("end_time IS NOT NULL")
        .selectExpr("*", "date(end_time) AS trip_date")
    )
    events_with_zone = locate(
        events_with_date, read_zone_index(spark, data_dir), ["end"]
    )
    return (
        pivot_counts(events_with_zone, ["end_zone", "trip_date"], "kind", BOTH_ENDS)
        .toDF("zone_id", "trip_date", "pickups", "dropoffs")
        .selectExpr("*", "dropoffs - pickups AS net_inflow")
    )


def zone_weekly_pickup_trends(
    spark: SparkSession,
    data_dir: str,
    first_day: date = date(2015, 3, 2),
    num_weeks: int = 8,
) -> DataFrame:
    """Return each zone's weekly pickup counts and least-squares slope over ``num_weeks`` weeks from ``first_day``."""
    trips = filter_valid_pickup_times(read_trips(spark, data_dir))
    trips_with_week = trips.selectExpr(
        "*", f"floor(datediff(pickup_time, DATE '{first_day}') / 7) AS week"
    )
    pickups = locate_pickups(
        spark, data_dir, trips_with_week.filter(f"week >= 0 AND week < {num_weeks}")
    )
    count_columns = get_count_column_names(range(num_weeks))
    return pivot_counts(pickups, ["zone_id"], "week", count_columns).select(
        "zone_id",
        array(*count_columns.values()).alias("weekly"),
        trend.slope(count_columns).alias("slope"),
    )


def zone_layer_crosswalk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a pickup-weighted crosswalk from zones to other layers' features. Unmatched pickups have a null feature."""
    layers = (
        read_table(spark, data_dir, "zone_files").select(collect_list("layer")).scalar()
    )
    pickups = (
        locate_pickups(spark, data_dir, read_trips(spark, data_dir))
        .select("zone_id", "pickup_x", "pickup_y", layers.alias("layers"))
        .selectExpr("* EXCEPT (layers)", "explode(layers) AS layer")
    )
    feature_index = build_zone_index(read_other_layers(spark, data_dir), layer="layer")
    pickups_with_feature = feature_index.locate(
        pickups, {"feature_no": ("pickup_x", "pickup_y")}, how="left"
    )
    counts = count_by(
        pickups_with_feature, ["layer", "zone_id", "feature_no"], "pickups"
    )
    return counts.selectExpr(
        "*", "pickups / sum(pickups) OVER (PARTITION BY layer, zone_id) AS share"
    )


def pickup_hotspots(
    spark: SparkSession,
    data_dir: str,
    cell_feet: int = 500,
    share_denominator: int = 5000,
) -> DataFrame:
    """Cluster dense grid cells that share a side or corner into hotspots, each labeled by its minimum cell.

    A cell is dense if it has at least two pickups and at least ``1 / share_denominator`` of all pickups, which limits
    the number of dense cells to ``share_denominator``.
    """
    pickups = locate_pickups(spark, data_dir, read_trips(spark, data_dir))
    pickup_cells = pickups.selectExpr(
        *(f"int(floor(pickup_{axis} / {cell_feet})) AS cell_{axis}" for axis in "xy")
    )
    cell_counts, total_pickups = checkpoint_with_total(
        count_by(pickup_cells, ["cell_x", "cell_y"], "pickups"), "pickups"
    )
    dense_cells = cell_counts.filter(
        f"pickups >= 2 AND pickups * {share_denominator} >= {total_pickups}"
    ).selectExpr("*", f"{cell_key_sql('cell_x', 'cell_y')} AS cell")
    neighbor_keys = ", ".join(
        cell_key_sql(f"cell_x + {dx}", f"cell_y + {dy}")
        for dx, dy in ((0, 1), (1, -1), (1, 0), (1, 1))
    )
    edges = dense_cells.selectExpr("cell AS a", f"stack(4, {neighbor_keys}) AS b").join(
        dense_cells.selectExpr("cell AS b"), "b"
    )
    hotspot_window = "OVER (PARTITION BY component)"
    return with_components(dense_cells, "cell", edges).selectExpr(
        "cell_x",
        "cell_y",
        "pickups",
        f"min(cell_x) {hotspot_window} AS hotspot_x",
        f"min_by(cell_y, struct(cell_x, cell_y)) {hotspot_window} AS hotspot_y",
        f"sum(pickups) {hotspot_window} AS hotspot_pickups",
    )
