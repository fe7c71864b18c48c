"""Green taxi pickups per zone for a given hour of the day."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull

from curbline.operators.cleaning import parse_decimals
from curbline.operators.ranking import sort_by
from curbline.operators.screening import Screen
from curbline.operators.spatial import make_points
from curbline.plans.taxi.demand import count_zone_pickups
from curbline.plans.taxi.trips import PICKUP_END, parse_trip_times
from curbline.plans.zones.layers import EDGE_CELL_FEET, read_zone_layer
from curbline.sources.files import read_csv_positional
from curbline.sources.folders import require_paths_absent
from curbline.sources.geojson import read_zones
from curbline.sources.layouts import TRIP_FIELDS
from curbline.sources.tables import read_table
from curbline.workspace import checkpoint

_POSITION_COLUMNS = ["pickup_lon", "pickup_lat"]


def run(spark: SparkSession, trips: str, zones: str, **options) -> None:
    """Read green trip CSV files and a GeoJSON zone layer, and print one ``zone_id,pickups`` line per zone."""
    for zone_id, pickups in sort_by(
        count_pickups(spark, trips, zones, **options), ["zone_id"]
    ).toLocalIterator():
        print(f"{zone_id},{pickups}")


def count_pickups(
    spark: SparkSession,
    trips: str,
    zones: str,
    hour: int = 10,
    rejects: str | None = None,
    id_property: str | None = None,
    skip_zones: Sequence[int] = (),
) -> DataFrame:
    """Compute the per-zone pickup counts that :func:`run` prints, excluding ``skip_zones``.

    Rows with invalid timestamps or coordinates are rejected, counted in the log, and written to ``rejects`` if set.
    """
    require_paths_absent(spark, rejects)
    columns = {
        TRIP_FIELDS["green"][name]: name
        for name in ["pickup_datetime", *_POSITION_COLUMNS]
    }
    raw_df = read_csv_positional(spark, trips, columns)
    parsed_df = parse_decimals(
        raw_df.selectExpr("*", "struct(*) AS raw"), _POSITION_COLUMNS
    )
    counts = _count_valid_pickups(
        parsed_df,
        read_zones(spark, zones, id_property=id_property),
        hour,
        None,
        rejects,
    )
    return counts.filter(~col("zone_id").isin(*skip_zones))


def zone_pickups_in_hour(
    spark: SparkSession, data_dir: str, hour: int = 10, rejects: str | None = None
) -> DataFrame:
    """Count green taxi pickups per zone for a given hour, across all dates. Zones that share a name are not merged.

    Equivalent to :func:`count_pickups` for a directory of tables.
    """
    require_paths_absent(spark, rejects)
    trips = read_table(spark, data_dir, "green_trips")
    zones = read_zone_layer(spark, data_dir)
    return _count_valid_pickups(trips, zones, hour, EDGE_CELL_FEET, rejects)


def _count_valid_pickups(
    trips: DataFrame,
    zones: DataFrame,
    hour: int,
    cell_feet: float | None,
    rejects: str | None,
) -> DataFrame:
    reject_rules = {
        "unreadable time": isnull("pickup_time"),
        "unreadable position": isnull("x"),
    }
    validation = Screen(
        make_points(parse_trip_times(trips, PICKUP_END), *_POSITION_COLUMNS),
        reject_rules,
    )
    counts = checkpoint(count_zone_pickups(validation.accepted, zones, hour, cell_feet))
    validation.report(rejects)
    return counts
