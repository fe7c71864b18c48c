"""The most frequent drop-off neighborhoods for each pickup borough."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnull

from curbline.operators.cleaning import parse_decimals
from curbline.operators.ranking import sort_by
from curbline.operators.screening import Screen
from curbline.operators.spatial import make_points
from curbline.plans.taxi.flows import get_top_destinations
from curbline.plans.taxi.trips import BOTH_ENDS, COORDINATE_COLUMNS
from curbline.plans.zones.layers import LEGACY_SKIPPED_ZONES, read_zone_layer
from curbline.sources.files import read_csv_positional
from curbline.sources.folders import require_paths_absent
from curbline.sources.geojson import read_zones
from curbline.sources.layouts import TRIP_FIELDS
from curbline.sources.sinks import write_csv
from curbline.sources.tables import read_table
from curbline.workspace import checkpoint


def run(
    spark: SparkSession,
    trips: str,
    zones: str,
    output: str,
    k: int = 3,
    rejects: str | None = None,
    id_property: str | None = None,
    skip_zones: Sequence[int] = (),
) -> dict[str, int]:
    """Read yellow trip CSV files and a GeoJSON zone layer, and write the report to the new directory ``output``.

    Rows with invalid coordinates are rejected, counted in the return value, and written to ``rejects`` if provided.
    Trips that start or end in ``skip_zones`` are excluded.
    """
    require_paths_absent(spark, output, rejects)
    raw_df = read_csv_positional(
        spark, trips, {TRIP_FIELDS["yellow"][name]: name for name in COORDINATE_COLUMNS}
    )
    validation = _validate_trips(
        parse_decimals(raw_df.selectExpr("*", "struct(*) AS raw"), COORDINATE_COLUMNS)
    )
    zones_df = read_zones(spark, zones, id_property=id_property)
    write_report(
        get_top_destinations(
            validation.accepted, zones_df, k, cell_feet=None, skip_zones=skip_zones
        ),
        output,
    )
    return validation.report(rejects)


def write_report(report: DataFrame, output: str) -> None:
    """Write the report as headerless CSV, sorted by borough ascending. Fails if ``output`` exists."""
    write_csv(sort_by(report, ["borough"]), output)


def top_destinations_by_borough(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    rejects: str | None = None,
) -> DataFrame:
    """Return the top three yellow taxi drop-off neighborhoods per pickup borough, in wide format.

    Equivalent to :func:`run` for a directory of tables. Logs rejected row counts, and also writes the report if
    ``output`` is provided.
    """
    return _build_report_from_tables(spark, data_dir, output, rejects, skip_zones=())


def top_destinations_literal(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    rejects: str | None = None,
) -> DataFrame:
    """Return the legacy destination report, which drops all trips that start or end in the first zone."""
    return _build_report_from_tables(
        spark, data_dir, output, rejects, skip_zones=LEGACY_SKIPPED_ZONES
    )


def _build_report_from_tables(
    spark: SparkSession,
    data_dir: str,
    output: str | None,
    rejects: str | None,
    skip_zones: Sequence[int],
) -> DataFrame:
    require_paths_absent(spark, output, rejects)
    validation = _validate_trips(read_table(spark, data_dir, "yellow_trips"))
    report = checkpoint(
        get_top_destinations(
            validation.accepted, read_zone_layer(spark, data_dir), skip_zones=skip_zones
        )
    )
    validation.report(rejects)
    if output:
        write_report(report, output)
    return report


def _validate_trips(trips: DataFrame) -> Screen:
    for endpoint in BOTH_ENDS:
        trips = make_points(trips, f"{endpoint}_lon", f"{endpoint}_lat", f"{endpoint}_")
    return Screen(
        trips,
        {
            f"unreadable {endpoint} position": isnull(f"{endpoint}_x")
            for endpoint in BOTH_ENDS
        },
    )
