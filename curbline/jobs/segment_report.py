"""Yearly parking ticket counts and trends per street segment."""

from pyspark.sql import DataFrame, SparkSession

from curbline.operators.cleaning import drop_incomplete, fold_case, select_and_rename
from curbline.operators.ranking import sort_by
from curbline.plans.parking import trends
from curbline.plans.parking.streets import (
    LEFT_RANGE_COLUMNS,
    NAME_COLUMNS,
    RIGHT_RANGE_COLUMNS,
    read_centerlines,
)
from curbline.plans.parking.tickets import REQUIRED_COLUMNS
from curbline.sources.files import read_csv
from curbline.sources.folders import require_paths_absent
from curbline.sources.layouts import VIOLATION_HEADERS
from curbline.sources.sinks import write_csv
from curbline.sources.tables import SCHEMAS, read_dimension, read_table
from curbline.workspace import new_scratch_path, prepare_lookup_table

_TICKET_COLUMNS = {
    header: name
    for header, name in VIOLATION_HEADERS.items()
    if name in REQUIRED_COLUMNS
}
_TICKET_SCHEMA = ", ".join(f"`{header}` string" for header in _TICKET_COLUMNS)
_CENTERLINE_SCHEMA = "physicalid bigint, borocode int, " + ", ".join(
    f"{c} string" for c in (*LEFT_RANGE_COLUMNS, *RIGHT_RANGE_COLUMNS, *NAME_COLUMNS)
)
_LEGACY_OPTIONS = {"strip_letters": False, "dedupe": "count_vector"}


def run(
    spark: SparkSession,
    violations: str,
    centerlines: str,
    output: str,
    legacy: bool = False,
    aliases: str | None = None,
) -> None:
    """Read ticket and street centerline CSV files, and write the report to the new directory ``output``.

    Tickets missing a date, county, house number or street are dropped, as are segments without an ID. ``aliases`` is
    an optional CSV file that maps each county ``spelling`` to its ``borocode``, replacing the built-in mapping.
    """
    require_paths_absent(spark, output)
    tickets = select_and_rename(
        read_csv(spark, violations, _TICKET_SCHEMA), _TICKET_COLUMNS
    )
    segments = drop_incomplete(
        read_csv(spark, centerlines, _CENTERLINE_SCHEMA), ["physicalid"]
    )
    options = dict(_LEGACY_OPTIONS) if legacy else {}
    if aliases:
        aliases_df = fold_case(
            read_csv(spark, aliases, SCHEMAS["county_aliases"]), ["spelling"]
        )
        options["aliases"] = prepare_lookup_table(aliases_df.distinct())
    write_report(trends.segment_violation_trends(tickets, segments, **options), output)


def write_report(report: DataFrame, output: str) -> None:
    """Write the report as headerless CSV, sorted by segment ID ascending. Fails if ``output`` exists."""
    write_csv(sort_by(report, ["physicalid"]), output)


def segment_violation_trends(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return yearly ticket counts per street segment for 2015-2019, with their least-squares slope.

    Equivalent to :func:`run` for a directory of tables. Also writes the report if ``output`` is provided.
    """
    require_paths_absent(spark, output)
    report = _build_report_from_tables(spark, data_dir)
    if output:
        write_report(report, output)
    return report


def segment_violation_trends_literal(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the legacy segment report to ``output`` and return it, for reconciliation with historical results.

    House numbers containing letters never match, and a segment's addresses with identical counts are deduplicated.
    """
    output = output or new_scratch_path(spark, "legacy-segment-report")
    report = _build_report_from_tables(spark, data_dir, **_LEGACY_OPTIONS)
    write_report(report, output)
    return spark.read.csv(output, report.schema)


def _build_report_from_tables(
    spark: SparkSession, data_dir: str, **options
) -> DataFrame:
    violations = read_table(spark, data_dir, "violations")
    aliases = read_dimension(spark, data_dir, "county_aliases")
    return trends.segment_violation_trends(
        violations, read_centerlines(spark, data_dir), aliases=aliases, **options
    )
