"""Ingest each feed's raw CSV lines into a table. Every row retains its source file name and line number."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from curbline.functions.csv import unquote_field
from curbline.functions.dates import parse_timestamp_ntz
from curbline.functions.geometry import MAX_LATITUDE, MAX_LONGITUDE
from curbline.functions.numbers import decimal_number, whole_number
from curbline.operators.cleaning import is_complete, add_year_from_mixed_dates
from curbline.operators.records import (
    extract_data_lines,
    extract_fields_by_position,
    assemble_multiline_records,
    parse_records_by_header,
)
from curbline.plans.parking.tickets import REQUIRED_COLUMNS
from curbline.plans.taxi.trips import COORDINATE_COLUMNS
from curbline.sources.layouts import (
    CENTERLINE_HEADERS,
    COMPLAINT_FIELDS,
    TRIP_FIELDS,
    VIOLATION_HEADERS,
)
from curbline.sources.sinks import write_table, write_with_quarantine
from curbline.sources.tables import read_table
from curbline.workspace import new_scratch_path


def read_feeds(spark: SparkSession, data_dir: str, *feeds: str) -> DataFrame:
    """Read the raw CSV lines of the given feeds."""
    return read_table(spark, data_dir, "csv_lines").filter(col("feed").isin(*feeds))


def violation_files_ingest(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load the ticket files into a table at ``output`` and return it. Columns are matched by header name."""
    records = parse_records_by_header(
        read_feeds(spark, data_dir, "violations"), VIOLATION_HEADERS
    )
    tickets = records.withColumns(
        {
            "summons_number": whole_number("summons_number", "bigint"),
            "complete": is_complete(records, REQUIRED_COLUMNS),
        }
    )
    return write_table(tickets, output or new_scratch_path(spark, "violations"))


def centerline_files_ingest(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load the centerline files into a table at ``output`` and return it.

    Invalid numeric values become null without affecting the rest of the row.
    """
    records = parse_records_by_header(
        read_feeds(spark, data_dir, "centerlines"), CENTERLINE_HEADERS, ignore_case=True
    )
    segments = records.withColumns(
        {
            "physicalid": whole_number("physicalid", "bigint"),
            "borocode": whole_number("borocode"),
        }
    )
    return write_table(segments, output or new_scratch_path(spark, "centerlines"))


def complaint_files_ingest(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load the multiline complaint records into a table under ``output``, quarantining invalid ones.

    Returns all records with their ``status``: ``ok``, ``short`` (truncated before the company field) or ``bad_date``.
    """
    records = assemble_multiline_records(read_feeds(spark, data_dir, "complaints"))
    raw_complaints = extract_fields_by_position(
        records,
        "record",
        {position: name for name, position in COMPLAINT_FIELDS.items()},
    )
    complaints = add_year_from_mixed_dates(raw_complaints, "date_received").selectExpr(
        "file_name",
        "line_no",
        "CASE WHEN company IS NULL THEN 'short' WHEN year IS NULL THEN 'bad_date' ELSE 'ok' END AS status",
        "nvl2(company, year, NULL) AS year",
        "product",
        "narrative",
        "company",
        "record",
    )
    return write_with_quarantine(
        complaints,
        "status = 'ok'",
        output or new_scratch_path(spark, "complaints"),
        ["record"],
    )


def trip_files_ingest(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load both fleets' trip files into one table under ``output``, quarantining rows with invalid values.

    Returns all rows, with null for each invalid timestamp or coordinate.
    """
    field_names = ["pickup_datetime", *COORDINATE_COLUMNS]
    lines = extract_data_lines(read_feeds(spark, data_dir, *TRIP_FIELDS)).selectExpr(
        "*", *map(_trip_field_sql, field_names)
    )
    raw_trips = lines.withColumns({name: unquote_field(name) for name in field_names})
    parsed_columns = {"pickup_time": parse_timestamp_ntz("pickup_datetime")} | {
        name: _parse_coordinate(name) for name in COORDINATE_COLUMNS
    }
    trips = raw_trips.withColumns(parsed_columns).selectExpr(
        "file_name", "line_no", "feed AS fleet", *parsed_columns, "line_text"
    )
    valid_condition = " AND ".join(f"{name} IS NOT NULL" for name in parsed_columns)
    return write_with_quarantine(
        trips,
        valid_condition,
        output or new_scratch_path(spark, "trips"),
        evidence=["line_text"],
    )


def _trip_field_sql(name: str) -> str:
    when_clauses = " ".join(
        f"WHEN '{fleet}' THEN {layout[name]}" for fleet, layout in TRIP_FIELDS.items()
    )
    return f"get(fields, CASE feed {when_clauses} END) AS {name}"


def _parse_coordinate(name: str) -> Column:
    degrees = decimal_number(name)
    return when(
        F.abs(degrees) <= (MAX_LONGITUDE if name.endswith("lon") else MAX_LATITUDE),
        degrees,
    )
