"""Infer the schema of delivered CSV files from a full scan of their values."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from curbline.functions.csv import unquote_field
from curbline.functions.numbers import DECIMAL
from curbline.operators.records import extract_data_lines, extract_file_headers
from curbline.plans.deliveries.ingest import read_feeds

# Ordered from narrowest to widest: each type accepts all values of the preceding types.
_TYPES = ("int", "bigint", "double", "string")
_NARROWEST_TYPE_SQL = rf"""CASE
    WHEN value = '' THEN NULL
    WHEN NOT value RLIKE r'^{DECIMAL}\z' THEN 3
    WHEN NOT value RLIKE r'^[+-]?0*[0-9]{{1,19}}\z' THEN 2
    WHEN length(value) < 10 OR cast(value AS decimal(19)) BETWEEN {-(2**31)} AND {2**31 - 1} THEN 0
    WHEN length(value) < 19 OR cast(value AS decimal(19)) BETWEEN {-(2**63)} AND {2**63 - 1} THEN 1
    ELSE 2
END"""


def csv_column_types(
    spark: SparkSession,
    data_dir: str,
    feeds: Sequence[str] = ("violations", "centerlines"),
) -> DataFrame:
    """Infer the narrowest data type for each feed and column, and count its populated and missing values.

    Values are pre-aggregated by file and position, so only the aggregates are joined to the headers.
    """
    lines = read_feeds(spark, data_dir, *feeds)
    position_stats = (
        extract_data_lines(lines)
        .selectExpr("file_name", "posexplode_outer(fields) AS (position, field)")
        .withColumn("value", unquote_field("field"))
        .selectExpr("file_name", "position", f"{_NARROWEST_TYPE_SQL} AS type_no")
        .groupBy("file_name", "position")
        .agg(
            expr("max(type_no) AS type_no"),
            expr("count(type_no) AS filled"),
            expr("count(*) AS present"),
        )
    )
    # Every record has a first field, so max(present) is the file's record count.
    column_stats = (
        extract_file_headers(lines, "feed")
        .selectExpr(
            "feed",
            "file_name",
            "header",
            "posexplode_outer(header) AS (position, column_name)",
        )
        .filter("position = array_position(header, column_name) - 1")
        .join(position_stats, ["file_name", "position"], "left")
        .selectExpr("*", "max(present) OVER (PARTITION BY file_name) AS records")
    )
    return column_stats.groupBy("feed", "column_name").agg(
        expr(f"coalesce(get(array{_TYPES}, max(type_no)), 'string') AS data_type"),
        expr("coalesce(sum(filled), 0) AS filled"),
        expr("coalesce(sum(records), 0) - coalesce(sum(filled), 0) AS missing"),
    )
