"""Schemas and readers for a data folder's tables, each stored as ``<name>.parquet`` (a single file or a folder)."""

from pyspark.sql import DataFrame, SparkSession

from curbline.sources.folders import read_parquet_layout

SCHEMAS = {
    "violations": """
        summons_number bigint, plate_id string, issue_date string, violation_code int, county string,
        house_number string, street_name string, loaded_at timestamp_ntz""",
    "centerlines": """
        physicalid bigint, l_low_hn string, l_high_hn string, r_low_hn string, r_high_hn string,
        st_label string, full_stree string, borocode int, the_geom string""",
    "county_aliases": "spelling string, borocode int",
    "complaints": """
        complaint_id bigint, date_received string, product string, sub_product string, issue string,
        sub_issue string, narrative string, public_response string, company string, outcome string,
        loaded_at timestamp_ntz""",
    "yellow_trips": """
        trip_id bigint, vendor string, pickup_datetime string, dropoff_datetime string, passenger_count int,
        trip_distance double, pickup_lon double, pickup_lat double, rate_code int, store_and_fwd string,
        dropoff_lon double, dropoff_lat double, fare_amount double""",
    "green_trips": """
        trip_id bigint, pickup_datetime string, dropoff_datetime string,
        pickup_lat double, pickup_lon double, dropoff_lat double, dropoff_lon double""",
    "zones": "zone_id bigint, borough string, neighborhood string, geojson string",
    "zone_files": "layer string, file_text string",
    "book_lines": "line_id bigint, book_id bigint, line_text string",
    "csv_lines": "file_name string, feed string, line_no bigint, line_text string",
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
}

_MIN_BYTES_PER_TASK = 256 << 10
_MIN_SPLIT_BYTES = 4 << 20
_MIN_REPARTITION_SPEEDUP = 3
_MAX_FOOTERS_READ = 16
_MAX_BROADCAST_TABLE_BYTES = 2 << 20


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table in ``data_dir``."""
    return f"{data_dir}/{name}.parquet"


def read_table(
    spark: SparkSession, data_dir: str, name: str, spread: bool = False
) -> DataFrame:
    """Read a table with its declared schema.

    Set ``spread`` before expensive per-row work. The table is then repartitioned if it is large enough for several
    tasks but has so few row groups that most cores would be idle. Tiny and large tables are not repartitioned.
    """
    df = spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))
    if not spread:
        return df
    num_cores = spark.sparkContext.defaultParallelism
    layout = read_parquet_layout(
        df, max_files=min(num_cores // _MIN_REPARTITION_SPEEDUP, _MAX_FOOTERS_READ)
    )
    target_partitions = min(
        num_cores, sum(size for size, _ in layout) // _MIN_BYTES_PER_TASK
    )
    scan_tasks = sum(
        min(row_groups, 1 + size // _MIN_SPLIT_BYTES) for size, row_groups in layout
    )
    return (
        df.repartition(target_partitions)
        if 0 < scan_tasks * _MIN_REPARTITION_SPEEDUP <= target_partitions
        else df
    )


def read_dimension(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a dimension table, adding a broadcast hint if its files are small enough.

    These tables have few join keys, so a shuffle join would be badly skewed when automatic broadcasting is disabled.
    """
    df = read_table(spark, data_dir, name)
    total_bytes = sum(size for size, _ in read_parquet_layout(df, _MAX_FOOTERS_READ))
    return df.hint("broadcast") if 0 < total_bytes <= _MAX_BROADCAST_TABLE_BYTES else df


def stream_table(
    spark: SparkSession, data_dir: str, name: str, batch_bytes: int = 256 << 30
) -> DataFrame:
    """Stream a table's existing and new files, reading about ``batch_bytes`` per micro-batch."""
    # The file source treats a plain path as a folder, whereas a glob pattern can also match a single file.
    pattern = f"{data_dir}/{{{name}.parquet}}"
    return (
        spark.readStream.schema(SCHEMAS[name])
        .option("maxBytesPerTrigger", batch_bytes)
        .parquet(pattern)
    )
