"""DuckDB SQL equivalents of the CSV ingestion plans. DuckDB list indexes are 1-based."""

from curbline.plans.sql import parse_date_sql, parse_digits_sql, parse_timestamp_sql

_DECIMAL_PATTERN = r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?"


def _fields(text: str) -> str:
    raw_fields = f"""regexp_extract_all(',' || {text}, ',("(?:[^"]|"")*"|[^,]*)', 1)"""
    return f"""[if(field LIKE '"%"', replace(field[2:-2], '""', '"'), field) FOR field IN {raw_fields}]"""


def _field_by_name(name: str, header: str = "header") -> str:
    return f"nullif(fields[list_position({header}, '{name}')], '')"


def _field_by_name_ignore_case(name: str) -> str:
    return _field_by_name(name, "[lower(name) FOR name IN header]")


def _coordinate_sql(yellow_index: int, green_index: int, max_degrees: int) -> str:
    text = f"fields[if(feed = 'yellow', {yellow_index + 1}, {green_index + 1})]"
    value = f"try_cast({text} AS DOUBLE)"
    return f"CASE WHEN regexp_full_match({text}, ' *{_DECIMAL_PATTERN} *') AND abs({value}) <= {max_degrees} THEN {value} END"


_RECORDS_CTES = f"""headers AS (
    SELECT feed, file_name, min(line_no) AS header_no, {_fields("arg_min(line_text, line_no)")} AS header
    FROM csv_lines GROUP BY feed, file_name
),
records AS (
    SELECT *, {_fields("line_text")} AS fields
    FROM csv_lines JOIN headers USING (feed, file_name) WHERE line_no > header_no AND line_text != ''
)"""

VIOLATION_FILES_INGEST = f"""
WITH {_RECORDS_CTES}
SELECT file_name, line_no, {parse_digits_sql(_field_by_name("Summons Number"), "BIGINT")} AS summons_number,
       {_field_by_name("Issue Date")} AS issue_date, {_field_by_name("Violation County")} AS county,
       {_field_by_name("House Number")} AS house_number, {_field_by_name("Street Name")} AS street_name,
       (issue_date || county || house_number || street_name) IS NOT NULL AS complete
FROM records WHERE feed = 'violations'"""

_SEGMENT_TEXT_COLUMNS = (
    "l_low_hn",
    "l_high_hn",
    "r_low_hn",
    "r_high_hn",
    "st_label",
    "full_stree",
)
CENTERLINE_FILES_INGEST = f"""
WITH {_RECORDS_CTES}
SELECT file_name, line_no, {parse_digits_sql(_field_by_name_ignore_case("physicalid"), "BIGINT")} AS physicalid,
       {", ".join(f"{_field_by_name_ignore_case(name)} AS {name}" for name in _SEGMENT_TEXT_COLUMNS)},
       {parse_digits_sql(_field_by_name_ignore_case("borocode"), "INT")} AS borocode, {_field_by_name_ignore_case("the_geom")} AS the_geom
FROM records WHERE feed = 'centerlines'"""

TRIP_FILES_INGEST = f"""
WITH {_RECORDS_CTES}
SELECT file_name, line_no, feed AS fleet, {parse_timestamp_sql("fields[if(feed = 'yellow', 2, 1)]")} AS pickup_time,
       {_coordinate_sql(5, 3, 180)} AS pickup_lon, {_coordinate_sql(6, 2, 90)} AS pickup_lat,
       {_coordinate_sql(9, 5, 180)} AS dropoff_lon, {_coordinate_sql(10, 4, 90)} AS dropoff_lat
FROM records WHERE feed IN ('yellow', 'green')"""

COMPLAINT_FILES_INGEST = f"""
WITH quoted AS (
    SELECT *, length(line_text) - length(replace(line_text, '"', '')) AS quotes,
           (sum(quotes) OVER (PARTITION BY file_name ORDER BY line_no) - quotes) % 2 = 0 AS begins
    FROM csv_lines WHERE feed = 'complaints'
),
records AS (
    SELECT file_name, min(line_no) AS line_no, string_agg(line_text, chr(10) ORDER BY line_no) AS record
    FROM (SELECT *, count_if(begins) OVER (PARTITION BY file_name ORDER BY line_no) AS record_no FROM quoted)
    WHERE record_no > 1 GROUP BY file_name, record_no
)
SELECT file_name, line_no,
       CASE WHEN len(fields) < 8 THEN 'short' WHEN received IS NULL THEN 'bad_date' ELSE 'ok' END AS status,
       if(status = 'ok', year(received)::INT, NULL) AS year,
       fields[2] AS product, fields[6] AS narrative, fields[8] AS company
FROM (SELECT *, {parse_date_sql("fields[1]")} AS received
      FROM (SELECT *, {_fields("record")} AS fields FROM records WHERE record != ''))"""

CSV_COLUMN_TYPES = rf"""
WITH {_RECORDS_CTES},
cells AS (
    SELECT feed, column_name, line_no, nullif(fields[list_position(header, column_name)], '') AS text,
           if(regexp_full_match(text, '[+-]?\d+'), try_cast(text AS BIGINT), NULL) AS whole
    FROM (SELECT feed, file_name, unnest(list_distinct(header)) AS column_name FROM headers)
    LEFT JOIN records USING (feed, file_name)
    WHERE feed IN ('violations', 'centerlines')
)
SELECT feed, column_name, CASE
    WHEN count(text) = 0 THEN 'string'
    WHEN count(try_cast(whole AS INT)) = count(text) THEN 'int'
    WHEN count(whole) = count(text) THEN 'bigint'
    WHEN bool_and(regexp_full_match(text, '{_DECIMAL_PATTERN}')) THEN 'double'
    ELSE 'string'
END AS data_type, count(text) AS filled, count(line_no) - count(text) AS missing
FROM cells GROUP BY feed, column_name"""
