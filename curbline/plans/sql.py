"""DuckDB SQL fragments shared by queries across subject areas."""

_REPORT_YEARS = range(2015, 2020)

YEAR_COUNTS = ", ".join(
    f"count(*) FILTER (year = {year}) AS count_{year}" for year in _REPORT_YEARS
)
YEAR_SUMS = ", ".join(
    f"sum(count_{year})::BIGINT AS count_{year}" for year in _REPORT_YEARS
)
YEAR_TOTAL = " + ".join(f"count_{year}" for year in _REPORT_YEARS)
YEAR_SLOPE = "(2 * count_2019 + count_2018 - count_2016 - 2 * count_2015) / 10"


def tokenize_sql(text: str) -> str:
    """Return SQL that splits ``text`` on whitespace into a list of tokens."""
    return rf"regexp_extract_all({text}, '[^\t-\r\x1c-\x1f\x85\p{{Z}}]+')"


def parse_digits_sql(text: str, data_type: str) -> str:
    """Return SQL that casts a string of ASCII digits to ``data_type``, yielding NULL on other input or overflow."""
    return f"CASE WHEN regexp_full_match({text}, '[0-9]+') THEN try_cast({text} AS {data_type}) END"


def parse_timestamp_sql(text: str) -> str:
    """Return SQL that parses ``text`` as a timestamp in strict yyyy-MM-dd HH:mm:ss format."""
    timestamp_pattern = r"\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d"
    return f"CASE WHEN regexp_full_match({text}, '{timestamp_pattern}') AND {text} >= '0001' THEN try_cast({text} AS TIMESTAMP) END"


def parse_date_sql(text: str) -> str:
    """Return SQL that parses ``text`` as a date in any supported complaint date format."""
    time_pattern = r"( ([01]?\d|2[0-3]):[0-5]\d(:[0-5]\d)?)?"
    iso_time_pattern = r"T([01]\d|2[0-3]):[0-5]\d:[0-5]\d"
    us_date_pattern = r"^(\d+)/(\d+)/(\d+).*"
    return rf"""try_cast(CASE
        WHEN regexp_matches({text}, '(^|/)0000') THEN NULL
        WHEN regexp_full_match({text}, '\d{{4}}-\d\d-\d\d({time_pattern}|{iso_time_pattern})') THEN left({text}, 10)
        WHEN regexp_full_match({text}, '\d\d?/\d\d?/\d{{4}}{time_pattern}') THEN regexp_replace({text}, '{us_date_pattern}', '\3-\1-\2')
        WHEN regexp_full_match({text}, '\d\d?/\d\d?/\d\d{time_pattern}') THEN regexp_replace({text}, '{us_date_pattern}', '20\3-\1-\2')
    END AS DATE)"""
