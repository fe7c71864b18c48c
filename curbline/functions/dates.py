"""Date and timestamp parsing for known formats."""

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import expr

from curbline.functions.names import literal, quoted

# Month comes before day. Two-digit years map to 2000-2099.
DATE_FORMATS = (
    "yyyy-MM-dd[ H:mm[:ss]]",
    "M/d/yyyy[ H:mm[:ss]]",
    "M/d/yy[ H:mm[:ss]]",
    "yyyy-MM-dd'T'HH:mm:ss",
)
TIMESTAMP_NTZ_FORMAT = "yyyy-MM-dd HH:mm:ss"

_FORMAT_TOKEN = re.compile(r"'[^']*'|([A-Za-z])\1*|.")
_ANY_FIELD_PATTERN = ".+"
_TOKEN_PATTERNS = {
    "yyyy": r"(?!0000)\d\d\d\d",
    **dict.fromkeys(("yy", "MM", "dd"), r"\d\d"),
    **dict.fromkeys(("M", "d"), r"\d\d?"),
    "HH": r"(?:[01]\d|2[0-3])",
    "H": r"(?:[01]?\d|2[0-3])",
    **dict.fromkeys(("mm", "ss"), r"[0-5]\d"),
    "[": "(?:",
    "]": ")?",
}


def parse_date(col_name: str, formats: Sequence[str] = DATE_FORMATS) -> Column:
    """Parse a date using the Spark datetime patterns in ``formats``. Returns null for an invalid date or time."""
    return expr(
        f"coalesce({', '.join(_guarded_parse_date_sql(quoted(col_name), fmt) for fmt in formats)})"
    )


def parse_timestamp_ntz(col_name: str) -> Column:
    """Parse a ``yyyy-MM-dd HH:mm:ss`` string as a timestamp without time zone, or return null if invalid."""
    col_name = quoted(col_name)
    return expr(
        f"if({col_name} RLIKE {literal(_shape(TIMESTAMP_NTZ_FORMAT))}, try_cast({col_name} AS timestamp_ntz), NULL)"
    )


def parse_year_suffix(col_name: str) -> Column:
    """Parse the last four characters as an integer, ignoring the rest. Returns null unless all are ASCII digits."""
    suffix = f"substr({quoted(col_name)}, -4)"
    return expr(rf"if({suffix} RLIKE r'^\d\d\d\d', try_cast({suffix} AS int), NULL)")


def _guarded_parse_date_sql(col_sql: str, fmt: str) -> str:
    regex = _shape(fmt)
    # If the regex validates everything after an ISO date, a cast is enough and is much faster than a formatter.
    is_iso = fmt.startswith("yyyy-MM-dd") and _ANY_FIELD_PATTERN not in regex
    parsed = (
        f"try_cast(substr({col_sql}, 1, 10) AS date)"
        if is_iso
        else f"try_to_date({col_sql}, {literal(fmt)})"
    )
    return f"if({col_sql} RLIKE {literal(regex)}, {parsed}, NULL)"


def _shape(fmt: str) -> str:
    """Build a regex that matches the exact layout of a datetime format.

    On its own, Spark's parser accepts signs and extra digits, and incurs an exception for every row in another format.
    """
    parts = []
    for match in _FORMAT_TOKEN.finditer(fmt):
        token, is_field = match.group(0, 1)
        parts.append(
            _TOKEN_PATTERNS.get(token)
            or (_ANY_FIELD_PATTERN if is_field else re.escape(token.strip("'") or "'"))
        )
    return rf"^{''.join(parts)}\z"
