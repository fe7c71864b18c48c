"""Functions for parsing CSV records stored in a string column.

Unlike ``from_csv``, these need no fixed field count and distinguish empty fields from missing ones. A quote opens a
quoted field only at the start of the field. Elsewhere, and after the closing quote, it is literal, as in ``a 5" pipe``.
"""

from pyspark.sql import Column
from pyspark.sql.functions import col, concat, expr, lit, when

from curbline.functions.names import quoted

_QUOTED_CONTENT_PATTERN = r'(?:[^"]++|"")*+'
_FIELD_PATTERN = rf',((?:"{_QUOTED_CONTENT_PATTERN})?+[^,]*+)'
_UNCLOSED_QUOTE_PATTERN = (
    rf'^(?:(?:"{_QUOTED_CONTENT_PATTERN}"|(?!"))[^,]*+,)*+"{_QUOTED_CONTENT_PATTERN}\z'
)
_SPLIT_FIELDS_SQL = f"""if(contains({{0}}, '"'), regexp_extract_all(',' || {{0}}, r'{_FIELD_PATTERN}'), split({{0}}, ','))"""
_STRIP_QUOTES_SQL = "substr({0}, 2, length({0}) - 2)"
_QUOTED_PART, _REST = (
    f"""regexp_extract({{0}}, r'(?s)"({_QUOTED_CONTENT_PATTERN})"?(.*)', {group})"""
    for group in (1, 2)
)
_UNQUOTE_SQL = f"""CASE
    WHEN NOT startswith({{0}}, '"') THEN {{0}}
    WHEN endswith({{0}}, '"') AND NOT contains({_STRIP_QUOTES_SQL}, '"') THEN {_STRIP_QUOTES_SQL}
    ELSE replace({_QUOTED_PART}, '""', '"') || {_REST}
END"""


def ends_within_quotes(line_col: str, starts_within: bool) -> Column:
    """Return whether a line ends inside a quoted field, given whether it starts inside one."""
    line = col(quoted(line_col))
    normalized_line = concat(lit('"'), line) if starts_within else line
    return when(
        line.contains('"'), normalized_line.rlike(_UNCLOSED_QUOTE_PATTERN)
    ).otherwise(starts_within)


def split_raw_fields(record_col: str) -> Column:
    """Split a CSV record on unquoted commas, preserving each field's quotes."""
    return expr(_SPLIT_FIELDS_SQL.format(quoted(record_col)))


def unquote_field(field_col: str) -> Column:
    """Unquote a single raw field. Cheaper than :func:`fields` when only some fields are needed."""
    return expr(_UNQUOTE_SQL.format(quoted(field_col)))


def fields(record_col: str) -> Column:
    """Parse a CSV record into an array of unquoted field values."""
    return expr(
        f"transform({_SPLIT_FIELDS_SQL.format(quoted(record_col))}, field -> {_UNQUOTE_SQL.format('field')})"
    )
