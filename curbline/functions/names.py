"""Quoting and escaping for SQL identifiers and literals."""


def quoted(name: str) -> str:
    """Quote a column name that may contain spaces, dots or backticks."""
    return "`" + name.replace("`", "``") + "`"


def literal(value: int | str) -> str:
    """Format an integer or string as a SQL literal, escaping quotes and backslashes."""
    return (
        "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
        if isinstance(value, str)
        else str(value)
    )
