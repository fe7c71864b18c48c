"""Row-level selection and cleaning transformations. None of them shuffles the DataFrame being cleaned."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    create_map,
    explode,
    expr,
    lit,
    lower,
    stack,
    try_element_at,
    year,
)
from pyspark.sql.types import StringType

from curbline.functions.addresses import house_number
from curbline.functions.dates import (
    DATE_FORMATS,
    parse_date,
    parse_timestamp_ntz,
    parse_year_suffix,
)
from curbline.functions.names import quoted
from curbline.functions.numbers import decimal_number
from curbline.functions.text import words


def select_and_rename(df: DataFrame, columns: Mapping[str, str]) -> DataFrame:
    """Select and rename columns using ``columns``, a mapping of source names to output names."""
    return df.selectExpr(
        *(f"{quoted(name)} AS {quoted(alias)}" for name, alias in columns.items())
    )


def with_computed(df: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    """Add columns like ``withColumns``, but evaluate each expensive expression only once per row.

    Catalyst inlines a projected expression into every downstream filter on it, including the null checks it infers
    for joins. Wrapping the expressions in a single-row generator prevents this predicate pushdown.
    """
    aliases = [f"_computed_{i}" for i in range(len(columns))]
    source_by_output = {name: name for name in df.columns} | dict(zip(columns, aliases))
    computed = df.select("*", stack(lit(1), *columns.values()).alias(*aliases))
    return select_and_rename(
        computed, {source: name for name, source in source_by_output.items()}
    )


def is_complete(df: DataFrame, cols: Sequence[str]) -> Column:
    """Return a predicate that is true if none of ``cols`` is null or an empty string, and false otherwise."""
    conditions = [f"{quoted(name)} IS NOT NULL" for name in cols]
    conditions += [
        f"{quoted(name)} != ''" for name in cols if _is_string_column(df, name)
    ]
    return expr(" AND ".join(conditions))


def drop_incomplete(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Drop rows where any of ``cols`` is null or an empty string, since CSV does not distinguish the two."""
    return df.filter(is_complete(df, cols))


def fill_missing(
    df: DataFrame, cols: Sequence[str], value: bool | int | float | str = 0
) -> DataFrame:
    """Replace nulls in ``cols`` with ``value``."""
    return df.fillna(value, [quoted(name) for name in cols])


def split_malformed(df: DataFrame, condition: Column) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into valid and malformed rows. A null ``condition`` counts as malformed, so no rows are lost."""
    is_valid = condition.eqNullSafe(True)
    return df.filter(is_valid), df.filter(~is_valid)


def filter_hour(df: DataFrame, col: str, hour: int = 10) -> DataFrame:
    """Keep rows where ``col``, a timestamp or ``yyyy-MM-dd HH:mm:ss`` string, falls within ``hour`` on any date."""
    if not _is_string_column(df, col):
        return df.filter(f"hour({quoted(col)}) = {hour}")
    # The substring filter is pushed down to the scan, which avoids parsing timestamps for the other 23 hours.
    return df.filter(f"contains({quoted(col)}, ' {hour:02d}:')").filter(
        parse_timestamp_ntz(col).isNotNull()
    )


def fold_case(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Lowercase ``cols`` without trimming whitespace."""
    return df.withColumns({name: lower(quoted(name)) for name in cols})


def year_from_suffix(df: DataFrame, col: str, out: str = "year") -> DataFrame:
    """Add the year of a date. For strings, it is parsed from the last four characters, or null if not all digits."""
    return df.withColumn(
        out, parse_year_suffix(col) if _is_string_column(df, col) else year(quoted(col))
    )


def add_year_from_mixed_dates(
    df: DataFrame, col: str, formats: Sequence[str] = DATE_FORMATS, out: str = "year"
) -> DataFrame:
    """Add the year of a date in any of ``formats``, or null if no format yields a valid date."""
    return with_computed(
        df,
        {
            out: year(
                parse_date(col, formats) if _is_string_column(df, col) else quoted(col)
            )
        },
    )


def normalize_house_numbers(
    df: DataFrame, cols: Sequence[str], strip_letters: bool = True
) -> DataFrame:
    """Parse ``cols`` as integers using :func:`~curbline.functions.addresses.house_number`."""
    return with_computed(df, {name: house_number(name, strip_letters) for name in cols})


def parse_decimals(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Parse the string columns ``cols`` as doubles. Values that are not decimal numbers become null."""
    return with_computed(df, {name: decimal_number(name) for name in cols})


def map_aliases(
    df: DataFrame,
    col: str,
    mapping: Mapping | DataFrame,
    out: str,
    default: object = None,
) -> DataFrame:
    """Add the canonical value for the alias in ``col``, or ``default`` if the alias is unknown.

    ``mapping`` is either a dictionary, which is inlined as a map literal, or a lookup DataFrame, which is joined.
    The DataFrame must have two columns: unique aliases first, then their values.
    """
    if isinstance(mapping, DataFrame):
        joined = df.join(
            mapping.toDF("_alias", "_value"), expr(f"_alias = {quoted(col)}"), "left"
        )
        return joined.withColumn(out, coalesce("_value", lit(default))).drop(
            "_alias", "_value"
        )
    alias_map = create_map(*(lit(item) for pair in mapping.items() for item in pair))
    value = try_element_at(alias_map, quoted(col)) if mapping else lit(None)
    return df.withColumn(out, coalesce(value, lit(default)))


def street_side(df: DataFrame, col: str, out: str = "odd") -> DataFrame:
    """Add a parity flag: 0 for even house numbers and 1 otherwise, including nulls."""
    return df.withColumn(out, expr(f"if({quoted(col)} % 2 = 0, 0, 1)"))


def tokenize(
    df: DataFrame, col: str, out: str = "word", distinct: bool = False
) -> DataFrame:
    """Explode ``col`` into one row per word and drop it. With ``distinct``, deduplicate words per input row."""
    tokens = array_distinct(words(col)) if distinct else words(col)
    return df.select(
        *(quoted(name) for name in df.columns if name != col),
        explode(tokens).alias(out),
    )


def stack_aliases(
    df: DataFrame, alias_cols: Sequence[str], out: str, distinct: bool = True
) -> DataFrame:
    """Unpivot ``alias_cols`` into rows in a single scan. With ``distinct``, deduplicate aliases per input row."""
    aliases = array(*map(quoted, alias_cols))
    other_cols = (quoted(name) for name in df.columns if name not in alias_cols)
    return df.select(
        *other_cols,
        explode(array_distinct(aliases) if distinct else aliases).alias(out),
    )


def _is_string_column(df: DataFrame, name: str) -> bool:
    return isinstance(df.schema[name].dataType, StringType)
