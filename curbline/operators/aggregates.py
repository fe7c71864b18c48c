"""Grouped aggregations. Each uses partial aggregation before the shuffle, so skewed keys stay cheap."""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from curbline.functions.names import literal, quoted
from curbline.functions.numbers import whole_percent
from curbline.functions.trend import Series, slope


def count_by(df: DataFrame, keys: Sequence[str], out: str = "n") -> DataFrame:
    """Count the rows in each group."""
    return df.groupBy(*map(quoted, keys)).agg(expr(f"count(*) AS {quoted(out)}"))


def sum_by(df: DataFrame, keys: Sequence[str], cols: Iterable[str]) -> DataFrame:
    """Sum ``cols`` in each group, preserving the column names."""
    return df.groupBy(*map(quoted, keys)).agg(
        *(expr(f"sum({name}) AS {name}") for name in map(quoted, cols))
    )


def get_count_column_names(values: Iterable[int | str]) -> dict:
    """Map each value to its :func:`pivot_counts` column name. For years, the result can be used as a trend series."""
    return {value: f"count_{value}" for value in values}


def pivot_counts(
    df: DataFrame, keys: Sequence[str], col: str, values: Iterable[int | str]
) -> DataFrame:
    """Pivot ``col`` into one count column for each of ``values``, using a single shuffle.

    Groups that contain none of ``values`` are kept, with zero counts.
    """
    counts = (
        expr(f"count_if({quoted(col)} = {literal(value)}) AS {quoted(name)}")
        for value, name in get_count_column_names(values).items()
    )
    return df.groupBy(*map(quoted, keys)).agg(*counts)


def deduplicate(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Keep one row for each distinct value of ``cols``, which defaults to all columns.

    If duplicates differ in other columns, the greatest row is kept, so the result does not depend on partitioning.
    """
    if cols is None or set(cols) == set(df.columns):
        return df.distinct()
    return latest_by(df, cols, [])


def latest_by(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], copies: str | None = None
) -> DataFrame:
    """Keep the row with the greatest ``order`` in each group. ``copies`` optionally names a column for the group size.

    Ties are broken by the remaining columns, left to right, with nulls sorting lowest.
    """
    sort_cols = [*order, *(name for name in df.columns if name not in (*keys, *order))]
    latest_row = expr(f"max(struct({', '.join(map(quoted, sort_cols))})) AS _row")
    columns = [
        quoted(name) if name in keys else f"_row.{quoted(name)}" for name in df.columns
    ]
    if copies:
        columns.append(f"_copies AS {quoted(copies)}")
    return (
        df.groupBy(*map(quoted, keys))
        .agg(latest_row, expr("count(*) AS _copies"))
        .selectExpr(*columns)
    )


def collect_by(
    df: DataFrame, keys: Sequence[str], cols: Sequence[str], out: str = "items"
) -> DataFrame:
    """Collect each group's ``cols`` into an array of structs in ascending order, including duplicates.

    Each array must fit in a single row, so filter or aggregate the input to the rows needed before calling this.
    """
    items_expr = f"sort_array(collect_list(struct({', '.join(map(quoted, cols))})))"
    return df.groupBy(*map(quoted, keys)).agg(expr(f"{items_expr} AS {quoted(out)}"))


def compute_concentration(
    df: DataFrame, keys: Sequence[str], member_col: str
) -> DataFrame:
    """Return each group's row count (``total``), distinct ``members`` count and largest member's ``top_share_pct``."""
    return compute_concentration_from_counts(
        count_by(df, [*keys, member_col], "_n"), keys, "_n"
    )


def compute_concentration_from_counts(
    counts: DataFrame, keys: Sequence[str], count_col: str
) -> DataFrame:
    """Like :func:`compute_concentration`, for input with one row per group and member, counted in ``count_col``."""
    agg_exprs = (
        f"sum({quoted(count_col)}) AS total",
        "count(*) AS members",
        f"max({quoted(count_col)}) AS largest",
    )
    group_stats = counts.groupBy(*map(quoted, keys)).agg(*map(expr, agg_exprs))
    return group_stats.withColumn(
        "top_share_pct", whole_percent("largest", "total")
    ).drop("largest")


def add_group_aggregate(
    df: DataFrame,
    keys: Sequence[str],
    agg_expr: str,
    out: str,
    of: DataFrame | None = None,
) -> DataFrame:
    """Add the SQL aggregate ``agg_expr`` over each row's group in ``of`` (default ``df``). Null keys form a group.

    A window would send every row of a group to one task. This aggregates first and joins the results back, so
    adaptive query execution can broadcast them or split skewed partitions.
    """
    aliases = [f"_key_{position}" for position in range(len(keys))]
    aggregated_df = (
        (df if of is None else of)
        .groupBy(*map(quoted, keys))
        .agg(expr(agg_expr))
        .toDF(*aliases, out)
    )
    join_condition = " AND ".join(
        f"{quoted(key)} <=> {alias}" for key, alias in zip(keys, aliases)
    )
    return df.join(aggregated_df, expr(join_condition), "left").drop(*aliases)


def add_trend_slope(df: DataFrame, series: Series, out: str = "ols_coef") -> DataFrame:
    """Add each row's least-squares slope. ``series`` maps each time point to its count column."""
    return df.withColumn(out, slope(series))
