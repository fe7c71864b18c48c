"""Sorting and top-k reports."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, expr

from curbline.functions.names import quoted


def sort_by(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Sort globally in ascending order using range partitioning. Strings are compared by code point."""
    return df.orderBy(*map(quoted, keys))


def top_k_per_group(
    df: DataFrame,
    keys: Sequence[str],
    measure: str,
    tie_break: str | Sequence[str | Column],
    k: int = 3,
    rank: str = "rank",
) -> DataFrame:
    """Return the ``k`` rows with the largest ``measure`` in each group, numbered from 1 in the ``rank`` column.

    Ties are resolved by sorting on ``tie_break``. For ``k`` up to 1,000, Spark limits each group to ``k`` rows per
    partition before the shuffle, so a large group is never shuffled in full to a single task.
    """
    tie_break_cols = [tie_break] if isinstance(tie_break, str) else tie_break
    sort_cols = [
        desc(quoted(measure)),
        *(quoted(col) if isinstance(col, str) else col for col in tie_break_cols),
    ]
    row_number = F.row_number().over(
        Window.partitionBy(*map(quoted, keys)).orderBy(*sort_cols)
    )
    return df.withColumn(rank, row_number).filter(f"{quoted(rank)} <= {k}")


def pivot_ranked(
    df: DataFrame,
    keys: Sequence[str],
    cols: Sequence[str],
    rank: str = "rank",
    k: int = 3,
) -> DataFrame:
    """Pivot each group's top ``k`` ranks into columns ``a_1, b_1, a_2, b_2, ...``. Missing ranks are null."""
    pivot_exprs = (
        expr(
            f"max(if({quoted(rank)} = {position}, {quoted(name)}, NULL)) AS {quoted(f'{name}_{position}')}"
        )
        for position in range(1, k + 1)
        for name in cols
    )
    return df.groupBy(*map(quoted, keys)).agg(*pivot_exprs)
