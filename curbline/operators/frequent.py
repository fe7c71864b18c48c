"""Approximate frequent values (heavy hitters) in a single pass, with bounded error and memory."""

import math
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from curbline.kernels.frequent import summarize_values
from curbline.operators.aggregates import sum_by
from curbline.workspace import checkpoint_with_total


def find_frequent_values(
    df: DataFrame, array_col: Column, support: float, error: float
) -> DataFrame:
    """Find the strings in ``array_col`` with a relative frequency of at least ``support``.

    Returns ``value, estimate, total`` with no false negatives. Estimates never overcount, and undercount by at most
    ``error`` times the exact total; values within that margin below the threshold may also be returned. Each task
    shuffles at most ``1 / error`` counters, regardless of cardinality.
    """
    if not 0 < error < support:
        raise ValueError("error must be positive and smaller than support")
    summarize = partial(summarize_values, counters=math.ceil(1 / error))
    summaries = df.select(array_col).mapInArrow(summarize, "value string, n long")
    counts, total = checkpoint_with_total(
        sum_by(summaries, ["value"], ["n"]), "if(value IS NULL, n, 0)"
    )
    frequent_values = counts.filter(
        f"value IS NOT NULL AND n >= {(support - error) * total}D"
    )
    return frequent_values.select(
        "value", expr("n AS estimate"), expr(f"{total}L AS total")
    )
