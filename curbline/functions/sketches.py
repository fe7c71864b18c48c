"""Approximate distinct counts in bounded memory."""

from pyspark.sql import Column
from pyspark.sql.functions import expr, theta_sketch_estimate, theta_union_agg

from curbline.functions.names import quoted

# 2^14 retained hashes: exact up to that cardinality, 0.8% standard error above it, and at most 128 KiB stored.
_LG_NOMINAL_ENTRIES = 14


def distinct_sketch(col_name: str) -> Column:
    """Aggregate non-null values into a theta sketch. Row order and duplicates do not affect the result."""
    # Hash first so that empty strings are counted; the sketch would otherwise skip them.
    return expr(
        f"theta_sketch_agg(nvl2({quoted(col_name)}, xxhash64({quoted(col_name)}), NULL), {_LG_NOMINAL_ENTRIES})"
    )


def estimate_union_cardinality(sketch_col: str) -> Column:
    """Merge theta sketches and estimate the distinct count of their union."""
    return theta_sketch_estimate(
        theta_union_agg(quoted(sketch_col), _LG_NOMINAL_ENTRIES)
    )
