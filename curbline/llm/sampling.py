"""Hash-based sampling of bounded training sets, deterministic across reruns and task retries."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import shiftrightunsigned, xxhash64

from curbline.workspace import store_with_total


def uniform(*columns: str) -> Column:
    """Hash the columns to a deterministic, uniformly distributed value in [0, 1)."""
    return shiftrightunsigned(xxhash64(*columns), 11) / 2.0**53


def bounded_sample(df: DataFrame, max_rows: int, *keys: str) -> DataFrame:
    """Sample up to ``max_rows`` rows with the smallest hash of ``keys``. Only about twice that many reach the sort."""
    df, n_rows = store_with_total(df)
    return (
        df.filter(uniform(*keys) * n_rows < 2 * max_rows)
        .orderBy(uniform(*keys), *df.columns)
        .limit(max_rows)
    )
