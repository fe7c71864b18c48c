"""Incremental updates of a stored table from new deliveries, in one batch per year of ``loaded_at``."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from curbline.operators.cleaning import map_aliases
from curbline.sources.batch_table import BatchTable

BATCH_YEAR = "int(left(batch, 4))"

_FILE_TIME = "unix_millis(_metadata.file_modification_time)"


def find_changed_years(
    deliveries: DataFrame, table: BatchTable
) -> tuple[list[str], DataFrame]:
    """Find the years with new rows since they were last applied, regardless of arrival time or source file.

    ``deliveries`` must be read directly from files. Returns the pending batch names, oldest first, and all rows for
    those years with the batch name in the ``batch`` column. Each batch name starts with its year.
    """
    yearly_stats = deliveries.groupBy(expr("year(loaded_at) AS year")).agg(
        expr("max(loaded_at) || ', ' || count(*) || ' rows' AS name"),
        expr(f"min({_FILE_TIME}) AS oldest_file"),
    )
    applied_batches = table.batches()
    pending = [
        row for row in sorted(yearly_stats.collect()) if row.name not in applied_batches
    ]
    batch_by_year = {row.year: row.name for row in pending}
    # Spark cannot push TIMESTAMP_NTZ filters down to Parquet, but it can prune files by modification time.
    recent = deliveries.filter(
        f"{_FILE_TIME} >= {min((row.oldest_file for row in pending), default=0)}"
    )
    with_batch = map_aliases(
        recent.selectExpr("*", "year(loaded_at) AS batch"),
        "batch",
        batch_by_year,
        "batch",
    )
    return list(batch_by_year.values()), with_batch.filter("batch IS NOT NULL")


def subtract_applied_counts(
    counts: DataFrame, batches: list[str], table: BatchTable, measures: Sequence[str]
) -> DataFrame:
    """Convert recomputed counts to deltas by appending each year's previously applied changes, negated.

    ``batches`` comes from :func:`find_changed_years`. The ``batch`` column holds the ``BATCH_YEAR`` in ``counts`` and
    the full batch name in the result.
    """
    batch_by_year = {int(name[:4]): name for name in batches}
    retractions = table.changes().withColumns(
        {"batch": expr(BATCH_YEAR)} | {m: -col(m) for m in measures}
    )
    # Keep counts second in the union: as the first input it would retain an alias that prevents shuffle reuse in it.
    return map_aliases(
        retractions.unionByName(counts), "batch", batch_by_year, "batch"
    ).filter("batch IS NOT NULL")
