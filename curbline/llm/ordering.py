"""Global row numbers, prefix sums and grouping by partition ID, without moving all rows to a single partition."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    monotonically_increasing_id,
    shiftright,
    spark_partition_id,
)

from curbline.workspace import prepare_lookup_table, store

_POSITION_BUCKET_BITS = 20
_MAX_TASKS = 1 << 17


def group_by_partition_id(df: DataFrame, id_col: str, num_groups: int) -> GroupedData:
    """Group by an ID in ``[0, num_groups)``, one task per group. Hash partitioning would give some tasks several."""
    df = df.withColumn(id_col, df[id_col].cast("int"))
    return df.repartitionById(max(1, min(num_groups, _MAX_TASKS)), id_col).groupBy(
        id_col
    )


def add_exclusive_prefix_sum(
    df: DataFrame, amount: Column, within: Sequence[str] = ()
) -> DataFrame:
    """Add ``before``, the sum of ``amount`` over rows with a smaller ``position`` in the same ``within`` group.

    Positions must be unique and mostly consecutive, like those from ``monotonically_increasing_id``. Each window holds
    either one bucket of about a million positions or one total per bucket. ``df`` is scanned twice.
    """
    df = df.withColumns(
        {
            "stretch": shiftright("position", _POSITION_BUCKET_BITS),
            "amount": amount.cast("long"),
        }
    )
    bucket_totals = df.groupBy(*within, "stretch").agg(F.sum("amount").alias("amount"))
    bucket_offset = F.sum("amount").over(
        Window.partitionBy(*within).orderBy("stretch")
    ) - col("amount")
    local_prefix_sum = F.sum("amount").over(
        Window.partitionBy(*within, "stretch").orderBy("position")
    ) - col("amount")
    return (
        df.join(
            prepare_lookup_table(
                bucket_totals.select(*within, "stretch", bucket_offset.alias("earlier"))
            ),
            [*within, "stretch"],
        )
        .withColumn("before", col("earlier") + local_prefix_sum)
        .drop("stretch", "amount", "earlier")
    )


def add_row_number(
    df: DataFrame, order: Sequence[Column | str], within: Sequence[str] = ()
) -> DataFrame:
    """Add ``number``, a consecutive zero-based row number for each ``within`` group, sorted by ``order``.

    Rows are range-partitioned once and materialized. Even rows that tie on every sort key are spread across tasks.
    """
    sort_keys = [*within, *order]
    df = store(
        df.withColumn("origin", spark_partition_id())
        .orderBy(*sort_keys, "origin")
        .withColumns(
            {"origin": spark_partition_id(), "position": monotonically_increasing_id()}
        )
    )
    partition_stats = df.groupBy(*within, "origin").agg(
        count("*").alias("rows"), F.min("position").alias("first")
    )
    preceding_rows = F.sum("rows").over(
        Window.partitionBy(*within).orderBy("origin")
    ) - col("rows")
    offsets = partition_stats.select(
        *within, "origin", (preceding_rows - col("first")).alias("shift")
    )
    return (
        df.join(prepare_lookup_table(offsets), [*within, "origin"])
        .withColumn("number", col("position") + col("shift"))
        .drop("origin", "position", "shift")
    )
