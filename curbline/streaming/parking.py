"""Streaming parking ticket jobs. For ``output`` and ``every``, see :func:`~curbline.streaming.runner.run_stream`."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, expr

from curbline.operators.aggregates import add_trend_slope
from curbline.plans.parking.streets import read_street_index
from curbline.plans.parking.tickets import standardize_tickets
from curbline.plans.parking.trends import segment_counts_table, count_matches_by_year
from curbline.plans.years import COUNT_COLUMN_BY_YEAR
from curbline.sources.batch_table import BatchTable
from curbline.sources.tables import read_dimension, stream_table
from curbline.streaming.runner import run_stream
from curbline.workspace import new_scratch_path, checkpoint_and_check_broadcastable

_NUM_BUCKETS = 4096
_MAX_RANGES = 32


def stream_segment_violation_trends(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Incrementally update yearly ticket counts per street segment and return them with their trend slope."""
    output = output or new_scratch_path(spark, "segment-stream")
    table = segment_counts_table(spark, f"{output}/counts")
    street_index = read_street_index(spark, data_dir).stored()
    aliases_df = read_dimension(spark, data_dir, "county_aliases")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        tickets_df = standardize_tickets(batch_df, aliases_df).filter("complete")
        table.apply(
            batch_id, count_matches_by_year(tickets_df, street_index, ["physicalid"])
        )

    run_stream(
        stream_table(spark, data_dir, "violations"), output, process_batch, every
    )
    return add_trend_slope(table.read(), COUNT_COLUMN_BY_YEAR)


def stream_violations_once(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Append incoming tickets to a table, skipping exact duplicates, and return the table.

    Batches are deduplicated against the table itself, so duplicates are detected however late they arrive.
    """
    output = output or new_scratch_path(spark, "ticket-stream")
    stream_df = stream_table(spark, data_dir, "violations").drop("loaded_at")
    table = BatchTable(
        spark, f"{output}/records", stream_df.schema.toDDL(), order=["summons_number"]
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        new_df = batch_df.distinct()
        if table.batches():
            new_df = new_df.subtract(
                filter_duplicate_candidates(table.read(), batch_df)
            )
        table.apply(batch_id, new_df)

    run_stream(stream_df, output, process_batch, every)
    return table.read()


def filter_duplicate_candidates(
    existing_df: DataFrame, batch_df: DataFrame
) -> DataFrame:
    """Filter existing records to those the batch could duplicate, before any of them are shuffled.

    Records are stored sorted by summons number, so Parquet min/max statistics skip data outside the batch's key
    ranges. If the batch's keys are small enough to broadcast, a semi join filters the remaining rows.
    """
    keys_df, is_broadcastable = checkpoint_and_check_broadcastable(
        batch_df.selectExpr("summons_number AS number").distinct()
    )
    predicates = [
        f"(summons_number >= {low}L AND summons_number <= {high}L)"
        for low, high in _compute_covering_ranges(keys_df)
    ]
    candidates_df = existing_df.filter(
        " OR ".join([*predicates, "summons_number IS NULL"])
    )
    return (
        candidates_df.join(
            broadcast(keys_df), expr("summons_number <=> number"), "semi"
        )
        if is_broadcastable
        else candidates_df
    )


def _compute_covering_ranges(keys_df: DataFrame) -> list[tuple[int, int]]:
    """Return up to ``_MAX_RANGES`` ranges that cover every non-null ``number``, split at the widest gaps."""
    non_null_df = keys_df.dropna()
    min_key, max_key = non_null_df.selectExpr("min(number)", "max(number)").first()
    if min_key is None:
        return []
    buckets = non_null_df.groupBy(
        expr(f"number DIV {(max_key - min_key) // _NUM_BUCKETS + 1}L")
    )
    _, lows, highs = zip(
        *sorted(buckets.agg(F.min("number"), F.max("number")).collect())
    )
    split_indices = sorted(
        sorted(range(1, len(lows)), key=lambda i: highs[i - 1] - lows[i])[
            : _MAX_RANGES - 1
        ]
    )
    return [
        (lows[start], highs[end - 1])
        for start, end in zip([0, *split_indices], [*split_indices, len(lows)])
    ]
