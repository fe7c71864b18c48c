"""Streaming word count. For ``output`` and ``every``, see :func:`~curbline.streaming.runner.run_stream`."""

from pyspark.sql import DataFrame, SparkSession

from curbline.plans.words.counts import word_count
from curbline.sources.batch_table import BatchTable, add_up
from curbline.sources.tables import stream_table
from curbline.streaming.runner import run_stream
from curbline.workspace import new_scratch_path


def stream_word_count(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Incrementally update and return word counts for incoming book lines."""
    output = output or new_scratch_path(spark, "word-stream")
    table = BatchTable(
        spark, f"{output}/counts", "word string, n bigint", ["word"], add_up
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.apply(batch_id, word_count(batch_df, "line_text"))

    run_stream(
        stream_table(spark, data_dir, "book_lines").select("line_text"),
        output,
        process_batch,
        every,
    )
    return table.read()
