"""Run streaming queries that write each micro-batch to their tables exactly once.

These reports must count arbitrarily late rows, so a watermark could never evict state and a state store would grow
without bound. Instead, each micro-batch is aggregated with the same code as the batch report and merged into a
:class:`~curbline.sources.batch_table.BatchTable` under its batch id. On restart, Spark replays the unfinished batch
with the same id and rows. Writes are idempotent: a table ignores any batch it has already applied.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame


def run_stream(
    stream_df: DataFrame,
    output: str,
    process_batch: Callable[[DataFrame, int], None],
    every: str | None = None,
) -> None:
    """Call ``process_batch`` on each micro-batch of ``stream_df``, checkpointing progress under ``output``.

    By default, returns once all available input is processed. With a trigger interval such as ``every='1 minute'``,
    polls for new input until the query is stopped.
    """
    trigger = {"processingTime": every} if every else {"availableNow": True}
    writer = stream_df.writeStream.option(
        "checkpointLocation", f"{output}/progress"
    ).trigger(**trigger)
    query = writer.foreachBatch(process_batch).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()
