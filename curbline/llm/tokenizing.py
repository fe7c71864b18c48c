"""Broadcast a tokenizer file to the executors."""

import os
from pathlib import Path

from pyspark.sql import SparkSession

from curbline.llm.kernels.tokens import ChunkedEncoder


class BroadcastTokenizer:
    """A ``tokenizers`` JSON file, read on the driver and broadcast. Its size is independent of the data volume."""

    def __init__(self, spark: SparkSession, path: str):
        self._shared = spark.sparkContext.broadcast(
            {"definition": Path(path).read_text("utf-8")}
        )

    def encoder(self) -> ChunkedEncoder:
        """Return this worker's encoder. It is cached on the broadcast value so later tasks reuse its word cache."""
        state = self._shared.value
        if "encoder" not in state:
            # Disable tokenizer threading by default: Spark already runs one task per core.
            os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
            state["encoder"] = ChunkedEncoder(state["definition"])
        return state["encoder"]
