"""Materialize intermediate results in the cluster's shared checkpoint folder so they survive executor loss."""

import re
import tempfile
import threading
import uuid
from collections.abc import Callable
from contextlib import suppress

from py4j.protocol import Py4JError
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.types import AtomicType, BinaryType, StringType

from curbline.functions.names import quoted

BROADCAST_LIMIT_SETTING = "spark.curbline.broadcastLimitBytes"
DEFAULT_BROADCAST_LIMIT = 64 << 20

_METRICS_WAIT_SECONDS = 5


def get_checkpoint_folder(spark: SparkSession) -> str:
    """Return the folder named by ``spark.checkpoint.dir``.

    Only a single-process session may leave it unset, and then gets a temporary folder.
    """
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not folder:
        if not re.fullmatch(r"local(\[.*])?", sc.master):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that every executor can reach."
            )
        folder = tempfile.mkdtemp(prefix="curbline-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path in the checkpoint folder."""
    return f"{get_checkpoint_folder(spark)}/{purpose}-{uuid.uuid4().hex}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Materialize ``df`` in the checkpoint folder and truncate its lineage."""
    get_checkpoint_folder(df.sparkSession)
    return df.checkpoint()


def checkpoint_with_total(
    df: DataFrame, amount: str = "1"
) -> tuple[DataFrame, int | float]:
    """Checkpoint ``df`` and sum the SQL expression ``amount`` in the same pass (a row count by default)."""
    return _materialize_with_total(checkpoint, df, amount)


def store(df: DataFrame) -> DataFrame:
    """Write ``df`` to the checkpoint folder as Parquet and read it back.

    Prefer this for large tables and iterative jobs. A checkpoint has no compression or column pruning, and it inherits
    its source plan's size estimate, which each join in a loop multiplies until query planning stalls.
    """
    path = new_scratch_path(df.sparkSession, "table")
    df.write.parquet(path, compression="zstd")
    return df.sparkSession.read.schema(df.schema).parquet(path)


def store_with_total(df: DataFrame, amount: str = "1") -> tuple[DataFrame, int | float]:
    """Store ``df`` as Parquet and sum the SQL expression ``amount`` in the same pass (a row count by default)."""
    return _materialize_with_total(store, df, amount)


def get_observed_metrics(observation: Observation) -> dict:
    """Return a completed action's metrics, or an empty dict if Spark lost them and they must be recomputed.

    Metrics arrive via the listener bus, which can drop events under load and leave ``Observation.get`` blocked
    forever. Adaptive query execution also discards a stage and its metrics when the result is empty.
    """
    metrics = {}

    def fetch_metrics() -> None:
        with suppress(Py4JError):
            metrics.update(observation.get)

    thread = threading.Thread(target=fetch_metrics, daemon=True)
    thread.start()
    thread.join(_METRICS_WAIT_SECONDS)
    return dict(metrics)


def checkpoint_and_check_broadcastable(df: DataFrame) -> tuple[DataFrame, bool]:
    """Return the checkpointed ``df`` and whether its measured size is within the broadcast limit."""
    checkpointed_df, total_bytes = checkpoint_with_total(df, _row_size_sql(df))
    return checkpointed_df, total_bytes <= int(
        df.sparkSession.conf.get(BROADCAST_LIMIT_SETTING, str(DEFAULT_BROADCAST_LIMIT))
    )


def prepare_lookup_table(df: DataFrame) -> DataFrame:
    """Checkpoint the smaller side of a join and add a join hint based on its measured size.

    A table within the limit is broadcast. A larger one uses a sort-merge join, which can spill to disk and lets
    adaptive query execution split skewed partitions.
    """
    checkpointed_df, is_broadcastable = checkpoint_and_check_broadcastable(df)
    return checkpointed_df.hint("broadcast" if is_broadcastable else "merge")


def _materialize_with_total(
    materialize: Callable[[DataFrame], DataFrame], df: DataFrame, amount: str
) -> tuple[DataFrame, int | float]:
    total_expr = expr(f"coalesce(sum({amount}), 0) AS total")
    observation = Observation()
    materialized_df = materialize(df.observe(observation, total_expr))
    return (
        materialized_df,
        (
            get_observed_metrics(observation)
            or materialized_df.select(total_expr).first()
        )["total"],
    )


def _row_size_sql(df: DataFrame) -> str:
    """Return a SQL expression that estimates a row's size in bytes in Spark's UnsafeRow format."""
    size_exprs = [f"{8 * (len(df.columns) + 1)}L"]
    for field in df.schema:
        if isinstance(field.dataType, (StringType, BinaryType)):
            size_exprs.append(f"coalesce(octet_length({quoted(field.name)}) + 7, 0)")
        elif not isinstance(field.dataType, AtomicType):
            raise TypeError(f"Cannot measure the nested column {field.name}.")
    return " + ".join(size_exprs)
