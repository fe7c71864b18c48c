"""Read and write token ids as ORC files sorted by document id."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    monotonically_increasing_id,
    spark_partition_id,
    xxhash64,
)

from curbline.llm.kernels.arrays import to_list_array, from_list_array
from curbline.llm.kernels.tokens import compute_checksums
from curbline.llm.kernels.words import iter_text_slices
from curbline.llm.ordering import add_exclusive_prefix_sum
from curbline.llm.tokenizing import BroadcastTokenizer
from curbline.workspace import store

_FILE_SCHEMA = "doc_id long, ids array<int>, position long"


def write_token_files(
    docs: DataFrame,
    path: str,
    tokenizer_path: str,
    end_id: int,
    stripe_bytes: int = 16 << 20,
    index_rows: int = 1000,
) -> None:
    """Write one row per document: ``doc_id``, its token ``ids`` ending in ``end_id``, and an increasing ``position``.

    Rows are sorted by ``doc_id`` within and across files. ORC run-length encodes the integers, in stripes of about
    ``stripe_bytes`` that tasks can read in parallel. Every ``index_rows`` rows get an index entry with min/max
    statistics and a Bloom filter on ``doc_id``. Sorting precedes tokenization because text is smaller than token ids.

    Null or empty text encodes to just ``end_id``. Null document ids sort last. Rows with duplicate ids are all written,
    ordered by text hash and spread across tasks. Other columns are dropped. Fails if ``path`` exists.
    """
    tokenizer = BroadcastTokenizer(docs.sparkSession, tokenizer_path)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text_slice in iter_text_slices(batch["text"]):
                token_ids = to_list_array(
                    *tokenizer.encoder().encode(batch["text"][text_slice], end_id)
                )
                yield pa.record_batch(
                    {"doc_id": batch["doc_id"][text_slice], "ids": token_ids}
                )

    orc_options = {
        "compression": "zstd",
        "orc.stripe.size": stripe_bytes,
        "orc.rows.between.memory.checks": min(index_rows, 10_000),
        "orc.row.index.stride": index_rows,
        "orc.bloom.filter.columns": "doc_id",
        "orc.bloom.filter.fpp": 0.01,
    }
    (
        docs.select(
            col("doc_id").cast("long"), "text", spark_partition_id().alias("origin")
        )
        .orderBy(asc_nulls_last("doc_id"), xxhash64("text"), "origin")
        .mapInArrow(encode, "doc_id long, ids array<int>")
        .withColumn("position", monotonically_increasing_id())
        .write.options(**orc_options)
        .orc(path)
    )


def read_token_files(
    spark: SparkSession, path: str, doc_ids: Sequence[int] | None = None
) -> DataFrame:
    """Read the token files, optionally filtered to ``doc_ids``.

    Like any later filter on ``doc_id``, the predicate is pushed down to skip files, stripes and row groups based on
    their statistics or Bloom filters.
    """
    df = spark.read.schema(_FILE_SCHEMA).orc(path)
    return df if doc_ids is None else df.filter(col("doc_id").isin(list(doc_ids)))


def build_token_manifest(spark: SparkSession, path: str) -> DataFrame:
    """Scan the token files and return ``doc_id``, its global token offset ``start``, ``n_tokens`` and ``ids_crc32``."""

    def compute_doc_stats(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            token_ids, offsets = from_list_array(batch["ids"])
            columns = [
                batch["doc_id"],
                batch["position"],
                np.diff(offsets),
                compute_checksums(token_ids, offsets),
            ]
            yield pa.record_batch(
                columns, names=["doc_id", "position", "n_tokens", "ids_crc32"]
            )

    schema = "doc_id long, position long, n_tokens long, ids_crc32 long"
    doc_stats = store(
        read_token_files(spark, path).mapInArrow(compute_doc_stats, schema)
    )
    return add_exclusive_prefix_sum(doc_stats, col("n_tokens")).selectExpr(
        "doc_id", "before AS start", "n_tokens", "ids_crc32"
    )
