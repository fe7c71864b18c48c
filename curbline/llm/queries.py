"""Queries that run each corpus operator on the full tables of a data directory, with production settings.

The directory contains ``documents``, ``labels`` (``doc_id``, ``toxic``) and ``embeddings`` (``vec_id``, ``embedding``).
Tokenizer files are loaded from ``tokenizer_dir``, which defaults to the ``TOKENIZER_DIR`` environment variable.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, inline

from curbline.llm.jaccard import JaccardJoin
from curbline.llm.language_model import score_documents
from curbline.llm.mixing import cyclic_weights, plan_mix
from curbline.llm.packing import pack_examples
from curbline.llm.pii.detector import train_default_detector
from curbline.llm.quality import measure_repetition
from curbline.llm.search import quantize, top_k_search
from curbline.llm.sharding import assign_shards, rendezvous_shard
from curbline.llm.token_files import build_token_manifest, write_token_files
from curbline.llm.toxicity import train_toxicity
from curbline.sources.tables import read_table, table_path
from curbline.workspace import new_scratch_path

SOURCE_WEIGHTS = (5, 2, 1)
NUM_SHARDS = 24
PACKING_TOKENIZER = "word_bpe_49k.json"
PACKING_END_ID = 1
FILE_TOKENIZER = "byte_bpe_50k.json"
FILE_END_ID = 0


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table, repartitioning it across cores if it has few row groups."""
    return read_table(spark, data_dir, "documents", spread=True)


def resolve_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of the named tokenizer file."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def repetition_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's repetition metrics and whether it passes the quality filter."""
    return measure_repetition(read_documents(spark, data_dir))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top five neighbors by inner product for each vector whose id is divisible by 50, quantizing to 1/256."""
    embeddings = spark.read.parquet(table_path(data_dir, "embeddings"))
    vectors = embeddings.select("vec_id", quantize("embedding", 256).alias("vector"))
    return top_k_search(vectors.filter("vec_id % 50 = 0"), vectors, k=5)


def balanced_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan the words to take from each document for a corpus-sized mix, using no document more than three times."""
    return plan_mix(read_documents(spark, data_dir), cyclic_weights(SOURCE_WEIGHTS))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and toxic spans. A fifth of the documents are held out of training."""
    docs = read_documents(spark, data_dir)
    held_out = _assign_fold(5).eqNullSafe(0)
    model = train_toxicity(
        docs, spark.read.parquet(table_path(data_dir, "labels")).filter(~held_out)
    )
    predicted = (col("score") >= 0.5).cast("int")
    return model.score(docs).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        predicted.alias("predicted"),
        "toxic_words",
        "spans",
    )


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate component, using a Jaccard threshold of 0.8 on 5-word shingles."""
    return JaccardJoin(
        read_documents(spark, data_dir).select("doc_id", "text")
    ).components()


def code_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's likelihood under a context tree. A seventh of the documents are held out of training."""
    return score_documents(
        read_documents(spark, data_dir), training=~_assign_fold(7).eqNullSafe(2)
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect PII in each document, returning counts and a digest of the rule-based matches, plus all spans."""

    def format_spans_sql(spans_col: str) -> str:
        return f"array_join(transform({spans_col}, span -> concat_ws(':', span.kind, span.start, span.end)), ',')"

    return (
        read_documents(spark, data_dir)
        .select("doc_id", train_default_detector(spark).spans().alias("found"))
        .selectExpr("doc_id", "found", "filter(found, span -> span.base) AS base")
        .selectExpr(
            "doc_id",
            *(
                f"bigint(size(filter(base, s -> s.kind = '{kind}'))) AS n_{kind}"
                for kind in ("email", "ip", "card", "phone")
            ),
            f"sha2({format_spans_sql('base')}, 256) AS base_sha256",
            f"{format_spans_sql('found')} AS spans",
        )
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shard and slot among 24 equally weighted shards, and its shard after adding one more."""
    text_expr = "coalesce(text, '')"
    records = read_table(spark, data_dir, "documents").selectExpr(
        "doc_id",
        f"octet_length({text_expr}) + 8L AS size",
        f"crc32(binary({text_expr})) AS text_crc32",
        "'key' AS law",
    )
    sharded = assign_shards(records, [1] * NUM_SHARDS, tie_break=["size", "text_crc32"])
    return sharded.withColumn(
        "grown_shard", rendezvous_shard(col("doc_id"), [1] * (NUM_SHARDS + 1))
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents into sequences of at most 2048 tokens and return the position of each segment."""
    tokenizer_path = resolve_tokenizer_path(PACKING_TOKENIZER, tokenizer_dir)
    sequences = pack_examples(
        read_documents(spark, data_dir), tokenizer_path, PACKING_END_ID
    )
    segments = sequences.select("sequence_id", inline("segments"))
    return segments.select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"
    )


def token_file_manifest(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write all documents' token ids as ORC files in the shared scratch directory and return their manifest."""
    output_dir = new_scratch_path(spark, "tokens")
    tokenizer_path = resolve_tokenizer_path(FILE_TOKENIZER, tokenizer_dir)
    write_token_files(
        read_table(spark, data_dir, "documents"),
        output_dir,
        tokenizer_path,
        FILE_END_ID,
    )
    return build_token_manifest(spark, output_dir)


def _assign_fold(num_folds: int) -> Column:
    """Assign each row to a fold by hashing its id. A null id gets a null fold and is never held out."""
    return crc32(col("doc_id").cast("string").cast("binary")) % num_folds
