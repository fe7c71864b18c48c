"""Build packed training sequences from raw documents: filter, deduplicate, redact, mix and pack.

Each stage takes a SparkSession, the previous stage's output and the data directory. All stages except the last preserve
their input columns, including any extra ones. Every stage returns an empty DataFrame for empty input.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from curbline.llm.jaccard import JaccardJoin
from curbline.llm.mixing import cyclic_weights, mix_sources
from curbline.llm.packing import pack_examples
from curbline.llm.pii.detector import train_default_detector
from curbline.llm.quality import drop_repetitive
from curbline.llm.queries import (
    PACKING_END_ID,
    PACKING_TOKENIZER,
    SOURCE_WEIGHTS,
    read_documents,
    resolve_tokenizer_path,
)
from curbline.session import build_session
from curbline.sources.folders import require_paths_absent
from curbline.workspace import store


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are repetitive or have fewer than ten words, including those with null or empty text."""
    return drop_repetitive(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop exact and near duplicates, keeping the lowest ID per group. Documents with no words are always kept."""
    return JaccardJoin(docs).survivors()


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with tags and recompute ``n_chars``. No rows are dropped, and null text stays null."""
    return (
        train_default_detector(spark)
        .redact(docs)
        .withColumn("n_chars", length("text").cast("long"))
    )


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each row zero to three times so that every source, including null, gets its target share of words."""
    return mix_sources(docs, cyclic_weights(SOURCE_WEIGHTS))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents, including repeats, into rows of at most 2048 token IDs. Null text is treated as empty."""
    return pack_examples(
        docs, resolve_tokenizer_path(PACKING_TOKENIZER), PACKING_END_ID
    )


STAGES = [
    ("quality", filter_quality),
    ("near_duplicates", drop_near_duplicates),
    ("personal_data", redact_personal_data),
    ("mixing", mix_to_weights),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each result as Parquet in the shared directory."""
    docs = read_documents(spark, sf_dir)
    for _, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument("data_dir", help="folder with documents.parquet")
    parser.add_argument("output", help="new folder for the sequences")
    args = parser.parse_args()
    spark = build_session("corpus-pipeline")
    require_paths_absent(spark, args.output)
    run(spark, args.data_dir).write.parquet(args.output)


if __name__ == "__main__":
    main()
