"""Text analysis of consumer complaint narratives."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc

from curbline.functions.text import normalize_group_key
from curbline.operators.aggregates import (
    count_by,
    latest_by,
    pivot_counts,
    add_trend_slope,
    add_group_aggregate,
)
from curbline.operators.classifier import classify_texts
from curbline.operators.cleaning import drop_incomplete, tokenize
from curbline.operators.ranking import top_k_per_group
from curbline.plans.complaints.records import standardize
from curbline.plans.years import IN_REPORT_YEARS, COUNT_COLUMN_BY_YEAR, YEARS
from curbline.sources.tables import read_table
from curbline.workspace import checkpoint


def narrative_distinctive_words(
    spark: SparkSession, data_dir: str, k: int = 20, min_count: int = 5
) -> DataFrame:
    """Return the top ``k`` words per product, ranked by the product's share of each word's total occurrences.

    A word must occur at least ``min_count`` times for the product; otherwise rare words would dominate the ranking.
    """
    narratives = _read_complaints_with_narratives(spark, data_dir).select(
        normalize_group_key("product").alias("product"), "narrative"
    )
    counts = count_by(tokenize(narratives, "narrative"), ["product", "word"])
    with_totals = add_group_aggregate(
        counts.filter(f"n >= {min_count}"), ["word"], "sum(n)", "n_all", of=counts
    )
    top_words = top_k_per_group(
        with_totals.selectExpr("*", "n / n_all AS share"),
        ["product"],
        "share",
        [desc("n"), "word"],
        k,
    )
    return top_words.selectExpr(
        "product", "rank AS place", "word", "n", "n_all", "share"
    )


def narrative_word_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the complaints mentioning each word per year, and add the trend slope to identify emerging topics."""
    complaints = standardize(_read_complaints_with_narratives(spark, data_dir)).filter(
        IN_REPORT_YEARS
    )
    mentions = tokenize(
        complaints.select("year", "narrative"), "narrative", distinct=True
    )
    return add_trend_slope(
        pivot_counts(mentions, ["word"], "year", YEARS), COUNT_COLUMN_BY_YEAR
    )


def complaint_product_classifier(
    spark: SparkSession, data_dir: str, split_year: int = 2019
) -> DataFrame:
    """Train a product classifier on narratives before ``split_year`` and predict products from that year onward.

    Complaints are deduplicated to their latest version, so none appears in both the training and prediction sets.
    """
    columns = [
        "complaint_id",
        "loaded_at",
        "date_received",
        "product",
        "company",
        "narrative",
    ]
    latest_df = latest_by(
        read_table(spark, data_dir, "complaints").select(*columns),
        ["complaint_id"],
        ["loaded_at"],
    )
    valid_df = drop_incomplete(standardize(latest_df), ["narrative", "product", "year"])
    complaints = checkpoint(
        valid_df.select("complaint_id", "year", "product", "narrative")
    )
    training_df = complaints.filter(f"year < {split_year}")
    scoring_df = complaints.filter(f"year >= {split_year}")
    return classify_texts(
        training_df, scoring_df, "complaint_id", "narrative", "product"
    ).drop("year", "narrative")


def _read_complaints_with_narratives(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "complaints", spread=True).filter(
        "narrative IS NOT NULL"
    )
