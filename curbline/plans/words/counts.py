"""Word counts. Text is tokenized on whitespace, preserving case and punctuation."""

from pyspark.sql import DataFrame, SparkSession

from curbline.functions.text import words
from curbline.operators.aggregates import collect_by, count_by, add_group_aggregate
from curbline.operators.cleaning import tokenize
from curbline.operators.frequent import find_frequent_values
from curbline.operators.ranking import top_k_per_group
from curbline.sources.tables import read_table


def word_count(lines: DataFrame, col: str = "value") -> DataFrame:
    """Return each distinct ``word`` in the text column ``col`` with its count ``n``."""
    return count_by(tokenize(lines, col), ["word"])


def book_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per word occurrence, with its line and book IDs."""
    return tokenize(read_table(spark, data_dir, "book_lines", spread=True), "line_text")


def word_book_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an inverted index from each word to its book IDs, in ascending order, and per-book counts."""
    book_counts = count_by(book_words(spark, data_dir), ["word", "book_id"])
    return collect_by(book_counts, ["word"], ["book_id", "n"], out="books").selectExpr(
        "word",
        "aggregate(books.n, 0L, (total, n) -> total + n) AS n",
        "books.book_id AS book_ids",
        "books.n AS counts",
    )


def top_words_by_language(
    spark: SparkSession, data_dir: str, k: int = 100
) -> DataFrame:
    """Return the ``k`` most frequent words per document language, with their share of its total word count."""
    counts = count_by(
        tokenize(read_table(spark, data_dir, "documents", spread=True), "text"),
        ["lang", "word"],
    )
    top_words = top_k_per_group(counts, ["lang"], "n", "word", k, rank="place")
    with_total = add_group_aggregate(top_words, ["lang"], "sum(n)", "total", of=counts)
    return with_total.selectExpr("lang", "place", "word", "n", "n / total AS share")


def approx_frequent_words(
    spark: SparkSession, data_dir: str, support: float = 0.001
) -> DataFrame:
    """Estimate which book words have a relative frequency of at least ``support``, without a full vocabulary count."""
    lines = read_table(spark, data_dir, "book_lines", spread=True)
    return find_frequent_values(
        lines, words("line_text"), support, error=support / 10
    ).withColumnRenamed("value", "word")
