"""Small complaint views for inspecting individual steps of the concentration report."""

from pyspark.sql import DataFrame, SparkSession

from curbline.functions.dates import parse_date
from curbline.operators.aggregates import collect_by, count_by
from curbline.operators.cleaning import (
    fold_case,
    split_malformed,
    add_year_from_mixed_dates,
)
from curbline.operators.ranking import sort_by
from curbline.plans.complaints.records import read_dated_complaints
from curbline.sources.tables import read_table


def undated_complaints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the complaints excluded from reports for a missing or invalid date, with the raw date value."""
    complaints = read_table(spark, data_dir, "complaints").select(
        "complaint_id", "date_received"
    )
    _, rejected = split_malformed(complaints, parse_date("date_received").isNotNull())
    return rejected


def complaints_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count complaints by year received, grouping invalid dates under a null year."""
    complaints = add_year_from_mixed_dates(
        read_table(spark, data_dir, "complaints"), "date_received"
    )
    return count_by(complaints, ["year"], "complaints")


def company_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the spellings of each company name that differ only in case."""
    names = read_table(spark, data_dir, "complaints").select("company").distinct()
    return count_by(fold_case(names, ["company"]), ["company"], "spellings")


def issue_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count complaint records by issue and outcome."""
    return count_by(
        read_table(spark, data_dir, "complaints"), ["issue", "outcome"], "complaints"
    )


def product_year_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's years with complaints, in ascending order, and the corresponding complaint counts."""
    yearly_counts = count_by(
        read_dated_complaints(spark, data_dir), ["product", "year"]
    )
    counts_by_product = collect_by(yearly_counts, ["product"], ["year", "n"])
    return counts_by_product.selectExpr(
        "product", "items.year AS years", "items.n AS complaints"
    )


def complaint_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each complaint's outcome history, ordered by ``loaded_at``."""
    versions = read_table(spark, data_dir, "complaints").select(
        "complaint_id", "loaded_at", "outcome"
    )
    return sort_by(versions, ["complaint_id", "loaded_at"])
