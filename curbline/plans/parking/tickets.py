"""Parking tickets: standardizing, deduplicating and counting them by address."""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from curbline.functions.addresses import COUNTY_ALIASES
from curbline.operators.aggregates import latest_by, pivot_counts
from curbline.operators.cleaning import (
    fill_missing,
    fold_case,
    is_complete,
    map_aliases,
    normalize_house_numbers,
    street_side,
    year_from_suffix,
)
from curbline.plans.years import YEARS
from curbline.sources.tables import read_dimension, read_table

REQUIRED_COLUMNS = ["issue_date", "county", "house_number", "street_name"]
STREET_KEYS = ["street", "borocode"]
ADDRESS_KEYS = ["borocode", "street", "house_number"]


def standardize_tickets(
    violations: DataFrame,
    aliases: Mapping | DataFrame = COUNTY_ALIASES,
    strip_letters: bool = True,
) -> DataFrame:
    """Add normalized join and grouping keys to each ticket without dropping any rows.

    ``street`` is the lowercase street name, ``house_number`` is parsed as an integer, ``borocode`` is mapped from the
    county and ``year`` is parsed from the date suffix; each is null if it cannot be derived. ``complete`` flags rows
    where date, county, house number and street were all populated.
    """
    flagged = violations.withColumn(
        "complete", is_complete(violations, REQUIRED_COLUMNS)
    )
    return _with_street_and_year(
        normalize_house_numbers(flagged, ["house_number"], strip_letters), aliases
    )


def read_tickets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and standardize all tickets in ``data_dir``."""
    return standardize_tickets(
        read_table(spark, data_dir, "violations"),
        read_dimension(spark, data_dir, "county_aliases"),
    )


def read_tickets_without_house_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Like :func:`read_tickets`, but omit house numbers, whose parsing is expensive and cannot be pruned."""
    violations = read_table(spark, data_dir, "violations").drop("house_number")
    return _with_street_and_year(
        violations, read_dimension(spark, data_dir, "county_aliases")
    )


def count_by_address_and_year(
    tickets: DataFrame, years: Iterable[int] = YEARS, by: Sequence[str] = ()
) -> DataFrame:
    """Aggregate tickets by address and the ``by`` columns, with one count column per year.

    Pre-aggregating before joins avoids skew from hot keys, such as an address with a third of all tickets.
    """
    return pivot_counts(tickets, [*by, *ADDRESS_KEYS], "year", years)


def violations_cleaned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return complete tickets with their year, borough code (0 if unknown), street, house number and street side."""
    return (
        read_tickets(spark, data_dir)
        .filter("complete")
        .select("summons_number", "year", *ADDRESS_KEYS)
        .transform(fill_missing, ["borocode"])
        .transform(street_side, "house_number")
    )


def violations_deduplicated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest record for each ticket. ``copies`` counts its records, including duplicates and corrections."""
    return latest_by(
        read_table(spark, data_dir, "violations"),
        ["summons_number"],
        ["loaded_at"],
        copies="copies",
    )


def address_year_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count tickets per address and year. Unparseable house numbers are grouped into one address per street."""
    return count_by_address_and_year(
        fill_missing(read_tickets(spark, data_dir).filter("complete"), ["borocode"])
    )


def _with_street_and_year(
    violations: DataFrame, aliases: Mapping | DataFrame
) -> DataFrame:
    return (
        violations.withColumnRenamed("street_name", "street")
        .transform(fold_case, ["county", "street"])
        .transform(map_aliases, "county", aliases, "borocode")
        .transform(year_from_suffix, "issue_date")
    )
