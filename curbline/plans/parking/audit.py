"""Data quality reports on tickets that match no street segment or more than one."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from curbline.operators.aggregates import count_by, sum_by
from curbline.operators.cleaning import drop_incomplete, fill_missing
from curbline.operators.spelling import find_one_edit_pairs
from curbline.plans.parking.streets import read_street_index, get_street_names
from curbline.plans.parking.tickets import (
    ADDRESS_KEYS,
    STREET_KEYS,
    read_tickets,
    read_tickets_without_house_numbers,
)
from curbline.sources.tables import read_table
from curbline.workspace import checkpoint


def violation_match_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count all tickets by borough (0 if unknown) and address join outcome, including the reason for a failed match."""
    defect_sql = """CASE
        WHEN NOT complete THEN 'incomplete'
        WHEN borocode IS NULL THEN 'unknown_county'
        WHEN house_number IS NULL THEN 'bad_number'
    END"""
    outcome_sql = """CASE
        WHEN defect IS NOT NULL THEN defect
        WHEN known IS NULL THEN 'unknown_street'
        WHEN matches = 0 THEN 'out_of_range'
        WHEN matches > 1 THEN 'ambiguous'
        ELSE 'matched'
    END"""
    tickets = read_tickets(spark, data_dir).selectExpr(
        *ADDRESS_KEYS, f"{defect_sql} AS defect"
    )
    valid_address_exprs = (
        f"if(defect IS NULL, {name}, NULL) AS {name}"
        for name in ("street", "house_number")
    )
    address_counts = count_by(
        tickets.selectExpr("defect", "borocode", *valid_address_exprs),
        ["defect", *ADDRESS_KEYS],
        "violations",
    )
    match_counts = read_street_index(spark, data_dir).count_matches(
        address_counts, "house_number"
    )
    known_streets = get_street_names(
        read_table(spark, data_dir, "centerlines")
    ).selectExpr("*", "true AS known")
    outcomes = (
        sum_by(match_counts, ["defect", *STREET_KEYS, "matches"], ["violations"])
        .join(known_streets, STREET_KEYS, "left")
        .selectExpr(
            "coalesce(borocode, 0) AS borocode",
            f"{outcome_sql} AS outcome",
            "violations",
        )
    )
    return sum_by(outcomes, ["borocode", "outcome"], ["violations"])


def ambiguous_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ticketed addresses that match multiple segments and therefore inflate the segment report."""
    tickets = read_tickets(spark, data_dir).filter("complete")
    overlap_index = read_street_index(spark, data_dir).contested()
    address_counts = count_by(
        overlap_index.screen(tickets, "house_number"), ADDRESS_KEYS, "violations"
    )
    return (
        overlap_index.match(address_counts, "house_number")
        .groupBy(*ADDRESS_KEYS)
        .agg(
            expr("sort_array(collect_list(physicalid)) AS physicalids"),
            expr("max(violations) AS violations"),
        )
        .filter("size(physicalids) > 1")
    )


def street_name_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count tickets per unknown street name, and suggest a known name in the same borough at edit distance 1."""
    known_streets = get_street_names(read_table(spark, data_dir, "centerlines"))
    street_counts = count_by(
        drop_incomplete(
            read_tickets_without_house_numbers(spark, data_dir), STREET_KEYS
        ),
        STREET_KEYS,
        "violations",
    )
    # Avoid an anti join: Catalyst would push it below the aggregation and shuffle every ticket by street.
    flagged_streets = street_counts.join(
        known_streets.selectExpr("*", "true AS known"), STREET_KEYS, "left"
    )
    unknown_streets = checkpoint(flagged_streets.filter("known IS NULL").drop("known"))
    suggestions = (
        find_one_edit_pairs(
            unknown_streets.select(*STREET_KEYS),
            known_streets,
            "street",
            ["borocode"],
            out="suggestion",
        )
        .groupBy(*STREET_KEYS)
        .agg(expr("count(*) AS candidates"), expr("min(suggestion) AS suggestion"))
    )
    return (
        unknown_streets.join(suggestions, STREET_KEYS, "left")
        .select("borocode", "street", "violations", "candidates", "suggestion")
        .transform(fill_missing, ["candidates"])
    )
