"""Small views over tickets and centerlines for inspecting individual steps of the segment report."""

from pyspark.sql import DataFrame, SparkSession

from curbline.functions.addresses import COUNTY_ALIASES
from curbline.operators.aggregates import (
    compute_concentration,
    count_by,
    deduplicate,
    pivot_counts,
    sum_by,
    add_trend_slope,
)
from curbline.operators.cleaning import (
    drop_incomplete,
    fill_missing,
    fold_case,
    map_aliases,
    normalize_house_numbers,
    select_and_rename,
    stack_aliases,
    street_side,
    year_from_suffix,
)
from curbline.operators.ranges import address_range_join
from curbline.operators.ranking import top_k_per_group, pivot_ranked
from curbline.plans.parking.streets import (
    NAME_COLUMNS,
    read_segment_ids,
    read_street_index,
    segment_name_ranges,
)
from curbline.plans.parking.tickets import (
    ADDRESS_KEYS,
    REQUIRED_COLUMNS,
    STREET_KEYS,
    read_tickets,
    read_tickets_without_house_numbers,
)
from curbline.plans.years import YEAR_COUNT_COLUMNS, COUNT_COLUMN_BY_YEAR, YEARS
from curbline.sources.tables import read_table


def ticket_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select each ticket's ID and raw address, omitting the vehicle columns."""
    column_mapping = {
        "summons_number": "ticket",
        "county": "county",
        "street_name": "street",
        "house_number": "house",
    }
    return select_and_rename(read_table(spark, data_dir, "violations"), column_mapping)


def complete_tickets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return tickets that have a date, county, house number and street."""
    return drop_incomplete(
        read_table(spark, data_dir, "violations"), REQUIRED_COLUMNS
    ).select("summons_number", *REQUIRED_COLUMNS)


def distinct_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate ticket records, ignoring their load timestamp."""
    return deduplicate(read_table(spark, data_dir, "violations").drop("loaded_at"))


def tickets_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count tickets by the year suffix of their issue date, exposing out-of-range years and other date formats."""
    return count_by(
        year_from_suffix(read_table(spark, data_dir, "violations"), "issue_date"),
        ["year"],
        "violations",
    )


def house_number_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct raw house number with its ticket count and parsed value."""
    raw_counts = count_by(
        read_table(spark, data_dir, "violations"), ["house_number"], "violations"
    )
    house_numbers = raw_counts.selectExpr(
        "house_number AS written", "violations", "house_number AS number"
    )
    return normalize_house_numbers(house_numbers, ["number"])


def county_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each county spelling with its ticket count and borough code. Code 0 marks candidates for new aliases."""
    county_counts = count_by(
        fold_case(read_table(spark, data_dir, "violations"), ["county"]),
        ["county"],
        "violations",
    )
    return map_aliases(county_counts, "county", COUNTY_ALIASES, "borocode", default=0)


def tickets_per_street_side(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count complete tickets on the odd and even sides of each street."""
    tickets = street_side(
        read_tickets(spark, data_dir).filter("complete"), "house_number"
    )
    return count_by(tickets, ["borocode", "street", "odd"], "violations")


def segment_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot each centerline row into a row for its label and, if different, one for its full name."""
    return stack_aliases(
        read_table(spark, data_dir, "centerlines").select("physicalid", *NAME_COLUMNS),
        NAME_COLUMNS,
        "name",
    )


def address_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each distinct ticket address to every address range that contains it."""
    addresses = read_tickets(spark, data_dir).select(*ADDRESS_KEYS).distinct()
    ranges = segment_name_ranges(spark, data_dir)
    return address_range_join(
        addresses,
        ranges,
        STREET_KEYS,
        "house_number",
        ("l_low", "l_high"),
        ("r_low", "r_high"),
    )


def segment_ticket_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the all-time ticket count per segment, with 0 for segments without tickets."""
    address_counts = count_by(read_tickets(spark, data_dir), ADDRESS_KEYS, "violations")
    totals = sum_by(
        read_street_index(spark, data_dir).match(address_counts, "house_number"),
        ["physicalid"],
        ["violations"],
    )
    return fill_missing(
        read_segment_ids(spark, data_dir).join(totals, "physicalid", "left"),
        ["violations"],
    )


def offence_year_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count tickets per borough and offence, with one column per year."""
    return pivot_counts(
        read_tickets_without_house_numbers(spark, data_dir),
        ["borocode", "violation_code"],
        "year",
        YEARS,
    )


def borough_year_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count tickets per borough, with one column per year."""
    return sum_by(
        offence_year_counts(spark, data_dir), ["borocode"], YEAR_COUNT_COLUMNS
    )


def offence_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the slope of yearly ticket counts per borough and offence."""
    return add_trend_slope(
        offence_year_counts(spark, data_dir), COUNT_COLUMN_BY_YEAR
    ).drop(*YEAR_COUNT_COLUMNS)


def offence_plate_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ticket count, distinct plate count and most-ticketed plate's share for each offence."""
    concentration = compute_concentration(
        read_table(spark, data_dir, "violations"), ["violation_code"], "plate_id"
    )
    return concentration.withColumnsRenamed(
        {"total": "violations", "members": "plates"}
    )


def top_borough_offences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three most frequent offences per borough in long format."""
    tickets = read_tickets_without_house_numbers(spark, data_dir).selectExpr(
        "borocode", "violation_code AS code"
    )
    return top_k_per_group(
        count_by(tickets.filter("code IS NOT NULL"), ["borocode", "code"]),
        ["borocode"],
        "n",
        "code",
    )


def top_borough_offences_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three most frequent offences per borough in wide format."""
    return pivot_ranked(
        top_borough_offences(spark, data_dir), ["borocode"], ["code", "n"]
    )
