"""Join tickets to street segments to report locations, top violation codes and distinct vehicle counts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from curbline.functions.sketches import distinct_sketch, estimate_union_cardinality
from curbline.operators.aggregates import count_by, sum_by
from curbline.operators.cleaning import drop_incomplete, fold_case
from curbline.operators.ranges import AddressIndex
from curbline.operators.ranking import top_k_per_group, pivot_ranked
from curbline.operators.spatial import extract_line_endpoints
from curbline.plans.parking.streets import (
    LEFT_RANGE_COLUMNS,
    RIGHT_RANGE_COLUMNS,
    build_side_ranges,
    read_centerlines,
    read_street_index,
)
from curbline.plans.parking.tickets import (
    ADDRESS_KEYS,
    STREET_KEYS,
    read_tickets,
    standardize_tickets,
)
from curbline.sources.tables import read_dimension, read_table

_HOT_ADDRESS_SAMPLE_FRACTION = 0.01


def violation_segment_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per ticket and matching segment, with the ``side`` of the street (L or R)."""
    violations = read_table(spark, data_dir, "violations").selectExpr(
        "*", "_metadata.row_index AS row_index"
    )
    violations = drop_incomplete(violations, ["county", "house_number", "street_name"])
    aliases = read_dimension(spark, data_dir, "county_aliases")
    tickets = standardize_tickets(violations, aliases)
    sampled_tickets = standardize_tickets(
        violations.sample(_HOT_ADDRESS_SAMPLE_FRACTION, seed=0), aliases
    )
    matches = read_street_index(spark, data_dir).match_crowded(
        tickets, "house_number", sampled_tickets, salt="row_index"
    )
    return matches.selectExpr(
        "summons_number",
        "physicalid",
        "house_number",
        "if(house_number % 2 = 1, 'L', 'R') AS side",
    )


def address_geocodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Geocode each ticketed address by linearly interpolating its house number between the segment's endpoints.

    If an address matches multiple segments, the one with the lowest ID is used.
    """
    segments = extract_line_endpoints(read_centerlines(spark, data_dir), "the_geom")
    side_ranges = (
        build_side_ranges(segments)
        .drop(*LEFT_RANGE_COLUMNS, *RIGHT_RANGE_COLUMNS)
        .distinct()
    )
    addresses = read_tickets(spark, data_dir).select(*ADDRESS_KEYS).distinct()
    fraction_sql = "if(low = high, 0.5D, (house_number - low) / (high - low))"
    lon, lat = (
        f"start_{axis} + {fraction_sql} * (end_{axis} - start_{axis}) AS {axis}"
        for axis in ("lon", "lat")
    )
    return (
        AddressIndex.of_ranges(side_ranges, STREET_KEYS)
        .match(addresses, "house_number")
        .groupBy(*ADDRESS_KEYS)
        .agg(expr(f"min(struct(physicalid, {lon}, {lat})) AS place"))
        .select(*ADDRESS_KEYS, "place.*")
    )


def segment_top_violation_codes(
    spark: SparkSession, data_dir: str, k: int = 3
) -> DataFrame:
    """Return each segment's ``k`` most frequent violation codes and their counts, pivoted into columns."""
    tickets = (
        read_tickets(spark, data_dir)
        .withColumnRenamed("violation_code", "code")
        .filter("code IS NOT NULL")
    )
    matches = read_street_index(spark, data_dir).match(
        count_by(tickets, [*ADDRESS_KEYS, "code"]), "house_number"
    )
    ranked = top_k_per_group(
        sum_by(matches, ["physicalid", "code"], ["n"]), ["physicalid"], "n", "code", k
    )
    return pivot_ranked(ranked, ["physicalid"], ["code", "n"], k=k)


def approx_plates_per_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ticket count and approximate distinct vehicle count per segment.

    Comparing the two distinguishes repeat offenders from widespread violations. Plate sketches are built per address
    before the join, then merged per segment.
    """
    address_sketches = (
        fold_case(read_tickets(spark, data_dir), ["plate_id"])
        .groupBy(*ADDRESS_KEYS)
        .agg(expr("count(*) AS n"), distinct_sketch("plate_id").alias("sketch"))
    )
    return (
        read_street_index(spark, data_dir)
        .match(address_sketches, "house_number")
        .groupBy("physicalid")
        .agg(
            expr("sum(n) AS violations"),
            estimate_union_cardinality("sketch").alias("plates"),
        )
    )
