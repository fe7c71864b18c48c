"""Street centerline transformations: address ranges and segment connectivity."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from curbline.operators.aggregates import deduplicate, add_group_aggregate
from curbline.operators.cleaning import (
    drop_incomplete,
    fold_case,
    normalize_house_numbers,
    stack_aliases,
)
from curbline.operators.components import with_components
from curbline.operators.ranges import AddressIndex, explode_street_sides
from curbline.operators.spatial import extract_line_endpoints
from curbline.plans.parking.tickets import STREET_KEYS
from curbline.sources.tables import read_table
from curbline.workspace import checkpoint

NAME_COLUMNS = ["st_label", "full_stree"]
LEFT_RANGE_COLUMNS = ("l_low_hn", "l_high_hn")
RIGHT_RANGE_COLUMNS = ("r_low_hn", "r_high_hn")


def read_centerlines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the street centerlines, partitioned across cores to parse range bounds and geometry in parallel."""
    return read_table(spark, data_dir, "centerlines", spread=True)


def read_segment_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the distinct ``physicalid`` values from the centerlines table."""
    return read_table(spark, data_dir, "centerlines").select("physicalid").distinct()


def explode_street_names(centerlines: DataFrame) -> DataFrame:
    """Explode each centerline row into one row per lowercase name, stored in ``street``."""
    return drop_incomplete(
        stack_aliases(fold_case(centerlines, NAME_COLUMNS), NAME_COLUMNS, "street"),
        ["street"],
    )


def get_street_names(centerlines: DataFrame) -> DataFrame:
    """Return the distinct street names in each borough."""
    return explode_street_names(centerlines).select(*STREET_KEYS).distinct()


def build_address_ranges(centerlines: DataFrame) -> DataFrame:
    """Parse range bounds as integers and apply :func:`explode_street_names`. Bounds containing letters become null."""
    return explode_street_names(
        normalize_house_numbers(
            centerlines,
            [*LEFT_RANGE_COLUMNS, *RIGHT_RANGE_COLUMNS],
            strip_letters=False,
        )
    )


def build_side_ranges(centerlines: DataFrame) -> DataFrame:
    """Explode :func:`build_address_ranges` into one row per valid street side. Odd numbers are on the left."""
    return explode_street_sides(
        build_address_ranges(centerlines),
        odd_range=LEFT_RANGE_COLUMNS,
        even_range=RIGHT_RANGE_COLUMNS,
    )


def trim_ranges_to_parity(side_ranges: DataFrame) -> DataFrame:
    """Trim each range so that both bounds match its side's parity, and drop empty ranges."""
    trimmed_bounds = {
        "low": expr("bigint(low) + (low % 2 ^ odd)"),
        "high": expr("high - (high % 2 ^ odd)"),
    }
    return side_ranges.withColumns(trimmed_bounds).filter("low <= high")


def build_street_index(
    centerlines: DataFrame, id_column: str = "physicalid"
) -> AddressIndex:
    """Build an index that matches an address once per covering segment, or per value of another ``id_column``."""
    return AddressIndex.of_owners(
        build_side_ranges(centerlines), STREET_KEYS, id_column
    )


def read_street_index(spark: SparkSession, data_dir: str) -> AddressIndex:
    """Read the centerlines in ``data_dir`` and index them with :func:`build_street_index`."""
    return build_street_index(read_centerlines(spark, data_dir))


def build_segment_links(centerlines: DataFrame) -> DataFrame:
    """Build an edge list (``a``, ``b``) connecting segments that share an endpoint.

    Each segment is linked to the minimum segment ID at the endpoint, so a junction of n segments yields n edges
    instead of n squared.
    """
    lines = extract_line_endpoints(
        centerlines.selectExpr("physicalid AS a", "the_geom"), "the_geom"
    )
    endpoints = checkpoint(
        lines.selectExpr(
            "a", "stack(2, start_lon, start_lat, end_lon, end_lat) AS (lon, lat)"
        )
    )
    return add_group_aggregate(endpoints, ["lon", "lat"], "min(a)", "b").select(
        "a", "b"
    )


def segment_name_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the address lookup table: distinct combinations of segment, street name and numeric address ranges."""
    bound_exprs = (
        f"{name} AS {name.removesuffix('_hn')}"
        for name in (*LEFT_RANGE_COLUMNS, *RIGHT_RANGE_COLUMNS)
    )
    ranges = build_address_ranges(read_centerlines(spark, data_dir))
    return deduplicate(
        ranges.selectExpr("physicalid", "borocode", "street", *bound_exprs)
    )


def segment_range_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find segment pairs whose address ranges overlap on the same side of a street, with the bounds of the overlap.

    Two ranges overlap if and only if one contains the other's lower bound. Looking up each lower bound in the address
    index therefore avoids a pairwise comparison of a street's segments.
    """
    side_ranges = trim_ranges_to_parity(
        build_side_ranges(read_centerlines(spark, data_dir))
    )
    ranges = side_ranges.select(
        "physicalid", *STREET_KEYS, "odd", "low", "high"
    ).distinct()
    range_starts = ranges.selectExpr(
        "physicalid AS other",
        *STREET_KEYS,
        "int(low) AS first_number",
        "high AS other_high",
    )
    return (
        AddressIndex.of_ranges(ranges, STREET_KEYS)
        .match(range_starts, "first_number")
        .filter("physicalid != other")
        .groupBy(
            expr("least(physicalid, other) AS physicalid_a"),
            expr("greatest(physicalid, other) AS physicalid_b"),
            expr("if(first_number % 2 = 1, 'L', 'R') AS side"),
        )
        .agg(
            expr("min(first_number) AS first_number"),
            expr("max(least(high, other_high)) AS last_number"),
        )
    )


def street_network_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each segment's connected component, labeled by its minimum segment ID, and the component size."""
    edges = build_segment_links(read_centerlines(spark, data_dir))
    components = with_components(read_segment_ids(spark, data_dir), "physicalid", edges)
    return components.withColumnRenamed("component_size", "segments")
