"""Find gaps in the house number ranges covered by street segments."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from curbline.operators.aggregates import count_by, sum_by
from curbline.operators.ranges import AddressIndex
from curbline.plans.parking.streets import (
    build_side_ranges,
    read_centerlines,
    get_street_names,
    trim_ranges_to_parity,
)
from curbline.plans.parking.tickets import ADDRESS_KEYS, STREET_KEYS, read_tickets
from curbline.workspace import checkpoint

_SIDE_KEYS = [*STREET_KEYS, "odd"]
_GAP_KEYS = [*_SIDE_KEYS, "low", "high"]
_HOUSE_NUMBER_UPPER_BOUND = 2**31
_BLOCK_BITS = 16


def segment_range_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every gap in house number coverage per street side, with its ticket count.

    The gap above the highest range is open-ended and has a null ``last_number``. Gaps with many tickets show where
    the centerline data needs correcting.
    """
    gaps = checkpoint(find_range_gaps(read_centerlines(spark, data_dir)))
    tickets = read_tickets(spark, data_dir).dropna(subset=ADDRESS_KEYS)
    address_counts = checkpoint(
        count_by(tickets, ADDRESS_KEYS, "violations")
    ).selectExpr("*", "house_number % 2 AS odd")
    bounded_matches = AddressIndex.of_ranges(
        gaps.filter("high IS NOT NULL"), STREET_KEYS
    ).match(address_counts, "house_number")
    unbounded_matches = address_counts.join(
        gaps.filter("high IS NULL"), _SIDE_KEYS
    ).filter("house_number >= low")
    counts = gaps.selectExpr(*_GAP_KEYS, "0L AS violations")
    for matches in (bounded_matches, unbounded_matches):
        counts = counts.union(matches.select(*counts.columns))
    return sum_by(counts, _GAP_KEYS, ["violations"]).selectExpr(
        "borocode",
        "street",
        "if(odd = 1, 'L', 'R') AS side",
        "int(low) AS first_number",
        "int(high) AS last_number",
        "violations",
    )


def find_range_gaps(centerlines: DataFrame) -> DataFrame:
    """Return the uncovered intervals (``low`` to ``high``) of positive house numbers for both sides of every street.

    A gap ends just before a range that starts above the maximum ``high`` of all preceding ranges. That running maximum
    is computed across blocks of numbers and then within each block, so no window partition exceeds 32,769 rows
    regardless of street length.
    """
    ranges = trim_ranges_to_parity(build_side_ranges(centerlines)).select(
        *_SIDE_KEYS, "low", "high"
    )
    sides = get_street_names(centerlines).selectExpr(
        *STREET_KEYS, "explode(array(0, 1)) AS odd"
    )
    range_starts = checkpoint(
        ranges.union(
            sides.selectExpr(*_SIDE_KEYS, f"{_HOUSE_NUMBER_UPPER_BOUND} + odd", "NULL")
        )
        .filter("borocode IS NOT NULL")
        .groupBy(*_SIDE_KEYS, "low")
        .agg(expr("max(high) AS high"))
        .selectExpr("*", f"shiftright(low, {_BLOCK_BITS}) AS block")
    )

    def preceding_max_sql(partition_by: list[str], order_by: str) -> str:
        window_frame = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
        return f"max(high) OVER (PARTITION BY {', '.join(partition_by)} ORDER BY {order_by} {window_frame})"

    blocks = range_starts.groupBy(*_SIDE_KEYS, "block").agg(expr("max(high) AS high"))
    return (
        range_starts.join(
            blocks.selectExpr(
                *_SIDE_KEYS,
                "block",
                f"{preceding_max_sql(_SIDE_KEYS, 'block')} AS carried",
            ),
            [*_SIDE_KEYS, "block"],
        )
        .selectExpr(
            *_SIDE_KEYS,
            "low AS next",
            f"greatest(carried, {preceding_max_sql([*_SIDE_KEYS, 'block'], 'low')}, -odd) + 2L AS free",
        )
        .filter("free < next")
        .selectExpr(
            *_SIDE_KEYS,
            "free AS low",
            f"if(next < {_HOUSE_NUMBER_UPPER_BOUND}, next - 2, NULL) AS high",
        )
    )
