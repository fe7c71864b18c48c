"""Yearly ticket counts and trend reports per street segment."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from curbline.functions import trend
from curbline.functions.addresses import COUNTY_ALIASES
from curbline.operators.aggregates import (
    get_count_column_names,
    deduplicate,
    sum_by,
    add_trend_slope,
)
from curbline.operators.cleaning import fill_missing
from curbline.operators.components import with_components
from curbline.operators.ranges import AddressIndex
from curbline.operators.ranking import top_k_per_group
from curbline.plans.batches import (
    BATCH_YEAR,
    find_changed_years,
    subtract_applied_counts,
)
from curbline.plans.parking.streets import (
    read_centerlines,
    read_segment_ids,
    read_street_index,
    build_segment_links,
    build_street_index,
)
from curbline.plans.parking.tickets import (
    read_tickets,
    standardize_tickets,
    count_by_address_and_year,
)
from curbline.plans.years import (
    YEAR_COUNT_COLUMNS,
    IN_REPORT_YEARS,
    COUNT_COLUMN_BY_YEAR,
    YEARS,
)
from curbline.sources.batch_table import BatchTable, add_up
from curbline.sources.tables import read_dimension, read_table
from curbline.workspace import checkpoint, new_scratch_path

SEGMENT_COUNTS_SCHEMA = ", ".join(
    f"{name} bigint" for name in ["physicalid", *YEAR_COUNT_COLUMNS]
)


def segment_violation_trends(
    violations: DataFrame,
    centerlines: DataFrame,
    years: Sequence[int] = YEARS,
    strip_letters: bool = True,
    dedupe: str = "address",
    aliases: Mapping | DataFrame = COUNTY_ALIASES,
) -> DataFrame:
    """Count tickets per street segment and year, and add the least-squares slope ``ols_coef``.

    A ticket counts once for each segment that matches its address. Segments with tickets only outside ``years`` get
    zero counts; segments with no tickets are omitted.

    Two options reproduce legacy results. With ``strip_letters=False``, house numbers like 12A are unmatched. With
    ``dedupe='count_vector'``, addresses on the same segment with identical yearly counts are treated as duplicates.
    """
    if dedupe not in ("address", "count_vector"):
        raise ValueError(f"dedupe must be 'address' or 'count_vector', not {dedupe!r}")
    count_columns = get_count_column_names(years)
    address_counts = count_by_address_and_year(
        standardize_tickets(violations, aliases, strip_letters).filter("complete"),
        years,
    )
    matches = (
        build_street_index(centerlines)
        .match(address_counts, "house_number")
        .select("physicalid", *count_columns.values())
    )
    if dedupe == "count_vector":
        matches = deduplicate(matches)
    return add_trend_slope(
        sum_by(matches, ["physicalid"], count_columns.values()), count_columns
    )


def count_matches_by_year(
    tickets: DataFrame,
    index: AddressIndex,
    keys: Sequence[str],
    by: Sequence[str] = (),
    summed: bool = True,
) -> DataFrame:
    """Join tickets to ``index`` and count them per year, grouped by ticket columns ``by`` and matched columns ``keys``.

    With ``summed=False``, each group keeps one row per address, which saves a shuffle if the caller aggregates later.
    """
    matches = index.match(count_by_address_and_year(tickets, by=by), "house_number")
    return (
        sum_by(matches, [*by, *keys], YEAR_COUNT_COLUMNS)
        if summed
        else matches.select(*by, *keys, *YEAR_COUNT_COLUMNS)
    )


def segment_trend_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trend slope, R-squared and next-year forecast for every segment, including those without tickets."""
    segments = read_segment_ids(spark, data_dir)
    return fill_missing(
        segments.join(_count_segment_tickets(spark, data_dir), "physicalid", "left"),
        YEAR_COUNT_COLUMNS,
    ).select(
        "physicalid",
        trend.total(COUNT_COLUMN_BY_YEAR).alias("violations"),
        trend.slope(COUNT_COLUMN_BY_YEAR).alias("slope"),
        trend.r_squared(COUNT_COLUMN_BY_YEAR).alias("r_squared"),
        F.round(trend.fitted_value(COUNT_COLUMN_BY_YEAR, YEARS.stop), 1).alias(
            f"forecast_{YEARS.stop}"
        ),
    )


def top_rising_segments(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Return the ``k`` segments with the fastest-growing ticket counts in each borough."""
    rising_segments = add_trend_slope(
        _count_segment_tickets(spark, data_dir, "borocode"), COUNT_COLUMN_BY_YEAR
    ).filter("ols_coef > 0")
    return top_k_per_group(
        rising_segments, ["borocode"], "ols_coef", "physicalid", k, rank="place"
    ).select(
        "borocode",
        "place",
        "physicalid",
        trend.total(COUNT_COLUMN_BY_YEAR).alias("violations"),
        "ols_coef",
    )


def rising_violation_corridors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group connected segments with rising ticket counts into corridors and compute each corridor's combined slope.

    Each corridor is labeled by its minimum segment ID.
    """
    rising_segments = checkpoint(
        _count_segment_tickets(spark, data_dir).filter(
            trend.slope(COUNT_COLUMN_BY_YEAR) > 0
        )
    )
    edges = build_segment_links(
        read_centerlines(spark, data_dir).join(
            rising_segments, "physicalid", "left_semi"
        )
    )
    corridor_segments = with_components(
        rising_segments, "physicalid", edges
    ).selectExpr("*", "component AS corridor", "1L AS segments")
    return add_trend_slope(
        sum_by(corridor_segments, ["corridor"], ["segments", *YEAR_COUNT_COLUMNS]),
        COUNT_COLUMN_BY_YEAR,
    ).drop(*YEAR_COUNT_COLUMNS)


def segment_counts_table(spark: SparkSession, path: str) -> BatchTable:
    """Return the table of yearly counts per segment maintained by :func:`segment_trends_incremental`."""
    return BatchTable(spark, path, SEGMENT_COUNTS_SCHEMA, ["physicalid"], add_up)


def segment_trends_incremental(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert yearly ticket batches into the segment counts table at ``output``, skipping batches already applied.

    New segments are inserted, matched segments are incremented, and the rest are unchanged. A year with late-arriving
    tickets is recounted and merged as a delta, regardless of arrival order. Returns the table history: the cumulative
    counts of each affected segment after each ``batch_year``.
    """
    table = segment_counts_table(
        spark, output or new_scratch_path(spark, "segment-counts")
    )
    batches, violations = find_changed_years(
        read_table(spark, data_dir, "violations"), table
    )
    tickets = standardize_tickets(
        violations, read_dimension(spark, data_dir, "county_aliases")
    ).filter("complete")
    # Batch names are longer than addresses, so carry only the batch year through the address join.
    tickets_with_batch_year = tickets.withColumn("batch", expr(BATCH_YEAR))
    recounts = count_matches_by_year(
        tickets_with_batch_year,
        read_street_index(spark, data_dir),
        ["physicalid"],
        by=["batch"],
        summed=False,
    )
    table.apply_each(
        batches, subtract_applied_counts(recounts, batches, table, YEAR_COUNT_COLUMNS)
    )

    changes = table.changes().selectExpr("*", f"{BATCH_YEAR} AS batch_year")
    running_total_exprs = (
        f"sum({name}) OVER (PARTITION BY physicalid ORDER BY batch_year) AS {name}"
        for name in YEAR_COUNT_COLUMNS
    )
    history = sum_by(
        changes.repartition("physicalid"),
        ["batch_year", "physicalid"],
        YEAR_COUNT_COLUMNS,
    )
    return add_trend_slope(
        history.selectExpr("batch_year", "physicalid", *running_total_exprs),
        COUNT_COLUMN_BY_YEAR,
    )


def _count_segment_tickets(spark: SparkSession, data_dir: str, *keys: str) -> DataFrame:
    tickets = read_tickets(spark, data_dir).filter(IN_REPORT_YEARS)
    return count_matches_by_year(
        tickets, read_street_index(spark, data_dir), [*keys, "physicalid"]
    )
