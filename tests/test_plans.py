"""Tests for the physical plan properties needed to scale to large datasets."""

import re

import pytest
from pyspark.sql import DataFrameWriter

from curbline.catalog import discover_reports
from curbline.functions.geometry import MULTIPOLYGON_TYPE
from curbline.operators.aggregates import add_group_aggregate
from curbline.operators.containment import point_in_polygon_join
from curbline.operators.ranges import AddressIndex
from curbline.plans.parking.trends import segment_trends_incremental
from curbline.workspace import BROADCAST_LIMIT_SETTING
from tests.support import create_df, collect_shuffle_metrics

REPORTS = discover_reports()


@pytest.fixture
def plan_of(spark, supplied, capsys):
    def explain_report(name, session=spark):
        REPORTS[name](session, supplied).explain("formatted")
        return capsys.readouterr().out

    return explain_report


@pytest.mark.parametrize(
    "name",
    [
        "segment_range_overlaps",
        "segment_violation_trends",
        "street_name_suggestions",
        "top_destinations_by_borough",
        "word_count",
        "zone_layer_crosswalk",
        "zone_pickups_in_hour",
    ],
)
def test_reports_use_equi_joins_and_avoid_row_at_a_time_udfs(plan_of, name):
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|BatchEvalPython", plan_of(name)
    )


def test_segment_report_prunes_columns_and_pushes_down_filters(plan_of):
    plan = plan_of("segment_violation_trends")
    assert (
        "struct<issue_date:string,county:string,house_number:string,street_name:string>"
        in plan
    )
    assert re.search(r"PushedFilters: .*IsNotNull\(house_number\)", plan)


@pytest.mark.parametrize(
    "name",
    [
        "offence_year_counts",
        "borough_year_counts",
        "offence_trends",
        "top_borough_offences",
        "top_borough_offences_wide",
    ],
)
def test_reports_without_addresses_do_not_read_house_numbers(plan_of, name):
    assert "house_number" not in plan_of(name)


def test_centerlines_are_scanned_once(spark, supplied, capsys):
    report = REPORTS["segment_violation_trends"](spark, supplied)
    report.collect()
    report.explain()
    final_plan, _ = capsys.readouterr().out.split("== Initial Plan ==")
    assert final_plan.count("FileScan parquet [physicalid") == 1


def test_yearly_merges_prune_address_columns_and_avoid_duplicate_shuffles(
    cramped_spark, odd, monkeypatch
):
    written_dfs = []
    original_write = DataFrameWriter.parquet

    def record_write(writer, *args, **options):
        written_dfs.append(writer._df)
        original_write(writer, *args, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_write)
    segment_trends_incremental(cramped_spark, odd)
    shuffle_schemas = [schema for schema, _ in collect_shuffle_metrics(written_dfs[0])]
    assert not any(
        re.search("batch:string|_probe", schema)
        for schema in shuffle_schemas
        if "house_number" in schema
    )
    assert (
        sum("batch" in schema and "physicalid" in schema for schema in shuffle_schemas)
        == 1
    )
    assert len(shuffle_schemas) == len(set(shuffle_schemas))


def test_segment_matching_pushes_down_null_house_number_filter(plan_of):
    assert re.search(
        r"PushedFilters: .*IsNotNull\(house_number\)",
        plan_of("violation_segment_matches"),
    )


@pytest.mark.parametrize(
    "name", ["trip_duration_model", "complaint_product_classifier"]
)
def test_models_do_not_shuffle_by_hour_zone_label_or_term(spark, plan_of, name):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set("spark.sql.adaptive.forceOptimizeSkewedJoin", False)
    assert set(re.findall(r"hashpartitioning\((\w+)#", plan_of(name, session))) <= {
        "_key",
        "complaint_id",
    }


def test_pickup_and_dropoff_zones_are_assigned_in_one_pass_without_shuffle(
    spark, plan_of
):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    plan = plan_of("trips_with_both_zones", session)
    assert len(re.findall(r"\) ArrowEvalPython", plan)) == 1
    assert ") Exchange" not in plan


def test_ranking_applies_window_group_limit_before_shuffle(plan_of):
    assert re.search(r"row_number\(\), 100, Partial", plan_of("top_words_by_language"))


@pytest.fixture(scope="module")
def skew_sensitive_spark(spark):
    """Return a session with broadcast joins disabled and a 4 KB skewed partition threshold."""
    session = spark.newSession()
    session.conf.set(BROADCAST_LIMIT_SETTING, 0)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set("spark.sql.adaptive.forceOptimizeSkewedJoin", False)
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "4k"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "4k")
    return session


def at_one_address(rows):
    address_ranges = rows.sparkSession.range(9).selectExpr(
        "id AS key", "1 AS odd", "1 AS low", "9 AS high", "id AS segment"
    )
    return (
        AddressIndex.of_owners(address_ranges, ["key"], "segment")
        .stored()
        .match(rows.selectExpr("*", "7 AS house"), "house")
    )


def at_one_point(rows):
    zones = create_df(
        rows.sparkSession,
        f"zone_id long, geometry {MULTIPOLYGON_TYPE}",
        [(0, [[[[-1, -1], [9, -1], [-1, 9]]]])],
    )
    return point_in_polygon_join(rows, zones, "key", "key", cell_size=1)


def in_one_group(rows):
    return add_group_aggregate(rows, ["key"], "count(*)", "size")


@pytest.mark.parametrize("join", [at_one_address, at_one_point, in_one_group])
def test_shuffle_join_splits_skewed_partitions(skew_sensitive_spark, capsys, join):
    joined_df = join(
        skew_sensitive_spark.range(0, 40_000, 1, 8).selectExpr(
            "id", "if(id % 50 = 0, id, 1) AS key"
        )
    )
    assert joined_df.toArrow().num_rows >= 39_200
    joined_df.explain()
    assert "SortMergeJoin(skew=true)" in capsys.readouterr().out
