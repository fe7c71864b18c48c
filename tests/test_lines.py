"""Tests for the nearest-line join, line-zone overlay and zone file validation."""

import json
import math

import numpy as np
import pytest

from curbline.functions.geometry import MULTIPOLYGON_TYPE
from curbline.operators.lines import sum_lengths_by_zone, explode_line_edges
from curbline.operators.nearest import find_nearest_line
from curbline.operators.spatial import project_zones
from curbline.plans.zones.layers import zone_layers_checked
from curbline.plans.zones.sql import ZONE_LAYERS_CHECKED
from tests.odd_city import make_rectangle_ring
from tests.support import (
    append_rows,
    assert_matches_sql,
    assert_rows_equal,
    create_df,
    to_sorted_rows,
)

EDGE_SCHEMA = "line long, x0 double, y0 double, x1 double, y1 double"
POINT_SCHEMA = "x double, y double"


def test_nearest_line_matches_brute_force_for_near_and_distant_points(spark):
    rng = np.random.default_rng(0)
    starts = rng.normal(0, 10, (600, 2))
    edge_vectors = rng.normal(0, 1, (600, 2)) * rng.choice(
        [0, 1, 30], (600, 1), p=[0.05, 0.9, 0.05]
    )
    points = rng.normal(0, 1, (3000, 2)) * rng.choice([0.01, 10, 2000], (3000, 1))
    offsets = points[:, None] - starts
    edge_fractions = np.clip(
        (offsets * edge_vectors).sum(axis=2)
        / np.maximum((edge_vectors**2).sum(axis=1), 1e-300),
        0,
        1,
    )
    distances = np.linalg.norm(
        offsets - edge_fractions[..., None] * edge_vectors, axis=2
    )
    min_distances = distances.min(axis=1)
    expected = zip(
        *points.T,
        min_distances,
        (distances <= min_distances[:, None] + 0.05).argmax(axis=1),
    )

    edges = create_df(
        spark, EDGE_SCHEMA, list(zip(range(600), *starts.T, *(starts + edge_vectors).T))
    )
    assert_rows_equal(
        find_nearest_line(
            create_df(spark, POINT_SCHEMA, points.tolist()), edges, "line", tie=0.05
        ),
        list(expected),
    )


def test_nearest_line_handles_invalid_points_and_empty_inputs(spark):
    points = create_df(spark, POINT_SCHEMA, [(3, 4), (None, 1), (math.nan, 1)])
    edges = create_df(spark, EDGE_SCHEMA, [(7, -1, 0, 0, 0)])
    assert_rows_equal(find_nearest_line(points, edges, "line"), [(3, 4, 5, 7)])
    assert_rows_equal(
        find_nearest_line(create_df(spark, POINT_SCHEMA, []), edges, "line"), []
    )
    assert_rows_equal(
        find_nearest_line(points, create_df(spark, EDGE_SCHEMA, []), "line"), []
    )


def test_nearest_line_handles_null_ids_duplicates_and_invalid_edges(either_spark):
    points = [(0, 1), (0, 1), (10, 1), (20, 1), (30, 1)]
    null_id_edges = [
        (None, 0, 0, 1, 0),
        (None, 10, 0, 11, 0),
        (9, 10, -0.01, 11, -0.01),
    ]
    tied_edges = [
        (5, 20, 0, 21, 0),
        (5, 20, 0, 21, 0),
        (4, 20, -0.01, 21, -0.01),
        (3, 20, -0.1, 21, -0.1),
    ]
    degenerate_edges = [(0, 30, 1, None, 1), (1, 30, 1, math.nan, 1), (2, 30, 0, 30, 0)]
    edges = create_df(
        either_spark, EDGE_SCHEMA, null_id_edges + tied_edges + degenerate_edges
    )
    assert_rows_equal(
        find_nearest_line(
            create_df(either_spark, POINT_SCHEMA, points), edges, "line", tie=0.05
        ),
        [(0, 1, 1, None), (10, 1, 1, 9), (20, 1, 1, 4), (30, 1, 1, 2)],
    )


def test_nearest_line_evaluates_edges_once_avoids_explode_and_reuses_exchange(
    spark, capsys
):
    edge_row_count = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            edge_row_count.add(batch.num_rows)
            yield batch

    edges = create_df(
        spark, EDGE_SCHEMA, [(line, line, 0, line, 1) for line in range(5)]
    ).mapInArrow(count_rows, EDGE_SCHEMA)
    nearest = find_nearest_line(
        create_df(spark, POINT_SCHEMA, [(0, 2), (4, 3)]), edges, "line"
    )
    assert_rows_equal(nearest, [(0, 2, 1, 0), (4, 3, 2, 4)])
    assert edge_row_count.value == 5
    nearest.explain()
    final_plan, _ = capsys.readouterr().out.split("== Initial Plan ==")
    assert "Generate" not in final_plan
    assert "ReusedExchange" in final_plan


@pytest.mark.parametrize("cell_size", [0.7, 50])
def test_sum_lengths_by_zone_handles_holes_overlaps_corners_and_boundaries(
    spark, cell_size
):
    polygon_with_hole = [
        [[0, 0], [4, 0], [4, 4], [0, 4], [0, 0]],
        [[1, 1], [2, 1], [2, 2], [1, 2]],
    ]
    overlapping_polygon = [[[3, -1], [3, 5], [20, 5], [20, -1], [3, -1]]]
    triangle = [[[10.1, 0.3], [13.1, 4.3], [10, 4], [10.1, 0.3]]]
    zones = create_df(
        spark,
        f"zone_id long, geometry {MULTIPOLYGON_TYPE}",
        [(0, [polygon_with_hole, triangle]), (1, [overlapping_polygon])],
    )
    edges = [
        (1, -1, 1.5, 6, 1.5),
        (2, -1, -1, 1, 1),
        (2, -1, -1, 1, 1),
        (3, 10.1, 0.3, 13.1, 4.3),
        (4, 0, 1, 0, 3),
    ]
    assert_rows_equal(
        sum_lengths_by_zone(
            create_df(spark, EDGE_SCHEMA, edges), zones, ["line"], cell_size
        ).filter("length > 1e-9"),
        [
            (1, None, 2),
            (1, 0, 3),
            (1, 1, 2),
            (2, None, 8**0.5),
            (2, 0, 8**0.5),
            (3, 1, 5),
            (4, None, 2),
        ],
    )


def test_explode_line_edges_drops_malformed_linestrings(spark):
    valid_wkt = [
        "LINESTRING (-74 40, -74 41,-73 41)",
        "linestring Z(-74 40 9, -74 41 9)",
    ]
    malformed_wkt = [
        f"LINESTRING ({vertices})"
        for vertices in ("-74 40", "1 2, 3", "1 2, 3 4, 5 99", "1 2, 3 4, - 5")
    ]
    lines = create_df(
        spark,
        "line int, wkt string",
        list(enumerate([*valid_wkt, *malformed_wkt, "LINESTRING EMPTY", None])),
    )
    assert_rows_equal(
        explode_line_edges(lines, "wkt").select("line"), [(0,), (0,), (1,)]
    )


def test_zone_files_are_validated_and_measured_in_declared_crs(spark, tmp_path):
    geographic_rings = [
        make_rectangle_ring(0, 0, 4, 4)[::-1],
        make_rectangle_ring(1, 1, 2, 2),
    ]
    (projected_rings,) = (
        project_zones(
            create_df(spark, f"geometry {MULTIPOLYGON_TYPE}", [([geographic_rings],)])
        )
        .first()
        .geometry
    )
    layers = [
        (None, geographic_rings, 4326, "ok"),
        ("urn:ogc:def:crs:OGC:1.3:crs84", geographic_rings, 4326, "ok"),
        ("URN:ogc:def:crs:epsg::2263", projected_rings, 2263, "ok"),
        ("EPSG:4326", projected_rings, 4326, "out_of_range"),
        ("EPSG:2263", [[]], 2263, "no_polygon"),
        ("EPSG:3857", projected_rings, 3857, "foreign_crs"),
        ("state plane", projected_rings, None, "foreign_crs"),
    ]
    for layer_id, (crs_name, rings, _, _) in enumerate(layers):
        features = [{"geometry": {"type": "Polygon", "coordinates": rings}}]
        collection = {
            "type": "FeatureCollection",
            "crs": crs_name and {"properties": {"name": crs_name}},
            "features": features,
        }
        append_rows(
            tmp_path,
            "zone_files",
            [{"layer": str(layer_id), "file_text": json.dumps(collection)}],
        )
    report = zone_layers_checked(spark, str(tmp_path))
    assert_matches_sql(report, ZONE_LAYERS_CHECKED, tmp_path)
    rows = to_sorted_rows(report)
    assert [row[2:4] for row in rows] == [layer[2:] for layer in layers]
    assert [row[4] for row in rows] == pytest.approx([rows[0][4]] * 3 + [None] * 4)
