"""Tests for coordinate projection, the bounding box join and the point-in-polygon join."""

import random

import pyarrow as pa
import pytest

from curbline.functions.geometry import MULTIPOLYGON_TYPE
from curbline.functions.projection import EPSG_2263, LambertConic
from curbline.kernels.edges import cut_into_cells
from curbline.operators.containment import (
    origin_destination_join,
    point_in_polygon_join,
)
from curbline.operators.spatial import (
    bbox_join,
    make_points,
    project_points,
    project_zones,
    zone_vertices,
)
from curbline.plans.zones.layers import read_zone_layer
from tests.support import assert_rows_equal, create_df, to_sorted_rows

ZONE_SCHEMA = f"zone_id long, geometry {MULTIPOLYGON_TYPE}"
POINT_SCHEMA = "x double, y double"


def make_rectangle_ring(west, south, east, north):
    return [[west, south], [east, south], [east, north], [west, north], [west, south]]


ZONES = [
    (0, [[make_rectangle_ring(0, 0, 4, 4), make_rectangle_ring(1, 1, 2, 2)]]),
    (1, [[make_rectangle_ring(4, 0, 8, 4)]]),
    (2, [[make_rectangle_ring(6, 2, 10, 6)], [[[20, 0], [24, 0], [20, 4], [20, 0]]]]),
]


@pytest.mark.parametrize(
    "crs, position, expected",
    [
        (EPSG_2263, (-74, 40 + 1 / 6), (984250, 0)),
        (EPSG_2263, (-73.9857, 40.7484), (988212.24, 211939.28)),
        # Snyder's worked example, on the Clarke 1866 ellipsoid.
        (
            LambertConic(
                (33, 45),
                -96,
                23,
                semi_major_axis=6378206.4,
                inverse_flattening=294.9786982,
            ),
            (-75, 35),
            (1894410.9, 1564649.5),
        ),
    ],
)
def test_projection_of_known_points(spark, crs, position, expected):
    projected_df = project_points(create_df(spark, POINT_SCHEMA, [position]), crs=crs)
    assert tuple(projected_df.first()) == pytest.approx(expected, abs=0.05)


def test_zone_and_point_projections_match_exactly(spark, supplied):
    zones = read_zone_layer(spark, supplied)
    assert to_sorted_rows(zone_vertices(project_zones(zones))) == to_sorted_rows(
        project_points(zone_vertices(zones))
    )


def test_make_points_requires_valid_longitude_and_latitude(spark):
    raw_coordinates = [
        ("-74", " 40.7 "),
        ("180", "-90"),
        ("x", "1"),
        ("NaN", "1"),
        ("1", "90.1"),
        ("1", None),
    ]
    points = make_points(
        create_df(spark, "lon string, lat string", raw_coordinates), "lon", "lat"
    ).select("x", "y")
    assert_rows_equal(points, [(-74, 40.7), (180, -90), *[(None, None)] * 4])


@pytest.mark.parametrize("cell_size", [0.7, 1, 50, None])
def test_point_in_polygon_join_assigns_expected_zones(spark, cell_size):
    expected = [
        (3, 3, 0),
        (3, 3, 0),
        (0.5, 1, 0),  # the ray runs along an edge of the hole
        (1.5, 1.5, None),  # in the hole
        (1, 1.5, None),  # on the hole's edge
        (4, 2, None),  # on a shared edge
        (0, 0, None),  # on a vertex
        (7, 3, 1),  # in two zones
        (8, 3, 2),  # on one zone's edge, inside another
        (21, 1, 2),  # in the zone's second polygon
        (23, 3, None),  # in that polygon's bounding box only
        (-1, -1, None),
        (1e300, -1e300, None),
        (None, 1, None),
    ]
    points = create_df(spark, POINT_SCHEMA, [row[:2] for row in expected])
    joined_df = point_in_polygon_join(
        points, create_df(spark, ZONE_SCHEMA, ZONES), how="left", cell_size=cell_size
    )
    assert_rows_equal(joined_df, expected)


def locate_point_in_ring(x, y, ring) -> str:
    """Classify a point as "in", "on" or "out" by ray casting. Exact for the small multiples of 0.5 used here."""
    crossings = 0
    for (ax, ay), (bx, by) in zip(ring, ring[1:] + ring[:1]):
        cross_product = (bx - ax) * (y - ay) - (by - ay) * (x - ax)
        if (
            cross_product == 0
            and min(ax, bx) <= x <= max(ax, bx)
            and min(ay, by) <= y <= max(ay, by)
        ):
            return "on"
        crossings += (ax > x) != (bx > x) and (cross_product < 0) == (bx > ax)
    return "in" if crossings % 2 else "out"


def find_min_containing_zone_id(x, y, zones):
    def contains_point(exterior, *holes):
        return locate_point_in_ring(x, y, exterior) == "in" and all(
            locate_point_in_ring(x, y, hole) == "out" for hole in holes
        )

    return min(
        (
            zone_id
            for zone_id, geometry in zones
            if any(contains_point(*polygon) for polygon in geometry)
        ),
        default=None,
    )


@pytest.mark.parametrize(
    "seed, cell_size", [(1, 0.3), (2, 1), (3, 2), (4, 2.5), (5, 100)]
)
def test_spatial_joins_match_brute_force_on_self_intersecting_rings(
    spark, seed, cell_size
):
    """Vertices and points share a lattice with the grid, so edges, corners and cell boundaries often coincide."""
    rng = random.Random(seed)

    def make_random_ring():
        return [
            [rng.randint(-9, 9), rng.randint(-9, 9)] for _ in range(rng.randint(3, 7))
        ]

    zones = [
        (
            n,
            [
                [make_random_ring() for _ in range(rng.randint(1, 3))]
                for _ in range(rng.randint(1, 2))
            ],
        )
        for n in (5, -1, 3, 0)
    ]
    lattice = [(x / 2, y / 2) for x in range(-20, 21) for y in range(-20, 21)]
    points_df = create_df(spark, POINT_SCHEMA, lattice)
    zones_df = create_df(spark, ZONE_SCHEMA, zones).repartition(3)

    joined_df = point_in_polygon_join(
        points_df, zones_df, how="left", cell_size=cell_size
    )
    assert_rows_equal(
        joined_df,
        [(x, y, find_min_containing_zone_id(x, y, zones)) for x, y in lattice],
    )

    expected_bbox_matches = []
    for zone_id, geometry in zones:
        xs, ys = zip(
            *(vertex for polygon in geometry for ring in polygon for vertex in ring)
        )
        expected_bbox_matches += [
            (x, y, zone_id)
            for x, y in lattice
            if min(xs) <= x <= max(xs) and min(ys) <= y <= max(ys)
        ]
    assert_rows_equal(
        bbox_join(points_df, zones_df, cell_size=cell_size), expected_bbox_matches
    )


def test_point_in_polygon_join_ignores_invalid_geometries(either_spark):
    invalid_geometries = [
        None,
        [],
        [[]],
        [None],
        [[[]]],
        [[None, make_rectangle_ring(0, 0, 4, 4)]],
        [[[[1], None, [float("nan"), 1], [3, 3]]]],
    ]
    zones = create_df(
        either_spark, ZONE_SCHEMA, [*enumerate(invalid_geometries), (None, ZONES[0][1])]
    )
    assert_rows_equal(
        point_in_polygon_join(
            create_df(either_spark, POINT_SCHEMA, [(3, 3), (3, 2)]), zones
        ),
        [],
    )


def test_origin_destination_join_requires_both_endpoints_to_match(either_spark):
    trips = create_df(
        either_spark,
        "a int, b int, c int, d int",
        [(3, 3, 5, 1), (3, 3, 3, 3), (3, 3, 4, 2), (9, 9, 5, 1)],
    )
    joined_df = origin_destination_join(
        trips, create_df(either_spark, ZONE_SCHEMA, ZONES), ("a", "b"), ("c", "d")
    )
    assert_rows_equal(joined_df, [(3, 3, 5, 1, 0, 1), (3, 3, 3, 3, 0, 0)])


def test_only_boundary_cells_store_edges():
    geometry_with_hole = [
        [
            make_rectangle_ring(0.5, 0.5, 8.5, 8.5),
            make_rectangle_ring(3.5, 3.5, 5.5, 5.5),
        ]
    ]
    zones = pa.record_batch(
        {"zone_id": [7], "geometry": [geometry_with_hole], "layer": [""]}
    )
    (cells,) = cut_into_cells([zones], cell_size=1)
    middle_row = [
        "border" if cell["edges"] else cell["zone"]
        for cell in cells.to_pylist()
        if cell["cell_y"] == 4
    ]
    assert middle_row == ["border", 7, 7, "border", None, "border", 7, 7, "border"]
