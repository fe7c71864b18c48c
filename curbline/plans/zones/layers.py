"""Load the city's zone layers, project them to state plane feet and match points to zones."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, when

from curbline.functions.geometry import is_in_lon_lat_range, planar_area
from curbline.operators.aggregates import count_by
from curbline.operators.cleaning import with_computed
from curbline.operators.containment import ZoneIndex
from curbline.operators.spatial import (
    index_zones,
    make_points,
    project_points,
    project_zones,
    zone_boxes,
    zone_vertices,
)
from curbline.sources.geojson import (
    EPSG_DEGREES,
    explode_features_with_crs,
    explode_features,
    parse_zones,
)
from curbline.sources.sinks import write_table
from curbline.sources.tables import read_table
from curbline.workspace import new_scratch_path

# Neighborhoods are 1-2 miles wide. Point-in-polygon tests need much smaller cells; bounding boxes can use coarse ones.
EDGE_CELL_FEET = 1000
BOX_CELL_FEET = 5000
# Legacy reports treated a match on the first zone in a file as no match.
LEGACY_SKIPPED_ZONES = (0,)

_EPSG_FEET = 2263


def read_zone_layer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the neighborhood zones, with ``geometry`` in degrees."""
    return parse_zones(read_table(spark, data_dir, "zones"))


def read_other_layers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the features of the additional zone layers, numbered within each ``layer``, with ``geometry`` in degrees."""
    return explode_features(read_table(spark, data_dir, "zone_files"), "file_text")


def build_zone_index(
    zones: DataFrame, cell_feet: float | None = EDGE_CELL_FEET, layer: str | None = None
) -> ZoneIndex:
    """Project zones from degrees to feet and build a spatial index for :func:`locate`.

    The default cell size suits zones within a city. Pass ``cell_feet=None`` to derive it from zones of any size.
    """
    return ZoneIndex(project_zones(zones), cell_feet, layer)


def read_zone_index(spark: SparkSession, data_dir: str) -> ZoneIndex:
    """Read the neighborhood zones and index them with :func:`build_zone_index`."""
    return build_zone_index(read_zone_layer(spark, data_dir))


def project_to_feet(df: DataFrame, prefixes: Sequence[str]) -> DataFrame:
    """Project each ``{prefix}_lon``, ``{prefix}_lat`` pair to ``{prefix}_x``, ``{prefix}_y`` in state plane feet."""
    for prefix in prefixes:
        df = project_points(
            make_points(df, f"{prefix}_lon", f"{prefix}_lat", f"{prefix}_"),
            f"{prefix}_x",
            f"{prefix}_y",
        )
    return df


def locate(
    df: DataFrame, index: ZoneIndex, prefixes: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Apply :func:`project_to_feet` and add ``{prefix}_zone`` for each prefix. ``how='left'`` keeps unmatched rows."""
    point_cols = {
        f"{prefix}_zone": (f"{prefix}_x", f"{prefix}_y") for prefix in prefixes
    }
    return index.locate(project_to_feet(df, prefixes), point_cols, how)


def zone_layers_load(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load the GeoJSON feature collections into one zone table at ``output``, and return it."""
    return write_table(
        read_other_layers(spark, data_dir),
        output or new_scratch_path(spark, "zone-layers"),
    )


def zone_layers_checked(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the additional zone layers, returning each feature's declared CRS, status and area in square feet.

    ``status`` is the first that applies: ``foreign_crs`` (neither degrees nor state plane feet), ``no_polygon``,
    ``out_of_range`` (declared as degrees but outside the longitude/latitude range), or ``ok``.
    """
    features = explode_features_with_crs(
        read_table(spark, data_dir, "zone_files"), "file_text"
    )
    in_degrees = col("epsg").eqNullSafe(EPSG_DEGREES)
    status = (
        when(~in_degrees & ~col("epsg").eqNullSafe(_EPSG_FEET), "foreign_crs")
        .when(
            expr("coalesce(array_size(flatten(flatten(geometry))), 0) = 0"),
            "no_polygon",
        )
        .when(in_degrees & ~is_in_lon_lat_range("geometry"), "out_of_range")
        .otherwise("ok")
    )
    validated = project_zones(
        with_computed(features, {"status": status, "declared": col("geometry")})
    )
    geometry_feet = when(
        col("status") == "ok",
        when(in_degrees, col("geometry")).otherwise(col("declared")),
    )
    return validated.withColumn("geometry", geometry_feet).select(
        "layer",
        "zone_id",
        "epsg",
        "status",
        planar_area("geometry").alias("square_feet"),
    )


def zone_vertices_projected(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the neighborhood zone vertices in feet, with their zone ID and polygon, ring and vertex indexes."""
    return zone_vertices(project_zones(read_zone_layer(spark, data_dir)))


def zone_box_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a spatial index table of zone bounding boxes in feet, with one row per box and overlapping grid cell."""
    return index_zones(project_zones(read_zone_layer(spark, data_dir)), BOX_CELL_FEET)


def layer_extents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bounding box width and height, in feet, of each feature in the additional layers."""
    return zone_boxes(
        project_zones(read_other_layers(spark, data_dir)), ["layer", "zone_id"]
    ).selectExpr(
        "layer",
        "zone_id",
        "round(max_x - min_x, 1) AS width_feet",
        "round(max_y - min_y, 1) AS height_feet",
    )


def layer_cell_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count bounding boxes per grid cell in each additional layer, i.e. the per-point cost of a bounding box join."""
    cells = index_zones(
        project_zones(read_other_layers(spark, data_dir)),
        BOX_CELL_FEET,
        ["layer", "zone_id"],
    )
    return count_by(cells, ["layer", "cell_x", "cell_y"], "features")
