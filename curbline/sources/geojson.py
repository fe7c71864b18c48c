"""Read zone layers from GeoJSON."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, from_json, regexp_replace, xxhash64

from curbline.functions.geometry import (
    GEOJSON_GEOMETRY_TYPE,
    parse_geojson_multipolygon,
    map_vertices,
)
from curbline.functions.names import quoted

ZONE_PROPERTIES = ("borough", "neighborhood")
EPSG_DEGREES = 4326

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "_broken",
}


def read_zones(
    spark: SparkSession,
    path: str,
    properties: Sequence[str] = ZONE_PROPERTIES,
    id_property: str | None = None,
) -> DataFrame:
    """Read a GeoJSON FeatureCollection as ``zone_id``, the string ``properties`` and ``geometry``.

    By default, ``zone_id`` is the feature's 0-based position in the file. A multi-file layer is read in parallel and
    requires an integer ``id_property`` instead.
    """
    files_df = spark.read.text(path, wholetext=True).select(
        regexp_replace("value", r"^\uFEFF", "").alias("text")
    )
    if id_property is None:
        if len(files_df.inputFiles()) > 1:
            raise ValueError(
                f"{path} holds several files, so positions are not unique: name an id_property."
            )
        return explode_features(files_df, "text", properties)
    features_df = explode_features(
        files_df,
        "text",
        list(dict.fromkeys([*properties, id_property])),
        position="_position",
    )
    return features_df.selectExpr(
        f"bigint({quoted(id_property)}) AS zone_id",
        *map(quoted, properties),
        "geometry",
    )


def explode_features(
    df: DataFrame,
    geojson_col: str,
    properties: Sequence[str] = ZONE_PROPERTIES,
    position: str = "zone_id",
) -> DataFrame:
    """Like :func:`explode_features_with_crs`, but drop ``epsg`` and fail on any CRS other than longitude/latitude."""
    crs_label_sql = "coalesce('EPSG:' || epsg, 'in an unknown system')"
    error_sql = f"raise_error('Zones must be given in longitude and latitude, not ' || {crs_label_sql})"
    validated_geometry = expr(f"if(epsg = {EPSG_DEGREES}, geometry, {error_sql})")
    return (
        explode_features_with_crs(df, geojson_col, properties, position)
        .withColumn("geometry", validated_geometry)
        .drop("epsg")
    )


def explode_features_with_crs(
    df: DataFrame,
    geojson_col: str,
    properties: Sequence[str] = ZONE_PROPERTIES,
    position: str = "zone_id",
) -> DataFrame:
    """Explode a FeatureCollection column into one row per feature, with ``properties``, ``geometry`` and ``epsg``.

    ``epsg`` is the code of the collection's declared CRS, or null if it is not recognized. Input that is not a
    FeatureCollection yields no rows. A non-polygonal feature keeps its ``position`` and has a null geometry.
    Z coordinates are dropped. Each collection is exploded in one task, then repartitioned for parsing on all cores.
    """
    property_types = ", ".join(f"{quoted(name)}: string" for name in properties)
    feature_schema = (
        f"properties struct<{property_types}>, geometry {GEOJSON_GEOMETRY_TYPE}"
    )
    other_cols = [quoted(name) for name in df.columns if name != geojson_col]
    # Parse features as strings first, so a malformed one cannot null out the others or shift their positions.
    collection_schema = (
        "type string, crs string, features array<string>, _broken string"
    )
    features_sql = "if(_collection.type = 'FeatureCollection' AND _collection._broken IS NULL, _collection.features, NULL)"
    crs_name_sql = "lower(get_json_object(_collection.crs, '$.properties.name'))"
    crs_code_sql = rf"try_cast(regexp_extract({crs_name_sql}, r'^(?:epsg:|urn:ogc:def:crs:epsg::)(\d+)\z') AS int)"
    epsg_sql = f"if(_collection.crs IS NULL OR endswith({crs_name_sql}, 'crs84'), {EPSG_DEGREES}, {crs_code_sql}) AS epsg"
    return (
        df.select(
            *other_cols,
            from_json(
                quoted(geojson_col), collection_schema, _STRICT_JSON_OPTIONS
            ).alias("_collection"),
        )
        .selectExpr(
            *other_cols, epsg_sql, f"posexplode({features_sql}) AS (_index, _feature)"
        )
        .repartition(
            df.sparkSession.sparkContext.defaultParallelism,
            xxhash64("_index", "_feature"),
        )
        .withColumn("_feature", from_json("_feature", feature_schema))
        .select(*other_cols, "epsg", "_index", "_feature.*")
        .withColumn("geometry", parse_geojson_multipolygon("geometry"))
        .select(
            *other_cols,
            expr(f"bigint(_index) AS {quoted(position)}"),
            *(f"properties.{quoted(name)}" for name in properties),
            map_vertices("geometry", ("get(vertex, 0)", "get(vertex, 1)")).alias(
                "geometry"
            ),
            "epsg",
        )
    )


def parse_zones(zones_df: DataFrame, geojson_col: str = "geojson") -> DataFrame:
    """Replace a column of GeoJSON geometries with a parsed ``geometry`` column, null for non-polygonal input."""
    return (
        zones_df.withColumn(
            "_shape", from_json(quoted(geojson_col), GEOJSON_GEOMETRY_TYPE)
        )
        .withColumn("geometry", parse_geojson_multipolygon("_shape"))
        .drop("_shape", geojson_col)
    )
