"""Parse concession features from GeoJSON FeatureCollections."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    flatten,
    forall,
    from_json,
    get,
    isnotnull,
    isnull,
    lit,
    posexplode_outer,
    size,
    transform,
    when,
)

from wellbook.functions.geometry import point, to_grid
from wellbook.functions.rules import is_not_true, first_matching_label
from wellbook.functions.text import strip
from wellbook.settings import Region

FEATURE_KEY = ["layer_id", "feature_no"]

# Nested JSON is kept as strings and parsed one level at a time: the depth of the coordinates
# depends on the geometry type, and one malformed feature must not invalidate its whole document.
_FEATURE_SCHEMA = """
    properties struct<SIGLA: string, NOMBRE: string>,
    geometry struct<type: string, coordinates: string>
"""
_POLYGONS_SCHEMA = "array<array<array<array<double>>>>"
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false"}


def read_features(layers_df: DataFrame, region: Region) -> DataFrame:
    """Parse each feature's ``area_code``, ``area_label``, ``status`` and, if valid, its ``parts``.

    A Polygon has a single part. An unparseable document produces one row with a null
    ``feature_no`` and the status 'invalid_document'.
    """
    feature = from_json("text", _FEATURE_SCHEMA).alias("feature")
    geometry_type = col("feature.geometry.type")
    coordinates = col("feature.geometry.coordinates")
    multipolygon_json = when(geometry_type == "MultiPolygon", coordinates)
    multipolygon_json = multipolygon_json.when(
        geometry_type == "Polygon", _wrap_in_json_array(coordinates)
    )
    features_df = (
        _explode_feature_json(layers_df)
        .select(*FEATURE_KEY, feature)
        .select(
            *FEATURE_KEY,
            coalesce(strip(col("feature.properties.SIGLA")), lit("")).alias(
                "area_code"
            ),
            coalesce("feature.properties.NOMBRE", lit("")).alias("area_label"),
            from_json(multipolygon_json, _POLYGONS_SCHEMA).alias("parts"),
        )
    )
    validated_df = features_df.withColumn("status", _status(col("parts"), region))
    return validated_df.withColumn(
        "parts", when(col("status") == "ok", _snap_to_grid(col("parts")))
    )


def parse_json_arrays(json: Column, array_fields: Sequence[str]) -> Column:
    """Parse the given fields of a JSON object as string arrays; null if the JSON is malformed."""
    fields_ddl = ", ".join(f"{name}: array<string>" for name in array_fields)
    # Parse as a single-element array so that trailing content also makes the document invalid.
    documents = from_json(
        _wrap_in_json_array(json), f"array<struct<{fields_ddl}>>", _STRICT_JSON_OPTIONS
    )
    single_document = transform(
        array(documents), lambda docs: when(size(docs) == 1, get(docs, 0))
    )
    return single_document[0]


def _explode_feature_json(layers_df: DataFrame) -> DataFrame:
    """Explode documents into features and repartition, since one layer may hold most of them."""
    if "geojson" in layers_df.columns:
        features = parse_json_arrays(col("geojson"), ["features"])["features"]
        layers_df = layers_df.select("layer_id", features.alias("listed")).select(
            "layer_id",
            isnull("listed").alias("is_invalid"),
            posexplode_outer("listed").alias("feature_no", "text"),
        )
    return layers_df.filter(col("is_invalid") | isnotnull("feature_no")).repartition(
        *FEATURE_KEY
    )


def _wrap_in_json_array(json: Column) -> Column:
    return concat(lit("["), json, lit("]"))


def _status(parts: Column, region: Region) -> Column:
    def is_closed(ring: Column) -> Column:
        first = get(ring, 0)
        last = get(ring, size(ring) - 1)
        return (size(ring) >= 4) & (F.slice(first, 1, 2) == F.slice(last, 1, 2))

    def in_region(position: Column) -> Column:
        lon, lat = get(position, 0), get(position, 1)
        lon_in_bounds = (lon > region.west) & (lon < region.east)
        return lon_in_bounds & (lat > region.south) & (lat < region.north)

    rings = flatten(parts)
    has_rings = (size(parts) > 0) & forall(parts, lambda part: size(part) > 0)
    rejection_rules = {
        "invalid_document": col("feature_no").isNull(),
        "unsupported_geometry": is_not_true(has_rings),
        "bad_ring": is_not_true(forall(rings, is_closed)),
        "outside_region": is_not_true(forall(flatten(rings), in_region)),
    }
    return first_matching_label(rejection_rules, otherwise="ok")


def _snap_to_grid(parts: Column) -> Column:
    """Convert positions to grid points, dropping any elevation."""

    def snap_ring(ring: Column) -> Column:
        return transform(
            ring, lambda position: point(to_grid(position[0]), to_grid(position[1]))
        )

    return transform(parts, lambda part: transform(part, snap_ring))
