"""Geometry measures and point-in-polygon joins for concession polygons."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    array_position,
    array_size,
    ceil,
    col,
    collect_set,
    explode,
    flatten,
    floor,
    get,
    greatest,
    lit,
    log2,
    posexplode_outer,
    rint,
    sequence,
    transform,
    when,
)

from wellbook.functions import geometry
from wellbook.functions.geometry import to_degrees
from wellbook.functions.reshape import alias_columns
from wellbook.operators.joins import salted_join
from wellbook.sources.geojson import FEATURE_KEY

PART_KEY = [*FEATURE_KEY, "part_no"]


def describe_features(features: DataFrame) -> DataFrame:
    """Compute each feature's part, hole and point counts and bounding box; null if invalid."""
    rings = flatten("parts")
    points = flatten(rings)
    counts = {
        "part_count": array_size("parts"),
        "hole_count": array_size(rings) - array_size("parts"),
        "point_count": array_size(points),
    }
    return features.dropna(subset="feature_no").select(
        *FEATURE_KEY,
        "area_code",
        "area_label",
        "status",
        *[count.cast("bigint").alias(name) for name, count in counts.items()],
        *alias_columns(geometry.bounds(points)),
    )


def explode_parts(features: DataFrame) -> DataFrame:
    """Explode valid features into one row per part, with its ``part_no`` and ``polygon``."""
    # An inner explode would add a filter on ``parts`` that parses every document a second time.
    parts = features.select("*", posexplode_outer("parts").alias("part_no", "polygon"))
    return parts.dropna(subset="part_no").drop("parts")


def measure_parts(features: DataFrame) -> DataFrame:
    """Compute each part's area and outer-ring centroid, and whether it contains that centroid."""
    with_areas = features.withColumn("areas", transform("parts", geometry.area))
    with_areas = with_areas.withColumn(
        "largest", array_position("areas", array_max("areas")) - 1
    )
    polygon = col("polygon")
    centroid = col("centroid")
    with_centroid = explode_parts(with_areas).withColumn(
        "centroid", geometry.centroid(polygon[0])
    )
    return with_centroid.select(
        *PART_KEY,
        get("areas", "part_no").alias("area"),
        to_degrees(centroid.x).alias("centroid_lon"),
        to_degrees(centroid.y).alias("centroid_lat"),
        geometry.contains(polygon, centroid).alias("centroid_inside"),
        (col("part_no") == col("largest")).alias("is_largest"),
    )


def with_anchor_point(parts: DataFrame) -> DataFrame:
    """Add an interior point to each polygon: its centroid if inside, else a scan-line midpoint."""
    polygon = col("polygon")
    centroid = col("centroid")
    anchor = col("anchor")
    interior_centroid = when(geometry.contains(polygon, centroid), centroid)
    with_anchor = parts.withColumn(
        "centroid", geometry.centroid(polygon[0])
    ).withColumn(
        "anchor", interior_centroid.otherwise(geometry.widest_span_midpoint(polygon))
    )
    return with_anchor.select(
        *parts.columns,
        to_degrees(rint(anchor.x)).alias("anchor_lon"),
        to_degrees(rint(anchor.y)).alias("anchor_lat"),
    )


def point_in_polygon_join(points: DataFrame, parts: DataFrame) -> DataFrame:
    """Join each ``point`` to every ``polygon`` that contains it, using an equi-join on grid cells.

    The spatial index is a hierarchical grid with power-of-two cell sizes. Each polygon is indexed
    at the finest level where it spans at most 2x2 cells, and each point probes one cell per level
    in use. This avoids replicating large polygons across many cells and comparing small ones with
    distant points. Cells with very many points are salted to handle skew.
    """
    outer_ring = col("polygon")[0]
    west, east, south, north = (
        col(name) for name in ("west", "east", "south", "north")
    )
    with_bbox = parts.withColumns(
        {
            "west": array_min(outer_ring["x"]),
            "east": array_max(outer_ring["x"]),
            "south": array_min(outer_ring["y"]),
            "north": array_max(outer_ring["y"]),
        }
    ).withColumn("grid", ceil(log2(greatest(east - west, north - south, lit(1.0)))))
    polygon_cells = with_bbox.withColumn(
        "column", explode(sequence(_grid_cell_index(west), _grid_cell_index(east)))
    )
    polygon_cells = polygon_cells.withColumn(
        "row", explode(sequence(_grid_cell_index(south), _grid_cell_index(north)))
    )

    # The earth is under 2^32 grid units wide, which bounds the number of grid levels.
    grid_levels = lit(with_bbox.agg(collect_set("grid")).first()[0]).cast(
        "array<bigint>"
    )
    point = col("point")
    probes = points.withColumn("grid", explode(grid_levels))
    probes = probes.withColumns(
        {"column": _grid_cell_index(point.x), "row": _grid_cell_index(point.y)}
    )
    in_bbox = point.x.between(west, east) & point.y.between(south, north)
    candidates = salted_join(probes, polygon_cells, ["column", "row", "grid"])
    matched = candidates.filter(in_bbox & geometry.contains(col("polygon"), point))
    return matched.select(*points.columns, *parts.columns)


def _grid_cell_index(coordinate: Column) -> Column:
    return floor(coordinate / F.pow(2.0, "grid"))
