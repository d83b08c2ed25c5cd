"""Match polygons to producing areas and compute an anchor point for each area's symbol."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count,
    count_if,
    desc,
    flatten,
    isnull,
    lit,
    sort_array,
    struct,
    transform,
)

from wellbook.functions import geometry
from wellbook.functions.geometry import to_degrees, to_grid
from wellbook.functions.numbers import zero_if_null
from wellbook.functions.rules import first_matching_label
from wellbook.functions.text import match_key
from wellbook.operators.joins import lookup
from wellbook.operators.ordered import top_n_per_group
from wellbook.plans.maps.polygons import (
    PART_KEY,
    point_in_polygon_join,
    explode_parts,
    with_anchor_point,
)
from wellbook.session import run_in_parallel
from wellbook.sources.formats import write_json_lines
from wellbook.sources.geojson import FEATURE_KEY
from wellbook.storage import files
from wellbook.storage.scratch import materialize

_EXTENT_AGGREGATES = {
    "min_lon": F.min,
    "min_lat": F.min,
    "max_lon": F.max,
    "max_lat": F.max,
}


class AreaMap:
    """Features matched to areas by exact ID and normalized name, with no fuzzy matching.

    ``area_names`` has each area's ``entity_id`` and ``entity_name``; ``features`` is a materialized
    result of ``read_features``.
    """

    def __init__(self, area_names: DataFrame, features: DataFrame) -> None:
        self.features = features
        catalog = materialize(
            area_names.select("entity_id", "entity_name").toDF("area_id", "area_name")
        )
        valid = features.filter(col("status") == "ok").withColumnRenamed(
            "area_code", "area_id"
        )
        id_matches = lookup(valid, catalog, ["area_id"])
        matched = id_matches.filter(
            match_key(col("area_label")) == match_key(col("area_name"))
        )
        self.parts = materialize(
            explode_parts(matched.select("area_id", *FEATURE_KEY, "parts"))
        )
        self.areas = materialize(self._locate(catalog))

    @property
    def anchors(self) -> DataFrame:
        """The mapped areas with their anchor points."""
        mapped = self.areas.filter(col("status") == "mapped")
        return mapped.select("area_id", "anchor_lon", "anchor_lat")

    def overview(self) -> DataFrame:
        """Return the bounding box of all matched polygons, with total and mapped area counts."""
        return self.areas.agg(
            count("*").alias("area_count"),
            count_if(col("status") == "mapped").alias("mapped_count"),
            *[agg_fn(name).alias(name) for name, agg_fn in _EXTENT_AGGREGATES.items()],
        )

    def containment(self) -> DataFrame:
        """Join each anchor to every feature containing it; other areas' features are overlaps."""
        anchor = geometry.point(to_grid(col("anchor_lon")), to_grid(col("anchor_lat")))
        pairs = point_in_polygon_join(
            self.anchors.select("area_id", anchor.alias("point")),
            explode_parts(self.features.select(*FEATURE_KEY, "area_code", "parts")),
        )
        is_own = (col("area_code") == col("area_id")).alias("is_own")
        return pairs.select("area_id", *FEATURE_KEY, "area_code", is_own).distinct()

    def geojson(self) -> DataFrame:
        """Return one MultiPolygon feature per mapped area, with its parts in source order."""
        mapped = self.areas.filter(col("status") == "mapped").drop(*_EXTENT_AGGREGATES)
        coordinates = transform(
            "polygon",
            lambda ring: transform(
                ring, lambda p: array(to_degrees(p.x), to_degrees(p.y))
            ),
        )
        part = struct(*PART_KEY, coordinates.alias("rings"))
        multipolygons = (
            lookup(self.parts, mapped, ["area_id"])
            .groupBy("area_id", "area_name", "anchor_lon", "anchor_lat")
            .agg(sort_array(collect_list(part))["rings"].alias("coordinates"))
        )
        anchor = array("anchor_lon", "anchor_lat").alias("anchor")
        return multipolygons.select(
            lit("Feature").alias("type"),
            col("area_id").alias("id"),
            struct("area_id", "area_name", anchor).alias("properties"),
            struct(lit("MultiPolygon").alias("type"), "coordinates").alias("geometry"),
        )

    def write(self, folder: str) -> None:
        """Write the features, unmatched IDs, rejected input and overall bounds to a new folder."""
        spark = self.areas.sparkSession
        files.raise_if_exists(spark, folder)
        staging_path = files.make_staging_path(folder)
        unmatched = self.areas.filter(col("status") == "unmatched").select(
            "area_id", "area_name"
        )
        rejected = self.features.filter(col("status") != "ok").drop("parts")
        run_in_parallel(
            spark,
            lambda: write_json_lines(self.geojson(), f"{staging_path}/features"),
            lambda: write_json_lines(unmatched, f"{staging_path}/unmatched"),
            lambda: write_json_lines(rejected, f"{staging_path}/rejected"),
            lambda: files.write_json(
                spark, f"{staging_path}/map.json", self.overview().first().asDict()
            ),
        )
        files.publish(spark, staging_path, folder)

    def _locate(self, catalog: DataFrame) -> DataFrame:
        """Compute each area's bounding box over all its parts, and an anchor in the largest one."""
        part_bounds = self.parts.withColumns(geometry.bounds(flatten("polygon")))
        extents = part_bounds.groupBy("area_id").agg(
            count("*").alias("part_count"),
            *[agg_fn(name).alias(name) for name, agg_fn in _EXTENT_AGGREGATES.items()],
        )
        with_area = self.parts.withColumn("area", geometry.area(col("polygon")))
        anchors = with_anchor_point(
            top_n_per_group(with_area, ["area_id"], [desc("area"), *PART_KEY])
        )
        failure_conditions = {
            "unmatched": isnull("part_count"),
            "no_anchor": isnull("anchor_lon"),
        }
        return catalog.join(extents.join(anchors, "area_id"), "area_id", "left").select(
            "area_id",
            "area_name",
            first_matching_label(failure_conditions, otherwise="mapped").alias(
                "status"
            ),
            zero_if_null("part_count").alias("part_count"),
            "anchor_lon",
            "anchor_lat",
            *_EXTENT_AGGREGATES,
        )
