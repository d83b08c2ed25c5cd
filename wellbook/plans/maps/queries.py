"""Entry points for the map jobs, which read from a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession

from wellbook.plans.maps import polygons, symbols
from wellbook.plans.maps.area_map import AreaMap
from wellbook.plans.warehouse.entities import AREA
from wellbook.plans.warehouse.models import Models
from wellbook.session import run_in_parallel
from wellbook.settings import DEFAULTS, Settings
from wellbook.sources.geojson import read_features
from wellbook.sources.tables import Tables
from wellbook.storage.scratch import materialize, make_scratch_path


def geojson_features(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Read the concession features of all map sheets and validate their rings and coordinates.

    Rows are keyed by sheet and feature position. Sheets with invalid JSON produce no rows.
    """
    features = read_features(Tables(spark, data_dir)["map_layers"], settings.region)
    return polygons.describe_features(features)


def polygon_measures(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute each concession polygon's area and centroid, and whether it contains the centroid.

    Returns one row per part of each valid feature. Coordinates in degrees are treated as planar,
    which is accurate enough to compare the parts of one area.
    """
    features = read_features(Tables(spark, data_dir)["map_layers"], settings.region)
    return polygons.measure_parts(features)


def area_map_compile(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    out_dir: str | None = None,
) -> DataFrame:
    """Match polygons to producing areas, compute their anchor points, and write the map.

    Returns one row per area, with status 'mapped', 'no_anchor' or 'unmatched'. ``out_dir`` must not
    already exist.
    """
    _, area_map = _build_area_map(Tables(spark, data_dir), settings)
    area_map.write(out_dir or make_scratch_path(spark, "map"))
    return area_map.areas


def geometry_bounds(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute the bounding box of the whole map and the number of mapped areas.

    Returns a single row.
    """
    _, area_map = _build_area_map(Tables(spark, data_dir), settings)
    return area_map.overview()


def anchor_containment(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find every polygon that contains an area's anchor, to detect overlapping concessions.

    Returns one row per area and containing feature. Rows with ``is_own`` confirm the anchor; all
    others are overlaps.
    """
    _, area_map = _build_area_map(Tables(spark, data_dir), settings)
    return area_map.containment()


def map_coverage(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute the share of each month's production that comes from mapped areas.

    Rows are keyed by fluid and month. Display the result with the map as a coverage caveat.
    """
    models, area_map = _build_area_map(Tables(spark, data_dir), settings)
    return symbols.map_coverage(models.volume_panel, area_map.anchors)


def map_symbols(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Size and place a proportional circle for every mapped area and month, in volume or USD.

    The largest circle for each fluid, month and mode has radius 28.
    """
    models, area_map = _build_area_map(Tables(spark, data_dir), settings)
    return symbols.map_symbols(models.panel, area_map.anchors)


def _build_area_map(tables: Tables, settings: Settings) -> tuple[Models, AreaMap]:
    models = Models(tables, settings, [AREA])
    area_names, features = run_in_parallel(
        tables.spark,
        lambda: models.names,
        lambda: materialize(read_features(tables["map_layers"], settings.region)),
    )
    return models, AreaMap(area_names, features)
