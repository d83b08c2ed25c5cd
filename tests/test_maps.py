"""Tests for concession geometry, using shapes with known expected results."""

import json
from pathlib import Path
from random import Random

from pyspark.sql.functions import col
from pytest import approx

from tests.support import make_box, feature, make_df, make_layer, make_ring, values
from wellbook.functions import geometry
from wellbook.plans.maps import polygons, queries
from wellbook.plans.maps.area_map import AreaMap
from wellbook.settings import DEFAULTS
from wellbook.sources.geojson import read_features
from wellbook.storage.scratch import materialize

POLYGON_WITH_HOLE = [make_box(0, 0, 10, 10), make_box(4, 4, 6, 6)]
DEGENERATE_POLYGON = [make_ring((0, 0), (1, 3), (2, 6))]


def load_features(*layers):
    return materialize(read_features(make_df("map_layers", layers), DEFAULTS.region))


def make_area_map(area_names, *layers):
    return AreaMap(
        make_df("entity_id string, entity_name string", area_names.items()),
        load_features(*layers),
    )


def test_feature_status_is_first_failed_check():
    polygon_3d = [[[*point, z] for z, point in enumerate(make_box(0, 0, 1, 1))]]
    cases = [
        ("ok", feature("A", "", polygon_3d)),
        ("unsupported_geometry", feature("A", "", [])),
        ("unsupported_geometry", {"geometry": "none"}),
        ("unsupported_geometry", 7),
        ("bad_ring", feature("A", "", [make_box(0, 0, 900, 1)[:-1]])),
        (
            "outside_region",
            feature("A", "", POLYGON_WITH_HOLE, [make_box(0, 0, 500, 1)]),
        ),
    ]
    actual = values(
        load_features(make_layer(1, *[shape for _, shape in cases])),
        "feature_no",
        "status",
    )
    assert [status for _, status in actual] == [status for status, _ in cases]


def test_reads_layers_from_geojson_files(spark, tmp_path):
    (tmp_path / "sheets").mkdir()
    document = json.loads(make_layer(4, feature("A", "", POLYGON_WITH_HOLE))["geojson"])
    (tmp_path / "sheets" / "4.geojson").write_text(json.dumps(document, indent=2))
    features_df = queries.geojson_features(spark, str(tmp_path))
    assert values(features_df, "layer_id", "status", "hole_count") == [(4, "ok", 1)]


def test_measure_parts_subtracts_holes_and_ignores_winding_order():
    parts = [DEGENERATE_POLYGON, POLYGON_WITH_HOLE, [make_box(20, 0, 32, 8)[::-1]]]
    measures_df = polygons.measure_parts(
        load_features(make_layer(1, feature("A", "", *parts)))
    )
    assert values(
        measures_df, "part_no", "area", "centroid_lon", "centroid_inside", "is_largest"
    ) == [
        (0, 0.0, None, False, False),
        (1, approx(0.0096), -69.95, False, True),
        (2, approx(0.0096), -69.74, True, False),
    ]


def test_mapped_area_requires_matching_id_and_name_and_anchor_outside_holes(out):
    layer = make_layer(
        1,
        feature(" A1 ", "AREA-UNO", POLYGON_WITH_HOLE),
        feature("A1", "área uno", [make_box(20, 20, 21, 21)]),
        feature("A2", "Área Uno", POLYGON_WITH_HOLE),
        feature("A3", "Flat", DEGENERATE_POLYGON),
    )
    area_names = {"A1": "Área Uno", "A2": "Área Dos", "A3": "Flat"}
    area_map = make_area_map(
        area_names, layer, make_layer(2, geojson=layer["geojson"][:-1])
    )
    columns = ["area_id", "status", "part_count", "anchor_lon", "anchor_lat"]
    assert values(area_map.areas, *columns) == [
        ("A1", "mapped", 2, -69.95, -39.9125),
        ("A2", "unmatched", 0, None, None),
        ("A3", "no_anchor", 1, None, None),
    ]

    def read_output(name):
        paths = Path(out, name).glob("*.json")
        return [
            json.loads(line) for path in paths for line in path.read_text().splitlines()
        ]

    area_map.write(out)
    (area_feature,) = read_output("features")
    assert area_feature["geometry"]["type"] == "MultiPolygon"
    assert area_feature["geometry"]["coordinates"] == [
        POLYGON_WITH_HOLE,
        [make_box(20, 20, 21, 21)],
    ]
    assert area_feature["properties"]["anchor"] == [-69.95, -39.9125]
    assert [row["area_id"] for row in read_output("unmatched")] == ["A2"]
    assert [row["status"] for row in read_output("rejected")] == ["invalid_document"]
    assert json.loads(Path(out, "map.json").read_text())["max_lon"] == -69.79


def test_area_with_many_parts_is_merged_into_one_feature_in_source_order():
    parts = [[make_box(x / 4, 0, x / 4 + 1, 1)] for x in range(1001)]
    layers = [
        make_layer(2, feature("A", "a", *parts[600:])),
        make_layer(1, feature("A", "a", *parts[:600])),
    ]
    (area_feature,) = make_area_map({"A": "a"}, *layers).geojson().collect()
    min_lons = [part[0][0][0] for part in area_feature.geometry.coordinates]
    assert min_lons == approx([part[0][0][0] for part in parts], abs=1e-7)


def test_point_in_polygon_join_matches_brute_force(as_if_huge):
    rng = Random(3)
    boxes = []
    for _ in range(60):
        x, y, size = rng.randrange(100), rng.randrange(100), rng.choice([1, 3, 20, 150])
        boxes.append((x, y, x + size, y + rng.choice([1, size])))
    points = [
        (n, rng.randrange(120) + 0.5, rng.randrange(120) + 0.5) for n in range(300)
    ]
    expected = [
        (point_id, feature_no)
        for point_id, x, y in points
        for feature_no, (west, south, east, north) in enumerate(boxes)
        if west < x < east and south < y < north
    ]
    x, y = geometry.to_grid(col("x") / 100 - 70), geometry.to_grid(col("y") / 100 - 40)
    points_df = make_df("spot int, x double, y double", points).withColumn(
        "point", geometry.point(x, y)
    )
    parts_df = polygons.explode_parts(
        load_features(make_layer(1, *[feature("", "", [make_box(*b)]) for b in boxes]))
    )
    assert (
        values(
            polygons.point_in_polygon_join(points_df, parts_df), "spot", "feature_no"
        )
        == expected
    )
