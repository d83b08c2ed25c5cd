"""Tests that GeoJSON map sheets yield the same features whether read in splits or whole."""

import hashlib
import json
from random import Random

from tests.support import make_box, feature, make_df, make_layer, options, values
from wellbook.settings import DEFAULTS
from wellbook.sources.geojson import read_features
from wellbook.sources.tables import Tables


def make_map_sheets():
    """Return valid GeoJSON sheets with edge-case strings and members, plus corrupted copies."""
    labels = ['}, {"features": [{', "\\", '"', '\\"}]', "ñ}😀", "]}", ""]
    features = [
        feature(f"A{n}", labels[n % 7], [make_box(0, 0, n + 1, 1)]) for n in range(200)
    ]
    small_doc = json.dumps(
        {"features": [None, *features[:3], 5, [features[3]], "x"]}, ensure_ascii=False
    )
    members = {
        "crs": {"a": {}},
        "links": [{}, {"features": [{}]}],
        "features": features[:2],
    }
    feature_json = json.dumps(features[0])
    documents = [
        json.dumps({"features": features}, indent=1) + "\n",
        json.dumps({**members, "more": [{}, {}]}),
        f'{{"features": [{feature_json}, {feature_json}], "features": [{feature_json}]}}',
        f'{{"features": [{feature_json}], "features": null}}',
        *[
            small_doc,
            f"\ufeff{small_doc}",
            f"{small_doc} x",
            f"{small_doc},{small_doc}",
            f"[{small_doc}]",
            f"{small_doc}}}",
        ],
        *[
            '{"features": []}',
            '{"features": {}}',
            "{}",
            "}",
            " ",
            f'{{"features": [{feature_json}.5]}}',
        ],
        *[
            small_doc[: end + 1]
            for end, character in enumerate(small_doc)
            if character == "}"
        ],
    ]
    deletion_offsets = Random(0).sample(range(len(small_doc)), 25)
    return documents + [
        small_doc[:offset] + small_doc[offset + 1 :] for offset in deletion_offsets
    ]


def test_split_read_matches_whole_file_read(spark, tmp_path):
    documents = make_map_sheets()
    (tmp_path / "sheets").mkdir()
    for layer_id, text in enumerate(documents):
        (tmp_path / "sheets" / f"{layer_id}.geojson").write_text(text, "utf-8")
    small_split_conf = {
        "spark.sql.files.maxPartitionBytes": "8k",
        "spark.sql.files.openCostInBytes": "0",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with options(small_split_conf):
        split_df = Tables(spark, str(tmp_path))["map_layers"]
    whole_df = make_df(
        "map_layers", [make_layer(n, geojson=text) for n, text in enumerate(documents)]
    )
    actual, expected = (
        values(read_features(df, DEFAULTS.region)) for df in (split_df, whole_df)
    )
    assert len(documents[0]) > 5 * 8192 and actual == expected
    hashes = [hashlib.sha256(text.encode()).hexdigest() for text in documents]
    assert values(split_df.dropna(subset="sha256"), "layer_id", "sha256") == list(
        enumerate(hashes)
    )
