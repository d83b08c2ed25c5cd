"""Smoke tests that run every query through the CLI on tables of mostly null values."""

import pytest

from tests.llm.support import make_df
from wellbook.llm.__main__ import QUERIES, main

SCHEMAS = {
    "documents": "doc_id int, text string, lang string, source string",
    "labels": "doc_id int, quality int, toxic int",
    "pages": "page_id int, url string, html string",
    "benchmark": "item_id int, text string",
    "embeddings": "vec_id int, embedding array<float>",
    "conversations": "conv_id int, turn int, role string, text string",
}


@pytest.fixture(scope="module")
def nulls_dir(tmp_path_factory):
    """Write tables in which every column except the ID is null, and return their directory."""
    data_dir = tmp_path_factory.mktemp("nulls")
    for name, schema in SCHEMAS.items():
        rows = [(row_id, *[None] * schema.count(",")) for row_id in (1, 2, 2)]
        make_df(rows, schema).write.parquet(f"{data_dir}/{name}.parquet")
    return str(data_dir)


@pytest.mark.parametrize("name", QUERIES)
def test_query_handles_null_columns(spark, nulls_dir, out, name):
    main([name, "--data", nulls_dir, "--save", out])
    # Only embedding_clusters drops these rows, because it skips null vectors.
    expected = set() if name == "embedding_clusters" else {1, 2}
    assert {row[0] for row in spark.read.parquet(out).collect()} == expected
