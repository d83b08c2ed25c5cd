"""Provenance of a release's inputs: hashes, retrieval times, and total and used record counts."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    lit,
    sha2,
    timestamp_seconds,
    unix_date,
)

from wellbook.functions.calendar import in_window
from wellbook.functions.numbers import zero_if_null
from wellbook.functions.reshape import alias_columns
from wellbook.operators.joins import lookup
from wellbook.plans.maps.area_map import AreaMap
from wellbook.settings import MonthWindow

INPUT_COLUMNS = (
    "kind input_id source_url sha256 retrieved_at item_count used_count".split()
)


def describe_landed_files(
    manifest: DataFrame, source_files: DataFrame, fact: DataFrame
) -> DataFrame:
    """Return each landed file's provenance, with its total, monthly and resulting fact row counts.

    The fact's ``row_id`` must hold the feed id, which together with the year identifies one file.
    """
    file_key = [col("row_id").alias("feed_id"), col("year").alias("anio")]
    fact_counts = fact.groupBy(*file_key).agg(count("*").alias("facts"))
    columns = {
        "kind": "source_file",
        "input_id": col("file_id"),
        "source_url": col("source_url"),
        "sha256": col("source_sha256"),
        "retrieved_at": col("extracted_at"),
        "item_count": col("year_rows"),
        "used_count": zero_if_null("facts"),
        "month_rows": col("month_rows"),
    }
    manifest_with_urls = manifest.join(
        source_files.select("file_id", "source_url"), "file_id", "left"
    )
    return manifest_with_urls.join(fact_counts, ["feed_id", "anio"], "left").select(
        *alias_columns(columns)
    )


def describe_price_pages(
    pages: DataFrame, prices: DataFrame, window: MonthWindow
) -> DataFrame:
    """Return the provenance of each product's selected page, with total and in-window quote counts."""
    quote_counts = prices.groupBy("product").agg(
        count("*").alias("item_count"),
        count_if(in_window(col("periodo"), window)).alias("used_count"),
    )
    page_metadata = pages.withColumnsRenamed(
        {"page_id": "input_id", "source_sha256": "sha256"}
    )
    page_metadata = page_metadata.withColumn("kind", lit("price_page"))
    return page_metadata.join(quote_counts, "product").select(*INPUT_COLUMNS)


def describe_map_layers(layers: DataFrame, area_map: AreaMap) -> DataFrame:
    """Return the provenance of each layer used by a mapped area, with total and used feature counts."""
    mapped_parts = lookup(area_map.parts, area_map.anchors, ["area_id"])
    used_counts = mapped_parts.groupBy("layer_id").agg(
        count_distinct("feature_no").alias("used_count")
    )
    feature_counts = area_map.features.groupBy("layer_id").agg(
        count("*").alias("item_count")
    )
    columns = {
        "kind": "map_layer",
        "input_id": col("layer_id"),
        "sha256": (
            sha2("geojson", 256) if "geojson" in layers.columns else col("sha256")
        ),
        "retrieved_at": timestamp_seconds(
            unix_date("retrieved_on").cast("bigint") * 86_400
        ),
    }
    layer_metadata = layers.select("layer_id", *alias_columns(columns)).dropna(
        subset="retrieved_at"
    )
    return (
        layer_metadata.join(feature_counts, "layer_id")
        .join(used_counts, "layer_id")
        .drop("layer_id")
    )
