"""Build the benchmark price table from the latest valid page for each product."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    desc,
    inline,
    size,
    struct,
)

from wellbook.errors import require
from wellbook.fluids import FLUID_NAMES
from wellbook.functions.reshape import by_fluid, alias_columns
from wellbook.operators.diff import have_same_rows
from wellbook.operators.digests import collect_folder_digest
from wellbook.operators.ordered import top_n_per_group
from wellbook.plans.quality.price_lineage import (
    PRICE_MANIFEST_SCHEMA,
    check_price_lineage,
    build_price_manifest,
)
from wellbook.plans.warehouse.prices import price_is_valid, provenance_is_valid
from wellbook.session import run_in_parallel
from wellbook.settings import Settings
from wellbook.sources.formats import read_json_lines, write_json_lines
from wellbook.sources.schemas import SCHEMAS
from wellbook.storage import files
from wellbook.storage.scratch import materialize
from wellbook.storage.table import Table


def filter_fresh_pages(pages: DataFrame, settings: Settings) -> DataFrame:
    """Filter raw or parsed pages to those retrieved within ``load_max_age``."""
    min_retrieved_at = settings.now - settings.gates.load_max_age
    return pages.filter(col("retrieved_at").between(min_retrieved_at, settings.now))


def get_latest_pages(valid_pages: DataFrame) -> DataFrame:
    """Return the most recently retrieved page for each product."""
    return top_n_per_group(
        valid_pages, ["product"], [desc("retrieved_at"), desc("page_id")]
    )


def select_snapshot_pages(valid_pages: DataFrame, settings: Settings) -> DataFrame:
    """Select each product's latest fresh page with a quote for the cutoff month.

    The result is empty unless both products have such a page.
    """
    cutoff = settings.window.cutoff
    eligible = filter_fresh_pages(valid_pages, settings).filter(
        array_contains("quotes.period", cutoff)
    )
    latest = get_latest_pages(eligible).agg(collect_list(struct("*")).alias("pages"))
    return latest.filter(size("pages") == len(FLUID_NAMES)).select(inline("pages"))


def price_snapshot(valid_pages: DataFrame, settings: Settings) -> DataFrame:
    """Return quotes from :func:`select_snapshot_pages` up to the cutoff, without filling gaps."""
    cutoff = settings.window.cutoff
    quotes = select_snapshot_pages(valid_pages, settings).select("*", inline("quotes"))
    columns = {
        "product": col("product"),
        "periodo": col("period"),
        "benchmark": by_fluid(lambda fluid: fluid.benchmark, "product"),
        "price": col("price"),
        "currency": "USD",
        "price_unit": by_fluid(lambda fluid: fluid.price_unit, "product"),
        "source_url": col("source_url"),
        "source_sha256": col("source_sha256"),
        "source_updated_at": col("released_on"),
        "retrieved_at": col("retrieved_at"),
        "accepted_cutoff": cutoff,
        "snapshot_id": col("source_sha256"),
        "energy_basis": by_fluid(lambda fluid: fluid.energy_basis, "product"),
    }
    return quotes.filter(col("period") <= cutoff).select(*alias_columns(columns))


def stage_price_snapshot(snapshot: DataFrame, folder: str) -> dict:
    """Write a snapshot as JSON lines to a new folder with a manifest, and return the manifest."""
    spark, snapshot = snapshot.sparkSession, materialize(snapshot)
    written, _ = run_in_parallel(
        spark,
        lambda: write_json_lines(snapshot, f"{folder}/rows"),
        lambda: write_json_lines(build_price_manifest(snapshot), f"{folder}/series"),
    )
    manifest = {
        **_summarize_prices(written),
        **collect_folder_digest(spark, f"{folder}/rows"),
    }
    return files.write_json(spark, f"{folder}/manifest.json", manifest)


def load_prices(
    spark: SparkSession, folder: str, table: Table, settings: Settings
) -> DataFrame:
    """Validate a staged snapshot against its manifest, then overwrite the price table with it.

    An empty snapshot never overwrites existing prices. Quotes from an unexpected URL are loaded
    but counted in the receipt, since the price models flag them per row.
    """
    manifest = files.read_json(spark, f"{folder}/manifest.json")
    staged = read_json_lines(spark, f"{folder}/rows", SCHEMAS["reference_prices"])
    actual_manifest = files.to_json_compatible(
        {**_summarize_prices(staged), **collect_folder_digest(spark, f"{folder}/rows")}
    )
    require(
        actual_manifest == manifest,
        f"the prepared prices in {folder} differ from their manifest",
    )
    invalid_count, duplicate_count, unsourced_count = staged.agg(
        count_if(~price_is_valid()),
        count("*") - count_distinct("product", "periodo"),
        count_if(~provenance_is_valid(settings)),
    ).first()
    require(
        invalid_count == duplicate_count == 0,
        f"{invalid_count} quotes are invalid and {duplicate_count} are repeated",
    )
    if table.exists and not any(manifest["rows"].values()):
        return staged

    def verify(written: DataFrame) -> dict:
        require(
            have_same_rows(written, staged),
            "the stored prices aren't the prepared ones",
        )
        return {**manifest, "unsourced_rows": unsourced_count}

    return table.replace(staged, verify=verify)


def lineage_of(prices: DataFrame, folder: str, settings: Settings) -> DataFrame:
    """Check a price table against the series manifest of the snapshot staged in ``folder``."""
    manifest = read_json_lines(
        prices.sparkSession, f"{folder}/series", PRICE_MANIFEST_SCHEMA
    )
    return check_price_lineage(prices, manifest, settings.window.cutoff)


def _summarize_prices(prices: DataFrame) -> dict:
    counts = [count_if(col("product") == name).alias(name) for name in FLUID_NAMES]
    oldest_retrieval = F.min("retrieved_at").alias("oldest_retrieval")
    return (
        prices.agg(struct(*counts).alias("rows"), oldest_retrieval)
        .first()
        .asDict(recursive=True)
    )
