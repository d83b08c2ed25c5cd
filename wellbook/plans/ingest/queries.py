"""Entry points for running ingestion jobs on a directory of tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_size, col, inline

from wellbook.functions.numbers import zero_if_null
from wellbook.operators.joins import prepend_literal_columns, union_by_name
from wellbook.plans.ingest import landing
from wellbook.plans.ingest.price_snapshot import (
    filter_fresh_pages,
    lineage_of,
    load_prices,
    stage_price_snapshot,
    price_snapshot,
)
from wellbook.plans.ingest.review import (
    FEED_YEAR_KEY,
    REVIEW_COLUMNS,
    Downloads,
    get_latest_accepted_downloads,
    count_well_month_records,
)
from wellbook.settings import DEFAULTS, Settings
from wellbook.sources.price_html import parse_price_pages, get_valid_pages
from wellbook.sources.tables import Tables
from wellbook.storage.files import unique_folder_path
from wellbook.storage.scratch import make_scratch_path
from wellbook.storage.table import Table


def csv_record_rejects(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    out_dir: str | None = None,
) -> DataFrame:
    """Quarantine CSV records that violate the data contract and return the rejection reasons.

    Rows are keyed by file and line. Each record gets the first matching reason: malformed,
    bad_number, bad_timestamp, bad_grain, bad_volume or duplicate_grain. The quarantine table in
    ``out_dir`` also stores the raw record text so that errors can be reported to the publisher.
    """
    rejects = Downloads.of(Tables(spark, data_dir), settings).rejects()
    quarantine = Table(spark, out_dir or make_scratch_path(spark, "quarantine"))
    return quarantine.replace(rejects).drop("record_text")


def source_file_review(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Validate each download's integrity, freshness, header and records, and return its status.

    Returns one row per retrieval record. Only 'accepted' files are landed. A single bad record
    rejects the whole annual file, because a partial year would look like a drop in production.
    """
    downloads = Downloads.of(Tables(spark, data_dir), settings)
    return downloads.review(count_well_month_records(downloads.records())).select(
        *REVIEW_COLUMNS
    )


def source_manifest(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Preview the files that would be landed, with their hashes and monthly row counts.

    Rows are keyed by file and month. Nothing is stored.
    """
    downloads = Downloads.of(Tables(spark, data_dir), settings)
    latest_files = get_latest_accepted_downloads(downloads.reviewed)
    file_columns = [
        *FEED_YEAR_KEY,
        "file_id",
        "source_sha256",
        "extracted_at",
        "year_rows",
    ]
    monthly_counts = inline("month_rows").alias("period", "row_count")
    return landing.build_file_manifest(downloads, latest_files).select(
        *file_columns, monthly_counts
    )


def history_landing(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    out_dir: str | None = None,
) -> DataFrame:
    """Load the annual CSV downloads into one typed history table with lineage and a manifest.

    The latest accepted download for each feed and year is loaded in full, including out-of-scope
    records. ``out_dir`` must not exist yet; rejected files and records are also written there.
    """
    downloads = Downloads.of(Tables(spark, data_dir), settings)
    landing_zone = landing.land_history(
        downloads, out_dir or make_scratch_path(spark, "landing")
    )
    return landing_zone.table("declarations").read()


def annual_ndjson_load(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    out_dir: str | None = None,
) -> DataFrame:
    """Load the cutoff year's downloads via NDJSON with strict validation and return a load report.

    Use this job to refresh a single year. The report has one row per feed and month, with control
    totals that reveal whether nulls, empty strings and 64-bit IDs were preserved.
    """
    tables = Tables(spark, data_dir)
    files = tables["source_files"].filter(col("anio") == settings.window.cutoff.year)
    downloads = Downloads(files, tables["source_lines"], settings)
    loaded = landing.load_via_ndjson(
        downloads, out_dir or make_scratch_path(spark, "annual-load")
    )
    return landing.describe_months(loaded, settings.scope)


def raw_table_load(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Overwrite the raw warehouse table with the landed declarations and return partition stats.

    All rows are loaded unchanged. The table is partitioned by ingestion month, not production
    month, and the result has one row per partition.
    """
    table = Table(spark, out_dir or make_scratch_path(spark, "raw"))
    raw = landing.load_raw_table(Tables(spark, data_dir)["declarations"], table)
    return landing.describe_partitions(raw)


def price_page_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse every saved price page and validate its price table.

    The status of each distinct page is 'ok' or its first validation error, so that an outage page
    or a changed layout is never loaded as price data.
    """
    pages = parse_price_pages(Tables(spark, data_dir)["price_pages"])
    quote_count = zero_if_null(array_size("quotes")).cast("bigint").alias("quote_count")
    return pages.select("page_id", "product", "status", "released_on", quote_count)


def price_page_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract quotes from all valid pages, giving the price history as of each retrieval.

    Rows are keyed by page and month. No cutoff is applied, and placeholder values are skipped.
    """
    quotes = get_valid_pages(Tables(spark, data_dir)["price_pages"]).select(
        "*", inline("quotes")
    )
    return quotes.select(
        "page_id", "period", "product", "price", "released_on", "retrieved_at"
    )


def price_snapshot_load(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    out_dir: str | None = None,
) -> DataFrame:
    """Build the benchmark price table from the saved pages, with provenance, and load it.

    The result has the ``reference_prices`` schema. It is empty unless both products have a fresh,
    valid page with a quote for the cutoff month.
    """
    folder = out_dir or make_scratch_path(spark, "prices")
    return _load_snapshot(Tables(spark, data_dir), settings, folder)[0]


def price_lineage_check(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    out_dir: str | None = None,
) -> DataFrame:
    """Reconcile the price tables against the current source pages and store the report.

    Rows are keyed by table and product. The newly 'loaded' table must pass. The 'retained' table
    fails if it came from a different load, which checking only counts and dates could miss.
    """
    tables = Tables(spark, data_dir)
    folder = out_dir or make_scratch_path(spark, "price-lineage")
    loaded, staging_path = _load_snapshot(tables, settings, folder)
    report = union_by_name(
        prepend_literal_columns(
            lineage_of(prices, staging_path, settings), price_table=name
        )
        for name, prices in (
            ("loaded", loaded),
            ("retained", tables["reference_prices"]),
        )
    )
    return Table(spark, f"{folder}/lineage_report").replace(report)


def _load_snapshot(
    tables: Tables, settings: Settings, folder: str
) -> tuple[DataFrame, str]:
    """Stage and load a price snapshot, returning the loaded prices and the staging path."""
    staging_path = unique_folder_path(f"{folder}/snapshots")
    valid_pages = get_valid_pages(filter_fresh_pages(tables["price_pages"], settings))
    stage_price_snapshot(price_snapshot(valid_pages, settings), staging_path)
    table = Table(tables.spark, f"{folder}/reference_prices")
    return load_prices(tables.spark, staging_path, table, settings), staging_path
