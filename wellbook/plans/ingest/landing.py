"""Land accepted downloads as typed rows with lineage columns.

The manifest is always built from the file review before any rows are written. The written rows
are then read back and validated against it.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    format_string,
    inline,
    least,
    lit,
    sort_array,
    struct,
    transform,
    trunc,
    when,
)

from wellbook.errors import require
from wellbook.fluids import FLUIDS
from wellbook.functions.calendar import month_start, utc_date
from wellbook.functions.numbers import zero_if_null
from wellbook.functions.reshape import alias_columns
from wellbook.operators.checks import require_row_count
from wellbook.operators.diff import have_same_rows
from wellbook.operators.digests import compute_merkle_digests
from wellbook.operators.joins import lookup
from wellbook.plans.ingest.review import Downloads, get_latest_accepted_downloads
from wellbook.session import run_in_parallel
from wellbook.settings import Scope, Settings
from wellbook.sources.formats import write_json_lines
from wellbook.sources.schemas import LINEAGE_FIELDS, RECORD_FIELDS, in_scope
from wellbook.storage import files
from wellbook.storage.table import Table, cluster_by_columns

LANDED_FIELDS = {
    "feed_id": "bigint",
    "file_id": "bigint",
    **RECORD_FIELDS,
    **LINEAGE_FIELDS,
}


@dataclass(frozen=True)
class Landing:
    """The folder of a landed history. It is complete once ``manifest.json`` exists."""

    spark: SparkSession
    folder: str

    def table(self, name: str) -> Table:
        """Return ``declarations``, ``manifest``, ``rejected_files`` or ``rejected_records``."""
        return Table(self.spark, f"{self.folder}/{name}")

    def summary(self) -> dict:
        """Read the totals, bundle digest and oldest retrieval time of the landed files."""
        return files.read_json(self.spark, f"{self.folder}/manifest.json")


def land_history(downloads: Downloads, folder: str) -> Landing:
    """Land the latest accepted download for each feed and year in a single Parquet table."""
    spark = downloads.files.sparkSession
    files.raise_if_exists(spark, folder)
    landing = Landing(spark, folder)
    reviewed_files = downloads.reviewed

    def land_declarations() -> dict:
        latest_files = get_latest_accepted_downloads(reviewed_files)
        manifest = landing.table("manifest").replace(
            build_file_manifest(downloads, latest_files)
        )
        table = landing.table("declarations")
        records = attach_lineage(downloads.parsed, manifest)
        table.replace(
            records, verify=lambda written: validate_against_manifest(written, manifest)
        )
        stored_types = dict(spark.read.parquet(*table.folders).dtypes)
        require(stored_types == LANDED_FIELDS, "the landed table has the wrong schema")
        return summarize_manifest(manifest)

    summary, *_ = run_in_parallel(
        spark,
        land_declarations,
        lambda: landing.table("rejected_files").replace(
            reviewed_files.filter("status != 'accepted'")
        ),
        lambda: landing.table("rejected_records").replace(downloads.rejects()),
    )
    files.write_json(spark, f"{folder}/manifest.json", summary)
    return landing


def load_via_ndjson(downloads: Downloads, folder: str) -> DataFrame:
    """Stage downloads as NDJSON, load them with strict validation, and return the loaded table.

    Nothing is loaded for a feed whose latest accepted download has a negative volume beyond the
    rounding tolerance, even if that record is out of scope.
    """
    spark = downloads.files.sparkSession
    has_negative_volume = (
        least("prod_pet", "prod_gas") < -downloads.settings.gates.negative_roundoff
    )
    invalid_file_ids = (
        downloads.parsed.filter(has_negative_volume).select("file_id").distinct()
    )
    valid_files = get_latest_accepted_downloads(downloads.reviewed).join(
        invalid_file_ids, "file_id", "left_anti"
    )
    manifest = Table(spark, f"{folder}/manifest").replace(
        build_file_manifest(downloads, valid_files)
    )

    records = lookup(downloads.parsed, manifest.select("file_id"), ["file_id"])
    records = records.select(*sorted(["file_id", *RECORD_FIELDS]))
    staging_path = files.unique_folder_path(f"{folder}/ndjson")
    loaded = attach_lineage(write_json_lines(records, staging_path), manifest)

    def verify(written: DataFrame) -> dict:
        validate_against_manifest(written, manifest)
        return {"source": staging_path, **summarize_manifest(manifest)}

    return Table(spark, f"{folder}/declarations").replace(loaded, verify=verify)


def load_raw_table(declarations: DataFrame, table: Table) -> DataFrame:
    """Overwrite the raw table, partitioned by ingestion month, only if the row count matches."""
    expected_count = declarations.count()
    ingestion_month = trunc(utc_date("_sdc_batched_at"), "month")
    with_month = declarations.withColumn("ingestion_month", ingestion_month)
    return table.replace(
        cluster_by_columns(
            with_month, "ingestion_month", "empresa", "idpozo", "cuenca"
        ),
        partition_by=["ingestion_month"],
        verify=lambda written: require_row_count(written, expected_count),
    )


def describe_partitions(raw: DataFrame) -> DataFrame:
    """Return row, load and well counts and the period range for each raw table partition."""
    return raw.groupBy("ingestion_month").agg(
        count("*").alias("row_count"),
        count_distinct("load_id").alias("load_count"),
        count_distinct("idpozo").alias("well_count"),
        F.min("periodo").alias("first_period"),
        F.max("periodo").alias("last_period"),
    )


def describe_months(landed: DataFrame, scope: Scope) -> DataFrame:
    """Return control totals per feed and month, with metrics showing nulls and IDs are intact."""
    is_in_scope = in_scope(scope)
    volumes = {
        fluid.native_column: zero_if_null(
            F.sum(when(is_in_scope, col(fluid.source_field)))
        )
        for fluid in FLUIDS
    }
    return landed.groupBy("feed_id", col("periodo").alias("period"), "file_id").agg(
        count("*").alias("row_count"),
        count_if(is_in_scope).alias("scope_rows"),
        *alias_columns(volumes),
        count_if(col("observaciones") == "").alias("empty_note_rows"),
        count_if(col("vida_util").isNull()).alias("null_life_rows"),
        F.max("idpozo").alias("max_well_id"),
    )


def build_file_manifest(downloads: Downloads, selected_files: DataFrame) -> DataFrame:
    """Build a manifest of each selected file's hash, timestamps, total and monthly row counts."""
    monthly_counts = (
        downloads.parsed.filter(col("fault").isNull()).groupBy("file_id", "mes").count()
    )
    month_list = collect_list(struct("mes", "count")).alias(
        "months"
    )  # At most 12 per file.
    per_file = monthly_counts.groupBy("file_id").agg(month_list)
    month_rows = transform(
        sort_array("months"),
        lambda month: struct(
            month_start(col("anio"), month["mes"]).alias("periodo"),
            month["count"].alias("row_count"),
        ),
    )
    manifest = build_file_lineage(selected_files, downloads.settings).join(
        per_file, "file_id"
    )
    return manifest.withColumn("month_rows", month_rows).drop("months")


def build_file_lineage(reviewed_files: DataFrame, settings: Settings) -> DataFrame:
    """Return the lineage columns and row count for each reviewed file."""
    return reviewed_files.select(
        "file_id",
        "feed_id",
        "anio",
        col("claimed_sha256").alias("source_sha256"),
        col("downloaded_at").alias("extracted_at"),
        lit(settings.now).alias("loaded_at"),
        col("record_count").alias("year_rows"),
    )


def attach_lineage(records: DataFrame, lineage: DataFrame) -> DataFrame:
    """Filter records to the files in ``lineage`` and add feed, period, hash and timestamps."""
    lineage_columns = [
        "file_id",
        "feed_id",
        "source_sha256",
        "extracted_at",
        "loaded_at",
    ]
    with_lineage = lookup(records, lineage.select(*lineage_columns), ["file_id"])
    with_period = with_lineage.withColumn(
        "periodo", month_start(col("anio"), col("mes"))
    )
    return _with_metadata_columns(with_period).select(*LANDED_FIELDS)


def validate_against_manifest(landed: DataFrame, manifest: DataFrame) -> None:
    """Raise unless row counts, hashes and timestamps match the manifest for each file and month."""
    actual = landed.groupBy("feed_id", "file_id", "anio", *LINEAGE_FIELDS).agg(
        count("*").alias("row_count")
    )
    expected = _with_metadata_columns(manifest.select("*", inline("month_rows")))
    require(
        have_same_rows(actual, expected), "the landed rows differ from their manifest"
    )


def summarize_manifest(manifest: DataFrame) -> dict:
    """Return the file and row counts, oldest retrieval time and combined digest of a manifest."""
    aggregations = {
        "file_count": count("*"),
        "row_count": zero_if_null(F.sum("year_rows")),
        "oldest_retrieval": F.min("extracted_at"),
    }
    summary = manifest.agg(*alias_columns(aggregations)).first().asDict()
    leaf = format_string("%s  %d/%d", "source_sha256", "feed_id", "anio")
    bundle_digest = compute_merkle_digests(
        manifest, [], leaf, largest=summary["file_count"]
    ).first()
    return {**summary, "bundle_sha256": bundle_digest.sha256}


def _with_metadata_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {
            "_sdc_extracted_at": col("extracted_at"),
            "_sdc_batched_at": col("loaded_at"),
            "_sdc_received_at": col("loaded_at"),
            "_source_sha256": col("source_sha256"),
        }
    )
