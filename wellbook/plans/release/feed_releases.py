"""Write a complete release for each accepted feed, and a receipt for every feed.

All feeds are written together, in one job per asset, but each feed's folder is self-contained.

==========================================  ==================================================
``feeds/feed_id=N/asset=rows/``             the feed's mart, in the standard release format
``feeds/feed_id=N/asset=prices/``           the price series
``feeds/feed_id=N/asset=manifest/``         inputs, counts, digests and months without a price
``feeds/feed_id=N/asset=manifest_files/``   each file's path, size and plain SHA-256
``receipts/feed_id=N/``                     the gates passed, and what was released
==========================================  ==================================================

Paths are relative to the feed's folder, so a copy can be verified in any location.
"""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    array_size,
    broadcast,
    col,
    collect_list,
    concat_ws,
    count_if,
    explode,
    lit,
    regexp_extract,
    regexp_replace,
    sort_array,
    struct,
    when,
)
from pyspark.sql.types import StructType

from wellbook.errors import require
from wellbook.fluids import FLUID_NAMES
from wellbook.functions.numbers import zero_if_null
from wellbook.functions.reshape import alias_columns
from wellbook.operators.digests import compute_file_digests, compute_folder_digests
from wellbook.operators.joins import lookup, union_by_name
from wellbook.plans.release.export import (
    ENTITIES,
    PRICES,
    PRODUCTION,
    ROWS,
    as_published,
    in_order,
)
from wellbook.plans.release.inventory import (
    FILE_FIELDS,
    FILE_LIST,
    asset_name,
    file_faults,
)
from wellbook.plans.release.price_series import price_documents
from wellbook.session import run_in_parallel
from wellbook.settings import MonthWindow, Settings
from wellbook.sources.formats import append_json_lines, read_json_lines
from wellbook.storage import files
from wellbook.storage.scratch import materialize

_RELEASE_STATS_FIELDS = {
    **dict.fromkeys(["production_rows", "entity_rows", "price_rows"], "bigint"),
    **dict.fromkeys(["data_sha256", "prices_sha256"], "string"),
}
_RECEIPT_SCHEMA = """
    feed_id bigint, status string, passed_gates string, raw_rows bigint, source_hashes string,
    extracted_at timestamp, production_rows bigint, entity_rows bigint, price_rows bigint,
    missing_prices bigint, data_sha256 string, prices_sha256 string, publication_approved boolean,
    inputs_sha256 string
"""


@dataclass(frozen=True)
class FeedReleases:
    """Reads and verifies the feed releases and receipts stored in a folder."""

    spark: SparkSession
    folder: str

    def receipts(self) -> DataFrame:
        """Read every feed's receipt. Release counts and digests are null for refused feeds."""
        receipts = read_json_lines(
            self.spark, f"{self.folder}/receipts", _RECEIPT_SCHEMA
        )
        return receipts.select("feed_id", *receipts.drop("feed_id").columns)

    def asset(self, name: str, schema: str) -> DataFrame:
        """Read the ``schema`` fields of one asset across all feeds, plus ``feed_id`` and ``file``."""
        return self.assets({name: schema})[name]

    def assets(self, schemas: Mapping[str, str]) -> dict[str, DataFrame]:
        """Read each :meth:`asset` from a single file listing. Schemas must not share field names."""
        root = f"{self.folder}/feeds"
        fields = ", ".join(schemas.values())
        rows = read_json_lines(self.spark, root, fields, recursiveFileLookup=True)
        feed_id, path = _split_feed_path(files.relative_path(self.spark, root))
        return {
            name: rows.filter(path.startswith(f"asset={name}/")).select(
                feed_id, path.alias("file"), *StructType.fromDDL(schema).names
            )
            for name, schema in schemas.items()
        }

    def stored_files(self) -> DataFrame:
        """Return the size and SHA-256 of each feed's files, excluding manifest files."""
        feed_id, path = _split_feed_path(col("path"))
        file_digests = compute_file_digests(self.spark, f"{self.folder}/feeds")
        file_digests = file_digests.select(
            feed_id, path.alias("path"), "byte_count", "sha256"
        )
        return materialize(
            file_digests.filter(~asset_name().isin("manifest", FILE_LIST))
        )

    def faults(self) -> DataFrame:
        """Validate each stored release against its manifest and receipt; return each failed ``check``."""
        schemas = {
            ROWS: "position bigint",
            PRICES: "prices array<string>",
            "manifest": ", ".join(
                f"{name} {data_type}"
                for name, data_type in _RELEASE_STATS_FIELDS.items()
            ),
            FILE_LIST: FILE_FIELDS,
        }
        file_digests, assets, receipts = run_in_parallel(
            self.spark, self.stored_files, lambda: self.assets(schemas), self.receipts
        )
        section = regexp_extract("file", "section=([^/]+)", 1)
        actual_stats = _compute_release_stats(
            assets[ROWS].withColumn("section", section), assets[PRICES], file_digests
        )
        expected_by_check = {
            "manifest_differs": assets["manifest"],
            "receipt_differs": receipts.filter(col("status") == "released"),
        }
        failures = [file_faults(assets[FILE_LIST], file_digests, ["feed_id"])]
        for check, expected_stats in expected_by_check.items():
            match_counts = (
                union_by_name([actual_stats, expected_stats])
                .groupBy("feed_id", *_RELEASE_STATS_FIELDS)
                .count()
            )
            failures.append(
                match_counts.filter("count != 2").select(
                    "feed_id", *alias_columns({"check": check})
                )
            )
        return union_by_name(failures).distinct()

    def verify(self) -> None:
        """Raise if any release does not match its manifest and receipt."""
        failures = self.faults().take(3)
        require(not failures, f"releases in {self.folder} were altered: {failures}")


def write_feed_releases(
    outcomes: DataFrame,
    mart: DataFrame,
    prices: DataFrame,
    landing_manifest: DataFrame,
    settings: Settings,
    folder: str,
) -> FeedReleases:
    """Write the releases and receipts to a staging path, verify them, and publish to ``folder``.

    The stored ``outcomes`` provide ``passed_gates``, ``inputs_sha256`` and ``is_accepted`` for each
    ``feed_id``. ``landing_manifest`` lists the source files that ``mart`` was built from.
    """
    spark = mart.sparkSession
    files.raise_if_exists(spark, folder)
    staging = FeedReleases(spark, files.make_staging_path(folder))

    def write_asset(asset: str, rows: DataFrame, *section_columns: str) -> None:
        # Both branches colocate a feed's rows, so it gets a few files rather than one per task.
        rows = rows if section_columns else _repartition_by_feed(rows)
        partition_columns = ["feed_id", "asset", *section_columns]
        append_json_lines(
            rows.withColumn("asset", lit(asset)),
            f"{staging.folder}/feeds",
            partition_columns,
        )

    accepted_feeds = outcomes.filter("is_accepted").select("feed_id")
    rows = in_order(lookup(mart, accepted_feeds, ["feed_id"], "left_semi"), ["feed_id"])
    write_asset(ROWS, as_published(rows), "section")
    documents = materialize(price_documents(prices, settings))
    price_series = accepted_feeds.withColumn("product", explode(lit(FLUID_NAMES)))
    price_series = price_series.join(broadcast(documents), "product")
    write_asset(PRICES, price_series)

    file_digests = staging.stored_files()
    write_asset(FILE_LIST, file_digests)
    feed_metadata = outcomes.join(_inputs(landing_manifest), "feed_id", "left")
    feed_metadata = materialize(
        feed_metadata.join(
            _compute_release_stats(rows, price_series, file_digests), "feed_id", "left"
        )
    )
    unpriced_months = _find_unpriced_months(documents, settings.window)
    write_asset("manifest", _build_manifests(feed_metadata, unpriced_months, settings))
    receipts = _build_receipts(feed_metadata, sum(map(len, unpriced_months.values())))
    append_json_lines(
        _repartition_by_feed(receipts), f"{staging.folder}/receipts", ["feed_id"]
    )
    staging.verify()
    files.publish(spark, staging.folder, folder)
    return FeedReleases(spark, folder)


def _repartition_by_feed(rows: DataFrame) -> DataFrame:
    """Repartition by ``feed_id`` across all cores.

    Write cost here depends on the file count, but Spark would size partitions by the small data
    volume and use a single task.
    """
    return rows.repartition(
        rows.sparkSession.sparkContext.defaultParallelism, "feed_id"
    )


def _split_feed_path(path: Column) -> tuple[Column, Column]:
    feed_id = (
        regexp_extract(path, "^feed_id=([^/]+)/", 1).try_cast("bigint").alias("feed_id")
    )
    return feed_id, regexp_replace(path, "^feed_id=[^/]+/", "")


def _compute_release_stats(
    rows: DataFrame, price_series: DataFrame, file_digests: DataFrame
) -> DataFrame:
    """Count each feed's rows and price quotes, and compute a digest of each of the two assets."""
    asset_digests = compute_folder_digests(
        file_digests.select("*", asset_name()), ["feed_id", "asset"]
    )
    dfs = [
        rows.select("feed_id", "section"),
        price_series.select("feed_id", "prices"),
        asset_digests,
    ]
    aggregations = [
        *[count_if(col("section") == section) for section in (PRODUCTION, ENTITIES)],
        zero_if_null(F.sum(array_size("prices"))),
        *[
            F.max(when(col("asset") == asset, col("sha256")))
            for asset in (ROWS, PRICES)
        ],
    ]
    return materialize(
        union_by_name(dfs)
        .groupBy("feed_id")
        .agg(*alias_columns(dict(zip(_RELEASE_STATS_FIELDS, aggregations))))
    )


def _inputs(landing_manifest: DataFrame) -> DataFrame:
    """Collect each feed's input files (one per year) and sum their row counts."""
    input_file = struct("anio", "file_id", "source_sha256", "extracted_at", "year_rows")
    return landing_manifest.groupBy("feed_id").agg(
        sort_array(collect_list(input_file)).alias("inputs"),
        F.sum("year_rows").alias("raw_rows"),
    )


def _find_unpriced_months(documents: DataFrame, window: MonthWindow) -> dict[str, list]:
    priced_months = dict(documents.select("product", "prices.period").collect())
    return {
        name: sorted(set(window.months) - set(priced_months.get(name, [])))
        for name in FLUID_NAMES
    }


def _build_manifests(
    feed_metadata: DataFrame, unpriced_months: dict[str, list], settings: Settings
) -> DataFrame:
    unpriced_columns = {
        name: lit(months).cast("array<date>")
        for name, months in unpriced_months.items()
    }
    constants = {
        "missing_price_months": struct(*alias_columns(unpriced_columns)),
        "start": settings.window.start,
        "cutoff": settings.window.cutoff,
        "generated_at": settings.now,
        "approved": False,
    }
    accepted_feeds = feed_metadata.filter("is_accepted")
    return accepted_feeds.select(
        "feed_id",
        "inputs",
        "inputs_sha256",
        *_RELEASE_STATS_FIELDS,
        *alias_columns(constants),
    )


def _build_receipts(feed_metadata: DataFrame, missing_prices: int) -> DataFrame:
    is_accepted = col("is_accepted")
    columns = {
        "status": when(is_accepted, "released").otherwise("refused"),
        "raw_rows": zero_if_null("raw_rows"),
        "source_hashes": concat_ws(",", "inputs.source_sha256"),
        "extracted_at": array_min("inputs.extracted_at"),
        "missing_prices": when(is_accepted, missing_prices),
        "publication_approved": False,
    }
    return feed_metadata.select(
        "feed_id",
        "passed_gates",
        "inputs_sha256",
        *_RELEASE_STATS_FIELDS,
        *alias_columns(columns),
    )
