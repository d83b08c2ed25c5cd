"""Validate downloaded files for loading and identify records that violate the data contract."""

from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    desc,
    equal_null,
    greatest,
    lit,
    pmod,
    regexp_extract,
    sha2,
    when,
)

from wellbook.functions.numbers import zero_if_null
from wellbook.functions.rules import any_of, is_not_true, first_matching_label
from wellbook.operators.digests import compute_file_digests, compute_line_digests
from wellbook.operators.joins import lookup
from wellbook.operators.ordered import top_n_per_group
from wellbook.settings import Settings
from wellbook.sources.declaration_csv import (
    BAD_HEADER,
    parse_header_layouts,
    read_records,
)
from wellbook.sources.tables import Tables, ensure_parallelism
from wellbook.storage.scratch import materialize, materialize_to_parquet

FEED_YEAR_KEY = ["feed_id", "anio"]
DOWNLOAD_ORDER = ["downloaded_at", "file_id"]
RECORD_COUNT_COLUMNS = ["record_count", "faulty_records", "duplicate_records"]
REVIEW_COLUMNS = [
    "file_id",
    *FEED_YEAR_KEY,
    "byte_count",
    "record_count",
    "bad_records",
    "status",
]

_GRAIN_COLUMNS = ["file_id", "idpozo", "mes"]
# Bucket the IDs of files to hash so the broadcast stays bounded for any number of files.
_FILE_SLOTS = 1 << 20


class Downloads:
    """Download metadata and the corresponding file lines; lines of unlisted files are ignored.

    If the lines were read from a ``folder``, its files are hashed directly from storage.
    """

    def __init__(
        self,
        files: DataFrame,
        lines: DataFrame,
        settings: Settings,
        folder: str | None = None,
    ) -> None:
        self.files = files
        self.lines = lines
        self.settings = settings
        self.folder = folder

    @classmethod
    def of(cls, tables: Tables, settings: Settings) -> "Downloads":
        """Create an instance from all downloads in the input tables."""
        folder = tables.original("source_lines")
        return cls(tables["source_files"], tables["source_lines"], settings, folder)

    @cached_property
    def layouts(self) -> DataFrame:
        """The column positions of the data contract's fields in each file."""
        return materialize(parse_header_layouts(self.files, self.lines))

    def records(self) -> DataFrame:
        """Parse the records of all files."""
        return read_records(
            ensure_parallelism(self.lines), self.layouts, self.settings.scope
        )

    @cached_property
    def parsed(self) -> DataFrame:
        """The :meth:`records` materialized to Parquet, for jobs that scan them more than once."""
        return materialize_to_parquet(self.records())

    @cached_property
    def reviewed(self) -> DataFrame:
        """The :meth:`review` of the :attr:`parsed` records."""
        return materialize(self.review(count_well_month_records(self.parsed)))

    def rejects(self) -> DataFrame:
        """Return rejected records, with reason and raw text, from files with a valid header.

        Among valid records of one file, well and month, all but the first are rejected.
        """
        columns = ["file_id", "line_no", "reason", "record_text"]
        invalid = self.parsed.filter(col("fault") != BAD_HEADER)
        invalid = invalid.select("file_id", "line_no", "fault", "faulty_text").toDF(
            *columns
        )

        valid = self.parsed.filter(col("fault").isNull()).select(
            *_GRAIN_COLUMNS, "line_no"
        )
        duplicate_keys = materialize(
            valid.groupBy(*_GRAIN_COLUMNS)
            .agg(F.min("line_no").alias("first"), count("*").alias("copies"))
            .filter(col("copies") > 1)
        )
        duplicates = lookup(valid, duplicate_keys, _GRAIN_COLUMNS).filter(
            col("line_no") > col("first")
        )
        # Valid records don't retain their raw text, so fetch it from the few files with duplicates.
        affected_files = materialize(duplicate_keys.select("file_id").distinct())
        duplicate_lines = lookup(self.lines, affected_files, ["file_id"]).join(
            duplicates, ["file_id", "line_no"]
        )
        return invalid.union(
            duplicate_lines.withColumn("reason", lit("duplicate_grain")).select(
                *columns
            )
        )

    def digests(self, files_to_hash: DataFrame) -> DataFrame:
        """Compute ``byte_count`` for every file, and ``sha256`` for at least ``files_to_hash``."""
        if self.folder:
            file_digests = compute_file_digests(self.files.sparkSession, self.folder)
            file_id = regexp_extract("path", r"^([^./]+)(\.[^/]*)?\.csv$", 1).try_cast(
                "bigint"
            )
            return file_digests.select(file_id.alias("file_id"), "byte_count", "sha256")
        slot = pmod("file_id", lit(_FILE_SLOTS)).alias("slot")
        slots = files_to_hash.select(slot, lit(True).alias("is_hashed")).distinct()
        flagged_lines = self.lines.select("*", slot).join(
            broadcast(slots), "slot", "left"
        )
        return compute_line_digests(flagged_lines, col("is_hashed"))

    def review(self, record_counts: DataFrame) -> DataFrame:
        """Add byte counts, record counts and a validation ``status`` to each file's metadata.

        ``record_counts`` comes from :func:`count_well_month_records`, at that or any coarser grain.
        """
        file_counts = record_counts.groupBy("file_id").agg(
            *[F.sum(name).alias(name) for name in RECORD_COUNT_COLUMNS]
        )
        now = self.settings.now
        has_header = col("width").isNotNull()
        freshness_cutoff = now - self.settings.gates.load_max_age
        failure_conditions = {
            "changed_during_download": ~equal_null("modified_before", "modified_after"),
            "not_fresh": ~col("downloaded_at").between(freshness_cutoff, now),
        }
        # Files that already fail the metadata checks only need a byte count, not a hash.
        digests = self.digests(
            self.files.filter(is_not_true(any_of(failure_conditions.values())))
        )
        failure_conditions |= {
            "hash_differs": coalesce("sha256", sha2(lit(""), 256))
            != col("claimed_sha256"),
            "bad_header": ~has_header,
            "empty": col("record_count").isNull(),
            "bad_records": col("faulty_records") > 0,
            "duplicates": col("duplicate_records") > 0,
        }
        bad_records = when(has_header, col("faulty_records") + col("duplicate_records"))
        enriched = self.files
        for file_details in (self.layouts, digests, file_counts):
            enriched = enriched.join(file_details, "file_id", "left")
        return enriched.select(
            *self.files.columns,
            zero_if_null("byte_count").alias("byte_count"),
            zero_if_null("record_count").alias("record_count"),
            zero_if_null(bad_records).alias("bad_records"),
            first_matching_label(failure_conditions, otherwise="accepted").alias(
                "status"
            ),
        )


def count_well_month_records(
    records: DataFrame, *extra_aggregates: Column
) -> DataFrame:
    """Count records per file, month and well; invalid ones are grouped under null keys per file."""
    is_valid = col("fault").isNull()
    keys = [when(is_valid, col(name)).alias(name) for name in ("mes", "idpozo")]
    return records.groupBy("file_id", *keys).agg(
        count("*").alias("record_count"),
        count("fault").alias("faulty_records"),
        greatest(count_if(is_valid) - 1, lit(0)).alias("duplicate_records"),
        *extra_aggregates,
    )


def get_latest_downloads(files: DataFrame) -> DataFrame:
    """Return the latest download for each feed and year."""
    return top_n_per_group(
        files, FEED_YEAR_KEY, [desc(name) for name in DOWNLOAD_ORDER]
    )


def get_latest_accepted_downloads(review: DataFrame) -> DataFrame:
    """Return the latest accepted download for each feed and year."""
    return get_latest_downloads(review.filter(col("status") == "accepted"))
