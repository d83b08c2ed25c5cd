"""Monthly profiles and fingerprints of downloaded files."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    collect_list,
    count_if,
    explode,
    inline,
    lit,
    struct,
    unix_micros,
    when,
)

from wellbook.fluids import FLUIDS
from wellbook.functions.calendar import month_start
from wellbook.functions.hashing import row_hash
from wellbook.functions.numbers import zero_if_null
from wellbook.functions.reshape import alias_columns
from wellbook.functions.rules import holds
from wellbook.operators.digests import EMPTY_SHA256, compute_merkle_digests
from wellbook.operators.joins import lookup
from wellbook.operators.ordered import (
    OrderedGroups,
    find_oversized_groups,
    top_n_per_group,
)
from wellbook.plans.ingest.review import (
    RECORD_COUNT_COLUMNS,
    DOWNLOAD_ORDER,
    FEED_YEAR_KEY,
    Downloads,
    count_well_month_records,
)
from wellbook.sources.schemas import SOURCE_FIELDS, in_scope
from wellbook.storage.scratch import materialize, materialize_to_parquet

FEED_MONTH_KEY = ["feed_id", "period"]
FINGERPRINT_COLUMNS = ["fingerprint", "scope_fingerprint"]
PROFILE_METRICS = """
    row_count duplicate_rows scope_rows oil_m3 gas_km3 oil_wells gas_wells outside_negatives
""".split()

# A file with duplicate well-months can't be loaded, but it still reflects the source's contents.
USABLE_STATUSES = ["accepted", "duplicates"]

# These fields record when and by whom a record was published; they aren't part of its content.
_INGESTION_METADATA_FIELDS = ("fecha_data", "idusuario")


@dataclass(frozen=True)
class ProfileResult:
    """Validation results for a set of downloads, and monthly profiles of the usable ones."""

    review: DataFrame
    months: DataFrame


def profile_downloads(downloads: Downloads, fingerprints: bool = True) -> ProfileResult:
    """Validate and profile the downloads, parsing their records only once."""
    is_in_scope = holds(in_scope(downloads.settings.scope))
    metrics = {
        "scope_rows": count_if(is_in_scope),
        "outside_negatives": sum(
            count_if(~is_in_scope & (col(f.source_field) < 0)) for f in FLUIDS
        ),
    }
    for fluid in FLUIDS:
        volume = when(is_in_scope, col(fluid.source_field))
        metrics[fluid.native_column] = zero_if_null(F.sum(volume))
        metrics[f"{fluid.name}_wells"] = holds(F.max(volume) > 0).cast("int")

    records = downloads.records()
    if fingerprints:
        required_columns = "file_id mes idpozo fault formacion tipo_de_recurso prod_pet prod_gas".split()
        records = materialize_to_parquet(
            records.select(*required_columns, canonical_record_hash().alias("meaning"))
        )
    well_stats = count_well_month_records(records, *alias_columns(metrics))
    sums = [F.sum(name).alias(name) for name in (*RECORD_COUNT_COLUMNS, *metrics)]
    month_stats = materialize(well_stats.groupBy("file_id", "mes").agg(*sums))

    review = materialize(downloads.review(month_stats))
    usable_files = review.filter(col("status").isin(USABLE_STATUSES)).select(
        *FEED_YEAR_KEY, *DOWNLOAD_ORDER
    )
    profiles = month_stats.withColumnsRenamed(
        {"record_count": "row_count", "duplicate_records": "duplicate_rows"}
    )
    if fingerprints:
        max_group_size = month_stats.agg(zero_if_null(F.max("record_count"))).first()[0]
        digests = _compute_fingerprints(
            records.filter("fault is null"), is_in_scope, max_group_size
        )
        profiles = materialize(profiles.join(digests, ["file_id", "mes"]))
    months = profiles.join(usable_files, "file_id").select(
        *usable_files.columns,
        month_start(col("anio"), col("mes")).alias("period"),
        *PROFILE_METRICS,
        *(FINGERPRINT_COLUMNS if fingerprints else []),
    )
    return ProfileResult(review, months)


def _compute_fingerprints(
    records: DataFrame, is_in_scope: Column, max_group_size: int
) -> DataFrame:
    """Digest the sorted record hashes per file and month, for all records and in-scope records."""
    full_kind, scope_kind = FINGERPRINT_COLUMNS
    kinds = array_compact(array(lit(full_kind), when(is_in_scope, scope_kind)))
    leaves = records.select("file_id", "mes", "meaning", explode(kinds).alias("kind"))
    digests = compute_merkle_digests(
        leaves, ["file_id", "mes", "kind"], col("meaning"), largest=max_group_size
    )
    roots = {
        name: F.max(when(col("kind") == name, col("sha256")))
        for name in FINGERPRINT_COLUMNS
    }
    return (
        digests.groupBy("file_id", "mes")
        .agg(*alias_columns(roots))
        .fillna(EMPTY_SHA256)
    )


def canonical_record_hash() -> Column:
    """Hash a typed record's content: numbers by value, timestamps as instants, text verbatim."""
    normalizers = {"timestamp": unix_micros, "double": lambda name: col(name) + 0.0}
    return row_hash(
        *[
            normalizers.get(data_type, col)(name).alias(name)
            for name, data_type in SOURCE_FIELDS.items()
            if name not in _INGESTION_METADATA_FIELDS
        ]
    )


def get_first_profiles(months: DataFrame) -> DataFrame:
    """Return the profile from the earliest download for each feed and month."""
    return top_n_per_group(months, FEED_MONTH_KEY, DOWNLOAD_ORDER)


def add_missing_month_profiles(months: DataFrame) -> DataFrame:
    """Add empty profiles where a file lacks a month from an earlier file of its feed and year."""
    download_key = struct(*DOWNLOAD_ORDER)
    first_seen = (
        get_first_profiles(months)
        .groupBy(*FEED_YEAR_KEY)
        .agg(
            collect_list(struct("period", download_key.alias("debut"))).alias("debuts")
        )
    )
    files = months.select(*FEED_YEAR_KEY, *DOWNLOAD_ORDER).distinct()
    expected = lookup(files, materialize(first_seen), FEED_YEAR_KEY).select(
        *files.columns, inline("debuts")
    )
    expected = expected.filter(col("debut") <= download_key).drop("debut")
    fill_values = dict.fromkeys(PROFILE_METRICS, 0)
    fill_values |= {
        name: EMPTY_SHA256 for name in FINGERPRINT_COLUMNS if name in months.columns
    }
    return expected.join(months, expected.columns, "left").fillna(fill_values)


def with_changes(profiles: DataFrame) -> DataFrame:
    """Add each month's ``previous`` fingerprints and change flags; null for its first download."""
    profiles = materialize(profiles)
    history = OrderedGroups(
        profiles,
        FEED_MONTH_KEY,
        DOWNLOAD_ORDER,
        find_oversized_groups(profiles, FEED_MONTH_KEY),
    )
    previous = (F.max, struct(*DOWNLOAD_ORDER, *FINGERPRINT_COLUMNS))
    return history.with_earlier(history.rows, previous=previous).select(
        *profiles.columns,
        "previous",
        (col("fingerprint") != col("previous.fingerprint")).alias("changed"),
        (col("scope_fingerprint") != col("previous.scope_fingerprint")).alias(
            "scope_changed"
        ),
    )
