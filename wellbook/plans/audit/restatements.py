"""Attribute changes in released figures to causes and reconcile them with reviewed revisions.

==================  =====================================================================
``corrected/``      baseline copy with corrections applied, plus the skipped corrections
``transferred/``    corrected copy with transfers applied (the reviewed baseline)
``binding.json``    digests of the baseline and source that the review is valid for
``blocking_rows``   unresolved differences; the receipt records whether export is allowed
==================  =====================================================================
"""

from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    isnotnull,
    isnull,
    struct,
    unix_micros,
    when,
)

from wellbook.errors import require
from wellbook.fluids import FLUIDS
from wellbook.functions.hashing import row_hash
from wellbook.functions.numbers import exceeds_tolerance, zero_if_null, snap_to_zero
from wellbook.functions.reshape import by_fluid, alias_columns, explode_variants
from wellbook.functions.rules import first_matching_label
from wellbook.operators.diff import keyed_diff
from wellbook.operators.digests import collect_folder_digest, compute_merkle_digests
from wellbook.plans.audit import baseline as revisions
from wellbook.plans.audit.reclassifications import standing
from wellbook.plans.audit.snapshots import dimension_transitions
from wellbook.plans.warehouse.entities import DIMENSIONS, entity_id, with_company_groups
from wellbook.plans.warehouse.facts import (
    FACT_KEY,
    MEASURES,
    STAGED_FIELDS,
    unpivot_fluids,
)
from wellbook.plans.warehouse.models import Models
from wellbook.plans.warehouse.panel import PANEL_KEY
from wellbook.session import run_in_parallel
from wellbook.storage import files
from wellbook.storage.scratch import materialize, materialize_to_parquet
from wellbook.storage.table import Table

CHANGE_CAUSES = ["revised", "moved", "rescoped", "filed_or_lost"]

# Tolerance for the floating-point residual left when a cause's deltas cancel out.
_TOLERANCE = 1e-6


class RestatementAudit:
    """Audit the current snapshot against the stored ``baseline`` of the prior snapshot."""

    def __init__(self, models: Models, baseline: Table, folder: str) -> None:
        self.spark = models.tables.spark
        self.models = models
        self.baseline = baseline
        self.folder = folder

    def review(self) -> None:
        """Apply corrections, then transfers, to a copy of the baseline and record the digests."""
        files.raise_if_exists(self.spark, f"{self.folder}/binding.json")
        tables = self.models.tables
        corrections = tables["reviewed_corrections"]
        company_groups = tables["company_groups"]

        def apply_corrections() -> DataFrame:
            revision = revisions.correct(
                self.baseline.read(), corrections, company_groups
            )
            return revisions.store_corrected(revision, f"{self.folder}/corrected")

        corrected, changed = run_in_parallel(
            self.spark, apply_corrections, lambda: self._changed
        )
        transitions = dimension_transitions(*(df.filter("is_inside") for df in changed))
        revisions.store_transferred(
            corrected, transitions, f"{self.folder}/transferred"
        )
        files.write_json(self.spark, f"{self.folder}/binding.json", self._digests())

    def reviewed_baseline(self) -> DataFrame:
        """Read the output of :meth:`review`, raising if any recorded digest no longer matches."""
        recorded_digests = files.read_json(self.spark, f"{self.folder}/binding.json")
        for name, digest in self._digests().items():
            require(
                recorded_digests[name] == digest,
                f"the review was bound to another {name}",
            )
        return self._reviewed.read()

    def audit(self) -> DataFrame:
        """Return the change causes and post-review status of each row in the baseline's months.

        Differences resolved by the review are marked 'explained'. The report is committed only if
        every row's causes sum to its total change.
        """
        models = self.models
        reviewed, panel, causes = run_in_parallel(
            self.spark,
            self.reviewed_baseline,
            lambda: materialize(
                revisions.in_covered_months(models.volume_panel, models.prior)
            ),
            lambda: materialize(attribute_changes(models, self._changed)),
        )
        before = revisions.reconcile_anchors(self.baseline.read(), panel)
        after = revisions.reconcile_anchors(reviewed, panel)
        after = after.select(*PANEL_KEY, struct("*").alias("after"))
        is_explained = (col("after.status") == "match") & (col("status") != "match")
        joined = (
            before.join(after, PANEL_KEY)
            .join(causes, PANEL_KEY, "left")
            .fillna(0, CHANGE_CAUSES)
        )
        review_columns = {
            "reviewed_volume": col("after.anchor_volume"),
            "reviewed_wells": col("after.anchor_wells"),
            "status": when(is_explained, "explained").otherwise(col("after.status")),
            "blocks_export": col("after.blocks_export"),
        }
        metric_columns = ["anchor_volume", "volume", "producing_wells", *CHANGE_CAUSES]
        audit_df = materialize(
            joined.select(*PANEL_KEY, *metric_columns, *alias_columns(review_columns))
        )
        report = Table(self.spark, f"{self.folder}/blocking_rows")
        report.replace(
            audit_df.filter("blocks_export"),
            verify=lambda _: _summarize_audit(audit_df),
        )
        return audit_df

    @cached_property
    def _changed(self) -> list[DataFrame]:
        return find_changed_well_months(self.models)

    @property
    def _reviewed(self) -> Table:
        return Table(self.spark, f"{self.folder}/transferred/baseline")

    def _digests(self) -> dict[str, str]:
        def compute_table_digest(table: Table) -> str:
            return collect_folder_digest(
                self.spark, table.path, table.receipt["parts"]
            )["sha256"]

        digest_tasks = {
            "baseline": lambda: compute_table_digest(self.baseline),
            "source": lambda: _source_digest(self.models.tables["declarations"]),
            "reviewed_baseline": lambda: compute_table_digest(self._reviewed),
        }
        return dict(
            zip(digest_tasks, run_in_parallel(self.spark, *digest_tasks.values()))
        )


def find_changed_well_months(models: Models) -> list[DataFrame]:
    """Return the prior and current :func:`standing` rows for the well-months that changed.

    Transfers and change attribution only need these rows, so both share one full snapshot diff.
    """
    snapshots = [
        standing(m.tables["declarations"], m.settings) for m in (models.prior, models)
    ]
    compare_columns = ["is_inside", "period", "company_id", "area_id", *MEASURES]
    diff = keyed_diff(*snapshots, FACT_KEY, compare_columns)
    changed = materialize_to_parquet(diff.filter(col("classification") != "identical"))
    return [
        changed.filter(isnotnull(side)).select(*FACT_KEY, f"{side}.*")
        for side in ("before", "after")
    ]


def attribute_changes(
    models: Models, changed: list[DataFrame] | None = None
) -> DataFrame:
    """Break down each panel row's change since the prior snapshot by ``CHANGE_CAUSES``.

    A well-month in scope in both snapshots is ``revised`` if it stays in the same panel row, and
    ``moved`` otherwise. One in scope in only one snapshot is ``rescoped`` if the other has it out
    of scope, and ``filed_or_lost`` otherwise. Pass the result of :func:`find_changed_well_months`
    as ``changed`` to avoid recomputing it.
    """
    old = col("old")
    new = col("new")
    company_groups = models.tables["company_groups"]
    before, after = changed or find_changed_well_months(models)
    joined = _prepare_diff_side(before, company_groups, "old").join(
        _prepare_diff_side(after, company_groups, "new"), FACT_KEY, "full"
    )
    sides = [
        {"sign": 1, "own": new, "other": old},
        {"sign": -1, "own": old, "other": new},
    ]
    signed_facts = (
        joined.filter(~old.eqNullSafe(new))
        .select(explode_variants(sides))
        .filter("own.is_inside")
    )

    def classify_change(dimension: str) -> Column:
        panel_keys = [
            struct(f"{side}.period", f"{side}.{dimension}") for side in ("own", "other")
        ]
        rules = {
            "filed_or_lost": isnull("other"),
            "rescoped": ~col("other.is_inside"),
            "revised": panel_keys[0] == panel_keys[1],
        }
        return first_matching_label(rules, otherwise="moved")

    entities = explode_variants(
        {
            "dimension": dim,
            "entity_id": col(f"own.{dim}"),
            "cause": classify_change(dim),
        }
        for dim in DIMENSIONS
    )
    delta = col("sign") * by_fluid(lambda fluid: fluid.to_volume(col("native")))
    cause_totals = {
        cause: F.sum(when(col("cause") == cause, delta)) for cause in CHANGE_CAUSES
    }
    grouped = unpivot_fluids(signed_facts.select("sign", "own.*", entities)).groupBy(
        *PANEL_KEY
    )
    return grouped.agg(
        *[
            snap_to_zero(zero_if_null(cause_totals[cause]), _TOLERANCE).alias(cause)
            for cause in cause_totals
        ]
    )


def _prepare_diff_side(
    declarations: DataFrame, company_groups: DataFrame, alias: str
) -> DataFrame:
    entity_ids = alias_columns({dim: entity_id(dim) for dim in DIMENSIONS})
    value_struct = struct(
        "is_inside", "period", *entity_ids, *[fluid.native_column for fluid in FLUIDS]
    )
    return with_company_groups(declarations, company_groups).select(
        *FACT_KEY, value_struct.alias(alias)
    )


def _source_digest(declarations: DataFrame) -> str:
    """Hash the fact table's source columns, independent of row order and partitioning."""
    staged = declarations.select(*STAGED_FIELDS)
    epoch_micros = {
        name: unix_micros(name) for name, dtype in staged.dtypes if dtype == "timestamp"
    }
    return (
        compute_merkle_digests(
            staged.withColumns(epoch_micros), [], row_hash(*STAGED_FIELDS)
        )
        .first()
        .sha256
    )


def _summarize_audit(audit_df: DataFrame) -> dict:
    terms = [zero_if_null("anchor_volume"), *map(col, CHANGE_CAUSES)]
    is_unbalanced = exceeds_tolerance(
        sum(terms),
        zero_if_null("volume"),
        10 * _TOLERANCE,
        scale=sum(map(F.abs, terms)),
    )
    counts = map(
        count_if, (is_unbalanced, col("status") == "explained", col("blocks_export"))
    )
    unbalanced, explained, blocking = audit_df.agg(*counts).first()
    require(
        unbalanced == 0, f"the causes of {unbalanced} rows don't add up to their change"
    )
    export_status = "blocked" if blocking else "allowed"
    return {
        "explained_rows": explained,
        "blocking_rows": blocking,
        "export": export_status,
    }
