"""The dependency graph of warehouse models for one snapshot of declarations."""

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql.functions import approx_count_distinct

from wellbook.operators.ordered import with_row_number
from wellbook.plans.warehouse import entities, facts, panel, prices
from wellbook.plans.warehouse.cells import flag_shared_wells, aggregate_monthly_cells
from wellbook.plans.warehouse.entities import (
    SUB_BASIN_DIMENSIONS,
    COMPANY,
    DIMENSIONS,
    ENTITY_KEY,
)
from wellbook.settings import DEFAULTS, Settings
from wellbook.sources.tables import Tables
from wellbook.storage.scratch import materialize


class Models:
    """Builds each model lazily on first access and reuses it for downstream models.

    To save work, pass only the ``dimensions`` a job needs, and ``named=False`` if it outputs no
    entity names. Pass an already stored ``fact`` to avoid rebuilding it from ``tables``.
    With ``within`` columns, the fact and panel are computed separately for each of their values.
    """

    def __init__(
        self,
        tables: Tables,
        settings: Settings = DEFAULTS,
        dimensions: Sequence[str] = DIMENSIONS,
        *,
        named: bool = True,
        fact: DataFrame | None = None,
        within: Sequence[str] = (),
    ) -> None:
        self.tables = tables
        self.settings = settings
        self.dimensions = dimensions
        self.within = within
        self._named = named
        self._stored_fact = fact

    @cached_property
    def prior(self) -> "Models":
        """The same models, built from the prior snapshot of declarations."""
        prior_tables = self.tables.replacing(
            declarations=self.tables["prior_declarations"]
        )
        return Models(prior_tables, self.settings, self.dimensions, named=self._named)

    @cached_property
    def staged(self) -> DataFrame:
        """The in-scope declarations, including superseded ones."""
        return facts.stage_declarations(
            self.tables["declarations"], self.settings.scope, self.within
        )

    @cached_property
    def fact(self) -> DataFrame:
        """The fact table, with one row per well and month in the reporting window."""
        if self._stored_fact is not None:
            return self._stored_fact
        return facts.well_month_fact(self.staged, self.settings.window, self.within)

    @cached_property
    def quotes(self) -> DataFrame:
        """Oil and gas prices, with one row per quoted month in the reporting window."""
        return prices.resolve_monthly_quotes(
            self.tables["reference_prices"], self.settings.window
        )

    @cached_property
    def legal_cells(self) -> DataFrame:
        """Monthly aggregates of all measures by declared id; the rollups' only scan of the fact."""
        return materialize(self._summed_fact())

    @cached_property
    def cells(self) -> DataFrame:
        """Monthly oil and gas aggregates with company groups; the panel's only scan of the fact."""
        cells = self._summed_fact().drop("water_m3", "effective_days", "last_data_date")
        if COMPANY in self.dimensions:
            cells = entities.with_company_groups(cells, self.tables["company_groups"])
        return materialize(cells)

    @cached_property
    def names(self) -> DataFrame:
        """Each entity's current name."""
        return entities.get_latest_entity_names(self.cells, self.dimensions)

    @cached_property
    def directory(self) -> DataFrame:
        """Each entity's current name and provenance; requires all dimensions."""
        return entities.build_entity_directory(self.cells)

    @cached_property
    def entity_months(self) -> DataFrame:
        """Oil and gas metrics for each entity and month that has fact rows."""
        return panel.entity_months(
            entities.explode_by_entity(self.cells, self.dimensions), self.within
        )

    @cached_property
    def basin(self) -> DataFrame:
        """Basin totals for each fluid and month that has fact rows."""
        return panel.aggregate_basin_months(self.cells, self.within)

    @cached_property
    def price_context(self) -> DataFrame:
        """Basin totals and the price for each fluid and month that has fact rows."""
        return panel.price_context(self.basin, self.quotes)

    @cached_property
    def volume_panel(self) -> DataFrame:
        """The dense panel of physical production metrics."""
        return panel.volume_panel(self.entity_months, self.settings.window, self.within)

    @cached_property
    def panel(self) -> DataFrame:
        """The dense panel with shares and USD values."""
        return panel.with_usd_values(self.volume_panel, self.price_context, self.within)

    @cached_property
    def league_size(self) -> int:
        """Approximate size of the largest ranking group, used to choose the ranking strategy."""
        id_columns = [entities.entity_id(dimension) for dimension in self.dimensions]
        return max(
            self.cells.agg(
                *[approx_count_distinct(column, 0.2) for column in id_columns]
            ).first()
        )

    def with_ranks(self, rows: DataFrame) -> DataFrame:
        """Add ``volume_rank`` to panel rows, which must contain complete ranking groups."""
        partition_columns = [*self.within, *panel.RANKING_KEY]
        return with_row_number(
            rows,
            partition_columns,
            panel.volume_rank_order(),
            "volume_rank",
            self.league_size,
        )

    def with_names(self, rows: DataFrame) -> DataFrame:
        """Add ``entity_name`` to panel rows."""
        return rows.join(self.names, ENTITY_KEY)

    def _summed_fact(self) -> DataFrame:
        # Scanning the staged rows for period/key mismatches avoids resolving amendments twice.
        declarations = self.staged if self._stored_fact is None else self._stored_fact
        group_dimensions = [
            dimension
            for dimension in SUB_BASIN_DIMENSIONS
            if dimension in self.dimensions
        ]
        attributes = ("id", "name") if self._named else ("id",)
        group_columns = [
            f"{dimension}_{attribute}"
            for dimension in group_dimensions
            for attribute in attributes
        ]
        return aggregate_monthly_cells(
            flag_shared_wells(self.fact, declarations), [*self.within, *group_columns]
        )
