"""Oil and gas definitions, with their units and price benchmarks.

Each fluid is measured in four units:

========  =====================  ====  ===========
name      used for               oil   gas
========  =====================  ====  ===========
native    declarations, facts    m3    thousand m3
base      per-well figures, CSV  bbl   m3
volume    marts and releases     bbl   million m3
priced    valuation              bbl   MMBtu
========  =====================  ====  ===========
"""

from dataclasses import dataclass

from pyspark.sql import Column

# Conversion factors. Gas is assumed to have a heat content of 1,036 Btu per cubic foot.
BBL_PER_M3 = 6.28981077
MMBTU_PER_M3 = 1036 / 0.028316846592 / 1e6


@dataclass(frozen=True)
class Fluid:
    """Names, unit conversions and pricing metadata for one fluid."""

    name: str
    source_field: str
    native_column: str
    base_unit: str
    volume_unit: str
    base_per_native: float
    base_per_volume: float
    priced_per_base: float
    benchmark: str
    price_unit: str
    price_label: str
    page_title: str
    energy_basis: str | None
    valued_status: str
    valuation_method: str

    def to_base(self, native: Column) -> Column:
        """Convert a declared amount to barrels or cubic metres."""
        return native * self.base_per_native

    def to_volume(self, native: Column) -> Column:
        """Convert a declared amount to barrels or million cubic metres."""
        return self.to_base(native) / self.base_per_volume

    def to_priced(self, native: Column) -> Column:
        """Convert a declared amount to the unit that the benchmark is quoted in."""
        return self.to_base(native) * self.priced_per_base


OIL = Fluid(
    name="oil",
    source_field="prod_pet",
    native_column="oil_m3",
    base_unit="bbl",
    volume_unit="bbl",
    base_per_native=BBL_PER_M3,
    base_per_volume=1.0,
    priced_per_base=1.0,
    benchmark="OIL_SPOT_MONTHLY",
    price_unit="bbl",
    price_label="USD/bbl",
    page_title="Dollars per Barrel",
    energy_basis=None,
    valued_status="available",
    valuation_method="estimated_reference",
)
GAS = Fluid(
    name="gas",
    source_field="prod_gas",
    native_column="gas_km3",
    base_unit="m3",
    volume_unit="million_m3",
    base_per_native=1000.0,
    base_per_volume=1e6,
    priced_per_base=MMBTU_PER_M3,
    benchmark="GAS_HUB_MONTHLY",
    price_unit="MMBTU",
    price_label="USD/MMBtu",
    page_title="Dollars per Million Btu",
    energy_basis="AVERAGE_1036_BTU_V1",
    valued_status="reference_scenario",
    valuation_method="estimated_reference_scenario",
)
FLUIDS = (OIL, GAS)
FLUID_NAMES = [fluid.name for fluid in FLUIDS]
