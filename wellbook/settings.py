"""Run configuration: everything a run depends on besides its input tables.

No batch job reads the wall clock or assumes that the latest month is complete. The run time and the
cutoff are settings, so the same inputs and settings always give the same result.
"""

from dataclasses import dataclass
from datetime import date, datetime, timedelta, timezone


def month_number(day: date) -> int:
    """Return the number of months since January of year 0, for calendar month arithmetic."""
    return day.year * 12 + day.month - 1


def shift_month(day: date, months: int) -> date:
    """Return the first day of the month that is ``months`` after the month of ``day``."""
    year, month = divmod(month_number(day) + months, 12)
    return date(year, month + 1, 1)


@dataclass(frozen=True)
class Scope:
    """The formation and resource type of the wells to report on; both must match exactly."""

    formation: str = "piedra umbria"
    resource_type: str = "NO CONVENCIONAL"


@dataclass(frozen=True)
class MonthWindow:
    """An inclusive range of months, each represented by its first day."""

    start: date = date(2023, 1, 1)
    cutoff: date = date(2026, 8, 1)

    def __post_init__(self) -> None:
        if self.start.day != 1 or self.cutoff.day != 1:
            raise ValueError(
                f"window ends must be month starts: {self.start}, {self.cutoff}"
            )
        if self.start > self.cutoff:
            raise ValueError(
                f"window starts at {self.start}, after its cutoff {self.cutoff}"
            )

    @property
    def length(self) -> int:
        """The number of months in the window."""
        return month_number(self.cutoff) - month_number(self.start) + 1

    @property
    def months(self) -> list[date]:
        """Every month of the window, in order."""
        return [shift_month(self.start, offset) for offset in range(self.length)]

    def last(self, months: int) -> "MonthWindow":
        """Return the trailing window of ``months`` months that ends at the cutoff."""
        return MonthWindow(shift_month(self.cutoff, 1 - months), self.cutoff)


@dataclass(frozen=True)
class GatePolicy:
    """Freshness, lag and round-off thresholds at which a data quality gate warns or fails."""

    load_warning_age: timedelta = timedelta(days=5)
    load_max_age: timedelta = timedelta(days=7)
    extraction_warning_age: timedelta = timedelta(days=40)
    extraction_max_age: timedelta = timedelta(days=70)
    warning_lag_months: int = 2
    max_lag_months: int = 3
    max_generation_delay: timedelta = timedelta(hours=24)
    negative_roundoff: float = 1e-12


@dataclass(frozen=True)
class ReadinessPolicy:
    """Completeness and stability thresholds for a month after the cutoff to be ready for review."""

    max_observation_age: timedelta = timedelta(hours=36)
    min_stable_time: timedelta = timedelta(hours=48)
    min_observations: int = 2
    baseline_months: int = 3
    min_coverage: float = 0.98
    min_volume_ratio: float = 0.5
    max_volume_ratio: float = 2.0


@dataclass(frozen=True)
class Region:
    """The bounding box, in degrees, that concession polygons must lie strictly inside."""

    west: float = -73.0
    east: float = -65.0
    south: float = -42.0
    north: float = -34.0


@dataclass(frozen=True)
class Settings:
    """The scope, accepted months, run time and policies of one run."""

    scope: Scope = Scope()
    window: MonthWindow = MonthWindow()
    now: datetime = datetime(2026, 10, 15, 12, tzinfo=timezone.utc)
    business_zone: str = "America/Argentina/Buenos_Aires"
    price_source_url: str = "https://prices.example/"
    gates: GatePolicy = GatePolicy()
    readiness: ReadinessPolicy = ReadinessPolicy()
    region: Region = Region()

    def __post_init__(self) -> None:
        if self.now.utcoffset() != timedelta(0):
            raise ValueError(f"the run time must be given in UTC: {self.now}")


DEFAULTS = Settings()
