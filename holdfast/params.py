"""Business parameters and dashboard filters shared by models and reports."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.functions.dates import month_of

# The two dimensions that every mart includes and every report can be sliced by.
DIMENSION_COLUMNS = ("country", "acq_taxonomy")

# The filter value that selects all customers. An empty string is equivalent.
ALL = "All"
NO_FILTER = (ALL, "")


@dataclass(frozen=True)
class Params:
    """Business parameters shared by all models.

    Attributes:
        snapshot_date: Date of the extract. Daily and monthly series end here.
        active_window_days: Length of the trailing window used to define an "active" customer.
        gap_tolerance_days: Maximum number of days between the end of earlier spells and the start
            of the next for them to merge into one period. 0 requires an overlapping day; 1 also
            merges adjacent spells.
        daily_start_date: First day of the daily mart. Monthly models use the full history.
    """

    snapshot_date: date = date(2024, 8, 16)
    active_window_days: int = 32
    gap_tolerance_days: int = 0
    daily_start_date: date = date(2023, 1, 1)

    def __post_init__(self) -> None:
        if self.active_window_days < 1:
            raise ValueError("active_window_days must be at least 1")
        if self.gap_tolerance_days < 0:
            raise ValueError("gap_tolerance_days must not be negative")

    @property
    def snapshot_month(self) -> int:
        """Index of the snapshot month, which is incomplete."""
        return month_of(self.snapshot_date)

    @property
    def last_complete_month(self) -> int:
        """Index of the last complete month, where trend reports end."""
        return self.snapshot_month - 1

    @property
    def window_start(self) -> date:
        """First day of the active window that ends on the snapshot date."""
        return self.snapshot_date - timedelta(days=self.active_window_days - 1)


@dataclass(frozen=True)
class Segment:
    """A filter on country and acquisition group. Values must match the stored strings exactly."""

    country: str = ALL
    group: str = ALL

    @property
    def is_everyone(self) -> bool:
        return self.country in NO_FILTER and self.group in NO_FILTER

    def select(self, df: DataFrame) -> DataFrame:
        """Filter to this segment. Values are bound as literals, so quotes need no escaping."""
        for column, value in zip(DIMENSION_COLUMNS, (self.country, self.group)):
            if value not in NO_FILTER:
                df = df.filter(F.col(column) == F.lit(value))
        return df


DEFAULT_PARAMS = Params()
ALL_CUSTOMERS = Segment()

# Snapshot date of the incremental batch that follows the default extract.
NEXT_SNAPSHOT = date(2024, 9, 16)
