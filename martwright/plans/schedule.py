"""Load schedules and lookback windows."""

from dataclasses import dataclass
from datetime import UTC, date, datetime, timedelta
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martwright.functions.dates import as_utc
from martwright.sources.feeds import INGESTED_AT


@dataclass(frozen=True)
class Load:
    """Parameters for one warehouse load. Loads never read the system clock, so every run is reproducible.

    Attributes:
        as_of: The logical run timestamp, used in place of the current time.
        order_days: Lookback window in days for merging orders and order lines; `None` for the full history.
        customer_days: Lookback window in days for merging customers; `None` for the full history.
        fact_days: Lookback window in days for restating sales; `None` for the full history.
        ignore_arrival: Whether to include rows ingested after `as_of`.
    """

    as_of: datetime
    order_days: int | None = 60
    customer_days: int | None = 90
    fact_days: int | None = 60
    ignore_arrival: bool = False

    def __post_init__(self):
        object.__setattr__(self, "as_of", as_utc(self.as_of))

    @classmethod
    def backfill(cls, as_of: datetime) -> Self:
        """Create a load that covers all rows, regardless of event date or ingestion time."""
        return cls(
            as_of,
            order_days=None,
            customer_days=None,
            fact_days=None,
            ignore_arrival=True,
        )

    def _since(self, days: int | None) -> date | None:
        return None if days is None else self.as_of.date() - timedelta(days=days)

    @property
    def orders_since(self) -> date | None:
        """The start date of the lookback window for orders and order lines."""
        return self._since(self.order_days)

    @property
    def customers_since(self) -> date | None:
        """The start date of the lookback window for customers."""
        return self._since(self.customer_days)

    @property
    def facts_since(self) -> date | None:
        """The earliest order date for which sales are restated."""
        return self._since(self.fact_days)

    def has_arrived(self) -> Column:
        """Return a predicate matching rows ingested by `as_of`, or all rows if `ignore_arrival` is set."""
        return (
            F.lit(True)
            if self.ignore_arrival
            else F.col(INGESTED_AT) <= F.lit(self.as_of)
        )

    def visible(self, raw_df: DataFrame) -> DataFrame:
        """Filter raw rows by this load's ingestion cutoff, if any."""
        return raw_df.where(self.has_arrived())


# Default schedule for the built-in queries.
FIRST_LOAD = Load(datetime(2024, 2, 15, 12, tzinfo=UTC))
LAST_LOAD = Load(datetime(2024, 4, 1, 12, tzinfo=UTC))
SCHEDULE = (FIRST_LOAD, LAST_LOAD)
SCHEDULE_WITH_RERUN = (*SCHEDULE, LAST_LOAD)
