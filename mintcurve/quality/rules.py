"""Accepted values and price change thresholds for data quality checks."""

from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column

from mintcurve.operators.assertions import is_outside
from mintcurve.plans.facts import MATERIALITY_FLOOR

# The printing types that the marketplace is known to use.
PRINTING_TYPES = (
    "Normal",
    "Reverse Holofoil",
    "Holofoil",
    "1st Edition",
    "Unlimited",
    "1st Edition Holofoil",
    "Unlimited Holofoil",
)


@dataclass(frozen=True)
class MoveBounds:
    """Expected range of the percent change ``metric``, relative to the price column ``base``."""

    metric: str
    base: str
    low: float
    high: float

    def exceeded(self) -> Column:
        """Flag out-of-bounds price changes, regardless of the base price."""
        return is_outside(self.metric, self.low, self.high)

    def exceeded_materially(self, min_price: Decimal = MATERIALITY_FLOOR) -> Column:
        """Flag out-of-bounds price changes whose base price is at least ``min_price``."""
        return is_outside(
            self.metric, self.low, self.high, where=f"{self.base} >= {min_price}"
        )


DAILY_BOUNDS = MoveBounds("pct_change_1d", "prev_day_price", low=-99, high=1000)
WEEKLY_BOUNDS = MoveBounds("pct_change_7d", "prev_week_price", low=-99, high=2000)
