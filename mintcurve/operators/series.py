"""Window metrics over daily price series that may have gaps and different start and end dates.

Lags count *observations*. A percent change is reported only when its lag also spans exactly that
many *calendar days*, so a change across a gap is never mistaken for a daily move.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mintcurve.functions.dates import days_between
from mintcurve.functions.money import percent_change


class SeriesWindow:
    """Window expressions partitioned by ``key`` and ordered by date.

    Rows must be unique on key and date, and ``value`` must be a non-null integer. A series then has
    at most one row per calendar day, however skewed the raw data was. All expressions share one
    shuffle and one sort. Aggregates are passed as SQL expressions.
    """

    def __init__(
        self, key: Sequence[str], date: str = "price_date", value: str = "market_cents"
    ):
        self.date = date
        self.value = value
        self._in_order = f"PARTITION BY {', '.join(key)} ORDER BY {date}"

    def earlier_value(self, offset: int) -> Column:
        """Return the value ``offset`` observations back, even across a date gap."""
        return F.expr(self._over(f"lag({self.value}, {offset})"))

    def later_value(self, offset: int) -> Column:
        """Return the value ``offset`` observations ahead."""
        return F.expr(self._over(f"lead({self.value}, {offset})"))

    def days_spanned(self, offset: int) -> Column:
        """Return the number of calendar days since the row ``offset`` observations back."""
        lagged_date = self._over(f"lag({self.date}, {offset})")
        return days_between(lagged_date, self.date)

    def next_date(self) -> Column:
        """Return the date of the next observation."""
        return F.expr(self._over(f"lead({self.date})"))

    def observation_number(self) -> Column:
        """Return the 1-based row number within the series."""
        return self.running("count(*)")

    def running_peak(self) -> Column:
        """Return the running maximum of the values."""
        return self.running(f"max({self.value})")

    def running_sum(self) -> Column:
        """Return the running sum of the values."""
        return self.running(f"sum({self.value})")

    def moving_average(
        self, window_size: int, running_sum: str, number: str, unit: int = 1
    ) -> Column:
        """Return the mean of up to ``window_size`` trailing observations, divided by ``unit``.

        ``running_sum`` and ``number`` name the columns from :meth:`running_sum` and
        :meth:`observation_number`. Subtracting two running sums avoids a sliding frame, which
        would be re-aggregated for every row.
        """
        lagged_sum = self._over(f"lag({running_sum}, {window_size}, 0)")
        return F.expr(
            f"({running_sum} - {lagged_sum}) / (least({number}, {window_size}) * {unit})"
        )

    def running(self, aggregate: str) -> Column:
        """Evaluate ``aggregate`` from the start of the series through the current row."""
        return F.expr(self._over(aggregate, "ROWS UNBOUNDED PRECEDING"))

    def within_days(self, aggregate: str, days: int) -> Column:
        """Evaluate ``aggregate`` over the trailing ``days`` calendar days, including the current one."""
        return F.expr(self._over(aggregate, f"RANGE {days - 1} PRECEDING"))

    def overall(self, aggregate: str) -> Column:
        """Evaluate ``aggregate`` over the entire series."""
        unbounded_frame = "ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"
        return F.expr(self._over(aggregate, unbounded_frame))

    def _over(self, function: str, frame: str = "") -> str:
        return f"{function} OVER ({self._in_order} {frame})"


def change_over(days: int, value: str, base: str, days_spanned: str) -> Column:
    """Return the percent change from ``base``, or null if it is zero or not exactly ``days`` back."""
    return F.when(F.expr(f"{days_spanned} = {days}"), percent_change(value, base))


def drawdown(value: str, peak: str) -> Column:
    """Return the percent change from ``peak`` (zero or negative), or null if the peak is zero."""
    return percent_change(value, peak)


def is_material(previous: str, threshold: int) -> Column:
    """Return whether the previous value is at least ``threshold``; false if there is none."""
    return F.expr(f"coalesce({previous} >= {threshold}, false)")


def is_consecutive(days_since_previous: str) -> Column:
    """Return whether the previous observation was one day earlier; false if there is none."""
    return F.expr(f"{days_since_previous} <=> 1")


def build_date_index(df: DataFrame, date_column: str = "price_date") -> DataFrame:
    """Return the distinct dates with their 1-based index, ``day``, and the total ``day_count``.

    There is one row per date, so the unpartitioned window is small and the result safe to broadcast.
    """
    days = df.select(date_column).distinct()
    return days.selectExpr(
        date_column,
        f"row_number() OVER (ORDER BY {date_column}) AS day",
        "count(*) OVER () AS day_count",
    )
