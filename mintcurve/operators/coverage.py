"""Aggregate each printing's date coverage in a single pass.

A printing's dates are encoded as bitmaps over 64-day spans, one bit per day. The grain, referential
integrity and date gap checks and the control totals all use this aggregate, so they share one scan
and shuffle of a large relation.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mintcurve.functions.keys import KEY_COLUMN, PRINTING_COLUMNS, pack_key, unpack_key
from mintcurve.functions.money import MONEY_TOTAL, money_to_cents
from mintcurve.operators.assertions import check_unique_combination
from mintcurve.runtime import checkpointed

_SPAN = "shiftright(unix_date(price_date), 6)"
_DAY = "unix_date(price_date) & 63"

# Sum the high and low bits of cents separately: long addition is fast and neither sum can overflow.
_LOW_BITS = 20


class Coverage:
    """Checkpointed date coverage ``spans`` for a relation with ``price_date`` and ``market_price``.

    A printing is identified by product and type if both columns exist, otherwise by its key. Each
    span holds a row count (``rows``) and bitmaps of the days that occur at least once (``seen``)
    and an odd number of times (``odd``). The same pass counts rows matching each of ``conditions``.
    """

    def __init__(self, rows: DataFrame, conditions: Sequence[Column] = ()):
        self.rows = rows
        self.key = (
            list(PRINTING_COLUMNS)
            if set(PRINTING_COLUMNS).issubset(rows.columns)
            else [KEY_COLUMN]
        )
        self._counters = [f"met_{i}" for i in range(len(conditions))]
        with_day_bit = rows.select("*", F.expr(f"shiftleft(1L, {_DAY}) AS bit"))
        is_hashed = self.key == [KEY_COLUMN]
        spans = (
            (pack_key(with_day_bit) if is_hashed else with_day_bit)
            .withColumn("cents", money_to_cents("market_price"))
            .groupBy(*self.key, F.expr(f"{_SPAN} AS span"))
            .agg(
                F.expr("count(*) AS rows"),
                F.expr("bit_or(bit) AS seen"),
                F.expr("bit_xor(bit) AS odd"),
                F.expr("max(price_date) AS last_date"),
                F.expr(f"sum(shiftright(cents, {_LOW_BITS})) AS high_cents"),
                F.expr(f"sum(cents & {2**_LOW_BITS - 1}) AS low_cents"),
                *[
                    F.count_if(condition).alias(name)
                    for condition, name in zip(conditions, self._counters)
                ],
            )
        )
        self.spans = checkpointed(unpack_key(spans) if is_hashed else spans)

    def counts(self) -> Sequence[int]:
        """Return the number of rows matching each condition."""
        sum_exprs = [f"coalesce(sum({counter}), 0)" for counter in self._counters]
        return self.spans.selectExpr(*sum_exprs).first() if sum_exprs else ()

    def repeats(self) -> DataFrame:
        """Return duplicate (printing, date) pairs with their ``row_count``. Nulls compare equal.

        Source rows are counted only for candidate days in spans with more rows than distinct days.
        If one extra row per even-count day explains a span's total, only those days are candidates.
        """
        candidate_days = (
            "if(rows = bit_count(seen) + bit_count(seen ^ odd), seen ^ odd, seen)"
        )
        spans_with_duplicates = self.spans.filter("rows > coalesce(bit_count(seen), 1)")
        if spans_with_duplicates.isEmpty():
            return check_unique_combination(
                self.rows.limit(0), [*self.key, "price_date"]
            )
        key_sql = ", ".join(self.key)
        candidates = checkpointed(
            spans_with_duplicates.selectExpr(
                f"xxhash64({key_sql}, span) AS cell", f"{candidate_days} AS days"
            )
        )
        join_condition = (
            f"xxhash64({key_sql}, {_SPAN}) = cell AND NOT getbit(days, {_DAY}) <=> 0"
        )
        candidate_rows = self.rows.join(candidates, F.expr(join_condition), "left_semi")
        return check_unique_combination(candidate_rows, [*self.key, "price_date"])

    def dates(self) -> DataFrame:
        """Return the distinct ``price_date`` values."""
        return (
            self.spans.groupBy("span")
            .agg(F.expr("bit_or(seen) AS seen"))
            .selectExpr("*", "explode(sequence(0, 63)) AS day")
            .filter("getbit(seen, day) = 1")
            .selectExpr("date_from_unix_date(64 * span + day) AS price_date")
        )

    def totals(self) -> DataFrame:
        """Return the control totals as a single row.

        The columns are ``row_count``, ``printing_count``, ``last_date`` and ``market_price_total``.
        """
        total_sql = (
            f"sum(CAST(high_cents AS decimal(20)) * {2**_LOW_BITS} + low_cents) * 0.01"
        )
        return self.spans.selectExpr(
            "coalesce(sum(rows), 0) AS row_count",
            f"count(DISTINCT {', '.join(self.key)}) AS printing_count",
            "max(last_date) AS last_date",
            f"CAST({total_sql} AS {MONEY_TOTAL}) AS market_price_total",
        )
