"""Distinguish relisting noise from real repricing using per-series volatility.

Fixed thresholds miss a tripled price on an otherwise stable card, and need a price floor to avoid
false positives on penny cards. Here a jump is an outlier relative to its own series, and it is
classified by the subsequent prices: noise reverts, while a repricing persists.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mintcurve.functions.keys import PRINTING_COLUMNS, printing_key
from mintcurve.functions.money import cents_to_money
from mintcurve.operators.medians import median_of_sorted
from mintcurve.operators.series import SeriesWindow

# 80% of normally distributed price changes fall within this many standard deviations. The median
# change is unsuitable as a scale estimate because many prices are unchanged on most days.
_TYPICAL_QUANTILE, _ITS_DEVIATIONS = 0.8, 1.2816

# Lower bound on a series' daily log-price volatility. A one-cent lower bound also applies.
_MIN_DEVIATION = 0.02


def _log_price_sql(price_in_cents: str) -> str:
    return f"log1p(if({price_in_cents} < 0, 0, {price_in_cents}))"


def classify_jumps(
    df: DataFrame, threshold: float = 6.0, neighbours: int = 7
) -> DataFrame:
    """Detect price jumps in analysis rows and return one row per jump with its ``verdict``.

    ``surprise`` is the distance, in the series' standard deviations, to the nearer of the previous
    price and ``level_before``, the median of the preceding ``neighbours`` prices. A score of at
    least ``threshold`` is a jump. The tolerance scales with the square root of the gap in days.
    ``retained_share`` is the fraction of the log jump that persists in ``level_after``. The verdict
    is ``repricing`` if that is at least half, otherwise ``relisting_noise``, or ``undecided`` if
    there are too few subsequent prices.
    """
    window = SeriesWindow(PRINTING_COLUMNS)
    offsets = range(1, neighbours + 1)
    price_changes = (
        df.select(*PRINTING_COLUMNS, "price_date", "market_cents")
        .withColumns(
            {
                "before": F.array(*[window.earlier_value(n) for n in offsets]),
                "after": F.array(*[window.later_value(n) for n in offsets]),
                "allowance": F.sqrt(window.days_spanned(1)),
            }
        )
        .withColumn("level", F.expr(_log_price_sql("market_cents")))
        .withColumn(
            "step", F.expr(f"abs(level - {_log_price_sql('before[0]')}) / allowance")
        )
    )
    volatility = (
        window.overall(f"percentile(step, {_TYPICAL_QUANTILE})") / _ITS_DEVIATIONS
    )
    min_volatility = F.expr(f"greatest({_MIN_DEVIATION}, 1 / (abs(before[0]) + 1))")
    jumps = (
        price_changes.withColumn("deviation", F.greatest(volatility, min_volatility))
        .filter(f"step >= {threshold} * deviation")
        .withColumns(
            {side: F.sort_array(F.array_compact(side)) for side in ("before", "after")}
        )
        .withColumns(
            {"old": median_of_sorted("before"), "new": median_of_sorted("after")}
        )
        .selectExpr(
            "*",
            f"level - {_log_price_sql('old')} AS jump",
            "least(step, abs(jump) / allowance) / deviation AS surprise",
            f"try_divide({_log_price_sql('new')} - {_log_price_sql('old')}, jump) AS retained_share",
        )
        .filter(f"surprise >= {threshold}")
    )
    verdict_sql = f"""CASE WHEN size(after) <= {neighbours // 2} THEN 'undecided'
                       WHEN retained_share >= 0.5 THEN 'repricing' ELSE 'relisting_noise' END"""
    return jumps.select(
        printing_key(),
        "price_date",
        cents_to_money("market_cents").alias("market_price"),
        F.expr("old / 100 AS level_before"),
        F.expr("new / 100 AS level_after"),
        F.expr("100 * expm1(deviation) AS usual_move_pct"),
        "surprise",
        "retained_share",
        F.expr(f"{verdict_sql} AS verdict"),
    )
