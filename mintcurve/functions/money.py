"""Exact arithmetic on prices.

Prices are stored as ``decimal(12,2)`` and calculations use integer cents, so sums, ties and
rounding are deterministic regardless of row order. Arguments are column names or SQL
expressions.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(12,2)"
MONEY_TOTAL = "decimal(22,2)"

# The smallest amount that overflows MONEY after rounding.
_OVERFLOW_THRESHOLD = "9999999999.995D"


def to_cents(dollars: str) -> Column:
    """Round a double's shortest decimal form to whole cents, half away from zero: 1.005 gives 101.

    Non-finite and out-of-range values become null. Comparing with the double nearest to the half
    cent gives the same result as rounding the decimal digits, without a string conversion.
    """
    return F.expr(_to_cents(dollars))


def to_money(dollars: str) -> Column:
    """Convert a double to a decimal price, using the same rounding as :func:`to_cents`."""
    return cents_to_money(_to_cents(dollars))


def cents_to_money(cents: str) -> Column:
    """Convert integer cents to a decimal price."""
    return F.expr(f"CAST(({cents}) * 0.01 AS {MONEY})")


def money_to_cents(price: str) -> Column:
    """Convert a decimal price to integer cents."""
    return F.expr(_cents(price))


def mean_price(price: str) -> Column:
    """Return an aggregate expression for the unrounded mean of non-null prices, in dollars."""
    return F.expr(f"avg({_cents(price)}) / 100")


def total_price(price: str) -> Column:
    """Return an aggregate expression for the exact sum of non-null prices."""
    return F.expr(f"CAST(sum({price}) AS {MONEY_TOTAL})")


def price_change(price: str, base: str) -> Column:
    """Compute the :func:`percent_change` between two prices."""
    return percent_change(_cents(price), _cents(base))


def percent_change(value: str, base: str) -> Column:
    """Compute ``100 * (value - base) / base`` for integers, to 4 decimal places.

    Rounds half away from zero and returns null if the base is null or zero. Integer division keeps
    the last digit exact.
    """
    rounding_offset = f"if(({value}) < ({base}), -1, 1) * abs({base})"
    scaled_percent = (
        f"((({value}) - ({base})) * 2000000 + {rounding_offset}) div (({base}) * 2)"
    )
    return F.expr(f"if(({base}) = 0, NULL, ({scaled_percent}) / 10000)")


def _to_cents(dollars: str) -> str:
    magnitude = f"if(abs({dollars}) < {_OVERFLOW_THRESHOLD}, abs({dollars}), NULL)"
    cents = f"floor({magnitude} * 100)"
    return f"({cents} + int(abs({dollars}) >= ({cents} + 0.5D) / 100)) * if({dollars} < 0, -1, 1)"


def _cents(price: str) -> str:
    return f"bigint(rint(double({price}) * 100))"
