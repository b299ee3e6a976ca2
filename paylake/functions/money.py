"""Exact money arithmetic.

Amounts are parsed into a fixed-point decimal so sums do not depend on summation
order and half-cents round the way the text says (0.75 CAD is 0.56 USD).  Values
leave as doubles only in query output.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Fixed-point type for amounts: ten fractional digits keeps every parsed amount
# exact, and its sums (decimal(38,10)) hold totals far beyond any ledger.
MONEY = "decimal(28,10)"


def money(col: Column | str) -> Column:
    """A double or decimal amount as exact fixed point.

    A double converts through its shortest decimal text, so an amount that was
    written with a few decimals comes back exactly.  NULL beyond 18 digits before
    the point.
    """
    c = F.col(col) if isinstance(col, str) else col
    return c.try_cast(MONEY)


def round_money(col: Column, scale: int = 2) -> Column:
    """Round a decimal half away from zero (Spark rounds decimals HALF_UP)."""
    return F.round(col, scale)


def round_to_double(col: Column, scale: int = 2) -> Column:
    """Round a decimal half away from zero and return it as a double."""
    return F.round(col, scale).cast("double")


def exact_ratio(num: Column, den: Column, scale: int, factor: int = 1) -> Column:
    """``factor * num / den`` rounded half away from zero to ``scale`` places, exactly.

    Decimal division in Spark keeps only six fractional digits once operands
    are wide, which can round a value just below a half-cent boundary the
    wrong way.  Here the quotient is found by exact floor division
    (``x - pmod(x, y)`` is a multiple of ``y``), so the rounding decision is
    exact for any operands.  NULL when ``den`` is 0 or either side is NULL.
    Returns a double.
    """
    sign = F.signum(num) * F.signum(den)
    x = F.abs(num).cast("decimal(30,10)") * F.lit(2 * factor * 10 ** scale).cast("decimal(8,0)")
    y = F.when(den != 0, F.abs(den).cast("decimal(30,10)"))
    floor_q = (x - F.pmod(x, y)) / y            # floor(2 * factor * 10^scale * |num/den|), exact
    up = floor_q + F.lit(1)
    halved = (up - F.pmod(up, F.lit(2))) / F.lit(2)   # floor((q + 1) / 2): half rounds up
    return (sign * halved / F.lit(10 ** scale)).cast("double")


def exact_mean(total: Column, count: Column, scale: int = 2) -> Column:
    """Mean ``total / count`` rounded half away from zero to ``scale`` places."""
    return exact_ratio(total, count, scale)


def pct(part: Column, whole: Column, scale: int) -> Column:
    """``100 * part / whole`` for non-negative counts, rounded half away from zero; NULL when ``whole`` is 0.

    Integer arithmetic: ``floor((part * 2 * 100 * 10^scale + whole) / (2 * whole))``, with the floor
    division done as ``x - pmod(x, d)`` so every intermediate is an exact integer (well inside the
    53-bit range of a double for any count below 10^11).
    """
    x = part.cast("long") * F.lit(2 * 100 * 10 ** scale) + whole.cast("long")
    d = F.when(whole != 0, whole.cast("long") * F.lit(2))
    return (((x - F.pmod(x, d)) / d) / F.lit(10 ** scale)).cast("double")
