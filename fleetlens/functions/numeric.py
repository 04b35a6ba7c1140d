"""Exact decimal arithmetic with half-up rounding.

Money is summed as decimal, never as double, and every ratio is rounded
half up (away from zero) from exact integer arithmetic, so results do not
depend on double rounding or on the intermediate scale Spark picks for a
decimal division.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Scale used to turn a double read from JSON into an exact decimal: the
# shortest decimal form of the double is kept up to this many digits.
EXACT_SCALE = 6

_WIDE = T.DecimalType(38, 0)


def exact_decimal(c: Column) -> Column:
    """A double as an exact decimal (its shortest decimal form)."""
    return c.cast(T.DecimalType(18 + EXACT_SCALE, EXACT_SCALE))


def money_sum(c: Column) -> Column:
    """Exact sum of a double money column, as decimal (null when no values)."""
    return F.sum(exact_decimal(c))


def round_money(c: Column, precision: int = 12) -> Column:
    """Round a decimal half up to cents."""
    return F.round(c, 2).cast(T.DecimalType(precision, 2))


def int_div(a: Column, b: Column) -> Column:
    """Exact floor division of two non-negative integral columns."""
    a = a.cast(_WIDE)
    b = b.cast(_WIDE)
    return ((a - F.pmod(a, b)) / b).cast(_WIDE)


def ratio_half_up(num: Column, den: Column, scale: int, precision: int) -> Column:
    """num / den rounded half up (away from zero) to `scale` digits.

    num and den are integral columns and den must be positive.  The result
    is q / 10^scale with q = floor((2*|num|*10^scale + den) / (2*den)), the
    sign of num restored.
    """
    factor = 10 ** scale
    n = num.cast(_WIDE)
    d = den.cast(_WIDE)
    q = int_div(F.abs(n) * F.lit(2 * factor) + d, d * F.lit(2))
    signed = F.when(n < 0, -q).otherwise(q)
    unit = F.lit(Decimal(1).scaleb(-scale)).cast(T.DecimalType(scale + 1, scale))
    return (signed.cast(T.DecimalType(precision, 0)) * unit).cast(T.DecimalType(precision, scale))


def whole_half_up(c: Column) -> Column:
    """A decimal rounded half up to a whole number, as long."""
    return F.round(c, 0).cast("long")


def seconds_between(later: Column, earlier: Column) -> Column:
    """Exact difference of two timestamps in seconds, as decimal(20,6)."""
    return ((F.unix_micros(later) - F.unix_micros(earlier)).cast(T.DecimalType(20, 0))
            / F.lit(1_000_000)).cast(T.DecimalType(20, 6))


def minutes_half_up(later: Column, earlier: Column) -> Column:
    """Whole minutes between two timestamps, rounded half up."""
    micros = F.unix_micros(later) - F.unix_micros(earlier)
    return ratio_half_up(micros, F.lit(60_000_000), 0, 20).cast("long")
