"""Exact rounding of ratios of counts.

Shares are reported to two decimals, rounded half-up. Rounding a double
``100 * a / b`` can land on the wrong side of a tie (23 / 4000 is 0.575
exactly, but not as a double), so the rounding is done in integer
arithmetic with SQL's integral division ``div`` and only the final,
already rounded value becomes a double.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_WIDE = "decimal(38,0)"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _div(a: Column, b: Column) -> Column:
    return F.call_function("div", a, b)


def pct(a: Column | str, b: Column | str) -> Column:
    """100 * a / b rounded half-up to two decimals; NULL when b is 0.

    ``a`` and ``b`` are non-negative integer counts.
    """
    a, b = _col(a).cast("long"), _col(b).cast("long")
    return F.when(b != 0, _div(a * 20000 + b, b * 2) / F.lit(100.0))


def ratio_half_up(num: Column, den: Column, digits: int) -> Column:
    """num / den rounded half-up to ``digits`` decimals, for num >= 0, den > 0.

    Products of counts can exceed a long at scale, so the arithmetic runs
    in decimal(38,0), which Spark evaluates exactly.
    """
    scale = 10**digits
    n, d = num.cast(_WIDE), den.cast(_WIDE)
    return F.when(d != 0, _div(n * (2 * scale) + d, d * 2) / F.lit(float(scale)))


def ratio_half_away(num: Column, den: Column, digits: int) -> Column:
    """num / den rounded to ``digits`` decimals with halves away from zero; den > 0."""
    scale = 10**digits
    n, d = num.cast(_WIDE), den.cast(_WIDE)
    magnitude = _div(F.abs(n) * (2 * scale) + d, d * 2)
    return F.when(d != 0, F.when(n < 0, -magnitude).otherwise(magnitude) / F.lit(float(scale)))
