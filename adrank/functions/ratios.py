"""Click-through-rate rules and exact decimal rounding."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(x: Column | str) -> Column:
    return F.col(x) if isinstance(x, str) else x


def ctr_floor(clicks: Column | str, impressions: Column | str) -> Column:
    """Clicks over impressions with zero impressions counted as one.

    Two clicks with no impression give 2.0; the rate is never capped.
    """
    return _c(clicks).cast("double") / F.greatest(_c(impressions), F.lit(1)).cast("double")


def ctr_zero(clicks: Column | str, impressions: Column | str) -> Column:
    """Clicks over impressions, 0.0 when there is no impression."""
    i = _c(impressions)
    return F.when(i > 0, _c(clicks).cast("double") / i.cast("double")).otherwise(F.lit(0.0))


# Veltkamp's splitting constant for doubles, 2**27 + 1.
_SPLITTER = 134217729.0


def round_half_even_exact(x: Column | str, digits: int = 4) -> Column:
    """Round a double to ``digits`` decimals by its exact binary value.

    The stored double is rounded to the nearest multiple of 10**-digits; a
    value exactly half way goes to the even digit.  This is how a decimal
    rounding of the binary value behaves (1/32 -> 0.0312, 1/160 -> 0.0063,
    3/160 -> 0.0187), unlike Spark's ``round`` (half up on the shortest
    decimal text) and ``bround`` (half even on that text).

    ``p = x * scale`` is rounded once; Dekker's exact product recovers its
    error ``e`` so that a product that looks like a tie is settled by the
    sign of ``e``.  Everything stays in JVM double arithmetic.
    """
    v = _c(x).cast("double")
    scale = float(10 ** digits)
    p = v * F.lit(scale)
    big = v * F.lit(_SPLITTER)
    high = big - (big - v)
    low = v - high
    err = (high * F.lit(scale) - p) + low * F.lit(scale)
    base = F.floor(p).cast("double")
    is_half = (p - base) == F.lit(0.5)
    n = (F.when(is_half & (err > 0), base + F.lit(1.0))
         .when(is_half & (err < 0), base)
         .otherwise(F.rint(p)))
    return F.when(v.isNull(), F.lit(None).cast("double")).otherwise(n / F.lit(scale))
