"""Rounding rules.

Money is rounded to whole units half-to-even (2.5 -> 2, 3.5 -> 4), which is
Spark's ``bround``.  Rounding to ``d`` decimals picks the nearer of the two
``d``-decimal neighbours of the double value, computed in double arithmetic,
and only an exact tie goes to the even last digit.  This differs from
``bround(x, d)``, which rounds the shortest decimal text of the double and
so sends 0.15 to 0.2 although the double 0.15 lies below 0.15.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_half_even(c: Column) -> Column:
    """Round to a whole number, ties to even; result stays double."""
    return F.bround(c, 0)


def to_whole(c: Column) -> Column:
    """Round half-to-even and return a bigint (null stays null)."""
    return F.bround(c, 0).cast("bigint")


def round_decimals(c: Column, digits: int) -> Column:
    """Round a double to ``digits`` decimals: nearer neighbour, exact ties to even."""
    scale = float(10**digits)
    scaled = c * F.lit(scale)
    down_i = F.floor(scaled)
    down = down_i / F.lit(scale)
    up = F.ceil(scaled) / F.lit(scale)
    below = c - down
    above = up - c
    return (
        F.when(c.isNull(), F.lit(None).cast("double"))
        .when(below < above, down)
        .when(above < below, up)
        .when(F.pmod(down_i, F.lit(2)) == 0, down)
        .otherwise(up)
    )
