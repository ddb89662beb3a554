"""Sample quantile of type 7 (linear interpolation between order statistics).

For n sorted values x1..xn and probability P the position is
h = 1 + (n - 1) * P.  The quantile is x[floor(h)] when the two neighbouring
order statistics are equal, else x[floor(h)] + (h - floor(h)) * (x[ceil(h)] - x[floor(h)]).
The equal-neighbour shortcut keeps a threshold exactly on a tie block instead
of a rounding error away from it.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def type7_position(n: Column, prob: Column) -> Column:
    """h = 1 + (n - 1) * P in double."""
    return F.lit(1.0) + (n.cast("double") - F.lit(1.0)) * prob.cast("double")


def type7_combine(h: Column, x_lo: Column, x_hi: Column) -> Column:
    """Combine the order statistics at floor(h) and ceil(h)."""
    lo = x_lo.cast("double")
    hi = x_hi.cast("double")
    frac = h - F.floor(h).cast("double")
    return F.when(lo == hi, lo).otherwise(lo + frac * (hi - lo))
