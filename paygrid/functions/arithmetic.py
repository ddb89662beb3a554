"""Division with explicit zero handling.

Spark 4 runs with ANSI mode, where dividing by zero raises.  Shares and
ratios follow the usual floating point reading instead: x/0 is +/-Infinity
for x != 0, and 0/0 (NaN) is represented as NULL so that it sorts last and
compares as unknown.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def safe_div(num: Column, den: Column) -> Column:
    """``num / den`` as double; +/-Infinity on a zero denominator, NULL for 0/0."""
    num_d = num.cast("double")
    den_d = den.cast("double")
    return (
        F.when(num_d.isNull() | den_d.isNull(), F.lit(None).cast("double"))
        .when(den_d == 0.0,
              F.when(num_d > 0.0, F.lit(float("inf")))
              .when(num_d < 0.0, F.lit(float("-inf")))
              .otherwise(F.lit(None).cast("double")))
        .otherwise(num_d / den_d)
    )
