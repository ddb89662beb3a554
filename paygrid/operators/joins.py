"""Joining large tables to per-key tables whose keys may be hot.

Tables with one row per segment or file (box-plot fences, latest deliveries)
join the rows of a segment on the segment alone, and one segment may hold a
third of the rows.  The per-key table is therefore repeated under a few salts
and written once: Spark then knows its size and broadcasts it when it is
small.  When it is not, rows shuffle on key and salt, so that a hot key is
spread over tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paygrid.plans.storage import keep

# Parts into which the rows of one key are dealt when they shuffle.
SALTS = 32
_SALT = "_salt"


def join_spread(big: DataFrame, small: DataFrame, on: str | list[str], how: str = "inner") -> DataFrame:
    """``big`` joined to ``small`` (``how``: inner, left, left_semi or left_anti), the rows of each key spread by salt.

    A row's salt is a hash of all its columns, so a repeated task deals its
    rows as before; exact copies of a row stay together.
    """
    keys = [on] if isinstance(on, str) else on
    salted = keep(small.withColumn(_SALT, F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1)))))
    dealt = big.withColumn(_SALT, F.pmod(F.xxhash64(*big.columns), F.lit(SALTS)).cast("int"))
    return dealt.join(salted, on=[*keys, _SALT], how=how).drop(_SALT)
