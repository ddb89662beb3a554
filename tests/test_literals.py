"""SQL literals written by the library read back as the same values."""

from __future__ import annotations

import math

from pyspark.sql import functions as F
from pyspark.sql import types as T

from paygrid.functions.literals import literal_array, sql_literal


def _same(a, b):
    if isinstance(a, float) and isinstance(b, float) and math.isnan(a):
        return math.isnan(b)
    return a == b and (not isinstance(a, float) or math.copysign(1, a) == math.copysign(1, b))


def test_round_trip(spark):
    # made-up label texts with quotes, backslashes, accents, a no-break space and a byte-order mark
    texts = ["Print", "a'b", "c\\d", "e\\'f", "Prínt", "Digital ", "﻿x", "", None]
    doubles = [0.0, -0.0, 17.52499999999418, 1e-300, -2.5e300, float("inf"), float("-inf"), float("nan"), None]
    longs = [0, -1, 2**63 - 1, -(2**63), None]
    for values, dtype in ((texts, T.StringType()), (doubles, T.DoubleType()), (longs, T.LongType())):
        row = spark.range(1).select(literal_array(values, dtype).alias("a"),
                                    *[F.expr(sql_literal(v, dtype)).alias(f"c{i}") for i, v in enumerate(values)]
                                    ).first()
        assert len(row["a"]) == len(values)
        for i, v in enumerate(values):
            for got in (row["a"][i], row[f"c{i}"]):
                assert (got is None) if v is None else _same(v, got), (v, got)
