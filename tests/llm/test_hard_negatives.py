"""Mined negatives against a plain search over all pairs, on made-up vectors."""

from __future__ import annotations

import math
import random

import pytest
from pyspark.sql import functions as F

from paygrid.llm import hard_negatives
from paygrid.llm.hard_negatives import hard_negatives as mine

SCHEMA = "vec_id long, embedding array<float>, label int, score int, size string"


def _expected(rows: list[tuple]) -> list[tuple]:
    vectors = [(i, [math.floor(256 * x) for x in v], label) for i, v, label, *_ in rows
               if i is not None and label is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)]
    out = []
    for i, v, label in {(i, tuple(v), label) for i, v, label in vectors if i % 10 == 0}:
        scored = sorted((-sum(a * b for a, b in zip(v, w)), j, other) for j, w, other in vectors if j != i and len(v) == len(w))
        for positive, p, _ in [s for s in scored if s[2] == label][:5]:
            near = [s for s in scored if s[2] != label and 80 * -positive <= 100 * -s[0] <= 100 * -positive]
            out += [(i, p, k + 1, n, -positive, -negative) for k, (negative, n, _) in enumerate(near[:5])]
    return sorted(out)


@pytest.mark.parametrize("block", [7, 1000])
def test_equals_a_search_over_all_pairs(spark, monkeypatch, block):
    for name in ("ANCHOR_BLOCK", "VECTOR_BLOCK", "_ROWS", "_COLUMNS"):
        monkeypatch.setattr(hard_negatives, name, block)
    draw = random.Random(5)
    centres = [[draw.gauss(0, 1) for _ in range(20)] for _ in range(4)]
    rows = [(i, [draw.choice([0, c]) + draw.gauss(0, 0.3) for c in centres[i % 4]], draw.choice([0, 0, 1, 2]), 1, "clash") for i in range(160)]
    rows += [(i, rows[3][1], i % 2, 1, None) for i in range(160, 200)]  # copies of one vector
    nothing, infinite = float("nan"), float("inf")
    rows += [(None, rows[0][1], 1, 1, ""), (210, None, 1, 1, ""), (220, rows[0][1], None, 1, ""), (230, [nothing] * 20, 1, 1, ""), (240, [None, *rows[0][1][1:]], 1, 1, ""),
             (250, [infinite] * 20, 1, 1, ""), (260, [], 1, 1, ""), (261, [], 2, 1, ""), (262, [], 1, 1, ""), (270, [900.0, 1.0], 1, 1, ""), (271, [800.0, 1.0], 1, 1, ""), (272, [700.0, 1.0], 0, 1, ""),
             (20, rows[21][1], 1, 1, ""), rows[30], rows[30]]
    df = spark.createDataFrame(rows, SCHEMA)
    plain = [(i, v and list(v), label) for i, v, label, *_ in df.collect()]
    found = mine(df.repartition(3), F.col("vec_id") % 10 == 0)
    assert sorted(map(tuple, found.collect())) == _expected(plain)


def test_no_vectors(spark):
    assert mine(spark.createDataFrame([], SCHEMA), F.col("vec_id") % 10 == 0).collect() == []
