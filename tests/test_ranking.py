"""Range splitting and grid bands on small made-up inputs with awkward values."""

from __future__ import annotations

import math
import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from paygrid.operators import ranking
from paygrid.operators.quantiles import literal_band


def _band(v, ts):
    if v is None or any(t is None for t in ts):
        return 0
    return sum(1 for t in ts if v < t)


def test_band_matches_counting(spark):
    rnd = random.Random(5)
    values = [None, -3.0, 0.0, 0.5, 7.0, 13.0, 17.52499999999418, 1e9] + [float(rnd.randint(-5, 40)) for _ in range(60)]
    df = spark.createDataFrame([(v,) for v in values], "v double")
    falling = sorted((float(rnd.randint(0, 30)) for _ in range(101)), reverse=True)
    falling[10] = 17.52499999999418
    falling.sort(reverse=True)
    unordered = [float(rnd.randint(0, 30)) for _ in range(101)]
    for ts in (falling, unordered, [None] * 101, [5.0] * 101):
        got = [r["b"] for r in df.select(literal_band("v", ts).alias("b")).collect()]
        assert got == [_band(v, ts) for v in values], ts[:5]


def test_ranges_follow_the_key_order_with_awkward_keys(spark, monkeypatch):
    monkeypatch.setattr(ranking, "ROWS_PER_RANGE", 7)
    # made-up ids with quotes, backslashes, accents and spaces, and doubles with NaN, infinities and -0.0
    ids = ["a'b", "c\\d", "e\\'f", "Prínt", " Digital", "Digital ", "x", "", "z''", None]
    nums = [float("nan"), float("inf"), float("-inf"), -0.0, 0.0, 1e-300, -2.5, 3.0, None]
    rnd = random.Random(9)
    rows = [(rnd.choice(nums), rnd.choice(ids), i) for i in range(400)]
    df = spark.createDataFrame(rows, "x double, s string, i long")
    order = [F.col("x"), F.col("s"), F.col("i")]
    out, _, n = ranking.split_ranges(df, order, n_rows=len(rows))
    assert n > 1
    w = Window.orderBy(*order)
    ranked = out.select("_range", F.row_number().over(w).alias("rn")).orderBy("rn").collect()
    seen = [r["_range"] for r in ranked]
    assert seen == sorted(seen)
    assert 0 <= min(seen) and max(seen) < n


def test_running_totals_over_many_ranges_equal_one_window(spark):
    rnd = random.Random(3)
    rows = [(rnd.choice([0, 0, 0, 1, 2, 50]), f"id{rnd.randint(0, 30)}'", rnd.choice([None, *range(10)])) for _ in range(300)]
    df = spark.createDataFrame(rows, "v long, s string, w long").withColumn("i", F.monotonically_increasing_id())
    order = [-F.col("v"), F.col("s"), F.col("i")]
    # small partitions would be merged into one
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        got = {r["i"]: r["w_before"] for r in ranking.running_totals(df, order, ["w"]).collect()}
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    whole = Window.orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    want = {r["i"]: r["b"] for r in df.select("i", F.coalesce(F.sum("w").over(whole), F.lit(0)).alias("b")).collect()}
    assert got == want
    assert not math.isnan(sum(got.values()))
