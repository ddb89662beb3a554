"""Type-7 quantiles and threshold bands on value histograms.

Adjusted revenue is a whole number, so the table of distinct values with
their counts (the histogram) is far smaller than the rows; one hash
aggregate, combined map-side, builds it.  Quantiles are read off the
histogram's running counts (:mod:`paygrid.operators.ranking`).

The adoption models need, for every grid point k, totals over the rows at or
above a threshold t_k.  The thresholds fall as k rises, so the set of grid
points whose threshold a value v meets is k >= k0(v), with
k0(v) = #{j : v < t_j}.  Grouping the histogram by k0 and summing the
groups with k0 <= k therefore gives every grid point at once, instead of one
filter pass per grid point.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from paygrid.functions.literals import column_ref, sql_literal
from paygrid.functions.quantile import type7_combine, type7_position
from paygrid.operators.ranking import Cumulative, cumulative_histogram, values_at_ranks

GRID_POINTS = 101
GRID_STEP = 0.01


def adoption_grid(spark: SparkSession) -> DataFrame:
    """Grid k = 0..100 with p = k*0.01, 1-p and 1-p/2, all in double arithmetic."""
    p = F.col("k").cast("double") * F.lit(GRID_STEP)
    return spark.range(GRID_POINTS).select(
        F.col("id").cast("int").alias("k"),
    ).select(
        "k",
        p.alias("percentile"),
        (F.lit(1.0) - p).alias("p_top"),
        (F.lit(1.0) - p / F.lit(2.0)).alias("p_half"),
    )


def histogram(df: DataFrame, value: str, counts: dict[str, object] | None = None,
              groups: tuple[str, ...] = ()) -> DataFrame:
    """One row per (groups, value) with ``n`` and any extra conditional counts.

    ``counts`` maps a column name to a boolean Column; the histogram gets the
    number of rows of that value where the condition holds.
    """
    aggs = [F.count(F.lit(1)).alias("n")]
    for name, cond in (counts or {}).items():
        aggs.append(F.count(F.when(cond, 1)).alias(name))
    return df.where(F.col(value).isNotNull()).groupBy(*groups, value).agg(*aggs)


def quantiles(cum: Cumulative, probs: DataFrame, prob_col: str = "prob",
              out: str = "value") -> DataFrame:
    """Type-7 quantile of each group for every row of ``probs``.

    ``probs`` carries the group columns (if any), request columns and the
    probability.  Groups without values give NULL.
    """
    g = list(cum.groups)
    totals = cum.ranges.groupBy(*g).agg(F.sum("_size").alias("_n")) if g else \
        cum.ranges.agg(F.sum("_size").alias("_n"))
    req = probs.join(F.broadcast(totals), on=g, how="left") if g else probs.crossJoin(F.broadcast(totals))
    req = req.withColumn("_h", type7_position(F.col("_n"), F.col(prob_col)))
    keys = [c for c in probs.columns]
    asks = req.select(*keys,
                      F.explode(F.array(
                          F.struct(F.lit("lo").alias("_side"), F.floor("_h").cast("bigint").alias("rank")),
                          F.struct(F.lit("hi").alias("_side"), F.ceil("_h").cast("bigint").alias("rank")),
                      )).alias("_a")).select(*keys, "_a._side", "_a.rank")
    found = values_at_ranks(cum, asks)
    picked = found.groupBy(*keys).agg(
        F.max(F.when(F.col("_side") == "lo", F.col("_value"))).alias("_x_lo"),
        F.max(F.when(F.col("_side") == "hi", F.col("_value"))).alias("_x_hi"),
    )
    res = req.join(picked, on=keys, how="left")
    return res.select(
        *probs.columns,
        F.when(F.col("_n") > 0, type7_combine(F.col("_h"), F.col("_x_lo"), F.col("_x_hi")))
        .alias(out),
    )


def literal_band(value_col: str, thresholds: list) -> Column:
    """k0 = number of the given grid thresholds (plain numbers, in k order) that the value is below.

    The count does not depend on the thresholds' order, so they are sorted
    falling: ``v < t_j`` then holds exactly for the j before the first
    threshold at or below v, and k0 is that first j, one flat CASE over the
    literal thresholds.  Spark compiles a flat CASE into the stage's
    generated code (splitting long branch lists into methods), so it is cheap
    enough for every data row and rows take their band directly instead of
    joining a table of bands.  A NULL value is below no threshold (band 0);
    an empty histogram has NULL thresholds and every band is 0.  The CASE is
    written as one SQL expression, so building it costs one call into the JVM.
    """
    ts = [None if t is None else float(t) for t in thresholds]
    if not ts or any(t is None for t in ts):
        return F.lit(0)
    ts.sort(reverse=True)
    v = f"CAST({column_ref(value_col)} AS DOUBLE)"
    branches = " ".join(f"WHEN {v} >= {sql_literal(t, T.DoubleType())} THEN {j}" for j, t in enumerate(ts))
    return F.expr(f"CASE WHEN {v} IS NULL THEN 0 {branches} ELSE {len(ts)} END")


@dataclass(frozen=True)
class RankedValue:
    """The histogram row holding a requested rank: its value and the ranks it spans."""

    value: float
    before: int
    count: int


def ranked_values(cum: Cumulative, ranks: list[int]) -> dict[int, RankedValue]:
    """For each requested rank (1-based), the histogram row that holds it.

    Every batch of histogram rows is merged with the sorted ranks: a binary search
    gives the ranks that each row spans.  Rows and ranks are never joined, and only
    the rows that hold a rank (a few hundred) come back.
    """
    wanted = np.unique(np.array(ranks, dtype=np.int64))

    def holding(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            before, count = (batch.column(i).to_numpy() for i in (1, 2))
            first, following = (np.searchsorted(wanted, upto, side="right") for upto in (before, before + count))
            spans = pa.RecordBatch.from_arrays([*batch.columns, pa.array(first), pa.array(following)], names=["value", "before", "n", "first", "following"])
            yield spans.filter(pa.array(first < following))

    rows = cum.rows.select(F.col(cum.value).cast("double"), F.col("_before").cast("long"), F.col(cum.count).cast("long"))
    found = {}
    for r in rows.mapInArrow(holding, "value double, before long, n long, first long, following long").collect():
        found |= dict.fromkeys(wanted[r.first:r.following].tolist(), RankedValue(r.value, r.before, r.n))
    return found


def exact_quantiles(cum: Cumulative, n: int, probs: list[float]) -> list[tuple[float | None, int]]:
    """Type-7 quantile q(P) of a histogram of ``n`` values for each P, with the number of values below it.

    Positions h = 1 + (n - 1) * P are plain doubles (the same IEEE arithmetic
    as a Spark column), so only the order statistics at floor(h) and ceil(h)
    are looked up in Spark.  Returns (quantile, count of values < quantile).
    """
    if n <= 0:
        return [(None, 0) for _ in probs]
    hs = [1.0 + (float(n) - 1.0) * float(p) for p in probs]
    need = [math.floor(h) for h in hs] + [math.ceil(h) for h in hs]
    found = ranked_values(cum, need)
    out = []
    for h in hs:
        lo, hi = found[math.floor(h)], found[math.ceil(h)]
        if lo.value == hi.value:
            q = lo.value
        else:
            q = lo.value + (h - float(math.floor(h))) * (hi.value - lo.value)
        below = lo.before if q <= lo.value else lo.before + lo.count
        out.append((q, below))
    return out


def grid_probabilities() -> dict[str, list[float]]:
    """The grid's probabilities 1 - p and 1 - p/2 with p = k * 0.01, in double arithmetic."""
    ps = [k * GRID_STEP for k in range(GRID_POINTS)]
    return {"percentile": ps, "p_top": [1.0 - p for p in ps], "p_half": [1.0 - p / 2.0 for p in ps]}


def grid_totals(hist: DataFrame, value: str, thresholds: dict[str, list], sums: dict[str, Column]) -> dict[tuple[str, str], list[int]]:
    """Totals over the values at or above every grid threshold, for several lists of thresholds in one aggregate.

    ``thresholds`` are lists in k order, non-increasing in k; ``sums`` maps names to
    Columns over the histogram rows.  A value's bands rise together as it falls, so
    the aggregate has at most one group per threshold and one more.  Returns the
    101 totals of each (list, sum).
    """
    banded = hist.select("*", *[literal_band(value, ts).alias(f"_band_{name}") for name, ts in thresholds.items()])
    groups = banded.groupBy(*[f"_band_{name}" for name in thresholds]).agg(*[F.sum(c).alias(f"_sum_{s}") for s, c in sums.items()]).collect()
    out = {}
    for name in thresholds:
        for s in sums:
            per_band = [0] * (GRID_POINTS + 1)
            for r in groups:
                per_band[r[f"_band_{name}"]] += int(r[f"_sum_{s}"] or 0)
            out[name, s] = list(accumulate(per_band))[:GRID_POINTS]
    return out


def value_cumulative(df: DataFrame, value: str, groups: tuple[str, ...] = ()) -> Cumulative:
    """Histogram of ``value`` (per group) with running counts."""
    return cumulative_histogram(histogram(df, value, groups=groups), value, "n", groups=groups)
