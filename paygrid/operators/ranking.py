"""Global order statistics without a single-partition window.

``row_number().over(Window.orderBy(...))`` moves every row into one task.
The operators here split the total order into contiguous key ranges instead.

Running sums over rows (``running_totals``) are a prefix scan over Spark's own
range partitions: a single shuffle, with as many partitions as the session has.

Histograms, which are much smaller than the rows, are split by literal bounds:

1. Range boundaries are chosen from a small sample of the sort keys (at most
   a few thousand keys reach the driver, whatever the table size), then
   embedded in the plan as literals so every later pass sees the same ranges.
2. Each row finds its range by binary search over the boundaries.
3. One aggregate gives the count per range (one row per range); a
   window over these few rows gives each range its starting offset.
4. A window partitioned by range, ordered by the key, adds the running sum
   inside the range; plus the offset it is the global running sum.

Sort keys are structs compared field by field, so ties on a leading column
(many users with revenue 0) are split across ranges by the later columns.
Rows that are exact copies of each other are first collapsed into one row
with a copy count by a hash aggregate, which combines map-side; no range
ever has to hold a hot group of copies.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from paygrid.functions.literals import sql_literal
from paygrid.plans.storage import keep

RANGE = "_range"

# Rows per key range that the per-range window should sort at most, roughly.
ROWS_PER_RANGE = 200_000
MAX_RANGES = 8192
SAMPLE_PER_RANGE = 24
SAMPLE_SEED = 17


def with_lower_bound(df: DataFrame, bounds: Column, key: str, size: int, out: str) -> DataFrame:
    """Add ``out``: the number of elements of the sorted literal array ``bounds`` strictly below column ``key``.

    A binary search unrolled into one projection per step (about 13 for the
    largest number of ranges): each step tries to advance the position by a
    power of two.  Every step is a plain expression over the previous
    position, so the search runs inside the scan's generated code; a lambda
    over the array would be interpreted row by row.
    """
    if size == 0:
        return df.withColumn(out, F.lit(0))
    steps = max(1, math.ceil(math.log2(size + 1)))
    cols = [c for c in df.columns if c not in (out, "_bounds")]
    # the literal is analysed once, here; the steps refer to it by name
    cur = df.select(*cols, bounds.alias("_bounds"), F.lit(0).alias(out))
    for i in reversed(range(steps)):
        cand = F.col(out) + F.lit(1 << i)
        advance = (cand <= F.lit(size)) & (F.try_element_at(F.col("_bounds"), cand) < F.col(key))
        cur = cur.select(*cols, "_bounds", F.when(advance, cand).otherwise(F.col(out)).alias(out))
    return cur.drop("_bounds")


def _literal_bounds(bounds: list[tuple], types: list[T.DataType], names: list[str]) -> Column:
    """The sorted range bounds as one literal array of structs.

    It is written as a single SQL expression, so building it costs one call
    into the JVM whatever the number of bounds; Catalyst folds it into a
    constant that every row's search reads.
    """
    items = []
    for b in bounds:
        fields = ", ".join(f"'{n}', {sql_literal(v, t)}" for v, t, n in zip(b, types, names))
        items.append(f"named_struct({fields})")
    return F.expr(f"array({', '.join(items)})")


def _sample_bounds(keyed: DataFrame, frac: float, n_ranges: int) -> list:
    """The ``n_ranges - 1`` evenly spaced keys of a random sample of ``_key``, in order.

    The sample holds about ``n_ranges * SAMPLE_PER_RANGE`` keys (bounded by
    ``MAX_RANGES``), so ranking it in one task is cheap; only the chosen
    bounds reach the driver.  Bound i is the sample's key at 0-based
    position floor(i * m / n_ranges) of its m keys.
    """
    sample = keyed.select("_key").sample(withReplacement=False, fraction=frac, seed=SAMPLE_SEED)
    whole = Window.partitionBy()
    ranked = sample.select("_key", (F.row_number().over(whole.orderBy("_key")) - 1).alias("_i"),
                           F.count(F.lit(1)).over(whole).alias("_m"))
    n = F.lit(n_ranges).cast("bigint")
    # the smallest bound number i with floor(i * m / n) >= _i; the key is bound i if that floor is _i
    first_i = F.floor((F.col("_i") * n + F.col("_m") - 1) / F.col("_m")).cast("bigint")
    picked = ranked.where((first_i >= 1) & (first_i <= n - 1) & (first_i * F.col("_m") < (F.col("_i") + 1) * n))
    return picked.orderBy("_i").select("_key").collect()


def split_ranges(df: DataFrame, order: list[Column], groups: tuple[str, ...] = (),
                 n_rows: int | None = None) -> tuple[DataFrame, Column, int]:
    """Assign every row of ``df`` a key range of the order ``order`` (ascending).

    ``order`` holds plain value expressions, compared ascending with NULL
    first; a descending key is written negated.

    Returns the frame with column ``_range``, the sort-key struct, and the
    number of ranges.  ``groups`` are kept in front of the key so that ranges
    never mix groups.
    """
    names = [f"k{i}" for i in range(len(groups) + len(order))]
    key_cols = [F.col(g) for g in groups] + list(order)
    key = F.struct(*[c.alias(n) for c, n in zip(key_cols, names)])
    keyed = df.withColumn("_key", key)
    if n_rows is None:
        n_rows = keyed.count()
    n_ranges = int(min(MAX_RANGES, max(1, math.ceil(n_rows / ROWS_PER_RANGE))))
    if n_ranges <= 1:
        return keyed.withColumn(RANGE, F.lit(0)).drop("_key"), key, 1
    frac = min(1.0, n_ranges * SAMPLE_PER_RANGE / max(1, n_rows))
    bounds: list[tuple] = []
    for r in _sample_bounds(keyed, frac, n_ranges):
        b = tuple(r["_key"])
        if not bounds or b != bounds[-1]:
            bounds.append(b)
    types = [f.dataType for f in keyed.schema["_key"].dataType.fields]
    lits = _literal_bounds(bounds, types, names) if bounds else None
    if lits is None:
        return keyed.withColumn(RANGE, F.lit(0)).drop("_key"), key, 1
    out = with_lower_bound(keyed, lits, "_key", len(bounds), RANGE).drop("_key")
    return out, key, len(bounds) + 1


def _running_sums(sums: list[str]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Add to sorted batches the partition's number and, per column, the sum over its earlier rows."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = TaskContext.get().partitionId()
        so_far = dict.fromkeys(sums, 0)
        for batch in batches:
            columns = dict(zip(batch.schema.names, batch.columns)) | {RANGE: pa.array([part] * len(batch), pa.int32())}
            for s in sums:
                values = batch.column(s).fill_null(0).to_numpy()
                upto = np.cumsum(values) + so_far[s]
                columns[f"{s}_before"] = pa.array(upto - values, pa.int64())
                so_far[s] = int(upto[-1]) if len(upto) else so_far[s]
            yield pa.RecordBatch.from_pydict(columns)
    return run


def running_totals(df: DataFrame, order: list[Column], sums: list[str]) -> DataFrame:
    """Add ``<s>_before``: the sum of the bigint column ``s`` over all rows earlier in the order.

    A prefix scan: one shuffle deals the rows into sorted range partitions, as
    many as the session shuffles into, and each partition adds up its own rows
    as they stream by.  The result is written once; the totals of the
    partitions before, one row each, are added when it is read.  NULL counts as
    0.  The order should be total on distinct rows; rows that tie get an
    arbitrary but consistent order among themselves.
    """
    before = [f"{s}_before" for s in sums]
    fields = [T.StructField(f.name, f.dataType) for f in df.schema.fields]
    added = [T.StructField(RANGE, T.IntegerType()), *[T.StructField(b, T.LongType()) for b in before]]
    dealt = df.repartitionByRange(*order).sortWithinPartitions(*order)
    scanned = keep(dealt.mapInArrow(_running_sums(sums), T.StructType(fields + added)))
    totals = scanned.groupBy(RANGE).agg(*[F.sum(s).alias(f"_t_{s}") for s in sums])
    earlier = Window.partitionBy().orderBy(RANGE).rowsBetween(Window.unboundedPreceding, -1)
    starts = totals.select(RANGE, *[F.coalesce(F.sum(f"_t_{s}").over(earlier), F.lit(0)).alias(f"_o_{s}") for s in sums])
    # one row per partition of the scan, whatever the number of rows
    return scanned.join(F.broadcast(starts), RANGE).select(
        *df.columns, *[(F.col(f"_o_{s}") + F.col(b)).alias(b) for s, b in zip(sums, before)])


def collapse_copies(df: DataFrame, cols: list[str], count_col: str = "_copies") -> DataFrame:
    """One row per distinct row of ``cols`` with the number of copies (map-side combined)."""
    return df.groupBy(*cols).agg(F.count(F.lit(1)).alias(count_col))


# Groups of copies larger than this are expanded in slices spread over tasks.
EXPAND_SLICE = 100_000


def expand_ranks(df: DataFrame, start_col: str, count_col: str, rank_col: str = "rank") -> DataFrame:
    """Turn a row with ``count`` copies starting after rank ``start`` into ``count`` rows ranked start+1..start+count.

    Small groups expand in place; large groups are first cut into slices that
    are redistributed, so one task never generates a hot group alone.
    """
    others = [c for c in df.columns if c not in (start_col, count_col)]
    small = df.where(F.col(count_col) <= EXPAND_SLICE).select(
        *others,
        F.explode(F.sequence(F.col(start_col) + 1, F.col(start_col) + F.col(count_col))).alias(rank_col),
    )
    big = df.where(F.col(count_col) > EXPAND_SLICE)
    slices = big.select(
        *others, start_col, count_col,
        F.explode(F.sequence(F.lit(0).cast("bigint"),
                             F.floor((F.col(count_col) - 1) / EXPAND_SLICE).cast("bigint"))).alias("_slice"),
    ).repartition("_slice", *others[:1])
    first = F.col(start_col) + F.col("_slice") * EXPAND_SLICE + 1
    last = F.least(F.col(start_col) + F.col(count_col), first + EXPAND_SLICE - 1)
    big_rows = slices.select(*others, F.explode(F.sequence(first, last)).alias(rank_col))
    return small.unionByName(big_rows)


@dataclass(frozen=True)
class Cumulative:
    """A value histogram with exclusive running counts, and its per-range summary."""

    rows: DataFrame      # groups..., value, count, _range, _before
    ranges: DataFrame    # groups..., _range, _start, _size
    groups: tuple[str, ...]
    value: str
    count: str


def cumulative_histogram(hist: DataFrame, value: str, count: str,
                         groups: tuple[str, ...] = (), n_rows: int | None = None) -> Cumulative:
    """Running counts over a histogram (one row per group and distinct value).

    The histogram is much smaller than the data when values are whole money
    amounts, but it is still split into value ranges so that no task sorts
    all of it.
    """
    ranged, _, _ = split_ranges(hist, [F.col(value)], groups=groups, n_rows=n_rows)
    per_range = ranged.groupBy(*groups, RANGE).agg(F.sum(count).alias("_size"))
    w_range = Window.partitionBy(*groups).orderBy(RANGE)
    per_range = per_range.select(*groups, RANGE, "_size",
                                 (F.sum("_size").over(w_range) - F.col("_size")).alias("_start"))
    w_in = Window.partitionBy(*groups, RANGE).orderBy(value).rowsBetween(Window.unboundedPreceding, -1)
    rows = ranged.join(F.broadcast(per_range.select(*groups, RANGE, "_start")), on=[*groups, RANGE]).select(
        *groups, value, count, RANGE,
        (F.col("_start") + F.coalesce(F.sum(count).over(w_in), F.lit(0))).alias("_before"),
    )
    return Cumulative(rows=rows, ranges=per_range, groups=groups, value=value, count=count)


def values_at_ranks(cum: Cumulative, requests: DataFrame, rank_col: str = "rank") -> DataFrame:
    """Value of the ``rank``-th smallest element (1-based) of each request's group.

    ``requests`` carries the group columns, any request columns and ``rank``.
    A request first finds its range among the few range rows, then meets only
    the histogram rows of that range.
    """
    g = list(cum.groups)
    rk = F.col(rank_col)
    located = requests.join(F.broadcast(cum.ranges), on=g, how="inner") if g else \
        requests.crossJoin(F.broadcast(cum.ranges))
    located = located.where((F.col("_start") < rk) & (rk <= F.col("_start") + F.col("_size"))) \
        .drop("_start", "_size")
    hit = located.join(cum.rows, on=[*g, RANGE], how="inner").where(
        (F.col("_before") < rk) & (rk <= F.col("_before") + F.col(cum.count))
    )
    return hit.select(*requests.columns, F.col(cum.value).alias("_value"))
