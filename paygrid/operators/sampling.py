"""Exact-size uniform samples of the below-threshold rows, for every grid point at once.

The randomised pricing model draws, for each adoption level k, a sample of
exactly ``size_k`` rows without replacement from the rows below the
threshold t_k ("the rest").  Every row gets a pseudo-random priority
``u = xxhash64(seed, row key)``; the sample of grid point k is the ``size_k``
rest rows with the smallest priorities, which is a uniform sample without
replacement.  One priority order is shared by all grid points, so samples
are reproducible for a seed.

Computing it without a loop over k or a cross join of grid and rows:

1. Each row has a band b = #{j : v < t_j}; it belongs to the rest of every
   k < b.  Rows are counted into cells (band, leading bits of the priority) by
   one aggregate.
2. Suffix sums over bands turn the cells into, for every k, the count and
   sum of rest rows per priority bucket.
3. Running counts over buckets find, per k, the bucket where the sample
   size is reached; all buckets before it are taken whole.
4. While that bucket still holds many rows, its rows are counted by further bits
   of their priority, and the sample ends in one of the smaller buckets.
5. Only the rows of the last crossing bucket (a few thousand per k, whatever the
   row count) are ranked by priority to take the remainder.

Several seeds give several independent samples in the same passes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from paygrid.functions.literals import literal_array
from paygrid.operators.quantiles import literal_band


DEFAULT_SEED = 20240601
# Most rows per grid point, on average, that are ranked at the end.
ROWS_PER_BUCKET = 2048
# Bits of the priority by which one pass divides a bucket.
BUCKET_BITS = 10


def priority(seed: int, key: Column) -> Column:
    """Pseudo-random 64-bit priority of a row for ``seed``."""
    return F.xxhash64(F.lit(int(seed)).cast("bigint"), key)


def _leading(passes: int) -> Column:
    """The bits of the priority that this many passes have divided the rows by (keeps the order)."""
    return F.shiftright("_u", 64 - BUCKET_BITS * passes).alias("_bucket")


def _crossing(counted: DataFrame) -> DataFrame:
    """Of each sample, the bucket in which it ends, how many rows it takes there, and the sum of all buckets before.

    ``counted`` has a row per sample (seed, k) and bucket with count ``_c`` and sum
    ``_s``, and what the sample still takes.  There is one row per sample at most,
    so the result travels to the driver and back as a small table.
    """
    upto = Window.partitionBy("seed", "k").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, 0)
    run = counted.select("*", F.sum("_c").over(upto).alias("_cc"), F.sum("_s").over(upto).alias("_cs"))
    before = F.col("_cc") - F.col("_c")
    ends = run.where((before < F.col("_take")) & (F.col("_take") <= F.col("_cc"))).select(
        "seed", "k", F.col("_bucket").alias("_end"), (F.col("_take") - before).alias("_take"), (F.col("_whole") + F.col("_cs") - F.col("_s")).alias("_whole"))
    return counted.sparkSession.createDataFrame(ends.collect(), ends.schema)


def sample_sums(rows: DataFrame, value: str, key: str, thresholds: list, sizes: list[int],
                n_rows: int, seeds: tuple[int, ...] = (DEFAULT_SEED,)) -> DataFrame:
    """Per seed and grid point k: sum of ``value`` over the ``size_k`` lowest-priority rows with value < t_k.

    ``rows`` has ``value`` and a unique row ``key`` (``n_rows`` rows);
    ``thresholds`` are the grid thresholds t_k and ``sizes`` the sample
    sizes, both in k order.  Returns (seed, k, sample_sum) for every seed and k; 0
    where the size is 0.
    """
    # Rows in the rest of some grid point are those below the largest threshold (band > 0).
    # The filter is stated on the value itself: a filter on the band would be pushed below the
    # projection with the value's expression copied into every branch of the band's CASE.
    known = [t for t in thresholds if t is not None]
    rest = F.col("_v").cast("double") < F.lit(float(max(known))) if known else F.lit(False)
    each_seed = F.explode(literal_array([int(s) for s in seeds], T.LongType())).alias("seed")
    below = rows.select(F.col(value).alias("_v"), F.col(key).alias("_key")).where(rest)
    # each row takes its band from the literal thresholds inside the scan's codegen stage: no join
    drawn = below.select("_v", "_key", literal_band("_v", thresholds).alias("_band"), each_seed).withColumn("_u", F.xxhash64("seed", "_key"))

    cells = drawn.groupBy("seed", "_band", _leading(1)).agg(F.count(F.lit(1)).alias("_c"), F.sum("_v").alias("_s"))
    down = Window.partitionBy("seed", "_bucket").orderBy(F.col("_band").desc())
    upper = down.rowsBetween(Window.unboundedPreceding, 0)
    suffix = cells.select("seed", "_bucket", "_band", F.sum("_c").over(upper).alias("_c"), F.sum("_s").over(upper).alias("_s"),
                          F.coalesce(F.lead("_band").over(down), F.lit(0)).alias("_lower"))
    # rows of bands > k, for every k in [next lower band, band - 1]
    dense = suffix.select("seed", "_bucket", "_c", "_s", F.explode(F.sequence(F.col("_lower"), F.col("_band") - 1)).alias("k"))
    size_of_k = F.element_at(literal_array([int(x) for x in sizes], T.LongType()), F.col("k") + 1)
    ends = _crossing(dense.withColumns({"_take": size_of_k, "_whole": F.lit(0).cast("bigint")}).where("_take > 0"))

    def candidates(passes: int) -> DataFrame:
        held = drawn.select("*", _leading(passes)).join(F.broadcast(ends.withColumnRenamed("seed", "_seed")), (F.col("seed") == F.col("_seed")) & (F.col("_bucket") == F.col("_end")))
        return held.where(F.col("_band") > F.col("k")).drop("_bucket", "_seed")

    passes = 1
    while n_rows > ROWS_PER_BUCKET << (BUCKET_BITS * passes):
        parts = candidates(passes).groupBy("seed", "k", "_take", "_whole", _leading(passes + 1))
        ends = _crossing(parts.agg(F.count(F.lit(1)).alias("_c"), F.sum("_v").alias("_s")))
        passes += 1
    by_priority = Window.partitionBy("seed", "k").orderBy("_u", "_key")
    last = candidates(passes).withColumn("_r", F.row_number().over(by_priority)).where("_r <= _take").groupBy("seed", "k").agg((F.first("_whole") + F.sum("_v")).alias("_sum"))
    samples = rows.sparkSession.range(len(sizes)).select(each_seed, F.col("id").cast("int").alias("k"))
    return samples.join(last, ["seed", "k"], "left").select("seed", "k", F.coalesce("_sum", F.lit(0)).cast("bigint").alias("sample_sum"))
