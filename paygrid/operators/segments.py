"""Revenue per segment: rollups, summaries and box-plot statistics.

A segment is the exact text of a label column (product category, activity
level); variants such as 'digital' or 'Print ' are segments of their own.
Box statistics follow the usual box plot: type-7 quartiles, whiskers at
the most extreme values within 1.5 IQR of the box, outliers beyond.  Zooming
a plot only changes the drawn axis, never the statistics.

Quartiles and medians come from per-segment value histograms (one hash
aggregate) with running counts split into value ranges, so a segment
holding most of the rows never lands in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paygrid.plans.storage import keep
from paygrid.functions import to_whole
from paygrid.operators import redistribute as rd
from paygrid.operators.joins import join_spread
from paygrid.operators.quantiles import histogram, quantiles
from paygrid.operators.ranking import cumulative_histogram
from paygrid.sources.tables import ExtractSpec

SEGMENT = "segment"
VALUE = "value"


def rollup(adjusted: DataFrame, keys: list[str], value: str = rd.ADJUSTED) -> DataFrame:
    """Sum of adjusted revenue per key combination (partial sums are combined map-side)."""
    return adjusted.groupBy(*keys).agg(F.sum(value).cast("bigint").alias(value))


def value_counts(values: DataFrame) -> DataFrame:
    """How often each value occurs per segment, written once for all that reads it."""
    return keep(histogram(values, VALUE, groups=(SEGMENT,)))


def _quartiles(hist: DataFrame, probs: dict[str, float]) -> DataFrame:
    """One row per segment of a histogram with the requested type-7 quantiles as columns."""
    cum = cumulative_histogram(hist, VALUE, "n", groups=(SEGMENT,))
    spark = hist.sparkSession
    prob_rows = spark.createDataFrame([(k, float(p)) for k, p in probs.items()], "stat string, prob double")
    segs = cum.ranges.select(SEGMENT).distinct()
    req = segs.crossJoin(F.broadcast(prob_rows))
    q = quantiles(cum, req)
    return q.groupBy(SEGMENT).agg(*[F.max(F.when(F.col("stat") == k, F.col("value"))).alias(k) for k in probs])


def summary(values: DataFrame, hist: DataFrame | None = None) -> DataFrame:
    """Per segment: rounded median and mean, sum and row count of ``value``.

    All four come from the segment's histogram, so the rows are read once, or
    not at all if their ``value_counts`` are given as ``hist``.
    """
    hist = value_counts(values) if hist is None else hist
    med = _quartiles(hist, {"median": 0.5})
    agg = hist.groupBy(SEGMENT).agg(
        F.sum(F.col(VALUE) * F.col("n")).cast("bigint").alias("sum_ad_revenue"),
        F.sum("n").alias("n"),
    )
    return agg.join(med, on=SEGMENT).select(
        SEGMENT,
        to_whole(F.col("median")).alias("median_ad_revenue"),
        to_whole(F.col("sum_ad_revenue").cast("double") / F.col("n").cast("double")).alias("mean_ad_revenue"),
        "sum_ad_revenue",
        "n",
    )


def fences(hist: DataFrame) -> DataFrame:
    """Per segment of a histogram: q1, median, q3 and the whisker fences q1 - 1.5 IQR, q3 + 1.5 IQR."""
    q = _quartiles(hist, {"q1": 0.25, "median": 0.5, "q3": 0.75})
    iqr = F.col("q3") - F.col("q1")
    return q.select(
        SEGMENT, "q1", "median", "q3",
        (F.col("q1") - F.lit(1.5) * iqr).alias("_low_fence"),
        (F.col("q3") + F.lit(1.5) * iqr).alias("_high_fence"),
    )


def box_stats(values: DataFrame, hist: DataFrame | None = None, fc: DataFrame | None = None) -> DataFrame:
    """Box-plot statistics per segment: n, quartiles, whiskers and outlier count.

    Quartiles and whiskers read the same per-segment histogram; it is
    written once, so the values are not aggregated for the fences and again for
    the whiskers.  ``hist`` and ``fc`` are the ``value_counts`` and their written
    ``fences``, if they are there already.
    """
    hist = value_counts(values) if hist is None else hist
    fc = keep(fences(hist)) if fc is None else fc
    v = F.col(VALUE)
    inside = (v >= F.col("_low_fence")) & (v <= F.col("_high_fence"))
    stats = join_spread(hist, fc, on=SEGMENT).groupBy(SEGMENT).agg(
        F.sum("n").alias("n"),
        F.min(F.when(v >= F.col("_low_fence"), v)).cast("bigint").alias("whisker_low"),
        F.max(F.when(v <= F.col("_high_fence"), v)).cast("bigint").alias("whisker_high"),
        F.coalesce(F.sum(F.when(~inside, F.col("n"))), F.lit(0)).cast("bigint").alias("outliers"),
    )
    return stats.join(fc, on=SEGMENT).select(
        SEGMENT, "n", "q1", "median", "q3", "whisker_low", "whisker_high", "outliers")


def outliers(values: DataFrame, id_col: str, fc: DataFrame | None = None) -> DataFrame:
    """The values drawn as outlier points, with their ids; repeated values repeated.

    The values may come from a rollup, so they are written once for the fences and the result.
    With the ``fences`` given as ``fc``, they are read only once and not written.
    """
    values = values.select(SEGMENT, id_col, VALUE)
    if fc is None:
        values = keep(values)
        fc = fences(value_counts(values))
    v = F.col(VALUE)
    return join_spread(values, fc.select(SEGMENT, "_low_fence", "_high_fence"), on=SEGMENT).where((v < F.col("_low_fence")) | (v > F.col("_high_fence"))) \
        .select(SEGMENT, id_col, VALUE)


# Fixed upper axis limits of the zoomed box plots, in money units.
CATEGORY_ZOOM_LIMIT = 50
ACTIVITY_ZOOM_LIMIT = 100
AXIS_MARGIN = 10


def category_values(adjusted: DataFrame, spec: ExtractSpec) -> DataFrame:
    """Adjusted revenue of the exact Print and Digital rows, segment = label."""
    return adjusted.where(F.col(spec.segment_col).isin(rd.PRINT, rd.DIGITAL)).select(
        F.col(spec.segment_col).alias(SEGMENT), F.col(spec.id_col), F.col(rd.ADJUSTED).alias(VALUE))


def cookie_values(adjusted: DataFrame, spec: ExtractSpec) -> DataFrame:
    """Adjusted revenue summed per cookie and activity level, segment = level."""
    return rollup(adjusted, [spec.id_col, spec.segment_col]).select(
        F.col(spec.segment_col).alias(SEGMENT), F.col(spec.id_col), F.col(rd.ADJUSTED).alias(VALUE))


def row_values(adjusted: DataFrame, spec: ExtractSpec) -> DataFrame:
    """Every complete row's adjusted revenue, segment = its label."""
    return adjusted.select(F.col(spec.segment_col).alias(SEGMENT), F.col(rd.ADJUSTED).alias(VALUE))


def axis_limits(category: DataFrame, cookies: DataFrame) -> DataFrame:
    """Upper axis limit of the four box plots: data max + 10, or the fixed zoom limit.

    Reads only the distinct values, so ``value_counts`` do as well as the rows.
    """
    cat_max = category.agg(F.max(VALUE).alias("m"))
    act_max = cookies.agg(F.max(VALUE).alias("m"))
    spark = category.sparkSession
    fixed = spark.createDataFrame(
        [("category_zoomed", CATEGORY_ZOOM_LIMIT), ("activity_zoomed", ACTIVITY_ZOOM_LIMIT)],
        "plot string, y_upper bigint")
    full = cat_max.select(F.lit("category_full").alias("plot"),
                          (F.col("m") + AXIS_MARGIN).cast("bigint").alias("y_upper")).unionByName(
        act_max.select(F.lit("activity_full").alias("plot"),
                       (F.col("m") + AXIS_MARGIN).cast("bigint").alias("y_upper")))
    return full.unionByName(fixed)
