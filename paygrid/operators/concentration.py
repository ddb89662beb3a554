"""Revenue concentration: percentile ranks, the revenue-to-impressions curve and value segments.

Ids are ordered by how much revenue they bring per impression; running
shares of impressions and revenue along that order give the concentration
curve, and the id at which the running revenue share crosses a divider
separates High-Value from Low-Value ids.

Running totals are exact: whole-number impressions and revenue are summed
as integers and divided by the totals once, so the curve does not depend on
partitioning or summation order.  The global order itself is cut into key
ranges (:mod:`paygrid.operators.ranking`), never one window over all rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paygrid.functions import round_decimals, safe_div
from paygrid.operators import redistribute as rd
from paygrid.operators.ranking import collapse_copies, expand_ranks, running_totals
from paygrid.sources.tables import ExtractSpec

DEFAULT_DIVIDER = 0.90
HIGH_VALUE = "High-Value"
LOW_VALUE = "Low-Value"


def percentile_ranks(rows: DataFrame, order: list[str], total: DataFrame | None = None,
                     digits: int = 3) -> DataFrame:
    """Rank rows 1..n in ascending ``order`` and add ``user_percentile`` = rank / n to ``digits`` decimals.

    Rows equal in every column share their ranks in any order.  ``total``
    (one row, column ``_n``) overrides n, for ranking a subset against a
    larger population.
    """
    cols = rows.columns
    collapsed = collapse_copies(rows, cols)
    ranked = running_totals(collapsed, [F.col(c) for c in order], ["_copies"])
    if total is None:
        total = collapsed.agg(F.sum("_copies").alias("_n"))
    expanded = expand_ranks(ranked, "_copies_before", "_copies", "_rank")
    return expanded.crossJoin(F.broadcast(total)).select(
        *cols,
        round_decimals(F.col("_rank").cast("double") / F.col("_n").cast("double"), digits).alias("user_percentile"),
    )


def id_totals(adjusted: DataFrame, spec: ExtractSpec) -> DataFrame:
    """Per id: total impressions and total adjusted revenue."""
    return adjusted.groupBy(spec.id_col).agg(
        F.sum(spec.impressions_col).cast("bigint").alias("total_imps"),
        F.sum(rd.ADJUSTED).cast("bigint").alias("total_rev"),
    )


def revs_to_imps_ratio(adjusted: DataFrame, spec: ExtractSpec) -> DataFrame:
    """Per id: totals, shares, revenue-to-impressions ratio and running shares in descending ratio order."""
    per_id = id_totals(adjusted, spec)
    totals = per_id.agg(F.sum("total_imps").alias("_ti"), F.sum("total_rev").alias("_tr"))
    shares = per_id.crossJoin(F.broadcast(totals)).select(
        spec.id_col, "total_imps", "total_rev", "_ti", "_tr",
        safe_div(F.col("total_imps"), F.col("_ti")).alias("share_imps"),
        safe_div(F.col("total_rev"), F.col("_tr")).alias("share_rev"),
    ).withColumn("rev_to_imps_ratio", safe_div(F.col("share_rev"), F.col("share_imps")))
    ratio = F.col("rev_to_imps_ratio")
    order = [ratio.isNull().cast("int"), F.coalesce(-ratio, F.lit(0.0)), F.col(spec.id_col)]
    ran = running_totals(shares, order, ["total_imps", "total_rev"])
    return ran.select(
        spec.id_col, "total_imps", "total_rev", "share_imps", "share_rev", "rev_to_imps_ratio",
        safe_div(F.col("total_imps_before") + F.col("total_imps"), F.col("_ti")).alias("acc_share_imps"),
        safe_div(F.col("total_rev_before") + F.col("total_rev"), F.col("_tr")).alias("acc_share_rev"),
    )


def id_segments(adjusted: DataFrame, spec: ExtractSpec, divider: float = DEFAULT_DIVIDER) -> DataFrame:
    """Label ids Low-Value once the running revenue share reaches ``divider`` (the crossing id included)."""
    curve = revs_to_imps_ratio(adjusted, spec)
    acc = F.col("acc_share_rev")
    label = F.when(acc >= F.lit(float(divider)), F.lit(LOW_VALUE)).when(acc.isNotNull(), F.lit(HIGH_VALUE))
    return curve.withColumn("id_type", label)


def segment_counts(segments: DataFrame) -> DataFrame:
    """Number of ids per value segment."""
    return segments.groupBy("id_type").agg(F.count(F.lit(1)).alias("ids"))
