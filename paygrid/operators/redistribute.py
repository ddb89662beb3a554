"""Untracked revenue, complete rows and the redistribution of untracked revenue.

Revenue on rows whose user id is NULL could not be attributed to anybody.
It is spread over the complete rows (all declared columns set) in proportion
to each row's own revenue::

    U   = sum of revenue over NULL-id rows (0 if none)
    T   = sum of revenue over complete rows
    adj = round_half_even(r + r / T * U)      (adj = r when T = 0)

Rows with any NULL are dropped and their revenue is lost, not spread.  The
totals are one aggregate over the table (one row), joined to every complete
row as a broadcast; no row-level data leaves the executors.

The same proportional move is used once more to put all Print revenue onto
the Digital rows (:func:`print_to_digital`).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paygrid.functions import safe_div, to_whole
from paygrid.sources.tables import ExtractSpec

ADJUSTED = "adjusted_total_revenue"

# Product categories that the pricing models distinguish; labels are compared exactly.
PRINT = "Print"
DIGITAL = "Digital"


def is_complete(spec: ExtractSpec) -> Column:
    """True when every declared column of the row is set."""
    cond = F.lit(True)
    for c in spec.columns:
        cond = cond & F.col(c).isNotNull()
    return cond


def clean_rows(df: DataFrame, spec: ExtractSpec, carry: tuple[str, ...] = ()) -> DataFrame:
    """Rows with all declared columns set, values unchanged, repeats kept (plus ``carry`` columns)."""
    return df.where(is_complete(spec)).select(*spec.columns, *carry)


def untracked_revenue(df: DataFrame, spec: ExtractSpec) -> DataFrame:
    """One row: ``null_id_rows`` and ``untracked_revenue`` (NULL revenues skipped, 0 if none)."""
    null_id = F.col(spec.id_col).isNull()
    return df.agg(
        F.count(F.when(null_id, 1)).alias("null_id_rows"),
        F.coalesce(F.sum(F.when(null_id, F.col(spec.revenue_col))), F.lit(0)).cast("bigint")
        .alias("untracked_revenue"),
    )


def revenue_totals(df: DataFrame, spec: ExtractSpec) -> DataFrame:
    """One row with ``_untracked`` (U), ``_tracked`` (T) and row counts, in one pass."""
    null_id = F.col(spec.id_col).isNull()
    complete = is_complete(spec)
    rev = F.col(spec.revenue_col)
    return df.agg(
        F.coalesce(F.sum(F.when(null_id, rev)), F.lit(0)).cast("bigint").alias("_untracked"),
        F.coalesce(F.sum(F.when(complete, rev)), F.lit(0)).cast("bigint").alias("_tracked"),
        F.count(F.lit(1)).alias("_rows"),
        F.count(F.when(complete, 1)).alias("_clean_rows"),
        F.count(F.when(null_id, 1)).alias("_null_id_rows"),
        F.coalesce(F.sum(F.when(~null_id & ~complete, rev)), F.lit(0)).cast("bigint").alias("_lost"),
    )


def adjusted_value(rev: Column, tracked: Column, untracked: Column) -> Column:
    """round_half_even(r + r/T*U), or r when T = 0."""
    share = rev.cast("double") / tracked.cast("double")
    return F.when(tracked == 0, rev.cast("bigint")).otherwise(
        to_whole(rev.cast("double") + share * untracked.cast("double"))
    )


def distribute_null_revenue(df: DataFrame, spec: ExtractSpec, keep_share: bool = True,
                            carry: tuple[str, ...] = (), totals: DataFrame | None = None) -> DataFrame:
    """Complete rows with ``share_of_rev`` = r/T and ``adjusted_total_revenue``.

    The one-row totals are broadcast to the complete rows, so the rows are not
    shuffled.  ``share_of_rev`` is NULL when T = 0.  Every result that reads these
    rows sums up the table again, unless it is given the written ``revenue_totals``.
    """
    totals = (revenue_totals(df, spec) if totals is None else totals).select("_tracked", "_untracked")
    rev = F.col(spec.revenue_col)
    out = clean_rows(df, spec, carry).crossJoin(F.broadcast(totals))
    cols = [F.col(c) for c in spec.columns]
    if keep_share:
        cols.append(
            F.when(F.col("_tracked") == 0, F.lit(None).cast("double"))
            .otherwise(rev.cast("double") / F.col("_tracked").cast("double"))
            .alias("share_of_rev")
        )
    cols.append(adjusted_value(rev, F.col("_tracked"), F.col("_untracked")).alias(ADJUSTED))
    cols.extend(F.col(c) for c in carry)
    return out.select(*cols)


def adjusted_rows(df: DataFrame, spec: ExtractSpec, carry: tuple[str, ...] = (),
                  totals: DataFrame | None = None) -> DataFrame:
    """Complete rows with their adjusted revenue, without the share column."""
    return distribute_null_revenue(df, spec, keep_share=False, carry=carry, totals=totals)


def adjusted_rows_given(df: DataFrame, spec: ExtractSpec, tracked: int, untracked: int,
                        carry: tuple[str, ...] = ()) -> DataFrame:
    """Complete rows with adjusted revenue for totals already known (a projection of the scan)."""
    rev = F.col(spec.revenue_col)
    return clean_rows(df, spec, carry).select(
        *[F.col(c) for c in spec.columns],
        adjusted_value(rev, F.lit(int(tracked)).cast("bigint"), F.lit(int(untracked)).cast("bigint")).alias(ADJUSTED),
        *[F.col(c) for c in carry],
    )


def key_values(adjusted: DataFrame, spec: ExtractSpec) -> DataFrame:
    """One row: Digital row count and Print / Digital adjusted revenue totals (0 if none)."""
    seg = F.col(spec.segment_col)
    adj = F.col(ADJUSTED)
    return adjusted.agg(
        F.count(F.when(seg == DIGITAL, 1)).alias("n_digital"),
        F.coalesce(F.sum(F.when(seg == PRINT, adj)), F.lit(0)).cast("bigint").alias("print_total"),
        F.coalesce(F.sum(F.when(seg == DIGITAL, adj)), F.lit(0)).cast("bigint").alias("digital_total"),
    )


def moved_value(adj: Column, digital_total: Column, print_total: Column) -> Column:
    """round_half_even(adj + adj/digital_total*print_total); NULL when digital_total = 0."""
    return F.when(digital_total == 0, F.lit(None).cast("bigint")).otherwise(
        to_whole(adj.cast("double")
                 + safe_div(adj, digital_total) * print_total.cast("double"))
    )


def print_to_digital(adjusted: DataFrame, spec: ExtractSpec, keep: tuple[str, ...] | None = None) -> DataFrame:
    """Digital rows with Print revenue moved onto them in proportion to their own revenue.

    ``adjusted_total_revenue`` is replaced by the moved value.  The key values
    are one aggregate, broadcast to the Digital rows.
    """
    kv = key_values(adjusted, spec).select("digital_total", "print_total")
    keep = keep if keep is not None else tuple(c for c in adjusted.columns if c != ADJUSTED)
    return (
        adjusted.where(F.col(spec.segment_col) == DIGITAL)
        .crossJoin(F.broadcast(kv))
        .select(*[F.col(c) for c in keep],
                moved_value(F.col(ADJUSTED), F.col("digital_total"), F.col("print_total")).alias(ADJUSTED))
    )
