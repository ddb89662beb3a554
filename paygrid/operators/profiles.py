"""Data-quality views of the extracts and the derived extract without the largest accounts.

Label profiles show every exact label text (case, spaces and Unicode kept)
with its row counts, so variants that the pricing models ignore are
visible.  Duplicate rows are reported, not removed: the models count every
row as a user.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paygrid.operators import redistribute as rd
from paygrid.operators.ranking import expand_ranks
from paygrid.sources.tables import ExtractSpec


def label_profile(df: DataFrame, spec: ExtractSpec, null_id_name: str) -> DataFrame:
    """One row per exact segment label (NULL included) with row, NULL-id, complete-row and revenue totals."""
    complete = rd.is_complete(spec)
    return df.groupBy(spec.segment_col).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(F.col(spec.id_col).isNull(), 1)).alias(null_id_name),
        F.count(F.when(complete, 1)).alias("clean_rows"),
        F.sum(spec.revenue_col).cast("bigint").alias("revenue"),
    )


def category_label_profile(df: DataFrame, spec: ExtractSpec) -> DataFrame:
    """Label profile of product categories with a flag for the two labels the models use."""
    seg = F.col(spec.segment_col)
    return label_profile(df, spec, "null_id_rows").select(
        spec.segment_col, "rows", "null_id_rows", "clean_rows", "revenue",
        F.coalesce(seg.isin(rd.PRINT, rd.DIGITAL), F.lit(False)).alias("canonical"),
    )


def duplicate_rows(df: DataFrame, cols: list[str]) -> DataFrame:
    """Distinct full rows occurring at least twice, with their number of copies (NULLs equal)."""
    return df.groupBy(*cols).agg(F.count(F.lit(1)).alias("copies")).where(F.col("copies") >= 2)


# Groups of rows whose checksums are compared; as many rows at most are broadcast, whatever the size of the tables.
CHECKED_GROUPS = 1 << 15


def differing_rows(full: DataFrame, reduced: DataFrame, cols: list[str]) -> DataFrame:
    """Distinct rows that occur a different number of times in two tables, with both counts (NULLs equal).

    Most rows of two such tables agree, so both are read twice: first for checksums of groups of rows, dealt by hash,
    then for the rows of the groups that differ.  Only those are shuffled and counted, many copies of a row as one.
    Checksums have 128 bits, so a difference that leaves them equal is not to be expected.
    """
    both = full.select(*cols, F.lit(1).alias("_full"), F.lit(0).alias("_reduced")).unionAll(
        reduced.select(*cols, F.lit(0).alias("_full"), F.lit(1).alias("_reduced")))
    # hashes skip NULLs, so they also take in which columns are NULL
    values = [*cols, *[F.col(c).isNull() for c in cols]]
    hashes = [F.xxhash64(*values), F.xxhash64(F.lit(1), *values)]
    grouped = both.withColumn("_group", F.pmod(hashes[0], F.lit(CHECKED_GROUPS)))
    # sums of 32-bit halves don't overflow
    halves = [half for h in hashes for half in (F.shiftright(h, 32), h.bitwiseAND(F.lit(0xFFFFFFFF)))]
    sums = [F.sum((F.col("_full") - F.col("_reduced")) * half).alias(f"_sum_{i}") for i, half in enumerate(halves)]
    differing = grouped.groupBy("_group").agg(*sums).where(" or ".join(f"_sum_{i} != 0" for i in range(len(sums)))).select("_group")
    counted = grouped.join(F.broadcast(differing), "_group").groupBy(*cols).agg(
        F.sum("_full").alias("full_copies"), F.sum("_reduced").alias("excl_copies"))
    return counted.where(F.col("full_copies") != F.col("excl_copies"))


def without_top_accounts(df: DataFrame, spec: ExtractSpec, top: int = 100) -> DataFrame:
    """All rows except the ``top`` largest accounts by revenue; NULL-id rows are always kept.

    The order is revenue descending (NULL last), then id, segment and
    impressions ascending (NULL last).  Exact copies are collapsed first, so
    the top-k works on distinct rows (Spark keeps a bounded top-k per
    partition and merges them); of a group of copies only as many are removed
    as still fit into the first ``top`` rows.
    """
    cols = list(spec.columns)
    collapsed = df.where(F.col(spec.id_col).isNotNull()).groupBy(*cols).agg(F.count(F.lit(1)).alias("_copies"))
    order = [F.col(spec.revenue_col).desc_nulls_last()] + \
        [F.col(c).asc_nulls_last() for c in cols if c != spec.revenue_col]
    head = collapsed.orderBy(*order).limit(top)
    w = Window.orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    removed = head.withColumn("_before", F.coalesce(F.sum("_copies").over(w), F.lit(0))).select(
        *cols, "_copies",
        F.least(F.col("_copies"), F.greatest(F.lit(0), F.lit(top) - F.col("_before"))).alias("_removed"),
    ).where(F.col("_removed") > 0)
    cond = None
    for c in cols:
        e = df[c].eqNullSafe(removed[c])
        cond = e if cond is None else cond & e
    untouched = df.join(F.broadcast(removed.select(*cols)), on=cond, how="left_anti")
    kept = removed.where(F.col("_copies") > F.col("_removed")).select(
        *cols, F.lit(0).cast("bigint").alias("_start"), (F.col("_copies") - F.col("_removed")).alias("_n"))
    rest = expand_ranks(kept, "_start", "_n", "_i").drop("_i")
    return untouched.select(*cols).unionByName(rest.select(*cols))
