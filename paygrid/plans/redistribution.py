"""Queries over the redistribution of untracked revenue.

Each ``*_query(spark, data_dir)`` reads the extract tables from ``data_dir``
and returns a lazy DataFrame.  The ``*_SQL`` constants state the same
result in plain SQL over views named after the tables; the tests run them
on DuckDB and compare.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paygrid.operators import redistribute as rd
from paygrid.sources.tables import (
    ACTIVITY,
    ACTIVITY_TABLE,
    SUBSCRIPTION_EXCL_TABLE,
    SUBSCRIPTION_TABLE,
    SUBSCRIPTIONS,
    ExtractSpec,
    read_extract_table,
)

# The three extracts, with the spec of their columns.
SOURCES: tuple[tuple[str, ExtractSpec], ...] = (
    (SUBSCRIPTION_TABLE, SUBSCRIPTIONS),
    (SUBSCRIPTION_EXCL_TABLE, SUBSCRIPTIONS),
    (ACTIVITY_TABLE, ACTIVITY),
)


def untracked_revenue_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue on NULL-id rows per extract: the amount that gets redistributed."""
    parts = [
        rd.untracked_revenue(read_extract_table(spark, data_dir, name), spec)
        .select(F.lit(name).alias("source"), "null_id_rows", "untracked_revenue")
        for name, spec in SOURCES
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def clean_subscriptions_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Subscription rows with every column set; labels not normalised, repeats kept."""
    return rd.clean_rows(read_extract_table(spark, data_dir, SUBSCRIPTION_TABLE), SUBSCRIPTIONS)


def distribute_null_revenue_subs_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Subscription rows with untracked revenue spread over them."""
    return rd.distribute_null_revenue(read_extract_table(spark, data_dir, SUBSCRIPTION_TABLE), SUBSCRIPTIONS)


def distribute_null_revenue_excl_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Same for the extract without the organisation accounts."""
    return rd.distribute_null_revenue(read_extract_table(spark, data_dir, SUBSCRIPTION_EXCL_TABLE),
                                      SUBSCRIPTIONS)


def distribute_null_revenue_activity_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cookie rows with untracked cookie revenue spread over them."""
    return rd.distribute_null_revenue(read_extract_table(spark, data_dir, ACTIVITY_TABLE), ACTIVITY)


def audit(df: DataFrame, spec: ExtractSpec, source: str) -> DataFrame:
    """Kept, dropped, untracked and adjusted revenue of one extract, with a balance check.

    Evaluating the result fails (``raise_error``) when the adjusted total is
    further from tracked + untracked than half a unit per complete row, the
    most that rounding each row can explain.
    """
    totals = rd.revenue_totals(df, spec)
    adjusted = rd.adjusted_rows(df, spec).agg(
        F.coalesce(F.sum(rd.ADJUSTED), F.lit(0)).cast("bigint").alias("_adjusted"))
    return balanced(totals.crossJoin(adjusted).withColumn("source", F.lit(source)))


def balanced(totals: DataFrame) -> DataFrame:
    """Audit rows from each source's totals; evaluating them fails if a source does not balance."""
    gap = F.abs(F.col("_adjusted") - F.col("_tracked") - F.col("_untracked")).cast("double")
    limit = F.col("_clean_rows").cast("double") * F.lit(0.5)
    adjusted_checked = F.when(
        gap > limit,
        F.raise_error(F.concat(F.lit("redistribution of "), F.col("source"), F.lit(" does not balance: adjusted "),
                               F.col("_adjusted").cast("string"), F.lit(", tracked + untracked "),
                               (F.col("_tracked") + F.col("_untracked")).cast("string"))),
    ).otherwise(F.col("_adjusted")).cast("bigint")
    return totals.select(
        "source",
        F.col("_rows").alias("rows"),
        F.col("_clean_rows").alias("clean_rows"),
        (F.col("_rows") - F.col("_clean_rows")).alias("dropped_rows"),
        F.col("_tracked").alias("tracked_revenue"),
        F.col("_untracked").alias("untracked_revenue"),
        F.col("_lost").alias("lost_revenue"),
        adjusted_checked.alias("adjusted_revenue"),
    )


def redistribution_audit_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconciliation of every extract before and after redistribution."""
    parts = [audit(read_extract_table(spark, data_dir, name), spec, name) for name, spec in SOURCES]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


UNTRACKED_REVENUE_SQL = """
SELECT 'subscriber_revenue' AS source, COUNT(*) FILTER (WHERE splus_id IS NULL) AS null_id_rows,
       COALESCE(SUM(total_revenue) FILTER (WHERE splus_id IS NULL), 0) AS untracked_revenue
FROM subscriber_revenue
UNION ALL
SELECT 'subscriber_revenue_excl_top100', COUNT(*) FILTER (WHERE splus_id IS NULL),
       COALESCE(SUM(total_revenue) FILTER (WHERE splus_id IS NULL), 0)
FROM subscriber_revenue_excl_top100
UNION ALL
SELECT 'cookie_activity', COUNT(*) FILTER (WHERE rc_cookie IS NULL),
       COALESCE(SUM(total_revenue) FILTER (WHERE rc_cookie IS NULL), 0)
FROM cookie_activity
"""

CLEAN_SUBSCRIPTIONS_SQL = """
SELECT splus_id, product_category_end, impressions, total_revenue
FROM subscriber_revenue
WHERE splus_id IS NOT NULL AND product_category_end IS NOT NULL
  AND impressions IS NOT NULL AND total_revenue IS NOT NULL
"""

# Adjusted subscription rows; DuckDB's round_even is half-to-even.
ADJUSTED_SUBSCRIPTIONS_CTE = """
WITH tot AS (
  SELECT COALESCE(SUM(total_revenue) FILTER (WHERE splus_id IS NULL), 0) AS u,
         COALESCE(SUM(total_revenue) FILTER (WHERE splus_id IS NOT NULL AND product_category_end IS NOT NULL
                       AND impressions IS NOT NULL AND total_revenue IS NOT NULL), 0) AS t
  FROM {table}),
adj AS (
  SELECT s.splus_id, s.product_category_end, s.impressions, s.total_revenue,
         CASE WHEN tot.t = 0 THEN NULL ELSE s.total_revenue::DOUBLE / tot.t::DOUBLE END AS share_of_rev,
         CASE WHEN tot.t = 0 THEN s.total_revenue
              ELSE CAST(round_even(s.total_revenue::DOUBLE
                         + (s.total_revenue::DOUBLE / tot.t::DOUBLE) * tot.u::DOUBLE, 0) AS BIGINT)
         END AS adjusted_total_revenue
  FROM {table} s, tot
  WHERE s.splus_id IS NOT NULL AND s.product_category_end IS NOT NULL
    AND s.impressions IS NOT NULL AND s.total_revenue IS NOT NULL)
"""

DISTRIBUTE_NULL_REVENUE_SUBS_SQL = ADJUSTED_SUBSCRIPTIONS_CTE.format(table="subscriber_revenue") + \
    "SELECT * FROM adj"

DISTRIBUTE_NULL_REVENUE_EXCL_SQL = ADJUSTED_SUBSCRIPTIONS_CTE.format(table="subscriber_revenue_excl_top100") + \
    "SELECT * FROM adj"

ADJUSTED_ACTIVITY_CTE = """
WITH tot AS (
  SELECT COALESCE(SUM(total_revenue) FILTER (WHERE rc_cookie IS NULL), 0) AS u,
         COALESCE(SUM(total_revenue) FILTER (WHERE rc_cookie IS NOT NULL AND activity IS NOT NULL
                       AND total_revenue IS NOT NULL), 0) AS t
  FROM cookie_activity),
adj AS (
  SELECT a.rc_cookie, a.activity, a.total_revenue,
         CASE WHEN tot.t = 0 THEN NULL ELSE a.total_revenue::DOUBLE / tot.t::DOUBLE END AS share_of_rev,
         CASE WHEN tot.t = 0 THEN a.total_revenue
              ELSE CAST(round_even(a.total_revenue::DOUBLE
                         + (a.total_revenue::DOUBLE / tot.t::DOUBLE) * tot.u::DOUBLE, 0) AS BIGINT)
         END AS adjusted_total_revenue
  FROM cookie_activity a, tot
  WHERE a.rc_cookie IS NOT NULL AND a.activity IS NOT NULL AND a.total_revenue IS NOT NULL)
"""

DISTRIBUTE_NULL_REVENUE_ACTIVITY_SQL = ADJUSTED_ACTIVITY_CTE + "SELECT * FROM adj"


def _audit_sql(table: str, id_col: str, cols: list[str], adjusted_cte: str) -> str:
    complete = " AND ".join(f"{c} IS NOT NULL" for c in cols)
    return adjusted_cte + f"""
SELECT '{table}' AS source, COUNT(*) AS rows,
       COUNT(*) FILTER (WHERE {complete}) AS clean_rows,
       COUNT(*) - COUNT(*) FILTER (WHERE {complete}) AS dropped_rows,
       COALESCE(SUM(total_revenue) FILTER (WHERE {complete}), 0) AS tracked_revenue,
       COALESCE(SUM(total_revenue) FILTER (WHERE {id_col} IS NULL), 0) AS untracked_revenue,
       COALESCE(SUM(total_revenue) FILTER (WHERE {id_col} IS NOT NULL AND NOT ({complete})), 0) AS lost_revenue,
       (SELECT COALESCE(SUM(adjusted_total_revenue), 0) FROM adj) AS adjusted_revenue
FROM {table}"""


_SUB_COLS = ["splus_id", "product_category_end", "impressions", "total_revenue"]

REDISTRIBUTION_AUDIT_SQL = "\nUNION ALL\n".join(
    "SELECT * FROM (" + q + ")" for q in [
        _audit_sql("subscriber_revenue", "splus_id", _SUB_COLS,
                   ADJUSTED_SUBSCRIPTIONS_CTE.format(table="subscriber_revenue")),
        _audit_sql("subscriber_revenue_excl_top100", "splus_id", _SUB_COLS,
                   ADJUSTED_SUBSCRIPTIONS_CTE.format(table="subscriber_revenue_excl_top100")),
        _audit_sql("cookie_activity", "rc_cookie", ["rc_cookie", "activity", "total_revenue"],
                   ADJUSTED_ACTIVITY_CTE),
    ]
)
