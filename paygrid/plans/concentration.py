"""Concentration queries: percentile ranks, the revenue curve and High/Low-Value ids.

``*_query(spark, data_dir)`` functions return lazy DataFrames; ``*_SQL``
constants give the same results in SQL over views named after the tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paygrid.operators import concentration as cc
from paygrid.operators import redistribute as rd
from paygrid.plans.pricing import _KV_MOVED
from paygrid.plans.redistribution import ADJUSTED_SUBSCRIPTIONS_CTE
from paygrid.sources.tables import (
    SUBSCRIPTION_EXCL_TABLE,
    SUBSCRIPTION_TABLE,
    SUBSCRIPTIONS,
    read_extract_table,
)

# Revenue-share divider of the segmentation job.
SEGMENT_DIVIDER = 0.75

_ROW_COLS = ["splus_id", "product_category_end", "impressions", rd.ADJUSTED]


def _adjusted(spark: SparkSession, data_dir: str, table: str = SUBSCRIPTION_TABLE) -> DataFrame:
    return rd.adjusted_rows(read_extract_table(spark, data_dir, table), SUBSCRIPTIONS)


def user_percentile_subs_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue percentile rank of every complete subscription row."""
    rows = _adjusted(spark, data_dir).select(*_ROW_COLS)
    return cc.percentile_ranks(rows, [rd.ADJUSTED, "splus_id", "product_category_end", "impressions"])


def user_percentile_excl_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of the extract without organisations, ranked against the full extract's row count."""
    rows = _adjusted(spark, data_dir, SUBSCRIPTION_EXCL_TABLE).select(*_ROW_COLS)
    full = read_extract_table(spark, data_dir, SUBSCRIPTION_TABLE)
    n = rd.clean_rows(full, SUBSCRIPTIONS).agg(F.count(F.lit(1)).alias("_n"))
    return cc.percentile_ranks(rows, [rd.ADJUSTED, "splus_id", "product_category_end", "impressions"], total=n)


def digital_percentile_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Percentile rank of Digital rows after Print revenue is moved onto them."""
    moved = rd.print_to_digital(_adjusted(spark, data_dir), SUBSCRIPTIONS, keep=("splus_id", "impressions"))
    return cc.percentile_ranks(moved.select("splus_id", "impressions", rd.ADJUSTED),
                               [rd.ADJUSTED, "splus_id", "impressions"])


def revs_to_imps_ratio_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per id totals, shares, ratio and running shares in descending ratio order."""
    return cc.revs_to_imps_ratio(_adjusted(spark, data_dir), SUBSCRIPTIONS)


def revenue_curve_subs_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Concentration curve points of the full extract."""
    return cc.revs_to_imps_ratio(_adjusted(spark, data_dir), SUBSCRIPTIONS).select(
        "splus_id", "acc_share_imps", "acc_share_rev")


def revenue_curve_excl_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Concentration curve points of the extract without organisations."""
    return cc.revs_to_imps_ratio(_adjusted(spark, data_dir, SUBSCRIPTION_EXCL_TABLE), SUBSCRIPTIONS).select(
        "splus_id", "acc_share_imps", "acc_share_rev")


def id_segments_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """High/Low-Value label per id at the 0.75 revenue-share divider."""
    return cc.id_segments(_adjusted(spark, data_dir), SUBSCRIPTIONS, SEGMENT_DIVIDER)


def id_segment_counts_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ids per value segment at the 0.75 divider."""
    return cc.segment_counts(id_segments_query(spark, data_dir))


# ---------------------------------------------------------------- reference SQL

_ROUND3 = """CASE WHEN x - floor(x * 1000) / 1000 < ceil(x * 1000) / 1000 - x THEN floor(x * 1000) / 1000
     WHEN ceil(x * 1000) / 1000 - x < x - floor(x * 1000) / 1000 THEN ceil(x * 1000) / 1000
     WHEN CAST(floor(x * 1000) AS BIGINT) % 2 = 0 THEN floor(x * 1000) / 1000
     ELSE ceil(x * 1000) / 1000 END"""


def _percentile_sql(table: str, n_sql: str) -> str:
    return ADJUSTED_SUBSCRIPTIONS_CTE.format(table=table) + f""",
r AS (SELECT splus_id, product_category_end, impressions, adjusted_total_revenue,
             ROW_NUMBER() OVER (ORDER BY adjusted_total_revenue, splus_id, product_category_end, impressions)::DOUBLE
             / ({n_sql})::DOUBLE AS x
      FROM adj)
SELECT splus_id, product_category_end, impressions, adjusted_total_revenue, {_ROUND3} AS user_percentile FROM r"""


USER_PERCENTILE_SUBS_SQL = _percentile_sql("subscriber_revenue", "SELECT COUNT(*) FROM adj")
USER_PERCENTILE_EXCL_SQL = _percentile_sql(
    "subscriber_revenue_excl_top100",
    "SELECT COUNT(*) FROM subscriber_revenue WHERE splus_id IS NOT NULL AND product_category_end IS NOT NULL "
    "AND impressions IS NOT NULL AND total_revenue IS NOT NULL")

DIGITAL_PERCENTILE_SQL = ADJUSTED_SUBSCRIPTIONS_CTE.format(table="subscriber_revenue") + _KV_MOVED + f""",
r AS (SELECT splus_id, impressions, adjusted_total_revenue,
             ROW_NUMBER() OVER (ORDER BY adjusted_total_revenue, splus_id, impressions)::DOUBLE
             / (SELECT COUNT(*) FROM moved)::DOUBLE AS x
      FROM moved)
SELECT splus_id, impressions, adjusted_total_revenue, {_ROUND3} AS user_percentile FROM r"""

_RATIO = ADJUSTED_SUBSCRIPTIONS_CTE.format(table="{table}") + """,
ids AS (SELECT splus_id, CAST(SUM(impressions) AS BIGINT) AS total_imps,
               CAST(SUM(adjusted_total_revenue) AS BIGINT) AS total_rev FROM adj GROUP BY splus_id),
t AS (SELECT SUM(total_imps) AS ti, SUM(total_rev) AS tr FROM ids),
sh AS (SELECT i.*, CASE WHEN t.ti = 0 THEN NULL ELSE i.total_imps::DOUBLE / t.ti::DOUBLE END AS share_imps,
                   CASE WHEN t.tr = 0 THEN NULL ELSE i.total_rev::DOUBLE / t.tr::DOUBLE END AS share_rev,
              t.ti, t.tr
       FROM ids i, t),
ra AS (SELECT *, CASE WHEN share_imps = 0 AND share_rev > 0 THEN 'Infinity'::DOUBLE
                      WHEN share_imps = 0 THEN NULL
                      ELSE share_rev / share_imps END AS rev_to_imps_ratio FROM sh),
cu AS (SELECT *, SUM(total_imps) OVER w AS ci, SUM(total_rev) OVER w AS cr FROM ra
       WINDOW w AS (ORDER BY rev_to_imps_ratio DESC NULLS LAST, splus_id ROWS UNBOUNDED PRECEDING)),
curve AS (SELECT splus_id, total_imps, total_rev, share_imps, share_rev, rev_to_imps_ratio,
                 ci::DOUBLE / ti::DOUBLE AS acc_share_imps, cr::DOUBLE / tr::DOUBLE AS acc_share_rev FROM cu)
"""

REVS_TO_IMPS_RATIO_SQL = _RATIO.format(table="subscriber_revenue") + "SELECT * FROM curve"
REVENUE_CURVE_SUBS_SQL = _RATIO.format(table="subscriber_revenue") + \
    "SELECT splus_id, acc_share_imps, acc_share_rev FROM curve"
REVENUE_CURVE_EXCL_SQL = _RATIO.format(table="subscriber_revenue_excl_top100") + \
    "SELECT splus_id, acc_share_imps, acc_share_rev FROM curve"
ID_SEGMENTS_SQL = _RATIO.format(table="subscriber_revenue") + """
SELECT *, CASE WHEN acc_share_rev >= 0.75 THEN 'Low-Value' WHEN acc_share_rev IS NOT NULL THEN 'High-Value' END
       AS id_type FROM curve"""
ID_SEGMENT_COUNTS_SQL = "SELECT id_type, COUNT(*) AS ids FROM (" + ID_SEGMENTS_SQL + ") GROUP BY id_type"
