"""Data-quality queries and the derivation of the extract without the largest accounts.

``*_query(spark, data_dir)`` functions return lazy DataFrames; ``*_SQL``
constants give the same results in SQL over views named after the tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from paygrid.operators import profiles as pf
from paygrid.sources.tables import (
    ACTIVITY,
    ACTIVITY_TABLE,
    SUBSCRIPTION_EXCL_TABLE,
    SUBSCRIPTION_TABLE,
    SUBSCRIPTIONS,
    read_extract_table,
)


def category_label_profile_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every exact product label of the subscription extract with its counts."""
    return pf.category_label_profile(read_extract_table(spark, data_dir, SUBSCRIPTION_TABLE), SUBSCRIPTIONS)


def activity_label_profile_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every exact activity label of the cookie extract with its counts."""
    return pf.label_profile(read_extract_table(spark, data_dir, ACTIVITY_TABLE), ACTIVITY, "null_cookie_rows")


def duplicate_subscription_rows_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Subscription rows delivered more than once, with their copy counts."""
    return pf.duplicate_rows(read_extract_table(spark, data_dir, SUBSCRIPTION_TABLE), list(SUBSCRIPTIONS.columns))


def derive_excl_top100_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """The subscription extract without its 100 largest accounts."""
    return pf.without_top_accounts(read_extract_table(spark, data_dir, SUBSCRIPTION_TABLE), SUBSCRIPTIONS)


def compare_subscription_extracts_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every row in which the full extract and the one without organisation accounts differ."""
    return pf.differing_rows(read_extract_table(spark, data_dir, SUBSCRIPTION_TABLE),
                             read_extract_table(spark, data_dir, SUBSCRIPTION_EXCL_TABLE), list(SUBSCRIPTIONS.columns))


CATEGORY_LABEL_PROFILE_SQL = """
SELECT product_category_end, COUNT(*) AS rows,
       COUNT(*) FILTER (WHERE splus_id IS NULL) AS null_id_rows,
       COUNT(*) FILTER (WHERE splus_id IS NOT NULL AND product_category_end IS NOT NULL
                        AND impressions IS NOT NULL AND total_revenue IS NOT NULL) AS clean_rows,
       CAST(SUM(total_revenue) AS BIGINT) AS revenue,
       COALESCE(product_category_end IN ('Print', 'Digital'), FALSE) AS canonical
FROM subscriber_revenue GROUP BY product_category_end"""

ACTIVITY_LABEL_PROFILE_SQL = """
SELECT activity, COUNT(*) AS rows,
       COUNT(*) FILTER (WHERE rc_cookie IS NULL) AS null_cookie_rows,
       COUNT(*) FILTER (WHERE rc_cookie IS NOT NULL AND activity IS NOT NULL
                        AND total_revenue IS NOT NULL) AS clean_rows,
       CAST(SUM(total_revenue) AS BIGINT) AS revenue
FROM cookie_activity GROUP BY activity"""

DUPLICATE_SUBSCRIPTION_ROWS_SQL = """
SELECT splus_id, product_category_end, impressions, total_revenue, COUNT(*) AS copies
FROM subscriber_revenue GROUP BY ALL HAVING COUNT(*) >= 2"""

DERIVE_EXCL_TOP100_SQL = """
SELECT splus_id, product_category_end, impressions, total_revenue FROM (
  SELECT *, ROW_NUMBER() OVER (ORDER BY total_revenue DESC NULLS LAST, splus_id ASC NULLS LAST,
                                        product_category_end ASC NULLS LAST, impressions ASC NULLS LAST) AS rn
  FROM subscriber_revenue WHERE splus_id IS NOT NULL)
WHERE rn > 100
UNION ALL
SELECT splus_id, product_category_end, impressions, total_revenue FROM subscriber_revenue WHERE splus_id IS NULL"""

COMPARE_SUBSCRIPTION_EXTRACTS_SQL = """
SELECT splus_id, product_category_end, impressions, total_revenue,
       CAST(SUM(f) AS BIGINT) AS full_copies, CAST(SUM(e) AS BIGINT) AS excl_copies
FROM (SELECT splus_id, product_category_end, impressions, total_revenue, 1 AS f, 0 AS e FROM subscriber_revenue
      UNION ALL
      SELECT splus_id, product_category_end, impressions, total_revenue, 0, 1 FROM subscriber_revenue_excl_top100)
GROUP BY splus_id, product_category_end, impressions, total_revenue HAVING SUM(f) <> SUM(e)"""
