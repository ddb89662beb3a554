"""Segment-statistics queries: rollups, per-segment summaries and box plots.

``*_query(spark, data_dir)`` functions return lazy DataFrames; ``*_SQL``
constants give the same results in SQL over views named after the tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from paygrid.operators import redistribute as rd
from paygrid.operators import segments as sg
from paygrid.plans.redistribution import ADJUSTED_ACTIVITY_CTE, ADJUSTED_SUBSCRIPTIONS_CTE
from paygrid.sources.tables import (
    ACTIVITY,
    ACTIVITY_TABLE,
    SUBSCRIPTION_TABLE,
    SUBSCRIPTIONS,
    read_extract_table,
)


def _subs(spark: SparkSession, data_dir: str) -> DataFrame:
    return rd.adjusted_rows(read_extract_table(spark, data_dir, SUBSCRIPTION_TABLE), SUBSCRIPTIONS)


def _cookies(spark: SparkSession, data_dir: str) -> DataFrame:
    return rd.adjusted_rows(read_extract_table(spark, data_dir, ACTIVITY_TABLE), ACTIVITY)


def activity_rollup_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Adjusted cookie revenue per cookie and activity level."""
    return sg.rollup(_cookies(spark, data_dir), ["rc_cookie", "activity"])


def aggregate_values_category_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median, mean, sum and rows of adjusted revenue per exact product label."""
    return sg.summary(sg.row_values(_subs(spark, data_dir), SUBSCRIPTIONS))


def aggregate_values_activity_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median, mean, sum and rows of adjusted revenue per activity level, over raw cookie rows."""
    return sg.summary(sg.row_values(_cookies(spark, data_dir), ACTIVITY))


def box_stats_category_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Box statistics of adjusted revenue for Print and Digital subscribers."""
    return sg.box_stats(sg.category_values(_subs(spark, data_dir), SUBSCRIPTIONS))


def box_stats_activity_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Box statistics of per-cookie adjusted revenue for each activity level."""
    return sg.box_stats(sg.cookie_values(_cookies(spark, data_dir), ACTIVITY))


def box_outliers_category_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Subscriber rows drawn as outliers in the Print / Digital box plots."""
    return sg.outliers(sg.category_values(_subs(spark, data_dir), SUBSCRIPTIONS), "splus_id")


def box_outliers_activity_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cookie and level pairs drawn as outliers in the activity box plots."""
    return sg.outliers(sg.cookie_values(_cookies(spark, data_dir), ACTIVITY), "rc_cookie")


def box_axis_limits_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upper axis limits of the full and zoomed box plots."""
    return sg.axis_limits(sg.category_values(_subs(spark, data_dir), SUBSCRIPTIONS),
                          sg.cookie_values(_cookies(spark, data_dir), ACTIVITY))


# ---------------------------------------------------------------- reference SQL

_SUBS_ADJ = ADJUSTED_SUBSCRIPTIONS_CTE.format(table="subscriber_revenue")

ACTIVITY_ROLLUP_SQL = ADJUSTED_ACTIVITY_CTE + """
SELECT rc_cookie, activity, CAST(SUM(adjusted_total_revenue) AS BIGINT) AS adjusted_total_revenue
FROM adj GROUP BY rc_cookie, activity"""

# Type-7 quantile per segment of CTE vals(segment, value) at probability {p}, as CTE {name}(segment, q).
_SEG_Q = """,
{name}_o AS (SELECT segment, value, ROW_NUMBER() OVER (PARTITION BY segment ORDER BY value) AS rn,
                    COUNT(*) OVER (PARTITION BY segment) AS n FROM vals),
{name}_h AS (SELECT DISTINCT segment, 1 + (n - 1) * CAST({p} AS DOUBLE) AS h FROM {name}_o),
{name} AS (SELECT r.segment, CASE WHEN lo.value = hi.value THEN lo.value::DOUBLE
                              ELSE lo.value + (r.h - floor(r.h)) * (hi.value - lo.value) END AS q
           FROM {name}_h r
           JOIN {name}_o lo ON lo.segment = r.segment AND lo.rn = CAST(floor(r.h) AS BIGINT)
           JOIN {name}_o hi ON hi.segment = r.segment AND hi.rn = CAST(ceil(r.h) AS BIGINT))
"""


def _summary_sql(adj_cte: str, seg_col: str) -> str:
    return adj_cte + f",\nvals AS (SELECT {seg_col} AS segment, adjusted_total_revenue AS value FROM adj)" + \
        _SEG_Q.format(name="med", p="0.5") + """
SELECT v.segment, CAST(round_even(m.q, 0) AS BIGINT) AS median_ad_revenue,
       CAST(round_even(SUM(v.value)::DOUBLE / COUNT(*), 0) AS BIGINT) AS mean_ad_revenue,
       CAST(SUM(v.value) AS BIGINT) AS sum_ad_revenue, COUNT(*) AS n
FROM vals v JOIN med m ON m.segment = v.segment
GROUP BY v.segment, m.q"""


AGGREGATE_VALUES_CATEGORY_SQL = _summary_sql(_SUBS_ADJ, "product_category_end")
AGGREGATE_VALUES_ACTIVITY_SQL = _summary_sql(ADJUSTED_ACTIVITY_CTE, "activity")

_CATEGORY_VALS = _SUBS_ADJ + """,
vals AS (SELECT product_category_end AS segment, splus_id AS id, adjusted_total_revenue AS value
         FROM adj WHERE product_category_end IN ('Print', 'Digital'))"""

_COOKIE_VALS = ADJUSTED_ACTIVITY_CTE + """,
vals AS (SELECT activity AS segment, rc_cookie AS id, CAST(SUM(adjusted_total_revenue) AS BIGINT) AS value
         FROM adj GROUP BY rc_cookie, activity)"""

_FENCES = _SEG_Q.format(name="q1", p="0.25") + _SEG_Q.format(name="q2", p="0.5") + \
    _SEG_Q.format(name="q3", p="0.75") + """,
f AS (SELECT q1.segment, q1.q AS q1, q2.q AS median, q3.q AS q3,
             q1.q - 1.5 * (q3.q - q1.q) AS lo, q3.q + 1.5 * (q3.q - q1.q) AS hi
      FROM q1 JOIN q2 USING (segment) JOIN q3 USING (segment))
"""

_BOX = """
SELECT f.segment, COUNT(*) AS n, f.q1, f.median, f.q3,
       CAST(MIN(v.value) FILTER (WHERE v.value >= f.lo) AS BIGINT) AS whisker_low,
       CAST(MAX(v.value) FILTER (WHERE v.value <= f.hi) AS BIGINT) AS whisker_high,
       COUNT(*) FILTER (WHERE v.value < f.lo OR v.value > f.hi) AS outliers
FROM vals v JOIN f ON f.segment = v.segment
GROUP BY f.segment, f.q1, f.median, f.q3"""

BOX_STATS_CATEGORY_SQL = _CATEGORY_VALS + _FENCES + _BOX
BOX_STATS_ACTIVITY_SQL = _COOKIE_VALS + _FENCES + _BOX

_OUT = """
SELECT v.segment, v.id AS {id_col}, v.value FROM vals v JOIN f ON f.segment = v.segment
WHERE v.value < f.lo OR v.value > f.hi"""

BOX_OUTLIERS_CATEGORY_SQL = _CATEGORY_VALS + _FENCES + _OUT.format(id_col="splus_id")
BOX_OUTLIERS_ACTIVITY_SQL = _COOKIE_VALS + _FENCES + _OUT.format(id_col="rc_cookie")

BOX_AXIS_LIMITS_SQL = _SUBS_ADJ + """,
cat AS (SELECT MAX(adjusted_total_revenue) AS m FROM adj WHERE product_category_end IN ('Print', 'Digital')),
ctot AS (
  SELECT COALESCE(SUM(total_revenue) FILTER (WHERE rc_cookie IS NULL), 0) AS u,
         COALESCE(SUM(total_revenue) FILTER (WHERE rc_cookie IS NOT NULL AND activity IS NOT NULL
                       AND total_revenue IS NOT NULL), 0) AS t
  FROM cookie_activity),
cadj AS (
  SELECT a.rc_cookie, a.activity,
         CASE WHEN ctot.t = 0 THEN a.total_revenue
              ELSE CAST(round_even(a.total_revenue::DOUBLE
                         + (a.total_revenue::DOUBLE / ctot.t::DOUBLE) * ctot.u::DOUBLE, 0) AS BIGINT)
         END AS v
  FROM cookie_activity a, ctot
  WHERE a.rc_cookie IS NOT NULL AND a.activity IS NOT NULL AND a.total_revenue IS NOT NULL),
cook AS (SELECT MAX(s) AS m FROM (SELECT SUM(v) AS s FROM cadj GROUP BY rc_cookie, activity))
SELECT 'category_full' AS plot, CAST(m + 10 AS BIGINT) AS y_upper FROM cat
UNION ALL SELECT 'activity_full', CAST(m + 10 AS BIGINT) FROM cook
UNION ALL SELECT 'category_zoomed', 50
UNION ALL SELECT 'activity_zoomed', 100"""
