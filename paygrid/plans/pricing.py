"""Pricing queries: quantile tables, revenue shares, adoption thresholds and break-even prices.

``*_query(spark, data_dir)`` functions return lazy DataFrames over the
tables in ``data_dir``; ``*_SQL`` constants state the deterministic results
in SQL over views named after the tables (checked on DuckDB by the tests).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paygrid.operators import pricing as pr
from paygrid.operators import redistribute as rd
from paygrid.plans.redistribution import ADJUSTED_SUBSCRIPTIONS_CTE
from paygrid.sources.tables import (
    SUBSCRIPTION_EXCL_TABLE,
    SUBSCRIPTION_TABLE,
    SUBSCRIPTIONS,
    read_extract_table,
    read_keyed_table,
)
from paygrid.operators.reshape import scenario_long
from paygrid.operators.sampling import DEFAULT_SEED


def subscription_base(spark: SparkSession, data_dir: str, table: str = SUBSCRIPTION_TABLE,
                      keyed: bool = False) -> pr.PricingBase:
    """Pricing inputs of one subscription extract of ``data_dir`` (with row keys for sampling if ``keyed``)."""
    read = read_keyed_table if keyed else read_extract_table
    return pr.pricing_base(spark, read(spark, data_dir, table), SUBSCRIPTIONS)


def breakeven_random_everyone_query(spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """Randomised everyone-pays price: half the adopters from the top, half sampled from the rest."""
    return pr.breakeven_random_everyone(subscription_base(spark, data_dir, keyed=True), seed)


def breakeven_random_matching_print_query(spark: SparkSession, data_dir: str,
                                          seed: int = DEFAULT_SEED) -> DataFrame:
    """Randomised Digital price after Print revenue is moved onto Digital rows."""
    return pr.breakeven_random_matching_print(subscription_base(spark, data_dir, keyed=True), seed)


def sample_exact_rest_query(spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """Exact-size sample of the below-threshold rows for every adoption level."""
    return pr.sample_exact_rest(subscription_base(spark, data_dir, keyed=True), seed)


def scenario_grid_query(spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """Wide break-even scenario table over both subscription extracts."""
    full = subscription_base(spark, data_dir, keyed=True)
    excl = subscription_base(spark, data_dir, SUBSCRIPTION_EXCL_TABLE)
    return pr.scenario_grid(full, excl, seed)


def scenario_long_query(spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """Long form of the scenario table for charting (800 rows)."""
    return scenario_long(scenario_grid_query(spark, data_dir, seed))


def subscribers_per_percentile_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Subscribers at or above the adoption threshold for each grid point."""
    return pr.subscribers_per_percentile(subscription_base(spark, data_dir))


def breakeven_everyone_subs_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Everyone-pays break-even price over the grid, full subscription extract."""
    return pr.breakeven_everyone(subscription_base(spark, data_dir))


def breakeven_everyone_excl_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Everyone-pays break-even price, extract without the organisation accounts."""
    return pr.breakeven_everyone(subscription_base(spark, data_dir, SUBSCRIPTION_EXCL_TABLE))


def breakeven_matching_print_subs_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digital pays for corresponding Print, full extract."""
    return pr.breakeven_matching_print(subscription_base(spark, data_dir))


def breakeven_matching_print_excl_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digital pays for corresponding Print, extract without organisations."""
    return pr.breakeven_matching_print(subscription_base(spark, data_dir, SUBSCRIPTION_EXCL_TABLE))


def breakeven_all_print_subs_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digital adopters also cover all Print revenue, full extract."""
    return pr.breakeven_all_print(subscription_base(spark, data_dir))


def breakeven_all_print_excl_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digital adopters also cover all Print revenue, extract without organisations."""
    return pr.breakeven_all_print(subscription_base(spark, data_dir, SUBSCRIPTION_EXCL_TABLE))


def revenue_quantiles_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact 101-point quantile table of adjusted subscriber revenue."""
    return pr.revenue_quantiles(subscription_base(spark, data_dir))


def revenue_quantiles_approx_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sketch-based 101-point quantile table for very large extracts."""
    return pr.revenue_quantiles_approx(subscription_base(spark, data_dir))


def share_of_revenue_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of adjusted revenue at or above the 99th, 95th and 50th percentiles."""
    return pr.share_of_revenue(subscription_base(spark, data_dir))


def price_outcome_grid_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gain or loss when a price set for one adoption level meets another (extract without organisations)."""
    return pr.price_outcomes(subscription_base(spark, data_dir, SUBSCRIPTION_EXCL_TABLE))


def print_digital_similarity_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue distributions of Print and Digital rows beside each other (full extract)."""
    return pr.print_digital_similarity(subscription_base(spark, data_dir))


def top_fraction_query(spark: SparkSession, data_dir: str, p: float = 0.1) -> DataFrame:
    """Rows in the top tenth of adjusted revenue: adj >= q(1 - p)."""
    return pr.fraction_rows(subscription_base(spark, data_dir), 1.0 - p, "top")


def bottom_fraction_query(spark: SparkSession, data_dir: str, p: float = 0.1) -> DataFrame:
    """Rows below the half-adoption threshold q(1 - p/2): the rest the random model samples from."""
    return pr.fraction_rows(subscription_base(spark, data_dir), 1.0 - p / 2.0, "rest")


def key_values_subs_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digital row count and Print / Digital adjusted totals of the full extract."""
    return subscription_base(spark, data_dir).key_values


def key_values_excl_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Same key values for the extract without organisation accounts."""
    return subscription_base(spark, data_dir, SUBSCRIPTION_EXCL_TABLE).key_values


def _moved(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    base = subscription_base(spark, data_dir, table)
    return rd.print_to_digital(base.adjusted, SUBSCRIPTIONS, keep=("splus_id", "impressions"))


def redistribute_print_to_digital_subs_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digital rows after all Print revenue is moved onto them (full extract)."""
    return _moved(spark, data_dir, SUBSCRIPTION_TABLE)


def redistribute_print_to_digital_excl_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digital rows after all Print revenue is moved onto them (extract without organisations)."""
    return _moved(spark, data_dir, SUBSCRIPTION_EXCL_TABLE)


def print_subset_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Adjusted rows labelled exactly Print."""
    adj = subscription_base(spark, data_dir).adjusted
    return adj.where(F.col("product_category_end") == rd.PRINT).select("splus_id", "impressions", rd.ADJUSTED)


def filter_print_digital_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Adjusted rows labelled exactly Print or Digital."""
    adj = subscription_base(spark, data_dir).adjusted
    return adj.where(F.col("product_category_end").isin(rd.PRINT, rd.DIGITAL)).select(
        "splus_id", "product_category_end", "impressions", rd.ADJUSTED)


# ---------------------------------------------------------------- reference SQL

def _adj(table: str) -> str:
    return ADJUSTED_SUBSCRIPTIONS_CTE.format(table=table)


# Key values and Digital rows with Print moved onto them, appended to the adjusted-rows CTE.
_KV_MOVED = """,
kv AS (
  SELECT COUNT(*) FILTER (WHERE product_category_end = 'Digital') AS n_digital,
         COALESCE(SUM(adjusted_total_revenue) FILTER (WHERE product_category_end = 'Print'), 0) AS print_total,
         COALESCE(SUM(adjusted_total_revenue) FILTER (WHERE product_category_end = 'Digital'), 0) AS digital_total
  FROM adj),
moved AS (
  SELECT a.splus_id, a.impressions,
         CASE WHEN kv.digital_total = 0 THEN NULL
              ELSE CAST(round_even(a.adjusted_total_revenue::DOUBLE
                     + (a.adjusted_total_revenue::DOUBLE / kv.digital_total::DOUBLE) * kv.print_total::DOUBLE, 0)
                   AS BIGINT) END AS adjusted_total_revenue
  FROM adj a, kv WHERE a.product_category_end = 'Digital')
"""

# Type-7 thresholds of the values in CTE {vals} for probabilities {prob} (an expression of p).
_THRESHOLDS = """,
{name}_ord AS (SELECT v, ROW_NUMBER() OVER (ORDER BY v) AS rn FROM {vals}),
{name}_n AS (SELECT COUNT(*) AS n FROM {vals}),
{name}_req AS (
  SELECT g.k, g.p, 1 + (c.n - 1) * ({prob}) AS h
  FROM (SELECT k, k * CAST(0.01 AS DOUBLE) AS p FROM range(101) t(k)) g, {name}_n c),
{name} AS (
  SELECT r.k, r.p, CASE WHEN lo.v = hi.v THEN lo.v::DOUBLE
                        ELSE lo.v + (r.h - floor(r.h)) * (hi.v - lo.v) END AS th
  FROM {name}_req r
  JOIN {name}_ord lo ON lo.rn = CAST(floor(r.h) AS BIGINT)
  JOIN {name}_ord hi ON hi.rn = CAST(ceil(r.h) AS BIGINT))
"""

_TOP = "CAST(1 AS DOUBLE) - p"
_HALF = "CAST(1 AS DOUBLE) - p / 2"


def _thresholds(name: str, vals: str, prob: str) -> str:
    return _THRESHOLDS.format(name=name, vals=vals, prob=prob.replace("p", "g.p"))


def _all_vals() -> str:
    return ",\nallv AS (SELECT adjusted_total_revenue AS v FROM adj)\n"


SUBSCRIBERS_PER_PERCENTILE_SQL = _adj("subscriber_revenue") + _all_vals() + _thresholds("th", "allv", _TOP) + """
SELECT th.p AS percentile, (SELECT COUNT(*) FROM adj WHERE adjusted_total_revenue >= th.th) AS subscribers
FROM th"""


def _everyone_sql(table: str) -> str:
    return _adj(table) + _all_vals() + _thresholds("th", "allv", _TOP) + """
SELECT th.p AS percentile,
       (SELECT CAST(round_even(SUM(adjusted_total_revenue)::DOUBLE / COUNT(*), 0) AS BIGINT)
        FROM adj WHERE adjusted_total_revenue >= th.th) AS price
FROM th"""


def _matching_sql(table: str) -> str:
    return _adj(table) + _KV_MOVED + ",\nmv AS (SELECT adjusted_total_revenue AS v FROM moved)\n" + \
        _thresholds("th", "mv", _TOP) + """
SELECT th.p AS percentile,
       (SELECT CAST(round_even(SUM(v)::DOUBLE / COUNT(*), 0) AS BIGINT) FROM mv WHERE v >= th.th) AS price
FROM th"""


def _all_print_sql(table: str) -> str:
    return _adj(table) + _KV_MOVED + _all_vals() + _thresholds("th", "allv", _TOP) + """
SELECT th.p AS percentile,
       (SELECT CASE WHEN COUNT(*) = 0 THEN NULL ELSE
          CAST(round_even(SUM(adjusted_total_revenue)::DOUBLE / COUNT(*)
               + kv.print_total::DOUBLE / (CASE WHEN th.p <> 0 THEN kv.n_digital * th.p ELSE 1 END), 0) AS BIGINT) END
        FROM adj WHERE product_category_end = 'Digital' AND adjusted_total_revenue >= th.th) AS price
FROM th, kv"""


BREAKEVEN_EVERYONE_SUBS_SQL = _everyone_sql("subscriber_revenue")
BREAKEVEN_EVERYONE_EXCL_SQL = _everyone_sql("subscriber_revenue_excl_top100")
BREAKEVEN_MATCHING_PRINT_SUBS_SQL = _matching_sql("subscriber_revenue")
BREAKEVEN_MATCHING_PRINT_EXCL_SQL = _matching_sql("subscriber_revenue_excl_top100")
BREAKEVEN_ALL_PRINT_SUBS_SQL = _all_print_sql("subscriber_revenue")
BREAKEVEN_ALL_PRINT_EXCL_SQL = _all_print_sql("subscriber_revenue_excl_top100")

REVENUE_QUANTILES_SQL = _adj("subscriber_revenue") + _all_vals() + \
    _thresholds("th", "allv", "p") + """
SELECT CAST(k AS VARCHAR) || '%' AS label, p AS prob, th AS value FROM th"""

# Decimal rounding as in paygrid.functions.round_decimals, to 2 decimals.
_ROUND2 = """CASE WHEN x - floor(x * 100) / 100 < ceil(x * 100) / 100 - x THEN floor(x * 100) / 100
     WHEN ceil(x * 100) / 100 - x < x - floor(x * 100) / 100 THEN ceil(x * 100) / 100
     WHEN CAST(floor(x * 100) AS BIGINT) % 2 = 0 THEN floor(x * 100) / 100
     ELSE ceil(x * 100) / 100 END"""

SHARE_OF_REVENUE_SQL = _adj("subscriber_revenue") + """,
ord AS (SELECT adjusted_total_revenue AS v, ROW_NUMBER() OVER (ORDER BY adjusted_total_revenue) AS rn FROM adj),
c AS (SELECT COUNT(*) AS n, SUM(adjusted_total_revenue) AS total FROM adj),
req AS (SELECT q.percentile, 1 + (c.n - 1) * q.percentile AS h FROM
        (VALUES (CAST(0.99 AS DOUBLE)), (CAST(0.95 AS DOUBLE)), (CAST(0.5 AS DOUBLE))) q(percentile), c),
th AS (SELECT r.percentile, CASE WHEN lo.v = hi.v THEN lo.v::DOUBLE
                                 ELSE lo.v + (r.h - floor(r.h)) * (hi.v - lo.v) END AS th
       FROM req r JOIN ord lo ON lo.rn = CAST(floor(r.h) AS BIGINT) JOIN ord hi ON hi.rn = CAST(ceil(r.h) AS BIGINT)),
sh AS (SELECT th.percentile,
              (SELECT COALESCE(SUM(adjusted_total_revenue), 0) FROM adj WHERE adjusted_total_revenue >= th.th)::DOUBLE
              / NULLIF(c.total, 0)::DOUBLE AS x
       FROM th, c)
SELECT percentile, """ + _ROUND2 + """ AS share FROM sh"""


def _fraction_sql(prob: str, op: str) -> str:
    return _adj("subscriber_revenue") + f""",
ord AS (SELECT adjusted_total_revenue AS v, ROW_NUMBER() OVER (ORDER BY adjusted_total_revenue) AS rn FROM adj),
c AS (SELECT COUNT(*) AS n FROM adj),
req AS (SELECT 1 + (c.n - 1) * ({prob}) AS h FROM c),
th AS (SELECT CASE WHEN lo.v = hi.v THEN lo.v::DOUBLE ELSE lo.v + (r.h - floor(r.h)) * (hi.v - lo.v) END AS th
       FROM req r JOIN ord lo ON lo.rn = CAST(floor(r.h) AS BIGINT) JOIN ord hi ON hi.rn = CAST(ceil(r.h) AS BIGINT))
SELECT splus_id, product_category_end, adjusted_total_revenue FROM adj, th
WHERE adjusted_total_revenue {op} th.th"""


TOP_FRACTION_SQL = _fraction_sql("CAST(1 AS DOUBLE) - CAST(0.1 AS DOUBLE)", ">=")
BOTTOM_FRACTION_SQL = _fraction_sql("CAST(1 AS DOUBLE) - CAST(0.1 AS DOUBLE) / 2", "<")


def _kv_sql(table: str) -> str:
    return _adj(table) + _KV_MOVED + "SELECT n_digital, print_total, digital_total FROM kv"


KEY_VALUES_SUBS_SQL = _kv_sql("subscriber_revenue")
KEY_VALUES_EXCL_SQL = _kv_sql("subscriber_revenue_excl_top100")
REDISTRIBUTE_PRINT_TO_DIGITAL_SUBS_SQL = _adj("subscriber_revenue") + _KV_MOVED + \
    "SELECT splus_id, impressions, adjusted_total_revenue FROM moved"
REDISTRIBUTE_PRINT_TO_DIGITAL_EXCL_SQL = _adj("subscriber_revenue_excl_top100") + _KV_MOVED + \
    "SELECT splus_id, impressions, adjusted_total_revenue FROM moved"
PRINT_SUBSET_SQL = _adj("subscriber_revenue") + \
    "SELECT splus_id, impressions, adjusted_total_revenue FROM adj WHERE product_category_end = 'Print'"
FILTER_PRINT_DIGITAL_SQL = _adj("subscriber_revenue") + \
    """SELECT splus_id, product_category_end, impressions, adjusted_total_revenue FROM adj
WHERE product_category_end IN ('Print', 'Digital')"""

PRICE_OUTCOME_GRID_SQL = _adj("subscriber_revenue_excl_top100") + _all_vals() + _thresholds("th", "allv", _TOP) + """,
level AS (
  SELECT th.p, COUNT(*) AS adopters, CAST(SUM(adjusted_total_revenue) AS BIGINT) AS lost,
         CAST(round_even(SUM(adjusted_total_revenue)::DOUBLE / COUNT(*), 0) AS BIGINT) AS price
  FROM th JOIN adj ON adjusted_total_revenue >= th.th WHERE th.p > 0 GROUP BY th.p)
SELECT a.p AS planned_percentile, b.p AS actual_percentile, a.price, b.adopters, b.lost AS lost_revenue,
       a.price * b.adopters - b.lost AS net_revenue
FROM level a, level b"""

PRINT_DIGITAL_SIMILARITY_SQL = _adj("subscriber_revenue") + """,
per AS (
  SELECT adjusted_total_revenue AS revenue, COUNT(*) FILTER (WHERE product_category_end = 'Print') AS print_rows,
         COUNT(*) FILTER (WHERE product_category_end = 'Digital') AS digital_rows
  FROM adj WHERE product_category_end IN ('Print', 'Digital') GROUP BY 1),
shares AS (
  SELECT *, SUM(print_rows) OVER (ORDER BY revenue)::DOUBLE / NULLIF(SUM(print_rows) OVER (), 0)::DOUBLE AS print_share,
         SUM(digital_rows) OVER (ORDER BY revenue)::DOUBLE / NULLIF(SUM(digital_rows) OVER (), 0)::DOUBLE AS digital_share
  FROM per)
SELECT *, abs(print_share - digital_share) AS gap FROM shares"""
