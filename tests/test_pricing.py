import pytest

from paygrid.plans import pricing as q
from tests.oracle import assert_same_rows, duck_rows

CASES = [
    ("subscribers_per_percentile", q.subscribers_per_percentile_query, q.SUBSCRIBERS_PER_PERCENTILE_SQL),
    ("breakeven_everyone_subs", q.breakeven_everyone_subs_query, q.BREAKEVEN_EVERYONE_SUBS_SQL),
    ("breakeven_everyone_excl", q.breakeven_everyone_excl_query, q.BREAKEVEN_EVERYONE_EXCL_SQL),
    ("breakeven_matching_print_subs", q.breakeven_matching_print_subs_query, q.BREAKEVEN_MATCHING_PRINT_SUBS_SQL),
    ("breakeven_matching_print_excl", q.breakeven_matching_print_excl_query, q.BREAKEVEN_MATCHING_PRINT_EXCL_SQL),
    ("breakeven_all_print_subs", q.breakeven_all_print_subs_query, q.BREAKEVEN_ALL_PRINT_SUBS_SQL),
    ("breakeven_all_print_excl", q.breakeven_all_print_excl_query, q.BREAKEVEN_ALL_PRINT_EXCL_SQL),
    ("revenue_quantiles", q.revenue_quantiles_query, q.REVENUE_QUANTILES_SQL),
    ("share_of_revenue", q.share_of_revenue_query, q.SHARE_OF_REVENUE_SQL),
    ("top_fraction", q.top_fraction_query, q.TOP_FRACTION_SQL),
    ("bottom_fraction", q.bottom_fraction_query, q.BOTTOM_FRACTION_SQL),
    ("key_values_subs", q.key_values_subs_query, q.KEY_VALUES_SUBS_SQL),
    ("key_values_excl", q.key_values_excl_query, q.KEY_VALUES_EXCL_SQL),
    ("redistribute_print_to_digital_subs", q.redistribute_print_to_digital_subs_query,
     q.REDISTRIBUTE_PRINT_TO_DIGITAL_SUBS_SQL),
    ("redistribute_print_to_digital_excl", q.redistribute_print_to_digital_excl_query,
     q.REDISTRIBUTE_PRINT_TO_DIGITAL_EXCL_SQL),
    ("print_subset", q.print_subset_query, q.PRINT_SUBSET_SQL),
    ("filter_print_digital", q.filter_print_digital_query, q.FILTER_PRINT_DIGITAL_SQL),
    ("price_outcome_grid", q.price_outcome_grid_query, q.PRICE_OUTCOME_GRID_SQL),
    ("print_digital_similarity", q.print_digital_similarity_query, q.PRINT_DIGITAL_SIMILARITY_SQL),
]


@pytest.mark.parametrize("name,fn,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, small_dir, name, fn, sql):
    assert_same_rows(fn(spark, small_dir), small_dir, sql)


def test_approx_quantiles_within_rank_bounds(spark, small_dir):
    exact = {r.label: r for r in q.revenue_quantiles_query(spark, small_dir).collect()}
    approx = sorted(q.revenue_quantiles_approx_query(spark, small_dir).collect(), key=lambda r: r.prob)
    _, vals = duck_rows(small_dir, q.REVENUE_QUANTILES_SQL.split("SELECT CAST(k")[0]
                        + "SELECT v FROM allv ORDER BY v")
    xs = [v[0] for v in vals]
    n = len(xs)
    import math
    prev = None
    for r in approx:
        a = max(1, math.floor((r.prob - 0.01) * n))
        b = min(n, math.ceil((r.prob + 0.01) * n) + 1)
        assert xs[a - 1] <= r.value <= xs[b - 1], r
        assert prev is None or r.value >= prev
        prev = r.value
    assert set(exact) == {r.label for r in approx}
