from collections import Counter

import pytest

from paygrid.operators import profiles as pf
from paygrid.plans import profiles as q
from paygrid.sources.tables import SUBSCRIPTIONS
from tests.oracle import assert_same_rows

CASES = [
    ("category_label_profile", q.category_label_profile_query, q.CATEGORY_LABEL_PROFILE_SQL),
    ("activity_label_profile", q.activity_label_profile_query, q.ACTIVITY_LABEL_PROFILE_SQL),
    ("duplicate_subscription_rows", q.duplicate_subscription_rows_query, q.DUPLICATE_SUBSCRIPTION_ROWS_SQL),
    ("derive_excl_top100", q.derive_excl_top100_query, q.DERIVE_EXCL_TOP100_SQL),
    ("compare_subscription_extracts", q.compare_subscription_extracts_query, q.COMPARE_SUBSCRIPTION_EXTRACTS_SQL),
]


@pytest.mark.parametrize("name,fn,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, small_dir, name, fn, sql):
    assert_same_rows(fn(spark, small_dir), small_dir, sql)


def test_derived_extract_equals_delivered_one(spark, small_dir):
    """The delivered extract without organisations holds the same rows as the derived one."""
    derived = q.derive_excl_top100_query(spark, small_dir)
    delivered = spark.read.parquet(f"{small_dir}/subscriber_revenue_excl_top100.parquet")
    assert derived.exceptAll(delivered).count() == 0
    assert delivered.exceptAll(derived).count() == 0


def test_top_removal_splits_a_group_of_copies(spark):
    # made-up accounts: the cut at 3 falls inside a group of four copies
    rows = [("a", "Print", 1, 50)] * 4 + [("b", "Digital", 2, 90), ("c", "Digital", 3, 10), (None, "Untracked", 5, 7)]
    df = spark.createDataFrame(rows, "splus_id string, product_category_end string, impressions bigint, total_revenue bigint")
    out = Counter(tuple(r) for r in pf.without_top_accounts(df, SUBSCRIPTIONS, top=3).collect())
    assert out == Counter([("a", "Print", 1, 50)] * 2 + [("c", "Digital", 3, 10), (None, "Untracked", 5, 7)])


def test_differing_rows_are_found_before_rows_are_shuffled(spark):
    # made-up rows: copies, missing values in different columns, and numbers or texts in swapped places
    same = [(f"s{i}", "Print", i, 2 * i) for i in range(500)] + [("a", "Print", 1, 1)] * 3 + [(None, None, None, None)] * 2
    full = same + [("a", None, 5, None), (None, "b", 1, 2), ("c", "Digital", 3, 4), ("d", "d", 0, 0), ("d", "d", 0, 0), (None, None, None, None)]
    reduced = same + [("a", None, None, 5), ("b", None, 1, 2), ("c", "Digital", 4, 3), ("e", "e", 0, 0), ("e", "e", 0, 0), ("a", "Print", 1, 1)]
    schema = "splus_id string, product_category_end string, impressions bigint, total_revenue bigint"
    tables = [spark.createDataFrame(rows, schema) for rows in (full, reduced)]
    found = pf.differing_rows(*tables, list(SUBSCRIPTIONS.columns))
    a, b = Counter(full), Counter(reduced)
    assert Counter(map(tuple, found.collect())) == Counter((*row, a[row], b[row]) for row in a | b if a[row] != b[row])
    assert pf.differing_rows(tables[0], tables[0], list(SUBSCRIPTIONS.columns)).count() == 0
    assert pf.differing_rows(tables[0], tables[0].limit(0), list(SUBSCRIPTIONS.columns)).count() == len(a)
    # rows of equal groups are dropped by a broadcast join below the shuffle on the columns
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert 0 < plan.index("hashpartitioning(splus_id") < plan.index("BroadcastHashJoin")
