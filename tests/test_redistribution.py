from paygrid.plans import redistribution as q
from tests.oracle import assert_same_rows


def test_untracked_revenue(spark, small_dir):
    assert_same_rows(q.untracked_revenue_query(spark, small_dir), small_dir, q.UNTRACKED_REVENUE_SQL)


def test_clean_subscriptions(spark, small_dir):
    assert_same_rows(q.clean_subscriptions_query(spark, small_dir), small_dir, q.CLEAN_SUBSCRIPTIONS_SQL)


def test_distribute_subs(spark, small_dir):
    assert_same_rows(q.distribute_null_revenue_subs_query(spark, small_dir), small_dir,
                     q.DISTRIBUTE_NULL_REVENUE_SUBS_SQL)


def test_distribute_excl(spark, small_dir):
    assert_same_rows(q.distribute_null_revenue_excl_query(spark, small_dir), small_dir,
                     q.DISTRIBUTE_NULL_REVENUE_EXCL_SQL)


def test_distribute_activity(spark, small_dir):
    assert_same_rows(q.distribute_null_revenue_activity_query(spark, small_dir), small_dir,
                     q.DISTRIBUTE_NULL_REVENUE_ACTIVITY_SQL)


def test_audit(spark, small_dir):
    assert_same_rows(q.redistribution_audit_query(spark, small_dir), small_dir, q.REDISTRIBUTION_AUDIT_SQL)


def test_balance_law(spark, small_dir):
    for r in q.redistribution_audit_query(spark, small_dir).collect():
        assert abs(r.adjusted_revenue - r.tracked_revenue - r.untracked_revenue) <= 0.5 * r.clean_rows
