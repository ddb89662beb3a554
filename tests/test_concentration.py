import pytest

from paygrid.operators import concentration as cc
from paygrid.operators import ranking
from paygrid.plans import concentration as q
from tests.oracle import assert_close_by_key, assert_same_rows

BAGS = [
    ("user_percentile_subs", q.user_percentile_subs_query, q.USER_PERCENTILE_SUBS_SQL),
    ("user_percentile_excl", q.user_percentile_excl_query, q.USER_PERCENTILE_EXCL_SQL),
    ("digital_percentile", q.digital_percentile_query, q.DIGITAL_PERCENTILE_SQL),
    ("id_segment_counts", q.id_segment_counts_query, q.ID_SEGMENT_COUNTS_SQL),
]

KEYED = [
    ("revs_to_imps_ratio", q.revs_to_imps_ratio_query, q.REVS_TO_IMPS_RATIO_SQL),
    ("revenue_curve_subs", q.revenue_curve_subs_query, q.REVENUE_CURVE_SUBS_SQL),
    ("revenue_curve_excl", q.revenue_curve_excl_query, q.REVENUE_CURVE_EXCL_SQL),
    ("id_segments", q.id_segments_query, q.ID_SEGMENTS_SQL),
]


@pytest.mark.parametrize("name,fn,sql", BAGS, ids=[c[0] for c in BAGS])
def test_bags_match_sql(spark, small_dir, name, fn, sql):
    assert_same_rows(fn(spark, small_dir), small_dir, sql)


@pytest.mark.parametrize("name,fn,sql", KEYED, ids=[c[0] for c in KEYED])
def test_keyed_match_sql(spark, small_dir, name, fn, sql):
    assert_close_by_key(fn(spark, small_dir), small_dir, sql, ["splus_id"])


def test_many_key_ranges_equal_one_window(spark, small_dir, monkeypatch):
    """Splitting the order into many ranges gives the same ranks as a single range."""
    one = q.user_percentile_subs_query(spark, small_dir)
    monkeypatch.setattr(ranking, "ROWS_PER_RANGE", 500)
    many = q.user_percentile_subs_query(spark, small_dir)
    assert one.exceptAll(many).count() == 0 and many.exceptAll(one).count() == 0


def test_curve_laws(spark, small_dir, monkeypatch):
    monkeypatch.setattr(ranking, "ROWS_PER_RANGE", 700)
    rows = q.revs_to_imps_ratio_query(spark, small_dir).collect()
    rows.sort(key=lambda r: r.acc_share_rev)
    assert abs(rows[-1].acc_share_rev - 1.0) < 1e-12 and abs(rows[-1].acc_share_imps - 1.0) < 1e-12
    imps = sorted(r.acc_share_imps for r in rows)
    assert imps == sorted(imps)


def test_ties_and_zero_impressions(spark):
    # made-up accounts: zero impressions with and without revenue, equal ratios
    rows = [("u1", "Digital", 100, 50), ("u2", "Print", 50, 38), ("u3", "Digital", 10, 25),
            ("u6", "Combo", 0, 1), ("u8", "Free", 0, 0), ("u0", "Free", 100, 50)]
    df = spark.createDataFrame(rows, "splus_id string, product_category_end string, impressions bigint, "
                                     "adjusted_total_revenue bigint")
    from paygrid.sources.tables import SUBSCRIPTIONS
    out = {r.splus_id: r for r in cc.revs_to_imps_ratio(df, SUBSCRIPTIONS).collect()}
    assert out["u6"].rev_to_imps_ratio == float("inf")
    assert out["u8"].rev_to_imps_ratio is None
    assert out["u8"].acc_share_rev == 1.0
    assert out["u6"].acc_share_imps == 0.0
    # u0 and u1 have the same totals, hence the same ratio; the id breaks the tie
    assert out["u0"].rev_to_imps_ratio == out["u1"].rev_to_imps_ratio
    assert out["u0"].acc_share_rev < out["u1"].acc_share_rev
