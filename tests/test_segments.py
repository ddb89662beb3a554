import pytest

from paygrid.plans import segments as q
from tests.oracle import assert_same_rows

CASES = [
    ("activity_rollup", q.activity_rollup_query, q.ACTIVITY_ROLLUP_SQL),
    ("aggregate_values_category", q.aggregate_values_category_query, q.AGGREGATE_VALUES_CATEGORY_SQL),
    ("aggregate_values_activity", q.aggregate_values_activity_query, q.AGGREGATE_VALUES_ACTIVITY_SQL),
    ("box_stats_category", q.box_stats_category_query, q.BOX_STATS_CATEGORY_SQL),
    ("box_stats_activity", q.box_stats_activity_query, q.BOX_STATS_ACTIVITY_SQL),
    ("box_outliers_category", q.box_outliers_category_query, q.BOX_OUTLIERS_CATEGORY_SQL),
    ("box_outliers_activity", q.box_outliers_activity_query, q.BOX_OUTLIERS_ACTIVITY_SQL),
    ("box_axis_limits", q.box_axis_limits_query, q.BOX_AXIS_LIMITS_SQL),
]


@pytest.mark.parametrize("name,fn,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, small_dir, name, fn, sql):
    assert_same_rows(fn(spark, small_dir), small_dir, sql)
