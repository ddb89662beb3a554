import statistics

from pyspark.sql import functions as F

from paygrid.operators import pricing as pr
from paygrid.operators import redistribute as rd
from paygrid.operators import sampling
from paygrid.plans import jobs
from paygrid.plans import pricing as q
from paygrid.sources.tables import ROW_KEY, SUBSCRIPTION_EXCL_TABLE, SUBSCRIPTION_TABLE, SUBSCRIPTIONS, read_extract_table, read_keyed_table
from tests.brute import random_model

SEED = 7


def _rows(base, moved=False):
    df = base.adjusted
    if moved:
        kv = base.kv()
        df = df.where(F.col("product_category_end") == rd.DIGITAL).select(
            rd.moved_value(F.col(rd.ADJUSTED), F.lit(kv["digital_total"]), F.lit(kv["print_total"]))
            .alias(rd.ADJUSTED), ROW_KEY)
    got = df.select(rd.ADJUSTED, sampling.priority(SEED, F.col(ROW_KEY)).alias("u"), ROW_KEY).collect()
    return [(r[0], r[1], r[2]) for r in got]


def test_sample_exact_rest_equals_brute_force(spark, small_dir):
    base = q.subscription_base(spark, small_dir, keyed=True)
    expected = random_model(_rows(base))
    got = {round(r.percentile * 100): r for r in pr.sample_exact_rest(base, SEED).collect()}
    assert len(got) == 101
    for k, e in expected.items():
        r = got[k]
        assert (r.rest_rows, r.sample_size, r.sample_revenue) == (e["rest_rows"], e["sample_size"], e["sample_sum"]), k
    assert got[0].sample_size == 0 and got[0].sample_revenue == 0
    assert got[100].sample_size == got[100].rest_rows


def test_random_everyone_within_bounds(spark, small_dir):
    base = q.subscription_base(spark, small_dir, keyed=True)
    expected = random_model(_rows(base))
    for r in pr.breakeven_random_everyone(base, SEED).collect():
        e = expected[round(r.percentile * 100)]
        assert (r.top_mean, r.rest_rows, r.sample_size, r.price) == \
            (e["top_mean"], e["rest_rows"], e["sample_size"], e["price"])
        assert e["low"] <= r.price <= e["high"]


def test_random_matching_print_equals_brute_force(spark, small_dir):
    base = q.subscription_base(spark, small_dir, keyed=True)
    expected = random_model(_rows(base, moved=True))
    for r in pr.breakeven_random_matching_print(base, SEED).collect():
        e = expected[round(r.percentile * 100)]
        assert (r.top_mean, r.rest_rows, r.sample_size, r.price) == \
            (e["top_mean"], e["rest_rows"], e["sample_size"], e["price"])


def test_reproducible_for_a_seed(spark, small_dir):
    a = q.sample_exact_rest_query(spark, small_dir, seed=11).collect()
    b = q.sample_exact_rest_query(spark, small_dir, seed=11).collect()
    c = q.sample_exact_rest_query(spark, small_dir, seed=12).collect()
    def key(r):
        return r.percentile

    assert sorted(a, key=key) == sorted(b, key=key)
    assert sorted(a, key=key) != sorted(c, key=key)


def test_many_buckets_same_sample(spark, small_dir, monkeypatch):
    base = q.subscription_base(spark, small_dir, keyed=True)
    few = sorted(pr.sample_exact_rest(base, SEED).collect())
    # buckets are divided several times
    monkeypatch.setattr(sampling, "ROWS_PER_BUCKET", 16)
    monkeypatch.setattr(sampling, "BUCKET_BITS", 4)
    many = sorted(pr.sample_exact_rest(base, SEED).collect())
    assert few == many


def test_copies_are_sampled_separately(spark):
    # made-up accounts: forty copies of one row below the threshold, twenty distinct larger rows
    rows = [("a", "Digital", 1, 10, f"r{i}") for i in range(40)] + \
        [(f"b{i}", "Print", 1, 100 + i, f"s{i}") for i in range(20)]
    df = spark.createDataFrame(rows, "splus_id string, product_category_end string, impressions bigint, "
                                     f"total_revenue bigint, {ROW_KEY} string")
    base = pr.pricing_base(spark, df, SUBSCRIPTIONS)
    keyed = base.adjusted.select(rd.ADJUSTED, sampling.priority(SEED, F.col(ROW_KEY)).alias("u"), ROW_KEY).collect()
    expected = random_model([(r[0], r[1], r[2]) for r in keyed])
    got = {round(r.percentile * 100): r for r in pr.sample_exact_rest(base, SEED).collect()}
    for k, e in expected.items():
        assert (got[k].rest_rows, got[k].sample_size, got[k].sample_revenue) == \
            (e["rest_rows"], e["sample_size"], e["sample_sum"]), k
    assert got[50].rest_rows > 40 and 0 < got[50].sample_size < 40


def test_scenario_grid_and_long(spark, small_dir):
    wide = q.scenario_grid_query(spark, small_dir, seed=SEED).collect()
    assert len(wide) == 101
    by_p = {round(r.percentile * 100): r for r in wide}
    parts = {
        "m1_everyone_pays": q.breakeven_everyone_subs_query, "m1_digital_pays_corresponding_print": q.breakeven_matching_print_subs_query,
        "m1_digital_pays_all_print": q.breakeven_all_print_subs_query, "m2_everyone_pays": q.breakeven_everyone_excl_query,
        "m2_digital_pays_corresponding_print": q.breakeven_matching_print_excl_query, "m2_digital_pays_all_print": q.breakeven_all_print_excl_query,
        "m3_everyone_pays": lambda *at: q.breakeven_random_everyone_query(*at, seed=SEED),
        "m3_digital_pays_corresponding_print": lambda *at: q.breakeven_random_matching_print_query(*at, seed=SEED),
    }
    for name, query in parts.items():
        assert {k: r[name] for k, r in by_p.items()} == {round(r.percentile * 100): r.price for r in query(spark, small_dir).collect()}, name
    long = q.scenario_long_query(spark, small_dir, seed=SEED)
    assert long.columns == ["percentile", "variable", "variable_ord", "value"]
    rows = long.collect()
    assert len(rows) == 800
    one = [r for r in rows if abs(r.percentile - 0.37) < 1e-12]
    assert [r.variable_ord for r in sorted(one, key=lambda r: r.variable_ord)] == list(range(1, 9))
    assert {r.variable: r.value for r in one}["M3: Everyone pays"] == by_p[37].m3_everyone_pays


def test_sensitivity_equals_single_runs(spark, tiny_dir, tmp_path):
    full = read_keyed_table(spark, tiny_dir, SUBSCRIPTION_TABLE)
    excl = read_extract_table(spark, tiny_dir, SUBSCRIPTION_EXCL_TABLE)
    spread = jobs.scenario_sensitivity(spark, full, excl, str(tmp_path), seeds=(3, SEED)).collect()
    runs = [{(r.percentile, r.variable): r.value for r in q.scenario_long_query(spark, tiny_dir, seed=s).collect()} for s in (3, SEED)]
    assert len(spread) == 800
    for r in spread:
        prices = [run[r.percentile, r.variable] for run in runs]
        if prices[0] is None:
            assert (r.seeds, r.lowest, r.highest, r.mean_price, r.stddev_price) == (2, None, None, None, None)
        else:
            assert (r.seeds, r.lowest, r.highest, r.mean_price) == (2, min(prices), max(prices), sum(prices) / 2)
            assert abs(r.stddev_price - statistics.stdev(prices)) < 1e-9
    assert any(r.stddev_price for r in spread)
