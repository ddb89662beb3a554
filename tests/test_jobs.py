"""Whole jobs: results equal the queries, reruns replace outputs, deliveries load once."""

from __future__ import annotations

import datetime
import os
import tempfile

from pyspark.sql import functions as F

from paygrid.plans.pricing import key_values_subs_query
from paygrid.operators import pricing as pr
from paygrid.operators import profiles as pf
from paygrid.plans import concentration, extracts, jobs, segments
from paygrid.plans.storage import checkpoint_root, output_dir
from paygrid.sources import extract_lines as el
from paygrid.sources.tables import SUBSCRIPTIONS

SUBSCRIPTION_SCHEMA = "splus_id string, product_category_end string, impressions long, total_revenue long"


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_segment_subscribers_job(spark, small_dir):
    got = jobs.segment_subscribers_job(spark, small_dir)
    got = jobs.segment_subscribers_job(spark, small_dir)
    assert _same(got, concentration.id_segments_query(spark, small_dir))
    counts = spark.read.parquet(output_dir(spark, "segment_subscribers", small_dir) + "/id_segment_counts")
    assert _same(counts, concentration.id_segment_counts_query(spark, small_dir))


def test_segment_statistics_job(spark, small_dir):
    box = jobs.segment_statistics_job(spark, small_dir)
    cat = box.where(F.col("segmentation") == "category").drop("segmentation", "y_upper_full")
    assert _same(cat, segments.box_stats_category_query(spark, small_dir))
    act = box.where(F.col("segmentation") == "activity").drop("segmentation", "y_upper_full")
    assert _same(act, segments.box_stats_activity_query(spark, small_dir))
    limits = {r.plot: r.y_upper for r in segments.box_axis_limits_query(spark, small_dir).collect()}
    for r in box.select("segmentation", "y_upper_full").distinct().collect():
        assert r.y_upper_full == limits[f"{r.segmentation}_full"]


def test_segment_statistics_scan_each_extract_three_times(spark):
    # made-up extracts with missing values, repeated rows and a label that is not plotted
    subs = [("SP1", "Print", 1, 10), ("SP1", "Print", 1, 10), ("SP2", "Print", 2, 900), ("SP3", "Digital", 3, 7),
            ("SP4", "print", 4, 5000), (None, "Untracked", 5, 40), ("SP5", None, 6, 3), ("SP6", "Digital", 7, None)]
    subs += [(f"SP{i}", "Print", 1, i) for i in range(10, 30)]
    cookies = [("C1", "low", 5), ("C1", "low", 5), ("C1", "high", 8), (None, None, 9), ("C2", None, 1), ("C3", "low", None), ("C4", "low", 800)]
    cookies += [(f"C{i}", "low", i) for i in range(10, 30)]
    folder = tempfile.mkdtemp(prefix="statistics-")
    spark.createDataFrame(subs, SUBSCRIPTION_SCHEMA).write.parquet(f"{folder}/subscriber_revenue.parquet")
    spark.createDataFrame(cookies, "rc_cookie string, activity string, total_revenue long").write.parquet(f"{folder}/cookie_activity.parquet")

    read, counted = [], []
    for name in ("subscriber_revenue", "cookie_activity"):
        table, rows = spark.read.parquet(f"{folder}/{name}.parquet"), spark.sparkContext.accumulator(0)

        def count(batches, rows=rows):
            for batch in batches:
                rows.add(batch.num_rows)
                yield batch

        counted.append(table.mapInArrow(count, table.schema))
        read.append(rows)
    box = jobs.segment_statistics(spark, *counted, f"{folder}/out")
    assert [rows.value for rows in read] == [3 * len(subs), 3 * len(cookies)]

    for segmentation in ("category", "activity"):
        stats = box.where(F.col("segmentation") == segmentation).drop("segmentation", "y_upper_full")
        assert _same(stats, getattr(segments, f"box_stats_{segmentation}_query")(spark, folder))
    for name in ("box_outliers_category", "box_outliers_activity", "aggregate_values_category", "aggregate_values_activity", "box_axis_limits"):
        written = spark.read.parquet(f"{folder}/out/{name}")
        assert written.count() > 0 and _same(written, getattr(segments, f"{name}_query")(spark, folder))


def test_breakeven_scenario_job_replaces_tables(spark, small_dir):
    wide = jobs.breakeven_scenario_job(spark, small_dir, seed=5)
    first = sorted(wide.collect())
    wide = jobs.breakeven_scenario_job(spark, small_dir, seed=5)
    assert sorted(wide.collect()) == first and len(first) == 101
    out = output_dir(spark, "breakeven_scenarios", small_dir)
    assert spark.read.parquet(out + "/scenario_long").count() == 800
    run = spark.read.parquet(out + "/run").collect()
    assert len(run) == 1 and run[0].seed == 5


def test_from_files_equals_grid_over_loaded_rows(spark, small_dir):
    wide = {round(r.percentile * 100): r for r in jobs.breakeven_scenarios_from_files(spark, small_dir, seed=3).collect()}
    loaded = extracts.load_subscription_extracts_query(spark, small_dir).select(*SUBSCRIPTIONS.columns)
    base = pr.pricing_base(spark, loaded, SUBSCRIPTIONS)
    excl = pr.pricing_base(spark, pf.without_top_accounts(loaded, SUBSCRIPTIONS), SUBSCRIPTIONS)
    m1 = {round(r.percentile * 100): r.price for r in pr.breakeven_everyone(base).collect()}
    m2 = {round(r.percentile * 100): r.price for r in pr.breakeven_all_print(excl).collect()}
    subs = {round(r.percentile * 100): r.subscribers for r in pr.subscribers_per_percentile(base).collect()}
    for k in range(101):
        assert wide[k].m1_everyone_pays == m1[k]
        assert wide[k].m2_digital_pays_all_print == m2[k]
        assert wide[k].subscribers == subs[k]


def test_loader_loads_each_delivery_once_and_redelivery_replaces(spark):
    # made-up extract files: one file delivered twice, the second time with other content
    t1 = datetime.datetime(2026, 1, 5, 8, 0)
    t2 = datetime.datetime(2026, 1, 9, 8, 0)
    header = el.SUBSCRIPTION_FILES.header
    first = [("subs_extract_aaaaaaaaaa.csv", 1, header, t1), ("subs_extract_aaaaaaaaaa.csv", 2, "SP1,Print,3,4", t1),
             ("subs_extract_bbbbbbbbbb.csv", 1, header, t1), ("subs_extract_bbbbbbbbbb.csv", 2, "SP2,Digital,5,x", t1),
             ("subs_extract_bbbbbbbbbb.csv", 3, "SP3,Digital,5,6", t1)]
    schema = "file_name string, line_no bigint, line string, delivered_at timestamp"
    table = tempfile.mkdtemp(prefix="loader-")
    out = os.path.join(table, "t")
    rows = jobs.load_deliveries(spark, spark.createDataFrame(first, schema), el.SUBSCRIPTION_FILES, out)
    assert sorted(r.splus_id for r in rows.collect()) == ["SP1", "SP3"]
    rows = jobs.load_deliveries(spark, spark.createDataFrame(first, schema), el.SUBSCRIPTION_FILES, out)
    assert rows.count() == 2
    assert spark.read.parquet(out + "/deliveries").count() == 2
    second = first + [("subs_extract_aaaaaaaaaa.csv", 1, header, t2),
                      ("subs_extract_aaaaaaaaaa.csv", 2, "SP9,Print,1,1", t2),
                      ("subs_extract_aaaaaaaaaa.csv", 3, "SP8,Print,1,2", t2)]
    rows = jobs.load_deliveries(spark, spark.createDataFrame(second, schema), el.SUBSCRIPTION_FILES, out)
    assert sorted(r.splus_id for r in rows.collect()) == ["SP3", "SP8", "SP9"]
    quarantined = spark.read.parquet(out + "/quarantine").collect()
    assert [(r.line_no, r.reason) for r in quarantined] == [(2, "bad_number")]


def test_loader_drops_rows_and_bad_lines_that_a_redelivery_replaced(spark):
    # made-up extract file: only bad lines at first, then good ones, then only bad ones again
    times = [datetime.datetime(2026, 1, day, 8, 0) for day in (5, 6, 7)]
    bodies = ["SP1,Print,x,1", "SP1,Print,2,1", "SP1,Print,2"]
    out = os.path.join(tempfile.mkdtemp(prefix="loader-"), "t")
    lines, seen = [], []
    for at, body in zip(times, bodies):
        lines += [("subs_extract_cccccccccc.csv", 1, el.SUBSCRIPTION_FILES.header, at), ("subs_extract_cccccccccc.csv", 2, body, at)]
        frame = spark.createDataFrame(lines, "file_name string, line_no bigint, line string, delivered_at timestamp")
        rows = jobs.load_deliveries(spark, frame, el.SUBSCRIPTION_FILES, out)
        seen.append((rows.count(), [r.reason for r in jobs.quarantined_lines(spark, out).collect()]))
    assert seen == [(0, ["bad_number"]), (1, []), (0, ["field_count"])]


def test_a_redelivery_without_valid_rows_clears_the_stored_ones(spark):
    # made-up extract file: a good line and a bad one at first, then neither, then a good line again
    header, out = el.SUBSCRIPTION_FILES.header, os.path.join(tempfile.mkdtemp(prefix="loader-"), "t")
    stored = []
    for day, bodies in ((5, ["SP1,Print,2,1", "SP1,Print,x,1"]), (6, []), (7, ["SP2,Print,2,1"])):
        lines = [("subs_extract_ffffffffff.csv", n, line, datetime.datetime(2026, 1, day)) for n, line in enumerate([header, *bodies], 1)]
        frame = spark.createDataFrame(lines, "file_name string, line_no bigint, line string, delivered_at timestamp")
        current = jobs.load_deliveries(spark, frame, el.SUBSCRIPTION_FILES, out)
        tables = [spark.read.parquet(f"{out}/{name}").where("line_no is not null").count() for name in ("rows", "quarantine")]
        stored.append((current.count(), *tables))
    assert stored == [(1, 1, 1), (0, 0, 0), (1, 1, 0)]


def test_loading_an_empty_table_gives_empty_tables(spark):
    folder = tempfile.mkdtemp(prefix="empty-")
    schema = "file_name string, line_no bigint, line string, delivered_at timestamp"
    spark.createDataFrame([], schema).write.parquet(f"{folder}/extract_files.parquet")
    for _ in range(2):
        assert jobs.load_extract_files_job(spark, folder).count() == 0
        assert jobs.load_activity_extracts_job(spark, folder).count() == 0


def test_jobs_leave_no_intermediate_table(spark, tiny_dir):
    kept = os.path.join(checkpoint_root(spark), "paygrid-kept")
    before = set(os.listdir(kept)) if os.path.exists(kept) else set()
    assert jobs.segment_subscribers_job(spark, tiny_dir).count() > 0
    assert jobs.segment_statistics_job(spark, tiny_dir).count() > 0
    assert jobs.load_extract_files_job(spark, tiny_dir).count() > 0
    assert set(os.listdir(kept)) <= before


def test_loading_in_any_order_of_runs_gives_the_same_summary(spark):
    # made-up extract files: one delivered twice, one with bad lines only, one of another name
    early, late = (datetime.datetime(2026, 1, day, 8, 0) for day in (5, 9))
    old = [("subs_extract_dddddddddd.csv", 1, "SP1,Print,1,7", early)]
    new = [("subs_extract_dddddddddd.csv", 1, ",Print,1,4", late), ("subs_extract_dddddddddd.csv", 2, "SP2,Print,1,5", late),
           ("subs_extract_dddddddddd.csv", 3, "SP2,Print,1,5", late), ("subs_extract_dddddddddd.csv", 4, "SP2,Print", late),
           ("subs_extract_eeeeeeeeee.csv", 1, "SP2,Print", late), ("notes.csv", 1, "SP3,Print,1,1", late)]
    expected = [("subs_extract_dddddddddd.csv", "subs", late, 2, 3, 1, 14, 4), ("subs_extract_eeeeeeeeee.csv", "subs", late, 1, 0, 1, 0, 0)]
    for runs in ([old + new], [old, new], [new, old], [new, old, old + new]):
        out = os.path.join(tempfile.mkdtemp(prefix="loader-"), "t")
        for lines in runs:
            frame = spark.createDataFrame(lines, "file_name string, line_no bigint, line string, delivered_at timestamp")
            jobs.load_deliveries(spark, frame, el.SUBSCRIPTION_FILES, out)
        assert sorted(tuple(r) for r in jobs.file_summary(spark, el.SUBSCRIPTION_FILES, out).collect()) == expected


def test_load_extract_files_job_agrees_with_the_loads(spark, small_dir):
    for _ in range(2):
        got = jobs.load_extract_files_job(spark, small_dir)
        per_file = {r.file_name: (r.delivered_at, r.loaded_rows, r.rejected_rows) for r in got.collect()}
        summary = extracts.extract_delivery_summary_query(spark, small_dir).where("not superseded").collect()
        assert per_file == {r.file_name: (r.delivered_at, r.loaded_lines, r.rejected_lines) for r in summary}


def test_results_follow_a_replaced_table(spark):
    # made-up extract: the same totals with the labels swapped
    folder = tempfile.mkdtemp(prefix="replaced-")
    found = []
    for labels in (("Print", "Digital"), ("Digital", "Print")):
        frame = spark.createDataFrame([("SP1", labels[0], 5, 10), ("SP2", labels[1], 5, 30)], SUBSCRIPTION_SCHEMA)
        frame.coalesce(1).write.mode("overwrite").parquet(f"{folder}/subscriber_revenue.parquet")
        spark.catalog.refreshByPath(folder)
        found.append(key_values_subs_query(spark, folder).collect())
    assert found[0] != found[1]
    assert spark.sparkContext._jsc.getPersistentRDDs().size() == 0
