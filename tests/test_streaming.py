"""Streams equal their batch queries, survive reruns, and revise results as rows arrive."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from paygrid.operators import redistribute as rd
from paygrid.operators import segments as sg
from paygrid.plans import extracts, redistribution, segments
from paygrid.sources.tables import ACTIVITY
from paygrid.streaming import extracts as sx
from paygrid.streaming import rollups


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_activity_rollup_stream_equals_batch_and_reruns(spark, small_dir):
    batch = segments.activity_rollup_query(spark, small_dir)
    assert _same(rollups.activity_rollup_stream_query(spark, small_dir), batch)
    assert _same(rollups.activity_rollup_stream_query(spark, small_dir), batch)


def test_untracked_revenue_stream(spark, small_dir):
    got = rollups.untracked_revenue_stream_query(spark, small_dir)
    assert _same(got, redistribution.untracked_revenue_query(spark, small_dir))
    assert _same(rollups.untracked_revenue_stream_query(spark, small_dir), got)


def test_extract_streams_equal_batch_loads(spark, small_dir):
    assert _same(sx.stream_subscription_extracts_query(spark, small_dir),
                 extracts.load_subscription_extracts_query(spark, small_dir))
    assert _same(sx.stream_activity_extracts_query(spark, small_dir),
                 extracts.load_activity_extracts_query(spark, small_dir))


def test_quarantine_stream_equals_batch_and_reruns(spark, small_dir):
    batch = extracts.extract_quarantine_query(spark, small_dir)
    assert _same(sx.stream_extract_quarantine_query(spark, small_dir), batch)
    assert _same(sx.stream_extract_quarantine_query(spark, small_dir), batch)


def test_audit_stream_equals_batch_and_reruns(spark, small_dir):
    batch = redistribution.redistribution_audit_query(spark, small_dir)
    assert _same(rollups.redistribution_audit_stream_query(spark, small_dir), batch)
    assert _same(rollups.redistribution_audit_stream_query(spark, small_dir), batch)


def test_audit_is_revised_as_rows_arrive(spark):
    # made-up cookies: the untracked revenue arrives after the rows that share it
    schema = "rc_cookie string, activity string, total_revenue long"
    folder = tempfile.mkdtemp(prefix="arrivals-")
    seen = []
    for i, rows in enumerate(([("a", "high", 10), ("a", "high", 10), (None, None, None)], [(None, "low", 4), ("b", None, 3)])):
        frame = spark.createDataFrame(rows, schema)
        frame.coalesce(1).write.parquet(f"{folder}/in/{i}")
        inputs = [("cookies", f"{folder}/in/*", frame.schema, ACTIVITY)]
        seen.append(tuple(rollups.stream_redistribution_audit(spark, inputs, f"{folder}/out").first()))
    assert seen == [("cookies", 3, 2, 1, 20, 0, 0, 20), ("cookies", 5, 2, 3, 20, 4, 3, 24)]


def test_rollup_revised_as_rows_arrive(spark, small_dir):
    rows = spark.read.parquet(f"{small_dir}/cookie_activity.parquet")
    src = tempfile.mkdtemp(prefix="arrivals-")
    part_a = rows.where(F.xxhash64("rc_cookie", "total_revenue") % 3 == 0)
    part_b = rows.exceptAll(part_a)
    table, ckpt = os.path.join(src, "out"), os.path.join(src, "ckpt")
    part_b.repartition(3).write.parquet(os.path.join(src, "in", "b"))
    source = os.path.join(src, "in", "*")
    first = rollups.stream_activity_rollup(spark, source, rows.schema, table, ckpt)
    expected_b = sg.rollup(rd.adjusted_rows(part_b, ACTIVITY), ["rc_cookie", "activity"])
    assert _same(first, expected_b)
    part_a.repartition(2).write.parquet(os.path.join(src, "in", "a"))
    second = rollups.stream_activity_rollup(spark, source, rows.schema, table, ckpt)
    assert _same(second, segments.activity_rollup_query(spark, small_dir))
