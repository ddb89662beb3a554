"""Joins to per-key tables on small built tables, broadcast and shuffled."""

from __future__ import annotations

import pytest

from paygrid.operators.joins import SALTS, join_spread


@pytest.mark.parametrize("threshold", ["10MB", "-1"], ids=["broadcast", "shuffled"])
def test_same_rows_as_a_plain_join(spark, threshold):
    big = spark.createDataFrame([("a", 1), ("a", 2), ("a", 2), ("b", 3), (None, 4), ("c", 5)], "seg string, v long")
    small = spark.createDataFrame([("a", 10), ("b", 20), ("d", 40), (None, 50)], "seg string, f long")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    try:
        for how in ("inner", "left", "left_semi", "left_anti"):
            got = join_spread(big, small, on="seg", how=how)
            plain = big.join(small, on="seg", how=how)
            assert got.columns == plain.columns
            assert sorted(map(tuple, got.collect()), key=repr) == sorted(map(tuple, plain.collect()), key=repr)
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_a_hot_key_is_spread_when_rows_shuffle(spark):
    big = spark.range(4000).selectExpr("'hot' AS seg", "id")
    small = spark.createDataFrame([("hot", 1)], "seg string, f long")
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false"}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        parts = join_spread(big, small, on="seg").selectExpr("spark_partition_id() AS part").groupBy("part").count().collect()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert sum(r["count"] for r in parts) == 4000
    assert len(parts) > 4 and max(r["count"] for r in parts) < 2000 and SALTS > len(parts)


def test_empty_small_table(spark):
    big = spark.createDataFrame([("a", 1)], "seg string, v long")
    empty = spark.createDataFrame([], "seg string, f long")
    assert join_spread(big, empty, on="seg").count() == 0
    assert join_spread(big, empty, on="seg", how="left").count() == 1
