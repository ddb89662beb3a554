"""Intermediate tables end with their block; its result does not."""

from __future__ import annotations

import os

import pytest

from paygrid.plans.storage import checkpoint_root, keep, temporary_tables


def test_only_the_result_outlives_a_block(spark):
    kept = os.path.join(checkpoint_root(spark), "paygrid-kept")

    def tables():
        return set(os.listdir(kept)) if os.path.exists(kept) else set()

    before = tables()
    with temporary_tables(spark):
        with temporary_tables(spark):
            result = keep(keep(spark.range(5)).where("id > 1"), result=True)
        assert len(tables() - before) == 1 and result.count() == 3
    assert tables() == before
    with temporary_tables(spark):
        result = keep(keep(spark.range(5)), result=True)
    assert len(tables() - before) == 1 and result.count() == 5


def test_an_error_ends_the_tables_too(spark):
    kept = os.path.join(checkpoint_root(spark), "paygrid-kept")
    keep(spark.range(1))
    before = set(os.listdir(kept))
    with pytest.raises(ValueError, match="stop"), temporary_tables(spark):
        keep(spark.range(1))
        raise ValueError("stop")
    assert set(os.listdir(kept)) == before
