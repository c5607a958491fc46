"""Splitting Both totals: every fallback branch, rounding, and conservation of the total."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from panelcraft.operators import allocate as alloc

SUMS = "state string, year int, sex string, count double"
WEIGHTS = "state string, year int, Male double, Female double"


def _allocate(spark, sums, weights, policy=alloc.STANDARD, fill=False):
    s = spark.createDataFrame(sums, SUMS)
    w = spark.createDataFrame(weights, WEIGHTS)
    fn = alloc.fill_gaps_only if fill else alloc.allocate_totals
    rows = fn(s, w, policy).collect()
    return {(r["state"], r["year"], r["sex"]): r["count"] for r in rows}


def test_split_by_weights(spark):
    out = _allocate(spark, [("A", 2000, "Both", 100.0)], [("A", 2000, 60.0, 40.0)])
    assert out == {("A", 2000, "Male"): 60.0, ("A", 2000, "Female"): 40.0}


def test_half_to_even_on_ties(spark):
    out = _allocate(
        spark, [("A", 2000, "Both", 5.0), ("A", 2001, "Both", 7.0)], [("A", 2000, 1.0, 1.0), ("A", 2001, 1.0, 1.0)]
    )
    assert out[("A", 2000, "Male")] == 2.0 and out[("A", 2000, "Female")] == 3.0
    assert out[("A", 2001, "Male")] == 4.0 and out[("A", 2001, "Female")] == 3.0


def test_fallback_without_weight_row(spark):
    for policy in (alloc.STANDARD, alloc.RESILIENT):
        out = _allocate(spark, [("A", 2000, "Both", 10000.0)], [("B", 2000, 1.0, 1.0)], policy)
        assert out == {("A", 2000, "Male"): 5122.0, ("A", 2000, "Female"): 4878.0}


def test_zero_weights_differ_between_policies(spark):
    sums, weights = [("A", 2000, "Both", 10000.0)], [("A", 2000, 0.0, 0.0)]
    assert _allocate(spark, sums, weights)[("A", 2000, "Male")] == 5122.0
    out = _allocate(spark, sums, weights, alloc.RESILIENT)
    assert out == {("A", 2000, "Male"): 5125.0, ("A", 2000, "Female"): 4875.0}


def test_one_missing_weight_uses_fallback(spark):
    for policy in (alloc.STANDARD, alloc.RESILIENT):
        out = _allocate(spark, [("A", 2000, "Both", 10000.0)], [("A", 2000, None, 5.0)], policy)
        assert out[("A", 2000, "Male")] == 5122.0


def test_parts_are_added_to_reported_counts(spark):
    sums = [("A", 2000, "Both", 100.0), ("A", 2000, "Male", 55.0), ("A", 2000, "Female", 45.0)]
    weights = [("A", 2000, 60.0, 40.0)]
    assert _allocate(spark, sums, weights) == {("A", 2000, "Male"): 115.0, ("A", 2000, "Female"): 85.0}
    gaps_only = _allocate(spark, sums, weights, fill=True)
    assert gaps_only == {("A", 2000, "Male"): 55.0, ("A", 2000, "Female"): 45.0}


def test_fill_gaps_only_splits_where_no_member_is_reported(spark):
    sums = [("A", 2000, "Both", 100.0), ("B", 2000, "Both", 10.0), ("B", 2000, "Female", 4.0)]
    weights = [("A", 2000, 60.0, 40.0), ("B", 2000, 1.0, 1.0)]
    out = _allocate(spark, sums, weights, fill=True)
    assert out == {("A", 2000, "Male"): 60.0, ("A", 2000, "Female"): 40.0, ("B", 2000, "Female"): 4.0}


def test_fractional_total_remainder(spark):
    sums, weights = [("A", 2000, "Both", 10.5)], [("A", 2000, 1.0, 1.0)]
    standard = _allocate(spark, sums, weights)
    assert standard[("A", 2000, "Male")] == 5.0 and standard[("A", 2000, "Female")] == 5.5
    resilient = _allocate(spark, sums, weights, alloc.RESILIENT)
    assert resilient[("A", 2000, "Male")] == 5.0 and resilient[("A", 2000, "Female")] == 5.0


def test_other_labels_are_dropped(spark):
    sums = [("A", 2000, "Unknown", 9.0), ("A", 2000, "Male", 1.0)]
    assert _allocate(spark, sums, []) == {("A", 2000, "Male"): 1.0}


def test_whole_totals_are_kept(spark):
    rng = random.Random(7)
    sums, weights = [], []
    for i in range(200):
        state, year = f"S{i % 13}", 2000 + i // 13
        for sex in ("Both", "Male", "Female"):
            if rng.random() < 0.7:
                sums.append((state, year, sex, float(rng.randint(0, 10_000))))
        if rng.random() < 0.8:
            weights.append((state, year, float(rng.randint(0, 500)), float(rng.randint(0, 500))))
    s = spark.createDataFrame(sums, SUMS)
    w = spark.createDataFrame(weights, WEIGHTS)
    for policy in (alloc.STANDARD, alloc.RESILIENT):
        out = alloc.allocate_totals(s, w, policy)
        before = s.groupBy("state", "year").agg(F.sum("count").alias("a"))
        after = out.groupBy("state", "year").agg(F.sum("count").alias("b"))
        broken = before.join(after, ["state", "year"], "full").filter(~F.col("a").eqNullSafe(F.col("b")))
        assert broken.count() == 0
