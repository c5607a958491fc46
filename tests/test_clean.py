"""Moving rows by place, and cleaning each different label once; rows are made up for the test."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from panelcraft.functions import normalize_region, year_lenient
from panelcraft.operators import clean, quality
from panelcraft.plans import revisions

RELEASE = "state string, district string, date string, sex string, age string, ethnicity string, released_at timestamp, population double, note string"


@pytest.mark.parametrize("most", [1, 100])
def test_labels_cleaned_once_equal_labels_cleaned_per_row(spark, monkeypatch, most):
    monkeypatch.setattr(clean, "MOST_TEXTS", most)
    rows = spark.createDataFrame([(" KEDAH", "2001"), (None, None), ("kedah", "x"), ("", "2002-01-01"), (" KEDAH", "2001")], "state string, date string")
    found = clean.clean_once(clean.clean_once(rows, "date", year_lenient("date"), "year"), "state", normalize_region("state"))
    wanted = rows.select(normalize_region("state").alias("state"), "date", year_lenient("date").alias("year"))
    assert found.columns == ["state", "date", "year"] and sorted(map(str, found.collect())) == sorted(map(str, wanted.collect()))


@pytest.mark.parametrize("grouped", [quality.conflicting_cells, lambda df: quality.duplicate_rows(df, "t"), revisions.revision_history])
def test_cells_are_grouped_after_one_move_by_place(spark, grouped):
    rows = spark.createDataFrame([("Kedah", "1", "2001", s, "overall", "overall", None, float(n), None) for n in range(3) for s in ("both", "male")], RELEASE)
    plan = grouped(rows.withColumn("released_at", F.timestamp_seconds(F.col("population"))))._jdf.queryExecution().executedPlan().toString()
    moves = [line.split("hashpartitioning(")[1] for line in plan.splitlines() if "hashpartitioning(" in line]
    assert "district" in moves[-1] and "date" in moves[-1] and "ethnicity" not in moves[-1]
    assert not any("ethnicity" in move for move in moves)
