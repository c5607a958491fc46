"""CSV sinks round-trip exactly, and the physical plans have the intended shape:
no Python UDFs, no cartesian products, no broadcast of an unbounded side."""

from __future__ import annotations

import glob

import pytest

from compare import rows_of_spark
from panelcraft.plans import jobs, panels
from panelcraft.sources import csvio
from panelcraft.sources.tables import Sources

ROWS = "state string, district string, year int, population double"


def test_csv_round_trip_keeps_padding_and_nulls(spark, scratch_dir):
    # Made-up rows for the test: padding, a comma, quotes, empty text and nulls.
    rows = [(" Kedah ", "01", 2001, 1.5), ("a,b", None, 2002, None), ('say "hi"', "", 2003, 12345678.0), ("", "x", None, 0.0)]
    df = spark.createDataFrame(rows, ROWS)
    back = csvio.write_and_read_back(df, f"{scratch_dir}/plain")
    expected = spark.createDataFrame(
        [(" Kedah ", "01", 2001, 1.5), ("a,b", None, 2002, None), ('say "hi"', None, 2003, 12345678.0), (None, "x", None, 0.0)],
        ROWS,
    )
    assert rows_of_spark(back) == rows_of_spark(expected)
    for part in glob.glob(f"{scratch_dir}/plain/part-*.csv"):
        content = open(part, "rb").read()
        assert not content.startswith(b"\xef\xbb\xbf")
        if b"say" in content:
            assert b'"say ""hi"""' in content


def test_bom_in_every_part_file(spark, scratch_dir):
    df = spark.createDataFrame([(f"S{i}", None, 2000 + i, float(i)) for i in range(40)], ROWS).repartition(4)
    back = csvio.write_and_read_back(df, f"{scratch_dir}/bom", bom=True)
    parts = glob.glob(f"{scratch_dir}/bom/part-*.csv")
    assert len(parts) > 1
    for part in parts:
        head = open(part, "rb").read(len(b"\xef\xbb\xbfstate,district"))
        assert head == b"\xef\xbb\xbfstate,district"
    assert rows_of_spark(back) == rows_of_spark(df)


def test_csv_round_trip_keeps_line_ends(spark, scratch_dir):
    # Made-up texts with line ends in every place.
    texts = ["Johor\n", "\nJohor", "a\n\nb", "a\r\nb", "\r", "\n", "x\n,\"y\"\n\n", "plain"]
    df = spark.createDataFrame([(t, str(i), i, float(i)) for i, t in enumerate(texts)], ROWS)
    back = csvio.write_and_read_back(df.repartition(2), f"{scratch_dir}/lines", bom=True)
    assert rows_of_spark(back) == rows_of_spark(df)
    assert csvio.write_and_read_back(df.limit(0), f"{scratch_dir}/none").collect() == []


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_panel_plans_have_no_python_and_no_cartesian(spark, small_dir):
    src = Sources(spark, small_dir)
    cubes = (
        src.population("state", "date", "sex", "population"),
        src.births("state", "date", "sex", "abs"),
        src.deaths("state", "date", "sex", "abs"),
    )
    for panel in (panels.build_gender_panel(spark, *cubes), panels.build_resilient_panel(spark, *cubes)):
        plan = _plan(panel)
        for node in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
            assert node not in plan


def test_scans_read_only_needed_columns(spark, small_dir):
    plan = _plan(jobs.group_sum(spark, small_dir))
    assert "ReadSchema: struct<state:string,date:string,sex:string,population:double>" in plan


@pytest.mark.parametrize("job", [jobs.group_sum, jobs.allocate_totals_resilient, jobs.distinct_keys, jobs.total_detail_consistency])
def test_labels_are_cleaned_after_the_first_aggregate(spark, small_dir, job):
    plan = job(spark, small_dir)._jdf.queryExecution().optimizedPlan().toString()
    assert "trim(" in plan
    # In a plan's text a node's inputs stand below it: nothing under the last aggregate cleans.
    assert "trim(" not in plan[plan.rindex("Aggregate [") :].partition("\n")[2]
