"""Dates, CSV fields and CSV output at the edges of what is accepted."""

from __future__ import annotations

import csv
import glob

import pytest
from pyspark.sql import functions as F

from panelcraft.functions import year_of_date
from panelcraft.plans import jobs
from panelcraft.sources.csvio import write_and_read_back

LINES = [
    '1,5" pipe,3',
    'a,"b, c",d',
    '"say ""hi""",,x',
    '"ab"c,d',
    ",",
    " padded , x",
    '"' + '""' * 100_000 + '",end',
    ",".join(map(str, range(8_000))),
]


def test_month_first_dates_are_an_option(spark):
    row = spark.range(1).select(
        year_of_date(F.lit("07/13/2005")), year_of_date(F.lit("07/13/2005"), month_first=False), year_of_date(F.lit("13/07/2005"), month_first=False)
    )
    assert tuple(row.first()) == (2005, None, 2005)


def test_a_bad_date_fails_a_job_that_only_counts(spark, scratch_dir):
    columns = "date string, sex string, age string, ethnicity string"
    rows = spark.createDataFrame([("2010", "both", "overall", "overall"), ("TBC", "both", "overall", "overall")], columns)
    rows.write.parquet(f"{scratch_dir}/population_estimates.parquet")
    with pytest.raises(Exception, match="TBC"):
        jobs.year_strict_dates(spark, scratch_dir).count()


def test_csv_output_quotes_what_needs_it(spark, scratch_dir):
    rows = [(" Kedah ", 1.5), ('a "b", c', None), (None, 2.0), ("plain", 3.0)]
    back = write_and_read_back(spark.createDataFrame(rows, "state string, population double"), f"{scratch_dir}/out", single_file=True)
    assert sorted(map(tuple, back.collect()), key=str) == sorted(rows, key=str)
    with open(glob.glob(f"{scratch_dir}/out/part-*")[0], encoding="utf-8") as f:
        assert f.read().splitlines() == ["state,population", '" Kedah ",1.5', '"a ""b"", c",', ",2.0", "plain,3.0"]
