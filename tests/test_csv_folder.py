"""A folder of CSV files gives the same rows as the same files delivered one to a row, also
when a file is shared among tasks. All file contents are made up for the test."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from panelcraft.operators.schema import NamedColumns
from panelcraft.plans import csv_folder

LONG = "".join(f"Kedah,{1990 + i % 30},L,{i}.5,padding {i}\n" for i in range(3000))
FILES = {
    ("population", 1): ("state,year,sex,pop,note\n" + LONG + "Perak,2001,P,7,café \n").encode("latin-1"),
    ("population", 2): b"\xef\xbb\xbf" + "state,date,sex,value\r\nPulau Pinang,01/07/2004,both,\"1,5\"\r\nSabah,2005,f,2\r\n".encode(),
    ("births", 3): b"year,state,sex,note,total\n2001,Johor,m,NA,3\n2002,Johor,m,,4",
    ("students", 4): b"Tahun,State_name,gender,Number of students\n2003,Perlis,Male,10\n\n",
    ("deaths", 5): b"state,date,note\nJohor,2001,none\n",
    ("deaths", 6): b"state,total\nJohor,x\n",
    ("births", 7): b"state,date,sex,abs\r\n",
}


@pytest.fixture()
def small_blocks(spark):
    names = ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes")
    before = {n: spark.conf.get(n) for n in names}
    for n in names:
        spark.conf.set(n, "10000")
    yield
    for n, value in before.items():
        spark.conf.set(n, value)


def _folder(root, files):
    for (dataset, file_id), content in files.items():
        os.makedirs(f"{root}/{dataset}", exist_ok=True)
        with open(f"{root}/{dataset}/{file_id}.csv", "wb") as f:
            f.write(content)
    return root


def test_named_columns_go_before_found_ones(spark, scratch_dir):
    content = b"id,period,state,sex,estimate_k\n2001,1999,Kedah,m,5\n2002,2000,Kedah,m,6\n"
    folder = _folder(scratch_dir, {("population", 1): content, ("births", 2): content})
    rows, rejected = csv_folder.ingest(spark, folder, (NamedColumns("population", "estimate_k", "period"),))
    assert [tuple(r) for r in rows.select("line", "year", "value").orderBy("line").collect()] == [(1, 1999, 5.0), (2, 2000, 6.0)]
    assert [r["reason"] for r in rejected.collect()] == ["no year column"]
