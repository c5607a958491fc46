"""Delivered CSV files: decoding, parsing and column discovery, checked against a plain
Python parse of the same bytes."""

from __future__ import annotations

import csv
import datetime as dt

from panelcraft import config
from panelcraft.plans import jobs

FILES = "file_id bigint, path string, dataset string, received_at timestamp, content binary"
WHEN = dt.datetime(2020, 1, 1)


def python_parse(content: bytes):
    """(bom, encoding, header, rows) of one file, with the standard library only."""
    bom = content.startswith(b"\xef\xbb\xbf")
    body = content[3:] if bom else content
    try:
        text, encoding = body.decode("utf-8"), "UTF-8"
    except UnicodeDecodeError:
        text, encoding = body.decode("latin-1"), "ISO-8859-1"
    if text.endswith("\r\n"):
        text = text[:-2]
    elif text.endswith("\n"):
        text = text[:-1]
    lines = text.replace("\r\n", "\n").split("\n")
    parsed = [next(csv.reader([line])) if line else [""] for line in lines]
    header = parsed[0]
    rows = [[None if f in config.NULL_TOKENS else f for f in r] for r in parsed[1:]]
    return bom, encoding, header, rows


def _files(spark, contents, dataset="population"):
    rows = [(i + 1, f"landing/{i}.csv", ds, WHEN, bytearray(c)) for i, (ds, c) in enumerate(contents)]
    return spark.createDataFrame(rows, FILES)


def _expected_cells(files):
    out = []
    for row in files:
        _, _, header, rows = python_parse(bytes(row["content"]))
        for line, fields in enumerate(rows, start=1):
            for i, column in enumerate(header):
                out.append((row["file_id"], line, column, fields[i] if i < len(fields) else None))
    return sorted(out, key=repr)


# Made-up delivered files for the test; one is Latin-1, one has a byte-order mark and CRLF ends.
HAND_MADE = [
    ("population", b"state,year,sex,value,note\nJohor,2001,male,5,caf\xe9\n"),
    ("population", b'\xef\xbb\xbfstate,date,sex,"pop"\r\n"Kedah, North",2001-01-01,L,"1,234"\r\nPerlis,2002,P,NA\r\n'),
    ("births", b"state,year,sex,abs\n"),
    ("deaths", b"state,date,sex\nJohor,2001-01-01\n"),
    ("population", b'id,state,period,sex,estimate_k\n1234,Johor,2001,m,5\n9,"Sa ""x""",2002,f,-\n'),
    ("births", b"state,year,sex,ethnicity,Live Births\nJohor,2001,both,overall,7\n"),
    ("students", b"Tahun,Sex,state_name,Number of students at primary level\n2001,L,Johor,10\n"),
    ("students", b"year,gender,State\n2001,P,Johor\n"),
    ("population", "state,year,sex,value,note\nJohor,2001,male,5,café\n".encode("utf-8")),
]


def _delivery(spark, folder, contents):
    """A folder whose landing table holds ``contents``."""
    _files(spark, contents).write.parquet(f"{folder}/landing_files.parquet")
    return folder


def test_first_numeric_column_may_be_a_year(spark, scratch_dir):
    # Made-up count files for the test.
    contents = [
        ("births", b"state,year,sex,abs\nJohor,2001,male,5\n"),
        ("deaths", b"state,sex,deaths,year\nJohor,male,n/a,2001\nJohor,male,7,2001\n"),
        ("births", b"state,sex\nJohor,male\n"),
        ("population", b"state,year,sex,value\nJohor,2001,male,5\n"),
    ]
    found = jobs.resolve_first_numeric(spark, _delivery(spark, scratch_dir, contents)).collect()
    assert sorted(map(tuple, found)) == [(1, "year"), (2, "deaths"), (3, None)]


def test_missing_student_columns_are_flagged(spark, scratch_dir):
    contents = [
        ("students", b"Year,Sex,State,student_count\n2001,male,Johor,5\n"),
        ("students", b"Year,State,student_count\n2001,Johor,5\n"),
        ("students", b"Year,gender,State\n2001,male,Johor\n"),
        ("students", b"Year,State\n2001,Johor\n"),
        ("births", b"year,state\n2001,Johor\n"),
    ]
    found = jobs.default_missing_columns(spark, _delivery(spark, scratch_dir, contents)).collect()
    assert sorted(map(tuple, found)) == [(1, False, False), (2, False, False), (3, True, False), (4, True, True)]


def test_panels_from_delivered_files(spark, scratch_dir):
    # Made-up deliveries: two layouts, births only as a total of both sexes.
    contents = [
        ("population", b"state,date,sex,pop\nJohor,2001-01-01,male,30\nJohor,2001-01-01,female,10\n"),
        ("population", b"state,Tahun,sex,jumlah\n johor,2001,L,1000\nAtlantis,2001,L,5\n"),
        ("births", b"state,year,sex,abs\nJohor,2001,both,104\n"),
        ("deaths", b"state,year,sex,kematian\nJohor,2001,male,3\nJohor,2001,male,-\n"),
        ("students", b"Year,gender,State,student_count\n2001,P,Johor,7\n"),
    ]
    folder = _delivery(spark, scratch_dir, contents)
    panel = jobs.landing_resilient_panel(spark, folder)
    cells = {(r["state"], r["year"], r["sex"]): r for r in panel.collect()}
    assert len(cells) == 320
    male, female = cells["Johor", 2001, "Male"], cells["Johor", 2001, "Female"]
    # 104 births split by 1030 to 10: the male part is 103.
    assert (male["population"], male["live_births"], male["deaths"]) == (1030.0, 103, 3)
    assert (female["population"], female["live_births"], female["deaths"]) == (10.0, 1, 0)
    assert (male["births_per_1000"], male["natural_increase"]) == (100.0, 100)
    enrolled = {(r["state"], r["year"], r["sex"]): r for r in jobs.landing_enrolment_panel(spark, folder).collect()}
    assert set(enrolled) == {("Johor", 2001, "Male"), ("Johor", 2001, "Female")}
    assert enrolled["Johor", 2001, "Female"]["students"] == 7
    assert enrolled["Johor", 2001, "Male"]["live_births"] == 0
