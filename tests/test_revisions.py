"""Revision reports on small hand-made releases, expected values worked out by hand."""

from __future__ import annotations

import datetime as dt

from panelcraft.plans.revisions import (
    add_summaries,
    cell_summaries,
    cells_per_span,
    population_vintages,
    revision_history,
    revision_outliers,
)

SCHEMA = "state string, district string, date string, sex string, age string, ethnicity string, released_at timestamp, population double"


def _releases(spark):
    day = lambda year: dt.datetime(year, 6, 1)
    cell = lambda state, district, year, value, sex="both": (state, district, "2010-01-01", sex, "overall", " Overall", day(year), value)
    rows = [
        cell("Kedah", "1", 2011, 10.0),
        cell(" kedah", "1", 2011, 10.0),  # the same release again, in another spelling
        cell("Kedah", "1", 2013, 12.5),
        cell("Kedah", "2", 2012, 5.0),
        cell("Kedah", "2", 2013, None),
        cell("Kedah", "1", 2011, 4.0, "male"),
        cell(None, "1", 2011, 7.0),
    ]
    return spark.createDataFrame(rows, SCHEMA)


def test_history_orders_releases_and_gives_changes(spark):
    rows = revision_history(_releases(spark)).where("state = 'Kedah' AND sex = 'Both'").collect()
    found = {(r["district"], r["release_no"]): (r["population"], r["change"]) for r in rows}
    assert found == {("1", 1): (10.0, None), ("1", 2): (12.5, 2.5), ("2", 1): (5.0, None), ("2", 2): (None, None)}


def test_vintages_keep_a_cell_until_it_is_released_anew(spark):
    rows = population_vintages(_releases(spark)).collect()
    found = {(r["state"], r["year"], r["vintage"]): (r["population"], r["cells"]) for r in rows}
    assert found == {("Kedah", 2010, 2011): (10.0, 1), ("Kedah", 2010, 2012): (15.0, 2), ("Kedah", 2010, 2013): (12.5, 2)}


def test_vintages_follow_utc_in_any_session(spark):
    late = dt.datetime(2015, 12, 31, 20, tzinfo=dt.timezone.utc)
    rows = [("Kedah", "1", "2010", "both", "overall", "overall", late, 1.0)]
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kuala_Lumpur")
    try:
        found = population_vintages(spark.createDataFrame(rows, SCHEMA)).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert [r["vintage"] for r in found] == [2015]


def test_outliers_stand_out_from_their_series(spark):
    # Made-up cells: all change by about 1 per cent, one by 50.
    day = lambda n: dt.datetime(2011, 1, n)
    changes = [1.0, 1.1, 0.9, 1.0, 50.0]
    rows = [("Kedah", str(d), "2010", "both", "overall", "overall", day(n), v) for d, c in enumerate(changes) for n, v in ((1, 100.0), (2, 100.0 + c), (3, 100.0 + c))]
    found = revision_outliers(spark.createDataFrame(rows, SCHEMA)).collect()
    assert [(r["district"], round(r["pct"], 6), round(r["usual"], 6), round(r["spread"], 6)) for r in found] == [("4", 50.0, 1.0, 0.1)]


def test_stored_summaries_answer_every_span(spark):
    cell = lambda i, year: ("Kedah", str(i), "2010", "both", "overall", None, dt.datetime(year, 6, 1), 1.0)
    first = spark.createDataFrame([cell(i, 2011) for i in range(400)] * 2 + [cell(i, 2013) for i in range(200, 800)], SCHEMA)
    later = spark.createDataFrame([cell(i, 2013) for i in range(700, 1000)], SCHEMA)
    stored = add_summaries(cell_summaries(first), cell_summaries(later))
    found = {tuple(r[:2]): r["cells"] for r in cells_per_span(stored).collect()}
    true = {(2011, 2011): 400, (2011, 2012): 400, (2011, 2013): 1000, (2012, 2012): 0, (2012, 2013): 800, (2013, 2013): 800}
    assert set(found) == set(true) and all(abs(found[k] - n) <= 0.05 * n for k, n in true.items())
