"""District figures on small releases made up for the test, with values worked out by hand."""

from __future__ import annotations

import datetime as dt
import itertools
import time

import numpy as np
import pytest

from panelcraft.plans import disclosure, districts, federation, raking, release_jobs

POP = "state string, district string, date string, sex string, age string, ethnicity string, released_at timestamp, population double"
COUNTS = "state string, district string, date string, sex string, ethnicity string, released_at timestamp, abs double"
DAY = lambda n: dt.datetime(2020, 1, 1) + dt.timedelta(days=n)


@pytest.fixture()
def aliases(spark):
    return spark.createDataFrame([("Pinang", "Penang")], "alias string, state string")


def _pop(spark, *rows):
    """Rows of (state, district, date, sex, value), with day of release, age and ethnicity if given."""
    full = [(s, d, t, x, *(more[1:] or ["overall", "overall"]), DAY(more[0] if more else 0), v) for s, d, t, x, v, *more in rows]
    return spark.createDataFrame(full, POP)


def _counts(spark, *rows):
    full = [(s, d, t, "both", more[1] if more[1:] else "overall", DAY(more[0] if more else 0), v) for s, d, t, v, *more in rows]
    return spark.createDataFrame(full, COUNTS)


def test_rollups_add_up_over_levels_and_units(spark, aliases):
    pop = _pop(spark, ("Pulau Pinang", "1", "2001", "both", 2.0), ("Penang", "1", "2001", "Total", 3.0, 1), ("Johor", None, "2001", "both", 1.0))
    pop = pop.selectExpr("*", "'main' AS source").unionByName(
        _pop(spark, ("Johor", "7", "2001", "both", 500.0), ("Atlantis", "1", "2001", "both", 9.0)).selectExpr("*", "'registry' AS source")
    ).unionByName(_pop(spark, ("Johor", "8", "2001", "both", 4.0)).selectExpr("*", "'undeclared' AS source"))
    units = spark.createDataFrame([("main", 1000), ("registry", 1)], "source string, persons_per_unit long")
    births = _counts(spark, ("Penang", "1", "2001", 30.0), ("Johor", "7", "2001", None))
    deaths = _counts(spark, ("Penang", "1", "2001", 10.0), ("Johor", "9", "2002", 1.0))
    rows = districts.district_rollups(pop, units, births, deaths, aliases).collect()
    found = {(r["level"], r["state"], r["district"], r["year"]): tuple(r[4:]) for r in rows}
    assert found == {
        ("district", "Penang", "1", 2001): (3000.0, 30.0, 10.0, 10.0, 10 / 3, 20.0),
        ("district", "Johor", "7", 2001): (500.0, None, None, None, None, None),
        ("district", "Johor", "9", 2002): (None, None, 1.0, None, None, None),
        ("state", "Penang", None, 2001): (3000.0, 30.0, 10.0, 10.0, 10 / 3, 20.0),
        ("state", "Johor", None, 2001): (1500.0, None, None, None, None, None),
        ("state", "Johor", None, 2002): (None, None, 1.0, None, None, None),
        ("federation", None, None, 2001): (4500.0, 30.0, 10.0, 30 / 4.5, 10 / 4.5, 20.0),
        ("federation", None, None, 2002): (None, None, 1.0, None, None, None),
    }


def test_balance_counts_only_districts_with_both_years(spark, aliases):
    pop = _pop(spark, *[("Kedah", d, str(y), "both", v) for d, y, v in [("1", 2001, 2.0), ("1", 2002, 2.5), ("2", 2001, 9.0), ("3", 2001, 1.0), ("3", 2003, 1.0)]])
    births = _counts(spark, *[("Kedah", d, "2001", 60.0) for d in "123"])
    deaths = _counts(spark, *[("Kedah", d, "2001", 10.0) for d in "123"])
    rows = districts.population_balance(pop, births, deaths, aliases).collect()
    assert [tuple(r) for r in rows] == [("Kedah", 2001, 1, 2000.0, 2500.0, 60.0, 10.0, 50.0, 450.0)]


def test_gap_years_lie_on_a_straight_line(spark, aliases):
    values = [(2001, 4.0), (2002, None), (2005, 0.0), (2006, 1.0)]
    pop = _pop(spark, *[("Kedah", "1", str(y), "male", v) for y, v in values], ("Kedah", "1", "2001", "male", 4.0), ("Kedah", None, "2001", "male", 4.0))
    found = {r["year"]: (r["population"], r["estimated"]) for r in districts.gap_year_estimates(pop, aliases).collect()}
    assert found == {2001: (4.0, False), 2002: (3.0, True), 2003: (2.0, True), 2004: (1.0, True), 2005: (0.0, False), 2006: (1.0, False)}


def test_births_use_the_population_known_then(spark, aliases):
    pop = _pop(spark, ("Kedah", "1", "2001", "both", 2.0, 5), ("Kedah", "1", "2001", "both", 4.0, 9), ("Kedah", "1", "2001", "both", None, 10))
    births = _counts(spark, *[("kedah ", "1", "2001-01-01", v, day) for v, day in [(10.0, 1), (12.0, 5), (11.0, 5), (16.0, 20)]])
    rows = districts.births_as_of_population(births, pop, aliases).collect()
    found = {(r["released_at"] - DAY(0)).days: (r["live_births"], r["population"], r["population_released_at"], r["birth_rate"]) for r in rows}
    assert found == {1: (10.0, None, None, None), 5: (12.0, 2.0, DAY(5), 6.0), 20: (16.0, 4.0, DAY(9), 4.0)}


def test_projection_ages_groups_and_follows_mothers(spark, aliases):
    rows = [("Kedah", "1", y, s, v, 0, a, "overall") for y, v in (("2012", 10.0), ("2022", 20.0)) for s in ("male", "female") for a in districts.AGE_GROUPS]
    # This district never reported the youngest in 2012, so it counts in no ratio that needs them.
    rows += [("Kedah", "2", "2022", "male", 5.0, 0, a, "overall") for a in ("0-4", "5-14")]
    found = {tuple(r[:4]): r["population"] for r in districts.population_projection(_pop(spark, *rows), aliases).collect()}
    assert len(found) == 640
    kedah = lambda year, sex, age: found["Kedah", year, sex, age]
    # The ratio from one group to the next is 20 / 10, for the oldest 20 / (10 + 10).
    assert (kedah(2032, "Female", "15-24"), kedah(2032, "Male", "15-24"), kedah(2032, "Male", "85+")) == (40.0, 50.0, 40.0)
    # 120 women of 15 to 44, and 20 children for 60 of them.
    assert (kedah(2032, "Male", "0-4"), kedah(2042, "Female", "25-34")) == (40.0, 80.0)
    assert found["Johor", 2032, "Male", "0-4"] is None


def test_raking_meets_totals_or_says_so():
    ages, groups = ["0-4", "5+"], ["a", "b"]
    values = {(s, a, e): v for (s, a, e), v in zip(itertools.product(("Male", "Female"), ages, groups), [1.0, 2, 3, 4, 5, 6, 7, 8])}
    values |= {("Male", "overall", "overall"): 20.0, ("Female", "overall", "overall"): 60.0, ("Both", "overall", "overall"): 40.0}
    start, fitted, met = raking.rake_table(values, ages, groups)
    assert met and np.allclose(fitted.sum(axis=(1, 2)), [10, 30], atol=1e-5) and start[0, 0, 0] == 1
    # Ages and groups keep their own sums, scaled from 36 to 40.
    assert np.allclose(fitted.sum(axis=(0, 2)), np.array([14, 22]) * 40 / 36, atol=1e-5)
    # One factor per label: the odds ratio of two rows and columns stays.
    assert np.isclose(fitted[0, 0, 0] * fitted[0, 1, 1] / fitted[0, 0, 1] / fitted[0, 1, 0], 1 * 4 / 2 / 3)
    del values["Male", "0-4", "a"]
    missing, _, _ = raking.rake_table(values, ages, groups)
    assert np.isclose(missing[0, 0, 0], 10 * (13 * 40 / 35) * (15 * 40 / 35) / 40**2)
    none = {("Male", a, e): 0.0 for a in ages for e in groups} | {("Male", "overall", "overall"): 5.0, ("Female", "5+", "a"): 5.0}
    start, fitted, met = raking.rake_table(none, ages, groups)
    assert not met and (start == fitted).all()
    assert raking.rake_table({("Both", "overall", "overall"): 0.0, ("Male", "0-4", "a"): 1.0}, ages, groups)[1:][1] is True


def test_raking_job_returns_every_cell(spark, aliases):
    rows = [("Kedah", "1", "2001", s, 1.0, 0, a, e) for s in ("male", "female") for a in ("0-4", "5+") for e in ("x", "y")]
    rows += [("Kedah", "1", "2001", "both", 16.0, 0, "overall", " Overall"), ("Kedah", None, "2001", "male", 1.0, 0, "0-4", "x")]
    found = raking.cell_raking(_pop(spark, *rows), aliases)
    assert {(r["start"], round(r["population"], 6), r["met"]) for r in found.collect()} == {(1.0, 2.0, True)} and found.count() == 8
    assert raking.unmet_tables(found).count() == 0


def test_raking_takes_the_latest_release_without_sorting_all_rows(spark, aliases):
    rows = [("Pinang", "1", "2001", s, v, day, "0-4", " X") for s in ("male", "Female ") for v, day in ((9.0, 0), (2.0, 1), (3.0, 1))]
    rows += [("Penang", "1", "2001", "male", 5.0, 0, "5+", "x"), ("Penang", "1", "2001", "male", None, 1, "5+", "x")]
    found = raking.cell_raking(_pop(spark, *rows), aliases)
    cells = {(r["state"], r["sex"], r["age"], r["ethnicity"]): r["start"] for r in found.collect()}
    assert cells["Penang", "Male", "0-4", "x"] == cells["Penang", "Female", "0-4", "x"] == 3 and cells["Penang", "Male", "5+", "x"] == 0
    assert "SortAggregate" not in found._jdf.queryExecution().toString()


def _follows(values, hidden, cell):
    """Whether the sums of rows and columns fix a hidden cell, by linear algebra."""
    hidden = sorted(hidden)
    rows, columns = len(values), len(values[0])
    equations = np.zeros((rows + columns, len(hidden)))
    for k, (r, c) in enumerate(hidden):
        equations[r, k] = -1 if c == columns - 1 else 1
        equations[rows + c, k] = -1 if r == rows - 1 else 1
    target = np.zeros(len(hidden))
    target[hidden.index(cell)] = 1
    return np.linalg.matrix_rank(np.vstack([equations, target])) == np.linalg.matrix_rank(equations)


def test_no_small_count_follows_and_no_value_is_hidden_in_vain():
    draw = np.random.default_rng(5)
    for _ in range(60):
        inner = draw.choice([0, 2, 7, 30, 90], size=(draw.integers(1, 6), draw.integers(1, 5)), p=[0.1, 0.2, 0.3, 0.2, 0.2]).astype(float)
        table = np.vstack([inner, inner.sum(axis=0)])
        values = np.hstack([table, table.sum(axis=1, keepdims=True)]).tolist()
        small = {(r, c) for r, row in enumerate(values) for c, v in enumerate(row) if 0 < v < 5}
        added = disclosure.protective_cells(values, small)
        assert not any(_follows(values, small | added, cell) for cell in small)
        for cell in added:
            assert any(_follows(values, (small | added) - {cell}, s) for s in small)


def test_a_state_of_many_districts_is_protected_in_time():
    values = np.random.default_rng(7).choice([0, 1, 3, 8, 40], size=(20_000, 6)).astype(float)
    values = np.vstack([values, values.sum(axis=0)])
    values = np.hstack([values, values.sum(axis=1, keepdims=True)])
    small = {(r, c) for r, c in np.argwhere((values > 0) & (values < 5)).tolist()}
    begun = time.process_time()
    added = disclosure.protective_cells(values, small)
    assert time.process_time() - begun < 20
    hidden = np.zeros(values.shape, bool)
    hidden[tuple(np.array(sorted(small | added)).T)] = True
    assert added and not small & set(disclosure.exposed_cells(hidden))


def test_suppression_hides_small_counts_only(spark, aliases):
    births = _counts(spark, *[("Kedah", d, "2001", v, 0, e) for d, e, v in [("1", "x", 3.0), ("1", "y", 50.0), ("2", "x", 60.0), ("2", "y", 70.0), ("3", "x", 80.0)]])
    rows = disclosure.disclosure_suppression(births, aliases).collect()
    found = {(r["district"], r["ethnicity"]): (r["live_births"], r["status"]) for r in rows}
    assert len(found) == 12 and found["1", "x"] == (None, "small") and found["2", "y"] == (70.0, "published")
    assert sum(status == "protective" for _, status in found.values()) == 3
    assert all((value is None) == (status != "published") for value, status in found.values())


def test_names_match_their_nearest_state(spark):
    labels = spark.createDataFrame([("Pinang",), ("Trengganu",), ("",), ("Perlak",)], "label string")
    found = {r["label"]: (r["distance"], r["state"]) for r in release_jobs.match_names(labels, ("Penang", "Terengganu", "Perak", "Perlis")).collect()}
    assert found == {"Pinang": (1, "Penang"), "Trengganu": (1, "Terengganu"), "": (5, None), "Perlak": (1, "Perak")}


def test_parity_gives_rates_and_a_whole_year(spark, aliases):
    pop = _pop(spark, *[("Kedah", "1", "2001", s, v, 0, "5-14", "overall") for s, v in (("male", 1.0), ("female", 2.0))])
    enrolled = spark.createDataFrame([(2001, s, "Kedah", "1", n) for s, n in (("Male", 500), ("P", 500), ("P", 500))], "year long, sex string, state string, district string, students long")
    found = federation.enrolment_parity(enrolled, pop, aliases)
    assert found.schema["year"].dataType.simpleString() == "int"
    assert [tuple(r) for r in found.collect()] == [("Kedah", "1", 2001, 500, 500, 50.0, 25.0, 0.5)]
