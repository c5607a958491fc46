"""Panels on tiny cubes made up for the test, with values worked out by hand."""

from __future__ import annotations

from panelcraft.config import Domain, LabelRules
from panelcraft.operators.quality import coverage_row
from panelcraft.plans import jobs
from panelcraft.plans.panels import build_enrolment_panel, build_resilient_panel

POP = "state string, date string, sex string, population double"
COUNTS = "state string, date string, sex string, abs double"


def test_enrolment_panel_keeps_observed_keys_only(spark):
    pop = [("Perak ", "2003-01-01", "L", 8.0), ("perak", "2003", "male", 2.0), ("Perak", "2003", "female", 0.0), ("Kedah", "2003", "male", 1.0)]
    births = [("Perak", "2003", "male", 5.0), ("Perak", "2003", "both", 90.0), ("Perak", "2004", "male", 7.0)]
    deaths = [("Perak", "2003", "female", 2.0), ("Perak", "2003", "male", None)]
    students = [(2003, "Male", "Perak", 6), (2003, "L", "PERAK", 1), (2004, "Male", "Perak", 9)]
    panel = build_enrolment_panel(
        spark.createDataFrame(pop, POP),
        spark.createDataFrame(births, COUNTS),
        spark.createDataFrame(deaths, COUNTS),
        spark.createDataFrame(students, "year long, sex string, state string, students long"),
    )
    assert sorted(tuple(r) for r in panel.collect()) == [
        ("Perak", 2003, "Female", 0.0, 0, 2, 0, None, None),
        ("Perak", 2003, "Male", 10.0, 5, 0, 7, 500.0, 0.0),
    ]
    coverage = coverage_row(panel, "enrolment", 320).first()
    assert (coverage["expected"], coverage["actual"], coverage["warn"]) == (320, 2, True)


def test_panel_of_other_states_years_and_labels(spark):
    domain = Domain(states=("Utara", "Selatan"), first_year=1950, last_year=1951)
    rules = LabelRules(region_prefixes=("negeri ",), male=("jantan",), female=("betina",), total_markers=("semua",))
    pop = [("Negeri Utara", "1950", "jantan", 30.0), ("Utara", "1950", "betina", 10.0), ("Utara", "1960", "jantan", 5.0)]
    births = [("utara", "1950", "semua", 8.0), ("utara", "1950", "total", 100.0)]
    panel = build_resilient_panel(
        spark, spark.createDataFrame(pop, POP), spark.createDataFrame(births, COUNTS), spark.createDataFrame([], COUNTS), domain, rules=rules
    )
    found = {(r["state"], r["year"], r["sex"]): (r["population"], r["live_births"]) for r in panel.collect()}
    assert len(found) == domain.size == 8
    assert found.pop(("Utara", 1950, "Male")) == (30.0, 6)
    assert found.pop(("Utara", 1950, "Female")) == (10.0, 2)
    assert set(found.values()) == {(0.0, 0)}


def test_rates_per_person_use_each_source_unit(spark, scratch_dir):
    # Made-up releases: thousands, persons, and a source without a declared unit.
    pop = [("Johor", "2001", "male", 2.0), ("Johor", "2001", "female", 1.0)]
    regional = [("registry", "Johor", "2001", "male", 500.0), ("unknown", "Johor", "2001", "male", 9.0)]
    counts = [("Johor", "2001", "male", 25.0), ("Johor", "2001", "female", 10.0)]
    tables = {
        "population_estimates": (pop, POP),
        "regional_population": (regional, f"source string, {POP}"),
        "population_units": ([("population_estimates", 1000), ("registry", 1)], "source string, persons_per_unit long"),
        "birth_counts": (counts, COUNTS),
        "death_counts": ([], COUNTS),
    }
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{scratch_dir}/{name}.parquet")
    cells = {(r["state"], r["year"], r["sex"]): r for r in jobs.rate_panel_per_person(spark, scratch_dir).collect()}
    male, female = cells["Johor", 2001, "Male"], cells["Johor", 2001, "Female"]
    assert (male["population"], male["live_births"], male["births_per_1000"]) == (2500.0, 25, 10.0)
    assert (female["population"], female["births_per_1000"], female["deaths_per_1000"]) == (1000.0, 10.0, 0.0)


def test_coverage_counts_grid_and_observed_rows(spark, scratch_dir):
    tables = {
        "population_estimates": ([("Johor", "2001", "male", 2.0)], POP),
        "birth_counts": ([], COUNTS),
        "death_counts": ([], COUNTS),
        "primary_enrolment": ([], "state string, year long, sex string, students long"),
    }
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{scratch_dir}/{name}.parquet")
    found = {r["panel"]: (r["expected"], r["actual"], r["warn"]) for r in jobs.coverage_check(spark, scratch_dir).collect()}
    assert found == {"resilient_panel": (320, 320, False), "enrolment_panel": (320, 1, True)}
