"""Each gender-panel correction switched on alone, on tiny cubes made up for the test."""

from __future__ import annotations

from panelcraft.plans.panels import Corrections, build_gender_panel

POP = "state string, date string, sex string, age string, ethnicity string, population double"
COUNTS = "state string, date string, sex string, ethnicity string, abs double"
ALIASES = "alias string, state string"

# Made-up cube rows: Selangor has totals and detail; Penang arrives under an alias.
POP_ROWS = [
    ("Selangor", "2001-01-01", "male", "overall", "overall", 60.0),
    ("Selangor", "2001-01-01", "female", "overall", "overall", 40.0),
    ("Selangor", "2001-01-01", "male", "0-4", "chinese", 60.0),
    ("Selangor", "2001-01-01", "female", "0-4", "chinese", 40.0),
    ("Pulau Pinang", "2001-01-01", "male", "overall", "overall", 10.0),
    ("Pulau Pinang", "2001-01-01", "female", "overall", "overall", 10.0),
]
BIRTH_ROWS = [
    ("Selangor", "2001-01-01", "both", "overall", 100.0),
    ("Selangor", "2001-01-01", "male", "overall", 30.0),
    ("Pulau Pinang", "2001-01-01", "both", "overall", 8.0),
]


def _panel(spark, corrections):
    pop = spark.createDataFrame(POP_ROWS, POP)
    births = spark.createDataFrame(BIRTH_ROWS, COUNTS)
    deaths = spark.createDataFrame([], COUNTS)
    rows = build_gender_panel(spark, pop, births, deaths, corrections=corrections).collect()
    return {(r["state"], r["year"], r["sex"]): r for r in rows}


def test_default_sums_totals_with_detail_and_adds_both(spark):
    p = _panel(spark, Corrections())
    assert p[("Selangor", 2001, "Male")]["population"] == 120.0
    assert p[("Selangor", 2001, "Male")]["live_births"] == 90
    assert p[("Penang", 2001, "Male")]["live_births"] == 0


def test_totals_only(spark):
    p = _panel(spark, Corrections(totals_only=True))
    assert p[("Selangor", 2001, "Male")]["population"] == 60.0


def test_fill_gaps_only(spark):
    p = _panel(spark, Corrections(fill_gaps_only=True))
    assert p[("Selangor", 2001, "Male")]["live_births"] == 30
    assert p[("Selangor", 2001, "Female")]["live_births"] == 0


def test_aliases(spark):
    aliases = spark.createDataFrame([("Pinang", "Penang")], ALIASES)
    p = _panel(spark, Corrections(aliases=aliases))
    assert p[("Penang", 2001, "Male")]["population"] == 10.0
    assert p[("Penang", 2001, "Male")]["live_births"] + p[("Penang", 2001, "Female")]["live_births"] == 8


def test_population_unit(spark):
    p = _panel(spark, Corrections(population_unit=1000.0))
    row = p[("Selangor", 2001, "Male")]
    assert row["births_per_1000"] == row["live_births"] / (row["population"] * 1000.0) * 1000.0
