"""Total population and crude vital rates from the cubes' total rows.

No aggregation: one output row per total-slice row, labels as delivered. A
date text in the slice that is not a date fails the job instead of silently
losing the row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcraft.config import DEFAULT_DOMAIN, Domain
from panelcraft.functions import nan_to_null, net_change, rate_unguarded, year_strict
from panelcraft.operators.clean import slice_flag, with_cleaned


def _slice_with_year(df: DataFrame, measure: str, name: str, with_age: bool) -> DataFrame:
    """Total-slice rows with a strict year: a date text in the slice that is not a date
    fails the job. Only dates of rows in the slice are read, so junk elsewhere does not matter."""
    labels = ("sex", "age", "ethnicity") if with_age else ("sex", "ethnicity")
    dated = with_cleaned(df, labels).withColumn("in_slice", slice_flag(with_age))
    year = F.when(F.col("in_slice"), year_strict("date"))
    rows = dated.select(
        "state", "district", "in_slice", year.alias("year"), nan_to_null(F.col(measure)).alias(name)
    )
    return rows.filter(F.col("in_slice") & F.col("year").isNotNull()).drop("in_slice")


def population_totals(pop: DataFrame, domain: Domain = DEFAULT_DOMAIN) -> DataFrame:
    """Rows of the population total slice within the domain's years: state, district, year, population."""
    rows = _slice_with_year(pop, "population", "population", with_age=True)
    return rows.filter(F.col("year").between(domain.first_year, domain.last_year))


def count_totals(counts: DataFrame, name: str) -> DataFrame:
    """Rows of a births or deaths total slice (sex both, ethnicity overall), all years."""
    return _slice_with_year(counts, "abs", name, with_age=False)


def _null_safe_keys(left: DataFrame, right: DataFrame):
    return (
        left["state"].eqNullSafe(right["state"])
        & left["district"].eqNullSafe(right["district"])
        & (left["year"] == right["year"])
    )


def vital_rates(totals: DataFrame, births: DataFrame, deaths: DataFrame) -> DataFrame:
    """Attach births and deaths to population totals and derive crude rates per 1000.

    Left joins on state, district (null matches null) and year; repeated keys
    multiply rows. No zero fill: a missing count stays null. A zero population
    gives an infinite rate for a positive count.
    """
    b = count_totals(births, "live_births").alias("b")
    d = count_totals(deaths, "deaths").alias("d")
    t = totals.alias("t")
    joined = t.join(b, _null_safe_keys(t, b), "left").select("t.*", F.col("b.live_births"))
    j = joined.alias("j")
    joined = j.join(d, _null_safe_keys(j, d), "left").select("j.*", F.col("d.deaths"))
    return joined.select(
        "state",
        "district",
        "year",
        "population",
        "live_births",
        "deaths",
        rate_unguarded("live_births", "population").alias("birth_rate"),
        rate_unguarded("deaths", "population").alias("death_rate"),
        net_change("live_births", "deaths").alias("natural_increase"),
    )
