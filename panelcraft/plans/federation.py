"""Figures for publication: every cell counts once, with the value of its latest release."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcraft import config
from panelcraft.config import Domain, LabelRules
from panelcraft.functions import category_by, clean_label, nan_to_null, region_by, year_lenient, year_of_date
from panelcraft.operators.clean import KEYS, in_domain, sum_by_keys
from panelcraft.plans.panels import gender_from_sums
from panelcraft.session import cut_lineage

SCHOOL_AGE = "5-14"
PERSONS_PER_UNIT = 1000.0


@dataclass(frozen=True)
class PanelSettings:
    """What one run publishes: its states, years and sexes, whether totals over both sexes
    fill the gaps of a state and year without detail, and how labels are read."""

    domain: Domain = config.FEDERATION_DOMAIN
    split_totals: bool = True
    rules: LabelRules = config.EXACT_RULES


def preferred_state(rows: DataFrame, aliases: DataFrame, rules: LabelRules) -> DataFrame:
    """``rows`` with cleaned state names, aliases replaced by the preferred name."""
    return without_aliases(rows.withColumn("state", region_by(rules, "state")), aliases)


def without_aliases(cleaned: DataFrame, aliases: DataFrame) -> DataFrame:
    """``cleaned`` with aliases of its clean state names replaced by the preferred name."""
    names = aliases.select(F.col("alias").alias("state"), F.col("state").alias("_preferred"))
    return cleaned.join(names, "state", "left").withColumn("state", F.coalesce("_preferred", "state")).drop("_preferred")


def latest_values(rows: DataFrame, *cell: str) -> DataFrame:
    """``value`` of each cell's latest release; the greatest if that release gives several.

    A release without a value counts, so it takes back what an earlier one said.
    """
    release = F.struct("released_at", nan_to_null(F.col("value")).alias("value"))
    return rows.groupBy(*cell).agg(F.max(release)["value"].alias("value"))


def latest_of_dealt(rows: DataFrame, *cell: str) -> DataFrame:
    """``latest_values`` of rows that already are in one task per cell.

    Its two steps keep plain numbers per group, so no rows are sorted.
    """
    releases = rows.groupBy(*cell, "released_at").agg(F.max(nan_to_null(F.col("value"))).alias("value"))
    order = F.coalesce(F.unix_micros("released_at"), F.lit(-(2**63)))
    return releases.groupBy(*cell).agg(F.max_by("value", order).alias("value"))


def _overall(column: str) -> Column:
    return clean_label(column) == config.TOTAL_AGE_LABEL


def federation_panel(
    spark: SparkSession,
    pop: DataFrame,
    births: DataFrame,
    deaths: DataFrame,
    aliases: DataFrame,
    settings: PanelSettings = PanelSettings(),
) -> DataFrame:
    """The complete panel of ``settings.domain`` with rates per 1000 persons. Keeps ``position``.

    Only total rows of age and ethnicity count. They meet once by cell; the sums that are
    left are bounded by the domain.
    """
    cell = ("state", "district", "date", "sex")

    def overall(cube: DataFrame, name: str, value: str) -> DataFrame:
        return cube.select(*cell, "released_at", F.lit(name).alias("measure"), F.col(value).cast("double").alias("value"))

    rows = (
        overall(pop.where(_overall("age") & _overall("ethnicity")), "population", "population")
        .unionByName(overall(births.where(_overall("ethnicity")), "births", "abs"))
        .unionByName(overall(deaths.where(_overall("ethnicity")), "deaths", "abs"))
        .withColumns({"year": year_of_date("date", month_first=False), "sex": category_by(settings.rules, "sex")})
    )
    kept = preferred_state(rows, aliases, settings.rules).where(in_domain(settings.domain, sexes=False))
    latest = latest_values(kept, "measure", *cell, "year")
    sums = cut_lineage(sum_by_keys(latest, "value", ("measure", *KEYS)))
    return gender_from_sums(spark, sums, settings.domain, True, PERSONS_PER_UNIT, settings.split_totals)


def enrolment_parity(
    enrolment: DataFrame, pop: DataFrame, aliases: DataFrame, rules: LabelRules = config.EXACT_RULES, age: str = SCHOOL_AGE
) -> DataFrame:
    """Boys and girls at primary school per 100 children of their district, and girls' rate over boys'.

    Repeated enrolment rows count once. A rate is null without pupils or children, parity
    is null without both rates or where no boy is enrolled.
    """
    place = ("state", "district", "year")
    boys, girls = (F.col("sex") == config.MALE), (F.col("sex") == config.FEMALE)
    per_sex = lambda value, a, b: (F.sum(F.when(boys, F.col(value))).alias(a), F.sum(F.when(girls, F.col(value))).alias(b))

    def placed(rows: DataFrame) -> DataFrame:
        known = rows.where("state IS NOT NULL AND district IS NOT NULL").withColumn("sex", category_by(rules, "sex"))
        return preferred_state(known.where(boys | girls), aliases, rules)

    pupils = placed(enrolment.select(F.col("year").cast("int").alias("year"), "sex", "state", "district", "students").distinct())
    pupils = pupils.groupBy(*place).agg(*per_sex("students", "boys", "girls"))
    aged = pop.where((clean_label("age") == age) & _overall("ethnicity"))
    aged = placed(aged.select("state", "district", "date", "sex", "released_at", F.col("population").alias("value")))
    children = (
        latest_values(aged, "state", "district", "date", "sex")
        .withColumn("year", year_lenient("date"))
        .groupBy(*place)
        .agg(*per_sex("value", "_male", "_female"))
    )
    rate = lambda count, of: F.when(F.col(of) != 0, F.col(count) / (F.col(of) * PERSONS_PER_UNIT) * 100)
    rated = pupils.join(children, list(place), "left").select(
        *place, "boys", "girls", rate("boys", "_male").alias("boys_rate"), rate("girls", "_female").alias("girls_rate")
    )
    return rated.withColumn("parity", F.when(F.col("boys_rate") != 0, F.col("girls_rate") / F.col("boys_rate")))
