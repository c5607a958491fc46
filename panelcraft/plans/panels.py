"""The state x year x sex panels, built from raw cube DataFrames.

Every builder first reduces the raw cubes to one small table of sums per
(measure, state, year, sex) (``measure_sums``): the cubes are stacked, cleaned,
cut to the domain's states and years *before* the partial aggregate (allocation
works per state and year, so the cut changes no cell), aggregated in one shuffle
and checkpointed. Splitting, the key grid, zero fill and rates then run on that
table, whose size is bounded by the domain, so its joins are broadcast.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcraft import config
from panelcraft.config import Domain, LabelRules
from panelcraft.functions import fill_zero_cast, rate_guarded
from panelcraft.operators import allocate as alloc
from panelcraft.operators.clean import KEYS, clean_cube, in_domain, raw_sums, sum_by_keys, with_cleaned
from panelcraft.operators.panel import complete_panel, key_grid, pivot_members, restrict_to_domain
from panelcraft.session import cut_lineage

PANEL_COLUMNS = (
    "state", "year", "sex", "population", "live_births", "deaths",
    "births_per_1000", "deaths_per_1000", "natural_increase",
)
ENROLMENT_COLUMNS = (
    "state", "year", "sex", "population", "live_births", "deaths", "students",
    "births_per_1000", "deaths_per_1000",
)


def population_sums(pop: DataFrame, missing: str = "text", domain: Domain | None = None, sexes: bool = False) -> DataFrame:
    """Population per (state, year, sex) over every cleaned row (totals and detail alike).

    With ``domain`` the rows are cut to its states and years (and sexes, if asked)
    before the aggregate.
    """
    rows = clean_cube(raw_sums(pop, "population"), "population", missing)
    if domain is not None:
        rows = rows.filter(in_domain(domain, sexes=sexes))
    return sum_by_keys(rows, "population")


def count_sums(counts: DataFrame, missing: str = "drop", domain: Domain | None = None, measure: str = "abs") -> DataFrame:
    """Births or deaths per (state, year, sex); the domain cut keeps every sex label."""
    rows = clean_cube(raw_sums(counts, measure), measure, missing)
    if domain is not None:
        rows = rows.filter(in_domain(domain, sexes=False))
    return sum_by_keys(rows, "count")


def stacked_rows(inputs: dict[str, tuple[DataFrame, str]], extra: dict[str, str] | None = None) -> DataFrame:
    """Rows of several cubes as one table: measure, state, date, sex, ``raw_value``.

    ``inputs`` maps a measure name to (cube, value column). ``extra`` names further
    columns to carry, with the constant used for a cube that lacks the column.
    """
    extra = extra or {}
    frames = []
    for measure, (df, column) in inputs.items():
        carried = [
            (F.col(name) if name in df.columns else F.lit(default)).cast("string").alias(name)
            for name, default in extra.items()
        ]
        frames.append(
            df.select(
                F.lit(measure).alias("measure"),
                F.col("state").cast("string").alias("state"),
                F.col("date").cast("string").alias("date"),
                F.col("sex").cast("string").alias("sex"),
                *carried,
                F.col(column).cast("double").alias("raw_value"),
            )
        )
    return reduce(DataFrame.unionByName, frames)


def measure_sums(
    inputs: dict[str, tuple[DataFrame, str]],
    domain: Domain,
    missing: str = "text",
    sexes: bool = False,
    rules: LabelRules = config.DEFAULT_RULES,
) -> DataFrame:
    """Sums per (measure, state, year, sex) of several cubes, cut to the domain's states
    and years (and sexes, if asked), computed in one pass and checkpointed.

    Every raw table is scanned once; all later panel steps read the small
    checkpointed result.
    """
    rows = clean_cube(raw_sums(stacked_rows(inputs), "raw_value", "measure"), "raw_value", missing, keep=("measure",), rules=rules)
    rows = rows.filter(in_domain(domain, sexes=sexes))
    return cut_lineage(sum_by_keys(rows, "value", ("measure", *KEYS)))


def measure(sums: DataFrame, name: str, column: str = "count") -> DataFrame:
    """One measure of a sums table as (state, year, sex, column)."""
    return sums.filter(F.col("measure") == name).select(*KEYS, F.col("value").alias(column))


def _finish(panel: DataFrame, denominator_unit: float = 1.0) -> DataFrame:
    """Zero-fill and truncate the counts, then derive guarded rates and natural increase."""
    out = panel.withColumns(
        {
            "population": F.coalesce(F.col("population"), F.lit(0.0)),
            "live_births": fill_zero_cast("live_births"),
            "deaths": fill_zero_cast("deaths"),
        }
    )
    denominator = F.col("population") * F.lit(denominator_unit) if denominator_unit != 1.0 else F.col("population")
    return out.withColumns(
        {
            "births_per_1000": rate_guarded("live_births", denominator),
            "deaths_per_1000": rate_guarded("deaths", denominator),
            "natural_increase": F.col("live_births") - F.col("deaths"),
        }
    )


def _cells(facts: DataFrame, name: str, domain: Domain) -> DataFrame:
    """Facts renamed to ``name`` and cut to the grid cells: at most one row per cell."""
    return F.broadcast(restrict_to_domain(facts.withColumnRenamed("count", name), domain))


def population_panel_from_sums(spark: SparkSession, pop_sums: DataFrame, domain: Domain = config.DEFAULT_DOMAIN) -> DataFrame:
    """Complete panel of summed population; an empty cell is 0. Keeps ``position``."""
    return complete_panel(key_grid(spark, domain), pop_sums, domain, fill={"population": 0.0})


def build_population_panel(spark: SparkSession, pop: DataFrame, domain: Domain = config.DEFAULT_DOMAIN) -> DataFrame:
    """Complete panel of summed population from the raw cube."""
    sums = measure_sums({"population": (pop, "population")}, domain, sexes=True)
    return population_panel_from_sums(spark, measure(sums, "population", "population"), domain)


def member_weights(population_panel: DataFrame) -> DataFrame:
    """Male and Female population per state and year of a panel (wide)."""
    return pivot_members(population_panel, "population")


def gender_from_sums(
    spark: SparkSession,
    sums: DataFrame,
    domain: Domain = config.DEFAULT_DOMAIN,
    fill_gaps: bool = False,
    denominator_unit: float = 1.0,
    split_totals: bool = True,
) -> DataFrame:
    """The gender panel from a sums table with population, births and deaths: the
    complete population panel is the weight table of the standard split. Without
    ``split_totals`` only reported Male and Female counts reach the panel."""
    base = population_panel_from_sums(spark, measure(sums, "population", "population"), domain)
    weights = member_weights(base)
    split = alloc.fill_gaps_only if fill_gaps else alloc.allocate_totals
    births, deaths = measure(sums, "births"), measure(sums, "deaths")
    if split_totals:
        b = split(births, weights, alloc.STANDARD, broadcast_weights=True)
        d = split(deaths, weights, alloc.STANDARD, broadcast_weights=True)
    else:
        b, d = alloc.members(births), alloc.members(deaths)
    panel = base.join(_cells(b, "live_births", domain), list(KEYS), "left").join(
        _cells(d, "deaths", domain), list(KEYS), "left"
    )
    return _finish(panel, denominator_unit).select("position", *PANEL_COLUMNS)


def _vital_inputs(pop: DataFrame, births: DataFrame, deaths: DataFrame) -> dict[str, tuple[DataFrame, str]]:
    return {"population": (pop, "population"), "births": (births, "abs"), "deaths": (deaths, "abs")}


@dataclass(frozen=True)
class Corrections:
    """Switchable corrections of the gender panel.

    totals_only      sum only total rows (age and ethnicity ``overall``; counts have no
                     age), instead of totals and their detail rows together
    fill_gaps_only   split a ``Both`` total only for a state-year reporting neither a
                     Male nor a Female count, instead of adding its parts to them
    aliases          table (alias, state) mapping cleaned names to preferred names
    population_unit  persons per unit of population (1000 when it is in thousands)
    """

    totals_only: bool = False
    fill_gaps_only: bool = False
    aliases: DataFrame | None = None
    population_unit: float = 1.0


NO_CORRECTIONS = Corrections()


def build_gender_panel(
    spark: SparkSession,
    pop: DataFrame,
    births: DataFrame,
    deaths: DataFrame,
    domain: Domain = config.DEFAULT_DOMAIN,
    corrections: Corrections = NO_CORRECTIONS,
) -> DataFrame:
    """Population panel plus allocated births and deaths, guarded rates and natural increase.

    Counts with a missing state or sex never reach a domain cell, so one cleaning
    rule serves all three cubes.
    """
    inputs = _vital_inputs(pop, births, deaths)
    if corrections.totals_only or corrections.aliases is not None:
        sums = corrected_sums(inputs, domain, corrections)
    else:
        sums = measure_sums(inputs, domain)
    return gender_from_sums(spark, sums, domain, corrections.fill_gaps_only, corrections.population_unit)


def build_resilient_panel(
    spark: SparkSession,
    pop: DataFrame,
    births: DataFrame,
    deaths: DataFrame,
    domain: Domain = config.DEFAULT_DOMAIN,
    split: bool = True,
    rules: LabelRules = config.DEFAULT_RULES,
) -> DataFrame:
    """One-pass panel from the raw cubes: weights are the population sums themselves
    (not zero-filled), totals are split with the resilient policy, or not at all with
    ``split=False`` (then a ``Both`` sum matches no cell and is lost)."""
    sums = measure_sums(_vital_inputs(pop, births, deaths), domain, rules=rules)
    return resilient_from_sums(
        spark,
        measure(sums, "population", "population"),
        measure(sums, "births"),
        measure(sums, "deaths"),
        domain,
        split,
    )


def resilient_from_sums(
    spark: SparkSession,
    pop_sums: DataFrame,
    b_sums: DataFrame,
    d_sums: DataFrame,
    domain: Domain = config.DEFAULT_DOMAIN,
    split: bool = True,
) -> DataFrame:
    """The resilient panel from sums per (state, year, sex): ``population`` and two
    ``count`` tables. Only the domain's state-years are used."""
    pop_sums = pop_sums.filter(in_domain(domain, sexes=False))
    b_sums = b_sums.filter(in_domain(domain, sexes=False))
    d_sums = d_sums.filter(in_domain(domain, sexes=False))
    weights = pivot_members(pop_sums, "population")
    if split:
        b = alloc.allocate_totals(b_sums, weights, alloc.RESILIENT, broadcast_weights=True)
        d = alloc.allocate_totals(d_sums, weights, alloc.RESILIENT, broadcast_weights=True)
    else:
        b, d = alloc.members(b_sums), alloc.members(d_sums)
    grid = key_grid(spark, domain)
    panel = (
        grid.join(F.broadcast(restrict_to_domain(pop_sums, domain)), list(KEYS), "left")
        .join(_cells(b, "live_births", domain), list(KEYS), "left")
        .join(_cells(d, "deaths", domain), list(KEYS), "left")
    )
    return _finish(panel).select("position", *PANEL_COLUMNS)


def enrolment_inputs(pop: DataFrame, births: DataFrame, deaths: DataFrame, enrolment: DataFrame) -> dict:
    """The four cubes of the enrolment panel; the school year stands in for a date."""
    students = enrolment.select("state", "sex", F.col("year").cast("string").alias("date"), "students")
    return {**_vital_inputs(pop, births, deaths), "students": (students, "students")}


def build_enrolment_panel(
    pop: DataFrame,
    births: DataFrame,
    deaths: DataFrame,
    enrolment: DataFrame,
    domain: Domain = config.DEFAULT_DOMAIN,
) -> DataFrame:
    """Observed population keys of the domain (no grid) with summed births, deaths and
    students; totals are not split."""
    sums = measure_sums(enrolment_inputs(pop, births, deaths, enrolment), domain)
    return enrolment_from_sums(
        measure(sums, "population", "population"),
        measure(sums, "births"),
        measure(sums, "deaths"),
        measure(sums, "students"),
        domain,
    )


def enrolment_from_sums(
    pop_sums: DataFrame,
    b_sums: DataFrame,
    d_sums: DataFrame,
    s_sums: DataFrame,
    domain: Domain = config.DEFAULT_DOMAIN,
) -> DataFrame:
    """The enrolment panel from sums per (state, year, sex): one row per population
    group of the domain, with births, deaths and students (missing 0) and guarded rates."""
    base = restrict_to_domain(pop_sums, domain)
    panel = (
        base.join(_cells(b_sums, "live_births", domain), list(KEYS), "left")
        .join(_cells(d_sums, "deaths", domain), list(KEYS), "left")
        .join(_cells(s_sums, "students", domain), list(KEYS), "left")
    )
    panel = panel.withColumns(
        {
            "live_births": fill_zero_cast("live_births"),
            "deaths": fill_zero_cast("deaths"),
            "students": fill_zero_cast("students"),
        }
    )
    return panel.withColumns(
        {
            "births_per_1000": rate_guarded("live_births", "population"),
            "deaths_per_1000": rate_guarded("deaths", "population"),
        }
    ).select(*ENROLMENT_COLUMNS)


def apply_aliases(sums: DataFrame, aliases: DataFrame, value: str = "value", keys: tuple[str, ...] = ("measure", *KEYS)) -> DataFrame:
    """Map cleaned state names to their preferred name and re-sum.

    Runs on aggregated sums, so the alias join sees one row per key, not per raw row.
    """
    a = aliases.select(F.col("alias").alias("state"), F.col("state").alias("preferred"))
    mapped = sums.join(a, ["state"], "left").withColumn("state", F.coalesce("preferred", "state"))
    return mapped.groupBy(*keys).agg(F.sum(value).alias(value))


def corrected_sums(inputs: dict[str, tuple[DataFrame, str]], domain: Domain, corrections: Corrections) -> DataFrame:
    """``measure_sums`` with the row and name corrections: only total rows, if asked, and
    state names mapped through the aliases before the domain's state cut."""
    overall = config.TOTAL_AGE_LABEL
    stacked = stacked_rows(inputs, extra={"age": overall, "ethnicity": overall})
    rows = raw_sums(stacked, "raw_value", "measure", "age", "ethnicity")
    if corrections.totals_only:
        cleaned = with_cleaned(rows, ("age", "ethnicity"))
        rows = cleaned.filter(
            F.coalesce((F.col("_clean_age") == overall) & (F.col("_clean_ethnicity") == overall), F.lit(False))
        )
    # Aliases may map a state into the domain, so the state cut waits until after them.
    cleaned_rows = clean_cube(rows, "raw_value", "text", keep=("measure",))
    cleaned_rows = cleaned_rows.filter(in_domain(domain, states=False, sexes=False))
    sums = sum_by_keys(cleaned_rows, "value", ("measure", *KEYS))
    if corrections.aliases is not None:
        sums = apply_aliases(sums, corrections.aliases)
    return cut_lineage(sums.filter(in_domain(domain, sexes=False)))


def build_gender_panel_corrected(
    spark: SparkSession,
    pop: DataFrame,
    births: DataFrame,
    deaths: DataFrame,
    aliases: DataFrame,
    domain: Domain = config.DEFAULT_DOMAIN,
) -> DataFrame:
    """The gender panel with every correction on: only total rows summed, aliases
    applied, ``Both`` totals only filling gaps, and rates per 1000 persons for
    population in thousands."""
    corrections = Corrections(totals_only=True, fill_gaps_only=True, aliases=aliases, population_unit=1000.0)
    return build_gender_panel(spark, pop, births, deaths, domain, corrections)
