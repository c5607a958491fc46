"""District figures for publication: roll-ups, yearly series without gaps, the balance of
population change, projections, and rates as they stood when a figure came out.

Every published cell counts once, in its latest release, as in ``plans.federation``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelcraft import config
from panelcraft.config import LabelRules
from panelcraft.functions import category_by, clean_label, nan_to_null, rate_guarded, region_by, year_lenient, year_of_date
from panelcraft.operators.clean import clean_once, in_even_tasks
from panelcraft.plans.federation import PERSONS_PER_UNIT, latest_of_dealt, latest_values, preferred_state, without_aliases

PLACE = ("state", "district")
AGE_GROUPS = ("0-4", "5-14", "15-24", "25-34", "35-44", "45-54", "55-64", "65-74", "75-84", "85+")
# Groups in AGE_GROUPS whose women are counted as possible mothers.
MOTHERS = (2, 3, 4)
PROJECTION_STEP = 10


def current_cells(
    cube: DataFrame, value: str, aliases: DataFrame, *more: str, detail: tuple[str, ...] = (), rules: LabelRules = config.EXACT_RULES
) -> DataFrame:
    """``value`` of each cell's latest release, with cleaned labels and a year.

    Of ``age`` and ``ethnicity``, those in ``detail`` are kept as part of the cell; of the
    others only 'overall' rows count. ``more`` names further columns of the cell.
    """
    breakdowns = [c for c in ("age", "ethnicity") if c in cube.columns]
    kept = [c for c in breakdowns if c in detail]
    rows = cube
    for column in breakdowns:
        if column not in detail:
            rows = rows.where(clean_label(column) == config.TOTAL_AGE_LABEL)
    cell = ("state", "district", "date", "year", "sex", *kept, *more)
    year, sex = year_of_date("date", month_first=False), category_by(rules, "sex")
    figure = F.col(value).cast("double").alias("value")
    if not kept:
        rows = preferred_state(rows.withColumns({"year": year, "sex": sex}).where("year IS NOT NULL"), aliases, rules)
        return latest_values(rows.select(*cell, "released_at", figure), *cell)
    # With details most rows stay: their few different texts are cleaned once, and all later groups form where the rows meet.
    rows = clean_once(clean_once(rows, "date", year, "year"), "sex", sex)
    for column in kept:
        rows = clean_once(rows, column, clean_label(column))
    rows = without_aliases(clean_once(rows, "state", region_by(rules, "state")), aliases).where("year IS NOT NULL")
    dealt = in_even_tasks(rows.select(*cell, "released_at", figure), cube.count(), *PLACE, "year")
    return latest_of_dealt(dealt, *cell)


def _per_year(cells: DataFrame, name: str, *keys: str) -> DataFrame:
    return cells.groupBy(*(keys or (*PLACE, "year"))).agg(F.sum("value").alias(name))


def _vital_cells(pop: DataFrame, births: DataFrame, deaths: DataFrame) -> DataFrame:
    """Total cells of the federation's states, one table for all three measures."""
    both = (F.col("sex") == config.BOTH) & F.col("state").isin(*config.FEDERATION_DOMAIN.states)
    tagged = lambda cells, name: cells.where(both).select(*PLACE, "year", F.lit(name).alias("measure"), "value")
    return tagged(pop, "population").unionByName(tagged(births, "live_births")).unionByName(tagged(deaths, "deaths"))


def _measures() -> list[Column]:
    return [F.sum(F.when(F.col("measure") == m, F.col("value"))).alias(m) for m in ("population", "live_births", "deaths")]


def district_rollups(pop: DataFrame, units: DataFrame, births: DataFrame, deaths: DataFrame, aliases: DataFrame) -> DataFrame:
    """Population in persons, births, deaths and rates per district, per state and for all.

    ``pop`` has the ``source`` of each row; sources without a unit in ``units`` are left out.
    """
    known = pop.join(units.select("source", "persons_per_unit"), "source")
    cells = current_cells(known, "population", aliases, "source", "persons_per_unit")
    persons = cells.withColumn("value", F.col("value") * F.col("persons_per_unit"))
    rows = _vital_cells(persons, current_cells(births, "abs", aliases), current_cells(deaths, "abs", aliases))
    # Per district first, so that the two wider levels add up few rows.
    fine = rows.groupBy(*PLACE, "year", "measure").agg(F.sum("value").alias("value"))
    place = [F.col("state"), F.col("district"), F.col("year")]
    levels = fine.groupingSets([place, [place[0], place[2]], [place[2]]], *place).agg(F.grouping_id().alias("_level"), *_measures())
    level = F.when(F.col("_level") == 0, "district").when(F.col("_level") == 2, "state").otherwise("federation")
    return levels.withColumn("level", level).where("level != 'district' OR district IS NOT NULL").select(
        "level", *PLACE, "year", "population", "live_births", "deaths",
        rate_guarded("live_births", "population").alias("births_per_1000"),
        rate_guarded("deaths", "population").alias("deaths_per_1000"),
        (F.col("live_births") - F.col("deaths")).alias("natural_increase"),
    )


def population_balance(pop: DataFrame, births: DataFrame, deaths: DataFrame, aliases: DataFrame) -> DataFrame:
    """Yearly population change per state, split into natural increase and migration.

    Only districts with births, deaths and the population of both years count, so a district
    that was not reported never looks like people who moved.
    """
    rows = _vital_cells(*(current_cells(cube, value, aliases) for cube, value in ((pop, "population"), (births, "abs"), (deaths, "abs"))))
    yearly = rows.where("district IS NOT NULL").groupBy(*PLACE, "year").agg(*_measures())
    in_time = Window.partitionBy(*PLACE).orderBy("year")
    after = F.when(F.lead("year").over(in_time) == F.col("year") + 1, F.lead("population").over(in_time))
    counted = yearly.withColumn("after", after).where(
        "population IS NOT NULL AND after IS NOT NULL AND live_births IS NOT NULL AND deaths IS NOT NULL"
    )
    return (
        counted.groupBy("state", "year")
        .agg(
            F.count("*").alias("districts"),
            (F.sum("population") * PERSONS_PER_UNIT).alias("population_start"),
            (F.sum("after") * PERSONS_PER_UNIT).alias("population_end"),
            F.sum("live_births").alias("live_births"),
            F.sum("deaths").alias("deaths"),
        )
        .withColumn("natural_increase", F.col("live_births") - F.col("deaths"))
        .withColumn("net_migration", F.col("population_end") - F.col("population_start") - F.col("natural_increase"))
    )


def gap_year_estimates(pop: DataFrame, aliases: DataFrame) -> DataFrame:
    """Yearly population per district and sex from the first to the last reported year; years
    in between that were not reported lie on the straight line between their neighbours."""
    series = (*PLACE, "sex")
    known = pop.where("state IS NOT NULL AND district IS NOT NULL")
    cells = current_cells(known, "population", aliases).where(F.col("sex").isin(config.MALE, config.FEMALE))
    reported = _per_year(cells, "population", *series, "year").where("population IS NOT NULL")
    in_time = Window.partitionBy(*series).orderBy("year")
    spans = reported.withColumns({"_next": F.lead("year").over(in_time), "_then": F.lead("population").over(in_time)})
    years = F.sequence(F.col("year"), F.coalesce(F.col("_next") - 1, F.col("year")))
    step = (F.col("at") - F.col("year")) / (F.col("_next") - F.col("year"))
    estimated = F.col("at") != F.col("year")
    value = F.when(estimated, F.col("population") + (F.col("_then") - F.col("population")) * step).otherwise(F.col("population"))
    return spans.withColumn("at", F.explode(years)).select(
        *PLACE, F.col("at").alias("year"), "sex", value.alias("population"), estimated.alias("estimated")
    )


def births_as_of_population(births: DataFrame, pop: DataFrame, aliases: DataFrame, rules: LabelRules = config.EXACT_RULES) -> DataFrame:
    """Every births release with the population figure that was out at the time.

    Both kinds of releases of a district and year are put in one order of time; each births
    release takes the last population before it. No release is compared with all others.
    """
    cell = (*PLACE, "year")

    def releases(cube: DataFrame, value: str, name: str) -> DataFrame:
        rows = cube.where("state IS NOT NULL AND district IS NOT NULL")
        for column in ("age", "ethnicity"):
            if column in cube.columns:
                rows = rows.where(clean_label(column) == config.TOTAL_AGE_LABEL)
        rows = rows.withColumns({"year": year_lenient("date"), "value": nan_to_null(F.col(value)).cast("double")})
        rows = rows.where((category_by(rules, "sex") == config.BOTH) & F.col("year").isNotNull() & F.col("value").isNotNull())
        return preferred_state(rows, aliases, rules).groupBy(*cell, "released_at").agg(F.max("value").alias(name))

    known = releases(pop, "population", "known").withColumn("known_at", F.col("released_at"))
    merged = releases(births, "abs", "live_births").unionByName(known, allowMissingColumns=True)
    until_then = Window.partitionBy(*cell).orderBy("released_at").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    latest = F.max(F.when(F.col("known").isNotNull(), F.struct("known_at", "known"))).over(until_then)
    return merged.withColumn("latest", latest).where("live_births IS NOT NULL").select(
        *cell,
        "released_at",
        "live_births",
        F.col("latest.known").alias("population"),
        F.col("latest.known_at").alias("population_released_at"),
        rate_guarded("live_births", F.col("latest.known") * PERSONS_PER_UNIT).alias("birth_rate"),
    )


def population_projection(pop: DataFrame, aliases: DataFrame, base_year: int = 2022, steps: int = 2) -> DataFrame:
    """Population per state, sex and age group, projected in steps of ten years.

    Each group becomes the next older one, changed as that group changed over the ten years
    before ``base_year``; children follow from the women of 15 to 44. A ratio uses only those
    districts that reported all of its groups.
    """
    sexes, groups = (config.MALE, config.FEMALE), range(len(AGE_GROUPS))
    before = base_year - PROJECTION_STEP
    cells = current_cells(pop, "population", aliases, detail=("age",)).where(
        F.col("year").isin(before, base_year) & F.col("sex").isin(*sexes) & F.col("state").isin(*config.FEDERATION_DOMAIN.states)
    )
    name = lambda year, sex, i: f"v{year}_{sex}_{i}"
    here = lambda year, sex, i: (F.col("year") == year) & (F.col("sex") == sex) & (F.col("age") == AGE_GROUPS[i])
    keys = [(y, s, i) for y in (before, base_year) for s in sexes for i in groups]
    wide = cells.groupBy(*PLACE).agg(*(F.sum(F.when(here(*k), F.col("value"))).alias(name(*k)) for k in keys))

    def parts(sex: str, i: int) -> tuple[list[str], list[str]]:
        """The columns above and below the line of a group's ratio."""
        top = [name(base_year, sex, i)]
        if i < 2:
            return top, [name(base_year, config.FEMALE, m) for m in MOTHERS]
        return top, [name(before, sex, i - 1)] + ([name(before, sex, i)] if i == groups[-1] else [])

    total = lambda columns: sum((F.col(c) for c in columns[1:]), F.col(columns[0]))
    sums = [F.sum(name(base_year, s, i)).alias(f"p0_{s}_{i}") for s in sexes for i in groups]
    for s in sexes:
        for i in groups:
            top, below = parts(s, i)
            # Adding all groups gives null where one is missing.
            full = F.col("district").isNotNull() & total(top + below).isNotNull()
            ratio = F.try_divide(F.sum(F.when(full, total(top))), F.sum(F.when(full, total(below))))
            sums.append(ratio.alias(f"r_{s}_{i}"))
    states = pop.sparkSession.createDataFrame([(s,) for s in config.FEDERATION_DOMAIN.states], "state string")
    table = states.join(wide.groupBy("state").agg(*sums), "state", "left")
    for step in range(1, steps + 1):
        old = lambda s, i: F.col(f"p{step - 1}_{s}_{i}")
        aged = {
            f"p{step}_{s}_{i}": (old(s, i - 1) + old(s, i) if i == groups[-1] else old(s, i - 1)) * F.col(f"r_{s}_{i}")
            for s in sexes
            for i in groups[2:]
        }
        table = table.withColumns(aged)
        mothers = total([f"p{step}_{config.FEMALE}_{m}" for m in MOTHERS])
        table = table.withColumns({f"p{step}_{s}_{i}": mothers * F.col(f"r_{s}_{i}") for s in sexes for i in groups[:2]})
    rows = [
        F.struct(F.lit(base_year + PROJECTION_STEP * k).alias("year"), F.lit(s).alias("sex"), F.lit(AGE_GROUPS[i]).alias("age"), F.col(f"p{k}_{s}_{i}").alias("population"))
        for k in range(1, steps + 1)
        for s in sexes
        for i in groups
    ]
    return table.select("state", F.inline(F.array(*rows)))
