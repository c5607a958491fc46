"""How published population cells changed from release to release."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelcraft import config
from panelcraft.functions import clean_label, nan_to_null, normalize_category, normalize_region, year_lenient
from panelcraft.operators.clean import by_place, clean_once
from panelcraft.session import cut_lineage

CELL = ("state", "district", "date", "sex", "age", "ethnicity")
# Summaries of 2 ** 14 registers are off by 0.8 % on average.
SKETCH_BITS = 14


def publication_year(released_at: str = "released_at") -> Column:
    """Calendar year (UTC) of a release, whatever the session's time zone."""
    days = F.floor(F.unix_micros(released_at) / F.lit(86_400_000_000)).cast("int")
    return F.year(F.date_from_unix_date(days))


def revision_history(pop: DataFrame) -> DataFrame:
    """Every release of each cell in time order, with its change against the one before.

    Rows meet by place and date once; both the releases and their order follow from that shuffle.
    Repeated rows change nothing: of a release's values the greatest counts.
    """
    rows = pop.select(*CELL, "released_at", nan_to_null(F.col("population")).alias("population"))
    for column, cleaned in {"state": normalize_region, "sex": normalize_category, "age": clean_label, "ethnicity": clean_label}.items():
        rows = clean_once(rows, column, cleaned(column))
    releases = by_place(rows).groupBy(*CELL, "released_at").agg(F.max("population").alias("population"))
    in_time = Window.partitionBy(*CELL).orderBy("released_at")
    return releases.select(
        *CELL,
        "released_at",
        F.row_number().over(in_time).alias("release_no"),
        "population",
        (F.col("population") - F.lag("population").over(in_time)).alias("change"),
    )


def population_vintages(pop: DataFrame) -> DataFrame:
    """Total population per state and year as it stood at the end of each publication year.

    Each release adds its difference to the cell's release before, so running sums per state
    and year give every vintage without repeating the cells in each.
    """
    overall = (F.col("age") == config.TOTAL_AGE_LABEL) & (F.col("ethnicity") == config.TOTAL_ETHNICITY_LABEL)
    in_time = Window.partitionBy(*CELL).orderBy("released_at")
    value = F.coalesce("population", F.lit(0.0))
    steps = (
        revision_history(pop)
        .filter((F.col("sex") == config.BOTH) & overall & F.col("state").isNotNull())
        .withColumn("step", value - F.coalesce(F.lag(value).over(in_time), F.lit(0.0)))
        .select("state", year_lenient("date").alias("year"), publication_year().alias("vintage"), "step", "release_no")
        .filter("year IS NOT NULL")
        .groupBy("state", "year", "vintage")
        .agg(F.sum("step").alias("step"), F.count_if(F.col("release_no") == 1).alias("new"))
    )
    until_then = Window.partitionBy("state", "year").orderBy("vintage").rowsBetween(Window.unboundedPreceding, 0)
    return steps.select(
        "state", "year", "vintage", F.sum("step").over(until_then).alias("population"), F.sum("new").over(until_then).alias("cells")
    )


def revision_outliers(pop: DataFrame, factor: float = 5.0, least: float = 0.001) -> DataFrame:
    """Releases that changed a cell far more than is usual for cells of their sex, age and ethnicity.

    Usual is the median change in per cent, and the median distance from it the spread; both
    resist the very mistakes that are looked for. Changes are few beside the releases they
    come from, so they are written once and read for each median.
    """
    series = ("sex", "age", "ethnicity")
    in_time = Window.partitionBy(*CELL).orderBy("released_at")
    steps = cut_lineage(
        revision_history(pop)
        .withColumn("previous", F.lag("population").over(in_time))
        .where("change != 0 AND previous != 0")
        .withColumn("pct", F.col("change") / F.col("previous") * 100)
        .drop("previous", "release_no")
    )

    def with_median(rows: DataFrame, value: Column, name: str) -> DataFrame:
        medians = rows.groupBy(*series).agg(F.median(value).alias(name)).withColumnsRenamed({c: f"_{c}" for c in series})
        same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in series]
        return rows.join(medians, same).drop(*(f"_{c}" for c in series))

    distance = F.abs(F.col("pct") - F.col("usual"))
    rated = with_median(with_median(steps, F.col("pct"), "usual"), distance, "spread")
    return rated.where(distance > factor * F.col("spread") + least).select(*CELL, "released_at", "population", "change", "pct", "usual", "spread")


def cell_summaries(pop: DataFrame) -> DataFrame:
    """One small summary (a sketch) of the cells released in each publication year."""
    missing = [F.col(c).isNull() for c in CELL]
    cell = F.xxhash64(*CELL, *missing)
    return pop.groupBy(publication_year().alias("year")).agg(F.hll_sketch_agg(cell, SKETCH_BITS).alias("cells"))


def add_summaries(stored: DataFrame, new: DataFrame) -> DataFrame:
    """Stored summaries with those of new releases; earlier releases are not read again."""
    return stored.unionByName(new).groupBy("year").agg(F.hll_union_agg("cells").alias("cells"))


def cells_per_span(summaries: DataFrame) -> DataFrame:
    """About how many different cells came out in each span of publication years."""
    every = summaries.agg(F.min("year").alias("first"), F.max("year").alias("last")).where("first IS NOT NULL")
    spans = every.select(F.explode(F.sequence("first", "last")).alias("from_year"), "last")
    spans = spans.select("from_year", F.explode(F.sequence("from_year", "last")).alias("to_year"))
    years = spans.withColumn("year", F.explode(F.sequence("from_year", "to_year")))
    counted = years.join(summaries, "year", "left").groupBy("from_year", "to_year").agg(F.hll_union_agg("cells").alias("cells"))
    return counted.select("from_year", "to_year", F.coalesce(F.hll_sketch_estimate("cells"), F.lit(0)).cast("long").alias("cells"))
