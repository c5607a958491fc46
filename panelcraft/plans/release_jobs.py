"""Runnable jobs on releases and districts: each reads the tables under ``base_dir``.

They have the signature ``(spark, base_dir) -> DataFrame``, like those in ``plans.jobs``.
"""

from __future__ import annotations

import logging
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcraft import config
from panelcraft.functions import normalize_region
from panelcraft.plans import disclosure, districts, raking, revisions
from panelcraft.session import output_path
from panelcraft.sources import tables as T
from panelcraft.sources.tables import Sources

log = logging.getLogger("panelcraft")

_COUNTS = ("state", "district", "date", "sex", "ethnicity", "released_at", "abs")
_POPULATION = ("state", "district", "date", "sex", "age", "ethnicity", "released_at", "population")
NATION = "Malaysia"
FARTHEST_NAME = 3


def _published(spark: SparkSession, base_dir: str, name: str, result: DataFrame) -> DataFrame:
    path = output_path(spark, name, base_dir)
    result.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def district_rollups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Population, births, deaths and rates per district, per state and for the federation."""
    src = Sources(spark, base_dir)
    own = src.population(*_POPULATION).withColumn("source", F.lit(T.POPULATION))
    pop = own.unionByName(src.table(T.REGIONAL, "source", *_POPULATION))
    return districts.district_rollups(pop, src.table(T.UNITS), src.births(*_COUNTS), src.deaths(*_COUNTS), src.aliases())


def population_balance(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each state's yearly population change, split into natural increase and migration."""
    src = Sources(spark, base_dir)
    return districts.population_balance(src.population(*_POPULATION), src.births(*_COUNTS), src.deaths(*_COUNTS), src.aliases())


def population_projection(spark: SparkSession, base_dir: str) -> DataFrame:
    """Population per state, sex and age group, ten and twenty years ahead."""
    src = Sources(spark, base_dir)
    return districts.population_projection(src.population(*_POPULATION), src.aliases())


def gap_year_estimates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Yearly population per district and sex, unreported years estimated from their neighbours."""
    src = Sources(spark, base_dir)
    return districts.gap_year_estimates(src.population(*_POPULATION), src.aliases())


def births_as_of_population(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each births release with the population figure known on that day."""
    src = Sources(spark, base_dir)
    return districts.births_as_of_population(src.births(*_COUNTS), src.population(*_POPULATION), src.aliases())


def cell_raking(spark: SparkSession, base_dir: str) -> DataFrame:
    """District cells adjusted to the published totals; tables that cannot meet theirs are listed."""
    src = Sources(spark, base_dir)
    raked = _published(spark, base_dir, "cell_raking", raking.cell_raking(src.population(*_POPULATION), src.aliases()))
    unmet = _published(spark, base_dir, "cell_raking_unmet", raking.unmet_tables(raked))
    log.info("totals cannot be met in %d districts and years", unmet.count())
    return raked


def disclosure_suppression(spark: SparkSession, base_dir: str) -> DataFrame:
    """Births per district and ethnicity with small counts protected."""
    src = Sources(spark, base_dir)
    return disclosure.disclosure_suppression(src.births(*_COUNTS), src.aliases())


def revision_outliers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Population revisions that changed far more than is usual."""
    return revisions.revision_outliers(Sources(spark, base_dir).population(*revisions.CELL, "released_at", "population"))


def cell_count_sketches(spark: SparkSession, base_dir: str) -> DataFrame:
    """About how many cells were published in each span of years, from one stored summary a year."""
    pop = Sources(spark, base_dir).population(*revisions.CELL, "released_at")
    stored = _published(spark, base_dir, "cell_summaries", revisions.cell_summaries(pop))
    return revisions.cells_per_span(stored)


def match_names(labels: DataFrame, known: tuple[str, ...], farthest: int = FARTHEST_NAME) -> DataFrame:
    """``labels`` with ``distance``, the fewest changed letters to a name in ``known``, and
    ``state``, that name, unless it is too far or one of several."""
    each = F.array(*(F.struct(F.levenshtein(F.lower("label"), F.lit(name.lower())).alias("distance"), F.lit(name).alias("name")) for name in known))
    nearest = F.filter("_names", lambda n: n["distance"] == F.col("distance"))
    rated = labels.withColumn("_names", each).withColumn("distance", F.array_min("_names")["distance"])
    clear = (F.col("distance") <= farthest) & (F.size(nearest) == 1)
    return rated.withColumn("state", F.when(clear, nearest[0]["name"])).drop("_names")


def region_label_matching(spark: SparkSession, base_dir: str) -> DataFrame:
    """Region names outside of the known ones, with the state each most likely means."""
    known = (*config.FEDERATION_DOMAIN.states, NATION)
    names = (T.POPULATION, T.BIRTHS, T.DEATHS, T.ENROLMENT, T.REGIONAL)
    src = Sources(spark, base_dir)
    # Raw texts are few: count them before cleaning.
    raw = reduce(DataFrame.unionByName, [src.table(n, "state").groupBy("state").count() for n in names])
    raw = raw.groupBy("state").agg(F.sum("count").alias("rows"), F.count("*").alias("tables"))
    label = F.when(F.col("tables") > 0, normalize_region("state"))
    labels = raw.select(label.alias("label"), "rows").groupBy("label").agg(F.sum("rows").alias("rows"))
    aliases = src.aliases().select(F.col("alias").alias("label"), F.col("state").alias("alias_state"))
    unknown = labels.where(F.col("label").isNotNull() & ~F.col("label").isin(*known))
    return match_names(unknown, known).join(aliases, "label", "left").select("label", "rows", "distance", "state", "alias_state")
