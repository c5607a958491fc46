"""Cleaning of the published cubes: canonical keys, a year, and a numeric measure.

Three conventions for missing labels occur in the jobs:

* ``missing="text"``: a null state or sex becomes the text ``nan`` first, so it
  is kept as the label ``Nan``;
* ``missing="drop"``: a null stays null and rows with a null key are dropped;
* ``missing="keep"``: a null stays null and is kept.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelcraft import config
from panelcraft.config import Domain, LabelRules
from panelcraft.functions import (
    category_by,
    clean_label,
    nan_to_null,
    region_by,
    stringify,
    sum_or_zero,
    year_of_date,
)
from panelcraft.session import cut_lineage

KEYS = ("state", "year", "sex")
RAW_KEYS = ("state", "date", "sex")
# Different texts of one column that are cleaned apart from their rows.
MOST_TEXTS = 100_000
# Rows that ``in_even_tasks`` aims at per task, and the most tasks it makes.
ROWS_PER_TASK = 250_000
MOST_TASKS = 200


def clean_cube(
    df: DataFrame,
    measure: str,
    missing: str = "text",
    year_column: str = "date",
    keep: tuple[str, ...] = (),
    rules: LabelRules = config.DEFAULT_RULES,
) -> DataFrame:
    """Rows of a cube with normalised ``state``/``sex``, ``year`` from the date and ``value``.

    The measure's NaN becomes null. Rows without a year are dropped, and with
    ``missing="drop"`` so are rows with a null state or sex. Jobs that only sum the
    measure pass their rows through ``raw_sums`` first, which leaves few rows to clean.
    """
    year = year_of_date("date", month_first=False) if year_column == "date" else F.col(year_column)
    label = stringify if missing == "text" else F.col
    out = df.select(
        region_by(rules, label("state")).alias("state"),
        year.alias("year"),
        category_by(rules, label("sex")).alias("sex"),
        *[F.col(k) for k in keep],
        nan_to_null(F.col(measure)).cast("double").alias("value"),
    )
    out = out.filter(F.col("year").isNotNull())
    if missing == "drop":
        out = out.filter(F.col("state").isNotNull() & F.col("sex").isNotNull())
    return out


def raw_groups(df: DataFrame, *aggregates: Column, keys: tuple[str, ...] = RAW_KEYS) -> DataFrame:
    """``df`` aggregated per raw, uncleaned key.

    The keys returned depend on the size of their group. Without that, Spark would move a
    later filter on cleaned labels below the aggregate and clean the labels of every row.
    """
    groups = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_size"), *aggregates)
    return groups.withColumns({key: F.when(F.col("_size") > 0, F.col(key)) for key in keys}).drop("_size")


def raw_sums(df: DataFrame, measure: str, *more: str) -> DataFrame:
    """``measure`` summed per raw state, date and sex (and ``more``), before any cleaning.

    Partial sums are made where the rows are read, so labels are cleaned once per
    distinct combination instead of once per row. A group without values stays null.
    """
    value = nan_to_null(F.col(measure)).cast("double")
    return raw_groups(df, F.sum(value).alias(measure), keys=(*RAW_KEYS, *more))


def by_place(rows: DataFrame) -> DataFrame:
    """``rows`` with those of a place and date in one task, to be grouped by cell there.

    Rows published together stay next to each other, so moving them takes about half the room
    of rows dealt by all their labels, and none is sorted or held before it is moved.
    """
    return rows.repartition(*(c for c in ("state", "district", "date", "year") if c in rows.columns))


def in_even_tasks(rows: DataFrame, count: int, *columns: str) -> DataFrame:
    """``rows``, about ``count`` of them, with those equal in ``columns`` in one task, to be grouped there.

    The number of tasks follows the number of rows, so a task's memory hardly grows with the
    table. It ends at ``MOST_TASKS``, as Spark moves rows to so many tasks without holding or
    sorting them first.
    """
    return rows.repartition(min(MOST_TASKS, count // ROWS_PER_TASK + 1), *columns)


def clean_once(rows: DataFrame, column: str, cleaned: Column, name: str | None = None) -> DataFrame:
    """``rows`` with ``cleaned``, made from ``column``, in its place or as a new column ``name``.

    Labels and dates repeat, so each different text is cleaned once and looked up by the rows.
    Where a column has too many texts for that, every row's is cleaned.
    """
    texts = cut_lineage(rows.select(F.col(column)).distinct().limit(MOST_TEXTS + 1))
    if texts.count() > MOST_TEXTS:
        return rows.withColumn(name or column, cleaned)
    texts = cut_lineage(texts.select(F.col(column).alias("_text"), cleaned.alias("_cleaned")))
    found = rows.join(F.broadcast(texts), F.col(column).eqNullSafe(F.col("_text")), "left")
    return found.withColumn(name or column, F.col("_cleaned")).drop("_text", "_cleaned")


def in_domain(domain: Domain, states: bool = True, years: bool = True, sexes: bool = True) -> Column:
    """Predicate keeping keys inside the domain; a missing value never matches."""
    cond = F.lit(True)
    if states:
        cond = cond & F.col("state").isin(*domain.states)
    if years:
        cond = cond & F.col("year").between(domain.first_year, domain.last_year)
    if sexes:
        cond = cond & F.col("sex").isin(*domain.sexes)
    return F.coalesce(cond, F.lit(False))


def sum_by_keys(df: DataFrame, name: str = "value", keys: tuple[str, ...] = KEYS) -> DataFrame:
    """Sum ``value`` per key; nulls are ignored and an all-null group sums to 0.

    Partial aggregation runs before the shuffle, so a hot key costs one row per task.
    """
    return df.groupBy(*keys).agg(sum_or_zero("value").alias(name))


def with_cleaned(df: DataFrame, columns: tuple[str, ...], prefix: str = "_clean_") -> DataFrame:
    """Add stripped, lower-cased copies of label columns."""
    return df.withColumns({f"{prefix}{c}": clean_label(c) for c in columns})


def mark_total_slice(df: DataFrame, with_age: bool = True, name: str = "in_slice") -> DataFrame:
    """Add boolean ``name``: the row is a total row (sex ``both``, age and ethnicity ``overall``)."""
    columns = ("sex", "age", "ethnicity") if with_age else ("sex", "ethnicity")
    cleaned = with_cleaned(df, columns)
    return cleaned.withColumn(name, slice_flag(with_age)).drop(*[f"_clean_{c}" for c in columns])


def slice_flag(with_age: bool = True) -> Column:
    """Total-row test over the cleaned label columns ``_clean_sex``, ``_clean_age`` and
    ``_clean_ethnicity``."""
    cond = (F.col("_clean_sex") == config.TOTAL_SEX_LABEL) & (
        F.col("_clean_ethnicity") == config.TOTAL_ETHNICITY_LABEL
    )
    if with_age:
        cond = cond & (F.col("_clean_age") == config.TOTAL_AGE_LABEL)
    return F.coalesce(cond, F.lit(False))
