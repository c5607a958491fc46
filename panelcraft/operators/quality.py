"""Data-quality reports, each returned as a DataFrame.

All are aggregates over the whole input; none collects rows to the driver.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelcraft import config
from panelcraft.functions import nan_to_null, normalize_region, year_of_date
from panelcraft.operators.clean import KEYS, by_place, raw_groups


def coverage_row(panel: DataFrame, name: str, expected: int, warn_below: int = config.COVERAGE_WARN_BELOW) -> DataFrame:
    """Expected against actual rows of one panel, flagged when below ``warn_below``."""
    return panel.agg(F.count(F.lit(1)).alias("actual")).select(
        F.lit(name).alias("panel"),
        F.lit(expected).cast("long").alias("expected"),
        F.col("actual").cast("long").alias("actual"),
        (F.col("actual") < warn_below).alias("warn"),
    )


def zero_missing_counts(df: DataFrame, measures: tuple[str, ...]) -> DataFrame:
    """Rows equal to 0 and rows that are null, per measure, in one pass."""
    aggs = []
    for m in measures:
        aggs += [
            F.count_if(F.col(m) == 0).alias(f"{m}__zero"),
            F.count_if(F.col(m).isNull()).alias(f"{m}__missing"),
        ]
    wide = df.agg(*aggs)
    rows = [
        F.struct(F.lit(m).alias("measure"), F.col(f"{m}__zero").alias("zero_rows"), F.col(f"{m}__missing").alias("missing_rows"))
        for m in measures
    ]
    return wide.select(F.inline(F.array(*rows)))


def zero_or_missing(panel: DataFrame, measure: str = "population") -> DataFrame:
    """Rows whose measure is 0 or missing."""
    return panel.filter(F.coalesce(F.col(measure), F.lit(0)) == 0)


def merge_diagnostics(panel: DataFrame) -> DataFrame:
    """Per state and year: totals of the panel and the number of rows with a sex."""
    return panel.groupBy("state", "year").agg(
        F.sum("population").alias("pop_total"),
        F.sum("live_births").cast("long").alias("births_total"),
        F.sum("deaths").cast("long").alias("deaths_total"),
        F.count("sex").alias("rows"),
    )


def national_total_check(rows: DataFrame, national: str = "Malaysia", value: str = "students") -> DataFrame:
    """National rows against the sum of all other areas, per year and sex.

    ``rows`` has cleaned ``state`` and ``sex``, ``year`` and the count.
    """
    is_national = F.coalesce(F.col("state") == national, F.lit(False))
    v = F.col(value)
    return rows.groupBy("year", "sex").agg(
        F.coalesce(F.sum(F.when(is_national, v)), F.lit(0)).cast("long").alias("national"),
        F.coalesce(F.sum(F.when(~is_national, v)), F.lit(0)).cast("long").alias("areas"),
    ).withColumn("difference", F.col("national") - F.col("areas"))


def total_detail_consistency(rows: DataFrame) -> DataFrame:
    """Per state, year, sex: sums of total rows, of detail rows and of all rows.

    ``rows`` has cleaned keys, stripped and lower-cased ``age`` and ``ethnicity``, and ``value``.
    """
    age, eth = F.col("age"), F.col("ethnicity")
    overall = config.TOTAL_AGE_LABEL
    is_total = F.coalesce((age == overall) & (eth == overall), F.lit(False))
    is_detail = F.coalesce((age != overall) & (eth != overall), F.lit(False))
    v = F.col("value")
    return rows.groupBy(*KEYS).agg(
        F.coalesce(F.sum(F.when(is_total, v)), F.lit(0.0)).alias("total"),
        F.coalesce(F.sum(F.when(is_detail, v)), F.lit(0.0)).alias("detail"),
        F.coalesce(F.sum(v), F.lit(0.0)).alias("all_rows"),
    )


def allocation_conservation(sums: DataFrame, allocated: DataFrame) -> DataFrame:
    """Per state and year with a Male, Female or Both sum: input total, output total, kept."""
    members = sums.filter(F.col("sex").isin(config.MALE, config.FEMALE, config.BOTH))
    before = members.groupBy("state", "year").agg(F.sum("count").alias("input_total"))
    after = allocated.groupBy("state", "year").agg(F.sum("count").alias("output_total"))
    out = before.join(after, ["state", "year"], "left").withColumn(
        "output_total", F.coalesce("output_total", F.lit(0.0))
    )
    return out.withColumn("kept", F.col("input_total") == F.col("output_total"))


def duplicate_rows(df: DataFrame, name: str) -> DataFrame:
    """All rows, distinct rows (every column equal; null equals null, NaN equals NaN)
    and the repeats."""
    groups = by_place(df).groupBy(*df.columns).agg(F.count(F.lit(1)).alias("copies"))
    counted = groups.agg(
        F.coalesce(F.sum("copies"), F.lit(0)).alias("rows"),
        F.count(F.lit(1)).alias("distinct_rows"),
    )
    return counted.select(
        F.lit(name).alias("table"),
        F.col("rows"),
        F.col("distinct_rows"),
        (F.col("rows") - F.col("distinct_rows")).alias("repeated"),
    )


def table_shape(df: DataFrame, name: str) -> DataFrame:
    """Row and column counts of one table."""
    return df.agg(F.count(F.lit(1)).alias("rows")).select(
        F.lit(name).alias("table"), F.col("rows"), F.lit(len(df.columns)).alias("columns")
    )


CELL = ("state", "district", "date", "sex", "age", "ethnicity")


def conflicting_cells(pop: DataFrame, measure: str = "population") -> DataFrame:
    """Cells published more than once with different values, per cleaned state and year.

    A cell conflicts when it holds two different values, null and NaN being one
    value ('missing'). Min, max and presence flags per cell decide this in one hash
    aggregate, without a distinct. Cells are counted by their raw state and date first, which
    leaves few labels to clean.
    """
    v = nan_to_null(F.col(measure))
    per_cell = by_place(pop).groupBy(*CELL).agg(
        F.min(v).alias("lo"),
        F.max(v).alias("hi"),
        F.count_if(v.isNull()).alias("missing"),
        F.count(v).alias("present"),
    )
    conflict = (F.col("lo") < F.col("hi")) | ((F.col("missing") > 0) & (F.col("present") > 0))
    counted = raw_groups(per_cell, F.count(F.lit(1)).alias("cells"), F.count_if(conflict).alias("conflicting"), keys=("state", "date"))
    cells = counted.select(
        normalize_region("state").alias("state"),
        year_of_date("date", month_first=False).alias("year"),
        "cells",
        "conflicting",
    )
    return cells.groupBy("state", "year").agg(F.sum("cells").alias("cells"), F.sum("conflicting").alias("conflicting"))


def union_all(frames: list[DataFrame]) -> DataFrame:
    """Bag union by column name; a frame may lack columns or be empty."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)


def first_rows(df: DataFrame, order: list[Column | str], n: int) -> DataFrame:
    """First ``n`` rows in a total order (top-k: Spark keeps only ``n`` per task)."""
    return df.orderBy(*order).limit(n)
