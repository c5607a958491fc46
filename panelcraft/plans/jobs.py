"""Runnable jobs: each reads the raw tables under ``base_dir`` and returns its result.

Every job has the signature ``(spark, base_dir) -> DataFrame``. Jobs whose
result is a published table write it (overwriting) under the session's output
folder (see ``panelcraft.session.output_root``) and return what was written,
so later actions read the files instead of recomputing the plan.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcraft.config import DEFAULT_DOMAIN, DEFAULT_RULES, Domain, LabelRules
from panelcraft.functions import (
    clean_label,
    nan_to_null,
    net_change,
    normalize_category,
    normalize_region,
    rate_guarded,
    rate_unguarded,
    stringify,
    strip,
    title_case,
    to_number_lenient,
    year_lenient,
    year_of_date,
    year_strict,
)
from panelcraft.operators import allocate as alloc
from panelcraft.operators import quality
from panelcraft.operators.clean import (
    KEYS,
    RAW_KEYS,
    clean_cube,
    in_domain,
    mark_total_slice,
    raw_groups,
    raw_sums,
    sum_by_keys,
)
from panelcraft.operators.panel import (
    attach_position,
    complete_panel,
    key_grid,
    order_by_position,
    pivot_members,
    split_total_detail as tag_total_detail,
)
from panelcraft.operators.schema import (
    MEASURED_DATASETS,
    COUNT_DATASETS,
    STUDENTS,
    NamedColumns,
    describe_files,
    explode_lines,
    first_numeric_index,
    line_year,
    year_column_index,
)
from panelcraft.plans import landing as landing_plan
from panelcraft.plans import csv_folder, federation, panels, revisions, vitals
from panelcraft.session import cut_lineage, output_path
from panelcraft.sources import csvio
from panelcraft.sources import landing as landing_src
from panelcraft.sources import tables as T
from panelcraft.sources.tables import Sources

log = logging.getLogger("panelcraft")

CUBE_COLUMNS = ("state", "date", "sex", "population")
COUNT_COLUMNS = ("state", "date", "sex", "abs")


def _out(spark: SparkSession, base_dir: str, name: str) -> str:
    return output_path(spark, name, base_dir)


def _publish_panel(spark: SparkSession, base_dir: str, name: str, panel: DataFrame, bom: bool = True) -> DataFrame:
    """Write a bounded panel in reporting order as one CSV file and return it read back."""
    ordered = order_by_position(panel).drop("position")
    return csvio.write_and_read_back(ordered, _out(spark, base_dir, name), bom=bom, single_file=True)


def _report(spark: SparkSession, base_dir: str, name: str, report: DataFrame, limit: int = 50) -> DataFrame:
    """Write a small report as CSV and log its rows; returns it read back."""
    out = csvio.write_and_read_back(report, _out(spark, base_dir, name), single_file=True)
    for row in out.limit(limit).collect():
        log.info("%s: %s", name, row.asDict())
    return out


def _warn_coverage(coverage: DataFrame) -> None:
    for row in coverage.filter("warn").collect():
        log.warning("panel %s has %d rows, expected %d", row["panel"], row["actual"], row["expected"])


# ---------------------------------------------------------------- vital rates


def population_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Total population per state, district and year (2000-2019) from the cube's total
    rows, labels as delivered; an unparseable date in the slice fails the job."""
    pop = Sources(spark, base_dir).population("state", "district", "date", "sex", "age", "ethnicity", "population")
    path = _out(spark, base_dir, "population_totals")
    vitals.population_totals(pop).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def vital_rates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Births, deaths, crude rates per 1000 and natural increase on population_totals rows."""
    src = Sources(spark, base_dir)
    totals = population_totals(spark, base_dir)
    counts = ("state", "district", "date", "sex", "ethnicity", "abs")
    out = vitals.vital_rates(totals, src.births(*counts), src.deaths(*counts))
    path = _out(spark, base_dir, "vital_rates")
    out.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def project_rename(spark: SparkSession, base_dir: str) -> DataFrame:
    """Births total slice reduced to state, district, year and ``live_births`` (all years)."""
    births = Sources(spark, base_dir).births("state", "district", "date", "sex", "ethnicity", "abs")
    return vitals.count_totals(births, "live_births")


def filter_total_slice(spark: SparkSession, base_dir: str) -> DataFrame:
    """The cube's total rows (sex both, age and ethnicity overall), all columns."""
    pop = Sources(spark, base_dir).population()
    return mark_total_slice(pop).filter("in_slice").drop("in_slice")


def year_strict_dates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Year of every distinct date text of the population total slice; fails on a bad date."""
    pop = Sources(spark, base_dir).population("date", "sex", "age", "ethnicity")
    dates = mark_total_slice(pop).filter("in_slice").select("date").filter(F.col("date").isNotNull())
    dates = dates.filter(strip("date") != "").distinct()
    # The filter reads every year, so a bad date also fails a job that only counts rows.
    return dates.select("date", year_strict("date").alias("year")).filter("year IS NOT NULL")


def year_lenient_dates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Year of every distinct date text (null included) of the three cubes, else null."""
    src = Sources(spark, base_dir)
    dates = src.population("date").union(src.births("date")).union(src.deaths("date")).distinct()
    return dates.select("date", year_lenient("date").alias("year"))


def csv_sink(spark: SparkSession, base_dir: str) -> DataFrame:
    """Population totals written as headed UTF-8 CSV (no mark), and read back."""
    totals = population_totals(spark, base_dir)
    return csvio.write_and_read_back(totals, _out(spark, base_dir, "population_totals_csv"))


# ---------------------------------------------------------------- labels


def clean_label_census(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every raw sex, age and ethnicity text with its cleaned form and row count."""
    pop = Sources(spark, base_dir).population("sex", "age", "ethnicity")
    stacked = pop.unpivot([], ["sex", "age", "ethnicity"], "column", "raw")
    counted = stacked.groupBy("column", "raw").agg(F.count(F.lit(1)).alias("rows"))
    return counted.select("column", "raw", clean_label("raw").alias("cleaned"), "rows")


def title_case_states(spark: SparkSession, base_dir: str) -> DataFrame:
    """Title-cased form of every distinct state text of the population cube."""
    states = Sources(spark, base_dir).population("state").filter(F.col("state").isNotNull()).distinct()
    return states.select(F.col("state").alias("raw"), title_case("state").alias("titled"))


def _all_labels(spark: SparkSession, base_dir: str, column: str) -> DataFrame:
    src = Sources(spark, base_dir)
    frames = [src.population(column), src.births(column), src.deaths(column), src.enrolment(column)]
    labels = frames[0]
    for f in frames[1:]:
        labels = labels.union(f)
    return labels.filter(F.col(column).isNotNull()).distinct().withColumnRenamed(column, "raw")


def normalize_region_labels(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every raw state label of all source tables with its normalised region name."""
    return _all_labels(spark, base_dir, "state").select("raw", normalize_region("raw").alias("region"))


def normalize_category_labels(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every raw sex label of all source tables mapped to Male, Female, Both or another label."""
    return _all_labels(spark, base_dir, "sex").select("raw", normalize_category("raw").alias("category"))


def stringify_label(spark: SparkSession, base_dir: str) -> DataFrame:
    """Population rows per cleaned state and sex, missing labels kept as ``Nan``."""
    pop = Sources(spark, base_dir).population("state", "sex")
    # Count per raw pair first; the labels are then cleaned on a few hundred rows.
    raw = pop.groupBy("state", "sex").agg(F.count(F.lit(1)).alias("rows"))
    keyed = raw.select(
        normalize_region(stringify("state")).alias("state"),
        normalize_category(stringify("sex")).alias("sex"),
        "rows",
    )
    return keyed.groupBy("state", "sex").agg(F.sum("rows").alias("rows"))


# ---------------------------------------------------------------- cleaning and grouping


def group_sum(spark: SparkSession, base_dir: str) -> DataFrame:
    """Population per cleaned state, year and sex over every cube row; null keys dropped."""
    pop = Sources(spark, base_dir).population(*CUBE_COLUMNS)
    return sum_by_keys(clean_cube(raw_sums(pop, "population"), "population", "drop"), "population")


def distinct_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct cleaned (state, year, sex) keys of the population cube."""
    found = raw_groups(Sources(spark, base_dir).population(*RAW_KEYS))
    return clean_cube(found.withColumn("population", F.lit(0.0)), "population", "text").select(*KEYS).distinct()


def filter_domain(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cleaned population rows inside the default states, years and sexes."""
    pop = Sources(spark, base_dir).population("state", "date", "sex", "age", "ethnicity", "population")
    rows = clean_cube(pop, "population", "text", keep=("age", "ethnicity"))
    return rows.filter(in_domain(DEFAULT_DOMAIN)).select(
        "state", "year", "sex", "age", "ethnicity", F.col("value").alias("population")
    )


def table_shape(spark: SparkSession, base_dir: str) -> DataFrame:
    """Row and column counts of each raw source table."""
    src = Sources(spark, base_dir)
    return quality.union_all([quality.table_shape(src.table(name), name) for name in T.SOURCE_TABLES])


def duplicate_rows_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact repeated rows in each raw cube and the enrolment table."""
    src = Sources(spark, base_dir)
    names = (T.POPULATION, T.BIRTHS, T.DEATHS, T.ENROLMENT)
    return quality.union_all([quality.duplicate_rows(src.table(n), n) for n in names])


def conflicting_cells(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cube cells published more than once with different values, per cleaned state and year."""
    pop = Sources(spark, base_dir).population(*quality.CELL, "population")
    return quality.conflicting_cells(pop)


def total_detail_consistency(spark: SparkSession, base_dir: str) -> DataFrame:
    """Population of total rows against detail rows and against all rows together."""
    pop = Sources(spark, base_dir).population("state", "date", "sex", "age", "ethnicity", "population")
    rows = clean_cube(raw_sums(pop, "population", "age", "ethnicity"), "population", "drop", keep=("age", "ethnicity"))
    cleaned = rows.withColumns({"age": clean_label("age"), "ethnicity": clean_label("ethnicity")})
    return quality.total_detail_consistency(cleaned)


def _raw_student_sums(spark: SparkSession, base_dir: str) -> DataFrame:
    """Enrolment summed per raw (state, year, sex); labels are cleaned after this, on
    one row per raw label pair instead of one per school row."""
    enrol = Sources(spark, base_dir).enrolment("state", "year", "sex", "students")
    return enrol.filter(F.col("year").isNotNull()).groupBy("state", "year", "sex").agg(
        F.sum("students").alias("students")
    )


def students_by_state(spark: SparkSession, base_dir: str) -> DataFrame:
    """Primary enrolment summed per cleaned state, year and sex (national rows included)."""
    raw = _raw_student_sums(spark, base_dir)
    keyed = raw.select(
        normalize_region(stringify("state")).alias("state"),
        "year",
        normalize_category(stringify("sex")).alias("sex"),
        "students",
    )
    return keyed.groupBy(*KEYS).agg(F.coalesce(F.sum("students"), F.lit(0)).cast("long").alias("students"))


def national_total_check(spark: SparkSession, base_dir: str) -> DataFrame:
    """National enrolment rows against the sum of all area rows, per year and sex."""
    raw = _raw_student_sums(spark, base_dir)
    rows = raw.select(
        normalize_region("state").alias("state"), "year", normalize_category("sex").alias("sex"), "students"
    )
    return quality.national_total_check(rows).select("year", "sex", "national", "areas", "difference")


# ---------------------------------------------------------------- panels


def _cubes(spark: SparkSession, base_dir: str):
    src = Sources(spark, base_dir)
    return src.population(*CUBE_COLUMNS), src.births(*COUNT_COLUMNS), src.deaths(*COUNT_COLUMNS)


def population_panel(spark: SparkSession, base_dir: str) -> DataFrame:
    """Complete default-domain population panel by sex, zero-filled; written as CSV with a mark."""
    pop = Sources(spark, base_dir).population(*CUBE_COLUMNS)
    panel = panels.build_population_panel(spark, pop).select("position", "state", "year", "sex", "population")
    return _publish_panel(spark, base_dir, "population_panel", panel)


def gender_panel(spark: SparkSession, base_dir: str) -> DataFrame:
    """Population panel with allocated births and deaths, guarded rates and natural increase."""
    panel = panels.build_gender_panel(spark, *_cubes(spark, base_dir))
    return _publish_panel(spark, base_dir, "gender_panel", panel)


def csv_sink_bom(spark: SparkSession, base_dir: str) -> DataFrame:
    """The gender panel written as CSV with a byte-order mark in every file, read back."""
    panel = order_by_position(panels.build_gender_panel(spark, *_cubes(spark, base_dir))).drop("position")
    return csvio.write_and_read_back(panel, _out(spark, base_dir, "gender_panel_bom"), bom=True)


def gender_panel_corrected(spark: SparkSession, base_dir: str) -> DataFrame:
    """The gender panel with totals not double counted, Both only filling gaps, aliases
    applied and rates per 1000 persons."""
    src = Sources(spark, base_dir)
    pop = src.population("state", "date", "sex", "age", "ethnicity", "population")
    counts = ("state", "date", "sex", "ethnicity", "abs")
    panel = panels.build_gender_panel_corrected(spark, pop, src.births(*counts), src.deaths(*counts), src.aliases())
    return _publish_panel(spark, base_dir, "gender_panel_corrected", panel)


def _resilient(
    spark: SparkSession, base_dir: str, split: bool = True, domain: Domain = DEFAULT_DOMAIN, rules: LabelRules = DEFAULT_RULES
) -> DataFrame:
    return panels.build_resilient_panel(spark, *_cubes(spark, base_dir), domain, split, rules)


def _resilient_reports(spark: SparkSession, base_dir: str, name: str, panel: DataFrame, domain: Domain) -> None:
    coverage = _report(spark, base_dir, f"{name}_coverage", quality.coverage_row(panel, name, domain.size))
    _warn_coverage(coverage)
    measures = ("population", "live_births", "deaths")
    _report(spark, base_dir, f"{name}_zero_missing", quality.zero_missing_counts(panel, measures))
    _report(spark, base_dir, f"{name}_missing_combos", _missing_combos(spark, panel, domain=domain))


def resilient_panel(
    spark: SparkSession, base_dir: str, domain: Domain = DEFAULT_DOMAIN, split: bool = True, rules: LabelRules = DEFAULT_RULES
) -> DataFrame:
    """One-pass panel of ``domain`` with resilient allocation, its diagnostics file and
    quality reports (coverage, zero and missing counts, missing combinations)."""
    panel = _publish_panel(spark, base_dir, "resilient_panel", _resilient(spark, base_dir, split, domain, rules))
    csvio.write_csv(quality.merge_diagnostics(panel), _out(spark, base_dir, "merge_diagnostics"), single_file=True)
    _resilient_reports(spark, base_dir, "resilient_panel", panel, domain)
    return panel


def resilient_panel_unsplit(spark: SparkSession, base_dir: str) -> DataFrame:
    """The resilient panel with total splitting off: only reported Male and Female counts."""
    panel = _publish_panel(spark, base_dir, "resilient_panel_unsplit", _resilient(spark, base_dir, split=False))
    csvio.write_csv(
        quality.merge_diagnostics(panel), _out(spark, base_dir, "merge_diagnostics_unsplit"), single_file=True
    )
    return panel


def rate_panel_per_person(spark: SparkSession, base_dir: str) -> DataFrame:
    """The resilient panel in persons: every population source is converted by its declared
    unit. Sources without one are left out and reported with their row counts."""
    src = Sources(spark, base_dir)
    published = (
        src.population(*CUBE_COLUMNS)
        .withColumn("source", F.lit(T.POPULATION))
        .unionByName(src.table(T.REGIONAL, "source", *CUBE_COLUMNS))
    )
    units = src.table(T.UNITS, "source", "persons_per_unit")
    undeclared = published.groupBy("source").agg(F.count(F.lit(1)).alias("rows")).join(units, "source", "left_anti")
    _report(spark, base_dir, "population_without_unit", undeclared)
    persons = raw_sums(published, "population", "source").join(units, "source")
    persons = persons.withColumn("population", F.col("population") * F.col("persons_per_unit"))
    panel = panels.build_resilient_panel(spark, persons, *_cubes(spark, base_dir)[1:])
    return _publish_panel(spark, base_dir, "rate_panel_per_person", panel)


def federation_panel(
    spark: SparkSession, base_dir: str, settings: federation.PanelSettings = federation.PanelSettings()
) -> DataFrame:
    """The panel to publish for all states, years and sexes of ``settings``, each cell counted
    once in its latest release; reports its coverage."""
    src = Sources(spark, base_dir)
    pop = src.population("state", "district", "date", "sex", "age", "ethnicity", "released_at", "population")
    counts = ("state", "district", "date", "sex", "ethnicity", "released_at", "abs")
    panel = federation.federation_panel(spark, pop, src.births(*counts), src.deaths(*counts), src.aliases(), settings)
    out = _publish_panel(spark, base_dir, "federation_panel", panel)
    size = settings.domain.size
    _warn_coverage(_report(spark, base_dir, "federation_panel_coverage", quality.coverage_row(out, "federation_panel", size, size)))
    return out


def enrolment_parity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Primary enrolment of boys and girls against the children of each district and year."""
    src = Sources(spark, base_dir)
    pop = src.population("state", "district", "date", "sex", "age", "ethnicity", "released_at", "population")
    return federation.enrolment_parity(src.enrolment("year", "sex", "state", "district", "students"), pop, src.aliases())


def revision_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every release of each published population cell, with its change against the one before."""
    return revisions.revision_history(Sources(spark, base_dir).population(*revisions.CELL, "released_at", "population"))


def population_vintages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Total population per state and year as it stood at the end of each publication year."""
    return revisions.population_vintages(Sources(spark, base_dir).population(*revisions.CELL, "released_at", "population"))


def merge_diagnostics(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per state and year totals of the resilient panel and its row count; written as CSV."""
    panel = _publish_panel(spark, base_dir, "resilient_panel", _resilient(spark, base_dir))
    diag = quality.merge_diagnostics(panel)
    return csvio.write_and_read_back(diag, _out(spark, base_dir, "merge_diagnostics"), single_file=True)


def enrolment_panel(spark: SparkSession, base_dir: str) -> DataFrame:
    """Observed population keys with births, deaths and students; reports coverage and zero counts."""
    src = Sources(spark, base_dir)
    pop, births, deaths = _cubes(spark, base_dir)
    panel = panels.build_enrolment_panel(pop, births, deaths, src.enrolment("state", "year", "sex", "students"))
    grid = key_grid(spark, DEFAULT_DOMAIN)
    out = _publish_panel(spark, base_dir, "enrolment_panel", attach_position(panel, grid))
    coverage = _report(
        spark, base_dir, "enrolment_panel_coverage", quality.coverage_row(out, "enrolment_panel", DEFAULT_DOMAIN.size)
    )
    _warn_coverage(coverage)
    _report(spark, base_dir, "enrolment_panel_zero_counts", quality.zero_missing_counts(out, ("live_births", "deaths")))
    return out


def coverage_check(spark: SparkSession, base_dir: str) -> DataFrame:
    """Expected against actual rows of the resilient and enrolment panels; warns below 300."""
    students = Sources(spark, base_dir).enrolment("state", "year", "sex", "students")
    sums = panels.measure_sums(panels.enrolment_inputs(*_cubes(spark, base_dir), students), DEFAULT_DOMAIN)
    vital = (panels.measure(sums, "population", "population"), panels.measure(sums, "births"), panels.measure(sums, "deaths"))
    resilient = panels.resilient_from_sums(spark, *vital)
    enrolment = panels.enrolment_from_sums(*vital, panels.measure(sums, "students"))
    report = quality.union_all(
        [
            quality.coverage_row(resilient, "resilient_panel", DEFAULT_DOMAIN.size),
            quality.coverage_row(enrolment, "enrolment_panel", DEFAULT_DOMAIN.size),
        ]
    )
    out = _report(spark, base_dir, "coverage_check", report)
    _warn_coverage(out)
    return out


def panel_order(spark: SparkSession, base_dir: str) -> DataFrame:
    """The gender panel numbered 1..320 in reporting order."""
    panel = panels.build_gender_panel(spark, *_cubes(spark, base_dir))
    return order_by_position(panel)


def preview_limit(spark: SparkSession, base_dir: str, n: int = 10) -> DataFrame:
    """First ``n`` rows of the ordered gender panel."""
    return panel_order(spark, base_dir).filter(F.col("position") <= n)


def filter_zero_or_null(spark: SparkSession, base_dir: str) -> DataFrame:
    """Resilient panel rows whose population is zero or missing."""
    return quality.zero_or_missing(_resilient(spark, base_dir).drop("position"))


def _missing_combos(spark: SparkSession, panel: DataFrame, n: int = 20, domain: Domain = DEFAULT_DOMAIN) -> DataFrame:
    keys = quality.zero_or_missing(panel).select(*KEYS).distinct()
    ranked = attach_position(keys, key_grid(spark, domain))
    return quality.first_rows(ranked, ["position"], n).select(*KEYS)


def missing_combos(spark: SparkSession, base_dir: str) -> DataFrame:
    """First twenty resilient-panel keys, in panel order, with zero or missing population."""
    return _missing_combos(spark, _resilient(spark, base_dir))


def rate_unguarded_panel(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rates per 1000 on the resilient panel keeping infinities for a zero population."""
    panel = _resilient(spark, base_dir)
    return panel.select(
        *KEYS,
        rate_unguarded("live_births", "population").alias("birth_rate"),
        rate_unguarded("deaths", "population").alias("death_rate"),
    )


# ---------------------------------------------------------------- unfilled joins


def left_join_measures(spark: SparkSession, base_dir: str) -> DataFrame:
    """Population panel with summed (unsplit) births and deaths; null where none."""
    pop, births, deaths = _cubes(spark, base_dir)
    base = panels.build_population_panel(spark, pop)
    b = panels.count_sums(births, "drop", DEFAULT_DOMAIN).withColumnRenamed("count", "live_births")
    d = panels.count_sums(deaths, "drop", DEFAULT_DOMAIN).withColumnRenamed("count", "deaths")
    joined = base.join(F.broadcast(b.filter(in_domain(DEFAULT_DOMAIN))), list(KEYS), "left").join(
        F.broadcast(d.filter(in_domain(DEFAULT_DOMAIN))), list(KEYS), "left"
    )
    return joined.select(*KEYS, "population", "live_births", "deaths")


def rate_guarded_measures(spark: SparkSession, base_dir: str) -> DataFrame:
    """Guarded rates per 1000 on the unfilled joined measures."""
    j = left_join_measures(spark, base_dir)
    return j.select(
        *KEYS,
        rate_guarded("live_births", "population").alias("births_per_1000"),
        rate_guarded("deaths", "population").alias("deaths_per_1000"),
    )


def net_change_measures(spark: SparkSession, base_dir: str) -> DataFrame:
    """Births minus deaths on the unfilled joined measures."""
    j = left_join_measures(spark, base_dir)
    return j.select(*KEYS, net_change("live_births", "deaths").alias("natural_increase"))


def zero_missing_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Zero and missing rows per measure of the unfilled joined panel."""
    return quality.zero_missing_counts(left_join_measures(spark, base_dir), ("population", "live_births", "deaths"))


def complete_births(spark: SparkSession, base_dir: str) -> DataFrame:
    """Unsplit births on the complete default grid, gaps zero-filled."""
    births = Sources(spark, base_dir).births(*COUNT_COLUMNS)
    sums = panels.count_sums(births, "drop", DEFAULT_DOMAIN).withColumnRenamed("count", "live_births")
    grid = key_grid(spark, DEFAULT_DOMAIN)
    return complete_panel(grid, sums, DEFAULT_DOMAIN, fill={"live_births": 0.0}).select(*KEYS, "live_births")


# ---------------------------------------------------------------- allocation steps


def _birth_sums(spark: SparkSession, base_dir: str, missing: str = "drop") -> DataFrame:
    return panels.count_sums(Sources(spark, base_dir).births(*COUNT_COLUMNS), missing)


def _panel_weights(spark: SparkSession, base_dir: str) -> DataFrame:
    pop = Sources(spark, base_dir).population(*CUBE_COLUMNS)
    return panels.member_weights(panels.build_population_panel(spark, pop))


def allocate_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Births per state, year and sex with every Both total split by population share."""
    return alloc.allocate_totals(
        _birth_sums(spark, base_dir), _panel_weights(spark, base_dir), alloc.STANDARD, broadcast_weights=True
    )


def allocate_totals_resilient(spark: SparkSession, base_dir: str) -> DataFrame:
    """Births with the resilient split: weights from all population sums, second fallback, truncated remainder."""
    pop = Sources(spark, base_dir).population(*CUBE_COLUMNS)
    weights = pivot_members(panels.population_sums(pop, "text"), "population")
    return alloc.allocate_totals(_birth_sums(spark, base_dir, "text"), weights, alloc.RESILIENT)


def lookup_weights(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every Both birth total with the Male and Female population of its state and year."""
    return alloc.lookup_weights(
        alloc.totals(_birth_sums(spark, base_dir)), _panel_weights(spark, base_dir), broadcast_weights=True
    )


def _steps(spark: SparkSession, base_dir: str, births: DataFrame | None = None) -> DataFrame:
    sums = _birth_sums(spark, base_dir) if births is None else births
    return alloc.allocation_steps(sums, _panel_weights(spark, base_dir), alloc.STANDARD, broadcast_weights=True)


def share_with_fallback(spark: SparkSession, base_dir: str) -> DataFrame:
    """Male share used to split each Both birth total (105/205 without usable weights)."""
    return _steps(spark, base_dir).select("state", "year", "male_share")


def round_with_remainder(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whole male part of each Both birth total (half to even) and the female remainder."""
    return _steps(spark, base_dir).select("state", "year", "total", "male", "female")


def unpivot_members(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each split Both total as one row per member sex."""
    return alloc.allocated_rows(_steps(spark, base_dir))


def union_all(spark: SparkSession, base_dir: str) -> DataFrame:
    """Reported Male/Female birth sums and the allocated parts, tagged by source."""
    births = cut_lineage(_birth_sums(spark, base_dir))
    reported = alloc.members(births).withColumn("source", F.lit("reported"))
    allocated = alloc.allocated_rows(_steps(spark, base_dir, births)).withColumn("source", F.lit("allocated"))
    return quality.union_all([reported, allocated])


def split_total_detail(spark: SparkSession, base_dir: str) -> DataFrame:
    """Both birth totals tagged 'total', Male and Female sums tagged 'member'."""
    return tag_total_detail(_birth_sums(spark, base_dir))


def pivot_mean(spark: SparkSession, base_dir: str) -> DataFrame:
    """Wide weight table: mean Male and Female population sums per state and year."""
    pop = Sources(spark, base_dir).population(*CUBE_COLUMNS)
    return pivot_members(panels.population_sums(pop, "text"), "population")


def fill_zero_cast(spark: SparkSession, base_dir: str) -> DataFrame:
    """Allocated births on the 320-cell grid, missing cells 0, truncated to whole numbers."""
    allocated = allocate_totals(spark, base_dir)
    grid = key_grid(spark, DEFAULT_DOMAIN)
    cells = complete_panel(grid, allocated, DEFAULT_DOMAIN)
    return cells.select(*KEYS, F.coalesce("count", F.lit(0.0)).cast("long").alias("live_births"))


def allocation_conservation_check(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per state and year, whether splitting Both births kept the total count."""
    sums = cut_lineage(_birth_sums(spark, base_dir))
    allocated = alloc.allocate_totals(sums, _panel_weights(spark, base_dir), alloc.STANDARD, broadcast_weights=True)
    return quality.allocation_conservation(sums, allocated)


# ---------------------------------------------------------------- delivered files


def _parsed(spark: SparkSession, base_dir: str) -> DataFrame:
    files = Sources(spark, base_dir).landing("file_id", "path", "dataset", "received_at", "content")
    return landing_src.parse_files(files)


def _described(spark: SparkSession, base_dir: str) -> DataFrame:
    return describe_files(_parsed(spark, base_dir))


def csv_scan(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every delivered file's fields keyed by file, data line and header column."""
    return landing_src.cells(_parsed(spark, base_dir))


def csv_scan_encoding(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per delivered file: byte-order mark, chosen encoding, header and data line count."""
    return _parsed(spark, base_dir).select("file_id", "bom", "encoding", "header", F.col("data_lines").cast("int"))


def resolve_measure(spark: SparkSession, base_dir: str) -> DataFrame:
    """Measure column of each population, births or deaths file."""
    d = _described(spark, base_dir).filter(F.col("dataset").isin(*MEASURED_DATASETS))
    return d.select("file_id", "dataset", "measure")


def resolve_first_numeric(spark: SparkSession, base_dir: str) -> DataFrame:
    """First numeric column of each births or deaths file, year columns included."""
    d = _parsed(spark, base_dir).filter(F.col("dataset").isin(*COUNT_DATASETS))
    return d.select("file_id", F.get(F.col("header"), first_numeric_index(exclude_year=False)).alias("column"))


def detect_year_column(spark: SparkSession, base_dir: str) -> DataFrame:
    """First column of each file in which any field is exactly four digits."""
    return _parsed(spark, base_dir).select("file_id", F.get(F.col("header"), year_column_index()).alias("column"))


def derive_year(spark: SparkSession, base_dir: str) -> DataFrame:
    """Year of every data line of the population files."""
    keep = (F.col("dataset") == "population") & F.col("year_at").isNotNull()
    lines = explode_lines(_described(spark, base_dir), keep, ("file_id", "year_at", "year_mode"))
    return lines.select("file_id", (F.col("pos") + 1).cast("int").alias("line"), line_year(F.col("fields")).cast("int").alias("year"))


def standardize_headers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Headers of each students file mapped to year, sex, state and students."""
    d = _described(spark, base_dir).filter(F.col("dataset") == STUDENTS)
    pairs = F.arrays_zip(F.col("header").alias("header"), F.col("standard").alias("standard"))
    return d.select("file_id", F.posexplode(pairs).alias("pos", "pair")).select(
        "file_id",
        (F.col("pos") + 1).cast("int").alias("position"),
        F.col("pair.header").alias("header"),
        F.col("pair.standard").alias("standard"),
    )


def default_missing_columns(spark: SparkSession, base_dir: str) -> DataFrame:
    """Students files lacking a count column (count taken as 0) or a sex column (sex Both)."""
    d = _described(spark, base_dir).filter(F.col("dataset") == STUDENTS)
    no_count = ~F.array_contains("standard", "students")
    no_sex = ~F.array_contains("standard", "sex")
    return d.select("file_id", no_count.alias("students_defaulted"), (no_count & no_sex).alias("sex_defaulted"))


def to_number_lenient_texts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every distinct text of the chosen measure columns with the number it denotes."""
    keep = F.col("dataset").isin(*MEASURED_DATASETS) & F.col("measure_at").isNotNull()
    lines = explode_lines(_described(spark, base_dir), keep, ("measure_at",))
    texts = lines.select(F.get(F.col("fields"), F.col("measure_at")).alias("text"))
    texts = texts.filter(F.col("text").isNotNull()).distinct()
    return texts.select("text", to_number_lenient("text").alias("value"))


def landing_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every delivered file as canonical long rows, written partitioned by dataset; files
    without a measure or year column are listed as rejected."""
    files = Sources(spark, base_dir).landing("file_id", "path", "dataset", "received_at", "content")
    rows, rejected = landing_plan.ingest(files)
    path = _out(spark, base_dir, "landing_canonical")
    rows.write.mode("overwrite").partitionBy("dataset").parquet(path)
    rejected.write.mode("overwrite").parquet(_out(spark, base_dir, "landing_rejected"))
    return spark.read.parquet(path).select(*landing_plan.CANONICAL_COLUMNS)


def csv_folder_ingest(spark: SparkSession, folder: str, named: tuple[NamedColumns, ...] = ()) -> DataFrame:
    """All CSV files under ``folder``, of any size, as canonical long rows, written partitioned
    by dataset; files without a measure or year column are listed as rejected."""
    rows, rejected = csv_folder.ingest(spark, folder, named)
    path = _out(spark, folder, "folder_canonical")
    rows.write.mode("overwrite").partitionBy("dataset").parquet(path)
    rejected.write.mode("overwrite").parquet(_out(spark, folder, "folder_rejected"))
    return spark.read.schema(rows.schema).parquet(path).select(*landing_plan.CANONICAL_COLUMNS)


def _landing_sums(canonical: DataFrame, dataset: str, name: str) -> DataFrame:
    rows = landing_plan.as_cube(canonical, dataset, "value").filter(in_domain(DEFAULT_DOMAIN, sexes=False))
    return sum_by_keys(rows, name)


def landing_resilient_panel(spark: SparkSession, base_dir: str) -> DataFrame:
    """The resilient panel built from delivered CSV files instead of the cube tables."""
    canonical = landing_ingest(spark, base_dir)
    panel = panels.resilient_from_sums(
        spark,
        _landing_sums(canonical, "population", "population"),
        _landing_sums(canonical, "births", "count"),
        _landing_sums(canonical, "deaths", "count"),
    )
    return _publish_panel(spark, base_dir, "landing_resilient_panel", panel)


def landing_enrolment_panel(spark: SparkSession, base_dir: str) -> DataFrame:
    """The enrolment panel built from delivered CSV files, each with its own discovered
    headers and year column."""
    canonical = landing_ingest(spark, base_dir)
    panel = panels.enrolment_from_sums(
        _landing_sums(canonical, "population", "population"),
        _landing_sums(canonical, "births", "count"),
        _landing_sums(canonical, "deaths", "count"),
        _landing_sums(canonical, "students", "count"),
    )
    grid = key_grid(spark, DEFAULT_DOMAIN)
    return _publish_panel(spark, base_dir, "landing_enrolment_panel", attach_position(panel, grid))


def landing_rejected_files(spark: SparkSession, base_dir: str) -> DataFrame:
    """Delivered files that give no rows, with the reason (no measure or no year column)."""
    files = Sources(spark, base_dir).landing("file_id", "path", "dataset", "received_at", "content")
    _, rejected = landing_plan.ingest(files)
    return rejected


def state_year_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per domain state and year: how many cleaned rows each of population, births and
    deaths delivered, and how many carry a value. A panel cell that is 0 because nothing
    arrived shows here as 0 rows."""
    pop, births, deaths = _cubes(spark, base_dir)
    inputs = {"population": (pop, "population"), "births": (births, "abs"), "deaths": (deaths, "abs")}
    counts = (F.count(F.lit(1)).alias("rows"), F.count(nan_to_null(F.col("raw_value"))).alias("values"))
    groups = raw_groups(panels.stacked_rows(inputs), *counts, keys=("measure", "state", "date"))
    rows = groups.select("measure", normalize_region(stringify("state")).alias("state"), year_of_date("date", month_first=False).alias("year"), "rows", "values")
    rows = rows.filter(in_domain(DEFAULT_DOMAIN, sexes=False))
    counted = rows.groupBy("state", "year").agg(
        *[F.sum(F.when(F.col("measure") == m, F.col(kind))).alias(f"{m}_{kind}") for m in inputs for kind in ("rows", "values")]
    )
    state_years = key_grid(spark, DEFAULT_DOMAIN).select("state", "year").distinct()
    out = state_years.join(F.broadcast(counted), ["state", "year"], "left")
    counts = [f"{m}_{kind}" for m in inputs for kind in ("rows", "values")]
    return out.fillna(0, subset=counts).select("state", "year", *[F.col(c).cast("long") for c in counts])
