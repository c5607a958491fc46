"""Schema discovery on delivered files: which column holds the measure, the year,
the state and the sex. Works on parsed file rows (``sources.landing.parse_files``),
as expressions over each file's own header and lines.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelcraft import config
from panelcraft.functions import is_decimal_number, normalize_category, normalize_region, to_number_lenient, to_whole_number, year_lenient
from panelcraft.functions.numbers import FOUR_DIGITS
from panelcraft.sources.landing import field, first_column, header_index

COUNT_DATASETS = ("births", "deaths")
#: What reading a file's lines needs to know of the file.
PER_FILE = ("file_id", "dataset", "measure_at", "year_mode", "year_at", "state_at", "sex_at", "age_at", "ethnicity_at")
MEASURED_DATASETS = ("population", "births", "deaths")
STUDENTS = "students"


@dataclass(frozen=True)
class NamedColumns:
    """Columns that a run names itself: files of ``dataset`` with both headers take their
    value from ``measure`` and their year, a whole number, from ``year``."""

    dataset: str
    measure: str
    year: str

    def applies(self) -> Column:
        headers = F.array_contains("header", self.measure) & F.array_contains("header", self.year)
        return (F.col("dataset") == self.dataset) & headers


def _numeric_column(i: Column) -> Column:
    """Every non-null field of column ``i`` is a decimal number (an all-null column counts)."""
    return F.forall(F.col("rows"), lambda r: F.get(r, i).isNull() | is_decimal_number(F.get(r, i)))


def _has_four_digits(i: Column) -> Column:
    return F.exists(F.col("rows"), lambda r: F.coalesce(F.get(r, i).rlike(FOUR_DIGITS), F.lit(False)))


def year_column_index() -> Column:
    """First column in which any field, as written, is exactly four ASCII digits."""
    return first_column(F.col("header"), _has_four_digits)


def first_numeric_index(exclude_year: bool) -> Column:
    """First numeric column, optionally skipping headers containing 'year' in any case."""
    def pred(i: Column) -> Column:
        ok = _numeric_column(i)
        if exclude_year:
            ok = ok & ~F.lower(F.get(F.col("header"), i)).contains("year")
        return ok
    return first_column(F.col("header"), pred)


def candidate_measure(candidates: dict[str, tuple[str, ...]] = config.MEASURE_CANDIDATES) -> Column:
    """First candidate header name present (exact, case-sensitive) for the file's dataset."""
    by_dataset = None
    for dataset, names in candidates.items():
        hit = F.coalesce(*[F.when(F.array_contains("header", n), F.lit(n)) for n in names])
        by_dataset = (F.when if by_dataset is None else by_dataset.when)(F.col("dataset") == dataset, hit)
    return by_dataset


def measure_name(numeric_at: Column) -> Column:
    """Measure column of a population, births or deaths file: a candidate name, else the
    column at ``numeric_at``, else null."""
    fallback = F.get(F.col("header"), numeric_at)
    return F.when(F.col("dataset").isin(*MEASURED_DATASETS), F.coalesce(candidate_measure(), fallback))


def _standard_name(h: Column) -> Column:
    low = F.lower(h)
    out = None
    for test, words, standard in config.STUDENT_HEADER_RULES:
        if test == "contains":
            cond = F.lit(False)
            for w in words:
                cond = cond | low.contains(w)
        else:
            cond = low.isin(*words)
        out = (F.when if out is None else out.when)(cond, F.lit(standard))
    return out.otherwise(h)


def standard_headers(year_at: Column) -> Column:
    """Students-file headers mapped by the ordered rules; without any year column, the
    column at ``year_at`` becomes year."""
    ruled = F.transform("header", _standard_name)
    fallback = F.transform(ruled, lambda s, i: F.when(year_at.isNotNull() & (i == year_at), F.lit("year")).otherwise(s))
    return F.when(F.array_contains(ruled, "year"), ruled).otherwise(fallback)


def describe_files(parsed: DataFrame) -> DataFrame:
    """``choose_columns`` for files that carry their own parsed lines."""
    return choose_columns(parsed, year_column_index(), first_numeric_index(exclude_year=True))


def choose_columns(files: DataFrame, digits_at: Column, numeric_at: Column, named: tuple[NamedColumns, ...] = ()) -> DataFrame:
    """Per file: the chosen measure, year, state, sex, age and ethnicity columns (0-based
    indexes), how its year is read, and the standard headers of students files.

    ``digits_at`` is the first column with a four-digit field, ``numeric_at`` the first numeric
    one not named a year. ``named`` columns go before any that are found.
    """
    header = F.col("header")
    is_students = F.col("dataset") == STUDENTS
    prefer = lambda value, found: reduce(lambda rest, n: F.when(n.applies(), value(n)).otherwise(rest), reversed(named), found)
    described = files.withColumns(
        {
            "standard": F.when(is_students, standard_headers(digits_at)),
            "year_column_at": digits_at,
            "measure": prefer(lambda n: F.lit(n.measure), measure_name(numeric_at)),
        }
    )
    date_at = header_index(header, "date")
    year_at = header_index(header, "year")
    std = F.col("standard")
    measure_at = F.when(is_students, header_index(std, STUDENTS)).otherwise(
        F.when(F.col("measure").isNotNull(), header_index(header, F.col("measure")))
    )
    year_mode = (
        F.when(is_students, F.when(header_index(std, "year").isNotNull(), F.lit("number")))
        .when(date_at.isNotNull(), F.lit("date"))
        .when(year_at.isNotNull(), F.lit("number"))
        .when((F.col("dataset") == "population") & F.col("year_column_at").isNotNull(), F.lit("number"))
    )
    year_source = (
        F.when(is_students, header_index(std, "year"))
        .when(date_at.isNotNull(), date_at)
        .when(year_at.isNotNull(), year_at)
        .when(F.col("dataset") == "population", F.col("year_column_at"))
    )
    return described.withColumns(
        {
            "measure_at": measure_at,
            "year_mode": prefer(lambda n: F.lit("number"), year_mode),
            "year_at": prefer(lambda n: header_index(header, n.year), year_source),
            "state_at": F.when(is_students, header_index(std, "state")).otherwise(header_index(header, "state")),
            "sex_at": F.when(is_students, header_index(std, "sex")).otherwise(header_index(header, "sex")),
            "age_at": F.when(~is_students, header_index(header, "age")),
            "ethnicity_at": F.when(~is_students, header_index(header, "ethnicity")),
        }
    )


def line_year(row: Column) -> Column:
    """Year of one data line under the file's year mode."""
    text = field(row, F.col("year_at"))
    return F.when(F.col("year_mode") == "date", year_lenient(text)).when(
        F.col("year_mode") == "number", to_whole_number(text)
    )


def rejection_reason() -> Column:
    """Why a file gives no rows: no measure column, or no year column."""
    return F.when(F.col("measure_at").isNull(), F.lit("no measure column")).when(
        F.col("year_at").isNull(), F.lit("no year column")
    )


def canonical_rows(described: DataFrame) -> DataFrame:
    """One row per data line of every accepted file, in the canonical long layout:
    file_id, line, dataset, state, year, sex, age, ethnicity, value."""
    return canonical_lines(explode_lines(described, rejection_reason().isNull(), PER_FILE))


def canonical_lines(lines: DataFrame) -> DataFrame:
    """Data lines (``pos`` from 0, ``fields``) with their file's chosen columns, in the canonical layout."""
    row = F.col("fields")
    return lines.select(
        "file_id",
        (F.col("pos") + 1).cast("int").alias("line"),
        "dataset",
        normalize_region(field(row, F.col("state_at"))).alias("state"),
        line_year(row).cast("int").alias("year"),
        normalize_category(field(row, F.col("sex_at"))).alias("sex"),
        field(row, F.col("age_at")).alias("age"),
        field(row, F.col("ethnicity_at")).alias("ethnicity"),
        to_number_lenient(field(row, F.col("measure_at"))).alias("value"),
    )


def rejected_files(described: DataFrame) -> DataFrame:
    """Files that give no rows, with the reason."""
    reason = rejection_reason()
    entry = F.struct(F.col("file_id"), F.col("path"), F.col("dataset"), reason.alias("reason"))
    return described.select(F.inline(F.when(reason.isNotNull(), F.array(entry))))


def explode_lines(described: DataFrame, keep: Column, per_file: tuple[str, ...]) -> DataFrame:
    """One row per data line (``pos``, ``fields``) of the files where ``keep`` holds, with
    the file's ``per_file`` columns.

    The condition is folded into the exploded array instead of a filter: a filter on
    these per-file expressions would be pushed below the projection that computes
    them and evaluate the file's lines once per reference.
    """
    lines = F.when(keep, F.col("rows"))
    return described.select(*per_file, F.posexplode(lines).alias("pos", "fields"))
