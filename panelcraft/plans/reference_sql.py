"""Reference SQL (DuckDB dialect) stating what the jobs return.

Each ``*_SQL`` constant computes one job's result from the raw tables,
registered as views under their own names. The tests run these in DuckDB and
compare them with the Spark jobs; they are written independently of the
Spark code, from the rules the jobs implement.

The helpers below spell out the shared rules (label cleaning, date parsing,
the default domain) once, as SQL expression text.
"""

from __future__ import annotations

from panelcraft import config

# Outer white space of any Unicode kind.
_WS = r"[\s\v\x{85}\p{Z}]"


def _strip(x: str) -> str:
    return f"regexp_replace({x}, '^{_WS}+|{_WS}+$', '', 'g')"


def _clean(x: str) -> str:
    return f"lower({_strip(x)})"


def _title(x: str) -> str:
    runs = f"regexp_extract_all(lower({x}), '(\\p{{L}}+|\\P{{L}}+)')"
    return f"array_to_string(list_transform({runs}, lambda t: upper(t[1]) || t[2:]), '')"


def _region(x: str) -> str:
    s = _clean(x)
    for prefix in config.REGION_PREFIXES:
        s = f"replace({s}, '{prefix}', '')"
    return _title(s)


def _sql_list(values) -> str:
    return ", ".join(f"'{v}'" for v in values)


def _category(x: str) -> str:
    c = _clean(x)
    return (
        f"CASE WHEN {c} IN ({_sql_list(config.MALE_LABELS)}) THEN 'Male' "
        f"WHEN {c} IN ({_sql_list(config.FEMALE_LABELS)}) THEN 'Female' "
        f"WHEN contains({c}, 'both') OR contains({c}, 'total') THEN 'Both' "
        f"ELSE {_title(c)} END"
    )


def _year(x: str) -> str:
    s = _strip(x)
    y = (
        f"CASE WHEN regexp_full_match({s}, '[0-9]{{4}}') THEN CAST({s} AS INTEGER) "
        f"WHEN regexp_full_match({s}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
        f"AND try_strptime({s}, '%Y-%m-%d') IS NOT NULL THEN CAST(substr({s}, 1, 4) AS INTEGER) "
        f"WHEN regexp_full_match({s}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}') "
        f"AND try_strptime({s}, '%Y-%m-%d %H:%M:%S') IS NOT NULL THEN CAST(substr({s}, 1, 4) AS INTEGER) "
        f"WHEN regexp_full_match({s}, '[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}}') AND (try_strptime({s}, '%d/%m/%Y') IS NOT NULL "
        f"OR try_strptime({s}, '%m/%d/%Y') IS NOT NULL) THEN CAST(substr({s}, 7, 4) AS INTEGER) END"
    )
    return f"(CASE WHEN ({y}) > 0 THEN ({y}) END)"


def _nan_null(x: str) -> str:
    return f"(CASE WHEN isnan({x}) THEN NULL ELSE {x} END)"


_STATES = _sql_list(config.DEFAULT_STATES)
_FIRST, _LAST = config.DEFAULT_FIRST_YEAR, config.DEFAULT_LAST_YEAR
_IN_DOMAIN = f"state IN ({_STATES}) AND year BETWEEN {_FIRST} AND {_LAST}"
_IN_GRID = f"{_IN_DOMAIN} AND sex IN ('Male', 'Female')"
_GRID = (
    "SELECT s.state, CAST(y.year AS INTEGER) AS year, x.sex, "
    f"CAST(((s.o - 1) * {_LAST - _FIRST + 1} + (y.year - {_FIRST})) * 2 + x.o AS INTEGER) AS position "
    f"FROM (VALUES {', '.join(f'({chr(39)}{s}{chr(39)}, {i + 1})' for i, s in enumerate(config.DEFAULT_STATES))}) s(state, o), "
    f"range({_FIRST}, {_LAST + 1}) y(year), (VALUES ('Male', 1), ('Female', 2)) x(sex, o)"
)


def _cube(table: str, measure: str, missing: str, extra: str = "") -> str:
    """Cleaned rows of a cube: state, year, sex, value (+extra); rows without year dropped."""
    st, sx = (_NAN_STATE, _NAN_SEX) if missing == "text" else ("state", "sex")
    drop = " AND state IS NOT NULL AND sex IS NOT NULL" if missing == "drop" else ""
    return (
        f"SELECT * FROM (SELECT {_region(st)} AS state, {_year('date')} AS year, {_category(sx)} AS sex{extra}, "
        f"{_nan_null(measure)} AS value FROM {table}) WHERE year IS NOT NULL{drop}"
    )


def _sums(table: str, measure: str, missing: str, name: str, where: str = "TRUE") -> str:
    return (
        f"SELECT state, year, sex, coalesce(sum(value), 0)::DOUBLE AS {name} "
        f"FROM ({_cube(table, measure, missing)}) WHERE {where} GROUP BY state, year, sex"
    )


def _total_slice(with_age: bool = True) -> str:
    cond = f"{_clean('sex')} = 'both' AND {_clean('ethnicity')} = 'overall'"
    if with_age:
        cond += f" AND {_clean('age')} = 'overall'"
    return f"coalesce({cond}, FALSE)"


_FALLBACK = "(105.0::DOUBLE / 205.0::DOUBLE)"
_NAN_STATE = "coalesce(state, 'nan')"
_NAN_SEX = "coalesce(sex, 'nan')"

# Population panel: grid cells with summed population, 0 where none.
_POPULATION_PANEL = (
    f"SELECT g.state, g.year, g.sex, g.position, coalesce(p.population, 0.0) AS population FROM ({_GRID}) g "
    f"LEFT JOIN ({_sums('population_estimates', 'population', 'text', 'population', _IN_GRID)}) p "
    "USING (state, year, sex)"
)
_PANEL_WEIGHTS = (
    "SELECT state, year, avg(CASE WHEN sex = 'Male' THEN population END) AS m, "
    f"avg(CASE WHEN sex = 'Female' THEN population END) AS f FROM ({_POPULATION_PANEL}) GROUP BY state, year"
)


def _split(sums: str, weights: str, resilient: bool) -> str:
    """Rows (state, year, total, m, f, p, male, female) for every Both sum."""
    share = "CASE WHEN w.m IS NOT NULL AND w.f IS NOT NULL AND w.m + w.f > 0 THEN w.m / (w.m + w.f) "
    if resilient:
        share += "WHEN w.m IS NOT NULL AND w.f IS NOT NULL THEN 0.5125 "
    share += f"ELSE {_FALLBACK} END"
    female = "trunc(total - male)" if resilient else "total - male"
    return (
        f"SELECT *, {female} AS female FROM (SELECT *, round_even(total * p, 0) AS male FROM ("
        f"SELECT b.state, b.year, b.count AS total, w.m, w.f, {share} AS p FROM ({sums}) b "
        f"LEFT JOIN ({weights}) w USING (state, year) WHERE b.sex = 'Both'))"
    )


def _allocate(sums: str, weights: str, resilient: bool) -> str:
    parts = _split(sums, weights, resilient)
    return (
        "SELECT state, year, sex, sum(count) AS count FROM ("
        f"SELECT state, year, sex, count FROM ({sums}) WHERE sex IN ('Male', 'Female') "
        f"UNION ALL SELECT state, year, 'Male', male FROM ({parts}) "
        f"UNION ALL SELECT state, year, 'Female', female FROM ({parts})) GROUP BY state, year, sex"
    )


def _finish(base: str, births: str, deaths: str, unit: str = "") -> str:
    """Zero fill, truncation, guarded rates and natural increase over a base with population."""
    return (
        "SELECT state, year, sex, population, live_births, deaths, "
        f"CASE WHEN population > 0 THEN live_births / (population{unit}) * 1000 END AS births_per_1000, "
        f"CASE WHEN population > 0 THEN deaths / (population{unit}) * 1000 END AS deaths_per_1000, "
        "live_births - deaths AS natural_increase, position FROM ("
        "SELECT base.state, base.year, base.sex, base.position, coalesce(base.population, 0.0) AS population, "
        "CAST(trunc(coalesce(b.count, 0)) AS BIGINT) AS live_births, "
        "CAST(trunc(coalesce(d.count, 0)) AS BIGINT) AS deaths "
        f"FROM ({base}) base LEFT JOIN ({births}) b USING (state, year, sex) "
        f"LEFT JOIN ({deaths}) d USING (state, year, sex))"
    )


_PANEL_COLUMNS = "state, year, sex, population, live_births, deaths, births_per_1000, deaths_per_1000, natural_increase"

_BIRTH_SUMS = _sums("birth_counts", "abs", "drop", "count")
_DEATH_SUMS = _sums("death_counts", "abs", "drop", "count")

_GENDER_PANEL = _finish(
    _POPULATION_PANEL,
    _allocate(_BIRTH_SUMS, _PANEL_WEIGHTS, False),
    _allocate(_DEATH_SUMS, _PANEL_WEIGHTS, False),
)

_POP_SUMS_TEXT = _sums("population_estimates", "population", "text", "population")
_RESILIENT_WEIGHTS = (
    "SELECT state, year, avg(CASE WHEN sex = 'Male' THEN population END) AS m, "
    f"avg(CASE WHEN sex = 'Female' THEN population END) AS f FROM ({_POP_SUMS_TEXT}) GROUP BY state, year"
)
_BIRTH_SUMS_TEXT = _sums("birth_counts", "abs", "text", "count")
_DEATH_SUMS_TEXT = _sums("death_counts", "abs", "text", "count")
_RESILIENT_BASE = f"SELECT g.*, p.population FROM ({_GRID}) g LEFT JOIN ({_POP_SUMS_TEXT}) p USING (state, year, sex)"
_RESILIENT_PANEL = _finish(
    _RESILIENT_BASE,
    _allocate(_BIRTH_SUMS_TEXT, _RESILIENT_WEIGHTS, True),
    _allocate(_DEATH_SUMS_TEXT, _RESILIENT_WEIGHTS, True),
)
_RESILIENT_UNSPLIT = _finish(_RESILIENT_BASE, _BIRTH_SUMS_TEXT, _DEATH_SUMS_TEXT)

_LEFT_JOIN_MEASURES = (
    "SELECT p.state, p.year, p.sex, p.population, b.count AS live_births, d.count AS deaths "
    f"FROM ({_POPULATION_PANEL}) p LEFT JOIN ({_BIRTH_SUMS}) b USING (state, year, sex) "
    f"LEFT JOIN ({_DEATH_SUMS}) d USING (state, year, sex)"
)

_POP_TOTALS = (
    f"SELECT state, district, {_year('date')} AS year, {_nan_null('population')} AS population "
    f"FROM population_estimates WHERE {_total_slice()} AND {_year('date')} BETWEEN {_FIRST} AND {_LAST}"
)


def _count_totals(table: str, name: str) -> str:
    return (
        f"SELECT state, district, {_year('date')} AS year, {_nan_null('abs')} AS {name} "
        f"FROM {table} WHERE {_total_slice(False)} AND {_year('date')} IS NOT NULL"
    )


def _unguarded(n: str, d: str) -> str:
    return (
        f"CASE WHEN {d} = 0 THEN (CASE WHEN {n} > 0 THEN 'Infinity'::DOUBLE WHEN {n} < 0 THEN '-Infinity'::DOUBLE END) "
        f"ELSE {n} / {d} * 1000 END"
    )


POPULATION_TOTALS_SQL = _POP_TOTALS

VITAL_RATES_SQL = (
    "SELECT t.state, t.district, t.year, t.population, b.live_births, d.deaths, "
    f"{_unguarded('b.live_births', 't.population')} AS birth_rate, "
    f"{_unguarded('d.deaths', 't.population')} AS death_rate, b.live_births - d.deaths AS natural_increase "
    f"FROM ({_POP_TOTALS}) t "
    f"LEFT JOIN ({_count_totals('birth_counts', 'live_births')}) b "
    "ON t.state IS NOT DISTINCT FROM b.state AND t.district IS NOT DISTINCT FROM b.district AND t.year = b.year "
    f"LEFT JOIN ({_count_totals('death_counts', 'deaths')}) d "
    "ON t.state IS NOT DISTINCT FROM d.state AND t.district IS NOT DISTINCT FROM d.district AND t.year = d.year"
)

PROJECT_RENAME_SQL = _count_totals("birth_counts", "live_births")

POPULATION_PANEL_SQL = f"SELECT state, year, sex, population FROM ({_POPULATION_PANEL})"

GENDER_PANEL_SQL = f"SELECT {_PANEL_COLUMNS} FROM ({_GENDER_PANEL})"

PANEL_ORDER_SQL = f"SELECT position, {_PANEL_COLUMNS} FROM ({_GENDER_PANEL})"

PREVIEW_LIMIT_SQL = f"SELECT position, {_PANEL_COLUMNS} FROM ({_GENDER_PANEL}) WHERE position <= 10"

RESILIENT_PANEL_SQL = f"SELECT {_PANEL_COLUMNS} FROM ({_RESILIENT_PANEL})"

RESILIENT_PANEL_UNSPLIT_SQL = f"SELECT {_PANEL_COLUMNS} FROM ({_RESILIENT_UNSPLIT})"

MERGE_DIAGNOSTICS_SQL = (
    "SELECT state, year, sum(population) AS pop_total, CAST(sum(live_births) AS BIGINT) AS births_total, "
    f"CAST(sum(deaths) AS BIGINT) AS deaths_total, count(sex) AS rows FROM ({_RESILIENT_PANEL}) GROUP BY state, year"
)

FILTER_ZERO_OR_NULL_SQL = f"SELECT {_PANEL_COLUMNS} FROM ({_RESILIENT_PANEL}) WHERE coalesce(population, 0) = 0"

MISSING_COMBOS_SQL = (
    f"SELECT state, year, sex FROM ({_RESILIENT_PANEL}) WHERE coalesce(population, 0) = 0 "
    "ORDER BY position LIMIT 20"
)

RATE_UNGUARDED_SQL = (
    f"SELECT state, year, sex, {_unguarded('live_births', 'population')} AS birth_rate, "
    f"{_unguarded('deaths', 'population')} AS death_rate FROM ({_RESILIENT_PANEL})"
)

ALLOCATE_TOTALS_SQL = _allocate(_BIRTH_SUMS, _PANEL_WEIGHTS, False)

ALLOCATE_TOTALS_RESILIENT_SQL = _allocate(_BIRTH_SUMS_TEXT, _RESILIENT_WEIGHTS, True)

LOOKUP_WEIGHTS_SQL = (
    "SELECT state, year, total, m AS male_weight, f AS female_weight "
    f"FROM ({_split(_BIRTH_SUMS, _PANEL_WEIGHTS, False)})"
)

SHARE_WITH_FALLBACK_SQL = f"SELECT state, year, p AS male_share FROM ({_split(_BIRTH_SUMS, _PANEL_WEIGHTS, False)})"

ROUND_WITH_REMAINDER_SQL = (
    f"SELECT state, year, total, male, female FROM ({_split(_BIRTH_SUMS, _PANEL_WEIGHTS, False)})"
)

_UNPIVOT = (
    f"SELECT state, year, 'Male' AS sex, male AS count FROM ({_split(_BIRTH_SUMS, _PANEL_WEIGHTS, False)}) "
    f"UNION ALL SELECT state, year, 'Female', female FROM ({_split(_BIRTH_SUMS, _PANEL_WEIGHTS, False)})"
)

UNPIVOT_MEMBERS_SQL = _UNPIVOT

UNION_ALL_SQL = (
    f"SELECT state, year, sex, count, 'reported' AS source FROM ({_BIRTH_SUMS}) WHERE sex IN ('Male', 'Female') "
    f"UNION ALL SELECT state, year, sex, count, 'allocated' FROM ({_UNPIVOT})"
)

SPLIT_TOTAL_DETAIL_SQL = (
    "SELECT state, year, sex, count, CASE WHEN sex = 'Both' THEN 'total' ELSE 'member' END AS part "
    f"FROM ({_BIRTH_SUMS}) WHERE sex IN ('Both', 'Male', 'Female')"
)

PIVOT_MEAN_SQL = (
    "SELECT state, year, avg(CASE WHEN sex = 'Male' THEN population END) AS \"Male\", "
    f"avg(CASE WHEN sex = 'Female' THEN population END) AS \"Female\" FROM ({_POP_SUMS_TEXT}) GROUP BY state, year"
)

FILL_ZERO_CAST_SQL = (
    "SELECT g.state, g.year, g.sex, CAST(trunc(coalesce(a.count, 0)) AS BIGINT) AS live_births "
    f"FROM ({_GRID}) g LEFT JOIN ({ALLOCATE_TOTALS_SQL}) a USING (state, year, sex)"
)

ALLOCATION_CONSERVATION_CHECK_SQL = (
    "SELECT i.state, i.year, i.input_total, coalesce(o.output_total, 0.0) AS output_total, "
    "i.input_total = coalesce(o.output_total, 0.0) AS kept FROM ("
    f"SELECT state, year, sum(count) AS input_total FROM ({_BIRTH_SUMS}) WHERE sex IN ('Male', 'Female', 'Both') "
    "GROUP BY state, year) i LEFT JOIN ("
    f"SELECT state, year, sum(count) AS output_total FROM ({ALLOCATE_TOTALS_SQL}) GROUP BY state, year) o "
    "USING (state, year)"
)

LEFT_JOIN_MEASURES_SQL = _LEFT_JOIN_MEASURES

RATE_GUARDED_SQL = (
    "SELECT state, year, sex, CASE WHEN population > 0 THEN live_births / population * 1000 END AS births_per_1000, "
    f"CASE WHEN population > 0 THEN deaths / population * 1000 END AS deaths_per_1000 FROM ({_LEFT_JOIN_MEASURES})"
)

NET_CHANGE_SQL = f"SELECT state, year, sex, live_births - deaths AS natural_increase FROM ({_LEFT_JOIN_MEASURES})"

ZERO_MISSING_COUNTS_SQL = (
    "SELECT 'population' AS measure, count_if(population = 0) AS zero_rows, count_if(population IS NULL) AS missing_rows "
    f"FROM ({_LEFT_JOIN_MEASURES}) UNION ALL "
    "SELECT 'live_births', count_if(live_births = 0), count_if(live_births IS NULL) "
    f"FROM ({_LEFT_JOIN_MEASURES}) UNION ALL "
    f"SELECT 'deaths', count_if(deaths = 0), count_if(deaths IS NULL) FROM ({_LEFT_JOIN_MEASURES})"
)

COMPLETE_PANEL_SQL = (
    "SELECT g.state, g.year, g.sex, coalesce(b.count, 0.0) AS live_births "
    f"FROM ({_GRID}) g LEFT JOIN ({_BIRTH_SUMS}) b USING (state, year, sex)"
)

GROUP_SUM_SQL = _sums("population_estimates", "population", "drop", "population")

DISTINCT_KEYS_SQL = (
    f"SELECT DISTINCT state, year, sex FROM ({_cube('population_estimates', 'population', 'text')})"
)

FILTER_DOMAIN_SQL = (
    "SELECT state, year, sex, age, ethnicity, value AS population FROM ("
    f"{_cube('population_estimates', 'population', 'text', ', age, ethnicity')}) WHERE {_IN_GRID}"
)

FILTER_TOTAL_SLICE_SQL = f"SELECT * FROM population_estimates WHERE {_total_slice()}"

STRINGIFY_LABEL_SQL = (
    f"SELECT {_region(_NAN_STATE)} AS state, {_category(_NAN_SEX)} AS sex, count(*) AS rows "
    "FROM population_estimates GROUP BY ALL"
)

CLEAN_LABEL_SQL = (
    "SELECT col AS \"column\", raw, " + _clean("raw") + " AS cleaned, count(*) AS rows FROM ("
    "SELECT 'sex' AS col, sex AS raw FROM population_estimates UNION ALL "
    "SELECT 'age', age FROM population_estimates UNION ALL "
    "SELECT 'ethnicity', ethnicity FROM population_estimates) GROUP BY ALL"
)

TITLE_CASE_SQL = (
    f"SELECT raw, {_title('raw')} AS titled FROM (SELECT DISTINCT state AS raw FROM population_estimates "
    "WHERE state IS NOT NULL)"
)


def _labels(column: str) -> str:
    return (
        f"SELECT DISTINCT {column} AS raw FROM (SELECT {column} FROM population_estimates UNION ALL "
        f"SELECT {column} FROM birth_counts UNION ALL SELECT {column} FROM death_counts UNION ALL "
        f"SELECT {column} FROM primary_enrolment) WHERE {column} IS NOT NULL"
    )


NORMALIZE_REGION_SQL = f"SELECT raw, {_region('raw')} AS region FROM ({_labels('state')})"

NORMALIZE_CATEGORY_SQL = f"SELECT raw, {_category('raw')} AS category FROM ({_labels('sex')})"

YEAR_LENIENT_SQL = (
    f"SELECT date, {_year('date')} AS year FROM (SELECT DISTINCT date FROM (SELECT date FROM population_estimates "
    "UNION ALL SELECT date FROM birth_counts UNION ALL SELECT date FROM death_counts))"
)

YEAR_STRICT_SQL = (
    f"SELECT date, {_year('date')} AS year FROM (SELECT DISTINCT date FROM population_estimates "
    f"WHERE {_total_slice()} AND date IS NOT NULL AND {_strip('date')} <> '')"
)

STUDENTS_BY_STATE_SQL = (
    f"SELECT {_region(_NAN_STATE)} AS state, year, {_category(_NAN_SEX)} AS sex, "
    "CAST(coalesce(sum(students), 0) AS BIGINT) AS students FROM primary_enrolment WHERE year IS NOT NULL GROUP BY ALL"
)

NATIONAL_TOTAL_CHECK_SQL = (
    "SELECT year, sex, national, areas, national - areas AS difference FROM ("
    "SELECT year, sex, CAST(coalesce(sum(students) FILTER (WHERE state = 'Malaysia'), 0) AS BIGINT) AS national, "
    "CAST(coalesce(sum(students) FILTER (WHERE state IS DISTINCT FROM 'Malaysia'), 0) AS BIGINT) AS areas FROM ("
    f"SELECT {_region('state')} AS state, year, {_category('sex')} AS sex, students FROM primary_enrolment) "
    "GROUP BY year, sex)"
)

TOTAL_DETAIL_CONSISTENCY_SQL = (
    "SELECT state, year, sex, "
    f"coalesce(sum(value) FILTER (WHERE {_clean('age')} = 'overall' AND {_clean('ethnicity')} = 'overall'), 0.0) AS total, "
    f"coalesce(sum(value) FILTER (WHERE {_clean('age')} <> 'overall' AND {_clean('ethnicity')} <> 'overall'), 0.0) AS detail, "
    "coalesce(sum(value), 0.0) AS all_rows FROM ("
    f"{_cube('population_estimates', 'population', 'drop', ', age, ethnicity')}) GROUP BY state, year, sex"
)


def _table_shape(name: str, columns: int) -> str:
    return f"SELECT '{name}' AS \"table\", count(*) AS rows, {columns} AS columns FROM {name}"


TABLE_SHAPE_SQL = " UNION ALL ".join(
    _table_shape(n, c)
    for n, c in (
        ("population_estimates", 9),
        ("birth_counts", 7),
        ("death_counts", 7),
        ("primary_enrolment", 5),
        ("landing_files", 5),
    )
)


def _duplicates(name: str) -> str:
    return (
        f"SELECT '{name}' AS \"table\", (SELECT count(*) FROM {name}) AS rows, "
        f"(SELECT count(*) FROM (SELECT DISTINCT * FROM {name})) AS distinct_rows, "
        f"(SELECT count(*) FROM {name}) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {name})) AS repeated"
    )


DUPLICATE_ROWS_REPORT_SQL = " UNION ALL ".join(
    _duplicates(n) for n in ("population_estimates", "birth_counts", "death_counts", "primary_enrolment")
)

CONFLICTING_CELLS_SQL = (
    "SELECT state, year, count(*) AS cells, count_if(conflicting) AS conflicting FROM ("
    f"SELECT {_region('state')} AS state, {_year('date')} AS year, "
    "count(DISTINCT v) + CASE WHEN count_if(v IS NULL) > 0 THEN 1 ELSE 0 END > 1 AS conflicting FROM ("
    f"SELECT state, district, date, sex, age, ethnicity, {_nan_null('population')} AS v FROM population_estimates) "
    "GROUP BY state, district, date, sex, age, ethnicity) GROUP BY state, year"
)

VITAL_SUMS_STREAM_SQL = (
    f"SELECT 'births' AS measure, state, year, sex, count AS value FROM ({_BIRTH_SUMS}) "
    f"UNION ALL SELECT 'deaths', state, year, sex, count FROM ({_DEATH_SUMS})"
)

POPULATION_STREAM_INGEST_SQL = (
    f"SELECT *, {_year('date')} AS year FROM population_estimates "
    f"WHERE {_year('date')} IS NOT NULL AND population IS NOT NULL AND NOT isnan(population)"
)

LATEST_REVISION_UPSERT_SQL = (
    "SELECT state, district, date, sex, age, ethnicity, population, released_at, note FROM ("
    "SELECT *, row_number() OVER (PARTITION BY state, district, date, sex, age, ethnicity ORDER BY released_at DESC, "
    "(CASE WHEN isnan(population) THEN NULL ELSE population END) DESC NULLS LAST, note DESC NULLS LAST, "
    "isnan(population) DESC NULLS LAST) AS rn FROM population_estimates) WHERE rn = 1"
)

CSV_SINK_SQL = (
    "SELECT CASE WHEN state = '' THEN NULL ELSE state END AS state, "
    "CASE WHEN district = '' THEN NULL ELSE district END AS district, year, population "
    f"FROM ({_POP_TOTALS})"
)

def _coverage_counts(table: str, measure: str, name: str) -> str:
    return (
        f"SELECT state, year, count(*) AS {name}_rows, count(value) AS {name}_values "
        f"FROM ({_cube(table, measure, 'text')}) WHERE {_IN_DOMAIN} GROUP BY state, year"
    )


STATE_YEAR_COVERAGE_SQL = (
    "SELECT g.state, g.year, coalesce(p.population_rows, 0) AS population_rows, "
    "coalesce(p.population_values, 0) AS population_values, coalesce(b.births_rows, 0) AS births_rows, "
    "coalesce(b.births_values, 0) AS births_values, coalesce(d.deaths_rows, 0) AS deaths_rows, "
    f"coalesce(d.deaths_values, 0) AS deaths_values FROM (SELECT DISTINCT state, year FROM ({_GRID})) g "
    f"LEFT JOIN ({_coverage_counts('population_estimates', 'population', 'population')}) p USING (state, year) "
    f"LEFT JOIN ({_coverage_counts('birth_counts', 'abs', 'births')}) b USING (state, year) "
    f"LEFT JOIN ({_coverage_counts('death_counts', 'abs', 'deaths')}) d USING (state, year)"
)

def _corrected_sums(table: str, measure: str, with_age: bool) -> str:
    """Sums of total rows only, state names mapped through region_aliases."""
    cond = f"{_clean('ethnicity')} = 'overall'"
    if with_age:
        cond += f" AND {_clean('age')} = 'overall'"
    cube = (
        f"SELECT * FROM (SELECT {_region(_NAN_STATE)} AS state, {_year('date')} AS year, "
        f"{_category(_NAN_SEX)} AS sex, {_nan_null(measure)} AS value FROM {table} "
        f"WHERE coalesce({cond}, FALSE)) WHERE year IS NOT NULL"
    )
    mapped = (
        f"SELECT coalesce(a.state, c.state) AS state, c.year, c.sex, c.value FROM ({cube}) c "
        "LEFT JOIN region_aliases a ON c.state = a.alias"
    )
    return f"SELECT state, year, sex, coalesce(sum(value), 0)::DOUBLE AS count FROM ({mapped}) GROUP BY ALL"


def _allocate_gaps(sums: str, weights: str) -> str:
    """Both totals split only for state-years without a Male or Female sum."""
    gaps = (
        f"SELECT * FROM ({sums}) t WHERE NOT EXISTS (SELECT 1 FROM ({sums}) m "
        "WHERE m.sex IN ('Male', 'Female') AND m.state = t.state AND m.year = t.year)"
    )
    parts = _split(gaps, weights, False)
    return (
        "SELECT state, year, sex, sum(count) AS count FROM ("
        f"SELECT state, year, sex, count FROM ({sums}) WHERE sex IN ('Male', 'Female') "
        f"UNION ALL SELECT state, year, 'Male', male FROM ({parts}) "
        f"UNION ALL SELECT state, year, 'Female', female FROM ({parts})) GROUP BY state, year, sex"
    )


_CORRECTED_POP_PANEL = (
    "SELECT g.state, g.year, g.sex, g.position, coalesce(p.count, 0.0) AS population FROM "
    f"({_GRID}) g LEFT JOIN ({_corrected_sums('population_estimates', 'population', True)}) p USING (state, year, sex)"
)
_CORRECTED_WEIGHTS = (
    "SELECT state, year, avg(CASE WHEN sex = 'Male' THEN population END) AS m, "
    f"avg(CASE WHEN sex = 'Female' THEN population END) AS f FROM ({_CORRECTED_POP_PANEL}) GROUP BY state, year"
)

GENDER_PANEL_CORRECTED_SQL = f"SELECT {_PANEL_COLUMNS} FROM (" + _finish(
    _CORRECTED_POP_PANEL,
    _allocate_gaps(_corrected_sums("birth_counts", "abs", False), _CORRECTED_WEIGHTS),
    _allocate_gaps(_corrected_sums("death_counts", "abs", False), _CORRECTED_WEIGHTS),
    unit=" * 1000",
) + ")"

# Queries whose result is stated here, by job name.
_EXACT_CATEGORY = (
    f"CASE WHEN {_clean('sex')} IN ({_sql_list(config.MALE_LABELS)}) THEN 'Male' "
    f"WHEN {_clean('sex')} IN ({_sql_list(config.FEMALE_LABELS)}) THEN 'Female' "
    f"WHEN {_clean('sex')} IN ('both', 'both sexes', 'total') THEN 'Both' END"
)


def _latest(table: str, measure: str, where: str) -> str:
    """Value of each (state, district, date, sex) in its latest release, the greatest of several."""
    return (
        "SELECT state, district, date, sex, value FROM (SELECT *, row_number() OVER (PARTITION BY state, district, date, sex "
        "ORDER BY released_at DESC, value DESC NULLS LAST) AS n FROM (SELECT coalesce(a.state, t.region) AS state, district, date, "
        f"t.category AS sex, released_at, value FROM (SELECT {_region('state')} AS region, {_EXACT_CATEGORY} AS category, district, "
        f"date, released_at, {_nan_null(measure)} AS value FROM {table} WHERE {where}) t LEFT JOIN region_aliases a "
        "ON a.alias = t.region)) WHERE n = 1"
    )


def _latest_sums(table: str, measure: str, where: str) -> str:
    return (
        f"SELECT state, {_year('date')} AS year, sex, coalesce(sum(value), 0)::DOUBLE AS value "
        f"FROM ({_latest(table, measure, where)}) WHERE sex IS NOT NULL GROUP BY ALL"
    )


def _filled(counts: str) -> str:
    """Counts by sex; a Both sum is split only where neither sex is reported."""
    return (
        "SELECT state, year, CASE WHEN m IS NULL AND f IS NULL THEN male ELSE m END AS male, "
        "CASE WHEN m IS NULL AND f IS NULL THEN both_ - male ELSE f END AS female FROM (SELECT c.*, round_even(both_ * "
        f"CASE WHEN w.m + w.f > 0 THEN w.m / (w.m + w.f) ELSE {_FALLBACK} END, 0) AS male FROM (SELECT state, year, "
        "max(value) FILTER (sex = 'Male') AS m, max(value) FILTER (sex = 'Female') AS f, max(value) FILTER (sex = 'Both') AS both_ "
        f"FROM {counts} GROUP BY ALL) c LEFT JOIN (SELECT state, year, coalesce(max(value) FILTER (sex = 'Male'), 0) AS m, "
        "coalesce(max(value) FILTER (sex = 'Female'), 0) AS f FROM pop GROUP BY ALL) w USING (state, year))"
    )


_OVERALL_ROWS = f"{_clean('ethnicity')} = 'overall'"
FEDERATION_PANEL_SQL = f"""
WITH pop AS ({_latest_sums('population_estimates', 'population', f"{_OVERALL_ROWS} AND {_clean('age')} = 'overall'")}),
b AS ({_latest_sums('birth_counts', 'abs', _OVERALL_ROWS)}),
d AS ({_latest_sums('death_counts', 'abs', _OVERALL_ROWS)}),
bs AS ({_filled('b')}),
ds AS ({_filled('d')}),
grid AS (SELECT s.state, y.year::INTEGER AS year, x.sex FROM unnest([{_sql_list(config.FEDERATION_DOMAIN.states)}]) s(state),
  range(1998, 2023) y(year), (VALUES ('Male'), ('Female')) x(sex)),
panel AS (SELECT g.state, g.year, g.sex, coalesce(pop.value, 0) AS population,
  trunc(coalesce(CASE g.sex WHEN 'Male' THEN bs.male ELSE bs.female END, 0))::BIGINT AS live_births,
  trunc(coalesce(CASE g.sex WHEN 'Male' THEN ds.male ELSE ds.female END, 0))::BIGINT AS deaths
  FROM grid g LEFT JOIN pop USING (state, year, sex) LEFT JOIN bs USING (state, year) LEFT JOIN ds USING (state, year))
SELECT *, CASE WHEN population > 0 THEN live_births / (population * 1000) * 1000 END AS births_per_1000,
  CASE WHEN population > 0 THEN deaths / (population * 1000) * 1000 END AS deaths_per_1000,
  live_births - deaths AS natural_increase FROM panel
"""

ENROLMENT_PARITY_SQL = f"""
WITH pupils AS (SELECT coalesce(a.state, t.region) AS state, district, year,
    sum(students) FILTER (category = 'Male')::BIGINT AS boys, sum(students) FILTER (category = 'Female')::BIGINT AS girls
  FROM (SELECT DISTINCT *, {_region('state')} AS region, {_EXACT_CATEGORY} AS category FROM primary_enrolment) t
  LEFT JOIN region_aliases a ON a.alias = t.region
  WHERE t.region IS NOT NULL AND district IS NOT NULL AND category IN ('Male', 'Female') GROUP BY ALL),
children AS (SELECT state, district, {_year('date')} AS year, sum(value) FILTER (sex = 'Male') * 1000 AS m,
    sum(value) FILTER (sex = 'Female') * 1000 AS f
  FROM ({_latest('population_estimates', 'population', f"{_OVERALL_ROWS} AND {_clean('age')} = '5-14'")}) GROUP BY ALL),
rates AS (SELECT p.*, boys / nullif(m, 0) * 100 AS boys_rate, girls / nullif(f, 0) * 100 AS girls_rate
  FROM pupils p LEFT JOIN children USING (state, district, year))
SELECT state, district, year, boys, girls, boys_rate, girls_rate, girls_rate / nullif(boys_rate, 0) AS parity FROM rates
"""


SQL = {
    "population_totals": POPULATION_TOTALS_SQL,
    "vital_rates": VITAL_RATES_SQL,
    "project_rename": PROJECT_RENAME_SQL,
    "population_panel": POPULATION_PANEL_SQL,
    "gender_panel": GENDER_PANEL_SQL,
    "csv_sink_bom": GENDER_PANEL_SQL,
    "csv_sink": CSV_SINK_SQL,
    "panel_order": PANEL_ORDER_SQL,
    "preview_limit": PREVIEW_LIMIT_SQL,
    "resilient_panel": RESILIENT_PANEL_SQL,
    "resilient_panel_unsplit": RESILIENT_PANEL_UNSPLIT_SQL,
    "merge_diagnostics": MERGE_DIAGNOSTICS_SQL,
    "filter_zero_or_null": FILTER_ZERO_OR_NULL_SQL,
    "missing_combos": MISSING_COMBOS_SQL,
    "rate_unguarded": RATE_UNGUARDED_SQL,
    "allocate_totals": ALLOCATE_TOTALS_SQL,
    "allocate_totals_resilient": ALLOCATE_TOTALS_RESILIENT_SQL,
    "lookup_weights": LOOKUP_WEIGHTS_SQL,
    "share_with_fallback": SHARE_WITH_FALLBACK_SQL,
    "round_with_remainder": ROUND_WITH_REMAINDER_SQL,
    "unpivot_members": UNPIVOT_MEMBERS_SQL,
    "union_all": UNION_ALL_SQL,
    "split_total_detail": SPLIT_TOTAL_DETAIL_SQL,
    "pivot_mean": PIVOT_MEAN_SQL,
    "fill_zero_cast": FILL_ZERO_CAST_SQL,
    "allocation_conservation_check": ALLOCATION_CONSERVATION_CHECK_SQL,
    "left_join_measures": LEFT_JOIN_MEASURES_SQL,
    "rate_guarded": RATE_GUARDED_SQL,
    "net_change": NET_CHANGE_SQL,
    "zero_missing_counts": ZERO_MISSING_COUNTS_SQL,
    "complete_panel": COMPLETE_PANEL_SQL,
    "group_sum": GROUP_SUM_SQL,
    "distinct_keys": DISTINCT_KEYS_SQL,
    "filter_domain": FILTER_DOMAIN_SQL,
    "filter_total_slice": FILTER_TOTAL_SLICE_SQL,
    "stringify_label": STRINGIFY_LABEL_SQL,
    "clean_label": CLEAN_LABEL_SQL,
    "title_case": TITLE_CASE_SQL,
    "normalize_region": NORMALIZE_REGION_SQL,
    "normalize_category": NORMALIZE_CATEGORY_SQL,
    "year_lenient": YEAR_LENIENT_SQL,
    "year_strict": YEAR_STRICT_SQL,
    "students_by_state": STUDENTS_BY_STATE_SQL,
    "national_total_check": NATIONAL_TOTAL_CHECK_SQL,
    "total_detail_consistency": TOTAL_DETAIL_CONSISTENCY_SQL,
    "table_shape": TABLE_SHAPE_SQL,
    "duplicate_rows_report": DUPLICATE_ROWS_REPORT_SQL,
    "conflicting_cells": CONFLICTING_CELLS_SQL,
    "state_year_coverage": STATE_YEAR_COVERAGE_SQL,
    "gender_panel_corrected": GENDER_PANEL_CORRECTED_SQL,
    "federation_panel": FEDERATION_PANEL_SQL,
    "enrolment_parity": ENROLMENT_PARITY_SQL,
}
