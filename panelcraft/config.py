"""Rule tables and the default panel domain.

Every value here is a parameter of the operators; the defaults describe the
Malaysian state statistics the library was first written for.
"""

from __future__ import annotations

from dataclasses import dataclass

# The default panel: eight states in reporting order, 2000-2019, two sexes.
DEFAULT_STATES = (
    "Selangor",
    "Johor",
    "Penang",
    "Perak",
    "Kelantan",
    "Sabah",
    "Sarawak",
    "Kuala Lumpur",
)
DEFAULT_FIRST_YEAR = 2000
DEFAULT_LAST_YEAR = 2019
DEFAULT_SEXES = ("Male", "Female")

# Label a missing state or sex becomes when it is turned into text first.
MISSING_LABEL = "nan"

# Canonical sex categories.
MALE = "Male"
FEMALE = "Female"
BOTH = "Both"

# Raw sex labels (stripped, lower-cased) mapped to Male and Female.
MALE_LABELS = ("male", "m", "lelaki", "l")
FEMALE_LABELS = ("female", "f", "perempuan", "p")
# A label containing one of these words is a total over both sexes.
TOTAL_MARKERS = ("both", "total")

# Labels of published totals where only whole labels count, so that subtotals stay out.
EXACT_TOTAL_LABELS = ("both", "both sexes", "total")

# Prefixes removed from lower-cased region names, anywhere in the text, in this order.
REGION_PREFIXES = ("wilayah ", "wp ", "w.p. ", "w.p ", "pulau ")

# Total rows of the published cubes carry these labels.
TOTAL_SEX_LABEL = "both"
TOTAL_AGE_LABEL = "overall"
TOTAL_ETHNICITY_LABEL = "overall"

# Share of males used when no usable population weight exists: 105 males per 100 females.
FALLBACK_MALES_PER_100_FEMALES = 105.0
FALLBACK_MALE_SHARE = FALLBACK_MALES_PER_100_FEMALES / (FALLBACK_MALES_PER_100_FEMALES + 100.0)
# Share the resilient split uses when both weights exist but sum to zero or less.
RESILIENT_ZERO_WEIGHT_SHARE = 0.5125

# Header names tried, in priority order, for the measure column of each dataset.
MEASURE_CANDIDATES = {
    "population": ("population", "pop", "value", "jumlah", "jumlah_population", "jumlah_pop"),
    "births": ("live_births", "Live Births", "abs", "value", "jumlah", "kelahiran", "live births"),
    "deaths": ("deaths", "Deaths", "abs", "value", "jumlah", "kematian"),
}

# Field texts a delivered CSV file uses for a missing value.
NULL_TOKENS = (
    "", "NA", "N/A", "n/a", "NaN", "-NaN", "nan", "-nan",
    "NULL", "null", "None", "<NA>", "#N/A", "#NA",
)

# Ordered header rules for school-enrolment files: (test, substrings, standard name).
# "contains" matches any listed substring of the lower-cased header, "equals" the whole header.
STUDENT_HEADER_RULES = (
    ("contains", ("year",), "year"),
    ("equals", ("sex", "gender"), "sex"),
    ("contains", ("state",), "state"),
    ("contains", ("student", "number", "count", "value"), "students"),
)

# Rates are expressed per this many persons.
RATE_SCALE = 1000.0


@dataclass(frozen=True)
class Domain:
    """The key domain of a complete panel: states x years x sexes, in reporting order."""

    states: tuple[str, ...] = DEFAULT_STATES
    first_year: int = DEFAULT_FIRST_YEAR
    last_year: int = DEFAULT_LAST_YEAR
    sexes: tuple[str, ...] = DEFAULT_SEXES

    @property
    def years(self) -> tuple[int, ...]:
        return tuple(range(self.first_year, self.last_year + 1))

    @property
    def size(self) -> int:
        return len(self.states) * len(self.years) * len(self.sexes)


DEFAULT_DOMAIN = Domain()

# The whole federation, in alphabetical order.
FEDERATION_DOMAIN = Domain(
    states=(
        "Johor", "Kedah", "Kelantan", "Kuala Lumpur", "Labuan", "Melaka", "Negeri Sembilan", "Pahang",
        "Penang", "Perak", "Perlis", "Putrajaya", "Sabah", "Sarawak", "Selangor", "Terengganu",
    ),
    first_year=1998,
    last_year=2022,
)


@dataclass(frozen=True)
class LabelRules:
    """How raw region and sex labels are read. With ``total_labels`` only these whole labels
    are totals over both sexes; otherwise every label that contains a ``total_markers`` word is."""

    region_prefixes: tuple[str, ...] = REGION_PREFIXES
    male: tuple[str, ...] = MALE_LABELS
    female: tuple[str, ...] = FEMALE_LABELS
    total_markers: tuple[str, ...] = TOTAL_MARKERS
    total_labels: tuple[str, ...] | None = None


DEFAULT_RULES = LabelRules()
EXACT_RULES = LabelRules(total_labels=EXACT_TOTAL_LABELS)

# A panel with fewer rows than this is flagged by the coverage check.
COVERAGE_WARN_BELOW = 300
