"""Label cleaning as native Column expressions (no Python UDFs).

All functions take and return a ``Column`` and keep a null input null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from panelcraft import config

# The Unicode White_Space characters: tab to carriage return, space, next line,
# no-break space, ogham space mark, en quad to hair space, line and paragraph
# separators, narrow no-break space, medium mathematical space, ideographic space.
WHITE_SPACE = (
    "\t\n\x0b\x0c\r \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)
# A text made only of letters and plain spaces, where initcap already title-cases correctly.
_LETTERS_AND_SPACES = r"^[\p{L} ]*$"
# Alternating runs of letters and non-letters.
_LETTER_RUNS = r"(\p{L}+|\P{L}+)"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip(c: Column | str) -> Column:
    """Remove outer white space of every Unicode kind; inner white space is kept."""
    return F.btrim(_col(c), F.lit(WHITE_SPACE))


def clean_label(c: Column | str) -> Column:
    """Strip outer white space and lower-case."""
    return F.lower(strip(c))


def title_case(c: Column | str) -> Column:
    """Upper-case the first letter of every run of letters and lower-case the rest.

    A run starts after any non-letter (space, dot, digit, hyphen), so
    ``w.p. labuan`` becomes ``W.P. Labuan``; Spark's ``initcap`` only breaks
    words at spaces, so it is used only for texts of letters and spaces.
    """
    low = F.lower(_col(c))
    runs = F.regexp_extract_all(low, F.lit(_LETTER_RUNS), 1)
    general = F.array_join(
        F.transform(runs, lambda r: F.concat(F.upper(r.substr(1, 1)), r.substr(F.lit(2), F.length(r)))),
        "",
    )
    return F.when(low.rlike(_LETTERS_AND_SPACES), F.initcap(low)).otherwise(general)


def normalize_region(c: Column | str, prefixes: tuple[str, ...] = config.REGION_PREFIXES) -> Column:
    """Clean a region name: strip, lower-case, drop the prefixes anywhere, title-case."""
    s = clean_label(c)
    for prefix in prefixes:
        s = F.replace(s, F.lit(prefix), F.lit(""))
    return title_case(s)


def normalize_category(
    c: Column | str,
    male: tuple[str, ...] = config.MALE_LABELS,
    female: tuple[str, ...] = config.FEMALE_LABELS,
    total_markers: tuple[str, ...] = config.TOTAL_MARKERS,
    total_labels: tuple[str, ...] | None = None,
) -> Column:
    """Map a raw sex label to Male, Female, Both or its title-cased cleaned form.

    Both is any label that contains a marker or, with ``total_labels``, equals one of these.
    """
    s = clean_label(c)
    is_total = F.lit(False)
    if total_labels is not None:
        is_total = s.isin(*total_labels)
    else:
        for marker in total_markers:
            is_total = is_total | s.contains(marker)
    return (
        F.when(s.isin(*male), F.lit(config.MALE))
        .when(s.isin(*female), F.lit(config.FEMALE))
        .when(is_total, F.lit(config.BOTH))
        .otherwise(title_case(s))
    )


def stringify(c: Column | str, missing: str = config.MISSING_LABEL) -> Column:
    """Turn a missing label into text, so it survives grouping as its own label."""
    return F.coalesce(_col(c).cast("string"), F.lit(missing))


def region_by(rules: config.LabelRules, c: Column | str) -> Column:
    """``normalize_region`` with the prefixes of ``rules``."""
    return normalize_region(c, rules.region_prefixes)


def category_by(rules: config.LabelRules, c: Column | str) -> Column:
    """``normalize_category`` with the labels of ``rules``."""
    return normalize_category(c, rules.male, rules.female, rules.total_markers, rules.total_labels)
