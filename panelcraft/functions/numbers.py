"""Numeric helpers: lenient parsing, zero fill, rates, shares and conservative rounding."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from panelcraft import config
from panelcraft.functions.labels import _col, strip

# A whole text that is a decimal number: sign, digits with an optional point, optional exponent.
DECIMAL_NUMBER = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"
# Exactly four ASCII digits, as a year is written.
FOUR_DIGITS = r"^[0-9]{4}$"


def nan_to_null(c: Column | str) -> Column:
    """NaN becomes null, so that it never compares or sums."""
    c = _col(c)
    return F.when(~F.isnan(c), c)


def is_decimal_number(c: Column | str) -> Column:
    """True when the whole text, outer white space ignored, is a decimal number."""
    return strip(c).rlike(DECIMAL_NUMBER)


def to_number_lenient(c: Column | str) -> Column:
    """Text to double; junk such as ``1,234``, ``-`` or ``NaN`` becomes null."""
    s = strip(c)
    return F.when(s.rlike(DECIMAL_NUMBER), s.try_cast("double"))


def to_whole_number(c: Column | str) -> Column:
    """Text read as a whole number (``'2014.0'`` is 2014); a fraction or junk is null."""
    v = to_number_lenient(c)
    return F.when(v == F.floor(v), v.try_cast("int"))


def truncate(c: Column | str) -> Column:
    """Round toward zero, keeping the double type (7.5 -> 7, -2.5 -> -2)."""
    c = _col(c)
    return F.when(c >= 0, F.floor(c)).otherwise(F.ceil(c)).cast("double")


def fill_zero_cast(c: Column | str) -> Column:
    """Missing becomes 0; the count is then truncated toward zero to a whole number."""
    return F.coalesce(_col(c), F.lit(0)).cast("long")


def sum_or_zero(c: Column | str) -> Column:
    """Sum ignoring nulls; a group of only nulls sums to 0."""
    return F.coalesce(F.sum(_col(c)), F.lit(0.0))


def rate_guarded(count: Column | str, denominator: Column | str, scale: float = config.RATE_SCALE) -> Column:
    """``count / denominator * scale`` when the denominator is above 0, else null."""
    n, d = _col(count), _col(denominator)
    return F.when(d > 0, n / d * F.lit(scale))


def rate_unguarded(count: Column | str, denominator: Column | str, scale: float = config.RATE_SCALE) -> Column:
    """``count / denominator * scale`` keeping infinities: with a zero denominator a
    positive count is +Infinity, a negative one -Infinity and zero is null."""
    n, d = _col(count), _col(denominator)
    inf = F.lit(float("inf"))
    return F.when(
        d == 0,
        F.when(n > 0, inf).when(n < 0, -inf),
    ).otherwise(n / d * F.lit(scale))


def net_change(births: Column | str, deaths: Column | str) -> Column:
    """Natural increase: births minus deaths (null if either is null)."""
    return _col(births) - _col(deaths)


def share_with_fallback(
    male: Column | str,
    female: Column | str,
    fallback: float = config.FALLBACK_MALE_SHARE,
    zero_weight_share: float | None = None,
) -> Column:
    """Male share ``m / (m + f)`` when both weights exist and sum above 0.

    Otherwise ``fallback``; with ``zero_weight_share`` set, weights that both
    exist but sum to 0 or less use that share instead.
    """
    m, f = _col(male), _col(female)
    both = m.isNotNull() & f.isNotNull()
    share = F.when(both & (m + f > 0), m / (m + f))
    if zero_weight_share is not None:
        share = share.when(both, F.lit(zero_weight_share))
    return share.otherwise(F.lit(fallback))


def round_half_even(c: Column | str) -> Column:
    """Round to a whole number, halves to the even neighbour (2.5 -> 2, 3.5 -> 4)."""
    return F.bround(_col(c), 0)
