"""Label, date and number expressions, including cases where Spark's obvious call differs.

All label and date texts below are made up for the test."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from panelcraft.functions import (
    clean_label,
    fill_zero_cast,
    nan_to_null,
    normalize_category,
    normalize_region,
    rate_guarded,
    rate_unguarded,
    round_half_even,
    share_with_fallback,
    stringify,
    title_case,
    to_number_lenient,
    to_whole_number,
    truncate,
    year_lenient,
    year_strict,
)


def _map(spark, fn, values, dtype="string"):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], f"i int, v {dtype}")
    return [r[0] for r in df.orderBy("i").select(fn(F.col("v"))).collect()]


def test_clean_label_strips_every_unicode_space(spark):
    values = ["\tBoth ", " Overall　", "Both sexes", None, "  "]
    assert _map(spark, clean_label, values) == ["both", "overall", "both sexes", None, ""]


def test_title_case_breaks_after_any_non_letter(spark):
    values = ["w.p. labuan", "SELANGOR", " Kedah", "Tidak diketahui", "negeri-sembilan", "a1b", "", None]
    expected = ["W.P. Labuan", "Selangor", " Kedah", "Tidak Diketahui", "Negeri-Sembilan", "A1B", "", None]
    assert _map(spark, title_case, values) == expected


def test_normalize_region(spark):
    values = ["W.P. Kuala Lumpur", "Sabah ", "Pulau Pinang", "Wilayah Persekutuan Labuan", "P. Pinang", "", None, "WP Labuan", "W.P Kuala Lumpur", "\tSelangor"]
    expected = ["Kuala Lumpur", "Sabah", "Pinang", "Persekutuan Labuan", "P. Pinang", "", None, "Labuan", "Kuala Lumpur", "Selangor"]
    assert _map(spark, normalize_region, values) == expected


def test_normalize_category(spark):
    values = [" L ", "perempuan", "Both sexes", "subtotal", "overall", "unknown", "M", "f", "Total", None, "Tidak dinyatakan"]
    expected = ["Male", "Female", "Both", "Both", "Overall", "Unknown", "Male", "Female", "Both", None, "Tidak Dinyatakan"]
    assert _map(spark, normalize_category, values) == expected


def test_missing_label_becomes_nan_text(spark):
    assert _map(spark, lambda c: normalize_region(stringify(c)), [None, "johor"]) == ["Nan", "Johor"]


def test_year_lenient_forms(spark):
    values = [
        "2005-07-01", "01/07/2005", "2005", "2005-01-01 00:00:00", " 2005 ",
        "n/a", "TBC", "19xx", "", None, "2010-13-01", "31/02/2011", "12/31/2011", "2011-02-29", "2012-02-29", "0000",
    ]
    expected = [2005, 2005, 2005, 2005, 2005, None, None, None, None, None, None, None, 2011, None, 2012, None]
    assert _map(spark, year_lenient, values) == expected


def test_year_calendar_edges(spark):
    values = ["2005-01-01 23:59:59", "2005-01-01 24:00:00", "2005-01-01 10:60:00", "29/02/2000", "29/02/1900", "02/29/2004", "2004-04-31", "2004-00-10"]
    expected = [2005, None, None, 2000, None, 2004, None, None]
    assert _map(spark, year_lenient, values) == expected


def test_year_strict_fails_on_bad_text(spark):
    assert _map(spark, year_strict, ["2001-01-01", None, "", "01/07/2009"]) == [2001, None, None, 2009]
    with pytest.raises(Exception, match="unparseable date"):
        _map(spark, year_strict, ["2001-01-01", "TBC"])


def test_to_number_lenient(spark):
    values = ["12", "12.5", "1,234", "-", "NaN", " 7 ", "-3e2", ".5", "1d", "", None, "+4."]
    expected = [12.0, 12.5, None, None, None, 7.0, -300.0, 0.5, None, None, None, 4.0]
    assert _map(spark, to_number_lenient, values) == expected


def test_to_whole_number(spark):
    assert _map(spark, to_whole_number, ["2014.0", "2014", "2014.5", "x"]) == [2014, 2014, None, None]


def test_nan_becomes_null_and_never_compares(spark):
    out = _map(spark, lambda c: nan_to_null(c) > 0, [float("nan"), 1.0, None], "double")
    assert out == [None, True, None]


def test_round_half_even_not_half_up(spark):
    assert _map(spark, round_half_even, [2.5, 3.5, -2.5, 0.5, 1.5000001], "double") == [2.0, 4.0, -2.0, 0.0, 2.0]


def test_truncate_and_fill_zero_cast(spark):
    assert _map(spark, truncate, [7.5, -2.5, None], "double") == [7.0, -2.0, None]
    assert _map(spark, fill_zero_cast, [7.9, -2.5, None], "double") == [7, -2, 0]


def test_rates(spark):
    df = spark.createDataFrame([(5.0, 0.0), (0.0, 0.0), (-1.0, 0.0), (5.0, 10.0), (None, 10.0), (5.0, None)], "n double, d double")
    unguarded = [r[0] for r in df.select(rate_unguarded("n", "d")).collect()]
    guarded = [r[0] for r in df.select(rate_guarded("n", "d")).collect()]
    assert unguarded[0] == math.inf and unguarded[1] is None and unguarded[2] == -math.inf
    assert unguarded[3:] == [500.0, None, None]
    assert guarded == [None, None, None, 500.0, None, None]


def test_share_with_fallback(spark):
    df = spark.createDataFrame(
        [(60.0, 40.0), (0.0, 0.0), (None, 40.0), (0.0, 5.0)], "m double, f double"
    )
    standard = [r[0] for r in df.select(share_with_fallback("m", "f")).collect()]
    resilient = [r[0] for r in df.select(share_with_fallback("m", "f", zero_weight_share=0.5125)).collect()]
    assert standard == [0.6, 105 / 205, 105 / 205, 0.0]
    assert resilient == [0.6, 0.5125, 105 / 205, 0.0]
