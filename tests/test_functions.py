"""Cleaning functions on hand-picked edge cases and generated text."""

import datetime as dt
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from feedworks.functions import (
    assemble_datetime,
    clean_zip,
    datetime_text,
    grouped_int,
    lenient_int,
    modis_level,
    modis_level_corrected,
    recode_department,
    viirs_level,
    zip_department,
)

PATTERN = re.compile(r"[\x00-\x20\x7f]*([+-]?)(?:([0-9]+)(?:\.[0-9]*)?|\.[0-9]*)[\x00-\x20\x7f]*")


def python_lenient_int(text):
    """Independent statement of the lenient parse, for comparison."""
    if text is None:
        return None
    m = PATTERN.fullmatch(text)
    if not m:
        return None
    value = int((m.group(1) or "") + "0" + (m.group(2) or ""))
    return value if -(2**31) <= value < 2**31 else None


def _eval(spark, values, expr, typ="string"):
    df = spark.createDataFrame([(v,) for v in values], f"x {typ}")
    return [r[0] for r in df.select(expr(F.col("x"))).collect()]


LENIENT_CASES = {
    " 75001 ": 75001, "75001.5": 75001, ".5": 0, "-5": -5, "+7": 7, "5.": 5, "\t12\n": 12,
    "n/a": None, "": None, "1e3": None, "75 001": None, "99999999999": None, ".": 0,
    "2147483647": 2147483647, "2147483648": None, "-2147483648": -2147483648, "0x10": None,
    "007": 7, "1,000": None, "\x7f3\x00": 3, None: None,
}


def test_lenient_int_cases(spark):
    keys = list(LENIENT_CASES)
    assert _eval(spark, keys, lenient_int) == [LENIENT_CASES[k] for k in keys]


@settings(max_examples=60, deadline=None)
@given(st.lists(st.one_of(
    st.text(alphabet="0123456789.+- \t\nabe", max_size=14),
    st.integers(-(2**40), 2**40).map(str),
    st.floats(allow_nan=False, allow_infinity=False).map(str),
), min_size=1, max_size=30))
def test_lenient_int_matches_independent_parse(spark, texts):
    assert _eval(spark, texts, lenient_int) == [python_lenient_int(t) for t in texts]


def test_lenient_int_equals_non_strict_cast(spark):
    texts = [k for k in LENIENT_CASES if k is not None] + ["1.9", "-1.9", "+.5", "  -0042.7  "]
    loose = spark.newSession()
    loose.conf.set("spark.sql.ansi.enabled", "false")
    df = loose.createDataFrame([(t,) for t in texts], "x string")
    got = df.select(lenient_int("x").alias("a"), F.col("x").cast("int").alias("b")).collect()
    assert [r.a for r in got] == [r.b for r in got]


def test_lenient_int_ignores_session_strictness(spark):
    strict = spark.newSession()
    strict.conf.set("spark.sql.ansi.enabled", "true")
    assert _eval(strict, ["abc", "99999999999", "12.5"], lenient_int) == [None, None, 12]


ZIP_CASES = [
    ("75001", 75001, 75), ("  75001  ", 75001, 75), ("75001.5", 75001, 75), ("01000", 1000, 1),
    ("20000", 20000, 20), ("97400", 97400, 97), ("99998", 99998, 99), ("999", None, None),
    ("99999", None, None), ("-5", None, None), ("75 001", None, None), ("1e3", None, None),
    ("n/a", None, None), ("99999999999", None, None), ("", None, None), (None, None, None),
    ("1000", 1000, 1), ("00000", None, None),
]


def test_clean_zip_and_department(spark):
    df = spark.createDataFrame([(c[0],) for c in ZIP_CASES], "x string")
    got = df.select(clean_zip("x").alias("z")).select("z", zip_department("z").alias("d")).collect()
    assert [(r.z, r.d) for r in got] == [(c[1], c[2]) for c in ZIP_CASES]


def test_recode_department(spark):
    codes = ["01", "2A", "2B", "971", "2a", "19", " 05", None]
    assert _eval(spark, codes, recode_department) == [1, 20, 20, 971, None, 19, 5, None]


def test_grouped_int(spark):
    values = ["1,234,567", "812", "1 234", "3,000,000,000", "abc", None, "12,5"]
    assert _eval(spark, values, grouped_int) == [1234567, 812, None, None, None, None, 125]


def test_modis_levels(spark):
    values = [-1, 0, 40, 41, 99, 100, 101, None]
    assert _eval(spark, values, modis_level, "int") == [
        "low", "low", "low", "nominal", "nominal", "100", "101", "high"]
    assert _eval(spark, values, modis_level_corrected, "int") == [
        "low", "low", "low", "nominal", "nominal", "high", "high", None]


def test_viirs_levels(spark):
    values = ["h", "High", " HIGH ", "n", "nominal", " l", "low", "x", "", None, "hi"]
    assert _eval(spark, values, viirs_level) == [
        "high", "high", "high", "nominal", "nominal", "low", "low", None, None, None, None]


DATETIME_CASES = [
    (0, "2021-03-28 00:00:00"), (5, "2021-03-28 00:05:00"), (2359, "2021-03-28 23:59:00"),
    (2400, "2021-03-29 00:00:00"), (1275, "2021-03-28 13:15:00"), (230, "2021-03-28 02:30:00"),
    (None, None),
]


@pytest.mark.parametrize("zone", ["UTC", "Europe/Paris", "America/Los_Angeles"])
def test_assemble_datetime_ignores_session_zone(spark, zone):
    session = spark.newSession()
    session.conf.set("spark.sql.session.timeZone", zone)
    day = dt.date(2021, 3, 28)  # a daylight-saving change in Europe
    df = session.createDataFrame([(day, t) for t, _ in DATETIME_CASES], "d date, t int")
    got = df.select(datetime_text(assemble_datetime("d", "t")).alias("s")).collect()
    assert [r.s for r in got] == [s for _, s in DATETIME_CASES]
    nulls = session.createDataFrame([(None, 100)], "d date, t int")
    assert nulls.select(assemble_datetime("d", "t")).first()[0] is None


def test_cleaning_stays_in_generated_code(spark):
    df = spark.createDataFrame([("75001",)], "authorZipCode string")
    out = df.select(zip_department(clean_zip("authorZipCode")))
    text = out._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in text


def test_epoch_round_trip_differs_only_where_clocks_jump(spark):
    from feedworks.functions import epoch_datetime_text

    paris = spark.newSession()
    paris.conf.set("spark.sql.session.timeZone", "Europe/Paris")
    df = paris.createDataFrame(
        [(dt.date(2021, 3, 28), 130), (dt.date(2021, 3, 28), 230), (dt.date(2021, 3, 28), 1200),
         (dt.date(2021, 3, 27), 1200)], "d date, t int")
    got = df.select(
        datetime_text(assemble_datetime("d", "t")).alias("a"), epoch_datetime_text("d", "t").alias("e")
    ).collect()
    assert [r.a for r in got] == [
        "2021-03-28 01:30:00", "2021-03-28 02:30:00", "2021-03-28 12:00:00", "2021-03-27 12:00:00"]
    # Midnight plus 12 hours is 13:00 on the day the clocks go forward.
    assert [r.e for r in got] == [
        "2021-03-28 01:30:00", "2021-03-28 03:30:00", "2021-03-28 13:00:00", "2021-03-27 12:00:00"]
    utc = spark.newSession()
    utc.conf.set("spark.sql.session.timeZone", "UTC")
    same = utc.createDataFrame([(dt.date(2021, 3, 28), 1275)], "d date, t int").select(
        epoch_datetime_text("d", "t")).first()[0]
    assert same == "2021-03-28 13:15:00"
