"""Lenient parsing of free-typed numbers, done with built-in column expressions.

Spark 4 runs with ANSI mode on, where ``cast("int")`` throws on bad text and
``try_cast`` rejects a fraction such as ``75001.5``.  Feeds typed by people need
the older, forgiving behaviour: outer control characters ignored, a fraction
dropped, anything else NULL.  :func:`lenient_int` gives exactly that without
touching the session's ANSI setting, and stays inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text a non-strict integer cast accepts: outer bytes 0-32 and 127 are ignored,
# then an optional sign, then digits with an optional fraction or a point with
# optional digits.  Group 1 is the sign, group 2 the integral digits.
LENIENT_INT_PATTERN = (
    r"^[\x00-\x20\x7f]*([+-]?)(?:([0-9]+)(?:\.[0-9]*)?|\.[0-9]*)[\x00-\x20\x7f]*\z"
)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def lenient_int(c: Column | str) -> Column:
    """Parse text to int like a non-ANSI cast: NULL on bad text or overflow.

    ``' 75001 '`` is 75001, ``'75001.5'`` is 75001, ``'.5'`` is 0, ``'-5'`` is -5;
    ``'n/a'``, ``''``, ``'1e3'``, ``'75 001'`` and ``'99999999999'`` are NULL.
    """
    c = _col(c)
    sign = F.regexp_extract(c, LENIENT_INT_PATTERN, 1)
    digits = F.regexp_extract(c, LENIENT_INT_PATTERN, 2)
    # A leading "0" turns an empty digit group (".5", "+.") into zero.
    return F.when(
        c.rlike(LENIENT_INT_PATTERN),
        F.concat(sign, F.lit("0"), digits).try_cast("int"),
    )


def grouped_int(c: Column | str, separator: str = ",") -> Column:
    """Parse a number written with a thousands separator, e.g. ``'1,234,567'``."""
    return lenient_int(F.replace(_col(c), F.lit(separator), F.lit("")))


def null_outside(c: Column | str, low: int, high: int) -> Column:
    """Keep a value only when ``low <= value <= high``; the row itself stays."""
    c = _col(c)
    return F.when(c.between(low, high), c)


def truncating_div(c: Column | str, divisor: int) -> Column:
    """Integer division truncating toward zero, as an int (``int(x / n)``)."""
    return (_col(c) / divisor).cast("int")


# Postal codes that name a metropolitan or overseas French commune lie in this
# range; the first two digits of a valid code are its department.
ZIP_LOW = 1000
ZIP_HIGH = 99998


def clean_zip(c: Column | str) -> Column:
    """Postal code as int, NULL unless it parses and lies in 1000..99998."""
    return null_outside(lenient_int(c), ZIP_LOW, ZIP_HIGH)


def zip_department(zip_code: Column | str) -> Column:
    """Department number of a cleaned postal code: ``zip div 1000``.

    Overseas codes 97100-97699 all give 97 and Corsican codes give 20, as the
    feed has always reported them.
    """
    return truncating_div(zip_code, 1000)


# Corsica's two departments carry letters; both fold into its former number.
SPLIT_DEPARTMENT_CODES = {"2A": "20", "2B": "20"}


def recode_department(c: Column | str, mapping: dict[str, str] | None = None) -> Column:
    """Department code text to int: ``2A``/``2B`` become 20, others parse leniently."""
    c = _col(c)
    mapping = SPLIT_DEPARTMENT_CODES if mapping is None else mapping
    return lenient_int(recode(c, mapping))


def recode(c: Column | str, mapping: dict[str, str]) -> Column:
    """Replace exact values by others; values not in ``mapping`` pass through."""
    c = _col(c)
    if not mapping:
        return c
    items = list(mapping.items())
    expr = F.when(c == items[0][0], F.lit(items[0][1]))
    for old, new in items[1:]:
        expr = expr.when(c == old, F.lit(new))
    return expr.otherwise(c)
