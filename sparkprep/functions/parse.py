"""Recognizers for numbers, booleans and dates held as text.

Dates are parsed by regex plus an explicit calendar check, not by
``to_timestamp`` patterns: a ``yyyy`` pattern would also accept five-digit
years, and with ANSI mode on an impossible date such as 31/02/2020 must
become null rather than raise.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from sparkprep.functions.text import unicode_trim

# Cell texts the upload reader treats as missing (besides the empty field).
NA_TOKENS = ["", "NA", "N/A", "n/a", "<NA>", "#NA", "#N/A", "#N/A N/A", "NULL", "null",
             "None", "NaN", "nan", "-NaN", "-nan", "1.#IND", "-1.#IND", "1.#QNAN", "-1.#QNAN"]

# Lower-cased tokens the type step reads as booleans.
TRUE_TOKENS = ["yes", "true", "1", "y"]
FALSE_TOKENS = ["no", "false", "0", "n"]

# Lower-cased tokens the semantic profiler counts as boolean-like.
BOOLEAN_LIKE_TOKENS = ["true", "false", "yes", "no", "y", "n", "1", "0"]

# Plain decimal literal: optional sign, digits, optional fraction and exponent.
DECIMAL_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
INTEGER_PATTERN = r"^[+-]?[0-9]+$"

# Date layouts tried by the type step, in order: (name, whole-value shape, Spark pattern).
# The shape pins the digit counts (four-digit years); the pattern checks the calendar.
DATE_LAYOUTS = [
    ("yyyy-M-d", r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$", "yyyy-M-d"),
    ("d/M/yyyy", r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$", "d/M/yyyy"),
    ("M/d/yyyy", r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$", "M/d/yyyy"),
    ("yyyyMMdd", r"^[0-9]{8}$", "yyyyMMdd"),
    ("d-M-yyyy", r"^[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}$", "d-M-yyyy"),
    ("yyyy.M.d", r"^[0-9]{4}\.[0-9]{1,2}\.[0-9]{1,2}$", "yyyy.M.d"),
]

# English month names, as accepted in full dates such as '5 March 2024'.
MONTH_NAMES = ["january", "february", "march", "april", "may", "june", "july",
               "august", "september", "october", "november", "december"]


def is_decimal(c: Column) -> Column:
    """True when the trimmed text is a plain decimal literal (no nan, inf, hex)."""
    return unicode_trim(c).rlike(DECIMAL_PATTERN)


def to_double(c: Column) -> Column:
    """The number in a decimal literal, null otherwise."""
    t = unicode_trim(c)
    return F.when(t.rlike(DECIMAL_PATTERN), t.try_cast("double"))


def is_integer_literal(c: Column) -> Column:
    return unicode_trim(c).rlike(INTEGER_PATTERN)


def parse_layout(c: Column, layout: str) -> Column:
    """Parse the whole text in one of ``DATE_LAYOUTS`` into midnight timestamp_ntz.

    ``try_to_date`` resolves strictly, so 31/02/2020 gives null.
    """
    for name, shape, pattern in DATE_LAYOUTS:
        if name == layout:
            return F.when(c.rlike(shape), F.try_to_date(c, pattern)).cast("timestamp_ntz")
    raise ValueError(f"unknown date layout {layout!r}")


_MONTHS = "|".join(MONTH_NAMES)
_ISO_T = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[Tt][0-9]{2}:[0-9]{2}(:[0-9]{2})?$"
_ISO_SPACE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}(:[0-9]{2})?$"
_DAY_MONTH_YEAR = rf"(?i)^[0-9]{{1,2}} ({_MONTHS}) [0-9]{{4}}$"
_MONTH_DAY_YEAR = rf"(?i)^({_MONTHS}) [0-9]{{1,2}},? [0-9]{{4}}$"


def is_date_like(c: Column) -> Column:
    """True when the whole text is a valid calendar date in a known layout.

    Layouts: the type step's six layouts, an ISO date-time
    (``yyyy-MM-dd`` then ``T`` or a space and ``HH:mm[:ss]``), and full dates
    with an English month name ('5 March 2024', 'March 5, 2024'), any case.
    """
    checks = [F.when(c.rlike(shape), F.try_to_date(c, pattern)) for _, shape, pattern in DATE_LAYOUTS]
    checks.append(F.when(c.rlike(_ISO_T), F.try_to_timestamp(F.upper(c), F.lit("yyyy-MM-dd'T'HH:mm[:ss]")).cast("date")))
    checks.append(F.when(c.rlike(_ISO_SPACE), F.try_to_timestamp(c, F.lit("yyyy-MM-dd HH:mm[:ss]")).cast("date")))
    checks.append(F.when(c.rlike(_DAY_MONTH_YEAR), F.try_to_date(c, "d MMMM yyyy")))
    checks.append(F.when(c.rlike(_MONTH_DAY_YEAR),
                         F.try_to_date(F.regexp_replace(c, ",", ""), "MMMM d yyyy")))
    # Most free text fails this cheap shape test and skips the layout checks.
    plausible = c.rlike(r"^[0-9A-Za-z ,./:-]{6,25}$") & c.rlike("[0-9]")
    return F.when(plausible, F.coalesce(*checks).isNotNull()).otherwise(F.lit(False))
