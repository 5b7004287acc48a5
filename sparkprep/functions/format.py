"""Display text for numbers and timestamps, built from JVM-side functions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def double_text(c: Column) -> Column:
    """Shortest decimal text of a double in plain notation, always with a fraction.

    Spark's cast gives the shortest round-trip digits but switches to
    scientific notation (``1.0E7``); that form is expanded here, so 1e7 gives
    ``10000000.0`` and 1.5e-5 gives ``0.000015``.  NaN and infinities keep
    their cast text.
    """
    s = c.cast("double").cast("string")
    sci = r"^(-?)([0-9])\.([0-9]+)E(-?[0-9]+)$"
    sign = F.regexp_extract(s, sci, 1)
    frac = F.regexp_replace(F.regexp_extract(s, sci, 3), "0+$", "")
    digits = F.concat(F.regexp_extract(s, sci, 2), frac)
    exp = F.regexp_extract(s, sci, 4).try_cast("int")
    n = F.length(digits)
    int_part = F.when(n <= exp + 1, F.rpad(digits, exp + 1, "0")).otherwise(F.substring(digits, 1, exp + 1))
    frac_part = F.when(n <= exp + 1, F.lit("0")).otherwise(F.substr(digits, exp + 2))
    positive = F.concat(sign, int_part, F.lit("."), frac_part)
    negative = F.concat(sign, F.lit("0."), F.repeat(F.lit("0"), -exp - 1), digits)
    expanded = F.when(exp >= 0, positive).otherwise(negative)
    return F.when(s.rlike(sci), expanded).otherwise(s)


def timestamp_text(c: Column) -> Column:
    """``yyyy-MM-dd HH:mm:ss``, plus ``.ffffff`` only when there are fractional seconds."""
    # Formatting functions would shift a time without zone that the session's zone skips; a cast doesn't.
    text = c.cast("timestamp_ntz").cast("string")
    return F.when(F.contains(text, F.lit(".")), F.rpad(text, 26, "0")).otherwise(text)


def display_text(c: Column, type_name: str) -> Column:
    """Text of a value as shown in a table preview, by its column type."""
    if type_name in ("double", "float"):
        return double_text(c)
    if type_name.startswith("timestamp"):
        return timestamp_text(c)
    if type_name == "boolean":
        return F.when(c, F.lit("True")).when(~c, F.lit("False"))
    return c.cast("string")
