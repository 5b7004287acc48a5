"""Column classification by Spark type, shared by every operator."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

ORDER_COLUMN = "row_id"

# Suffixes of columns the cleaner derives itself; later steps leave them alone.
FLAG_SUFFIX = "_was_missing"
DATE_PART_SUFFIXES = ("_year", "_month", "_quarter", "_day", "_day_of_week")


def is_numeric(dt: T.DataType) -> bool:
    return isinstance(dt, T.NumericType)


def is_text(dt: T.DataType) -> bool:
    return isinstance(dt, T.StringType)


def is_datetime(dt: T.DataType) -> bool:
    return isinstance(dt, (T.TimestampType, T.TimestampNTZType, T.DateType))


def is_timestamp(dt: T.DataType) -> bool:
    return isinstance(dt, (T.TimestampType, T.TimestampNTZType))


def is_boolean(dt: T.DataType) -> bool:
    return isinstance(dt, T.BooleanType)


def append_columns(df: DataFrame, exprs: dict[str, Column]) -> DataFrame:
    """Add columns without replacing any: a name that is taken gets ``_2``, ``_3``, ..."""
    taken, named = {c.lower() for c in df.columns}, {}
    for name, expr in exprs.items():
        new, k = name, 1
        while new.lower() in taken:
            k += 1
            new = f"{name}_{k}"
        taken.add(new.lower())
        named[new] = expr
    return df.withColumns(named) if named else df


def is_derived(name: str) -> bool:
    """True for flag and date-part columns the cleaner appended."""
    return name.endswith(FLAG_SUFFIX) or name.endswith(DATE_PART_SUFFIXES)


def type_name(dt: T.DataType) -> str:
    """Short SQL name of a type: string, bigint, double, boolean, timestamp, ..."""
    if isinstance(dt, T.TimestampNTZType):
        return "timestamp"
    return dt.simpleString()


def col(name: str) -> Column:
    """A top-level column by its exact name, even one holding dots or spaces."""
    return F.col("`" + name.replace("`", "``") + "`")


def cols_of(names) -> list[Column]:
    return [col(n) for n in names]
