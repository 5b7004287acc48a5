"""Missing values: counting, flagging and filling.

Each operator runs one aggregate over all candidate columns to learn which
columns have gaps and what to fill them with, then applies one projection.
"""

from __future__ import annotations

from decimal import ROUND_HALF_EVEN, Decimal

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sparkprep.functions.columns import (FLAG_SUFFIX, ORDER_COLUMN, append_columns, col, cols_of, is_boolean,
                                         is_datetime, is_numeric, is_text, is_timestamp)
from sparkprep.operators import stats
from sparkprep.session import shared_dir

UNKNOWN = "Unknown"

MISSING_REPORT_SCHEMA = ("column string, missing_count bigint, missing_percentage double, "
                         "method string, fill_value string, flag_column string")


def round_half_even(x: float | None, places: int = 2) -> float | None:
    """Round a double's shortest decimal text half to even, as Spark's ``bround``."""
    if x is None:
        return None
    return float(Decimal(repr(x)).quantize(Decimal(1).scaleb(-places), rounding=ROUND_HALF_EVEN))


def number_text(x: float | None) -> str | None:
    """Shortest decimal text with at least one fractional digit, e.g. '54.0'."""
    if x is None:
        return None
    text = repr(float(x))
    if "e" in text or "E" in text:
        text = format(Decimal(text), "f")
        if "." not in text:
            text += ".0"
    return text


def is_missing(df: DataFrame, name: str) -> Column:
    """Null, or NaN in a floating-point column."""
    c = col(name)
    if isinstance(df.schema[name].dataType, (T.DoubleType, T.FloatType)):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def missing_counts(df: DataFrame, cols: list[str]) -> tuple[int, dict[str, int]]:
    """Row count and per-column missing counts, in one job."""
    exprs = {"__rows": F.count(F.lit(1))}
    exprs.update({c: F.count_if(is_missing(df, c)) for c in cols})
    got = stats.one_row(df, exprs)
    return got.pop("__rows"), got


def flag_columns(df: DataFrame, with_gaps: list[str]) -> DataFrame:
    """Append '<col>_was_missing' for each listed column, in the given order."""
    return append_columns(df, {f"{c}{FLAG_SUFFIX}": is_missing(df, c) for c in with_gaps})


def flag_missing(df: DataFrame, order_by: str = ORDER_COLUMN) -> DataFrame:
    """Append a boolean flag for every column that has at least one null."""
    cols = [c for c in df.columns if c != order_by]
    _, counts = missing_counts(df, cols)
    return flag_columns(df, [c for c in cols if counts[c] > 0])


def fill_medians(df: DataFrame, cols: list[str]) -> DataFrame:
    """Cast the listed numeric columns to double and fill gaps with their exact median."""
    medians = stats.exact_medians(df, cols)
    out = {}
    for c in cols:
        value = stats.clean_number(df, c)
        out[c] = F.coalesce(value, F.lit(medians[c]).cast("double")) if medians[c] is not None else value
    return df.withColumns(out) if out else df


def impute_median(df: DataFrame, order_by: str = ORDER_COLUMN, all_to_double: bool = True) -> DataFrame:
    """Fill numeric gaps with the column's exact median; numeric columns become double.

    With ``all_to_double=False`` only columns that have gaps change type.
    """
    cols = [f.name for f in df.schema.fields if f.name != order_by and is_numeric(f.dataType)]
    if not all_to_double:
        _, counts = missing_counts(df, cols)
        cols = [c for c in cols if counts[c] > 0]
    return fill_medians(df, cols)


def impute_constant(df: DataFrame, order_by: str = ORDER_COLUMN) -> DataFrame:
    """Text gaps become 'Unknown', boolean gaps false; nothing else changes."""
    fills = {}
    for f in df.schema.fields:
        if f.name == order_by:
            continue
        if is_text(f.dataType):
            fills[f.name] = F.coalesce(col(f.name), F.lit(UNKNOWN))
        elif is_boolean(f.dataType):
            fills[f.name] = F.coalesce(col(f.name), F.lit(False))
    return df.withColumns(fills) if fills else df


def impute_mode(df: DataFrame, order_by: str = ORDER_COLUMN, cols: list[str] | None = None) -> DataFrame:
    """Text gaps take the column's most frequent value (ties to the smallest), else 'Unknown'."""
    if cols is None:
        cols = [f.name for f in df.schema.fields if f.name != order_by and is_text(f.dataType)]
    modes = stats.most_frequent(df, cols)
    fills = {c: F.coalesce(col(c), F.lit(modes[c] if modes[c] is not None else UNKNOWN)) for c in cols}
    return df.withColumns(fills) if fills else df


def fill_forward_backward(df: DataFrame, order_by: str = ORDER_COLUMN, cols: list[str] | None = None) -> DataFrame:
    """Timestamp gaps take the previous non-null value in ``order_by`` order;
    leading gaps take the first non-null value.

    A single window over the whole table would run in one task, so the table
    is range-partitioned on ``order_by`` and saved.  Each range is filled by a
    partitioned window; the value carried into a range from earlier ranges
    comes from a small per-range table (one row per range), which is joined
    back.  ``order_by`` must be unique.
    """
    if cols is None:
        cols = [f.name for f in df.schema.fields if f.name != order_by and is_timestamp(f.dataType)]
    if not cols:
        return df
    shared_dir(df.sparkSession)
    order = col(order_by)
    parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    work = df.repartitionByRange(parts, order).withColumn("_bucket", F.spark_partition_id()).checkpoint()

    within = Window.partitionBy("_bucket").orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    filled = work.withColumns({f"_ff_{i}": F.last(col(c), ignorenulls=True).over(within)
                               for i, c in enumerate(cols)})

    # Per range: last non-null of each column; then what earlier ranges carry in.
    per_bucket = work.groupBy("_bucket").agg(*[
        F.max_by(col(c), F.when(col(c).isNotNull(), order)).alias(f"_last_{i}")
        for i, c in enumerate(cols)])
    carry_w = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    carry = per_bucket.select("_bucket", *[
        F.last(F.col(f"_last_{i}"), ignorenulls=True).over(carry_w).alias(f"_carry_{i}")
        for i in range(len(cols))])
    # Carried as text so no time zone of the Python process can shift them.
    first_vals = stats.one_row(work, {c: F.min_by(col(c).cast("string"), F.when(col(c).isNotNull(), order))
                                    for c in cols})

    # carry has one row per range; adaptive execution broadcasts it while it is small.
    joined = filled.join(carry, "_bucket", "left")
    out = joined.withColumns({
        c: F.coalesce(col(c), F.col(f"_ff_{i}"), F.col(f"_carry_{i}"),
                      F.lit(first_vals[c]).cast(df.schema[c].dataType))
        for i, c in enumerate(cols)})
    return out.select(*cols_of(df.columns))


def fill_method(dt: T.DataType, median: float | None) -> tuple[str, str | None]:
    """How the standard cleaner fills gaps of a column of type ``dt``, and the fill as text."""
    if is_numeric(dt):
        return "median", number_text(median)
    if is_text(dt):
        return "unknown_placeholder", UNKNOWN
    if is_datetime(dt):
        return "keep_nat", "Not Imputed (kept as NaT)"
    if is_boolean(dt):
        return "default_false", "False"
    return "none", None


def missing_report(spark: SparkSession, df: DataFrame, order_by: str = ORDER_COLUMN) -> DataFrame:
    """Per column with gaps: count, share (2 decimals, half to even), and the
    fill the standard cleaner would use."""
    cols = [c for c in df.columns if c != order_by]
    n, counts = missing_counts(df, cols)
    with_gaps = [c for c in cols if counts[c] > 0]
    types = {f.name: f.dataType for f in df.schema.fields}
    numeric = [c for c in with_gaps if is_numeric(types[c])]
    medians = stats.exact_medians(df, numeric) if numeric else {}
    rows = []
    for c in with_gaps:
        method, fill = fill_method(types[c], medians.get(c))
        rows.append((c, counts[c], round_half_even(100 * counts[c] / n), method, fill, f"{c}{FLAG_SUFFIX}"))
    return spark.createDataFrame(rows, MISSING_REPORT_SCHEMA)


def impute_missing(df: DataFrame, preset: str = "live", order_by: str = ORDER_COLUMN) -> DataFrame:
    """The cleaner's missing-value step.

    ``live``: flag every column with gaps, then numeric gaps take the median
    (column becomes double), text 'Unknown', booleans false, timestamps stay
    null.  ``alt``: no flags; numeric median, timestamps carried over in row
    order, text the most frequent value, booleans false.
    """
    cols = [c for c in df.columns if c != order_by]
    _, counts = missing_counts(df, cols)
    with_gaps = [c for c in cols if counts[c] > 0]
    types = {f.name: f.dataType for f in df.schema.fields}
    numeric = [c for c in with_gaps if is_numeric(types[c])]
    text = [c for c in with_gaps if is_text(types[c])]
    boolean = [c for c in with_gaps if is_boolean(types[c])]
    stamps = [c for c in with_gaps if is_timestamp(types[c])]

    medians = stats.exact_medians(df, numeric) if numeric else {}
    fills: dict[str, Column] = {}
    for c in numeric:
        v = stats.clean_number(df, c)
        fills[c] = F.coalesce(v, F.lit(medians[c]).cast("double")) if medians[c] is not None else v
    for c in boolean:
        fills[c] = F.coalesce(col(c), F.lit(False))
    if preset == "live":
        for c in text:
            fills[c] = F.coalesce(col(c), F.lit(UNKNOWN))
        out = flag_columns(df, with_gaps)
        return out.withColumns(fills) if fills else out
    if preset != "alt":
        raise ValueError(f"unknown preset {preset!r}")
    modes = stats.most_frequent(df, text)
    for c in text:
        fills[c] = F.coalesce(col(c), F.lit(modes[c] if modes[c] is not None else UNKNOWN))
    out = df.withColumns(fills) if fills else df
    return fill_forward_backward(out, order_by, stamps) if stamps else out


def approx_median_fills(spark: SparkSession, df: DataFrame, order_by: str = ORDER_COLUMN,
                        accuracy: int = 10_000) -> DataFrame:
    """Per numeric column with gaps: the exact gap count and a sketched median
    (rank error about 1/accuracy) to fill them with."""
    cols = [f.name for f in df.schema.fields if f.name != order_by and is_numeric(f.dataType)]
    _, gaps = missing_counts(df, cols)
    medians = stats.sketched_quantiles(df, {c: [0.5] for c in cols if gaps[c]}, accuracy)
    rows = [(c, gaps[c], medians[c][0] if c in medians else None) for c in cols if gaps[c]]
    return spark.createDataFrame(rows, "column string, missing_count bigint, fill_value double")
