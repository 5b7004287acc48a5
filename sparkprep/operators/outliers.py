"""Tukey fences: reporting and capping, exact or from a quantile sketch."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkprep.functions.columns import ORDER_COLUMN, is_numeric
from sparkprep.operators import stats

MIN_VALUES = 10

REPORT_SCHEMA = ("column string, outlier_count bigint, lower_bound double, upper_bound double, "
                 "q1 double, q3 double, iqr double, method string")
APPROX_SCHEMA = ("column string, q1 double, q3 double, iqr double, lower_bound double, "
                 "upper_bound double, outlier_count bigint")


def _numeric_cols(df: DataFrame, order_by: str, cols: list[str] | None) -> list[str]:
    if cols is not None:
        return cols
    return [f.name for f in df.schema.fields if f.name != order_by and is_numeric(f.dataType)]


def fences(df: DataFrame, order_by: str = ORDER_COLUMN, cols: list[str] | None = None,
           k: float = 1.5, min_values: int = MIN_VALUES) -> dict[str, dict]:
    """Exact quartiles and fences for numeric columns with enough values."""
    cols = _numeric_cols(df, order_by, cols)
    counts = stats.one_row(df, {c: F.count(stats.clean_number(df, c)) for c in cols})
    eligible = [c for c in cols if counts[c] >= min_values]
    quart = stats.exact_quantiles(df, {c: [0.25, 0.75] for c in eligible})
    out = {}
    for c in eligible:
        q1, q3 = quart[c]
        iqr = q3 - q1
        out[c] = {"q1": q1, "q3": q3, "iqr": iqr, "lower": q1 - k * iqr, "upper": q3 + k * iqr}
    return out


def _outside_counts(df: DataFrame, bounds: dict[str, dict]) -> dict[str, int]:
    return stats.one_row(df, {
        c: F.count_if((stats.clean_number(df, c) < F.lit(b["lower"]))
                      | (stats.clean_number(df, c) > F.lit(b["upper"])))
        for c, b in bounds.items()})


def outlier_report(spark: SparkSession, df: DataFrame, order_by: str = ORDER_COLUMN,
                   cols: list[str] | None = None, k: float = 1.5) -> DataFrame:
    """Per numeric column with values strictly outside its fences: the count,
    the fences and the quartiles."""
    bounds = fences(df, order_by, cols, k)
    outside = _outside_counts(df, bounds)
    rows = [(c, outside[c], b["lower"], b["upper"], b["q1"], b["q3"], b["iqr"], "IQR")
            for c, b in bounds.items() if outside[c] > 0]
    return spark.createDataFrame(rows, REPORT_SCHEMA)


def cap_outliers(df: DataFrame, order_by: str = ORDER_COLUMN, cols: list[str] | None = None,
                 k: float = 1.5, bounds: dict[str, dict] | None = None) -> DataFrame:
    """Clamp numeric columns to their fences; every numeric column becomes double.

    ``when`` keeps nulls null (``least``/``greatest`` would fill them).
    """
    cols = _numeric_cols(df, order_by, cols)
    bounds = fences(df, order_by, cols, k) if bounds is None else bounds
    out = {}
    for c in cols:
        v = stats.clean_number(df, c)
        if c in bounds:
            lo, hi = F.lit(bounds[c]["lower"]), F.lit(bounds[c]["upper"])
            v = F.when(v < lo, lo).when(v > hi, hi).otherwise(v)
        out[c] = v
    return df.withColumns(out) if out else df


def cap_where_needed(df: DataFrame, order_by: str = ORDER_COLUMN) -> tuple[DataFrame, dict[str, dict]]:
    """Clamp only columns with values outside their fences, so that others keep their type.

    Also returns, for each clamped column, its fences and the ``count`` of values outside.
    """
    bounds = fences(df, order_by)
    outside = _outside_counts(df, bounds)
    capped = {c: {"count": outside[c], **b} for c, b in bounds.items() if outside[c]}
    return cap_outliers(df, order_by, list(capped), bounds=capped), capped


def approx_outlier_fences(spark: SparkSession, df: DataFrame, order_by: str = ORDER_COLUMN,
                          cols: list[str] | None = None, k: float = 1.5,
                          accuracy: int = 10_000) -> DataFrame:
    """Fences from sketched quartiles (rank error about 1/accuracy) and exact
    counts outside them; one row per numeric column with enough values."""
    cols = _numeric_cols(df, order_by, cols)
    counts = stats.one_row(df, {c: F.count(stats.clean_number(df, c)) for c in cols})
    quartiles = stats.sketched_quantiles(df, {c: [0.25, 0.75] for c in cols if counts[c] >= MIN_VALUES}, accuracy)
    bounds = {}
    for c, (q1, q3) in quartiles.items():
        iqr = q3 - q1
        bounds[c] = {"q1": q1, "q3": q3, "iqr": iqr, "lower": q1 - k * iqr, "upper": q3 + k * iqr}
    outside = _outside_counts(df, bounds)
    rows = [(c, b["q1"], b["q3"], b["iqr"], b["lower"], b["upper"], outside[c]) for c, b in bounds.items()]
    return spark.createDataFrame(rows, APPROX_SCHEMA)
