"""Derived features: calendar parts, day gaps and quintile labels."""

from __future__ import annotations

from decimal import ROUND_HALF_UP, Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkprep.functions.columns import ORDER_COLUMN, append_columns, col, is_derived, is_numeric, is_timestamp
from sparkprep.operators import stats

LABELS = ["Very Low", "Low", "Medium", "High", "Very High"]
QUINTILES = [0.0, 0.2, 0.4, 0.6, 0.8, 1.0]
MIN_DISTINCT = 10
MICROS_PER_DAY = 86_400_000_000


def _stamp_cols(df: DataFrame, order_by: str, cols: list[str] | None) -> list[str]:
    if cols is not None:
        return cols
    return [f.name for f in df.schema.fields if f.name != order_by and is_timestamp(f.dataType)]


def date_part_columns(c: str) -> dict[str, Column]:
    """Year, month, quarter, day of month and weekday (Monday 0) of ``c``."""
    t = col(c)
    return {f"{c}_year": F.year(t), f"{c}_month": F.month(t), f"{c}_quarter": F.quarter(t),
            f"{c}_day": F.dayofmonth(t), f"{c}_day_of_week": F.weekday(t)}


def date_parts(df: DataFrame, order_by: str = ORDER_COLUMN, cols: list[str] | None = None) -> DataFrame:
    """Append calendar parts of every timestamp column."""
    out = {}
    for c in _stamp_cols(df, order_by, cols):
        out.update(date_part_columns(c))
    return append_columns(df, out)


def floor_days(a: Column, b: Column) -> Column:
    """Whole days in a - b, rounded down (one hour before is -1)."""
    diff = F.timestamp_diff("MICROSECOND", b, a)
    day = F.lit(MICROS_PER_DAY)
    return ((diff - F.pmod(diff, day)) / day).cast("bigint")


def days_between(df: DataFrame, order_by: str = ORDER_COLUMN, cols: list[str] | None = None) -> DataFrame:
    """For each pair of timestamp columns a left of b: ``days_between_a_b``."""
    stamps = _stamp_cols(df, order_by, cols)
    out = {}
    for i, a in enumerate(stamps):
        for b in stamps[i + 1:]:
            out[f"days_between_{a}_{b}"] = floor_days(col(a), col(b))
    return append_columns(df, out)


def binnable_columns(df: DataFrame, order_by: str = ORDER_COLUMN, cols: list[str] | None = None,
                     min_distinct: int = MIN_DISTINCT) -> list[str]:
    """Numeric, not derived, with more than ``min_distinct`` distinct values."""
    if cols is None:
        cols = [f.name for f in df.schema.fields
                if f.name != order_by and is_numeric(f.dataType) and not is_derived(f.name)]
    counts = stats.capped_distinct_counts(df, {c: stats.clean_number(df, c) for c in cols}, min_distinct)
    return [c for c in cols if counts[c] > min_distinct]


def quintile_edges(df: DataFrame, cols: list[str]) -> dict[str, list[float]]:
    """Exact interpolated quintile edges; columns with tied edges are left out."""
    q = stats.exact_quantiles(df, {c: QUINTILES for c in cols})
    return {c: e for c, e in q.items() if None not in e and len(set(e)) == len(e)}


def label_expr(v: Column, edges: list[float], labels: list[str] = LABELS) -> Column:
    """Right-closed bins over ``edges``; the first bin includes the minimum."""
    out = F.when(v.isNull(), F.lit(None))
    for i, label in enumerate(labels):
        out = out.when(v <= F.lit(edges[i + 1]), F.lit(label))
    return out


def quantile_bins(df: DataFrame, order_by: str = ORDER_COLUMN, cols: list[str] | None = None,
                  edges: dict[str, list[float]] | None = None) -> DataFrame:
    """Append '<col>_category' quintile labels for qualifying numeric columns."""
    if edges is None:
        edges = quintile_edges(df, binnable_columns(df, order_by, cols))
    out = {f"{c}_category": label_expr(stats.clean_number(df, c), e) for c, e in edges.items()}
    return append_columns(df, out)


def _two_places(x: float) -> str:
    return str(Decimal(repr(float(x))).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP))


def bin_ranges(spark: SparkSession, edges: dict[str, list[float]]) -> DataFrame:
    """Five rows per binned column: label, edges and '<min> to <max>' text."""
    rows = []
    for c, e in edges.items():
        for i, label in enumerate(LABELS):
            rows.append((c, label, float(e[i]), float(e[i + 1]), f"{_two_places(e[i])} to {_two_places(e[i + 1])}"))
    return spark.createDataFrame(rows, "column string, label string, min_edge double, max_edge double, "
                                       "range_text string")


def approx_quantile_bins(spark: SparkSession, df: DataFrame, order_by: str = ORDER_COLUMN,
                         cols: list[str] | None = None, accuracy: int = 10_000) -> DataFrame:
    """Quintile edges from a sketch (exact minimum and maximum) and the exact
    number of values under each label."""
    cols = binnable_columns(df, order_by, cols)
    ends = stats.one_row(df, {(c, end.__name__): end(stats.clean_number(df, c)) for c in cols for end in (F.min, F.max)})
    edges = {}
    for c, inner in stats.sketched_quantiles(df, {c: QUINTILES[1:-1] for c in cols}, accuracy).items():
        e = [float(ends[c, "min"]), *inner, float(ends[c, "max"])]
        for i in range(1, len(e)):
            e[i] = max(e[i], e[i - 1])
        if len(set(e)) == len(e):
            edges[c] = e
    counts = stats.one_row(df, {
        f"{c}|{label}": F.count_if(label_expr(stats.clean_number(df, c), e) == F.lit(label))
        for c, e in edges.items() for label in LABELS})
    rows = [(c, label, e[i], e[i + 1], counts[f"{c}|{label}"])
            for c, e in edges.items() for i, label in enumerate(LABELS)]
    return spark.createDataFrame(rows, "column string, label string, min_edge double, max_edge double, "
                                       "value_count bigint")
