"""Profiling: table shape, semantic column kinds, date-likeness, distinct counts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkprep.functions.columns import ORDER_COLUMN, col, is_datetime, is_numeric, is_text, type_name
from sparkprep.functions.parse import BOOLEAN_LIKE_TOKENS, DECIMAL_PATTERN, is_date_like
from sparkprep.functions.text import unicode_trim
from sparkprep.operators import stats
from sparkprep.operators.missing import is_missing, round_half_even

# Columns with at most this many distinct values (by the sketch) are counted exactly.
EXACT_BELOW = 1_000


def profile_table(spark: SparkSession, df: DataFrame, order_by: str = ORDER_COLUMN) -> DataFrame:
    """One row: rows, columns, cells and the column names grouped by kind."""
    fields = [f for f in df.schema.fields if f.name != order_by]
    rows = df.count()
    numeric = [f.name for f in fields if is_numeric(f.dataType)]
    text = [f.name for f in fields if is_text(f.dataType)]
    stamps = [f.name for f in fields if is_datetime(f.dataType)]
    return spark.createDataFrame(
        [(rows, len(fields), rows * len(fields), numeric, text, stamps)],
        "row_count bigint, column_count int, total_cells bigint, numeric_columns array<string>, "
        "text_columns array<string>, datetime_columns array<string>")


def _as_text(df: DataFrame, name: str) -> Column:
    return col(name).cast("string")


def detect_types(df: DataFrame, order_by: str = ORDER_COLUMN) -> dict[str, str]:
    """Semantic kind per column: empty, boolean, numeric, date, categorical, text.

    Over non-null values as lower-cased text, the first rule that holds:
    no values; over 0.8 boolean-like; all numbers; over 0.8 date-like;
    distinct values / all rows below 0.05; else text.
    """
    cols = [c for c in df.columns if c != order_by]
    rows = df.count()
    parts = [F.when(col(c).isNotNull(), F.struct(F.lit(i).alias("k"), F.lower(_as_text(df, c)).alias("v")))
             for i, c in enumerate(cols)]
    low = F.col("v")
    found = (stats.long_form(df, parts).groupBy("k")
             .agg(F.count(F.lit(1)).alias("nn"), F.count_if(low.isin(BOOLEAN_LIKE_TOKENS)).alias("bool"),
                  F.count_if(unicode_trim(low).rlike(DECIMAL_PATTERN)).alias("num"),
                  F.count_if(is_date_like(low)).alias("date")).collect())
    got = {}
    for r in found:
        c = cols[r["k"]]
        got.update({f"nn_{c}": r["nn"], f"bool_{c}": r["bool"], f"num_{c}": r["num"], f"date_{c}": r["date"]})
    for c in cols:
        got.setdefault(f"nn_{c}", 0)
    # Only "below 5% of the rows" matters here, so columns far above are not counted exactly.
    distinct = stats.capped_distinct_counts(df, {c: _as_text(df, c) for c in cols}, max(1, rows // 20 + 1))
    kinds = {}
    for c in cols:
        nn = got[f"nn_{c}"]
        if nn == 0:
            kind = "empty"
        elif got[f"bool_{c}"] / nn > 0.8:
            kind = "boolean"
        elif got[f"num_{c}"] == nn:
            kind = "numeric"
        elif got[f"date_{c}"] / nn > 0.8:
            kind = "date"
        elif distinct[c] / rows < 0.05:
            kind = "categorical"
        else:
            kind = "text"
        kinds[c] = kind
    return kinds


def detect_column_types(spark: SparkSession, df: DataFrame, order_by: str = ORDER_COLUMN) -> DataFrame:
    kinds = detect_types(df, order_by)
    return spark.createDataFrame(list(kinds.items()), "column string, detected_type string")


def date_likeness(spark: SparkSession, df: DataFrame, order_by: str = ORDER_COLUMN) -> DataFrame:
    """Per text column: non-null values, how many read as a calendar date, and the share."""
    cols = [f.name for f in df.schema.fields if f.name != order_by and is_text(f.dataType)]
    parts = [F.when(col(c).isNotNull(), F.struct(F.lit(i).alias("k"), col(c).alias("v")))
             for i, c in enumerate(cols)]
    found = (stats.long_form(df, parts).groupBy("k")
             .agg(F.count(F.lit(1)).alias("nn"), F.count_if(is_date_like(F.col("v"))).alias("d")).collect())
    by_k = {r["k"]: (r["nn"], r["d"]) for r in found}
    rows = []
    for i, c in enumerate(cols):
        nn, d = by_k.get(i, (0, 0))
        rows.append((c, nn, d, d / nn if nn else None))
    return spark.createDataFrame(rows, "column string, non_null bigint, date_like bigint, share double")


def column_profile(spark: SparkSession, df: DataFrame, order_by: str = ORDER_COLUMN) -> DataFrame:
    """One line per column: stored type, detected kind, gaps and distinct values."""
    fields = [f for f in df.schema.fields if f.name != order_by]
    cols = [f.name for f in fields]
    got = stats.one_row(df, {"__rows": F.count(F.lit(1))} | {c: F.count_if(is_missing(df, c)) for c in cols})
    kinds = detect_types(df, order_by)
    distinct = stats.distinct_counts(df, {c: col(c) for c in cols})
    rows_n = got["__rows"]
    rows = []
    for pos, f in enumerate(fields, start=1):
        miss = got[f.name]
        pct = round_half_even(100 * miss / rows_n) if rows_n else None
        rows.append((f.name, pos, type_name(f.dataType), kinds[f.name], rows_n - miss, miss, pct,
                     distinct[f.name]))
    return spark.createDataFrame(rows, "column string, position int, data_type string, detected_type string, "
                                       "non_null bigint, missing_count bigint, missing_percentage double, "
                                       "distinct_values bigint")


def approx_distinct_profile(spark: SparkSession, df: DataFrame, order_by: str = ORDER_COLUMN,
                            rsd: float = 0.01) -> DataFrame:
    """Distinct non-null values per column from a HyperLogLog++ sketch; columns
    whose sketch is small are recounted exactly, so low counts are exact."""
    cols = [c for c in df.columns if c != order_by]
    # One sketch per (column) group of the unpivoted values keeps each
    # aggregation buffer small, however wide the table is.
    parts = [F.struct(F.lit(i).alias("k"), col(c).cast("string").alias("v")) for i, c in enumerate(cols)]
    sketched = (stats.long_form(df, parts).groupBy("k")
                .agg(F.approx_count_distinct("v", rsd).alias("n")).collect())
    by_k = {r["k"]: r["n"] for r in sketched}
    approx = {c: by_k.get(i, 0) for i, c in enumerate(cols)}
    small = [c for c in cols if approx[c] <= EXACT_BELOW]
    exact = stats.distinct_counts(df, {c: col(c) for c in small})
    rows = [(c, exact.get(c, approx[c])) for c in cols]
    return spark.createDataFrame(rows, "column string, approx_distinct bigint")
