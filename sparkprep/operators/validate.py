"""Validation audits: report findings, never change rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkprep.functions.columns import ORDER_COLUMN, col, is_numeric, is_text, is_timestamp
from sparkprep.functions.parse import is_date_like, is_decimal
from sparkprep.functions.text import unicode_trim
from sparkprep.operators import stats

KINDS = ["boolean", "date", "number", "text"]
BOOLEAN_WORDS = ["true", "false", "yes", "no"]


def value_kind(c: Column) -> Column:
    """'number', 'boolean', 'date' or 'text' for a text value (after trimming)."""
    t = unicode_trim(c)
    return (F.when(c.isNull(), F.lit(None))
            .when(is_decimal(t), F.lit("number"))
            .when(F.lower(t).isin(BOOLEAN_WORDS), F.lit("boolean"))
            .when(is_date_like(t), F.lit("date"))
            .otherwise(F.lit("text")))


def mixed_type_audit(spark: SparkSession, df: DataFrame, order_by: str = ORDER_COLUMN,
                     cols: list[str] | None = None) -> DataFrame:
    """Text columns whose values fall into more than one kind, with the kinds."""
    if cols is None:
        cols = [f.name for f in df.schema.fields if f.name != order_by and is_text(f.dataType)]
    # Unpivot first so the classifier is generated once, not once per column;
    # the (column, kind) pairs are combined map-side before the shuffle.
    parts = [F.when(col(c).isNotNull(), F.struct(F.lit(i).alias("k"), col(c).alias("v")))
             for i, c in enumerate(cols)]
    found = (stats.long_form(df, parts).select("k", value_kind(F.col("v")).alias("kind"))
             .groupBy("k").agg(F.sort_array(F.collect_set("kind")).alias("kinds")).collect())
    kinds = {r["k"]: r["kinds"] for r in found}
    rows = [(c, kinds[i]) for i, c in enumerate(cols) if len(kinds.get(i, [])) > 1]
    return spark.createDataFrame(rows, "column string, kinds array<string>")


def negative_value_audit(spark: SparkSession, df: DataFrame, name_contains: str = "revenue",
                         order_by: str = ORDER_COLUMN) -> DataFrame:
    """Numeric columns named like ``name_contains`` that hold values below 0."""
    cols = [f.name for f in df.schema.fields
            if f.name != order_by and is_numeric(f.dataType) and name_contains in f.name.lower()]
    got = stats.one_row(df, {c: F.count_if(col(c) < 0) for c in cols})
    rows = [(c, got[c]) for c in cols if got[c] > 0]
    return spark.createDataFrame(rows, "column string, negative_count bigint")


def date_order_audit(spark: SparkSession, df: DataFrame, order_by: str = ORDER_COLUMN) -> DataFrame:
    """Rows whose start timestamp is strictly after the end timestamp to its right."""
    stamps = [f.name for f in df.schema.fields if f.name != order_by and is_timestamp(f.dataType)]
    pairs = [(a, b) for i, a in enumerate(stamps) for b in stamps[i + 1:]
             if "start" in a.lower() and "end" in b.lower()]
    got = stats.one_row(df, {f"{a}|{b}": F.count_if(col(a) > col(b)) for a, b in pairs})
    rows = [(a, b, got[f"{a}|{b}"]) for a, b in pairs if got[f"{a}|{b}"] > 0]
    return spark.createDataFrame(rows, "start_column string, end_column string, violations bigint")
