"""Values of text columns that are one value spelled in several ways."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkprep.functions.columns import ORDER_COLUMN, col, is_text
from sparkprep.functions.text import unicode_trim
from sparkprep.operators import stats


def likeness_key(value: Column) -> Column:
    """What alike values have in common: their letters, marks and digits in lower case, other characters as one blank."""
    return F.trim(F.regexp_replace(F.lower(value), r"[^\p{L}\p{M}\p{Nd}]+", " "))


def suggest_value_merges(df: DataFrame, order_by: str = ORDER_COLUMN) -> DataFrame:
    """Per text column and group of alike values with several spellings, the spelling to keep and what would change.

    The spelling to keep is the one that most rows have once white space at both ends is removed; ties go to the
    smallest.  Values without letters and digits are alike to none.  However many values a column has, rows are
    counted before anything is shuffled.
    """
    names = [f.name for f in df.schema.fields if f.name != order_by and is_text(f.dataType)]
    parts = [F.when(col(c).isNotNull(), F.struct(F.lit(c).alias("column"), col(c).alias("value"))) for c in names]
    if not parts:
        parts = [F.lit(None).cast("struct<column:string,value:string>")]
    values = (stats.long_form(df, parts).groupBy("column", "value").agg(F.count("*").alias("n"))
              .withColumns({"key": likeness_key(F.col("value")), "trimmed": unicode_trim(F.col("value"))}).where("key <> ''"))
    spelled = values.groupBy("column", "key", "trimmed").agg(
        F.sum("n").alias("n"), F.collect_list(F.struct("value", "n")).alias("spellings"))
    groups = spelled.groupBy("column", "key").agg(
        F.min_by("trimmed", F.struct(-F.col("n"), F.col("trimmed"))).alias("suggestion"), F.sum("n").alias("value_count"),
        F.flatten(F.collect_list("spellings")).alias("spellings")).where(F.size("spellings") > 1)
    kept = F.aggregate(F.filter("spellings", lambda s: s["value"] == F.col("suggestion")), F.lit(0).cast("long"), lambda n, s: n + s["n"])
    return groups.select("column", "suggestion", F.array_sort("spellings.value").alias("spellings"), "value_count",
                         (F.col("value_count") - kept).alias("changed_count"))
