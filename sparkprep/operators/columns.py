"""Header tidying and previews."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkprep.functions.columns import ORDER_COLUMN, col, type_name
from sparkprep.functions.format import display_text
from sparkprep.functions.text import tidy_names

NAME_REPORT_SCHEMA = "position int, old_name string, new_name string, changed boolean"


def plan_column_names(columns: list[str], order_by: str = ORDER_COLUMN) -> list[tuple[int, str, str]]:
    """(position, old, new) for every column except ``order_by``, positions from 1."""
    data = [c for c in columns if c != order_by]
    return [(i, old, new) for i, (old, new) in enumerate(zip(data, tidy_names(data)), start=1)]


def standardize_columns(df: DataFrame, order_by: str = ORDER_COLUMN) -> DataFrame:
    """Rename every column to its tidy snake-case name; ``order_by`` keeps its name.

    A metadata-only projection: no data is read to rename.
    """
    mapping = {old: new for _, old, new in plan_column_names(df.columns, order_by)}
    return df.toDF(*[mapping.get(c, c) for c in df.columns])


def column_name_report(spark: SparkSession, df: DataFrame, order_by: str = ORDER_COLUMN) -> DataFrame:
    """One row per renamed-or-kept column: position, old_name, new_name, changed."""
    rows = [(pos, old, new, old != new) for pos, old, new in plan_column_names(df.columns, order_by)]
    return spark.createDataFrame(rows, NAME_REPORT_SCHEMA)


def preview(df: DataFrame, order_by: str = ORDER_COLUMN, n: int = 10) -> DataFrame:
    """The first ``n`` rows in file order, values as stored (a distributed top-k)."""
    return df.orderBy(col(order_by)).limit(n)


def preview_blank(df: DataFrame, order_by: str = ORDER_COLUMN, n: int = 10) -> DataFrame:
    """The first ``n`` rows as display text, missing values as empty text."""
    top = preview(df, order_by, n)
    return top.select(*[
        F.coalesce(display_text(col(f.name), type_name(f.dataType)), F.lit("")).alias(f.name)
        for f in df.schema.fields])
