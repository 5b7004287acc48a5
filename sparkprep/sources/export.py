"""Sinks: CSV for download and JSON lines with JSON-safe values."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sparkprep.functions.columns import ORDER_COLUMN, col

# Options that keep text exact: doubled-quote escaping and no trimming.
CSV_OPTIONS = {"header": "true", "quote": '"', "escape": '"', "nullValue": "",
               "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
               "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS", "encoding": "UTF-8"}


def write_csv(df: DataFrame, path: str, order_by: str | None = ORDER_COLUMN, mode: str = "error") -> None:
    """UTF-8 CSV folder with a header, no row index and no order column; null is an empty field."""
    out = df.drop(order_by) if order_by and order_by in df.columns else df
    out.write.mode(mode).options(**CSV_OPTIONS).csv(path)


def read_csv_back(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a folder written by ``write_csv`` with the given schema.

    CSV cannot tell an empty text from a missing one, so empty texts come
    back as null.
    """
    df = spark.read.schema(schema).options(**CSV_OPTIONS).option("multiLine", "true").csv(path)
    texts = {f.name: F.when(col(f.name) != "", col(f.name))
             for f in schema.fields if isinstance(f.dataType, T.StringType)}
    return df.withColumns(texts) if texts else df


def json_safe(df: DataFrame) -> DataFrame:
    """NaN in floating-point columns becomes null, so JSON never holds 'NaN'."""
    fixes = {f.name: F.when(~F.isnan(col(f.name)), col(f.name))
             for f in df.schema.fields if isinstance(f.dataType, (T.DoubleType, T.FloatType))}
    return df.withColumns(fixes) if fixes else df


def json_records(df: DataFrame) -> DataFrame:
    """One JSON object per row with every column, nulls written as null."""
    safe = json_safe(df)
    return safe.select(F.to_json(F.struct(*[col(c) for c in df.columns]),
                                 {"ignoreNullFields": "false"}).alias("json"))


def write_json_lines(df: DataFrame, path: str) -> None:
    """Write one JSON object per line."""
    json_records(df).write.mode("error").text(path)
