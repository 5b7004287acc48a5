"""Runnable jobs: each takes a SparkSession and a folder of Parquet tables.

A job reads the tables it needs by name (``<data_dir>/<table>.parquet``),
runs the library's operators over the whole tables and returns a DataFrame.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Load one table of the data folder."""
    return spark.read.parquet(os.path.join(data_dir, f"{name}.parquet"))
