"""Streaming jobs: each streams a table of the data folder to completion and
returns the final result."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from sparkprep.jobs import read_table
from sparkprep.session import new_work_dir
from sparkprep.streaming import jobs as sj


def _path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def stream_request_outcomes(spark: SparkSession, data_dir: str, run: str | None = None) -> DataFrame:
    return sj.request_outcomes(spark, _path(data_dir, "dataset_requests"), read_table(spark, data_dir, "datasets"),
                               new_work_dir(spark, "stream-outcomes", run))


def stream_owner_activity(spark: SparkSession, data_dir: str, run: str | None = None) -> DataFrame:
    return sj.owner_activity_stream(spark, _path(data_dir, "datasets"), _path(data_dir, "reports"),
                                    read_table(spark, data_dir, "accounts"), new_work_dir(spark, "stream-owners", run))


def stream_drop_duplicate_rows(spark: SparkSession, data_dir: str, run: str | None = None) -> DataFrame:
    return sj.drop_duplicate_rows_stream(spark, _path(data_dir, "case_filings"), new_work_dir(spark, "stream-dedup", run))


def stream_missing_counts(spark: SparkSession, data_dir: str, run: str | None = None) -> DataFrame:
    return sj.missing_counts_stream(spark, _path(data_dir, "case_filings"), new_work_dir(spark, "stream-missing", run))


def stream_landing_ingest(spark: SparkSession, data_dir: str, run: str | None = None) -> DataFrame:
    return sj.landing_ingest_stream(spark, _path(data_dir, "landing_files"), read_table(spark, data_dir, "datasets"),
                                    new_work_dir(spark, "stream-landing", run))
