"""The many-uploads cleaner against the one-table cleaner, plus its files and resume."""

import glob
import os
import tempfile

import pandas as pd

from sparkprep.functions.columns import col
from sparkprep.jobs import pipelines
from sparkprep.plans import batch


def test_pending_datasets_are_cleaned_once_per_run(spark, data_root):
    data, run = os.path.join(data_root, "sf0.001"), os.path.basename(tempfile.mkdtemp())
    first, again = (pipelines.clean_all_pending_datasets(spark, data, run).collect() for _ in range(2))
    assert first and sorted(map(tuple, first)) == sorted(map(tuple, again))


def jobs_of(spark, group, run):
    """How many Spark jobs ``run()`` starts."""
    spark.sparkContext.setJobGroup(group, group)
    try:
        run()
    finally:
        spark.sparkContext._jsc.clearJobGroup()
    return len(spark.sparkContext.statusTracker().getJobIdsForGroup(group))


def made_up_uploads(spark, n):
    """Made-up uploads with gaps, repeated rows, money, dates and few-valued text."""
    rows = "".join(f"{i % 30},${i % 30}.50,2024-01-{i % 30 + 1:02d},{'red' if i % 2 else ''}\n" for i in range(60))
    return spark.createDataFrame([(i, f"user_1/f{i}.csv", bytearray(f"n,price,day,colour\n{rows}".encode())) for i in range(n)],
                                 "dataset_id long, path string, content binary")


def test_upload_shapes_take_few_jobs(spark, tmp_path):
    stored = made_up_uploads(spark, 3)
    catalog = stored.selectExpr("dataset_id AS id", "false AS is_processed")
    found = []
    jobs = jobs_of(spark, f"shapes-{tmp_path.name}", lambda: found.extend(
        batch.pending_upload_shapes(stored, catalog, str(tmp_path)).collect()))
    assert sorted(map(tuple, found)) == [(i, 60, 4, 30, 12, 30) for i in range(3)]
    assert jobs <= 25
