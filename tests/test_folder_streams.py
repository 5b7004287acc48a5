"""Streams of tables that are folders of several files."""

import os

import pyarrow.parquet as pq
import pytest

from sparkprep.jobs import streams

JOBS = {"stream_drop_duplicate_rows": ["case_filings"],
        "stream_landing_ingest": ["landing_files", "datasets"],
        "stream_missing_counts": ["case_filings"],
        "stream_owner_activity": ["accounts", "datasets", "reports"],
        "stream_request_outcomes": ["dataset_requests", "datasets"]}


@pytest.mark.parametrize("name", sorted(JOBS))
def test_stream_of_a_folder_equals_that_of_one_file(spark, data_root, tmp_path, name):
    whole = os.path.join(data_root, "sf0.001")
    for table in JOBS[name]:
        rows, folder = pq.read_table(os.path.join(whole, f"{table}.parquet")), tmp_path / f"{table}.parquet"
        folder.mkdir()
        half = rows.num_rows // 2
        pq.write_table(rows.slice(0, half), folder / "part-0.parquet")
        pq.write_table(rows.slice(half), folder / "part-1.parquet")
    job = getattr(streams, name)
    got, want = (sorted(map(repr, job(spark, str(place)).collect())) for place in (tmp_path, whole))
    assert got == want and want
