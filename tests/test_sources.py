"""Upload decoding, exports and streams, on files made up for the tests."""

import io
import json
import os
import tempfile
import zipfile

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from sparkprep.sources import export
from sparkprep.streaming import jobs as sj
from sparkprep.operators import duplicates


def tiny_workbook(rows, second_sheet=True) -> bytes:
    """A minimal workbook; the rows are made up for the test."""
    def cell(ref, v):
        if isinstance(v, (int, float)):
            return f'<c r="{ref}"><v>{v}</v></c>'
        return f'<c r="{ref}" t="inlineStr"><is><t>{v}</t></is></c>'
    body = "".join(
        f'<row r="{r}">' + "".join(cell(f"{chr(65 + c)}{r}", v) for c, v in enumerate(vals) if v is not None)
        + "</row>" for r, vals in enumerate(rows, start=1))
    ns = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
    rns = 'xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships"'
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        sheets = '<sheet name="A" sheetId="1" r:id="rId1"/>' + ('<sheet name="B" sheetId="2" r:id="rId2"/>'
                                                                  if second_sheet else "")
        z.writestr("xl/workbook.xml", f"<workbook {ns} {rns}><sheets>{sheets}</sheets></workbook>")
        z.writestr("xl/_rels/workbook.xml.rels",
                   '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
                   '<Relationship Id="rId1" Target="worksheets/sheet1.xml"/>'
                   '<Relationship Id="rId2" Target="worksheets/sheet2.xml"/></Relationships>')
        z.writestr("xl/worksheets/sheet1.xml", f"<worksheet {ns}><sheetData>{body}</sheetData></worksheet>")
        z.writestr("xl/worksheets/sheet2.xml", f"<worksheet {ns}><sheetData></sheetData></worksheet>")
    return buf.getvalue()


def test_csv_round_trip(spark):
    rows = [(1, 'a, "quoted"\nline', 1.5), (2, "  padded ", None), (3, "ünï", 2.0)]
    df = spark.createDataFrame(rows, "row_id long, s string, x double")
    out = os.path.join(tempfile.mkdtemp(prefix="csv-"), "out")
    export.write_csv(df, out)
    back = export.read_csv_back(spark, out, df.drop("row_id").schema)
    assert sorted(map(tuple, back.collect())) == sorted((s, x) for _, s, x in rows)


def test_json_records_are_json_safe(spark):
    df = spark.createDataFrame([(1, float("nan"), None)], "row_id long, x double, s string")
    obj = json.loads(export.json_records(df).first()["json"])
    assert obj == {"row_id": 1, "x": None, "s": None}


def write_next(table, path):
    """Write a file that arrives a second after those already in its folder; streams take files by that time."""
    second = len(os.listdir(os.path.dirname(path))) + 1
    pq.write_table(table, path)
    os.utime(path, (second, second))


def test_stream_dedup_equals_batch(spark):
    folder = tempfile.mkdtemp(prefix="stream-in-")
    rows = [(i, f"v{i % 7}", None if i % 5 == 0 else i % 3) for i in range(1, 200)]
    for k in range(4):
        part = rows[k * 50:(k + 1) * 50]
        write_next(pa.table({"row_id": [r[0] for r in part], "s": [r[1] for r in part],
                             "n": pa.array([r[2] for r in part], pa.int64())}),
                   os.path.join(folder, f"part-{k}.parquet"))
    work = tempfile.mkdtemp(prefix="stream-work-")
    got = sj.drop_duplicate_rows_stream(spark, folder, work, files_per_batch=1)
    want = duplicates.drop_duplicate_rows(spark.read.parquet(folder))
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))
    again = sj.drop_duplicate_rows_stream(spark, folder, work, files_per_batch=1)
    assert again.count() == want.count()
    assert got.where(F.col("row_id").isNull()).count() == 0


def test_request_stream_counts_each_request_once_across_batches(spark, sf001):
    from compare import assert_same, duck
    from sparkprep.jobs.catalog_sql import STREAM_REQUEST_OUTCOMES_SQL
    table = pq.read_table(os.path.join(sf001, "dataset_requests.parquet"))
    folder = tempfile.mkdtemp(prefix="requests-in-")
    step = max(1, table.num_rows // 5)
    for k, start in enumerate(range(0, table.num_rows, step)):
        part = table.slice(start, step)
        write_next(part, os.path.join(folder, f"part-{k}.parquet"))
        if k == 1:
            # A second delivery of an earlier batch, as a late repeated upload of the log.
            write_next(table.slice(0, step), os.path.join(folder, f"part-{k}-again.parquet"))
    datasets = spark.read.parquet(os.path.join(sf001, "datasets.parquet"))
    got = sj.request_outcomes(spark, folder, datasets, tempfile.mkdtemp(prefix="requests-work-"),
                              files_per_batch=1)
    assert_same(got, duck(sf001), STREAM_REQUEST_OUTCOMES_SQL)


def test_owner_stream_restarts_without_double_counting(spark, sf001):
    from compare import assert_same, duck
    from sparkprep.jobs.catalog_sql import OWNER_ACTIVITY_SQL
    folders = {}
    for name in ("datasets", "reports"):
        table = pq.read_table(os.path.join(sf001, f"{name}.parquet"))
        folders[name] = tempfile.mkdtemp(prefix=f"{name}-in-")
        step = max(1, table.num_rows // 4)
        for k, start in enumerate(range(0, table.num_rows, step)):
            pq.write_table(table.slice(start, step), os.path.join(folders[name], f"part-{k}.parquet"))
    accounts = spark.read.parquet(os.path.join(sf001, "accounts.parquet"))
    work = tempfile.mkdtemp(prefix="owners-work-")
    first = sj.owner_activity_stream(spark, folders["datasets"], folders["reports"], accounts, work, files_per_batch=1)
    assert_same(first, duck(sf001), OWNER_ACTIVITY_SQL)
    again = sj.owner_activity_stream(spark, folders["datasets"], folders["reports"], accounts, work, files_per_batch=1)
    assert_same(again, duck(sf001), OWNER_ACTIVITY_SQL)


def test_missing_count_stream_over_batches(spark, sf001):
    from compare import assert_same, duck
    from sparkprep.jobs.cleaning_sql import STREAM_MISSING_COUNTS_SQL
    table = pq.read_table(os.path.join(sf001, "case_filings.parquet"))
    folder = tempfile.mkdtemp(prefix="cases-in-")
    step = max(1, table.num_rows // 4)
    for k, start in enumerate(range(0, table.num_rows, step)):
        pq.write_table(table.slice(start, step), os.path.join(folder, f"part-{k}.parquet"))
    got = sj.missing_counts_stream(spark, folder, tempfile.mkdtemp(prefix="cases-work-"), files_per_batch=1)
    assert_same(got, duck(sf001), STREAM_MISSING_COUNTS_SQL)


def test_large_csv_types_follow_from_all_values(spark, tmp_path):
    from sparkprep.sources.large_csv import read_csv, spans_lines
    long = "x" * 200_000
    path = tmp_path / "plain.csv"
    path.write_text(f'n,gap,big,n,text,\n1,5,99999999999999999999,1.5, a ,{long}\n2,,3,NA,"say ""hi"", you",\n')
    assert not spans_lines(spark, str(path))
    table = read_csv(spark, str(path))
    assert table.dtypes == [("n", "bigint"), ("gap", "double"), ("big", "double"), ("n.1", "double"), ("text", "string"),
                            ("Unnamed: 5", "string")]
    assert [tuple(r) for r in table.orderBy("n").collect()] == [
        (1, 5.0, 1e20, 1.5, " a ", long), (2, None, 3.0, None, 'say "hi", you', None)]
    path = tmp_path / "lines.csv"
    path.write_text('a,b\n1,"two\nlines"\n2,z\n')
    assert spans_lines(spark, str(path))
    assert [tuple(r) for r in read_csv(spark, str(path)).orderBy("a").collect()] == [(1, "two\nlines"), (2, "z")]


def test_closing_accounts_a_second_time_affects_nothing(spark):
    from sparkprep.catalog.queries import close_accounts
    tables = [spark.createDataFrame([(1, "A@Campus.Test"), (2, "b@example.org"), (3, None)], "id long, email string"),
              spark.createDataFrame([(10, 1, None), (11, 2, 10), (12, 2, 11)], "id long, user_id long, parent_dataset_id long"),
              spark.createDataFrame([(20, 1), (21, 2)], "id long, user_id long"),
              spark.createDataFrame([(30, 10, 2), (31, 11, 1), (32, 11, None)],
                                    "id long, original_dataset_id long, cleaned_by_id long")]
    closed = close_accounts(*tables, "campus.test")
    effects = {r.id: r.effect for t in closed.values() for r in t.where("effect is not null").collect()}
    assert effects == {1: "deleted", 10: "deleted", 11: "unlinked", 20: "deleted", 30: "deleted", 31: "unlinked"}
    left = [t.where("effect is null or effect = 'unlinked'").drop("effect") for t in closed.values()]
    assert all(t.where("effect is not null").isEmpty() for t in close_accounts(*left, "campus.test").values())


def test_large_csv_row_labels_and_surplus_fields(spark, tmp_path):
    import pytest
    from sparkprep.sources.large_csv import read_csv
    path = tmp_path / "labels.csv"
    path.write_text('a,b\n"x\ny",1,two\nz,3\n')
    assert [tuple(r) for r in read_csv(spark, str(path)).orderBy("a").collect()] == [(1, "two"), (3, None)]
    path = tmp_path / "surplus.csv"
    path.write_text("a,b\n1,2\n3,4,5\n")
    with pytest.raises(Exception, match="more fields"):
        read_csv(spark, str(path)).collect()
