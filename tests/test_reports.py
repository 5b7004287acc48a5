"""Reports of cleaning, type decisions and uploads on small tables with known answers."""

import hashlib
import json

import pytest

from sparkprep.operators import coerce, missing, outliers, stats
from sparkprep.plans import batch, pipeline

SCHEMA = "row_id long, `Total ($)` string, country string, seen string, n double"
# Invented for this test.
ROWS = [(1, "$1.50", "us", "1/2/2024", 1.0), (2, "$2.50", " USA", "2/2/2024", 2.0), (3, "$2.50", "India", "3/2/2024", None),
        (4, None, "ind", "soon", 4.0), (5, "$1.50", "us", "1/2/2024", 1.0)]


@pytest.fixture(scope="module")
def cleaned(spark):
    return pipeline.clean(spark.createDataFrame(ROWS, SCHEMA))


def test_report_has_the_figures_of_every_step(spark, cleaned):
    rows = pipeline.report_rows(spark, pipeline.full_report(cleaned)).collect()
    got = {(r["section"], r["column"], r["measure"]): r["number"] if r["text"] is None else r["text"] for r in rows}
    assert len(got) == len(rows)
    columns = ["total", "country", "seen", "n", "total_was_missing", "n_was_missing",
               "seen_year", "seen_month", "seen_quarter", "seen_day", "seen_day_of_week"]
    gap = {"missing_count": 1, "missing_percentage": 20.0}
    want = {
        ("summary", "all"): {"original_rows": 5, "original_columns": 4, "cleaned_rows": 4, "cleaned_columns": 11,
                             "rows_removed": 1, "columns_added": 7},
        ("profiling", "Total ($)"): {"kind": "categorical"}, ("profiling", "country"): {"kind": "categorical"},
        ("profiling", "seen"): {"kind": "categorical"}, ("profiling", "n"): {"kind": "numeric"},
        ("column_renaming", "Total ($)"): {"new_name": "total"},
        ("missing_values", "total"): gap | {"method": "unknown_placeholder", "fill_value": "Unknown",
                                            "flag_column": "total_was_missing"},
        ("missing_values", "n"): gap | {"method": "median", "fill_value": "1.5", "flag_column": "n_was_missing"},
        ("duplicates", "all"): {"full_row_duplicates": 1, "rows_after_dedup": 4},
        ("type_corrections", "total"): {"from": "string", "to": "double"},
        ("type_corrections", "seen"): {"from": "string", "to": "timestamp"},
        ("standardization", "country"): {"unique_values_before": 4, "unique_values_after": 2, "values_consolidated": 2,
                                         "matched_USA": 2, "matched_India": 2},
        ("feature_engineering", "seen"): {"date_parts": 5},
    } | {("validation", c): {"position": i} for i, c in enumerate(columns, start=1)}
    assert got == {(*key, measure): value for key, measures in want.items() for measure, value in measures.items()}


def test_log_goes_column_by_column_with_details(spark, cleaned):
    log = [(r["step"], r["column"], r["action"], json.loads(r["details"]))
           for r in cleaned.log_frame(spark).orderBy("seq").collect()]
    assert [entry[:3] for entry in log] == [
        ("profiling", None, "profile_complete"), ("column_standardization", "Total ($)", "renamed"),
        ("missing_values", "total", "added_missing_flag"), ("missing_values", "total", "imputed_with_unknown_placeholder"),
        ("missing_values", "n", "added_missing_flag"), ("missing_values", "n", "imputed_with_median"),
        ("duplicates", None, "removed_duplicates"),
        ("type_correction", "total", "converted_to_numeric"), ("type_correction", "seen", "converted_to_datetime"),
        ("standardization", "country", "normalized_values"), ("standardization", "country", "normalized_values"),
        ("feature_engineering", "seen", "extracted_date_components")]
    assert log[8][3] == {"from": "string", "to": "timestamp", "conversion_rate": "75.0%", "format": "d/M/yyyy"}
    assert {entry[3]["standard_value"]: entry[3]["count_affected"] for entry in log[9:11]} == {"India": 2, "USA": 2}


def test_report_document_explains_each_step(cleaned):
    document = json.loads(pipeline.report_json(cleaned, pipeline.full_report(cleaned)))
    assert set(document["methodology"]) | {"summary"} <= set(document)
    assert len(document["transformation_log"]) == len(cleaned.log)


def test_empty_table_has_a_report(spark):
    result = pipeline.clean(spark.createDataFrame([], SCHEMA))
    assert pipeline.full_report(result)["summary"]["all"]["cleaned_rows"] == 0


def test_conversion_decisions(spark):
    got = {(r["column"], r["candidate"]): (r["non_null"], r["converted"], r["conversion_rate"], r["chosen"])
           for r in coerce.conversion_decisions(spark, spark.createDataFrame(ROWS, SCHEMA)).collect()}
    assert len(got) == 3 * 8
    assert got["Total ($)", "number"] == (4, 4, 100.0, True)
    assert got["seen", "d/M/yyyy"] == (5, 4, 80.0, True) and got["seen", "M/d/yyyy"] == (5, 4, 80.0, False)
    assert not any(chosen for (column, _), (*_, chosen) in got.items() if column == "country")
    empty = coerce.conversion_decisions(spark, spark.createDataFrame([(1, None)], "row_id long, t string")).collect()
    assert all(r["conversion_rate"] is None and not r["chosen"] for r in empty)


def test_median_between_two_values_is_their_mean(spark):
    df = spark.createDataFrame([(4064.98,), (4064.99,)], "x double")
    assert stats.exact_medians(df, ["x"]) == {"x": (4064.98 + 4064.99) / 2}


def files(spark, contents):
    return spark.createDataFrame([(path, bytearray(text.encode())) for path, text in contents.items()],
                                 "path string, content binary")


def test_shapes_of_pending_uploads(spark, tmp_path):
    text = "a,b\n1,x\n1.0,x\n2,\n2,\n"
    stored = spark.createDataFrame([(1, "same.csv", bytearray(text.encode())), (2, "same.csv", bytearray(text.encode())),
                                    (3, "done.csv", bytearray(text.encode())), (4, "empty.csv", bytearray(b""))],
                                   "dataset_id long, path string, content binary")
    datasets = spark.createDataFrame([(1, False), (2, False), (3, True), (4, False)], "id long, is_processed boolean")
    got = sorted(map(tuple, batch.pending_upload_shapes(stored, datasets, str(tmp_path)).collect()))
    # Two columns, a flag for b's gaps; too few values for labels.
    assert got == [(1, 4, 2, 2, 3, 2), (2, 4, 2, 2, 3, 2)]


def test_sketched_quantiles_of_few_values_are_exact(spark):
    values = [3.0, 50.0, 54.0, 1.0, 90.0, 58.0, 2.0, 70.0, 61.0, 4.0, 99.0, 5.0, None, float("nan")]
    df = spark.createDataFrame([(v, None) for v in values], "x double, y double")
    probs = {"x": [0.2, 0.25, 0.5, 0.75, 0.8], "y": [0.5]}
    got, want = stats.sketched_quantiles(df, probs, 10_000), stats.exact_quantiles(df, probs)
    assert set(got) == {"x"} and got["x"] == pytest.approx(want["x"])
    fills = missing.approx_median_fills(spark, df).collect()
    assert {r["column"]: (r["missing_count"], r["fill_value"]) for r in fills} == {"x": (2, 52.0), "y": (14, None)}
    assert {r["column"] for r in outliers.approx_outlier_fences(spark, df).collect()} == {"x"}
