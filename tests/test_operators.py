"""Operator boundary cases on small tables built here, plus brute-force checks."""

import datetime as dt
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from sparkprep.catalog.lineage import lineage_roots
from sparkprep.functions.format import timestamp_text
from sparkprep.functions.text import tidy_names
from sparkprep.operators import (coerce, columns, duplicates, features, missing, outliers, profile, ranking,
                                 stats, text, validate)
from sparkprep.plans import pipeline


def frame(spark, rows, schema):
    return spark.createDataFrame(rows, schema)


def by_id(df, col):
    return [r[col] for r in df.orderBy("row_id").collect()]


def test_tidy_names():
    assert tidy_names(["Total Price ($)", "Unnamed: 0", "orderID"]) == ["total_price", "unnamed_0", "orderid"]
    assert tidy_names(["A B", "a-b"]) == ["a_b", "a_b_2"]
    assert tidy_names(["???", "Café Name"]) == ["column_1", "café_name"]


def test_median_fill_flag_and_share(spark):
    df = frame(spark, [(1, 1.0), (2, 2.0), (3, None), (4, 3.0), (5, 10.0)], "row_id long, x double")
    out = missing.impute_missing(df, "live")
    assert by_id(out, "x") == [1.0, 2.0, 2.5, 3.0, 10.0]
    assert by_id(out, "x_was_missing") == [False, False, True, False, False]
    rep = missing.missing_report(spark, df).first()
    assert (rep["missing_count"], rep["missing_percentage"], rep["fill_value"]) == (1, 20.0, "2.5")


def test_mode_ties_to_smallest(spark):
    df = frame(spark, [(1, "b"), (2, "a"), (3, "b"), (4, "a"), (5, None)], "row_id long, s string")
    assert by_id(missing.impute_mode(df), "s") == ["b", "a", "b", "a", "a"]


@pytest.fixture(params=["1", "4"])
def ranges(spark, request):
    """How many ranges a table is cut into."""
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", request.param)
    yield request.param
    spark.conf.set("spark.sql.shuffle.partitions", before)


def test_forward_backward_fill(spark, ranges):
    d1, d2 = dt.datetime(2024, 1, 1), dt.datetime(2024, 2, 1)
    df = frame(spark, [(1, None), (2, d1), (3, None), (4, d2), (5, None), (6, None), (7, None)],
               "row_id long, t timestamp_ntz")
    out = missing.fill_forward_backward(df)
    assert by_id(out, "t") == [d1, d1, d1, d2, d2, d2, d2]


def test_forward_fill_matches_brute_force_across_ranges(spark):
    rng = random.Random(7)
    rows, last, values = [], None, []
    base = dt.datetime(2024, 1, 1)
    for i in range(1, 400):
        v = base + dt.timedelta(hours=i) if rng.random() < 0.2 else None
        rows.append((i * 3, v))
    expected, first = [], next(v for _, v in rows if v is not None)
    for _, v in rows:
        last = v if v is not None else last
        expected.append(last if last is not None else first)
    df = frame(spark, rows, "row_id long, t timestamp_ntz")
    out = missing.fill_forward_backward(df)
    assert by_id(out, "t") == expected


def test_duplicates_report_and_keys(spark):
    df = frame(spark, [(0, "A", None), (1, "B", 1), (2, "A", None), (3, "A", None)],
               "row_id long, s string, n long")
    assert by_id(duplicates.drop_duplicate_rows(df), "row_id") == [0, 1]
    rep = duplicates.duplicate_report(spark, df).first()
    assert (rep[0], rep[1], list(rep[2])) == (2, 2, [2, 3])
    keys = frame(spark, [(1, 1, "a"), (2, 1, "b"), (3, None, "c"), (4, None, "d")], "row_id long, id long, v string")
    assert duplicates.key_duplicate_audit(spark, keys).collect()[0]["duplicate_count"] == 2


def test_numbers_booleans_dates(spark):
    df = frame(spark, [(1, "1", "Yes", "01/02/2024"), (2, "2", "n", "12/31/2024"), (3, "x", "TRUE", None),
                       (4, "y", None, None)], "row_id long, a string, b string, c string")
    out = coerce.correct_types(df)
    assert by_id(out, "a") == [1.0, 2.0, None, None]
    assert by_id(out, "b") == [True, False, True, None]
    assert by_id(out, "c") == [dt.datetime(2024, 2, 1), None, None, None]
    spaced = frame(spark, [(1, " Yes"), (2, "n")], "row_id long, b string")
    assert spaced.schema["b"].dataType == coerce.coerce_boolean(spaced).schema["b"].dataType
    hexish = frame(spark, [(1, "1"), (2, "12d"), (3, "3f")], "row_id long, a string")
    assert coerce.coerce_numeric(hexish).schema["a"].dataType.simpleString() == "string"


def test_money_text_and_guard(spark):
    df = frame(spark, [(1, "$1,200", "red, green"), (2, "€30", "blue")], "row_id long, m string, t string")
    out = coerce.correct_types(df)
    assert by_id(out, "m") == [1200, 30]
    assert by_id(out, "t") == ["red, green", "blue"]


def test_title_case_and_synonyms(spark):
    df = frame(spark, [(1, "o'neil", "FURNITURE", " m"), (2, "1-URGENT", "toys", "MALE"), (3, None, None, "f")],
               "row_id long, a string, b string, g string")
    out = text.standardize_values(df)
    assert by_id(out, "a") == ["O'Neil", "1-Urgent", None]
    assert by_id(out, "b") == ["FURNITURE", "toys", None]
    assert by_id(out, "g") == ["Male", "Male", "Female"]
    rep = {r["column"]: r for r in text.standardization_report(spark, df).collect()}
    assert (rep["g"]["unique_values_before"], rep["g"]["unique_values_after"]) == (3, 2)


def test_distinct_limit_for_text_steps(spark):
    rows50 = [(i, f"v{i % 50}") for i in range(100)]
    rows51 = [(i, f"v{i % 51}") for i in range(102)]
    assert by_id(text.title_case(frame(spark, rows50, "row_id long, s string")), "s")[0] == "V0"
    assert by_id(text.title_case(frame(spark, rows51, "row_id long, s string")), "s")[0] == "v0"


def test_fences_and_capping(spark):
    df = frame(spark, [(i, float(v)) for i, v in enumerate(list(range(1, 10)) + [100])], "row_id long, x double")
    f = outliers.fences(df)["x"]
    assert (f["q1"], f["q3"], f["lower"], f["upper"]) == (3.25, 7.75, -3.5, 14.5)
    assert by_id(outliers.cap_outliers(df), "x")[-1] == 14.5
    few = frame(spark, [(i, float(v)) for i, v in enumerate(list(range(1, 9)) + [100])], "row_id long, x double")
    assert by_id(outliers.cap_outliers(few), "x")[-1] == 100.0
    flat = frame(spark, [(i, 5.0) for i in range(9)] + [(9, 9.0)], "row_id long, x double")
    assert set(by_id(outliers.cap_outliers(flat), "x")) == {5.0}


def test_date_parts_and_day_gaps(spark):
    a, b = dt.datetime(2024, 1, 1, 0, 0), dt.datetime(2024, 1, 1, 1, 0)
    df = frame(spark, [(1, a, b), (2, None, b)], "row_id long, a timestamp_ntz, b timestamp_ntz")
    parts = features.date_parts(df).orderBy("row_id").first()
    assert [parts[f"a_{p}"] for p in ("year", "month", "quarter", "day", "day_of_week")] == [2024, 1, 1, 1, 0]
    assert by_id(features.days_between(df), "days_between_a_b") == [-1, None]


def test_quintile_bins(spark):
    df = frame(spark, [(i, float(i)) for i in range(11)], "row_id long, x double")
    edges = features.quintile_edges(df, features.binnable_columns(df))
    assert edges["x"] == [0.0, 2.0, 4.0, 6.0, 8.0, 10.0]
    labels = by_id(features.quantile_bins(df), "x_category")
    assert (labels[0], labels[2], labels[3]) == ("Very Low", "Very Low", "Low")
    ten = frame(spark, [(i, float(i)) for i in range(1, 11)], "row_id long, x double")
    assert "x_category" not in features.quantile_bins(ten).columns
    tied = frame(spark, [(i, 0.0) for i in range(30)] + [(30 + i, float(i)) for i in range(1, 12)],
                 "row_id long, x double")
    assert "x_category" not in features.quantile_bins(tied).columns
    ranges = features.bin_ranges(spark, edges).collect()
    assert ranges[0]["range_text"] == "0.00 to 2.00"


def test_exact_quantiles_match_numpy(spark):
    rng = np.random.default_rng(3)
    x = np.concatenate([rng.lognormal(2, 1.5, 3000), np.full(500, 7.0), [np.nan] * 20])
    df = spark.createDataFrame([(float(v),) for v in x], "x double")
    ps = [0.0, 0.1, 0.25, 0.5, 0.75, 0.9, 1.0]
    got = stats.exact_quantiles(df, {"x": ps})["x"]
    want = np.quantile(x[~np.isnan(x)], ps)
    assert np.allclose(got, want, rtol=0, atol=1e-9)


def test_positions_match_window_across_ranges(spark):
    rng = random.Random(5)
    rows = [(i, rng.choice([1, 1, 1, 2, 3])) for i in range(1, 300)]
    df = frame(spark, rows, "id long, user_id long")
    got = ranking.with_position(df, ["user_id"], [("id", True)])
    expect = {}
    for uid in {u for _, u in rows}:
        ids = sorted((i for i, u in rows if u == uid), reverse=True)
        expect.update({i: p for p, i in enumerate(ids, start=1)})
    assert {r["id"]: r["position"] for r in got.collect()} == expect


def test_profiles(spark):
    df = frame(spark, [(i, "yes" if i < 4 else "maybe", "apple") for i in range(5)],
               "row_id long, b string, c string")
    kinds = profile.detect_types(df)
    assert kinds["b"] == "text"
    twenty = frame(spark, [(i, "apple") for i in range(20)], "row_id long, c string")
    assert profile.detect_types(twenty)["c"] == "text"
    twenty_one = frame(spark, [(i, "apple") for i in range(21)], "row_id long, c string")
    assert profile.detect_types(twenty_one)["c"] == "categorical"


def test_date_order_and_kinds(spark):
    a, b = dt.datetime(2024, 1, 2), dt.datetime(2024, 1, 1)
    df = frame(spark, [(1, a, b), (2, a, a), (3, None, b)], "row_id long, start_at timestamp_ntz, end_at timestamp_ntz")
    assert validate.date_order_audit(spark, df).first()["violations"] == 1
    mixed = frame(spark, [(1, "12"), (2, "tbd"), (3, " yes"), (4, "4/1/2024")], "row_id long, s string")
    assert validate.mixed_type_audit(spark, mixed).first()["kinds"] == ["boolean", "date", "number", "text"]


def test_preview_blank_text(spark):
    df = frame(spark, [(2, 12.0, None), (1, 1730.39, dt.datetime(2024, 1, 1, 0, 0, 0, 120000))],
               "row_id long, x double, t timestamp_ntz")
    got = columns.preview_blank(df).collect()
    assert [tuple(r) for r in got] == [("1", "1730.39", "2024-01-01 00:00:00.120000"), ("2", "12.0", "")]


def test_trim_is_unicode_and_idempotent(spark):
    df = frame(spark, [(1, "\t a b  \n"), (2, "   ")], "row_id long, s string")
    once = text.trim_text(df)
    assert by_id(once, "s") == ["a b", ""]
    assert by_id(text.trim_text(once), "s") == ["a b", ""]


def test_date_likeness_layouts(spark):
    vals = ["2024-01-05", "31/02/2020", "5 March 2024", "March 5, 2024", "2024-01-05T10:30", " 2024-01-05",
            "TBD", "20240105"]
    df = frame(spark, list(enumerate(vals)), "row_id long, s string")
    row = profile.date_likeness(spark, df).first()
    assert (row["non_null"], row["date_like"]) == (8, 5)


def test_flags_equal_null_counts(spark):
    df = frame(spark, [(1, None, "a"), (2, 2.0, None), (3, None, None)], "row_id long, x double, s string")
    out = missing.flag_missing(df)
    assert out.where(F.col("x_was_missing")).count() == 2
    assert out.where(F.col("s_was_missing")).count() == 2


def test_headers_with_dots_and_spaces(spark):
    # Made-up rows; upload headers often hold dots, spaces and question marks.
    df = spark.createDataFrame([(1, "1,200", "Yes", None), (2, "30", "no", "x"), (3, "30", "no", "x")],
                               "row_id long, `Cust. Code` string, `Is Open?` string, `Term.1` string")
    assert duplicates.drop_duplicate_rows(df).count() == 2
    assert missing.impute_missing(df, "live").columns[-1] == "Term.1_was_missing"
    typed = coerce.correct_types(df)
    assert typed.schema["Is Open?"].dataType.simpleString() == "boolean"
    assert duplicates.duplicate_report(spark, df).first()["first_removed"] == [3]


def test_capped_distinct_counts(spark):
    df = spark.createDataFrame([(i, f"v{i}", f"w{i % 51}") for i in range(5000)], "row_id long, a string, b string")
    got = stats.capped_distinct_counts(df, {"a": F.col("a"), "b": F.col("b")}, limit=50)
    assert got["b"] == 51
    assert got["a"] > 1000


def test_duplicate_report_finds_late_copies(spark):
    rows = [(i, f"v{i}") for i in range(200)] + [(1000, "v5"), (1001, "v7"), (1002, None), (1003, None)]
    got = duplicates.duplicate_report(spark, spark.createDataFrame(rows, "row_id long, s string")).first()
    assert (got["full_row_duplicates"], got["first_removed"]) == (3, [1000, 1001, 1003])


def test_median_between_two_distant_halves(spark):
    values = [float(i) for i in range(500)] + [1e12 + i for i in range(500)]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    assert stats.exact_medians(df, ["x"])["x"] == float(np.median(values))


def test_positions_by_text_key(spark):
    names = [f"n{i:03}" for i in range(300)]
    df = spark.createDataFrame([(n,) for n in random.Random(1).sample(names, 300)], "name string")
    got = ranking.with_position(df, [], [("name", False)]).collect()
    assert {r["name"]: r["position"] for r in got} == {n: i for i, n in enumerate(names, start=1)}


def test_added_columns_replace_none(spark):
    df = frame(spark, [(1, None, "kept"), (2, 5, "kept")], "row_id long, a long, a_was_missing string")
    got = missing.flag_missing(df)
    assert got.columns[-2:] == ["a_was_missing", "a_was_missing_2"]
    assert {r["a_was_missing"] for r in got.collect()} == {"kept"}


def test_integers_beyond_bigint_become_double(spark):
    df = frame(spark, [(1, "12"), (2, "123456789012345678901234")], "row_id long, n string")
    assert [r["n"] for r in coerce.coerce_numeric(df).orderBy("row_id").collect()] == [12.0, 123456789012345678901234.0]


def test_iso_date_times_are_dates(spark):
    df = frame(spark, [(i, f"2024-01-{i:02}T10:30") for i in range(1, 20)], "row_id long, at string")
    assert profile.detect_types(df) == {"at": "date"}


def test_timestamp_text_ignores_the_session_zone(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = spark.sql("select timestamp_ntz'2024-03-10 02:30:00' a, timestamp_ntz'2024-03-10 02:30:00.12' b")
        got = df.select(timestamp_text(F.col("a")), timestamp_text(F.col("b"))).first()
        assert tuple(got) == ("2024-03-10 02:30:00", "2024-03-10 02:30:00.120000")
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_both_cleaners_take_a_table_of_numbers(spark):
    df = frame(spark, [(i, i, float(i % 7)) for i in range(40)] + [(40, 5, 1e6)], "row_id long, n long, x double")
    for clean in (pipeline.clean, pipeline.clean_extended):
        table = clean(df).table
        assert table.schema["n"].dataType.simpleString() == "bigint"
        assert table.agg(F.max("x")).first()[0] < 1e6


def test_extended_cleaner_counts_days_to_any_date(spark):
    df = spark.sql("select id row_id, timestamp_ntz'2024-01-05 00:00:00' pay_day, timestamp_ntz'2024-01-02 00:00:00' sent "
                   "from range(3)")
    got = pipeline.clean_extended(df).table
    assert {r["days_between_pay_day_sent"] for r in got.collect()} == {3}


def test_lineage_with_cycles_equals_walking_each_link(spark):
    rng = random.Random(3)
    # Chains, trees, unknown parents, a row that is its own parent, and cycles with tails.
    parents = {i: rng.choice([None, 999, *range(1, i)]) for i in range(1, 60)}
    parents |= {i: i - 1 for i in range(61, 95)} | {60: 94, 95: 70, 96: 95, 97: 97, 98: 99, 99: 98, 100: 98}
    want = {}
    for start in parents:
        walk = [start]
        while (following := parents[walk[-1]]) in parents and following not in walk:
            walk.append(following)
        if following in parents:
            root = min(walk[walk.index(following):])
            want[start] = (root, walk.index(root))
        else:
            want[start] = (walk[-1], len(walk) - 1)
    df = spark.createDataFrame(list(parents.items()), "id long, parent_dataset_id long")
    got = {r["id"]: (r["root_id"], r["depth"]) for r in lineage_roots(spark, df).collect()}
    assert got == want


def test_title_case_follows_unicode(spark):
    from sparkprep.functions.text import title_case
    cases = {"ßa": "Ssa", "ǆungla": "ǅungla", "ªb": "ªb", "ⓐⓑ": "Ⓐⓑ", "o'neil 1-URGENT": "O'Neil 1-Urgent", "東京tokyo": "東京Tokyo"}
    df = spark.createDataFrame([(k,) for k in cases], "s string")
    assert {r.s: r.t for r in df.select("s", title_case(F.col("s")).alias("t")).collect()} == cases


def test_column_names_that_look_alike_are_kept_apart(spark):
    from sparkprep.operators.coerce import coerce_boolean, correct_types
    df = spark.createDataFrame([(1, "yes", "x"), (2, None, "y"), (3, "no", "x")], "row_id long, a string, nn_a string")
    for change in (coerce_boolean, correct_types):
        assert [t for _, t in change(df).dtypes] == ["bigint", "boolean", "string"]
