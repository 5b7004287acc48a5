"""Later uploads cleaned by the rules of an earlier one.  The small tables are made up."""

import json

from sparkprep.plans import learned


def rows_of(df):
    return sorted(map(str, df.collect()))


def test_the_first_upload_comes_out_as_from_its_own_clean(spark, sf001):
    ledger = spark.read.parquet(f"{sf001}/invoice_ledger.parquet")
    result, rules = learned.learn(ledger)
    again = learned.clean_like(ledger, json.loads(json.dumps(rules)))
    assert again.dtypes == result.table.dtypes
    assert rows_of(again) == rows_of(result.table)


def test_a_later_upload_takes_fills_types_fences_and_labels(spark):
    first = spark.createDataFrame(
        [(i, float(i) if i != 7 else None, i, f"${i},000.50", "yes" if i % 2 else "no", "m") for i in range(1, 41)],
        "row_id long, Amount double, `Order No` long, price string, open string, gender string")
    result, rules = learned.learn(first)
    later = spark.createDataFrame(
        [(1, "1000", None, "$2,000.50", "No", " female", 1), (2, None, 3, "dear", "maybe", None, 1),
         (3, "-5", 3, "$9.00", "YES", "f", 1), (4, "-5", 3, "$9.00", "YES", "f", 1)],
        "row_id long, amount string, order_no int, price string, open string, gender string, note int")
    got = learned.clean_like(later, rules)
    assert got.dtypes == result.table.dtypes
    rows = {r.row_id: r for r in got.collect()}
    assert set(rows) == {1, 2, 3}                                   # row 4 repeats row 3
    median = sorted(i for i in range(1, 41) if i != 7)[19]
    assert [rows[i].amount for i in (1, 2, 3)] == [1000.0, median, -5.0]   # the first upload had nothing to cap
    assert [rows[i].amount_was_missing for i in (1, 2, 3)] == [False, True, False]
    assert [rows[i].amount_category for i in (1, 3)] == ["Very High", "Very Low"]
    assert [rows[i].order_no for i in (1, 2)] == [20, 3]            # the median, 20.5, as a whole number
    assert [rows[i].price for i in (1, 2, 3)] == [2000.5, None, 9.0]
    assert [rows[i].open for i in (1, 2, 3)] == [False, None, True]
    assert [rows[i].gender for i in (1, 2, 3)] == ["Female", "Unknown", "Female"]


def test_a_later_upload_without_any_known_column(spark):
    _, rules = learned.learn(spark.createDataFrame([(1, 2, "a"), (2, 3, None)], "row_id long, n int, s string"))
    got = learned.clean_like(spark.createDataFrame([(5, True)], "row_id long, other boolean"), rules)
    assert [r.asDict() for r in got.collect()] == [{"row_id": 5, "n": 2, "s": "Unknown", "s_was_missing": True}]
