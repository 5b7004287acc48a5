"""Catalog queries on small tables, with answers worked out by hand.  All accounts and files are made up."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from sparkprep.catalog import merging, queries


def day(n):
    return dt.datetime(2025, 1, n)


@pytest.fixture(scope="module")
def accounts(spark):
    return spark.createDataFrame([(1, "Ann Lee", "ann@x.test"), (2, "Bo", "BO@x.test"), (3, "Cy", "cy@y.test"), (4, "Ann", "")],
                                 "id long, name string, email string")


@pytest.fixture(scope="module")
def datasets(spark):
    return spark.createDataFrame(
        [(10, 1, "f/a.csv", "Court A.csv", day(1), False, None, "original"), (11, 1, "f/b.csv", "b.csv", day(2), True, 10, "prepared"),
         (12, 2, "f/c.csv", "court c.csv", day(2), False, 11, "prepared"), (13, 9, None, "COURT.csv", day(5), True, None, "original")],
        "id long, user_id long, file string, file_name string, uploaded_at timestamp_ntz, is_processed boolean, "
        "parent_dataset_id long, status string")


@pytest.fixture(scope="module")
def requests(spark):
    return spark.createDataFrame(
        [(1, 10, 1, "delete", day(3)), (1, 10, 1, "delete", day(3)), (2, 12, 1, "delete", day(3)), (3, 11, 1, "download", day(4)),
         (4, 12, 2, "download", day(4)), (5, 99, 1, "download", day(4)), (6, 12, 1, "download", day(4)), (7, 11, 1, "view", day(6))],
        "request_id long, dataset_id long, user_id long, action string, requested_at timestamp_ntz")


@pytest.fixture(scope="module")
def cleaned(spark):
    return spark.createDataFrame(
        [(20, 11, "c/1", 1, day(3)), (21, 11, "c/2", 2, day(3)), (22, 10, "c/3", None, day(2))],
        "id long, original_dataset_id long, file string, cleaned_by_id long, cleaned_at timestamp_ntz")


def test_owner_lists_are_newest_first(datasets):
    got = {(r.user_id, r.position): (r.id, r.state) for r in queries.list_owner_datasets(datasets).collect()}
    assert got == {(1, 1): (11, "Processed"), (1, 2): (10, "Pending"), (2, 1): (12, "Pending"), (9, 1): (13, "Processed")}


def test_only_owners_find_their_requested_datasets(datasets, requests):
    assert sorted(r.id for r in queries.lookup_requested_datasets(datasets, requests).collect()) == [10, 11, 12]


def test_searches_need_every_term_in_some_field(spark, accounts, datasets):
    found = queries.search_datasets(datasets, accounts, terms=["court", "X.TEST"], processed=None, since=None, until=None)
    assert [(r.id, r.position) for r in found.orderBy("position").collect()] == [(12, 1), (10, 2)]
    within = queries.search_datasets(datasets, accounts, terms=["court"], processed=True, since="2025-01-05", until="2025-01-06")
    assert [(r.id, r.email) for r in within.collect()] == [(13, None)]
    assert [r.id for r in queries.search_users(accounts, ["ann", "test"]).collect()] == [1]
    reports = spark.createDataFrame([(30, 1, day(1)), (31, 2, day(1)), (32, 1, day(2)), (33, 7, day(2)), (34, 3, day(2))],
                                    "id long, user_id long, created_at timestamp_ntz")
    one, two = (queries.search_reports(reports, accounts, terms, None, None).orderBy("position").collect()
                for terms in (["x.test"], ["x.test", "ANN"]))
    assert [r.id for r in one] == [32, 31, 30] and [r.id for r in two] == [32, 30]


def test_deleting_takes_versions_along_and_frees_children(datasets, cleaned, requests):
    left, versions = queries.delete_datasets_cascade(datasets, cleaned, requests)
    assert {r.id: r.parent_dataset_id for r in left.collect()} == {11: None, 12: 11, 13: None}
    assert sorted(r.id for r in versions.collect()) == [20, 21]


def test_downloads_get_the_newest_version_or_a_reason(datasets, cleaned, requests):
    got = {r.request_id: (r.outcome, r.file) for r in queries.serve_download_requests(requests, datasets, cleaned).collect()}
    assert got == {3: ("served", "c/2"), 4: ("not_cleaned", None), 5: ("not_found", None), 6: ("not_found", None)}


def test_flags_follow_cleaned_versions(datasets, cleaned):
    assert {r.id: r.is_processed for r in queries.sync_processed_flags(datasets, cleaned).collect()} == {
        10: True, 11: True, 12: False, 13: True}


def test_latency_counts_owners_first_requests(datasets, requests):
    got = {r.action: (r.datasets, r.mean_delay_seconds, r.median_delay_seconds) for r in queries.request_latency(requests, datasets).collect()}
    two = 2 * 86400.0
    assert got == {"delete": (1, two, two), "download": (2, two, two), "view": (1, 2 * two, 2 * two)}


def test_double_accounts_hand_over_what_they_own(spark):
    accounts = spark.createDataFrame([(5, "É@x.test"), (2, "é@X.test"), (7, "é@x.test "), (8, ""), (9, ""), (1, "z")], "id long, email string")
    doubles = merging.double_accounts(accounts)
    assert [tuple(r) for r in doubles.collect()] == [(5, 2)]
    table = spark.createDataFrame([(1, 5), (1, 5), (2, 2), (3, None), (4, 99)], "request_id long, user_id long")
    changed = merging.hand_over(table, "user_id", doubles)
    assert sorted(map(tuple, changed.fillna(-1).collect())) == [(1, 2, 5), (1, 2, 5), (2, 2, -1), (3, -1, -1), (4, 99, -1)]
    assert [tuple(r) for r in merging.affected_records({"request": (changed, "request_id", "user_id")}).collect()] == [("request", 1, 5, 2)]
    assert merging.double_accounts(accounts.where("id <> 5")).isEmpty()


def test_suggested_merges_leave_nothing_to_suggest(spark):
    from sparkprep.operators.spellings import suggest_value_merges
    values = ["New York", "new-york", " New York", "NEW  YORK!", "Paris", "--", "!", "b a", "B-A", None]
    df = spark.createDataFrame(list(enumerate(values)), "row_id long, city string")
    got = {r.suggestion: (r.spellings, r.value_count, r.changed_count) for r in suggest_value_merges(df).collect()}
    assert got == {"New York": ([" New York", "NEW  YORK!", "New York", "new-york"], 4, 3), "B-A": (["B-A", "b a"], 2, 1)}
    merged = df.replace({s: kept for kept, (spellings, *_) in got.items() for s in spellings}, subset="city")
    assert suggest_value_merges(merged).isEmpty() and suggest_value_merges(df.select("row_id")).isEmpty()


def test_revenue_adds_up_at_every_depth(spark):
    from sparkprep.operators.drilldown import revenue_drilldown
    rows = [(1, dt.datetime(2024, 12, 31), " us", "IT ", 10.0), (2, dt.datetime(2024, 12, 31), " us", "IT ", 10.0),
            (3, dt.datetime(2025, 1, 1), "USA", "IT", None), (4, dt.datetime(2025, 1, 5), "USA", "IT", 4.0), (5, None, None, None, 1.0)]
    ledger = spark.createDataFrame(rows, "row_id long, issued_at timestamp_ntz, country string, dept string, net_revenue double")
    got = {tuple(r)[:4]: tuple(r)[4:] for r in revenue_drilldown(ledger).collect()}
    assert got[0, "all", "all", "all"] == (4, 15.0, 5.0, None)
    assert got[1, "2025-01", "all", "all"] == (2, 4.0, 4.0, 10.0)
    assert got[3, "2025-01", "USA", "IT"] == (2, 4.0, 4.0, 10.0) and got[3, "2024-12", "USA", "IT"] == (1, 10.0, 10.0, None)
    assert got[2, "Unknown", "Unknown", "all"] == (1, 1.0, 1.0, None)
    assert len(got) == 1 + 3 * 3 and revenue_drilldown(ledger.where(F.lit(False))).isEmpty()


def test_many_searches_find_what_reading_every_record_finds(spark):
    rng = random.Random(5)
    def text(n):
        return "".join(rng.choice("aBc é.") for _ in range(n))
    accounts = [(i, rng.choice([None, text(6)]), text(8)) for i in range(40)]
    emails = {i: email for i, _, email in accounts}
    datasets = [(i, rng.randrange(50), text(7)) for i in range(60)]
    reports = [(i, rng.randrange(50)) for i in range(30)]
    searches = [text(rng.randrange(6)) for _ in range(200)] + ["", "  ", "zz", "a"]
    records = [("account", i, (name, email)) for i, name, email in accounts]
    records += [("dataset", i, (name, emails.get(owner))) for i, owner, name in datasets]
    records += [("report", i, (emails[owner],)) for i, owner in reports if owner in emails]
    want = {(search, record, i) for search in searches for record, i, fields in records
            if all(any(word in (field or "").lower() for field in fields) for word in search.lower().split())}
    now = F.lit("2024-01-01").cast("timestamp_ntz")
    got = queries.search_catalogs(
        spark.createDataFrame(accounts, "id long, name string, email string"),
        spark.createDataFrame(datasets, "id long, user_id long, file_name string").withColumn("uploaded_at", now),
        spark.createDataFrame(reports, "id long, user_id long").withColumn("created_at", now), searches).collect()
    assert len(got) == len(want) and {(r.search, r.record, r.id) for r in got} == want
