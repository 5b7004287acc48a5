"""Jobs over the catalog tables (accounts, datasets, reports, cleaned versions, requests)."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkprep.catalog import lineage, merging, queries
from sparkprep.jobs import read_table
from sparkprep.session import new_work_dir, write_once

# Parameters of the admin searches run as jobs.
DATASET_SEARCH = {"terms": ["court", "cases"], "processed": True,
                  "since": "2025-01-01 00:00:00", "until": "2026-01-01 00:00:00"}
REPORT_SEARCH = {"terms": ["example.net"], "since": "2025-06-01 00:00:00", "until": "2025-07-01 00:00:00"}
USER_SEARCH = {"terms": ["ka", "example.org"]}
CATALOG_SEARCHES = ["EXAMPLE ka", "court csv example.org", "résumé", "campus.test 1"]
#: Mail domain whose accounts are closed.
CLOSED_DOMAIN = "campus.test"


def owner_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    return queries.owner_activity(read_table(spark, data_dir, "accounts"), read_table(spark, data_dir, "datasets"),
                                  read_table(spark, data_dir, "reports"))


def list_owner_datasets(spark: SparkSession, data_dir: str) -> DataFrame:
    return queries.list_owner_datasets(read_table(spark, data_dir, "datasets"))


def lookup_requested_datasets(spark: SparkSession, data_dir: str) -> DataFrame:
    return queries.lookup_requested_datasets(read_table(spark, data_dir, "datasets"),
                                             read_table(spark, data_dir, "dataset_requests"))


def search_datasets_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    return queries.search_datasets(read_table(spark, data_dir, "datasets"), read_table(spark, data_dir, "accounts"),
                                   **DATASET_SEARCH)


def search_reports_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    return queries.search_reports(read_table(spark, data_dir, "reports"), read_table(spark, data_dir, "accounts"),
                                  **REPORT_SEARCH)


def search_users_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    return queries.search_users(read_table(spark, data_dir, "accounts"), **USER_SEARCH)


def search_all_catalogs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Several admin searches over accounts, datasets and reports at once."""
    return queries.search_catalogs(*(read_table(spark, data_dir, name) for name in ("accounts", "datasets", "reports")),
                                   CATALOG_SEARCHES)


def close_accounts_cascade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Close a mail domain's accounts; writes new snapshots of the four catalog
    tables and returns the records deleted or unlinked."""
    tables = {"accounts": "account", "datasets": "dataset", "reports": "report", "cleaned_datasets": "cleaned_dataset"}
    affected = queries.close_accounts(*(read_table(spark, data_dir, name) for name in tables), CLOSED_DOMAIN)
    out = new_work_dir(spark, "catalog-close")
    for name, table in affected.items():
        table.where("effect is null or effect = 'unlinked'").drop("effect").write.parquet(f"{out}/{name}")
    return reduce(DataFrame.unionByName, [
        table.where("effect is not null").select(F.lit(tables[name]).alias("record"), "id", "effect")
        for name, table in affected.items()])


def merge_double_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge accounts whose addresses differ only by case; writes new snapshots of the five
    catalog tables and returns the records that changed hands."""
    out, accounts = new_work_dir(spark, "catalog-merge"), read_table(spark, data_dir, "accounts")
    doubles = write_once(merging.double_accounts(accounts), f"{out}/doubles")
    merged = accounts.join(doubles.withColumnRenamed("old_account", "id"), "id", "left")
    write_once(merged.where("new_account is null").select(*accounts.columns), f"{out}/accounts")
    owners = {"datasets": ("dataset", "id", "user_id"), "reports": ("report", "id", "user_id"),
              "cleaned_datasets": ("cleaned_dataset", "id", "cleaned_by_id"), "dataset_requests": ("request", "request_id", "user_id")}
    tables = {"account": (doubles.withColumn("id", F.col("old_account")), "id", "new_account")}
    for name, (record, key, owner) in owners.items():
        changed = write_once(merging.hand_over(read_table(spark, data_dir, name), owner, doubles), f"{out}/changed/{name}")
        write_once(changed.drop("old_account"), f"{out}/{name}")
        tables[record] = (changed, key, owner)
    return merging.affected_records(tables)


def request_latency_by_action(spark: SparkSession, data_dir: str) -> DataFrame:
    """How long owners take to first act on a dataset after its upload."""
    return queries.request_latency(read_table(spark, data_dir, "dataset_requests"), read_table(spark, data_dir, "datasets"))


def delete_datasets_cascade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply delete requests; writes new datasets and cleaned_datasets
    snapshots and returns the datasets snapshot as written."""
    datasets, versions = queries.delete_datasets_cascade(
        read_table(spark, data_dir, "datasets"), read_table(spark, data_dir, "cleaned_datasets"),
        read_table(spark, data_dir, "dataset_requests"))
    out = new_work_dir(spark, "catalog-delete")
    datasets.write.parquet(f"{out}/datasets")
    versions.write.parquet(f"{out}/cleaned_datasets")
    return spark.read.parquet(f"{out}/datasets")


def serve_download_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return queries.serve_download_requests(read_table(spark, data_dir, "dataset_requests"),
                                           read_table(spark, data_dir, "datasets"),
                                           read_table(spark, data_dir, "cleaned_datasets"))


def sync_processed_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge cleaned versions into the processed flags of a catalog snapshot.

    The catalog is copied to a work folder, the merge writes the next
    snapshot, and a second merge over that snapshot must change nothing.
    """
    out = new_work_dir(spark, "catalog-sync")
    read_table(spark, data_dir, "datasets").write.parquet(f"{out}/datasets-0")
    cleaned = read_table(spark, data_dir, "cleaned_datasets")
    queries.sync_processed_flags(spark.read.parquet(f"{out}/datasets-0"), cleaned) \
        .write.parquet(f"{out}/datasets-1")
    merged = spark.read.parquet(f"{out}/datasets-1")
    again = queries.sync_processed_flags(merged, cleaned)
    if again.exceptAll(merged).limit(1).count():
        raise RuntimeError("processed-flag merge is not idempotent")
    return merged


def cleaning_history_by_owner(spark: SparkSession, data_dir: str) -> DataFrame:
    return queries.cleaning_history_by_owner(read_table(spark, data_dir, "cleaned_datasets"),
                                             read_table(spark, data_dir, "datasets"))


def catalog_integrity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return queries.catalog_integrity_audit(read_table(spark, data_dir, "accounts"),
                                           read_table(spark, data_dir, "datasets"),
                                           read_table(spark, data_dir, "cleaned_datasets"))


def monthly_upload_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return queries.monthly_upload_trend(read_table(spark, data_dir, "datasets"),
                                        read_table(spark, data_dir, "reports"))


def cleaning_report_missing_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    return queries.cleaning_report_missing_columns(read_table(spark, data_dir, "cleaned_datasets"))


def dataset_request_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return queries.dataset_request_counts(read_table(spark, data_dir, "dataset_requests"),
                                          read_table(spark, data_dir, "datasets"))


def dataset_lineage_roots(spark: SparkSession, data_dir: str) -> DataFrame:
    return lineage.lineage_roots(spark, read_table(spark, data_dir, "datasets"))


def version_family_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    datasets = read_table(spark, data_dir, "datasets")
    return lineage.version_family_sizes(lineage.lineage_roots(spark, datasets), datasets)
