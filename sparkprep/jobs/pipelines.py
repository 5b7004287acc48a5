"""End-to-end cleaning jobs and exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkprep.jobs import read_table
from sparkprep.jobs.landing import ingest_folder
from sparkprep.plans import batch, pipeline
from sparkprep.session import new_work_dir, read_finished, write_once
from sparkprep.sources import export


def clean_dataset_live(spark: SparkSession, data_dir: str) -> DataFrame:
    """The invoice ledger through the standard cleaner."""
    return pipeline.clean(read_table(spark, data_dir, "invoice_ledger")).table


def clean_dataset_extended(spark: SparkSession, data_dir: str) -> DataFrame:
    """The invoice ledger through the extended cleaner."""
    return pipeline.clean_extended(read_table(spark, data_dir, "invoice_ledger")).table


def cleaned_result_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    df = read_table(spark, data_dir, "invoice_ledger")
    return pipeline.result_summary(spark, df, pipeline.clean(df))


def full_cleaning_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every figure behind a clean of the invoice ledger; the report is also written as one JSON document."""
    result = pipeline.clean(read_table(spark, data_dir, "invoice_ledger"))
    sections = pipeline.full_report(result)
    document = spark.createDataFrame([(pipeline.report_json(result, sections),)], "report string")
    document.coalesce(1).write.text(new_work_dir(spark, "cleaning-report"))
    return pipeline.report_rows(spark, sections)


def transformation_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return pipeline.clean(read_table(spark, data_dir, "invoice_ledger")).log_frame(spark)


def export_cleaned_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the invoice ledger as a CSV folder and read it back with its schema."""
    df = read_table(spark, data_dir, "invoice_ledger")
    out = new_work_dir(spark, "export-csv")
    export.write_csv(df, out)
    return export.read_csv_back(spark, out, df.drop("row_id").schema)


def export_json_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write case filings as JSON lines; return (row_id, json) read back from the files."""
    df = read_table(spark, data_dir, "case_filings")
    out = new_work_dir(spark, "export-json")
    export.write_json_lines(df, out)
    lines = spark.read.text(out)
    return lines.select(F.get_json_object("value", "$.row_id").cast("bigint").alias("row_id"),
                        F.col("value").alias("json"))


def clean_all_pending_datasets(spark: SparkSession, data_dir: str, run: str | None = None) -> DataFrame:
    """Register accepted uploads, clean every pending dataset whose upload is
    available, write cleaned files, versions and new catalog snapshots; returns
    the new version rows.  Give ``run`` the same name again to go on after a stop."""
    out = new_work_dir(spark, "clean-pending", run)
    ingest_folder(spark, read_table(spark, data_dir, "landing_files"), read_table(spark, data_dir, "datasets"),
                  f"{out}/ingest")
    catalog, cells = (read_finished(spark, f"{out}/ingest/{name}") for name in ("catalog", "cells"))
    cleaned = read_table(spark, data_dir, "cleaned_datasets")
    versions = read_finished(spark, f"{out}/new_versions")
    if versions is None:
        versions = write_once(batch.clean_pending(spark, catalog, cells, cleaned, out), f"{out}/new_versions")
    batch.write_snapshots(catalog, cleaned, versions, out)
    return versions


def clean_pending_uploads_report(spark: SparkSession, data_dir: str, run: str | None = None) -> DataFrame:
    """What cleaning changes in the shape of each stored upload whose dataset is not processed yet."""
    return batch.pending_upload_shapes(read_table(spark, data_dir, "stored_uploads"), read_table(spark, data_dir, "datasets"),
                                       new_work_dir(spark, "pending-shapes", run))
