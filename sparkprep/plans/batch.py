"""Batch cleaning of every pending dataset whose upload is available.

Steps: ingest the landing folder (verdicts, quarantine, decoded cells, new
catalog rows); clean the columns of every pending upload together
(``plans.uploads``); write each cleaned upload as a CSV
folder and its version row with the stored report; then write new catalog
snapshots with the versions added and the cleaned datasets marked processed.

Everything is set-based: all pending uploads are cleaned, written and
reported by the same fixed set of Spark jobs.  Each run writes its cleaned
files under its own folder and appends its version rows in one committed
write; uploads that already have a version are skipped, so a stopped run
resumes without doubling anything and nothing already written is replaced.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkprep.catalog.queries import sync_processed_flags
from sparkprep.operators.ranking import with_position
from sparkprep.session import write_once
from sparkprep.plans.uploads import as_columns, clean_columns, csv_texts
from sparkprep.sources.landing import file_cells

VERSION_COLUMNS = ["id", "original_dataset_id", "file", "cleaned_by_id", "cleaned_at", "cleaning_report", "rows",
                   "columns"]
# A row may hold a large file's column, so a Parquet writer looks at its memory after each row and not after 100.
LONG_ROWS = {"parquet.page.size.row.check.min": "1"}
MISSING_ENTRY = "map<string, struct<missing_count: bigint, missing_percentage: double, flag_column_added: boolean>>"


def _read_or_none(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        return None


def pending_uploads(catalog: DataFrame, versions_dir: str) -> DataFrame:
    """Path, dataset id and owner of uploads whose catalog row is not processed and has no version yet."""
    pending = catalog.where(~F.col("is_processed")).select(
        F.col("file").alias("path"), F.col("id").alias("dataset_id"), F.col("user_id").alias("owner"))
    done = _read_or_none(catalog.sparkSession, versions_dir)
    if done is not None:
        pending = pending.join(done.select(F.col("original_dataset_id").alias("dataset_id")), "dataset_id", "left_anti")
    # One catalog row per path: the smallest id, as registration assigns it once.
    return pending.groupBy("path").agg(F.min_by("dataset_id", "dataset_id").alias("dataset_id"),
                                       F.min_by("owner", "dataset_id").alias("owner"))


def _shape(columns: DataFrame, name: str) -> DataFrame:
    """Rows and columns of each upload."""
    return columns.groupBy("path").agg(F.max(F.size("rows")).cast("bigint").alias(f"{name}_rows"),
                                       F.max("column_index").alias(f"{name}_columns"))


def reports(original: DataFrame, cleaned: DataFrame) -> DataFrame:
    """Per upload: the stored report (summary, missing values, duplicates) and the cleaned shape."""
    before, after = _shape(original, "original"), _shape(cleaned, "cleaned")
    names = cleaned.select("path", "column_index", "column_name")
    entry = F.struct(F.col("n").alias("missing_count"),
                     F.bround(F.lit(100.0) * F.col("n") / F.col("original_rows"), 2).alias("missing_percentage"),
                     F.lit(True).alias("flag_column_added"))
    gaps = (original.where(F.col("gaps") > 0).select("path", "column_index", F.col("gaps").cast("bigint").alias("n"))
            .join(names, ["path", "column_index"])
            .join(before.select("path", "original_rows"), "path")
            .groupBy("path").agg(F.map_from_entries(F.collect_list(F.struct("column_name", entry)))
                                 .alias("missing_values")))
    shape = before.join(after, "path").join(gaps, "path", "left")
    summary = F.struct(
        "original_rows", "original_columns", "cleaned_rows", "cleaned_columns",
        (F.col("original_rows") - F.col("cleaned_rows")).alias("rows_removed"),
        (F.col("cleaned_columns") - F.col("original_columns")).alias("columns_added"),
        F.date_format(F.localtimestamp(), "yyyy-MM-dd'T'HH:mm:ss").alias("timestamp"))
    duplicates = F.struct((F.col("original_rows") - F.col("cleaned_rows")).alias("full_row_duplicates"),
                          F.col("cleaned_rows").alias("rows_after_dedup"))
    report = F.to_json(F.struct(summary.alias("summary"),
                                F.coalesce("missing_values", F.create_map().cast(MISSING_ENTRY)).alias("missing_values"),
                                duplicates.alias("duplicates")))
    return shape.select("path", report.alias("cleaning_report"), F.col("cleaned_rows").cast("int").alias("rows"),
                        F.col("cleaned_columns").cast("int").alias("columns"))


def pending_upload_shapes(stored: DataFrame, datasets: DataFrame, out: str) -> DataFrame:
    """Clean every stored upload of an unprocessed dataset; its shape before and after, and the rows removed.

    Uploads are told apart by dataset, so equal paths or contents stay separate.  Files that the upload
    checks reject have no row.  The cleaned columns are kept below ``out``.
    """
    pending = datasets.where(~F.col("is_processed")).select(F.col("id").alias("dataset_id"))
    # The cleaner groups by path; the name comes last, as its ending picks the reader.
    uploads = (stored.join(pending, "dataset_id", "left_semi")
               .select(F.concat(F.col("dataset_id").cast("string"), F.lit("/"), "path").alias("path"), "content"))
    columns = write_once(as_columns(file_cells(uploads, kinds=True)), f"{out}/columns", LONG_ROWS)
    cleaned = write_once(clean_columns(columns), f"{out}/cleaned", LONG_ROWS)
    return _shape(columns, "original").join(_shape(cleaned, "cleaned"), "path").select(
        F.substring_index("path", "/", 1).cast("bigint").alias("dataset_id"), "original_rows", "original_columns",
        "cleaned_rows", "cleaned_columns", (F.col("original_rows") - F.col("cleaned_rows")).alias("rows_removed"))


def clean_pending(spark: SparkSession, catalog: DataFrame, cells: DataFrame, cleaned_versions: DataFrame,
                  out: str) -> DataFrame:
    """Clean every pending upload with decoded cells; returns all version rows written under ``out``."""
    versions_dir = f"{out}/versions"
    run = f"{out}/runs/{uuid.uuid4().hex[:12]}"
    pending = pending_uploads(catalog, versions_dir)
    todo = write_once(as_columns(cells).join(pending, "path"), f"{run}/columns", LONG_ROWS)
    ids = todo.select("path", "dataset_id", "owner").distinct()

    cleaned = write_once(clean_columns(todo.drop("dataset_id", "owner")), f"{run}/cleaned", LONG_ROWS)
    texts = csv_texts(cleaned).join(ids.select("path", "dataset_id"), "path")
    texts.select("dataset_id", "text").write.partitionBy("dataset_id").text(f"{run}/files")

    start = cleaned_versions.agg(F.coalesce(F.max("id"), F.lit(0))).first()[0]
    done = _read_or_none(spark, versions_dir)
    if done is not None:
        start = max(start, done.agg(F.coalesce(F.max("id"), F.lit(0))).first()[0])
    new = (reports(todo, cleaned).join(ids, "path")
           .select(F.col("dataset_id").alias("original_dataset_id"),
                   F.concat(F.lit(f"{run}/files/dataset_id="), F.col("dataset_id").cast("string")).alias("file"),
                   F.col("owner").alias("cleaned_by_id"), F.localtimestamp().alias("cleaned_at"),
                   "cleaning_report", "rows", "columns"))
    numbered = with_position(new, [], [("original_dataset_id", False)], name="_n")
    (numbered.select((F.lit(start) + F.col("_n")).cast("bigint").alias("id"), "original_dataset_id", "file",
                     "cleaned_by_id", "cleaned_at", "cleaning_report", "rows", "columns")
     .write.mode("append").parquet(versions_dir))
    return spark.read.parquet(versions_dir).select(*VERSION_COLUMNS)


def write_snapshots(catalog: DataFrame, cleaned: DataFrame, versions: DataFrame, out: str) -> None:
    """New catalog snapshots: versions appended, cleaned datasets marked processed."""
    all_versions = cleaned.unionByName(versions.select(*cleaned.columns))
    write_once(all_versions, f"{out}/cleaned_datasets")
    write_once(sync_processed_flags(catalog, versions), f"{out}/datasets")
