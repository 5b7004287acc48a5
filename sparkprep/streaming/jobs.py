"""Structured Streaming versions of the catalog, request-log and upload jobs.

Sources are Parquet file streams.  Every query keeps its progress in a
checkpoint under the shared folder; sinks are ``foreachBatch`` writers whose
output for batch N lives in its own ``batch_id=N`` folder (or is a full
overwrite of a small result), so replaying a batch after a restart rewrites
the same data instead of appending it twice.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkprep.functions.columns import col, cols_of
from sparkprep.operators.missing import is_missing

# Request copies and catalog rows arrive at most three days late; state for
# de-duplication is kept a day longer than that.
LATENESS = "4 days"
STATE_STORE = "spark.sql.streaming.stateStore.providerClass"


def file_stream(spark: SparkSession, path: str, files_per_batch: int | None = None) -> DataFrame:
    """A Parquet table as a stream of arriving files, schema read from the data.

    ``path`` may be a folder of files or one file; a file is streamed from
    its folder with a name filter, since file streams watch folders.
    """
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    if place.getFileSystem(spark._jsc.hadoopConfiguration()).getFileStatus(place).isFile():
        folder, name = os.path.split(path)
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(path)


def with_event_time(df: DataFrame, column: str) -> DataFrame:
    """Watermark on a zone-aware copy of a timestamp column (watermarks need one)."""
    return df.withColumn("_event", col(column).cast("timestamp")).withWatermark("_event", LATENESS)


def _run(query_df: DataFrame, work: str, name: str, handler, mode: str = "update") -> None:
    q = (query_df.writeStream.outputMode(mode).foreachBatch(handler)
         .option("checkpointLocation", os.path.join(work, f"_checkpoint_{name}"))
         .trigger(availableNow=True).start())
    q.awaitTermination()


@contextmanager
def _state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Streams started inside keep their state on the executors' disks, for state that outgrows memory."""
    before = spark.conf.get(STATE_STORE)
    spark.conf.set(STATE_STORE, "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    try:
        yield
    finally:
        spark.conf.set(STATE_STORE, before)


def _overwrite(path: str):
    def handler(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(path)
    return handler


def _read_batches(spark: SparkSession, path: str, before: int | None = None) -> DataFrame | None:
    """Rows written by earlier batches (``batch_id < before``), or None if none yet."""
    try:
        df = spark.read.parquet(path)
    except AnalysisException:
        return None
    return df if before is None else df.where(F.col("batch_id") < before)


def request_outcomes(spark: SparkSession, requests_path: str, datasets: DataFrame, work: str,
                     files_per_batch: int | None = None) -> DataFrame:
    """Running (action, outcome) counts of distinct requests; 'ok' when the
    dataset exists and the requester owns it."""
    stream = (with_event_time(file_stream(spark, requests_path, files_per_batch), "requested_at")
              .dropDuplicates(["request_id", "_event"]))
    owners = datasets.select(F.col("id").alias("dataset_id"), F.col("user_id").alias("_owner"))
    classified = stream.join(owners, "dataset_id", "left").select(
        "action", F.when(F.col("_owner") == F.col("user_id"), F.lit("ok")).otherwise(F.lit("rejected"))
        .alias("outcome"))
    counts = classified.groupBy("action", "outcome").agg(F.count(F.lit(1)).alias("requests"))
    result = os.path.join(work, "result")
    _run(counts, work, "outcomes", _overwrite(result), mode="complete")
    return spark.read.parquet(result)


def owner_activity_stream(spark: SparkSession, datasets_path: str, reports_path: str, accounts: DataFrame,
                          work: str, files_per_batch: int | None = None) -> DataFrame:
    """Per-account dataset and report counts kept current from two streams."""
    # No watermark: catalog rows count however late they arrive, so every id seen is kept as state.
    ds = (file_stream(spark, datasets_path, files_per_batch).dropDuplicates(["id"])
          .groupBy("user_id").agg(F.count(F.lit(1)).alias("total_datasets"),
                                  F.count_if(F.col("is_processed")).alias("processed_datasets")))
    rp = (file_stream(spark, reports_path, files_per_batch).dropDuplicates(["id"])
          .groupBy("user_id").agg(F.count(F.lit(1)).alias("total_reports")))
    ds_out, rp_out = os.path.join(work, "datasets_by_owner"), os.path.join(work, "reports_by_owner")
    _run(ds, work, "datasets", _overwrite(ds_out), mode="complete")
    _run(rp, work, "reports", _overwrite(rp_out), mode="complete")
    ds_counts = spark.read.parquet(ds_out)
    rp_counts = spark.read.parquet(rp_out)
    zero = F.lit(0).cast("bigint")
    out = (accounts.select(F.col("id").alias("user_id"))
           .join(ds_counts, "user_id", "left").join(rp_counts, "user_id", "left"))
    return out.select(
        "user_id", F.coalesce("total_datasets", zero).alias("total_datasets"),
        F.coalesce("processed_datasets", zero).alias("processed_datasets"),
        (F.coalesce("total_datasets", zero) - F.coalesce("processed_datasets", zero)).alias("pending_datasets"),
        F.coalesce("total_reports", zero).alias("total_reports"))


def drop_duplicate_rows_stream(spark: SparkSession, path: str, work: str, order_by: str = "row_id",
                               files_per_batch: int | None = None) -> DataFrame:
    """Emit each row unless an equal row (all columns but ``order_by``) came before.

    The distinct rows are the stream's keyed state, each with the times of the first and the latest batch that
    held it.  A row is new if these are the same; the first of its batch is emitted.  So a batch looks up only its own
    rows, copies are combined before the shuffle, and a replayed batch, whose time is logged, emits the same rows.
    """
    out = os.path.join(work, "emitted")
    stream = file_stream(spark, path, files_per_batch)
    cols = [c for c in stream.columns if c != order_by]
    seen = stream.withColumn("_batch", F.current_timestamp()).groupBy(*cols_of(cols)).agg(
        F.min(col(order_by)).alias(order_by), F.min("_batch").alias("_first_batch"), F.max("_batch").alias("_latest_batch"))

    def handler(batch: DataFrame, batch_id: int) -> None:
        (batch.where("_first_batch = _latest_batch").select(*cols_of([order_by, *cols]))
         .write.mode("overwrite").parquet(os.path.join(out, f"batch_id={batch_id}")))

    with _state_on_disk(spark):
        _run(seen, work, "dedup", handler)
    return spark.read.parquet(out).select(*cols_of(stream.columns))


def missing_counts_stream(spark: SparkSession, path: str, work: str, order_by: str = "row_id",
                          files_per_batch: int | None = None) -> DataFrame:
    """Running rows seen and nulls per column over a streamed table."""
    stream = file_stream(spark, path, files_per_batch)
    cols = [c for c in stream.columns if c != order_by]
    totals = stream.agg(F.count(F.lit(1)).alias("_rows"),
                        *[F.count_if(is_missing(stream, c)).alias(f"_m{i}") for i, c in enumerate(cols)])
    result = os.path.join(work, "totals")
    _run(totals, work, "missing", _overwrite(result), mode="complete")
    got = spark.read.parquet(result)
    parts = [F.struct(F.lit(c).alias("column"), F.col("_rows").alias("rows_seen"),
                      F.col(f"_m{i}").alias("missing_count")) for i, c in enumerate(cols)]
    long = got.select(F.inline(F.array(*parts)))
    return long.withColumn("missing_percentage",
                           F.bround(F.lit(100.0) * F.col("missing_count") / F.col("rows_seen"), 2))


def landing_ingest_stream(spark: SparkSession, landing_path: str, datasets: DataFrame, work: str,
                          files_per_batch: int | None = None) -> DataFrame:
    """Check and register uploads as they land (see ``jobs.landing.ingest_folder``).

    Batch N skips paths already checked by earlier batches, then writes its
    verdicts, rejected files and catalog rows under ``batch_id=N``; ids continue after the
    largest id in the catalog and in earlier batches' registrations.
    """
    from sparkprep.sources import landing as lf
    from sparkprep.sources.uploads import ACCEPTED

    verdict_dir, reg_dir = os.path.join(work, "verdicts"), os.path.join(work, "registered")
    stream = file_stream(spark, landing_path, files_per_batch)

    def handler(batch: DataFrame, batch_id: int) -> None:
        files = batch.dropDuplicates(["path"])
        classified = _read_batches(spark, verdict_dir, before=batch_id)
        if classified is not None:
            files = files.join(classified.select("path"), "path", "left_anti")
        verdicts = lf.file_verdicts(files)
        verdicts.write.mode("overwrite").parquet(os.path.join(verdict_dir, f"batch_id={batch_id}"))
        judged = spark.read.parquet(os.path.join(verdict_dir, f"batch_id={batch_id}"))
        (judged.where(F.col("verdict") != ACCEPTED).select("path", F.col("verdict").alias("reason"))
         .write.mode("overwrite").parquet(os.path.join(work, "quarantine", f"batch_id={batch_id}")))
        accepted = judged.where(F.col("verdict") == ACCEPTED).select("path")
        earlier = _read_batches(spark, reg_dir, before=batch_id)
        catalog = datasets.select(*datasets.columns)
        if earlier is not None:
            catalog = catalog.unionByName(earlier.drop("batch_id"))
        rows = lf.new_catalog_rows(accepted, files, catalog)
        rows.write.mode("overwrite").parquet(os.path.join(reg_dir, f"batch_id={batch_id}"))

    _run(stream, work, "landing", handler, mode="append")
    verdicts = spark.read.parquet(verdict_dir).drop("batch_id")
    registered = _read_batches(spark, reg_dir)
    ids = datasets.select(F.col("file").alias("path"), F.col("id").alias("dataset_id"))
    if registered is not None:
        ids = ids.unionByName(registered.select(F.col("file").alias("path"), F.col("id").alias("dataset_id")))
    ids = ids.groupBy("path").agg(F.min("dataset_id").alias("dataset_id"))
    ok = F.col("verdict") == ACCEPTED
    return verdicts.join(ids, "path", "left").select(
        "path", "verdict", "row_count", "column_count", ok.alias("registered"),
        F.when(ok, F.col("dataset_id")).alias("dataset_id"))

