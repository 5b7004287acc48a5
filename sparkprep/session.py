"""Session helpers: a tuned local session for tests and a shared work folder."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings that matter for the jobs here; a cluster's own configuration wins
# for anything already set there.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def local_session(cores: int | str = "*", shuffle_partitions: int = 8,
                  checkpoint_dir: str | None = None) -> SparkSession:
    """A local session for tests and small runs.

    ``checkpoint_dir`` is only applied when the session has none, so a
    cluster's shared checkpoint folder is never overridden.
    """
    builder = (SparkSession.builder.master(f"local[{cores}]")
               .appName("sparkprep")
               .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
               .config("spark.driver.memory", "8g"))
    for key, value in DEFAULT_CONF.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    if checkpoint_dir and not spark.conf.get("spark.checkpoint.dir", None):
        spark.conf.set("spark.checkpoint.dir", checkpoint_dir)
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Jobs that must cut lineage or keep state between runs write there, never
    to a machine-local temporary folder.  The setting is read from the
    session; only when it is absent (a bare local session) is it filled in
    from the SparkContext's own checkpoint directory.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError("spark.checkpoint.dir is not set; set it to a shared folder")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(path)
    return path


def new_work_dir(spark: SparkSession, name: str, run: str | None = None) -> str:
    """A folder under the shared folder for one run of a job.

    A named ``run`` always has the same folder, so that a job started again under that name goes on
    where it stopped; without a name the folder is new.
    """
    return os.path.join(shared_dir(spark), f"{name}-{run or uuid.uuid4().hex[:12]}")


def read_finished(spark: SparkSession, path: str) -> DataFrame | None:
    """What :func:`write_once` has written to ``path``, or None if no attempt has come to its end."""
    marks = spark._jvm.org.apache.hadoop.fs.Path(f"{path}/*/_SUCCESS")
    found = marks.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(marks) or []
    attempts = sorted(mark.getPath().getParent().toString() for mark in found)
    return spark.read.parquet(attempts[0]) if attempts else None


def write_once(df: DataFrame, path: str, options: dict[str, str] | None = None) -> DataFrame:
    """Write ``df`` below ``path`` unless that was done before, and read it back; ``options`` are the writer's.

    Each attempt has a folder of its own, so one that was broken off is neither read nor in the way.
    """
    done = read_finished(df.sparkSession, path)
    if done is None:
        df.write.options(**(options or {})).parquet(f"{path}/{uuid.uuid4().hex[:12]}")
        done = read_finished(df.sparkSession, path)
    return done
