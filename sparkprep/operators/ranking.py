"""Positions (1, 2, 3, ...) in a sort order, without a one-task window.

A window partitioned only by a hot key, or not partitioned at all, sorts all
of that key's rows in one task.  Here the table is range-partitioned on the
full sort key, which works for keys of any type, and saved.  Rows are numbered
within each partition, and each partition is shifted by the rows of its group
in the partitions before it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sparkprep.functions.columns import col, cols_of
from sparkprep.session import shared_dir


def with_position(df: DataFrame, group_cols: list[str], order: list[tuple[str, bool]], name: str = "position") -> DataFrame:
    """Append ``name``: the row's 1-based place within its group in ``order``
    (a list of ``(column, descending)``).  The order must be total (end it with
    a unique key) for positions to be deterministic."""
    shared_dir(df.sparkSession)
    groups = cols_of(group_cols)
    sort = [col(c).desc() if descending else col(c).asc() for c, descending in order]
    parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(parts, *groups, *sort).withColumn("_part", F.spark_partition_id()).checkpoint()
    counts = ranged.groupBy(*groups, "_part").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(*groups).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(*[g.alias(f"_g{i}") for i, g in enumerate(groups)], F.col("_part").alias("_p"),
                            F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    same = F.col("_part") == F.col("_p")
    for i, g in enumerate(groups):
        same &= g.eqNullSafe(F.col(f"_g{i}"))
    place = F.row_number().over(Window.partitionBy(*groups, "_part").orderBy(*sort))
    return (ranged.withColumn("_place", place).join(offsets, same)
            .select(*cols_of(df.columns), (F.col("_offset") + F.col("_place")).cast("bigint").alias(name)))
