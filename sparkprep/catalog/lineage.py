"""Dataset lineage: the original upload behind every prepared version.

Parent links are followed by pointer doubling: every pass joins the table of
(dataset, ancestor reached, links) with itself, so each pass doubles the
distance covered and a chain of length L needs about log2(L) passes instead
of L.  Every pass is written to the shared checkpoint folder, which cuts the
lineage of the iterative plan and lets a lost executor recompute only the
last pass.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkprep.session import new_work_dir

def _materialize(df: DataFrame, path: str) -> DataFrame:
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def lineage_roots(spark: SparkSession, datasets: DataFrame) -> DataFrame:
    """(id, root_id, depth) for every dataset.

    A walk stops at a dataset whose parent is null or names no dataset.  On
    a cycle, root_id is the smallest id on the cycle and depth the links
    until it is first reached.
    """
    work = new_work_dir(spark, "lineage")
    ids = datasets.select("id")
    links = (datasets.select("id", "parent_dataset_id")
             .join(ids.withColumnRenamed("id", "parent_dataset_id").withColumn("_known", F.lit(True)),
                   "parent_dataset_id", "left")
             .select("id", F.when(F.col("_known"), F.col("parent_dataset_id")).alias("parent")))
    links = _materialize(links, f"{work}/links")
    state = _follow(links, f"{work}/walk")

    # Walks that never end have gone round their cycle, and the row they stand on knows its smallest id.
    # Without the link that leaves this id they end there.
    endless = state.where(~F.col("done"))
    if not endless.isEmpty():
        on_cycle = endless.select(F.col("id").alias("anc"), F.col("mn").alias("root"))
        roots = (endless.select("anc").distinct().join(on_cycle, "anc").select(F.col("root").alias("id")).distinct()
                 .withColumn("_root", F.lit(True)))
        cut = (links.join(endless.select("id"), "id", "left_semi").join(roots, "id", "left")
               .select("id", F.when(F.col("_root").isNull(), F.col("parent")).alias("parent")))
        ended = _follow(_materialize(cut, f"{work}/cut"), f"{work}/cycles")
        state = state.where("done").unionByName(ended)
    return state.select("id", F.col("anc").alias("root_id"), F.col("len").cast("int").alias("depth"))


def _follow(links: DataFrame, work: str) -> DataFrame:
    """Follow every row's links to their end.

    Returns the row reached (``anc``), the links to it (``len``), the smallest id on the way, the row
    reached left out (``mn``), and whether the walk ended (``done``).  A walk that has not ended
    after more links than there are rows is on a cycle.
    """
    ended = F.col("parent").isNull()
    state = _materialize(links.select(
        "id", F.coalesce("parent", "id").alias("anc"), F.when(ended, 0).otherwise(1).cast("bigint").alias("len"),
        F.col("id").alias("mn"), ended.alias("done")), f"{work}0")
    total, passes = state.count(), 0
    while (1 << passes) <= 2 * total and not state.where(~F.col("done")).isEmpty():
        passes += 1
        reached = state.select(F.col("id").alias("anc"), F.col("anc").alias("anc2"), F.col("len").alias("len2"),
                               F.col("mn").alias("mn2"), F.col("done").alias("done2"))
        # Walks that ended are not joined again, so a root of very many rows is no hot key.
        further = state.where(~F.col("done")).join(reached, "anc").select(
            "id", F.col("anc2").alias("anc"), (F.col("len") + F.col("len2")).alias("len"),
            F.least("mn", "mn2").alias("mn"), F.col("done2").alias("done"))
        state = _materialize(state.where("done").unionByName(further), f"{work}{passes}")
    return state


def version_family_sizes(roots: DataFrame, datasets: DataFrame) -> DataFrame:
    """Per family (datasets sharing a root) of two or more: size, deepest
    member, processed members and distinct owners."""
    members = roots.join(datasets.select("id", "user_id", "is_processed"), "id")
    return (members.groupBy("root_id")
            .agg(F.count(F.lit(1)).alias("family_size"), F.max("depth").alias("max_depth"),
                 F.count_if(F.col("is_processed")).alias("processed"),
                 F.count_distinct("user_id").alias("owners"))
            .where(F.col("family_size") >= 2))
