"""From raw documents to a training corpus, one stage after the other.

Each stage takes (spark, docs, data_dir) and returns the documents it keeps, with
the columns they came with; the last one adds what the mix was based on.  Between
stages the documents are written as Parquet, so a stage starts from what is on
disk and a lost executor costs no more than its own tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkprep.jobs import read_table
from sparkprep.llm import decontaminate, jaccard_join, mixing, quality, suffix_dedup
from sparkprep.llm.queries import GOOD_QUALITY
from sparkprep.session import new_work_dir


def with_length(docs: DataFrame) -> DataFrame:
    return docs.withColumn("n_chars", F.char_length("text").cast("long"))


def drop_poor(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Leave out documents that the quality classifier rejects; a null text is judged as an empty one."""
    trees = quality.train(docs, read_table(spark, data_dir, "labels"))
    return docs.where(quality.quality_score(trees, F.col("text")) >= GOOD_QUALITY)


def drop_similar(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one row of each group of rows that share four fifths of their five-word shingles: one with the least id.

    Texts are told apart by a hash of their own, so rows with equal ids or none are compared like any others.
    Rows without words are in no group, and all stay.
    """
    has_words = F.coalesce(F.col("text").rlike(r"[^ \t\n\x0B\f\r]"), F.lit(False))
    worded = docs.where(has_words).withColumn("_text", F.xxhash64("text"))
    keyed = worded.select(F.col("_text").alias("doc_id"), "text")
    groups = jaccard_join.near_duplicates(keyed, texts=keyed.groupBy("doc_id").agg(F.first("text").alias("text")))

    # Ids come first, in their order; rows without one after them.
    rank = F.struct(F.col("doc_id").isNull().alias("missing"), "doc_id")
    ranks = worded.groupBy("_text").agg(F.min(rank).alias("rank"))
    first = (groups.select(F.col("doc_id").alias("_text"), "component_id").distinct().join(ranks, "_text")
             .groupBy("component_id").agg(F.min(F.struct("rank", "_text"))["_text"].alias("_text")))
    rows = worded.groupBy("_text").agg(F.min_by(F.struct(*docs.columns), rank).alias("row"))
    return rows.join(first, "_text", "left_semi").select("row.*").unionByName(docs.where(~has_words))


def cut_repeats(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Remove passages that occur more than once in the corpus; a document that is one such passage stays, empty."""
    return with_length(suffix_dedup.remove_repeats(docs))


def cut_benchmark(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Remove benchmark passages; null texts stay null."""
    found = decontaminate.with_benchmark_hits(docs, read_table(spark, data_dir, "benchmark"), clean=True, name="_hits")
    return with_length(found.withColumn("text", F.col("_hits.clean_text")).drop("_hits"))


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Sample documents so that sources, languages and topics come near their target shares; those without text stay."""
    return mixing.mix_documents(docs).where("kept").drop("kept")


STAGES = [("quality", drop_poor), ("near duplicates", drop_similar), ("repeated passages", cut_repeats),
          ("benchmark passages", cut_benchmark), ("mix", mix)]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``data_dir``."""
    docs, folder = read_table(spark, data_dir, "documents"), new_work_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
