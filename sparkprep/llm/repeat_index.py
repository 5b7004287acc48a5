"""Repeated passages of a corpus that grows: new documents are scanned against an index, not the whole corpus.

Each batch of documents becomes a level of the index: its texts, and the anchors of their windows in order (see
``suffix_dedup``).  A new batch is merged against the anchors of all levels; only documents that share one with it are
read again and searched together with it for equal windows.  Levels of like size are merged into one, so that their
number grows with the logarithm of the number of batches.

The index lives in a folder that all executors reach.  A batch that was broken off goes on where it stopped when it is
added again under its number; one that was added before is left as it is.  Levels that were merged into others stay in
the folder, unused.  Rows are told apart by id and text, and null and empty texts have no repeats, as in
``suffix_dedup``.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkprep.llm import suffix_dedup
from sparkprep.session import read_finished, write_once


def list_anchors(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The distinct anchors of each text."""
    for batch in batches:
        found = [np.unique(suffix_dedup.anchored_runs(suffix_dedup.encode(text))[0]) for text in batch["text"]]
        if found:
            yield pd.DataFrame({"anchor": np.concatenate(found).view(np.int64),
                                "row": np.repeat(batch["row"].to_numpy(), [len(f) for f in found])})


def _levels(spark: SparkSession, folder: str, batch: int) -> list[tuple[str, int]]:
    """Folder and number of texts of each level after ``batch``, the oldest first."""
    if batch < 0:
        return []
    levels = read_finished(spark, f"{folder}/{batch}/levels")
    if levels is None:
        raise ValueError(f"batch {batch} has not been added to {folder}")
    return [(r.path, r.texts) for r in levels.orderBy("place").collect()]


def add_documents(documents: DataFrame, folder: str, batch: int, text: str = "text") -> None:
    """Add ``documents`` (doc_id, text) to the index in ``folder`` as its batch number ``batch``, counted from 0."""
    spark, here = documents.sparkSession, f"{folder}/{batch}"
    levels = _levels(spark, folder, batch - 1)
    texts = write_once(documents.select(suffix_dedup.row_key(text).alias("row"), F.col(text).alias("text")), f"{here}/new/texts")
    anchors = write_once(texts.mapInPandas(list_anchors, "anchor long, row long").sortWithinPartitions("anchor"),
                         f"{here}/new/anchors")

    fresh, together = anchors.select("anchor").distinct(), texts
    for path, _ in levels:
        met = read_finished(spark, f"{path}/anchors").join(fresh, "anchor", "left_semi").select("row").distinct()
        together = together.unionByName(read_finished(spark, f"{path}/texts").join(met, "row", "left_semi"))
    write_once(suffix_dedup.repeated_spans(together.withColumnRenamed("row", "doc_id")), f"{here}/spans")

    levels.append((f"{here}/new", texts.count()))
    while len(levels) > 1 and levels[-2][1] <= 2 * levels[-1][1]:
        (newer, n), (older, m) = levels.pop(), levels.pop()
        merged = f"{here}/merged-{len(levels)}"
        for part, order in (("texts", "row"), ("anchors", "anchor")):
            both = read_finished(spark, f"{older}/{part}").unionByName(read_finished(spark, f"{newer}/{part}"))
            write_once(both.sortWithinPartitions(order), f"{merged}/{part}")
        levels.append((merged, n + m))
    write_once(spark.createDataFrame([(i, *level) for i, level in enumerate(levels)], "place int, path string, texts long"),
               f"{here}/levels")


def repeated_spans(spark: SparkSession, folder: str, batch: int) -> DataFrame:
    """All repeats known after ``batch``, as ``suffix_dedup.remove_repeats`` takes them."""
    found = reduce(DataFrame.unionByName, [read_finished(spark, f"{folder}/{k}/spans") for k in range(batch + 1)])
    return found.groupBy("doc_id").agg(F.array_distinct(F.flatten(F.collect_list("spans"))).alias("spans"))
