"""Token ids of a corpus as compact binary files, in order of document id.

The files are Parquet, so Spark's writer commits them and a lost executor leaves nothing half done.  Each row is a
segment: whole documents that follow each other, the place and number of each one's ids, and all ids packed with a
patched frame of reference.  A segment's payload has these little-endian sections:

    number of ids, number of exceptions            32 bits each
    per block of 128 ids: least id (32 bits), width (8), exceptions (8), start among the words (32)
    exceptions: place in the block (8 bits each), then difference from the least id (32 each)
    words of 64 bits: the differences of each block, packed at its width

A block's width is the one at which most of its differences fit; the rest are exceptions.  The starts let a reader
unpack single blocks.

Null and empty texts have no ids but the end id.  Documents with equal ids follow each other in any order, and those
without an id come first.  An empty table gives files without rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparkprep.functions.columns import col
from sparkprep.llm.token_ids import worker_encoder

#: Ids in a block, and how many of them must fit its width.
BLOCK, FITTING = 128, 120
#: A segment ends with the document that brings it to so many ids or documents.
SEGMENT_IDS, SEGMENT_DOCUMENTS = 1 << 19, 1 << 16


def _sections(blocks: int, exceptions: int) -> list[tuple[str, int]]:
    return [("<u4", blocks), ("u1", blocks), ("u1", blocks), ("<u4", blocks), ("u1", exceptions), ("<u4", exceptions)]


def pack(ids: np.ndarray) -> bytes:
    """The payload of ``ids`` (32-bit numbers)."""
    blocks = -(-ids.size // BLOCK)
    values = np.pad(ids.astype("<u4"), (0, blocks * BLOCK - ids.size), "edge" if ids.size else "constant").reshape(blocks, BLOCK)
    least = values.min(1, initial=np.iinfo("u4").max)
    above = values - least[:, None]
    width = np.frexp(np.partition(above, FITTING - 1, axis=1)[:, FITTING - 1].astype(float))[1].astype(np.uint8)
    fits = ((1 << width.astype(np.int64)) - 1).astype("<u4")
    over = above > fits[:, None]
    starts = np.concatenate(([0], np.cumsum(2 * width.astype(int))))
    words = np.zeros(starts[-1], "<u8")
    for w in map(int, np.unique(width[width > 0])):
        rows = np.flatnonzero(width == w)
        fields = np.ascontiguousarray((above[rows] & fits[rows[0]]).T).astype(np.uint64)
        packed = np.zeros((2 * w, rows.size), np.uint64)
        for place, field in enumerate(fields):
            word, bit = divmod(place * w, 64)
            packed[word] |= field << np.uint64(bit)
            if bit + w > 64:
                packed[word + 1] |= field >> np.uint64(64 - bit)
        words[starts[rows][:, None] + np.arange(2 * w)] = packed.T
    data = (least, width, over.sum(1), starts[:-1], np.nonzero(over)[1], above[over])
    head = np.array([ids.size, np.count_nonzero(over)], "<u4")
    return b"".join([head.tobytes(), *(x.astype(t).tobytes() for x, (t, _) in zip(data, _sections(blocks, 0))), words.tobytes()])


def unpack(payload: bytes, first: int = 0, last: int | None = None) -> np.ndarray:
    """Ids ``first`` up to ``last`` of a payload; only the blocks that hold them are unpacked."""
    size, exceptions = map(int, np.frombuffer(payload, "<u4", 2))
    offset, parts = 8, []
    for kind, count in _sections(-(-size // BLOCK), exceptions):
        parts.append(np.frombuffer(payload, kind, count, offset))
        offset += parts[-1].nbytes
    last = size if last is None else min(last, size)
    if first >= last:
        return np.empty(0, "<u4")
    wanted = slice(first // BLOCK, -(-last // BLOCK))
    least, width, patched, starts = (x[wanted] for x in parts[:4])
    words = np.frombuffer(payload, "<u8", offset=offset)
    values = np.zeros((least.size, BLOCK), np.uint64)
    for w in map(int, np.unique(width[width > 0])):
        rows = np.flatnonzero(width == w)
        packed = np.ascontiguousarray(words[starts[rows].astype(int)[:, None] + np.arange(2 * w)].T)
        fields = np.empty((BLOCK, rows.size), np.uint64)
        for place in range(BLOCK):
            word, bit = divmod(place * w, 64)
            fields[place] = packed[word] >> np.uint64(bit)
            if bit + w > 64:
                fields[place] |= packed[word + 1] << np.uint64(64 - bit)
        values[rows] = (fields & np.uint64((1 << w) - 1)).T
    skipped = int(parts[2][:wanted.start].sum())
    found = slice(skipped, skipped + int(patched.sum()))
    values[np.repeat(np.arange(least.size), patched), parts[4][found]] = parts[5][found]
    ids = (values + least[:, None]).astype("<u4").ravel()
    return ids[first - wanted.start * BLOCK:last - wanted.start * BLOCK]


def write_token_files(documents: DataFrame, tokenizer_path: str, out: str, end_id: int | None = None,
                      doc_id: str = "doc_id", text: str = "text") -> None:
    """Write the ids of all documents, each followed by ``end_id`` if one is given, to the new folder ``out``.

    The tokenizer file is read here once and sent along, so executors need no copy of it.
    """
    with open(tokenizer_path, encoding="utf-8") as f:
        tokenizer = documents.sparkSession.sparkContext.broadcast(f.read())
    end = b"" if end_id is None else np.array([end_id], "<u4").tobytes()

    def segments(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder, start, part, held, size = worker_encoder(tokenizer.value), 0, 0, [], 0

        def segment() -> pd.DataFrame:
            lengths = [len(ids) // 4 for _, ids in held]
            index = [{"doc_id": i, "place": place, "n_tokens": n}
                     for (i, _), place, n in zip(held, accumulate(lengths, initial=0), lengths)]
            payload = pack(np.frombuffer(b"".join(ids for _, ids in held), "<u4"))
            return pd.DataFrame({"part": [part], "start": [start], "n_ids": [size], "documents": [index], "payload": [payload]})

        for batch in batches:
            # Object columns keep missing ids apart from numbers.
            for i, value, part in zip(batch["doc_id"].astype(object).where(batch["doc_id"].notna(), None), batch["text"], batch["part"]):
                held.append((i, encoder.encode(value) + end))
                size += len(held[-1][1]) // 4
                if size >= SEGMENT_IDS or len(held) >= SEGMENT_DOCUMENTS:
                    yield segment()
                    start, held, size = start + size, [], 0
        if held:
            yield segment()

    # A random number after the id spreads rows that share one over several ranges.
    rows = documents.select(col(doc_id).alias("doc_id"), col(text).alias("text"), F.rand(0).alias("spread"))
    # A fixed number of ranges: encoding takes long for the size of its input, so small ranges aren't worth merging.
    ranges = int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = rows.repartitionByRange(ranges, "doc_id", "spread").sortWithinPartitions("doc_id").drop("spread")
    kind = rows.schema["doc_id"].dataType.simpleString()
    (ranged.withColumn("part", F.spark_partition_id()).mapInPandas(
        segments, f"part int, start long, n_ids long, documents array<struct<doc_id:{kind},place:int,n_tokens:int>>, payload binary")
     .write.option("compression", "none").parquet(out))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """One row per document: doc_id, start (ids of all documents before it), n_tokens and ids.

    ``ids`` are little-endian 32-bit numbers, ready for ``numpy.frombuffer(ids, "<u4")``.
    """
    files = spark.read.parquet(path)
    # One row per task that wrote, however large the corpus.
    sizes = files.groupBy("part").agg(F.sum("n_ids").alias("size"))
    before = F.sum("size").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    offsets = sizes.select("part", F.coalesce(before, F.lit(0)).alias("before"))

    @F.pandas_udf("array<binary>")
    def split(payloads: pd.Series, lengths: pd.Series) -> pd.Series:
        out = []
        for payload, n in zip(payloads, lengths):
            data, ends = memoryview(unpack(payload).tobytes()), 4 * np.cumsum(n)
            out.append([bytes(data[a:b]) for a, b in zip([0, *ends[:-1]], ends)])
        return pd.Series(out)

    found = (files.join(F.broadcast(offsets), "part")
             .select((F.col("before") + F.col("start")).alias("start"), F.explode(F.arrays_zip(
                 F.col("documents").alias("document"), split("payload", "documents.n_tokens").alias("ids"))).alias("d")))
    return found.select("d.document.doc_id", (F.col("start") + F.col("d.document.place")).alias("start"),
                        F.col("d.document.n_tokens").cast("long").alias("n_tokens"), "d.ids")
