"""Near-duplicate documents by the exact Jaccard similarity of their word shingles.

1. Each document becomes its set of distinct shingles.  Equal sets are one node.
2. Sets that could be similar enough are brought together by signatures.  The
   shingles are dealt into more segments than two similar sets can differ in,
   so some segments of the two are equal; a signature is the hash of a segment.
   Small sets use hashes of the set without one or two of its shingles instead.
   Below SEGMENT_PERCENT segments would hold too few shingles to be telling, so
   neighbours in a fixed order of shingles are the signatures: similar sets have
   one of their first pairs in common, which others hardly have by chance.
   Shingles that many documents have come last in that order.
   Nodes linked by signatures make up a block.
3. Within a block, a T-occurrence search finds the similar sets: the short
   inverted lists of a set's shingles are merged, and the documents met often
   enough are probed for in the long lists (DivideSkip).  Documents already
   known to be connected are not compared again.
4. Links become components.

Large blocks are split, and every pair of parts is searched in a task of its
own, within the parts as well, since links found there spare comparisons.  A document without words or text has an empty set and no links.  Equal
rows are linked.  Shingles and sets are told apart by 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkprep.llm.components import connected_components
from sparkprep.session import new_work_dir

SHINGLE_WORDS, MIN_PERCENT = 5, 80
#: Shingles in a part of a block; a task takes in two parts at most.
PART_SHINGLES = 1_000_000
#: Sets up to this size whose similar sets differ in at most two shingles use deletion signatures.
MAX_DELETIONS = 2
#: Ratio between the set sizes that share a segmentation, and the size of segments too small to go by.
BAND_RATIO, SCANT_SEGMENT = 1.25, 1
#: Similarity from which on segments are the signatures.
SEGMENT_PERCENT = 88
#: Common shingles known to all tasks, how many of them a task reports, and in how many of a batch's sets they are.
COMMON_SHINGLES, TASK_SHINGLES, COMMON_FROM = 200_000, 20_000, 3
#: Weight of the longest list when DivideSkip chooses how many long lists to set aside.
SKIP_WEIGHT = 0.01

_A, _B = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)


def mixed(h: np.ndarray) -> np.ndarray:
    """Scatter 64-bit values so that sums of them are as good as random."""
    h = (h ^ h >> np.uint64(32)) * _A
    h = (h ^ h >> np.uint64(29)) * _B
    return h ^ h >> np.uint64(32)


def shingle_set(text: str | None, size: int = SHINGLE_WORDS) -> np.ndarray:
    """Sorted distinct hashes of the runs of ``size`` words; a shorter text is one run."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return np.zeros(0, np.uint64)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    run = min(size, len(words))
    total = np.full(len(words) - run + 1, run, np.uint64)
    for i in range(run):
        total = total * _B + hashes[i:len(words) - run + 1 + i]
    return np.unique(mixed(total))


def set_hash(shingles: np.ndarray) -> int:
    return int(mixed(shingles).sum(dtype=np.uint64).astype(np.int64))


def differences(size: int, percent: int) -> int:
    """Shingles that a set of ``size`` and a similar set, no smaller, can differ in at most."""
    union = size * 100 // percent
    return union * (100 - percent) // 100


def common_shingles(documents: DataFrame, shingle_words: int) -> np.ndarray:
    """Shingles that many different texts have, sorted.  They only set the order of signatures; any list gives right results."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            sets = {set_hash(x): x for x in (shingle_set(t, shingle_words) for t in batch["text"])}
            shingles, counts = np.unique(np.concatenate([*sets.values(), np.zeros(0, np.uint64)]), return_counts=True)
            top = np.argsort(-counts, kind="stable")[:min(TASK_SHINGLES, np.count_nonzero(counts >= COMMON_FROM))]
            yield pd.DataFrame({"shingle": shingles[top].view(np.int64), "n": counts[top]})

    found = (documents.select("text").mapInPandas(count, "shingle long, n long").groupBy("shingle")
             .agg(F.sum("n").alias("n")).orderBy(F.desc("n"), "shingle").limit(COMMON_SHINGLES).select("shingle").toPandas())
    return np.sort(found["shingle"].to_numpy(np.int64).view(np.uint64))


def signatures(shingles: np.ndarray, percent: int = MIN_PERCENT, common: np.ndarray | None = None) -> np.ndarray:
    """Hashes of which any two different sets that reach ``percent`` have at least one in common."""
    size, values = len(shingles), mixed(shingles)
    if percent < SEGMENT_PERCENT:
        if common is not None and len(common):
            last = common[np.minimum(np.searchsorted(common, shingles), len(common) - 1)] == shingles
            shingles = np.concatenate((shingles[~last], shingles[last]))
        # A shingle that only this set has parts two pairs, and one that only the other has parts one.
        return mixed(shingles[:-1] * _B + shingles[1:])[:2 * size * (100 - percent) // 100 + 3]
    small = next(n for n in range(1, 1 << 30) if differences(n, percent) > MAX_DELETIONS)  # the first not small
    found = []
    most = differences(min(size, small - 1), percent)
    if most and size * percent <= (small - 1) * 100:
        whole = values.sum(dtype=np.uint64)
        found += [np.array([whole]), whole - values]
        if most > 1:
            i, j = np.triu_indices(size, 1)
            found.append(whole - values[i] - values[j])
    if size >= small:
        band = int(np.log(size / small) / np.log(BAND_RATIO) + 1e-9)
        first_of_next = small * BAND_RATIO ** (band + 1)
        # A similar set can be in the next band only if it is large enough for this one.
        bands = [band] + [band + 1] * (size * 100 >= first_of_next * percent - 100)
        for b in bands:
            most = differences(int(small * BAND_RATIO ** (b + 1)) + 1, percent)
            spare = 3 + most // 10
            n = most + 1 + spare
            edges = (np.arange(1, n, dtype=np.float64) * (2.0**64 / n)).astype(np.uint64)
            cuts = np.concatenate(([0], np.searchsorted(shingles, edges), [size]))
            sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(values, dtype=np.uint64)))
            segments = sums[cuts[1:]] - sums[cuts[:-1]] + mixed(np.arange(n, dtype=np.uint64) + np.arange(b + 1, b + 2, dtype=np.uint64) * _B)
            scant = np.diff(cuts) <= SCANT_SEGMENT
            # At least spare + 1 segments of similar sets are equal, so one of them is not scant.
            found.append(mixed(segments[~scant] if scant.sum() <= spare else segments))
    return np.concatenate(found) if found else np.zeros(0, np.uint64)


class Connected:
    """Groups of the numbers below n that are known to be connected."""

    def __init__(self, n: int):
        self.group, self.sizes = np.arange(n), np.ones(n, np.int64)

    def join(self, a: int, b: int) -> None:
        into, gone = sorted((self.group[a], self.group[b]), key=lambda g: -self.sizes[g])
        self.group[self.group == gone] = into
        self.sizes[into] += self.sizes[gone]

    def in_majority(self, a: int) -> bool:
        return 2 * self.sizes[self.group[a]] > len(self.group)


def similar_sets(sets: list[np.ndarray], percent: int = MIN_PERCENT) -> list[tuple[int, int]]:
    """Links that connect whatever similar pairs connect.

    A set is not searched for once it is in a group of more than half of all: such a group only grows, so every
    set that ends up outside it is searched for, and meets the members of the group then.
    """
    sizes = np.array([len(s) for s in sets])
    n = len(sets)
    values, lists = np.unique(np.concatenate(sets), return_inverse=True)
    members = np.repeat(np.arange(n), sizes)
    postings = np.sort(lists * n + members)  # by list, then by set
    bounds = np.searchsorted(postings, np.arange(len(values) + 1) * n)
    lengths = np.diff(bounds)
    starts = np.concatenate(([0], np.cumsum(sizes)))
    holders = postings % n
    known, links = Connected(n), []

    def merged(keys: np.ndarray) -> np.ndarray:
        """How many of the lists each set is in."""
        return np.bincount(np.concatenate([holders[:0], *(holders[bounds[k]:bounds[k + 1]] for k in keys)]), minlength=n)

    for x in range(n):
        if known.in_majority(x):
            continue
        own = lists[starts[x]:starts[x + 1]]
        own = own[np.argsort(lengths[own], kind="stable")]
        needed = -(-percent * sizes[x] // 100)  # shingles in common with any similar set
        longest = lengths[own[-1]]
        aside = int(min(needed - 1, needed / (SKIP_WEIGHT * np.log2(longest + 1) + 1)))
        short, long = own[:len(own) - aside], own[len(own) - aside:]
        counts = merged(short[lengths[short] > 1])
        met = np.flatnonzero((counts >= max(needed - aside, 1)) & (known.group != known.group[x]))
        if not len(met):
            continue
        if len(met) * len(long) * np.log2(len(postings)) < lengths[long].sum():
            probes = long[:, None] * n + met
            at = np.minimum(np.searchsorted(postings, probes), len(postings) - 1)
            shared = counts[met] + (postings[at] == probes).sum(axis=0)
        else:  # so many were met that reading the long lists takes fewer steps
            shared = (counts + merged(long))[met]
        for y in met[100 * shared >= percent * (sizes[x] + sizes[met] - shared)]:
            if known.group[y] != known.group[x]:
                links.append((x, int(y)))
                known.join(x, int(y))
    return links


def describe_sets(documents: DataFrame, shingle_words: int, percent: int) -> DataFrame:
    """(doc_id, n_shingles, node, signatures); a task leaves out the signatures of sets that it has seen."""
    context = documents.sparkSession.sparkContext
    common = context.broadcast(common_shingles(documents, shingle_words) if percent < SEGMENT_PERCENT else None)

    def describe(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen: set[int] = set()
        for batch in batches:
            out = []
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                shingles = shingle_set(text, shingle_words)
                node = set_hash(shingles) if len(shingles) else None
                new = node is not None and node not in seen
                seen.add(node)
                out.append((doc_id, len(shingles), node, signatures(shingles, percent, common.value).view(np.int64) if new else None))
            doc_ids, sizes, nodes, found = zip(*out) if out else ((), (), (), ())
            yield pd.DataFrame({"doc_id": list(doc_ids), "n_shingles": sizes, "node": pd.array(nodes, dtype="Int64"),
                                "signatures": found})

    return documents.select("doc_id", "text").mapInPandas(
        describe, f"doc_id {documents.schema['doc_id'].dataType.simpleString()}, n_shingles long, node long, signatures array<long>")


def first_and_rest(signature: np.ndarray, node: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sort by signature and node; also tell where the first node of each row's signature stands."""
    order = np.lexsort((node, signature))
    signature, node = signature[order], node[order]
    new = np.concatenate(([True], signature[1:] != signature[:-1])) if len(signature) else np.zeros(0, bool)
    return signature, node, np.maximum.accumulate(np.where(new, np.arange(len(new)), 0)) if len(new) else np.zeros(0, int)


def combine_signatures(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Send one node for each signature of a batch; the others are tied to it by a signature of their own."""
    for batch in batches:
        sizes = batch["signatures"].map(len).to_numpy()
        if not sizes.sum():
            continue
        signature, node, first = first_and_rest(np.concatenate(batch["signatures"].to_numpy()),
                                                np.repeat(batch["node"].to_numpy(), sizes))
        leads = first == np.arange(len(first))
        ties = np.unique(np.stack([node[first], node])[:, node != node[first]], axis=1)
        own = mixed(ties[0].astype(np.uint64) * _A + ties[1].astype(np.uint64)).view(np.int64)
        yield pd.DataFrame({"signature": np.concatenate([signature[leads], own, own]),
                            "node": np.concatenate([node[leads], ties[0], ties[1]])})


def tie_to_first(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Links between the first node of each signature and its others; all rows of a signature are in one task."""
    rows = [(b["signature"].to_numpy(), b["node"].to_numpy()) for b in batches]
    if rows:
        _, node, first = first_and_rest(*(np.concatenate(x) for x in zip(*rows)))
        ties = np.unique(np.stack([node[first], node])[:, node != node[first]], axis=1)
        yield pd.DataFrame({"a": ties[0], "b": ties[1]})


def search_blocks(members: DataFrame, shingle_words: int, percent: int) -> DataFrame:
    """Links (a, b) between similar sets of each block of ``members`` (block, parts, part, node, text)."""
    other = F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
    tasks = (members.withColumn("other", other).where("parts = 1 or part != other")
             .select("block", F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high"), "node", "text"))

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        def links(rows: list[tuple[int, np.ndarray]]) -> pd.DataFrame:
            nodes, sets = zip(*rows)
            found = similar_sets(sets, percent)
            return pd.DataFrame([(nodes[a], nodes[b]) for a, b in found], columns=["a", "b"], dtype="int64")

        key, rows = None, []
        for batch in batches:
            for block, low, high, node, text in batch.itertuples(index=False, name=None):
                if key != (block, low, high):
                    if len(rows) > 1:
                        yield links(rows)
                    key, rows = (block, low, high), []
                shingles = shingle_set(text, shingle_words)
                if set_hash(shingles) == node:  # else another text has the same doc_id
                    rows.append((node, shingles))
        if len(rows) > 1:
            yield links(rows)

    keys = ("block", "low", "high")
    return tasks.repartition(*keys).sortWithinPartitions(*keys).mapInPandas(search, "a long, b long")


def near_duplicates(documents: DataFrame, shingle_words: int = SHINGLE_WORDS, percent: int = MIN_PERCENT,
                    texts: DataFrame | None = None) -> DataFrame:
    """One row per row of ``documents`` (doc_id, text): doc_id, n_shingles and component_id.

    component_id is the least doc_id reachable over links of at least ``percent`` similarity.  Where many rows
    have the same doc_id and text, ``texts`` (doc_id, text) has them once, so that they don't gather in one task.
    """
    spark = documents.sparkSession
    saved = new_work_dir(spark, "shingle-sets")
    describe_sets(documents, shingle_words, percent).write.parquet(saved)
    sets = spark.read.parquet(saved)

    candidates = (sets.where("signatures is not null").select("node", "signatures").mapInPandas(combine_signatures, "signature long, node long")
                  .repartition("signature").mapInPandas(tie_to_first, "a long, b long"))
    blocks = connected_components(candidates)
    # One document stands for each node; a block has a part for every PART_SHINGLES of its shingles.
    leaders = (sets.where("node is not null").groupBy("node")
               .agg(F.min("doc_id").alias("doc_id"), F.first("n_shingles").alias("n_shingles")).join(blocks, "node"))
    parts = leaders.groupBy("root").agg(F.ceil(F.sum("n_shingles") / PART_SHINGLES).cast("int").alias("parts"))
    members = (leaders.join(parts, "root").select(
        "doc_id", "node", F.col("root").alias("block"), "parts", F.pmod(F.xxhash64("node"), "parts").cast("int").alias("part"))
        .join((documents if texts is None else texts).select("doc_id", "text"), "doc_id"))
    roots = connected_components(search_blocks(members, shingle_words, percent))

    # Documents without shingles are told apart by their own id.
    placed = sets.join(roots, "node", "left").select("doc_id", "n_shingles", F.coalesce("root", "node").alias("root"))
    least = placed.where("root is not null").groupBy("root").agg(F.min("doc_id").alias("component_id"))
    return placed.join(least, "root", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
