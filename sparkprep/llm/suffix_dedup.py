"""Find and remove long byte strings that occur more than once in a corpus.

A window is LENGTH bytes of a text.  Every byte that lies in a window which also
starts anywhere else, in the same text or another, is repeated.

1. Each window has an anchor: the place in its middle whose bytes hash lowest.
   Equal windows have equal anchors, so only windows whose anchor's surroundings
   occur twice can be repeated.  Counting anchors leaves most of the corpus out.
2. The remaining windows go to shards by anchor.  A shard takes them in batches.
   Each batch gets a suffix array, is scanned against the arrays of earlier
   batches, and becomes an array of its own; arrays of equal size are merged, so
   their number stays logarithmic.  Suffixes are ordered by a 64-bit fingerprint
   of their first LENGTH bytes, which puts equal windows side by side.
3. Repeated windows become spans of their texts.

What repeats within a batch of documents is settled there, and one copy stands
for it from then on, so a passage that a large part of the corpus shares doesn't
gather in one task.  Null and empty texts and texts shorter than LENGTH have no
repeated bytes.  Rows are told apart by a hash of their id and text, so those
with equal ids or none are texts like any others, and a row given twice repeats
itself.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkprep.llm.jaccard_join import mixed

#: Bytes of a repeated string.
LENGTH = 200
#: Bytes around an anchor that are compared, before and from its place on.
BEFORE, AFTER = 16, 24
#: Bytes of a text looked at together.
PIECE = 1 << 20
#: Bytes of windows that make up a batch of a shard.
BATCH = 1 << 22

_BYTE_VALUES = mixed(np.arange(1, 257, dtype=np.uint64))
_BASE = np.uint64(0x5851F42D4C957F2D)
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))


def powers(base: np.uint64, n: int) -> np.ndarray:
    return np.cumprod(np.concatenate((np.ones(1, np.uint64), np.full(n, base))), dtype=np.uint64)


def words_at(data: np.ndarray, places: np.ndarray | slice) -> np.ndarray:
    """The eight bytes from each place on, as one number."""
    every = np.ndarray((len(data) - 7,), "<u8", data, strides=(1,))
    return every[places].astype(np.uint64)


def anchored_runs(text: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of windows with the same anchor: hash of the anchor's surroundings, first start, end of the starts."""
    places = LENGTH - BEFORE - AFTER + 1  # of an anchor in a window
    found = []
    for offset in range(0, len(text) - LENGTH + 1, PIECE):
        data = np.frombuffer(text, np.uint8)[offset:offset + PIECE + LENGTH - 1]
        n = len(data) - LENGTH + 1
        low = np.uint64((1 << 21) - 1)
        # Hash above, place below: the least value is the leftmost of the least hashes.
        least = mixed(words_at(data, slice(BEFORE, BEFORE + n + places - 1))) & ~low
        least |= np.arange(len(least), dtype=np.uint64)
        width = 1
        while width * 2 <= places:
            least = np.minimum(least[:-width], least[width:])
            width *= 2
        anchor = (np.minimum(least[:n], least[places - width:places - width + n]) & low).astype(np.int64)
        starts = np.concatenate(([0], np.flatnonzero(anchor[1:] != anchor[:-1]) + 1))
        around = np.zeros(len(starts), np.uint64)
        for k in range(0, BEFORE + AFTER, 8):
            around = mixed(around * _BASE + words_at(data, anchor[starts] + k))
        found.append((around, starts + offset, np.append(starts[1:], n) + offset))
    if not found:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    return tuple(np.concatenate(x) for x in zip(*found))


def encode(text: str | None) -> bytes:
    return (text or "").encode("utf-8", "surrogatepass")


def with_counts(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each key, whether it occurs more than once, and whether it stands there for the first time."""
    _, first, group, counts = np.unique(keys, return_index=True, return_inverse=True, return_counts=True)
    leads = np.zeros(len(keys), bool)
    leads[first] = True
    return counts[group] > 1, leads


def joined(runs: pd.DataFrame) -> pd.DataFrame:
    """Runs of which one begins where that before it ends, in the same document, as one; the other columns are the first's."""
    ids, first, last = (runs[c].to_numpy() for c in ("doc_id", "first", "last"))
    if not len(runs):
        return runs
    starts = np.flatnonzero(np.concatenate(([True], (ids[1:] != ids[:-1]) | (first[1:] != last[:-1]))))
    return runs.iloc[starts].assign(last=last[np.append(starts[1:], len(runs)) - 1])


def list_anchors(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Rows (anchor, place, first, last, repeated): runs to look up, and settled ones under keys of their own."""
    for batch in batches:
        runs = [anchored_runs(encode(text)) for text in batch["text"]]
        if runs:
            ids = np.repeat(batch["doc_id"].to_numpy(), [len(r[0]) for r in runs])
            anchor, first, last = (np.concatenate(x) for x in zip(*runs))
            repeated, leads = with_counts(anchor)
            settled = pd.DataFrame({"anchor": anchor.view(np.int64), "doc_id": ids, "first": first, "last": last,
                                    "repeated": repeated})
            told = settled[repeated & leads].assign(last=-1)  # tells other batches of the anchor
            scattered = mixed(anchor + np.arange(len(anchor), dtype=np.uint64) * _BASE).view(np.int64)
            settled["anchor"] = np.where(repeated, scattered, settled["anchor"])
            yield pd.concat([settled[~repeated], joined(settled[repeated]), told])


def repeated_anchors(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Runs whose anchor occurs elsewhere; all rows of an anchor are in one task."""
    rows = [b for b in batches if len(b)]
    if rows:
        table = pd.concat(rows)
        again, _ = with_counts(table["anchor"].to_numpy())
        yield table[(again | table["repeated"]) & (table["last"] >= 0)][["doc_id", "first", "last"]]


def spans_of(starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sorted numbers as runs [first, last)."""
    breaks = np.flatnonzero(np.diff(starts) != 1) + 1
    return starts[np.concatenate(([0], breaks))], starts[np.concatenate((breaks - 1, [len(starts) - 1]))] + 1


def cut_windows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The bytes of runs that may be repeated, under their anchor; what repeats in the batch is marked so."""
    for batch in batches:
        out = []
        for doc_id, text, runs in zip(batch["doc_id"], batch["text"], batch["runs"]):
            if runs is None:
                continue
            data = encode(text)
            around, first, last = anchored_runs(data)
            # Runs may have been joined: one is wanted if more of them begin up to its start than end there.
            begun, ended = (np.searchsorted(np.sort([r[c] for r in runs]), first, "right") for c in ("first", "last"))
            wanted = begun > ended
            out += [(a, doc_id, f, data[f:e + LENGTH - 1]) for a, f, e in zip(
                around[wanted].view(np.int64).tolist(), first[wanted].tolist(), last[wanted].tolist())]
        if out:
            table = pd.DataFrame(out, columns=["anchor", "doc_id", "first", "windows"])
            table["repeated"] = table.duplicated("windows", keep=False)
            table["last"] = table["first"] + table["windows"].map(len) - LENGTH + 1
            # Further copies need no search, so their bytes stay here and they go where there is room.
            again = table.duplicated("windows")
            copies = joined(table[again])
            yield pd.concat([table[~again], copies.assign(
                anchor=pd.util.hash_array(copies["doc_id"].to_numpy()).view(np.int64), windows=b"")])


class SuffixArrays:
    """Arrays of windows in order of their fingerprints; a new batch is scanned against them and merged in."""

    def __init__(self) -> None:
        self.levels: list[tuple[np.ndarray, np.ndarray]] = []

    def add(self, fingerprints: np.ndarray, places: np.ndarray) -> np.ndarray:
        """Places of windows found to be repeated, of this batch and of earlier ones."""
        order = np.argsort(fingerprints, kind="stable")
        fingerprints, places = fingerprints[order], places[order]
        same = np.concatenate(([False], fingerprints[1:] == fingerprints[:-1]))
        repeated = same | np.append(same[1:], False)
        found, fresh = [], ~same
        for level, level_places in self.levels:
            at = np.minimum(np.searchsorted(level, fingerprints), len(level) - 1)
            met = level[at] == fingerprints
            found.append(level_places[at[met & fresh]])
            repeated |= met
            fresh &= ~met
        found.append(places[repeated])
        if fresh.any():
            self.levels.append((fingerprints[fresh], places[fresh]))
        while len(self.levels) > 1 and len(self.levels[-2][0]) <= 2 * len(self.levels[-1][0]):
            keys, values = (np.concatenate(x) for x in zip(self.levels.pop(), self.levels.pop()))
            order = np.argsort(keys, kind="stable")
            self.levels.append((keys[order], values[order]))
        return np.unique(np.concatenate(found))


def window_fingerprints(pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Fingerprint, piece and start of each window of each piece."""
    data = np.frombuffer(b"".join(pieces), np.uint8)
    sizes = np.array([len(p) for p in pieces])
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(_BYTE_VALUES[data] * powers(_BASE, len(data))[:-1], dtype=np.uint64)))
    counts = sizes - LENGTH + 1
    piece = np.repeat(np.arange(len(pieces)), counts)
    start = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
    at = start + (np.cumsum(sizes) - sizes)[piece]
    return mixed((sums[at + LENGTH] - sums[at]) * powers(_INVERSE, len(data))[at]), piece, start


def search_shard(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Spans (doc_id, first, last) of starts of repeated windows; all windows of an anchor are in one task."""
    arrays = SuffixArrays()
    ids, firsts = [], []

    def scan(rows: pd.DataFrame) -> pd.DataFrame:
        base = len(ids)
        ids.extend(rows["doc_id"])
        firsts.extend(rows["first"])
        fingerprints, piece, start = window_fingerprints(rows["windows"].tolist())
        places = (piece + base << 32) + start
        found = arrays.add(fingerprints, places)
        first, last = spans_of(found) if len(found) else (found, found)
        row = (first >> 32).tolist()
        begin = np.array([firsts[r] for r in row], np.int64)
        return pd.DataFrame({"doc_id": [ids[r] for r in row], "first": begin + (first & 0xFFFFFFFF),
                             "last": begin + (last - 1 & 0xFFFFFFFF) + 1})

    for batch in batches:
        known = batch[batch["repeated"]]
        if len(known):
            yield known[["doc_id", "first", "last"]]
        rows = batch[batch["windows"].map(len) > 0]
        part = (rows["windows"].map(len).cumsum() // BATCH).to_numpy()
        for k in np.unique(part):
            yield scan(rows[part == k])


def repeated_spans(documents: DataFrame) -> DataFrame:
    """(doc_id, spans) of ``documents`` (doc_id, text) with repeated windows; spans are runs [first, last) of their starts.

    Different texts must have different ids; see :func:`with_spans` for rows of any kind.
    """
    texts = documents.select("doc_id", "text")
    id_type = documents.schema["doc_id"].dataType.simpleString()
    span = F.collect_set(F.struct("first", "last"))
    runs = (texts.where("doc_id is not null").mapInPandas(
                list_anchors, f"anchor long, doc_id {id_type}, first long, last long, repeated boolean")
            .repartition("anchor").mapInPandas(repeated_anchors, f"doc_id {id_type}, first long, last long")
            .groupBy("doc_id").agg(span.alias("runs")))
    # In order of doc_id, so that a repeated task finds the same copies in the same batches.
    windows = texts.join(runs, "doc_id", "left").sortWithinPartitions("doc_id").mapInPandas(
        cut_windows, f"anchor long, doc_id {id_type}, first long, windows binary, repeated boolean, last long")
    return (windows.repartition("anchor").mapInPandas(search_shard, f"doc_id {id_type}, first long, last long")
            .groupBy("doc_id").agg(span.alias("spans")))


def row_key(text: str = "text") -> Column:
    """What tells rows apart: equal for rows with the same id and text."""
    return F.xxhash64(F.col("doc_id").cast("string"), text)


def with_spans(documents: DataFrame, text: str = "text", spans: DataFrame | None = None) -> DataFrame:
    """``documents`` with ``_spans``, the spans of repeated windows in each row's text, or null.

    ``spans`` by row key are searched for here unless they are given (see ``repeat_index``).
    """
    keyed = documents.withColumn("_row", row_key(text))
    if spans is None:
        spans = repeated_spans(keyed.select(F.col("_row").alias("doc_id"), F.col(text).alias("text")))
    return keyed.join(spans.select(F.col("doc_id").alias("_row"), F.col("spans").alias("_spans")), "_row", "left").drop("_row")


def removed_runs(spans: list[dict[str, int]] | None) -> list[tuple[int, int]]:
    """Maximal runs of bytes [start, end) that repeated windows cover."""
    runs: list[list[int]] = []
    for first, last in sorted((s["first"], s["last"]) for s in (spans if spans is not None else ())):
        end = last + LENGTH - 1
        if runs and first <= runs[-1][1]:
            runs[-1][1] = max(runs[-1][1], end)
        else:
            runs.append([first, end])
    return [(a, b) for a, b in runs]


def keep_unrepeated(data: bytes, runs: list[tuple[int, int]]) -> bytes:
    edges = [0, *(x for run in runs for x in run), len(data)]
    return b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2]))


def whole_characters(data: bytes, runs: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """``runs`` without the parts of characters at their ends."""
    out = []
    for a, b in runs:
        while a < b and data[a] & 0xC0 == 0x80:
            a += 1
        while a < b < len(data) and data[b] & 0xC0 == 0x80:
            b -= 1
        out.append((a, b))
    return out


def remove_repeats(documents: DataFrame, text: str = "text", spans: DataFrame | None = None) -> DataFrame:
    """``documents`` whose texts have lost every character that lies wholly in repeated bytes."""
    @F.pandas_udf("string")
    def unrepeated(texts: pd.Series, spans: pd.Series) -> pd.Series:
        out = []
        for value, found in zip(texts, spans):
            if found is not None and value:
                data = encode(value)
                value = keep_unrepeated(data, whole_characters(data, removed_runs(found))).decode("utf-8", "surrogatepass")
            out.append(value)
        return pd.Series(out, dtype=object)

    found = with_spans(documents, text, spans)
    return found.withColumn(text, unrepeated(text, "_spans")).select(*documents.columns)
