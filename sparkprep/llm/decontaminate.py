"""Find and remove benchmark passages in documents with an FM-index per batch of documents.

Texts are read as words: A-Z in lower case, letters, digits and all characters
beyond ASCII.  A benchmark item's windows are its runs of WINDOW words; a
shorter item is one window.  Each batch of documents becomes an FM-index over
the benchmark's vocabulary: a suffix array gives the Burrows-Wheeler transform,
whose ranks a wavelet matrix answers; all windows are searched backwards at
once, and occurrences are located from sampled suffix positions.  Words outside
the vocabulary only separate, and runs of known words shorter than the shortest
window cannot hold one, so neither is indexed.

Null and empty texts have no words and no hits; items without words have no
windows.  Repeated items count once.  A hit by an item without an id counts as
a hit but is not listed.  An empty benchmark hits nothing.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Callable, Iterator
from itertools import repeat

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Words in a window.
WINDOW = 10
#: Every so many text positions have their suffix position stored.
SAMPLE_EVERY = 16
#: Characters of benchmark text that workers hold at a time; a larger benchmark is searched in parts.
PART_SIZE = 200_000_000
#: What is found in a text; spans holds the first word of each run of hit words and the word after it, in turn.
HITS = "n_words long, n_hit long, items array<string>, spans array<int>"

#: Bytes as they count in words: A-Z in lower case, and a blank for what separates words.
_WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b > 127 else 32
                    for b in range(256))
_WORD = re.compile(rb"[^ ]+")


def words_of(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8", "surrogatepass").translate(_WORD_BYTES).split()


class WaveletMatrix:
    """Counts of each symbol before any position of a sequence of small integers."""

    def __init__(self, symbols: np.ndarray, n_symbols: int):
        self.levels: list[tuple[int, int, np.ndarray]] = []
        for bit in range(max(int(n_symbols - 1).bit_length(), 1) - 1, -1, -1):
            ones = (symbols >> bit & 1).astype(bool)
            before = np.concatenate(([0], np.cumsum(ones, dtype=np.int32)))
            zeros = len(symbols) - int(before[-1])
            self.levels.append((bit, zeros, before))
            symbols = np.concatenate((symbols[~ones], symbols[ones]))
        self.first = self._descend(np.arange(n_symbols), np.zeros(n_symbols, np.int64))

    def _descend(self, symbol: np.ndarray, position: np.ndarray) -> np.ndarray:
        for bit, zeros, before in self.levels:
            ones = before[position]
            position = np.where(symbol >> bit & 1, zeros + ones, position - ones)
        return position

    def rank(self, symbol: np.ndarray, position: np.ndarray) -> np.ndarray:
        return self._descend(symbol, position) - self.first[symbol]


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Suffixes of ``text`` in order, by doubling the sorted length; each 0 differs from all others."""
    n = len(text)
    separators = text == 0
    rank = np.where(separators, np.cumsum(separators) - 1, text.astype(np.int64) + n)
    length = 1
    while True:
        order = np.argsort(rank, kind="stable")
        ordered = rank[order]
        new = np.concatenate(([0], np.cumsum(ordered[1:] != ordered[:-1])))
        if new[-1] == n - 1:
            return order
        rank = np.empty(n, np.int64)
        rank[order] = new
        follow = np.zeros(n, np.int64)
        follow[:n - length] = rank[length:] + 1
        rank = rank * (n + 1) + follow
        length *= 2


class FMIndex:
    """Full-text index of integers in which 0 separates texts; ``text`` ends with a 0."""

    def __init__(self, text: np.ndarray, n_symbols: int):
        order = suffix_array(text)
        self.last = text[order - 1]
        self.ranks = WaveletMatrix(self.last, n_symbols)
        self.smaller = np.concatenate(([0], np.cumsum(np.bincount(text, minlength=n_symbols))))
        # The start of each run is sampled, so that no walk has to cross a separator.
        self.sampled = (order % SAMPLE_EVERY == 0) | (self.last == 0)
        self.positions = np.where(self.sampled, order, -1).astype(np.int32)

    def search(self, patterns: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rows [low, high) of the suffixes that begin with each pattern (rows of ``patterns``, padded at the end)."""
        low, high = np.zeros(len(patterns), np.int64), np.full(len(patterns), len(self.last))
        for column in range(patterns.shape[1] - 1, -1, -1):
            live = np.flatnonzero((lengths > column) & (low < high))
            symbol = patterns[live, column]
            low[live] = self.smaller[symbol] + self.ranks.rank(symbol, low[live])
            high[live] = self.smaller[symbol] + self.ranks.rank(symbol, high[live])
        return low, high

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Text positions of suffixes, by walking back to a sampled one."""
        found, rows, steps = np.empty(len(rows), np.int64), rows.copy(), 0
        live = np.arange(len(rows))
        while len(live):
            here = rows[live]
            done = self.sampled[here]
            found[live[done]] = self.positions[here[done]] + steps
            live, here = live[~done], here[~done]
            symbol = self.last[here]
            rows[live] = self.smaller[symbol] + self.ranks.rank(symbol, here)
            steps += 1
        return found


class Windows:
    """The benchmark as patterns over its own vocabulary."""

    def __init__(self, items: list[tuple[str | None, str | None]], window: int = WINDOW):
        self.vocabulary: dict[bytes, int] = {}
        owners: dict[tuple[int, ...], set[str | None]] = defaultdict(set)
        for item, text in items:
            ids = [self.vocabulary.setdefault(w, len(self.vocabulary) + 1) for w in words_of(text)]
            for i in range(max(len(ids) - window + 1, min(len(ids), 1))):
                owners[tuple(ids[i:i + window])].add(item)
        self.owners = [sorted(x for x in o if x is not None) for o in owners.values()]
        self.lengths = np.array([len(w) for w in owners], np.int64)
        self.patterns = np.zeros((len(owners), window), np.int64)
        for i, w in enumerate(owners):
            self.patterns[i, :len(w)] = w

    def find(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Positions and window numbers of all occurrences in ``ids``, in which 0 is any unknown word."""
        known = np.concatenate(([False], ids > 0, [False]))
        edges = np.flatnonzero(known[1:] != known[:-1])
        starts, ends = edges[::2], edges[1::2]
        long_enough = ends - starts >= self.lengths.min(initial=WINDOW)
        starts, sizes = starts[long_enough], (ends - starts)[long_enough] + 1
        if not len(starts) or not len(self.lengths):
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        # Each run with the separator after it; origin leads from the shortened text to ids.
        origin = np.arange(sizes.sum()) + np.repeat(starts - np.concatenate(([0], np.cumsum(sizes)[:-1])), sizes)
        text = np.append(ids, 0)[origin]
        index = FMIndex(text, len(self.vocabulary) + 1)
        low, high = index.search(self.patterns, self.lengths)
        counts = np.maximum(high - low, 0)
        rows = np.arange(counts.sum()) + np.repeat(low - np.concatenate(([0], np.cumsum(counts)[:-1])), counts)
        return origin[index.locate(rows)], np.repeat(np.arange(len(counts)), counts)


def cut_words(text: str, hit: np.ndarray) -> str:
    """``text`` without its runs of hit words; a line break takes the place of each run."""
    data = text.encode("utf-8", "surrogatepass")
    places = [m.span() for m in _WORD.finditer(data.translate(_WORD_BYTES))]
    edges = np.flatnonzero(np.diff(np.concatenate(([0], hit.astype(np.int8), [0]))))
    kept, at = [], 0
    for first, after in zip(edges[::2], edges[1::2]):
        kept.append(data[at:places[first][0]])
        at = places[after - 1][1]
    return b"\n".join([*kept, data[at:]]).decode("utf-8", "surrogatepass")


def runs_by_text(hit: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> list[np.ndarray]:
    """Where runs of hit words begin and end in each text, counted from the text's first word."""
    edges = np.flatnonzero(np.diff(np.concatenate(([0], hit.astype(np.int8), [0]))))
    text = np.searchsorted(ends, edges[::2], "right")
    bounds = 2 * np.cumsum(np.bincount(text, minlength=len(ends)))
    return np.split((edges - np.repeat(starts[text], 2)).astype(np.int32), bounds)[:len(ends)]


def search_texts(windows: Windows, texts: pd.Series, spans: pd.Series, found_before: pd.Series, clean: bool) -> pd.DataFrame:
    """The hits of each text and, if ``clean``, the text without hit words.

    ``spans`` and ``found_before`` are the runs and items that other parts of the benchmark gave, or null.
    """
    get = windows.vocabulary.get
    parts, sizes = [], []
    for text in texts:
        words = words_of(text)
        sizes.append(len(words))
        parts.append(np.fromiter(map(get, words, repeat(0)), np.int32, len(words)))
        parts.append(np.zeros(1, np.int32))
    ids = np.concatenate(parts) if parts else np.zeros(0, np.int32)
    ends = np.cumsum(np.array(sizes, np.int64) + 1)
    starts = ends - np.array(sizes, np.int64) - 1
    positions, found = windows.find(ids)
    cover = np.zeros(len(ids) + 1, np.int64)
    np.add.at(cover, positions, 1)
    np.add.at(cover, positions + windows.lengths[found], -1)
    items: dict[int, set[str]] = defaultdict(set)
    for document, (runs, known) in enumerate(zip(spans, found_before)):
        if runs is not None and len(runs):
            cover[starts[document] + runs[::2]] += 1
            cover[starts[document] + runs[1::2]] -= 1
            items[document].update(known)
    hit = np.cumsum(cover[:-1]) > 0
    total = np.concatenate(([0], np.cumsum(hit)))
    for document, window in np.unique(np.stack([np.searchsorted(ends, positions, "right"), found]), axis=1).T.tolist():
        items[document].update(windows.owners[window])
    out = pd.DataFrame({"n_words": sizes, "n_hit": total[ends - 1] - total[starts] if sizes else [],
                        "items": [sorted(items.get(i, ())) for i in range(len(sizes))],
                        "spans": runs_by_text(hit, starts, ends)})
    if clean:
        out["clean_text"] = [cut_words(text, hit[a:a + n]) if h else text
                             for text, a, n, h in zip(texts, starts, sizes, out["n_hit"])]
    return out


def with_benchmark_hits(documents: DataFrame, benchmark: DataFrame, clean: bool = False, window: int = WINDOW,
                        name: str = "hits", part_size: int = PART_SIZE) -> DataFrame:
    """Add a struct column ``name``: n_words, n_hit (words inside windows of ``benchmark``), items (sorted ids), spans
    and, if ``clean``, clean_text.

    ``benchmark`` (item_id, text) is sent to all workers.  If it has over ``part_size`` characters, it is sent in parts,
    one after the other; what a part hits is kept in a checkpoint and joined with what the next one hits.
    """
    items = benchmark.select(F.col("item_id").cast("string"), "text").distinct()
    size = items.agg(F.sum(F.length("text"))).first()[0] or 0
    # Parts of half the size on average, since items are spread by hash.
    parts = 1 if size <= part_size else -(-2 * size // part_size)
    spans, found = F.lit(None).cast("array<int>"), F.lit(None).cast("array<string>")
    for part in range(parts):
        chosen = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(parts)) == part)
        last = part == parts - 1
        search = _search(documents.sparkSession.sparkContext.broadcast([tuple(r) for r in chosen.collect()]), clean and last, window)
        documents = documents.withColumn(name, search("text", spans, found))
        if not last:
            documents = documents.checkpoint()
            spans, found = documents[name]["spans"], documents[name]["items"]
    return documents


def _search(items: Broadcast, clean: bool, window: int) -> Callable[..., Column]:
    @F.pandas_udf(HITS + ", clean_text string" * clean)
    def search(batches: Iterator[tuple[pd.Series, pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        windows = Windows(items.value, window)
        for texts, spans, found in batches:
            yield search_texts(windows, texts, spans, found, clean)

    return search
