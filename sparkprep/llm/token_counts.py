"""Token counts of texts under a byte-level BPE tokenizer, without shuffling words.

Byte-level BPE encodes each piece of text between white space on its own, so a
text's count is the sum over its pieces.  Lengths of pieces come from two
tiers: a broadcast table of the corpus's frequent pieces, then a cache in each
worker that is filled by encoding what the table lacks.

Null and empty texts have 0 tokens.  Texts that hold a special token's string
are encoded whole by the tokenizer, which decides what the string means.
"""

from __future__ import annotations

import heapq
import re
from collections import Counter
from collections.abc import Iterator
from operator import itemgetter

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

#: White space as the tokenizer's split pattern has it, which differs from Python's.
WHITE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
LATIN = r"A-Za-z\xc0-\xd6\xd8-\xf6\xf8-\u024f"
#: A Latin word with the blank before it; else what stands up to the next white space; else white space up to a
#: word's blank.  The tokenizer never joins text across the ends of these pieces.
PIECE = re.compile(rf" ?[{LATIN}]+(?![^{WHITE}\x00-@\[-`{{-\x7f])| ?[^{WHITE}]+|[{WHITE}]+(?![^{WHITE}])|[{WHITE}]+")
WORD = re.compile(rf" ?[{LATIN}]+")

#: The character that stands for each byte in a byte-level vocabulary: itself if it is printable, else the next
#: unused one from U+0100 on.
_PRINTABLE = {*range(33, 127), *range(161, 173), *range(174, 256)}
BYTE_CHARACTERS = {b: 256 + i for i, b in enumerate(b for b in range(256) if b not in _PRINTABLE)}

#: Pieces in the broadcast table; frequent words that each task reports for it.
TABLE_PIECES, TASK_PIECES = 50_000, 5_000
#: Pieces that a worker remembers before it starts over, and the longest piece worth remembering.
CACHE_PIECES, CACHE_LENGTH = 1_000_000, 64


def frequent_pieces(documents: DataFrame, text: str = "text", size: int = TABLE_PIECES) -> list[str]:
    """The words that occur most, from the TASK_PIECES most frequent ones of each task.

    The list only decides which lengths are known beforehand; counts are exact with any list.
    """
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen: Counter[str] = Counter()
        for batch in batches:
            for value in batch["text"]:
                seen.update((value or "").split(" "))
            if len(seen) > 100 * TASK_PIECES:
                seen = Counter(dict(heapq.nlargest(20 * TASK_PIECES, seen.items(), key=itemgetter(1))))
        top = heapq.nlargest(TASK_PIECES, seen.items(), key=itemgetter(1))
        yield pd.DataFrame([(" " + word, n) for word, n in top if WORD.fullmatch(word) and len(word) < CACHE_LENGTH],
                           columns=["piece", "n"])

    counts = documents.select(F.col(text).alias("text")).mapInPandas(count, "piece string, n long")
    rows = counts.groupBy("piece").agg(F.sum("n").alias("n")).orderBy(F.desc("n"), "piece").limit(size).collect()
    return [r["piece"] for r in rows]


class PieceLengths(dict[str, int]):
    """Tokens of each piece seen so far; a missing piece is encoded and remembered."""

    def __init__(self, tokenizer: Tokenizer, frequent: dict[str, int]):
        super().__init__(frequent)
        self.tokenizer = tokenizer

    def __missing__(self, piece: str) -> int:
        if WORD.fullmatch(piece):  # a single word needs no splitting, only merging of its bytes
            n = len(self.tokenizer.model.tokenize(piece.encode().decode("latin-1").translate(BYTE_CHARACTERS)))
        else:
            n = len(self.tokenizer.encode(piece, add_special_tokens=False).ids)
        if len(piece) <= CACHE_LENGTH:
            self[piece] = n
        return n


class TokenCounter:
    """Counts tokens of texts; holds the frequent table and the cache of one worker."""

    def __init__(self, tokenizer_json: str, frequent: dict[str, int]):
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.frequent = frequent
        self.lengths = PieceLengths(self.tokenizer, frequent)

    def count(self, text: str | None) -> int:
        if not text:
            return 0
        if any(s in text for s in self.special):
            return len(self.tokenizer.encode(text, add_special_tokens=False).ids)
        if len(self.lengths) > CACHE_PIECES:
            self.lengths = PieceLengths(self.tokenizer, self.frequent)
        return sum(map(self.lengths.__getitem__, PIECE.findall(text)))


def token_counter(documents: DataFrame, tokenizer_path: str, text: str = "text") -> Column:
    """A column expression that counts the tokens of ``documents``' text column.

    The tokenizer file is read here once and sent along, so executors need no copy of it.
    """
    with open(tokenizer_path, encoding="utf-8") as f:
        tokenizer_json = f.read()
    counter = TokenCounter(tokenizer_json, {})
    lengths = {p: counter.count(p) for p in frequent_pieces(documents, text)}
    # Compact on its way: one string and one byte for each of at most TABLE_PIECES pieces.
    table = documents.sparkSession.sparkContext.broadcast((tokenizer_json, " ".join(w[1:] for w in lengths), bytes(lengths.values())))

    @F.pandas_udf("long")
    def count(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        model, words, known = table.value
        counter = TokenCounter(model, {" " + w: n for w, n in zip(words.split(" "), known)})
        for batch in batches:
            yield pd.Series([counter.count(t) for t in batch], dtype="int64")

    return count(F.col(text))
