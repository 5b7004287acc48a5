"""Alignment of two tokenizers: which tokens of one cover the same bytes as which of the other.

Both tokenizers cut the same bytes, so their tokens form two rows of spans.  Two tokens are linked where their spans
overlap, and a text falls into groups at the offsets where tokens of both end.  Links and cuts are found in lockstep:
one vector holds a pair of pointers for each text of a batch, every step emits the links they point at and moves each
pointer whose token ends first, and finished texts leave the vector.  A long text is cut into strips with a pair of
pointers each, so that it takes no more steps than short ones.

The counts of linked id pairs over the whole corpus then tell, for each text, how many of its links are the usual ones.

Texts that are null or empty, or that a tokenizer doesn't give back byte for byte, have no tokens and no links.
Special tokens' strings inside texts are text like any other.  Repeated rows and ids are rows of their own.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import sentencepiece
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkprep.functions.columns import col
from sparkprep.llm.token_counts import BYTE_CHARACTERS
from sparkprep.llm.token_ids import TokenEncoder
from sparkprep.session import new_work_dir, shared_dir, write_once

#: Tokens of the first tokenizer in a strip, and in the batch of texts that is aligned at once.
STRIP_TOKENS, BATCH_TOKENS = 64, 100_000
#: Id pairs whose counts are broadcast, at 17 bytes each; those of rarer pairs are joined.
TABLE_PAIRS = 1_000_000


class Vocabulary(NamedTuple):
    """Bytes of each token id, and how the ids are stored."""

    tokens: list[bytes]
    lengths: np.ndarray
    kind: np.dtype

    @classmethod
    def of(cls, tokens: list[bytes]) -> Vocabulary:
        return cls(tokens, np.array([len(t) for t in tokens]), np.min_scalar_type(max(len(tokens) - 1, 0)))

    def spell(self, ids: np.ndarray) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids.tolist()))


class Tokenizers:
    """The two tokenizers; the first encodes a text after a blank, which the second adds by itself."""

    def __init__(self, byte_bpe_json: str, piece_model: bytes):
        self.first = TokenEncoder(byte_bpe_json, plain=True)
        self.second = sentencepiece.SentencePieceProcessor(model_proto=piece_model)

    def vocabularies(self) -> tuple[Vocabulary, Vocabulary]:
        byte_of = {chr(BYTE_CHARACTERS.get(b, b)): b for b in range(256)}
        ids = self.first.tokenizer.get_vocab()
        first = [b""] * (max(ids.values(), default=-1) + 1)
        for token, i in ids.items():
            first[i] = bytes(byte_of[c] for c in token) if set(token) <= byte_of.keys() else token.encode()
        second = []
        for i in range(len(self.second)):
            piece = self.second.id_to_piece(i)
            second.append(bytes([int(piece[3:5], 16)]) if self.second.is_byte(i) else piece.replace("▁", " ").encode())
        return Vocabulary.of(first), Vocabulary.of(second)


class Alignment(NamedTuple):
    """Links (token numbers of both sides), and the tokens that end a group, of texts laid end to end."""

    a: np.ndarray
    b: np.ndarray
    a_cuts: np.ndarray
    b_cuts: np.ndarray


def align(a_lengths: np.ndarray, b_lengths: np.ndarray, a_sizes: np.ndarray) -> Alignment:
    """Align texts laid end to end, given the bytes of all tokens and the tokens of each text on the first side."""
    a_end, b_end = np.cumsum(a_lengths), np.cumsum(b_lengths)
    text_end = np.cumsum(a_sizes)
    strips = -(-a_sizes // STRIP_TOKENS)
    number = np.arange(strips.sum()) - np.repeat(np.cumsum(strips) - strips, strips)
    i = np.repeat(text_end - a_sizes, strips) + number * STRIP_TOKENS
    stop = np.minimum(i + STRIP_TOKENS, np.repeat(text_end, strips))
    j = np.searchsorted(b_end, a_end[i] - a_lengths[i], "right")
    links, cuts = [(i[:0], j[:0])], [(i[:0], j[:0])]
    while i.size:
        links.append((i, j))
        a_next, b_next = a_end[i], b_end[j]
        cut = a_next == b_next
        cuts.append((i[cut], j[cut]))
        i, j = i + (a_next <= b_next), j + (b_next <= a_next)
        going = i < stop
        if not going.all():
            i, j, stop = i[going], j[going], stop[going]
    a, b = map(np.concatenate, zip(*links))
    return Alignment(a, b, *map(np.concatenate, zip(*cuts)))


def group_texts(a: np.ndarray, b: np.ndarray, a_sizes: np.ndarray, aligned: Alignment) -> list[str]:
    """Each text's groups as ``a1,a2|b1;a3|b2,b3``: ids of the first, then of the second tokenizer."""
    a_last, b_last = np.sort(aligned.a_cuts), np.sort(aligned.b_cuts)
    a_ends, b_ends = np.zeros(a.size, bool), np.zeros(b.size, bool)
    a_ends[a_last], b_ends[b_last] = True, True
    # A group's tokens of the first side follow all groups before it; those of the second also follow the first side.
    a_group, b_group = np.cumsum(a_ends) - a_ends, np.cumsum(b_ends) - b_ends
    a_place = np.arange(a.size) + np.concatenate(([0], b_last + 1))[a_group]
    b_place = np.arange(b.size) + (a_last + 1)[b_group]
    order = np.empty(a.size + b.size, np.int64)
    order[a_place], order[b_place] = 3 * a.astype(np.int64) + a_ends, 3 * b.astype(np.int64) + 2 * b_ends
    codes, where = np.unique(order, return_inverse=True)
    words = np.array([f"{c // 3}{',|;'[c % 3]}" for c in codes.tolist()], object)[where]
    ends = np.concatenate(([0], b_last + 1 + a_last + 1))[np.searchsorted(a_last, np.cumsum(a_sizes) - 1, "right")]
    return ["".join(words[s:e])[:-1] for s, e in zip([0, *ends[:-1]], ends)]


def tokenize(documents: DataFrame, byte_bpe_path: str, piece_path: str, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Ids of both tokenizers for each row, saved in the shared folder: row, doc_id, a_ids and b_ids."""
    with open(byte_bpe_path, encoding="utf-8") as f, open(piece_path, "rb") as g:
        files = documents.sparkSession.sparkContext.broadcast((f.read(), g.read()))

    @F.pandas_udf("a_ids binary, b_ids binary")
    def ids(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        both = Tokenizers(*files.value)
        a_words, b_words = both.vocabularies()
        for texts in batches:
            out = []
            for value in texts:
                a = np.frombuffer(both.first.encode(f" {value}") if value else b"", "<u4")
                b = np.array(both.second.encode(value) if value else [], "<u4")
                told = f" {value}".encode() if value else b""
                if a_words.spell(a) != told or b_words.spell(b) != told:
                    a, b = a[:0], b[:0]
                out.append((a.astype(a_words.kind).tobytes(), b.astype(b_words.kind).tobytes()))
            yield pd.DataFrame(out, columns=["a_ids", "b_ids"])

    found = documents.select(F.monotonically_increasing_id().alias("row"), col(doc_id).alias("doc_id"), ids(col(text)).alias("ids"))
    return write_once(found.select("row", "doc_id", "ids.*"), new_work_dir(documents.sparkSession, "token-ids"))


class Part(NamedTuple):
    """Some rows' ids laid end to end, with the tokens of each row and the alignment."""

    rows: pd.DataFrame
    a: np.ndarray
    b: np.ndarray
    a_sizes: np.ndarray
    b_sizes: np.ndarray
    aligned: Alignment


def aligned_parts(batches: Iterator[pd.DataFrame], words: tuple[Vocabulary, Vocabulary]) -> Iterator[Part]:
    """Align the rows of tokenized batches, BATCH_TOKENS or one row at a time."""
    a_words, b_words = words
    for batch in batches:
        a_sizes, b_sizes = (batch[c].str.len().to_numpy(int) // w.kind.itemsize for c, w in zip(("a_ids", "b_ids"), words))
        part = np.cumsum(a_sizes) // BATCH_TOKENS
        for rows in np.split(np.arange(len(batch)), np.flatnonzero(np.diff(part)) + 1):
            if rows.size:
                held = batch.iloc[rows]
                a, b = (np.frombuffer(b"".join(held[c]), w.kind) for c, w in zip(("a_ids", "b_ids"), words))
                aligned = align(a_words.lengths[a], b_words.lengths[b], a_sizes[rows])
                yield Part(held, a, b, a_sizes[rows], b_sizes[rows], aligned)


def link_counts(tokenized: DataFrame, words: tuple[Vocabulary, Vocabulary]) -> DataFrame:
    """How many links of the corpus hold each id pair: a_id, b_id, n."""
    size = len(words[1].tokens)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for p in aligned_parts(batches, words):
            pairs, n = np.unique(p.a[p.aligned.a].astype(np.int64) * size + p.b[p.aligned.b], return_counts=True)
            yield pd.DataFrame({"a_id": pairs // size, "b_id": pairs % size, "n": n})

    return (tokenized.select("a_ids", "b_ids").mapInPandas(count, "a_id long, b_id long, n long")
            .groupBy("a_id", "b_id").agg(F.sum("n").alias("n")))


def align_documents(documents: DataFrame, byte_bpe_path: str, piece_path: str, doc_id: str = "doc_id", text: str = "text",
                    groups: Column | None = None, table_pairs: int = TABLE_PAIRS) -> DataFrame:
    """Align each text's tokens, and compare its links with those of the whole corpus.

    Returns doc_id, n_a and n_b (tokens), n_groups, n_links, n_best (links whose id pair is the most frequent one of
    its second id), count_sum (sum of the links' pair counts) and groups (see :func:`group_texts`).  The groups of a
    text are longer than the text: an expression over column ``groups`` can take their place.
    """
    shared_dir(documents.sparkSession)
    tokenized = tokenize(documents, byte_bpe_path, piece_path, doc_id, text)
    with open(byte_bpe_path, encoding="utf-8") as f, open(piece_path, "rb") as g:
        words = Tokenizers(f.read(), g.read()).vocabularies()
    size = len(words[1].tokens)
    counts = link_counts(tokenized, words).checkpoint()
    most = counts.groupBy("b_id").agg(F.max("n").alias("most"))  # no longer than the vocabulary
    rated = counts.join(F.broadcast(most), "b_id").select(
        (F.col("a_id") * size + F.col("b_id")).alias("pair"), "n", (F.col("n") == F.col("most")).alias("best"))
    table = rated.orderBy(F.desc("n"), "pair").limit(table_pairs).toArrow().sort_by("pair")
    known = documents.sparkSession.sparkContext.broadcast(tuple(table[c].to_numpy() for c in ("pair", "n", "best")))

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        pairs, n, best = known.value
        for p in aligned_parts(batches, words):
            link = p.a[p.aligned.a].astype(np.int64) * size + p.b[p.aligned.b]
            place = np.minimum(np.searchsorted(pairs, link), max(pairs.size - 1, 0))
            found = pairs[place] == link if pairs.size else np.zeros(link.size, bool)
            row = np.repeat(np.arange(len(p.rows)), p.a_sizes)
            of_link, of_cut, rows = row[p.aligned.a], row[p.aligned.a_cuts], len(p.rows)
            rare: list[list[int]] = [[] for _ in range(rows)]
            for r, x in zip(of_link[~found].tolist(), link[~found].tolist()):
                rare[r].append(x)
            known_row, known_place = of_link[found], place[found]
            sums = np.zeros(rows, np.int64)
            np.add.at(sums, known_row, n[known_place])
            yield pd.DataFrame({
                "row": p.rows["row"], "doc_id": p.rows["doc_id"], "n_a": p.a_sizes, "n_b": p.b_sizes,
                "n_groups": np.bincount(of_cut, minlength=rows), "n_links": np.bincount(of_link, minlength=rows),
                "n_best": np.bincount(known_row[best[known_place]], minlength=rows), "count_sum": sums,
                "groups": group_texts(p.a, p.b, p.a_sizes, p.aligned), "rare": rare})

    kind = tokenized.schema["doc_id"].dataType.simpleString()
    scored = tokenized.mapInPandas(score, f"row long, doc_id {kind}, n_a long, n_b long, n_groups long, n_links long, "
                                          "n_best long, count_sum long, groups string, rare array<long>")
    scored = scored.withColumn("groups", F.col("groups") if groups is None else groups).checkpoint()
    # A rare pair has fewer links than any in the table, so none gathers many rows.
    rare = (scored.select("row", F.explode("rare").alias("pair")).join(rated, "pair")
            .groupBy("row").agg(F.sum("n").alias("_n"), F.count_if("best").alias("_best")))
    return scored.join(rare, "row", "left").select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", (F.col("n_best") + F.coalesce("_best", F.lit(0))).alias("n_best"),
        (F.col("count_sum") + F.coalesce("_n", F.lit(0))).alias("count_sum"), "groups")
