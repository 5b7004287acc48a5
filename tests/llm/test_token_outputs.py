"""Token files, the alignment of two tokenizers and the trie of conversations, each against a plain version."""

import hashlib
import os
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from sparkprep.llm import conversation_trie, hot_keys, token_alignment, token_files

# Made up for the tests, as are all texts below.
ALPHABET = [*" \n\t\xa0ab'é1!½漢😀▁", "'s", "<|endoftext|>", "<s>", "<0x41>", "  ", "the ", " and", " tion", "ing"]


def odd_texts(n):
    rng = random.Random(n)
    return [None, "", " ", "a", "\n\n", "word " * 20_000, "same text", "same text",
            *("".join(rng.choices(ALPHABET, k=rng.randint(1, 60))) for _ in range(n))]


@pytest.fixture(scope="module")
def tokenizer_dir():
    return os.environ["TOKENIZER_DIR"]


def test_packing_gives_back_all_ids_and_single_blocks():
    rng = np.random.default_rng(0)
    for n in (0, 1, 127, 128, 129, 5000):
        for highest in (0, 1, 50_000, 2**32 - 1):
            ids = rng.integers(0, highest, n, dtype=np.uint64, endpoint=True).astype("u4")
            ids[::50] = 2**32 - 1  # exceptions
            payload = token_files.pack(ids)
            assert token_files.unpack(payload).tolist() == ids.tolist()
            for a, b in ((0, 1), (100, 300), (129, 130), (5, 5), (4990, 9999)):
                assert token_files.unpack(payload, a, b).tolist() == ids[a:b].tolist()


def test_token_files_hold_every_document_in_order(spark, tokenizer_dir, tmp_path, monkeypatch):
    monkeypatch.setattr(token_files, "SEGMENT_IDS", 500)
    path = os.path.join(tokenizer_dir, "byte_bpe_50k.json")
    texts = odd_texts(300)
    rows = [(i, t, "kept out") for i, t in enumerate(texts)]
    random.Random(1).shuffle(rows)
    docs = spark.createDataFrame(rows, "doc_id long, text string, place string")
    token_files.write_token_files(docs, path, str(tmp_path / "ids"), end_id=0)
    got = sorted(token_files.read_token_files(spark, str(tmp_path / "ids")).collect())
    tokenizer, start = Tokenizer.from_file(path), 0
    for row, (i, text) in zip(got, enumerate(texts), strict=True):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [0]
        assert (row.doc_id, row.start, row.n_tokens) == (i, start, len(ids))
        assert np.frombuffer(row.ids, "<u4").tolist() == ids
        start += len(ids)


def test_token_files_of_missing_repeated_and_no_ids(spark, tokenizer_dir, tmp_path):
    path = os.path.join(tokenizer_dir, "byte_bpe_50k.json")
    docs = spark.createDataFrame([(None, "a"), (None, "b c"), (5, "a"), (5, "a"), (1, None)], "doc_id long, text string")
    token_files.write_token_files(docs, path, str(tmp_path / "some"))
    got = token_files.read_token_files(spark, str(tmp_path / "some")).orderBy("start", "n_tokens").collect()
    assert [r.doc_id for r in got] == [None, None, 1, 5, 5]
    assert [r.n_tokens for r in got][2:] == [0, 1, 1]
    token_files.write_token_files(docs.limit(0), path, str(tmp_path / "none"))
    assert token_files.read_token_files(spark, str(tmp_path / "none")).collect() == []


def plain_alignment(texts, tokenizer_dir):
    """Every pair of tokens compared by its byte range."""
    a_path, b_path = (os.path.join(tokenizer_dir, n) for n in ("byte_bpe_50k.json", "piece_bpe_32k.model"))
    first, second = Tokenizer.from_file(a_path), sentencepiece.SentencePieceProcessor(model_file=b_path)
    first.encode_special_tokens = True
    with open(a_path, encoding="utf-8") as f, open(b_path, "rb") as g:
        words = token_alignment.Tokenizers(f.read(), g.read()).vocabularies()
    docs = []
    for text in texts:
        sides, spans = [], []
        if text:
            for ids, vocabulary in zip((first.encode(" " + text, add_special_tokens=False).ids, second.encode(text)), words):
                ends = np.cumsum([len(vocabulary.tokens[i]) for i in ids]).tolist()
                if b"".join(vocabulary.tokens[i] for i in ids) == (" " + text).encode():
                    sides.append(ids)
                    spans.append(list(zip([0, *ends], ends)))
        if len(sides) < 2:
            docs.append(([], [], [], ""))
            continue
        (a, b), (x, y) = sides, spans
        links = [(i, j) for i, (s, e) in zip(a, x) for j, (t, f) in zip(b, y) if s < f and t < e]
        cuts = sorted({e for _, e in x} & {e for _, e in y})
        groups = ["|".join(",".join(str(i) for i, (s, _) in zip(ids, span) if low <= s < high) for ids, span in zip(sides, spans))
                  for low, high in zip([0, *cuts], cuts)]
        docs.append((a, b, links, ";".join(groups)))
    counts, most = Counter(x for d in docs for x in d[2]), defaultdict(int)
    for (_, j), n in counts.items():
        most[j] = max(most[j], n)
    return [(len(a), len(b), groups.count("|"), len(links), sum(counts[x] == most[x[1]] for x in links),
             sum(counts[x] for x in links), groups) for a, b, links, groups in docs]


@pytest.mark.parametrize("table_pairs", [token_alignment.TABLE_PAIRS, 20, 0])
def test_alignment_equals_comparing_all_tokens(spark, tokenizer_dir, table_pairs):
    texts = [t for t in odd_texts(150) if len(t or "") < 50_000]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    paths = [os.path.join(tokenizer_dir, n) for n in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
    got = token_alignment.align_documents(docs, *paths, table_pairs=table_pairs).orderBy("doc_id").collect()
    assert [tuple(r)[1:] for r in got] == plain_alignment(texts, tokenizer_dir)


def test_alignment_cuts_long_texts_into_strips_and_takes_empty_tables(spark, tokenizer_dir):
    a, b = np.full(1000, 3), np.full(1500, 2)
    whole = token_alignment.align(a, b, np.array([1000]))
    assert len(whole.a) == 2000 and sorted(whole.a_cuts.tolist()) == list(range(1, 1000, 2))
    docs = spark.createDataFrame([], "doc_id long, text string")
    paths = [os.path.join(tokenizer_dir, n) for n in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
    assert token_alignment.align_documents(docs, *paths).collect() == []


def plain_trie(turns, ids):
    said = defaultdict(list)
    for conv, turn, role, text in turns:
        if conv is not None:
            said[conv].append((turn is not None, turn or 0, role or "", text or ""))
    said = {c: [t[2:] for t in sorted(said[c])] for c in {*said, *ids}}
    members, children, leaves, saved = defaultdict(list), Counter(), Counter(), Counter()
    for conv, told in said.items():
        for depth in range(len(told) + 1):
            members[tuple(told[:depth])].append(conv)
    children.update(node[:-1] for node in members if node)
    for node, convs in members.items():
        for depth in range(len(node) + 1):
            leaves[node[:depth]] += not children[node]
            saved[node[:depth]] += (len(convs) - 1) * (len(node[-1][1]) if node else 0)
    return sorted((min(convs), len(node), min(members[node[:-1]]) if node else -1, len(convs), children[node], leaves[node],
                   saved[node], hashlib.sha256(",".join(str(c) for c in sorted(convs) if len(said[c]) == len(node)).encode()).hexdigest())
                  for node, convs in members.items())


def trie_rows(found):
    return sorted(tuple(-1 if x is None else x for x in r) for r in found.collect())


def test_trie_equals_a_plain_one(spark, monkeypatch):
    monkeypatch.setattr(conversation_trie, "STRETCH_TURNS", 8)
    monkeypatch.setattr(conversation_trie, "ID_RANGE_BITS", 3)
    rng, turns = random.Random(5), []
    for conv in range(-20, 180):
        length = rng.choice([1, 2, 3, 5, 9, 30])
        turns += [(conv, t, rng.choice(["user", "user", None]), "ab"[rng.random() < 0.2] * (t + 1)) for t in range(length)]
    turns += [(7, 0, "user", "again"), (7, None, None, None), (7, None, "user", "x"), (None, 1, "user", "nobody's")]
    got = conversation_trie.conversation_trie(
        spark.createDataFrame(turns, "conv_id long, turn long, role string, text string"),
        spark.createDataFrame([(500,), (501,), (7,), (None,)], "conv_id long"))
    assert trie_rows(got) == plain_trie(turns, [500, 501])


def test_trie_of_nothing_and_of_equal_conversations(spark):
    empty = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert conversation_trie.conversation_trie(empty).collect() == []
    same = [(c, t, "user", "hello") for c in range(50) for t in range(3)]
    assert trie_rows(conversation_trie.conversation_trie(spark.createDataFrame(same, empty.schema))) == plain_trie(same, [])


def test_lookup_joins_hot_and_rare_keys(spark, monkeypatch):
    monkeypatch.setattr(hot_keys, "HOT_SHARE", 0.3)
    rows = spark.createDataFrame([(1, i) for i in range(50)] + [(k, 0) for k in range(2, 40)], "k long, v long")
    table = spark.createDataFrame([(1, 50, "hot"), (2, 1, "rare"), (99, 0, "unused")], "k long, n long, name string")
    assert Counter(r.name for r in hot_keys.lookup(rows, table, ["k"], "n").collect()) == {"hot": 50, "rare": 1}
