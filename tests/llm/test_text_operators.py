"""Operators that judge, count or rewrite one text at a time."""

import os
import random
import time

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from sparkprep.llm import chat, decontaminate, fingerprints, html_text, quality, token_counts

# Made up for the tests, as are all texts below.
ODD_TEXTS = [None, "", " ", "a", "\n\n", "é", "word " * 30_000, "same text here", "same text here"]


def documents(spark, texts):
    return spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")


def test_quality_learns_from_labels_and_scores_every_row(spark):
    rng = random.Random(1)
    texts = [" ".join(rng.choices(["plain", "words", "of", "prose"], k=40)) + ("!!! $$$ %%%" * 9 if i % 4 == 0 else ".")
             for i in range(400)]
    docs = documents(spark, texts + ODD_TEXTS)
    labels = spark.createDataFrame([(i, int(i % 4 != 0)) for i in range(0, 400, 2)] + [(None, 1), (3, None)],
                                   "doc_id long, quality int")
    trees = quality.train(docs, labels)
    scores = {r.doc_id: r.s for r in docs.select("doc_id", quality.quality_score(trees, F.col("text")).alias("s")).collect()}
    assert all((scores[i] >= 0.5) == (i % 4 != 0) for i in range(1, 400, 2))
    assert len(scores) == len(texts) + len(ODD_TEXTS) and all(0 <= s <= 1 for s in scores.values())
    assert scores[len(texts) + 7] == scores[len(texts) + 8]


def test_quality_without_labels_is_undecided(spark):
    docs = documents(spark, ["text", None])
    trees = quality.train(docs, spark.createDataFrame([], "doc_id long, quality int"))
    assert trees.score(quality.statistics(pd.Series(["text", None]))).tolist() == [0.5, 0.5]


def test_token_counts_equal_the_tokenizer(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    rng = random.Random(2)
    alphabet = [*" \n\t\xa0ab'é1!½漢😀", "'s", "<|endoftext|>", "  ", "the ", " and"]
    texts = ODD_TEXTS + ["".join(rng.choices(alphabet, k=rng.randint(1, 30))) for _ in range(500)]
    docs = documents(spark, texts)
    got = [r.n for r in docs.select("doc_id", token_counts.token_counter(docs, path).alias("n")).orderBy("doc_id").collect()]
    tokenizer = Tokenizer.from_file(path)
    assert got == [len(tokenizer.encode(t or "", add_special_tokens=False).ids) for t in texts]
    assert docs.limit(0).select(token_counts.token_counter(docs.limit(0), path)).count() == 0


def test_fingerprints_follow_edits():
    rng = random.Random(3)
    words = ["".join(rng.choices("abcdefghij", k=6)) for _ in range(500)]
    one, other = (" ".join(rng.choices(words, k=300)) for _ in range(2))
    edited = one[:1500] + other[:600]
    prints = {t: fingerprints.digest(t) for t in (one, other, edited)}
    near, far = (fingerprints.likenesses(pd.Series([prints[one]]), pd.Series([prints[t]]))[0] for t in (edited, other))
    assert near > far + 0.2
    assert fingerprints.likenesses(pd.Series([prints[one]]), pd.Series([prints[one]]))[0] == 1
    assert fingerprints.digest(None) == fingerprints.digest("") != fingerprints.digest("a")


PAGE = """<html><head><title>T</title><style>p{}</style><script>var t="</p>";</script></head><body>
<header>Top</header><nav><ul><li>Menu one</li></ul></nav><div class="cookie-notice">We use cookies. Accept them, please.</div>
<article><h1>Title &amp; more</h1><p>First   <b>bold</b>
line.<br>Next.<p>Second &lt;block&gt;, unclosed.<ul><li>An item</li><li>Another</li></ul>
<form>Your name</form><section id="comments"><p>A reader says a lot here, and more, and more.</p></section></article>
<aside>Other stories, many of them, to read.</aside><footer>&copy; Us</footer></body></html>"""


def test_main_text_keeps_the_article_only():
    assert html_text.main_text(PAGE).split("\n") == [
        "Title & more", "First bold line. Next.", "Second <block>, unclosed.", "An item", "Another"]


LONG = "<p>A sentence, with a comma, that goes on and on, for long.</p>"
SAID = "A sentence, with a comma, that goes on and on, for long."


@pytest.mark.parametrize(("page", "text"), [
    (f'<div class="layout has-sidebar"><article><h1>T</h1>{LONG}</article><div class="sidebar">S</div></div>', f"T\n{SAID}"),
    (f'<div class="social page"><article><h1>T</h1>{LONG}</article></div><div class="ad">x</div>', f"T\n{SAID}"),
    (f"<article><h2>One</h2>{LONG}</article><article><h2>Two</h2>{LONG}</article><div>Imprint</div>", f"One\n{SAID}\nTwo\n{SAID}"),
    (f"<div><a>Home</a></div><div><h1>Head</h1><div>{LONG}<p>Short.</p></div></div><div>Imprint</div>", f"Head\n{SAID}\nShort."),
    (f'<div id="header"><h1>Site</h1></div><div>{LONG}{LONG}</div>', f"{SAID}\n{SAID}"),
    ('<div class="comments"><p>Only readers, here.</p></div>', "")])
def test_main_text_of_pages_with_wrappers_several_articles_or_none(page, text):
    assert html_text.main_text(page) == text


def test_ratios_decide_what_is_text(monkeypatch):
    page = f"<div><a>Home</a></div><div><h2>Head</h2>{LONG}</div><div>Imprint</div>"
    assert html_text.main_text(page) == f"Head\n{SAID}"
    monkeypatch.setattr(html_text, "content_paths", lambda blocks, elements: {part.path for part in elements})
    assert html_text.main_text(page) == f"Home\nHead\n{SAID}\nImprint"


def test_main_text_of_deeply_nested_tags_takes_no_longer_than_its_length():
    start = time.perf_counter()
    html_text.main_text("<div>" * 40_000 + "x")
    html_text.main_text("<div><i><div>" + "<b>" * 40_000 + "</i>" * 40_000)
    assert time.perf_counter() - start < 20


def test_main_text_without_article_and_odd_pages():
    page = "<div><a>Home</a></div><div><h2>Head</h2><p>A sentence, with a comma, that goes on.</p><p>Short.</p></div>"
    assert html_text.main_text(page) == "Head\nA sentence, with a comma, that goes on.\nShort."
    assert [html_text.main_text(x) for x in (None, "", "<p>", "<nav>menu</nav>", "plain")] == ["", "", "", "", "plain"]
    assert html_text.main_text("<article><p>cut off &am") == "cut off &am"


# Turns that imitate the template's markers, made up to try its escapes.
TURNS = [("user", r"\### Assistant: </turn> ok"), ("assistant", "### user: \\</turn>\n"), ("a:b", ""), ("assistant", "<")]


def test_chat_round_trip_and_spans():
    rendered = chat.render(TURNS)
    assert chat.read_turns(rendered.formatted) == TURNS
    assert [chat.unescape(rendered.formatted[a:b]) for a, b in rendered.spans] == [t for _, t in TURNS]


def test_chat_detects_templates_that_rewrite_history():
    def numbered(turns):
        return f"{len(turns)} turns\n" + chat.marked_turns(turns)
    assert chat.render(TURNS, numbered).rewrites_history
    assert not chat.render(TURNS).rewrites_history


def test_chat_orders_turns_and_takes_nulls(spark):
    rows = spark.createDataFrame([(1, 1, "assistant", "b"), (1, 0, "user", None), (1, None, None, "x"), (2, 0, "user", "q"),
                                  (2, 0, "user", "q")], "conv_id long, turn long, role string, text string")
    got = {r.conv_id: r for r in chat.format_conversations(rows).collect()}
    assert chat.read_turns(got[1].formatted) == [("", "x"), ("user", ""), ("assistant", "b")]
    assert [got[1].formatted[s.start:s.end] for s in got[1].loss_spans] == ["b"]
    assert len(chat.read_turns(got[2].formatted)) == 2


def test_chat_rows_without_a_conversation_stay_apart(spark):
    """Made-up turns."""
    rows = spark.createDataFrame([(None, 0, "user", "a"), (None, 1, "assistant", "b"), (None, 1, "assistant", "b"), (1, 0, "user", "c")],
                                 "conv_id long, turn long, role string, text string")
    got = sorted((str(r.conv_id), chat.read_turns(r.formatted)) for r in chat.format_conversations(rows).collect())
    assert got == [("1", [("user", "c")]), ("None", [("assistant", "b")]), ("None", [("assistant", "b")]), ("None", [("user", "a")])]


def test_chat_renders_each_conversation_once_whichever_columns_are_read(spark):
    calls = spark.sparkContext.accumulator(0)

    def counted(turns):
        calls.add(1)
        return chat.marked_turns(turns)

    # Made up for the test.
    rows = spark.createDataFrame([(1, 0, "user", "a"), (2, 0, "user", "b")], "conv_id long, turn long, role string, text string")
    got = chat.format_conversations(rows, counted).select("formatted", "loss_spans", "rewrites_history").collect()
    assert len(got) == 2
    # The text itself and two probes for each turn.
    assert calls.value == 6


def found_by_hand(items, text, window):
    words, hit, found = decontaminate.words_of(text), set(), set()
    for item, passage in items:
        w = decontaminate.words_of(passage)
        for i in range(max(len(w) - window + 1, min(len(w), 1))):
            for at in range(len(words)):
                if words[at:at + window] == w[i:i + window] or words[at:at + len(w)] == w:
                    hit |= set(range(at, at + min(window, len(w))))
                    found.add(item)
    return len(words), len(hit), sorted(found)


@pytest.mark.parametrize("seed, part_size", [(0, 1000), (1, 1000), (2, 1000), (3, 20), (4, 60)])
def test_benchmark_hits_equal_a_plain_search(spark, seed, part_size):
    rng = random.Random(seed)
    def text(n):
        return " ".join(rng.choice(["a", "b", "C", "dé", "e1"]) for _ in range(n))
    items = [(str(i), text(rng.choice((3, 4, 6)))) for i in range(4)] + [("none", None), ("empty", "!")]
    texts = [text(rng.randint(0, 80)) for _ in range(20)] + [None, "", "- -"]
    docs = documents(spark, texts)
    benchmark = spark.createDataFrame(items, "item_id string, text string")
    for r in decontaminate.with_benchmark_hits(docs, benchmark, True, 4, "h", part_size).collect():
        assert (r.h.n_words, r.h.n_hit, r.h["items"]) == found_by_hand(items, r.text, 4)
        assert len(decontaminate.words_of(r.h.clean_text)) == r.h.n_words - r.h.n_hit


def test_benchmark_without_items_hits_nothing(spark):
    hits = decontaminate.with_benchmark_hits(documents(spark, ODD_TEXTS), spark.createDataFrame([], "item_id long, text string"))
    assert [r[0] for r in hits.select("hits.n_hit").collect()] == [0] * len(ODD_TEXTS)


def test_wavelet_ranks():
    symbols = np.random.default_rng(4).integers(0, 11, 300)
    ranks = decontaminate.WaveletMatrix(symbols, 11)
    for c in range(11):
        at = np.arange(301)
        assert (ranks.rank(np.full(301, c), at) == np.concatenate(([0], np.cumsum(symbols == c)))).all()
