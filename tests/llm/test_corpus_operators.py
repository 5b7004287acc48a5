"""Operators that compare documents, and the pipeline made of them."""

import random
from collections import Counter, defaultdict
from itertools import combinations

import pandas as pd
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from sparkprep.llm import jaccard_join, mixing, repeat_index, suffix_dedup, url_filter
from sparkprep.llm.components import connected_components

RNG = random.Random(7)
WORDS = ["".join(RNG.choices("abcdefghijklmnop", k=RNG.randint(2, 9))) for _ in range(3000)]


def prose(n, words=WORDS):
    return " ".join(RNG.choices(words, k=n))


def edited(text, n):
    words = text.split(" ")
    for _ in range(n):
        words[RNG.randrange(len(words))] = RNG.choice(WORDS)
    return " ".join(words)


def corpus():
    """Made-up documents: unrelated ones, copies, edited copies, shared passages and odd ones."""
    base, passage = [prose(RNG.choice((4, 12, 25, 60, 300))) for _ in range(40)], prose(70)
    copies = [edited(t, RNG.randint(0, 3)) for t in base[:25] for _ in range(3)]
    shared = [prose(30) + " " + passage + " " + prose(20) for _ in range(6)]
    return base + copies + shared + [None, "", " ", "a", "a", "a b", "A B", "é" * 300, "é" * 300, "ab" * 400]


def documents(spark, texts, extra=""):
    rows = [(i * 3, t, "en", f"s{i % 3}" if i % 7 else None, len(t or "")) + (("x", 1) if extra else ()) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long" + extra)


def components_by_hand(texts, size, percent):
    sets, group = [], list(range(len(texts)))
    for t in texts:
        w = (t or "").lower().split()
        sets.append({tuple(w[i:i + size]) for i in range(max(len(w) - size + 1, min(len(w), 1)))})
    for a, x in enumerate(sets):
        for b in range(a):
            if x and 100 * len(x & sets[b]) >= percent * len(x | sets[b]):
                group = [min(group[a], group[b]) if g in (group[a], group[b]) else g for g in group]
    return [(len(s), g * 3) for s, g in zip(sets, group)]


@pytest.mark.parametrize(("size", "percent"), [(3, 90), (5, 80)])
def test_similar_documents_equal_a_comparison_of_all_pairs(spark, size, percent, monkeypatch):
    texts = corpus()
    expected = components_by_hand(texts, size, percent)
    for part in (4_000_000, 500):  # whole blocks, then blocks split over tasks
        monkeypatch.setattr(jaccard_join, "PART_SHINGLES", part)
        got = jaccard_join.near_duplicates(documents(spark, texts), size, percent).orderBy("doc_id").collect()
        assert [(r.n_shingles, r.component_id) for r in got] == expected


def test_similar_sets_share_a_signature():
    import numpy as np
    rng = np.random.default_rng(8)
    for percent in (80, 90, 95):
        for size in (*range(9, 60), 100, 333, 1000):
            a = np.unique(rng.integers(0, 2**64, size, dtype=np.uint64))
            b = np.union1d(rng.permutation(a)[rng.integers(0, size // 9 + 1):], rng.integers(0, 2**64, rng.integers(0, size // 9 + 1), dtype=np.uint64))
            common = len(np.intersect1d(a, b))
            if common < len(a) + len(b) - common and 100 * common >= percent * (len(a) + len(b) - common):
                assert len(np.intersect1d(jaccard_join.signatures(a, percent), jaccard_join.signatures(b, percent)))


def test_connected_components(spark):
    links = [(i, i + 7) for i in range(0, 70)] + [(100, 101), (5, 5)]
    got = {r.node: r.root for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {i: i % 7 for i in range(77)} | {100: 100, 101: 100}
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def runs_by_hand(texts):
    counts, n = defaultdict(int), suffix_dedup.LENGTH
    data = [(t or "").encode() for t in texts]
    for d in data:
        for i in range(len(d) - n + 1):
            counts[d[i:i + n]] += 1
    out = []
    for d in data:
        hit = {k for i in range(len(d) - n + 1) if counts[d[i:i + n]] > 1 for k in (i, i + n - 1)}
        covered = sorted({k for i in range(len(d) - n + 1) if counts[d[i:i + n]] > 1 for k in range(i, i + n)})
        assert hit <= set(covered)
        out.append([(a, b) for a, b in zip([k for k in covered if k - 1 not in set(covered)],
                                           [k + 1 for k in covered if k + 1 not in set(covered)])])
    return out


def test_repeated_runs_equal_a_count_of_all_windows(spark, monkeypatch):
    monkeypatch.setattr(suffix_dedup, "BATCH", 2_000)  # many arrays, so that they merge
    texts = corpus()
    docs = documents(spark, texts)
    spans = docs.join(suffix_dedup.repeated_spans(docs), "doc_id", "left").orderBy("doc_id").collect()
    assert [suffix_dedup.removed_runs(r.spans) for r in spans] == runs_by_hand(texts)


def test_what_copies_share_is_passed_on_as_one_run():
    text = " ".join(map(str, range(2_000)))
    docs = pd.DataFrame({"doc_id": [1, 2], "text": [text, text]})
    listed = pd.concat(suffix_dedup.list_anchors([docs]))
    whole = {"first": 0, "last": len(text) - suffix_dedup.LENGTH + 1}
    assert listed[listed["repeated"] & (listed["last"] >= 0)][["first", "last"]].to_dict("records") == [whole] * 2
    cut = pd.concat(suffix_dedup.cut_windows([docs.assign(runs=[[whole]] * 2)]))
    assert cut[cut["windows"] == b""][["doc_id", "first", "last"]].to_dict("records") == [{"doc_id": 2, **whole}]


def test_documents_added_in_batches_give_what_one_search_gives(spark, tmp_path):
    rows = documents(spark, corpus()).select("doc_id", "text").collect()
    rows += rows[:2]                                                     # two rows given again, in the last batch
    whole = spark.createDataFrame(rows, "doc_id long, text string")
    sizes, at = [len(rows) // 2, 3, 0, 2], 0
    for batch, size in enumerate([*sizes, len(rows)]):
        part = spark.createDataFrame(rows[at:at + size], whole.schema)
        repeat_index.add_documents(part, str(tmp_path), batch)
        at += size
    repeat_index.add_documents(whole, str(tmp_path), 1)                  # batch 1 was added before
    got = suffix_dedup.remove_repeats(whole, spans=repeat_index.repeated_spans(spark, str(tmp_path), 4))
    want = suffix_dedup.remove_repeats(whole)
    assert sorted(map(str, got.collect())) == sorted(map(str, want.collect()))
    assert got.exceptAll(whole).count() > 5
    assert sum(n for _, n in repeat_index._levels(spark, str(tmp_path), 4)) == len(rows)
    with pytest.raises(ValueError):
        repeat_index.add_documents(whole, str(tmp_path), 6)


def test_long_texts_are_read_in_pieces(monkeypatch):
    data = prose(400).encode()
    whole = suffix_dedup.anchored_runs(data)
    monkeypatch.setattr(suffix_dedup, "PIECE", 300)
    parts = suffix_dedup.anchored_runs(data)
    def by_window(runs):
        return {s: a for a, first, last in zip(*runs) for s in range(first, last)}
    assert by_window(whole) == by_window(parts)


def test_repeats_are_cut_from_rows_with_equal_ids_or_none(spark):
    """Made-up rows: an id with two texts of which one shares a passage, and a passage shared with a row without an id."""
    shared, own, plain = prose(60), prose(60), prose(90)
    rows = [(1, f"{own} {shared}"), (1, plain), (None, f"{shared} end"), (None, "short"), (2, None)]
    got = suffix_dedup.remove_repeats(spark.createDataFrame(rows, "doc_id long, text string"))
    assert got.columns == ["doc_id", "text"]
    texts = [r.text for r in got.collect()]
    assert plain in texts and "short" in texts and None in texts and len(texts) == 5
    assert sorted(len(t) for t in texts if t and t not in (plain, "short")) == pytest.approx([3, len(own)], abs=3)


def test_mixing_meets_its_targets(spark):
    cells = spark.createDataFrame([("a", "x", 70), ("a", "y", 10), ("b", "x", 15), ("b", "y", 5)], "s string, l string, tokens long")
    targets = {"s": spark.createDataFrame([("a", 0.5), ("b", 0.5)], "s string, target double"),
               "l": spark.createDataFrame([("x", 0.6), ("y", 0.4)], "l string, target double")}
    fitted, off = mixing.rake(cells, targets, tolerance=1e-6)
    fitted = fitted.toPandas()
    assert off <= 1e-6
    assert fitted.groupby("s").weight.sum().to_dict() == pytest.approx({"a": 0.5, "b": 0.5}, abs=1e-5)
    assert fitted.groupby("l").weight.sum().to_dict() == pytest.approx({"x": 0.6, "y": 0.4}, abs=1e-5)


def test_mixing_tells_when_targets_cannot_be_met_together(spark):
    cells = spark.createDataFrame([("a", "x", 50), ("b", "y", 50)], "s string, l string, tokens long")
    targets = {"s": spark.createDataFrame([("a", 0.5), ("b", 0.5)], "s string, target double"),
               "l": spark.createDataFrame([("x", 0.2), ("y", 0.8)], "l string, target double")}
    assert mixing.rake(cells, targets)[1] > 0.1


def test_mixing_to_given_targets(spark):
    docs = documents(spark, [prose(50) for _ in range(3000)])
    got = mixing.mix_documents(docs, keep_share=0.3, targets={"source": {"s0": 0.6, "s1": 0.3, None: 0.1}}).toPandas()
    kept = got[got.kept]
    shares = (kept.groupby(kept.source.fillna("none")).tokens.sum() / kept.tokens.sum()).to_dict()
    assert shares == pytest.approx({"s0": 0.6, "s1": 0.3, "none": 0.1}, abs=0.05)


def test_rows_without_an_id_are_sampled_one_by_one(spark):
    docs = spark.createDataFrame([(None, prose(40), "en", "a") for _ in range(300)], "doc_id long, text string, lang string, source string")
    assert 90 < mixing.mix_documents(docs, keep_share=0.5).where("kept").count() < 210


def test_mixing_keeps_the_wanted_share(spark):
    docs = documents(spark, [prose(50) for _ in range(3000)] + [None, ""], ", topic string, rate int")
    got = mixing.mix_documents(docs, keep_share=0.4).toPandas()
    assert len(got) == 3002 and got.rate.eq(1).all() and got[got.tokens == 0].kept.all()
    assert got[got.kept].tokens.sum() / got.tokens.sum() == pytest.approx(0.4, abs=0.04)
    assert mixing.mix_documents(docs.limit(0)).count() == 0


def test_topics_are_found_however_their_terms_are_written(spark):
    """Made-up texts."""
    topics = {"All Rights Reserved.": "legal", "LIZENZ": "legal", "Call +1 (017) 555-7713": "contact", "Tel. 5": "contact",
              "PHONE": "contact", "HTTP": "markup", "a == b": "markup", "Click Here": "promotion", "plain": "general", None: "general"}
    texts = spark.createDataFrame([(t,) for t in topics], "text string")
    assert {r.text: r.topic for r in texts.select("text", mixing.topic_of(F.col("text")).alias("topic")).collect()} == topics


RULES = {"com/": "allow", "shop.com/en/": "block", "www.shop.com/en/": "allow", "net/es/": "block"}
URLS = {"https://www.Shop.com/en/1": ("www.shop.com", "/en/1", "www.shop.com/en/", "allow"),
        "http://m.shop.com/en/?q=/x": ("m.shop.com", "/en/", "shop.com/en/", "block"),
        "http://shop.com?x=://y": ("shop.com", "", None, "allow"), "http://notshop.com/en/": ("notshop.com", "/en/", "com/", "allow"),
        "no scheme": ("", "", None, "allow"), None: ("", "", None, "allow"), "http://a.org/de#x": ("a.org", "/de", None, "allow")}


def test_site_rules(spark):
    urls = spark.createDataFrame([(u, "old") for u in URLS], "url string, verdict string")
    got = {r.url: (r.host, r.path, r.rule, r.verdict) for r in url_filter.judge_urls(urls, RULES).collect()}
    assert got == URLS
    assert url_filter.judge_urls(urls.limit(0), RULES).count() == 0


def test_mined_rules_decide_other_urls(spark):
    known = [(["host:pills", "tld:com"], "block")] * 5 + [(["host:news", "tld:com"], "allow")] * 20
    rules, items = url_filter.mine_rules(spark.createDataFrame(known, "tokens array<string>, verdict string"))
    new = spark.createDataFrame([(["host:pills", "tld:org"],), (["host:else"],)], "tokens array<string>")
    assert [(r.tokens, r.mined) for r in url_filter.match_rules(new, rules, items).collect()] == [(["host:pills", "tld:org"], "block")]


def test_mined_rules_can_need_many_tokens(spark):
    tokens = ["host:a", "host:b", "path:c", "tld:d"]
    known = [(tokens, "block")] * 20 + [([t for t in tokens if t != left], "allow") for left in tokens] * 5
    rules, items = url_filter.mine_rules(spark.createDataFrame(known, "tokens array<string>, verdict string"))
    new = spark.createDataFrame([(tokens,)], "tokens array<string>")
    assert [r.mined for r in url_filter.match_rules(new, rules, items).collect()] == ["block"]


def test_mined_rules_equal_a_search_of_all_combinations(spark):
    """Made-up token sets; a URL of which the best rules disagree may get either verdict."""
    rng = random.Random(11)
    known = []
    for _ in range(60):
        tokens = {t for t in "abcdef" if rng.random() < 0.4}
        tokens |= {"g"} if "a" in tokens else set()  # always together
        known += [(sorted(tokens), "block" if {"a", "c"} <= tokens or "f" in tokens else rng.choice(["allow", "allow", "block"]))] * rng.randint(1, 3)
    known = [k for k in known if k[0]]
    everything = [frozenset(c) for n in range(1, 8) for c in combinations("abcdefg", n)]
    best = {}
    for rule in everything:
        verdicts = Counter(v for tokens, v in known if rule <= set(tokens))
        for verdict, n in verdicts.items():
            if n >= 0.05 * len(known) and n >= 0.8 * verdicts.total():
                best[rule, verdict] = (n / verdicts.total(), n)
    rules, items = url_filter.mine_rules(spark.createDataFrame(known, "tokens array<string>, verdict string"), 0.05, 0.8)
    sets = spark.createDataFrame([(sorted(c),) for c in everything], "tokens array<string>")
    mined = {frozenset(r.tokens): r.mined for r in url_filter.match_rules(sets, rules, items).collect()}
    for url in everything:
        fitting = {(rule, v): strength for (rule, v), strength in best.items() if rule <= url}
        top = max(fitting.values(), default=None)
        assert mined.get(url) in ({v for (_, v), strength in fitting.items() if strength == top} or {None})


def test_a_long_path_that_many_urls_share_is_mined_quickly(spark):
    words = "/".join(f"w{chr(97 + i // 26)}{chr(97 + i % 26)}" for i in range(40))
    urls = [(f"https://shop.com/{'en' if i % 2 else 'de'}/{words}/{i}",) for i in range(200)] + [(f"https://other.org/{words}",)]
    got = url_filter.judge_urls(spark.createDataFrame(urls, "url string"), RULES)
    assert {(r.rule, r.verdict) for r in got.collect()} >= {("shop.com/en/", "block"), ("com/", "allow")}
    assert got.count() == len(urls)


@pytest.mark.parametrize("texts", [corpus(), []], ids=["documents", "empty"])
def test_pipeline_stages(spark, tmp_path, texts):
    docs = documents(spark, texts + texts[:2], ", spans string, items int")
    item = texts[30] if texts else "x"
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    spark.createDataFrame([(i * 3, 1) for i in range(9)], "doc_id long, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs, str(tmp_path)).columns == docs.columns
    kept = corpus_pipeline.run(spark, str(tmp_path))
    assert kept.count() <= docs.count()
    assert kept.where(F.col("text").contains(item)).count() == 0


def test_one_row_of_each_group_of_similar_rows_stays(spark):
    """Made-up rows: one given twice, copies and an edited copy without an id, an id with two texts, and no words."""
    twice, copied, near, one, other = (prose(80) for _ in range(5))
    rows = [(1, twice), (1, twice), (None, copied), (None, copied), (None, copied + " end"), (7, near + " end"), (3, near),
            (None, near), (5, one), (5, other), (8, None), (8, None), (None, ""), (None, " \n")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    kept = [tuple(r) for r in corpus_pipeline.drop_similar(spark, docs, "").collect()]
    worded = [(i, t.removesuffix(" end")) for i, t in kept if t and t.strip()]
    assert sorted(worded, key=str) == sorted([(1, twice), (None, copied), (3, near), (5, one), (5, other)], key=str)
    assert sorted((r for r in kept if not (r[1] and r[1].strip())), key=str) == sorted(rows[-4:], key=str)
    whole = corpus_pipeline.cut_repeats(spark, spark.createDataFrame(kept, docs.schema), "")
    assert whole.where("doc_id = 1").first().text == twice


@pytest.mark.parametrize("changed", [4, 9, 14])
def test_links_within_a_block_connect_all_similar_sets(changed):
    import numpy as np
    rng = np.random.default_rng(changed)
    base = rng.integers(0, 2**64, 100, dtype=np.uint64)
    sets = [np.union1d(rng.permutation(base)[rng.integers(0, changed + 1):], rng.integers(0, 2**64, 3, dtype=np.uint64))
            for _ in range(120)]
    sets += [rng.integers(0, 2**64, 40, dtype=np.uint64) for _ in range(5)]
    sets = [np.unique(s) for s in sets]

    def groups(links):
        known = jaccard_join.Connected(len(sets))
        for a, b in links:
            if known.group[a] != known.group[b]:
                known.join(a, b)
        return {frozenset(np.flatnonzero(known.group == g).tolist()) for g in known.group}

    def similar(a, b):
        common = len(np.intersect1d(a, b))
        return 100 * common >= 80 * (len(a) + len(b) - common)

    every = [(a, b) for a in range(len(sets)) for b in range(a) if similar(sets[a], sets[b])]
    assert groups(jaccard_join.similar_sets(sets, 80)) == groups(every)
