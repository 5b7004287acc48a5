"""URL filter: fixed host rules first, then association rules mined from labelled URLs.

A URL is a set of tokens (the words of its host, its top-level domain, the
words of its path).  FP-growth finds token combinations that go with a verdict
among labelled URLs; rules below the support and confidence limits are dropped.
A mined rule applies when the inverted index from token to rule finds all of
its tokens in the URL; the most confident rule decides.

Combinations double with every token that frequent URLs share, so two kinds of
tokens are kept out of the search without changing a verdict.  Tokens that
always occur together are one item, and having any of them is having it.  A
token that only ever goes with one verdict is a rule by itself, which no
combination with it can beat.

A null URL or one without ``://`` has an empty host and path and no tokens; it
gets the default verdict, as does every URL that no rule fits.  Without
labelled URLs there are no mined rules.
"""

from __future__ import annotations

import string

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkprep.llm.hot_keys import lookup
from sparkprep.session import shared_dir

#: Share of labelled URLs that a mined rule must cover, and share of those that must have its verdict.
MIN_SUPPORT, MIN_CONFIDENCE = 0.01, 0.9

#: Up to so many rules are broadcast to the URLs they are matched with.
BROADCAST_RULES = 100_000

_AUTHORITY_AND_PATH = r"(?s)^.*?://([^/?#]*)([^?#]*)"


def url_host(url: Column) -> Column:
    """From after the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z in lower case."""
    host = F.regexp_extract(url, _AUTHORITY_AND_PATH, 1)
    return F.coalesce(F.translate(host, string.ascii_uppercase, string.ascii_lowercase), F.lit(""))


def url_path(url: Column) -> Column:
    """From the end of the host up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, _AUTHORITY_AND_PATH, 2), F.lit(""))


def host_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest of ``rules`` (host/path prefix -> verdict) that fits, else null."""
    fits = []
    for rule in sorted(rules, key=len, reverse=True):
        rule_host, _, rule_path = rule.partition("/")
        same_site = (host == rule_host) | host.endswith("." + rule_host)
        fits.append(F.when(same_site & path.startswith("/" + rule_path), F.lit(rule)))
    return F.coalesce(*fits, F.lit(None).cast("string"))


def url_tokens(host: Column, path: Column) -> Column:
    """Sorted distinct tokens: ``tld:`` for the last label, ``host:`` and ``path:`` for words; numbers are left out."""
    labels = F.split(host, r"\.")
    words = [F.transform(F.filter(F.split(x, r"[^\p{L}\p{N}]+"), lambda w: w.rlike(r"\p{L}")),
                         lambda w, kind=kind: F.concat(F.lit(kind), w))
             for x, kind in ((F.regexp_replace(host, r"\.?[^.]*$", ""), "host:"), (path, "path:"))]
    tld = F.when(host != "", F.array(F.concat(F.lit("tld:"), F.element_at(labels, -1)))).otherwise(
        F.array().cast("array<string>"))
    return F.array_sort(F.array_distinct(F.concat(tld, *words)))


def token_items(sets: DataFrame, min_support: float) -> DataFrame:
    """The item of each frequent token of ``sets`` (tokens, verdict, n), its best verdict and how often it has it.

    There are at most as many as a URL has tokens on average, divided by the least support.
    """
    total = sets.agg(F.sum("n")).first()[0] or 0
    whole = [F.xxhash64(F.lit(i), "tokens", "verdict").alias(f"hash{i}") for i in (1, 2)]
    by_verdict = (sets.select(F.explode("tokens").alias("token"), "verdict", "n", *whole).groupBy("token", "verdict")
                  .agg(F.sum("n").alias("n"), *[F.bit_xor(f"hash{i}").alias(f"hash{i}") for i in (1, 2)]))
    tokens = by_verdict.groupBy("token").agg(
        F.sum("n").alias("n"), F.max(F.struct("n", "verdict")).alias("best"),
        *[F.bit_xor(f"hash{i}").alias(f"hash{i}") for i in (1, 2)]).where(F.col("n") >= min_support * total)
    # Equal hashes of all the sets they occur in tell tokens that always occur together.
    items = tokens.groupBy("hash1", "hash2", "n", "best").agg(F.min("token").alias("item"), F.collect_list("token").alias("tokens"))
    return items.select(F.explode("tokens").alias("token"), "item", "n", F.col("best.verdict").alias("verdict"),
                        F.col("best.n").alias("best"), F.lit(total).alias("total"))


def items_of(sets: DataFrame, items: DataFrame) -> DataFrame:
    """``sets`` with ``items`` in place of the tokens that have one; sets without any are left out."""
    named = sets.select("*", F.explode("tokens").alias("token")).join(F.broadcast(items.select("token", "item")), "token")
    return named.groupBy(*sets.columns).agg(F.array_sort(F.collect_set("item")).alias("items"))


def mine_rules(labelled: DataFrame, min_support: float = MIN_SUPPORT,
               min_confidence: float = MIN_CONFIDENCE) -> tuple[DataFrame, DataFrame]:
    """Rules (items, verdict, confidence, support) from ``labelled`` (tokens, verdict), and the item of each token."""
    sets = (labelled.where(F.col("verdict").isNotNull() & (F.size("tokens") > 0))
            .groupBy("tokens", "verdict").agg(F.count("*").alias("n")).checkpoint())
    items = token_items(sets, min_support).checkpoint()
    pure = F.col("best") == F.col("n")
    alone = items.where(pure & (F.col("token") == F.col("item"))).select(
        F.array("item").alias("items"), "verdict", F.lit(1.0).alias("confidence"), (F.col("n") / F.col("total")).alias("support"))
    # Sets of which nothing is left still count for the support of others.
    rest = sets.join(items_of(sets, items.where(~pure)), sets.columns, "left")
    verdict = F.array(F.concat(F.lit("verdict:"), "verdict"))
    baskets = rest.select(F.concat(F.coalesce("items", F.array().cast("array<string>")), verdict).alias("items"),
                          F.explode(F.sequence(F.lit(1).cast("long"), "n"))).select("items")
    model = FPGrowth(itemsCol="items", minSupport=min_support, minConfidence=min_confidence).fit(baskets)
    consequent = F.col("consequent")[0]
    found = (model.associationRules.where(consequent.startswith("verdict:"))
             .select(F.array_sort("antecedent").alias("items"), F.substring(consequent, 9, 1 << 20).alias("verdict"),
                     "confidence", "support"))
    return alone.unionByName(found).checkpoint(), items


def match_rules(token_sets: DataFrame, rules: DataFrame, items: DataFrame) -> DataFrame:
    """The mined verdict of each distinct ``tokens`` of ``token_sets`` that a rule fits: (tokens, mined)."""
    index = rules.select(F.explode("items").alias("item"), F.size("items").alias("needed"),
                         F.col("items").alias("rule"), "verdict", "confidence", "support")
    if rules.count() <= BROADCAST_RULES:
        index = F.broadcast(index)
    sets = items_of(token_sets.select("tokens").distinct(), items)
    hits = (sets.select("tokens", F.explode("items").alias("item")).join(index, "item")
            .groupBy("tokens", "rule", "verdict", "needed", "confidence", "support").agg(F.count("*").alias("found"))
            .where(F.col("found") == F.col("needed")))
    strongest = F.max_by("verdict", F.struct("confidence", "support", "rule", "verdict"))
    return hits.groupBy("tokens").agg(strongest.alias("mined"))


def judge_urls(urls: DataFrame, rules: dict[str, str], url: str = "url", default: str = "allow") -> DataFrame:
    """Add host, path, rule and verdict to each row; columns of these names are replaced.

    URLs that a host rule fits are also the labelled ones that combinations are mined from.
    """
    shared_dir(urls.sparkSession)
    kept = urls.drop("host", "path", "rule", "verdict")
    parsed = kept.withColumns({"host": url_host(F.col(url)), "path": url_path(F.col(url))})
    ruled = parsed.withColumn("rule", host_rule(F.col("host"), F.col("path"), rules))
    verdict_of = F.create_map(*[F.lit(x) for pair in rules.items() for x in pair])
    tokens = url_tokens(F.col("host"), F.col("path"))
    seen = ruled.select(tokens.alias("tokens"), "rule")
    mined, items = mine_rules(seen.where(F.col("rule").isNotNull()).select("tokens", verdict_of[F.col("rule")].alias("verdict")))
    sets = seen.where(F.col("rule").isNull()).groupBy("tokens").agg(F.count("*").alias("rows")).checkpoint()
    verdicts = (sets.join(match_rules(sets, mined, items), "tokens", "left")
                .select(F.col("tokens").alias("_tokens"), "rows", F.col("mined").alias("_mined")).checkpoint())
    judged = lookup(ruled.where(F.col("rule").isNull()).withColumn("_tokens", tokens), verdicts, ["_tokens"], "rows")
    return (ruled.where(F.col("rule").isNotNull()).withColumn("verdict", verdict_of[F.col("rule")])
            .unionByName(judged.withColumn("verdict", F.coalesce("_mined", F.lit(default))).drop("_tokens", "_mined", "rows")))
