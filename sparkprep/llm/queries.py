"""The corpus operators applied to the tables of a data folder.

Each query reads its whole table and returns one row per document or page.
"""

from __future__ import annotations

import hashlib
import os

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkprep.jobs import read_table
from sparkprep.llm import (decontaminate, html_text, jaccard_join, mixing, quality, suffix_dedup, token_alignment,
                           token_counts, token_files, url_filter)
from sparkprep.session import new_work_dir

#: Scores from which on a document counts as good.
GOOD_QUALITY = 0.3
#: The token written after each document.
END_OF_DOCUMENT = 0
#: Tokens that fit into a context.
TOKEN_LIMIT = 512
#: Shares that a mix of the source texts aims at.
MIX_TARGETS = {"source": {"web": 0.4, "books": 0.3, "forum": 0.1, "manuals": 0.2}, "language": {"en": 0.5, "de": 0.3, "fr": 0.2},
               "topic": {"science": 0.3, "law": 0.2, "health": 0.3, "sport": 0.2}}
#: How near the report's shares come to their targets, as a part of these.
MIX_TOLERANCE = 1e-7
#: Site rules: host and start of the path, with their verdict.
URL_RULES = {"com/": "allow", "example.com/en/": "block", "www.example.com/en/": "allow", "net/es/": "block",
             "net/fr/": "block"}


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of each document; every fifth, by a checksum of its id, is held out from training."""
    documents, labels = read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    trees = quality.train(documents, labels.where(~held_out))
    return (documents.select("doc_id", held_out.alias("held_out"), quality.quality_score(trees, F.col("text")).alias("score"))
            .withColumn("predicted", (F.col("score") >= GOOD_QUALITY).cast("int")))


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents stay when sources, languages and topics are mixed to their target shares."""
    return mixing.mix_documents(read_table(spark, data_dir, "documents")).select(
        "doc_id", "source", "lang", "topic", "tokens", "keep_probability", "kept")


def source_mix_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of tokens by source, language and topic, before and after mixing to the target shares."""
    tokens = F.coalesce(F.regexp_count("text", F.lit(r"(?U)\S+")), F.lit(0)).cast("long")
    axes = list(MIX_TARGETS)
    cells = (read_table(spark, data_dir, "source_texts").groupBy(*axes).agg(F.sum(tokens).alias("tokens"))
             .withColumns({f"_{axis}": F.coalesce(F.concat(F.lit("="), axis), F.lit("missing")) for axis in axes}).checkpoint())
    targets = {f"_{axis}": mixing.given_targets(spark, f"_{axis}", shares) for axis, shares in MIX_TARGETS.items()}
    fitted, off = mixing.rake(cells.where("tokens > 0").select(*targets, "tokens"), targets, MIX_TOLERANCE)
    after = F.coalesce("weight", F.lit(0.0)) if off <= MIX_TOLERANCE else F.lit(None).cast("double")
    whole = cells.agg(F.sum("tokens")).first()[0] or 1
    return cells.join(fitted.select(*targets, "weight"), list(targets), "left").select(
        *axes, "tokens", (F.col("tokens") / whole).alias("share_before"), after.alias("share_after"))


def document_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document consists of byte strings that occur elsewhere too, and a digest of the rest."""
    @F.pandas_udf("n_bytes long, n_removed long, n_spans long, kept_sha256 string")
    def digest(texts: pd.Series, spans: pd.Series) -> pd.DataFrame:
        out = []
        for text, found in zip(texts, spans):
            data, runs = suffix_dedup.encode(text), suffix_dedup.removed_runs(found)
            kept = suffix_dedup.keep_unrepeated(data, runs)
            out.append((len(data), len(data) - len(kept), len(runs), hashlib.sha256(kept).hexdigest()))
        return pd.DataFrame(out, columns=["n_bytes", "n_removed", "n_spans", "kept_sha256"])

    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return suffix_dedup.with_spans(documents).select("doc_id", digest("text", "_spans").alias("r")).select("doc_id", "r.*")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of each document that lie in benchmark passages, and the items these come from."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    found = decontaminate.with_benchmark_hits(documents, read_table(spark, data_dir, "benchmark"), name="r")
    return found.select("doc_id", "r.n_words", "r.n_hit", F.size("r.items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("r.items", ","), 256).alias("items_sha256"),
                        (F.col("r.n_hit") > 0).alias("contaminated"))


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents linked by sharing nine tenths of their three-word shingles."""
    return jaccard_join.near_duplicates(read_table(spark, data_dir, "documents"), shingle_words=3, percent=90)


def document_tokens(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokens of each document; the tokenizer folder defaults to the one TOKENIZER_DIR names."""
    documents = read_table(spark, data_dir, "documents")
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return (documents.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
                             token_counts.token_counter(documents, path).alias("n_tokens"))
            .withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT))


def document_token_files(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Place, length and checksum of each document's token ids, read back from the files that hold them."""
    files = new_work_dir(spark, "token-files")
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    token_files.write_token_files(read_table(spark, data_dir, "documents"), path, files, END_OF_DOCUMENT)
    return token_files.read_token_files(spark, files).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def aligned_documents(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """How the tokens of two tokenizers overlap in each document, with a digest of the groups they form."""
    byte_bpe, pieces = (os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)
                        for name in ("byte_bpe_50k.json", "piece_bpe_32k.model"))
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    return token_alignment.align_documents(
        read_table(spark, data_dir, "documents"), byte_bpe, pieces, groups=digest).withColumnRenamed("groups", "groups_sha256")


def page_url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each page's URL is allowed, by site rules and by rules mined from the URLs those decide."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    return url_filter.judge_urls(pages, URL_RULES).select("page_id", "host", "path", "rule", "verdict")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of each page."""
    return (read_table(spark, data_dir, "pages").select("page_id", "url", html_text.extract_text("html").alias("text"))
            .withColumn("n_chars", F.char_length("text").cast("long")))
