"""Runnable jobs over a data folder: each applies one operator to whole tables and returns a row for each of their rows or findings.

Texts are returned as digests, so that results can be compared and stay small; the operators themselves return texts,
spans and ids.
"""

from __future__ import annotations

import os
import string

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.llm import (byte_bpe, chat, decontamination, embedding_whitening, html_text, merkle_manifest, quality_classifier,
                          quality_rules, sampled_shards, secret_scan, similarity_join, url_filter, warc)
from tripmart.sources.tables import new_work_dir

#: Hosts and paths that are allowed or blocked whatever else a URL contains.
URL_RULES = (url_filter.Rule("com", "/", True), url_filter.Rule("example.com", "/en/", False), url_filter.Rule("www.example.com", "/en/", True),
             url_filter.Rule("net", "/es/", False), url_filter.Rule("net", "/fr/", False))


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def ranks(spark: SparkSession, folder: str | None = None) -> dict[bytes, int]:
    """Ranks of the 50k byte vocabulary in a folder of tokenizers, by default TOKENIZER_DIR."""
    return byte_bpe.read_ranks(spark, f"{folder or os.environ['TOKENIZER_DIR']}/byte_bpe_50k.tiktoken")


def secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets of every document: counts by form, all spans, and a digest of the spans of known forms."""
    docs = _table(spark, folder, "documents")
    found = secret_scan.scan(docs, secret_scan.limits(docs)).select("doc_id", "secrets")
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == secret_scan.KINDS.index(kind))).cast("long")
    known = F.filter("secrets", lambda s: s["kind"] < secret_scan.KINDS.index("random"))
    return found.select("doc_id", count("assign").alias("n_assign"), count("access").alias("n_access"), count("hex").alias("n_hex"),
                        F.sha2(secret_scan.listed(known), 256).alias("base_sha256"), secret_scan.listed(F.col("secrets")).alias("spans"),
                        count("random").alias("n_random"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Class and number of links of every document among its near duplicates."""
    return similarity_join.similar_documents(_table(spark, folder, "documents")).select("doc_id", "class_id", "n_links", "n_copies")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that contain a benchmark item, also an edited one, with the score of the alignment."""
    found = decontamination.find(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))
    return found.select("doc_id", "item_id", "score", "last_word")


def token_digests(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Number and digest of the token ids of every document, and the digest of the text decoded from them."""
    coded = byte_bpe.round_trip(_table(spark, folder, "documents").select("doc_id", "text"), ranks(spark, tokenizers), decoded="text")
    return coded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
                        F.sha2("text", 256).alias("decoded_sha256"))


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Format conversations given by turn; turns and trained texts are read back from the formatted text."""
    done = chat.formatted(chat.turns(chat.records(conversations)))
    turns = chat.read_back(F.col("formatted"))
    trained = F.array_join(F.transform(F.filter("segments", lambda s: s["trained"]), lambda s: chat.unescaped(s["text"])), "")
    return (done.select("conv_id", turns.alias("turns"), trained.alias("trained"), F.length("formatted").cast("long").alias("formatted_chars"))
            .select("conv_id", F.size("turns").cast("long").alias("n_turns"),
                    F.sha2(F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), ""), 256).alias("turns_sha256"),
                    F.length("trained").cast("long").alias("loss_chars"), F.sha2("trained", 256).alias("loss_sha256"), "formatted_chars"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document by a classifier that learns from the labels of four in five ids."""
    docs, labels = _table(spark, folder, "documents"), _table(spark, folder, "labels")
    held_out = quality_classifier.fold(F.col("doc_id")) == 0
    model = quality_classifier.fit(docs, labels.where(~held_out))
    return quality_classifier.score(docs.select("doc_id", "text"), *model).select(
        "doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Host, path, fitting rule and verdict of every page's URL."""
    return url_filter.judge(_table(spark, folder, "pages").select("page_id", "url"), URL_RULES).select(
        "page_id", "host", "path", "rule", "verdict", "strict_hits", "soft_hits")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Measures of every document and whether the quality rules keep it."""
    docs = _table(spark, folder, "documents").select("doc_id", "text", "lang")
    return quality_rules.judge(docs, quality_rules.fit(docs), drop=["text"]).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "log_perplexity", "fitted_perplexity")


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages as WARC archives in a new folder below the checkpoint folder, and list what the archives hold."""
    archives = new_work_dir(spark, "archived_pages")
    warc.write(_table(spark, folder, "pages"), archives)
    return warc.read(spark, archives).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def main_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every page."""
    pages = html_text.extract(_table(spark, folder, "pages").select("page_id", "url", "html"))
    return pages.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Up to 16 whitened components of every usable embedding, one row for each, with the share of the variance that they explain."""
    vectors = _table(spark, folder, "embeddings").select("vec_id", "embedding")
    model = embedding_whitening.fit(vectors)
    found = embedding_whitening.whiten(vectors, model).select("vec_id", "deviation", F.posexplode("whitened").alias("place", "whitened"))
    explained = F.array(*map(F.lit, model.explained.tolist())).cast("array<double>")
    return found.select("vec_id", (F.col("place") + 1).alias("component"), F.lit(model.n).cast("long").alias("n"), "deviation", "whitened",
                        F.get(explained, F.col("place")).alias("explained"), F.lit(model.identity_error).alias("identity_error"))


def manifest_proofs(spark: SparkSession, folder: str) -> DataFrame:
    """Prove every document against the manifest of all, one tree for each language, after a third of the texts were tampered with.

    Tampering turns the capital letters A to Z of a text into small ones; a text without them stays as it is, and so does its proof.
    """
    docs = _table(spark, folder, "documents")
    fields = lambda text: [docs["doc_id"], docs["source"], docs["lang"], docs["n_chars"], text]
    small = F.translate(docs["text"], string.ascii_uppercase, string.ascii_lowercase)
    tampered = F.crc32(docs["doc_id"].cast("string")) % 3 == 0
    rows = docs.select("doc_id", "lang", merkle_manifest.leaf(*fields(docs["text"])).alias("leaf"), F.when(tampered, merkle_manifest.leaf(*fields(small))).alias("now"))
    found = merkle_manifest.build(rows, "lang", "doc_id", "leaf").proofs()
    return (found.select("row.doc_id", "row.leaf", "subroot", "root", F.sha2(merkle_manifest.siblings(F.col("path")), 256).alias("proof_sha256"),
                         merkle_manifest.folded(F.coalesce("row.now", "row.leaf"), F.col("path")).alias("folded_root"))
            .withColumn("verified", F.col("folded_root") == F.col("root")))


def balanced_shards(spark: SparkSession, folder: str, shards: int = 24) -> DataFrame:
    """Shard and slot of every document, so that all shards hold nearly the same number of bytes."""
    docs = _table(spark, folder, "documents")
    text = F.coalesce(docs["text"], F.lit(""))
    records = docs.select("doc_id", (F.octet_length(text) + 8).cast("long").alias("size"), F.crc32(text).alias("text_crc32"), F.xxhash64(text).alias("key"))
    found = sampled_shards.assign(records, records["key"], F.xxhash64(records["doc_id"]), records["size"], shards)
    return found.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
