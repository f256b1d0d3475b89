"""The operators applied to whole tables of a folder.

Every job takes a session and the folder that holds the Parquet tables
``documents``, ``pages`` or ``conversations``, and returns one row per document
(or page, or piece) with its results; nothing is sampled or cut short.
"""

from __future__ import annotations

import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weblens.llm import (
    near_duplicates,
    packing,
    piece_encoding,
    pseudonyms,
    quality_rules,
    ranked_search,
    repeated_passages,
    secret_scan,
    similarity_join,
    token_alignment,
    web_archive,
)
from weblens.session import new_work_dir
from weblens.sources.tables import table_path

KEY_CONF = "spark.weblens.pseudonymKey"


def documents(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(table_path(root, "documents"))


def pseudonym_key(spark: SparkSession) -> str:
    """The key in ``spark.weblens.pseudonymKey``.  Where none is set, the session
    gets a random one: its pseudonyms can't be turned back, nor linked with those
    of other sessions."""
    if not spark.conf.get(KEY_CONF, ""):
        spark.conf.set(KEY_CONF, secrets.token_hex(32))
    return spark.conf.get(KEY_CONF)


def quality_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Every document's measures, failed rules as bits, and whether it stays."""
    ledger = quality_rules.with_ledger(documents(spark, root).select("doc_id", "text")).drop("text")
    base_failed = ~quality_rules.passes(quality_rules.BASE)
    return ledger.select("doc_id", *[F.col(f"ledger.{m}") for m in quality_rules.MEASURES[:5]], base_failed.alias("base_failed"),
                         quality_rules.passes(quality_rules.FULL).alias("kept"), F.col("ledger.failed").alias("failed_rules"))


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Every document's secrets: counts, and spans as ``kind:start:end``."""
    base = ["assign", "access", "hex"]
    found = secret_scan.with_secrets(documents(spark, root).select("doc_id", "text"))
    of = lambda *kinds: F.filter("secrets", lambda s: s["kind"].isin(*kinds))
    joined = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    return found.select("doc_id", *[F.size(of(k)).cast("long").alias(f"n_{k}") for k in base],
                        F.sha2(joined(of(*base)), 256).alias("base_sha256"), joined(F.col("secrets")).alias("spans"))


def documents_with_pseudonyms(spark: SparkSession, root: str) -> DataFrame:
    """Every document with its personal data replaced, by the key of :func:`pseudonym_key`."""
    return pseudonyms.with_pseudonyms(documents(spark, root).select("doc_id", "text"), pseudonym_key(spark))


def document_pieces(spark: SparkSession, root: str) -> DataFrame:
    """Every document's SentencePiece ids, and whether decoding them restores
    the text (it can't where the text holds the model's own space sign)."""
    encoded = piece_encoding.with_round_trip(documents(spark, root).select("doc_id", "text"))
    return encoded.select("doc_id", F.size("ids").cast("long").alias("n_ids"), "ids", (F.col("decoded") == F.coalesce("text", F.lit(""))).alias("restored"))


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every piece of every document with its place in a training sequence."""
    return packing.pack(documents(spark, root)).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def documents_without_repeats(spark: SparkSession, root: str) -> DataFrame:
    """Every document without the passages that stand in an earlier one."""
    return repeated_passages.without_repeats(documents(spark, root).select("doc_id", "text")).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def near_duplicate_classes(spark: SparkSession, root: str) -> DataFrame:
    """Every document's class of near duplicates, and whether it stands for it."""
    return near_duplicates.near_duplicate_classes(documents(spark, root)).withColumn("kept", F.col("doc_id") == F.col("class_id"))


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Writes all pages to archives in the shared folder and returns the index
    read back from them."""
    path = new_work_dir(spark, "archives")
    web_archive.write_archives(spark.read.parquet(table_path(root, "pages")), path)
    return web_archive.capture_index(spark, path).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url_key", "captured_at")


def benchmark_matches(spark: SparkSession, root: str) -> DataFrame:
    """The ten documents most like each benchmark item, to see which hold it."""
    return ranked_search.best_documents(spark.read.parquet(table_path(root, "benchmark")), documents(spark, root))


def aligned_tokens(spark: SparkSession, root: str) -> DataFrame:
    """How two tokenizers' tokens of every document relate."""
    return token_alignment.with_alignment(documents(spark, root))


def similar_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document's component of texts that share most four-word shingles."""
    return similarity_join.similar_documents(documents(spark, root))
