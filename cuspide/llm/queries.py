"""Corpus jobs: each applies one operator to a whole table and returns its result."""

from __future__ import annotations

import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cuspide.llm import language_id, line_quality, warc
from cuspide.llm.chat_roles import repair_roles
from cuspide.llm.collocations import collocations
from cuspide.llm.decontamination import find_contamination, is_contaminated
from cuspide.llm.licenses import find_licenses
from cuspide.llm.line_dedup import drop_common_lines
from cuspide.llm.near_duplicates import Similarity, near_duplicates
from cuspide.llm.packing import pack_documents
from cuspide.llm.pseudonyms import count_personal, pseudonymised
from cuspide.llm.vector_duplicates import near_duplicate_vectors


def _table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir.rstrip('/')}/{name}.parquet")


def common_line_removal(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per document, its lines, those that ten or more documents share, and a digest of the rest."""
    docs = _table(spark, source_dir, "documents").select("doc_id", "text")
    return drop_common_lines(docs).select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def line_quality_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per document, its word and repetition counts and whether the quality filter keeps it."""
    docs = _table(spark, source_dir, "documents").select("doc_id", "text")
    field = line_quality.fit(docs, _table(spark, source_dir, "labels"))
    verdict = docs.select("doc_id", line_quality.quality(F.col("text"), field).alias("verdict"))
    return verdict.select("doc_id", "verdict.*")


def benchmark_contamination(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per document, the words and evaluation items found in 13-word windows, and the verdict."""
    docs = _table(spark, source_dir, "documents").select("doc_id", "text")
    found = find_contamination(docs, _table(spark, source_dir, "benchmark"))
    return found.select(
        "doc_id",
        "found.n_words",
        "found.n_hit",
        F.size("found.items").cast("long").alias("n_items"),
        F.sha2(F.array_join("found.items", ","), 256).alias("items_sha256"),
        is_contaminated(F.col("found")).alias("contaminated"),
    )


def packed_sequences(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's pieces with their place in sequences of at most 2048 tokens."""
    return pack_documents(_table(spark, source_dir, "documents"))


def document_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """The predicted language of every document, learned from three quarters of them."""
    docs = _table(spark, source_dir, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))
    model = language_id.learn(docs.where(~held_out))
    found = docs.select("doc_id", held_out.alias("held_out"), language_id.language(F.col("text"), model).alias("found"))
    return found.select("doc_id", "held_out", "found.*")


def near_duplicate_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per document, the group of documents with at least 80 percent of word pairs in common."""
    return near_duplicates(_table(spark, source_dir, "documents"), Similarity(words=2))


def archived_pages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write every page as a WARC record, give each record its own gzip member, and read all back by the index."""
    pages = _table(spark, source_dir, "pages").select(F.col("page_id").alias("id"), "url", F.col("html").alias("payload"))
    index = warc.normalise(spark, warc.write_archives(warc.find_revisits(pages)))
    page = lambda name: F.regexp_extract(name, "^<urn:page:(.*)>$", 1).try_cast("long")
    return warc.read_records(index).select(
        page("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", page("refers_to").alias("refers_to")
    )


def repaired_conversations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every conversation turn with its role in the repaired order and its part of the rendered conversation."""
    return repair_roles(_table(spark, source_dir, "conversations"))


def licensed_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every licence found in a document, with its best similarity to a template."""
    return find_licenses(_table(spark, source_dir, "documents"))


def pseudonymised_documents(spark: SparkSession, source_dir: str, key: str | None = None) -> DataFrame:
    """Every document with personal values replaced, and how many values were looked at.

    The secret key is ``key`` or the session's setting ``spark.cuspide.pseudonymKey``.  Without
    either, a new random key links equal values within this result only.
    """
    key = key or spark.conf.get("spark.cuspide.pseudonymKey", None) or secrets.token_hex(32)
    docs = _table(spark, source_dir, "documents")
    return docs.select("doc_id", pseudonymised(F.col("text"), key).alias("text"), count_personal(F.col("text")).alias("n_values"))


def phrase_collocations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each language's 2,000 phrases of two to four words that hold together most."""
    return collocations(_table(spark, source_dir, "documents"))


def near_duplicate_embeddings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per embedding, the number of others with its label and a cosine of at least 0.98, and its group."""
    return near_duplicate_vectors(_table(spark, source_dir, "embeddings"))
