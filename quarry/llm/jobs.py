"""The corpus operators over whole tables: ``job(spark, data_dir) -> DataFrame``.

Each job reads its tables, calls one operator with production settings and
returns ids, decisions and digests instead of texts, so that results of two
runs can be compared quickly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm import (conversations, exact_dedup, language_id, packing, phrase_index, secret_scan, sentence_spans,
                        sharding, simhash, suffix_dedup, toxicity)
from quarry.sources.tables import read_table

TOKENIZER = "word_bpe_49k.json"
TOXIC_FROM = 0.3
SHARDS = [f"shard-{i:03d}" for i in range(100)]


def fold(doc_id, folds: int):
    """A fixed fold of each document, by the CRC-32 of its id as text."""
    return F.pmod(F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")), F.lit(folds))


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into sequences of 4096 tokens; one row per piece."""
    pieces = packing.pack_with_tokenizer(read_table(spark, data_dir, "documents"), TOKENIZER)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document; a quarter of the labels is held out of training."""
    docs, labels = read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    model = toxicity.learn(docs.select("doc_id", "text"), labels.where(fold(F.col("doc_id"), 4) != 2))
    return toxicity.score(docs, model).select(
        "doc_id", (fold(F.col("doc_id"), 4) == 2).alias("held_out"), "score",
        (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"))


def rendered_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render all logged conversations that are not snapshots of longer ones."""
    return conversations.format_conversations(read_table(spark, data_dir, "conversations"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language; a fifth of the documents is held out of training."""
    docs = read_table(spark, data_dir, "documents")
    model = language_id.learn(docs.where(fold(F.col("doc_id"), 5) != 0))
    return language_id.identify(docs, model).select(
        "doc_id", (fold(F.col("doc_id"), 5) == 0).alias("held_out"), F.col("language").alias("lang_pred"), "score")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate group of every document."""
    return simhash.near_duplicates(read_table(spark, data_dir, "documents"))


def documents_without_repeated_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without 50-byte strings that occur in an earlier one."""
    return suffix_dedup.remove_repeated_strings(read_table(spark, data_dir, "documents")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document lie in ten-word phrases of the benchmark."""
    found = phrase_index.contamination(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
    return found.select("doc_id", F.col("n_words").cast("long"), F.col("n_hit").cast("long"),
                        F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"))


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents without the passages that occur in an earlier one."""
    return sentence_spans.remove_repeated_spans(read_table(spark, data_dir, "documents"))


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which document of each group of equal texts stays."""
    return exact_dedup.exact_duplicates(read_table(spark, data_dir, "documents"))


def sharded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents with their place among a hundred shards."""
    return sharding.assign_shards(read_table(spark, data_dir, "documents"), SHARDS)


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where every document holds secrets: counts by kind, and all spans as text."""
    def listed(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")

    def counted(kind: str):
        return F.size(F.filter("spans", lambda s: s.kind == kind)).cast("long").alias(f"n_{kind}")

    formed = F.filter("spans", lambda s: s.kind != "token")
    return secret_scan.find_secrets(read_table(spark, data_dir, "documents")).select(
        "doc_id", *map(counted, secret_scan.KINDS[:3]),
        F.sha2(listed(formed).cast("binary"), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))
