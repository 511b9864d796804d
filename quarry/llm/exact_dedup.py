"""Exact duplicate removal with a separate path for heavy digests.

A text that makes up a large share of the corpus would send all its copies to
one shuffle partition.  A Misra-Gries pass finds every digest that could be so
frequent, an exact count verifies them and picks the row that stays, and those
few winners are broadcast, so their copies are settled where they are read.
Only the remaining digests are shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.llm.corpus import ascii_lower, id_and_text
from quarry.session import checkpoint


def text_digest(text):
    """SHA-256 of a text after lower-casing A-Z; null counts as empty."""
    return F.sha2(ascii_lower(F.coalesce(text, F.lit(""))).cast("binary"), 256)


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     heavy_share: float = 0.001) -> DataFrame:
    """Which document of each group of equal texts stays.

    Returns one row per input row: ``doc_id``, ``keep_id`` (the largest id of
    its group), ``group_size``, ``kept`` and ``text_sha256``.  Null and empty
    texts are equal.  Rows that repeat an id within a group are the same
    document: they stay or go together.  A null id stays only where its group
    has no other.  Other columns of ``docs`` are ignored; an empty table gives
    an empty result.  At most ``1 / heavy_share`` digests are broadcast.
    """
    digests = checkpoint(id_and_text(docs, id_col, text_col).select(
        "doc_id", text_digest(F.col("text")).alias("text_sha256")))
    winner = [F.max("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size")]

    frequent = digests.stat.freqItems(["text_sha256"], heavy_share).select(
        F.explode("text_sha256_freqItems").alias("text_sha256"))
    heavy = checkpoint(digests.join(F.broadcast(frequent), "text_sha256", "left_semi")
                       .groupBy("text_sha256").agg(*winner).where("group_size > 1"))

    settled = digests.join(F.broadcast(heavy), "text_sha256")
    others = digests.join(F.broadcast(heavy), "text_sha256", "left_anti")
    groups = others.groupBy("text_sha256").agg(*winner)
    light = others.join(groups, "text_sha256")
    return settled.unionByName(light).select(
        "doc_id", "keep_id", "group_size",
        F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256")


def drop_exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                          heavy_share: float = 0.001) -> DataFrame:
    """``docs`` with only the row of each text that :func:`exact_duplicates` keeps.

    Of rows that repeat the id and text of the kept one, one stays.
    """
    gone = (exact_duplicates(docs, id_col, text_col, heavy_share).where(~F.col("kept"))
            .select(F.col("doc_id").alias("gone_id"), F.col("text_sha256").alias("gone_text")).distinct())
    key = [F.struct(docs[id_col]), text_digest(docs[text_col])]
    left = docs.join(gone, (key[0] == F.struct("gone_id")) & (key[1] == gone.gone_text), "left_anti")
    repeat = F.row_number().over(Window.partitionBy(*key).orderBy(F.lit(0)))
    return left.select("*", repeat.alias("__repeat")).where("__repeat = 1").drop("__repeat")
