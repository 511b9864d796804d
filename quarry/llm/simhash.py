"""Near-duplicate groups from 64-bit SimHash fingerprints by multi-index hashing.

Two fingerprints that differ in at most three bits differ in at most one bit
in one of their halves.  So each half is a table key, every fingerprint looks
up its half and the halves one bit away, and the full distance decides.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.components import connected_components
from quarry.llm.corpus import id_and_text, slices
from quarry.session import checkpoint, ship_package

HALF = 32
MAX_BITS = 3
FLIPS = [1 << i for i in range(HALF)]
DOUBLE_FLIPS = [a | b for a, b in combinations(FLIPS, 2)]


def fingerprint(text: str | None, words_per_shingle: int = 3) -> int:
    """SimHash of a text: a bit is set if it is in over half of the shingle hashes.

    A-Z are lower-cased and words end at ASCII white space.  A text of fewer
    words than a shingle is one shingle; a text without words gives zero.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    if len(words) < words_per_shingle:
        hashes = [xxhash.xxh64_intdigest(joined, 42)]
    else:
        starts = np.zeros(len(words) + 1, np.int64)
        np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1, out=starts[1:])
        at = starts.tolist()
        hashes = [xxhash.xxh64_intdigest(joined[a:b - 1], 42) for a, b in zip(at, at[words_per_shingle:])]
    set_bits = np.zeros(64, np.int64)
    for i in range(0, len(hashes), 1 << 16):
        part = np.array(hashes[i:i + (1 << 16)], ">u8").view(np.uint8).reshape(-1, 8)
        set_bits += np.unpackbits(part, axis=1).sum(0, dtype=np.int64)
    return int(np.packbits(set_bits * 2 > len(hashes)).view(">u8")[0])


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 words_per_shingle: int = 3) -> DataFrame:
    """``doc_id`` and ``fingerprint`` (as a signed long) of every row."""
    ship_package(docs.sparkSession)

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            prints = [fingerprint(t, words_per_shingle) for t in batch.column(1).to_pylist()]
            yield pa.record_batch([batch.column(0), pa.array(np.array(prints, np.uint64).view(np.int64))],
                                  ["doc_id", "fingerprint"])

    rows = id_and_text(docs, id_col, text_col)
    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(compute, f"doc_id {kind}, fingerprint long")


def _masks(values: list[int]):
    return F.from_json(F.lit(str(values)), "array<long>")


def near_pairs(prints: DataFrame, crowded: int = 256) -> DataFrame:
    """Links ``a``, ``b`` that connect all fingerprints at most three bits apart.

    ``prints`` holds distinct values in ``fingerprint``.  Every link is a true
    one.  Where more than ``crowded`` fingerprints share a half, their pairs
    would grow with the square of that number; there, :func:`_crowded_links`
    connects the same fingerprints with a number of links in proportion.
    """
    low = F.col("fingerprint").bitwiseAND(F.lit((1 << HALF) - 1))
    high = F.shiftrightunsigned("fingerprint", HALF)
    halves = prints.select("fingerprint", F.explode(F.array(
        F.struct(F.lit(0).alias("side"), low.alias("key"), high.alias("rest")),
        F.struct(F.lit(1).alias("side"), high.alias("key"), low.alias("rest")))).alias("h")).select("fingerprint", "h.*")
    halves = checkpoint(halves)
    full = checkpoint(halves.groupBy("side", "key").count().where(F.col("count") > crowded).select("side", "key"))
    # Of two halves one bit apart, the one without the bit looks up the other.
    probes = halves.select(F.col("fingerprint").alias("a"), "side", "key", F.explode(_masks([0, *FLIPS])).alias("m")).where(
        F.col("key").bitwiseAND(F.col("m")) == 0).select("a", "side", F.col("key").bitwiseOR(F.col("m")).alias("key"),
                                                       (F.col("m") == 0).alias("same"))
    table = halves.join(full, ["side", "key"], "left_anti").select(F.col("fingerprint").alias("b"), "side", "key")
    pairs = probes.join(table, ["side", "key"]).where(
        (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= MAX_BITS) & (~F.col("same") | (F.col("a") < F.col("b"))))
    pairs = pairs.select("a", "b")
    return pairs if full.isEmpty() else pairs.unionByName(_crowded_links(halves, full))


def _crowded_links(halves: DataFrame, full: DataFrame) -> DataFrame:
    """Links of the fingerprints in crowded halves, through shared neighbours.

    Members of a crowded half are at most three bits apart in the other half
    exactly if some value lies within one bit of the one and two of the other.
    A fingerprint whose half is one bit off may differ in two more bits, so it
    and the member lie within one bit of some value.  Around each value, all
    are linked to one member within one bit of it.
    """
    rest = F.col("rest")
    members = halves.join(full, ["side", "key"])
    outside = halves.select("fingerprint", "side", "rest", F.explode(_masks(FLIPS)).alias("m"), "key").withColumn(
        "key", F.col("key").bitwiseXOR(F.col("m"))).join(full, ["side", "key"])

    def around(rows: DataFrame, masks: list[int], centre: bool) -> DataFrame:
        return rows.select("side", "key", "fingerprint", F.explode(_masks(masks)).alias("m"), "rest").select(
            "side", "key", rest.bitwiseXOR(F.col("m")).alias("value"), "fingerprint", F.lit(centre).alias("centre"))

    near = around(members, [0, *FLIPS], True).unionByName(around(members, DOUBLE_FLIPS, False)).unionByName(
        around(outside, [0, *FLIPS], False))
    place = ["side", "key", "value"]
    centres = near.where("centre").groupBy(*place).agg(F.min("fingerprint").alias("a"))
    return near.join(centres, place).where("a != fingerprint").select("a", F.col("fingerprint").alias("b"))


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    words_per_shingle: int = 3, crowded: int = 256) -> DataFrame:
    """The near-duplicate group of every document.

    Returns ``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id``,
    the smallest id that is reachable over fingerprints at most three bits
    apart.  Texts without words (null, empty, white space) have fingerprint
    zero and are linked like others.  Other columns are ignored.
    """
    prints = checkpoint(fingerprints(docs, id_col, text_col, words_per_shingle))
    distinct = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first"))
    distinct = checkpoint(distinct)
    roots = connected_components(near_pairs(distinct.select("fingerprint"), crowded))
    rooted = distinct.join(roots, distinct.fingerprint == roots.node, "left").select(
        "fingerprint", "first", F.coalesce("root", "fingerprint").alias("root"))
    smallest = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    groups = rooted.join(smallest, "root").select("fingerprint", "component_id")
    return prints.join(groups, "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def keep_one_of_each_group(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                           words_per_shingle: int = 3) -> DataFrame:
    """``docs`` with only the first document of every near-duplicate group.

    Rows that repeat an id stay or go together; rows without an id always stay.
    """
    gone = near_duplicates(docs, id_col, text_col, words_per_shingle).where(
        "doc_id != component_id").select(F.col("doc_id").alias("gone_id"))
    return docs.join(gone, docs[id_col] == gone.gone_id, "left_anti")
