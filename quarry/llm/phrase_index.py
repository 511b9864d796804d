"""Benchmark decontamination with a distributed positional inverted index.

The corpus is indexed in segments of whole documents.  A segment lists, for
each term, the positions where it occurs.  To find a phrase, its rarest term's
list is shifted to the phrase's start and intersected with the lists of the
other terms, from rare to common.  Every segment answers on its own, so
neither building nor searching shuffles any text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.llm.corpus import id_and_text, slices, stored
from quarry.session import ship_package

#: Word characters are 0-9, letters and everything beyond ASCII; others separate words.
WORDS = bytes(c | 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c >= 128 else 32 for c in range(256))
SEGMENT_BYTES = 4 << 20
#: Free positions between documents, so that no phrase runs from one into the next.
GAP = 64
INDEX = "doc_ids array<{kind}>, first array<int>, n_words array<int>, terms binary, starts binary, positions binary"


def words_of(text: str | None) -> list[bytes]:
    """The lower-cased words of a text; null has none."""
    return (text or "").encode().translate(WORDS).split()


def term_id(word: bytes) -> int:
    return xxhash.xxh3_64_intdigest(word)


def build_index(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Index every text; one row per segment of about four megabytes.

    ``doc_ids``, ``first`` and ``n_words`` say where each document lies.
    ``terms`` holds the sorted term hashes (unsigned 64-bit), ``starts`` where
    each term's list begins in ``positions`` (both 32-bit), with one more entry
    at the end.  The table is stored in the shared folder.
    """
    ship_package(docs.sparkSession)

    def segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[bytes, int] = {}
        for batch in slices(batches, max_bytes=SEGMENT_BYTES):
            sizes, ids = [], []
            for text in batch.column(1).to_pylist():
                words = words_of(text)
                for w in set(words).difference(known):
                    known[w] = term_id(w)
                ids.append(np.fromiter(map(known.__getitem__, words), np.uint64, len(words)))
                sizes.append(len(words))
            if len(known) > 400_000:
                known = {}
            sizes = np.array(sizes, np.int64)
            first = np.cumsum(sizes + GAP) - sizes - GAP
            at = np.repeat(first - (np.cumsum(sizes) - sizes), sizes) + np.arange(sizes.sum())
            flat = np.concatenate(ids)
            order = np.argsort(flat, kind="stable")
            terms, starts = np.unique(flat[order], return_index=True)
            columns = [[batch.column(0).to_pylist()], [first.tolist()], [sizes.tolist()], [terms.tobytes()],
                       [np.append(starts, len(flat)).astype(np.int32).tobytes()], [at[order].astype(np.int32).tobytes()]]
            types = [pa.list_(batch.schema.field(0).type), pa.list_(pa.int32()), pa.list_(pa.int32())] + 3 * [pa.binary()]
            yield pa.record_batch([pa.array(c, t) for c, t in zip(columns, types)],
                                  ["doc_ids", "first", "n_words", "terms", "starts", "positions"])

    rows = id_and_text(docs, id_col, text_col)
    return stored(rows.mapInArrow(segments, INDEX.format(kind=rows.schema["doc_id"].dataType.simpleString())), "index")


def _intersect(key: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """Which of ``wanted`` occur in the sorted ``key``."""
    at = np.searchsorted(key, wanted)
    at[at == len(key)] = 0
    return key[at] == wanted


def find_phrases(terms: np.ndarray, starts: np.ndarray, positions: np.ndarray, phrases: np.ndarray,
                 slop: int = 0) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Occurrences of ``phrases`` in one segment: phrase number, first and last position.

    ``phrases`` is a matrix of term hashes, one phrase a row.  With ``slop``,
    the terms still come in order but up to so many other words may lie between
    each term and the next.
    """
    rank = np.searchsorted(terms, phrases)
    rank[rank == len(terms)] = 0
    there = np.flatnonzero((terms[rank] == phrases).all(axis=1))
    rank, length = rank[there], phrases.shape[1]
    counts = np.diff(starts)
    span = int(positions.max(initial=0)) + length * (slop + 1) + 1
    key = np.repeat(np.arange(len(terms), dtype=np.int64), counts) * span + positions
    by_rarity = np.argsort(counts[rank], axis=1, kind="stable")
    if slop:
        by_rarity = np.tile(np.arange(length), (len(there), 1))  # each term follows the one before it
    lead = rank[np.arange(len(there)), by_rarity[:, 0]]
    n = counts[lead]
    phrase = np.repeat(np.arange(len(there)), n)
    begin = positions[np.repeat(starts[lead] - np.cumsum(n) + n, n) + np.arange(n.sum())].astype(np.int64)
    if not slop:
        begin -= by_rarity[phrase, 0]
        phrase, begin = phrase[begin >= 0], begin[begin >= 0]
        for k in range(1, length):
            offset = by_rarity[phrase, k]
            hit = _intersect(key, rank[phrase, offset] * span + begin + offset)
            phrase, begin = phrase[hit], begin[hit]
        return there[phrase], begin, begin + length - 1
    end = begin
    for k in range(1, length):
        steps = [(phrase, begin, end + gap) for gap in range(1, slop + 2)]
        hits = [_intersect(key, rank[p, k] * span + e) for p, _, e in steps]
        phrase, begin, end = (np.concatenate([s[i][h] for s, h in zip(steps, hits)]) for i in range(3))
        _, once = np.unique(np.stack([phrase, begin, end]), axis=1, return_index=True)
        phrase, begin, end = phrase[once], begin[once], end[once]
    return there[phrase], begin, end


def _phrase_blocks(items: DataFrame, id_col: str, text_col: str, length: int, block_words: int):
    """The items' distinct phrases by length, in blocks of a bounded number of words."""
    rows = items.select(F.col(id_col).cast("string").alias("item"), F.col(text_col).alias("text")).where("text is not null")
    total = rows.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = 1 + total // (2 * block_words)
    for block in range(blocks):
        owners: dict[int, dict[tuple, set]] = {}
        for item, text in rows.where(F.pmod(F.xxhash64("item", "text"), F.lit(blocks)) == block).toLocalIterator():
            ids = [term_id(w) for w in words_of(text)]
            for i in range(max(1, len(ids) - length + 1) if ids else 0):
                phrase = tuple(ids[i:i + length])
                owners.setdefault(len(phrase), {}).setdefault(phrase, set()).add(item)
        if owners:
            yield [(np.array(list(of), np.uint64), [sorted(v, key=str) for v in of.values()]) for of in owners.values()]


def search(index: DataFrame, items: DataFrame, item_id: str = "item_id", item_text: str = "text",
           length: int = 10, slop: int = 0, block_words: int = 1_000_000) -> DataFrame:
    """Where the items' phrases of ``length`` words occur in the indexed corpus.

    Returns ``doc_id``, ``item_id`` (as a string), ``start`` and ``end`` (word numbers from
    0, ``end`` excluded); overlapping occurrences of one item's phrases are
    joined.  An item of fewer words is one phrase; null and empty items have
    none.  Rows that repeat an item id are one item; an item without an id is
    found but not named.  ``slop`` allows other
    words between the terms of a phrase.  Items are broadcast in blocks of
    ``block_words`` words, one pass over the index each, so their number is
    not limited.
    """
    if slop >= GAP:
        raise ValueError(f"slop must be below {GAP}")
    spark = index.sparkSession
    doc_kind = index.schema["doc_ids"].dataType.elementType.simpleString()
    schema = f"doc_id {doc_kind}, item_id string, start int, end int"
    found = spark.createDataFrame([], schema)
    for block in _phrase_blocks(items, item_id, item_text, length, block_words):
        phrases = spark.sparkContext.broadcast(block)

        def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for segment in batch.to_pylist():
                    terms, starts, positions = (np.frombuffer(segment[c], t) for c, t in (
                        ("terms", np.uint64), ("starts", np.int32), ("positions", np.int32)))
                    if not len(terms):
                        continue
                    hits, first = [], np.array(segment["first"])
                    for matrix, owners in phrases.value:
                        phrase, begin, end = find_phrases(terms, starts, positions, matrix, slop)
                        doc = np.searchsorted(first, begin, side="right") - 1
                        hits += [(d, item, b, e + 1) for p, d, b, e in zip(
                            phrase.tolist(), doc.tolist(), (begin - first[doc]).tolist(), (end - first[doc]).tolist())
                            for item in owners[p]]
                    hits.sort(key=lambda h: (h[0], str(h[1]), h[2]))
                    runs: list[list] = []
                    for doc, item, begin, end in hits:
                        if runs and runs[-1][:2] == [doc, item] and begin <= runs[-1][3]:
                            runs[-1][3] = max(end, runs[-1][3])
                        else:
                            runs.append([doc, item, begin, end])
                    if runs:
                        doc, item, begin, end = zip(*runs)
                        ids = pa.array([segment["doc_ids"][d] for d in doc],
                                       batch.schema.field("doc_ids").type.value_type)
                        yield pa.record_batch([ids, pa.array(item, pa.string()), pa.array(begin, pa.int32()),
                                               pa.array(end, pa.int32())], ["doc_id", "item_id", "start", "end"])

        found = found.unionByName(index.mapInArrow(match, schema))
    return found


def contamination(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  item_id: str = "item_id", item_text: str = "text", length: int = 10) -> DataFrame:
    """How much of each document occurs in the items.

    Returns one row per document: ``doc_id``, ``n_words``, ``n_hit`` (words
    inside any shared phrase) and ``items`` (ids of the items found, sorted as
    strings).  Rows that repeat a document id are searched each and counted
    together.  A null text has no words.
    """
    index = build_index(docs, id_col, text_col)
    hits = stored(search(index, items, item_id, item_text, length), "hits")
    earlier = Window.partitionBy("doc_id").orderBy("start", "end").rowsBetween(Window.unboundedPreceding, -1)
    fresh = F.greatest(F.lit(0), F.col("end") - F.greatest("start", F.coalesce(F.max("end").over(earlier), F.lit(0))))
    found = hits.withColumn("fresh", fresh).groupBy(F.col("doc_id").alias("hit_doc")).agg(
        F.sum("fresh").alias("n_hit"), F.sort_array(F.collect_set("item_id")).alias("items"))
    sizes = index.select(F.explode(F.arrays_zip("doc_ids", "n_words")).alias("d")).groupBy(
        F.col("d.doc_ids").alias("doc_id")).agg(F.sum("d.n_words").alias("n_words"))
    return sizes.join(found, sizes.doc_id.eqNullSafe(found.hit_doc), "left").select(
        "doc_id", "n_words", F.coalesce("n_hit", F.lit(0)).alias("n_hit"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"))


def drop_contaminated(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                      length: int = 10) -> DataFrame:
    """``docs`` without the documents that share a phrase of ``length`` words with an item."""
    hits = search(build_index(docs, id_col, text_col), items, length=length)
    found = hits.select(F.col("doc_id").alias("hit_doc")).distinct()
    return docs.join(found, docs[id_col].eqNullSafe(found.hit_doc), "left_anti")
