"""Removal of passages that repeat across documents, sentence by sentence.

A span is a run of two sentences with enough words, or of three however short;
short spans slide over every text.  Equal spans are found by one global join on their
hashes, and every sentence that a repeat covers is removed.
"""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from itertools import accumulate

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.corpus import id_and_text, release, slices, stored
from quarry.session import ship_package

SENTENCE_END = re.compile(rb"[.!?]+\s+|\n\s*")


def sentence_spans(text: bytes, min_words: int, min_sentences: int = 2) -> Iterator[tuple[bytes, int, int]]:
    """Digest, start byte and end byte of each short span of whole sentences.

    From every sentence on, and up to every sentence, that is the shortest run
    with enough sentences and words, so a repeated passage is covered from its
    first to its last full sentence.  Runs of one sentence more count with fewer
    words too, so passages of short sentences are covered as well.  Spans
    compare without regard to A-Z case and white space.
    """
    ends = [m.end() for m in SENTENCE_END.finditer(text)]
    if not ends or ends[-1] < len(text):
        ends.append(len(text))
    edges = [0, *ends]
    words = [text[a:b].lower().split() for a, b in zip(edges, ends)]
    count = [0, *accumulate(map(len, words))]
    runs = {(i, max(i + min_sentences, bisect_left(count, count[i] + min_words))) for i in range(len(words))}
    runs |= {(min(j - min_sentences, bisect_right(count, count[j] - min_words) - 1), j) for j in range(1, len(edges))}
    more = min_sentences + 1
    runs |= {(i, i + more) for i in range(len(words) - min_sentences)
             if count[i + more] - count[i] < min_words and all(words[i:i + more])}
    for i, j in runs:
        if i >= 0 and j <= len(words):
            key = b" ".join([w for sentence in words[i:j] for w in sentence])
            yield xxhash.xxh3_128_digest(key), edges[i], edges[j]


def repeated_spans(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   min_words: int = 20) -> DataFrame:
    """Spans that occur earlier in the corpus: ``doc_id``, ``start``, ``end``
    in bytes, and ``origin``, the document where the span comes first.

    First is the smallest id, then the first place in its text.  Null and
    empty texts have no spans; repeated rows of one id count as one document.
    """
    ship_package(docs.sparkSession)

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            rows = [(doc, *span) for doc, text in zip(*(c.to_pylist() for c in batch.columns))
                    for span in sentence_spans((text or "").encode(), min_words)]
            ids, keys, starts, ends = zip(*rows) if rows else ((),) * 4
            yield pa.record_batch([pa.array(ids, batch.schema.field(0).type), pa.array(keys, pa.binary()),
                                   pa.array(starts, pa.int32()), pa.array(ends, pa.int32())],
                                  ["doc_id", "span", "start", "end"])

    rows = id_and_text(docs, id_col, text_col)
    kind = rows.schema["doc_id"].dataType.simpleString()
    spans = stored(rows.mapInArrow(find, f"doc_id {kind}, span binary, start int, end int"), "spans")
    place = F.struct("doc_id", "start")
    first = stored(spans.groupBy("span").agg(F.min(place).alias("first"), F.count(F.lit(1)).alias("n")).where(
        "n > 1").drop("n"), "first-spans")
    release(docs)
    return spans.join(first, "span").where(place > F.col("first")).select(
        "doc_id", "start", "end", F.col("first.doc_id").alias("origin"))


def remove_repeated_spans(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                          min_words: int = 20) -> DataFrame:
    """Every document with what is left of its text.

    Returns ``doc_id``, ``text``, ``removed_bytes`` and ``removed_runs``
    (separate runs of removed sentences).  Null stays null.  A document whose
    sentences all repeat keeps an empty text.  Other columns are ignored.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            out = []
            for text, spans in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist()):
                raw, left, at, runs = (text or "").encode(), [], 0, 0
                for span in sorted(spans or [], key=lambda s: s["start"]):
                    if span["start"] > at or not runs:
                        runs += 1
                    if span["end"] > at:
                        left.append(raw[at:max(at, span["start"])])
                        at = span["end"]
                rest = b"".join([*left, raw[at:]])
                out.append((None if text is None else rest.decode(), len(raw) - len(rest), runs))
            text, removed, runs = zip(*out)
            yield pa.record_batch([batch.column(0), pa.array(text, pa.string()), pa.array(removed, pa.int64()),
                                   pa.array(runs, pa.int32())], ["doc_id", "text", "removed_bytes", "removed_runs"])

    rows = id_and_text(docs, id_col, text_col)
    found = repeated_spans(docs, id_col, text_col, min_words)
    covered = found.groupBy(F.col("doc_id").alias("span_doc")).agg(
        F.collect_set(F.struct("start", "end")).alias("spans"))
    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.join(covered, rows.doc_id == covered.span_doc, "left").select("doc_id", "text", "spans").mapInArrow(
        cut, f"doc_id {kind}, text string, removed_bytes long, removed_runs int")
