"""Language identification with a bit-sliced Bloom filter over character n-grams.

One filter serves all languages: each slot is a word with one bit for each
language.  The slots of an n-gram, combined with AND, give at once every
language that contains it.  A text's language is the one that contains most of
its n-grams, after the share that it would get by false positives is taken off.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.corpus import id_and_text, slices
from quarry.session import ship_package

GRAM = 5
#: Letters stay; ASCII digits, punctuation and white space count as one space.
LETTER = np.array([c if 97 <= c <= 122 or c >= 128 else 32 for c in range(256)], np.uint8)
MULTIPLIERS = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9)
UNKNOWN = "und"


@dataclass
class LanguageFilter:
    """``slots``: a bit mask of languages for each slot; ``false_share``: for each
    language, the share of unknown n-grams that its bits match by chance."""

    languages: list[str]
    slots: np.ndarray
    false_share: np.ndarray


def grams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The n-grams (five bytes of lower-cased text) of all texts, and where each text's begin."""
    lowered = pc.utf8_lower(pc.fill_null(texts, "").cast(pa.large_string()))
    edges = np.frombuffer(lowered.buffers()[1], np.int64)[lowered.offset:lowered.offset + len(lowered) + 1]
    data = np.frombuffer(lowered.buffers()[2] or b"", np.uint8)[edges[0]:edges[-1]]
    raw = LETTER[np.concatenate([data, np.zeros(GRAM - 1, np.uint8)])].astype(np.uint64)
    codes = raw[:len(data)].copy()
    for i in range(1, GRAM):
        codes = codes << np.uint64(8) | raw[i:i + len(data)]
    edges = edges - edges[0]
    spaces = int.from_bytes(b" " * GRAM, "big")
    for own in range(1, GRAM):  # only so many bytes of the n-gram are the text's; spaces follow
        at = edges[1:][np.diff(edges) >= own] - own
        rest = (1 << 8 * (GRAM - own)) - 1
        codes[at] = codes[at] & ~np.uint64(rest) | np.uint64(spaces & rest)
    return codes, edges


def slots_of(codes: np.ndarray, size: int) -> list[np.ndarray]:
    """The slots of each n-gram, one array for each hash function; ``size`` is a power of two."""
    shift = np.uint64(64 - size.bit_length() + 1)
    return [((codes * np.uint64(m)) >> shift).astype(np.int64) for m in MULTIPLIERS]


def learn(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang",
          size: int = 1 << 20, docs_per_language: int = 4000, least_share: float = 0.05) -> LanguageFilter:
    """Fill the filter from labelled documents.

    Of each language about ``docs_per_language`` documents are taken, by a hash
    of their ids.  A language contains an n-gram if it has it at least twice
    and at least ``least_share`` times as often as the language where it is
    most common.  Only the slots, ``size`` at most, reach the driver.  Rows
    with a null language are ignored.  A mask holds 63 languages; more raise an error.
    """
    ship_package(docs.sparkSession)
    labelled = docs.where(docs[lang_col].isNotNull()).select(
        docs[id_col].alias("doc_id"), docs[text_col].alias("text"), docs[lang_col].alias("lang"))
    counts = {r.lang: r["count"] for r in labelled.groupBy("lang").count().collect()}
    languages = sorted(counts)
    if len(languages) > 63:
        raise ValueError("a filter holds 63 languages at most")
    if not languages:
        return LanguageFilter([], np.zeros(size, np.int64), np.zeros(0))
    share = F.create_map(*[F.lit(x) for k in languages for x in (k, min(1.0, docs_per_language / counts[k]))])
    draw = F.pmod(F.xxhash64("doc_id", F.lit("sample")), F.lit(1 << 20)) / (1 << 20)
    number = F.create_map(*[F.lit(x) for i, k in enumerate(languages) for x in (k, i)])
    sample = labelled.where(draw < share[F.col("lang")]).select("text", number[F.col("lang")].alias("lang"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            codes, edges = grams(batch.column(0))
            langs = np.repeat(batch.column(1).to_numpy(zero_copy_only=False), np.diff(edges)).astype(np.uint64)
            found, n = np.unique(codes | langs << np.uint64(8 * GRAM), return_counts=True)
            yield pa.record_batch([pa.array((found & np.uint64((1 << 8 * GRAM) - 1)).astype(np.int64)),
                                   pa.array((found >> np.uint64(8 * GRAM)).astype(np.int32)), pa.array(n)],
                                  ["gram", "lang", "n"])

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes = batch.column(0).to_numpy().astype(np.uint64)
            for slot in slots_of(codes, size):
                yield pa.record_batch([pa.array(slot), batch.column(1)], ["slot", "mask"])

    seen = sample.mapInArrow(count, "gram long, lang int, n long").groupBy("gram", "lang").agg(F.sum("n").alias("n"))
    totals = F.create_map(*[F.lit(x) for i, k in enumerate(languages)
                            for x in (i, float(min(counts[k], docs_per_language)))])
    rates = seen.where("n > 1").withColumn("rate", F.col("n") / totals[F.col("lang")])
    masks = (rates.groupBy("gram").agg(F.collect_list(F.struct("lang", "rate")).alias("in"), F.max("rate").alias("top"))
             .select("gram", F.explode("in").alias("in"), "top").where(F.col("in.rate") >= F.col("top") * least_share)
             .groupBy("gram").agg(F.expr("bit_or(shiftleft(1L, in.lang))").alias("mask")))
    filled = masks.mapInArrow(spread, "slot long, mask long").groupBy("slot").agg(F.expr("bit_or(mask)").alias("mask"))
    table = filled.toArrow()
    slots = np.zeros(size, np.int64)
    slots[table["slot"].to_numpy()] = table["mask"].to_numpy()
    full = np.array([np.count_nonzero(slots >> i & 1) / size for i in range(len(languages))])
    return LanguageFilter(languages, slots, full ** len(MULTIPLIERS))


def vote(texts: pa.Array, model: LanguageFilter) -> tuple[list[str], np.ndarray]:
    """The language of each text and how clearly it leads, from 0 to 1."""
    codes, edges = grams(texts)
    known = np.full(len(codes), -1, np.int64)
    for slot in slots_of(codes, len(model.slots)):
        known &= model.slots[slot]
    known[codes == int.from_bytes(b" " * GRAM, "big")] = 0
    sizes = np.maximum(np.diff(edges), 1)
    share = np.zeros((len(texts), max(2, len(model.languages))))
    for i, false in enumerate(model.false_share):
        hits = np.concatenate([[0], np.cumsum(known >> i & 1)])[edges]
        share[:, i] = np.clip((np.diff(hits) / sizes - false) / (1 - false), 0, 1)
    best = share.argmax(axis=1)
    top, second = np.sort(share, axis=1)[:, :-3:-1].T
    letters = pc.fill_null(pc.match_substring_regex(texts, r"\p{L}"), False).to_numpy(zero_copy_only=False)
    sure = np.where(letters & (top > 0), top / np.maximum(top + second, 1e-12), 0.0)
    names = [model.languages[b] if ok and model.languages else UNKNOWN for b, ok in zip(best, letters)]
    return names, sure


def identify(docs: DataFrame, model: LanguageFilter, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id``, ``language`` and ``score`` (0 to 1) of every row.

    The score is the best language's share of n-grams against that of the best
    two.  Null texts and texts without a letter are ``und`` with score 0; if
    two languages tie, the first in alphabetical order wins.  Other columns are
    ignored.
    """
    ship_package(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, max_bytes=2 << 20):
            names, sure = vote(batch.column(1), shared.value)
            yield pa.record_batch([batch.column(0), pa.array(names, pa.string()), pa.array(sure)],
                                  ["doc_id", "language", "score"])

    rows = id_and_text(docs, id_col, text_col)
    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(predict, f"doc_id {kind}, language string, score double")
