"""Removal of repeated byte strings with merged Burrows-Wheeler transforms.

Only strings that share their smallest 16-byte gram can be equal, so that gram
decides which task compares them.  A task sorts the suffixes of small shards
on their own.  The shards' transforms are then merged by refining their
interleave: each round puts the suffixes in order by one more byte, only by
reading the transforms (or by several, where few enough different strings of
that many bytes occur to number them).  A round also splits the intervals of suffixes with a
common prefix; those left after as many rounds as a match is long are the
repeated strings.

A gram with more strings than a task can hold, such as a frequent phrase with
ever new surroundings, is left out of that.  Its strings are compared by the
digests of all their parts of a match's length, which Spark spreads over tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.llm.corpus import id_and_text, release, slices, stored, stored_for_now
from quarry.session import ship_package

GRAM = 16
#: Ends every string; this byte does not occur in UTF-8.
END = 255
LONGEST_RUN = 64
#: Small enough for a core's cache, where merging is several times as fast.
SHARD_BYTES = 8 << 10
TASK_BYTES = 128 << 10
#: A gram whose different strings are longer than this in all is not left to one task.
MOST_BYTES = 2 << 20


def smallest_grams(data: bytes, length: int) -> np.ndarray:
    """The smallest gram hash inside each string of ``length`` bytes of ``data``."""
    if len(data) < length:
        return np.zeros(0, np.uint64)
    eight = np.ndarray((len(data) - 7,), "<u8", data, strides=(1,))
    mixed = eight[:-8] * np.uint64(0x9E3779B97F4A7C15) ^ eight[8:] * np.uint64(0xC2B2AE3D27D4EB4F)
    least = (mixed ^ mixed >> np.uint64(29)) * np.uint64(0x165667B19E3779F9)
    width, wanted = 1, length - GRAM + 1
    while width < wanted:
        step = min(width, wanted - width)
        least = np.minimum(least[:-step], least[step:])
        width += step
    return least


def marked_runs(texts: list[bytes], length: int) -> tuple[np.ndarray, ...]:
    """Runs of neighbouring strings with the same smallest gram: gram, text number, start, number of strings."""
    data = b"".join(texts)
    grams = smallest_grams(data, length)
    sizes = np.fromiter(map(len, texts), np.int64, len(texts))
    first = np.cumsum(sizes) - sizes
    owner = np.repeat(np.arange(len(texts)), sizes)[:len(grams)]
    start = np.arange(len(grams)) - first[owner]
    inside = start + length <= sizes[owner]
    new = np.ones(len(grams), bool)
    new[1:] = (grams[1:] != grams[:-1]) | (start[1:] == 0) | ~inside[:-1]
    begins = np.maximum.accumulate(np.where(new, np.arange(len(grams)), 0))
    new |= (np.arange(len(grams)) - begins) % LONGEST_RUN == 0
    at = np.flatnonzero(new & inside)
    counts = np.add.reduceat(inside, np.flatnonzero(new)) if len(grams) else np.zeros(0, np.int64)
    return grams[at].view(np.int64), owner[at], start[at], counts[inside[np.flatnonzero(new)]]


def symbols(texts: list[np.ndarray], depth: int) -> list[tuple[int, np.ndarray]]:
    """Ordered numbers for the 1, 2, 4, ... bytes from each place on, widest first.

    Every text is read as a ring.  The widths end where the texts hold too many
    different strings to number them in 16 bits.
    """
    ends = np.cumsum([len(t) for t in texts])[:-1]
    width, numbers, levels = 1, np.concatenate(texts), []
    while width <= depth:
        levels.append((width, numbers))
        after = np.concatenate([np.roll(n, -width) for n in np.split(numbers, ends)])
        order = np.lexsort((after, numbers))
        first, second = numbers[order], after[order]
        rank = np.zeros(len(order), np.int32)
        np.cumsum((first[1:] != first[:-1]) | (second[1:] != second[:-1]), out=rank[1:])
        if rank[-1] >= 1 << 16:
            break
        numbers = np.empty(len(order), np.uint16)
        numbers[order] = rank
        width *= 2
    return levels[::-1]


def shard_order(text: np.ndarray, depth: int) -> np.ndarray:
    """Order of the suffixes of ``text`` by ``depth`` bytes; the text is read as a ring."""
    around = np.concatenate([text, np.resize(text, depth)])
    rows = np.ascontiguousarray(np.lib.stride_tricks.sliding_window_view(around, depth)[:len(text)])
    return np.argsort(rows.view(f"S{depth}").ravel(), kind="stable")


def merge_transforms(texts: list[np.ndarray], orders: list[np.ndarray], depth: int) -> np.ndarray:
    """Number of the interval of equal ``depth``-byte prefixes of each row of each shard, in shard order.

    A round reads the bytes before each row from the shards' transforms, as many
    at once as have a number in :func:`symbols`.
    """
    sizes = [len(t) for t in texts]
    shard = np.repeat(np.arange(len(texts), dtype=np.uint8 if len(texts) <= 256 else np.uint16), sizes)
    firsts = np.cumsum([0, *sizes])
    interval = np.zeros(len(shard), np.int32)
    left = depth
    for width, numbers in symbols(texts, depth):
        if width > left:
            continue
        before = np.concatenate([numbers[f:f + n][(o - width) % n] for f, n, o in zip(firsts, sizes, orders)])
        while width <= left:
            # Rows of a shard keep their order, so the interleave alone says which comes next.
            lead = np.empty_like(before)
            lead[np.argsort(shard, kind="stable")] = before
            moved = np.argsort(lead, kind="stable")
            shard, old, lead = shard[moved], interval[moved], lead[moved]
            interval = np.zeros(len(shard), np.int32)
            np.cumsum((old[1:] != old[:-1]) | (lead[1:] != lead[:-1]), out=interval[1:])
            left -= width
    return interval[np.argsort(shard, kind="stable")]


def first_owners(strings: list[bytes], owners: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Ranges of the strings in which every ``length`` bytes have the same smallest owner.

    Returns string number, start, end and that owner of each range.
    """
    end = bytes([END])
    data = np.frombuffer(end.join(strings) + end, np.uint8)
    sizes = np.fromiter(map(len, strings), np.int64, len(strings)) + 1
    ends = np.cumsum(sizes)
    cuts = ends[:-1][ends[1:] // SHARD_BYTES != ends[:-1] // SHARD_BYTES]
    texts = np.split(data, cuts)
    orders = [shard_order(t, length) for t in texts]
    intervals = merge_transforms(texts, orders, length)
    placed = np.empty_like(intervals)
    placed[np.concatenate([o + f for o, f in zip(orders, [0, *cuts])])] = intervals
    string = np.repeat(np.arange(len(strings)), sizes)
    at = np.flatnonzero(np.arange(len(data)) + length < ends[string])
    string, placed = string[at], placed[at]
    smallest = np.full(len(data), np.iinfo(np.int64).max)
    np.minimum.at(smallest, placed, owners[string])
    found = smallest[placed]
    new = np.ones(len(at), bool)
    new[1:] = (string[1:] != string[:-1]) | (found[1:] != found[:-1])
    first = np.flatnonzero(new)
    last = np.append(first[1:], len(at)) - 1
    string = string[first]
    before = (ends - sizes)[string]
    return string, at[first] - before, at[last] - before + length, found[first]


def crowded_grams(distinct: DataFrame, tasks: int) -> DataFrame:
    """The grams with more than ``MOST_BYTES`` of different strings; only full tasks are searched for them."""
    size = F.sum(F.octet_length("string")).alias("size")
    task = F.pmod("gram", F.lit(tasks))
    full = distinct.groupBy(task.alias("task")).agg(size).where(F.col("size") > MOST_BYTES).select("task")
    return distinct.join(F.broadcast(full), task == F.col("task")).groupBy("gram").agg(size).where(
        F.col("size") > MOST_BYTES).select("gram")


def compare_digests(strings: DataFrame, length: int) -> DataFrame:
    """What comparing the strings in one task would find, from a join on the digests of their parts."""
    def parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "string", max_bytes=256 << 10):
            texts = batch.column("string").to_pylist()
            counts = [len(t) - length + 1 for t in texts]
            row = pa.array(np.repeat(np.arange(len(texts)), counts))
            digests = [xxhash.xxh3_128_digest(t[i:i + length]) for t, n in zip(texts, counts) for i in range(n)]
            at = np.concatenate([np.arange(n, dtype=np.int32) for n in counts])
            yield pa.record_batch([*(batch.column(c).take(row) for c in (0, 1, 3, 4)), pa.array(at),
                                   pa.array(digests, pa.binary())], ["gram", "digest", "doc_id", "last", "a", "part"])

    found = stored(strings.select("gram", "digest", "string", "doc_id", "last").mapInArrow(
        parts, "gram long, digest binary, doc_id long, last long, a int, part binary"), "parts")
    first = stored(found.groupBy("part").agg(F.min("doc_id").alias("owner"), F.max("last").alias("end")).where(
        "owner < end").drop("end"), "first-parts")
    return found.join(first, "part").where("owner < last").select(
        "gram", "digest", "a", (F.col("a") + length).alias("b"), "owner")


def later_copies(rows: DataFrame) -> DataFrame:
    """Texts (``doc_id`` and their ``size`` in bytes) that a smaller id has as a whole."""
    whole = rows.select("doc_id", F.unhex(F.md5(F.col("text").cast("binary"))).alias("digest"),
                        F.octet_length("text").alias("size"))
    groups = whole.groupBy("digest").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last")).where("first < last")
    return whole.join(groups, "digest").where("doc_id > first").select("doc_id", "size").distinct()


def repeated_ranges(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = 50) -> DataFrame:
    """Byte ranges ``start`` to ``end`` of each ``doc_id`` whose strings also start in a smaller id.

    Ranges may overlap.  The ids are integers; rows that repeat an id repeat
    its text; rows without an id are neither searched nor changed.

    Later copies of a whole text are one range each.  They own no string, so
    the search leaves them out.  Strings are told apart by 128-bit digests;
    only those that share their smallest gram with another one are read again
    and compared.
    """
    ship_package(docs.sparkSession)
    rows = id_and_text(docs, id_col, text_col).select(F.col("doc_id").cast("long").alias("doc_id"), "text").where(
        "doc_id is not null").where(F.octet_length("text") >= length)

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, max_bytes=256 << 10):
            gram, owner, start, count = marked_runs([t.encode() for t in batch.column(1).to_pylist()], length)
            yield pa.record_batch([pa.array(gram), batch.column(0).take(pa.array(owner)),
                                   pa.array(start * 2 * LONGEST_RUN + count)], ["gram", "doc_id", "place"])

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, max_bytes=1 << 20):
            lists = batch.column(2)
            marks = lists.flatten()
            start, n = np.divmod(marks.field(0).to_numpy(), 2 * LONGEST_RUN)
            texts = [t.encode() for t in batch.column(1).to_pylist()]
            owner = np.repeat(np.arange(len(texts)), pc.list_value_length(lists).to_numpy())
            digests = [xxhash.xxh3_128_digest(texts[o][s:s + k + length - 1])
                       for o, s, k in zip(owner.tolist(), start.tolist(), n.tolist())]
            yield pa.record_batch([marks.field(1), pa.array(digests, pa.binary()), batch.column(0).take(pa.array(owner)),
                                   pa.array(start, pa.int32()), pa.array(n + length - 1, pa.int32())],
                                  ["gram", "digest", "doc_id", "start", "size"])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, max_bytes=1 << 20):
            lists = batch.column(2)
            marks = lists.flatten()
            texts = [t.encode() for t in batch.column(1).to_pylist()]
            owner = np.repeat(np.arange(len(texts)), pc.list_value_length(lists).to_numpy())
            strings = [texts[o][s:s + k] for o, s, k in zip(owner.tolist(), marks.field(2).to_pylist(), marks.field(3).to_pylist())]
            for i in range(0, len(strings), 20_000):
                part = slice(i, i + 20_000)
                yield pa.record_batch([marks.field(0)[part], marks.field(1)[part], pa.array(strings[part], pa.binary()),
                                       batch.column(0).take(pa.array(owner[part])), marks.field(4)[part]],
                                      ["gram", "digest", "string", "doc_id", "last"])

    def compare(table: pa.Table) -> pa.Table:
        table = table.sort_by([("gram", "ascending"), ("digest", "ascending")])
        row, start, end, first = first_owners(table["string"].to_pylist(), table["doc_id"].to_numpy(), length)
        useful = first < table["last"].to_numpy()[row]  # some document with the string comes later
        row, start, end, first = row[useful], start[useful], end[useful], first[useful]
        return pa.table([table["gram"].take(pa.array(row)), table["digest"].take(pa.array(row)), pa.array(start, pa.int32()),
                         pa.array(end, pa.int32()), pa.array(first)], ["gram", "digest", "a", "b", "owner"])

    def with_marks(searched: DataFrame, marks: DataFrame) -> DataFrame:
        return searched.join(marks, F.col("doc_id") == F.col("id")).select("doc_id", "text", "marks")

    copies = stored(later_copies(rows), "copies")
    searched, delete_searched = stored_for_now(rows.join(copies, "doc_id", "left_anti"), "searched")
    release(docs)
    among = Window.partitionBy("gram")
    marked = searched.mapInArrow(mark, "gram long, doc_id long, place long").withColumn(
        "low", F.min("doc_id").over(among)).withColumn("high", F.max("doc_id").over(among))
    kept, delete_marks = stored_for_now(marked.where("low < high").drop("low", "high"), "marks")
    release(docs)
    wanted = kept.groupBy(F.col("doc_id").alias("id")).agg(F.collect_set(F.struct("place", "gram")).alias("marks"))
    places = stored(with_marks(searched, wanted).mapInArrow(
        digest, "gram long, digest binary, doc_id long, start int, size int"), "places")
    delete_marks()
    release(docs)
    same = ["gram", "digest"]
    different, delete_different = stored_for_now(places.groupBy(*same).agg(
        F.min(F.struct("doc_id", "start", "size")).alias("first"), F.max("doc_id").alias("last")).withColumn(
        "members", F.count(F.lit(1)).over(among)), "different")
    release(docs)
    alone = stored(different.where("members = 1 and first.doc_id < last").select(
        *same, F.lit(0).alias("a"), F.col("first.size").alias("b"), F.col("first.doc_id").alias("owner")), "found-alone")
    wanted = different.where("members > 1").groupBy(F.col("first.doc_id").alias("id")).agg(
        F.collect_list(F.struct(*same, "first.start", "first.size", "last")).alias("marks"))
    distinct, delete_distinct = stored_for_now(with_marks(searched, wanted).mapInArrow(
        cut, "gram long, digest binary, string binary, doc_id long, last long"), "distinct")
    delete_different()
    delete_searched()
    release(docs)
    size = distinct.agg(F.sum(F.octet_length("string"))).first()[0] or 0
    tasks = 1 + size // TASK_BYTES
    crowded = stored(crowded_grams(distinct, tasks), "crowded")
    some = not crowded.isEmpty()
    rest = distinct.join(F.broadcast(crowded), "gram", "left_anti") if some else distinct
    groups = rest.groupBy(F.pmod("gram", F.lit(tasks)).alias("task"))
    found = alone.union(stored(groups.applyInArrow(compare, "gram long, digest binary, a int, b int, owner long"), "found"))
    if some:
        found = found.union(stored(compare_digests(
            distinct.join(F.broadcast(crowded), "gram", "left_semi"), length), "found-parts"))
    delete_distinct()
    release(docs)
    return places.drop("size").join(found, same).where("owner < doc_id").select(
        "doc_id", (F.col("start") + F.col("a")).alias("start"), (F.col("start") + F.col("b")).alias("end")).union(
        copies.select("doc_id", F.lit(0), "size"))


def remove_repeated_strings(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                            length: int = 50) -> DataFrame:
    """Every document without the bytes of strings that also start in a smaller id.

    Returns ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` (separate
    removed runs) and ``kept`` (the remaining bytes; a cut may split a
    character).  All strings are judged on the input.  Null counts as empty;
    other columns are ignored.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            out = []
            for text, ranges in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist()):
                raw, kept, at, spans = (text or "").encode(), [], 0, 0
                for r in sorted(ranges or [], key=lambda r: r["start"]):
                    if r["start"] > at or not spans:
                        spans += 1
                        kept.append(raw[at:r["start"]])
                    at = max(at, r["end"])
                left = b"".join([*kept, raw[at:]])
                out.append((len(raw), len(raw) - len(left), spans, left))
            columns = [pa.array(c, t) for c, t in zip(zip(*out), (pa.int64(), pa.int64(), pa.int64(), pa.binary()))]
            yield pa.record_batch([batch.column(0), *columns], ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    rows = id_and_text(docs, id_col, text_col)
    ranges = repeated_ranges(docs, id_col, text_col, length).groupBy(F.col("doc_id").alias("id")).agg(
        F.collect_set(F.struct("start", "end")).alias("ranges"))
    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.join(ranges, F.col("doc_id") == F.col("id"), "left").select("doc_id", "text", "ranges").mapInArrow(
        cut, f"doc_id {kind}, n_bytes long, n_removed long, n_spans long, kept binary")
