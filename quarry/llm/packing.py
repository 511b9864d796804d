"""Harmonic packing of tokenised documents into training sequences.

Pieces are sorted into classes by how many of them fit into a sequence: class
k holds pieces of up to 1/k of the capacity, and every sequence of that class
takes exactly k.  So each task fills sequences on its own, without looking for
the best gap.  Documents are cut to lengths that fill their class well.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.corpus import id_and_text, slices, stored
from quarry.llm.word_tokens import load_encoder
from quarry.session import ship_package

TASKS_PER_GROUP = 32
ROWS_PER_BATCH = 2048
PIECE = "doc_id {kind}, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"
COLUMNS = ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"]


@lru_cache
def cuts(capacity: int, cost: int = 16) -> list[int]:
    """For each length below ``capacity``, how much of it to cut off as the next piece.

    A piece of class k leaves its share of the sequence, ``capacity / k``,
    partly empty; a cut counts as ``cost`` empty tokens.  The entry minimises
    the sum of both over the whole length.
    """
    lengths = np.arange(1, capacity + 1)
    loss = np.concatenate([[0.0], capacity / (capacity // lengths) - lengths])
    piece = np.arange(capacity + 1)
    shares = sorted({capacity // k for k in range(2, 65)} - {0})
    for length in range(1, capacity + 1):
        for share in shares:
            if share >= length:
                break
            if (whole := loss[share] + cost + loss[length - share]) < loss[length]:
                loss[length], piece[length] = whole, share
    return piece.tolist()


class Bins:
    """Open sequences of each class; a full one is handed out with its pieces."""

    def __init__(self, capacity: int, first_id: int):
        self.capacity, self.next_id, self.open = capacity, first_id, {}

    def place(self, piece: tuple) -> list[tuple]:
        """``piece``: doc_id, start, length, ids, doc_tokens.  Returns a full sequence's rows or none."""
        held = self.open.setdefault(self.capacity // piece[2], [])
        held.append(piece)
        if len(held) < self.capacity // piece[2]:
            return []
        del self.open[self.capacity // piece[2]]
        return self.close(held)

    def close(self, pieces: list[tuple]) -> list[tuple]:
        rows, offset = [], 0
        for piece in pieces:
            rows.append((*piece, self.next_id, offset))
            offset += piece[2]
        self.next_id += 1
        return rows


def end_to_end(pieces: list[tuple], bins: Bins, width: int) -> list[tuple]:
    """Lay leftover pieces one after another, rejoining neighbours and cutting at the capacity."""
    rows, held, room = [], [], bins.capacity
    pieces = sorted(pieces, key=lambda p: (str(p[0]), p[1]))
    joined: list[tuple] = []
    for doc, start, length, ids, total in pieces:
        if joined and doc is not None and joined[-1][0] == doc and joined[-1][4] == total and joined[-1][1] + joined[-1][2] == start:
            before = joined.pop()
            start, length, ids = before[1], before[2] + length, before[3] + ids
        joined.append((doc, start, length, ids, total))
    for doc, start, length, ids, total in joined:
        while length:
            part = min(length, room)
            held.append((doc, start, part, ids[:part * width], total))
            start, length, ids, room = start + part, length - part, ids[part * width:], room - part
            if not room:
                rows += bins.close(held)
                held, room = [], bins.capacity
    return rows + (bins.close(held) if held else [])


def pack(docs: DataFrame, encoder: Callable[[], Callable], end_id: int, capacity: int = 4096,
         id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Tokenise all documents and pack them into sequences of ``capacity`` tokens.

    ``encoder()`` is called in each task and returns a function from a list of
    texts to their ids, one flat array and the number of ids of each text.
    Each document is followed by ``end_id``; a null text counts as empty, so
    it still takes one token.  Returns one row per piece: ``doc_id``,
    ``start`` in the document, ``length``, ``ids`` (little-endian unsigned
    32-bit), ``doc_tokens``, ``sequence_id`` and ``offset`` in the sequence.
    Rows that repeat a document, or have no id, are packed each.  Other columns
    are ignored.

    A task hands out only full sequences.  The pieces left in its open ones,
    less than one sequence for each class, are packed again for every
    {tasks} tasks together, and what then remains is laid end to end.
    """
    ship_package(docs.sparkSession)

    def rows_to_batch(rows: list[tuple], kind: pa.DataType) -> pa.RecordBatch:
        types = [kind, pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]
        return pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows), types)], COLUMNS)

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, next_piece = encoder(), cuts(capacity)
        bins, rows, kind = Bins(capacity, TaskContext.get().partitionId() << 32), [], None
        for batch in slices(batches, max_bytes=6 << 20):
            kind = batch.schema.field(0).type
            ids, counts = encode([t or "" for t in batch.column(1).to_pylist()])
            at = 0
            for doc, count in zip(batch.column(0).to_pylist(), counts.tolist()):
                own, at = np.append(ids[at:at + count], end_id).astype("<u4"), at + count
                start, total = 0, count + 1
                while start < total:
                    length = capacity if total - start >= capacity else next_piece[total - start]
                    rows += bins.place((doc, start, length, own[start:start + length].tobytes(), total))
                    start += length
                if len(rows) >= ROWS_PER_BATCH:
                    yield rows_to_batch(rows, kind)
                    rows = []
        rows += [(*piece, None, None) for held in bins.open.values() for piece in held]
        for i in range(0, len(rows), ROWS_PER_BATCH):
            yield rows_to_batch(rows[i:i + ROWS_PER_BATCH], kind)

    def refill(key: tuple, left: pa.Table) -> pa.Table:
        bins, rows = Bins(capacity, (1 << 62) + (key[0].as_py() << 32)), []
        left = left.sort_by([("doc_id", "ascending"), ("start", "ascending")])
        for piece in zip(*(left[c].to_pylist() for c in COLUMNS[:5])):
            rows += bins.place(piece)
        rest = [piece for held in bins.open.values() for piece in held]
        return pa.Table.from_batches([rows_to_batch(rows + end_to_end(rest, bins, 4), left.schema.field("doc_id").type)])

    rows = id_and_text(docs, id_col, text_col)
    schema = PIECE.format(kind=rows.schema["doc_id"].dataType.simpleString())
    pieces = stored(rows.mapInArrow(fill, schema).withColumn(
        "tasks", F.floor(F.spark_partition_id() / TASKS_PER_GROUP)), "pieces")
    full = pieces.where("sequence_id is not null").drop("tasks")
    left = pieces.where("sequence_id is null").groupBy("tasks").applyInArrow(refill, schema)
    return full.unionByName(left)


pack.__doc__ = pack.__doc__.replace("{tasks}", str(TASKS_PER_GROUP))


def pack_with_tokenizer(docs: DataFrame, tokenizer: str, end_id: int = 2, capacity: int = 4096,
                        id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """:func:`pack` with the tokenizer file ``tokenizer``, found on every worker.

    A relative name is looked up in the folder that the environment variable
    ``TOKENIZER_DIR`` names there.
    """
    return pack(docs, lambda: load_encoder(os.path.join(os.environ.get("TOKENIZER_DIR", ""), tokenizer)),
                end_id, capacity, id_col, text_col)
