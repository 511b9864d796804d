"""Consistent placement of documents on shards through a filled lookup table.

Every shard has its own preference order over the slots of a table of prime
size.  The shards take turns: each claims the first slot of its order that is
still free, until no slot is left.  The shares differ by one slot at most, and
when a shard leaves, most slots of the others stay as they were.  A document's
id hashes to a slot, and the broadcast table gives its shard in one step.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def fill_table(shards: Sequence[str], size: int = 65537) -> list[int]:
    """The index of the shard that owns each slot.

    ``size`` is a prime well above the number of shards, so that every step
    width visits all slots.
    """
    if len(set(shards)) != len(shards) or not 0 < len(shards) <= size:
        raise ValueError("shards must be distinct, at least one and no more than slots")
    if size < 2 or any(size % d == 0 for d in range(2, int(size ** 0.5) + 1)):
        raise ValueError("the table size must be prime")
    orders = []
    for shard in shards:
        digest = hashlib.sha256(str(shard).encode()).digest()
        start = int.from_bytes(digest[:8], "big") % size
        step = int.from_bytes(digest[8:16], "big") % (size - 1) + 1
        orders.append(iter([(start + step * i) % size for i in range(size)]))
    owner = [-1] * size
    for claim in range(size):
        shard = claim % len(shards)
        slot = next(s for s in orders[shard] if owner[s] < 0)
        owner[slot] = shard
    return owner


def lookup_table(spark: SparkSession, shards: Sequence[str], size: int = 65537) -> DataFrame:
    """The filled table as rows ``slot``, ``shard``."""
    owners = F.split(F.lit(",".join(map(str, fill_table(shards, size)))), ",")
    names = F.array(*[F.lit(str(s)) for s in shards])
    return spark.range(1).select(F.posexplode(owners).alias("slot", "owner")).select(
        "slot", F.element_at(names, F.col("owner").cast("int") + 1).alias("shard"))


def assign_shards(docs: DataFrame, shards: Sequence[str], key: str = "doc_id",
                  size: int = 65537, name: str = "shard") -> DataFrame:
    """``docs`` with the shard of each row in column ``name``.

    The rows are not shuffled: the lookup table (``size`` rows) is broadcast.
    Rows with equal keys share a shard; a null key has a slot like any other.
    No row is lost or repeated.  A column of ``docs`` that is already called
    ``name`` is replaced.
    """
    table = lookup_table(docs.sparkSession, shards, size)
    kept = [docs[c] for c in docs.columns if c != name]
    slot = F.pmod(F.xxhash64(docs[key]), F.lit(size)).cast("int")
    return docs.join(F.broadcast(table), slot == table.slot).select(*kept, table.shard.alias(name))


def write_shards(docs: DataFrame, path: str, shards: Sequence[str], key: str = "doc_id",
                 size: int = 65537) -> None:
    """Write each shard to its own folder ``path/shard=<name>`` as Parquet.

    Rows of a shard are gathered first, and large shards are split over tasks,
    so a shard gets few files whatever the number of input partitions.
    """
    assign_shards(docs, shards, key, size).hint("rebalance", "shard").write.partitionBy("shard").parquet(path)
