"""Chat formatting of logged conversations, without cumulative snapshots.

A chat log often stores the whole conversation again after every turn.  Each
turn gets a rolling hash of the conversation up to it; a conversation whose
final hash also occurs inside a longer one is a snapshot of that one and is
dropped.  What remains is rendered with a chat template.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.session import checkpoint


def prefix_hashes(turns: DataFrame) -> DataFrame:
    """Add each turn's ``position`` (from 1) and ``prefix`` hash to its conversation.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``line``.  The hash of a
    prefix is the XOR of its turns' hashes, each taken with the position, so a
    conversation that spans several range partitions is hashed in parts: only
    the parts of such conversations, at most two for each partition, are
    broadcast to the parts that follow them.
    """
    order = ["turn", "role", "line"]
    parts = int(turns.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = checkpoint(turns.repartitionByRange(parts, "conv_id", *order)
                        .withColumn("part", F.spark_partition_id()))
    within = Window.partitionBy("conv_id", "part").orderBy(*order).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    before = Window.partitionBy("conv_id").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)

    def carried(rows: DataFrame, aggregate, over) -> DataFrame:
        """What the earlier parts of a conversation that spans partitions add up to."""
        spread = (rows.groupBy("conv_id").agg(F.min("part").alias("a"), F.max("part").alias("b"))
                  .where("a < b").select("conv_id"))
        sums = (rows.join(F.broadcast(spread), "conv_id", "left_semi").groupBy("conv_id", "part")
                .agg(*aggregate))
        return F.broadcast(sums.select("conv_id", "part", *over(before)))

    offsets = carried(ranged, [F.count(F.lit(1)).alias("n")],
                      lambda w: [F.sum("n").over(w).alias("ahead")])
    placed = ranged.join(offsets, ["conv_id", "part"], "left").withColumn(
        "position", F.row_number().over(within) + F.coalesce("ahead", F.lit(0))).drop("ahead")
    hashed = placed.withColumn("h1", F.xxhash64("position", "role", "line")).withColumn(
        "h2", F.xxhash64(F.lit("second"), "line", "position", "role"))
    ahead = carried(hashed, [F.expr("bit_xor(h1)").alias("x1"), F.expr("bit_xor(h2)").alias("x2")],
                    lambda w: [F.expr("bit_xor(x1)").over(w).alias("a1"),
                               F.expr("bit_xor(x2)").over(w).alias("a2")])
    rolled = hashed.withColumn("r1", F.expr("bit_xor(h1)").over(within)).withColumn(
        "r2", F.expr("bit_xor(h2)").over(within))
    joined = rolled.join(ahead, ["conv_id", "part"], "left")
    return joined.select("conv_id", "role", "line", "position", F.struct(
        "position", F.col("r1").bitwiseXOR(F.coalesce("a1", F.lit(0))).alias("r1"),
        F.col("r2").bitwiseXOR(F.coalesce("a2", F.lit(0))).alias("r2")).alias("prefix"))


def maximal_conversations(hashed: DataFrame) -> DataFrame:
    """Conversations that no longer one begins with: ``conv_id``, ``turns``, ``copies``.

    Of equal conversations the one with the smallest id stays; ``copies``
    counts them all.
    """
    whole = hashed.groupBy("conv_id").agg(F.max("prefix").alias("prefix"))
    ends = whole.groupBy("prefix").agg(F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("copies"))
    passed = hashed.groupBy("prefix").agg(F.count(F.lit(1)).alias("seen"))
    continued = (ends.join(passed, "prefix").where("seen > copies").select("prefix"))
    return ends.join(continued, "prefix", "left_anti").select(
        "conv_id", F.col("prefix.position").alias("turns"), "copies")


def format_conversations(log: DataFrame, turns_per_part: int = 64,
                         template: str = "<|{role}|>\n{text}\n<|end|>\n") -> DataFrame:
    """Render every maximal conversation of a log of turns.

    ``log`` has ``conv_id``, ``turn``, ``role``, ``text``; other columns are
    ignored.  Returns ``conv_id``, ``part``, ``text``, ``turns`` (of the whole
    conversation) and ``copies``.  A conversation of more than
    ``turns_per_part`` turns is returned in several parts, in order, so that no
    task gathers one of unlimited length.  Turns that repeat entirely count
    once; turns without a number come last; a null role is ``unknown`` and a
    null text is empty.  Rows without ``conv_id`` belong to no conversation.
    """
    head, rest = template.split("{role}")
    middle, tail = rest.split("{text}")
    turns = log.where(log.conv_id.isNotNull()).select(
        "conv_id", F.coalesce("turn", F.lit(2 ** 62)).alias("turn"),
        F.coalesce("role", F.lit("unknown")).alias("role"),
        F.coalesce("text", F.lit("")).alias("line")).distinct()
    hashed = checkpoint(prefix_hashes(turns))
    kept = maximal_conversations(hashed)
    line = F.concat(F.lit(head), "role", F.lit(middle), "line", F.lit(tail))
    return (hashed.join(kept, "conv_id")
            .groupBy("conv_id", F.floor((F.col("position") - 1) / turns_per_part).alias("part"), "turns", "copies")
            .agg(F.sort_array(F.collect_list(F.struct("position", line.alias("line")))).alias("lines"))
            .select("conv_id", "part", F.array_join("lines.line", "").alias("text"), "turns", "copies"))
