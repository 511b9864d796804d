"""Distributed global and per-group row numbers.

A window without ``partitionBy`` sends every row to one task, and a window
partitioned by a skewed key sends a hot group to one task.  These helpers
range-partition on the full ordering instead, number rows inside each range
partition, and add per-partition offsets computed from a tiny aggregate (one
row per partition), so no task ever holds more than one range partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.session import checkpoint

_PID = "__rank_pid"
_MID = "__rank_mid"


def _as_cols(order) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in order]


def _target_partitions(df: DataFrame) -> int:
    spark = df.sparkSession
    return max(int(spark.conf.get("spark.sql.shuffle.partitions")), 1)


def global_row_number(df: DataFrame, order, name: str = "row_num",
                      num_partitions: int | None = None,
                      total_name: str | None = None) -> DataFrame:
    """Add a 1-based position of each row in the total ``order``.

    ``order`` must be a total order (end with a unique key) for the result to
    be deterministic.  The range-partitioned frame is checkpointed to the
    shared folder, so positions survive executor loss and recomputation.
    ``total_name`` also attaches the total row count.
    """
    cols = _as_cols(order)
    n = num_partitions or _target_partitions(df)
    ranged = (
        df.repartitionByRange(n, *cols)
        .sortWithinPartitions(*cols)
        .withColumn(_PID, F.spark_partition_id())
        .withColumn(_MID, F.monotonically_increasing_id())
    )
    ranged = checkpoint(ranged)
    sizes = ranged.groupBy(_PID).agg(
        F.count(F.lit(1)).alias("__n"), F.min(_MID).alias("__first")
    )
    # One row per range partition: bounded by the partition count.
    w = Window.orderBy(_PID).rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(
        _PID, "__first", F.coalesce(F.sum("__n").over(w), F.lit(0)).alias("__offset"),
        F.sum("__n").over(Window.partitionBy(F.lit(1))).alias("__total"),
    )
    out = (
        ranged.join(F.broadcast(offsets), _PID)
        .withColumn(name, F.col("__offset") + (F.col(_MID) - F.col("__first")) + F.lit(1))
        .drop(_PID, _MID, "__first", "__offset")
    )
    if total_name:
        return out.withColumnRenamed("__total", total_name)
    return out.drop("__total")


def group_row_number(df: DataFrame, group: list[str], order, name: str = "row_num",
                     size_name: str | None = None) -> DataFrame:
    """1-based position within each group of ``group`` under ``order``.

    Computed as a global position over ``group + order`` minus the group's
    first position, so a group holding a third of all rows is still spread
    over many range partitions.  ``size_name`` also attaches the group size.
    """
    ranked = global_row_number(df, [*group, *_as_cols(order)], "__g")
    firsts = ranked.groupBy(*group).agg(
        F.min("__g").alias("__gfirst"), F.count(F.lit(1)).alias("__gsize")
    )
    out = ranked.join(firsts, group, "left") if not any(
        df.schema[g].nullable for g in group
    ) else ranked.join(firsts, [ranked[g].eqNullSafe(firsts[g]) for g in group], "left").drop(
        *[firsts[g] for g in group]
    )
    out = out.withColumn(name, F.col("__g") - F.col("__gfirst") + F.lit(1))
    if size_name:
        out = out.withColumn(size_name, F.col("__gsize"))
    return out.drop("__g", "__gfirst", "__gsize")


def prefix_sum(df: DataFrame, order, weight: str, name: str = "cum",
               num_partitions: int | None = None, total_name: str | None = None) -> DataFrame:
    """Running sum of ``weight`` (inclusive) in the total ``order``, computed distributedly.

    Range partitions are checkpointed; each partition's running sum is a
    window over that partition only, and partition offsets come from a
    one-row-per-partition aggregate.
    """
    cols = _as_cols(order)
    n = num_partitions or _target_partitions(df)
    ranged = checkpoint(
        df.repartitionByRange(n, *cols).withColumn(_PID, F.spark_partition_id())
    )
    sizes = ranged.groupBy(_PID).agg(F.sum(weight).alias("__s"))
    w = Window.orderBy(_PID).rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(
        _PID, F.coalesce(F.sum("__s").over(w), F.lit(0)).alias("__offset"),
        F.sum("__s").over(Window.partitionBy(F.lit(1))).alias("__total"),
    )
    within = Window.partitionBy(_PID).orderBy(*cols).rowsBetween(Window.unboundedPreceding, 0)
    out = ranged.withColumn("__local", F.sum(weight).over(within)).join(
        F.broadcast(offsets), _PID
    ).withColumn(name, F.col("__offset") + F.col("__local")).drop(_PID, "__local", "__offset")
    if total_name:
        return out.withColumnRenamed("__total", total_name)
    return out.drop("__total")
