"""Exact k-nearest neighbours on two planar coordinates.

Reference rows are first collapsed to distinct positions (with their row
count and their first k rows in tie-break order, kept by a partial top-k), so
a position shared by a huge number of rows costs one candidate.  Positions
are bucketed into square grid cells sized from the data.  Each query searches
the 3 × 3 block of cells around its own; every position outside that block is
farther than one cell side away, so once the k-th nearest row found lies within
one side the answer is exact.  Queries not yet settled search again on a grid
of cells twice as large; settled ones leave the loop.  No query is ever paired
with every reference row, and no group is gathered whole in one task.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.session import stored


def _grid(refs: DataFrame, x: str, y: str, per_cell: float):
    b = refs.agg(F.min(x).alias("x0"), F.max(x).alias("x1"), F.min(y).alias("y0"), F.max(y).alias("y1"),
                 F.count(F.lit(1)).alias("m")).first()
    width = max((b["x1"] or 0) - (b["x0"] or 0), 1e-9)
    height = max((b["y1"] or 0) - (b["y0"] or 0), 1e-9)
    m = max(b["m"] or 1, 1)
    cell = math.sqrt(width * height * per_cell / m)
    # Where positions crowd together, cells of the average density would hold far too many.
    for _ in range(3):
        held = refs.groupBy(F.floor((F.col(x) - F.lit(b["x0"])) / F.lit(cell)), F.floor((F.col(y) - F.lit(b["y0"])) / F.lit(cell))).agg(
            F.count(F.lit(1)).cast("double").alias("n")).agg(F.sum(F.col("n") * F.col("n")) / F.sum("n")).first()[0] or 1.0
        if held <= 2 * per_cell:
            break
        cell *= math.sqrt(per_cell / held)
    cell = max(cell, max(width, height) / 2 ** 20)
    return b["x0"] or 0.0, b["y0"] or 0.0, cell, int(width // cell) + 1, int(height // cell) + 1


def knn_positions(queries: DataFrame, refs: DataFrame, k: int, tie_cols: list[str],
                  x: str = "x", y: str = "y", per_cell: float = 4.0) -> DataFrame:
    """For each distinct query position ``(x, y)``: its k nearest reference rows.

    Returns ``(x, y, rank, <tie_cols>, distance)`` with rank 1..k ordered by
    distance, then ``tie_cols``.  Fewer than k rows come back only when the
    reference table holds fewer than k rows.

    Round r uses cells of side ``cell · 2^r`` and searches the 3 × 3 block
    around the query's cell, so every position goes to nine cells whatever
    the radius, and the block is complete up to distance ``cell · 2^r``.
    """
    w_pos = Window.partitionBy("__px", "__py").orderBy(*tie_cols)
    firsts = refs.select(F.col(x).alias("__px"), F.col(y).alias("__py"), *tie_cols) \
        .withColumn("__r", F.row_number().over(w_pos)).filter(F.col("__r") <= k)
    counts = refs.groupBy(F.col(x).alias("__px"), F.col(y).alias("__py")).agg(F.count(F.lit(1)).alias("__n"))
    lists = firsts.groupBy("__px", "__py").agg(
        F.array_sort(F.collect_list(F.struct(*[F.col(c) for c in tie_cols]))).alias("__rows"))
    positions = stored(counts.join(lists, ["__px", "__py"]), "positions")
    x0, y0, cell, nx, ny = _grid(positions.withColumnRenamed("__px", "x_").withColumnRenamed("__py", "y_"),
                                 "x_", "y_", per_cell)
    pending = stored(queries.select(F.col(x).alias("__qx"), F.col(y).alias("__qy")).distinct(), "pending")
    results = []
    level = 0
    q = ["__qx", "__qy"]
    while True:
        side = cell * (2 ** level)
        span_x, span_y = int(math.ceil(nx * cell / side)), int(math.ceil(ny * cell / side))

        def cell_of(cx, cy):
            return (F.floor((cx - F.lit(x0)) / side).cast("long"), F.floor((cy - F.lit(y0)) / side).cast("long"))

        pcx, pcy = cell_of(F.col("__px"), F.col("__py"))
        ring = F.sequence(F.lit(-1), F.lit(1))
        around = positions.withColumn("__dx", F.explode(ring)).withColumn("__dy", F.explode(ring)).select(
            (pcx + F.col("__dx")).alias("__cx"), (pcy + F.col("__dy")).alias("__cy"), "__px", "__py", "__n", "__rows")
        qcx, qcy = cell_of(F.col("__qx"), F.col("__qy"))
        around = around.join(pending.select(qcx.alias("__cx"), qcy.alias("__cy")).distinct(), ["__cx", "__cy"], "left_semi")
        # The many candidates stay where they meet their query: all windows are within its cell.
        one = ["__cx", "__cy", *q]
        cand = pending.withColumn("__cx", qcx).withColumn("__cy", qcy).hint("merge").join(around, ["__cx", "__cy"]).withColumn(
            "__d", F.sqrt(F.pow(F.col("__px") - F.col("__qx"), 2) + F.pow(F.col("__py") - F.col("__qy"), 2)))
        by_distance = Window.partitionBy(*one).orderBy("__d")
        cand = cand.select(
            *one, "__d", "__n", "__rows",
            F.sum("__n").over(by_distance.rangeBetween(Window.unboundedPreceding, Window.currentRow)).alias("__cum"),
            F.sum("__n").over(by_distance.rangeBetween(Window.currentRow, Window.currentRow)).alias("__tied"))
        covers_all = ((F.col("__cx") - 1 <= 0) & (F.col("__cx") + 1 >= span_x - 1)
                      & (F.col("__cy") - 1 <= 0) & (F.col("__cy") + 1 >= span_y - 1))
        kth = F.min(F.when(F.col("__cum") >= k, F.col("__d"))).over(Window.partitionBy(*one))
        needed = cand.withColumn("__dk", kth).filter(
            (covers_all | (F.col("__dk") <= F.lit(side))) & (F.col("__cum") - F.col("__tied") < k))
        rows = needed.select(*one, "__d", F.explode("__rows").alias("__row")).select(
            *one, "__d", *[F.col(f"__row.{c}").alias(c) for c in tie_cols])
        rank = F.row_number().over(Window.partitionBy(*one).orderBy("__d", *tie_cols))
        found = stored(rows.withColumn("rank", rank).filter(F.col("rank") <= k).drop("__cx", "__cy"), "neighbours")
        results.append(found)
        pending = stored(pending.join(found.filter("rank = 1"), q, "left_anti"), "pending")
        if pending.isEmpty():
            break
        if span_x <= 1 and span_y <= 1 and level > 64:
            raise RuntimeError("nearest-neighbour search did not settle")
        level += 1
    out = results[0]
    for r in results[1:]:
        out = out.unionByName(r)
    return out.select(F.col("__qx").alias(x), F.col("__qy").alias(y), F.col("rank").cast("int").alias("rank"),
                      *tie_cols, F.col("__d").alias("distance"))
