"""Per-series indicators over rows ordered in time.

Windows are partitioned by the series key (a price series is bounded by its
trading days), so each series is one window partition and series run in
parallel.  The weighted filters are sums of ``lag`` terms inside generated
code, and the recursive RSI is summed in blocks.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def positions(df: DataFrame, key: str, ts: str, name: str = "t") -> DataFrame:
    """Zero-based row position within each series."""
    return df.withColumn(name, F.row_number().over(Window.partitionBy(key).orderBy(ts)) - 1)


def moving_average(x: str, key: str, ts: str, n: int, t: str = "t") -> Column:
    """Mean of the last n rows; null for the first n − 1."""
    w = Window.partitionBy(key).orderBy(ts).rowsBetween(-(n - 1), 0)
    return F.when(F.col(t) >= n - 1, F.avg(x).over(w))


def filter_weights(n: int) -> list[float]:
    """Weights ``exp(−1 + j/(n−1))`` for lag j = 0…n−1, normalised; the oldest row weighs most."""
    raw = [math.exp(-1 + j / (n - 1)) for j in range(n)]
    s = sum(raw)
    return [r / s for r in raw]


def finite_filter(x: Column | str, key: str, ts: str, n: int) -> Column:
    """``Σ_j w_j · x[t − j]`` over the last n rows (meaningful for t ≥ n − 1)."""
    col = F.col(x) if isinstance(x, str) else x
    w = Window.partitionBy(key).orderBy(ts)
    terms = [F.lit(wj) * F.lag(col, j).over(w) for j, wj in enumerate(filter_weights(n))]
    value = terms[0]
    for term in terms[1:]:
        value = value + term
    return value


def apply_filter(df: DataFrame, x: str, key: str, ts: str, n: int, out: str, t: str = "t",
                 size: str = "__size") -> DataFrame:
    """Add column ``out`` = the finite filter of ``x``: rows t < n take f[n]; series of
    n rows or fewer give null.  ``size`` must hold the series length."""
    raw = finite_filter(x, key, ts, n)
    df = df.withColumn("__f", F.when(F.col(t) >= n - 1, raw))
    fill = F.max(F.when(F.col(t) == n, F.col("__f"))).over(Window.partitionBy(key))
    value = F.when(F.col(size) <= n, F.lit(None)).when(F.col(t) < n, fill).otherwise(F.col("__f"))
    return df.withColumn(out, value.cast("double")).drop("__f")


RSI_BLOCK = 64
SMALLEST_WEIGHT = 1e-19


def rsi(df: DataFrame, key: str, ts: str, x: str, n: int = 14, out: str = "rsi") -> DataFrame:
    """Relative strength index of each series, one row per row of ``df``.

    Mean gain and loss start from the first ``n + 1`` changes, which also hold
    for the first ``n`` rows.  From there on every change enters both means with
    weight ``1 / n``.  The index is null while nothing moves and for series of
    fewer than ``n + 2`` rows.

    A mean is thus a sum of changes whose weights shrink by ``(n - 1) / n`` a
    row.  It is added up in blocks of rows, and from the blocks before only as
    far back as a weight can show in a double, so the time grows with the
    length of the series.
    """
    keep = (n - 1) / n
    blocks = math.ceil(math.log(SMALLEST_WEIGHT) / math.log(keep) / RSI_BLOCK)
    order = Window.partitionBy(key).orderBy(ts)
    change = F.col(x).cast("double") - F.lag(F.col(x).cast("double")).over(order)
    rows = df.select(key, ts, change.alias("up"), (-change).alias("down"), (F.row_number().over(order) - 1).alias("i"),
                     F.count(F.lit(1)).over(Window.partitionBy(key)).alias("size"))
    in_block, place = F.floor(F.col("i") / RSI_BLOCK), F.col("i") % RSI_BLOCK
    rows = rows.withColumns({"block": in_block, "place": place})
    so_far = Window.partitionBy(key, "block").orderBy(ts).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    earlier = Window.partitionBy(key).orderBy("block").rangeBetween(-blocks, -1)
    for side in ("up", "down"):
        moved = F.greatest(F.col(side), F.lit(0.0))
        start = F.sum(F.when(F.col("i").between(1, n + 1), moved)).over(Window.partitionBy(key))
        # The start counts as one change just before the first that enters on its own.
        entry = F.when(F.col("i") == n - 1, F.col("start")).when(F.col("i") >= n, moved).otherwise(0.0)
        rows = rows.withColumn("start", start).withColumn("held", F.sum(entry * F.pow(F.lit(keep), -F.col("place"))).over(so_far)
                                                          * F.pow(F.lit(keep), F.col("place")))
        whole = F.collect_list(F.when(F.col("place") == RSI_BLOCK - 1, F.col("held"))).over(earlier)
        before = F.aggregate(whole, F.lit(0.0), lambda total, block: total * keep ** RSI_BLOCK + block)
        mean = F.when(F.col("i") < n, F.col("start")).otherwise(
            F.col("held") + before * F.pow(F.lit(keep), F.col("place") + 1)) / n
        rows = rows.withColumn(f"{side}_mean", mean).drop("start", "held")
    both = F.col("up_mean") + F.col("down_mean")
    return rows.select(key, ts, F.when((F.col("size") >= n + 2) & (both > 0), 100 * F.col("up_mean") / both).alias(out))
