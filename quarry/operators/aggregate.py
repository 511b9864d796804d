"""Grouped statistics: exact quantiles, summaries, histograms, box and density numbers,
correlations.

Exact quantiles never gather a group's values in one task: values are first
counted per distinct (group, value), a distributed prefix sum places each
distinct value, and one aggregate picks the order statistics around each
requested position ``(n − 1)·p`` and interpolates linearly.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.operators.frames import join_null_safe, melt
from quarry.operators.ranking import prefix_sum


def exact_quantiles(df: DataFrame, group: list[str], value: str, probs: dict[str, float]) -> DataFrame:
    """Per group: ``n`` and each named quantile (linear interpolation at (n − 1)·p)."""
    if not group:
        res = exact_quantiles(df.withColumn("__all", F.lit(0)), ["__all"], value, probs)
        return res.drop("__all")
    counts = df.filter(F.col(value).isNotNull() & ~F.isnan(F.col(value))).groupBy(*group, value).agg(
        F.count(F.lit(1)).alias("__c")
    )
    placed = prefix_sum(counts, [*group, value], "__c", "__cum")
    starts = placed.groupBy(*group).agg(
        F.min(F.col("__cum") - F.col("__c")).alias("__start"), F.sum("__c").alias("__n")
    )
    placed = join_null_safe(placed, starts, group)
    before = F.col("__cum") - F.col("__c") - F.col("__start")
    after = before + F.col("__c")
    aggs = [F.first("__n").alias("n")]
    for name, p in probs.items():
        k = (F.col("__n") - 1) * F.lit(p)
        lo, hi = F.floor(k), F.ceil(k)
        aggs.append(F.max(F.when((before <= lo) & (lo < after), F.col(value))).alias(f"__lo_{name}"))
        aggs.append(F.max(F.when((before <= hi) & (hi < after), F.col(value))).alias(f"__hi_{name}"))
    res = placed.groupBy(*group).agg(*aggs)
    out = [*group, "n"]
    for name, p in probs.items():
        k = (F.col("n") - 1) * F.lit(p)
        frac = k - F.floor(k)
        out.append((F.col(f"__lo_{name}") + (F.col(f"__hi_{name}") - F.col(f"__lo_{name}")) * frac).alias(name))
    return res.select(*out)


def describe(df: DataFrame, cols: list[str], by: list[str] | None = None,
             name_col: str = "column_name") -> DataFrame:
    """count, mean, std (sample), min, q25, q50, q75, max of each column, per group."""
    by = by or []
    long = melt(df, by, cols, name_col, "__v")
    keys = [*by, name_col]
    base = long.filter(F.col("__v").isNotNull()).groupBy(*keys).agg(
        F.count("__v").alias("count"), F.avg("__v").alias("mean"), F.stddev_samp("__v").alias("std"),
        F.min("__v").alias("min"), F.max("__v").alias("max"),
    )
    q = exact_quantiles(long, keys, "__v", {"q25": 0.25, "q50": 0.5, "q75": 0.75}).drop("n")
    return join_null_safe(base, q, keys).select(
        *keys, "count", "mean", "std", "min", "q25", "q50", "q75", "max"
    )


def histogram(df: DataFrame, value: str, width: float, by: list[str] | None = None,
              name: str = "bin_start", count_name: str = "readings") -> DataFrame:
    """Equal-width bins ``width · floor(value / width)`` with their counts, per group."""
    by = by or []
    return df.filter(F.col(value).isNotNull()).groupBy(
        *by, (F.floor(F.col(value) / width) * width).alias(name)
    ).agg(F.count(F.lit(1)).alias(count_name))


def box_stats(df: DataFrame, value: str, by: list[str]) -> DataFrame:
    """Quartiles, IQR, whiskers at the last values within 1.5·IQR, and outlier counts."""
    q = exact_quantiles(df, by, value, {"q1": 0.25, "median": 0.5, "q3": 0.75}).drop("n") \
        .withColumn("iqr", F.col("q3") - F.col("q1"))
    lo = F.col("q1") - 1.5 * F.col("iqr")
    hi = F.col("q3") + 1.5 * F.col("iqr")
    v = F.col(value)
    joined = join_null_safe(df.select(*by, value).filter(v.isNotNull()), q, by)
    return joined.groupBy(*by).agg(
        F.first("q1").alias("q1"), F.first("median").alias("median"), F.first("q3").alias("q3"),
        F.first("iqr").alias("iqr"),
        F.min(F.when(v >= lo, v)).alias("lower_whisker"),
        F.max(F.when(v <= hi, v)).alias("upper_whisker"),
        F.count(F.when((v < lo) | (v > hi), 1)).alias("outliers"),
    )


def kernel_density(df: DataFrame, value: str, by: list[str], grid: list[float]) -> DataFrame:
    """Gaussian density on a fixed grid with Scott's bandwidth ``s · n^(−1/5)``.

    One pass with one sum per grid point (partial aggregation, no row
    explosion), after a first pass for each group's n and sample deviation.
    """
    v = F.col(value)
    base = df.select(*by, value).filter(v.isNotNull())
    bw = base.groupBy(*by).agg(
        F.count(F.lit(1)).alias("__n"), F.stddev_samp(value).alias("__s")
    ).withColumn("bandwidth", F.col("__s") * F.pow(F.col("__n"), F.lit(-0.2)))
    joined = join_null_safe(base, bw, by)
    sums = [
        F.sum(F.exp(-F.pow((F.lit(float(g)) - v) / F.col("bandwidth"), 2) / 2)).alias(f"__g{i}")
        for i, g in enumerate(grid)
    ]
    agg = joined.groupBy(*by).agg(F.first("bandwidth").alias("bandwidth"), F.first("__n").alias("__n"), *sums)
    norm = F.col("__n") * F.col("bandwidth") * F.lit(math.sqrt(2 * math.pi))
    points = F.array(*[
        F.struct(F.lit(float(g)).alias("g"), (F.col(f"__g{i}") / norm).alias("density"))
        for i, g in enumerate(grid)
    ])
    return agg.select(*by, "bandwidth", F.explode(points).alias("__p")).select(
        *by, F.col("__p.g").alias("g"), "bandwidth", F.col("__p.density").alias("density")
    )


def correlation_matrix(df: DataFrame, cols: list[str]) -> DataFrame:
    """Pearson correlation and pair count of every unordered column pair (col_a < col_b).

    One aggregate pass holds every pair's moments.
    """
    names = sorted(cols)
    pairs = [(a, b) for i, a in enumerate(names) for b in names[i + 1:]]
    aggs: list[Column] = []
    for i, (a, b) in enumerate(pairs):
        both = F.col(a).isNotNull() & F.col(b).isNotNull()
        aggs.append(F.count(F.when(both, 1)).alias(f"__n{i}"))
        aggs.append(F.corr(F.col(a).cast("double"), F.col(b).cast("double")).alias(f"__c{i}"))
    row = df.agg(*aggs)
    structs = F.array(*[
        F.struct(F.lit(a).alias("col_a"), F.lit(b).alias("col_b"), F.col(f"__n{i}").alias("n"),
                 F.col(f"__c{i}").alias("correlation"))
        for i, (a, b) in enumerate(pairs)
    ])
    return row.select(F.explode(structs).alias("__p")).select("__p.*").withColumn(
        "correlation", F.when(F.isnan("correlation"), F.lit(None)).otherwise(F.col("correlation"))
    )
