"""Small DataFrame helpers shared by the operators."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def join_null_safe(left: DataFrame, right: DataFrame, keys: list[str], how: str = "inner") -> DataFrame:
    """Equi-join on ``keys`` where null matches null; keeps one copy of the keys."""
    if not keys:
        raise ValueError("keys must not be empty")
    renamed = right
    for k in keys:
        renamed = renamed.withColumnRenamed(k, f"__r_{k}")
    cond = reduce(lambda a, b: a & b, [left[k].eqNullSafe(renamed[f"__r_{k}"]) for k in keys])
    return left.join(renamed, cond, how).drop(*[f"__r_{k}" for k in keys])


def melt(df: DataFrame, ids: list[str], values: list[str], var: str = "column_name",
         val: str = "value", cast: str = "double") -> DataFrame:
    """Wide to long: one row per (ids, value column)."""
    return df.select(*ids, *[F.col(v).cast(cast).alias(v) for v in values]).unpivot(
        ids, values, var, val
    )


def distinct_rows(df: DataFrame) -> DataFrame:
    """Exact repeated rows count once."""
    return df.distinct()


def calculated_once(df: DataFrame) -> DataFrame:
    """``df``, whose columns are calculated once for every row, whatever later filters ask of them.

    Spark moves a filter below the columns that it reads and calculates them
    there again, which is costly for parsers and models.  It doesn't do so for
    columns that come out of an array, here one with a single entry.
    """
    return df.select(F.inline(F.array(F.struct("*"))))
