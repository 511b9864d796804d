"""Portable hash keys.

Splits and samples order rows by the lower-case hex MD5 of a seed and the
row's key, so the same rows are chosen regardless of partitioning, and any
SQL engine with ``md5`` reproduces the choice.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def md5_key(*parts) -> Column:
    """MD5 hex of the parts joined as text (strings are literals, Columns as values).

    Example: ``md5_key("42:", F.col("id"))`` hashes the text ``'42:' || id``.
    """
    cols = [F.lit(p) if isinstance(p, str) else p.cast("string") for p in parts]
    return F.md5(F.concat(*cols))
