"""Shared pieces of the corpus operators: normalised text columns, intermediate
tables in the cluster's shared folder, and bounded slices of Arrow batches."""

from __future__ import annotations

import gc
import string
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.session import stored, stored_for_now


def ascii_lower(text: Column) -> Column:
    """Lower-case A-Z only.  Pure ASCII text takes Spark's faster ``lower``."""
    return F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase))


def id_and_text(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """The two columns an operator works on, as ``doc_id`` and ``text``."""
    return docs.select(docs[id_col].alias("doc_id"), docs[text_col].alias("text"))


def release(df: DataFrame) -> None:
    """Let Spark delete the shuffle files of steps whose results are stored.

    The first pass drops what Python still holds, the second what only that held.
    """
    for _ in range(2):
        gc.collect()
        df.sparkSession.sparkContext._jvm.System.gc()


def slices(batches: Iterator[pa.RecordBatch], text: str = "text",
           max_bytes: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """Split Arrow batches so that each holds about ``max_bytes`` of text.

    A single longer text forms a slice of its own; no text is cut.
    """
    for batch in batches:
        column = batch.column(batch.schema.get_field_index(text))
        sizes = pc.fill_null(pc.binary_length(column), 0).to_numpy(zero_copy_only=False)
        first, held = 0, 0
        for i, size in enumerate(sizes.tolist()):
            if held and held + size > max_bytes:
                yield batch.slice(first, i - first)
                first, held = i, 0
            held += size
        if first < batch.num_rows:
            yield batch.slice(first)
