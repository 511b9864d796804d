"""Readers and writers for the Parquet tables the jobs consume and produce."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.session import table_path
from quarry.sources.schemas import DDL, schema


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` with its declared schema.

    Columns are selected by name and cast to the declared types, so a file
    with extra columns or wider physical types still yields the same frame,
    and column pruning reaches the Parquet scan.
    """
    df = spark.read.parquet(table_path(data_dir, name))
    if name not in DDL:
        return df
    declared = schema(name)
    present = set(df.columns)
    cols = [
        (F.col(f.name).cast(f.dataType) if f.name in present else F.lit(None).cast(f.dataType)).alias(f.name)
        for f in declared.fields
    ]
    return df.select(*cols)


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None,
                fmt: str = "parquet", mode: str = "overwrite") -> str:
    """Write a result table; partitioned folders when ``partition_by`` is given.

    Rows are sorted by the partition columns inside each task, so a task
    writes one file per value it holds.  There is no shuffle by the partition
    value, so a value holding a third of all rows is still written by many
    tasks in parallel.
    """
    writer_df = df
    if partition_by:
        writer_df = df.sortWithinPartitions(*[F.col(c) for c in partition_by])
    writer = writer_df.write.mode(mode).format(fmt)
    if fmt == "csv":
        writer = writer.option("header", "true")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)
    return path
