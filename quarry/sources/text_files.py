"""Tables kept as text: delimited files, labelled corpora, zipped CSV archives and nested records.

Every reader takes its schema from the caller, so nothing is inferred, and a
text comes back character for character.
"""

from __future__ import annotations

import io
import zipfile
from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.csv as pa_csv
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DoubleType, StringType, StructType

EXACT = {"lineSep": "\n", "escape": '"', "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
         "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS"}


def read_delimited(spark: SparkSession, path: str, ddl: str, sep: str = ",", header: bool = False) -> DataFrame:
    """Read delimited text with the declared schema ``ddl``; ``sep`` may have several characters.

    A line that does not fit the schema stops the job.
    """
    return spark.read.schema(ddl).options(**EXACT).csv(path, sep=sep, header=header, mode="FAILFAST")


def write_ordered(df: DataFrame, path: str, order: list[str], sep: str = "\t", partition_by: list[str] | None = None,
                  spread: Callable[[DataFrame], DataFrame] = lambda rows: rows) -> str:
    """Write delimited text without a header, in order over the names of the files of each folder.

    Rows are dealt by range, so no task orders the whole table, and a second
    run replaces the files of the first.  ``spread`` may turn each dealt row
    into several, which are then written where they arise.
    """
    keys = [*(partition_by or []), *order]
    writer = spread(df.repartitionByRange(*order)).sortWithinPartitions(*keys).write.mode("overwrite").options(**EXACT)
    (writer.partitionBy(*partition_by) if partition_by else writer).csv(path, sep=sep)
    return path


def read_labelled_text(spark: SparkSession, paths: dict[str, str]) -> DataFrame:
    """One document per line, labelled by the path that holds it: ``label`` and ``text``.

    Spaces, tabs, form feeds and vertical tabs around a line are removed; an
    empty line is an empty document.
    """
    parts = [spark.read.text(path, lineSep="\n").select(F.lit(label).alias("label"), F.btrim("value", F.lit(" \t\f\v")).alias("text"))
             for label, path in paths.items()]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def read_zipped_csv(spark: SparkSession, archives: str, member: str, ddl: str) -> DataFrame:
    """Read the CSV file ``member`` of every zip archive that the pattern ``archives`` finds.

    Each has a header; an empty field is null and a quoted empty one an empty
    text.  Archives are unpacked and parsed where they are read, piece by piece.
    """
    schema = StructType.fromDDL(ddl)
    wanted = to_arrow_schema(schema)

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        convert = pa_csv.ConvertOptions(column_types=wanted, include_columns=wanted.names, null_values=[""],
                                        strings_can_be_null=True, quoted_strings_can_be_null=False)
        for batch in batches:
            for content in batch.column(0):
                with zipfile.ZipFile(io.BytesIO(content.as_py())) as archive, archive.open(member) as lines:
                    yield from pa_csv.open_csv(lines, parse_options=pa_csv.ParseOptions(newlines_in_values=True),
                                               convert_options=convert)

    return spark.read.format("binaryFile").load(archives).select("content").mapInArrow(unpack, schema)


def read_keyed_records(spark: SparkSession, path: str, key: str, fields: list[str]) -> DataFrame:
    """Flatten JSON objects of the form ``{key: {field: value}}``, one on each line, to a row for each key.

    All columns are text, as written; a field that a record lacks is null.
    """
    records = spark.read.text(path, lineSep="\n").select(
        F.explode(F.from_json("value", "map<string, map<string, string>>")).alias(key, "__fields"))
    return records.select(key, *[F.col("__fields")[f].alias(f) for f in fields])


def typed_through_csv(records: DataFrame, path: str, ddl: str, missing: str = "NaN", keep: tuple[str, ...] = ()) -> DataFrame:
    """Save text columns as CSV with a header and read them back with the schema ``ddl``.

    ``missing`` marks missing values in the file and becomes null, except in
    the columns ``keep``; an empty text stays empty.
    """
    schema = StructType.fromDDL(ddl)
    texts = records.select(*[F.coalesce(F.col(f.name), F.lit(missing)).alias(f.name) for f in schema])
    texts.write.mode("overwrite").options(**EXACT).csv(path, header=True, quoteAll=True)
    # Spark reads a text that equals nullValue (by default the empty one) as null; no field equals this one.
    table = records.sparkSession.read.schema(schema).options(**EXACT).csv(path, header=True, multiLine=True, nanValue=missing,
                                                                          nullValue="\0")

    def value(field):
        column = F.col(field.name)
        if isinstance(field.dataType, StringType) and field.name not in keep:
            return F.nullif(column, F.lit(missing)).alias(field.name)
        return (F.when(~F.isnan(column), column) if isinstance(field.dataType, DoubleType) else column).alias(field.name)

    return table.select(*map(value, schema))
