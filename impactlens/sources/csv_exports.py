"""How the CSV exports are written: Latin-1 unless told otherwise, with texts quoted where
they hold the separator, a quote or a line break, and quotes doubled inside them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

LATIN_1 = "ISO-8859-1"

# An empty field is null and a quoted empty one an empty text.  No text equals the null
# value given here, so the reader keeps the two apart.
OPTIONS = {"quote": '"', "escape": '"', "nullValue": "\u0000", "emptyValue": ""}


def read_export(
    spark: SparkSession, path: str, encoding: str = LATIN_1, schema: T.StructType | None = None, line_breaks: bool = False
) -> DataFrame:
    """The text columns of an export: those of ``schema``, or else those that its header names.

    Many tasks share a large file.  With ``line_breaks``, texts may hold some; a file can then
    only be read from its start, by one task.
    """
    reader = spark.read.options(**OPTIONS, encoding=encoding, multiLine=line_breaks)
    return reader.schema(schema).csv(path) if schema else reader.option("header", "true").csv(path)
