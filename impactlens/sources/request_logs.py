"""Request-log feeds: declared schema, readers, validation, cleaning and quarantine.

A request log row is a partly aggregated batch of requests: one datacenter, instance,
request type and status, stamped with one time.  The analysis reads two feeds of the same
shape; the feed name travels with every row as the ``feed`` column so both feeds can be
processed in one pass and every aggregate is keyed by it.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from impactlens.functions.columns import count_measure, double_measure
from impactlens.sources.csv_exports import LATIN_1, read_export

REQUEST_LOG_SCHEMA = T.StructType(
    [
        T.StructField("dc", T.StringType()),
        T.StructField("ts", T.TimestampNTZType()),
        T.StructField("instance", T.StringType()),
        T.StructField("request_type", T.StringType()),
        T.StructField("status", T.IntegerType()),
        T.StructField("requests", T.LongType()),
        T.StructField("total_time", T.DoubleType()),
        T.StructField("total_size", T.DoubleType()),
    ]
)

# Columns that must be present for a row to be analysed.
REQUIRED_COLUMNS = ["ts", "dc", "instance", "request_type", "status"]
MEASURES = ["requests", "total_time", "total_size"]

# Table name of each feed in a table folder.
FEED_TABLES = {"pfe": "pfe_requests", "simple": "simple_requests"}


@dataclass(frozen=True)
class TableFolder:
    """A folder of tables, one ``<name>.parquet`` or ``<name>.csv`` per table.

    ``line_breaks`` says that texts of CSV logs and work states may hold quoted line breaks.
    """

    root: str
    fmt: str = "parquet"
    encoding: str = LATIN_1
    line_breaks: bool = False

    def path(self, name: str) -> str:
        return os.path.join(self.root, f"{name}.{self.fmt}")

    def feed(self, spark: SparkSession, feed: str) -> DataFrame:
        """One request feed, validated and tagged with its feed name."""
        raw = read_request_log(spark, self.path(FEED_TABLES[feed]), self.fmt, self.encoding, self.line_breaks)
        return raw.select(F.lit(feed).alias("feed"), *raw.columns)

    def feeds(self, spark: SparkSession, feeds: tuple[str, ...] = ("pfe", "simple")) -> DataFrame:
        """Several feeds as one tagged DataFrame (a union of scans, no shuffle)."""
        frames = [self.feed(spark, f) for f in feeds]
        out = frames[0]
        for f in frames[1:]:
            out = out.unionByName(f)
        return out


def validate_request_log(df: DataFrame) -> DataFrame:
    """Check that a feed has the eight log columns with their declared types.

    Types that widen losslessly into the declared one (int into bigint, float into double,
    a zoned timestamp read as local time) are cast; anything else is an error.
    """
    fields = {f.name: f.dataType for f in df.schema.fields}
    missing = [f.name for f in REQUEST_LOG_SCHEMA.fields if f.name not in fields]
    if missing:
        raise ValueError(f"request log lacks columns {missing}; has {sorted(fields)}")
    widen = {
        T.LongType(): (T.IntegerType(), T.ShortType(), T.ByteType()),
        T.IntegerType(): (T.ShortType(), T.ByteType()),
        T.DoubleType(): (T.FloatType(), T.IntegerType(), T.LongType()),
        T.TimestampNTZType(): (T.TimestampType(),),
    }
    cols = []
    for f in REQUEST_LOG_SCHEMA.fields:
        have = fields[f.name]
        if have != f.dataType and have not in widen.get(f.dataType, ()):
            raise ValueError(f"request log column {f.name} is {have.simpleString()}, expected {f.dataType.simpleString()}")
        cols.append(F.col(f.name).cast(f.dataType).alias(f.name) if have != f.dataType else F.col(f.name))
    return df.select(*cols)


def read_request_log(spark: SparkSession, path: str, fmt: str = "parquet", encoding: str = LATIN_1, line_breaks: bool = False) -> DataFrame:
    """Read one feed.  Parquet is read as is and validated; CSV is the headerless
    export with the eight columns in declared order, Latin-1 unless told otherwise.  Its
    times may hold a space or a ``T``, and its counts may be written like ``1.0``."""
    if fmt == "parquet":
        return validate_request_log(spark.read.parquet(path))
    if fmt == "csv":
        text = T.StructType([T.StructField(f.name, T.StringType()) for f in REQUEST_LOG_SCHEMA.fields])
        raw = read_export(spark, path, encoding, text, line_breaks)
        return raw.select(*[_parsed(f).alias(f.name) for f in REQUEST_LOG_SCHEMA.fields])
    raise ValueError(f"unsupported request log format {fmt!r}")


def _parsed(field: T.StructField) -> Column:
    """The value of an exported text column, null where it can't be read."""
    value = F.col(field.name).try_cast(field.dataType)
    if isinstance(field.dataType, T.IntegralType):
        return F.coalesce(value, F.col(field.name).try_cast("double").try_cast(field.dataType))
    return value


def _valid(c: str) -> Column:
    return F.col(c).isNotNull()


def clean_requests(df: DataFrame) -> DataFrame:
    """Drop rows with a null time, datacenter, instance, request type or status, and
    replace null or NaN measures by 0.  Text is kept exactly as stored."""
    cond = _valid(REQUIRED_COLUMNS[0])
    for c in REQUIRED_COLUMNS[1:]:
        cond = cond & _valid(c)
    keep = [c for c in df.columns if c not in MEASURES]
    return df.filter(cond).select(
        *keep,
        count_measure("requests").alias("requests"),
        double_measure("total_time").alias("total_time"),
        double_measure("total_size").alias("total_size"),
    )


def quarantine_requests(df: DataFrame) -> DataFrame:
    """Rows that ``clean_requests`` drops, with the first failing column named."""
    failing = F.lit(None).cast("string")
    for c in reversed(REQUIRED_COLUMNS):
        failing = F.when(F.col(c).isNull(), F.lit(c)).otherwise(failing)
    return df.select("*", failing.alias("failed_column")).filter(F.col("failed_column").isNotNull())
