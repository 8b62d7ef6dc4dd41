"""Intermediate tables in the folder that all executors share, and running numbers."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from impactlens.session import dropping_shuffles, output_path
from impactlens.sources.published import new_id


def save(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet to a new folder below the shared one and read it back.

    This cuts the lineage: the rows survive lost executors, and later jobs read only the
    columns they need.  The shuffle files behind the rows are removed.
    """
    spark = df.sparkSession
    path = output_path(spark, "llm", name, new_id())
    with dropping_shuffles(spark):
        df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def save_by(df: DataFrame, name: str, key: str) -> DataFrame:
    """As ``save``, with the rows dealt by ``key``, so later jobs that group by it don't shuffle them.

    The catalog needs to know the table only while it is written; its files stay.
    """
    spark = df.sparkSession
    table = f"{name}_{new_id().replace('-', '_')}"
    path = output_path(spark, "llm", name, table)
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    with dropping_shuffles(spark):
        df.write.format("parquet").option("compression", "zstd").bucketBy(buckets, key).option("path", path).saveAsTable(table)
    saved = spark.table(table)
    spark.sql(f"DROP TABLE {table}")
    return saved


def number_within(df: DataFrame, group: str, by: Sequence[str], rows_per_task: int = 20_000) -> DataFrame:
    """Add ``number``: each row's running number from 0 within its ``group`` (never null).

    A group may hold any share of the rows.  It is cut into buckets by a hash of the
    columns ``by``; rows are numbered within their bucket, and the bucket's first number is
    the sum of the earlier buckets' sizes.  The order is repeatable and random-like.
    """
    buckets = max(1, math.ceil(df.count() / rows_per_task))
    rows = df.withColumn("_hash", F.xxhash64(*by)).withColumn("_bucket", F.pmod("_hash", F.lit(buckets)))
    before = W.partitionBy(group).orderBy("_bucket").rowsBetween(W.unboundedPreceding, -1)
    firsts = (
        rows.groupBy(group, "_bucket")
        .agg(F.count("*").alias("_size"))
        .select(group, "_bucket", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_first"))
    )
    inside = W.partitionBy(group, "_bucket").orderBy("_hash", *by)
    return (
        rows.withColumn("_row", F.row_number().over(inside) - 1)
        .join(firsts, [group, "_bucket"])
        .withColumn("number", F.col("_first") + F.col("_row"))
        .drop("_hash", "_bucket", "_row", "_first")
    )
