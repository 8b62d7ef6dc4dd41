"""Five-minute buckets.

A log row is already a partial aggregate; rolling rows up to 5-minute buckets is the one
step whose input grows with the raw log.  Every later step reads the bucket tables, whose
size per key is bounded by the calendar (18 days of 288 buckets), not by the log volume.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from impactlens.config import DEFAULT, ImpactConfig
from impactlens.functions.columns import five_minute_bucket

LOG_BUCKET_KEYS = ("feed", "dc", "instance", "request_type", "status")


def log_buckets(rows: DataFrame, keys: Sequence[str] = LOG_BUCKET_KEYS, cfg: ImpactConfig = DEFAULT) -> DataFrame:
    """Sum requests, time and size per key and bucket, and count the rows.

    The aggregate is partial on the map side, so a hot key is reduced before the shuffle
    and its buckets are then spread over reducers by the full grouping key.
    """
    return rows.groupBy(*keys, five_minute_bucket("ts", cfg.bucket).alias("bucket")).agg(
        F.sum("requests").alias("requests"),
        F.sum("total_time").alias("total_time"),
        F.sum("total_size").alias("total_size"),
        F.count(F.lit(1)).alias("rows"),
    )
