"""Builders of small request-log and work-state tables for tests."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from impactlens.sources.request_logs import REQUEST_LOG_SCHEMA


def ts(day: str, hhmmss: str = "10:00:00") -> dt.datetime:
    return dt.datetime.fromisoformat(f"{day} {hhmmss}")


def log_rows(spark: SparkSession, rows: list[tuple], feed: str | None = None) -> DataFrame:
    """Rows of (dc, ts, instance, request_type, status, requests, total_time, total_size)."""
    df = spark.createDataFrame(rows, REQUEST_LOG_SCHEMA)
    if feed is None:
        return df
    from pyspark.sql import functions as F

    return df.select(F.lit(feed).alias("feed"), *df.columns)
