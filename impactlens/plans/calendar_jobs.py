"""Jobs on the raw calendar: ingest, buckets, incident days, period labels, status mix."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from impactlens.config import DEFAULT, ImpactConfig
from impactlens.functions.columns import is_error
from impactlens.operators.buckets import log_buckets
from impactlens.operators.calendar import label_days, period_label, refuse_clipping
from impactlens.plans.inputs import clean_feeds, compared_feeds, raw_feeds
from impactlens.session import output_path
from impactlens.sources.published import publish, read_version
from impactlens.sources.request_logs import clean_requests, quarantine_requests

INGEST_COLUMNS = ["feed", "dc", "ts", "instance", "request_type", "status", "requests", "total_time", "total_size"]


def request_log_ingest(spark: SparkSession, tables: str, out: str | None = None) -> DataFrame:
    """Validate both feeds, quarantine invalid rows and publish one clean request table.

    The clean table is partitioned by feed and day; the quarantine holds the dropped rows
    with the first failing column.  Each run publishes a new version of both tables
    (see ``sources.published``), so a rerun replaces what readers see and never appends
    to it.  Returns the published clean table.
    """
    out = out or output_path(spark, "request_log")
    raw = raw_feeds(spark, tables)
    clean = clean_requests(raw).withColumn("day", F.to_date("ts"))
    # Sorting within each task (no shuffle) makes it write one file per day in turn; a
    # repartition by day would put a whole day into one task.
    version = publish(clean, f"{out}/clean", partition_by=("feed", "day"), sort_within=("feed", "day"))
    publish(quarantine_requests(raw), f"{out}/quarantine", partition_by=("feed",))
    return read_version(spark, f"{out}/clean", version).select(*INGEST_COLUMNS)


def log_bucket_job(spark: SparkSession, tables: str) -> DataFrame:
    """Both feeds rolled up to 5-minute buckets per datacenter, instance, request type
    and status, with no day filter."""
    return log_buckets(clean_feeds(spark, tables))


def _daily(spark: SparkSession, tables: str, cfg: ImpactConfig, *keys) -> DataFrame:
    rows = compared_feeds(spark, tables, cfg)
    return rows.groupBy("feed", F.to_date("ts").alias("day"), *keys).agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum("requests").alias("requests"),
        F.sum("total_time").alias("total_time"),
        F.sum("total_size").alias("total_size"),
    )


def incident_day_job(spark: SparkSession, tables: str, cfg: ImpactConfig = DEFAULT) -> DataFrame:
    """Per feed: the incident day, the kept rows and the rows inside its calendar.

    One scan: the rows are counted per feed and day, and the calendar is applied to that
    small table.
    """
    refuse_clipping(cfg)
    days = label_days(_daily(spark, tables, cfg), cfg, keep_outside=True)
    return days.groupBy("feed").agg(
        F.first("incident_day").alias("incident_day"),
        F.sum("rows").alias("kept_rows"),
        F.coalesce(F.sum(F.when(F.col("period").isNotNull(), F.col("rows"))), F.lit(0)).alias("calendar_rows"),
    )


def period_label_job(spark: SparkSession, tables: str, cfg: ImpactConfig = DEFAULT) -> DataFrame:
    """Per feed and day: its offset from the incident day, period label and role (null
    outside the calendar), rows and requests.  In strict mode a day outside the calendar
    fails the job."""
    refuse_clipping(cfg)
    days = label_days(_daily(spark, tables, cfg), cfg, keep_outside=True)
    period = days["period"]
    label = period_label(period)
    return days.select(
        "feed",
        "day",
        F.col("offset").cast("int").alias("offset"),
        label.alias("period"),
        F.when(period == 0, F.lit("target")).when(period.isNotNull(), F.lit("history")).alias("role"),
        "rows",
        "requests",
    )


def status_mix_job(spark: SparkSession, tables: str, cfg: ImpactConfig = DEFAULT) -> DataFrame:
    """Calendar traffic per feed, role and status class (one scan, labelled per day)."""
    cls = F.when(is_error("status"), F.lit("error")).otherwise(F.lit("normal"))
    lab = label_days(_daily(spark, tables, cfg, cls.alias("class")), cfg)
    return lab.groupBy(
        "feed", F.when(F.col("period") == 0, F.lit("target")).otherwise(F.lit("history")).alias("role"), "class"
    ).agg(
        F.sum("rows").alias("rows"),
        F.sum("requests").alias("requests"),
        F.sum("total_time").alias("total_time"),
        F.sum("total_size").alias("total_size"),
    )
