"""Data-quality jobs on the request feeds: what validation drops, names that are spelled
in more than one way, and instances served from other datacenters than their home."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from impactlens.config import DEFAULT, Grain, ImpactConfig
from impactlens.operators.buckets import log_buckets
from impactlens.operators.calendar import RUN_KEYS, label_periods
from impactlens.operators.detail import detail
from impactlens.operators.profiles import clip_to_last_time, tables_of_periods
from impactlens.plans.inputs import clean_feeds, directory, raw_feeds
from impactlens.plans.report import judged_keys_from_tables
from impactlens.session import checkpoint, together
from impactlens.sources.directory import dc_origin_by_instance
from impactlens.sources.request_logs import TableFolder, quarantine_requests


def quarantine_summary_job(spark: SparkSession, tables: str) -> DataFrame:
    """Per feed and first failing column: rows dropped by validation and the requests
    they carried (null counts as 0)."""
    bad = quarantine_requests(raw_feeds(spark, tables))
    return bad.groupBy("feed", "failed_column").agg(
        F.count(F.lit(1)).alias("rows"),
        F.coalesce(F.sum("requests"), F.lit(0)).cast("long").alias("requests"),
    )


def instance_name_variants_job(spark: SparkSession, tables: str) -> DataFrame:
    """Instance names of the clean rows that differ only by case or surrounding spaces.

    One row per spelling of every name with more than one spelling: the folded name,
    the spelling, its rows and requests over both feeds, and whether the directory lists
    that exact spelling.  Names are otherwise compared exactly by the analysis, so each
    spelling is judged as its own instance; this job shows where that happens.
    """
    rows = clean_feeds(spark, tables)
    spellings = rows.groupBy("instance").agg(F.count(F.lit(1)).alias("rows"), F.sum("requests").alias("requests"))
    spellings = spellings.withColumn("folded_name", F.lower(F.trim("instance")))
    w = Window.partitionBy("folded_name")
    multi = spellings.withColumn("spellings", F.count(F.lit(1)).over(w)).filter(F.col("spellings") > 1)
    listed = directory(spark, tables).select(F.col("instance_name").alias("instance")).distinct().withColumn("listed", F.lit(True))
    out = multi.join(listed, "instance", "left")
    return out.select(
        "folded_name", "instance", "rows", "requests", F.coalesce("listed", F.lit(False)).alias("listed")
    )


def request_type_variants_job(spark: SparkSession, tables: str) -> DataFrame:
    """Request types of the clean rows that differ only by case or surrounding spaces,
    per feed.

    One row per feed and spelling of every request type with more than one spelling in
    that feed: the folded type, the spelling, its rows, requests and the instances using
    it.  The analysis keys by the exact text, so each spelling is judged separately.
    """
    rows = clean_feeds(spark, tables)
    spellings = rows.groupBy("feed", "request_type").agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum("requests").alias("requests"),
        F.count_distinct("instance").alias("instances"),
    )
    spellings = spellings.withColumn("folded_type", F.lower(F.trim("request_type")))
    w = Window.partitionBy("feed", "folded_type")
    multi = spellings.withColumn("spellings", F.count(F.lit(1)).over(w)).filter(F.col("spellings") > 1)
    return multi.select("feed", "folded_type", "request_type", "rows", "requests", "instances")


def request_type_folding_job(spark: SparkSession, tables: str, cfg: ImpactConfig = DEFAULT) -> DataFrame:
    """The adjusted flag of every request key as spelled, next to that of its request type
    with case and trailing spaces folded.

    Shows which findings depend on a spelling.  The log is read once: both runs judge the
    same table of 5-minute buckets, which lies dealt by instance, so neither moves it again.
    """
    keys = ["feed", *Grain.INSTANCE.key]
    buckets = checkpoint(log_buckets(clean_feeds(spark, tables), (*keys, "status"), cfg), keep_partitioning=False)
    labelled = label_periods(buckets.withColumn("ts", F.col("bucket")), cfg).drop("ts")
    if cfg.clip_last_day:
        labelled = clip_to_last_time(labelled, buckets, RUN_KEYS, cfg)
    values = ["requests", "total_time", "total_size", "rows"]
    spelled = checkpoint(together(labelled.select(*keys, "period", "bucket", "status", *values), "feed", "instance"))
    folded_type = F.lower(F.rtrim("request_type"))
    merged = spelled.withColumn("request_type", folded_type).groupBy(*keys, "period", "bucket", "status").agg(*[F.sum(c).alias(c) for c in values])

    def flags(status_buckets: DataFrame) -> DataFrame:
        judged = judged_keys_from_tables(tables_of_periods(status_buckets, keys, cfg), Grain.INSTANCE, cfg)
        return detail(judged.profile, Grain.INSTANCE, cfg, RUN_KEYS, judged.maxima)

    seen = spelled.select(*keys).distinct().withColumn("folded_type", folded_type)
    exact = flags(spelled).select(*keys, F.col("anomaly_adj").alias("anomaly_adj_exact"))
    folded = flags(merged).select("feed", "instance", F.col("request_type").alias("folded_type"), F.col("anomaly_adj").alias("anomaly_adj_folded"))
    out = seen.join(exact, keys, "left").join(folded, ["feed", "instance", "folded_type"], "left")
    return out.select(*keys, "folded_type", "anomaly_adj_exact", "anomaly_adj_folded")


def datacenter_label_check_job(spark: SparkSession, tables: str) -> DataFrame:
    """Instances served from a datacenter that is not their home or is closed, or whose
    home is closed.

    One row per instance and serving datacenter with at least one of these findings.
    Labels compare without case and outer spaces.  A home is closed when every datacenter
    with its label is.  The log is reduced to one row per pair before any join.
    """
    served = raw_feeds(spark, tables).filter(F.col("instance").isNotNull() & F.col("dc").isNotNull())
    pairs = served.groupBy("instance", "dc").agg(
        F.coalesce(F.sum("requests"), F.lit(0)).alias("requests"), F.max(F.to_date("ts")).alias("last_day")
    )
    datacenters = spark.read.parquet(TableFolder(tables).path("datacenters"))
    homes = datacenters.groupBy(_folded("label").alias("home")).agg(F.bool_and(F.col("closed_on").isNotNull()).alias("closed"))
    serving = datacenters.select("dc", F.col("label").alias("dc_label"), "closed_on")
    x = dc_origin_by_instance(pairs.join(serving, "dc", "left"), directory(spark, tables))
    x = x.withColumn("home", _folded("dc_origin")).join(homes, "home", "left")
    found = x.select(
        "instance",
        "dc",
        "dc_label",
        "dc_origin",
        (F.col("dc_origin").isNotNull() & ~F.col("home").eqNullSafe(_folded("dc_label"))).alias("mismatch"),
        F.coalesce(F.col("last_day") > F.col("closed_on"), F.lit(False)).alias("served_after_close"),
        F.coalesce("closed", F.lit(False)).alias("home_closed"),
        "requests",
    )
    return found.filter(F.col("mismatch") | F.col("served_after_close") | F.col("home_closed"))


def _folded(label: str) -> Column:
    return F.lower(F.trim(label))
