"""Streaming jobs over the request feeds and the work state."""

from __future__ import annotations

import datetime
import os
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from impactlens.config import DEFAULT, Grain, ImpactConfig
from impactlens.functions.columns import FLAG_COLUMNS, is_error, safe_div
from impactlens.operators.buckets import log_buckets
from impactlens.operators.detail import METRICS, band_deviations
from impactlens.operators.flags import is_large
from impactlens.operators.scores import work_state_flags
from impactlens.plans.inputs import clean_feeds
from impactlens.plans.report import Judged, judged_keys
from impactlens.session import checkpoint, together
from impactlens.sources.request_logs import FEED_TABLES, REQUEST_LOG_SCHEMA, TableFolder, clean_requests
from impactlens.sources.work_state import WORK_STATE_SCHEMA, parse_work_state
from impactlens.streaming.common import (
    batch_ids,
    newest_attempt,
    read_state,
    run_to_end,
    stream_location,
    table_stream,
    write_batch,
)

KEY = ["feed", *Grain.INSTANCE.key]
BUCKET_KEYS = ["feed", "dc", "instance", "request_type", "status", "bucket"]
BUCKET_VALUES = ["requests", "total_time", "total_size", "rows"]


def _schema(**types: T.DataType) -> T.StructType:
    return T.StructType([T.StructField(name, kind) for name, kind in types.items()])


TEXT, LONG, DOUBLE = T.StringType(), T.LongType(), T.DoubleType()
BUCKET_SCHEMA = _schema(
    feed=TEXT, dc=TEXT, instance=TEXT, request_type=TEXT, status=T.IntegerType(), bucket=T.TimestampNTZType(),
    requests=LONG, total_time=DOUBLE, total_size=DOUBLE, rows=LONG,
)
DAY_SCHEMA = _schema(feed=TEXT, incident_day=T.DateType(), kept_rows=LONG)
FLAG_SCHEMA = _schema(instance=TEXT, **dict.fromkeys(FLAG_COLUMNS, T.BooleanType()))


def feed_streams(spark: SparkSession, sources: dict[str, str], max_files: int | None = None) -> DataFrame:
    """The clean rows of several feed streams, tagged with their feed name."""
    out = None
    for feed, path in sources.items():
        s = table_stream(spark, path, REQUEST_LOG_SCHEMA, max_files).select(F.lit(feed).alias("feed"), "*")
        out = s if out is None else out.unionByName(s)
    return clean_requests(out)


def _feed_sources(tables: str) -> dict[str, str]:
    folder = TableFolder(tables)
    return {feed: folder.path(name) for feed, name in FEED_TABLES.items()}


def merge_buckets(buckets: DataFrame) -> DataFrame:
    """One row per bucket from partial sums of several batches."""
    # Most buckets come from one batch only, so summing them before they are dealt would only take memory.
    return together(buckets, *BUCKET_KEYS).groupBy(*BUCKET_KEYS).agg(*[F.sum(c).alias(c) for c in BUCKET_VALUES])


def stream_log_buckets(
    spark: SparkSession, sources: dict[str, str], location: str, cfg: ImpactConfig = DEFAULT, fold_after: int = 50
) -> DataFrame:
    """Keep 5-minute buckets per datacenter, instance, request type and status current.

    Each micro-batch writes the sums of its own rows.  Reading adds them up, so a row
    counts however late it comes, and nothing grows in the stream's state.
    """
    rows = feed_streams(spark, sources)
    run_to_end(rows, location, lambda batch: log_buckets(batch, cfg=cfg))
    return read_state(spark, location, BUCKET_SCHEMA, merge_buckets, fold_after)


def stream_log_buckets_job(spark: SparkSession, tables: str) -> DataFrame:
    """``stream_log_buckets`` over both feeds of a table folder; returns the state."""
    src = _feed_sources(tables)
    return stream_log_buckets(spark, src, stream_location(spark, "log_buckets", *src.values()))


def stream_incident_day(spark: SparkSession, sources: dict[str, str], location: str) -> DataFrame:
    """Keep each feed's latest day and kept-row count current."""

    def partial(rows: DataFrame) -> DataFrame:
        return rows.groupBy("feed").agg(F.max(F.to_date("ts")).alias("incident_day"), F.count(F.lit(1)).alias("kept_rows"))

    def merge(days: DataFrame) -> DataFrame:
        return days.groupBy("feed").agg(F.max("incident_day").alias("incident_day"), F.sum("kept_rows").alias("kept_rows"))

    run_to_end(feed_streams(spark, sources), location, partial)
    return read_state(spark, location, DAY_SCHEMA, merge)


def stream_incident_day_job(spark: SparkSession, tables: str) -> DataFrame:
    src = _feed_sources(tables)
    return stream_incident_day(spark, src, stream_location(spark, "incident_day", *src.values()))


def stream_work_state_flags(spark: SparkSession, source: str, location: str) -> DataFrame:
    """Keep each instance's ever-set work-state flags current."""

    def merge(flags: DataFrame) -> DataFrame:
        return flags.groupBy("instance").agg(*[F.bool_or(c).alias(c) for c in FLAG_COLUMNS])

    raw = table_stream(spark, source, WORK_STATE_SCHEMA)
    run_to_end(raw, location, lambda batch: work_state_flags(parse_work_state(batch)))
    return read_state(spark, location, FLAG_SCHEMA, merge)


def stream_work_state_flags_job(spark: SparkSession, tables: str) -> DataFrame:
    src = TableFolder(tables).path("work_state")
    return stream_work_state_flags(spark, src, stream_location(spark, "work_state_flags", src))


def running_targets(buckets: DataFrame, cfg: ImpactConfig = DEFAULT) -> DataFrame:
    """The target metrics of every request key so far, from its buckets of the target days."""
    err, requests = is_error("status"), F.col("requests")
    slots = buckets.groupBy(*KEY, "bucket").agg(
        *[F.sum(c).alias(c) for c in ["requests", "total_time", "total_size"]],
        F.sum(F.when(err, requests).otherwise(F.lit(0))).alias("error_requests"),
        safe_div(F.sum("total_time"), F.sum("requests")).alias("latency"),
        F.when(
            F.bool_or(~err), safe_div(F.sum(F.when(~err, F.col("total_time"))), F.sum(F.when(~err, requests)))
        ).alias("success_latency"),
    )
    return slots.groupBy(*KEY).agg(
        F.sum("requests").cast("double").alias("total_target"),
        safe_div(F.sum("error_requests"), F.sum("requests")).alias("error_rate_target"),
        safe_div(F.sum("total_size"), F.sum("requests")).alias("avg_size_target"),
        F.percentile("latency", cfg.quantile).alias("p_time_target"),
        F.coalesce(F.percentile("success_latency", cfg.quantile), F.lit(0.0)).alias("p_success_time_target"),
    )


def breaches(targets: DataFrame, history: Judged, cfg: ImpactConfig = DEFAULT) -> DataFrame:
    """The keys whose target metrics so far breach a band of their history.

    Volume counts only above its band, since the target days are still running.  Latency
    and error rate must reach the same floors as in the adjusted anomaly flag.
    """
    measured = [c for c in targets.columns if c not in KEY]
    d = band_deviations(history.profile.drop(*measured).join(targets, KEY), cfg, maxima=history.maxima)

    def risen(metric: str, floor: float = 0.0):
        return (F.col(f"{metric}_target") >= F.lit(floor)) & (F.col(f"{metric}_delta_pct") >= F.lit(cfg.rise_pct))

    flags = {
        "volume_breach": risen("total"),
        "latency_breach": risen("total_time", cfg.min_latency) | risen("success_time", cfg.min_latency),
        "error_breach": risen("error_rate", cfg.min_error_rate) | (F.col("error_rate_target") == F.lit(1.0)),
        "size_breach": is_large("avg_size_delta_pct", cfg),
    }
    values = [f"{m}_{part}" for m in METRICS for part in ("target", "delta_pct")]
    d = d.select(*KEY, *values, *[flag.alias(name) for name, flag in flags.items()])
    return d.filter(reduce(or_, [F.col(name) for name in flags]))


def stream_band_breaches(
    spark: SparkSession,
    sources: dict[str, str],
    history: DataFrame,
    location: str,
    cfg: ImpactConfig = DEFAULT,
    incident_days: dict[str, str] | None = None,
) -> DataFrame:
    """While log rows stream in, keep a table of the request keys that breach a band.

    The incident day of a feed is the one stated in ``incident_days`` (feed name to
    ``YYYY-MM-DD``), else the latest day streamed so far.  The bands come from the weeks
    before it in the batch ``history`` rows, and are rebuilt only when a day changes.

    After each micro-batch, the buckets of the target days are judged again and the keys
    in breach are written to ``location/breaches``.  A key that is back inside its bands
    is not among them.  ``first_batch`` is the batch since which a key has been in breach.
    Returns the keys in breach after the last batch.
    """
    table = os.path.join(location, "breaches")
    bands: dict[tuple, Judged] = {}

    def profile(days: dict[str, datetime.date]) -> Judged:
        known = tuple(sorted(days.items()))
        if known not in bands:
            j = judged_keys(history.withColumn("incident_day", per_feed(days)), Grain.INSTANCE, cfg)
            bands.clear()
            bands[known] = Judged(checkpoint(j.profile, keep_partitioning=False), checkpoint(j.maxima, keep_partitioning=False))
        return bands[known]

    def judge(batch_id: int) -> None:
        buckets = read_state(spark, location, BUCKET_SCHEMA, merge_buckets)
        latest = buckets.groupBy("feed").agg(F.max(F.to_date("bucket")).alias("day"))
        days = {r["feed"]: r["day"] for r in latest.collect()}  # one row per feed
        days |= {feed: datetime.date.fromisoformat(day) for feed, day in (incident_days or {}).items()}
        if not days:
            return
        back = F.datediff(per_feed(days), F.to_date("bucket"))
        targets = running_targets(buckets.filter(back.between(0, cfg.window_days - 1)), cfg)
        now = breaches(targets, profile(days), cfg)
        earlier = [b for b in batch_ids(spark, table) if b < batch_id]
        if earlier:
            before = spark.read.parquet(newest_attempt(spark, table, earlier[-1])).select(*KEY, "first_batch")
            now = now.join(before, KEY, "left")
        else:
            now = now.withColumn("first_batch", F.lit(None).cast("long"))
        write_batch(now.withColumn("first_batch", F.coalesce("first_batch", F.lit(batch_id).cast("long"))), table, batch_id)

    run_to_end(feed_streams(spark, sources), location, lambda batch: log_buckets(batch, cfg=cfg), judge)
    written = batch_ids(spark, table)
    if written:
        return spark.read.parquet(newest_attempt(spark, table, written[-1]))
    none = running_targets(spark.createDataFrame([], BUCKET_SCHEMA), cfg)
    nothing = history.withColumn("incident_day", F.lit(None).cast("date"))
    return breaches(none, judged_keys(nothing, Grain.INSTANCE, cfg), cfg).withColumn("first_batch", F.lit(0).cast("long"))


def per_feed(days: dict[str, datetime.date]) -> Column:
    """The day of each row's feed, null for a feed without one."""
    return F.coalesce(*[F.when(F.col("feed") == feed, F.lit(day)) for feed, day in days.items()])


def stream_band_breaches_job(spark: SparkSession, tables: str) -> DataFrame:
    """``stream_band_breaches`` over both feeds of a table folder, with bands from the
    feeds' own history rows."""
    src = _feed_sources(tables)
    return stream_band_breaches(spark, src, clean_feeds(spark, tables), stream_location(spark, "band_breaches", *src.values()))
