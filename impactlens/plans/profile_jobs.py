"""Jobs on the per-key profile: depth, activity, weekly metrics, centres, bands."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from impactlens.config import DEFAULT, Grain, ImpactConfig
from impactlens.operators.activity import activity_shares
from impactlens.operators.bands import count_band, delta_pct, error_delta_pct, rate_band
from impactlens.operators.profiles import daily_tables, feed_maxima, key_profile, key_tables, with_full
from impactlens.plans.inputs import clean_feeds
from impactlens.session import output_path
from impactlens.sources.published import publish, read_version

FEED = ["feed"]


def _profile(spark, tables, grain=Grain.INSTANCE, cfg=DEFAULT):
    """The profile of both feeds without percentiles and activity."""
    return key_profile(daily_tables(clean_feeds(spark, tables), grain, cfg), cfg, with_percentiles=False)


def _activity_profile(spark, tables, grain=Grain.INSTANCE, cfg=DEFAULT, feeds=("pfe", "simple")):
    """The profile with activity, which counts busy 5-minute buckets."""
    return key_profile(key_tables(clean_feeds(spark, tables, feeds), grain, cfg), cfg, with_percentiles=False)


def history_depth_job(spark: SparkSession, tables: str, grain: Grain = Grain.INSTANCE) -> DataFrame:
    """Per feed and key with history: the number of history weeks it appears in."""
    return _profile(spark, tables, grain).select(*FEED, *grain.key, "depth")


def feed_maxima_job(spark: SparkSession, tables: str) -> DataFrame:
    """Per feed: keys with history, their largest activity and largest depth."""
    return feed_maxima(_activity_profile(spark, tables))


def target_only_keys_job(spark: SparkSession, tables: str, cfg: ImpactConfig = DEFAULT) -> DataFrame:
    """Keys with target rows and no history row: left out of the impact report."""
    g = Grain.INSTANCE
    kt = daily_tables(clean_feeds(spark, tables), g, cfg)
    keys = [*FEED, *g.key]
    per_key = kt.weekly.groupBy(*keys).agg(
        F.count(F.when(F.col("period") > 0, F.lit(1))).alias("history_periods"),
        F.sum(F.when(F.col("period") == 0, F.col("rows"))).alias("target_rows"),
        F.sum(F.when(F.col("period") == 0, F.col("requests"))).alias("target_requests"),
    )
    return per_key.filter((F.col("history_periods") == 0) & F.col("target_rows").isNotNull()).select(
        *keys, "target_rows", "target_requests"
    )


def history_only_keys_job(spark: SparkSession, tables: str) -> DataFrame:
    """Keys with history traffic and no row on the incident days."""
    p = _profile(spark, tables)
    return p.filter(F.col("target_periods") == 0).select(*FEED, *Grain.INSTANCE.key, "depth", "total_history")


def role_metrics_job(spark: SparkSession, tables: str) -> DataFrame:
    """Per key: pooled history centre and target value of the five request metrics."""
    p = _profile(spark, tables)
    return p.select(
        *FEED,
        *Grain.INSTANCE.key,
        "depth",
        "total_history",
        "total_target",
        "error_rate_history",
        "error_rate_target",
        "avg_time_history",
        "avg_time_target",
        F.col("avg_success_time_history").alias("success_time_history"),
        F.col("avg_success_time_target").alias("success_time_target"),
        "avg_size_history",
        "avg_size_target",
    )


def weekly_metrics_job(spark: SparkSession, tables: str, cfg: ImpactConfig = DEFAULT) -> DataFrame:
    """The five request metrics of every key in every history week it has rows in."""
    kt = daily_tables(clean_feeds(spark, tables), Grain.INSTANCE, cfg)
    return kt.weekly.filter(F.col("period") > 0).select(
        *FEED, *Grain.INSTANCE.key, "period", "requests", "error_rate", "avg_time", "success_time", "avg_size"
    )


def weekly_stats_job(spark: SparkSession, tables: str) -> DataFrame:
    """Mean and sample standard deviation of each key's weekly metrics."""
    p = _profile(spark, tables)
    cols = []
    for m in ["requests", "error_rate", "avg_time", "success_time", "avg_size"]:
        cols += [f"{m}_mean", f"{m}_sd"]
    return p.select(*FEED, *Grain.INSTANCE.key, F.col("depth").alias("weeks"), *cols)


def control_sum_job(spark: SparkSession, tables: str, cfg: ImpactConfig = DEFAULT, out: str | None = None) -> DataFrame:
    """Audit per feed that the pooled weekly volume of every key equals the mean of its
    weekly volumes (absolute difference below epsilon).

    The audit rows are published as a new version of an audit table below the shared
    folder (earlier runs' rows stay as older versions), and the job returns them.
    """
    p = _profile(spark, tables)
    audit = p.groupBy("feed").agg(
        F.count(F.lit(1)).alias("keys"),
        F.max(F.abs(F.col("total_history") - F.col("requests_mean"))).alias("max_abs_diff"),
    )
    audit = audit.withColumn("passed", F.col("max_abs_diff") < F.lit(cfg.epsilon))
    out = out or output_path(spark, "control_sum")
    version = publish(audit, out)
    return read_version(spark, out, version).select("feed", "keys", "max_abs_diff", "passed")


def volume_deviation_job(spark: SparkSession, tables: str, grain: Grain = Grain.INSTANCE, cfg: ImpactConfig = DEFAULT) -> DataFrame:
    """Per key: the volume band from history weeks and the target's deviation from it."""
    p = with_full(_profile(spark, tables, grain, cfg))
    mn, mx = count_band("total_history", "requests_sd", "full", cfg)
    p = p.select("*", mn.alias("total_min"), mx.alias("total_max"))
    return p.select(
        *FEED,
        *grain.key,
        "total_history",
        "total_target",
        "total_min",
        "total_max",
        delta_pct("total_history", "total_target", "total_min", "total_max").alias("total_delta_pct"),
    )


def error_rate_deviation_job(spark: SparkSession, tables: str, cfg: ImpactConfig = DEFAULT) -> DataFrame:
    """Per key: the error-rate band and the target's deviation from it."""
    p = with_full(_profile(spark, tables, Grain.INSTANCE, cfg))
    mn, mx = rate_band("error_rate_history", "error_rate_sd", "full", cfg, cap=True)
    p = p.select("*", mn.alias("error_rate_min"), mx.alias("error_rate_max"))
    return p.select(
        *FEED,
        *Grain.INSTANCE.key,
        "error_rate_history",
        "error_rate_target",
        "error_rate_min",
        "error_rate_max",
        error_delta_pct("error_rate_history", "error_rate_target", "error_rate_min", "error_rate_max", "history_requests").alias(
            "error_rate_delta_pct"
        ),
    )


def size_deviation_job(spark: SparkSession, tables: str, cfg: ImpactConfig = DEFAULT) -> DataFrame:
    """Per key: the mean response size band and the target's deviation from it."""
    p = with_full(_profile(spark, tables, Grain.INSTANCE, cfg))
    mn, mx = count_band("avg_size_history", "avg_size_sd", "full", cfg)
    p = p.select("*", mn.alias("avg_size_min"), mx.alias("avg_size_max"))
    return p.select(
        *FEED,
        *Grain.INSTANCE.key,
        "avg_size_history",
        "avg_size_target",
        "avg_size_min",
        "avg_size_max",
        delta_pct("avg_size_history", "avg_size_target", "avg_size_min", "avg_size_max").alias("avg_size_delta_pct"),
    )


def entity_volume_share_job(spark: SparkSession, tables: str, cfg: ImpactConfig = DEFAULT) -> DataFrame:
    """Per key: its pooled volume, the busiest volume of its instance and the gate."""
    p = _profile(spark, tables, Grain.INSTANCE, cfg)
    w = Window.partitionBy("feed", "instance")
    p = p.withColumn("total_max", F.max("total_history").over(w))
    return p.select(
        *FEED,
        *Grain.INSTANCE.key,
        "total_history",
        "total_max",
        (F.col("total_history") >= F.col("total_max") * F.lit(cfg.min_volume_share)).alias("total_in_stat"),
    )


def active_request_types_job(spark: SparkSession, tables: str, grain: Grain = Grain.INSTANCE, cfg: ImpactConfig = DEFAULT) -> DataFrame:
    """The filtered feed's keys with their history activity, share and active mark."""
    p = _activity_profile(spark, tables, grain, cfg, feeds=("pfe",))
    return activity_shares(p, grain, cfg).select(*grain.key, "activity", "share", "active")


def volume_deviation_clipped_job(spark: SparkSession, tables: str) -> DataFrame:
    """Volume band and deviation per key, with every day of the incident weekday clipped
    to the time of day at which the log ends, so a log that stops part-way through its
    last day is compared with the same hours of earlier weeks."""
    return volume_deviation_job(spark, tables, Grain.INSTANCE, ImpactConfig(clip_last_day=True))


def history_depth_pod_job(spark: SparkSession, tables: str) -> DataFrame:
    """History depth per datacenter, instance and request type."""
    return history_depth_job(spark, tables, Grain.POD)


def volume_deviation_pod_job(spark: SparkSession, tables: str) -> DataFrame:
    """Volume band and deviation per datacenter, instance and request type."""
    return volume_deviation_job(spark, tables, Grain.POD)


def active_request_types_pod_job(spark: SparkSession, tables: str) -> DataFrame:
    """Activity filter of the filtered feed per datacenter, instance and request type."""
    return active_request_types_job(spark, tables, Grain.POD)
