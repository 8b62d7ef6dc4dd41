"""Jobs on bucket latency: bucket means, exact and approximate percentiles, bands."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from impactlens.config import DEFAULT, Grain, ImpactConfig
from impactlens.operators.bands import percentile_band, rate_band
from impactlens.operators.profiles import daily_tables, key_profile, key_tables, pooled_percentiles, with_full
from impactlens.plans.inputs import clean_feeds

FEED = ["feed"]
KEY = Grain.INSTANCE.key


def _tables(spark, tables, cfg=DEFAULT):
    return key_tables(clean_feeds(spark, tables), Grain.INSTANCE, cfg)


def bucket_latency_job(spark: SparkSession, tables: str, cfg: ImpactConfig = DEFAULT) -> DataFrame:
    """Per key, period and 5-minute bucket: requests and mean latency over all
    statuses and over successes (null when the bucket has no success row)."""
    b = _tables(spark, tables, cfg).buckets
    return b.select(
        *FEED,
        *KEY,
        "period",
        "bucket",
        "requests",
        "latency",
        F.col("ok_requests").alias("success_requests"),
        "success_latency",
    )


def _percentile_job(spark, tables, cfg: ImpactConfig, quantile: float) -> DataFrame:
    kt = _tables(spark, tables, cfg)
    keys = [*FEED, *KEY]
    depth = key_profile(kt, cfg, with_percentiles=False).select(*keys)
    pct = pooled_percentiles(kt.buckets, keys, [quantile])
    return depth.join(pct, keys).select(
        *keys,
        F.col("p_time_history").alias("time_history"),
        F.col("p_time_target").alias("time_target"),
        F.col("p_success_time_history").alias("success_time_history"),
        F.col("p_success_time_target").alias("success_time_target"),
    )


def latency_percentiles_job(spark: SparkSession, tables: str, cfg: ImpactConfig = DEFAULT) -> DataFrame:
    """Per key: the configured percentile (75th by default) of bucket latency over
    history and over the incident days, all statuses and successes."""
    return _percentile_job(spark, tables, cfg, cfg.quantile)


def latency_p95_job(spark: SparkSession, tables: str, cfg: ImpactConfig = DEFAULT) -> DataFrame:
    """As ``latency_percentiles_job`` at the 95th percentile."""
    return _percentile_job(spark, tables, cfg, 0.95)


def latency_percentile_sweep_job(spark: SparkSession, tables: str, percentiles: Sequence[int] = (50, 90, 95, 99)) -> DataFrame:
    """Per key: several bucket-latency percentiles over history and target at once."""
    kt = _tables(spark, tables)
    keys = [*FEED, *KEY]
    depth = key_profile(kt, with_percentiles=False).select(*keys)
    aggs = []
    for p in percentiles:
        aggs.append(F.coalesce(F.percentile(F.when(F.col("period") > 0, F.col("latency")), p / 100.0), F.lit(0.0)).alias(f"p{p}_history"))
        aggs.append(F.coalesce(F.percentile(F.when(F.col("period") == 0, F.col("latency")), p / 100.0), F.lit(0.0)).alias(f"p{p}_target"))
    pct = kt.buckets.groupBy(*keys).agg(*aggs)
    return depth.join(pct, keys)


def approx_latency_percentiles_job(spark: SparkSession, tables: str, cfg: ImpactConfig = DEFAULT) -> DataFrame:
    """Per key: the latency percentile over history and target buckets, in one aggregate.

    The calendar bounds a group at 18 days of 5-minute buckets, however large the log is,
    so the interpolated percentile of every group fits in memory and has no rank error.
    """
    p = latency_percentiles_job(spark, tables, cfg)
    return p.select(*FEED, *KEY, "time_history", "time_target")


def weekly_latency_sigma_job(spark: SparkSession, tables: str, cfg: ImpactConfig = DEFAULT) -> DataFrame:
    """Per key: how much the weekly latency percentile varies between history weeks."""
    p = key_profile(_tables(spark, tables, cfg), cfg, with_percentiles=False)
    return p.select(*FEED, *KEY, F.col("p_time_sd").alias("time_sd"), F.col("p_success_time_sd").alias("success_time_sd"))


def percentile_latency_band_job(spark: SparkSession, tables: str, cfg: ImpactConfig = DEFAULT) -> DataFrame:
    """Per key: the tolerance band of percentile bucket latency."""
    p = with_full(key_profile(_tables(spark, tables, cfg), cfg))
    mn, mx = percentile_band("p_time_history", "p_time_sd", "full", cfg)
    return p.select(*FEED, *KEY, F.col("p_time_history").alias("time_history"), mn.alias("time_min"), mx.alias("time_max"), "full")


def mean_latency_bands_job(spark: SparkSession, tables: str, cfg: ImpactConfig = DEFAULT) -> DataFrame:
    """Per key: tolerance bands of pooled mean latency, all statuses and successes."""
    p = with_full(key_profile(daily_tables(clean_feeds(spark, tables), cfg=cfg), cfg, with_percentiles=False))
    tmin, tmax = rate_band("avg_time_history", "avg_time_sd", "full", cfg, cap=False)
    smin, smax = rate_band("avg_success_time_history", "success_time_sd", "full", cfg, cap=False)
    return p.select(
        *FEED, *KEY, tmin.alias("time_min"), tmax.alias("time_max"), smin.alias("success_time_min"), smax.alias("success_time_max")
    )
