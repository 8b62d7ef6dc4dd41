"""Detail report: per key, history, target, band and deviation of five metrics, the
anomaly flags and the entity volume gate.

The five metric groups, in report order, are ``total`` (requests per period),
``total_time`` (percentile of bucket latency), ``success_time`` (the same over
successes), ``error_rate`` and ``avg_size``; each has ``_history``, ``_target``,
``_min``, ``_max`` and ``_delta_pct``.  ``entity_total_max`` and ``total_in_stat`` are the
volume gate.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from impactlens.config import DEFAULT, Grain, ImpactConfig
from impactlens.operators.bands import count_band, delta_pct, error_delta_pct, percentile_band, rate_band
from impactlens.operators.calendar import RUN_KEYS
from impactlens.operators.flags import anomaly, anomaly_adjusted, volume_gate
from impactlens.operators.profiles import with_full

METRICS = ["total", "total_time", "success_time", "error_rate", "avg_size"]
METRIC_COLUMNS = [f"{m}_{p}" for m in METRICS for p in ["history", "target", "min", "max", "delta_pct"]]


def band_deviations(
    prof: DataFrame, cfg: ImpactConfig = DEFAULT, run_keys: Sequence[str] = RUN_KEYS, maxima: DataFrame | None = None
) -> DataFrame:
    """Bands and deviations of the five metrics for every key of a profile.

    ``full`` is decided against the deepest key of the same run, so filter the profile
    first when only some keys are to be judged.
    """
    p = with_full(prof, run_keys, maxima)
    tmin, tmax = count_band("total_history", "requests_sd", "full", cfg)
    lmin, lmax = percentile_band("p_time_history", "p_time_sd", "full", cfg)
    smin, smax = percentile_band("p_success_time_history", "p_success_time_sd", "full", cfg)
    emin, emax = rate_band("error_rate_history", "error_rate_sd", "full", cfg, cap=True)
    zmin, zmax = count_band("avg_size_history", "avg_size_sd", "full", cfg)
    p = p.select(
        "*",
        tmin.alias("total_min"),
        tmax.alias("total_max"),
        F.col("p_time_history").alias("total_time_history"),
        F.col("p_time_target").alias("total_time_target"),
        lmin.alias("total_time_min"),
        lmax.alias("total_time_max"),
        F.col("p_success_time_history").alias("success_time_history"),
        F.col("p_success_time_target").alias("success_time_target"),
        smin.alias("success_time_min"),
        smax.alias("success_time_max"),
        emin.alias("error_rate_min"),
        emax.alias("error_rate_max"),
        zmin.alias("avg_size_min"),
        zmax.alias("avg_size_max"),
    )
    return p.select(
        "*",
        delta_pct("total_history", "total_target", "total_min", "total_max").alias("total_delta_pct"),
        delta_pct("total_time_history", "total_time_target", "total_time_min", "total_time_max").alias("total_time_delta_pct"),
        delta_pct("success_time_history", "success_time_target", "success_time_min", "success_time_max").alias(
            "success_time_delta_pct"
        ),
        error_delta_pct(
            "error_rate_history", "error_rate_target", "error_rate_min", "error_rate_max", "total_history"
        ).alias("error_rate_delta_pct"),
        delta_pct("avg_size_history", "avg_size_target", "avg_size_min", "avg_size_max").alias("avg_size_delta_pct"),
    )


def detail(
    prof: DataFrame,
    grain: Grain = Grain.INSTANCE,
    cfg: ImpactConfig = DEFAULT,
    run_keys: Sequence[str] = RUN_KEYS,
    maxima: DataFrame | None = None,
) -> DataFrame:
    """The detail report of a profile: run keys, key, flags, 25 metric columns, gate."""
    d = band_deviations(prof, cfg, run_keys, maxima)
    d = volume_gate(d, list(run_keys) + grain.entity, cfg)
    d = d.withColumn("anomaly", anomaly(cfg)).withColumn("anomaly_adj", anomaly_adjusted(cfg))
    return d.select(*run_keys, *grain.key, "anomaly", "anomaly_adj", *METRIC_COLUMNS, "entity_total_max", "total_in_stat")
