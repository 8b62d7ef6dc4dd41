"""Anomaly flags and the entity volume gate.

``anomaly`` fires on any large deviation.  ``anomaly_adj`` ignores noise: latency only
counts when the target latency is at least ``cfg.min_latency``, error rate only when it
is at least ``cfg.min_error_rate`` (or every request failed), and keys carrying less than
``cfg.min_volume_share`` of their entity's busiest request type get no adjusted flag.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from impactlens.config import DEFAULT, ImpactConfig


def is_large(delta: str | Column, cfg: ImpactConfig = DEFAULT) -> Column:
    d = F.col(delta) if isinstance(delta, str) else delta
    return (d <= F.lit(cfg.drop_pct)) | (d >= F.lit(cfg.rise_pct))


def volume_gate(detail: DataFrame, entity_keys: Sequence[str], cfg: ImpactConfig = DEFAULT) -> DataFrame:
    """Add ``entity_total_max`` (largest ``total_history`` in the entity) and
    ``total_in_stat`` (the key carries at least the gate share of it).

    A window over the entity: one exchange of the per-key table, which holds one row per
    request type of the entity.
    """
    w = Window.partitionBy(*entity_keys)
    return detail.withColumn("entity_total_max", F.max("total_history").over(w)).withColumn(
        "total_in_stat", F.col("total_history") >= F.col("entity_total_max") * F.lit(cfg.min_volume_share)
    )


def anomaly(cfg: ImpactConfig = DEFAULT) -> Column:
    """Raw flag: a large volume, latency, success-latency or size deviation, or any rise
    of the error rate above its band."""
    return (
        is_large("total_delta_pct", cfg)
        | is_large("total_time_delta_pct", cfg)
        | is_large("success_time_delta_pct", cfg)
        | is_large("avg_size_delta_pct", cfg)
        | (F.col("error_rate_delta_pct") > 0)
    ).cast("int")


def anomaly_adjusted(cfg: ImpactConfig = DEFAULT) -> Column:
    """Noise-gated flag, null for keys outside the volume gate."""
    lat = F.lit(cfg.min_latency)
    hit = (
        is_large("total_delta_pct", cfg)
        | ((F.col("total_time_target") >= lat) & is_large("total_time_delta_pct", cfg))
        | ((F.col("success_time_target") >= lat) & is_large("success_time_delta_pct", cfg))
        | is_large("avg_size_delta_pct", cfg)
        | ((F.col("error_rate_target") >= F.lit(cfg.min_error_rate)) & (F.col("error_rate_delta_pct") >= F.lit(cfg.rise_pct)))
        | (F.col("error_rate_target") == F.lit(1.0))
    )
    return F.when(F.col("total_in_stat"), hit.cast("int"))
