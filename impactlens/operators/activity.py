"""Activity filter: keep only the regularly used request types of each entity.

A key's activity is the number of distinct (bucket, status) pairs among its history
rows.  Its share is that activity over the largest activity in its entity.  A key is
active when its share reaches ``cfg.min_activity_share`` and its activity reaches
``cfg.min_feed_activity_share`` of the run's largest activity.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from impactlens.config import DEFAULT, Grain, ImpactConfig
from impactlens.operators.calendar import RUN_KEYS


def activity_shares(
    prof: DataFrame, grain: Grain = Grain.INSTANCE, cfg: ImpactConfig = DEFAULT, run_keys: Sequence[str] = RUN_KEYS
) -> DataFrame:
    """Add ``share`` and ``active`` to a per-key table that has ``activity``.

    The entity maximum is a window over the entity (one row per request type); the run
    maximum is a one-row-per-run aggregate, broadcast back.
    """
    ent = list(run_keys) + grain.entity
    run_max = prof.groupBy(*run_keys).agg(F.max("activity").alias("run_max_activity"))
    w = Window.partitionBy(*ent)
    out = prof.withColumn("share", F.col("activity") / F.max("activity").over(w))
    out = out.join(F.broadcast(run_max), list(run_keys))
    active = (F.col("share") >= F.lit(cfg.min_activity_share)) & (
        F.col("activity") >= F.col("run_max_activity") * F.lit(cfg.min_feed_activity_share)
    )
    return out.withColumn("active", active).drop("run_max_activity")
