"""Per-key profiles: history depth, weekly metrics, pooled centres and latency percentiles.

Data flow, for run keys ``R`` and request key ``K``::

    clean rows (one scan)
      -> status buckets   (R, K, bucket, status)            shuffle 1: partial + final sums
      -> repartition(R + K), checkpoint                     shuffle 2: small, bounded per key
      -> incident day per run, period per bucket            one-row-per-run broadcast
      -> bucket table     (R, K, period, bucket)            local
      -> weekly table     (R, K, period)                    local
      -> key profile      (R, K)                            local, joined with pooled percentiles

After the repartition every aggregate and join groups by a superset of ``R + K``, so
Spark plans no further exchange, and the checkpoint lets every consumer of one report
read the status buckets instead of scanning the log again.  Per key the bucket table holds at most 18 days of 288
buckets, which also bounds the exact percentile state of any group, however large the
log or hot the key.
"""

from __future__ import annotations

import datetime
from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from impactlens.config import DEFAULT, ImpactConfig, Grain
from impactlens.functions.columns import five_minute_bucket, is_error, safe_div
from impactlens.operators.calendar import RUN_KEYS, backfill_periods, label_periods
from impactlens.session import checkpoint

def _hist(c: Column | str) -> Column:
    """The value on history rows (period 7 to 56), null elsewhere."""
    return F.when(F.col("period") > 0, F.col(c) if isinstance(c, str) else c)


def _targ(c: Column | str) -> Column:
    """The value on target rows (period 0), null elsewhere."""
    return F.when(F.col("period") == 0, F.col(c) if isinstance(c, str) else c)


def _sd(c: Column) -> Column:
    """Sample standard deviation, 0 for a single value."""
    return F.coalesce(F.stddev_samp(c), F.lit(0.0))


@dataclass(frozen=True)
class KeyTables:
    """The intermediate tables of one profile computation, all partitioned by R + K."""

    keys: tuple[str, ...]
    status_buckets: DataFrame
    buckets: DataFrame
    weekly: DataFrame


def status_buckets(rows: DataFrame, keys: Sequence[str], cfg: ImpactConfig = DEFAULT) -> DataFrame:
    """Log rows summed per key, 5-minute bucket and status."""
    return rows.groupBy(*keys, five_minute_bucket("ts", cfg.bucket).alias("bucket"), "status").agg(
        F.sum("requests").alias("requests"),
        F.sum("total_time").alias("total_time"),
        F.sum("total_size").alias("total_size"),
        F.count(F.lit(1)).alias("rows"),
    )


def key_tables(
    rows: DataFrame,
    grain: Grain = Grain.INSTANCE,
    cfg: ImpactConfig = DEFAULT,
    run_keys: Sequence[str] = RUN_KEYS,
    days: Sequence[datetime.date] = (),
) -> KeyTables:
    """Build the status-bucket, bucket and weekly tables from clean log rows.

    The raw rows are read once: they are summed to status buckets (partial aggregation
    on the map side), repartitioned by feed and key, and only then given their calendar
    period, the incident day being the latest bucket day of each run (or the
    ``incident_day`` the rows carry, see ``plans.inputs.clean_feeds``).

    The status-bucket table is checkpointed to the shared folder (eagerly), so the several
    consumers of one report read it instead of recomputing the scan; the checkpoint keeps
    the partitioning.

    With ``days`` every one of them is judged as an incident day, and ``run_keys`` must
    hold ``incident_day``.  Each status bucket joins the runs whose calendar contains it.
    The fan-out happens after the checkpoint, whose partitioning by feed and key still
    serves every later grouping.
    """
    keys = tuple(run_keys) + tuple(grain.key)
    base = [k for k in keys if k != "incident_day"]
    stated = ["incident_day"] if "incident_day" in rows.columns and not days else []
    sb = status_buckets(rows, [*base, *stated], cfg)
    unlabelled = checkpoint(sb.repartition(*base))
    timed = unlabelled.withColumn("ts", F.col("bucket"))
    if days:
        sb = backfill_periods(timed, days, cfg).drop("ts")
    else:
        sb = label_periods(timed, cfg, run_keys=run_keys).drop("ts")
        if cfg.clip_last_day:
            sb = clip_to_last_time(sb, unlabelled, run_keys, cfg)
    return tables_of_periods(sb, keys, cfg)


def tables_of_periods(sb: DataFrame, keys: Sequence[str], cfg: ImpactConfig = DEFAULT) -> KeyTables:
    """The bucket and weekly tables of status buckets that carry their ``period``."""
    err = is_error("status")
    buckets = sb.groupBy(*keys, "period", "bucket").agg(
        F.sum("requests").alias("requests"),
        F.sum("total_time").alias("total_time"),
        F.sum("total_size").alias("total_size"),
        F.sum(F.when(err, F.col("requests")).otherwise(F.lit(0))).alias("error_requests"),
        F.sum(F.when(~err, F.col("requests")).otherwise(F.lit(0))).alias("ok_requests"),
        F.sum(F.when(~err, F.col("total_time")).otherwise(F.lit(0.0))).alias("ok_time"),
        F.count(F.when(~err, F.lit(1))).alias("ok_statuses"),
        F.count(F.lit(1)).alias("statuses"),
        F.sum("rows").alias("rows"),
    )
    buckets = buckets.select(
        "*",
        safe_div("total_time", "requests").alias("latency"),
        F.when(F.col("ok_statuses") > 0, safe_div("ok_time", "ok_requests")).alias("success_latency"),
    )
    q = cfg.quantile
    weekly = buckets.groupBy(*keys, "period").agg(
        F.sum("requests").alias("requests"),
        F.sum("error_requests").alias("error_requests"),
        F.sum("total_time").alias("total_time"),
        F.sum("ok_requests").alias("ok_requests"),
        F.sum("ok_time").alias("ok_time"),
        F.sum("total_size").alias("total_size"),
        F.sum("statuses").alias("activity"),
        F.sum("rows").alias("rows"),
        F.percentile("latency", q).alias("p_time"),
        F.percentile("success_latency", q).alias("p_success_time"),
    )
    weekly = weekly.select(
        "*",
        safe_div("error_requests", "requests").alias("error_rate"),
        safe_div("total_time", "requests").alias("avg_time"),
        safe_div("ok_time", "ok_requests").alias("success_time"),
        safe_div("total_size", "requests").alias("avg_size"),
    )
    return KeyTables(tuple(keys), sb, buckets, weekly)


def daily_tables(
    rows: DataFrame, grain: Grain = Grain.INSTANCE, cfg: ImpactConfig = DEFAULT, run_keys: Sequence[str] = RUN_KEYS
) -> KeyTables:
    """``key_tables`` summed by day instead of 5-minute bucket, for jobs that need neither
    latency percentiles nor activity: a key then has at most 18 rows per status.

    Clipping the last day needs the time of day, so it keeps the configured buckets.
    """
    return key_tables(rows, grain, cfg if cfg.clip_last_day else replace(cfg, bucket="1 day"), run_keys)


def clip_to_last_time(labeled: DataFrame, buckets: DataFrame, run_keys: Sequence[str], cfg: ImpactConfig = DEFAULT) -> DataFrame:
    """Drop buckets later in the day than the run's last bucket, on the last day and on
    the same weekday of every history week (offsets that are multiples of the season).

    The run's last bucket is one value per run, broadcast.  Other weekdays of the
    calendar are whole days and stay as they are.
    """
    last = buckets.groupBy(*run_keys).agg(F.max("bucket").alias("last_bucket"))

    def minute_of_day(c):
        return F.hour(c) * 60 + F.minute(c)

    x = labeled.join(F.broadcast(last), list(run_keys))
    same_weekday = F.col("offset") % cfg.season_days == 0
    later = minute_of_day(F.col("bucket")) > minute_of_day(F.col("last_bucket"))
    return x.filter(~(same_weekday & later)).drop("last_bucket")


WEEKLY_METRICS = ["requests", "error_rate", "avg_time", "success_time", "avg_size"]


def pooled_percentiles(buckets: DataFrame, keys: Sequence[str], quantiles: Sequence[float], prefix: str = "p") -> DataFrame:
    """Exact, linearly interpolated percentiles of bucket latency per key, over all
    history buckets together and over the target buckets, for all statuses and for
    successes only.  A side without values gives 0.

    Columns ``{prefix}_time_history`` etc. for a single quantile, or with a
    ``_<n>`` suffix per quantile when several are asked for.
    """
    aggs = []
    for q in quantiles:
        sfx = "" if len(quantiles) == 1 else f"_{round(q * 100):d}"
        for name, col in (("time", "latency"), ("success_time", "success_latency")):
            aggs.append(F.coalesce(F.percentile(_hist(col), q), F.lit(0.0)).alias(f"{prefix}_{name}_history{sfx}"))
            aggs.append(F.coalesce(F.percentile(_targ(col), q), F.lit(0.0)).alias(f"{prefix}_{name}_target{sfx}"))
    return buckets.groupBy(*keys).agg(*aggs)


def key_profile(tables: KeyTables, cfg: ImpactConfig = DEFAULT, with_percentiles: bool = True) -> DataFrame:
    """One row per key with history: depth, activity, pooled centres and target values
    of the five metrics, weekly means and standard deviations, and latency percentiles.

    Keys seen only on the target days have no row; keys seen only in history keep their
    row with zero targets.
    """
    keys = list(tables.keys)
    w = tables.weekly
    agg = w.groupBy(*keys).agg(
        F.count(_hist(F.lit(1))).cast("int").alias("depth"),
        F.coalesce(F.sum(_hist("activity")), F.lit(0)).alias("activity"),
        F.count(_targ(F.lit(1))).alias("target_periods"),
        F.coalesce(F.sum(_targ("rows")), F.lit(0)).alias("target_rows"),
        *[F.coalesce(F.sum(_hist(c)), F.lit(0)).alias(f"h_{c}") for c in ["requests", "error_requests", "ok_requests"]],
        *[F.coalesce(F.sum(_hist(c)), F.lit(0.0)).alias(f"h_{c}") for c in ["total_time", "ok_time", "total_size"]],
        *[F.coalesce(F.sum(_targ(c)), F.lit(0)).alias(f"t_{c}") for c in ["requests", "error_requests", "ok_requests"]],
        *[F.coalesce(F.sum(_targ(c)), F.lit(0.0)).alias(f"t_{c}") for c in ["total_time", "ok_time", "total_size"]],
        *[F.avg(_hist(c)).alias(f"{c}_mean") for c in WEEKLY_METRICS],
        *[_sd(_hist(c)).alias(f"{c}_sd") for c in WEEKLY_METRICS],
        _sd(_hist("p_time")).alias("p_time_sd"),
        _sd(_hist("p_success_time")).alias("p_success_time_sd"),
    ).filter(F.col("depth") > 0)
    prof = agg.select(
        *keys,
        "depth",
        "activity",
        "target_periods",
        "target_rows",
        (F.col("h_requests") / F.col("depth")).alias("total_history"),
        F.col("t_requests").cast("double").alias("total_target"),
        F.col("h_requests").alias("history_requests"),
        safe_div("h_error_requests", "h_requests").alias("error_rate_history"),
        safe_div("t_error_requests", "t_requests").alias("error_rate_target"),
        safe_div("h_total_time", "h_requests").alias("avg_time_history"),
        safe_div("t_total_time", "t_requests").alias("avg_time_target"),
        safe_div("h_ok_time", "h_ok_requests").alias("avg_success_time_history"),
        safe_div("t_ok_time", "t_ok_requests").alias("avg_success_time_target"),
        safe_div("h_total_size", "h_requests").alias("avg_size_history"),
        safe_div("t_total_size", "t_requests").alias("avg_size_target"),
        *[f"{c}_mean" for c in WEEKLY_METRICS],
        *[f"{c}_sd" for c in WEEKLY_METRICS],
        "p_time_sd",
        "p_success_time_sd",
    )
    if not with_percentiles:
        return prof
    pct = pooled_percentiles(tables.buckets, keys, [cfg.quantile])
    return prof.join(pct, keys, "inner")


def feed_maxima(prof: DataFrame, run_keys: Sequence[str] = RUN_KEYS) -> DataFrame:
    """Per run: keys with history, the largest activity and the largest depth."""
    return prof.groupBy(*run_keys).agg(
        F.count(F.lit(1)).alias("keys"),
        F.max("activity").alias("max_activity"),
        F.max("depth").cast("int").alias("max_depth"),
    )


def with_full(prof: DataFrame, run_keys: Sequence[str] = RUN_KEYS, maxima: DataFrame | None = None) -> DataFrame:
    """Add ``max_depth`` and ``full`` (the key was seen in as many weeks as the run's
    deepest key).

    ``maxima`` (one row per run with ``max_depth``) defaults to the maxima of ``prof``
    itself; pass one computed from a lighter table to avoid evaluating ``prof`` twice.
    It has one row per run and is broadcast.
    """
    m = prof.groupBy(*run_keys).agg(F.max("depth").alias("max_depth")) if maxima is None else maxima
    m = m.select(*run_keys, "max_depth")
    return prof.join(F.broadcast(m), list(run_keys)).withColumn("full", F.col("depth") == F.col("max_depth"))
