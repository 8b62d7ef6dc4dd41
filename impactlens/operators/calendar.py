"""Comparison calendar: the incident day of each run and the period of every row.

The incident day ``D`` of a run is the latest day in its rows; each feed has its own.  A
row on day ``d`` lies ``D - d`` days back.  Offsets 0 and 1 are the target; offsets 7 and
8, 14 and 15, ... 56 and 57 are the history weeks, labelled by ``offset - offset % 7``.
Any other offset lies outside the calendar.

A *run* is identified by the ``run_keys`` columns: ``feed`` for an ordinary report, or
``feed`` and ``incident_day`` when one pass evaluates many incident days at once.
"""

from __future__ import annotations

import datetime
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from impactlens.config import DEFAULT, ImpactConfig
from impactlens.functions.columns import five_minute_bucket
from impactlens.session import checkpoint

RUN_KEYS = ("feed",)


def incident_days(rows: DataFrame, run_keys: Sequence[str] = RUN_KEYS) -> DataFrame:
    """One row per run: its latest day, as ``incident_day``."""
    return rows.groupBy(*run_keys).agg(F.max(F.to_date("ts")).alias("incident_day"))


def in_calendar(offset: Column, cfg: ImpactConfig = DEFAULT) -> Column:
    """True when a day offset falls on a target or history day."""
    return (offset >= 0) & (offset <= cfg.max_offset) & (offset % cfg.season_days < cfg.window_days)


def period_of(offset: Column, cfg: ImpactConfig = DEFAULT) -> Column:
    """Period number of an in-calendar offset: 0 for the target, 7 ... 56 for history."""
    return (offset - offset % cfg.season_days).cast("int")


def period_label(period: Column) -> Column:
    """Two-digit period text: '00', '07', ... '56'."""
    return F.lpad(period.cast("string"), 2, "0")


def inside_or_fail(inside: Column, day: Column) -> Column:
    """A filter that no row fails to pass: one outside the calendar ends the job."""
    message = F.concat(F.lit("day outside the comparison calendar: "), day.cast("string"))
    return F.when(~inside, F.raise_error(message)).otherwise(F.lit(True))


def clip_rows(rows: DataFrame, cfg: ImpactConfig = DEFAULT, run_keys: Sequence[str] = RUN_KEYS) -> DataFrame:
    """Log rows without those later in the day than the run's last bucket, on its last day and on the same weekday of other weeks.

    Day totals then cover equal hours.  The time of the last row is one value per run, broadcast.
    """
    last = rows.groupBy(*run_keys).agg(F.max("ts").alias("last_bucket"))
    last = last.withColumn("last_bucket", five_minute_bucket("last_bucket", cfg.bucket))
    x = rows.withColumn("_bucket", five_minute_bucket("ts", cfg.bucket)).join(F.broadcast(last), list(run_keys))

    def minute_of_day(bucket: str) -> Column:
        return F.hour(bucket) * 60 + F.minute(bucket)

    same_weekday = F.datediff(F.to_date("last_bucket"), F.to_date("ts")) % cfg.season_days == 0
    later = minute_of_day("_bucket") > minute_of_day("last_bucket")
    return x.filter(~(same_weekday & later)).drop("_bucket", "last_bucket")


def refuse_clipping(cfg: ImpactConfig) -> None:
    """End a job that lists or forecasts whole days when equal hours are asked for."""
    if cfg.clip_last_day:
        raise ValueError("clip_last_day has no meaning for a job that reports whole days")


def label_days(
    daily: DataFrame, cfg: ImpactConfig = DEFAULT, run_keys: Sequence[str] = RUN_KEYS, day: str = "day", keep_outside: bool = False
) -> DataFrame:
    """Label an aggregate that carries a ``day`` column with ``incident_day``, ``offset``
    and ``period``.

    The calendar depends on the day only, so a job can first aggregate the log by day
    (one scan, partial aggregation) and label the small result, which is checkpointed
    because it is used twice; the incident day is the latest day of the aggregate itself.
    Rows outside the calendar are dropped, or kept with a null period when
    ``keep_outside``.  With ``cfg.strict`` such a row fails the job.  ``cfg.clip_last_day`` needs the
    time of day, so it must be applied to the log rows before (``clip_rows``).
    """
    daily = checkpoint(daily, keep_partitioning=False)
    days = daily.groupBy(*run_keys).agg(F.max(day).alias("incident_day"))
    x = daily.join(F.broadcast(days), list(run_keys)).withColumn("offset", F.datediff(F.col("incident_day"), F.col(day)))
    inside = in_calendar(F.col("offset"), cfg)
    if cfg.strict:
        x = x.filter(inside_or_fail(inside, F.col(day)))
    elif not keep_outside:
        x = x.filter(inside)
    return x.withColumn("period", F.when(inside, period_of(F.col("offset"), cfg)))


def with_offsets(rows: DataFrame, days: DataFrame | None = None, run_keys: Sequence[str] = RUN_KEYS) -> DataFrame:
    """Attach ``incident_day`` and the day ``offset`` of every row.

    ``days`` holds one row per run (default: the latest day of each run).  It has one
    row per feed, a size fixed by the number of runs, so it is broadcast and the join
    adds no shuffle.  Rows that already carry ``incident_day`` are used as they are.
    """
    if "incident_day" not in rows.columns:
        days = incident_days(rows, run_keys) if days is None else days
        rows = rows.join(F.broadcast(days), list(run_keys))
    return rows.withColumn("offset", F.datediff(F.col("incident_day"), F.to_date("ts")))


def label_periods(
    rows: DataFrame,
    cfg: ImpactConfig = DEFAULT,
    days: DataFrame | None = None,
    run_keys: Sequence[str] = RUN_KEYS,
) -> DataFrame:
    """Keep the rows inside the calendar and add their integer ``period``.

    With ``cfg.strict`` a row outside the calendar fails the job instead of being dropped.
    """
    x = with_offsets(rows, days, run_keys)
    inside = in_calendar(F.col("offset"), cfg)
    if cfg.strict:
        x = x.filter(inside_or_fail(inside, F.to_date("ts")))
    else:
        x = x.filter(inside)
    return x.withColumn("period", period_of(F.col("offset"), cfg))


def backfill_periods(rows: DataFrame, days: Sequence[datetime.date], cfg: ImpactConfig = DEFAULT) -> DataFrame:
    """Label rows for many incident days at once, carried as the ``incident_day`` run key.

    A row joins every day of ``days`` whose calendar contains it.  The calendar takes two
    days of every seven, so a row joins two runs per week of range, and a whole range of
    daily reports is computed in one distributed pass instead of one job per day.
    """
    def back(day: Column) -> Column:
        return F.datediff(day, F.to_date("ts"))

    runs = F.filter(F.array(*[F.lit(d) for d in days]), lambda d: in_calendar(back(d), cfg))
    x = rows.withColumn("incident_day", F.explode(runs)).withColumn("offset", back(F.col("incident_day")))
    return x.withColumn("period", period_of(F.col("offset"), cfg))
