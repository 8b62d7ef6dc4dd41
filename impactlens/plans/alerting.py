"""Alert limits for the coming week, from what each instance usually does at that hour."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from impactlens.config import DEFAULT, ImpactConfig
from impactlens.functions.columns import is_error
from impactlens.operators.calendar import label_days, refuse_clipping
from impactlens.plans.inputs import clean_feeds
from impactlens.sources.request_logs import TableFolder


def calendar_hours(days: DataFrame, incidents: DataFrame, cfg: ImpactConfig) -> DataFrame:
    """Every hour of every week that limits are learnt from, per feed, and whether it is ``usual``.

    An hour that overlaps an incident of its feed isn't.  ``at`` counts hours from the start of
    the week's days.  The table has a fixed number of rows for each feed.
    """
    weeks = F.explode(F.sequence(F.lit(0), F.lit(cfg.history_weeks * cfg.season_days), F.lit(cfg.season_days)))
    hours = days.withColumn("period", weeks).withColumn("at", F.explode(F.sequence(F.lit(0), F.lit(24 * cfg.window_days - 1))))
    first_day = F.date_sub("incident_day", F.col("period") + cfg.window_days - 1).cast("timestamp_ntz")
    hours = hours.withColumn("hour", F.timestamp_add("HOUR", F.col("at"), first_day))
    named = incidents.select(F.explode(F.array_distinct("feeds")).alias("feed"), "started_at", "ended_at").filter("ended_at is null or ended_at > started_at")
    overlaps = (named["started_at"] < F.timestamp_add("HOUR", F.lit(1), hours["hour"])) & (named["ended_at"].isNull() | (named["ended_at"] > hours["hour"]))
    disturbed = hours.join(F.broadcast(named), (hours["feed"] == named["feed"]) & overlaps, "left_semi").select("feed", "hour", F.lit(True).alias("disturbed"))
    return hours.join(F.broadcast(disturbed), ["feed", "hour"], "left").withColumn("usual", F.col("disturbed").isNull()).drop("disturbed")


def alert_limits_job(spark: SparkSession, tables: str, cfg: ImpactConfig = DEFAULT) -> DataFrame:
    """Limits of requests, error rate and latency for every hour of next week's two days.

    They are the pooled value of the same hour in the last eight weeks, the latest included, plus
    or minus two standard deviations.  Hours of registered incidents are left out, so an incident
    doesn't widen the limits.  An instance that is younger than others has no lower limit, and
    an hour without usual weeks has none at all.

    The log is summed to hours first: at most 384 for each instance.
    """
    refuse_clipping(cfg)
    weeks = replace(cfg, history_weeks=cfg.history_weeks - 1)
    hourly = clean_feeds(spark, tables).groupBy("feed", "instance", F.window("ts", "1 hour").start.alias("hour")).agg(
        F.sum("requests").alias("requests"), F.sum("total_time").alias("time"), F.sum(F.when(is_error("status"), F.col("requests")).otherwise(0)).alias("errors")
    )
    hourly = label_days(hourly.withColumn("day", F.to_date("hour")), weeks)
    hours = calendar_hours(hourly.select("feed", "incident_day").distinct(), spark.read.parquet(TableFolder(tables).path("incidents")), weeks)
    seen = hourly.select("feed", "instance", "period").distinct()
    sources = seen.join(F.broadcast(hours), ["feed", "period"]).join(hourly.select("feed", "instance", "hour", "requests", "time", "errors"), ["feed", "instance", "hour"], "left")

    requests = F.when(F.col("usual"), F.coalesce("requests", F.lit(0)))
    busy = F.col("usual") & (F.col("requests") > 0)

    def rate(of: str) -> tuple[Column, Column]:
        """Pooled ratio to the requests, and the deviation of the weeks' own."""
        own = F.when(busy, F.col(of) / F.col("requests"))
        return F.sum(F.when(busy, F.col(of))) / F.sum(F.when(busy, F.col("requests"))), F.coalesce(F.stddev_samp(own), F.lit(0.0))

    pooled = {"requests": (F.avg(requests), F.coalesce(F.stddev_samp(requests), F.lit(0.0))), "errors": rate("errors"), "time": rate("time")}
    limits = sources.groupBy("feed", "instance", "incident_day", "at").agg(
        F.count_if("usual").cast("int").alias("weeks"), *[v.alias(f"{name}_{part}") for name, pair in pooled.items() for part, v in zip(("mean", "sd"), pair)]
    )
    upper = lambda name: F.col(f"{name}_mean") + cfg.band_sigmas * F.col(f"{name}_sd")
    lower = F.greatest(F.col("requests_mean") - cfg.band_sigmas * F.col("requests_sd"), F.lit(0.0))
    # The most weeks of any instance, for each feed and hour: at most 48 rows a feed.
    most = limits.groupBy("feed", "at").agg(F.max("weeks").alias("most"))
    start = F.date_add("incident_day", cfg.season_days - cfg.window_days + 1).cast("timestamp_ntz")
    return limits.join(F.broadcast(most), ["feed", "at"]).select(
        "feed", "instance", F.timestamp_add("HOUR", F.col("at"), start).alias("hour"), "weeks",
        F.when(F.col("weeks") > 0, F.when(F.col("weeks") < F.col("most"), 0.0).otherwise(lower)).alias("requests_min"),
        upper("requests").alias("requests_max"),
        F.when(F.col("errors_mean").isNotNull(), F.least(upper("errors"), F.lit(cfg.error_rate_cap))).alias("error_rate_max"),
        upper("time").alias("latency_max"),
    )
