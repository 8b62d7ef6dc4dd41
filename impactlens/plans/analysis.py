"""Analyses built on the report: timelines, roll-ups, rankings, backfills, forecasts."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from impactlens.config import DEFAULT, Grain, ImpactConfig
from impactlens.functions.columns import five_minute_bucket, is_error
from impactlens.operators.bands import count_band, delta_pct
from impactlens.operators.calendar import label_days
from impactlens.operators.profiles import daily_tables, key_profile, key_tables, with_full
from impactlens.operators.scores import entity_scores, impact_summary, merge_feed_scores, work_state_flags
from impactlens.plans.inputs import clean_feeds, compared_feeds, directory, work_state
from impactlens.operators.detail import detail
from impactlens.plans.report import SUMMARY_FEEDS, details_job, impact_summary_job, judged_keys_from_tables
from impactlens.session import checkpoint
from impactlens.sources.directory import dc_origin_by_instance

KEY = Grain.INSTANCE.key


def incident_timeline_job(spark: SparkSession, tables: str, cfg: ImpactConfig = DEFAULT) -> DataFrame:
    """Per feed and 5-minute slot of the two target days: requests and error requests,
    against the mean traffic of the same weekday and time slot in the history weeks.

    One scan: rows are summed per feed and 5-minute bucket first, and the calendar is
    applied to that table.  The slot grid (576 slots per feed) is generated from the
    incident days, so slots without traffic appear with zeros.  A history bucket lands on
    its slot by moving forward by its period, e.g. 14 days for week 14.
    """
    rows = compared_feeds(spark, tables, cfg)
    slots = rows.groupBy("feed", five_minute_bucket("ts", cfg.bucket).alias("bucket")).agg(
        F.sum("requests").alias("requests"),
        F.sum(F.when(is_error("status"), F.col("requests")).otherwise(F.lit(0))).alias("error_requests"),
    )
    lab = label_days(slots.withColumn("day", F.to_date("bucket")), cfg)
    target = lab.filter(F.col("period") == 0).select("feed", "bucket", "requests", "error_requests")
    hist = lab.filter(F.col("period") > 0)
    slot = F.timestamp_add("DAY", F.col("period"), F.col("bucket"))
    base = hist.groupBy("feed", slot.alias("bucket")).agg(F.sum("requests").alias("history_requests"))
    weeks = hist.groupBy("feed").agg(F.count_distinct("period").alias("weeks"))
    days = lab.groupBy("feed").agg(F.max("incident_day").alias("incident_day"))
    first = F.date_sub("incident_day", cfg.window_days - 1).cast("timestamp_ntz")
    last = F.timestamp_add("MINUTE", F.lit(24 * 60 - 5), F.col("incident_day").cast("timestamp_ntz"))
    grid = days.select("feed", F.explode(F.sequence(first, last, F.expr(f"INTERVAL {cfg.bucket}"))).alias("bucket"))
    out = grid.join(target, ["feed", "bucket"], "left").join(base, ["feed", "bucket"], "left")
    out = out.join(F.broadcast(weeks), "feed", "left")
    return out.select(
        "feed",
        "bucket",
        F.coalesce("requests", F.lit(0)).cast("long").alias("requests"),
        F.coalesce("error_requests", F.lit(0)).cast("long").alias("error_requests"),
        F.when(F.col("weeks") > 0, F.coalesce("history_requests", F.lit(0)) / F.col("weeks")).otherwise(F.lit(0.0)).alias(
            "baseline_requests"
        ),
    )


def instance_volume_change_job(spark: SparkSession, tables: str, cfg: ImpactConfig = DEFAULT) -> DataFrame:
    """Per feed and instance: target requests against the mean history week (one scan,
    summed per instance and day before the calendar is applied)."""
    daily = compared_feeds(spark, tables, cfg).groupBy("feed", "instance", F.to_date("ts").alias("day")).agg(
        F.sum("requests").alias("requests")
    )
    lab = label_days(daily, cfg)
    weekly = lab.groupBy("feed", "instance", "period").agg(F.sum("requests").alias("requests"))
    per = weekly.groupBy("feed", "instance").agg(
        F.count(F.when(F.col("period") > 0, F.lit(1))).alias("weeks"),
        F.sum(F.when(F.col("period") > 0, F.col("requests"))).alias("history"),
        F.coalesce(F.sum(F.when(F.col("period") == 0, F.col("requests"))), F.lit(0)).alias("requests_target"),
    ).filter(F.col("weeks") > 0)
    rh = F.col("history") / F.col("weeks")
    return per.select(
        "feed",
        "instance",
        rh.alias("requests_history"),
        F.col("requests_target").cast("long").alias("requests_target"),
        F.when(rh != 0, (F.col("requests_target") - rh) / rh * 100).alias("change_pct"),
    )


def datacenter_impact_job(spark: SparkSession, tables: str, cfg: ImpactConfig = DEFAULT) -> DataFrame:
    """Instance scores rolled up to the home datacenter label (null for unlisted
    instances): instances, scored instances and mean score per feed."""
    s = impact_summary_job(spark, tables, Grain.INSTANCE, cfg)
    aggs = [F.count(F.lit(1)).alias("instances")]
    for f in SUMMARY_FEEDS:
        aggs += [F.count(f"anomaly_adj_{f}").alias(f"scored_{f}"), F.avg(f"anomaly_adj_{f}").alias(f"score_{f}")]
    return s.groupBy("dc_origin").agg(*aggs)


def cross_feed_flags_job(spark: SparkSession, tables: str, cfg: ImpactConfig = DEFAULT) -> DataFrame:
    """Per request key judged in either feed: both adjusted flags and whether it is
    flagged in both feeds, one only, or neither."""
    d = details_job(spark, tables, Grain.INSTANCE, cfg)
    k = d.groupBy(*KEY).agg(
        *[F.max(F.when(F.col("feed") == f, F.col("anomaly_adj"))).alias(f"anomaly_adj_{f}") for f in ("pfe", "simple")]
    )
    pfe, simple = F.col("anomaly_adj_pfe") == 1, F.col("anomaly_adj_simple") == 1
    pfe, simple = F.coalesce(pfe, F.lit(False)), F.coalesce(simple, F.lit(False))
    category = F.when(pfe & simple, "both").when(pfe, "pfe_only").when(simple, "simple_only").otherwise("neither")
    return k.withColumn("flagged_in", category)


def top_impacted_instances_job(spark: SparkSession, tables: str, top: int = 10, cfg: ImpactConfig = DEFAULT) -> DataFrame:
    """The ``top`` instances of each feed by adjusted score, with their flagged request
    types and home datacenter.

    Ranking uses ``orderBy().limit()`` per feed, which Spark runs as a distributed top-k
    (each task keeps its best ``top`` rows), so no task sees every instance.
    """
    # Ranking each feed and listing its flagged types read the details several times.
    d = checkpoint(details_job(spark, tables, Grain.INSTANCE, cfg), keep_partitioning=False)
    scores = entity_scores(d, Grain.INSTANCE)
    flagged = d.filter(F.col("anomaly_adj") == 1).groupBy("feed", "instance").agg(
        F.sort_array(F.collect_list("request_type")).alias("flagged_request_types")
    )
    ranked = None
    for f in cfg.feeds:
        best = (
            scores.filter((F.col("feed") == f) & F.col("anomaly_adj").isNotNull())
            .orderBy(F.desc("anomaly_adj"), F.desc("flagged_keys_adj"), F.asc("instance"))
            .limit(top)
        )
        ranked = best if ranked is None else ranked.unionByName(best)
    w = Window.partitionBy("feed").orderBy(F.desc("anomaly_adj"), F.desc("flagged_keys_adj"), F.asc("instance"))
    ranked = ranked.withColumn("rank", F.row_number().over(w))
    out = ranked.join(flagged, ["feed", "instance"], "left")
    out = dc_origin_by_instance(out, directory(spark, tables))
    return out.select(
        "feed",
        "rank",
        "instance",
        "dc_origin",
        F.col("anomaly_adj").alias("score"),
        "keys",
        "scored_keys",
        F.coalesce("flagged_request_types", F.array().cast("array<string>")).alias("flagged_request_types"),
    )


def request_type_impact_job(spark: SparkSession, tables: str, cfg: ImpactConfig = DEFAULT) -> DataFrame:
    """Per feed and request type: instances judged, flagged raw, gated and flagged
    adjusted, to spot endpoint-wide incidents."""
    d = details_job(spark, tables, Grain.INSTANCE, cfg)
    return d.groupBy("feed", "request_type").agg(
        F.count(F.lit(1)).alias("instances"),
        F.sum("anomaly").alias("flagged"),
        F.count("anomaly_adj").alias("gated_instances"),
        F.coalesce(F.sum("anomaly_adj"), F.lit(0)).alias("flagged_adj"),
    )


def daily_impact_backfill_job(
    spark: SparkSession,
    tables: str,
    first_day: str | None = None,
    last_day: str | None = None,
    cfg: ImpactConfig = DEFAULT,
) -> DataFrame:
    """The impact summary with every day from ``first_day`` to ``last_day`` as incident day.

    Both feeds are judged on the same date.  By default the range is the last week of the
    log.  ``target_rows`` and ``history_weeks`` of each feed tell how much log a day's
    summary rests on.  All days are one plan: the log is read and bucketed once, and each
    bucket joins the days whose calendar contains it (two per week of range).
    """
    if cfg.strict or cfg.clip_last_day:
        raise ValueError("a range of incident days can be neither strict nor clipped")
    g, rows = Grain.INSTANCE, clean_feeds(spark, tables)
    last = datetime.date.fromisoformat(last_day) if last_day else rows.agg(F.max(F.to_date("ts"))).first()[0]
    last = last or datetime.date(1970, 1, 1)  # an empty log: any day gives an empty result
    first = datetime.date.fromisoformat(first_day) if first_day else last - datetime.timedelta(days=6)
    days = [first + datetime.timedelta(days=n) for n in range((last - first).days + 1)]
    if not days:
        raise ValueError(f"no day from {first} to {last}")
    run = ("feed", "incident_day")
    kt = key_tables(rows, g, cfg, run, days)
    j = judged_keys_from_tables(kt, g, cfg, run_keys=run)
    scores = entity_scores(detail(j.profile, g, cfg, run, j.maxima), g, run_keys=run)
    merged = merge_feed_scores(scores, g, SUMMARY_FEEDS, extra_keys=("incident_day",))
    state = work_state_flags(work_state(spark, tables), g)
    summary = impact_summary(merged, state, directory(spark, tables), g, SUMMARY_FEEDS, extra_keys=("incident_day",))
    basis = []
    for f in SUMMARY_FEEDS:
        target, history = [(F.col("feed") == f) & side for side in (F.col("period") == 0, F.col("period") > 0)]
        basis.append(F.coalesce(F.sum(F.when(target, F.col("rows"))), F.lit(0)).alias(f"target_rows_{f}"))
        basis.append(F.count_distinct(F.when(history, F.col("period"))).alias(f"history_weeks_{f}"))
    return summary.join(F.broadcast(kt.status_buckets.groupBy("incident_day").agg(*basis)), "incident_day", "left")


def iterative_band_trim_job(spark: SparkSession, tables: str, cfg: ImpactConfig = DEFAULT) -> DataFrame:
    """Per key: the volume band rebuilt after repeatedly leaving out history weeks that
    fall outside the current band, until no week changes.

    A key has at most ``history_weeks`` weekly volumes, collected into one small array;
    the trimming loop is a fixed-length ``aggregate`` over that array, evaluated inside
    the JVM per key.  At least one week always stays inside a two-sigma band.
    """
    kt = daily_tables(clean_feeds(spark, tables), Grain.INSTANCE, cfg)
    keys = ["feed", *KEY]
    prof = with_full(key_profile(kt, cfg, with_percentiles=False))
    weeks = kt.weekly.filter(F.col("period") > 0).groupBy(*keys).agg(
        F.collect_list(F.col("requests").cast("double")).alias("weeks")
    )
    k = F.lit(cfg.band_sigmas)

    def stats(arr):
        n = F.size(arr)
        mean = F.aggregate(arr, F.lit(0.0), lambda a, x: a + x) / n
        var = F.aggregate(arr, F.lit(0.0), lambda a, x: a + (x - mean) * (x - mean)) / (n - 1)
        sd = F.when(n > 1, F.sqrt(var)).otherwise(F.lit(0.0))
        return n, mean, sd

    def step(state, _i):
        kept = state["kept"]
        n, mean, sd = stats(kept)
        nxt = F.filter(kept, lambda x: (x >= mean - k * sd) & (x <= mean + k * sd))
        moved = F.struct(nxt.alias("kept"), (state["iterations"] + 1).alias("iterations"), (F.size(nxt) == n).alias("done"))
        return F.when(state["done"], state).otherwise(moved)

    init = F.struct(F.col("weeks").alias("kept"), F.lit(0).alias("iterations"), F.lit(False).alias("done"))
    final = F.aggregate(F.sequence(F.lit(1), F.lit(cfg.history_weeks)), init, step)
    t = weeks.select(*keys, final.alias("s"))
    n, mean, sd = stats(F.col("s.kept"))
    t = t.select(*keys, n.alias("weeks_kept"), F.col("s.iterations").alias("iterations"), mean.alias("trimmed_history"), sd.alias("trimmed_sd"))
    t = t.join(prof.select(*keys, "depth", "full", "total_history", "total_target"), keys)
    mn, mx = count_band("trimmed_history", "trimmed_sd", "full", cfg)
    t = t.select("*", mn.alias("total_min"), mx.alias("total_max"))
    return t.select(
        *keys,
        "depth",
        "weeks_kept",
        "iterations",
        "total_history",
        "trimmed_history",
        "trimmed_sd",
        "total_min",
        "total_max",
        "total_target",
        delta_pct("trimmed_history", "total_target", "total_min", "total_max").alias("total_delta_pct"),
    )


def volume_forecast_job(spark: SparkSession, tables: str, threshold: float = 3.0, cfg: ImpactConfig = DEFAULT) -> DataFrame:
    """``volume_forecast`` over both feeds of a table folder."""
    return volume_forecast(clean_feeds(spark, tables), threshold, cfg)


def volume_forecast(rows: DataFrame, threshold: float = 3.0, cfg: ImpactConfig = DEFAULT) -> DataFrame:
    """Per key and 5-minute slot of the target days: the expected volume learnt from
    the same slot of the key's history weeks, and how far the actual volume lies from it.

    The forecast is the mean over the key's history weeks, a week without traffic in the
    slot counting as 0; the spread is their sample standard deviation, floored at the
    Poisson noise ``sqrt(max(forecast, 1))`` so a flat history still gives a finite
    score.  ``score = (actual - forecast) / spread`` and ``breach`` is ``|score| >=
    threshold``.  Slots with neither history nor target traffic have no row.
    """
    kt = key_tables(rows, Grain.INSTANCE, cfg)
    keys = ["feed", *KEY]
    depth = key_profile(kt, cfg, with_percentiles=False).select(*keys, "depth")
    b = kt.buckets
    slot = F.when(F.col("period") == 0, F.col("bucket")).otherwise(F.timestamp_add("DAY", F.col("period"), F.col("bucket")))
    hist = F.when(F.col("period") > 0, F.col("requests").cast("double"))
    s = b.groupBy(*keys, slot.alias("slot")).agg(
        F.coalesce(F.sum(F.when(F.col("period") == 0, F.col("requests"))), F.lit(0)).alias("actual"),
        F.coalesce(F.sum(hist), F.lit(0.0)).alias("hist_sum"),
        F.coalesce(F.sum(hist * hist), F.lit(0.0)).alias("hist_sq"),
    )
    s = s.join(depth, keys)
    n = F.col("depth").cast("double")
    forecast = F.col("hist_sum") / n
    var = F.when(n > 1, F.greatest(F.lit(0.0), (F.col("hist_sq") - n * forecast * forecast) / (n - 1))).otherwise(F.lit(0.0))
    spread = F.greatest(F.sqrt(var), F.sqrt(F.greatest(forecast, F.lit(1.0))))
    s = s.select(*keys, "slot", F.col("actual").cast("long").alias("actual"), forecast.alias("forecast"), spread.alias("spread"))
    score = (F.col("actual") - F.col("forecast")) / F.col("spread")
    return s.withColumn("score", score).withColumn("breach", F.abs(score) >= F.lit(threshold))


def approx_activity_counts_job(spark: SparkSession, tables: str, lg_k: int = 14, cfg: ImpactConfig = DEFAULT) -> DataFrame:
    """Per feed and key with history: an estimate of its activity (distinct busy
    (bucket, status) pairs) from HyperLogLog sketches, straight from the log rows.

    One scan: each key gets one mergeable sketch per day (``hll_sketch_agg``, merged on the
    map side), the calendar is applied to that small table, and the history days' sketches
    are unioned per key.  ``lg_k = 14`` gives a relative standard error near 0.8 %.
    """
    pair = F.xxhash64(F.col("status"), five_minute_bucket("ts", cfg.bucket))
    daily = compared_feeds(spark, tables, cfg).groupBy("feed", *KEY, F.to_date("ts").alias("day")).agg(
        F.hll_sketch_agg(pair, lg_k).alias("sketch")
    )
    hist = label_days(daily, cfg).filter(F.col("period") > 0)
    merged = hist.groupBy("feed", *KEY).agg(F.hll_union_agg("sketch").alias("sketch"))
    return merged.select("feed", *KEY, F.hll_sketch_estimate("sketch").alias("activity"))
