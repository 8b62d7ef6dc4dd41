"""When an incident began for each instance, and the few groups that explain its errors."""

from __future__ import annotations

from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from impactlens.config import DEFAULT, Grain, ImpactConfig
from impactlens.functions.columns import five_minute_bucket, is_error, safe_div
from impactlens.operators.calendar import label_days
from impactlens.plans.inputs import compared_feeds
from impactlens.session import checkpoint, together

#: What a slot gains for each metric: how far it lies beyond twice, or below half, of what is usual.
GAINS = {
    "errors": "errors - 2 * requests * usual_error_rate",
    "latency": "time - 2 * requests * usual_latency",
    "surge": "requests - 2 * usual_requests",
    "drop": "usual_requests / 2 - requests",
}
#: Gains are summed as whole millionths, so that equal runs compare as equal.
MILLION = 1_000_000
#: Slots in one task.  Each becomes up to nine rows, which are sorted with their running sums.
SLOTS_PER_TASK = 50_000


def slots_of_spans(spark: SparkSession, tables: str, cfg: ImpactConfig) -> DataFrame:
    """Every slot that an instance has rows in during any span, for the target and each of its weeks.

    A span is the two target days or the same two days of an earlier week.  ``slot`` counts
    buckets from its start.  Only instances seen in as many weeks as any other are here.
    """
    slots = compared_feeds(spark, tables, cfg).groupBy("feed", "instance", five_minute_bucket("ts", cfg.bucket).alias("bucket")).agg(
        F.sum("requests").alias("requests"), F.sum("total_time").alias("time"), F.sum(F.when(is_error("status"), F.col("requests")).otherwise(0)).alias("errors")
    )
    slots = together(label_days(slots.withColumn("day", F.to_date("bucket")), cfg), "feed", "instance", rows_per_task=SLOTS_PER_TASK)
    first_day = F.date_sub("incident_day", F.col("period") + cfg.window_days - 1)
    slots = slots.withColumn("slot", F.timestamp_diff("MINUTE", first_day.cast("timestamp_ntz"), F.col("bucket")))
    past = lambda c: F.coalesce(F.sum(F.when(F.col("period") > 0, F.col(c))), F.lit(0))
    usual = slots.groupBy("feed", "instance").agg(
        safe_div(past("errors"), past("requests")).alias("usual_error_rate"),
        safe_div(past("time"), past("requests")).alias("usual_latency"),
        F.collect_set(F.when(F.col("period") > 0, F.col("period"))).alias("weeks"),
    )
    most = usual.groupBy("feed").agg(F.max(F.size("weeks")).alias("most"))
    usual = usual.join(F.broadcast(most), "feed").filter((F.size("weeks") == F.col("most")) & (F.col("most") > 0))
    seen = F.map_from_entries(F.collect_list(F.struct("period", F.struct("requests", "time", "errors"))))
    by_slot = slots.groupBy("feed", "instance", "slot").agg(past("requests").alias("before"), seen.alias("seen"), F.max("incident_day").alias("incident_day"))
    every = by_slot.join(usual, ["feed", "instance"]).withColumn("period", F.explode(F.concat(F.array(F.lit(0)), "weeks")))
    now = F.try_element_at("seen", F.col("period"))
    value = lambda c: F.coalesce(now[c], F.lit(0)).cast("double").alias(c)
    return every.select(
        "feed", "instance", "period", "slot", "incident_day", value("requests"), value("time"), value("errors"),
        (F.col("before") / F.size("weeks")).alias("usual_requests"), "usual_error_rate", "usual_latency",
    )


def best_runs(slots: DataFrame) -> DataFrame:
    """For each span and metric, the run of consecutive slots with the largest sum of gains.

    ``run`` has its sum (0 at least), first and last slot.  Of equal sums the shortest run
    counts, then the earliest.  Slots without a row have no gain.

    The best run that ends in a slot starts after the lowest sum of gains so far, the latest
    one of these; so one sorted pass over a span is enough.
    """
    span = W.partitionBy("feed", "instance", "period").orderBy("slot")
    x = slots
    for metric, gain in GAINS.items():
        x = x.withColumn(metric, F.round(F.round(F.expr(gain), 6) * MILLION).cast("long"))
    for metric in GAINS:
        total = F.sum(metric).over(span.rowsBetween(W.unboundedPreceding, 0))
        x = x.withColumn(f"{metric}_to", total)
    for metric in GAINS:
        lowest = F.min(F.struct((F.col(f"{metric}_to") - F.col(metric)).alias("sum"), (-F.col("slot")).alias("start"))).over(span.rowsBetween(W.unboundedPreceding, 0))
        x = x.withColumn(f"{metric}_from", lowest)

    def best(metric: str) -> Column:
        start, end = -F.col(f"{metric}_from.start"), F.col("slot")
        run = F.struct((F.col(f"{metric}_to") - F.col(f"{metric}_from.sum")).alias("gain"), (start - end).alias("shortness"), (-start).alias("start"))
        return F.max(run).alias(metric)

    found = x.groupBy("feed", "instance", "period", "incident_day").agg(*[best(m) for m in GAINS])
    each = F.explode(F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).alias("run")) for m in GAINS]))
    first = -F.col("of.run.start")
    return found.select("feed", "instance", "period", "incident_day", each.alias("of")).select(
        "feed", "instance", "period", "incident_day", "of.metric",
        F.greatest(F.col("of.run.gain"), F.lit(0)).alias("gain"), first.alias("first"), (first - F.col("of.run.shortness")).alias("last"),
    )


def incident_onset_job(spark: SparkSession, tables: str, cfg: ImpactConfig = DEFAULT) -> DataFrame:
    """When the failures, latency, surge or loss of traffic of each instance began and ended.

    Nothing is reported where traffic behaves as usual: the best run of the target days must
    gain more than twice the limit set by the best runs of the weeks before, their mean plus
    two standard deviations.
    """
    runs = best_runs(slots_of_spans(spark, tables, cfg))
    past = F.when(F.col("period") > 0, F.col("gain") / MILLION)
    limit = F.avg(past) + cfg.band_sigmas * F.coalesce(F.stddev_samp(past), F.lit(0.0))
    target = F.max(F.when(F.col("period") == 0, F.struct("gain", "first", "last", "incident_day")))
    judged = runs.groupBy("feed", "instance", "metric").agg(target.alias("run"), limit.alias("gain_limit")).withColumn("gain", F.col("run.gain") / MILLION)
    start = F.date_sub("run.incident_day", cfg.window_days - 1).cast("timestamp_ntz")
    width = F.expr(f"interval {cfg.bucket}")
    return judged.filter(F.col("gain") > 2 * F.col("gain_limit")).select(
        "feed", "instance", "metric",
        F.timestamp_add("MINUTE", F.col("run.first"), start).alias("started_at"),
        (F.timestamp_add("MINUTE", F.col("run.last"), start) + width).alias("ended_at"),
        "gain", "gain_limit",
    )


COVER = "feed string, step int, dc string, instance string, request_type string, errors_target long, errors_history double, excess double, covered double"


def error_cover_job(spark: SparkSession, tables: str, cfg: ImpactConfig = DEFAULT, share_percent: int = 80) -> DataFrame:
    """The few groups that together explain most of the target days' extra failed requests.

    A group shares the values of some, all or none of datacenter, instance and request type.
    Groups are picked one after the other: each time the one whose errors exceed twice the
    usual ones by most, counting only what no earlier pick holds.  Picks end when they hold
    ``share_percent`` of the feed's extra errors, or when no group stands out any more.

    The log is summed to one row for each key first.  Each pick is one pass over that table,
    and only the picks come to the driver.
    """
    parts = Grain.POD.key
    errors = F.sum(F.when(is_error("status"), F.col("requests")).otherwise(0))
    days = label_days(compared_feeds(spark, tables, cfg).groupBy("feed", *parts, F.to_date("ts").alias("day")).agg(errors.alias("errors")), cfg)
    during = lambda when: F.coalesce(F.sum(F.when(when, F.col("errors"))), F.lit(0))
    weeks = {r["feed"]: r["n"] for r in days.groupBy("feed").agg(F.count_distinct(F.when(F.col("period") > 0, F.col("period"))).alias("n")).collect()}
    keys = days.groupBy("feed", *parts).agg(during(F.col("period") == 0).alias("target"), during(F.col("period") > 0).alias("history"))
    keys = checkpoint(keys.filter("target > 0 or history > 0"), keep_partitioning=False)

    # Whole numbers, so that ties are ties: all counts times the weeks of the feed.
    scale = {feed: max(1, n) for feed, n in weeks.items()}
    past = {feed: int(n > 0) for feed, n in weeks.items()}
    extra = lambda feed, r: r["target"] * scale[feed] - r["history"] * past[feed]
    whole = {r["feed"]: extra(r["feed"], r) for r in keys.groupBy("feed").agg(F.sum("target").alias("target"), F.sum("history").alias("history")).collect()}
    open_feeds = {feed for feed, n in whole.items() if n > 0}
    held, picks = dict.fromkeys(whole, 0), []
    sets = [[F.col(c) for c in ("feed", *used)] for n in range(len(parts) + 1) for used in combinations(parts, n)]
    weeks_of = F.create_map(*[F.lit(x) for pair in scale.items() for x in pair]) if scale else F.lit(None)
    while open_feeds:
        left = keys.filter(F.col("feed").isin(sorted(open_feeds)))
        for p in picks:
            same = [F.col(c) == F.lit(p[c]) for c in ("feed", *parts) if p[c] is not None]
            left = left.filter(~reduce(Column.__and__, same))
        groups = left.groupingSets(sets, "feed", *parts).agg(F.sum("target").alias("target"), F.sum("history").alias("history"))
        stands_out = F.col("target") * weeks_of[F.col("feed")] - 2 * F.col("history")
        named = sum((F.col(c).isNotNull().cast("int") for c in parts), F.lit(0))
        best = F.min(F.struct((-stands_out).alias("score"), named.alias("named"), *parts, "target", "history")).alias("best")
        found = {r["feed"]: r["best"] for r in groups.groupBy("feed").agg(best).collect() if r["best"]["score"] < 0}
        for feed in sorted(open_feeds):
            if feed not in found:
                open_feeds.discard(feed)
                continue
            r = found[feed]
            held[feed] += extra(feed, r)
            usual = r["history"] * past[feed] / scale[feed]
            step = 1 + sum(p["feed"] == feed for p in picks)
            picks.append({
                "feed": feed, "step": step, **{c: r[c] for c in parts}, "errors_target": r["target"], "errors_history": usual,
                "excess": r["target"] - usual, "covered": held[feed] / whole[feed],
            })
            if 100 * held[feed] >= share_percent * whole[feed]:
                open_feeds.discard(feed)
    return spark.createDataFrame([tuple(p.values()) for p in picks], COVER)
