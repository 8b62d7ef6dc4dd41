"""Latency percentiles of any range of days, from stored daily summaries.

The log is summed once, as it arrives.  A summary holds an instance's requests and time in
each 5-minute slot of a day: 288 slots at most, whatever the traffic.  Sums can be added up, so a
day may arrive in several loads, and a later day never needs the earlier ones again.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from impactlens.config import DEFAULT, ImpactConfig
from impactlens.functions.columns import five_minute_bucket, safe_div
from impactlens.plans.inputs import clean_feeds
from impactlens.session import output_path
from impactlens.sources.published import new_id

#: Size of the quantile sketches: ranks are within about half a percent.
SKETCH_SIZE = 800


def add_to_summaries(rows: DataFrame, store: str, cfg: ImpactConfig = DEFAULT) -> None:
    """Summarise clean log rows and add them to the store, below ``store``.

    Each call writes a folder of its own and reads nothing that is stored.
    """
    slots = rows.groupBy("feed", "instance", five_minute_bucket("ts", cfg.bucket).alias("slot")).agg(
        F.sum("requests").alias("requests"), F.sum("total_time").alias("total_time")
    )
    days = slots.groupBy("feed", "instance", F.to_date("slot").alias("day")).agg(F.collect_list(F.struct("slot", "requests", "total_time")).alias("slots"))
    days.write.parquet(f"{store}/load={new_id()}")


def latency_of_ranges(spark: SparkSession, store: str, lengths: Sequence[int] = (7, 28, 56), cfg: ImpactConfig = DEFAULT) -> DataFrame:
    """The latency percentile of each instance over the ``lengths`` days up to each of its days.

    Every 5-minute slot counts as one latency.  Each day becomes one quantile sketch, and the
    sketches of a range are merged; no range reads slots again.
    """
    slots = spark.read.parquet(store).select("feed", "instance", "day", F.explode("slots").alias("s")).groupBy("feed", "instance", "day", "s.slot").agg(
        safe_div(F.sum("s.total_time"), F.sum("s.requests")).alias("latency")
    )
    sketch = F.kll_sketch_agg_double("latency", F.lit(SKETCH_SIZE))
    days = slots.groupBy("feed", "instance", "day").agg(sketch.alias("sketch"), F.count("*").alias("n")).withColumn("at", F.unix_date("day"))
    until = W.partitionBy("feed", "instance").orderBy("at")
    ranges = []
    for n in lengths:
        within = until.rangeBetween(1 - n, 0)
        merged = F.kll_merge_agg_double("sketch", F.lit(SKETCH_SIZE)).over(within)
        ranges.append(F.struct(F.lit(n).alias("days"), F.sum("n").over(within).alias("slots"), merged.alias("sketch")))
    each = days.withColumn("ranges", F.array(*ranges)).select("feed", "instance", F.col("day").alias("last_day"), F.explode("ranges").alias("r"))
    percentile = F.kll_sketch_get_quantile_double("r.sketch", F.lit(cfg.quantile))
    return each.select("feed", "instance", "last_day", "r.days", "r.slots", percentile.alias(f"latency_p{cfg.latency_percentile:.0f}"))


def latency_by_range_job(spark: SparkSession, tables: str, cfg: ImpactConfig = DEFAULT) -> DataFrame:
    """Store the daily summaries of both feeds and answer the ranges of 7, 28 and 56 days."""
    store = output_path(spark, "latency_summaries", new_id())
    add_to_summaries(clean_feeds(spark, tables), store, cfg)
    return latency_of_ranges(spark, store, cfg=cfg)
