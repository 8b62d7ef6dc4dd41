"""The impact report: detail per feed, entity scores and the summary.

One plan serves both feeds: their rows are unioned with a ``feed`` column, so every
aggregate runs once over both.  The filtered feed (``pfe`` by default) keeps only its
active request types before bands are judged; the other feed keeps every key.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from impactlens.config import DEFAULT, Grain, ImpactConfig
from impactlens.operators.activity import activity_shares
from impactlens.operators.calendar import RUN_KEYS
from impactlens.operators.detail import METRIC_COLUMNS, band_deviations, detail
from impactlens.operators.profiles import KeyTables, key_profile, key_tables
from impactlens.operators.scores import entity_scores, impact_summary, merge_feed_scores, work_state_flags
from impactlens.plans.inputs import clean_feeds, directory, work_state
from impactlens.session import checkpoint, output_path
from impactlens.sources.published import publish, read_version, version_path

SUMMARY_FEEDS = ("simple", "pfe")


@dataclass(frozen=True)
class Judged:
    """The profile of the keys to be judged and the maxima of their runs."""

    profile: DataFrame
    maxima: DataFrame


def judged_keys(
    rows: DataFrame,
    grain: Grain = Grain.INSTANCE,
    cfg: ImpactConfig = DEFAULT,
    run_keys: Sequence[str] = RUN_KEYS,
    filtered_feeds: Sequence[str] | None = None,
) -> Judged:
    """Profile every key with history; feeds in ``filtered_feeds`` keep only their
    active request types.

    The activity filter and the run maxima need only activity and depth, so they come
    from a light per-key aggregate of the same checkpointed status buckets.  The judged
    keys (one row per key) are checkpointed, so the full profile, with its percentiles,
    is evaluated once, by the final report, and semi-joined to them; only the small
    judged-key table moves for that join, never the profile.
    """
    return judged_keys_from_tables(key_tables(rows, grain, cfg, run_keys), grain, cfg, run_keys, filtered_feeds)


def judged_keys_from_tables(
    kt: KeyTables,
    grain: Grain = Grain.INSTANCE,
    cfg: ImpactConfig = DEFAULT,
    run_keys: Sequence[str] = RUN_KEYS,
    filtered_feeds: Sequence[str] | None = None,
) -> Judged:
    """``judged_keys`` from tables already built by ``profiles.key_tables``.

    ``filtered_feeds`` defaults to ``cfg.filtered_feeds``.
    """
    filtered_feeds = cfg.filtered_feeds if filtered_feeds is None else filtered_feeds
    keys = list(kt.keys)
    light = light_profile(kt)
    shares = activity_shares(light, grain, cfg, run_keys)
    keep = checkpoint(shares.filter(F.col("active") | ~F.col("feed").isin(*filtered_feeds)).select(*keys, "depth"))
    maxima = keep.groupBy(*run_keys).agg(F.max("depth").alias("max_depth"))
    prof = key_profile(kt, cfg).join(keep.select(*keys), keys, "left_semi")
    return Judged(prof, maxima)


def light_profile(kt: KeyTables) -> DataFrame:
    """Per key with history: ``depth`` and ``activity`` straight from the labelled status
    buckets (one row per key, bucket and status), in two local aggregates."""
    keys = list(kt.keys)
    per_period = kt.status_buckets.groupBy(*keys, "period").agg(F.count(F.lit(1)).alias("pairs"))
    hist = F.col("period") > 0
    light = per_period.groupBy(*keys).agg(
        F.count(F.when(hist, F.lit(1))).cast("int").alias("depth"),
        F.coalesce(F.sum(F.when(hist, F.col("pairs"))), F.lit(0)).alias("activity"),
    )
    return light.filter(F.col("depth") > 0)


def feed_details(
    rows: DataFrame,
    grain: Grain = Grain.INSTANCE,
    cfg: ImpactConfig = DEFAULT,
    run_keys: Sequence[str] = RUN_KEYS,
    filtered_feeds: Sequence[str] | None = None,
) -> DataFrame:
    """Detail rows of all feeds in ``rows``, keyed by the run keys and the request key."""
    j = judged_keys(rows, grain, cfg, run_keys, filtered_feeds)
    return detail(j.profile, grain, cfg, run_keys, j.maxima)


def detail_job(
    spark: SparkSession,
    tables: str,
    feed: str,
    grain: Grain = Grain.INSTANCE,
    cfg: ImpactConfig = DEFAULT,
    incident_days: dict[str, str] | None = None,
) -> DataFrame:
    """The detail report of one feed, without the feed column."""
    return feed_details(clean_feeds(spark, tables, (feed,), incident_days, cfg), grain, cfg).drop("feed")


def details_job(
    spark: SparkSession,
    tables: str,
    grain: Grain = Grain.INSTANCE,
    cfg: ImpactConfig = DEFAULT,
    incident_days: dict[str, str] | None = None,
) -> DataFrame:
    """The detail reports of both feeds in one table, with the feed column.

    ``incident_days`` states the incident day of each feed, which limits the scans to
    its calendar (see ``plans.inputs.clean_feeds``); by default each feed's latest day.
    """
    return feed_details(clean_feeds(spark, tables, incident_days=incident_days, cfg=cfg), grain, cfg)


def base_profile_job(spark: SparkSession, tables: str, cfg: ImpactConfig = DEFAULT) -> DataFrame:
    """Per judged key: pooled centres, weekly standard deviations and bands of volume,
    error rate, mean latency, mean success latency and size."""
    from impactlens.operators.bands import count_band, rate_band
    from impactlens.operators.profiles import with_full

    j = judged_keys(clean_feeds(spark, tables), Grain.INSTANCE, cfg)
    p = with_full(j.profile, maxima=j.maxima)
    bands = {
        "total": count_band("total_history", "requests_sd", "full", cfg),
        "error_rate": rate_band("error_rate_history", "error_rate_sd", "full", cfg, cap=True),
        "avg_time": rate_band("avg_time_history", "avg_time_sd", "full", cfg, cap=False),
        "avg_success_time": rate_band("avg_success_time_history", "success_time_sd", "full", cfg, cap=False),
        "avg_size": count_band("avg_size_history", "avg_size_sd", "full", cfg),
    }
    sd = {"total": "requests_sd", "error_rate": "error_rate_sd", "avg_time": "avg_time_sd",
          "avg_success_time": "success_time_sd", "avg_size": "avg_size_sd"}
    cols = []
    for m, (mn, mx) in bands.items():
        cols += [F.col(f"{m}_history"), F.col(f"{m}_target"), F.col(sd[m]).alias(f"{m}_sd"), mn.alias(f"{m}_min"), mx.alias(f"{m}_max")]
    return p.select("feed", *Grain.INSTANCE.key, "depth", "full", *cols)


def band_deviations_job(spark: SparkSession, tables: str, cfg: ImpactConfig = DEFAULT) -> DataFrame:
    """Per judged key of both feeds: the five percentage deviations."""
    j = judged_keys(clean_feeds(spark, tables), Grain.INSTANCE, cfg)
    d = band_deviations(j.profile, cfg, maxima=j.maxima)
    return d.select(
        "feed", *Grain.INSTANCE.key, *[c for c in METRIC_COLUMNS if c.endswith("_delta_pct")]
    )


def anomaly_flags_job(spark: SparkSession, tables: str, cfg: ImpactConfig = DEFAULT) -> DataFrame:
    """Per judged key of both feeds: raw and adjusted flags with the volume gate."""
    d = details_job(spark, tables, Grain.INSTANCE, cfg)
    return d.select("feed", *Grain.INSTANCE.key, "anomaly", "anomaly_adj", "total_history", "entity_total_max", "total_in_stat")


def entity_scores_job(spark: SparkSession, tables: str, grain: Grain = Grain.INSTANCE, cfg: ImpactConfig = DEFAULT) -> DataFrame:
    """Per feed and entity: mean adjusted flag over its keys (nulls skipped)."""
    return entity_scores(details_job(spark, tables, grain, cfg), grain)


def feed_score_merge_job(spark: SparkSession, tables: str, grain: Grain = Grain.INSTANCE, cfg: ImpactConfig = DEFAULT) -> DataFrame:
    """Per entity: the score of each feed side by side, null where a feed lacks it."""
    return merge_feed_scores(entity_scores_job(spark, tables, grain, cfg), grain, SUMMARY_FEEDS)


def summary_from_details(spark: SparkSession, tables: str, details: DataFrame, grain: Grain) -> DataFrame:
    merged = merge_feed_scores(entity_scores(details, grain), grain, SUMMARY_FEEDS)
    state = work_state_flags(work_state(spark, tables), grain)
    return impact_summary(merged, state, directory(spark, tables), grain, SUMMARY_FEEDS)


def impact_summary_job(
    spark: SparkSession,
    tables: str,
    grain: Grain = Grain.INSTANCE,
    cfg: ImpactConfig = DEFAULT,
    incident_days: dict[str, str] | None = None,
) -> DataFrame:
    """Per entity: home datacenter, day and biweek state and the score of each feed."""
    return summary_from_details(spark, tables, details_job(spark, tables, grain, cfg, incident_days), grain)


def impact_report_job(
    spark: SparkSession, tables: str, grain: Grain = Grain.INSTANCE, cfg: ImpactConfig = DEFAULT, out: str | None = None
) -> DataFrame:
    """End-to-end run: publish the detail reports of both feeds and the summary, return
    the summary.

    The details of both feeds are computed in one plan and published first, partitioned
    by feed; the summary is then built from the published details, which cuts the
    lineage so nothing upstream is computed twice.  Each run publishes new versions
    (see ``sources.published``).
    """
    return publish_report(spark, tables, grain, cfg, out or output_path(spark, f"impact_report_{grain.value}"))[0]


def publish_report(spark: SparkSession, tables: str, grain: Grain, cfg: ImpactConfig, out: str) -> tuple[DataFrame, DataFrame]:
    """Publish the details, then the summary built from them; return summary and details."""
    v = publish(details_job(spark, tables, grain, cfg), f"{out}/detail", partition_by=("feed",))
    details = read_version(spark, f"{out}/detail", v)
    s = publish(summary_from_details(spark, tables, details, grain), f"{out}/summary")
    return read_version(spark, f"{out}/summary", s), details


def report_export_job(
    spark: SparkSession, tables: str, grain: Grain = Grain.INSTANCE, cfg: ImpactConfig = DEFAULT, out: str | None = None
) -> DataFrame:
    """Export the summary and both detail reports as three CSV datasets with a header,
    sorted by key.  Each export is a new version of each dataset, which replaces the
    earlier export for readers.  Returns one row per dataset with its path and the
    number of rows read back from it."""
    out = out or output_path(spark, f"report_export_{grain.value}")
    summary, detail = publish_report(spark, tables, grain, cfg, output_path(spark, f"impact_report_{grain.value}"))
    frames = {
        "summary": (summary, grain.entity),
        "simple": (detail.filter(F.col("feed") == "simple").drop("feed"), grain.key),
        "pfe": (detail.filter(F.col("feed") == "pfe").drop("feed"), grain.key),
    }
    # Outer spaces belong to the keys.
    csv = {"header": "true", "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}
    manifest = None
    for name, (df, keys) in frames.items():
        version = publish(df.orderBy(*keys), f"{out}/{name}", fmt="csv", options=csv)
        path = version_path(f"{out}/{name}", version)
        back = read_version(spark, f"{out}/{name}", version, fmt="csv", options=csv)
        row = back.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("dataset"), F.lit(path).alias("path"), "rows")
        manifest = row if manifest is None else manifest.unionByName(row)
    return manifest


def detail_pfe_job(spark: SparkSession, tables: str) -> DataFrame:
    """Detail report of the filtered feed (active request types only), instance grain."""
    return detail_job(spark, tables, "pfe", Grain.INSTANCE)


def detail_simple_job(spark: SparkSession, tables: str) -> DataFrame:
    """Detail report of the unfiltered feed, instance grain."""
    return detail_job(spark, tables, "simple", Grain.INSTANCE)


def detail_pfe_pod_job(spark: SparkSession, tables: str) -> DataFrame:
    """Detail report of the filtered feed keyed by datacenter, instance and request type."""
    return detail_job(spark, tables, "pfe", Grain.POD)


def detail_simple_pod_job(spark: SparkSession, tables: str) -> DataFrame:
    """Detail report of the unfiltered feed keyed by datacenter, instance and request type."""
    return detail_job(spark, tables, "simple", Grain.POD)


def impact_summary_pod_job(spark: SparkSession, tables: str) -> DataFrame:
    """Impact summary per datacenter and instance."""
    return impact_summary_job(spark, tables, Grain.POD)


def impact_report_pod_job(spark: SparkSession, tables: str) -> DataFrame:
    """End-to-end impact run at datacenter grain."""
    return impact_report_job(spark, tables, Grain.POD)
