"""Analyses checked against brute-force pandas versions, exact values or round trips."""

import datetime as dt
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from compare import assert_same_rows
from impactlens.config import ImpactConfig
from impactlens.plans import analysis, calendar_jobs, latency_jobs, profile_jobs, report
from impactlens.plans.inputs import clean_feeds
from impactlens.session import output_path
from impactlens.sources.published import read_latest
from rows import log_rows, ts


@pytest.fixture(scope="module")
def small(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="module")
def mid(data_root):
    return os.path.join(data_root, "sf0.01")


def test_backfill_of_a_day_is_its_summary(spark, small):
    last = clean_feeds(spark, small).agg(F.max(F.to_date("ts"))).first()[0]
    back = analysis.daily_impact_backfill_job(spark, small, str(last - dt.timedelta(days=2)), str(last)).cache()
    summary = report.impact_summary_job(spark, small, incident_days={"pfe": str(last), "simple": str(last)})
    assert_same_rows(back.filter(F.col("incident_day") == last).select(*summary.columns).toPandas(), summary.toPandas())
    assert {r[0] for r in back.select("incident_day").distinct().collect()} <= {last - dt.timedelta(days=n) for n in range(3)}
    assert back.filter((F.col("incident_day") == last) & (F.col("target_rows_pfe") > 0) & (F.col("history_weeks_pfe") == 8)).count() > 0


def _weekly(spark, tables):
    return profile_jobs.weekly_metrics_job(spark, tables).toPandas()


def test_iterative_band_trim_matches_brute_force(spark, small):
    got = analysis.iterative_band_trim_job(spark, small).toPandas().set_index(["feed", "instance", "request_type"])
    weekly = _weekly(spark, small)
    for key, g in weekly.groupby(["feed", "instance", "request_type"]):
        kept = list(g["requests"].astype(float))
        iterations = 0
        while True:
            m = np.mean(kept)
            sd = np.std(kept, ddof=1) if len(kept) > 1 else 0.0
            nxt = [x for x in kept if m - 2 * sd <= x <= m + 2 * sd]
            iterations += 1
            if len(nxt) == len(kept):
                break
            kept = nxt
        row = got.loc[key]
        assert row["weeks_kept"] == len(kept), key
        assert row["trimmed_history"] == pytest.approx(np.mean(kept)), key
        assert row["iterations"] == iterations, key


def test_volume_forecast_matches_brute_force(spark):
    # made-up rows: two keys, three history weeks, slots with and without traffic
    rows = []
    vols = {"2024-01-09": [4, 0], "2024-01-16": [6, 3], "2024-01-23": [8, 0]}
    for day, (a, b) in vols.items():
        rows.append(("dc1", ts(day, "10:00:00"), "A", "x", 200, a, 1.0, 1.0))
        if b:
            rows.append(("dc1", ts(day, "10:05:00"), "A", "x", 200, b, 1.0, 1.0))
    rows.append(("dc1", ts("2024-01-30", "10:00:00"), "A", "x", 200, 30, 1.0, 1.0))
    rows.append(("dc1", ts("2024-01-29", "23:55:00"), "A", "x", 200, 2, 1.0, 1.0))
    df = log_rows(spark, rows, "simple")
    got = {r["slot"].strftime("%d %H:%M"): r for r in analysis.volume_forecast(df).collect()}
    assert set(got) == {"30 10:00", "30 10:05", "29 23:55"}
    a = got["30 10:00"]
    assert a["forecast"] == pytest.approx(6.0) and a["spread"] == pytest.approx(max(2.0, np.sqrt(6.0)))
    assert a["score"] == pytest.approx((30 - 6.0) / max(2.0, np.sqrt(6.0))) and a["breach"]
    b = got["30 10:05"]
    assert b["actual"] == 0 and b["forecast"] == pytest.approx(1.0)
    assert b["spread"] == pytest.approx(max(np.std([0, 3, 0], ddof=1), 1.0))
    c = got["29 23:55"]
    assert c["forecast"] == 0.0 and c["spread"] == 1.0 and c["score"] == pytest.approx(2.0)


def test_approx_activity_within_five_percent(spark, mid):
    approx = analysis.approx_activity_counts_job(spark, mid).toPandas().set_index(["feed", "instance", "request_type"])
    from impactlens.operators.profiles import key_profile, key_tables
    from impactlens.plans.inputs import clean_feeds

    exact = key_profile(key_tables(clean_feeds(spark, mid)), with_percentiles=False).select(
        "feed", "instance", "request_type", "activity").toPandas().set_index(["feed", "instance", "request_type"])
    assert set(approx.index) == set(exact.index)
    err = (approx["activity"] - exact.loc[approx.index, "activity"]).abs() / exact.loc[approx.index, "activity"]
    assert (err <= 0.05).mean() >= 0.99


def test_approx_latency_percentile_within_rank_error(spark, mid):
    approx = latency_jobs.approx_latency_percentiles_job(spark, mid).toPandas().set_index(["feed", "instance", "request_type"])
    b = latency_jobs.bucket_latency_job(spark, mid).toPandas()
    b["scope"] = np.where(b["period"] > 0, "history", "target")
    checked = 0
    for (feed, inst, rt, scope), g in b.groupby(["feed", "instance", "request_type", "scope"]):
        if (feed, inst, rt) not in approx.index:
            continue
        lo, hi = np.percentile(g["latency"], [74, 76])
        v = approx.loc[(feed, inst, rt), f"time_{scope}"]
        assert lo - 1e-9 <= v <= hi + 1e-9, (feed, inst, rt, scope, lo, v, hi)
        checked += 1
    assert checked > len(approx)


def test_top_impacted_instances_and_roll_ups(spark, small):
    d = report.details_job(spark, small).toPandas()
    scores = d.groupby(["feed", "instance"]).agg(score=("anomaly_adj", "mean"), flagged=("anomaly_adj", "sum")).reset_index()
    top = analysis.top_impacted_instances_job(spark, small, top=3).toPandas()
    for feed, g in scores.dropna(subset=["score"]).groupby("feed"):
        want = g.sort_values(["score", "flagged", "instance"], ascending=[False, False, True]).head(3)
        got = top[top["feed"] == feed].sort_values("rank")
        assert list(got["instance"]) == list(want["instance"])
        for _, row in got.iterrows():
            flagged = sorted(d[(d["feed"] == feed) & (d["instance"] == row["instance"]) & (d["anomaly_adj"] == 1)]["request_type"])
            assert list(row["flagged_request_types"]) == flagged
    rt = analysis.request_type_impact_job(spark, small).toPandas().set_index(["feed", "request_type"])
    want = d.groupby(["feed", "request_type"]).agg(instances=("instance", "size"), flagged=("anomaly", "sum"))
    assert (rt.loc[want.index, "instances"] == want["instances"]).all()
    assert (rt.loc[want.index, "flagged"] == want["flagged"]).all()
    cross = analysis.cross_feed_flags_job(spark, small).toPandas()
    both = cross[cross["flagged_in"] == "both"]
    assert ((both["anomaly_adj_pfe"] == 1) & (both["anomaly_adj_simple"] == 1)).all()
    s = report.impact_summary_job(spark, small).toPandas()
    dc = analysis.datacenter_impact_job(spark, small).toPandas()
    assert dc["instances"].sum() == len(s)


def test_adjusted_flag_implies_raw_flag(spark, mid):
    d = report.details_job(spark, mid)
    assert d.filter((F.col("anomaly_adj") == 1) & (F.col("anomaly") == 0)).count() == 0
    flags = {r[0] for r in d.select(F.coalesce(F.col("anomaly_adj").cast("string"), F.lit("null"))).distinct().collect()}
    assert flags == {"0", "1", "null"}


def test_report_export_round_trip(spark, small):
    manifest = {r["dataset"]: r for r in report.report_export_job(spark, small).collect()}
    assert set(manifest) == {"summary", "simple", "pfe"}
    back = spark.read.option("header", "true").csv(manifest["summary"]["path"])
    summary = report.impact_summary_job(spark, small)
    assert back.columns == summary.columns
    assert back.count() == summary.count() == manifest["summary"]["rows"]
    pfe = report.detail_pfe_job(spark, small)
    assert manifest["pfe"]["rows"] == pfe.count()


def test_ingest_quarantines_invalid_rows(spark, data_root):
    odd = os.path.join(data_root, "odd")
    clean = calendar_jobs.request_log_ingest(spark, odd).count()
    bad = read_latest(spark, output_path(spark, "request_log", "quarantine"))
    raw = spark.read.parquet(os.path.join(odd, "pfe_requests.parquet")).count() + spark.read.parquet(
        os.path.join(odd, "simple_requests.parquet")).count()
    assert clean + bad.count() == raw
    assert bad.filter(F.col("failed_column").isNull()).count() == 0
    # a rerun replaces the published table instead of appending to it
    assert calendar_jobs.request_log_ingest(spark, odd).count() == clean


def test_strict_period_labels_fail_on_days_outside_the_calendar(spark, small):
    labels = calendar_jobs.period_label_job(spark, small)
    outside = labels.filter(F.col("period").isNull()).count()
    if outside:
        with pytest.raises(Exception, match="outside the comparison calendar"):
            calendar_jobs.period_label_job(spark, small, ImpactConfig(strict=True)).collect()
