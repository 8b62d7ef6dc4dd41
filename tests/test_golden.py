"""The golden scenario: one instance, eleven request types, hand-derived results.

History days are three Tuesdays (2024-01-09, 01-16, 01-23), the target is 2024-01-30,
and every row is stamped 10:00.  Unless stated, status is 200, latency is 1 per request
and size is 10 per request.
"""

import pytest

from impactlens.config import Grain
from impactlens.plans.report import feed_details
from rows import log_rows, ts

HIST = ["2024-01-09", "2024-01-16", "2024-01-23"]
TARGET = "2024-01-30"


def row(day, rt, requests, status=200, latency=1.0, size=10.0):
    return ("dc1", ts(day), "A", rt, status, requests, latency * requests, size * requests)


def scenario():
    rows = []
    for day, n in zip(HIST, [90, 100, 110]):
        rows += [row(day, "steady", n), row(day, "drop", n), row(day, "gone", n)]
    rows += [row(TARGET, "steady", 105), row(TARGET, "drop", 40)]
    for day, lat in zip(HIST, [1.0, 2.0, 3.0]):
        rows.append(row(day, "slow", 100, latency=lat))
    rows.append(row(TARGET, "slow", 100, latency=9.0))
    for day in HIST:
        rows.append(row(day, "fast", 100, latency=0.125))
    rows.append(row(TARGET, "fast", 100, latency=0.5))
    for day in HIST:
        rows.append(row(day, "newerr", 100))
    rows += [row(TARGET, "newerr", 95), row(TARGET, "newerr", 5, status=400)]
    for day in HIST:
        rows += [row(day, "errs", 75), row(day, "errs", 25, status=500)]
    rows += [row(TARGET, "errs", 70), row(TARGET, "errs", 30, status=500)]
    for day in HIST:
        rows.append(row(day, "down", 100, status=500))
    rows.append(row(TARGET, "down", 100, status=500))
    rows.append(row("2024-01-23", "sparse", 100))
    for day in HIST:
        rows.append(row(day, "tiny", 5))
    rows.append(row(TARGET, "tiny", 50))
    rows.append(row(TARGET, "fresh", 100))
    return rows


# request type -> (deciding delta column, delta, anomaly, anomaly_adj)
EXPECTED = {
    "steady": ("total_delta_pct", 0.0, 0, 0),
    "drop": ("total_delta_pct", -50.0, 1, 1),
    "gone": ("total_delta_pct", -100.0, 1, 1),
    "slow": ("total_time_delta_pct", 100.0, 1, 1),
    "fast": ("total_time_delta_pct", 300.0, 1, 0),
    "newerr": ("error_rate_delta_pct", 100.0, 1, 1),
    "errs": ("error_rate_delta_pct", 20.0, 1, 0),
    "down": ("error_rate_delta_pct", 0.0001000001, 1, 1),
    "sparse": ("total_delta_pct", 0.0, 0, 0),
    "tiny": ("total_delta_pct", 900.0, 1, None),
}


@pytest.fixture(scope="module")
def details(spark):
    simple = log_rows(spark, scenario(), "simple")
    pfe = log_rows(spark, scenario(), "pfe")
    d = feed_details(simple.unionByName(pfe), Grain.INSTANCE)
    return {(r["feed"], r["request_type"]): r for r in d.collect()}


def test_unfiltered_feed_matches_hand_derivation(details):
    got = {rt for (feed, rt) in details if feed == "simple"}
    assert got == set(EXPECTED)
    for rt, (col, delta, anomaly, adj) in EXPECTED.items():
        r = details[("simple", rt)]
        assert r[col] == pytest.approx(delta, abs=1e-6), rt
        assert r["anomaly"] == anomaly, rt
        assert r["anomaly_adj"] == adj, rt
        assert r["entity_total_max"] == pytest.approx(100.0)


def test_bands_of_the_golden_keys(details):
    steady = details[("simple", "steady")]
    assert (steady["total_min"], steady["total_max"]) == pytest.approx((80.0, 120.0))
    slow = details[("simple", "slow")]
    assert (slow["total_time_history"], slow["total_time_min"], slow["total_time_max"]) == pytest.approx((2.5, 0.5, 4.5))
    fast = details[("simple", "fast")]
    assert (fast["total_time_min"], fast["total_time_max"]) == pytest.approx((0.125, 0.125))
    down = details[("simple", "down")]
    assert down["error_rate_min"] == pytest.approx(1.0)
    assert down["error_rate_max"] == pytest.approx(0.999999)
    assert down["success_time_history"] == 0.0 and down["success_time_max"] == 0.0
    sparse = details[("simple", "sparse")]
    assert (sparse["total_min"], sparse["total_max"]) == pytest.approx((0.0, 100.0))
    tiny = details[("simple", "tiny")]
    assert tiny["total_in_stat"] is False


def test_filtered_feed_drops_the_rare_key(details):
    got = {rt for (feed, rt) in details if feed == "pfe"}
    assert got == set(EXPECTED) - {"sparse"}


def test_pod_grain_with_one_pod_agrees(spark, details):
    d = feed_details(log_rows(spark, scenario(), "simple"), Grain.POD)
    for r in d.collect():
        assert r["dc"] == "dc1"
        ref = details[("simple", r["request_type"])]
        assert r["anomaly"] == ref["anomaly"] and r["anomaly_adj"] == ref["anomaly_adj"]
        assert r["total_delta_pct"] == pytest.approx(ref["total_delta_pct"])


def test_configuration_reaches_the_report(spark):
    from impactlens.config import ImpactConfig

    pfe = log_rows(spark, scenario(), "pfe")
    unfiltered = feed_details(pfe, Grain.INSTANCE, ImpactConfig(filtered_feeds=()))
    assert "sparse" in {r["request_type"] for r in unfiltered.collect()}
    p50 = {r["request_type"]: r for r in feed_details(log_rows(spark, scenario(), "simple"), Grain.INSTANCE,
                                                      ImpactConfig(latency_percentile=50.0)).collect()}
    slow = p50["slow"]
    assert (slow["total_time_history"], slow["total_time_max"]) == pytest.approx((2.0, 4.0))
    assert slow["total_time_min"] == pytest.approx(1e-6)
    assert slow["total_time_delta_pct"] == pytest.approx(125.0)
