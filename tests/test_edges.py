"""One small case per rule of the calendar, bands, filters, flags and joins."""

import datetime as dt

import pytest

from impactlens.config import Grain, ImpactConfig
from impactlens.functions.columns import parse_flag
from impactlens.operators.activity import activity_shares
from impactlens.operators.buckets import log_buckets
from impactlens.operators.calendar import label_periods
from impactlens.operators.profiles import key_profile, key_tables
from impactlens.plans.report import feed_details
from impactlens.sources.request_logs import clean_requests
from rows import log_rows, ts


def r(day, rt="x", requests=10, status=200, time=10.0, size=100.0, inst="A", dc="dc1", at="10:00:00"):
    return (dc, ts(day, at), inst, rt, status, requests, time, size)


def test_buckets_are_left_closed(spark):
    rows = log_rows(spark, [r("2024-01-30", at="10:04:59"), r("2024-01-30", at="10:05:00")], "simple")
    got = sorted(x["bucket"].strftime("%H:%M") for x in log_buckets(rows).collect())
    assert got == ["10:00", "10:05"]


def test_period_labels_and_outside_days(spark):
    days = {0: "2024-01-30", 1: "2024-01-29", 7: "2024-01-23", 8: "2024-01-22", 57: "2023-12-04",
            2: "2024-01-28", 6: "2024-01-24", 63: "2023-11-28"}
    rows = log_rows(spark, [r(d) for d in days.values()], "simple")
    lab = {x["offset"]: x["period"] for x in label_periods(rows).collect()}
    assert lab == {0: 0, 1: 0, 7: 7, 8: 7, 57: 56}
    with pytest.raises(Exception, match="outside the comparison calendar"):
        label_periods(rows, ImpactConfig(strict=True)).collect()


def test_null_keys_dropped_and_null_measures_zero(spark):
    rows = log_rows(
        spark,
        [
            (None, ts("2024-01-30"), "A", "x", 200, 1, 1.0, 1.0),
            ("dc1", ts("2024-01-30"), "A", "x", 200, None, float("nan"), None),
            ("dc1", ts("2024-01-30"), "A", "x", None, 3, 1.0, 1.0),
        ],
        "simple",
    )
    got = clean_requests(rows).collect()
    assert len(got) == 1
    assert (got[0]["requests"], got[0]["total_time"], got[0]["total_size"]) == (0, 0.0, 0.0)


def test_unweighted_percentile_and_zero_request_bucket(spark):
    hist = [r("2024-01-23", requests=n, time=lat * n, at=f"10:{5 * i:02d}:00") for i, (n, lat) in
            enumerate([(1, 1.0), (50, 2.0), (3, 3.0), (200, 4.0)])]
    hist.append(r("2024-01-23", requests=0, time=0.0, at="11:00:00"))
    rows = log_rows(spark, hist + [r("2024-01-30")], "simple")
    p = key_profile(key_tables(rows)).collect()[0]
    # latencies 0 (empty bucket), 1, 2, 3, 4: p75 at position 3 is 3
    assert p["p_time_history"] == pytest.approx(3.0)
    rows2 = log_rows(spark, hist[:4] + [r("2024-01-30")], "simple")
    assert key_profile(key_tables(rows2)).collect()[0]["p_time_history"] == pytest.approx(3.25)


def test_error_rate_centre_is_pooled(spark):
    rows = [r("2024-01-23", requests=9), r("2024-01-23", requests=1, status=500),
            r("2024-01-16", requests=63), r("2024-01-16", requests=27, status=500), r("2024-01-30")]
    p = key_profile(key_tables(log_rows(spark, rows, "simple"))).collect()[0]
    assert p["error_rate_history"] == pytest.approx(0.28)
    assert p["error_rate_mean"] == pytest.approx(0.2)


def _active(spark, activities, inst="A"):
    rows = []
    for rt, n in activities.items():
        rows += [r("2024-01-23", rt=rt, inst=inst, at=f"{h:02d}:{m:02d}:00") for h, m in
                 [(i // 12, (i % 12) * 5) for i in range(n)]]
    return rows


def test_activity_share_threshold(spark):
    rows = log_rows(spark, _active(spark, {"a": 10, "b": 3, "c": 2}) + [r("2024-01-30", rt="a")], "pfe")
    got = {x["request_type"]: (x["share"], x["active"]) for x in activity_shares(key_profile(key_tables(rows))).collect()}
    assert got["a"] == (1.0, True)
    assert got["b"][0] == pytest.approx(0.3) and got["b"][1] is True
    assert got["c"] == (pytest.approx(0.2), False)


def test_small_entity_removed_by_feed_share(spark):
    rows = _active(spark, {"a": 100}, inst="big") + _active(spark, {"a": 5}, inst="small")
    d = feed_details(log_rows(spark, rows + [r("2024-01-30", inst="big", rt="a")], "pfe"))
    assert {x["instance"] for x in d.collect()} == {"big"}


def test_keys_joined_by_columns_not_concatenated_text(spark):
    rows = _active(spark, {"c": 10}, inst="ab") + _active(spark, {"bc": 1, "zz": 10}, inst="a")
    d = feed_details(log_rows(spark, rows + [r("2024-01-30", inst="ab", rt="c")], "pfe"))
    got = {(x["instance"], x["request_type"]) for x in d.collect()}
    assert ("ab", "c") in got and ("a", "bc") not in got


def test_partial_history_bands(spark):
    rows = [r(d, requests=10) for d in ["2024-01-23", "2024-01-16", "2024-01-09"]]
    rows += [r("2024-01-23", rt="part", requests=8), r("2024-01-23", rt="part", requests=2, status=500)]
    rows += [r("2024-01-30"), r("2024-01-30", rt="part")]
    d = {x["request_type"]: x for x in feed_details(log_rows(spark, rows, "simple")).collect()}
    assert d["part"]["error_rate_min"] == pytest.approx(1e-6)
    assert d["part"]["total_time_min"] == 0.0 and d["part"]["total_min"] == 0.0
    assert d["x"]["total_min"] == pytest.approx(10.0)


def test_feed_without_errors_or_history(spark):
    ok = log_rows(spark, [r("2024-01-23"), r("2024-01-30")], "simple")
    d = feed_details(ok).collect()[0]
    assert d["error_rate_history"] == 0.0 and d["error_rate_target"] == 0.0
    only_target = log_rows(spark, [r("2024-01-30"), r("2024-01-29")], "simple")
    assert feed_details(only_target).count() == 0


def test_each_feed_has_its_own_incident_day(spark):
    a = log_rows(spark, [r("2024-01-23"), r("2024-01-30")], "pfe")
    b = log_rows(spark, [r("2024-01-22"), r("2024-01-29")], "simple")
    lab = label_periods(a.unionByName(b)).select("feed", "incident_day", "period").collect()
    days = {(x["feed"], x["incident_day"]) for x in lab}
    assert days == {("pfe", dt.date(2024, 1, 30)), ("simple", dt.date(2024, 1, 29))}
    assert sorted(x["period"] for x in lab) == [0, 0, 7, 7]


def test_flag_text(spark):
    df = spark.createDataFrame([("0",), ("2",), ("True",), ("",), (None,), (" FALSE ",), ("1.0",), ("0.0",), ("yes",)], "t string")
    got = [x[0] for x in df.select(parse_flag("t")).collect()]
    assert got == [False, True, True, False, False, False, True, False, False]


def test_instance_on_two_pods(spark):
    rows = [r(d, dc=dc) for d in ["2024-01-23", "2024-01-30"] for dc in ["dc1", "dc2"]]
    df = log_rows(spark, rows, "simple")
    assert feed_details(df, Grain.INSTANCE).count() == 1
    assert feed_details(df, Grain.POD).count() == 2


def test_clipping_the_last_day_compares_equal_hours(spark):
    # made-up rows: the log ends at 12:00 on its last day; the same weekday a week
    # earlier has traffic in the afternoon too, the day before is whole
    rows = [r("2024-01-23", requests=50, at="10:00:00"), r("2024-01-23", requests=50, at="16:00:00"),
            r("2024-01-22", requests=30, at="20:00:00"),
            r("2024-01-30", requests=50, at="10:00:00"), r("2024-01-30", requests=1, at="12:00:00"),
            r("2024-01-29", requests=30, at="20:00:00")]
    df = log_rows(spark, rows, "simple")
    whole = key_profile(key_tables(df), with_percentiles=False).collect()[0]
    clipped = key_profile(key_tables(df, cfg=ImpactConfig(clip_last_day=True)), with_percentiles=False).collect()[0]
    assert whole["total_history"] == 130.0 and clipped["total_history"] == 80.0
    assert whole["total_target"] == clipped["total_target"] == 81.0
