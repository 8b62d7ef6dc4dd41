"""When incidents begin, the groups behind their errors, and latency of ranges of days."""

import datetime as dt
import math
import os
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from impactlens.plans.inputs import clean_feeds
from impactlens.plans.latency_ranges import add_to_summaries, latency_of_ranges
from impactlens.plans.onset import error_cover_job, incident_onset_job
from impactlens.sources.request_logs import TableFolder, read_request_log
from rows import log_rows

DAY = dt.date(2026, 4, 28)


def write_feeds(spark, folder, rows):
    """A folder whose feed ``pfe`` has the given rows and whose feed ``simple`` is empty."""
    log_rows(spark, rows).write.parquet(f"{folder}/pfe_requests.parquet")
    log_rows(spark, []).write.parquet(f"{folder}/simple_requests.parquet")
    return str(folder)


def test_planted_steps_are_found_and_steady_traffic_is_not(spark, tmp_path):
    rows = []
    for back in range(0, 57, 7):
        for hour in range(48):
            at = dt.datetime.combine(DAY - dt.timedelta(days=back + 1), dt.time()) + dt.timedelta(hours=hour)
            broken = back == 0 and 20 <= hour < 30
            for instance in ("steady", "failing", "slow", "surging", "lost"):
                n = 100 * (10 if broken and instance == "surging" else 1) + hour % 3
                failed = n if broken and instance == "failing" else 1
                seconds = 5.0 if broken and instance == "slow" else 0.1
                if not (broken and instance == "lost"):
                    rows += [("d", at, instance, "r", 200, n - failed, seconds * (n - failed), 1.0), ("d", at, instance, "r", 500, failed, seconds * failed, 1.0)]
    found = incident_onset_job(spark, write_feeds(spark, tmp_path / "t", rows)).collect()
    start = dt.datetime.combine(DAY - dt.timedelta(days=1), dt.time(20))
    assert {r["started_at"] for r in found} == {start}
    assert {(r["instance"], r["metric"]) for r in found} == {("failing", "errors"), ("slow", "latency"), ("surging", "surge"), ("lost", "drop")}
    assert {r["ended_at"] for r in found} == {start + dt.timedelta(hours=9, minutes=5)}


def greedy_cover(rows, weeks):
    """The same picks by trying every group at every step: rows are (dc, instance, type, target, history)."""
    whole = sum(t * weeks - h for *_, t, h in rows)
    held, left, picks = 0, list(rows), []
    while whole > 0 and 100 * held < 80 * whole:
        groups = {}
        for row in left:
            for n in range(4):
                for used in combinations(range(3), n):
                    key = tuple(row[i] if i in used else None for i in range(3))
                    t, h = groups.get(key, (0, 0))
                    groups[key] = t + row[3], h + row[4]
        order = lambda k: (-(groups[k][0] * weeks - 2 * groups[k][1]), sum(x is not None for x in k), [(x is not None, (x or "").encode()) for x in k])
        best = min(groups, key=order, default=None)
        if best is None or order(best)[0] >= 0:
            break
        held += groups[best][0] * weeks - groups[best][1]
        left = [r for r in left if any(k is not None and k != x for k, x in zip(best, r))]
        picks.append((*best, groups[best][0], held / whole))
    return picks


@pytest.mark.parametrize("name", ["odd", "sf0.01"])
def test_error_cover_equals_trying_every_group(spark, data_root, name):
    tables = os.path.join(data_root, name)
    days = clean_feeds(spark, tables).withColumn("day", F.to_date("ts")).groupBy("feed", "dc", "instance", "request_type", "day").agg(
        F.coalesce(F.sum(F.when(F.col("status") >= 400, F.col("requests"))), F.lit(0)).alias("errors")
    ).collect()
    got = error_cover_job(spark, tables).collect()
    for feed in ("pfe", "simple"):
        last = max(r["day"] for r in days if r["feed"] == feed)
        keys, weeks = {}, set()
        for r in days:
            back = (last - r["day"]).days
            if r["feed"] == feed and back <= 57 and back % 7 < 2:
                t, h = keys.get((r["dc"], r["instance"], r["request_type"]), (0, 0))
                keys[r["dc"], r["instance"], r["request_type"]] = (t + r["errors"], h) if back < 2 else (t, h + r["errors"])
                weeks |= {back // 7} - {0}
        want = greedy_cover([(*k, *v) for k, v in keys.items()], len(weeks))
        mine = sorted((r for r in got if r["feed"] == feed), key=lambda r: r["step"])
        assert [r["step"] for r in mine] == list(range(1, len(want) + 1))
        assert [(r["dc"], r["instance"], r["request_type"], r["errors_target"], pytest.approx(r["covered"])) for r in mine] == want


def test_latency_of_ranges_is_within_its_error_however_the_log_arrives(spark, data_root, tmp_path):
    rows = clean_feeds(spark, os.path.join(data_root, "odd")).cache()
    latency = rows.groupBy("feed", "instance", F.window("ts", "5 minutes").start.alias("slot")).agg(
        F.when(F.sum("requests") == 0, 0.0).otherwise(F.sum("total_time") / F.sum("requests")).alias("latency")
    ).collect()
    of = {}
    for r in latency:
        of.setdefault((r["feed"], r["instance"]), []).append((r["slot"].date(), r["latency"]))
    halves = [rows.filter(F.pmod(F.xxhash64("ts", "requests"), F.lit(2)) == k) for k in (0, 1)]
    last = F.to_date("ts") == "2026-04-28"
    for n, loads in enumerate([[rows], [rows.filter(~last), rows.filter(last)], halves]):
        store = str(tmp_path / f"store{n}")
        for load in loads:
            add_to_summaries(load, store)
        found = latency_of_ranges(spark, store).collect()
        assert len(found) == 3 * len({(k, d) for k, v in of.items() for d, _ in v})
        for r in found:
            values = sorted(x for d, x in of[r["feed"], r["instance"]] if 0 <= (r["last_day"] - d).days < r["days"])
            n = len(values)
            low, high = max(1, math.floor(0.73 * n)), min(n, math.ceil(0.77 * n + 1))
            assert r["slots"] == n and values[low - 1] - 1e-9 <= r["latency_p75"] <= values[high - 1] + 1e-9


def test_many_tasks_read_one_log_file_unless_it_holds_line_breaks(spark, tmp_path):
    line = '"d","2026-04-28 10:00:00","i","r","200","1","0.5","1"\n'
    path = tmp_path / "t" / "pfe_requests.csv"
    path.parent.mkdir()
    path.write_text(line * 20_000)
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "100k")
    try:
        split = TableFolder(str(path.parent), "csv").feed(spark, "pfe")
        assert split.rdd.getNumPartitions() > 5 and split.count() == 20_000
        assert TableFolder(str(path.parent), "csv", line_breaks=True).feed(spark, "pfe").rdd.getNumPartitions() == 1
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
    path.write_text(line.replace('"i"', '"two\nlines"'))
    assert read_request_log(spark, str(path), "csv", line_breaks=True).first()["instance"] == "two\nlines"
