"""Streaming jobs resume from their checkpoint without losing or double-counting rows,
and their final state equals the batch computation over all rows."""

import os
import tempfile

from pyspark.sql import functions as F

from compare import assert_same_rows
from impactlens.operators.buckets import log_buckets
from impactlens.sources.published import subfolders
from impactlens.sources.request_logs import clean_requests
from impactlens.streaming.common import read_state, write_updates
from impactlens.streaming.jobs import (
    BUCKET_KEYS,
    BUCKET_SCHEMA,
    merge_buckets,
    stream_band_breaches,
    stream_log_buckets,
)
from rows import log_rows, ts


def _part(day, n, late=False):
    # made-up rows for the test; the late batch carries older times
    hour = "03" if late else "12"
    return [("dc1", ts(day, f"{hour}:{i % 60:02d}:00"), f"i{i % 3}", "rt", 200 + (i % 2) * 300, i, float(i), 10.0 * i)
            for i in range(n)]


def test_log_buckets_resume_without_double_counting(spark):
    root = tempfile.mkdtemp(prefix="stream-test-")
    src = os.path.join(root, "pfe")
    first = log_rows(spark, _part("2024-01-30", 40))
    second = log_rows(spark, _part("2024-01-29", 25, late=True) + [(None, ts("2024-01-29"), "i0", "rt", 200, 1, 1.0, 1.0)])
    first.coalesce(1).write.parquet(os.path.join(src, "a"))
    loc = os.path.join(root, "state")
    stream_log_buckets(spark, {"pfe": os.path.join(src, "*")}, loc)
    second.coalesce(1).write.parquet(os.path.join(src, "b"))
    stream_log_buckets(spark, {"pfe": os.path.join(src, "*")}, loc)
    got = stream_log_buckets(spark, {"pfe": os.path.join(src, "*")}, loc)
    batch = log_buckets(clean_requests(first.unionByName(second).select(F.lit("pfe").alias("feed"), "*")))
    cols = BUCKET_KEYS + ["requests", "total_time", "total_size", "rows"]
    assert_same_rows(got.select(*cols).toPandas(), batch.select(*cols).toPandas())


def test_a_replayed_batch_counts_once_also_after_folding(spark, tmp_path):
    rows = clean_requests(log_rows(spark, _part("2024-01-30", 6), "pfe"))
    loc = str(tmp_path)
    write = write_updates(loc, log_buckets)
    for batch_id in [0, 1, 1, 2]:
        write(rows, batch_id)
    for fold_after in [50, 2, 2]:
        state = read_state(spark, loc, BUCKET_SCHEMA, merge_buckets, fold_after)
        assert state.agg(F.sum("rows")).first()[0] == 18
    assert subfolders(spark, os.path.join(loc, "snapshots")) == ["batch_id=2"]
    write(rows, 3)
    assert read_state(spark, loc, BUCKET_SCHEMA, merge_buckets).agg(F.sum("rows")).first()[0] == 24


def test_band_breaches_come_and_go_while_rows_stream_in(spark, tmp_path):
    # made-up rows for the test: three quiet weeks in the batch history, the incident only
    # in the stream
    def row(day, kind, requests, seconds, time="10:00:00"):
        return ("dc1", ts(day, time), "A", kind, 200, requests, seconds, 10.0 * requests)

    weeks = ["2024-01-09", "2024-01-16", "2024-01-23"]
    history = log_rows(spark, [row(d, kind, 100, 100.0) for d in weeks for kind in ["calm", "slow", "surge"]], "pfe")
    src, loc = tmp_path / "pfe", str(tmp_path / "state")

    def arrive(name, rows):
        log_rows(spark, rows).write.parquet(str(src / name))
        got = stream_band_breaches(spark, {"pfe": str(src / "*")}, history, loc).collect()
        return {r["request_type"]: (r["volume_breach"], r["latency_breach"], r["first_batch"]) for r in got}

    day = "2024-01-30"
    first = arrive("a", [row(day, "calm", 100, 100.0), row(day, "slow", 100, 5000.0), row(day, "surge", 900, 900.0)])
    assert first == {"slow": (False, True, 0), "surge": (True, False, 0)}
    # most of the later buckets are fast again, so the percentile falls back into its band
    later = arrive("b", [row(day, "slow", 1, 1.0, f"11:{m:02d}:00") for m in range(0, 60, 5)])
    assert later == {"surge": (True, False, 0)}
