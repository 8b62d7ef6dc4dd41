"""Plan properties: no Python evaluation, column pruning at the scan, no shuffle of the
bucket data after it is partitioned by key, and order-independent results."""

import os

import pytest
from pyspark.sql import functions as F

from compare import assert_same_rows
from impactlens.operators.buckets import log_buckets
from impactlens.operators.profiles import key_profile, key_tables
from impactlens.plans import report
from impactlens.plans.inputs import clean_feeds
from rows import log_rows, ts

PYTHON_NODES = ["BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF"]


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def tables(data_root):
    return os.path.join(data_root, "sf0.001")


def test_report_runs_without_python(spark, tables):
    text = plan_text(report.details_job(spark, tables)) + plan_text(report.impact_summary_job(spark, tables))
    assert not [n for n in PYTHON_NODES if n in text]


def test_profile_adds_no_shuffle_of_bucket_data(spark, tables):
    kt = key_tables(clean_feeds(spark, tables))
    text = plan_text(key_profile(kt))
    exchanges = [line for line in text.splitlines() if "Exchange hashpartitioning" in line]
    # only the one-row-per-feed incident-day aggregate may shuffle
    assert all("hashpartitioning(feed#" in e and "instance" not in e for e in exchanges), exchanges


def test_scan_reads_only_needed_columns(spark, tables):
    plan = plan_text(log_buckets(clean_feeds(spark, tables)).select("feed", "requests"))
    scans = [line for line in plan.splitlines() if "FileScan parquet" in line]
    assert len(scans) == 2 and all("total_size" not in s and "total_time" not in s for s in scans), scans


def test_row_order_and_row_splits_do_not_matter(spark):
    rows = [("dc1", ts(d, f"10:0{i}:00"), "A", rt, 200 + 300 * (i % 2), 10 + i, 10.0 + i, 100.0 + i)
            for d in ["2024-01-09", "2024-01-16", "2024-01-23", "2024-01-30"] for i in range(4) for rt in ["x", "y"]]
    a = report.feed_details(log_rows(spark, rows, "simple"))
    b = report.feed_details(log_rows(spark, list(reversed(rows)), "simple").repartition(3))
    cols = [c for c in a.columns]
    assert_same_rows(a.select(*cols).toPandas(), b.select(*cols).toPandas())
    split = []
    for r in rows:
        half = r[5] // 2
        split += [r[:5] + (half, r[6] / 2, r[7] / 2), r[:5] + (r[5] - half, r[6] / 2, r[7] / 2)]
    c = report.feed_details(log_rows(spark, split, "simple"))
    assert_same_rows(a.toPandas(), c.select(*cols).toPandas(), rel=1e-9, abs_tol=1e-9)
    lb = log_buckets(log_rows(spark, rows, "simple")).drop("rows")
    lc = log_buckets(log_rows(spark, split, "simple")).drop("rows")
    assert_same_rows(lb.toPandas(), lc.toPandas())


def test_stated_incident_days_prune_the_scan_and_agree(spark, tables):
    from impactlens.plans.inputs import clean_feeds as feeds

    latest = {r["feed"]: str(r["d"]) for r in feeds(spark, tables).groupBy("feed").agg(F.max(F.to_date("ts")).alias("d")).collect()}
    rows = feeds(spark, tables, incident_days=latest)
    scans = [line for line in plan_text(rows).splitlines() if "FileScan parquet" in line]
    assert scans and all("PushedFilters" in s and "GreaterThanOrEqual(ts" in s and "LessThan(ts" in s for s in scans), scans
    stated = report.details_job(spark, tables, incident_days=latest)
    default = report.details_job(spark, tables)
    assert_same_rows(stated.toPandas(), default.toPandas())


def test_report_plans_have_no_pairwise_joins(spark, tables):
    for df in (report.details_job(spark, tables), report.impact_summary_job(spark, tables)):
        text = plan_text(df)
        assert "CartesianProduct" not in text and "BroadcastNestedLoopJoin" not in text
