"""Settings and options reach every job and lose no rows."""

import dataclasses
import datetime as dt

import pytest
from pyspark.sql import functions as F

from impactlens.config import DEFAULT
from impactlens.operators.calendar import clip_rows
from impactlens.plans import analysis, calendar_jobs, report
from impactlens.plans.inputs import clean_feeds
from impactlens.streaming.common import table_stream
from rows import log_rows, ts


def test_stating_one_incident_day_keeps_the_other_feed(spark, data_root):
    tables = f"{data_root}/sf0.001"
    day = str(clean_feeds(spark, tables, ["pfe"]).agg(F.max(F.to_date("ts"))).first()[0])
    stated = report.details_job(spark, tables, incident_days={"pfe": day}).groupBy("feed").count().collect()
    usual = report.details_job(spark, tables).groupBy("feed").count().collect()
    assert sorted(stated) == sorted(usual) and len(usual) == 2


@pytest.mark.parametrize("job", [calendar_jobs.period_label_job, calendar_jobs.status_mix_job, analysis.instance_volume_change_job])
def test_strict_calendar_fails_even_a_count(spark, data_root, job):
    with pytest.raises(Exception, match="outside the comparison calendar"):
        job(spark, f"{data_root}/sf0.001", dataclasses.replace(DEFAULT, strict=True)).count()


def test_clipped_days_cover_equal_hours(spark):
    days = [(back, hour) for back in (0, 1, 7, 8) for hour in (1, 12, 13, 23) if back or hour < 13]
    rows = [("dc", ts("2026-04-28", f"{hour:02}:03:00") - dt.timedelta(days=back), "i", "t", 200, 1, 1.0, 1.0) for back, hour in days]
    kept = clip_rows(log_rows(spark, rows, "pfe")).select(F.to_date("ts").alias("day"), F.hour("ts").alias("hour")).collect()
    assert sorted((28 - r["day"].day, r["hour"]) for r in kept) == sorted((back, hour) for back, hour in days if back % 7 or hour < 13)


def test_clipping_reaches_day_totals_or_fails(spark, data_root):
    cfg, tables = dataclasses.replace(DEFAULT, clip_last_day=True), f"{data_root}/sf0.001"
    analysis.instance_volume_change_job(spark, tables, cfg).count()
    with pytest.raises(ValueError, match="clip_last_day"):
        calendar_jobs.incident_day_job(spark, tables, cfg)


def test_export_keeps_outer_spaces_of_keys(spark, data_root):
    path = next(r["path"] for r in report.report_export_job(spark, f"{data_root}/sf0.001").collect() if r["dataset"] == "simple")
    back = spark.read.csv(path, header=True)
    keys = [tuple(r) for r in back.select("instance", "request_type").collect()]
    table = report.detail_simple_job(spark, f"{data_root}/sf0.001").select("instance", "request_type")
    assert sorted(keys) == sorted(tuple(r) for r in table.collect()) and len(set(keys)) == len(keys)


def test_a_neighbouring_file_is_not_streamed(spark, tmp_path):
    rows = spark.range(5)
    rows.write.parquet(str(tmp_path / "log.parquet"))
    rows.write.parquet(str(tmp_path / "log_old.parquet"))
    stream = table_stream(spark, str(tmp_path / "log.parquet"), rows.schema)
    query = stream.writeStream.format("memory").queryName("exact_name").trigger(availableNow=True).start()
    query.awaitTermination()
    assert spark.table("exact_name").count() == 5
