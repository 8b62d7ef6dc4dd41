"""Inputs of the jobs, read from a table folder and cleaned once.

``tables`` is the path of a folder of Parquet tables, or a ``TableFolder``, which can also
stand for a folder of CSV exports.
"""

from __future__ import annotations

import datetime
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from impactlens.config import DEFAULT, ImpactConfig
from impactlens.operators.calendar import clip_rows
from impactlens.operators.calendar import incident_days as find_incident_days
from impactlens.sources.directory import read_customer_directory
from impactlens.sources.request_logs import TableFolder, clean_requests
from impactlens.sources.work_state import parse_work_state, read_work_state

BOTH_FEEDS = ("pfe", "simple")


def table_folder(tables: str | TableFolder) -> TableFolder:
    return tables if isinstance(tables, TableFolder) else TableFolder(tables)


def clean_feeds(
    spark: SparkSession,
    tables: str | TableFolder,
    feeds: Sequence[str] = BOTH_FEEDS,
    incident_days: dict[str, str] | None = None,
    cfg: ImpactConfig = DEFAULT,
) -> DataFrame:
    """The clean rows of the given feeds, tagged with ``feed``.

    ``incident_days`` (feed name to ``YYYY-MM-DD``) states each feed's incident day
    up front.  Each scan then reads only the days from ``day - max_offset`` to ``day``:
    the range is a literal filter on ``ts`` that Spark pushes into the Parquet reader
    (row-group and partition pruning), which matters for a log that spans far more than
    the calendar.  The rows then carry ``incident_day``, so the calendar uses the stated
    day instead of the latest one.  A feed without a stated day keeps its own latest day.
    """
    folder = table_folder(tables)
    frames = []
    for feed in feeds:
        df = folder.feed(spark, feed)
        if incident_days and feed in incident_days:
            day = datetime.date.fromisoformat(incident_days[feed])
            # Bounds as local-time text, so no time zone enters the comparison.
            first = F.lit(f"{day - datetime.timedelta(days=cfg.max_offset)} 00:00:00").cast("timestamp_ntz")
            end = F.lit(f"{day + datetime.timedelta(days=1)} 00:00:00").cast("timestamp_ntz")
            df = df.filter((F.col("ts") >= first) & (F.col("ts") < end))
            df = df.withColumn("incident_day", F.lit(day))
        elif incident_days:
            df = df.join(F.broadcast(find_incident_days(clean_requests(df))), "feed")
        frames.append(df)
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return clean_requests(out)


def compared_feeds(spark: SparkSession, tables: str | TableFolder, cfg: ImpactConfig = DEFAULT) -> DataFrame:
    """The clean rows of both feeds for jobs that sum them by day: of equal hours only, if ``cfg`` asks for it."""
    rows = clean_feeds(spark, tables)
    return clip_rows(rows, cfg) if cfg.clip_last_day else rows


def raw_feeds(spark: SparkSession, tables: str | TableFolder, feeds: Sequence[str] = BOTH_FEEDS) -> DataFrame:
    """The validated but uncleaned rows of the given feeds, tagged with ``feed``."""
    return table_folder(tables).feeds(spark, tuple(feeds))


def work_state(spark: SparkSession, tables: str | TableFolder) -> DataFrame:
    """The parsed work state."""
    folder = table_folder(tables)
    return parse_work_state(read_work_state(spark, folder.path("work_state"), folder.fmt, folder.encoding, folder.line_breaks))


def directory(spark: SparkSession, tables: str | TableFolder) -> DataFrame:
    """The customer directory, one row per entry."""
    folder = table_folder(tables)
    return read_customer_directory(spark, folder.path("customer_directory"), folder.fmt, folder.encoding)
