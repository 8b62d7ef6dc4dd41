"""Published tables: each run writes a new version, readers see the newest one.

A job that must replace its earlier output never deletes it.  It writes the new rows
to a fresh ``version=<id>`` folder below the table's base path (ids sort by time), and
readers keep only the newest version.  Earlier versions stay in place for audit or
rollback, and concurrent writers never share a folder.  The same scheme serves the
update tables of the streaming jobs, where every attempt of a micro-batch gets its own
``attempt=<id>`` folder and readers keep one attempt per batch.
"""

from __future__ import annotations

import os
import time
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

VERSION = "version"


def new_id() -> str:
    """A fresh id that sorts by creation time: ``v`` + nanoseconds + a random suffix."""
    return f"v{time.time_ns():020d}{uuid.uuid4().hex[:6]}"


def publish(
    df: DataFrame,
    base: str,
    fmt: str = "parquet",
    partition_by: Sequence[str] = (),
    options: dict[str, str] | None = None,
    sort_within: Sequence[str] = (),
) -> str:
    """Write ``df`` as a new version of the table at ``base``; return the version id."""
    version = new_id()
    out = df.sortWithinPartitions(*sort_within) if sort_within else df
    writer = out.write.mode("errorifexists").format(fmt).options(**(options or {}))
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(os.path.join(base, f"{VERSION}={version}"))
    return version


def version_path(base: str, version: str) -> str:
    return os.path.join(base, f"{VERSION}={version}")


def read_version(spark: SparkSession, base: str, version: str, fmt: str = "parquet", options: dict[str, str] | None = None) -> DataFrame:
    """One version of a published table (only its folder is read)."""
    reader = spark.read.format(fmt).options(**(options or {}))
    return reader.option("basePath", version_path(base, version)).load(version_path(base, version))


def read_latest(spark: SparkSession, base: str, fmt: str = "parquet", options: dict[str, str] | None = None) -> DataFrame:
    """The newest version of a published table.  It is found by listing the version
    folders; only its own files are read."""
    versions = [name for name in subfolders(spark, base) if name.startswith(f"{VERSION}=")]
    if not versions:
        raise ValueError(f"no version of a table at {base}")
    return read_version(spark, base, versions[-1].removeprefix(f"{VERSION}="), fmt, options)


def _file_system(spark: SparkSession, path: str):
    """The Hadoop path and file system of a location, local or remote."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def subfolders(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders directly below ``path``, sorted; none if it does not exist."""
    p, fs = _file_system(spark, path)
    if not fs.exists(p):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory())


def is_complete(spark: SparkSession, path: str) -> bool:
    """Whether the job that wrote the folder has finished."""
    p, fs = _file_system(spark, os.path.join(path, "_SUCCESS"))
    return fs.exists(p)
