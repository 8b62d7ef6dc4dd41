"""Session helpers: a configured local session for scripts and tests, and the shared
folder where jobs keep their tables and streaming checkpoints.
"""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"
AQE_CONF = "spark.sql.adaptive.enabled"
SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def local_session(cores: int | str = "*", shuffle_partitions: int = 8, app: str = "impactlens") -> SparkSession:
    """A local session with the settings the jobs are tuned for (no web UI, UTC, AQE).

    Exact percentiles run as object-hash aggregates; locally the hash map may hold more
    groups per task before falling back to sorting.  A cluster keeps its own setting.
    Spark removes the files of a checkpointed DataFrame once nothing references it, and
    Kryo serializes the checkpointed rows.
    """
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.objectHashAggregate.sortBased.fallbackThreshold", "4096")
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
        .config("spark.serializer", "org.apache.spark.serializer.KryoSerializer")
        .getOrCreate()
    )


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for written tables and checkpoints.

    It is read from ``spark.checkpoint.dir``.  Only when the session names none (a local
    run or a test) is a fresh scratch folder made and registered as the checkpoint dir.
    """
    configured = spark.conf.get(CHECKPOINT_CONF, None)
    if configured:
        if not spark.sparkContext.getCheckpointDir():
            spark.sparkContext.setCheckpointDir(configured)
        return configured.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise ValueError(f"set {CHECKPOINT_CONF} to a folder that all executors share")
    scratch = tempfile.mkdtemp(prefix="impactlens-")
    spark.conf.set(CHECKPOINT_CONF, scratch)
    spark.sparkContext.setCheckpointDir(scratch)
    return scratch


def output_path(spark: SparkSession, *parts: str) -> str:
    """A location below the shared folder for one job's output."""
    return os.path.join(shared_dir(spark), "impactlens-tables", *parts)


@contextmanager
def setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Give a session setting another value for the queries that run inside."""
    previous = spark.conf.get(name, None)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        if previous is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, previous)


def dropping_shuffles(spark: SparkSession):
    """Tables written inside leave no shuffle files behind.

    Spark otherwise keeps them until the driver collects its garbage, so a job of many
    steps would hold the shuffles of all steps on disk at once.
    """
    return setting(spark, SHUFFLE_CLEANUP_CONF, "true")


def checkpoint(df: DataFrame, keep_partitioning: bool = True) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and cut its lineage (eager).

    A reliable checkpoint survives the loss of executors, unlike a cache.  With
    ``keep_partitioning`` the checkpoint job is planned without adaptive execution, so
    the written partitions keep the hash layout of ``df`` and later stages grouped by the
    same keys need no shuffle (adaptive execution would coalesce the partitions and
    report their layout as unknown).  The partition count is then
    ``spark.sql.shuffle.partitions``, which the cluster sizes for its data.

    Without it the rows are written as Parquet, a fraction of the size of a checkpoint.
    """
    spark = df.sparkSession
    shared_dir(spark)
    if not keep_partitioning:
        path = output_path(spark, "checkpoints", uuid.uuid4().hex)
        with dropping_shuffles(spark):
            df.write.parquet(path)
        return spark.read.schema(df.schema).parquet(path)
    previous = spark.conf.get(AQE_CONF)
    spark.conf.set(AQE_CONF, "false")
    try:
        return df.checkpoint(eager=True)
    finally:
        spark.conf.set(AQE_CONF, previous)


def together(df: DataFrame, *keys: str, rows_per_task: int = 500_000) -> DataFrame:
    """``df``, a written table, with equal ``keys`` in one partition and about so many rows in each.

    Adaptive execution sizes partitions by their compressed bytes, which say little about
    the memory that sorted and grouped rows take; it leaves the number given here alone.
    """
    return df.repartition(max(1, -(-df.count() // rows_per_task)), *keys)
