"""Jobs on work state and the customer directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from impactlens.config import Grain
from impactlens.operators.scores import work_state_flags
from impactlens.plans.inputs import directory, raw_feeds, work_state
from impactlens.session import output_path
from impactlens.sources.published import publish, read_version
from impactlens.sources.directory import customer_directory, dc_origin_by_instance


def work_state_ingest_job(spark: SparkSession, tables: str, out: str | None = None) -> DataFrame:
    """Parse the raw work state (seven text flags to booleans) and publish it as a new
    version of a table, which readers then see instead of an earlier run's output."""
    out = out or output_path(spark, "work_state")
    version = publish(work_state(spark, tables), out)
    return read_version(spark, out, version)


def work_state_flags_job(spark: SparkSession, tables: str, grain: Grain = Grain.INSTANCE) -> DataFrame:
    """Per entity: whether each work-state flag was ever set."""
    return work_state_flags(work_state(spark, tables), grain)


def customer_directory_job(spark: SparkSession, tables: str) -> DataFrame:
    """One home-datacenter label per instance, with its number of directory entries."""
    return customer_directory(directory(spark, tables))


def dc_origin_lookup_job(spark: SparkSession, tables: str) -> DataFrame:
    """Every instance seen in either feed with its home-datacenter label."""
    rows = raw_feeds(spark, tables).filter(F.col("instance").isNotNull())
    instances = rows.select("instance").distinct()
    return dc_origin_by_instance(instances, directory(spark, tables)).select("instance", "listed", "dc_origin")


def work_state_flags_pod_job(spark: SparkSession, tables: str) -> DataFrame:
    """Per datacenter and instance: whether each work-state flag was ever set there."""
    return work_state_flags_job(spark, tables, Grain.POD)
