"""Shared plumbing of the streaming jobs: sources, the update table and its reader.

A job writes the partial results of each micro-batch to
``location/updates/batch_id=<id>/attempt=<id>`` and merges them when its state is read.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from impactlens.session import output_path, setting
from impactlens.sources.published import is_complete, new_id, subfolders

#: Bytes of a file that one task reads.  Its rows are summed in memory, where they take 20 times the room.
SPLIT_BYTES = 16 << 20


def table_stream(spark: SparkSession, path: str, schema: T.StructType, max_files: int | None = None) -> DataFrame:
    """Stream the Parquet files of a table.  ``path`` is a folder that receives new
    files, or a ``.parquet`` file or folder, whose exact name is matched."""
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    if path.endswith(".parquet"):
        # A stream reads folders or patterns; this pattern has one match.
        return reader.option("basePath", os.path.dirname(path)).parquet(path[: -len(".parquet")] + "[.]parquet")
    return reader.parquet(path)


def stream_location(spark: SparkSession, job: str, *sources: str) -> str:
    """Folder of one streaming job over given sources: the same sources resume the same
    checkpoint, other sources get their own."""
    digest = hashlib.sha1("\n".join(sources).encode()).hexdigest()[:12]
    return output_path(spark, "streams", job, digest)


def run_to_end(
    stream: DataFrame,
    location: str,
    transform: Callable[[DataFrame], DataFrame],
    after: Callable[[int], None] | None = None,
) -> None:
    """Process everything available now, then stop; progress stays in the checkpoint.

    ``transform`` reduces a micro-batch to partial results, such as sums per key, and
    ``after`` runs once they are written.  No state is kept between batches: readers
    merge the partial results, so a late row counts like any other.
    """
    with setting(stream.sparkSession, "spark.sql.files.maxPartitionBytes", str(SPLIT_BYTES)):
        q = (
            stream.writeStream.option("checkpointLocation", os.path.join(location, "checkpoint"))
            .foreachBatch(write_updates(location, transform, after))
            .trigger(availableNow=True)
            .start()
        )
        q.awaitTermination()


def write_updates(location: str, transform: Callable[[DataFrame], DataFrame], after: Callable[[int], None] | None = None):
    """A ``foreachBatch`` function that writes the partial results of a micro-batch.

    A batch replayed after a restart writes a new attempt instead of deleting the old
    one; readers keep the newest attempt of a batch, so rows are never counted twice.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        write_batch(transform(batch), os.path.join(location, "updates"), batch_id)
        if after:
            after(batch_id)

    return write


def write_batch(df: DataFrame, base: str, batch_id: int) -> None:
    """Write ``df`` as a new attempt of one batch of the table at ``base``."""
    df.write.mode("errorifexists").parquet(os.path.join(base, f"batch_id={batch_id}", f"attempt={new_id()}"))


def batch_ids(spark: SparkSession, base: str) -> list[int]:
    """The batches written to the table at ``base``, in order."""
    return sorted(int(name.removeprefix("batch_id=")) for name in subfolders(spark, base))


def newest_attempt(spark: SparkSession, base: str, batch_id: int) -> str:
    """Folder of the newest attempt of a batch."""
    batch = os.path.join(base, f"batch_id={batch_id}")
    return os.path.join(batch, subfolders(spark, batch)[-1])


def read_state(
    spark: SparkSession,
    location: str,
    schema: T.StructType,
    merge: Callable[[DataFrame], DataFrame],
    fold_after: int = 50,
) -> DataFrame:
    """The merged partial results of all batches.

    ``merge`` must return rows of ``schema`` that can be merged again.  Once
    ``fold_after`` batches have come since the last snapshot, the merged rows are written
    as a new one, so a read never opens more than a snapshot and that many batches.
    """
    updates, snapshots = os.path.join(location, "updates"), os.path.join(location, "snapshots")
    paths, upto = [], -1
    for batch_id in reversed(batch_ids(spark, snapshots)):
        path = newest_attempt(spark, snapshots, batch_id)
        if is_complete(spark, path):
            paths, upto = [path], batch_id
            break
    later = [b for b in batch_ids(spark, updates) if b > upto]
    paths += [newest_attempt(spark, updates, b) for b in later]
    merged = merge(spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema))
    if len(later) < fold_after:
        return merged
    write_batch(merged, snapshots, later[-1])
    return spark.read.schema(schema).parquet(newest_attempt(spark, snapshots, later[-1]))
