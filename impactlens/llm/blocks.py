"""Vectors packed into blocks, so that one row of a table is a matrix."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLOCK = "width int, ids binary, vectors binary"


def usable(vectors: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Components of all vectors, each one's first component, and which vectors are usable.

    A vector is not usable if it is null or empty, or holds a null or a non-finite component.
    """
    flat = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    first = np.concatenate([[0], np.cumsum(vectors.value_lengths().fill_null(0).to_numpy())]).astype(np.int64)
    bad = np.concatenate([[0], np.cumsum(~np.isfinite(flat))])
    return flat, first, (np.diff(first) > 0) & (bad[first[1:]] == bad[first[:-1]])


def pack_blocks(rows: DataFrame, block_rows: int, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """Blocks of up to ``block_rows`` usable vectors of one width: ids and float64 matrix."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_numpy(zero_copy_only=False)
            flat, first, ok = usable(batch.column(1))
            widths = np.diff(first)
            out = []
            for width in np.unique(widths[ok]):
                at = np.flatnonzero(ok & (widths == width))
                for i in range(0, len(at), block_rows):
                    part = at[i : i + block_rows]
                    out.append((int(width), ids[part].astype(np.int64).tobytes(), flat[first[part][:, None] + np.arange(width)].tobytes()))
            columns = list(zip(*out)) or [(), (), ()]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.int32(), pa.binary(), pa.binary()))], names=["width", "ids", "vectors"])

    return rows.select(F.col(id_col).cast("long"), F.col(vector_col).cast("array<double>")).mapInArrow(pack, BLOCK)


def unpack(ids: bytes, vectors: bytes) -> tuple[np.ndarray, np.ndarray]:
    ids = np.frombuffer(ids, np.int64)
    return ids, np.frombuffer(vectors, np.float64).reshape(len(ids), -1)


def best_per_query(found: DataFrame, k: int) -> DataFrame:
    """Rank (query_id, vec_id, score) rows within each query: highest score, then smallest id."""
    from pyspark.sql import Window as W

    order = W.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")
