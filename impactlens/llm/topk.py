"""Exact top-k inner-product search by a uniform threshold in three phases.

The dimensions are cut into slices; each slice ranks all vectors by its part of the score.
(1) Every slice offers its local best, whose full scores give each query a safe cutoff: the
k-th best of them.  (2) A vector that reaches the cutoff reaches an equal share of it in at
least one slice, so the slices send only the entries above that share.  (3) The parts still
missing are added up for those entries alone, which gives their exact scores.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from impactlens.llm.blocks import best_per_query, pack_blocks, unpack
from impactlens.llm.tables import save

FOUND = "query_id long, vec_id long, score long"
#: No part of a score counts as more than this, so that sums of parts fit a long integer.
LARGEST = 1 << 60


def parts_of(queries: np.ndarray, vectors: np.ndarray, slices: int) -> list[np.ndarray]:
    """Each slice's part of every score (exact: the numbers are whole)."""
    most = float(np.abs(queries).max(initial=0)) * float(np.abs(vectors).max(initial=0)) * vectors.shape[1]
    cuts = np.array_split(np.arange(vectors.shape[1]), min(slices, vectors.shape[1]))
    if most < LARGEST:
        kind = np.float64 if most < 2**53 else np.int64
        return [queries[:, c].astype(kind) @ vectors[:, c].astype(kind).T for c in cuts]
    whole = np.frompyfunc(int, 1, 1)
    limit = LARGEST // len(cuts)
    return [np.clip(whole(queries[:, c]) @ whole(vectors[:, c]).T, -limit, limit).astype(np.int64) for c in cuts]


def keep_best(query_ids: np.ndarray, ids: np.ndarray, scores: np.ndarray, q: np.ndarray, v: np.ndarray, k: int) -> pd.DataFrame:
    """The k best of the entries (q, v) of each query in this block."""
    apart = query_ids[q] != ids[v]
    q, v = q[apart], v[apart]
    found = scores[q, v] if scores.ndim == 2 else scores[apart]
    order = np.lexsort((ids[v], -found, q))
    q, v, found = q[order], v[order], found[order]
    rank = np.arange(len(q)) - np.searchsorted(q, q)
    best = rank < k
    return pd.DataFrame({"query_id": query_ids[q[best]], "vec_id": ids[v[best]], "score": found[best].astype(np.int64)})


def top_k(vectors: DataFrame, queries: DataFrame, k: int = 5, slices: int = 4, block_rows: int = 2048) -> DataFrame:
    """The k highest scores of every query over all other vectors: query_id, rank, vec_id, score.

    Both tables hold ``vec_id`` and ``embedding``.  A component x counts as floor(256 * x),
    the score is the inner product of these whole numbers, and ties go to the smaller
    vec_id.  A query with fewer candidates gets all of them.  Vectors that are null or
    empty, or hold a null or non-finite component, take no part, and only vectors of the same
    width meet.  Scores are exact up to 2**58; larger ones don't fit a long integer for sure
    and count as about that.  Repeated rows are candidates each.  No rows give no rows.
    """
    # From 2**45 on, a double has no fraction that floor could take off.
    floor = lambda x: F.when(F.abs(x) < 2.0**45, F.floor(256 * x).cast("double")).otherwise(256 * x)
    whole = lambda v: v.withColumn("embedding", F.transform(F.col("embedding").cast("array<double>"), floor))
    candidates = save(pack_blocks(whole(vectors), block_rows), "vector_blocks")
    asked = save(pack_blocks(whole(queries).repartition(8), block_rows), "query_blocks")

    def against_all(blocks: DataFrame, phase: Callable[[pd.Series], pd.DataFrame]) -> DataFrame:
        def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for rows in frames:
                for _, row in rows.iterrows():
                    yield phase(row)

        pairs = candidates.crossJoin(blocks.withColumnsRenamed({"width": "q_width", "ids": "q_ids", "vectors": "q_vectors"}))
        return pairs.filter("width = q_width").mapInPandas(run, FOUND)

    def local_best(row: pd.Series) -> pd.DataFrame:
        query_ids, q = unpack(row["q_ids"], row["q_vectors"])
        ids, v = unpack(row["ids"], row["vectors"])
        parts = parts_of(q, v, slices)
        n = min(k + 1, len(ids))
        offered = np.concatenate([np.argpartition(-p, n - 1, axis=1)[:, :n] for p in parts], axis=1)
        at = np.unique((np.arange(len(q))[:, None] * len(ids) + offered).ravel())
        at_q, at_v = at // len(ids), at % len(ids)
        return keep_best(query_ids, ids, sum(p[at_q, at_v] for p in parts), at_q, at_v, k)

    cutoffs = best_per_query(against_all(asked, local_best), k).filter(F.col("rank") == k).select(F.col("query_id").alias("vec_id"), F.col("score").alias("cutoff"))
    with_cutoff = whole(queries).join(cutoffs, "vec_id", "left")
    # The cutoff travels with its query, as a last component.
    lowest = F.lit(-(2.0**62))
    carried = with_cutoff.select("vec_id", F.concat("embedding", F.array(F.coalesce(F.col("cutoff").cast("double"), lowest))).alias("embedding"))
    again = save(pack_blocks(carried.repartition(8), block_rows).withColumn("width", F.col("width") - 1), "cutoff_blocks")

    def above_cutoff(row: pd.Series) -> pd.DataFrame:
        query_ids, q = unpack(row["q_ids"], row["q_vectors"])
        q, cutoff = q[:, :-1], q[:, -1:]
        ids, v = unpack(row["ids"], row["vectors"])
        parts = parts_of(q, v, slices)
        enough = np.zeros(parts[0].shape, bool)
        for p in parts:
            enough |= p >= (cutoff - np.abs(cutoff) * 2.0**-50) / len(parts)  # the cutoff was rounded to a double
        at_q, at_v = np.nonzero(enough)
        return keep_best(query_ids, ids, sum(p[at_q, at_v] for p in parts), at_q, at_v, k)

    return best_per_query(against_all(again, above_cutoff), k)
