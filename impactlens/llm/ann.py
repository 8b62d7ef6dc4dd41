"""Approximate nearest neighbours by cosine, on robust-pruned directed graphs.

The vectors are dealt to shards of bounded size, each with a graph of its own.  A point's
neighbours are proposed by a greedy search for it through the graph built so far.  Pruning
keeps the nearest of them and drops those that are much nearer to a kept one, so the edges
that stay point in different directions and searches need few steps.  A query runs a beam
search through every shard, and the best of all shards are its result.

Equal vectors are one point of a graph, which carries as many of their smallest ids as a
result can show.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from impactlens.llm.blocks import best_per_query, pack_blocks, unpack
from impactlens.llm.tables import save

BATCH = 1024


def beam_search(points: np.ndarray, graph: np.ndarray, start: int, queries: np.ndarray, beam: int, width: int = 4) -> tuple[np.ndarray, np.ndarray]:
    """Nearest points found for every query: ids (-1: none) and squared distances, nearest first."""
    n = len(queries)
    ids = np.full((n, beam), -1)
    far = np.full((n, beam), np.inf, np.float32)
    done = np.zeros((n, beam), bool)
    seen = np.zeros((n, len(points)), bool)
    ids[:, 0], far[:, 0], seen[:, start] = start, 2 - 2 * (queries @ points[start]), True
    rows = np.arange(n)
    while len(rows):
        fresh = ~done[rows] & (ids[rows] >= 0)
        rows, fresh = rows[fresh.any(1)], fresh[fresh.any(1)]
        if not len(rows):
            break
        pick = np.argsort(~fresh, axis=1, kind="stable")[:, :width]
        valid = np.take_along_axis(fresh, pick, 1)
        from_ids = np.where(valid, ids[rows[:, None], pick], -1)
        done[rows[:, None], pick] = True
        near = np.where(from_ids[:, :, None] >= 0, graph[from_ids], -1).reshape(len(rows), -1)
        near.sort(axis=1)
        new = (near >= 0) & ~seen[rows[:, None], near]
        new[:, 1:] &= near[:, 1:] != near[:, :-1]
        at_row, at = np.nonzero(new)
        seen[rows[at_row], near[at_row, at]] = True
        distance = np.full(near.shape, np.inf, np.float32)
        distance[at_row, at] = 2 - 2 * np.einsum("ij,ij->i", points[near[at_row, at]], queries[rows[at_row]])
        all_far = np.concatenate([far[rows], distance], 1)
        order = np.argsort(all_far, axis=1, kind="stable")[:, :beam]
        far[rows] = np.take_along_axis(all_far, order, 1)
        merged = np.take_along_axis(np.concatenate([ids[rows], near], 1), order, 1)
        ids[rows] = np.where(np.isfinite(far[rows]), merged, -1)
        done[rows] = np.take_along_axis(np.concatenate([done[rows], np.zeros(near.shape, bool)], 1), order, 1)
    return ids, far


def prune(points: np.ndarray, of: np.ndarray, proposed: np.ndarray, degree: int, relax: float) -> np.ndarray:
    """Up to ``degree`` neighbours of each point, chosen among those proposed (-1: none)."""
    proposed = np.sort(proposed, axis=1)
    proposed[:, 1:][proposed[:, 1:] == proposed[:, :-1]] = -1
    proposed[proposed == of[:, None]] = -1
    vectors = points[proposed]
    far = 2 - 2 * np.einsum("ijk,ik->ij", vectors, points[of])
    far[proposed < 0] = np.inf
    order = np.argsort(far, axis=1)
    proposed, far = np.take_along_axis(proposed, order, 1), np.take_along_axis(far, order, 1)
    vectors = np.take_along_axis(vectors, order[:, :, None], 1)
    between = 2 - 2 * (vectors @ vectors.transpose(0, 2, 1))
    open_ = np.isfinite(far)
    kept = np.full((len(of), degree), -1)
    rows = np.arange(len(of))
    for k in range(degree):
        first = open_.argmax(1)
        has = open_[rows, first]
        if not has.any():
            break
        kept[has, k] = proposed[rows, first][has]
        open_ &= relax * between[rows, first] > far
        open_[rows, first] = False
    return kept


def build_graph(points: np.ndarray, degree: int = 24, beam: int = 40, relax: float = 1.2) -> np.ndarray:
    """Neighbours of every unit vector in ``points``; point 0 is where searches start."""
    n = len(points)
    random = np.random.default_rng(n)
    graph = np.full((n, degree), -1)
    graph[:, : degree // 3] = random.integers(0, n, (n, degree // 3))
    order = random.permutation(n)
    for i in range(0, n, BATCH):
        of = order[i : i + BATCH]
        found, _ = beam_search(points, graph, 0, points[of], beam)
        graph[of] = prune(points, of, np.concatenate([found, graph[of]], 1), degree, relax)
        # Edges back: group them by the point they leave from.
        back = np.stack([graph[of].ravel(), np.repeat(of, degree)])[:, graph[of].ravel() >= 0]
        back = back[:, np.argsort(back[0], kind="stable")]
        sources, first, count = np.unique(back[0], return_index=True, return_counts=True)
        for lo in range(0, int(count.max(initial=0)), degree):
            more = count > lo
            column = np.arange(lo, min(lo + degree, int(count.max())))
            at = np.minimum(first[more][:, None] + column, back.shape[1] - 1)
            added = np.where(column < count[more][:, None], back[1][at], -1)
            wanted = np.concatenate([graph[sources[more]], added], 1)
            for j in range(0, len(wanted), BATCH):
                graph[sources[more][j : j + BATCH]] = prune(points, sources[more][j : j + BATCH], wanted[j : j + BATCH], degree, relax)
    return graph


def unit(vectors: np.ndarray) -> np.ndarray:
    largest = np.abs(vectors).max(axis=1, keepdims=True)
    scaled = vectors / largest
    return (scaled / np.linalg.norm(scaled, axis=1, keepdims=True)).astype(np.float32)


def cosine(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Cosine of rows in double precision."""
    return np.einsum("ij,ij->i", a, b) / (np.sqrt(np.einsum("ij,ij->i", a, a)) * np.sqrt(np.einsum("ij,ij->i", b, b)))


def distinct_vectors(vectors: DataFrame, ids_kept: int) -> DataFrame:
    """One row per distinct vector, with its smallest ids; a vector may have any number of copies."""
    rows = vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("embedding")).withColumn("_key", F.xxhash64("embedding"))
    salted = W.partitionBy("_key", "embedding", F.pmod(F.xxhash64("vec_id"), F.lit(64))).orderBy("vec_id")
    few = rows.withColumn("_n", F.row_number().over(salted)).filter(F.col("_n") <= ids_kept)
    return few.groupBy("_key", "embedding").agg(F.slice(F.array_sort(F.collect_set("vec_id")), 1, ids_kept).alias("ids")).select(F.element_at("ids", 1).alias("vec_id"), "embedding", "ids")


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 5, shard_rows: int = 5000, beam: int = 48) -> DataFrame:
    """The k nearest vectors found for every query, without itself: query_id, rank, vec_id, score.

    Both tables hold ``vec_id`` and ``embedding``.  The score is the cosine in double
    precision, and ties go to the smaller vec_id.  Vectors that are null, empty or zero, or
    hold a null or a non-finite component, take no part, and only vectors of the same width
    meet.
    """
    not_zero = F.exists("embedding", lambda x: x != 0)
    points = save(distinct_vectors(vectors.filter(not_zero), k + 1), "distinct_vectors")
    shards = max(1, math.ceil(points.count() / shard_rows))

    def build(frame: pd.DataFrame) -> pd.DataFrame:
        out = []
        frame = frame[[len(v) > 0 and bool(np.isfinite(np.asarray(v, float)).all()) for v in frame["embedding"]]]
        for _, rows in frame.groupby(frame["embedding"].map(len)):
            matrix = np.stack(rows["embedding"].to_list()).astype(np.float64)
            ids = np.full((len(rows), k + 1), -1, np.int64)
            for i, x in enumerate(rows["ids"]):
                ids[i, : len(x)] = x
            graph = build_graph(unit(matrix)).astype(np.int32)
            out.append((matrix.shape[1], ids.tobytes(), matrix.tobytes(), graph.tobytes()))
        return pd.DataFrame(out, columns=["width", "ids", "vectors", "graph"])

    shard = F.pmod(F.xxhash64("vec_id"), F.lit(shards)).alias("shard")
    graphs = save(points.repartition(shards, shard).groupBy(shard).applyInPandas(build, "width int, ids binary, vectors binary, graph binary"), "graphs")
    asked = save(pack_blocks(queries.filter(not_zero).repartition(8), 1024), "query_blocks")

    def search(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in frames:
            for row in rows.to_dict("records"):
                query_ids, q = unpack(row["q_ids"], row["q_vectors"])
                v = np.frombuffer(row["vectors"], np.float64).reshape(-1, row["width"])
                ids = np.frombuffer(row["ids"], np.int64).reshape(len(v), -1)
                graph = np.frombuffer(row["graph"], np.int32).reshape(len(v), -1)
                found, _ = beam_search(unit(v), graph, 0, unit(q), beam)
                found = found[:, : 2 * (k + 1)]
                at_q, at = np.nonzero(found >= 0)
                at_v = found[at_q, at]
                score = np.repeat(cosine(q[at_q], v[at_v]), k + 1)
                result = pd.DataFrame({"query_id": np.repeat(query_ids[at_q], k + 1), "vec_id": ids[at_v].ravel(), "score": score})
                result = result[(result["vec_id"] >= 0) & (result["vec_id"] != result["query_id"])]
                result = result.sort_values(["query_id", "score", "vec_id"], ascending=[True, False, True])
                yield result.groupby("query_id").head(k)

    pairs = graphs.crossJoin(asked.withColumnsRenamed({"width": "q_width", "ids": "q_ids", "vectors": "q_vectors"})).filter("width = q_width")
    return best_per_query(pairs.mapInPandas(search, "query_id long, vec_id long, score double"), k)
