"""Toxicity classifier: logistic regression over hashed word features, learnt by FTRL-proximal.

The features of a text are its distinct words, pairs of neighbouring words, and pairs with
one word between them, hashed to a fixed number of coordinates.  FTRL-proximal gives every
coordinate its own learning rate and an L1 penalty sets most weights to exactly 0, so the
model is a short list of weights, whatever the corpus.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from impactlens.llm.words import mix, word_hashes

DIMENSIONS = 1 << 20
#: Weight of the feature that every text has, when there is no label to learn from.
NOTHING_LEARNT = -5.0
ALPHA, BETA, L1, L2 = 2.0, 1.0, 5.0, 0.01
#: Texts whose words and pairs are in memory together.
TEXTS_AT_ONCE = 256


def features(texts: pa.Array) -> Iterator[np.ndarray]:
    """Coordinates of every text, each once; coordinate 0 is set for every text."""
    shift = np.uint64(64 - (DIMENSIONS.bit_length() - 1))
    for i in range(0, len(texts), TEXTS_AT_ONCE):
        words, first = word_hashes(texts.slice(i, TEXTS_AT_ONCE))
        near = mix(words[:-1] + np.uint64(1)) + words[1:]
        skip = mix(words[:-2] + np.uint64(2)) + words[2:]
        single, near, skip = (1 + (mix(x) >> shift).astype(np.int64) % (DIMENSIONS - 1) for x in (words, near, skip))
        for a, b in zip(first[:-1], first[1:]):
            yield np.unique(np.concatenate([[0], single[a:b], near[a : max(a, b - 1)], skip[a : max(a, b - 2)]]))


def ftrl(rows: list[tuple[np.ndarray, int]], passes: int) -> np.ndarray:
    """Weights learnt from (coordinates, label) rows, one row at a time."""
    z, n = np.zeros(DIMENSIONS), np.zeros(DIMENSIONS)

    def weights(z: np.ndarray, n: np.ndarray) -> np.ndarray:
        return -np.sign(z) * np.maximum(np.abs(z) - L1, 0) / ((BETA + np.sqrt(n)) / ALPHA + L2)

    for _ in range(passes):
        for at, label in rows:
            zi, ni = z[at], n[at]
            w = weights(zi, ni)
            slope = 1 / (1 + np.exp(-np.clip(w.sum(), -35, 35))) - label
            more = ni + slope * slope
            z[at] = zi + slope - (np.sqrt(more) - np.sqrt(ni)) / ALPHA * w
            n[at] = more
    return weights(z, n)


def fit(docs: DataFrame, labels: DataFrame, label_col: str = "toxic", sample: int = 20_000, passes: int = 4) -> np.ndarray:
    """Weights learnt from the texts of ``docs`` that have a label in ``labels``.

    At most ``sample`` labelled documents are used, chosen by a hash of their id; this bounds
    the one task that learns.  Null labels count as none; of several labels of a document
    the highest counts.
    """
    chosen = (
        labels.filter(F.col(label_col).isNotNull())
        .groupBy(F.col("doc_id").alias("_id"))
        .agg(F.max(label_col).cast("int").alias("_label"))
        .orderBy(F.xxhash64("_id"))
        .limit(sample)
    )
    texts = docs.join(F.broadcast(chosen), docs["doc_id"] == chosen["_id"]).select("_id", F.col("text").alias("_text"), "_label")

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = []
        for b in batches:
            rows += zip(b.column(0).to_pylist(), (f.astype(np.int32) for f in features(b.column(1))), b.column(2).to_pylist())
        if rows:
            rows.sort(key=lambda r: (int(mix(np.array([r[0]]).astype(np.uint64))[0]), len(r[1])))
            w = ftrl([r[1:] for r in rows], passes)
            at = np.flatnonzero(w)
            yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(w[at])], names=["coordinate", "weight"])

    found = texts.repartition(1).mapInArrow(learn, "coordinate long, weight double").toPandas()
    weights = np.zeros(DIMENSIONS)
    weights[found["coordinate"]] = found["weight"]
    if found.empty:
        weights[0] = NOTHING_LEARNT
    return weights


def score(docs: DataFrame, weights: np.ndarray, *keep: Column | str) -> DataFrame:
    """``doc_id``, ``score`` (0 to 1) and ``predicted`` (score of 0.5 or more) of every row.

    Null and empty texts have a score too: that of a text without words.
    """
    at = np.flatnonzero(weights)
    sparse = pd.Series(weights[at], at)

    def rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        dense = np.zeros(DIMENSIONS)
        dense[sparse.index] = sparse.to_numpy()
        for b in batches:
            sums = np.array([dense[f].sum() for f in features(b.column(1))])
            p = 1 / (1 + np.exp(-np.clip(sums, -500, 500)))
            yield pa.RecordBatch.from_arrays([b.column(0), pa.array(p, pa.float64()), pa.array(p >= 0.5).cast(pa.int32())], names=["doc_id", "score", "predicted"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(rate, "doc_id long, score double, predicted int")


def drop_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose text isn't predicted to be toxic."""
    rated = score(docs, fit(docs, labels))
    toxic = rated.filter("predicted = 1").select(F.col("doc_id").alias("_toxic_id")).distinct()
    return docs.join(toxic, docs["doc_id"] == toxic["_toxic_id"], "left_anti")
