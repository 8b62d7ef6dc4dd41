"""Near-duplicate documents by MinHash and odd sketches.

Documents are compared by their sets of word shingles.  Equal sets are one item from the
start, however many copies there are.  MinHash bands propose pairs of items.  The same
samples, folded into a bitmap of parities (an odd sketch), tell how similar a pair is from
the number of bits in which the bitmaps differ; pairs that are clearly below the threshold
end there.  The others are confirmed on their full sets.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from impactlens.llm.linking import PACKED, band_keys, linked_groups, packed_keys, small_or_not
from impactlens.llm.tables import save
from impactlens.llm.words import minhash, mix, permutations, shingles, word_hashes

BANDS, ROWS = 24, 4
SKETCH_WORDS = 4
SKETCH_BITS = 64 * SKETCH_WORDS
#: How far below the threshold an estimate must be to end a pair: over five times its error.
SLACK = 0.25


def odd_sketch(samples: np.ndarray) -> np.ndarray:
    """Bitmap whose bits tell whether an odd number of samples fell on them."""
    at = mix(samples.astype(np.uint64) + (np.arange(len(samples), dtype=np.uint64) << np.uint64(32))) % np.uint64(SKETCH_BITS)
    odd = np.bincount(at.astype(np.int64), minlength=SKETCH_BITS) % 2
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def sketch_similarity(a: str, b: str) -> Column:
    """Jaccard similarity estimated from two odd sketches."""
    differ = sum(F.bit_count(F.element_at(a, i + 1).bitwiseXOR(F.element_at(b, i + 1))) for i in range(SKETCH_WORDS))
    odds = F.greatest(F.lit(1e-9), 1 - 2 * differ / SKETCH_BITS)
    return 1 + F.log(odds) * (SKETCH_BITS / (4 * BANDS * ROWS))


def signatures(docs: DataFrame, shingle_words: int) -> DataFrame:
    """Of every document: number of shingles, key of its set, MinHash samples, odd sketch."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        permuted = permutations(BANDS * ROWS)
        for batch in batches:
            words, first = word_hashes(batch.column(1))
            sizes, keys, samples, sketches = [], [], [], []
            for a, b in zip(first[:-1], first[1:]):
                items = shingles(words[a:b], shingle_words)
                sizes.append(len(items))
                keys.append(hashlib.blake2b(items, digest_size=16).digest() if len(items) else None)
                found = minhash(items, permuted) if len(items) else None
                samples.append(found.tobytes() if len(items) else None)
                sketches.append(odd_sketch(found) if len(items) else None)
            columns = [batch.column(0), pa.array(sizes, pa.int64()), pa.array(keys, pa.binary()), pa.array(samples, pa.binary()), pa.array(sketches, pa.list_(pa.int64()))]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "n_shingles", "set_key", "samples", "sketch"])

    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return rows.mapInArrow(sign, "doc_id long, n_shingles long, set_key binary, samples binary, sketch array<long>")


def shingle_sets(docs: DataFrame, shingle_words: int) -> DataFrame:
    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words, first = word_hashes(batch.column(1))
            found = [shingles(words[a:b], shingle_words).view(np.int64) for a, b in zip(first[:-1], first[1:])]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.list_(pa.int64()))], names=["id", "items"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(sets, "id long, items array<long>")


def near_duplicates(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """Groups of documents whose shingle sets have a Jaccard similarity of ``percent`` or more.

    Returned per row of ``docs``: ``doc_id``, ``n_shingles``, ``component_id`` (the smallest
    doc_id reachable over links) and ``kept`` (whether that is the document itself).

    A text with fewer words than a shingle has its whole sequence as its only one.  A text
    that is null or has no words is linked with nothing.  Repeated rows are copies.
    """
    spark = docs.sparkSession
    signed = save(signatures(docs, shingle_words), "signatures")
    classes = signed.filter("n_shingles > 0").groupBy("set_key").agg(F.min("doc_id").alias("first"))
    classes = save(classes, "equal_sets")
    items = save(signed.join(classes.select(F.col("first").alias("doc_id"), "set_key"), ["doc_id", "set_key"]).dropDuplicates(["doc_id"]), "distinct_sets")
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))

    def bands(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in frames:
            if len(rows):
                samples = np.frombuffer(b"".join(rows["samples"]), np.uint32).reshape(len(rows), -1)
                yield packed_keys(band_keys(samples, ROWS), rows["doc_id"].to_numpy(), parts)

    def sets_of(ids: DataFrame) -> DataFrame:
        texts = docs.join(small_or_not(ids), docs["doc_id"] == ids["id"], "left_semi")
        return save(shingle_sets(texts, shingle_words), "shingle_sets").dropDuplicates(["id"])

    def verify(pairs: DataFrame) -> DataFrame:
        sketch = lambda side: items.select(F.col("doc_id").alias(side), F.col("sketch").alias(f"{side}_sketch"))
        likely = pairs.join(sketch("a"), "a").join(sketch("b"), "b").filter(sketch_similarity("a_sketch", "b_sketch") >= percent / 100 - SLACK)
        likely = save(likely.select("a", "b"), "likely_pairs")
        sets = sets_of(save(likely.select(F.col("a").alias("id")).union(likely.select("b")).distinct(), "needed"))
        side = lambda name: sets.select(F.col("id").alias(name), F.col("items").alias(f"{name}_items"))
        common = F.size(F.array_intersect("a_items", "b_items"))
        joined = likely.join(side("a"), "a").join(side("b"), "b")
        return joined.filter(100 * common >= percent * (F.size("a_items") + F.size("b_items") - common)).select("a", "b")

    packed = items.select("doc_id", "samples").mapInPandas(bands, PACKED)
    groups = linked_groups(packed, verify, sets_of, percent)
    placed = classes.join(groups.withColumnRenamed("id", "first"), "first", "left").select("set_key", F.coalesce("component", "first").alias("component"))
    component = F.coalesce("component", "doc_id")
    return signed.select("doc_id", "n_shingles", "set_key").join(placed, "set_key", "left").select(
        "doc_id", "n_shingles", component.alias("component_id"), (component == F.col("doc_id")).alias("kept")
    )


def drop_near_duplicates(docs: DataFrame, **options) -> DataFrame:
    """The rows of ``docs`` without those that a near-duplicate with a smaller doc_id stands for."""
    dropped = near_duplicates(docs, **options).filter("not kept").select(F.col("doc_id").alias("_dropped_id")).distinct()
    return docs.join(dropped, docs["doc_id"] == dropped["_dropped_id"], "left_anti")
