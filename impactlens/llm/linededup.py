"""Near-duplicate lines of a corpus by MinHash over character shingles.

Lines are the parts of a text between line feeds; blank ones don't count.  MinHash bands
propose pairs of lines, their exact Jaccard similarity decides, and of each group of linked
lines only the first one in the corpus stays.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from impactlens.llm.linking import PACKED, band_keys, bit_sketches, linked_groups, packed_keys, small_or_not
from impactlens.llm.tables import save
from impactlens.llm.words import BASE, permutations, powers

#: Of the pairs with a similarity of exactly 0.8, one in 14,000 shares no band.
BANDS, ROWS = 18, 4
#: Bytes of text behind each part of the band keys, and lines signed and pairs of lines compared at a time.
PART_BYTES = 16 << 20
LINES_AT_ONCE = 8192
PAIRS_AT_ONCE = 1000
BLANK = " \t\r\x0b\x0c"


def shingle_set(line: str, size: int) -> np.ndarray:
    """Sorted hashes of the distinct runs of ``size`` characters in lower case; a shorter line is one run."""
    chars = np.frombuffer(line.lower().encode("utf-32-le", "replace"), np.uint32).astype(np.uint64) + np.uint64(1)
    size = min(size, len(chars))
    hashes = sum(chars[k : len(chars) - size + 1 + k] * weight for k, weight in enumerate(powers(BASE, size)[1 : size + 1]))
    hashes.sort()
    return hashes[np.concatenate([[True], hashes[1:] != hashes[:-1]])]


def similar(a: np.ndarray, b: np.ndarray, percent: int) -> bool:
    """Whether two shingle sets have a Jaccard similarity of ``percent`` or more."""
    if 100 * min(len(a), len(b)) < percent * max(len(a), len(b)):
        return False
    both = np.concatenate([a, b])
    both.sort()
    common = np.count_nonzero(both[1:] == both[:-1])
    return 100 * common >= percent * (len(both) - common)


def line_samples(lines: list[str], size: int, permuted: np.ndarray, at_once: int = 1 << 16) -> np.ndarray:
    """MinHash samples of the character shingles of every line, many lines at a time.

    Shingles count by 32-bit hashes.  A line shorter than one is filled up with line feeds.
    """
    lines = [x.lower().ljust(size, "\n") for x in lines]
    lengths = np.array([len(x) for x in lines], np.int64)
    weights = np.random.default_rng(11).integers(1 << 31, size=size, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
    out, i = np.empty((len(lines), len(permuted)), np.uint32), 0
    ends = np.cumsum(lengths)
    while i < len(lines):
        before = ends[i] - lengths[i]
        j = max(i + 1, int(np.searchsorted(ends, before + at_once)))
        chars = np.frombuffer("".join(lines[i:j]).encode("utf-32-le", "replace"), np.uint32)
        items = sum(chars[k : len(chars) - size + 1 + k] * weight for k, weight in enumerate(weights))
        inside = np.ones(len(chars), bool)
        for k in range(1, size):
            inside[ends[i:j] - before - k] = False
        items = mix_short(items[inside[: len(items)]])
        shingles = lengths[i:j] - size + 1
        first, permuted_items = np.cumsum(shingles) - shingles, np.empty_like(items)
        for k, multiplier in enumerate(permuted):
            out[i:j, k] = np.minimum.reduceat(np.multiply(items, multiplier, out=permuted_items), first)
        i = j
    return out


def mix_short(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 32-bit word (a bijection)."""
    h = (h ^ (h >> np.uint32(16))) * np.uint32(0x85EBCA6B)
    h = (h ^ (h >> np.uint32(13))) * np.uint32(0xC2B2AE35)
    return h ^ (h >> np.uint32(16))


def line_id(line: str) -> int:
    """The id that Spark's xxhash64 gives the line."""
    return xxhash.xxh64_intdigest(line.encode("utf-8", "replace"), 42)


def line_bands(docs: DataFrame, shingle_chars: int) -> DataFrame:
    """Packed band keys of all lines; equal lines of a batch count once."""
    size = docs.agg(F.sum(F.octet_length(F.col("text").cast("string")))).first()[0] or 0
    parts = max(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-size // PART_BYTES))

    def sign(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        permuted = permutations(BANDS * ROWS)
        for rows in frames:
            lines = list({x for text in rows["text"] if text for x in text.split("\n") if x.strip(BLANK)})
            # Samples and keys take several times the room of the lines, so only some lines have them at once.
            for some in (lines[i : i + LINES_AT_ONCE] for i in range(0, len(lines), LINES_AT_ONCE)):
                samples = line_samples(some, shingle_chars, permuted)
                ids = np.array([line_id(x) for x in some], np.uint64).view(np.int64)
                yield packed_keys(band_keys(samples, ROWS), ids, parts, bit_sketches(samples))

    return docs.select(F.col("text").cast("string")).mapInPandas(sign, PACKED)


def numbered_lines(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``at`` (from 0), ``line`` and its ``id`` of every line that isn't blank."""
    lines = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.posexplode(F.split("text", "\n")).alias("at", "line"))
    return lines.filter(F.ltrim("line", F.lit(BLANK)) != "").withColumn("id", F.xxhash64("line"))


def repeated_lines(docs: DataFrame, shingle_chars: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id`` and ``removed``: the numbers (from 0) of its lines that an earlier line stands for.

    Documents without such lines have no row.  Earlier means a smaller doc_id, then a
    smaller line number.  Repeated rows are one document: they keep and lose the same lines.
    """

    def compare(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in (frame[i : i + PAIRS_AT_ONCE] for frame in frames for i in range(0, len(frame), PAIRS_AT_ONCE)):
            sets = {x: shingle_set(x, shingle_chars) for x in {*rows["a_line"], *rows["b_line"]}}
            yield rows.loc[[similar(sets[a], sets[b], percent) for a, b in zip(rows["a_line"], rows["b_line"])], ["a", "b"]]

    def to_sets(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in frames:
            yield pd.DataFrame({"id": rows["id"], "items": [shingle_set(x, shingle_chars).view(np.int64) for x in rows["line"]]})

    def texts_of(ids: DataFrame) -> DataFrame:
        lines = numbered_lines(docs).join(small_or_not(ids), "id", "left_semi")
        return save(lines.select("id", "line").dropDuplicates(["id"]), "line_texts")

    def sets_of(ids: DataFrame) -> DataFrame:
        return texts_of(ids).mapInPandas(to_sets, "id long, items array<long>")

    def verify(pairs: DataFrame) -> DataFrame:
        texts = texts_of(save(pairs.select(F.col("a").alias("id")).union(pairs.select("b")).distinct(), "needed_lines"))
        side = lambda name: texts.select(F.col("id").alias(name), F.col("line").alias(f"{name}_line"))
        return pairs.join(side("a"), "a").join(side("b"), "b").select("a", "b", "a_line", "b_line").mapInPandas(compare, "a long, b long")

    groups = save(linked_groups(line_bands(docs, shingle_chars), verify, sets_of, percent), "line_groups")
    lines = save(numbered_lines(docs).select("doc_id", "at", "id"), "lines")
    firsts = lines.groupBy("id").agg(F.min(F.struct("doc_id", "at")).alias("first"), F.count("*").alias("n"))
    shared = firsts.join(groups, "id", "left").filter("n > 1 or component is not null").select("id", "first", F.coalesce("component", "id").alias("component"))
    shared = save(shared, "shared_lines")
    stays = shared.groupBy("component").agg(F.min("first").alias("stays"))
    places = small_or_not(save(shared.join(stays, "component").select("id", "stays"), "kept_lines"))
    removed = lines.join(places, "id").filter(F.struct("doc_id", "at") != F.col("stays"))
    return removed.groupBy("doc_id").agg(F.sort_array(F.collect_set("at")).alias("removed"))


def without_lines(text: str, removed: str) -> Column:
    """The column ``text`` without the lines whose numbers (from 0) are in ``removed``.

    The lines are the argument of a function, so a text is split once wherever the optimizer
    copies the expression to, such as into a filter on the result.  As a column of their own
    they would be put in there, and split again for each line.
    """

    def rest(lines: Column) -> Column:
        left = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), removed)
        return F.array_join(F.transform(left, lambda i: F.get(lines, i)), "\n")

    return F.get(F.transform(F.array(F.split(text, "\n")), rest), F.lit(0))


def drop_repeated_lines(docs: DataFrame, **options) -> DataFrame:
    """``docs`` with only the first of each group of near-duplicate lines, and ``removed_lines``.

    Texts keep the order of their lines.  A text that had nothing but such lines becomes
    empty; a null text stays null.  ``removed_lines`` counts what a row has lost; a column
    of that name is replaced, all others stay.  An empty table gives an empty one.
    """
    removed = repeated_lines(docs, **options).select(F.col("doc_id").alias("_id"), F.col("removed").alias("_removed"))
    text = F.when(F.col("_removed").isNull(), F.col("text")).otherwise(without_lines("text", "_removed"))
    joined = docs.join(removed, docs["doc_id"] == removed["_id"], "left")
    columns = [text.alias("text") if c == "text" else docs[c] for c in docs.columns if c != "removed_lines"]
    return joined.select(*columns, F.coalesce(F.size("_removed"), F.lit(0)).alias("removed_lines"))
