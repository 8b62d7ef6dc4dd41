"""Groups of similar items from MinHash bands: candidate pairs, then connected components.

A band key is shared by items that agree in several MinHash samples.  Keys travel packed,
many to a row.  A key shared by a few items gives all their pairs.  One shared by many
gives the pairs of one of them, its pivot, with the others: each of an item's bands has
another pivot.  Where the links found don't connect such a group, the items outside the
pivot's component are compared with all the others, block by block, so no link is lost.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from impactlens.llm.tables import save
from impactlens.llm.words import mix

PACKED = "part int, keys binary, ids binary, sketches binary"
#: Keys shared by up to so many items give all pairs.
FEW = 6
#: With sketches, so do keys shared by up to ``MANY``, as long as few of their pairs are likely ones.
MANY, PAIRS_PER_ITEM = 1024, 8
#: A table of so many ids is small enough to be sent to all executors.
SMALL_TABLE = 1_000_000
#: Bits in which the sketches of two items may differ.  At a similarity of 0.8 they differ in 6.4 on
#: average, and in more than this once in 30,000 times.
MOST_BITS = 17
#: Items of a key that one task compares with each other.
BLOCK_ITEMS = 512


def small_or_not(ids: DataFrame, most: int | None = None) -> DataFrame:
    """Have a table of ids broadcast, if it is small; a larger one is shuffled.

    Without ``most``, the number of rows that it has at most, the rows of a saved table are counted.
    """
    return F.broadcast(ids) if (ids.count() if most is None else most) <= SMALL_TABLE else ids


def band_keys(samples: np.ndarray, rows: int) -> np.ndarray:
    """Keys of all bands, from one line of MinHash samples per item."""
    bands = samples.reshape(len(samples), -1, rows).astype(np.uint64)
    keys = np.broadcast_to(np.arange(1, bands.shape[1] + 1, dtype=np.uint64), bands.shape[:2])
    for k in range(rows):
        keys = mix(keys + bands[:, :, k])
    return keys


def bit_sketches(samples: np.ndarray) -> np.ndarray:
    """64 bits for each item: one of each of its first 64 MinHash samples."""
    bits = mix(samples[:, :64].astype(np.uint64) + np.arange(1, 65, dtype=np.uint64)) >> np.uint64(63)
    return np.packbits(bits.astype(np.uint8), axis=1).view(np.uint64).ravel()


def packed_keys(keys: np.ndarray, ids: np.ndarray, parts: int, sketches: np.ndarray | None = None) -> pd.DataFrame:
    """Rows of ``PACKED``: the (key, id) entries dealt to ``parts`` by their key, with the items' ``sketches``, if any."""
    item = np.repeat(np.arange(len(ids)), keys.shape[1])
    keys = keys.ravel()
    part = (keys % np.uint64(parts)).astype(np.uint16 if parts <= 1 << 16 else np.int32)  # short numbers sort faster
    order = np.argsort(part, kind="stable")
    keys, item, part = keys[order], item[order], part[order]
    found, first = np.unique(part, return_index=True)
    cut = lambda values: [values[a:b].tobytes() for a, b in zip(first, [*first[1:], len(part)])]
    return pd.DataFrame({"part": found.astype(np.int32), "keys": cut(keys), "ids": cut(ids.astype(np.int64)[item]), "sketches": cut(sketches[item]) if sketches is not None else b""})


def close_pairs(at: np.ndarray, end: np.ndarray, sketches: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of entries of one key, from ``at`` to its ``end``, whose sketches don't differ too much."""
    step = 1
    while len(at := at[at + step < end[at]]):
        near = np.bitwise_count(sketches[at] ^ sketches[at + step]) <= MOST_BITS
        yield at[near], at[near] + step
        step += 1


def pairs_of_part(rows: pd.DataFrame) -> pd.DataFrame:
    """Candidate pairs of the items that share keys.

    A pair whose sketches differ too much isn't ``likely``.  It is only kept where it tells which
    items a large group has.
    """
    keys, ids = np.frombuffer(b"".join(rows["keys"]), np.uint64), np.frombuffer(b"".join(rows["ids"]), np.int64)
    sketches = np.frombuffer(b"".join(rows["sketches"]), np.uint64)
    sketched = len(sketches) > 0
    # Most keys belong to one entry, which has no pair; only the others are put in order by id too.
    order = np.argsort(keys)
    same = keys[order[1:]] == keys[order[:-1]]
    order = order[np.append(same, False) | np.insert(same, 0, False)] if len(keys) else order
    order = order[np.lexsort((ids[order], keys[order]))]
    keys, ids, sketches = keys[order], ids[order], sketches[order] if sketched else np.zeros(len(order), np.uint64)
    new = np.ones(len(keys), bool)
    new[1:] = (keys[1:] != keys[:-1]) | (ids[1:] != ids[:-1])
    keys, ids, sketches = keys[new], ids[new], sketches[new]
    _, first, group, size = np.unique(keys, return_index=True, return_inverse=True, return_counts=True)
    end, at, all_pairs = (first + size)[group], np.arange(len(keys)), size <= FEW
    if sketched:
        medium, close = (size > FEW) & (size <= MANY), np.zeros(len(size), np.int64)
        for i, _ in close_pairs(at[medium[group]], end, sketches):
            close += np.bincount(group[i], minlength=len(size))
        all_pairs |= medium & (close <= PAIRS_PER_ITEM * size)
    pairs = [np.stack(p) for p in close_pairs(at[all_pairs[group]], end, sketches)]
    many = at[~all_pairs[group]]
    pivot = first[group[many]] + ((keys[many] >> np.uint64(20)) % size[group[many]].astype(np.uint64)).astype(np.int64)
    a, b = np.concatenate([*pairs, np.stack([pivot, many])[:, pivot != many]], axis=1)
    large = np.arange(len(a)) >= sum(p.shape[1] for p in pairs)
    likely = np.bitwise_count(sketches[a] ^ sketches[b]) <= MOST_BITS
    return pd.DataFrame({"key": keys[a].view(np.int64), "a": ids[a], "b": ids[b], "large": large, "likely": likely})


def components(links: DataFrame) -> DataFrame:
    """``id`` and ``component`` (the smallest id it is linked with) of all ids in the saved links (a, b) but the smallest ones.

    Union-find by alternating stars: each id hands its larger neighbours, then its smaller
    ones, to the smallest id it knows, until nothing changes.  For the larger ones it takes the
    smallest id that this one knows, which saves rounds.  No id gathers its neighbours in one
    place, so components may have any size.  Few links are joined without being shuffled.
    """

    def state(edges: DataFrame) -> tuple:
        return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("id", "component").cast("decimal(38,0)"))).first())

    edges = links.filter("a != b").select(F.greatest("a", "b").alias("id"), F.least("a", "b").alias("component"))
    before = state(edges)
    while True:
        most = 2 * before[0]
        both = edges.union(edges.select("component", "id"))
        least = both.groupBy("id").agg(F.least("id", F.min("component")).alias("least"))
        further = least.join(small_or_not(least.select(F.col("id").alias("least"), F.col("least").alias("further")), most), "least")
        larger = edges.join(small_or_not(further.select(F.col("id").alias("component"), "further"), most), "component").select("id", F.col("further").alias("component"))
        least = larger.groupBy("id").agg(F.min("component").alias("least"))
        is_least = F.col("component") == F.col("least")
        smaller = larger.join(small_or_not(least, most), "id").select(F.when(is_least, F.col("id")).otherwise(F.col("component")).alias("id"), F.col("least").alias("component"))
        edges = save(smaller.distinct(), "links")
        now = state(edges)
        if now == before:
            return edges
        before = now


def common_items(a: list[np.ndarray], b: list[np.ndarray], chunk: int = 4096) -> np.ndarray:
    """Number of items that each set of ``a`` shares with each set of ``b``."""
    both = np.intersect1d(np.concatenate(a), np.concatenate(b))
    counts = np.zeros((len(a), len(b)), np.float32)

    def has(sets: list[np.ndarray], some: np.ndarray) -> np.ndarray:
        items, row = np.concatenate(sets), np.repeat(np.arange(len(sets)), [len(x) for x in sets])
        at = np.minimum(np.searchsorted(some, items), len(some) - 1)
        found = some[at] == items
        out = np.zeros((len(sets), len(some)), np.float32)
        out[row[found], at[found]] = 1
        return out

    for i in range(0, len(both), chunk):
        counts += has(a, both[i : i + chunk]) @ has(b, both[i : i + chunk]).T
    return counts


def links_of_open_groups(placed: DataFrame, item_sets: Callable[[DataFrame], DataFrame], percent: int) -> DataFrame:
    """Links (a, b) between the items of a group outside its home component and all its others.

    ``placed``, a saved table, has (key, pivot, id, component); the component of a key's pivot
    is its home.  The items of a group meet in blocks of at most about ``BLOCK_ITEMS``, whose
    full sets are compared as matrices, so only links become rows.
    """
    most = placed.count()
    homes = small_or_not(placed.filter("pivot").select("key", F.col("component").alias("home")), most)
    members = placed.join(homes, "key").select("home", "id", "component").distinct().withColumn("away", F.col("component") != F.col("home"))
    sizes = members.groupBy("home").agg(F.count("*").alias("all"), F.count_if("away").alias("outside")).filter("outside > 0")
    blocks = lambda n: F.ceil(F.col(n) / BLOCK_ITEMS).cast("int")
    sizes = sizes.select("home", blocks("all").alias("blocks"), blocks("outside").alias("away_blocks"))
    members = save(members.join(small_or_not(sizes, most), "home"), "open_members")
    if members.isEmpty():
        return members.select(F.col("id").alias("a"), F.col("id").alias("b")).limit(0)
    every = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    dealt = lambda n: F.pmod(F.xxhash64("id"), F.col(n)).cast("int")
    asked = members.filter("away").select("home", "id", "component", F.lit(True).alias("asks"), dealt("away_blocks").alias("row"), every("blocks").alias("column"))
    others = members.select("home", "id", "component", F.lit(False).alias("asks"), every("away_blocks").alias("row"), dealt("blocks").alias("column"))
    sets = item_sets(save(members.select("id").distinct(), "open_items"))

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        a, b = rows[rows["asks"]], rows[~rows["asks"]]
        if a.empty or b.empty:
            return pd.DataFrame({"a": [], "b": []}, dtype="int64")
        common = common_items(a["items"].to_list(), b["items"].to_list())
        total = a["items"].map(len).to_numpy()[:, None] + b["items"].map(len).to_numpy() - common
        linked = (100 * common >= percent * total) & (a["component"].to_numpy()[:, None] != b["component"].to_numpy())
        i, j = np.nonzero(linked)
        return pd.DataFrame({"a": a["id"].to_numpy()[i], "b": b["id"].to_numpy()[j]})

    return asked.union(others).join(sets, "id").groupBy("home", "row", "column").applyInPandas(compare, "a long, b long")


def linked_groups(packed: DataFrame, verify: Callable[[DataFrame], DataFrame], item_sets: Callable[[DataFrame], DataFrame], percent: int) -> DataFrame:
    """``id`` and ``component`` of all items with a link to another one.

    ``packed`` has rows of ``PACKED``.  ``verify`` gets distinct pairs (a, b) and returns
    those whose sets have a Jaccard similarity of ``percent`` or more; ``item_sets`` gets
    ids and returns ``id`` and ``items``, the whole set as an array.
    """
    pairs = save(packed.groupBy("part").applyInPandas(pairs_of_part, "key long, a long, b long, large boolean, likely boolean"), "candidates")
    distinct = save(pairs.filter("likely").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct(), "pairs")
    links = save(verify(distinct), "links")
    found = components(links)
    many = pairs.filter("large")
    members = many.select("key", F.col("b").alias("id"), F.lit(False).alias("pivot")).union(many.select("key", "a", F.lit(True)).distinct())
    placed = members.join(small_or_not(found), "id", "left").select("key", "pivot", "id", F.coalesce("component", "id").alias("component"))
    more = save(links_of_open_groups(save(placed, "members"), item_sets, percent), "more_links")
    if not more.isEmpty():
        found = components(save(found.toDF("a", "b").union(more), "links"))
    return found.union(found.select("component", "component").distinct())
