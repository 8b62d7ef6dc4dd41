"""Merkle tree over a dataset: one digest for all rows, and a witness for each of them.

Rows are leaves.  Each group has its own tree, and the groups' roots form the last one.  Runs
of ``FANOUT`` neighbours are hashed into one node until a single one is left.

A witness holds the siblings on a leaf's way up.  It grows while leaves are appended: a leaf
starts with an empty one in an open subtree, and whenever a run of siblings is complete, the
witnesses below it are extended by the digests beside them.  Aligned blocks of leaves are
appended in parallel.  Their roots are then appended like leaves, and what they collect extends
the witnesses of their block.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from impactlens.llm.tables import save

FANOUT = 8
#: Levels that one task builds: a block has up to 8 ** 4 = 4096 nodes.
LEVELS = 4
BLOCK = FANOUT**LEVELS


def leaf_digest(columns: Sequence[str | Column]) -> Column:
    """SHA-256 of a row's values: ``-`` for a null, else its length in bytes, ``:`` and its text."""
    texts = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def in_places(rows: DataFrame, order: Sequence[str]) -> DataFrame:
    """Add ``at`` (from 0, by ``order`` within the ``tree``) and ``size`` (nodes of the tree).

    Rows are sorted in ranges, so a tree of any size spreads.  What joins the ranges together
    is one count for each tree in each range.
    """
    ranges = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    number = rows.repartitionByRange(ranges, "tree", *order).sortWithinPartitions("tree", *order).withColumn("_number", F.monotonically_increasing_id())
    placed = save(number.withColumn("_range", F.spark_partition_id()), "sorted_nodes")
    runs = placed.groupBy("tree", "_range").agg(F.min("_number").alias("_first"), F.count("*").alias("_count"))
    tree = W.partitionBy("tree")
    earlier = F.sum("_count").over(tree.orderBy("_range").rowsBetween(W.unboundedPreceding, -1))
    runs = runs.select("tree", "_range", (F.coalesce(earlier, F.lit(0)) - F.col("_first")).alias("_shift"), F.sum("_count").over(tree).alias("size"))
    return placed.join(runs, ["tree", "_range"]).withColumn("at", F.col("_number") + F.col("_shift")).drop("_number", "_range", "_shift")


class Appender:
    """A block's tree while it grows, with the witnesses of its leaves."""

    def __init__(self, levels: int):
        self.levels = levels
        self.witnesses: list[list[tuple[str, str]]] = []
        self.open: list[list[tuple[str, int]]] = [[] for _ in range(levels + 1)]  # by level: digest and first leaf

    def append(self, digest: str) -> None:
        self.witnesses.append([])
        self.place(0, digest, len(self.witnesses) - 1)

    def place(self, level: int, digest: str, first: int) -> None:
        self.open[level].append((digest, first))
        if level < self.levels and len(self.open[level]) == FANOUT:
            self.complete(level)

    def complete(self, level: int) -> None:
        """Hash the open run of a level and extend the witnesses below it."""
        run, self.open[level] = self.open[level], []
        digests = [d for d, _ in run]
        ends = [first for _, first in run[1:]] + [len(self.witnesses)]
        for i, ((_, first), end) in enumerate(zip(run, ends)):
            step = "".join(digests[:i]), "".join(digests[i + 1 :])
            for witness in self.witnesses[first:end]:
                witness.append(step)
        self.place(level + 1, hashlib.sha256("".join(digests).encode()).hexdigest(), run[0][1])

    def root(self) -> str:
        """Close the runs that stayed short; no more leaves follow."""
        for level in range(self.levels):
            if self.open[level]:
                self.complete(level)
        return self.open[self.levels][0][0]


def grown(block: pa.Table) -> tuple[Appender, pa.Table]:
    """A block with all its nodes appended, and these in order."""
    block = block.sort_by("at")
    size, levels = block["size"][0].as_py(), 0
    while size > 1 and levels < LEVELS:
        size, levels = -(-size // FANOUT), levels + 1
    tree = Appender(levels)
    for digest in block["digest"].to_pylist():
        tree.append(digest)
    return tree, block


def levels_of(nodes: DataFrame) -> list[DataFrame]:
    """``nodes`` (tree, at, size, digest and others) and the roots of their blocks, up to one root for each tree."""

    def close(block: pa.Table) -> pa.Table:
        tree, rows = grown(block)
        at, size = rows["at"][0].as_py() // BLOCK, -(-rows["size"][0].as_py() // BLOCK)
        return pa.table({"tree": rows["tree"][:1], "at": [at], "size": [size], "digest": [tree.root()]})

    levels = [nodes]
    while True:
        blocks = levels[-1].select("tree", "at", "size", "digest").groupBy("tree", F.expr(f"at div {BLOCK}"))
        levels.append(save(blocks.applyInArrow(close, "tree string, at long, size long, digest string"), "block_roots"))
        if levels[-1].filter("size > 1").isEmpty():
            return levels


def extended(nodes: DataFrame, above: DataFrame) -> DataFrame:
    """``nodes`` with their witnesses in their blocks, extended by those of the blocks' roots.

    ``above`` has tree, at, before and after of each root; its ``root`` and ``subroot``, if any, go
    to all of the root's nodes.  A witness is two arrays of equal length, from the leaf up: the digests
    ``before`` and ``after`` its node, joined.
    """
    handed = [name for name in ("root", "subroot") if name in above.columns]
    names = nodes.columns

    def extend(block: pa.Table, root: pa.Table) -> pa.Table:
        tree, out = grown(block)
        tree.root()
        out = out.select(names)
        for side, name in enumerate(("before", "after")):
            rest = root[name][0].as_py()
            out = out.append_column(name, pa.array([[step[side] for step in w] + rest for w in tree.witnesses], pa.list_(pa.string())))
        for name in handed:
            out = out.append_column(name, pa.array([root[name][0].as_py()] * len(out), pa.string()))
        return out

    schema = StructType([*nodes.schema, *[above.schema[name] for name in ("before", "after", *handed)]])
    blocks = nodes.groupBy("tree", F.expr(f"at div {BLOCK}")).cogroup(above.groupBy("tree", "at"))
    return blocks.applyInArrow(extend, schema)


def folded(leaf: str | Column, before: str = "before", after: str = "after") -> Column:
    """The root that a leaf's digest and a witness give."""
    leaf = F.col(leaf) if isinstance(leaf, str) else leaf
    return F.aggregate(F.arrays_zip(before, after), leaf, lambda node, step: F.sha2(F.concat(step[before], node, step[after]), 256))


def witness_digest(before: str = "before", after: str = "after") -> Column:
    """SHA-256 of all siblings of a witness, from the leaf up and from left to right."""
    return F.sha2(F.array_join(F.transform(F.arrays_zip(before, after), lambda step: F.concat(step[before], step[after])), ""), 256)


def manifest(leaves: DataFrame, group: str = "lang", key: str = "doc_id", digest: str = "leaf") -> DataFrame:
    """``leaves`` with ``subroot`` (of their group), ``root`` (of all) and their witness.

    Leaves are in the order of ``key`` within their group, and groups in the order of their
    text; nulls come first.  Repeated keys are in the order of their digests, so the root
    doesn't depend on how the rows are stored.  A lone leaf is its own root.  No rows give
    no rows.  The result has the columns of ``leaves``; those of them named like a new column
    (``subroot``, ``root``, ``before``, ``after``) are replaced.
    """
    names = [c for c in leaves.columns if c not in ("subroot", "root", "before", "after")]
    tree = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit(""))
    packed = leaves.select(tree.alias("tree"), F.col(key).alias("key"), F.col(digest).alias("digest"), F.struct(*[leaves[c] for c in names]).alias("row"))
    levels = levels_of(in_places(save(packed, "leaves"), ["key", "digest"]))
    subroots = levels[-1].select(F.lit("").alias("tree"), F.col("tree").alias("group"), "digest")
    above_groups = levels_of(in_places(subroots, ["group"]))
    nothing = F.array().cast("array<string>")
    above = above_groups[-1].select("tree", "at", nothing.alias("before"), nothing.alias("after"), F.col("digest").alias("root"))
    for nodes in above_groups[-2::-1]:
        above = extended(nodes, above)
    above = above.select(F.col("group").alias("tree"), F.lit(0).cast("long").alias("at"), "before", "after", "root", F.col("digest").alias("subroot"))
    for nodes in levels[-2::-1]:
        above = extended(nodes, above)
    return above.select("row.*", "subroot", "root", "before", "after")
