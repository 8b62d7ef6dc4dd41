"""Collocations of a corpus, mined from a weighted graph of overlapping word pairs.

The graph is a de Bruijn graph: a node is a pair of neighbouring words, and an edge to the next
node is a run of three.  Only edges are counted over the corpus.  What is shorter follows from
the flow through the graph: a pair occurs as often as its edges and the ends of pieces after it,
and a word likewise.  Where an edge carries at least half of what passes through a node, the two
are one path, and the pair is not a phrase of its own.

Words travel as 64-bit hashes, each with those that follow it, after every task has added up
its own part of the corpus.  The texts of the few words in the result are looked up last.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from impactlens.llm.tables import save
from impactlens.llm.words import BASE, INVERSE, LOWER, SEGMENT, mix, powers, utf8

SPACE, END = 1, 2
#: What each byte is: part of a word, space between words, or the end of a piece.
KIND = np.zeros(256, np.uint8)
KIND[[9, 32]] = SPACE
KIND[[ord(c) for c in ".,;:!?\n\x0b\x0c\r"]] = END

#: Tokens that a task adds up before it sends them on, and bytes of text behind each part.
TOKENS_AT_ONCE = 1_000_000
PART_BYTES = 32 << 20
#: A node with such a share of all tokens has its edges spread over all parts.
COMMON = 1 / 2000
#: Hashes modulo this many tell which words may be in the result.
FILTER_BITS = 1 << 22


def located_words(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Words of all texts, some at a time: hash, first and last byte, number of their piece, and row.

    Bytes are taken in segments that end at a piece's end or between texts where there is one,
    so memory follows the segment and the longest piece.
    """
    data, offsets = utf8(column)
    at, last = int(offsets[0]), int(offsets[-1])
    while at < last:
        end = min(at + SEGMENT, last)
        if end < last:
            breaks = np.flatnonzero(KIND[data[at:end]] == END)
            row_end = offsets[np.searchsorted(offsets, end, "right") - 1]
            end = int(max(at + breaks[-1] + 1 if len(breaks) else at, row_end))
            if end == at:
                row_end = int(offsets[np.searchsorted(offsets, at, "right")])
                breaks = np.flatnonzero(KIND[data[at:row_end]] == END)
                end = at + int(breaks[0]) + 1 if len(breaks) else row_end
        part = data[at:end]
        kind = KIND[part]
        inside = kind == 0
        starts, ends = inside.copy(), inside.copy()
        starts[1:] &= ~inside[:-1]
        ends[:-1] &= ~inside[1:]
        edges = offsets[np.searchsorted(offsets, at, "right") : np.searchsorted(offsets, end)] - at
        starts[edges] |= inside[edges]
        ends[edges - 1] |= inside[edges - 1]
        new_piece = (kind == END).astype(np.int64)
        np.add.at(new_piece, edges, 1)
        first, stop = np.flatnonzero(starts), np.flatnonzero(ends) + 1
        sums = np.zeros(len(part) + 1, np.uint64)
        np.cumsum(LOWER[part] * powers(BASE, len(part))[: len(part)], out=sums[1:])
        hashes = mix((sums[stop] - sums[first]) * powers(INVERSE, len(part))[first])
        yield hashes, first + at, stop + at, np.cumsum(new_piece)[first], np.searchsorted(offsets, first + at, "right") - 1
        at = end


def edges_of(batch: pa.RecordBatch) -> Iterator[tuple[str, np.ndarray]]:
    """By language: every word with the two after it in its piece, or 0."""
    languages = batch.column(0).dictionary_encode()
    language_of = languages.indices.to_numpy()
    for words, _, _, piece, row in located_words(batch.column(1)):
        following = np.zeros((3, len(words)), np.uint64)
        following[0] = words
        for k in (1, 2):
            following[k, :-k] = np.where(piece[k:] == piece[:-k], words[k:], 0)
        language = language_of[row]
        for code in np.unique(language):
            yield languages.dictionary[int(code)].as_py(), following[:, language == code]


def added_up(edges: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct columns of ``edges``, sorted, with the sums of their ``n``."""
    order = np.lexsort(edges[::-1])
    edges, n = edges[:, order], n[order]
    first = np.flatnonzero(np.concatenate([[True], (edges[:, 1:] != edges[:, :-1]).any(axis=0)])) if len(n) else np.zeros(0, np.int64)
    return edges[:, first], np.add.reduceat(n, first) if len(n) else n


def flow(edges: np.ndarray, n: np.ndarray, words: int) -> tuple[np.ndarray, np.ndarray]:
    """What passes through each run of ``words`` words, from sorted edges: ends of pieces included."""
    short = edges.copy()
    short[words:] = 0
    there = short[words - 1] != 0
    short, n = short[:, there], n[there]
    first = np.flatnonzero(np.concatenate([[True], (short[:, 1:] != short[:, :-1]).any(axis=0)])) if len(n) else np.zeros(0, np.int64)
    return short[:, first], np.add.reduceat(n, first) if len(n) else n


def node_key(edges: np.ndarray) -> np.ndarray:
    return mix(mix(edges[0]) + edges[1])


EDGES = "lang string, part int, first binary, second binary, successors binary, third binary, n binary"


def packed_edges(lang: str, edges: np.ndarray, n: np.ndarray, common: np.ndarray, parts: int) -> pa.RecordBatch:
    """One row of ``EDGES`` for each part: nodes, with their edges side by side.

    A node and its edges are in one part, but for common nodes: there the edges are dealt one
    by one, and the node's flow goes on its own.  Words are sent with their flow, too.
    """
    is_common = np.isin(node_key(edges), common)
    node_edges, node_n = flow(edges[:, is_common], n[is_common], 2)
    word_edges, word_n = flow(edges, n, 1)
    inner = edges[1] != 0  # a word that ends its piece is in its word's flow already
    alone = is_common & (edges[2] != 0)
    keys = np.where(alone, mix(node_key(edges) + edges[2]), node_key(edges))
    own = inner & (alone | ~is_common)
    edges = np.concatenate([edges[:, own], node_edges, word_edges], axis=1)
    n = np.concatenate([n[own], node_n, word_n])
    part = (np.concatenate([keys[own], node_key(node_edges), node_key(word_edges)]) % np.uint64(parts)).astype(np.int32)
    order = np.argsort(part, kind="stable")
    part, edges, n = part[order], edges[:, order], n[order]
    new = np.concatenate([[True], (part[1:] != part[:-1]) | (edges[:2, 1:] != edges[:2, :-1]).any(axis=0)]) if len(n) else np.zeros(0, bool)
    node = np.flatnonzero(new)
    successors = np.diff(np.append(node, len(n))).astype(np.uint32)
    found, first = np.unique(part, return_index=True)
    rows = []
    for number, a, b in zip(found, first, [*first[1:], len(part)]):
        i, j = np.searchsorted(node, [a, b])
        rows.append((lang, number, edges[0, node[i:j]].tobytes(), edges[1, node[i:j]].tobytes(), successors[i:j].tobytes(), edges[2, a:b].tobytes(), n[a:b].astype(np.uint32).tobytes()))
    types = [pa.string(), pa.int32(), *[pa.binary()] * 5]
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows) if rows else [()] * 7, types)], names=[c.split()[0] for c in EDGES.split(", ")])


def common_nodes(texts: DataFrame) -> np.ndarray:
    """Keys of the pairs that make up at least ``COMMON`` of all tokens: 2000 at most."""

    def survey(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words, _, _, piece, _ in located_words(batch.column(1)):
                pairs = node_key(np.stack([words[:-1], words[1:]]))[piece[1:] == piece[:-1]]
                found, n = np.unique(pairs, return_counts=True)
                often = n >= COMMON * len(words)
                columns = [np.append(found[often].view(np.int64), 0), np.append(n[often], len(words))]
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=["node", "n"])

    totals = save(texts.mapInArrow(survey, "node long, n long").groupBy("node").agg(F.sum("n").alias("n")), "common_pairs")
    tokens = totals.filter("node = 0").agg(F.sum("n")).first()[0] or 0
    often = totals.filter((F.col("node") != 0) & (F.col("n") >= max(1, COMMON * tokens)))
    return np.array([r["node"] for r in often.collect()], np.int64).view(np.uint64)


def frequent_runs(texts: DataFrame, least: int) -> DataFrame:
    """Runs of 1 to 3 words (lang, a, b, c as hashes, 0 for none) that occur at least ``least`` times.

    A row of zeros counts all words of a part.
    """
    common = common_nodes(texts)
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = max(int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-size // PART_BYTES))

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: dict[str, list[np.ndarray]] = {}
        tokens = 0

        def send() -> Iterator[pa.RecordBatch]:
            for lang, some in waiting.items():
                edges = np.concatenate(some, axis=1)
                yield packed_edges(lang, *added_up(edges, np.ones(edges.shape[1], np.int64)), common, parts)
            waiting.clear()

        for batch in batches:
            for lang, edges in edges_of(batch):
                waiting.setdefault(lang, []).append(edges)
                tokens += edges.shape[1]
                if tokens >= TOKENS_AT_ONCE:
                    yield from send()
                    tokens = 0
        yield from send()

    def count(rows: pa.Table) -> pa.Table:
        joined = lambda name, kind: np.concatenate([np.frombuffer(x, kind) for x in rows[name].to_pylist()])
        successors = joined("successors", np.uint32)
        edges, n = added_up(np.stack([np.repeat(joined("first", np.uint64), successors), np.repeat(joined("second", np.uint64), successors), joined("third", np.uint64)]), joined("n", np.uint32).astype(np.int64))
        # Edges of common nodes are on their own here: their nodes' flow came with the node.
        apart = np.isin(node_key(edges), common) & (edges[2] != 0)
        pairs, pair_n = flow(edges[:, ~apart], n[~apart], 2)
        words = edges[1] == 0
        full = edges[2] != 0
        found = np.concatenate([edges[:, full], pairs, edges[:, words]], axis=1)
        times = np.concatenate([n[full], pair_n, n[words]])
        often = times >= least
        found = np.append(found[:, often], np.zeros((3, 1), np.uint64), axis=1).view(np.int64)
        times = np.append(times[often], n[words].sum())
        return pa.table({"lang": pa.array([rows["lang"][0].as_py()] * len(times), pa.string()), "a": found[0], "b": found[1], "c": found[2], "n": times})

    dealt = texts.mapInArrow(deal, EDGES)
    return save(dealt.groupBy("lang", "part").applyInArrow(count, "lang string, a long, b long, c long, n long"), "frequent_runs")


def word_texts(texts: DataFrame, wanted: DataFrame) -> DataFrame:
    """``word`` (hash) and ``text`` of the words in ``wanted``, and of some others."""
    bits = np.zeros(FILTER_BITS, bool)
    bits[[r[0] for r in wanted.select(F.pmod("word", F.lit(FILTER_BITS))).distinct().collect()]] = True

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = np.zeros(0, np.uint64)
        for batch in batches:
            data, _ = utf8(batch.column(1))
            for words, first, stop, _, _ in located_words(batch.column(1)):
                maybe = np.flatnonzero(bits[words % np.uint64(FILTER_BITS)])
                found, at = np.unique(words[maybe], return_index=True)
                new = ~np.isin(found, known)
                known = np.union1d(known, found) if len(known) < FILTER_BITS else found
                at = maybe[at[new]]
                spelled = [data[a:b].tobytes().lower().decode("utf-8", "replace") for a, b in zip(first[at], stop[at])]
                yield pa.RecordBatch.from_arrays([pa.array(found[new].view(np.int64)), pa.array(spelled, pa.string())], names=["word", "text"])

    return texts.mapInArrow(look_up, "word long, text string").groupBy("word").agg(F.min("text").alias("text"))


def collocations(docs: DataFrame, least: int = 10, top: int = 2000, covered_percent: int = 50) -> DataFrame:
    """The phrases of 2 or 3 words that hold together best, ``top`` for each language.

    A piece of text ends at a punctuation mark or line end; words are separated by spaces and
    tabs, and A-Z count as a-z.  A phrase occurs ``a`` >= ``least`` times within pieces.  Cut in
    two, its parts occur ``l`` and ``r`` times, and the cut with the lowest score
    floor(1000000 * a * a / (l * r)) counts, the first of equal ones.  A pair goes if a frequent
    phrase of three holds at least ``covered_percent`` of its occurrences.  ``n`` counts all
    words of the language.

    Null texts are empty and a null language is ``und``.  Repeated rows count each time.  Equal
    scores rank by ``a``, then by the phrase in byte order.  No words give no rows.
    """
    texts = docs.select(F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"), F.col("text").cast("string").alias("text"))
    runs = frequent_runs(texts, least)
    totals = runs.filter("a = 0").groupBy("lang").agg(F.sum("n").alias("total"))
    runs = runs.filter("a != 0")
    words, pairs, triples = runs.filter("b = 0"), runs.filter("b != 0 and c = 0"), runs.filter("c != 0")

    def part(of: DataFrame, name: str, *columns: str) -> DataFrame:
        """Counts of the runs that stand at ``columns`` of a phrase."""
        return of.select("lang", *[F.col(c).alias(to) for c, to in zip("abc", columns)], F.col("n").alias(name))

    def scored(l: str, r: str) -> Column:
        """The score in exact decimals; it is a million at most, since n is at most l and r."""
        return F.expr(f"(1000000BD * cast(n as decimal(15,0)) * cast(n as decimal(15,0))) div (cast({l} as decimal(19,0)) * cast({r} as decimal(19,0)))")

    # A node is compacted into a path with the heaviest edge through it.
    heaviest = triples.select("lang", "a", "b", "n").union(triples.select("lang", "b", "c", "n")).groupBy("lang", "a", "b").agg(F.max("n").alias("edge"))
    own = pairs.join(heaviest, ["lang", "a", "b"], "left").filter(F.expr(f"edge is null or 100 * edge < {covered_percent} * n")).drop("edge")
    own = own.join(part(words, "l", "a"), ["lang", "a"]).join(part(words, "r", "b"), ["lang", "b"]).withColumn("score", scored("l", "r"))
    long = triples.join(part(words, "l1", "a"), ["lang", "a"]).join(part(pairs, "r1", "b", "c"), ["lang", "b", "c"])
    long = long.join(part(pairs, "l2", "a", "b"), ["lang", "a", "b"]).join(part(words, "r2", "c"), ["lang", "c"])
    cut = F.when(scored("l1", "r1") <= scored("l2", "r2"), F.struct(F.col("l1").alias("l"), F.col("r1").alias("r"), scored("l1", "r1").alias("score")))
    cut = cut.otherwise(F.struct(F.col("l2").alias("l"), F.col("r2").alias("r"), scored("l2", "r2").alias("score")))
    columns = ["lang", "a", "b", "c", "n", "l", "r", "score"]
    phrases = own.select(columns).union(long.withColumn("cut", cut).select("lang", "a", "b", "c", "n", "cut.*").select(columns))

    best = W.partitionBy("lang").orderBy(F.desc("score"), F.desc("n"))
    chosen = save(phrases.withColumn("_rank", F.rank().over(best)).filter(F.col("_rank") <= top).drop("_rank"), "best_phrases")
    needed = chosen.select(F.explode(F.array("a", "b", "c")).alias("word")).filter("word != 0").distinct()
    spelled = save(word_texts(texts, needed).join(needed, "word", "left_semi"), "phrase_words")
    for c in "abc":
        chosen = chosen.join(spelled.select(F.col("word").alias(c), F.col("text").alias(f"{c}_text")), c, "left")
    named = chosen.select("lang", F.concat_ws(" ", "a_text", "b_text", "c_text").alias("phrase"), F.col("n").alias("a"), "l", "r", "score").join(totals, "lang")
    order = W.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = named.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= top)
    return ranked.select("lang", "rank", "phrase", "a", "l", "r", F.col("total").alias("n"), "score")
