"""Mixing sources to target weights with proportionate-fair scheduling.

The documents of every source are cut into blocks.  One block takes one slot of the
mixture.  A source of weight ``w`` releases its block ``j`` (from 0) at slot
``floor(j / w)`` and must have placed it by slot ``ceil((j + 1) / w)``.  Among the released
blocks, the one with the earliest deadline goes first.  At every slot each source is then
less than one block away from its exact share.

Weights are fractions of a common period, so the schedule repeats: only one period is
worked out, however many documents there are, and every document finds its slot by
arithmetic.
"""

from __future__ import annotations

import heapq
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from impactlens.llm.tables import number_within


def whole_shares(weights: list[float], period: int) -> list[int]:
    """Blocks of each source in a period: in proportion to its weight, at least one."""
    total = sum(weights)
    exact = [w / total * (period - len(weights)) for w in weights]
    shares = [1 + int(x) for x in exact]
    by_rest = sorted(range(len(weights)), key=lambda i: int(exact[i]) - exact[i])
    for i in by_rest[: period - sum(shares)]:
        shares[i] += 1
    return shares


def schedule(shares: list[int]) -> list[tuple[int, int, int, int]]:
    """Slots of one period: (source, block, release, deadline), earliest deadline first."""
    period = sum(shares)
    waiting = [(0, i, 0) for i in range(len(shares))]
    ready: list[tuple[int, int, int, int]] = []
    slots = []
    for slot in range(period):
        while waiting and waiting[0][0] <= slot:
            release, i, block = heapq.heappop(waiting)
            heapq.heappush(ready, (-(-(block + 1) * period // shares[i]), i, block, release))
        deadline, i, block, release = heapq.heappop(ready)
        slots.append((i, block, release, deadline))
        if block + 1 < shares[i]:
            heapq.heappush(waiting, ((block + 1) * period // shares[i], i, block + 1))
    return slots


def mix_sources(
    docs: DataFrame,
    weights: Mapping[str | None, float] | None = None,
    smoothing: float = 0.5,
    block_docs: int = 16,
    period: int = 10_000,
    id_col: str = "doc_id",
    source_col: str = "source",
) -> DataFrame:
    """Place of every document in a mixture of all sources.

    ``weights`` gives each source's target weight (above 0); a source it doesn't name gets
    the smallest weight named.  Without it, a source weighs its number of documents to the
    power ``smoothing``.  Returned: the id, ``source``, ``weight`` (its exact share of the
    slots), ``block`` (from 0 in the source), ``release``, ``deadline`` and ``slot`` of that
    block, and ``position``; reading by ``position`` gives the mixture.  No document is left
    out or repeated: when a source has run out, its slots stay empty and the others keep
    their proportions.

    A null source is a source of its own.  Rows that share an id share a place.  An empty
    table gives an empty result.
    """
    key = F.coalesce(F.concat(F.lit("="), F.col(source_col).cast("string")), F.lit("-"))
    rows = docs.select(F.col(id_col).alias("_id"), key.alias("_source")).groupBy("_id").agg(F.min("_source").alias("_source"))
    sizes = {r["_source"]: r["n"] for r in rows.groupBy("_source").agg(F.count("*").alias("n")).collect()}
    names = sorted(sizes)
    if weights is None:
        wanted = [sizes[n] ** smoothing for n in names]
    else:
        named = {"-" if k is None else f"={k}": float(v) for k, v in weights.items()}
        wanted = [named.get(n, min(named.values())) for n in names]
    shares = whole_shares(wanted, max(period, 10 * len(names))) if names else []
    total = sum(shares) or 1
    slots = [(names[i], shares[i], b, slot, r, d) for slot, (i, b, r, d) in enumerate(schedule(shares))]
    plan = docs.sparkSession.createDataFrame(
        slots, "_source string, _share long, _block long, _slot long, _release long, _deadline long"
    )
    shares_of = F.broadcast(plan.select("_source", "_share").distinct())
    block = F.floor(F.col("number") / block_docs)
    rounds = F.floor(F.col("block") / F.col("_share")) * total
    return (
        number_within(rows, "_source", ["_id"])
        .join(shares_of, "_source")
        .withColumn("block", block)
        .withColumn("_block", F.col("block") % F.col("_share"))
        .join(F.broadcast(plan.drop("_share")), ["_source", "_block"])
        .select(
            F.col("_id").alias(id_col),
            F.when(F.col("_source") != "-", F.expr("substring(_source, 2)")).alias("source"),
            (F.col("_share") / total).alias("weight"),
            "block",
            (rounds + F.col("_release")).alias("release"),
            (rounds + F.col("_deadline")).alias("deadline"),
            (rounds + F.col("_slot")).alias("slot"),
            ((rounds + F.col("_slot")) * block_docs + F.col("number") % block_docs).alias("position"),
        )
    )


def in_mixed_order(docs: DataFrame, **options) -> DataFrame:
    """The rows of ``docs`` in the order of the mixture, over all files they are written to."""
    id_col = options.get("id_col", "doc_id")
    places = mix_sources(docs, **options).select(F.col(id_col).alias("_mix_id"), F.col("position").alias("_mix_position"))
    return (
        docs.join(places, docs[id_col].eqNullSafe(places["_mix_id"]))
        .repartitionByRange("_mix_position")
        .sortWithinPartitions("_mix_position")
        .select(*[docs[c] for c in docs.columns])
    )
