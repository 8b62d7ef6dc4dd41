"""Scores of texts by a hierarchical Pitman-Yor language model learnt from the corpus.

Every context (the word before) is a restaurant: customers are the words that followed it,
and a word's customers sit at one or more tables.  Each table is a customer of the parent
restaurant, which all contexts share.  Gibbs sweeps seat the customers anew, and a word's
probability is averaged over the sweeps.  The parent serves an unlimited number of dishes,
so it also gives the probability of meeting a word for the first time; all unknown words
share it.

Every context seen has a restaurant.  The tokens are dealt to parts by the hash of their
word, so a part knows all customers of its words.  Words with at least ``FREQUENT`` of all
tokens can't be more than 1 / FREQUENT, whatever the corpus; their tokens are dealt by the
context instead, and those after another frequent word travel as counts, so no word and no
pair can make a part large.  What a context's customers add up to over all parts is summed
by the hash of the context and sent back to the parts that asked.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from impactlens.llm.tables import save, save_by
from impactlens.llm.words import word_hashes
from impactlens.session import setting

FREQUENT = 1 / 2000
#: The word that ends each text, and stands before its first word.
END = np.uint64(0x1D8AF066F4D2B0C3)
SWEEPS, WARM_UP = 4, 1
STRENGTH = 1.0
#: The mark of a token that is not learnt from, beside its text.
UNSEEN = np.uint16(1 << 15)
#: Texts and their bytes, about, that are dealt at a time: each byte takes some 30 bytes of arrays.
DOCS_PER_ROW, BYTES_PER_ROW = 1 << 14, 4 << 20
#: Rows travel between Spark and Python in batches of about so many bytes, however long texts are.
BATCH_CONF, BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch", 3 << 20


def pack(numbers: np.ndarray) -> bytes:
    """The first byte of every number, then the second ones and so on: small and sorted numbers compress well so."""
    return np.ascontiguousarray(numbers).view(np.uint8).reshape(-1, numbers.itemsize).T.tobytes()


def unpack(data: bytes, kind: type) -> np.ndarray:
    return np.frombuffer(data, np.uint8).reshape(np.dtype(kind).itemsize, -1).T.copy().view(kind).ravel()


def tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Words of all texts with their ends, the word before each, and each one's text."""
    words, first = word_hashes(texts)
    sizes = np.diff(first)
    out = np.insert(words, first[1:], END)
    before = np.concatenate([[END], out[:-1]])
    return out, before.astype(np.uint64), np.repeat(np.arange(len(sizes)), sizes + 1)


def learn_from(docs: DataFrame, held_out: Column) -> DataFrame:
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"), F.coalesce(held_out, F.lit(False)))


def slices(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, np.ndarray, np.ndarray, pa.Array]]:
    """Ids, held-out marks and texts of some rows at a time, with a number that no other slice has.

    Reading the same rows again gives the same slices and numbers.
    """
    number = TaskContext.get().partitionId() << 32
    for batch in batches:
        size = max(1, min(DOCS_PER_ROW, len(batch) * BYTES_PER_ROW // max(1, batch.column(1).nbytes)))
        for i in range(0, len(batch), size):
            part = batch.slice(i, size)
            number += 1
            yield number, part.column(0).to_numpy(), part.column(2).to_numpy(zero_copy_only=False).astype(bool), part.column(1)


def word_survey(rows: DataFrame) -> DataFrame:
    """Counts (word, n) over the tokens learnt from: of words frequent in a batch, and of all tokens as word 0.

    A word with twice the share ``FREQUENT`` is always found so.  Which ones are found only
    decides how tokens travel.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, _, held, texts in slices(batches):
            words, _, doc = tokens(texts)
            words = words[~held[doc]]
            found, n = np.unique(words, return_counts=True)
            often = n >= FREQUENT * len(words)
            counts = [np.concatenate([[0], found[often].view(np.int64)]), np.concatenate([[len(words)], n[often]])]
            yield pa.RecordBatch.from_arrays([pa.array(x.astype(np.int64)) for x in counts], names=["word", "n"])

    return rows.mapInArrow(count, "word long, n long")


def discount(ones: int, twos: int) -> float:
    """Share of a count that is set aside for new words, from how many counts are 1 and 2."""
    return min(0.95, max(0.1, ones / (ones + 2 * twos))) if ones else 0.5


def seat(customers: np.ndarray, new_table: np.ndarray, taken_off: float, random: np.random.Generator) -> np.ndarray:
    """Tables of groups of customers who sit down one after the other.

    ``new_table`` is each group's pull of a new table; a taken one pulls by its customers
    less ``taken_off``.  Beyond 64 customers, small steps of them sit down at once.
    """
    tables = np.minimum(customers, 1)
    at, n = np.flatnonzero(customers > 1), 1
    while len(at):
        step = np.minimum(max(1, n // 64), customers[at] - n)
        pull = new_table[at]
        tables[at] += random.binomial(step, np.minimum(1, pull / (n - taken_off * tables[at] + pull)))
        n += max(1, n // 64)
        at = at[customers[at] > n]
    return tables


@dataclass
class Restaurants:
    """What pairs need to know of their contexts, numbered from 1; 0 is the parent itself."""

    customers: np.ndarray  # of each context, over all words
    off: float  # discount of the contexts
    root_off: float  # discount of the parent
    tables: np.ndarray  # [sweep, context]: tables; under 0 the parent's customers
    words: int = 0  # distinct words

    def new_table(self, sweep: int) -> np.ndarray:
        """Pull of each context's new tables, for a dish of probability 1."""
        return STRENGTH + self.off * self.tables[sweep]


def sweeps(
    context: np.ndarray, word: np.ndarray, n: np.ndarray, words: int, shared: Restaurants, seed: int, roots: list[np.ndarray] | None = None, first: int = 0
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Seat the customers (context, word, n) in every sweep: tables, and the parent's customers of each word.

    A sweep uses the parent's customers as the one before left them.  For words that other
    parts have too, ``roots`` gives them before each sweep, over all parts.
    """
    direct = np.bincount(word[context == 0], n[context == 0], words)
    inside = context > 0
    root = direct + np.bincount(word[inside & (n > 0)], minlength=words)
    for sweep in range(first, SWEEPS):
        if roots:
            root = roots[sweep]
        chance = np.maximum(root - shared.root_off, 1e-3) / (STRENGTH + shared.tables[sweep, 0])
        random = np.random.default_rng([seed, sweep])
        tables = np.where(inside, seat(n, shared.new_table(sweep)[context] * chance[word], shared.off, random), 0)
        root = direct + np.bincount(word, tables, words)
        yield tables, root


def probabilities(context: np.ndarray, word: np.ndarray, n: np.ndarray, root: np.ndarray, tables: np.ndarray, shared: Restaurants, sweep: int) -> np.ndarray:
    """Probability of each (context, word) pair after one sweep."""
    served = shared.tables[sweep, 0]
    new = (STRENGTH + shared.root_off * shared.words) / (STRENGTH + served)
    parent = np.where(root > 0, (root - shared.root_off) / (STRENGTH + served), new)[word]
    all_ = STRENGTH + shared.customers[context]
    own = (np.maximum(n - shared.off * tables, 0) + shared.new_table(sweep)[context] * parent) / all_
    return np.where(context > 0, own, parent)


def deal_tokens(rows: DataFrame, frequent: np.ndarray, parts: int) -> DataFrame:
    """Tokens packed by part and text, with their contexts.

    Parts from ``parts`` on are those of the frequent words.  Rows of no ``docs`` have pairs of
    frequent words there, with their counts in place of the texts.
    """
    many = np.uint64(parts)

    def packed(part: np.ndarray, words: np.ndarray, contexts: np.ndarray, texts: np.ndarray, number: int, docs: int) -> pa.RecordBatch:
        order = np.argsort(words)
        order = order[np.argsort(part[order], kind="stable")]
        part, words, contexts, texts = part[order], words[order], contexts[order], texts[order]
        found, first = np.unique(part, return_index=True)
        out = []
        for to, a, b in zip(found, first, [*first[1:], len(part)]):
            distinct, n = np.unique(words[a:b], return_counts=True)
            out.append((to, number, docs, distinct.tobytes(), n.astype(np.uint32).tobytes(), contexts[a:b].tobytes(), texts[a:b].tobytes()))
        types = [pa.int32(), pa.int64(), pa.int32(), *[pa.binary()] * 4]
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out) if out else [()] * 7, types)], names=["part", "slice", "docs", "words", "counts", "contexts", "texts"])

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        met = np.zeros((len(frequent), len(frequent)), bool)
        learnt = np.zeros(met.shape, np.int64)
        for number, ids, held, texts in slices(batches):
            words, before, doc = tokens(texts)
            own, context = number_of(words, frequent), number_of(before, frequent)
            both = (own >= 0) & (context >= 0)
            met[context[both], own[both]] = True
            known = both & ~held[doc]
            np.add.at(learnt, (context[known], own[known]), 1)
            part = np.where(own >= 0, before % many + many, words % many).astype(np.int32)
            doc = doc.astype(np.uint16) | np.where(held[doc], UNSEEN, np.uint16(0))
            yield packed(part[~both], words[~both], before[~both], doc[~both], number, len(ids))
        context, own = np.nonzero(met)
        yield packed((frequent[context] % many + many).astype(np.int32), frequent[own], frequent[context], learnt[context, own], 0, 0)

    return rows.mapInArrow(deal, "part int, slice long, docs int, words binary, counts binary, contexts binary, texts binary")


def number_of(words: np.ndarray, frequent: np.ndarray) -> np.ndarray:
    """Place of each word among the frequent ones; -1 for others."""
    if not len(frequent):
        return np.full(len(words), -1)
    at = np.minimum(np.searchsorted(frequent, words), len(frequent) - 1)
    return np.where(frequent[at] == words, at, -1)


PART = "part int, words int, known int, seen long, ones long, twos long, once long, twice long, contexts binary, context binary, word binary, n binary, pair binary, texts binary, batches binary"


def gather_parts(dealt: DataFrame, frequent: np.ndarray, parts: int, sum_parts: int) -> DataFrame:
    """One row of ``PART`` for each part: its distinct (context, word) pairs with their counts, and each token's pair.

    ``contexts`` are in the order of where their customers are summed up.  ``known`` counts the words
    learnt from, ``seen`` the pairs, ``ones`` and ``twos`` those
    with such a count, ``once`` and ``twice`` the words; ``batches`` has number and tokens of each.
    """

    def gather(rows: pd.DataFrame) -> pd.DataFrame:
        part = int(rows["part"].iloc[0])
        rows = rows.sort_values("docs", ascending=False)
        joined = lambda name, kind, of=rows: np.frombuffer(b"".join(of[name]), kind)
        with_texts = rows[rows["docs"] > 0]
        texts = joined("texts", np.uint16, with_texts)
        learnt = np.concatenate([texts < UNSEEN, joined("texts", np.int64, rows[rows["docs"] == 0])])
        words, word = np.unique(joined("words", np.uint64), return_inverse=True)
        if part >= parts:
            word, words = number_of(words, frequent)[word], frequent
        word = np.repeat(word, joined("counts", np.uint32))
        contexts, context = np.unique(joined("contexts", np.uint64), return_inverse=True)
        order = np.argsort(contexts % np.uint64(sum_parts), kind="stable")
        place = np.empty(len(order), np.int64)
        place[order] = np.arange(len(order))
        pairs, pair = np.unique(word * len(contexts) + place[context], return_inverse=True)
        n = np.bincount(pair, learnt, len(pairs)).astype(np.int64)
        word, context = pairs // len(contexts), pairs % len(contexts)
        count = np.bincount(word, n, len(words))
        sizes = [int(x.sum()) for x in (count > 0, n > 0, n == 1, n == 2, count == 1, count == 2)]
        batches = np.array([with_texts["slice"], with_texts["texts"].map(len) // 2], np.int64)
        row = [part, len(words), *sizes, contexts[order], context.astype(np.uint32), word.astype(np.uint32), n, pair[: len(texts)].astype(np.uint32), texts & ~UNSEEN, batches]
        return pd.DataFrame([[pack(x) if isinstance(x, np.ndarray) else x for x in row]], columns=[c.split()[0] for c in PART.split(", ")])

    return dealt.groupBy("part").applyInPandas(gather, PART)


MESSAGE = "to int, part int, contexts binary, sums binary"


def messages(part: int, contexts: np.ndarray, sums: np.ndarray, sum_parts: int) -> pd.DataFrame:
    """Rows of ``MESSAGE``: a part's ``sums`` [value, context], by where they are summed up."""
    to = (contexts % np.uint64(sum_parts)).astype(np.int32)
    found, first = np.unique(to, return_index=True)
    ends = [*first[1:], len(to)]
    return pd.DataFrame({"to": found, "part": part, "contexts": [contexts[a:b].tobytes() for a, b in zip(first, ends)], "sums": [pack(sums[:, a:b].astype(np.int64)) for a, b in zip(first, ends)]})


def sums_over_parts(sent: DataFrame, values: int) -> DataFrame:
    """The answer to every message: ``values`` sums of its contexts over all parts."""

    def add(rows: pd.DataFrame) -> pd.DataFrame:
        found, at = np.unique(np.frombuffer(b"".join(rows["contexts"]), np.uint64), return_inverse=True)
        total = np.zeros((values, len(found)), np.int64)
        ends = np.cumsum(rows["contexts"].map(len) // 8).to_list()
        of_rows = [at[a:b] for a, b in zip([0, *ends], ends)]
        for here, x in zip(of_rows, rows["sums"]):
            total[:, here] += unpack(x, np.int64).reshape(values, -1)  # a row has each context once
        return pd.DataFrame({"part": rows["part"], "to": rows["to"], "kind": values, "sums": [pack(total[:, here]) for here in of_rows]})

    return sent.groupBy("to").applyInPandas(add, "part int, to int, kind int, sums binary")


class Part:
    """Pairs of one part, with what the other parts know of their contexts."""

    def __init__(self, rows: pd.DataFrame, answers: pd.DataFrame, model: Model):
        row = rows.iloc[0]
        self.row, self.number, self.words = row, int(row["part"]), int(row["words"])
        self.contexts = unpack(row["contexts"], np.uint64)
        self.context = unpack(row["context"], np.uint32).astype(np.int64) + 1
        self.word = unpack(row["word"], np.uint32).astype(np.int64)
        self.n = unpack(row["n"], np.int64)
        self.roots = model.roots if self.number >= model.parts else None
        answers = answers.sort_values("to")
        sums = lambda kind: np.concatenate([unpack(x, np.int64).reshape(kind, -1) for x in answers.loc[answers["kind"] == kind, "sums"]], axis=1)
        customers, tables = np.insert(sums(2), 0, [0, model.seen], axis=1)
        self.shared = Restaurants(customers, model.off, model.root_off, np.tile(tables, (SWEEPS, 1)), model.words)
        if model.served is not None:
            exact = np.concatenate([model.served[:, None], sums(SWEEPS)], axis=1)
            self.final = Restaurants(customers, model.off, model.root_off, exact, model.words)

    def sweeps(self, first: int = 0) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        return sweeps(self.context, self.word, self.n, self.words, self.shared, self.number, self.roots, first)

    def scores(self) -> np.ndarray:
        """Log10 probability of every pair, averaged over the sweeps after the warm-up."""
        total = np.zeros(len(self.n))
        for sweep, (tables, root) in enumerate(self.sweeps()):
            if sweep >= WARM_UP:
                root = self.roots[sweep + 1] if self.roots else root
                total += probabilities(self.context, self.word, self.n, root, tables, self.final, sweep)
        return np.log10(total / (SWEEPS - WARM_UP))


@dataclass
class Model:
    """What all parts share."""

    parts: int  # parts of the words that aren't frequent
    off: float
    root_off: float
    seen: int  # pairs learnt from: a first guess of the parent's customers
    words: int
    roots: list[np.ndarray]  # before each sweep and after the last: the parent's customers of the frequent words
    served: np.ndarray | None = None  # the parent's customers after each sweep


def score_texts(docs: DataFrame, held_out: Column) -> DataFrame:
    """Score every text by a model learnt from the rows that aren't ``held_out``.

    Tokens are the words of a text, A-Z as a-z, and its end.  Returned per row of ``docs``:
    ``doc_id``, ``held_out``, ``n_tokens``, ``n_known`` (tokens whose word was learnt from),
    ``train_tokens`` (all tokens learnt from), ``base_score`` (log10 probability with every
    count raised by one, without contexts) and ``score`` (log10 probability by the model).

    A null text has no words, only its end.  With nothing to learn from, every token is
    unknown.  Repeated rows count and are scored each.  ``docs`` is read three times and must give
    the same rows in the same order; a written table does.
    """
    with setting(docs.sparkSession, BATCH_CONF, str(BATCH_BYTES)):
        return save(learn_and_score(docs, held_out), "text_scores")


def learn_and_score(docs: DataFrame, held_out: Column) -> DataFrame:
    """The rows of ``score_texts``; the model is learnt at once, the texts are scored when the rows are read."""
    spark = docs.sparkSession
    rows = learn_from(docs, held_out)
    totals = save(word_survey(rows), "word_survey").groupBy("word").agg(F.sum("n").alias("n"))
    all_tokens = totals.filter("word = 0").agg(F.sum("n")).first()[0] or 0
    often = totals.filter((F.col("word") != 0) & (F.col("n") >= max(1, FREQUENT * all_tokens))).select("word").toPandas()
    frequent = np.sort(often["word"].to_numpy(np.int64).view(np.uint64))

    parts = max(int(spark.conf.get("spark.sql.shuffle.partitions")), all_tokens // 500_000)
    sum_parts = max(int(spark.conf.get("spark.sql.shuffle.partitions")), all_tokens // 4_000_000)
    table = save_by(gather_parts(deal_tokens(rows, frequent, parts), frequent, parts, sum_parts), "word_parts", "part")
    of_rare = [F.sum(F.when(F.col("part") < parts, F.col(c))) for c in ("known", "once", "twice")]
    seen, ones, twos, words, once, twice = (x or 0 for x in table.agg(F.sum("seen"), F.sum("ones"), F.sum("twos"), *of_rare).first())
    model = Model(parts, discount(ones, twos), 0.5, seen, words + len(frequent), [])
    pairs_of = table.select("part", "words", "contexts", "context", "word", "n")

    # A first guess of the tables, one for each pair, comes with the customers of each context.
    def guess(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for some in frames:
            for row in some.itertuples():
                contexts, context, n = unpack(row.contexts, np.uint64), unpack(row.context, np.uint32), unpack(row.n, np.int64)
                yield messages(row.part, contexts, np.stack([np.bincount(context, x, len(contexts)) for x in (n, n > 0)]), sum_parts)

    guessed = save(sums_over_parts(pairs_of.mapInPandas(guess, MESSAGE), 2), "context_sums")

    def with_answers(some: DataFrame, answers: DataFrame, run: Callable[[pd.DataFrame, pd.DataFrame], pd.DataFrame], schema: str) -> DataFrame:
        return some.groupBy("part").cogroup(answers.groupBy("part")).applyInPandas(run, schema)

    # The parent's customers of a frequent word come from many parts, so each sweep adds them up.
    often_pairs, often_sums = pairs_of.filter(F.col("part") >= parts), guessed.filter(F.col("part") >= parts)

    def over_parts(values: Callable[[Part], np.ndarray]) -> np.ndarray:
        def run(rows: pd.DataFrame, answers: pd.DataFrame) -> pd.DataFrame:
            return pd.DataFrame({"word": np.arange(len(frequent)), "n": values(Part(rows, answers, model)).astype(np.int64)})

        found = with_answers(often_pairs, often_sums, run, "word int, n long").groupBy("word").agg(F.sum("n").alias("n")).toPandas()
        out = np.zeros(len(frequent), np.int64)
        out[found["word"]] = found["n"]
        return out

    count_of = over_parts(lambda part: np.bincount(part.word, part.n, part.words))
    model.root_off = discount(once + int((count_of == 1).sum()), twice + int((count_of == 2).sum()))
    model.roots.append(over_parts(lambda part: np.bincount(part.word, part.n > 0, part.words)))
    for sweep in range(SWEEPS):
        model.roots.append(over_parts(lambda part: next(part.sweeps(sweep))[1]))

    # Seat everyone; the tables of all parts together make the probabilities sum to 1.
    def seated(rows: pd.DataFrame, answers: pd.DataFrame) -> pd.DataFrame:
        part = Part(rows, answers, model)
        tables = np.stack([np.bincount(part.context - 1, t, len(part.contexts)) for t, _ in part.sweeps()])
        own = pd.DataFrame({"to": [-1], "part": part.number, "contexts": b"", "sums": tables.sum(1).astype(np.int64).tobytes()})
        return pd.concat([messages(part.number, part.contexts, tables, sum_parts), own])

    sent = save(with_answers(pairs_of, guessed, seated, MESSAGE), "context_tables")
    served = sum((np.frombuffer(r["sums"], np.int64) for r in sent.filter("to = -1").select("sums").collect()), np.zeros(SWEEPS, np.int64))
    model = replace(model, served=served)
    answers = guessed.union(save(sums_over_parts(sent.filter("to >= 0"), SWEEPS), "context_answers"))

    def frequent_pairs(rows: pd.DataFrame, answers: pd.DataFrame) -> pd.DataFrame:
        part = Part(rows, answers, model)
        context = number_of(part.contexts, frequent)[part.context - 1]
        return pd.DataFrame({"context": context, "word": part.word, "score": part.scores()})[context >= 0]

    found = with_answers(often_pairs, answers.filter(F.col("part") >= parts), frequent_pairs, "context int, word int, score float").toPandas()
    matrix = np.zeros((len(frequent), len(frequent)), np.float32)
    matrix[found["context"], found["word"]] = found["score"]

    # The sums of each text are built up row by row within the tasks, so few rows of a text travel.
    def score_part(rows: pd.DataFrame, answers: pd.DataFrame) -> pd.DataFrame:
        part = Part(rows, answers, model)
        pair, doc = unpack(part.row["pair"], np.uint32), unpack(part.row["texts"], np.uint16)
        count = count_of if part.roots else np.bincount(part.word, part.n, part.words)
        numbers, sizes = unpack(part.row["batches"], np.int64).reshape(2, -1)
        return pd.DataFrame({"slice": np.repeat(numbers, sizes), "doc": doc.astype(np.int32), "score": part.scores()[pair], "base": np.log10(count + 1)[part.word][pair]})

    def score_frequent(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for number, ids, held, texts in slices(batches):
            words, before, doc = tokens(texts)
            sizes = np.bincount(doc, minlength=len(ids))
            own, context = number_of(words, frequent), number_of(before, frequent)
            both = (own >= 0) & (context >= 0)
            own, context, doc = own[both], context[both], doc[both]
            score, base, known = (np.bincount(doc, x, len(ids)) for x in (matrix[context, own], np.log10(count_of[own] + 1), count_of[own] > 0))
            columns = {"slice": np.full(len(ids), number), "doc": np.arange(len(ids), dtype=np.int32), "score": score.astype(float), "base": base.astype(float), "known": known.astype(np.int64)}
            yield pa.RecordBatch.from_pydict(columns | {"doc_id": ids, "held_out": held, "n_tokens": sizes})

    rare = with_answers(table, answers, score_part, "slice long, doc int, score double, base double").withColumn("known", (F.col("base") > 0).cast("long"))
    often = rows.mapInArrow(score_frequent, "slice long, doc int, score double, base double, known long, doc_id long, held_out boolean, n_tokens long")
    sums = [F.sum(c).alias(c) for c in ("score", "base", "known")]
    added = often.unionByName(rare, allowMissingColumns=True).groupBy("slice", "doc").agg(*[F.max(c).alias(c) for c in ("doc_id", "held_out", "n_tokens")], *sums)
    base = F.col("base") - F.col("n_tokens") * float(np.log10(all_tokens + model.words + 1))
    return added.select("doc_id", "held_out", "n_tokens", F.col("known").alias("n_known"), F.lit(all_tokens).cast("long").alias("train_tokens"), base.alias("base_score"), "score")
