"""Packing tokenized documents into as few fixed-size sequences as possible.

Only lengths matter for packing, and there are at most ``capacity`` different ones.  The
plan is therefore made on the number of pieces of each length: for the longest piece left,
look up lengths that fill its gap exactly, first one, then two, then three of them, as far
as pieces are left; where none fit exactly, add the longest piece that fits and look
again.  A combination is used as often as pieces last.  Spark numbers the pieces of each
length, and a piece finds its sequence by that number.
"""

from __future__ import annotations

import os
import re
import zlib
from collections import Counter
from collections.abc import Iterator, Mapping

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from impactlens.llm.tables import number_within, save

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long, place long"
KEPT_WORDS = 800_000
LETTERS = re.compile("[a-z\u00df-\u00f6\u00f8-\u00ff]+")


class TokenIds(dict):
    """Token ids of words, as little-endian 32-bit numbers; the first words met are kept.

    The tokenizer never joins characters across white space, so a text's ids are those of
    its words one after the other.  Letters before closing punctuation are a unit of their
    own, so the merges alone give the ids of both; any other word takes the whole tokenizer.
    """

    def __init__(self, tokenizer_file: str):
        from tokenizers import Tokenizer

        super().__init__()
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.merge = self.tokenizer.model.tokenize
        self.as_bytes = [i.to_bytes(4, "little") for i in range(self.tokenizer.get_vocab_size())]
        # Letters of Latin-1 as the byte-level alphabet writes their UTF-8 bytes.
        letters = [chr(c) for c in range(0xDF, 0x100) if chr(c).isalpha()]
        self.written = str.maketrans({c: self.tokenizer.pre_tokenizer.pre_tokenize_str(c)[0][0] for c in letters})

    def __missing__(self, word: bytes) -> bytes:
        letters = word.rstrip(b".,;:!?")
        text = letters.decode("utf-8", "replace").lower()
        if not LETTERS.fullmatch(text):
            found = np.array(self.tokenizer.encode(word.decode("utf-8", "replace"), add_special_tokens=False).ids, "<u4").tobytes()
        elif len(letters) < len(word):
            found = self[letters] + self[word[len(letters) :]]
        else:
            found = b"".join([self.as_bytes[t.id] for t in self.merge(text if text.isascii() else text.translate(self.written))])
        if len(self) < KEPT_WORDS:
            self[word] = found
        return found

    def encode(self, text: bytes) -> bytes:
        # A special token is written in lower case and stands for itself only so.
        words = text if b"<|" in text else text.lower()
        return b"".join(map(self.__getitem__, words.split()))


def token_pieces(docs: DataFrame, tokenizer_file: str, capacity: int, end_id: int, place: Column) -> DataFrame:
    """Pieces of all documents: id, number, first token, tokens, CRC-32 of the ids, and place."""
    end = np.array([end_id], "<u4").tobytes()
    schema = pa.schema([("doc_id", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()), ("ids_crc32", pa.int64()), ("place", pa.int64())])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = TokenIds(tokenizer_file)
        for batch in batches:
            rows = []
            for doc_id, text, at_place in zip(batch.column(0).to_pylist(), batch.column(1), batch.column(2).to_pylist()):
                ids = tokens.encode(text.as_buffer().to_pybytes() if text.is_valid else b"") + end
                for piece, at in enumerate(range(0, len(ids), 4 * capacity)):
                    part = ids[at : at + 4 * capacity]
                    rows.append((doc_id, piece, at // 4, len(part) // 4, zlib.crc32(part), at_place))
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows) if rows else [()] * 6, schema)], schema=schema)

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"), place.cast("long")).mapInArrow(cut, PIECES)


def exact_pair(left: np.ndarray, gap: int) -> tuple[int, ...]:
    """Two lengths still available that sum to ``gap``, the longer one as long as possible."""
    low = np.arange(1, gap // 2 + 1)
    found = np.flatnonzero((left[low] > (2 * low == gap)) & (left[gap - low] > 0))
    return (gap - int(low[found[0]]), int(low[found[0]])) if len(found) else ()


def exact_fill(left: np.ndarray, gap: int) -> tuple[int, ...]:
    """One, two or three lengths still available that sum to ``gap``; empty if none do."""
    if left[gap]:
        return (gap,)
    if pair := exact_pair(left, gap):
        return pair
    for longest in np.flatnonzero(left[:gap])[::-1]:
        if 3 * longest < gap:
            break
        left[longest] -= 1
        pair = exact_pair(left, gap - int(longest))
        left[longest] += 1
        if pair:
            return (int(longest), *pair)
    return ()


def plan_sequences(counts: Mapping[int, int], capacity: int) -> list[tuple[tuple[int, ...], int]]:
    """Combinations of lengths that use up ``counts``, and how often each is used."""
    left = np.zeros(capacity + 1, np.int64)
    for length, n in counts.items():
        left[length] = n
    plan = []
    for length in range(capacity, 0, -1):
        while left[length]:
            parts, gap = [length], capacity - length
            left[length] -= 1
            while gap:
                fill = exact_fill(left, gap)
                if not fill:
                    shorter = np.flatnonzero(left[: gap + 1])
                    if not len(shorter):
                        break
                    fill = (int(shorter[-1]),)
                for x in fill:
                    left[x] -= 1
                parts += fill
                gap -= sum(fill)
            uses = Counter(parts)
            more = min(int(left[x]) // n for x, n in uses.items())
            for x, n in uses.items():
                left[x] -= n * more
            plan.append((tuple(parts), 1 + more))
    return plan


def pack(pieces: DataFrame, capacity: int) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows with a ``length`` of 1 to ``capacity``."""
    counts = {r["length"]: r["n"] for r in pieces.groupBy("length").agg(F.count("*").alias("n")).collect()}
    used: Counter[int] = Counter()
    places, sequences = [(0, 0, 0, 0)], 0
    for parts, times in plan_sequences(counts, capacity):
        offset = 0
        for length in parts:
            places.append((length, used[length], sequences, offset))
            used[length] += times
            offset += length
        sequences += times
    table = np.array(sorted(places), np.int64)
    keys = (table[:, 0] << 45) + table[:, 1]

    def place(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in frames:
            number = rows.pop("number").to_numpy()
            at = np.searchsorted(keys, (rows["length"].to_numpy() << 45) + number, "right") - 1
            yield rows.assign(sequence_id=table[at, 2] + number - table[at, 1], offset=table[at, 3])

    numbered = number_within(pieces, "length", ["doc_id", "piece"])
    names = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in pieces.schema)
    return numbered.select(*pieces.columns, "number").mapInPandas(place, f"{names}, sequence_id long, offset long")


def pack_documents(docs: DataFrame, tokenizer_file: str, capacity: int = 4096, end_id: int = 1, places: DataFrame | None = None) -> DataFrame:
    """Tokenize every document whole, end it with ``end_id``, and pack all of them.

    Only documents of more than ``capacity`` tokens are cut, into pieces of that many; the
    last piece may be shorter.  Returned per piece: ``doc_id``, ``piece`` (from 0),
    ``start`` (the document's tokens before it), ``length``, ``ids_crc32`` (of its ids as
    little-endian 32-bit numbers), ``sequence_id``, ``offset`` in that sequence, and
    ``sequence_place``, the place of the sequence's first piece.  ``places`` gives the place
    of every document (``doc_id``, ``position``), so that reading the sequences by
    ``sequence_place`` keeps a mixture mixed.  Without it, places follow the order in which
    Spark reads the rows, which isn't that of their files' names.

    A null or empty text is the end token alone.  Repeated rows are packed as often as they
    occur.  An empty table gives an empty result; other columns are ignored.
    """
    pieces = save(token_pieces(docs, tokenizer_file, capacity, end_id, F.monotonically_increasing_id()), "token_pieces")
    packed = save(pack(pieces, capacity), "packed_pieces")
    firsts = packed.filter("offset = 0").select("sequence_id", "doc_id", "place")
    if places is not None:
        placed = places.select(F.col("doc_id").alias("_id"), F.col("position").alias("place"))
        firsts = firsts.drop("place").join(placed, F.col("doc_id").eqNullSafe(F.col("_id")))
    firsts = firsts.select("sequence_id", F.col("place").alias("sequence_place"))
    return packed.drop("place").join(firsts, "sequence_id").select(*[c for c in packed.columns if c != "place"], "sequence_place")
