"""One job per operator over a folder of tables ``(spark, tables_dir)``."""

from __future__ import annotations

import os
import string

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from impactlens.llm import ann, html_text, language_model, linededup, merkle, mixing, neardup, packing, personal_data, phrases, topk, toxicity, warc
from impactlens.session import output_path
from impactlens.sources.published import new_id

#: Every 50th vector is a query of the search jobs.
QUERY_STEP = 50


def read(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def tokenizer_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def mix_sources_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Slot and position of every document in a mixture that dampens large sources."""
    return mixing.mix_sources(read(spark, tables_dir, "documents"))


def near_duplicates_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share at least 80 % of their pairs of neighbouring words."""
    return neardup.near_duplicates(read(spark, tables_dir, "documents"), shingle_words=2)


def drop_repeated_lines_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents with only the first of each group of near-duplicate lines."""
    return linededup.drop_repeated_lines(read(spark, tables_dir, "documents")).select("doc_id", "text", "removed_lines")


def pack_documents_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's place in training sequences of 4096 tokens."""
    return packing.pack_documents(read(spark, tables_dir, "documents"), tokenizer_file())


def top_k_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five highest inner products of every 50th vector with all others."""
    vectors = read(spark, tables_dir, "embeddings")
    return topk.top_k(vectors, vectors.filter(F.col("vec_id") % QUERY_STEP == 0), k=5)


def nearest_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five nearest vectors found for every 50th vector."""
    vectors = read(spark, tables_dir, "embeddings")
    return ann.nearest(vectors, vectors.filter(F.col("vec_id") % QUERY_STEP == 0), k=5)


def held_out(parts: int, part: int):
    """Whether a document is kept apart from learning: by the checksum of its id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts == part


def toxicity_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document; a fifth of the labels is held out from learning."""
    docs = read(spark, tables_dir, "documents")
    weights = toxicity.fit(docs, read(spark, tables_dir, "labels").filter(~held_out(5, 0)))
    return toxicity.score(docs, weights).select("doc_id", held_out(5, 0).alias("held_out"), "score", "predicted")


def score_texts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language-model score of every document; a seventh of them is held out from learning."""
    return language_model.score_texts(read(spark, tables_dir, "documents"), held_out(7, 2))


def archive_pages_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive all pages, read the archives back and list the captures in index order.

    The pages have no capture time; their ids, as seconds of a range of 136 years, stand for it.
    """
    path = output_path(spark, "llm", "archives", new_id())
    warc.write_archives(read(spark, tables_dir, "pages"), path, captured_at=F.timestamp_seconds(F.pmod("page_id", F.lit(1 << 32))))
    columns = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url_key", "captured_at"]
    return warc.capture_index(warc.read_captures(spark, path)).select(*columns)


def extract_text_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The visible text of every page."""
    return html_text.extract_text(read(spark, tables_dir, "pages"))


def verify_manifest_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A digest of all documents per language and overall, tested on altered documents.

    A third of the documents, by the checksum of their id, is checked with its text in lower
    case.  Those that this changes no longer give the manifest's root.
    """
    docs = read(spark, tables_dir, "documents")
    rest = ["doc_id", "source", "lang", "n_chars"]
    altered = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 0
    leaf = merkle.leaf_digest([*rest, "text"])
    claimed = F.when(altered, merkle.leaf_digest([*rest, F.translate("text", string.ascii_uppercase, string.ascii_lowercase)])).otherwise(leaf)
    proven = merkle.manifest(docs.select("doc_id", "lang", leaf.alias("leaf"), claimed.alias("claimed")))
    checked = proven.select("doc_id", "leaf", "subroot", "root", merkle.witness_digest().alias("proof_sha256"), merkle.folded("claimed").alias("folded_root"))
    return checked.withColumn("verified", F.col("folded_root") == F.col("root"))


def collocations_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2000 phrases of two or three words that hold together best, for each language."""
    return phrases.collocations(read(spark, tables_dir, "documents"), least=10, top=2000)


def personal_data_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in every document: certain spans counted by kind, and all spans found."""
    found = personal_data.personal_data(read(spark, tables_dir, "documents"))
    certain = F.filter("spans", lambda s: s["certain"])
    count = lambda kind: F.size(F.filter("spans", lambda s: s["certain"] & (s["kind"] == kind))).cast("long").alias(f"n_{kind}")
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    return found.select("doc_id", *[count(k) for k in personal_data.KINDS], F.sha2(listed(certain), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))
