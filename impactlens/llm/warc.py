"""Web archives (WARC files) of pages, and the index of their captures.

Archives are written by Spark's text writer: a record is one value, and the two empty lines
after it are the line separator.  Payloads that were archived before are revisit records
that name the first capture.  The index is an external merge: every archive gives a run of
captures sorted by URL key and time, runs are cut at common bounds, and the pieces between
two bounds are merged by a loser tree.
"""

from __future__ import annotations

import gzip
import hashlib
import math
import re
from collections.abc import Iterator
from urllib.parse import urlsplit

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from impactlens.llm.tables import save

END_OF_RECORD = "\r\n\r\n"
CAPTURE = "page_id long, url_key string, captured_at string, url string, record_type string, refers_to string, payload_bytes long, payload_digest string"
COLUMNS = [c.split()[0] for c in CAPTURE.split(", ")]


def header(name: str, value: Column | str) -> Column:
    """One header line; none for a null value."""
    value = F.lit(value) if isinstance(value, str) else value.cast("string")
    return F.coalesce(F.concat(F.lit(f"{name}: "), value, F.lit("\r\n")), F.lit(""))


def records(pages: DataFrame, least_bytes: int) -> DataFrame:
    """One WARC record per row of (page_id, url, html, captured_at), as ``value``.

    Of equal payloads of at least ``least_bytes`` bytes, the one with the smallest page_id
    is a response, and the others revisit it.
    """
    rows = pages.withColumn("digest", F.sha2("html", 256)).withColumn("bytes", F.octet_length("html"))
    large = rows.filter(F.col("bytes") >= least_bytes).select("page_id", "digest")
    firsts = large.groupBy("digest").agg(F.min("page_id").alias("first"))
    revisits = large.join(firsts, "digest").filter("page_id != first").distinct()
    urn = lambda c: F.concat(F.lit("<urn:page:"), F.col(c), F.lit(">"))
    again = F.col("first").isNotNull()
    http = F.concat(
        F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"), header("Content-Length", F.col("bytes")), F.lit("\r\n"),
        F.when(again, "").otherwise(F.col("html")),
    )
    head = F.concat(
        F.lit("WARC/1.1\r\n"),
        header("WARC-Type", F.when(again, "revisit").otherwise("response")),
        header("WARC-Record-ID", urn("page_id")),
        header("WARC-Date", F.date_format("captured_at", "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        header("WARC-Target-URI", F.regexp_replace("url", r"[\x00-\x20]", "%20")),
        header("WARC-Payload-Digest", F.concat(F.lit("sha256:"), F.col("digest"))),
        header("WARC-Refers-To", urn("first")),
        header("WARC-Profile", F.when(again, "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")),
        header("Content-Type", "application/http; msgtype=response"),
        header("Content-Length", F.octet_length("http")),
        F.lit("\r\n"),
    )
    return rows.join(revisits, ["page_id", "digest"], "left").withColumn("http", http).select(F.concat(head, F.col("http")).alias("value"))


def write_archives(pages: DataFrame, path: str, captured_at: Column, least_bytes: int = 100, file_bytes: int = 16 << 20) -> None:
    """Archive (page_id, url, html) rows in gzipped WARC files below ``path``.

    A null html is an empty payload, a null url leaves out the target, and white space in a
    url is escaped.  Files hold about ``file_bytes`` of payload each; a page is never split.
    """
    rows = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html"), captured_at.alias("captured_at"))
    mean = rows.agg(F.avg(F.octet_length("html"))).first()[0] or 0
    per_file = max(1, math.ceil(file_bytes / (mean + 600)))
    writer = records(rows, least_bytes).write.option("lineSep", END_OF_RECORD).option("compression", "gzip")
    writer.option("maxRecordsPerFile", per_file).text(path)


def parse_archive(data: bytes) -> Iterator[tuple[dict[str, str], dict[str, str], memoryview]]:
    """Records of one archive: their headers, HTTP headers and payload."""
    view, at = memoryview(data), 0

    def fields(end: int) -> dict[str, str]:
        lines = bytes(view[at:end]).decode("utf-8", "replace").split("\r\n")[1:]
        return {k.lower(): v for k, _, v in (x.partition(": ") for x in lines)}

    while (end := data.find(b"\r\n\r\n", at)) >= 0:
        head = fields(end)
        at = end + 4
        stop = at + int(head["content-length"])
        end = data.find(b"\r\n\r\n", at, stop)
        http = fields(end)
        yield head, http, view[end + 4 : stop]
        at = stop + 4


def url_key(url: str) -> str:
    """Sort key of a URL: host labels from the last to the first, then path and query."""
    try:
        parts = urlsplit(url)
        host = ",".join(reversed((parts.hostname or "").removeprefix("www.").split(".")))
        port = f":{parts.port}" if parts.port not in (None, 80, 443) else ""
    except ValueError:
        return url.lower()
    return f"{host}{port}){parts.path or '/'}{'?' + parts.query if parts.query else ''}".lower()


def read_captures(spark: SparkSession, path: str) -> DataFrame:
    """The captures of all archives below ``path``; each archive's are a sorted run.

    Length and digest of a response are those of the payload as read; a revisit has those
    of the payload that it refers to.
    """

    def number(urn: str | None) -> str | None:
        return re.fullmatch(r"<urn:page:(-?\d+)>", urn)[1] if urn else None

    def read(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for files in frames:
            for name, content in zip(files["path"], files["content"]):
                run = []
                for head, http, payload in parse_archive(gzip.decompress(content)):
                    revisit = head["warc-type"] == "revisit"
                    url = head.get("warc-target-uri")
                    run.append((
                        int(number(head["warc-record-id"])), url_key(url or ""), head.get("warc-date", ""), url, head["warc-type"], number(head.get("warc-refers-to")),
                        int(http["content-length"]) if revisit else len(payload),
                        head["warc-payload-digest"].removeprefix("sha256:") if revisit else hashlib.sha256(payload).hexdigest(),
                    ))
                run.sort(key=in_order)
                yield pd.DataFrame(run, columns=COLUMNS).assign(run=name)

    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(path)
    return files.select("path", "content").mapInPandas(read, f"{CAPTURE}, run string")


def in_order(capture: tuple) -> tuple:
    return capture[1], capture[2], capture[0]


def merge_runs(runs: list[list[tuple]]) -> Iterator[tuple]:
    """Merge sorted runs of captures with a tree of losers.

    Every inner node keeps the run that lost there.  After the winner is taken, only the
    matches on its way up are played again: one comparison a level.
    """
    size = len(runs)
    heads = [iter(r) for r in runs]
    items = [next(h, None) for h in heads]
    keys = [(x is None, x and in_order(x), i) for i, x in enumerate(items)]
    losers = [0] * size
    winners = [0] * size + list(range(size))
    for node in range(size - 1, 0, -1):
        a, b = winners[2 * node], winners[2 * node + 1]
        winners[node], losers[node] = (a, b) if keys[a] < keys[b] else (b, a)
    best = winners[1] if size > 1 else 0
    while size and items[best] is not None:
        yield items[best]
        items[best] = x = next(heads[best], None)
        keys[best] = (x is None, x and in_order(x), best)
        node = (best + size) // 2
        while node:
            if keys[losers[node]] < keys[best]:
                losers[node], best = best, losers[node]
            node //= 2


def capture_index(captures: DataFrame, rows_per_range: int = 200_000) -> DataFrame:
    """Captures in the order of URL key, time and page_id over all partitions.

    Bounds between partitions fall between any two captures, so one URL with very many
    captures spreads too.
    """
    captures = save(captures, "capture_runs")
    ranges = max(1, math.ceil(captures.count() / rows_per_range))

    def merge(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        runs: dict[str, list[tuple]] = {}
        for rows in frames:
            for name, *capture in rows[["run", *COLUMNS]].itertuples(index=False, name=None):
                runs.setdefault(name, []).append(tuple(capture))
        for run in runs.values():
            run.sort(key=in_order)  # pieces of a run arrive in any order; each is sorted
        yield pd.DataFrame(merge_runs(list(runs.values())), columns=COLUMNS)

    merged = captures.repartitionByRange(ranges, "url_key", "captured_at", "page_id").mapInPandas(merge, CAPTURE)
    return merged.withColumn("refers_to", F.col("refers_to").cast("long"))
