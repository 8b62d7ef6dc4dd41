"""What jobs keep on disk and in one task as the log grows."""

import datetime as dt

from impactlens.operators import profiles
from impactlens.plans import onset, quality
from impactlens.session import checkpoint
from impactlens.streaming import common
from rows import log_rows

DAY = dt.datetime(2026, 4, 28)


def write_feeds(spark, folder, weeks=9, slots=20, instances=("a",)):
    """A folder whose feed ``pfe`` has steady traffic and whose feed ``simple`` is empty."""
    at = [DAY - dt.timedelta(weeks=w) + dt.timedelta(minutes=5 * s) for w in range(weeks) for s in range(slots)]
    rows = [("d", t, i, "r", 200, 10, 1.0 + t.minute, 1.0) for t in at for i in instances]
    log_rows(spark, rows).coalesce(1).write.parquet(f"{folder}/pfe_requests.parquet")
    log_rows(spark, []).write.parquet(f"{folder}/simple_requests.parquet")
    return str(folder), len(rows)


def test_spans_are_dealt_by_their_size(spark, tmp_path, monkeypatch):
    tables, n = write_feeds(spark, tmp_path / "t", instances=[f"i{k}" for k in range(8)])
    monkeypatch.setattr(onset, "SLOTS_PER_TASK", 100)
    assert onset.slots_of_spans(spark, tables, onset.DEFAULT).rdd.getNumPartitions() >= n // 100


def test_both_spellings_are_judged_on_one_table(spark, tmp_path, monkeypatch):
    tables, _ = write_feeds(spark, tmp_path / "t")
    monkeypatch.delattr(profiles, "checkpoint")
    (row,) = quality.request_type_folding_job(spark, tables).collect()
    assert row["anomaly_adj_exact"] == row["anomaly_adj_folded"] == 0


def test_a_stream_reads_large_files_in_parts(spark, tmp_path, monkeypatch):
    tables, _ = write_feeds(spark, tmp_path / "t", slots=200)
    monkeypatch.setattr(common, "SPLIT_BYTES", 1000, raising=False)
    stream = common.table_stream(spark, f"{tables}/pfe_requests.parquet", spark.read.parquet(f"{tables}/pfe_requests.parquet").schema)
    parts = []

    def noted(batch):
        parts.append(batch.rdd.getNumPartitions())
        return batch

    common.run_to_end(stream, str(tmp_path / "s"), noted)
    assert parts[0] > 4
