"""Readers of the exported files: headerless Latin-1 CSV logs and work state, the
directory CSV with a header, and schema validation of Parquet feeds."""

import datetime as dt
import os
import tempfile

import pytest
from impactlens.sources.request_logs import read_request_log, validate_request_log


def _write(text: str) -> str:
    folder = tempfile.mkdtemp(prefix="sources-test-")
    path = os.path.join(folder, "part.csv")
    with open(path, "w", encoding="latin-1") as f:
        f.write(text)
    return path


def test_latin1_request_log(spark):
    # made-up export rows for the test, with an accented instance name
    path = _write("dc1,2024-01-30 10:04:59,Café,search,200,12,18.0,4800\n"
                  "dc1,2024-01-30 10:05:00.250000,Café,search,503,,1.5,\n")
    rows = read_request_log(spark, path, fmt="csv", line_breaks=True).collect()
    assert rows[0]["instance"] == "Café" and rows[0]["ts"] == dt.datetime(2024, 1, 30, 10, 4, 59)
    assert rows[1]["ts"] == dt.datetime(2024, 1, 30, 10, 5, 0, 250000) and rows[1]["requests"] is None


def test_log_export_with_other_spellings_of_values(spark):
    # made-up export rows for the test: a T in the time, counts as decimals, outer spaces,
    # a quoted line break, an empty text
    path = _write('dc1,2024-01-30T10:04:59,A,search ,200.0,12.0,18.0,4800\n'
                  '"",2024-01-30 10:05:00,"A, ""B""\nC", x,200,9007199254740993,NaN,1\n')
    a, b = read_request_log(spark, path, fmt="csv", line_breaks=True).collect()
    assert (a["ts"], a["request_type"], a["status"], a["requests"]) == (dt.datetime(2024, 1, 30, 10, 4, 59), "search ", 200, 12)
    assert (b["dc"], b["instance"], b["request_type"], b["requests"]) == ("", 'A, "B"\nC', " x", 9007199254740993)


def test_validation_rejects_a_wrong_schema(spark):
    bad = spark.createDataFrame([("x",)], "dc string")
    with pytest.raises(ValueError, match="lacks columns"):
        validate_request_log(bad)
    wrong = spark.createDataFrame([("a", "b", "c", "d", "e", 1, 1.0, 1.0)],
                                  "dc string, ts string, instance string, request_type string, status string, "
                                  "requests long, total_time double, total_size double")
    with pytest.raises(ValueError, match="column ts"):
        validate_request_log(wrong)


def test_publish_replaces_for_readers_and_keeps_earlier_versions(spark):
    from impactlens.sources.published import publish, read_latest, read_version

    base = os.path.join(tempfile.mkdtemp(prefix="published-test-"), "table")
    first = publish(spark.createDataFrame([(1, "a"), (2, "b")], "n int, s string"), base, partition_by=("s",))
    second = publish(spark.createDataFrame([(3, "c")], "n int, s string"), base, partition_by=("s",))
    assert second > first
    assert [r["n"] for r in read_latest(spark, base).collect()] == [3]
    assert sorted(r["n"] for r in read_version(spark, base, first).collect()) == [1, 2]
