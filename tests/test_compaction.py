"""Compaction keeps every row readable once: before, after, when broken off, and with later batches."""

import datetime as dt

import pytest

from caudal.operators import compaction
from caudal.operators.sinks import append_parquet
from caudal.session import run_folder


def content(spark, table):
    return sorted(map(tuple, compaction.read_readings(spark, table).collect()), key=repr)


def test_rows_stay_the_same(spark, monkeypatch):
    table = run_folder(spark, "compaction")
    days = [dt.date(2026, 2, 1), dt.date(2026, 2, 2), None]
    written = []

    def batch(number):
        rows = [(k % 7, days[k % 3], None if k % 5 else float(k)) for k in range(number * 10, number * 10 + 30)]
        written.extend(rows)
        append_parquet(spark.createDataFrame(rows, "id int, day date, valor double").repartition(2), table, "day", number)

    for number in range(4):
        batch(number)
    want = lambda: sorted(written, key=repr)
    files = lambda: {r.day: r.files for r in compaction.day_files(compaction.read_with_files(spark, table), "day").collect()}
    assert content(spark, table) == want()
    assert min(files().values()) >= 4

    # broken off before the copy is checked
    with monkeypatch.context() as patched:
        patched.setattr(compaction, "fingerprint", lambda rows, day: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            compaction.compact(spark, table, upto=3)
    assert content(spark, table) == want() and compaction.latest_copy(spark, table) is None

    assert compaction.compact(spark, table, upto=3)
    assert content(spark, table) == want() and files() == dict.fromkeys(days, 1)
    assert not compaction.compact(spark, table, upto=3)

    batch(4)
    assert content(spark, table) == want() and set(files().values()) != {1}
    monkeypatch.setattr(compaction, "FILE_BYTES", 1000)
    assert compaction.compact(spark, table, upto=4)
    assert content(spark, table) == want() and compaction.latest_copy(spark, table)[0] == 4


def test_a_copy_with_other_rows_is_refused(spark, monkeypatch):
    table = run_folder(spark, "compaction")
    append_parquet(spark.createDataFrame([(1, dt.date(2026, 2, 1))], "id int, day date"), table, "day", 0)
    kept, calls = compaction.fingerprint, []

    def lost(rows, day):
        calls.append(1)
        return kept(rows if len(calls) == 1 else rows.where("id > 1"), day)

    monkeypatch.setattr(compaction, "fingerprint", lost)
    with pytest.raises(RuntimeError, match="other rows"):
        compaction.compact(spark, table, upto=0)
    assert compaction.latest_copy(spark, table) is None and len(content(spark, table)) == 1
