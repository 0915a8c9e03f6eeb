"""Target table, gap filling, alarm episodes and delivery audit against brute-force versions."""

import datetime as dt
import os
from decimal import Decimal

import pytest

from caudal.operators import itron as it
from caudal.operators.audit import delivery_audit
from caudal.operators.itron import ALARM_FLAGS
from caudal.operators.sinks import merge_by_day, read_parquet_table
from caudal.session import run_folder

UTC = dt.timezone.utc
DAY = "version string, id string, numero_serie string, data_date date, base decimal(18,6), weight decimal(12,6), pulses array<string>, precision string, collector string, ReversedMeterAlarm string"


def meter_day(serial, day, base, pulses=("1",) * 24, precision="m3", collector=None, turned=None, meter="m"):
    return ("V", meter, serial, day and dt.date(2026, 2, day), Decimal(base), Decimal("0.5"), list(pulses), precision, collector, turned)


def hour(day, at):
    return dt.datetime(2026, 2, day, tzinfo=UTC) + dt.timedelta(hours=at - 1)


def utc(value):
    """Spark hands out naive local times."""
    return value.astimezone(UTC)


def test_audit_counts_messages_of_each_day(spark):
    days = spark.createDataFrame([meter_day("a", 1, 10), meter_day("a", 2, 22), meter_day(None, 1, 1)], DAY)
    when = lambda k: dt.datetime(2026, 2, 3, k, tzinfo=UTC)
    flat = [
        ("a", "2026-02-01T00:00:00+01:00", "10", 1), ("a", "2026-02-01T00:00:00+01:00", "10", 2), ("a", "2026-01-31T23:00:00+00:00", "99", 3),
        ("a", "2026-02-01T23:00:00+01:00", "21.501", 4), ("a", "2026-02-01T22:00:00+01:00", "21.0011", 5), ("a", "2026-02-01T02:00:00+01:00", None, 6),
        ("a", "2026-02-01 03:00:00", "11.5", 7), ("a", "2026-02-01T03:30:00+01:00", "11.5", 8), (None, "2026-02-01T00:00:00+01:00", "1", 9), ("b", "2026-02-01T00:00:00+01:00", "10", 10), ("a", None, "1", 11),
    ]
    frame = spark.createDataFrame([("V", "m", s, f, v and Decimal(v), when(k)) for s, f, v, k in flat], "version string, id string, numero_serie string, fecha string, valor decimal(18,6), timestamp timestamp")
    found = {(r.numero_serie, r.day.day): (r.n_delivered, r.n_different, r.n_repeats, r.first_arrival and utc(r.first_arrival), r.last_arrival and utc(r.last_arrival)) for r in delivery_audit(days, frame).collect()}
    assert found == {("a", 1): (4, 2, 2, when(1), when(6)), ("a", 2): (0, 0, 0, None, None), (None, 1): (0, 0, 0, None, None)}


def test_merge_rewrites_only_delivered_days(spark):
    path = run_folder(spark, "merged") + "/table"
    rows = lambda *x: spark.createDataFrame(x, "id string, day date, n int")
    first, second = dt.date(2026, 2, 1), dt.date(2026, 2, 2)
    merge_by_day(rows(("a", first, 1), ("b", second, 1), (None, None, 1)), path, ["id"], "day")
    untouched = set(spark.read.parquet(path).where("id = 'b'").inputFiles())
    merge_by_day(rows(("a", first, 2), ("c", first, 2), (None, None, 2)), path, ["id"], "day")
    assert sorted(map(tuple, read_parquet_table(spark, path).select("id", "n").collect()), key=repr) == [("a", 2), ("b", 1), ("c", 2), (None, 2)]
    assert {f for f in untouched if "2026-02-02" in f} <= set(spark.read.parquet(path).inputFiles())


def test_one_huge_pulse_count_rejects_its_day_only(spark):
    frame = spark.createDataFrame([(str(k), str(i), "1", None, None, None) for k, i in enumerate(["5", "2000000000000000000", "99999999999999999999999", "0000000000000000000000007", "-" + "9" * 17])], "id string, p string, m3_index string, pulse_index string, pulse_weight string, unit string")
    judged = it.with_calibration(frame.selectExpr("*", "array(p) AS pulses", "'Litre' AS pulse_unit"))
    assert [r.reason for r in judged.orderBy("id").collect()] == [None, "pulses_out_of_range", "pulses_out_of_range", None, "pulses_out_of_range"]
