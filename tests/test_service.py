"""Bills, leaks by continuous flow and the audit of supply points against brute-force versions."""

import datetime as dt
import os
import random
from collections import defaultdict
from decimal import Decimal

import pytest

from caudal.operators.billing import continuous_flow, monthly_billing

UTC = dt.timezone.utc
HOUR = dt.timedelta(hours=1)
START = dt.datetime(2026, 2, 27, 23, tzinfo=UTC)
POINTS = "punto_suministro_id bigint, numero_serie string, activo_codigo_hash string, fecha_alta timestamp, fecha_baja timestamp"


def utc(value):
    """Spark hands out naive local times."""
    return value and value.astimezone(UTC)


def test_bills_add_up_to_the_registers(spark):
    rng = random.Random(4)
    hours, points = [], [(1, "a", "x", START, START + 30 * HOUR), (2, "a", "x", START + 30 * HOUR, None), (3, "b", "x", None, None), (4, None, "x", START, None)]
    for serial in ("a", "b", None):
        value = 10.0
        for k in range(60):
            hours.append(("V", "m", serial, START + k * HOUR, value, rng.random() < 0.2))
            value += rng.choice([0, 0.5, 1.25, -0.25])
    frame = spark.createDataFrame(hours, "version string, id string, numero_serie string, fecha timestamp, valor double, estimated boolean")
    want = defaultdict(list)
    for now, after in zip(hours, hours[1:]):
        if now[2] == after[2]:
            point = {"a": 1 if now[3] < START + 30 * HOUR else 2}.get(now[2])
            want[point, now[2], (now[3] + HOUR).date().replace(day=1)].append((after[4] - now[4], now[4], after[4], now[5] or after[5]))
    found = {(r.punto_suministro_id, r.numero_serie, r.month): tuple(r)[5:] for r in monthly_billing(frame, spark.createDataFrame(points, POINTS)).collect()}
    assert found == {k: (round(sum(x[0] for x in v), 6), v[0][1], v[-1][2], len(v), sum(x[3] for x in v)) for k, v in want.items()}
    assert len(found) == 7


def test_leaks_are_the_long_runs_of_flowing_hours(spark):
    rng = random.Random(6)
    days, flows = [], defaultdict(dict)
    for serial in ("a", "b", None):
        for day in range(1, 21):
            if rng.random() < 0.1:
                continue
            pulses = [rng.choice(["1", "2", " 3 "]) if rng.random() < 0.985 else rng.choice(["0", "-1", "", None, "x", "1.5"]) for _ in range(24)]
            date = dt.date(2026, 2, day)
            days += [("V", "m", serial, date, Decimal("0.5"), list(pulses), START, "new", 1), ("V", "m", serial, date, Decimal("0.5"), ["0"] * 24, START - HOUR, "old", 1)]
            for hour, pulse in enumerate(pulses):
                if (pulse or "").strip() in ("1", "2", "3"):
                    flows[serial][dt.datetime(2026, 2, day, hour, tzinfo=UTC) - HOUR] = Decimal(pulse.strip()) / 2
    days.append(("V", "m", "a", None, Decimal(1), ["1"] * 24, START, "new", 1))
    alarms = [("m", serial, dt.date(2026, 2, day), " TRUE " if day % 9 == 0 else "false") for serial in ("a", None) for day in range(1, 21)]
    want = {}
    for serial, own in flows.items():
        for first in own:
            if first - HOUR not in own:
                run = [first]
                while run[-1] + HOUR in own:
                    run.append(run[-1] + HOUR)
                least = min(own[h] for h in run)
                if len(run) >= 24:
                    want[serial, first] = (len(run), least, least * len(run), serial != "b" and any((h + HOUR).day % 9 == 0 for h in run))
    frame = spark.createDataFrame(days, "version string, id string, numero_serie string, data_date date, weight decimal(12,6), pulses array<string>, modification_time timestamp, path string, day_pos int")
    found = continuous_flow(frame, spark.createDataFrame(alarms, "id string, numero_serie string, data_date date, alarma_fuga string")).collect()
    assert {(r.numero_serie, utc(r.first_hour)): tuple(r)[4:] for r in found} == want
    assert len(found) == len(want) > 5 and {v[3] for v in want.values()} == {True, False}
