"""Reports on the small data folder checked against brute-force versions."""

from pyspark.sql import functions as F

from caudal.operators import itron as it
from caudal.operators import readings as rd
from caudal.plans import itron as pi
from caudal.plans import reports


def test_end_and_start_readings_agree(spark, sf001):
    start = pi.hourly_readings(spark, sf001).select(
        "path", "version", "id", "numero_serie", "fecha", F.col("valor").alias("a")
    )
    end = pi.hourly_readings_end(spark, sf001).filter(F.hour("fecha") != 0).select(
        "path", "version", "id", "numero_serie",
        # End-of-hour wall time h is start-of-hour h at +01:00, i.e. h-1 UTC.
        F.to_utc_timestamp(F.col("fecha").cast("timestamp"), "+01:00").alias("fecha"),
        F.col("valor").alias("b"),
    )
    joined = start.join(end, ["path", "version", "id", "numero_serie", "fecha"])
    assert joined.count() == end.count()
    assert joined.filter(F.col("a") != F.col("b")).count() == 0


def test_daily_close_is_last_end_reading(spark, sf001):
    ok, _ = it.calibrate(pi.meter_days_all(spark, sf001))
    daily = rd.daily_consumption(ok)
    last = rd.hourly_readings_end(rd.latest_meter_days(ok)).filter(F.col("hour") == 24)
    joined = daily.join(last, ["version", "id", "numero_serie", "data_date"])
    assert joined.count() == daily.count()
    assert joined.filter(F.col("cierre") != F.col("valor")).count() == 0


def test_alarm_day_counts_brute_force(spark, sf001):
    alarms = it.alarm_record(pi.meter_days_all(spark, sf001)).toPandas()
    got = {(r["day"], r["alarm"]): r["n_meters"] for r in reports.alarm_day_counts(spark, sf001).collect()}
    for (day, alarm), n in got.items():
        sub = alarms[(alarms["data_date"] == day) & (alarms[alarm].str.strip().str.lower() == "true")]
        assert n == len(sub[["id", "numero_serie"]].drop_duplicates())
    raised_days = set()
    for f in it.ALARM_FLAGS:
        raised_days |= set(alarms[alarms[f].str.strip().str.lower() == "true"]["data_date"])
    assert {d for d, _ in got} == raised_days


def test_supply_point_totals(spark, sf001):
    ok, _ = it.calibrate(pi.meter_days_all(spark, sf001))
    daily = rd.daily_consumption(ok)
    per_point = reports.supply_point_consumption(spark, sf001)
    total_daily = daily.agg(F.sum("consumo")).first()[0]
    total_points = per_point.agg(F.sum("consumo")).first()[0]
    assert total_daily == total_points


def test_approximations_within_bounds(spark, sf001):
    ok, _ = it.calibrate(pi.meter_days_all(spark, sf001))
    daily = rd.daily_consumption(ok).toPandas()
    q = {r["day"]: r for r in reports.approx_consumption_quantiles(spark, sf001).collect()}
    for day, grp in daily.groupby("data_date"):
        vals = sorted(float(v) for v in grp["consumo"])
        n = len(vals)
        for name, p in (("q25", 0.25), ("q50", 0.5), ("q75", 0.75), ("q99", 0.99)):
            v = q[day][name]
            lo = sum(1 for x in vals if x < v)
            hi = sum(1 for x in vals if x <= v)
            target = p * n
            assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1
    approx = {r["day"]: r["n_meters"] for r in reports.approx_active_meters(spark, sf001).collect()}
    assert approx and all(v > 0 for v in approx.values())


def test_late_report_counts_every_parsable_reading(spark, sf001):
    rep = reports.late_message_report(spark, sf001)
    assert rep.filter(F.col("n_late") > F.col("n")).count() == 0
    assert rep.agg(F.sum("n")).first()[0] > 0


def test_hourly_consumption_brute_force(spark, sf001):
    ok, _ = it.calibrate(pi.meter_days_all(spark, sf001))
    readings = rd.hourly_readings(rd.latest_meter_days(ok)).select("version", "id", "numero_serie", "fecha", "valor")
    pdf = readings.toPandas().sort_values(["version", "id", "numero_serie", "fecha"])
    expected = {}
    for key, grp in pdf.groupby(["version", "id", "numero_serie"]):
        rows = list(grp.itertuples(index=False))
        for a, b in zip(rows, rows[1:] + [None]):
            nxt = b.valor - a.valor if b is not None and (b.fecha - a.fecha).total_seconds() == 3600 else None
            expected[(*key, a.fecha.to_pydatetime())] = nxt
    got = {
        (r["version"], r["id"], r["numero_serie"], r["fecha"]): r["consumo"]
        for r in pi.hourly_consumption(spark, sf001).collect()
    }
    assert got == expected


def test_leak_night_brute_force(spark, sf001):
    got = {(r["numero_serie"], r["id"], r["data_date"]): r["night"] for r in pi.leak_meter_days(spark, sf001).collect()}
    use = pi.hourly_consumption(spark, sf001).toPandas()
    use["local"] = use["fecha"] + __import__("pandas").Timedelta(hours=1)
    use = use[use["local"].dt.hour.isin([2, 3, 4])]
    for (serie, mid, day), night in got.items():
        sub = use[(use["numero_serie"] == serie) & (use["id"] == mid) & (use["local"].dt.date == day)]
        assert night == sum((v for v in sub["consumo"] if v is not None), start=type(night)(0))
