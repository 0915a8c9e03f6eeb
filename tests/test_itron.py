"""Itron export decoding on small made-up exports with the awkward cases."""

import re
from decimal import Decimal

from pyspark.sql import functions as F

from caudal.operators import itron as it
from caudal.operators import readings as rd
from caudal.operators.sinks import read_merged
from caudal.plans.pipelines import ingest_itron_exports
from conftest import landing


def hourly(**pulses):
    return " ".join(f'HourlyConsumptionInPulses{h:02d}_{h + 1:02d}="{v}"' for h, v in pulses.items())


def day_attrs(values):
    return " ".join(f'HourlyConsumptionInPulses{h:02d}_{h + 1:02d}="{v}"' for h, v in enumerate(values))


# A made-up export: one route, a gateway, a chained collector, a collector
# without state records, and meters of two families.
EXPORT = f"""﻿<?xml version="1.0" encoding="utf-8"?>
<Export Name="exp-9"><Route ID="9" Code="R9" Name="Ruta Ñ" Message="ok">
<RouteSettings><RouteFdcSettings StartDataDate="2024-01-30" EndDataDate="2024-01-31">
<AccessPoint SerialNumber="900"><AccessPointCoordinates Altitude="1" Latitude="2" Longitude="3"/><Collectors>
<Collector SerialNumber="801"><CollectorStateInformation InformationDate="2024-01-31" State="KO" BatteryAlarm="true"/>
<CollectorStateInformation InformationDate="2024-01-30" State="OK" BatteryAlarm="false"/></Collector>
<Collector SerialNumber="802" ParentSerialNumber="801"></Collector>
</Collectors></AccessPoint></RouteFdcSettings></RouteSettings><RouteData><Mius>
<MiuCybleFdc ID="1" SerialNumber="001" CollectorSerialNumber="801"><MiuCybleFdcData>
<MiuCybleFdcDataItem DataDate="2024-01-30"><MiuCybleFdcDailyData IndexAtZeroHourInCubicMetre=" 10.5 " PulseUnit="Litre" {day_attrs([1] * 24)} DailyLeakageAlarm="true"/></MiuCybleFdcDataItem>
<MiuCybleFdcDataItem DataDate="2024-01-31"><MiuCybleFdcDailyData IndexAtZeroHourInCubicMetre="-1" IndexAtZeroHourInPulses="2000" PulseUnit="Decalitre" {day_attrs([2, -1] + [0] * 22)}/></MiuCybleFdcDataItem>
</MiuCybleFdcData></MiuCybleFdc>
<MiuPulseEverBluV2 ID="2" SerialNumber="002"><MiuPulseEverBluDataV2>
<MiuPulseEverBluDataItemV2 DataDate="2024-01-31"><MiuPulseEverBluDailyDataV2 IndexAtZeroHourInCubicMetre="0" HourlyConsumptionInPulses00_01="x"><PulseValueUnit Value="1" PulseWeight="0.5" Unit="l"/></MiuPulseEverBluDailyDataV2></MiuPulseEverBluDataItemV2>
<MiuPulseEverBluDataItemV2 DataDate="2024-01-30"><MiuPulseEverBluDailyDataV2 IndexAtZeroHourInCubicMetre="" IndexAtZeroHourInPulses="-1"><PulseValueUnit Value="1" Unit="l"/></MiuPulseEverBluDailyDataV2></MiuPulseEverBluDataItemV2>
</MiuPulseEverBluDataV2></MiuPulseEverBluV2>
</Mius></RouteData></Route></Export>
"""


def files(spark):
    return landing(
        spark,
        [
            ("/landing/ITRON/R9_a.xml", EXPORT, 1),
            ("/landing/ITRON/R9_a.GP2", b"\x00\xffbinary receipt", 1),
            ("/landing/ITRON/R9_cut.xml", EXPORT[: len(EXPORT) // 2], 2),
            ("/landing/SAPPEL/R9_misfiled.xml", EXPORT, 3),
            ("/landing/otros/R9.XML", EXPORT, 3),
        ],
    )


def test_documents_reject_malformed_and_skip_receipts(spark):
    docs = it.itron_documents(files(spark))
    got = {r["path"]: r["ok"] for r in docs.select("path", "ok").collect()}
    assert got == {
        "/landing/ITRON/R9_a.xml": True,
        "/landing/ITRON/R9_cut.xml": False,
        "/landing/SAPPEL/R9_misfiled.xml": True,
    }
    assert it.rejected_files(docs).collect()[0]["reason"] == "malformed_xml"


def test_meter_days_keep_their_meter_and_text(spark):
    days = it.meter_days_all(it.itron_meters(it.itron_documents(files(spark))))
    rows = days.filter(F.col("path") == "/landing/ITRON/R9_a.xml").orderBy("meter_pos", "day_pos").collect()
    assert [(r["version"], r["id"], str(r["data_date"])) for r in rows] == [
        ("MiuCybleFdc", "1", "2024-01-30"),
        ("MiuCybleFdc", "1", "2024-01-31"),
        ("MiuPulseEverBluV2", "2", "2024-01-31"),
        ("MiuPulseEverBluV2", "2", "2024-01-30"),
    ]
    assert rows[0]["m3_index"] == " 10.5 "
    assert rows[2]["pulses"][0] == "x" and rows[2]["pulses"][1] is None
    assert rows[2]["collector"] is None
    # Attributes never carry over: the second day of meter 2 has no weight.
    assert rows[3]["pulse_weight"] is None and rows[2]["pulse_weight"] == "0.5"


def test_calibration_rules(spark):
    days = it.meter_days_all(it.itron_meters(it.itron_documents(files(spark))))
    ok, bad = it.calibrate(days.filter(F.col("path") == "/landing/ITRON/R9_a.xml"))
    got = {(r["id"], str(r["data_date"])): (r["weight"], r["base"], r["unidad"], r["precision"]) for r in ok.collect()}
    assert got[("1", "2024-01-30")] == (Decimal("0.001000"), Decimal("10.500000"), "l", "m3")
    # Negative cubic-metre index: pulses times the unit weight, exactly.
    assert got[("1", "2024-01-31")] == (Decimal("0.010000"), Decimal("20.000000"), "dal", "m3")
    # Zero is a valid base.
    assert got[("2", "2024-01-31")] == (Decimal("0.500000"), Decimal("0.000000"), "l", "l")
    assert [(r["id"], r["reason"]) for r in bad.collect()] == [("2", "no_base")]


def test_hourly_readings_start_and_end_of_hour(spark):
    days = it.meter_days_all(it.itron_meters(it.itron_documents(files(spark))))
    ok, _ = it.calibrate(days.filter(F.col("path") == "/landing/ITRON/R9_a.xml"))
    start = rd.hourly_readings(ok)
    end = rd.hourly_readings_end(ok)
    assert start.count() == 3 * 24 and end.count() == 3 * 24
    s = {(r["id"], str(r["data_date"]), r["hour"]): r["valor"] for r in start.collect()}
    e = {(r["id"], str(r["data_date"]), r["hour"]): r["valor"] for r in end.collect()}
    assert s[("1", "2024-01-30", 0)] == Decimal("10.5")
    assert s[("1", "2024-01-30", 23)] == Decimal("10.523")
    assert e[("1", "2024-01-30", 24)] == Decimal("10.524")
    # Negative pulses are added as they are.
    assert s[("1", "2024-01-31", 2)] == Decimal("20.01")
    for (mid, day, h), v in s.items():
        if h >= 1:
            assert e[(mid, day, h)] == v
    last = end.filter((F.col("id") == "1") & (F.col("hour") == 24)).orderBy("data_date").collect()[-1]
    assert str(last["fecha"]) == "2024-02-01 00:00:00"
    first = start.filter((F.col("id") == "1") & (F.col("hour") == 0)).orderBy("data_date").collect()[0]
    assert str(first["fecha"]) == "2024-01-29 23:00:00"


def test_reading_ids_are_stable_across_files(spark):
    days = it.meter_days_all(it.itron_meters(it.itron_documents(files(spark))))
    ok, _ = it.calibrate(days)
    ids = rd.hourly_readings(ok).groupBy("reading_id").agg(F.count_distinct("path").alias("n"))
    assert {r["n"] for r in ids.collect()} == {2}


def test_topology_edges(spark):
    docs = it.itron_documents(files(spark)).filter(F.col("path") == "/landing/ITRON/R9_a.xml")
    edges = it.itron_topology(docs, it.itron_meter_heads(docs)).collect()
    full = it.itron_topology(docs, it.itron_meters(docs))
    assert full.exceptAll(it.itron_topology(docs, it.itron_meter_heads(docs))).count() == 0
    got = {(r["tipo_activo"], r["serial_number"]): (r["id"], r["id_padre"], r["tipo_activo_padre"], r["fecha"]) for r in edges}
    assert got[("gateway", "900")][:3] == ("", "", "")
    assert got[("colector", "801")][1:3] == ("900", "gateway")
    # The last state record in document order dates the collector.
    assert str(got[("colector", "801")][3]) == "2024-01-29 23:00:00"
    assert got[("colector", "802")] == ("", "801", "colector", None)
    assert got[("modulo", "001")][:3] == ("1", "801", "colector")
    assert got[("modulo", "002")][:3] == ("2", "", "")


def test_wide_crosses_every_collector(spark):
    days = it.meter_days_all(it.itron_meters(it.itron_documents(files(spark))))
    wide = it.itron_wide(days.filter(F.col("path") == "/landing/ITRON/R9_a.xml"))
    assert wide.count() == 4 * 2
    row = wide.filter((F.col("collector") == "801")).first()
    assert (row["state"], row["battery_alarm"], row["latitude"]) == ("OK", "false", "2")


def test_alarm_record_has_all_fields(spark):
    days = it.meter_days_all(it.itron_meters(it.itron_documents(files(spark))))
    rec = it.alarm_record(days.filter(F.col("path") == "/landing/ITRON/R9_a.xml"))
    assert set(it.ALARM_FIELDS) <= set(rec.columns)
    first = rec.orderBy("meter_pos", "day_pos").first()
    assert first["alarma_fuga"] == "true" and first["alarma_bateria"] == "" and first["fecha_fin"] == "2024-01-30"
    assert first["intervalo_tiempo_volumen_flujo_inverso"] == "86400"


def test_second_delivery_replaces_readings_and_keeps_alarms(spark, tmp_path):
    first = landing(spark, [("/landing/ITRON/a.xml", EXPORT, 1)])
    again = landing(spark, [("/landing/ITRON/b.xml", EXPORT.replace('Route ID="9"', 'Route ID="10"'), 2)])
    paths = ingest_itron_exports(first, str(tmp_path))
    before = read_merged(spark, paths["readings"]).count()
    for files_ in (again, again):
        ingest_itron_exports(files_, str(tmp_path))
    stored = read_merged(spark, paths["readings"])
    assert stored.count() == before == stored.select("version", "id", "numero_serie", "fecha").distinct().count()
    assert {r["route_id"] for r in stored.select("route_id").distinct().collect()} == {"10"}
    alarms = spark.read.parquet(paths["alarms"])
    assert {r["path"]: r["count"] for r in alarms.groupBy("path").count().collect()} == {f"/landing/ITRON/{name}.xml": alarms.count() // 2 for name in "ab"}


def test_growing_folder_adds_only_the_new_files_rows(spark, tmp_path):
    broken = [("/landing/ITRON/bad.xml", "<Route", 1)]
    one = landing(spark, [("/landing/ITRON/a.xml", EXPORT, 1), *broken])
    both = landing(spark, [("/landing/ITRON/a.xml", EXPORT, 1), *broken, ("/landing/ITRON/b.xml", EXPORT, 1)])
    counts = []
    for files_ in (one, both, both):
        paths = ingest_itron_exports(files_, str(tmp_path))
        counts.append([spark.read.parquet(paths[name]).count() for name in ("alarms", "topology", "rejected_files")])
    alarms, topology, rejected = counts[0]
    assert counts[1] == counts[2] == [2 * alarms, 2 * topology, rejected] and rejected == 1


def test_completeness_lists_meters_without_any_day(spark):
    bare = re.sub(r"(?s)(<MiuCybleFdc [^>]*>).*?</MiuCybleFdc>", r"\1</MiuCybleFdc>", EXPORT)
    docs = it.itron_documents(landing(spark, [("/landing/ITRON/a.xml", bare, 1)]))
    heads = it.itron_meter_heads(docs)
    window = rd.meter_day_completeness(it.meter_days_all(it.itron_meters(docs)), heads)
    empty = [r for r in window.collect() if not r["present"]]
    assert window.select("numero_serie", "id").distinct().count() == heads.select("numero_serie", "id").distinct().count()
    assert empty and all(r["missing_hours"] == 24 for r in empty)


def test_large_pulse_counts_are_added_in_full(spark):
    text = EXPORT.replace(day_attrs([1] * 24), day_attrs([3_000_000_000] + [0] * 23))
    ok, _ = it.calibrate(it.meter_days_all(it.itron_meters(it.itron_documents(landing(spark, [("/landing/ITRON/a.xml", text, 1)])))))
    values = {r["valor"] for r in rd.hourly_readings(ok).filter("numero_serie = '001' and hour(fecha) >= 0 and data_date = '2024-01-30'").collect()}
    assert max(values) == Decimal("3000010.5")
