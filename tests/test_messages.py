"""Message-log operators on small made-up messages with the dirty cases."""

import json
from decimal import Decimal
from caudal.operators import messages as mg
from conftest import message_log

# Made-up envelopes and messages for the tests.
OLD = {
    "codigo_mensaje": "0001", "fabricante": "ITRON", "guardar": "true",
    "lecturas": [
        {"unidad": "m3", "version": "V", "id": "1", "numero_serie": "001", "fecha": "2024-01-30 01:00:00", "valor": 1.5},
        {"unidad": "m3", "version": "V", "id": "1", "numero_serie": "001", "fecha": "2024-01-30 010:00:00", "valor": 0.00005},
    ],
    "alarmas": {"fecha_inicio": "2024-01-30", "alarma_fuga": "true", "id": "1", "numero_serie": "001"},
}
NEW = {
    "codigo_mensaje": "0001", "fabricante": "ITRON", "guardar": "true",
    "lecturas": [
        {"Datolecturas": [
            {"fecha": "2024-01-30T00:00:00+01:00", "id": "2", "id_watersupply": "u1", "numero_serie": "002",
             "precision": "m3", "unidad": "l", "valor": 3, "version": "W"},
            {"fecha": "2024-01-30T01:00:00+01:00", "id": "2", "id_watersupply": "u2", "numero_serie": "002",
             "precision": "m3", "unidad": "l", "valor": 4.25, "version": "W"}],
         "informacionAdicional": {"fecha_inicio": "2024-01-30", "intervalo_tiempo_sin_paso_agua": "7", "alarma_fuga": "false"}},
        {"Datolecturas": [], "informacionAdicional": {"fecha_inicio": "2024-01-31"}},
    ],
}
TOPO = {"codigo_mensaje": "0002", "fabricante": "ITRON", "topologia": [
    {"fecha": "T00:00:00+01:00", "tipo_activo": "colector", "tipo_activo_padre": "gateway",
     "serial_number": "801", "id": "", "id_padre": "900"}]}


def log(spark):
    return message_log(
        spark,
        [
            ("lecturasgenericas", json.dumps(OLD)),
            ("lecturasgenericas", b"LECTURA " + json.dumps(NEW).encode()),
            ("lecturasgenericas", "﻿" + json.dumps(TOPO)),
            ("lecturasgenericas", "sin contenido"),
            ("lecturasgenericas", json.dumps(NEW)[:40]),
            ("lecturasgenericas", json.dumps({"codigo_mensaje": "0003"})),
        ],
    )


def test_routing_is_per_message(spark):
    got = [(r["offset"], r["kind"], r["reason"]) for r in mg.route_envelopes(log(spark)).orderBy("offset").collect()]
    assert got == [
        (0, "readings", None), (1, "readings", None), (2, "topology", None),
        (3, "rejected", "no_brace"), (4, "rejected", "invalid_json"), (5, "rejected", "unknown_shape"),
    ]


def test_envelope_readings_both_layouts(spark):
    rows = mg.envelope_readings(mg.route_envelopes(log(spark))).orderBy("offset", "item").collect()
    # valor keeps the number's value; an exponent form may come back as another spelling.
    assert [(r["offset"], r["item"], r["id"], Decimal(r["valor"]), r["id_watersupply"]) for r in rows] == [
        (0, 0, "1", Decimal("1.5"), None), (0, 1, "1", Decimal("0.00005"), None),
        (1, 0, "2", Decimal("3"), "u1"), (1, 1, "2", Decimal("4.25"), "u2"),
    ]


def test_envelope_alarms_and_spellings(spark):
    rows = mg.envelope_alarms(mg.route_envelopes(log(spark))).orderBy("offset", "item").collect()
    assert [(r["offset"], r["item"], r["id"], r["numero_serie"]) for r in rows] == [
        (0, 0, "1", "001"), (1, 0, "2", "002"), (1, 1, None, None)
    ]
    assert rows[1]["intervalo_tiempo__sin_paso_agua"] == "7"


def test_topology_without_date_gives_null(spark):
    rows = mg.envelope_topology(mg.route_envelopes(log(spark))).collect()
    assert len(rows) == 1 and rows[0]["fecha_ts"] is None and rows[0]["id_padre"] == "900"


def test_split_envelopes_forwards_only_readings(spark):
    rows = mg.split_envelopes(log(spark)).orderBy("offset", "item").collect()
    assert [(r["offset"], r["item"]) for r in rows] == [(1, 0), (1, 1)]
    assert json.loads(rows[1]["value"])["id_watersupply"] == "u2"


def test_generic_tables_take_the_last_element(spark):
    reads = {r["offset"]: r for r in mg.generic_readings_table(log(spark)).collect()}
    assert reads[0]["fecha"] == "2024-01-30 010:00:00" and reads[0]["fabricante"] == "ITRON"
    # the newer envelope's last group is empty, so the last reading is that of the group before
    assert reads[1]["numero_serie"] == "002" and reads[1]["valor"] == "4.25"
    topo = mg.generic_topology_table(log(spark)).collect()
    assert [(r["offset"], r["serial_number"]) for r in topo] == [(2, "801")]


def test_measures_keep_microseconds_and_reject_finer(spark):
    msgs = message_log(
        spark,
        [
            ("medidas", '{"id": null, "timestamp": 1492512048.122000000, "measure": 5}'),
            ("medidas", '{"id": 3, "timestamp": 1492512048.122000001, "measure": 6}'),
            ("medidas", '{"id": 4, "timestamp": null, "measure": null}'),
        ],
    )
    ok, bad = mg.measure_table(msgs)
    rows = ok.orderBy("offset").collect()
    assert str(rows[0]["timestamp"]) == "2017-04-18 10:40:48.122000"
    assert rows[0]["id"] is None and len(rows) == 1
    assert [r["reason"] for r in bad.collect()] == ["timestamp", "timestamp"]
    # a stored measure may lack its timestamp, though no request may
    stored = ok.select("id", "timestamp", "measure").unionByName(spark.createDataFrame([(4, None, None)], "id long, timestamp timestamp, measure long"))
    back = mg.measure_export(stored).orderBy("id").collect()
    parsed = [json.loads(r["value"]) for r in back]
    assert {"id": None, "timestamp": 1492512048.122, "measure": 5} in parsed
    assert {"id": 4, "timestamp": None, "measure": None} in parsed


def test_flat_readings_reject_non_objects(spark):
    msgs = message_log(
        spark,
        [
            ("lecturas", '{"fecha": "f", "id": "1", "valor": 12.5, "extra": 1}'),
            ("lecturas", '{"fecha": "f", "valor": "abc"'),
        ],
    )
    rows = mg.flat_readings(msgs).collect()
    assert len(rows) == 1 and rows[0]["valor"] == Decimal("12.5") and rows[0]["numero_serie"] is None
    assert [r["reason"] for r in mg.flat_rejects(msgs).collect()] == ["invalid_json"]


def test_valor_keeps_its_text_and_only_numbers_count(spark):
    texts = ["4390.0", "5e-05", "-0.10", "true", '"12.5"', "null", "7"]
    flat = [("lecturas", f'{{"id":"\\"valor\\": 3","valor" : {t},"version":"V"}}') for t in texts]
    envelope = ("lecturasgenericas", '{"lecturas":[' + ",".join(f'{{"fecha":"f","valor":{t}}}' for t in texts) + "]}")
    newer = ("lecturasgenericas", '{"lecturas":[{"Datolecturas":[{"valor":4390.0,"version":"V"}]}]}')
    log = message_log(spark, [*flat, envelope, newer])
    as_text = [r["valor"] for r in mg.flat_readings(log, valor_as_text=True).orderBy("offset").collect()]
    assert as_text == ["4390.0", "5e-05", "-0.10", None, None, None, "7"]
    numbers = [r["valor"] for r in mg.flat_readings(log).orderBy("offset").collect()]
    assert numbers == [Decimal("4390"), Decimal("0.00005"), Decimal("-0.1"), None, None, None, Decimal(7)]
    routed = mg.route_envelopes(log)
    assert [r["valor"] for r in mg.envelope_readings(routed).orderBy("offset", "item").collect()] == ["4390.0", "5e-05", "-0.10", "true", "12.5", None, "7", "4390.0"]
    assert [r["value"] for r in mg.split_envelopes(log).collect()] == ['{"valor":4390.0,"version":"V"}']
    generic = [r["valor"] for r in mg.generic_readings_table(log).orderBy("offset").collect()]
    assert sorted(map(str, generic)) == sorted(map(str, ["4390.0", "5e-05", "-0.10", "true", "12.5", None, "7", "7", "4390.0"]))


def test_refused_measure_requests_name_the_part_at_fault(spark):
    cases = {
        '{"id":1,"timestamp":1492512048.122000000,"measure":5}': None, '{"id":null,"timestamp":1492512048,"measure":null}': None, '{"timestamp":-1.5e3,"other":[1]}': None,
        '{"timestamp":1492512048.1220001,"measure":"x"}': "timestamp", '{"timestamp":null}': "timestamp", '{"id":"a"}': "timestamp", '{"timestamp":"1"}': "timestamp",
        "[1]": "json", "x": "json", '{"timestamp":1': "json", '{"id":"1","timestamp":1,"measure":"x"}': "id", '{"id":1.5,"timestamp":1}': "id", '{"id":9223372036854775808,"timestamp":1}': "id",
        '{"id":5,"timestamp":1,"measure":true}': "measure",
    }
    taken, refused = mg.measure_table(message_log(spark, [("medidas", t) for t in cases] + [("lecturas", "x")]))
    assert {r["value"]: r["reason"] for r in refused.collect()} == {t: why for t, why in cases.items() if why}
    assert taken.count() == 3
