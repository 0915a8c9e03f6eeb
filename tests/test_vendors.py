"""Flat vendor files on small made-up inputs."""

from pyspark.sql import functions as F

from caudal.operators import vendors as vd
from conftest import landing

# Made-up vendor files for the tests.
SAPPEL = (
    "2024-01-31;x;SAP;A1;0;5;8;1;0;0;ok;0;0;0;0;0;0;0;1;0;60;1250;l;1200;l;2024-01-30;\r\n"
    "2024-01-31;x;SAP;;0;5;8;0;0;0;ok;0;0;0;0;0;0;0;1;0;60;90;l;80;l;2024-01-30;;extra\n"
    "\n"
    "2024-01-31;x;SAP;A3\n"
)
CONTAZARA = "\tdate => 31/01/2024\n\tbus_meters => 4\n\tbus_meters => 5\n\tbdaddress => AA\n\tnoise\n\tdate => bad\n\tbus_meters => 0\n\tbdaddress => BB\n\tdate => 01/02/2024\n"
SENSUS_L = "Date;Type;Radio Address;Calle;Numero;Poblacion;Channel;Value\n01/02/2026;H;600;Calle;1;Agua;1;5.5\n01/02/2026;H;601\n"
SENSUS_A = "Date;NumContador;Radio Address;Modelo;Alarma0;Alarma1;Alarma2;Alarma3;Alarma4;Alarma5;Alarma6;Alarma7\n01/02/2026;9;600;M;1;0;0;0;0;0;0;0\n"
IKOR = "CH: 1\nRSSI: 11\nCLS: 2\nRSSI: 12\nFLAGS: 0\nIDD: 8\n%BAT: 90\nD->C: 3\nD->C: 4\nIDC: 5\n"


def files(spark):
    return landing(
        spark,
        [
            ("/landing/SAPPEL/7000_30_20240131.csv", SAPPEL, 1),
            ("/landing/SAPPEL/7000_30_20240131.DAT", b"\x00", 1),
            ("/landing/CONTAZARA/CZ_1.txt", CONTAZARA, 1),
            ("/landing/SENSUS_ELSTER_ARSON/L1.csv", SENSUS_L, 1),
            ("/landing/SENSUS_ELSTER_ARSON/A1.csv", SENSUS_A, 1),
            ("/landing/IKOR/ik_1.txt", IKOR, 1),
        ],
    )


def test_sappel_lines(spark):
    ok, bad = vd.sappel_records(files(spark))
    rows = ok.orderBy("line_no").collect()
    assert [(r["line_no"], r["id_tRF"], r["indice"], r["value27"], r["stem"]) for r in rows] == [
        (1, "A1", "1250", "", "7000_30_20240131"),
        (2, "", "90", "", "7000_30_20240131"),
    ]
    assert [(r["line_no"], r["reason"]) for r in bad.collect()] == [(4, "short_line")]


def test_contazara_blocks(spark):
    rows = vd.contazara_records(files(spark)).orderBy("record_no").collect()
    assert [(str(r["instanteTomaLectura"]), r["cifra"], r["bdaddress"]) for r in rows] == [
        ("2024-01-31 00:00:00", "5", "AA"),
        ("None", "0", "BB"),
    ]


def test_sensus_merge(spark):
    ok, bad = vd.sensus_records(files(spark))
    rows = {r["path"].split("/")[-1]: r for r in ok.collect()}
    assert rows["L1.csv"]["Value"] == "5.5" and rows["L1.csv"]["NumContador"] is None
    assert rows["A1.csv"]["Alarma0"] == "1" and rows["A1.csv"]["Calle"] is None
    assert [(r["line_no"], r["reason"]) for r in bad.collect()] == [(3, "field_count")]


def test_ikor_blocks(spark):
    rows = vd.ikor_records(files(spark)).orderBy("block_no").collect()
    assert [(r["block_no"], r["kind"]) for r in rows] == [(1, "header"), (2, "rssi"), (3, "idd"), (4, "idc")]
    assert rows[0]["fields"]["RSSI"] == "11"
    assert rows[2]["fields"]["D_C"] == "4" and rows[2]["fields"]["PORC_BAT"] == "90"
    assert vd.ikor_records(files(spark), "idd").count() == 1
    assert vd.ikor_records(files(spark)).filter(F.col("kind") == "header").count() == 1


def test_lines_that_enter_no_record(spark):
    more = "\tser_num => 1\r\n \t\nno entry\r\n\tbdaddress => \n\tbdaddress\n\tser_num =>\n\tlast => x"
    extra = landing(spark, [("/landing/CONTAZARA/CZ_2.txt", more, 1), ("/landing/SENSUS_ELSTER_ARSON/X1.csv", "a\nb;c\n", 1), ("/landing/CONTAZARA/CZ_3.DAT", "x", 1)])
    found = [(r["path"].split("/")[-1], r["line_no"], r["line"], r["reason"]) for r in vd.unread_lines(files(spark).unionByName(extra)).collect()]
    assert sorted(found) == [
        ("CZ_1.txt", 5, "\tnoise", "entry"), ("CZ_1.txt", 9, "\tdate => 01/02/2024", "unterminated"),
        ("CZ_2.txt", 3, "no entry", "entry"), ("CZ_2.txt", 5, "\tbdaddress", "entry"), ("CZ_2.txt", 6, "\tser_num =>", "unterminated"), ("CZ_2.txt", 7, "\tlast => x", "unterminated"),
        ("L1.csv", 3, "01/02/2026;H;601", "fields"),
    ]


def test_generic_readings_of_all_vendors(spark):
    block = "\tser_num => 77\n\tdate => 31/01/2024 \n\tbus_meters =>  5 \n\tunits => hl\n\tbdaddress => A\n"
    extra = landing(spark, [("/landing/CONTAZARA/CZ_2.txt", block * 2, 1), ("/landing/CONTAZARA/CZ_3.txt", block, 2)])
    readings, rejected = vd.vendor_readings(files(spark).unionByName(extra))
    rows = sorted((r["fabricante"], r["numero_serie"], str(r["fecha"]), float(r["valor"]), r["unidad"]) for r in readings.collect())
    assert rows == [("CONTAZARA", "77", "2024-01-31 00:00:00", 5.0, "hl"), ("SAPPEL", "A1", "2024-01-31 00:00:00", 1250.0, "l"), ("SENSUS", "600", "2026-02-01 00:00:00", 5.5, "")]
    assert sorted((r["path"].split("/")[-1], r["reason"]) for r in rejected.collect()) == [("7000_30_20240131.csv", "numero_serie"), ("CZ_1.txt", "numero_serie"), ("CZ_1.txt", "numero_serie")]
