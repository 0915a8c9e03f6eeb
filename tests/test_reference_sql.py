"""Queries checked row by row against reference SQL run in DuckDB over the same tables."""

import os
from collections import Counter
from decimal import Decimal

import duckdb
import pytest

from caudal.plans import itron, itron_sql, landing, messages, reports, vendors

TABLES = ["export_files", "meter_messages", "stored_readings", "stored_measures", "supply_points", "reading_codes"]


@pytest.fixture(scope="module")
def duck(sf001):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(sf001, t + '.parquet')}')")
    return con


def norm(v):
    if isinstance(v, Decimal):
        return v.normalize()
    if hasattr(v, "tzinfo") and v.tzinfo is not None:
        return v.replace(tzinfo=None)
    return v


def bag(rows, cols):
    return Counter(tuple(norm(r[c]) for c in cols) for r in rows)


def compare(spark_df, duck, sql, cols=None):
    cols = cols or spark_df.columns
    got = bag([r.asDict() for r in spark_df.select(*cols).collect()], cols)
    cur = duck.execute(sql)
    names = [d[0] for d in cur.description]
    want = bag([dict(zip(names, r)) for r in cur.fetchall()], cols)
    assert got == want


CASES = [
    (itron.hourly_readings, itron_sql.HOURLY_READINGS_SQL),
    (landing.filter_exports, landing.FILTER_EXPORTS_SQL),
    (landing.classify_vendor, landing.CLASSIFY_VENDOR_SQL),
    (reports.scan_stored_readings, reports.SCAN_STORED_READINGS_SQL),
    (reports.replayed_stored_readings, reports.REPLAYED_STORED_READINGS_SQL),
    (reports.dedupe_stored_readings, reports.DEDUPE_STORED_READINGS_SQL),
    (reports.reconcile_counts, reports.RECONCILE_COUNTS_SQL),
    (messages.flat_readings, messages.FLAT_READINGS_SQL),
    (messages.measure_table, messages.MEASURE_TABLE_SQL),
    (reports.vendor_file_inventory, reports.VENDOR_FILE_INVENTORY_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, sf001, duck, job, sql):
    compare(job(spark, sf001), duck, sql)


def test_sappel_records_match_reference_sql(spark, sf001, duck):
    cols = ["path", "line_no", "stem", "fechalectura", "cod_fabricante", "id_tRF", "indice", "unidad", "value27"]
    compare(vendors.sappel_records(spark, sf001), duck, vendors.SAPPEL_RECORDS_SQL, cols)
