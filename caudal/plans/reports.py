"""Jobs over stored tables and decoded data: replays, network, alarms, consumption reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caudal.operators import analytics as an
from caudal.operators import itron as it
from caudal.operators import messages as mg
from caudal.operators import network as nw
from caudal.operators import quality as qa
from caudal.operators import readings as rd
from caudal.operators import stored as st
from caudal.plans import itron as pi
from caudal.operators.sinks import read_parquet_table
from caudal.session import run_folder
from caudal.sources.tables import read_table


def scan_stored_readings(spark: SparkSession, root: str) -> DataFrame:
    """All stored readings, typed."""
    return st.scan_stored_readings(read_table(spark, root, "stored_readings"))


def replayed_stored_readings(spark: SparkSession, root: str) -> DataFrame:
    """Meter-hours stored more than once under different ids."""
    return st.replayed_stored_readings(scan_stored_readings(spark, root))


def dedupe_stored_readings(spark: SparkSession, root: str) -> DataFrame:
    """One stored reading per meter and hour, the earliest stored."""
    return st.dedupe_stored_readings(scan_stored_readings(spark, root))


def reconcile_counts(spark: SparkSession, root: str) -> DataFrame:
    """Row counts of the stored readings and measures tables, and whether they agree."""
    return qa.reconcile_counts(
        {"stored_readings": read_table(spark, root, "stored_readings"),
         "stored_measures": read_table(spark, root, "stored_measures")}
    )


def topology_edges(spark: SparkSession, root: str) -> DataFrame:
    """Edges from Itron exports and from topology messages, with tie-break columns."""
    docs = pi.documents(spark, root)
    files = it.itron_topology(docs, it.itron_meter_heads(docs))
    from_files = files.select(
        "tipo_activo", "serial_number", "id_padre", "tipo_activo_padre", "fecha",
        F.col("modification_time").alias("seen_at"),
        F.col("ord").cast("bigint").alias("seq"),
    )
    routed = mg.route_envelopes(read_table(spark, root, "meter_messages"))
    msgs = mg.envelope_topology(routed).select(
        "tipo_activo", "serial_number", "id_padre", "tipo_activo_padre",
        F.col("fecha_ts").alias("fecha"), F.col("timestamp").alias("seen_at"),
        (F.col("offset") * 1_000_000 + F.col("item")).alias("seq"),
    )
    return from_files.unionByName(msgs).filter(F.col("serial_number").isNotNull())


def current_topology(spark: SparkSession, root: str) -> DataFrame:
    """Latest known parent of each asset of the radio network."""
    return nw.current_topology(topology_edges(spark, root))


def meter_gateway_path(spark: SparkSession, root: str) -> DataFrame:
    """Each radio module's gateway, hops and cycle flag."""
    return nw.meter_gateway_path(current_topology(spark, root))


def meters_per_collector(spark: SparkSession, root: str) -> DataFrame:
    """Direct children per collector and gateway."""
    return nw.meters_per_collector(current_topology(spark, root))


def alarm_day_counts(spark: SparkSession, root: str) -> DataFrame:
    """Meters with each alarm raised per day."""
    return an.alarm_day_counts(it.alarm_record(pi.meter_days_all(spark, root)))


def supply_point_consumption(spark: SparkSession, root: str) -> DataFrame:
    """Daily consumption per supply point."""
    ok, _ = it.calibrate(pi.meter_days_all(spark, root))
    return an.supply_point_consumption(rd.daily_consumption(ok), read_table(spark, root, "supply_points"))


def vendor_file_inventory(spark: SparkSession, root: str) -> DataFrame:
    """Files, bytes, receipts, copies and rejects per vendor and day of arrival."""
    return an.vendor_file_inventory(read_table(spark, root, "export_files"))


def late_message_report(spark: SparkSession, root: str) -> DataFrame:
    """Lateness of reading messages per topic and reading day."""
    msgs = read_table(spark, root, "meter_messages")
    flat = mg.flat_readings(msgs).select("topic", "timestamp", "fecha")
    env = mg.envelope_readings(mg.route_envelopes(msgs)).select("topic", "timestamp", "fecha")
    return an.late_message_report(flat.unionByName(env))


def approx_active_meters(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct meters reporting per day across exports, messages and stored readings."""
    exports = pi.meter_days_all(spark, root).select(F.col("data_date").alias("day"), "numero_serie")
    flat = mg.flat_readings(read_table(spark, root, "meter_messages")).select(
        an.reading_day(F.col("fecha")).alias("day"), "numero_serie"
    )
    stored = read_table(spark, root, "stored_readings").select(
        an.reading_day(F.col("fecha")).alias("day"),
        F.lpad(F.col("numero_serie").cast("string"), 12, "0").alias("numero_serie"),
    )
    every = exports.unionByName(flat).unionByName(stored).filter(
        F.col("day").isNotNull() & F.col("numero_serie").isNotNull()
    )
    return an.approx_active_meters(every)


def approx_consumption_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate quartiles and 99th percentile of daily meter consumption per day."""
    ok, _ = it.calibrate(pi.meter_days_all(spark, root))
    return an.approx_consumption_quantiles(rd.daily_consumption(ok))


def conform_readings(spark: SparkSession, root: str) -> DataFrame:
    """Flat readings fitted to the target readings table, valid or with a reason.

    Valid rows are written to the target table and rejected ones, with their
    reason, to a rejects table; the job returns both as stored.  The run is
    stamped with origin code 1 (remote reading) and a fixed batch user.
    """
    msgs = read_table(spark, root, "meter_messages")
    flat = mg.flat_readings(msgs)
    out = qa.conform_readings(
        flat, read_table(spark, root, "supply_points"), read_table(spark, root, "reading_codes"),
        origen_lectura_id=1, usuario="caudal", fecha_creacion=None,
    )
    folder = run_folder(spark, "conform")
    qa.write_conformed(out, f"{folder}/lecturas", f"{folder}/rechazadas")
    valid = read_parquet_table(spark, f"{folder}/lecturas").withColumn("valid", F.lit(True)).withColumn(
        "reason", F.lit(None).cast("string")
    )
    rejected = read_parquet_table(spark, f"{folder}/rechazadas")
    out = valid.unionByName(rejected, allowMissingColumns=True)
    return out.select(
        "partition", "offset", "id", "activo_codigo_hash", "punto_suministro_id", "fecha_lectura", "valor",
        "precision", "valid", "reason",
    )


def require_keys(spark: SparkSession, root: str) -> DataFrame:
    """Vendor records of the three message tables that have their key fields."""
    from caudal.operators import keys as ky

    msgs = read_table(spark, root, "meter_messages")
    out = None
    for vendor, build in (("ITRON", ky.itron_route_table), ("SAPPEL", ky.sappel_table), ("CONTAZARA", ky.contazara_table)):
        recs = build(msgs).drop("topic", "partition", "offset", "timestamp")
        kept = qa.require_keys(recs, qa.VENDOR_KEYS[vendor]).select(
            F.lit(vendor).alias("vendor"), qa.as_record_text(recs, recs.columns).alias("record")
        )
        out = kept if out is None else out.unionByName(kept)
    return out


def distinct_records(spark: SparkSession, root: str) -> DataFrame:
    """Distinct Sappel records when the whole message table is one batch."""
    from caudal.operators import keys as ky

    recs = ky.sappel_table(read_table(spark, root, "meter_messages")).drop("topic", "partition", "offset", "timestamp")
    cols = recs.columns
    return qa.distinct_records(recs).select(F.lit(0).cast("bigint").alias("batch"), qa.as_record_text(recs, cols).alias("record"))


# Reference SQL (DuckDB) over the stored tables, used by the tests.
_TYPED_STORED = r"""
SELECT id, version, numero_serie, unidad,
  CASE
    WHEN regexp_matches(f, '^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}[+-]\d{2}:\d{2}$')
      THEN CAST(try_strptime(f, '%Y-%m-%dT%H:%M:%S%z') AT TIME ZONE 'UTC' AS TIMESTAMP)
    WHEN regexp_matches(f, '^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$')
      THEN try_strptime(f, '%Y-%m-%d %H:%M:%S')
  END AS fecha,
  TRY_CAST(trim(valor) AS DECIMAL(18,6)) AS valor
FROM (
  SELECT *, regexp_replace(trim(fecha), '^(\d{4}-\d{2}-\d{2})([T ])0(\d{2}):', '\1\2\3:') AS f
  FROM stored_readings
)
"""

SCAN_STORED_READINGS_SQL = _TYPED_STORED

REPLAYED_STORED_READINGS_SQL = f"""
SELECT numero_serie, fecha, count(*) AS n, count(DISTINCT valor) AS n_values, min(id) AS first_id
FROM ({_TYPED_STORED}) t
WHERE numero_serie IS NOT NULL AND fecha IS NOT NULL
GROUP BY numero_serie, fecha
HAVING count(*) > 1
"""

DEDUPE_STORED_READINGS_SQL = f"""
SELECT id, numero_serie, fecha, valor FROM (
  SELECT *, row_number() OVER (PARTITION BY numero_serie, fecha ORDER BY id) AS rn
  FROM ({_TYPED_STORED}) t
  WHERE numero_serie IS NOT NULL AND fecha IS NOT NULL
) WHERE rn = 1
"""

RECONCILE_COUNTS_SQL = """
WITH c AS (
  SELECT 'stored_readings' AS table_name, count(*) AS n_rows FROM stored_readings
  UNION ALL
  SELECT 'stored_measures', count(*) FROM stored_measures
)
SELECT table_name, n_rows, (SELECT count(DISTINCT n_rows) FROM c) = 1 AS matches FROM c
"""

VENDOR_FILE_INVENTORY_SQL = r"""
WITH f AS (
  SELECT path, length, modification_time, content,
    CASE WHEN path LIKE '%/ITRON/%' OR path LIKE '%.xml' THEN 'ITRON'
         WHEN path LIKE '%/CONTAZARA/%' THEN 'CONTAZARA'
         WHEN path LIKE '%/IKOR/%' THEN 'IKOR'
         WHEN path LIKE '%/SAPPEL/%' THEN 'SAPPEL'
         WHEN path LIKE '%/SENSUS_ELSTER_ARSON/%' THEN 'SENSUS'
         WHEN path LIKE '%/ABERING/%' THEN 'ABERING'
         ELSE '' END AS vendor,
    lower(path) LIKE '%.dat' OR lower(path) LIKE '%.gp2' AS receipt
  FROM export_files
),
g AS (
  SELECT *,
    modification_time > min(modification_time) OVER (PARTITION BY md5(content)) AS copy,
    vendor = 'ITRON' AND NOT receipt
      AND NOT coalesce(regexp_matches(try(decode(content)), '</Export>\s*$'), false) AS rejected
  FROM f
)
SELECT vendor, CAST(timezone('UTC', modification_time) AS DATE) AS day,
  count(*) AS n_files, sum(length) AS bytes, count(*) FILTER (WHERE receipt) AS n_receipts,
  count(*) FILTER (WHERE copy) AS n_copies, count(*) FILTER (WHERE rejected) AS n_rejected
FROM g GROUP BY vendor, day
"""
