"""Jobs over the meter message log, each of (spark, data folder)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caudal.functions.text import strip_xml_bom, utf8_text
from caudal.operators import keys as ky
from caudal.operators import messages as mg
from caudal.sources.tables import read_table


def messages(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "meter_messages")


def flat_readings(spark: SparkSession, root: str) -> DataFrame:
    """The eight reading fields of each flat reading message, valor as a decimal."""
    return mg.flat_readings(messages(spark, root)).select(
        "partition", "offset", *[f for f in mg.FLAT_FIELDS]
    )


def route_envelopes(spark: SparkSession, root: str) -> DataFrame:
    """Kind of each generic-topic message: topology, readings or rejected."""
    return mg.route_envelopes(messages(spark, root)).select("partition", "offset", "kind", "reason")


def envelope_readings(spark: SparkSession, root: str) -> DataFrame:
    """Readings unnested from reading envelopes of either layout."""
    routed = mg.route_envelopes(messages(spark, root))
    return mg.envelope_readings(routed).select(
        "partition", "offset", "item", "unidad", "version", "id", "numero_serie", "fecha", "valor",
        "id_watersupply",
    )


def envelope_alarms(spark: SparkSession, root: str) -> DataFrame:
    """Alarm records of reading envelopes, keyed by meter."""
    routed = mg.route_envelopes(messages(spark, root))
    return mg.envelope_alarms(routed).drop("topic", "timestamp")


def envelope_topology(spark: SparkSession, root: str) -> DataFrame:
    """Edges unnested from topology envelopes, with the edge date as an instant."""
    routed = mg.route_envelopes(messages(spark, root))
    return mg.envelope_topology(routed).drop("topic", "timestamp")


def split_envelopes(spark: SparkSession, root: str) -> DataFrame:
    """One flat reading message per item of newer-layout envelopes."""
    return mg.split_envelopes(messages(spark, root))


def generic_readings_table(spark: SparkSession, root: str) -> DataFrame:
    """One generic reading per message; an envelope gives its last reading."""
    return mg.generic_readings_table(messages(spark, root))


def generic_topology_table(spark: SparkSession, root: str) -> DataFrame:
    """One row per topology message: its last edge."""
    return mg.generic_topology_table(messages(spark, root))


def measure_table(spark: SparkSession, root: str) -> DataFrame:
    """Measures loaded from the measures topic, microseconds kept."""
    ok, _ = mg.measure_table(messages(spark, root))
    return ok.select("partition", "offset", "id", "timestamp", "measure")


def measure_export(spark: SparkSession, root: str) -> DataFrame:
    """Stored measures written back out as JSON messages."""
    return mg.measure_export(read_table(spark, root, "stored_measures"))


# Keys looked up by the registered key-extraction job on the route-header topic:
# the route fields, and 'id' beside 'ID' to show that case matters.
ROUTE_LOOKUP_KEYS = ["Name", "ID", "Code", "Message", "id"]


def extract_keys(spark: SparkSession, root: str) -> DataFrame:
    """Route-header keys found at any depth of each message, one row per key."""
    return ky.extract_keys_long(messages(spark, root), ROUTE_LOOKUP_KEYS, "topicoitron").drop("topic")


def itron_route_table(spark: SparkSession, root: str) -> DataFrame:
    """The four-column Itron route header table."""
    return ky.itron_route_table(messages(spark, root)).drop("topic", "timestamp")


def sappel_table(spark: SparkSession, root: str) -> DataFrame:
    """The 26-column Sappel table from Sappel messages."""
    return ky.sappel_table(messages(spark, root)).drop("topic", "timestamp")


def contazara_table(spark: SparkSession, root: str) -> DataFrame:
    """The 29-column Contazara table from Contazara messages."""
    return ky.contazara_table(messages(spark, root)).drop("topic", "timestamp")


def clean_payloads(spark: SparkSession, root: str) -> DataFrame:
    """Payloads with what precedes them stripped: JSON messages and export files."""
    ok, _ = mg.clean_json(messages(spark, root))
    js = ok.select(
        F.concat_ws(":", "topic", F.col("partition").cast("string"), F.col("offset").cast("string")).alias("source_id"),
        F.lit("json").alias("kind"),
        F.col("payload"),
    )
    files = read_table(spark, root, "export_files")
    xml = files.select(
        F.col("path").alias("source_id"), F.lit("xml").alias("kind"), strip_xml_bom(utf8_text("content")).alias("payload")
    )
    return js.unionByName(xml)


def clean_payload_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Messages with no '{', with the reason."""
    _, bad = mg.clean_json(messages(spark, root))
    return bad.select(
        F.concat_ws(":", "topic", F.col("partition").cast("string"), F.col("offset").cast("string")).alias("source_id"),
        F.lit("json").alias("kind"), "reason",
    )


def infer_messages(spark: SparkSession, root: str) -> DataFrame:
    """Generic-topic messages parsed with the union of their schemas."""
    return mg.infer_messages(messages(spark, root), "lecturasgenericas")


# Reference SQL (DuckDB) over the message log, used by the tests.
FLAT_READINGS_SQL = """
WITH m AS (
  SELECT partition, "offset", substr(decode(value), instr(decode(value), '{')) AS payload
  FROM meter_messages
  WHERE topic = 'lecturas' AND instr(decode(value), '{') > 0
)
SELECT partition, "offset",
  json_extract_string(payload, '$.fecha') AS fecha,
  json_extract_string(payload, '$.id') AS id,
  json_extract_string(payload, '$.id_watersupply') AS id_watersupply,
  json_extract_string(payload, '$.numero_serie') AS numero_serie,
  json_extract_string(payload, '$.precision') AS precision,
  json_extract_string(payload, '$.unidad') AS unidad,
  TRY_CAST(json_extract_string(payload, '$.valor') AS DECIMAL(18,6)) AS valor,
  json_extract_string(payload, '$.version') AS version
FROM m
WHERE json_valid(payload)
"""

MEASURE_TABLE_SQL = r"""
WITH m AS (
  SELECT partition, "offset", substr(decode(value), instr(decode(value), '{')) AS payload
  FROM meter_messages
  WHERE topic = 'medidas' AND instr(decode(value), '{') > 0
),
p AS (
  SELECT partition, "offset", payload,
    regexp_extract(payload, '"timestamp"\s*:\s*(-?[0-9]+(\.[0-9]+)?)', 1) AS ts_text
  FROM m WHERE json_valid(payload)
)
SELECT partition, "offset",
  TRY_CAST(json_extract(payload, '$.id') AS BIGINT) AS id,
  CASE WHEN ts_text <> '' THEN make_timestamp(CAST(CAST(ts_text AS DECIMAL(38,9)) * 1000000 AS BIGINT)) END AS timestamp,
  TRY_CAST(json_extract(payload, '$.measure') AS BIGINT) AS measure
FROM p
WHERE NOT regexp_matches(ts_text, '\.[0-9]{6}[0-9]*[1-9]')
"""
