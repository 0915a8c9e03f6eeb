"""Jobs over the flat vendor exports of the landing folder, each of (spark, data folder)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from caudal.operators import vendors as vd
from caudal.sources.tables import read_table


def _files(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "export_files")


def sappel_records(spark: SparkSession, root: str) -> DataFrame:
    """Sappel export lines as 26-field vendor records with the file stem."""
    ok, _ = vd.sappel_records(_files(spark, root))
    return ok


def sappel_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Sappel lines with too few positions."""
    _, bad = vd.sappel_records(_files(spark, root))
    return bad


def contazara_records(spark: SparkSession, root: str) -> DataFrame:
    """Contazara key-value blocks as records."""
    return vd.contazara_records(_files(spark, root))


def sensus_records(spark: SparkSession, root: str) -> DataFrame:
    """Sensus reading and alarm lines merged into the 18-column table."""
    ok, _ = vd.sensus_records(_files(spark, root))
    return ok


def ikor_records(spark: SparkSession, root: str) -> DataFrame:
    """Ikor blocks of every kind: header, RSSI, IDC and IDD."""
    return vd.ikor_records(_files(spark, root))


def vendor_line_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Lines of Sensus and Contazara exports that end up in no record, with the reason."""
    return vd.unread_lines(_files(spark, root))


# Reference SQL (DuckDB) for the Sappel records, used by the tests.
SAPPEL_RECORDS_SQL = """
WITH files AS (
  SELECT path, string_split(decode(content), chr(10)) AS lines
  FROM export_files
  WHERE path LIKE '%/SAPPEL/%' AND NOT path LIKE '%/ITRON/%' AND NOT path LIKE '%.xml'
    AND NOT path LIKE '%/CONTAZARA/%' AND NOT path LIKE '%/IKOR/%'
    AND NOT (lower(path) LIKE '%.dat' OR lower(path) LIKE '%.gp2')
),
lines AS (
  SELECT path, CAST(i AS INTEGER) AS line_no, regexp_replace(lines[i], '\\r$', '') AS line
  FROM files, generate_series(1, len(lines)) g(i)
),
parts AS (
  SELECT path, line_no, string_split(line, ';') AS p FROM lines WHERE line <> ''
)
SELECT path, line_no, split_part(regexp_replace(path, '^.*/', ''), '.', 1) AS stem,
  p[1] AS fechalectura, p[3] AS cod_fabricante, p[4] AS id_tRF, p[22] AS indice, p[23] AS unidad, p[27] AS value27
FROM parts WHERE len(p) >= 27
"""
