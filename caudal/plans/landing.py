"""Jobs over the landing folder's file listing, each of (spark, data folder)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from caudal.sources import exports as ex
from caudal.sources.tables import read_table

LANDING_ROOT = "/landing"


def scan_exports(spark: SparkSession, root: str) -> DataFrame:
    """Every file under the landing root, recursively, with its base name and UTF-8 text."""
    return ex.scan_exports(read_table(spark, root, "export_files"), LANDING_ROOT, recursive=True)


def filter_exports(spark: SparkSession, root: str) -> DataFrame:
    """Landing files that are not delivery receipts."""
    return ex.filter_exports(read_table(spark, root, "export_files")).select("file_id", "path")


def classify_vendor(spark: SparkSession, root: str) -> DataFrame:
    """Vendor and topic of each landing file by the path rules."""
    return ex.classify_vendor(read_table(spark, root, "export_files").select("file_id", "path"))


# Reference SQL (DuckDB) over the landing table, used by the tests.
FILTER_EXPORTS_SQL = """
SELECT file_id, path FROM export_files
WHERE NOT (lower(path) LIKE '%.dat' OR lower(path) LIKE '%.gp2')
"""

CLASSIFY_VENDOR_SQL = """
SELECT file_id, path,
  CASE WHEN path LIKE '%/ITRON/%' OR path LIKE '%.xml' THEN 'ITRON'
       WHEN path LIKE '%/CONTAZARA/%' THEN 'CONTAZARA'
       WHEN path LIKE '%/IKOR/%' THEN 'IKOR'
       WHEN path LIKE '%/SAPPEL/%' THEN 'SAPPEL'
       WHEN path LIKE '%/SENSUS_ELSTER_ARSON/%' THEN 'SENSUS'
       WHEN path LIKE '%/ABERING/%' THEN 'ABERING'
       ELSE '' END AS vendor,
  CASE WHEN path LIKE '%/ITRON/%' OR path LIKE '%.xml' THEN 'topicoitron'
       WHEN path LIKE '%/CONTAZARA/%' THEN 'topicocontazara'
       WHEN path LIKE '%/IKOR/%' THEN 'topicoikor'
       WHEN path LIKE '%/SAPPEL/%' THEN 'topicosappel'
       WHEN path LIKE '%/SENSUS_ELSTER_ARSON/%' THEN 'topicosensus'
       ELSE '' END AS topic
FROM export_files
"""
