"""The landing folder of vendor export files.

A landing folder is a DataFrame of ``(path, modification_time, length,
content)``: either Spark's ``binaryFile`` source over a real folder or a
table holding the same columns.  Everything downstream works on that shape,
so batch runs, file streams and stored snapshots share one code path.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from caudal.functions.text import strip_xml_bom, utf8_text
from caudal.session import spread

# Vendor rules, in order; the first match wins and matching is case-sensitive.
# (vendor, topic, path fragments that select it, path suffixes that select it)
VENDOR_RULES = [
    ("ITRON", "topicoitron", ["/ITRON/"], [".xml"]),
    ("CONTAZARA", "topicocontazara", ["/CONTAZARA/"], []),
    ("IKOR", "topicoikor", ["/IKOR/"], []),
    ("SAPPEL", "topicosappel", ["/SAPPEL/"], []),
    ("SENSUS", "topicosensus", ["/SENSUS_ELSTER_ARSON/"], []),
    ("ABERING", "", ["/ABERING/"], []),
]

# Delivery receipts that sit beside the exports; compared case-insensitively.
RECEIPT_SUFFIXES = [".dat", ".gp2"]


def scan_landing(spark: SparkSession, root: str, recursive: bool = True) -> DataFrame:
    """Every file under a real landing folder, as the landing-folder shape."""
    return (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", str(recursive).lower())
        .load(root)
        .select("path", F.col("modificationTime").alias("modification_time"), "length", "content")
    )


def file_name(path: Column) -> Column:
    return F.substring_index(path, "/", -1)


def scan_exports(files: DataFrame, root: str, recursive: bool = True) -> DataFrame:
    """Files under ``root`` as (path, file_name, content text).

    With ``recursive`` every depth is listed, else only files directly in the
    root.  Content is decoded as UTF-8 with invalid sequences replaced; a BOM
    is kept.  Copies under other paths stay.
    """
    prefix = root.rstrip("/") + "/"
    rest = F.substring(F.col("path"), len(prefix) + 1, 2**31 - 1)
    inside = F.col("path").startswith(prefix)
    if not recursive:
        inside = inside & ~rest.contains("/")
    return files.filter(inside).select(
        "path", file_name(F.col("path")).alias("file_name"), utf8_text("content").alias("content")
    )


def is_receipt(path: Column) -> Column:
    lower = F.lower(path)
    cond = F.lit(False)
    for suffix in RECEIPT_SUFFIXES:
        cond = cond | lower.endswith(suffix)
    return cond


def filter_exports(files: DataFrame) -> DataFrame:
    """Drop receipt files (.DAT, .GP2 in any case).

    The test uses only the path, so on a Parquet landing table the filter runs
    before the content column is decoded, and on a file scan it is a metadata
    filter.
    """
    return files.filter(~is_receipt(F.col("path")))


def vendor_of(path: Column) -> tuple[Column, Column]:
    """(vendor, topic) columns by the first matching path rule; '' when none."""
    vendor: Column | None = None
    topic: Column | None = None
    for name, tname, fragments, suffixes in VENDOR_RULES:
        cond = F.lit(False)
        for frag in fragments:
            cond = cond | path.contains(frag)
        for suf in suffixes:
            cond = cond | path.endswith(suf)
        vendor = F.when(cond, F.lit(name)) if vendor is None else vendor.when(cond, F.lit(name))
        topic = F.when(cond, F.lit(tname)) if topic is None else topic.when(cond, F.lit(tname))
    return vendor.otherwise(F.lit("")), topic.otherwise(F.lit(""))


def classify_vendor(files: DataFrame) -> DataFrame:
    """Add ``vendor`` and ``topic`` by the path rules."""
    vendor, topic = vendor_of(F.col("path"))
    return files.withColumn("vendor", vendor).withColumn("topic", topic)


def vendor_files(files: DataFrame, vendor: str) -> DataFrame:
    """Non-receipt files of one vendor, with their text content.

    XML content loses a leading byte-order mark; other text keeps it.
    """
    v, _ = vendor_of(F.col("path"))
    picked = spread(filter_exports(files).filter(v == vendor))
    text = utf8_text("content")
    if vendor == "ITRON":
        text = strip_xml_bom(text)
    keep = [c for c in ("file_id", "modification_time") if c in files.columns]
    return picked.select("path", *keep, text.alias("text"))
