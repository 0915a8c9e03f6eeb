"""Few large files for a readings table that micro-batches fill with many small ones.

A table written by :func:`caudal.operators.sinks.append_parquet` has a folder for each batch.  Compaction
copies all batches up to one into ``_compacted`` below the table, sorted into large files by day, compares the rows, and
only then marks the copy as checked.  Readers take the latest checked copy and the batches after it.  A run that is broken
off leaves no mark, so every row is read exactly once at any moment; nothing that readers use is changed or removed.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caudal.operators.sinks import PART_PREFIX, path_exists

#: Bytes of small files that go into one large file; merged files are smaller, but not four times.
FILE_BYTES = 256 << 20


def latest_copy(spark: SparkSession, table: str) -> tuple[int, str] | None:
    """The last batch of the latest checked copy, and its folder; None if there is none."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(f"{table}/_compacted")
    store = folder.getFileSystem(spark._jsc.hadoopConfiguration())
    # one folder for each compaction
    names = [status.getPath().getName() for status in store.listStatus(folder)] if store.exists(folder) else []
    copies = [(int(name.split("-")[1]), f"{table}/_compacted/{name}") for name in names]
    return max((copy for copy in copies if path_exists(spark, f"{copy[1]}/_checked")), default=None)


def read_with_files(spark: SparkSession, table: str) -> DataFrame:
    """Every row of the table once, with ``batch_id`` and ``file``, path and size of the data file that holds it."""
    file = F.struct("_metadata.file_path", "_metadata.file_size").alias("file")
    batches = spark.read.parquet(table)
    rows = batches.select("*", file)
    copy = latest_copy(spark, table)
    if copy is None:
        return rows
    return rows.where(F.col("batch_id") > copy[0]).unionByName(spark.read.schema(batches.schema).parquet(copy[1]).select("*", file))


def read_readings(spark: SparkSession, table: str) -> DataFrame:
    """The rows of the table, each once, whether or not it was compacted."""
    rows = read_with_files(spark, table)
    return rows.drop("batch_id", "file", *[c for c in rows.columns if c.startswith(PART_PREFIX)])


def fingerprint(rows: DataFrame, day: str) -> DataFrame:
    """Number of rows and sum of their hashes for each day, whatever their order."""
    columns = [F.coalesce(F.col(c).cast("string"), F.lit("\u0000")) for c in sorted(rows.columns)]
    return rows.groupBy(day).agg(F.count("*").alias("n"), F.sum(F.xxhash64(*columns).cast("decimal(38,0)")).alias("total"))


def compact(spark: SparkSession, table: str, upto: int, day_col: str = "day") -> bool:
    """Copy all batches up to ``upto``, which must be complete, into large files; False if a copy has them already.

    A day gets one file, or several large ones: its rows are dealt by hash into as many parts as its bytes need.
    Raises an error, and leaves the table as it was, if the copy does not hold the same rows.
    """
    before = latest_copy(spark, table)
    if before is not None and before[0] >= upto:
        return False
    day = PART_PREFIX + day_col
    rows = read_with_files(spark, table).where(F.col("batch_id") <= upto)
    size = F.greatest(F.lit(1), F.floor(F.sum("file.file_size") / FILE_BYTES))
    parts = rows.select(F.col(day).alias("_day"), "file").distinct().groupBy("_day").agg(size.alias("_parts"))
    rows = rows.drop("file")
    part = F.pmod(F.xxhash64(*[c for c in rows.columns if c != day]), F.col("_parts"))
    dealt = rows.join(parts, F.col(day).eqNullSafe(F.col("_day"))).withColumn("_part", part)
    target = f"{table}/_compacted/upto-{upto}-{uuid.uuid4().hex[:12]}"
    dealt.repartition(day, "_part").drop("_day", "_parts", "_part").write.partitionBy(day).parquet(target)
    known, copied = fingerprint(rows, day), fingerprint(spark.read.schema(rows.schema).parquet(target), day)
    if not known.exceptAll(copied).union(copied.exceptAll(known)).isEmpty():
        raise RuntimeError(f"the copy of {table} up to batch {upto} holds other rows; the table is unchanged")
    mark = spark._jvm.org.apache.hadoop.fs.Path(f"{target}/_checked")
    mark.getFileSystem(spark._jsc.hadoopConfiguration()).create(mark).close()
    return True


def day_files(rows: DataFrame, day: str) -> DataFrame:
    """Rows, total and number of data files for each day of what :func:`read_with_files` returns."""
    return rows.groupBy(F.col(day).alias("day")).agg(F.count("*").alias("n_rows"), F.sum("valor").cast("decimal(38,6)").alias("total"), F.count_distinct("file").alias("files"))
