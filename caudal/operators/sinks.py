"""Sinks: partitioned Parquet, relational tables, message topics, and fan-out.

Writes are made idempotent where the target allows it: a Parquet batch lands
in its own ``batch_id`` partition and is written with dynamic partition
overwrite, so replaying a batch replaces it instead of adding it again.
Spark's Kafka and JDBC writers are used when a broker or URL is given; the
message sink can also write a topic folder with the same record layout.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

PART_PREFIX = "part_"


def append_parquet(df: DataFrame, path: str, partition_col: str | None, batch_id: int) -> None:
    """Append one batch to a partitioned Parquet table; a replayed batch id replaces itself.

    The partition column is also kept inside the data files, so values such
    as leading zeros or '' come back exactly as written; the folder level
    (``part_<col>``) only serves pruning.  Rows are clustered by the partition
    value before writing, so each task writes few files.
    """
    out = df.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
    parts = ["batch_id"]
    if partition_col:
        pcol = PART_PREFIX + partition_col
        out = out.withColumn(pcol, F.col(partition_col).cast("string"))
        parts.append(pcol)
        # one dominant value is split among several tasks
        out = out.hint("rebalance", F.col(pcol))
    (
        out.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*parts)
        .parquet(path)
    )


def read_parquet_table(spark, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Read a table written by :func:`append_parquet`, without its folder-level columns."""
    df = spark.read.parquet(path)
    drop = [c for c in df.columns if c == "batch_id" or c.startswith(PART_PREFIX)]
    return df.drop(*drop)


def append_jdbc(df: DataFrame, url: str, table: str, properties: dict | None = None, batchsize: int = 1000) -> None:
    """Append a batch to a relational table with Spark's JDBC writer."""
    props = dict(properties or {})
    props.setdefault("batchsize", str(batchsize))
    df.write.jdbc(url, table, mode="append", properties=props)


HEADER_TYPE = T.ArrayType(T.StructType([T.StructField("key", T.StringType()), T.StructField("value", T.BinaryType())]))


def as_messages(df: DataFrame, topic: str, value_col: str = "value", lectura_header: bool = False) -> DataFrame:
    """Rows as unkeyed message records: topic, key (null), value bytes and headers."""
    headers = (
        F.array(F.struct(F.lit("tipo").alias("key"), F.lit("LECTURA").cast("binary").alias("value")))
        if lectura_header
        else F.array().cast(HEADER_TYPE)
    )
    return df.select(
        F.lit(topic).alias("topic"),
        F.lit(None).cast("binary").alias("key"),
        F.col(value_col).cast("binary").alias("value"),
        headers.cast(HEADER_TYPE).alias("headers"),
    )


def publish_messages(
    df: DataFrame,
    topic: str,
    value_col: str = "value",
    lectura_header: bool = False,
    bootstrap_servers: str | None = None,
    folder: str | None = None,
    options: dict | None = None,
) -> None:
    """Publish rows as unkeyed JSON messages, to Kafka or to a topic folder.

    With ``bootstrap_servers`` the Kafka sink is used (at least once;
    ``options`` passes security settings through).  With ``folder`` the same
    records are appended as Parquet under ``<folder>/<topic>``.
    """
    msgs = as_messages(df, topic, value_col, lectura_header)
    if bootstrap_servers:
        w = msgs.write.format("kafka").option("kafka.bootstrap.servers", bootstrap_servers)
        for k, v in (options or {}).items():
            w = w.option(k, v)
        w.save()
    elif folder:
        msgs.write.mode("append").parquet(f"{folder.rstrip('/')}/{topic}")
    else:
        raise ValueError("give bootstrap_servers or folder")


Sink = tuple[str, Callable[[DataFrame], None]]


def fan_out(df: DataFrame, sinks: list[Sink], preview: int = 0, fail_batch: bool = True) -> list[tuple[str, int, bool]]:
    """Compute a batch once, optionally preview it, and write it to every sink.

    Every sink is tried even when an earlier one fails.  Returns one
    (sink, rows written, ok) per sink; with ``fail_batch`` an error is raised
    after all were tried, so a streaming batch is retried.  The cached batch
    is released in every case.
    """
    cached = df.persist()
    outcomes: list[tuple[str, int, bool]] = []
    errors: list[str] = []
    try:
        n = cached.count()
        if preview:
            cached.show(preview, truncate=False)
        for name, write in sinks:
            try:
                write(cached)
                outcomes.append((name, n, True))
            except Exception as exc:  # every sink is tried; the failure is reported below
                outcomes.append((name, 0, False))
                errors.append(f"{name}: {type(exc).__name__}")
    finally:
        cached.unpersist()
    if errors and fail_batch:
        raise RuntimeError("sinks failed: " + "; ".join(errors))
    return outcomes


def path_exists(spark, path: str) -> bool:
    """Whether a file or folder is there, in any store that Spark reads."""
    at = spark._jvm.org.apache.hadoop.fs.Path(path)
    return at.getFileSystem(spark._jsc.hadoopConfiguration()).exists(at)


def merge_by_day(new: DataFrame, path: str, key: list[str], day_col: str) -> None:
    """Merge rows into a Parquet table partitioned by the day that their key implies; new rows replace stored ones.

    Only the days delivered are read and rewritten, whatever the size of the table, and merging the same rows again
    changes nothing.  Nulls in the key are equal, and rows of ``new`` that share a key all stay.  Both sides are kept in the shared
    folder before stored files are replaced; the first rows of a table replace none and are written at once.
    """
    from caudal.session import shared_root

    spark = new.sparkSession
    shared_root(spark)
    part = PART_PREFIX + day_col
    new = new.withColumn(part, F.coalesce(F.col(day_col).cast("string"), F.lit("none")))
    merged = new
    if path_exists(spark, path):
        new = new.checkpoint()
        # one value for each day delivered
        days = [r[part] for r in new.select(part).distinct().collect()]
        stored = spark.read.schema(new.schema).parquet(path).where(F.col(part).isin(days))
        # Spark takes decoded rows for smaller than they are and would send them all through the driver; a merge join never does
        keys = new.select(*[F.col(k).alias(f"_{k}") for k in key]).distinct().hint("merge")
        same = [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in key]
        merged = stored.join(keys, same, "left_anti").unionByName(new).checkpoint()
    merged.hint("rebalance", F.col(part)).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(part).parquet(path)


def upsert_table(
    new: DataFrame,
    path: str,
    key: list[str],
    order: list,
    partition_col: str,
) -> None:
    """Merge rows into a Parquet table by key: a newer row (by ``order``) replaces an older one.

    Stored rows are found by key wherever they lie, so a row whose partition
    value changed leaves its old partition.  Only partitions that the new rows
    enter or leave are read and rewritten, with dynamic partition overwrite.
    A partition that loses its last row keeps one row of nulls, which
    :func:`read_merged` skips.  The merged rows are checkpointed to the shared
    folder first, so the partitions being replaced are no longer read when
    they are written.  Merging the same rows again gives the same table.
    """
    from pyspark.sql import Window

    from caudal.session import shared_root

    spark = new.sparkSession
    shared_root(spark)
    pcol = PART_PREFIX + partition_col
    incoming = new.withColumn(pcol, F.col(partition_col).cast("string"))
    same = F.xxhash64(*key).alias("_key")
    left = None
    try:
        existing = read_merged(spark, path, incoming.schema)
        # one key for each new row: too many to broadcast, though Spark may guess otherwise
        keys = incoming.select(same).distinct().hint("merge")
        moved = existing.select(pcol, same).join(keys, "_key", "left_semi").select(pcol)
        touched = incoming.select(pcol).union(moved).distinct().checkpoint()
        old = existing.join(touched, existing[pcol].eqNullSafe(touched[pcol]), "left_semi")
        both = old.unionByName(incoming)
        left = touched
    except Exception as exc:  # no table yet: the first merge creates it
        if "PATH_NOT_FOUND" not in str(exc) and "does not exist" not in str(exc):
            raise
        both = incoming
    w = Window.partitionBy(*key).orderBy(*order)
    merged = both.withColumn("_rank", F.row_number().over(w)).filter("_rank = 1").drop("_rank")
    merged = merged.checkpoint()
    if left is not None:
        filled = merged.select(F.col(pcol).alias("_filled")).distinct()
        emptied = left.join(filled, F.col(pcol).eqNullSafe(F.col("_filled")), "left_anti")
        merged = merged.unionByName(emptied, allowMissingColumns=True)
    (
        merged.hint("rebalance", F.col(pcol))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(pcol)
        .parquet(path)
    )


def read_merged(spark, path: str, schema: T.StructType | None = None) -> DataFrame:
    """The rows of a table written by :func:`upsert_table`."""
    reader = spark.read.schema(schema) if schema else spark.read
    df = reader.parquet(path)
    return df.filter(F.coalesce(*[F.col(c).cast("string") for c in df.columns if not c.startswith(PART_PREFIX)]).isNotNull())
