"""Session-level helpers: the shared working folder and input spreading."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_root(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Jobs that materialise tables, stream checkpoints or sink output write below
    it.  When the setting is unset on a local session (tests, a laptop) a fresh
    local folder is created and registered; on a cluster the setting must be
    given, since a machine-local folder would not survive losing an executor.
    """
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        spark.sparkContext.setCheckpointDir(configured)
        return spark.sparkContext.getCheckpointDir().rstrip("/")
    master = spark.sparkContext.master or ""
    if not master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; give it a shared folder (HDFS, S3, ...)"
        )
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="caudal-"))
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def run_folder(spark: SparkSession, label: str) -> str:
    """A new, unique folder below the shared root for one run of one job."""
    return f"{shared_root(spark)}/{label}-{uuid.uuid4().hex[:12]}"


def spread(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """Round-robin the rows when the input has fewer partitions than cores.

    A landing table or message log stored as one small Parquet file is read
    as one partition, which would decode every file or message in a single
    task.  Large inputs already arrive split by the file scan and are left as
    they are.  Streaming DataFrames are left alone.
    """
    if df.isStreaming:
        return df
    want = min_partitions or df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < want:
        return df.repartition(want)
    return df
