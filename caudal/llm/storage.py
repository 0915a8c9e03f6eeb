"""Intermediate tables of the operators, written below the shared folder of the session."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from caudal.session import run_folder


#: Spark's setting for whether a query's shuffle files go when it ends.
CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextmanager
def shuffle_files_dropped(spark: SparkSession) -> Iterator[None]:
    """Shuffle files of the queries that start inside go as soon as each ends; for results that are read once."""
    before = spark.conf.get(CLEANUP, "false")
    spark.conf.set(CLEANUP, "true")
    try:
        yield
    finally:
        spark.conf.set(CLEANUP, before)


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` as Parquet into a new folder of the shared storage, and read it back.

    The result has no lineage, so it is computed once, survives lost
    executors, and its size is known to the planner.
    """
    path = run_folder(df.sparkSession, label)
    with shuffle_files_dropped(df.sparkSession):
        df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def is_empty(df: DataFrame) -> bool:
    return not df.take(1)


def free_name(df: DataFrame, base: str) -> str:
    """``base``, with underscores until no column of ``df`` has the name in any letter case."""
    taken = {c.lower() for c in df.columns}
    while base.lower() in taken:
        base += "_"
    return base
