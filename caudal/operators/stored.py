"""The reading service's stored tables: typed scans, replays and deduplication.

The hot meter of the readings table can hold a large share of all rows, so
every job here aggregates with ``groupBy`` (partial aggregation before the
shuffle) on the (meter, hour) key, never on the meter alone; one meter's rows
are spread over as many groups as it has hours.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caudal.functions.text import reading_instant, to_decimal
from caudal.session import spread


def scan_stored_readings(stored: DataFrame) -> DataFrame:
    """Stored readings typed: fecha as an instant, valor as decimal(18,6)."""
    return spread(stored).select(
        "id", "version", "numero_serie", "unidad",
        reading_instant(F.col("fecha")).alias("fecha"),
        to_decimal(F.col("valor"), 18, 6).alias("valor"),
    )


def scan_jdbc(spark, url: str, table: str, properties: dict | None = None, partition_column: str = "id",
              lower: int | None = None, upper: int | None = None, partitions: int = 16) -> DataFrame:
    """Read a relational table, split into ranges of ``partition_column`` when bounds are given."""
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    for k, v in (properties or {}).items():
        reader = reader.option(k, v)
    if lower is not None and upper is not None:
        reader = (
            reader.option("partitionColumn", partition_column)
            .option("lowerBound", str(lower))
            .option("upperBound", str(upper))
            .option("numPartitions", str(partitions))
        )
    return reader.load()


def replayed_stored_readings(typed: DataFrame) -> DataFrame:
    """(numero_serie, fecha) stored more than once: row count, distinct values, first id."""
    keyed = typed.filter(F.col("numero_serie").isNotNull() & F.col("fecha").isNotNull())
    return (
        keyed.groupBy("numero_serie", "fecha")
        .agg(
            F.count("*").alias("n"),
            F.count_distinct("valor").alias("n_values"),
            F.min("id").alias("first_id"),
        )
        .filter(F.col("n") > 1)
    )


def dedupe_stored_readings(typed: DataFrame) -> DataFrame:
    """One reading per (numero_serie, fecha): the row with the smallest id."""
    keyed = typed.filter(F.col("numero_serie").isNotNull() & F.col("fecha").isNotNull())
    first = keyed.groupBy("numero_serie", "fecha").agg(F.min(F.struct("id", "valor")).alias("f"))
    return first.select(F.col("f.id").alias("id"), "numero_serie", "fecha", F.col("f.valor").alias("valor"))
