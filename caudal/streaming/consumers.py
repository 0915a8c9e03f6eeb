"""Structured Streaming consumers of the message log and the landing folder.

Every consumer is a ``foreachBatch`` over a streaming DataFrame: the batch
function reuses the batch operators, skips empty batches and writes with the
batch id, so a batch replayed after a failure replaces its own output.  Each
query has its own checkpoint folder; a restarted query resumes from it.

Aggregating consumers keep only bounded state in the stream (one row per
meter, or a watermark on event time) and append their per-batch updates to a
table; the current result is a plain aggregate over that table, which makes
the output independent of where batch boundaries fall.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from caudal.functions.text import reading_instant, utf8_text
from caudal.operators import keys as ky
from caudal.operators import messages as mg
from caudal.operators import quality as qa
from caudal.operators.itron import ALARM_FLAGS
from caudal.operators.sinks import append_jdbc, append_parquet, fan_out

DEFAULT_INTERVAL = "4 seconds"

BatchFn = Callable[[DataFrame, int], None]


def read_messages(
    spark: SparkSession, topic: str, bootstrap_servers: str, options: dict | None = None,
    starting_offsets: str = "latest", max_offsets_per_trigger: int | None = None,
) -> DataFrame:
    """Subscribe to one topic as a stream, from the latest offset by default.

    ``options`` are passed through (``kafka.security.protocol``,
    ``kafka.ssl.*`` ...).  The value is decoded as UTF-8 text.
    """
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", topic)
        .option("startingOffsets", starting_offsets)
    )
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", str(max_offsets_per_trigger))
    for k, v in (options or {}).items():
        reader = reader.option(k, v)
    return reader.load()


def decoded(messages: DataFrame, topic: str | None = None) -> DataFrame:
    """Messages of a topic with value as UTF-8 text (invalid bytes replaced)."""
    if topic:
        messages = messages.filter(F.col("topic") == topic)
    return messages.select("topic", "partition", "offset", "timestamp", utf8_text("value").alias("value"))


def run_stream(
    stream: DataFrame,
    process: BatchFn,
    checkpoint: str,
    interval: str = DEFAULT_INTERVAL,
    available_now: bool = False,
    name: str | None = None,
) -> StreamingQuery:
    """Run ``process`` on every non-empty micro-batch, every ``interval``.

    ``available_now`` processes what is there and stops (tests, catch-up
    runs).  Restarting with the same checkpoint resumes after the last
    committed batch.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        if batch.isEmpty():
            return
        process(batch, batch_id)

    writer = stream.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
    if name:
        writer = writer.queryName(name)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)
    return writer.start()


def table_writer(path: str, partition_col: str | None) -> Callable[[DataFrame, int], None]:
    return lambda df, batch_id: append_parquet(df, path, partition_col, batch_id)


def flat_reading_consumer(readings_path: str, rejects_path: str) -> BatchFn:
    """Deployed consumer: the eight reading fields, text as sent, appended per batch."""

    def process(batch: DataFrame, batch_id: int) -> None:
        rows = mg.flat_readings(batch, valor_as_text=True).select(
            "partition", "offset", *mg.FLAT_FIELDS, F.substring("fecha", 1, 10).alias("reading_date")
        )
        append_parquet(rows, readings_path, "reading_date", batch_id)
        append_parquet(mg.flat_rejects(batch), rejects_path, None, batch_id)

    return process


def envelope_consumer(
    folder: str, newer: bool = False, jdbc_url: str | None = None, jdbc_properties: dict | None = None,
    write_parquet: bool = True,
) -> BatchFn:
    """Envelope consumer: route per message, store readings, alarms and topology.

    Identical rows within a batch collapse.  The older consumer writes Parquet
    and relational twins; the newer one relational tables only (Parquet
    stands in when no URL is given).
    """

    def process(batch: DataFrame, batch_id: int) -> None:
        # what the outputs need, dealt out evenly: envelopes are large, and a few files may hold all of a batch
        tasks = 4 * batch.sparkSession.sparkContext.defaultParallelism
        routed = mg.route_envelopes(batch).select("topic", "partition", "offset", "timestamp", "kind", "reason", "v").repartition(tasks).persist()
        try:
            readings = mg.envelope_readings(routed)
            cols = ["partition", "offset", "item", *(["id_watersupply"] if newer else []), *mg.OLD_READING_FIELDS]
            readings = readings.select(*cols, F.substring("fecha", 1, 10).alias("reading_date")).distinct()
            alarms = mg.envelope_alarms(routed).drop("topic", "timestamp").distinct()
            edges = mg.envelope_topology(routed).drop("topic", "timestamp").distinct()
            rejects = routed.filter(F.col("kind") == "rejected").select("partition", "offset", "reason")
            outputs = [
                ("readings", readings, "reading_date"),
                ("alarms", alarms, "fecha_inicio"),
                ("topology", edges, "tipo_activo"),
                ("rejects", rejects, None),
            ]
            for name, df, part in outputs:
                if not jdbc_url:
                    append_parquet(df, f"{folder}/{name}", part, batch_id)
                    continue
                sinks = [("jdbc", lambda d, n=name: append_jdbc(d, jdbc_url, n, jdbc_properties))]
                if write_parquet:
                    sinks.insert(0, ("parquet", lambda d, n=name, p=part: append_parquet(d, f"{folder}/{n}", p, batch_id)))
                fan_out(df, sinks)
        finally:
            routed.unpersist()

    return process


def vendor_consumer(
    vendor: str, path: str, partition_col: str, jdbc_url: str | None = None, jdbc_properties: dict | None = None,
    topic: str | None = None,
) -> BatchFn:
    """Route-header, Sappel or Contazara consumer: keys, required fields, batch distinct, two sinks."""
    builders = {"ITRON": ky.itron_route_table, "SAPPEL": ky.sappel_table, "CONTAZARA": ky.contazara_table}

    def process(batch: DataFrame, batch_id: int) -> None:
        table = builders[vendor](batch, topic) if topic else builders[vendor](batch)
        records = table.drop("topic", "partition", "offset", "timestamp")
        kept = qa.distinct_records(qa.require_keys(records, qa.VENDOR_KEYS[vendor]))
        if not jdbc_url:
            append_parquet(kept, path, partition_col, batch_id)
            return
        sinks = [
            ("parquet", lambda d: append_parquet(d, path, partition_col, batch_id)),
            ("jdbc", lambda d: append_jdbc(d, jdbc_url, vendor.lower(), jdbc_properties)),
        ]
        fan_out(kept, sinks)

    return process


def dedup_readings_stream(readings: DataFrame, lateness: str = "7 days") -> DataFrame:
    """Flat readings with repeats dropped across the stream within a lateness bound.

    State is bounded by a watermark on broker time; readings without a
    reading id pass unchanged.
    """
    keyed = readings.filter(F.col("id_watersupply").isNotNull())
    unkeyed = readings.filter(F.col("id_watersupply").isNull())
    dedup = keyed.withWatermark("timestamp", lateness).dropDuplicatesWithinWatermark(
        ["id_watersupply", "fecha", "numero_serie"]
    )
    return dedup.unionByName(unkeyed)


def hourly_max_updates(readings: DataFrame, lateness: str = "2 days") -> DataFrame:
    """Per meter and hour, the largest register seen; readings later than the bound are dropped."""
    at = reading_instant(F.col("fecha"))
    df = readings.select("numero_serie", "valor", "timestamp", at.alias("at")).filter(
        F.col("at").isNotNull() & F.col("numero_serie").isNotNull() & F.col("valor").isNotNull()
    )
    on_time = df.filter(F.col("timestamp") <= F.col("at") + F.expr(f"INTERVAL {lateness}"))
    return (
        on_time.withWatermark("at", lateness)
        .groupBy("numero_serie", F.date_trunc("hour", "at").alias("hour"))
        .agg(F.max("valor").alias("valor"))
    )


def consumption_from_hourly_max(hourly: DataFrame) -> DataFrame:
    """consumo = max register at hour+1 minus max register at hour, where both exist."""
    h = hourly.groupBy("numero_serie", "hour").agg(F.max("valor").alias("valor"))
    nxt = h.select(
        "numero_serie", (F.col("hour") - F.expr("INTERVAL 1 HOUR")).alias("hour"), F.col("valor").alias("next_valor")
    )
    return h.join(nxt, ["numero_serie", "hour"]).select(
        "numero_serie", "hour", (F.col("next_valor") - F.col("valor")).cast("decimal(19,6)").alias("consumo")
    )


def latest_register_updates(readings: DataFrame) -> DataFrame:
    """Per meter, the reading with the greatest fecha (then valor) seen so far."""
    at = reading_instant(F.col("fecha"))
    df = readings.select("numero_serie", at.alias("at"), "valor").filter(
        F.col("numero_serie").isNotNull() & (F.col("numero_serie") != "") & F.col("at").isNotNull()
    )
    return df.groupBy("numero_serie").agg(F.max(F.struct("at", "valor")).alias("best"))


def latest_register(updates: DataFrame) -> DataFrame:
    best = updates.groupBy("numero_serie").agg(F.max("best").alias("best"))
    return best.select("numero_serie", F.col("best.at").alias("fecha"), F.col("best.valor").alias("valor"))


def alarm_raises(alarms: DataFrame) -> DataFrame:
    """(numero_serie, fecha_inicio, alarm, offset) for every flag raised as 'true'."""
    pairs = F.array(*[F.struct(F.lit(f).alias("alarm"), F.col(f).alias("value")) for f in ALARM_FLAGS])
    long = alarms.select("numero_serie", "fecha_inicio", "offset", F.inline(pairs))
    return long.filter(
        (F.col("value") == "true") & F.col("numero_serie").isNotNull() & (F.col("numero_serie") != "")
    ).select("numero_serie", "fecha_inicio", "alarm", "offset")


def landing_file_stream(
    spark: SparkSession, folder: str, archive_dir: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """New files of a landing folder as a stream, each handed on once and then archived.

    Files are listed recursively; a file moves to ``archive_dir`` after the
    batch that read it has committed.  Columns follow the landing-folder
    shape (path, modification_time, length, content).
    """
    reader = (
        spark.readStream.format("binaryFile")
        .schema("path string, modificationTime timestamp, length bigint, content binary")
        .option("recursiveFileLookup", "true")
        .option("cleanSource", "archive")
        .option("sourceArchiveDir", archive_dir)
    )
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(folder).select(
        "path", F.col("modificationTime").alias("modification_time"), "length", "content"
    )
